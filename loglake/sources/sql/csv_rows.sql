${csv_lines},
data_lines AS (SELECT * FROM text_lines WHERE NOT is_header),
${typed_fields}
