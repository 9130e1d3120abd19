"""Log schemas for each stage of the pipeline."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a CSV log line, in file order. All fields are nullable.
LOG_SCHEMA = StructType(
    [
        StructField("log_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("status_code", IntegerType()),
    ]
)
LOG_COLUMNS = LOG_SCHEMA.fieldNames()
CLEAN_COLUMNS = [*LOG_COLUMNS, "is_error"]

# A delivery is one version of a file, identified by its landing key and arrival time.
DELIVERY_SCHEMA = StructType(
    [StructField("source_key", StringType()), StructField("landed_at", TimestampType())]
)
DELIVERY_COLUMNS = DELIVERY_SCHEMA.fieldNames()

DELIVERED_LOG_SCHEMA = StructType([*LOG_SCHEMA, *DELIVERY_SCHEMA])
PROCESSED_SCHEMA = StructType(
    [*LOG_SCHEMA, StructField("is_error", BooleanType()), *DELIVERY_SCHEMA]
)
