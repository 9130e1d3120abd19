"""DataFrame operators: row-level cleaning rules and skew-resistant building blocks."""
