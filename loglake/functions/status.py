"""Predicates for classifying HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lowest HTTP status that counts as an error, and the inclusive range of server errors.
ERROR_THRESHOLD = 400
SERVER_ERRORS = (500, 599)


def is_error(column: str = "status_code", threshold: int = ERROR_THRESHOLD) -> Column:
    """True for any status at or above ``threshold``. A null status is not an error."""
    return F.coalesce(F.col(column) >= threshold, F.lit(False))


def is_server_error(column: str = "status_code") -> Column:
    """True for 5xx codes only."""
    return F.coalesce(F.col(column).between(*SERVER_ERRORS), F.lit(False))
