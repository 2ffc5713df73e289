"""Whitespace normalization and missing-value handling for exported text.

Expressions applied to every column of a table are built as SQL strings. A wide table then needs
one JVM call per column instead of dozens, and the ``*_sql`` variants can be used inside SQL
lambdas. The other functions take a column name and return a ``Column``.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

# Patterns matching a single character with or without the Unicode White_Space property.
WHITESPACE = r"\p{IsWhite_Space}"
_NON_WHITESPACE = r"\P{IsWhite_Space}"

# Strings that export tools write in place of null.
NULL_MARKERS = ("NA", "NULL", "None", "n/a", "nan")

# Common leading characters that never start a blank string or a null marker.
_NON_NULL_FIRST_CHARS = "".join(
    sorted(
        set(string.digits + string.ascii_uppercase)
        - {marker[0] for marker in NULL_MARKERS}
    )
)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier; ERP headers may contain spaces, dots or symbols."""
    return "`" + column.replace("`", "``") + "`"


def trim_sql(expr: str) -> str:
    return (
        f"regexp_extract({expr}, r'(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?', 0)"
    )


def _is_blank_or_null_marker_sql(expr: str) -> str:
    # Checking the first character short-circuits the regex for most values. The lookup string
    # starts with a space because instr always finds the empty string at position 1.
    pattern = rf"^(?:{WHITESPACE}*+|{'|'.join(NULL_MARKERS)})\z"
    return f"instr(' {_NON_NULL_FIRST_CHARS}', substr({expr}, 1, 1)) < 2 AND {expr} RLIKE r'{pattern}'"


def is_missing_sql(expr: str) -> str:
    return f"({expr} IS NULL OR ({_is_blank_or_null_marker_sql(expr)}))"


def null_if_missing_sql(expr: str) -> str:
    return f"IF({_is_blank_or_null_marker_sql(expr)}, NULL, {expr})"


def trimmed(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.expr(trim_sql(quoted(column)))


def squeezed(column: str) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return F.expr(f"trim(regexp_replace({quoted(column)}, r'{WHITESPACE}+', ' '))")


def is_missing(column: str) -> Column:
    """Check whether a value is null, blank or an exact null marker. Never returns null."""
    return F.expr(is_missing_sql(quoted(column)))


def null_if_missing(column: str) -> Column:
    """Replace missing values with null, leaving other values unchanged and untrimmed."""
    return F.expr(null_if_missing_sql(quoted(column)))


def extract_digits(column: str) -> Column:
    """Keep only ASCII digits so that identifiers match regardless of formatting."""
    return regexp_replace(quoted(column), "[^0-9]+", "")
