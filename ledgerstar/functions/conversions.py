"""Strict parsing of strings into numbers, integers, amounts and timestamps.

For ERP exports, Spark's built-in casts are both too lenient (``1d`` and ``NaN`` are accepted as doubles,
``2023-05`` as a date) and too strict (``964.0`` is rejected as an integer). Each parser here validates the
format first. Invalid input returns null and never fails a job, regardless of ANSI mode or time zone. The
most common format is tried first, so most values need only one regex match and one cast.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import WHITESPACE, null_if_missing, quoted, trim_sql

AMOUNT_TYPE = "decimal(20,6)"

_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,13}+(?:\.[0-9]*+)?\z"
_PLAIN_INTEGER_PATTERN = r"^-?[0-9]{1,18}+(?:\.0*+)?\z"
_NUMBER_PATTERN = rf"^{WHITESPACE}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{WHITESPACE}*+\z"

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_ISO_TIMESTAMP_PATTERN = rf"^{_ISO_DATE_PATTERN}{_TIME_OF_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"^{WHITESPACE}*+(?:{_ISO_DATE_PATTERN}|{_DAY_FIRST_DATE_PATTERN}){_TIME_OF_DAY_PATTERN}{WHITESPACE}*+\z"


def as_number_sql(expr: str) -> str:
    double_sql = f"CAST({trim_sql(expr)} AS double)"
    return f"""CASE
        WHEN {expr} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN CAST({expr} AS double)
        WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN IF(abs({double_sql}) < double('inf'), {double_sql}, NULL)
    END"""


def as_number(column: str) -> Column:
    """Parse a double such as ``964.0``, ``.5`` or ``1.2E+03``; null for ``1,5``, ``1d``, ``NaN``, ``1e999``."""
    return F.expr(as_number_sql(quoted(column)))


def as_integer(column: str) -> Column:
    """Parse a bigint without precision loss; null unless the value is an exact integer that fits in 64 bits."""
    expr = quoted(column)
    rounded = f"try_cast({trim_sql(expr)} AS decimal(19,0))"
    # A number is an integer if and only if rounding leaves its significant digits unchanged.
    significant_digits = f"btrim(regexp_replace({expr}, '[eE].*|[^0-9]', ''), '0')"
    return F.expr(f"""CASE
        WHEN {expr} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN CAST(substring_index({expr}, '.', 1) AS bigint)
        WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN CASE
            WHEN {significant_digits} = '' THEN 0L
            WHEN abs(CAST({trim_sql(expr)} AS double)) < 1 THEN NULL
            WHEN abs(CAST({trim_sql(expr)} AS double)) > 1e19 THEN NULL
            WHEN btrim(CAST({rounded} AS string), '-0') = {significant_digits} THEN try_cast({rounded} AS bigint)
        END
    END""")


def as_amount(column: str) -> Column:
    """Parse a string directly to decimal(20,6), rounding half away from zero; null on overflow."""
    expr = quoted(column)
    # Check the magnitude as a double first: a decimal cast would expand a huge exponent into millions of digits.
    magnitude = f"abs(CAST({trim_sql(expr)} AS double))"
    return F.expr(f"""CASE
        WHEN {expr} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN CAST({expr} AS {AMOUNT_TYPE})
        WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN CASE
            WHEN {magnitude} < 1e-7 THEN CAST(0 AS {AMOUNT_TYPE})
            WHEN {magnitude} < 1e15 THEN try_cast({trim_sql(expr)} AS {AMOUNT_TYPE})
        END
    END""")


def as_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``dd/MM/yyyy``, with optional ``HH:mm:ss``, as a timestamp_ntz."""
    expr = quoted(column)
    iso_formatted = f"regexp_replace({trim_sql(expr)}, '^(..)/(..)/(....)', '$3-$2-$1')"
    return F.expr(f"""try_cast(CASE
        WHEN {expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {expr}
        WHEN {expr} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {iso_formatted}
    END AS timestamp_ntz)""")


CONVERTERS: dict[str, Callable[[str], Column]] = {
    "text": null_if_missing,
    "number": as_number,
    "integer": as_integer,
    "amount": as_amount,
    "time": as_time,
}
