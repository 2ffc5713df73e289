"""Parse CSV files whose full content is stored in a column, using each file's own header.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting. Exports of
the same table have different columns, and a truncated file must be rejected entirely. Files are therefore
parsed with built-in regex functions, one row per file, without a shuffle. All repetition quantifiers are
possessive, so matching takes linear time and constant stack space regardless of file size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerstar.functions.text import trim_sql

IGNORED = "ignored"
UNREADABLE = "unreadable"
EMPTY = "empty"
LOADED = "loaded"

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_CSV_PATTERN = rf"^{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'

_BYTE_ORDER_MARK = "CAST(X'EFBBBF' AS string)"

_SPLIT_FIELDS_SQL = f"""IF(
    contains(record, '"'),
    transform(
        regexp_extract_all(record || ',', r'({_QUOTED_FIELD_PATTERN}|[^",]*+),'),
        field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
    ),
    split(record, ',')
)"""


def parse_files(files_df: DataFrame) -> DataFrame:
    """Add ``status``, ``header`` and ``records`` to rows that have a ``file_name`` and a ``content``.

    A file is ``ignored`` unless its name ends in ``.csv``. It is ``unreadable`` if its quoting violates
    RFC 4180, its header is missing or has a blank or duplicate name, or a record has more fields than
    the header. Otherwise it is ``empty`` or ``loaded``. Only these two statuses have a non-null ``header``
    (trimmed column names) and ``records`` (arrays of unquoted fields). Empty lines are skipped.
    """
    bodies_df = files_df.selectExpr(
        "*",
        r"file_name RLIKE r'(?i)\.csv\z' AS is_csv",
        f"IF(startswith(content, {_BYTE_ORDER_MARK}), substr(content, 2), content) AS body",
    )
    split_sql = f"transform(regexp_extract_all(body, r'{_RECORD_PATTERN}', 0), record -> {_SPLIT_FIELDS_SQL})"
    # The generator blocks predicate pushdown, so each file is parsed once regardless of filters on status.
    lines_df = bodies_df.selectExpr(
        "*",
        f"explode(array(IF(is_csv AND body RLIKE r'{_VALID_CSV_PATTERN}', {split_sql}, NULL))) AS lines",
    )
    with_header_df = lines_df.selectExpr(
        "*", f"transform(get(lines, 0), name -> {trim_sql('name')}) AS names"
    )
    status_sql = f"""CASE
        WHEN NOT is_csv THEN '{IGNORED}'
        WHEN names IS NULL OR array_contains(names, '') OR names != array_distinct(names)
            OR exists(lines, fields -> size(fields) > size(names)) THEN '{UNREADABLE}'
        WHEN size(lines) = 1 THEN '{EMPTY}'
        ELSE '{LOADED}'
    END"""
    is_readable = f"status IN ('{EMPTY}', '{LOADED}')"
    return with_header_df.withColumn("status", expr(status_sql)).selectExpr(
        *files_df.columns,
        "status",
        f"IF({is_readable}, names, NULL) AS header",
        f"IF({is_readable}, slice(lines, 2, size(lines)), NULL) AS records",
    )


def file_records(parsed_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record of the readable files, with a 1-based ``record_no`` and the ``keep`` columns.

    ``record`` maps each header name to the field's text; missing trailing fields are null.
    """
    exploded_df = parsed_df.selectExpr(
        "file_id",
        "table_name",
        *keep,
        "header",
        "posexplode(records) AS (place, fields)",
    )
    return exploded_df.selectExpr(
        "file_id",
        "place + 1L AS record_no",
        "table_name",
        *keep,
        "map_from_entries(arrays_zip(header, fields)) AS record",
    )
