"""Parsing and validation of CSV archives from other collectors, accepted or rejected per file.

Spark's CSV reader binds columns by position, fails the whole job on one bad file, and silently accepts
a file truncated inside a quoted field. Instead, each file (or block of complete records from a large
file) is loaded as a row of ``file_name`` and ``content`` and parsed with built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators.relational import salted_join, with_expensive_column

OK = "ok"

# RFC 4180, with LF or CRLF line endings. Possessive quantifiers keep Java's regex engine from recursing.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_VALID_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_OPEN_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+"(?:[^"]++|"")*+\z'
_NUMBER_PATTERNS = {
    schemas.INT: r"\A[+-]?\d++\z",
    schemas.DOUBLE: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary is valid CSV up to an unterminated quoted field."""
    return text.rlike(_OPEN_QUOTE_PATTERN)


def first_record(text: Column) -> Column:
    """Return the first non-empty line, including its line ending."""
    return F.regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*+\n)", 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )


def _fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
        ),
        _unquote,
    )


def _get_field_value(record: Column, column_name: str) -> Column:
    """Return the record's value for ``column_name``, or null if the header has no such column."""
    return F.get(record, (F.array_position("header", column_name) - 1).cast("int"))


def _matches_header(record: Column) -> Column:
    checks = [F.size(record) == F.size("header")]
    for field in schemas.ARCHIVE:
        if pattern := _NUMBER_PATTERNS.get(field.dataType):
            raw_value = _get_field_value(record, field.name)
            checks.append(
                raw_value.isNull()
                | (
                    raw_value.rlike(pattern)
                    & raw_value.try_cast(field.dataType).isNotNull()
                )
            )
    return reduce(and_, checks)


def parse_files(files: DataFrame, any_layout: bool = False) -> DataFrame:
    """Add ``header``, ``records``, ``n_records`` and a ``status``: 'unread', 'bad_header', 'malformed' or 'ok'.

    The header must match the archive schema exactly. With ``any_layout``, it may be any subset of the archive
    columns that includes ``id``, in any order. ``records`` is null unless the status is 'ok'.
    """
    if "block_no" not in files.columns:
        files = files.withColumns(
            {"block_no": F.lit(0).cast("long"), "header_line": F.lit("")}
        )
    content = F.concat_ws("", "header_line", F.col("content").cast("string"))
    header = F.col("header")
    raw_records = F.array_remove(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN)), ""
    )
    parsed_df = with_expensive_column(
        files, "rows", F.transform(raw_records, _fields)
    ).withColumns(
        {"header": F.get("rows", 0), "records": F.slice("rows", 2, F.size("rows"))}
    )
    expected_columns = F.lit(schemas.ARCHIVE.names)
    if any_layout:
        is_valid_header = F.array_contains(header, "id") & (
            F.size(F.array_intersect(header, expected_columns)) == F.size(header)
        )
    else:
        is_valid_header = header == expected_columns
    is_well_formed = content.rlike(_VALID_FILE_PATTERN) & F.forall(
        "records", _matches_header
    )
    status = F.when(F.isnull("content"), "unread").when(
        is_valid_header, F.when(is_well_formed, OK).otherwise("malformed")
    )
    return (
        with_expensive_column(
            parsed_df.drop("rows"), "status", status.otherwise("bad_header")
        )
        .withColumn("records", F.when(F.col("status") == OK, F.col("records")))
        .withColumn("n_records", F.array_size("records").cast("long"))
    )


def propagate_file_status(parsed_df: DataFrame) -> DataFrame:
    """Set every block's status to that of the first non-'ok' block in its file, if there is one."""
    file_errors = (
        parsed_df.filter(F.col("status") != OK)
        .groupBy("file_name")
        .agg(F.min_by("status", "block_no").alias("fault"))
    )
    joined_df = salted_join(parsed_df, file_errors, "file_name", ["block_no"], "left")
    return joined_df.withColumn("status", F.coalesce("fault", "status")).drop("fault")


def fail_on_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Mark all rows 'ok', but fail the job when ``records`` is evaluated for a row that was invalid."""
    error = F.raise_error(
        F.format_string("%s is refused as %s.", "file_name", "status")
    )
    records = F.when(F.col("status") == OK, F.col("records")).otherwise(error)
    return parsed_df.withColumns({"records": records, "status": F.lit(OK)})


def to_typed_records(parsed_df: DataFrame, numbered: bool = False) -> DataFrame:
    """Explode valid records into the archive schema, with ``file_name`` and, if ``numbered``, their file position."""
    valid_df = parsed_df.filter(F.col("status") == OK)
    records = valid_df.select(
        "file_name",
        "block_no",
        "header",
        F.posexplode("records").alias("record_no", "record"),
    )
    typed_cols = [
        _get_field_value(F.col("record"), field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in schemas.ARCHIVE
    ]
    return records.select(
        "file_name", *typed_cols, *(["block_no", "record_no"] if numbered else [])
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their status and full raw content."""
    return parsed_df.filter(F.col("status") != OK).select(
        "file_name", "block_no", "status", "content"
    )
