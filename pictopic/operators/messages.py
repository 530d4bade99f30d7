"""The wire format: one JSON message ``{"document": {...}}`` per post, keyed by the post's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pictopic import schemas
from pictopic.operators.relational import (
    null_non_finite,
    deduplicate_wide_rows,
    with_expensive_column,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    # The default limits would treat very long strings or numbers, or deep nesting, as corrupt records.
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def to_wire_records(posts: DataFrame) -> DataFrame:
    """Prepare posts for publishing: replace the local image path with the remote URL and null non-finite numbers."""
    return null_non_finite(posts.drop("img_url").withColumnRenamed("url", "img_url"))


def encode_messages(
    records: DataFrame, schema: StructType = schemas.MESSAGE
) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` as strings. Only fields in ``schema`` are serialized, with explicit nulls."""
    payload = F.to_json(
        F.struct(F.struct(*schema.names).alias("document")),
        {"ignoreNullFields": "false"},
    )
    return records.withColumns({"msg_key": F.col("id"), "msg_value": payload})


def parse_messages(
    messages: DataFrame, schema: StructType = schemas.MESSAGE
) -> DataFrame:
    """Add the document fields in ``schema``, and a rejection ``reason`` for each invalid message.

    The reasons are 'empty', 'malformed', 'no_document' and 'no_id'. A type mismatch in a numeric field
    only nulls that field and does not reject the message. Valid messages are parsed only once.
    """
    payload = F.col("msg_value").cast("string")
    envelope_schema = schemas.struct(document=schema, end=schemas.LONG)

    # from_json stops after one value and ignores trailing content. To detect that, parse the message as
    # the first of two array elements. The second is a sentinel holding the message's own hash, which the
    # message cannot contain, so finding the sentinel proves that the message was exactly one JSON value.
    sentinel = F.concat(
        F.lit('{"end":'), F.xxhash64(payload).cast("string"), F.lit("}")
    )
    wrapped_json = F.concat(
        F.lit('{"values":['), payload, F.lit(","), sentinel, F.lit("]}")
    )

    def parse_wrapped(element_type: DataType) -> Column:
        return F.from_json(
            wrapped_json,
            schemas.struct(values=ArrayType(element_type), damage=schemas.STRING),
            _STRICT_JSON_OPTIONS,
        )

    def extract_sentinel(parsed: Column) -> Column:
        return F.when(
            parsed["damage"].isNull() & (F.size(parsed["values"]) == 2),
            F.get(parsed["values"], 1),
        )

    parsed = F.col("parsed")
    document = F.get(parsed["values"], 0)["document"]
    matches_schema = extract_sentinel(parsed)["end"].eqNullSafe(F.xxhash64(payload))
    # Any JSON value can be parsed as a string, so this fallback parse fails only on syntax errors.
    is_valid_json = F.exists(
        F.array(parse_wrapped(schemas.STRING)),
        lambda untyped: extract_sentinel(untyped).eqNullSafe(sentinel),
    )
    reason = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(
            ~(F.is_valid_utf8(payload) & (matches_schema | is_valid_json)), "malformed"
        )
        .when(document.isNull(), "no_document")
        .when(document["id"].isNull(), "no_id")
    )
    validated_df = with_expensive_column(
        messages, "parsed", parse_wrapped(envelope_schema)
    ).select(*messages.columns, reason.alias("reason"), document.alias("document"))
    return validated_df.select(*messages.columns, "reason", "document.*")


def get_valid_posts(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed messages without their raw key and value. Duplicates are not removed."""
    return parsed_df.filter(F.col("reason").isNull()).drop(
        "reason", "msg_key", "msg_value"
    )


def get_invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid messages in raw form, with ``reason`` and ``n_bytes``. Duplicates are not removed."""
    n_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *schemas.MESSAGE_FRAME.names, "reason", n_bytes.alias("n_bytes")
    )


def deduplicate_by_offset(df: DataFrame) -> DataFrame:
    """Drop redelivered messages. Apply this last so that only the required columns are shuffled."""
    return deduplicate_wide_rows(df, schemas.MESSAGE_POSITION)


def decode_messages(
    messages: DataFrame, schema: StructType = schemas.MESSAGE
) -> DataFrame:
    """Return one typed post per valid message, with its position in the log."""
    posts = get_valid_posts(parse_messages(messages, schema))
    return deduplicate_by_offset(posts.select(*schemas.MESSAGE_POSITION, *schema.names))
