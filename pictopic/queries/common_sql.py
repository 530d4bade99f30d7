"""Shared DuckDB SQL fragments: constants, expression builders and common table expressions (CTEs)."""

from __future__ import annotations

from pictopic import schemas

TOPICS = "('sport', 'ent', 'pol', 'oth')"
SERVING_COLUMNS = ", ".join(schemas.SERVING.names)
ALL_TEXT = "concat_ws(' ', title, selftext, ocr_text, caption_text)"
TRAINING_TEXT = "concat_ws(' ', title, coalesce(selftext, ''), ocr_text, caption_text)"
SPLIT_BUCKET = "CAST(CAST('0x' || md5('42:' || id)[:8] AS BIGINT) % 100 AS INTEGER)"
SERIES_COUNTS = ", ".join(
    f"nullif(count(*) FILTER (predicted_category = '{name}'), 0) AS n_{name}"
    for name in ("pol", "ent", "oth", "sport")
)


def words(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]+(?:[''’.][\p{{L}}\p{{N}}_]+)*')"


def finite(number: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def from_epoch(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    return (
        f"CASE WHEN trunc({seconds}) BETWEEN -62135596800 AND 253402300799 "
        f"THEN make_timestamp(CAST(trunc({seconds}) AS BIGINT) * 1000000) END"
    )


def format_serving_time(timestamp: str) -> str:
    """Return SQL that renders a UTC timestamp in the serving format, with second precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.000+0000')"


def image_format(content: str) -> str:
    """Return SQL that detects the image format from the file's magic bytes."""
    hex_content = f"hex({content})"
    return f"""CASE WHEN {hex_content} LIKE '89504E470D0A1A0A%' THEN 'png' WHEN {hex_content} LIKE 'FFD8FF%' THEN 'jpeg'
        WHEN {hex_content}[:8] IN ('49492A00', '4D4D002A') THEN 'tiff' WHEN {hex_content} LIKE '424D%' THEN 'bmp'
        WHEN {hex_content} LIKE '52494646________57454250%' THEN 'webp' END"""


def _rotate_left(value: str, bits: int) -> str:
    return f"(({value}) * {1 << bits} % 4294967296 + ({value}) // {1 << (32 - bits)})"


SERVED = f"served AS (SELECT * REPLACE ({to_utc('created_timestamp')} AS created_timestamp) FROM served_posts)"

# Requires `served`. Filters posts to the four topics and explodes them to one row per post and distinct term.
POST_TERMS = f"""
posts AS (SELECT *, predicted_category AS category FROM served WHERE predicted_category IN {TOPICS}),
post_terms AS (
    SELECT DISTINCT * FROM (SELECT id, category, created_timestamp, unnest({words('all_text')}) AS term FROM posts)
    WHERE term NOT IN (SELECT word FROM stop_words))"""

WORD_CLOUDS = f"""{POST_TERMS},
clouds AS (
    SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, term) AS INTEGER) AS rank_no,
           term, count(*) AS n_posts
    FROM post_terms GROUP BY category, term QUALIFY rank_no <= 25)"""

VALIDATED_WRITES = r"""
read_writes AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_full_match(created_timestamp, '-?\d+') THEN TRY_CAST(created_timestamp AS BIGINT)
        WHEN regexp_full_match(created_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d{4})')
            THEN epoch_ms(try_strptime(replace(created_timestamp, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z'))
        END AS millis
    FROM serving_writes),
checked_writes AS (
    SELECT *, CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(millis * 1000)
              END AS parsed_timestamp,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN created_timestamp IS NOT NULL AND parsed_timestamp IS NULL THEN 'bad_time'
                ELSE 'accepted' END AS verdict
    FROM read_writes)"""

LATEST_WRITES = f"""{VALIDATED_WRITES},
last_writes AS (
    SELECT {SERVING_COLUMNS} FROM (SELECT * REPLACE (parsed_timestamp AS created_timestamp) FROM checked_writes)
    WHERE verdict = 'accepted' QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1)"""

# Deduplicates, flattens and screens the deliveries, then selects the latest delivery of each post.
DELIVERIES = r"""
deliveries AS (
    SELECT DISTINCT s.* REPLACE (s.subreddit.display_name AS subreddit, s.author.name AS author), c.label,
           CASE WHEN c.label IS NULL THEN 'unlisted' WHEN is_self THEN 'self' WHEN is_video THEN 'video'
                WHEN post_hint <> 'image' THEN 'other_hint' ELSE 'keep' END AS verdict,
           id || '.' || regexp_extract(
               regexp_replace(regexp_extract(url, '^[^?#]*'), '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?', ''),
               '[^./]*$') AS img_filename
    FROM submissions s LEFT JOIN communities c ON c.subreddit = s.subreddit.display_name),
feed_posts AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1)"""

_JSON_TEXT_COLUMNS = ", ".join(
    f"document ->> '{field.name}' AS {field.name}"
    for field in schemas.MESSAGE
    if field.dataType == schemas.STRING
)
_JSON_NUMBER_COLUMNS = ", ".join(
    f"CASE WHEN json_type(document, '{name}') IN ({json_types}) "
    f"THEN TRY_CAST(document ->> '{name}' AS {sql_type}) END AS {name}"
    for names, sql_type, json_types in [
        (("score", "num_comments"), "INTEGER", "'BIGINT', 'UBIGINT'"),
        (("created_utc", "upvote_ratio"), "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
    ]
    for name in names
)

# Deduplicates messages, tags invalid ones with a reason and decodes the rest. Unlike strict JSON, DuckDB
# accepts NaN, Infinity and trailing commas, so check for these outside string literals before parsing.
MESSAGES = rf"""
frames AS (
    SELECT partition_no, offset_no, broker_ts, coalesce(octet_length(msg_value), 0) AS n_bytes,
           TRY(decode(msg_value)) AS raw, regexp_replace(raw, '"(\\.|[^"\\])*"', '0', 'g') AS bare,
           CASE WHEN NOT regexp_matches(bare, '(?i)nan|inf|,\s*[\]}}]') THEN TRY_CAST(raw AS JSON) END AS message,
           message -> 'document' AS document,
           CASE WHEN n_bytes = 0 THEN 'empty' WHEN message IS NULL THEN 'malformed'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'no_document'
                WHEN (document ->> 'id') IS NULL THEN 'no_id' END AS reason
    FROM (SELECT DISTINCT * FROM post_messages)),
decoded AS (SELECT partition_no, offset_no, {_JSON_TEXT_COLUMNS}, {_JSON_NUMBER_COLUMNS} FROM frames WHERE reason IS NULL)"""

# Requires `texts(text)`. Tokenizes each distinct text the same way as the classifier.
TOKENS = r"""
tokens AS (
    SELECT text, CAST(generate_subscripts(parts, 1) AS INTEGER) AS token_no, unnest(parts) AS token
    FROM (SELECT text, regexp_replace(lower(text), '[ \t\n\v\f\r]+$', '') AS trimmed,
                 regexp_split_to_array(trimmed, '[ \t\n\v\f\r]') AS parts
          FROM (SELECT DISTINCT text FROM texts))
    WHERE text = '' OR trimmed <> '')"""

# Extends TOKENS with each token's hash bucket (32-bit MurmurHash3, seed 42). The last block is the zero-padded tail.
BUCKETS = f"""{TOKENS},
token_blocks AS (
    SELECT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS digits,
           [CAST('0x' || digits[8*i+7 : 8*i+8] || digits[8*i+5 : 8*i+6] || digits[8*i+3 : 8*i+4]
                 || digits[8*i+1 : 8*i+2] AS UBIGINT)::HUGEINT * 3432918353 % 4294967296
            FOR i IN range(n // 4 + 1)] AS scaled
    FROM (SELECT DISTINCT token FROM tokens)),
token_hashes AS (
    SELECT token, xor(xor(list_reduce(
               list_prepend(42::HUGEINT, blocks[:-2]),
               lambda h, k: ({_rotate_left('xor(h, k)', 13)} * 5 + 3864292196) % 4294967296), blocks[-1]), n) AS mixed
    FROM (SELECT *, [{_rotate_left('k', 15)} * 461845907 % 4294967296 FOR k IN scaled] AS blocks FROM token_blocks)),
buckets AS (
    SELECT token, xor(mixed, mixed >> 16) * 2246822507 % 4294967296 AS once,
           xor(once, once >> 13) * 3266489909 % 4294967296 AS twice,
           CAST(xor(twice, twice >> 16) % 65536 AS INTEGER) AS bucket_no
    FROM token_hashes)"""

_MARGINS = ", ".join(
    f"coalesce(sum(idf * w_{name}), 0) + coalesce((SELECT w_{name} FROM model_weights WHERE bucket_no = -1), 0)"
    f" AS margin_{name}"
    for name in ("sport", "ent", "pol", "oth")
)

# Extends BUCKETS with the saved model's margins and predicted topic for each distinct text.
SCORES = f"""{BUCKETS},
scores AS (
    SELECT *, CASE greatest(margin_sport, margin_ent, margin_pol, margin_oth)
                  WHEN margin_sport THEN 'sport' WHEN margin_ent THEN 'ent' WHEN margin_pol THEN 'pol' ELSE 'oth'
              END AS predicted_category
    FROM (SELECT text, {_MARGINS}
          FROM (SELECT DISTINCT text FROM texts) LEFT JOIN tokens USING (text) LEFT JOIN buckets USING (token)
          LEFT JOIN model_weights USING (bucket_no) GROUP BY text))"""
