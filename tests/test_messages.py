"""Tests for the message wire format and topics. The malformed messages are synthetic."""

import random
from unittest.mock import MagicMock, call, patch

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators.messages import get_invalid_messages, parse_messages
from pictopic.plans.publishing import publish_posts
from pictopic.sources import topics
from pictopic.sources.serving import export_to_search_index
from tests import by_hand, odd_data
from tests.helpers import assert_rows_equal, make_df, records, collect_sorted_rows, utc

VALID_MESSAGE = b'{"a":[1,{"b":null}],"document":{"score":12,"id":"x","created_utc":1.5e3,"title":"t\\"\\u00e9"},"z":true}'
JSON_FRAGMENTS = [
    *(bytes([byte]) for byte in b"{}[]\",:\\ \n\t-.0e/'\xc3\0"),
    b"null",
    b'"x"',
    b"}]",
    b",1",
    b"/**/",
]


def mutated_messages(rng: random.Random) -> bytes:
    payload = VALID_MESSAGE
    for _ in range(rng.choice([1, 1, 2])):
        pos = rng.randrange(len(payload) + 1)
        payload = (
            payload[:pos]
            + rng.choice([b"", *JSON_FRAGMENTS])
            + payload[pos + rng.choice([0, 0, 1, 2, 200]) :]
        )
    return payload


def test_parse_messages_matches_strict_json_parser_on_fuzzed_input(spark):
    rng = random.Random(1)
    payloads = [
        VALID_MESSAGE,
        *odd_data.MALFORMED_MESSAGES,
        *(mutated_messages(rng) for _ in range(6000)),
    ]
    messages_df = make_df(
        spark,
        schemas.MESSAGE_FRAME,
        *({"offset_no": n, "msg_value": v} for n, v in enumerate(payloads)),
    )
    parsed_rows = records(parse_messages(messages_df))
    assert len(parsed_rows) == len(payloads)
    for row in parsed_rows:
        expected = by_hand.parse_message(row["msg_value"])
        assert (
            row["reason"] or {name: row.get(name) for name in expected}
        ) == expected, row["msg_value"]


def test_very_long_string_is_parsed_without_truncation(spark):
    payload = F.concat(
        F.lit('{"document":{"id":"a","title":"'),
        F.repeat(F.lit("x"), F.col("id")),
        F.lit('"}}'),
    )
    messages_df = spark.range(21_000_000, 21_000_001).select(
        payload.cast("binary").alias("msg_value")
    )
    assert collect_sorted_rows(
        parse_messages(messages_df).select("reason", F.length("title"))
    ) == [(None, 21_000_000)]


def test_invalid_messages_preserve_raw_key_and_value(spark):
    messages_df = make_df(
        spark,
        schemas.MESSAGE_FRAME,
        {"msg_key": b"\xfe", "msg_value": b"\xff{"},
        {"msg_value": VALID_MESSAGE},
    )
    assert collect_sorted_rows(
        get_invalid_messages(parse_messages(messages_df)), "msg_key", "msg_value"
    ) == [(b"\xfe", b"\xff{")]


def test_folder_topic_keeps_each_key_in_one_partition_with_increasing_offsets(
    spark, tmp_path
):
    topic = topics.open_topic(spark, str(tmp_path))

    def publish(key: str, *rows: tuple) -> None:
        posts_df = make_df(
            spark,
            schemas.NUMBERED_ARCHIVE,
            *(dict(zip(("id", "row_no", "score"), row)) for row in rows),
        )
        publish_posts(posts_df, "row_no", topic, key=key)

    publish("first", ("a", 90, 2), ("a", 10, 1), ("b", 50, 0))
    publish("nothing")
    publish("second", ("a", 5, 3))
    publish("second", ("a", 5, 3))
    messages = (
        parse_messages(topic.read()).filter("id = 'a'").orderBy("offset_no").collect()
    )
    assert [message.score for message in messages] == [1, 2, 3]
    assert {(message.msg_key, message.partition_no) for message in messages} == {
        (b"a", messages[0].partition_no)
    }


def test_kafka_stream_is_rate_limited_and_reads_options_from_url(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/posts?failOnDataLoss=false"
    )
    with patch.object(SparkSession, "readStream") as mock_reader:
        mock_reader.format.return_value.options.return_value.load.return_value = (
            spark.sql("SELECT 7L AS offset")
        )
        assert collect_sorted_rows(topic.stream(), "offset_no") == [(7,)]
    mock_reader.format.assert_called_once_with("kafka")
    assert mock_reader.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(100_000 * spark.sparkContext.defaultParallelism),
        "failOnDataLoss": "false",
    }


def test_kafka_publish_spreads_hot_key_across_tasks_and_writes_latest_message_last(
    spark,
):
    messages_df = spark.range(300, numPartitions=7).select(
        (F.col("id") % 3).alias("msg_key"),
        (-F.col("id")).alias("msg_value"),
        (-F.col("id")).alias("source_seq"),
    )
    batches, mock_writer = [], MagicMock()

    def capture_write(df):
        batches.append(
            collect_sorted_rows(df.withColumn("task", F.spark_partition_id()))
        )
        return mock_writer

    with patch.object(type(messages_df), "write", property(capture_write)):
        topics.open_topic(spark, "kafka://one:9092/posts").publish(messages_df)
    expected_call = (
        call.format("kafka")
        .options(**{"kafka.bootstrap.servers": "one:9092", "topic": "posts"})
        .save()
    )
    assert mock_writer.mock_calls == expected_call.call_list() * 2
    assert (
        len(batches[0]) == 297
        and len({task for key, _, task in batches[0] if key == 0}) == 7
    )
    assert [(key, value) for key, value, _ in batches[1]] == [(0, 0), (1, -1), (2, -2)]


def test_long_numbers_and_deeply_nested_fields_are_not_rejected(spark):
    json_fields = [f'"score": {"9" * 1001}', f'"extra": {"[" * 1001}{"]" * 1001}']
    rows = (
        {"msg_value": f'{{"document": {{{field}, "id": "a", "title": "t"}}}}'.encode()}
        for field in json_fields
    )
    parsed_df = parse_messages(make_df(spark, schemas.MESSAGE_FRAME, *rows))
    assert (
        collect_sorted_rows(parsed_df, "reason", "id", "title", "score")
        == [(None, "a", "t", None)] * 2
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'6B' AS key, X'76' AS value, 'posts' AS topic, 1 AS partition, 7L AS offset, "
        "timestamp_seconds(60) AS timestamp, 0 AS timestampType"
    )
    assert_rows_equal(
        topics.from_kafka_records(kafka_df), [(1, 7, utc(1970, 1, 1, 0, 1), b"k", b"v")]
    )


def test_search_index_export_writes_documents_keyed_by_id(spark, tmp_path):
    post = {
        "id": "a",
        "created_timestamp": utc(2024, 9, 18, 12, 34, 56),
        "upvote_ratio": float("nan"),
    }
    with patch.object(
        DataFrameWriter, "options", autospec=True, side_effect=DataFrameWriter.options
    ) as options_spy:
        export_to_search_index(
            make_df(spark, schemas.SERVING, post), str(tmp_path), connector="json"
        )
    assert options_spy.call_args_list[0].kwargs == {"es.mapping.id": "id"}
    documents = collect_sorted_rows(spark.read.text(str(tmp_path)))
    assert documents == [
        ('{"id":"a","created_timestamp":"2024-09-18T12:34:56.000+0000"}',)
    ]
