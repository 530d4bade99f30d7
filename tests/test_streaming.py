"""Tests that streams restarted after a mid-batch failure neither lose nor duplicate rows."""

import os
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from pictopic import schemas
from pictopic.imaging import stand_ins
from pictopic.learning.scoring import TopicModel
from pictopic.operators.messages import parse_messages
from pictopic.operators.pictures import caption, encode_inline, recognise_text
from pictopic.plans.enrichment import Enricher
from pictopic.plans.serving import apply_writes, rescore_served_posts
from pictopic.session import clone_session
from pictopic.sources import filesystem
from pictopic.sources.archive import Archive
from pictopic.sources.images import ImageStore, RecordedFetcher
from pictopic.sources.segments import SegmentLog
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import CounterTable, Table
from pictopic.sources.topics import FolderTopic
from pictopic.streaming import live_reports, replay
from pictopic.streaming.consumers import Classifier, ScoringLog, classify_posts
from pictopic.streaming.ingest import Ingest
from pictopic.streaming.pictures import join_posts_with_images
from pictopic.streaming.runner import (
    start_parquet_sink,
    start_foreach_batch,
    start_console_sink,
)
from pictopic.streaming.system import StreamingPipeline
from tests.helpers import (
    TAXONOMY,
    make_df,
    make_text_png,
    make_submission,
    collect_sorted_rows,
    utc,
)

FEED = [
    make_submission(1, "a", "h/first.png"),
    make_submission(2, "page", "h/page.png"),
    make_submission(3, "text", "h/first.png", is_self=True),
]
LATER_FEED = [
    FEED[0],
    make_submission(4, "a", "h/edited.png"),
    make_submission(5, "b", "h/first.png"),
]


class FileStreamHarness:
    """Writes rows to an input directory and runs a streaming job against it."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def deliver(self, *rows):
        make_df(self.spark, self.schema, *rows).write.mode("append").parquet(
            str(self.folder / "inbox")
        )
        return self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "inbox")
        )

    def run(self, job, *rows):
        query = job.start(self.deliver(*rows), self.folder / "checkpoint")
        query.awaitTermination()
        return query

    def run_with_crash(self, job, failing_table, *rows, after_writing=False):
        """Inject a failure when the batch writes to `failing_table`, then restart the job."""
        original_write = SegmentLog.write

        def failing_write(table, *args, **kwargs):
            if not table.path.endswith(failing_table):
                return original_write(table, *args, **kwargs)
            if after_writing:
                original_write(table, *args, **kwargs)
            raise OSError("storage is down")

        with patch.object(SegmentLog, "write", failing_write), pytest.raises(
            StreamingQueryException, match="storage is down"
        ):
            self.run(job, *rows)
        self.run(job)


@pytest.fixture
def model(spark):
    return TopicModel.from_table(make_df(spark, schemas.MODEL_WEIGHT))


def make_ingest_job(spark, folder, saving=True, inline=False):
    bodies = {
        "h/first.png": make_text_png("first"),
        "h/edited.png": make_text_png("edited"),
        "h/page.png": b"<html>",
    }
    responses = [
        {"url": url, "http_status": 200, "content": body}
        for url, body in bodies.items()
    ]
    make_df(spark, schemas.RECORDED_RESPONSE, *responses).write.parquet(
        str(folder / "responses")
    )
    second_step = (
        encode_inline(stand_ins.encoder) if inline else caption(stand_ins.captioner)
    )
    steps = [recognise_text(stand_ins.recogniser), second_step]
    store = ImageStore(spark, folder / "store") if saving else None
    enricher = Enricher(RecordedFetcher(spark, folder / "responses"), steps, store)
    topic = FolderTopic(spark, folder / "topic")
    journal = Table(spark, folder / "journal")
    return Ingest(
        TAXONOMY,
        enricher,
        topic,
        journal,
        Archive(spark, folder / "archive") if saving else None,
        inline,
    )


def make_message(offset: int, post_id: str, **overrides) -> dict:
    value = f'{{"document": {{"id": "{post_id}", "score": {offset}, "img_filename": "{post_id}"}}}}'
    return {
        "partition_no": 0,
        "offset_no": offset,
        "msg_value": value.encode(),
        **overrides,
    }


def write(write_seq: int, post_id: str | None, category: str, hour: int = 0) -> dict:
    created_ms = str(hour * 3_600_000)
    return {
        "write_seq": write_seq,
        "id": post_id,
        "predicted_category": category,
        "created_timestamp": created_ms,
    }


@pytest.mark.parametrize("failing_table", ["store", "journal", "archive", "topic"])
def test_ingest_recovers_from_write_failure(spark, tmp_path, failing_table):
    job = make_ingest_job(spark, tmp_path)
    harness = FileStreamHarness(spark, tmp_path, schemas.SUBMISSION)
    harness.run_with_crash(job, failing_table, *FEED)
    harness.run(job, *LATER_FEED)
    published = collect_sorted_rows(
        parse_messages(job.topic.read()), "source_seq", "msg_key", "ocr_text"
    )
    assert published == [(1, b"a", "first"), (4, b"a", "edited"), (5, b"b", "first")]
    assert collect_sorted_rows(job.archive.read(), "id", "ocr_text") == [
        ("a", "first"),
        ("b", "first"),
    ]
    stored = collect_sorted_rows(job.enricher.store.read(), "file_name", "source_url")
    assert stored == [("a.png", "h/first.png"), ("b.png", "h/first.png")]
    skipped_df = job.journal.read().filter("outcome != 'enriched'")
    assert collect_sorted_rows(skipped_df, "id", "outcome") == [
        ("page", "not_image"),
        ("text", "self"),
    ]


def test_ingest_recovers_from_worker_crashes_and_lost_cached_blocks(spark, tmp_path):
    def crashing_recogniser(**kwargs):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return stand_ins.recogniser(**kwargs)

    def evict_blocks_and_fetch(links, head):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd.id(), True
            )
        return base_job.enricher.fetcher.fetch(links, head)

    base_job = make_ingest_job(spark, tmp_path)
    fetcher = SimpleNamespace(fetch=evict_blocks_and_fetch)
    steps = base_job.enricher.steps
    job = replace(
        base_job,
        enricher=Enricher(
            fetcher,
            [recognise_text(crashing_recogniser), steps[1]],
            base_job.enricher.store,
        ),
    )
    FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).run(job, *FEED, *LATER_FEED)
    published = collect_sorted_rows(
        parse_messages(job.topic.read()), "source_seq", "ocr_text"
    )
    assert published == [(1, "first"), (4, "edited"), (5, "first")]
    assert collect_sorted_rows(job.archive.read(), "id", "ocr_text") == [
        ("a", "first"),
        ("b", "first"),
    ]
    assert job.journal.read().count() == 5


def test_ingest_without_saving_writes_no_archive_or_images(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path, saving=False)
    FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).run(job, *FEED)
    assert (
        job.topic.read().count() == 1
        and "binary" not in dict(job.journal.read().dtypes).values()
    )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "responses",
        "inbox",
        "checkpoint",
        "journal",
        "topic",
    }


def test_ingest_skips_submissions_with_null_id_or_feed_seq(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path)
    invalid_rows = [
        make_submission(1, None, "h/first.png"),
        make_submission(None, "a", "h/first.png"),
    ]
    FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).run(job, *invalid_rows)
    assert collect_sorted_rows(job.journal.read(), "outcome") == [("unidentified",)] * 2
    assert job.topic.read().isEmpty() and job.archive.read().isEmpty()


def test_inline_messages_contain_base64_image_instead_of_caption(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path, inline=True)
    FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).run(job, *FEED)
    value = job.topic.read().first().msg_value
    assert b'"image_base64":"ZgAA' in value and b"caption_text" not in value
    assert collect_sorted_rows(job.archive.read(), "id", "caption_text") == [
        ("a", None)
    ]
    assert "image_base64" not in job.journal.read().columns


def test_shared_image_payload_is_materialised_once_in_scratch_tables(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path, inline=True)
    payload_counts = []

    def record_payload_count(df):
        payload_counts.append(
            df.dropna(subset="image_base64").count()
            if "image_base64" in df.columns
            else 0
        )
        return df

    @contextmanager
    def spy_scratch_tables(session):
        with filesystem.scratch_tables(session) as materialise:
            yield lambda df: record_payload_count(materialise(df))

    with patch("pictopic.streaming.ingest.scratch_tables", spy_scratch_tables):
        job.process(
            make_df(
                spark,
                schemas.SUBMISSION,
                *(make_submission(n, "a", "h/first.png") for n in range(30)),
            ),
            "batch",
        )
    values = [row.msg_value for row in job.topic.read().collect()]
    assert (
        sum(payload_counts) == 1
        and len(values) == 30
        and all(b'"image_base64":"ZgAA' in value for value in values)
    )


@pytest.mark.parametrize("failing_table", ["quarantine", "serving"])
def test_classifier_recovers_and_ignores_stale_messages(
    spark, tmp_path, model, failing_table
):
    index = {}
    serving = ServingTable(
        spark,
        tmp_path / "serving",
        mirror=lambda df: index.update(collect_sorted_rows(df, "id", "score")),
    )
    job = Classifier(Table(spark, tmp_path / "quarantine"), model, TAXONOMY, serving)
    harness = FileStreamHarness(spark, tmp_path, schemas.MESSAGE_FRAME)
    malformed = make_message(3, "x", msg_value=b"{")
    harness.run_with_crash(
        job, failing_table, make_message(1, "a"), make_message(5, "b"), malformed
    )
    harness.run(job, make_message(6, "a"), make_message(2, "b"), malformed)
    assert collect_sorted_rows(serving.read(), "id", "score") == [("a", 6), ("b", 5)]
    assert collect_sorted_rows(job.quarantine.read(), "offset_no", "reason") == [
        (3, "malformed")
    ]
    assert index == {"a": 6, "b": 5}


def test_correction_overrides_messages_and_all_writers_update_mirror(
    spark, tmp_path, model
):
    index, columns = {}, ("id", "predicted_category")
    serving = ServingTable(
        spark,
        tmp_path / "serving",
        mirror=lambda df: index.update(collect_sorted_rows(df, *columns)),
    )
    job = Classifier(Table(spark, tmp_path / "quarantine"), model, TAXONOMY, serving)
    job.process(make_df(spark, schemas.MESSAGE_FRAME, make_message(50, "a")), "batch")
    for correction, action in [
        (write(2, "a", "pol"), "replaced"),
        (write(1, "a", "ent"), "kept"),
    ]:
        merged_df = apply_writes(
            make_df(spark, schemas.SERVING_WRITE, correction),
            serving,
            Table(spark, tmp_path / "bad"),
        )
        assert collect_sorted_rows(merged_df, *columns, "merge_action") == [
            ("a", "pol", action)
        ] and index == {"a": "pol"}
    rescore_served_posts(serving, model)
    assert (
        index == dict(collect_sorted_rows(serving.read(), *columns)) == {"a": "sport"}
    )


def test_batch_lists_each_table_directory_once(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path)
    job.process(make_df(spark, schemas.SUBMISSION, *FEED), "first")
    with patch.object(
        filesystem, "visible_names", wraps=filesystem.visible_names
    ) as listing_spy:
        job.process(make_df(spark, schemas.SUBMISSION, *LATER_FEED), "second")
    listing_counts = Counter(
        os.path.basename(call.args[1]) for call in listing_spy.call_args_list
    )
    assert [
        listing_counts[name] for name in ("journal", "archive", "topic", "store")
    ] == [1] * 4


@pytest.mark.parametrize("failing_table", ["quarantine", "log"])
def test_scoring_log_recovers_and_ignores_redelivery(
    spark, tmp_path, model, failing_table
):
    job = ScoringLog(
        Table(spark, tmp_path / "quarantine"), model, 1, Table(spark, tmp_path / "log")
    )
    harness = FileStreamHarness(spark, tmp_path, schemas.MESSAGE_FRAME)
    harness.run_with_crash(
        job, failing_table, make_message(1, "a"), make_message(1, "a")
    )
    resumed_query = harness.run(job, make_message(1, "a"), make_message(2, "a"))
    assert collect_sorted_rows(job.log.read(), "offset_no") == [(1,), (2,)]
    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 2


@pytest.mark.parametrize("failing_table", ["quarantine", "figures", "serving"])
def test_live_dashboard_does_not_double_count_after_restart(
    spark, tmp_path, monkeypatch, failing_table
):
    monkeypatch.setattr(live_reports, "MAX_PENDING_DIFFERENCES", 2)
    shares = live_reports.SHARES
    job = live_reports.LiveDashboard(
        ServingTable(spark, tmp_path / "serving"), [shares], tmp_path / "dashboard"
    )
    harness = FileStreamHarness(spark, tmp_path, schemas.SERVING_WRITE)
    harness.run(job, write(1, "a", "pol"), write(5, "b", "ent"))
    assert collect_sorted_rows(job.figures(shares).read()) == [
        ("ent", 1, 0.5),
        ("pol", 1, 0.5),
    ]
    harness.run_with_crash(
        job,
        failing_table,
        write(6, "a", "ent"),
        write(2, "b", "oth"),
        write(7, None, "oth"),
    )
    assert collect_sorted_rows(job.figures(shares).read()) == [("ent", 2, 1.0)]
    assert len(job.counts(shares).current()) <= 2


@pytest.mark.parametrize("crash", ["before writing", "after writing"])
def test_watermarked_timeline_recovers_and_evicts_expired_state(spark, tmp_path, crash):
    counts = CounterTable(
        spark, tmp_path / "counts", live_reports.HOURLY_COUNT, live_reports.HOURLY_KEYS
    )
    job = live_reports.WatermarkedTimeline(counts)
    harness = FileStreamHarness(spark, tmp_path, schemas.SERVING_WRITE)
    first_batch = (
        write(1, "a", "pol", 0),
        write(2, "b", "pol", 76),
        write(3, "c", "pol", 100),
    )
    harness.run_with_crash(
        job, "counts", *first_batch, after_writing=crash == "after writing"
    )
    query = harness.run(
        job,
        write(4, "late", "pol", 0),
        write(5, "b", "pol", 76),
        write(6, "just in time", "pol", 76),
    )
    assert [n_posts for _, _, n_posts in collect_sorted_rows(counts.read())] == [
        1,
        2,
        1,
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [3]


def test_stream_stream_join_handles_either_arrival_order_and_evicts_old_state(
    spark, tmp_path
):
    posts = FileStreamHarness(spark, tmp_path / "a", schemas.MESSAGE_FRAME)
    files = FileStreamHarness(spark, tmp_path / "b", schemas.IMAGE_FILE)
    for offset, (post_id, file_name, hours) in enumerate(
        [("a", "b", 0), ("b", "a", 1), ("a", "c", 48)]
    ):
        event_time = utc(2024, 8, 1) + timedelta(hours=hours)
        messages_df = posts.deliver(make_message(offset, post_id, broker_ts=event_time))
        images_df = files.deliver(
            {
                "file_name": file_name,
                "modified_at": event_time,
                "content": make_text_png("x"),
            }
        )
        joined_df = join_posts_with_images(
            messages_df, images_df, stand_ins.captioner, salts=2
        )
        query = start_parquet_sink(
            joined_df, tmp_path / "paired", tmp_path / "checkpoint"
        )
        query.awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "paired")), "offset_no", "id"
    ) == [(0, "a"), (1, "b")]
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 3]


def test_pipeline_stops_all_queries_when_one_fails(spark, tmp_path, model):
    def fail_on_first_post(df):
        if not df.isEmpty():
            raise OSError("index is down")

    serving = ServingTable(spark, tmp_path / "serving", mirror=fail_on_first_post)
    classifier = Classifier(
        Table(spark, tmp_path / "quarantine"), model, TAXONOMY, serving
    )
    feed_df = FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).deliver(*FEED)
    with pytest.raises(StreamingQueryException, match="index is down"):
        StreamingPipeline(make_ingest_job(spark, tmp_path), classifier).run(
            feed_df, tmp_path / "checkpoint", "1 second"
        )
    assert (
        collect_sorted_rows(serving.read(), "id", "ocr_text") == [("a", "first")]
        and not spark.streams.active
    )


@pytest.mark.parametrize("n_batches", [3, 6])
def test_replay_emits_all_rows_in_ordered_batches(
    spark, tmp_path, monkeypatch, n_batches
):
    spark.range(1000 * n_batches).repartition(4).write.parquet(str(tmp_path / "log"))
    small_partition_session = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    )
    source = replay.ParquetReplaySource(
        small_partition_session,
        str(tmp_path / "log"),
        schemas.struct(id=schemas.LONG),
        "id",
    )
    monkeypatch.setattr(replay, "ROWS_PER_BATCH", 1000)
    batches = []

    def record_batch(batch_df, _key):
        batches.append(sorted(row.id for row in batch_df.collect()))

    replay.replay(
        lambda stream, checkpoint: start_foreach_batch(
            stream, record_batch, checkpoint
        ),
        [source],
        tmp_path / "replay",
    )
    assert sum(batches, []) == list(range(1000 * n_batches))
    assert [len(batch) for batch in batches] == [1000] * n_batches
    assert (
        len(list(tmp_path.glob("replay/log-0/inbox/1/*.parquet"))) > 1
    ), "a slice must not pass through one task"


def test_replay_batch_boundaries_are_independent_of_file_layout(spark, tmp_path):
    for n_files in (1, 7):
        spark.range(30_000).selectExpr("id * id AS id").repartition(
            n_files
        ).write.parquet(f"{tmp_path}/{n_files}")
    sources = (
        replay.ParquetReplaySource(
            spark, f"{tmp_path}/{n}", schemas.struct(id=schemas.LONG), "id"
        )
        for n in (1, 7)
    )
    single_file_bounds, multi_file_bounds = (
        source.even_cuts(replay.MIN_BATCHES) for source in sources
    )
    assert (
        single_file_bounds == multi_file_bounds == [pytest.approx(15_000**2, rel=0.001)]
    )


def test_classify_posts_supports_streaming_to_parquet_sink(spark, tmp_path, model):
    harness = FileStreamHarness(spark, tmp_path, schemas.MESSAGE_FRAME)
    for offset in (1, 2):
        scored_df = classify_posts(
            parse_messages(harness.deliver(make_message(offset, "a"))), model, TAXONOMY
        )
        start_parquet_sink(
            scored_df, tmp_path / "log", tmp_path / "checkpoint"
        ).awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "log"))
    assert collect_sorted_rows(output_df, "offset_no", "predicted_category") == [
        (1, "sport"),
        (2, "sport"),
    ]


def test_console_sink_prints_first_rows_of_batch(spark, tmp_path, capsys):
    stream_df = FileStreamHarness(spark, tmp_path, schemas.SUBMISSION).deliver(*FEED)
    start_console_sink(stream_df, tmp_path / "checkpoint", n_rows=2).awaitTermination()
    stdout = capsys.readouterr().out
    assert "feed_seq" in stdout and stdout.count(".png") == 2
