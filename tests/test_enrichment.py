"""Tests for fetching and storing images and for building the training set."""

import pytest

from pictopic import schemas
from pictopic.imaging import stand_ins
from pictopic.operators.feed import normalize_submissions, screen_deliveries
from pictopic.operators.pictures import recognise_text
from pictopic.plans.enrichment import (
    Enricher,
    enrich_posts,
    fetch_assets,
    quarantine_non_images,
)
from pictopic.plans.training_set import build_dataset
from pictopic.sources.archive import Archive
from pictopic.sources.feed import read_submissions
from pictopic.sources.files import read_files
from pictopic.sources.images import ImageStore, UrlFetcher
from pictopic.sources.tables import Table
from tests.helpers import (
    TAXONOMY,
    make_df,
    make_text_png,
    make_submission,
    collect_sorted_rows,
)

LOCAL_FILE_FETCHER = UrlFetcher(schemes=("file",))
ENRICHMENT_STEPS = [recognise_text(stand_ins.recogniser)]


@pytest.fixture
def host(tmp_path):
    """Return a local directory that acts as a fake image host."""
    host_dir = tmp_path / "host"
    host_dir.mkdir()
    (host_dir / "goal.png").write_bytes(make_text_png("goal"))
    (host_dir / "page.png").write_bytes(b"<html>")
    return host_dir


def deliveries(spark, *rows):
    return normalize_submissions(make_df(spark, schemas.SUBMISSION, *rows))


def test_field_missing_from_all_files_becomes_typed_null(spark, tmp_path):
    (tmp_path / "posts.json").write_text(
        '{"id": "007", "subreddit": {}, "author": {"name": "ann"}, "flair": 1}\n'
    )
    normalized_df = normalize_submissions(read_submissions(spark, str(tmp_path)))
    assert normalized_df.select(*schemas.POST.names).schema == schemas.POST
    assert collect_sorted_rows(normalized_df, "id", "subreddit", "author", "score") == [
        ("007", None, "ann", None)
    ]


def test_url_fetcher_records_failures_and_enforces_size_and_scheme_limits(spark, host):
    (host / "two words.png").write_bytes(b"ok")
    urls = [
        f"file://{host}/{name}.png"
        for name in ("two words", "two words", "goal", "gone")
    ]
    urls_df = make_df(
        spark, schemas.POST, *({"url": url} for url in [*urls, "http://[", None])
    )
    responses = {row.url: row for row in LOCAL_FILE_FETCHER.fetch(urls_df).collect()}
    assert len(responses) == 4 and responses[urls[0]].content == b"ok"
    assert "URLError" in responses[urls[3]].error_text
    with pytest.raises(Exception, match="exceeds 10 bytes"):
        UrlFetcher(schemes=("file",), max_bytes=10).fetch(urls_df).collect()
    assert collect_sorted_rows(
        LOCAL_FILE_FETCHER.fetch(urls_df, head=4).dropna(subset="content"), "content"
    ) == [(b"\x89PNG",), (b"ok",)]
    assert "not followed" in UrlFetcher().fetch(urls_df.limit(1)).first().error_text


def test_fetch_assets_stores_large_response_body(spark, host, tmp_path):
    (host / "huge.png").write_bytes(bytes(65 << 20))
    posts_df = deliveries(spark, make_submission(0, "a", f"file://{host}/huge.png"))
    store = ImageStore(spark, tmp_path / "store")
    fetch_assets(
        screen_deliveries(posts_df, TAXONOMY),
        LOCAL_FILE_FETCHER,
        store,
        Table(spark, tmp_path / "attempts"),
    )
    assert collect_sorted_rows(store.read().selectExpr("length(content)")) == [
        (65 << 20,)
    ]


def test_fetch_assets_rerun_retries_only_failures(spark, host, tmp_path):
    file_by_post_id = {"a": "goal", "repost": "goal", "late": "late"}
    posts_df = deliveries(
        spark,
        *(
            make_submission(0, post_id, f"file://{host}/{file}.png")
            for post_id, file in file_by_post_id.items()
        ),
    )
    store = ImageStore(spark, tmp_path / "store")
    attempts = Table(spark, tmp_path / "attempts")
    first_run_df = fetch_assets(
        screen_deliveries(posts_df, TAXONOMY), LOCAL_FILE_FETCHER, store, attempts
    )
    assert collect_sorted_rows(first_run_df, "id", "fetched") == [
        ("a", True),
        ("late", False),
        ("repost", True),
    ]
    (host / "late.png").write_bytes(b"now")
    (host / "goal.png").write_bytes(b"changed")
    second_run_df = fetch_assets(
        screen_deliveries(posts_df, TAXONOMY), LOCAL_FILE_FETCHER, store, attempts
    )
    assert collect_sorted_rows(second_run_df, "id", "fetched") == [("late", True)]
    stored_images = dict(collect_sorted_rows(store.read(), "file_name", "content"))
    assert stored_images == {
        "a.png": make_text_png("goal"),
        "repost.png": make_text_png("goal"),
        "late.png": b"now",
    }


def test_enrich_posts_partitions_by_outcome_and_drops_binary_columns(
    spark, host, tmp_path
):
    names = ["goal", "page", "gone"]
    posts_df = deliveries(
        spark,
        *(
            make_submission(n, name, f"file://{host}/{name}.png")
            for n, name in enumerate(names)
        ),
    )
    store = ImageStore(spark, tmp_path / "store")
    output_df = enrich_posts(
        screen_deliveries(posts_df, TAXONOMY),
        Enricher(LOCAL_FILE_FETCHER, ENRICHMENT_STEPS, store),
        Table(spark, tmp_path / "out"),
    )
    assert collect_sorted_rows(output_df, "id", "ocr_text") == [
        ("goal", "goal"),
        ("gone", None),
        ("page", None),
    ]
    assert (
        len(list(tmp_path.glob("out/*/outcome=*"))) == 3
        and "binary" not in dict(output_df.dtypes).values()
    )
    assert collect_sorted_rows(store.read(), "file_name") == [("goal.png",)]


def test_non_image_files_are_quarantined_with_raw_content(spark, host, tmp_path):
    quarantine_non_images(
        read_files(spark, str(host)), Table(spark, tmp_path / "checked")
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/checked/*/recognised=false")
    assert collect_sorted_rows(quarantined_df, "file_name", "content") == [
        ("page.png", b"<html>")
    ]


def collect(spark, host, output_dir, count, **options):
    """Build a dataset from four sport posts, of which only the oldest is a valid image post."""
    feed_df = deliveries(
        spark,
        make_submission(1, "good", f"file://{host}/goal.png", created_utc=1.0),
        make_submission(2, "page", f"file://{host}/page.png", created_utc=2.0),
        make_submission(
            3, "text", f"file://{host}/goal.png", created_utc=3.0, is_self=True
        ),
        make_submission(
            4, "clip", f"file://{host}/goal.png", created_utc=4.0, is_video=True
        ),
    )
    enricher = Enricher(
        LOCAL_FILE_FETCHER, ENRICHMENT_STEPS, ImageStore(spark, output_dir / "store")
    )
    outputs = Archive(spark, output_dir / "archive"), Table(
        spark, output_dir / "skipped"
    )
    return collect_sorted_rows(
        build_dataset(feed_df, count, TAXONOMY, enricher, *outputs, **options),
        "id",
        "ocr_text",
    )


def test_build_dataset_is_idempotent_and_records_skip_reasons(spark, host, tmp_path):
    assert collect(spark, host, tmp_path, 13) == [("good", "goal")]
    assert collect(spark, host, tmp_path, 13) == []
    skip_reasons = dict(
        collect_sorted_rows(Table(spark, tmp_path / "skipped").read(), "id", "reason")
    )
    assert skip_reasons == {
        "good": "already_archived",
        "page": "not_image",
        "text": "self",
        "clip": "video",
    }
    assert Archive(spark, tmp_path / "archive").read().count() == 1


def test_quota_applies_before_filtering_unless_screen_first_is_set(
    spark, host, tmp_path
):
    with pytest.raises(ValueError, match="at least 4"):
        collect(spark, host, tmp_path, 3)
    assert collect(spark, host, tmp_path, 8) == []
    assert collect(spark, host, tmp_path, 8, screen_first=True) == [("good", "goal")]
