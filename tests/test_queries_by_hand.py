"""Compare queries that cannot be expressed in SQL with a row-by-row reference implementation."""

import hashlib
import json
import math
from collections import defaultdict
from datetime import timedelta

import pytest

from pictopic.queries import (
    archive,
    common_sql,
    feed,
    messages,
    pictures,
    reports,
    serving,
)
from tests import by_hand
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    records,
    run_sql,
    get_sample_dir,
    read_table_rows,
    collect_sorted_rows,
    utc,
)


@pytest.fixture
def n_batches(data_dir):
    """Return the micro-batch count: one for the sample data, three (with restarts in between) for the edge-case data."""
    return 1 if data_dir == get_sample_dir("sf0.001") else 3


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def read_decodable_images(data_dir: str) -> dict[str, bytes]:
    return {
        name: content
        for name, content in by_hand.read_image_files(data_dir).items()
        if by_hand.pixels(content) is not None
    }


def test_decode_images(spark, data_dir):
    expected = []
    for name, content in read_decodable_images(data_dir).items():
        height, width, channels = by_hand.pixels(content).shape
        digest = md5(by_hand.rgb(content).tobytes())
        expected.append(
            (name, width, height, channels, {1: 0, 3: 16, 4: 24}[channels], digest)
        )
    assert_rows_equal(pictures.decode_images(spark, data_dir), expected)


def test_extract_ocr_text(spark, data_dir):
    files = by_hand.read_image_files(data_dir)
    paragraphs_by_file = {
        name: by_hand.paragraphs(content)
        for name, content in files.items()
        if by_hand.is_image(content)
    }
    expected = [
        (name, " ".join(paragraphs), len(paragraphs))
        for name, paragraphs in paragraphs_by_file.items()
    ]
    assert_rows_equal(pictures.extract_ocr_text(spark, data_dir), expected)


def test_caption_images(spark, data_dir):
    expected = [
        (name, by_hand.caption(content))
        for name, content in read_decodable_images(data_dir).items()
    ]
    assert_rows_equal(pictures.caption_images(spark, data_dir), expected)


def test_attach_captions(spark, data_dir):
    files = read_decodable_images(data_dir)
    expected = [
        post
        | {
            "caption_text": by_hand.caption(files[post["img_filename"]]),
            "previous_caption": post["caption_text"],
        }
        for post in read_table_rows(data_dir, "archive_posts")
        if post["img_filename"] in files
    ]
    assert_records_equal(pictures.attach_captions(spark, data_dir), expected)


def test_resize_images(spark, data_dir):
    files = read_decodable_images(data_dir)
    resized = records(pictures.resize_images(spark, data_dir))
    assert sorted(row["file_name"] for row in resized) == sorted(files)
    for row in resized:
        content = files[row["file_name"]]
        red = by_hand.rgb(content)[:, :, 0]
        expected = by_hand.resize_by_area_average(
            red, *by_hand.get_resized_dimensions(content)
        )
        assert (
            (row["height"], row["width"]),
            (row["new_height"], row["new_width"]),
        ) == (red.shape, expected.shape)
        assert (row["corner_red"], row["mean_red"]) == pytest.approx(
            (expected[0, 0], expected.mean()), abs=0.501
        )


def test_compress_to_budget(spark, data_dir):
    expected = []
    for name, content in read_decodable_images(data_dir).items():
        raw = by_hand.rgb(content).tobytes()
        quality = by_hand.select_quality(len(raw))
        compressed = raw[: len(raw) * quality // 100]
        expected.append(
            (
                name,
                quality,
                len(compressed),
                md5(compressed),
                len(compressed) <= 1 << 20,
            )
        )
    assert_rows_equal(pictures.compress_to_budget(spark, data_dir), expected)


def test_stream_join_posts_images(spark, data_dir, n_batches):
    files = read_decodable_images(data_dir)
    modified_times = {
        file["file_name"]: file["modified_at"]
        for file in read_table_rows(data_dir, "image_files")
    }
    expected = [
        post | {"caption_text": by_hand.caption(files[name])}
        for post in by_hand.read_decoded_messages(data_dir, "post_messages")
        if (name := post["img_filename"]) in files
        and abs(modified_times[name] - post["broker_ts"]) <= timedelta(hours=1)
    ]
    assert_records_equal(
        pictures.stream_join_posts_images(spark, data_dir, n_batches), expected
    )


def get_ingested_posts(data_dir: str) -> list[dict]:
    return [
        post
        for post in by_hand.get_latest_per_id(by_hand.deliveries(data_dir))
        if post["outcome"] != "skipped"
    ]


def test_enrich_posts(spark, data_dir):
    assert_records_equal(
        feed.enrich_posts(spark, data_dir), get_ingested_posts(data_dir)
    )


def test_fetch_assets(spark, data_dir):
    stored_files = by_hand.read_image_files(data_dir)
    expected = []
    for post in get_ingested_posts(data_dir):
        if post["url"] is not None and post["img_filename"] not in stored_files:
            body = post["content"]
            fetch_result = (
                (False, None, None, True)
                if body is None
                else (True, len(body), md5(body), False)
            )
            expected.append((post["id"], post["img_filename"], *fetch_result))
    fetched_df = feed.fetch_assets(spark, data_dir)
    assert_rows_equal(
        fetched_df.withColumn("error_text", fetched_df["error_text"].isNotNull()),
        expected,
    )


@pytest.mark.parametrize("count", [38, 500])
def test_build_dataset(spark, data_dir, count):
    def newest_first_key(post: dict) -> tuple:
        created_utc = by_hand.without_non_finite(post)["created_utc"]
        return math.inf if created_utc is None else -created_utc, post["id"]

    posts = sorted(
        by_hand.get_latest_per_id(by_hand.deliveries(data_dir)), key=newest_first_key
    )
    archived_ids = by_hand.read_archived_ids(data_dir)
    candidates = [
        post
        for label in range(4)
        for post in [p for p in posts if p["label"] == label][: math.ceil(count / 4)]
    ]
    expected = [
        post
        for post in candidates
        if post["outcome"] == "enriched" and post["id"] not in archived_ids
    ]
    appended_df = feed.build_dataset(spark, data_dir, count)
    assert_records_equal(appended_df.drop("img_url"), expected)
    assert all(
        url.endswith(name)
        for url, name in collect_sorted_rows(appended_df, "img_url", "img_filename")
    )


def test_ingest_stream(spark, data_dir, n_batches):
    assert_records_equal(
        feed.ingest_stream(spark, data_dir, n_batches), by_hand.published(data_dir)
    )


def test_ingest_inline_stream(spark, data_dir, n_batches):
    expected = [
        post | by_hand.compute_inline_sizes(post["content"])
        for post in by_hand.published(data_dir, inline=True)
    ]
    assert_records_equal(
        feed.ingest_inline_stream(spark, data_dir, n_batches), expected
    )


def test_relay_stream(spark, data_dir, n_batches):
    expected = map(
        by_hand.without_non_finite, by_hand.published(data_dir, use_store=False)
    )
    assert_records_equal(feed.relay_stream(spark, data_dir, n_batches), expected)


def test_feed_to_dashboard(spark, data_dir, n_batches):
    groups = defaultdict(list)
    for post in map(
        by_hand.without_non_finite,
        by_hand.get_latest_per_id(by_hand.published(data_dir)),
    ):
        if post["created_utc"] is not None and abs(post["created_utc"]) < 6e10:
            day = (utc(1970, 1, 1) + timedelta(seconds=int(post["created_utc"]))).date()
            groups[
                day, by_hand.predicted_category(data_dir, by_hand.all_text(post))
            ].append(post)
    expected = []
    for (day, category), posts in groups.items():
        n_correct = sum(by_hand.CATEGORIES[post["label"]] == category for post in posts)
        expected.append(
            (
                day,
                category,
                len(posts),
                n_correct,
                sum(post["score"] or 0 for post in posts),
            )
        )
    assert_rows_equal(feed.feed_to_dashboard(spark, data_dir, n_batches), expected)


def test_check_archive_files(spark, data_dir):
    parsed = {
        file["file_name"]: by_hand.parse_csv(file["content"])
        for file in read_table_rows(data_dir, "archive_files")
    }
    expected = [
        (name, result, None) if isinstance(result, str) else (name, "ok", len(result))
        for name, result in parsed.items()
    ]
    assert {status for _, status, _ in expected} == {"ok", "bad_header", "malformed"}
    assert_rows_equal(archive.check_archive_files(spark, data_dir), expected)


def test_merge_archive_files(spark, data_dir):
    expected = [
        post | {"file_name": None}
        for post in read_table_rows(data_dir, "archive_posts")
    ]
    excluded_ids = by_hand.read_archived_ids(data_dir) | {None}
    for file in read_table_rows(data_dir, "archive_files"):
        if isinstance(
            posts := by_hand.parse_csv(file["content"], any_layout=True), list
        ):
            expected += [
                post | file for post in posts if post["id"] not in excluded_ids
            ]
    assert_records_equal(archive.merge_archive_files(spark, data_dir), expected)


def test_publish_archive(spark, data_dir):
    documents = {
        post["row_no"]: by_hand.build_message_document(post)
        for post in read_table_rows(data_dir, "archive_posts")
    }
    published_df = messages.publish_archive(spark, data_dir)
    expected = [
        document | {"row_no": row_no, "msg_key": document["id"]}
        for row_no, document in documents.items()
    ]
    assert_records_equal(published_df.drop("msg_value"), expected)
    for row_no, value in collect_sorted_rows(published_df, "row_no", "msg_value"):
        assert "\n" not in value and json.loads(value) == {
            "document": documents[row_no]
        }


def test_backfill_inline_posts(spark, data_dir):
    files = read_decodable_images(data_dir)
    expected = []
    for post in sorted(
        read_table_rows(data_dir, "archive_posts"),
        key=lambda row: md5(b"42:%d" % row["row_no"]),
    )[:20]:
        if post["img_filename"] in files:
            expected.append(
                post
                | {"sent": True}
                | by_hand.compute_inline_sizes(files[post["img_filename"]])
            )
        else:
            expected.append(
                post
                | {
                    "sent": False,
                    "new_width": None,
                    "new_height": None,
                    "payload_chars": None,
                }
            )
    assert_records_equal(
        messages.backfill_inline_posts(spark, data_dir, count=20), expected
    )


def get_inline_posts(data_dir: str) -> list[dict]:
    posts = by_hand.read_decoded_messages(data_dir, "inline_messages")
    for post in posts:
        status, content = by_hand.decode_inline_payload(post["image_base64"])
        shape = by_hand.pixels(content).shape if status == "ok" else (None, None, None)
        post.update(zip(("height", "width", "n_channels"), shape), status=status)
        post["n_bytes"] = None if content is None else len(content)
        post["caption_text"] = by_hand.caption(content) if status == "ok" else None
    return posts


def test_decode_inline_images(spark, data_dir):
    assert_records_equal(
        messages.decode_inline_images(spark, data_dir), get_inline_posts(data_dir)
    )


def test_caption_inline_stream(spark, data_dir, n_batches):
    assert_records_equal(
        messages.caption_inline_stream(spark, data_dir, n_batches),
        get_inline_posts(data_dir),
    )


def test_watermarked_timeline_drops_only_late_writes(spark, data_dir, n_batches):
    writes_sql = f"""WITH {common_sql.VALIDATED_WRITES} SELECT id, parsed_timestamp, predicted_category FROM checked_writes
        WHERE verdict = 'accepted' AND parsed_timestamp NOTNULL AND predicted_category IN {common_sql.TOPICS}
        ORDER BY write_seq"""
    on_time_ids = defaultdict(set)
    all_ids = defaultdict(set)
    max_event_time = utc(1, 1, 1)
    for post_id, event_time, category in map(
        dict.values, run_sql(data_dir, writes_sql).to_pylist()
    ):
        event_time = event_time.replace(tzinfo=max_event_time.tzinfo)
        key = event_time.replace(minute=0, second=0, microsecond=0), category
        all_ids[key].add(post_id)
        if max_event_time - event_time <= timedelta(hours=24):
            on_time_ids[key].add(post_id)
        max_event_time = max(max_event_time, event_time)
    rows = collect_sorted_rows(serving.watermarked_timeline(spark, data_dir, n_batches))
    counts = {(hour, category): n_posts for hour, category, n_posts in rows}
    assert len(counts) == len(rows) and counts.keys() <= all_ids.keys()
    assert all(
        len(on_time_ids[key]) <= counts.get(key, 0) <= len(ids)
        for key, ids in all_ids.items()
    )
    assert (counts.keys() == all_ids.keys()) == (n_batches == 1)


def test_approx_score_percentiles(spark, data_dir):
    scores = defaultdict(list)
    for post in read_table_rows(data_dir, "served_posts"):
        if (
            post["score"] is not None
            and post["predicted_category"] in by_hand.CATEGORIES
        ):
            scores[post["predicted_category"]].append(post["score"])
    rows = collect_sorted_rows(reports.approx_score_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (category, len(values)) for category, values in scores.items()
    )
    for category, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, score in enumerate(sorted(scores[category]), 1)
                if score == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_approx_top_terms_returns_most_frequent_terms(spark, data_dir):
    exact_counts = {
        (category, term): n
        for category, term, n in collect_sorted_rows(
            run_sql(data_dir, reports.TERM_DOC_COUNTS_SQL)
        )
    }
    top_terms_df = reports.approx_top_terms(spark, data_dir)
    assert all(
        exact_counts[category, term] == n_posts
        for category, _, term, n_posts in collect_sorted_rows(top_terms_df)
    )
    assert_rows_equal(
        top_terms_df.drop("term"),
        collect_sorted_rows(run_sql(data_dir, reports.TOP_TERMS_SQL).drop(["term"])),
    )


def test_approx_vocabulary_growth(spark, data_dir):
    weekly_sql = f"""WITH {common_sql.SERVED}, {common_sql.POST_TERMS}
        SELECT p.category, CAST(date_trunc('week', p.created_timestamp) AS DATE), count(DISTINCT id), list(term)
        FROM posts p LEFT JOIN post_terms USING (id) WHERE p.created_timestamp NOTNULL GROUP BY 1, 2"""
    cumulative_vocabulary = defaultdict(set)
    estimates = collect_sorted_rows(reports.approx_vocabulary_growth(spark, data_dir))
    for estimate, (category, week, n_posts, terms) in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, weekly_sql)), strict=True
    ):
        vocabulary = set(terms) - {None}
        cumulative_vocabulary[category].update(vocabulary)
        assert estimate[:3] == (category, week, n_posts)
        assert estimate[3:] == pytest.approx(
            (len(vocabulary), len(cumulative_vocabulary[category])), rel=0.05, abs=2
        )
