"""Tests for serving table maintenance and report edge cases."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
import regex
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.times import DAY
from pictopic.operators import sketches, terms, timelines
from pictopic.operators.serving import TimeRange, validate_writes
from pictopic.plans import serving as plans
from pictopic.plans.dashboard import build_dashboard_figures
from pictopic.queries.dataset import Dataset
from pictopic.queries.reports import top_unicode_terms
from pictopic.queries.serving import segment_unicode_words
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table
from pictopic.taxonomy import CATEGORIES
from tests.helpers import (
    assert_rows_equal,
    make_df,
    read_table_rows,
    collect_sorted_rows,
    utc,
)

ENGLISH_ANALYZER = terms.Analyzer()


def served(spark, *rows):
    posts = [
        {"id": str(i), "predicted_category": "pol"} | row for i, row in enumerate(rows)
    ]
    return make_df(spark, schemas.SERVING, *posts)


def test_other_terms_bucket_is_not_total_minus_top_term_counts(spark):
    posts_df = served(
        spark,
        *(
            {"all_text": text}
            for text in ("goal goal vote", "Goal cat", "goal", "the cat", None)
        ),
    )
    top_terms_df = terms.top_terms(posts_df, ENGLISH_ANALYZER, k=1)
    assert collect_sorted_rows(top_terms_df) == [("pol", 1, "goal", 3)]
    assert collect_sorted_rows(
        terms.other_terms_bucket(posts_df, top_terms_df, ENGLISH_ANALYZER)
    ) == [("pol", 5, 2)]
    assert collect_sorted_rows(
        terms.other_terms_bucket(
            posts_df, terms.top_terms(posts_df, ENGLISH_ANALYZER, k=2), ENGLISH_ANALYZER
        )
    ) == [("pol", 5, 1)]


@pytest.mark.parametrize(
    "span, width",
    [(0, 1), (100, 1), (100.001, 5), (100 * DAY, DAY), (1e6 * DAY, 365 * DAY)],
)
def test_choose_bucket_width(span, width):
    assert timelines.choose_bucket_width(span) == width


def test_filled_timeline_includes_empty_buckets_and_clips_to_time_range(spark):
    start = utc(1969, 12, 31, 22, 30)
    posts_df = served(
        spark,
        *(
            {"created_timestamp": start + timedelta(minutes=m)}
            for m in (-1, 0, 149, 150)
        ),
        {},
    )
    timeline_df = timelines.filled_timeline(
        posts_df, TimeRange(start, utc(1970, 1, 1, 1))
    )
    assert [
        n for _, n in collect_sorted_rows(timeline_df, "bucket_start", "n_pol")
    ] == [1, None, 1]


@pytest.mark.parametrize(
    "start, end", [(datetime(2024, 1, 1), None), (utc(2024, 1, 2), utc(2024, 1, 2))]
)
def test_time_range_rejects_naive_datetimes_and_empty_ranges(start, end):
    with pytest.raises(ValueError):
        TimeRange(start, end)


def test_time_range_filters_every_dashboard_panel(spark):
    in_range_post = {"created_timestamp": utc(2024, 1, 2), "all_text": "goal"}
    posts_df = served(
        spark,
        in_range_post,
        {"created_timestamp": utc(2024, 1, 1), "all_text": "old"},
        {"all_text": "undated"},
    )
    figures_df = build_dashboard_figures(
        posts_df, ENGLISH_ANALYZER, TimeRange(start=utc(2024, 1, 2))
    ).filter("n_posts > 0")
    assert collect_sorted_rows(figures_df) == [
        ("share", "pol", "", 1, 1.0),
        ("terms", "pol", "goal", 1, None),
        ("timeline", "pol", "2024-01-02T00:00:00Z", 1, None),
    ]


@pytest.mark.parametrize("counters", [3072, 48])
def test_approx_top_terms_stays_within_error_bound_when_vocabulary_exceeds_sketch_size(
    spark, counters
):
    row_id = F.col("id")
    words = [F.when(row_id % step == 0, F.lit(f"every{step}")) for step in range(2, 40)]
    text = F.when(
        row_id % 41 > 10, F.concat_ws(" ", *words, F.concat(F.lit("rare"), row_id))
    )
    posts_df = spark.range(40_000, numPartitions=20).withColumns(
        {"predicted_category": F.lit("pol"), "all_text": text}
    )
    exact_counts = dict(
        collect_sorted_rows(
            terms.term_doc_counts(posts_df, ENGLISH_ANALYZER), "term", "n_posts"
        )
    )
    approx_counts = dict(
        collect_sorted_rows(
            sketches.approx_top_terms(posts_df, ENGLISH_ANALYZER, counters=counters),
            "term",
            "n_posts",
        )
    )
    assert len(approx_counts) == 25 and all(
        abs(n_posts - exact_counts[term]) <= 400
        for term, n_posts in approx_counts.items()
    )
    assert (
        max(n for term, n in exact_counts.items() if term not in approx_counts)
        <= min(exact_counts[term] for term in approx_counts) + 800
    )


def test_unicode_terms_match_reference_tokenizer(spark, odd_dir):
    stop_words = {row["word"] for row in read_table_rows(odd_dir, "stop_words")}
    expected_index = []
    doc_counts = defaultdict(Counter)
    for post in read_table_rows(odd_dir, "served_posts"):
        for field in terms.INDEXED_FIELDS:
            segments = regex.split(r"(?V1w)\b", (post[field] or "").lower())
            words = [
                word
                for word in segments
                if regex.search(r"[\p{L}\p{N}\p{Extended_Pictographic}]", word)
            ]
            tokens = [
                word[offset : offset + 255]
                for word in words
                for offset in range(0, len(word), 255)
            ]
            indexed_terms = (
                set(tokens) if field == "title" else set(tokens) - stop_words
            )
            expected_index += [
                (post["id"], field, term, tokens.count(term)) for term in indexed_terms
            ]
            doc_counts[post["predicted_category"]].update(
                indexed_terms if field == "all_text" else ()
            )
    assert_rows_equal(segment_unicode_words(spark, odd_dir), expected_index)
    ranked = {
        category: sorted(
            doc_counts[category].items(), key=lambda item: (-item[1], item[0])
        )
        for category in CATEGORIES
    }
    expected = [
        (category, rank, *item)
        for category in CATEGORIES
        for rank, item in enumerate(ranked[category][:25], 1)
    ]
    assert_rows_equal(top_unicode_terms(spark, odd_dir), expected)


def test_validate_writes_rejects_wrong_column_type(spark):
    with pytest.raises(TypeError, match="score:int"):
        validate_writes(
            make_df(spark, schemas.struct(schemas.SERVING_WRITE, score=schemas.STRING))
        )


def test_apply_writes_is_idempotent_and_rebuild_overwrites_table(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    quarantine = Table(spark, tmp_path / "quarantine")
    table = ServingTable(spark, tmp_path / "serving", dataset.path("served_posts"))
    writes_df = dataset.table("serving_writes")
    plans.apply_writes(writes_df, table, quarantine)
    posts = collect_sorted_rows(table.read())
    rejects = collect_sorted_rows(quarantine.read(), "write_seq", "reason")
    plans.apply_writes(writes_df.filter("write_seq < 200"), table, quarantine)
    assert_rows_equal(table.read(), posts)
    plans.rebuild_serving_table(writes_df.filter("id = 'pinned'"), table, quarantine)
    assert_rows_equal(table.read(), [post for post in posts if post[0] == "pinned"])
    assert collect_sorted_rows(quarantine.read(), "write_seq", "reason") == rejects
    assert len(dict(rejects)) == len(rejects) and set(dict(rejects).values()) == {
        "no_id",
        "bad_time",
    }


def test_rescoring_updates_only_category_and_is_idempotent(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    table = ServingTable(spark, tmp_path / "serving", dataset.path("served_posts"))
    plans.apply_writes(
        dataset.table("serving_writes"), table, Table(spark, tmp_path / "quarantine")
    )
    rows_without_category = collect_sorted_rows(table.read().drop("predicted_category"))
    predictions_df = plans.rescore_served_posts(table, dataset.model())
    assert collect_sorted_rows(
        table.read(), "id", "predicted_category"
    ) == collect_sorted_rows(predictions_df, "id", "predicted_category")
    assert_rows_equal(table.read().drop("predicted_category"), rows_without_category)
    assert (
        plans.rescore_served_posts(table, dataset.model()).filter("changed").isEmpty()
    )
