"""Check physical plans for shuffle counts, predicate pushdown and column pruning so that queries scale."""

import re

import pytest

from pictopic.cli import QUERIES
from tests.helpers import get_physical_plan, get_sample_dir

# Expected shuffle count for each single-plan query. All of these queries run entirely in the JVM.
EXPECTED_SHUFFLES = {
    "filter_served_posts": 0,
    "label_archive": 0,
    "tokenize_posts": 0,
    "classify_archive": 0,
    "train_serve_skew": 0,
    "check_archive_files": 0,
    "segment_unicode_words": 0,
    "decode_messages": 1,
    "screen_submissions": 1,
    "evaluate_saved_model": 1,
    "category_timeline": 1,
    "confusion_matrix": 1,
    "other_terms_bucket": 1,
    "term_drilldown": 1,
    "top_terms": 2,
    "top_terms_by_field": 2,
    "top_model_tokens": 2,
    "newest_per_class": 2,
}


def get_query_plan(spark, name: str) -> str:
    return get_physical_plan(QUERIES[name](spark, get_sample_dir("sf0.001")))


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(spark, name):
    operators = extract_operators(get_query_plan(spark, name))
    assert operators.count("Exchange") == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize(
    "name",
    ["decode_images", "extract_ocr_text", "caption_images", "compress_to_budget"],
)
def test_images_are_processed_in_one_pass_without_shuffle(spark, name):
    operators = extract_operators(get_query_plan(spark, name))
    assert operators.count("MapInArrow") == 1 and "Exchange" not in operators


def test_filters_are_pushed_down(spark):
    assert re.search(
        r"PushedFilters: .*EqualTo\(predicted_category,pol\)",
        get_query_plan(spark, "filter_served_posts"),
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(created_timestamp",
        get_query_plan(spark, "filled_timeline"),
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("top_terms", "title"),
        ("missing_assets", "content"),
        ("newest_per_class", "selftext"),
    ],
)
def test_unused_columns_are_pruned(spark, name, unread):
    assert unread not in " ".join(
        re.findall("ReadSchema: .*", get_query_plan(spark, name))
    )
