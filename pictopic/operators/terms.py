"""Tokenization, term counts and word clouds for served posts."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictopic.functions.text import keyword_value, run_lengths, simple_words
from pictopic.functions.times import utc_day, utc_week
from pictopic.operators.relational import collect_small_table, top_k
from pictopic.operators.serving import filter_topic_posts
from pictopic.schemas import TEXT_FIELDS

WORD_CLOUD_SIZE = 25
INDEXED_FIELDS = (*TEXT_FIELDS, "all_text")

# The short English stop list that search engines use by default.
ENGLISH_STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms using a tokenizer and a stop word list. No stemming is applied."""

    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    words: Callable[[Column], Column] = simple_words

    @classmethod
    def from_table(
        cls,
        stop_words_df: DataFrame,
        tokenizer: Callable[[Column], Column] = simple_words,
    ) -> Analyzer:
        """Create an analyzer with the stop words in a table's ``word`` column."""
        return cls(
            tuple(
                sorted(
                    row.word
                    for row in collect_small_table(stop_words_df.select("word"))
                )
            ),
            tokenizer,
        )

    def for_field(self, text_field: str) -> Analyzer:
        """Return the analyzer for a field. Stop words are not removed from titles."""
        return replace(self, stop_words=()) if text_field == "title" else self

    def is_term(self, word: Column) -> Column:
        """Check that a word is not a stop word."""
        return ~word.isin(*self.stop_words)

    def terms(self, text: Column) -> Column:
        """Return the text's terms in order, including duplicates."""
        return F.filter(self.words(text), self.is_term)

    def distinct_terms(self, text: Column) -> Column:
        """Return the text's distinct terms."""
        return F.array_distinct(self.terms(text))

    def contains_any(self, text: Column, terms: Sequence[str]) -> Column:
        """Check whether the text contains any of ``terms``, which must have been produced by this analyzer.

        Most texts contain a common space-delimited term early on, so a regex fast path skips tokenization.
        """
        has_delimited_match = F.lower(text).rlike(
            f" (?:{'|'.join(map(re.escape, terms))}) "
        )
        return has_delimited_match | F.arrays_overlap(
            self.words(text), F.split(F.lit(" ".join(terms)), " ")
        )


def _count_posts_per_term(
    posts_df: DataFrame, analyzer: Analyzer, groups: Sequence[str]
) -> DataFrame:
    # Filter stop words after the explode, since filtering the array would disable whole-stage codegen for the scan.
    words_df = posts_df.select(
        *groups,
        F.explode(F.array_distinct(analyzer.words(F.col("all_text")))).alias("term"),
    )
    return (
        words_df.filter(analyzer.is_term(F.col("term")))
        .groupBy(*groups, "term")
        .agg(F.count("*").alias("n_posts"))
    )


def _unpivot_fields(
    fields: Sequence[str], value_col: str, value_func: Callable[[str], Column]
) -> Column:
    structs = [
        F.struct(F.lit(field).alias("text_field"), value_func(field).alias(value_col))
        for field in fields
    ]
    return F.inline(F.array(*structs))


def term_doc_counts(posts_df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the posts that contain each term (document frequency), per topic."""
    return _count_posts_per_term(filter_topic_posts(posts_df), analyzer, ["category"])


def rank_terms(
    counts: DataFrame, groups: Sequence[str] = ("category",), k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top ``k`` terms per group by post count, breaking ties by term."""
    ranked_df = top_k(counts, groups, [F.desc("n_posts"), F.asc("term")], k)
    return ranked_df.select(*groups, "rank_no", *counts.drop(*groups).columns)


def top_terms(
    posts_df: DataFrame, analyzer: Analyzer, k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top ``k`` terms for each topic's word cloud."""
    return rank_terms(term_doc_counts(posts_df, analyzer), k=k)


def other_terms_bucket(
    posts_df: DataFrame, top_terms_df: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count each topic's posts that contain none of its terms in ``top_terms_df``, the output of ``top_terms``.

    A post can contain many terms, so this cannot be derived from the term counts and needs a
    second pass. The top terms are inlined as literals, so that pass does not shuffle the posts.
    """
    terms_by_category: dict[str, list[str]] = {}
    for category, term in collect_small_table(top_terms_df.select("category", "term")):
        terms_by_category.setdefault(category, []).append(term)
    text, category = F.col("all_text"), F.col("category")
    topic_matches = [
        F.when(category == name, analyzer.contains_any(text, terms))
        for name, terms in terms_by_category.items()
    ]
    has_top_term = F.coalesce(*topic_matches, F.lit(False))
    n_posts = F.count("*")
    return (
        filter_topic_posts(posts_df)
        .groupBy("category")
        .agg(
            n_posts.alias("n_posts"),
            (n_posts - F.count_if(has_top_term)).alias("n_other"),
        )
    )


def top_terms_by_field(
    posts_df: DataFrame, analyzer: Analyzer, k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top ``k`` terms per topic for each of the four text fields, in a single scan."""
    field_terms = _unpivot_fields(
        TEXT_FIELDS,
        "terms",
        lambda field: analyzer.for_field(field).distinct_terms(F.col(field)),
    )
    terms_df = (
        filter_topic_posts(posts_df)
        .select("category", field_terms)
        .withColumn("term", F.explode("terms"))
    )
    counts_df = terms_df.groupBy("category", "text_field", "term").agg(
        F.count("*").alias("n_posts")
    )
    return rank_terms(counts_df, ["category", "text_field"], k)


def get_weekly_topic_posts(posts_df: DataFrame) -> DataFrame:
    """Return the timestamped posts of the four topics, with the Monday of their week as ``week_start``."""
    dated_df = filter_topic_posts(posts_df).filter(
        F.col("created_timestamp").isNotNull()
    )
    return dated_df.withColumn("week_start", utc_week(F.col("created_timestamp")))


def weekly_top_terms(
    posts_df: DataFrame, analyzer: Analyzer, k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top ``k`` terms per week and topic, with each term's previous-week count, in a single scan."""
    counts_df = _count_posts_per_term(
        get_weekly_topic_posts(posts_df), analyzer, ["week_start", "category"]
    )
    prev_week_window = (
        Window.partitionBy("category", "term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    week_over_week_df = counts_df.withColumn(
        "n_posts_before", F.coalesce(F.sum("n_posts").over(prev_week_window), F.lit(0))
    )
    return rank_terms(week_over_week_df, ["week_start", "category"], k)


def term_drilldown(posts_df: DataFrame, analyzer: Analyzer, term: str) -> DataFrame:
    """Return the count and share of posts containing ``term`` for each day and topic in which it occurs."""
    dated_df = filter_topic_posts(posts_df).filter(
        F.col("created_timestamp").isNotNull()
    )
    text = F.col("all_text")
    # The cheap substring check short-circuits tokenization for most posts.
    has_term = F.lower(text).contains(term) & F.array_contains(
        analyzer.terms(text), term
    )
    return (
        dated_df.groupBy(
            utc_day(F.col("created_timestamp")).alias("created_day"), "category"
        )
        .agg(F.count_if(has_term).alias("n_matching"), F.count("*").alias("n_posts"))
        .filter(F.col("n_matching") > 0)
        .withColumn("share", F.col("n_matching") / F.col("n_posts"))
    )


def index_terms(posts_df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute term frequencies per post and text field. Terms are counted within each row, without a shuffle."""
    field_terms = _unpivot_fields(
        INDEXED_FIELDS,
        "terms",
        lambda field: F.sort_array(analyzer.for_field(field).terms(F.col(field))),
    )
    return posts_df.select("id", field_terms).select(
        "id", "text_field", F.inline(run_lengths(F.col("terms")))
    )


def keyword_value_counts(posts_df: DataFrame) -> DataFrame:
    """Count posts per exact value of each text field, for values within the keyword length limit."""
    keywords_df = posts_df.select(
        _unpivot_fields(
            INDEXED_FIELDS, "keyword", lambda field: keyword_value(F.col(field))
        )
    )
    return (
        keywords_df.dropna()
        .groupBy("text_field", "keyword")
        .agg(F.count("*").alias("n_posts"))
    )
