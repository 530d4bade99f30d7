"""Detect license phrases and notices by diagonal voting. Runs entirely in the JVM.

Each word k-gram of a document is joined on its hash to the k-grams of the templates. A match votes for the
diagonal ``position - place`` (document position minus template position), where that template would start.
An inserted or deleted word shifts the diagonal, so neighbouring diagonals are merged into a span, which is
then verified against the actual words. Only matches are shuffled, never the texts.

A word is a sequence of digits, ASCII letters and non-ASCII characters. Only A to Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.llm.frames import lookup_join
from pictopic.llm.license_templates import TEMPLATES, LicenseTemplate

# Limit the total template size to keep the broadcast cheap.
MAX_TEMPLATE_CHARACTERS = 2_000_000

_LOWERCASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEMPLATE_SCHEMA = schemas.struct(
    template=schemas.INT,
    label=schemas.STRING,
    text=schemas.STRING,
    min_score=schemas.DOUBLE,
)
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
_TEMPLATE_COLUMNS = ("template", "label", "length", "min_score")


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_LOWERCASE_WORD_PATTERN),
        0,
    )


def _explode_ngrams(df: DataFrame, k: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per ``position`` with the k-word ``gram`` starting there, padded with nulls."""
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(k)
    )
    return df.select(
        *keep_cols, F.posexplode(F.arrays_zip(*shifted)).alias("position", "gram")
    )


def _head(ngram_col: str, n_words: int) -> list[Column]:
    return [F.col(ngram_col)[f"w{offset}"] for offset in range(n_words)]


def _index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Build the k-gram index of the templates. A template with fewer than k words yields one shorter n-gram."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"The templates must hold between 1 and {MAX_TEMPLATE_CHARACTERS} characters."
        )
    rows = [
        (template_id, t.label, t.text, float(t.min_score))
        for template_id, t in enumerate(templates)
    ]
    tokenized = schemas.create_small_dataframe(
        spark, rows, _TEMPLATE_SCHEMA
    ).withColumn("words", _tokenize("text"))
    ngrams = _explode_ngrams(
        tokenized.withColumn("length", F.size("words")), k, *_TEMPLATE_COLUMNS
    )
    complete_ngrams = ngrams.withColumn("width", F.least("length", F.lit(k))).filter(
        "position + width <= length"
    )
    return complete_ngrams.withColumnsRenamed({"position": "place", "gram": "expected"})


def _match_ngrams(docs: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Return one vote per match between a document n-gram and a template n-gram.

    The join key is the hash of the first ``min_width`` words, so a single join covers all n-gram widths.
    """
    min_width = index.agg(F.min("width")).first()[0] or k

    def hash_ngram(ngram_col: str) -> Column:
        return F.xxhash64(
            *(
                F.when(F.col("width") > offset, word)
                for offset, word in enumerate(_head(ngram_col, k))
            )
        )

    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _tokenize("text").alias("words"),
    )
    prefix_match = F.xxhash64(*_head("gram", min_width)) == F.xxhash64(
        *_head("expected", min_width)
    )
    matches = _explode_ngrams(tokenized, k, *_DOCUMENT_KEY_COLUMNS).join(
        F.broadcast(index),
        prefix_match & (hash_ngram("gram") == hash_ngram("expected")),
    )
    actual, expected = (
        F.slice(F.array(*_head(ngram_col, k)), 1, F.col("width"))
        for ngram_col in ("gram", "expected")
    )
    vote = F.struct(
        "position", "place", "width", (actual == expected).alias("same_words")
    )
    diagonal = F.col("position") - F.col("place")
    return matches.select(
        *_DOCUMENT_KEY_COLUMNS,
        *_TEMPLATE_COLUMNS,
        diagonal.alias("diagonal"),
        vote.alias("vote"),
    )


def _merge_diagonals(votes: DataFrame, max_shift: int) -> DataFrame:
    """Merge neighbouring diagonals into chains and collect their votes. Exact-match templates allow no shift."""
    group_keys = (*_DOCUMENT_KEY_COLUMNS, *_TEMPLATE_COLUMNS)
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    allowed_shift = F.least(
        F.lit(max_shift), (1 - F.col("min_score")) * F.col("length")
    )
    is_chain_start = F.when(
        F.col("diagonal") - F.lag("diagonal").over(window) <= allowed_shift, 0
    ).otherwise(1)
    chains = diagonals.withColumn("begins", is_chain_start).withColumn(
        "chain", F.sum("begins").over(window)
    )
    return chains.groupBy(*group_keys, "chain").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    )


def _score_chains(chains: DataFrame) -> DataFrame:
    """Score each chain and keep those that reach the template's ``min_score``.

    The score is the number of template words verified in order, divided by the larger of the template
    length and the span length.
    """

    def make_state(doc_pos: Column, template_pos: Column, n_matched: Column) -> Column:
        return F.struct(
            doc_pos.alias("position"),
            template_pos.alias("place"),
            n_matched.alias("matched"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        doc_pos = vote["position"] + vote["width"]
        template_pos = vote["place"] + vote["width"]
        n_new_words = F.least(
            vote["width"], doc_pos - acc["position"], template_pos - acc["place"]
        )
        return F.when(
            n_new_words > 0,
            make_state(doc_pos, template_pos, acc["matched"] + n_new_words),
        ).otherwise(acc)

    verified = chains.withColumn(
        "votes", F.filter("votes", lambda vote: vote["same_words"])
    )
    aligned = verified.withColumn(
        "end",
        F.aggregate(
            "votes", make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
        ),
    )
    start = F.get("votes", 0)["position"].cast("long")
    end = F.col("end.position").cast("long")
    score = F.col("end.matched") / F.greatest("length", end - start)
    scored = aligned.withColumns(
        {"first_word": start, "last_word": end - 1, "score": score}
    )
    return scored.filter("score > 0 AND score >= min_score")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified license ``spans``, in text order, for each row.

    A span has zero-based ``first_word`` and ``last_word``, the ``template`` index into ``templates``, its
    ``label`` and a ``score`` of at most 1. Consecutive diagonals merge only if at most ``max_shift`` words apart.

    Texts are scanned in full. A null or empty text has no words and no spans. Rows with duplicate or
    null IDs are scanned independently, and other columns are ignored.
    """
    votes = _match_ngrams(docs, _index(docs.sparkSession, templates, k), k)
    span = F.struct("first_word", "last_word", "template", "label", "score")
    verified = _score_chains(_merge_diagonals(votes, max_shift))
    doc_spans = verified.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(_MIXED_CASE_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    word_counts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words")
    )
    joined = lookup_join(word_counts, doc_spans, *_DOCUMENT_KEY_COLUMNS, how="left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
