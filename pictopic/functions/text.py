"""Column expressions for concatenating a post's text fields and tokenizing text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictopic.schemas import TEXT_FIELDS

KEYWORD_MAX_CHARS = 256

# Runs of letters, digits and underscores, optionally joined by a single apostrophe or dot. The quantifiers
# are possessive because Java recurses on each repetition of a greedy group and overflows the stack on long text.
_WORD_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"


def all_text() -> Column:
    """Concatenate a post's four text fields with spaces. Nulls are skipped; empty strings still add a separator."""
    return F.concat_ws(" ", *TEXT_FIELDS)


def join_fragments(fragments: Column) -> Column:
    """Join a model's output paragraphs or caption fragments into a single string."""
    return F.array_join(fragments, " ")


def keyword_value(text: Column, max_chars: int = KEYWORD_MAX_CHARS) -> Column:
    """Return the text as an exact-match keyword, or null if it is longer than ``max_chars``."""
    return F.when(F.length(text) <= max_chars, text)


def simple_words(text: Column) -> Column:
    """Tokenize text into lower-case words, in order: "U.S. can't e-mail" yields u.s, can't, e and mail."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def run_lengths(ordered: Column) -> Column:
    """Run-length encode a sorted array as ``(term, n_occurrences)`` structs, without a shuffle."""

    def encode_runs(end_positions: Column) -> Column:
        return F.transform(
            end_positions,
            lambda end, run_index: F.struct(
                F.element_at(ordered, end).alias("term"),
                (end - F.coalesce(F.get(end_positions, run_index - 1), F.lit(0))).alias(
                    "n_occurrences"
                ),
            ),
        )

    run_ends = F.array_compact(
        F.transform(
            ordered,
            lambda term, i: F.when(~term.eqNullSafe(F.get(ordered, i + 1)), i + 1),
        )
    )
    # Binding the array to a lambda argument evaluates it once instead of once per run.
    return F.transform(F.array(run_ends), encode_runs)[0]
