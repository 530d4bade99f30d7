"""Skew-tolerant building blocks for joins, ranking and deduplication."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pictopic.functions.numbers import nullify_non_finite

MAX_SETTING_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 1_000

_BYTES_PER_HASHED_ROW = 48
_SALT = "_salt"
_PLACE = "_place"


def collect_small_table(df: DataFrame, max_rows: int = MAX_SETTING_ROWS) -> list[Row]:
    """Collect a small table, such as communities or stop words, raising if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"A settings table with columns {df.columns} has more than {max_rows} rows."
        )
    return rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a deterministic DataFrame for several actions. Lineage is preserved, so lost blocks are recomputed.

    The cache is materialized eagerly; concurrent actions would otherwise each compute it.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, preventing downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into each filter, but stops at a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column, including nested structs."""
    return rows.select(
        *(
            nullify_non_finite(F.col(field.name), field.dataType).alias(field.name)
            for field in rows.schema
        )
    )


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows per group under a total order, numbered from 1 in the ``rank`` column.

    Up to the window group limit threshold, Spark limits each group to ``k`` rows per task before the
    shuffle. For larger ``k`` a salted first pass does the same, so no task ever sorts a whole group.
    """

    def limit_per_group(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *group_cols, _salt(rows.columns, F.lit(_max_salts(rows)))
        )
    return limit_per_group(rows, *group_cols)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Nulls rank lowest, and ties must be exact duplicates.

    Each task emits one row per key, so hot keys are reduced before the shuffle.
    """
    return top_k(rows, keys, [F.desc(name) for name in order], 1, _PLACE).drop(_PLACE)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` per key. See ``latest_per_key``."""
    return top_k(rows, keys, [F.asc(name) for name in order], 1, _PLACE).drop(_PLACE)


def deduplicate_wide_rows(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Deduplicate on the ``identity`` columns, avoiding the per-column aggregation of ``dropDuplicates``."""
    return earliest(rows, identity, identity)


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs. Null counts as a key.

    A key beyond the ``MAX_SALTED_KEYS`` limit has under 0.1% of the rows and is joined unsalted.
    """
    counts_df = (
        rows.groupBy(F.xxhash64(key)).count().filter(F.col("count") > ROWS_PER_SALT)
    )
    hot_key_counts = collect_small_table(
        counts_df.orderBy(F.desc("count")).limit(MAX_SALTED_KEYS)
    )
    max_salts = _max_salts(rows)
    return {
        key_hash: min(max_salts, math.ceil(n_rows / ROWS_PER_SALT))
        for key_hash, n_rows in hot_key_counts
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    identity: Sequence[str],
    how: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a large ``lookup`` with one row per key.

    Rows with a hot key are salted by their ``identity`` columns, and the lookup row is replicated for
    each salt. The ``hot`` keys are computed if not provided; they affect partition balance, never the result.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    key_hash = F.xxhash64(key)
    salts_by_hash = F.map_from_arrays(
        F.lit(list(hot)).cast("array<long>"), F.lit(list(hot.values()))
    )
    n_salts = F.when(key_hash.isin(list(hot)), salts_by_hash[key_hash]).otherwise(1)
    salted_df = rows.withColumn(_SALT, _salt(identity, n_salts))
    replicated_df = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)


def _max_salts(rows: DataFrame) -> int:
    return 4 * get_shuffle_partitions(rows)


def _salt(identity: Sequence[str], n_salts: Column) -> Column:
    """Compute a deterministic, hash-based salt so that a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*identity), n_salts).cast("int")


def estimate_broadcast_bytes(keys: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the memory needed to broadcast the key columns."""
    return F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_HASHED_ROW)


def build_key_filter(
    batch_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys present in ``batch_df``.

    Key statistics are computed eagerly, so the batch should be cheap to read twice. Its key range lets
    the scan skip row groups, and if its distinct keys are small enough they are broadcast to avoid
    shuffling the table. Otherwise both sides are shuffled.
    """
    keys_df = batch_df.select(*keys).distinct()
    key_stats = keys_df.agg(
        estimate_broadcast_bytes(keys).alias("n_bytes"),
        F.struct(*(F.min(key) for key in keys)).alias("lowest"),
        F.struct(*(F.max(key) for key in keys)).alias("highest"),
    ).first()

    def filter_by_keys(table_df: DataFrame) -> DataFrame:
        if key_stats.n_bytes is None:
            return table_df.limit(0)
        for key, min_value, max_value in zip(keys, key_stats.lowest, key_stats.highest):
            table_df = table_df.filter(F.col(key).between(min_value, max_value))
        join_keys_df = (
            F.broadcast(keys_df)
            if key_stats.n_bytes <= MAX_BROADCAST_BYTES
            else keys_df
        )
        return table_df.join(join_keys_df, list(keys), "left_semi")

    return filter_by_keys


def find_new_rows(
    batch_df: DataFrame, table_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the batch's ``earliest`` row for each key missing from a large table. Both sides may be skewed."""
    existing_keys_df = build_key_filter(batch_df, keys)(
        table_df.select(*keys).distinct()
    )
    return earliest(batch_df, keys, order).join(
        existing_keys_df, list(keys), "left_anti"
    )
