"""Mix data sources to target weights using capped water-filling. Runs entirely in the JVM.

A word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` repetitions, and the
excess is redistributed to the others until every target is feasible. Each document is repeated once per full
epoch of its source. The fractional epoch is sampled in seeded hash order, adding documents for as long as that
brings the source closer to its target, so the error is at most half a document.

The plan has one row per source and is computed from sizes alone, so texts need not be sorted or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictopic.llm.frames import (
    broadcast_if_small,
    durable,
    lookup_join,
    unique_column_name,
)
from pictopic.llm.words import WORD_PATTERN

# The top 12 bits of the 63-bit sampling hash define a range bucket (``run``). Only one bucket per source is sorted.
_RANGE_BUCKET_SHIFT = 51


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed.cast("long"), "doc_id", "text"), 1)


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words (0 for null text), ``seed`` and the sampling hash ``draw``."""
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    return durable(
        docs.select(
            "doc_id",
            "source",
            size,
            F.lit(seed).alias("seed"),
            _sampling_hash(F.lit(seed)).alias("draw"),
        )
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed = durable(
        sorted_sources.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    offsets = partition_stats.select(
        "part",
        (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")).alias(
            "by"
        ),
    )
    cycle_idx = ((F.col("place") + F.col("by")) % len(cycle)).cast("int")
    return indexed.join(offsets, "part").select(
        "source", F.lit(list(map(float, cycle)))[cycle_idx].alias("weight")
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column by water-filling over ``source_size`` and ``weight``. Only aggregates are collected.

    Each iteration caps at least one more source. If all are capped, the targets sum to less than the budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    water_level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * water_level
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * water_level)
            )
        water_level = max(water_level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Return one row per source with ``source_size``, ``target``, full ``epochs`` and the cutoff ``last_draw``.

    Documents with a sampling hash of at most ``last_draw`` get one extra repetition.

    The budget is ``share`` times the total word count. Null is treated as a regular source. A source with no
    positive weight or no words gets a target of zero. Duplicate weights for a source are summed.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("The share and the number of epochs cannot be negative.")
    bucketed_docs = doc_sizes.withColumn(
        "run", F.shiftright("draw", _RANGE_BUCKET_SHIFT)
    )
    bucket_sizes = durable(
        bucketed_docs.groupBy("source", "seed", "run").agg(F.sum("size").alias("size"))
    )
    source_sizes = bucket_sizes.groupBy("source", "seed").agg(
        F.sum("size").alias("source_size")
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    weighted = lookup_join(
        source_sizes,
        valid_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "source",
        how="left",
    )
    sources = durable(weighted.fillna({"weight": 0}))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = allocate_targets(sources, budget, max_epochs).withColumn("epochs", epochs)
    return durable(
        lookup_join(
            plan,
            _compute_sampling_cutoffs(bucketed_docs, bucket_sizes, plan),
            "source",
            how="left",
        )
    )


def _compute_sampling_cutoffs(
    bucketed_docs: DataFrame, bucket_sizes: DataFrame, plan: DataFrame
) -> DataFrame:
    """Find the hash cutoff for each source's fractional epoch: first the bucket, then the document within it."""

    def remaining_budget(order_col: str) -> Column:
        return F.col("wanted") - (
            F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
            - F.col("size")
        )

    remainders = plan.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("wanted"),
    )
    bucket_budgets = lookup_join(bucket_sizes, remainders, "source").withColumn(
        "wanted", remaining_budget("run")
    )
    boundary_buckets = bucket_budgets.filter("0 < wanted AND wanted <= size").select(
        "source", "run", "wanted"
    )
    boundary_docs = lookup_join(
        bucketed_docs, broadcast_if_small(durable(boundary_buckets)), "source", "run"
    )
    sizes_by_hash = boundary_docs.groupBy("source", "run", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    prev_bucket_end = F.shiftleft("run", _RANGE_BUCKET_SHIFT) - 1
    candidate_cutoff = F.when(
        F.col("size") / 2 < remaining_budget("draw"), F.col("draw")
    ).otherwise(prev_bucket_end)
    return (
        sizes_by_hash.withColumn("taken", candidate_cutoff)
        .groupBy("source")
        .agg(F.max("taken").alias("last_draw"))
    )


def _repeat_count(sampling_hash: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + F.when(sampling_hash <= cutoff, 1).otherwise(0)


def with_repeats(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each measured document to its source's plan and add ``repeats``, its number of copies in the mix."""
    joined = lookup_join(doc_sizes, broadcast_if_small(plan), "source")
    return joined.withColumn(
        "repeats", _repeat_count(F.col("draw"), F.col("epochs"), F.col("last_draw"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` by repeating each row as many times as the plan specifies, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` (including nulls) share a sampling hash, so they act as one document
    of their combined size. Rows whose source is not in the plan are dropped. Empty input gives an empty result.
    """
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    nested_plan = plan.select(
        "source", F.struct("seed", "epochs", "last_draw").alias(plan_col)
    )
    repeats = _repeat_count(
        _sampling_hash(F.col(plan_col)["seed"]),
        F.col(plan_col)["epochs"],
        F.col(plan_col)["last_draw"],
    )
    joined = lookup_join(docs, broadcast_if_small(nested_plan), "source")
    return joined.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), repeats.cast("int")))
    ).drop(plan_col, copy_col)
