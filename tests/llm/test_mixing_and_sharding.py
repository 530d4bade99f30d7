"""Test source mixing against a reference water-filling algorithm, and check shard assignment invariants."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pictopic.llm import mixing, queries, sharding
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    with_conflicting_columns,
    split_words,
)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        water_level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * water_level > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * water_level for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_sizes_are_within_half_a_document_of_targets(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "～", "😀", "", None], [40, 20, 20, 8, 5, 4, 3], k=3000
    )
    rows = [
        (doc_id, "word " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "no id", "a"),
        (5000, None, "silent"),
        *((None, text, "odd") for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    measured_df = mixing.measure_documents(docs_df)
    plan = queries.plan_production_mix(measured_df)
    mixed_rows = collect_dicts(mixing.with_repeats(measured_df, plan))

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert len(mixed_rows) == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["size"] * row["repeats"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        repeats = {row["repeats"] for row in source_rows}
        assert max(repeats) <= min(2, min(repeats) + 1)

    resampled_df = mixing.apply_mix(docs_df.repartition(3), plan)
    assert (
        resampled_df.columns == docs_df.columns
        and "Python" not in get_physical_plan(resampled_df)
    )
    expected = [
        (row["doc_id"], row["source"], "mine")
        for row in mixed_rows
        for _ in range(row["repeats"])
    ]
    assert_rows_equal(resampled_df.select("doc_id", "source", "_plan"), expected)


def test_caps_infeasible_budget_at_max_epochs_and_drops_unweighted_sources(spark):
    docs_df = documents(spark, [(1, "a b", "wanted"), (2, "c", "unlisted")])
    weights_df = docs_df.filter("source = 'wanted'").withColumn("weight", F.lit(1.0))
    plan = mixing.plan_mix(
        mixing.measure_documents(docs_df), weights_df, share=100, max_epochs=3
    )
    assert_rows_equal(mixing.apply_mix(docs_df, plan).select("doc_id"), [(1,)] * 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        mixing.apply_mix(
            empty_df, queries.plan_production_mix(mixing.measure_documents(empty_df))
        ).count()
        == 0
    )
    assert (
        sharding.assign_shards(empty_df, sharding.build_uniform_topology(4)).count()
        == 0
    )


def test_shard_sizes_follow_weights_and_rebalancing_is_limited_to_reweighted_subtrees(
    spark,
):
    topology = [
        replace(shard, weight=1 + shard.number % 3)
        for shard in sharding.build_uniform_topology(24)
    ]
    upweighted, drained = (
        [replace(topology[0], weight=weight), *topology[1:]] for weight in (5, 0)
    )
    shard_cols = (
        sharding.shard_of(F.col("id"), shards)
        for shards in (topology, upweighted, drained)
    )
    before, after_upweight, after_drain = (
        column.to_numpy()
        for column in spark.range(48_000).select(*shard_cols).toArrow().columns
    )
    for shard in topology:
        assert (before == shard.number).sum() == pytest.approx(
            1000 * shard.weight, rel=0.12
        )
    for subtree_size in (8, 4, 1):
        inside_parent = before < (
            24 if subtree_size == 8 else 8 if subtree_size == 4 else 4
        )
        assert (
            after_upweight[inside_parent & (after_upweight != before)] < subtree_size
        ).all()
    assert (
        (after_upweight == 0).sum() > 4000
        and (after_drain != 0).all()
        and (before[after_drain != before] < 8).all()
    )


def test_written_shards_contain_all_rows_in_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        (3, "one"),
        (3, "one"),
        (None, "a"),
        (None, None),
    ]
    assigned_df = sharding.assign_shards(
        with_conflicting_columns(documents(spark, rows)),
        sharding.build_uniform_topology(3),
    )
    assert "Python" not in get_physical_plan(assigned_df)
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        shard_rows = [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [
            (row["doc_id"], row["text"], row["_run"]) for row in shard_rows
        ]
    assert_rows_equal(written_rows, [(*row, "mine") for row in rows])


def test_manifest_matches_texts_and_rows_move_only_to_new_shard(spark):
    data_dir = get_sample_dir("sf0.01")
    manifest = collect_dicts(queries.shard_documents(spark, data_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    actual = [(row["doc_id"], row["size"], row["text_crc32"]) for row in manifest]
    assert_rows_equal(
        actual,
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert {row["shard"] for row in manifest} == set(range(16))
    assert {
        row["grown_shard"] for row in manifest if row["grown_shard"] != row["shard"]
    } == {16}


@pytest.mark.parametrize("weights", [[], [0], [-1, 2], [float("nan")]])
def test_rejects_invalid_shard_weights(spark, weights):
    with pytest.raises(ValueError):
        sharding.shard_of(
            F.lit(1),
            [sharding.Shard(n, "region", "rack", w) for n, w in enumerate(weights)],
        )
