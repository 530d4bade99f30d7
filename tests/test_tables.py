"""Tests for table storage: idempotent writes, failure recovery, upserts and lookups."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators import relational
from pictopic.operators.serving import TimeRange
from pictopic.session import clone_session
from pictopic.sources import serving
from pictopic.sources.tables import CounterTable, KeyedTable, Table
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows, utc

PAIR_SCHEMA = schemas.struct(id=schemas.STRING, n=schemas.LONG)
VERSIONED_SCHEMA = schemas.struct(PAIR_SCHEMA, version_seq=schemas.LONG)


def make_pairs_df(spark, *rows):
    return schemas.create_small_dataframe(
        spark, rows, VERSIONED_SCHEMA if len(rows[0]) == 3 else PAIR_SCHEMA
    )


def test_missing_table_reads_as_empty_and_read_existing_raises(spark, tmp_path):
    table = Table(spark, tmp_path / "table", PAIR_SCHEMA)
    assert (
        table.read().schema == PAIR_SCHEMA
        and table.read().isEmpty()
        and table.highest("n") is None
    )
    with pytest.raises(FileNotFoundError):
        table.read_existing()


def test_append_is_idempotent_per_key_and_replace_supersedes_segments(spark, tmp_path):
    table = Table(spark, tmp_path / "with space", PAIR_SCHEMA)
    table.append(make_pairs_df(spark, ("a", 1)), "first")
    assert collect_sorted_rows(
        table.append(make_pairs_df(spark, ("retry", 9)), "first")
    ) == [("a", 1)]
    table.append(make_pairs_df(spark, ("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("n > 1"))
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]
    assert len(table.superseded()) == 2


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path, PAIR_SCHEMA)
    table.append(make_pairs_df(spark, ("a", 1)))
    crashed_writer = Table(spark, tmp_path, PAIR_SCHEMA)
    crashed_writer.replace(make_pairs_df(spark, ("half", 0)), "batch")
    Path(crashed_writer.written("batch").folder, "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(make_pairs_df(spark, ("b", 2)), "batch")
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_external_files_can_be_used_as_base_but_are_never_modified(spark, tmp_path):
    external_path = str(tmp_path / "foreign")
    make_pairs_df(spark, ("a", 1), ("b", 2)).write.parquet(external_path)
    files_before = sorted(os.listdir(external_path))
    with pytest.raises(ValueError, match="other software"):
        Table(spark, external_path, PAIR_SCHEMA).replace(make_pairs_df(spark, ("c", 3)))
    table = KeyedTable(spark, tmp_path / "own", PAIR_SCHEMA, ["id"], base=external_path)
    table.upsert(make_pairs_df(spark, ("b", 5, -7)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 5)]
    table.reset()
    assert table.read().isEmpty() and sorted(os.listdir(external_path)) == files_before


def test_out_of_order_upserts_keep_highest_version_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    table.upsert(make_pairs_df(spark, ("a", None, 5), ("b", 1, 1)))
    table.upsert(make_pairs_df(spark, ("a", 1, 2), ("b", 2, 3)))
    table.compact(["id"])
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 2)]
    stale_updated_and_new_df = make_pairs_df(
        spark, ("a", 7, 4), ("b", 8, 3), ("c", 3, 0)
    )
    retracted_df, added_df = table.effect_of(stale_updated_and_new_df)
    assert (
        collect_sorted_rows(retracted_df, "id", "n"),
        collect_sorted_rows(added_df, "id", "n"),
    ) == ([("b", 2)], [("b", 8), ("c", 3)])
    table.upsert(stale_updated_and_new_df)
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 8), ("c", 3)]
    assert len(table.current()) == 2


def test_compaction_preserves_concurrent_append(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path, PAIR_SCHEMA)
    writer = Table(spark, tmp_path, PAIR_SCHEMA)
    writer.append(make_pairs_df(spark, ("a", 1)))
    writer.append(make_pairs_df(spark, ("b", 2)))
    monkeypatch.setattr(table, "current", lambda snapshot=table.current(): snapshot)
    writer.append(make_pairs_df(spark, ("c", 3)))
    table.compact(["id"])
    assert (
        collect_sorted_rows(writer.read()) == [("a", 1), ("b", 2), ("c", 3)]
        and len(writer.current()) == 2
    )


def test_counter_table_sums_deltas_and_drops_zero_counts(spark, tmp_path):
    counts = CounterTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    counts.replace(make_pairs_df(spark, ("a", 2), ("b", 1), ("c", 1)))
    counts.append(make_pairs_df(spark, ("a", 1), ("b", -1), ("d", 1)))
    assert collect_sorted_rows(counts.read()) == [("a", 3), ("c", 1), ("d", 1)]


def test_lookup_reads_only_files_with_matching_keys(spark, tmp_path):
    table = Table(spark, tmp_path, PAIR_SCHEMA)
    n_files = 2 * spark.sparkContext.defaultParallelism + 1
    table.append(
        spark.range(1000, numPartitions=n_files).select(
            F.col("id").cast("string"), F.col("id").alias("n")
        )
    )
    matched_df = table.lookup(
        make_pairs_df(spark, ("0", 0), ("999", 0), ("999", 0), ("none", 0)), ["id"]
    )
    assert collect_sorted_rows(matched_df) == [("0", 0), ("999", 999)]
    assert (
        sum(
            os.path.basename(file) in get_physical_plan(matched_df)
            for file in table.read().inputFiles()
        )
        == 2
    )
    assert table.lookup(make_pairs_df(spark, ("none", 0)), ["id"]).isEmpty()


def test_small_batch_does_not_shuffle_large_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    table.replace(spark.range(10_000).selectExpr("CAST(id AS STRING)", "id AS n"))
    batch_df = make_pairs_df(spark, ("7", 0, 1), ("new", 0, 1))
    unseen_df = table.unseen(batch_df, ["id"])
    assert collect_sorted_rows(unseen_df, "id") == [("new",)]
    assert re.search(
        r"BroadcastHashJoin LeftSemi[^\n]*\n[^\n]*Filter[^\n]*\n[^\n]*Scan parquet",
        get_physical_plan(unseen_df),
    )
    table.upsert(batch_df)
    plan = get_physical_plan(table.read())
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert (
        len(
            re.findall(r"-whole-.*\n(?:PushedFilters.*\n)?ReadSchema.*\bn:bigint", plan)
        )
        == 1
    )


def test_lookup_above_broadcast_limit_shuffles_only_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 15_000)
    no_auto_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    table = Table(
        no_auto_broadcast_session,
        tmp_path,
        schemas.struct(id=schemas.LONG, content=schemas.STRING),
    )
    table.append(
        no_auto_broadcast_session.range(1000, numPartitions=4).withColumn(
            "content", F.col("id")
        )
    )
    matched_df = table.lookup(no_auto_broadcast_session.range(0, 2000, 2), ["id"])
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(matched_df), re.MULTILINE
    )
    assert (
        exchanges
        and not any("content" in exchange for exchange in exchanges)
        and "Union" in get_physical_plan(matched_df)
    )
    assert sorted(collect_sorted_rows(matched_df)) == [
        (number, str(number)) for number in range(0, 1000, 2)
    ]


def test_serving_table_auto_compacts_by_day_and_read_period_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "MAX_PENDING_UPSERTS", 2)
    table = serving.ServingTable(spark, tmp_path)

    def upsert(*posts):
        rows = (
            {"id": post_id, "created_timestamp": utc(2024, 8, day), "version_seq": seq}
            for post_id, day, seq in posts
        )
        table.upsert(make_df(spark, table.schema, *rows))

    upsert(("stays", 2, 5), ("leaves", 2, 5))
    upsert(("enters", 9, 5))
    upsert(("outside", 9, 5))
    assert (
        len(table.current()) == 1 and len(list(tmp_path.glob("*/created_day=*"))) == 2
    )
    upsert(("leaves", 9, 6), ("enters", 2, 6), ("outside", 2, 1))
    posts_df = table.read_period(TimeRange(utc(2024, 8, 2), utc(2024, 8, 3)))
    assert re.search(
        r"PartitionFilters: .*created_day.* >= 2024-08-02", get_physical_plan(posts_df)
    )
    assert (
        collect_sorted_rows(posts_df, "id") == [("enters",), ("stays",)]
        and table.read().count() == 4
    )
