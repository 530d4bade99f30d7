"""Test that the relational operators return exact results and keep partitions balanced under key skew."""

import math

import pytest
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators import archive, relational
from pictopic.session import clone_session
from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

N_ROWS = 600_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled, to simulate large tables."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return clone_session(spark, conf | {"spark.sql.shuffle.partitions": 16})


def make_skewed_df(spark, hot_key="hot"):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        (F.col("id") % 1000).cast("string")
    )
    return spark.range(N_ROWS, numPartitions=8).select(
        F.col("id").alias("seq"), key.alias("key")
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    skewed_df = make_skewed_df(unaided)
    lookup_df = (
        skewed_df.select("key")
        .distinct()
        .filter("key = 'hot' OR key < '5'")
        .withColumn("value", F.upper("key"))
    )

    def compute_checksum(df):
        return collect_sorted_rows(
            df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns))))
        )

    salted_df = relational.salted_join(skewed_df, lookup_df, "key", ["seq"], how)
    assert compute_checksum(salted_df) == compute_checksum(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_spreads_hot_key_across_partitions(unaided, hot_key):
    skewed_df = make_skewed_df(unaided, hot_key)
    lookup_df = skewed_df.select("key").distinct().withColumn("value", F.length("key"))
    assert list(relational.find_hot_keys(skewed_df, "key").values()) == [
        N_ROWS / 3 / relational.ROWS_PER_SALT
    ]
    assert (
        get_max_partition_rows(
            skewed_df.join(lookup_df, "key", "left").filter("value <=> length(key)")
        )
        >= N_ROWS / 3
    )
    salted_df = relational.salted_join(skewed_df, lookup_df, "key", ["seq"], "left")
    assert (
        get_max_partition_rows(salted_df.filter("value <=> length(key)")) < N_ROWS / 7
    )


def test_latest_per_key_applies_group_limit_before_shuffle(unaided):
    latest_df = relational.latest_per_key(make_skewed_df(unaided), ["key"], ["seq"])
    assert_rows_equal(
        latest_df,
        collect_sorted_rows(
            make_skewed_df(unaided).groupBy("key").agg(F.max("seq").alias("seq")),
            "seq",
            "key",
        ),
    )
    plan_tree = get_physical_plan(latest_df).split("\n\n")[0]
    assert "WindowGroupLimit" in plan_tree.partition("Exchange")[2]


def test_top_k_is_salted_above_window_group_limit_threshold(unaided):
    ranked_df = relational.top_k(make_skewed_df(unaided), ["key"], [F.asc("seq")], 1500)
    assert collect_sorted_rows(
        ranked_df.filter("key = 'hot'").agg(
            F.count("*"), F.max("seq"), F.max("rank_no")
        )
    ) == [(1500, 4497, 1500)]
    assert "xxhash64" in get_physical_plan(ranked_df)


@pytest.mark.parametrize(
    "limit, broadcasts", [(relational.MAX_BROADCAST_BYTES, True), (10, False)]
)
def test_key_filter_broadcasts_only_within_size_limit(
    unaided, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    batch_df = make_df(
        unaided,
        schemas.struct(seq=schemas.LONG),
        {"seq": 3},
        {"seq": 3},
        {"seq": 5},
        {"seq": -1},
        {},
    )
    matched_df = relational.build_key_filter(batch_df, ["seq"])(make_skewed_df(unaided))
    assert collect_sorted_rows(matched_df) == [(3, "hot"), (5, "5")]
    assert ("Broadcast" in get_physical_plan(matched_df)) == broadcasts
    assert relational.build_key_filter(batch_df.limit(0), ["seq"])(
        make_skewed_df(unaided)
    ).isEmpty()


def test_find_new_rows_keeps_first_row_per_new_key(unaided):
    existing_df = make_skewed_df(unaided).filter("key NOT IN ('1', '2')")
    assert collect_sorted_rows(
        relational.find_new_rows(make_skewed_df(unaided), existing_df, ["key"], ["seq"])
    ) == [("1", 1), ("2", 2)]


def test_collect_small_table_raises_above_max_rows(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        relational.collect_small_table(spark.range(6), max_rows=5)


def test_null_non_finite_handles_nested_structs(spark):
    schema = schemas.struct(
        x=schemas.FLOAT, inner=schemas.struct(y=schemas.DOUBLE, name=schemas.STRING)
    )
    df = make_df(
        spark,
        schema,
        {"x": math.nan, "inner": {"y": -math.inf, "name": "NaN"}},
        {"x": 0.5},
    )
    assert_rows_equal(
        relational.null_non_finite(df),
        [(None, {"y": None, "name": "NaN"}), (0.5, None)],
    )


@pytest.mark.parametrize("spare", [archive.SPARE_CANDIDATES, -90])
def test_sample_posts_is_exact_even_when_prefilter_returns_too_few_rows(
    spark, monkeypatch, spare
):
    monkeypatch.setattr(archive, "SPARE_CANDIDATES", spare)
    df = spark.range(20_000).toDF("row_no")
    expected_df = df.orderBy(F.md5(F.concat(F.lit("42:"), "row_no"))).limit(50)
    assert collect_sorted_rows(
        archive.sample_posts(df.repartition(5), 50)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        archive.sample_posts(df, 50, seed=1)
    ) != collect_sorted_rows(expected_df)
