"""Test the queries on rows that are entirely null, or null except for the ID."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pictopic.llm import queries
from tests.helpers import assert_rows_equal, get_sample_dir

# Expected values of the columns after the ID in each result row.
RESULTS = {
    queries.tokenize_documents: (None, 0, True),
    queries.mix_sources: (0, 0, 0.0, 0, None, 0),
    queries.license_scan: (0, 0, None, None, "", "", 0.0),
    queries.quality_scores: (False, 0.5, 1),
}


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}, {schema.names[0]: 0}] * 2, schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", RESULTS)
def test_null_rows_return_default_values(spark, blank_dir, query):
    assert_rows_equal(
        query(spark, blank_dir),
        [(doc_id, *RESULTS[query]) for doc_id in (None, 0, None, 0)],
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.embedding_duplicates]
)
def test_null_rows_are_not_marked_as_duplicates(spark, blank_dir, query):
    assert_rows_equal(
        query(spark, blank_dir), [(None, 0, None, True), (0, 0, 0, True)] * 2
    )


def test_null_rows_have_no_neighbours_but_are_assigned_shard_slots(spark, blank_dir):
    assert_rows_equal(queries.nearest_neighbours(spark, blank_dir), [])
    manifest = queries.shard_documents(spark, blank_dir).collect()
    assert len({(row.shard, row.slot) for row in manifest}) == 4
    assert {(row.size, row.text_crc32) for row in manifest} == {(1, 0)}
