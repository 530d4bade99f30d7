"""Test the corpus pipeline by checking each stage's output against that stage's input."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import get_sample_dir
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_dicts
from tests.llm.test_near_duplicates import cluster_by_brute_force


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    sample, labels = (
        pq.read_table(f"{get_sample_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    edge_case_rows = [
        {"doc_id": 5000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = pa.concat_tables(
        [
            sample,
            sample[:20],
            pa.Table.from_pylist([*edge_case_rows, {}], sample.schema),
        ]
    )
    docs = docs.append_column("score", pa.repeat("mine", len(docs)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda *_: f"{tmp_path}/stages"
    )

    encoded = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    stage_tables = [
        pq.read_table(tmp_path / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs.column_names for table in stage_tables)
    high_quality_ids, non_toxic_ids, deduplicated_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in stage_tables
    )

    def retention_rate(output_ids, input_ids, **label_filters):
        matching_ids = [
            row["doc_id"]
            for row in labels.to_pylist()
            if label_filters.items() <= row.items() and row["doc_id"] in input_ids
        ]
        return len(set(matching_ids) & set(output_ids)) / len(matching_ids)

    assert (
        retention_rate(high_quality_ids, range(5000), quality=1) > 0.98
        and retention_rate(high_quality_ids, range(5000), quality=0) < 0.05
    )
    assert (
        retention_rate(non_toxic_ids, high_quality_ids, toxic=0) > 0.97
        and retention_rate(non_toxic_ids, high_quality_ids, toxic=1) < 0.05
    )
    clusters = cluster_by_brute_force(
        list(zip(non_toxic_ids, stage_tables[1]["text"].to_pylist())), 5
    )
    assert Counter(deduplicated_ids) == Counter(
        {doc_id for doc_id, _, _, is_canonical in clusters if is_canonical}
    )
    assert (
        set(mixed_ids) <= set(deduplicated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert Counter(row["doc_id"] for row in encoded) == Counter(mixed_ids)
    assert all(row["round_trip"] and row["score"] == "mine" for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
