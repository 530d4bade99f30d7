"""Test the transducer-based tokenizer against ``sentencepiece``, and check encode/decode round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pictopic.llm import queries
from pictopic.llm.piece_model import DEFAULT_MODEL, compile_model, load_tokenizer
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, with_conflicting_columns

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip(
        "TOKENIZER_DIR does not name the folder of the model.", allow_module_level=True
    )

MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
TEXT_LISTS = st.lists(
    st.text(max_size=30) | st.text("   ▁\n\r.=-theraing的é😀", max_size=80), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(str(MODEL))


@pytest.fixture(scope="module")
def package():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL))


@settings(deadline=None, max_examples=150)
@given(texts=TEXT_LISTS)
def test_shortest_path_encoding_matches_sentencepiece_bpe(tokenizer, package, texts):
    ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [package.encode(text) for text in texts]
    assert tokenizer.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_tied_merge_scores_match_sentencepiece(tokenizer, package):
    texts = [f"{char * length}x" for char in " =a" for length in range(70)]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == package.encode(texts)


def test_unigram_model_with_normalization_rules_matches_sentencepiece(tmp_path):
    """Derive the unigram model from the BPE model, using synthetic scores and normalization rules."""
    model = ModelProto.FromString(MODEL.read_bytes())
    rng = random.Random(0)
    rules_path = tmp_path / "rules.tsv"
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.uniform(2, 12) if piece.type == piece.NORMAL else 0
    rules_path.write_text(
        "FB01\t66 69\n9\t20\n65 301\tE9\n65 301 301\t21\n301 301\t3F\n"
    )
    normalizer_proto = sentencepiece.SentencePieceNormalizer(
        rule_tsv=str(rules_path)
    ).serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        normalizer_proto
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    texts = [
        "  the ﬁrst\t\tcafé ",
        "é́́́",
        "",
        "   ",
        "unbelievably 😀龘 tokenized\n",
        "e",
    ]
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    compiled = compile_model(model)
    ids = compiled.encode_batch(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert compiled.decode_batch(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_rejects_model_without_byte_fallback():
    model = ModelProto.FromString(MODEL.read_bytes())
    del model.pieces[3]
    with pytest.raises(ValueError, match="byte fallback"):
        compile_model(model)


def test_decodes_special_and_invalid_token_ids(tokenizer, package):
    hello_ids = package.encode("Hello")
    partial_utf8_id = package.piece_to_id("<0xE2>")
    id_lists = pa.array(
        [[1, *hello_ids, 2], [partial_utf8_id], [0], [-1], [10**6], [None], [1], None],
        pa.list_(pa.int32()),
    )
    assert tokenizer.decode_batch(id_lists).to_pylist() == [
        "Hello",
        "�",
        *[package.decode([0])] * 4,
        "",
        None,
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, package):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        docs_df.select("doc_id", tokenizer.decode(tokenizer.encode("text"))), rows
    )
    expected = [
        (doc_id, len(package.encode(text or "")), True) for doc_id, text in rows
    ]
    assert_rows_equal(
        tokenizer.tokenize(docs_df).select("doc_id", "n_tokens", "round_trip"), expected
    )
    assert tokenizer.tokenize(documents(spark, [])).collect() == []


def test_query_encodes_all_documents_with_single_udf_evaluation(spark, package):
    data_dir = get_sample_dir("sf0.001")
    encoded_df = queries.tokenize_documents(spark, data_dir)
    assert get_physical_plan(encoded_df).count("encode_and_check(") == 1
    expected_ids = {
        row["doc_id"]: package.encode(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, token_ids, len(token_ids), True)
            for doc_id, token_ids in expected_ids.items()
        ],
    )
