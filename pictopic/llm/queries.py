"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Each query runs over a full ``Corpus`` table. Queries expressible in SQL have a DuckDB reference query alongside.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic.llm import licenses, mixing, quality, sharding, toxicity
from pictopic.llm.corpus import Corpus, is_label_holdout, in_fold
from pictopic.llm.embedding_duplicates import find_embedding_duplicates
from pictopic.llm.frames import durable, limit_arrow_batches
from pictopic.llm.language_model import LanguageModel
from pictopic.llm.license_templates import BASE_PHRASES, TEMPLATES
from pictopic.llm.minhash import MinHash
from pictopic.llm.near_duplicates import find_near_duplicates
from pictopic.llm.neighbours import OneBitIndex
from pictopic.llm.piece_model import load_tokenizer

N_SHARDS = 16

_USABLE_VECTORS_SQL = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
)"""
_SMALLEST_REACHABLE_SQL = """
reached(node, other) AS (SELECT a, a FROM links UNION SELECT node, b FROM reached JOIN links ON other = a),
roots AS (SELECT node, min(other) AS root FROM reached GROUP BY node)"""


def _open_corpus_with_small_batches(spark: SparkSession, data_dir: str) -> Corpus:
    """Open the corpus and limit the Arrow batch size, for queries that send text to Python workers."""
    limit_arrow_batches(spark)
    return Corpus(spark, data_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        _open_corpus_with_small_batches(spark, data_dir).documents(),
        MinHash(shingle_words=4, threshold=0.8),
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common o JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * o.n >= 80 * (x.n + y.n - o.n)
),{_SMALLEST_REACHABLE_SQL}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON node = doc_id
"""


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    texts = (
        _open_corpus_with_small_batches(spark, data_dir)
        .documents()
        .select("doc_id", "text")
    )
    return load_tokenizer().tokenize(texts).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = Corpus(spark, data_dir).embeddings()
    return OneBitIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


EXACT_NEIGHBOURS_SQL = f"""
WITH {_USABLE_VECTORS_SQL}
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)::INT AS rank,
       c.vec_id, list_inner_product(q.v, c.v) AS score
FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0 QUALIFY rank <= 20
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and component, matching within a label at cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        Corpus(spark, data_dir).embeddings(), threshold=0.93, within="label"
    )


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE {_USABLE_VECTORS_SQL},
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a != b AND list_cosine_similarity(x.v, y.v) >= 0.93
),{_SMALLEST_REACHABLE_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(root, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON node = vec_id
"""


def plan_production_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights of 5, 2 and 1, a budget of 150% of all words and at most two epochs."""
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1)),
        share=1.5,
        max_epochs=2,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    doc_sizes = mixing.measure_documents(Corpus(spark, data_dir).documents())
    mixed = mixing.with_repeats(doc_sizes, plan_production_mix(doc_sizes))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for 16 shards keyed by ``doc_id``, plus each document's shard if a 17th were added.

    A document's size is its UTF-8 byte length plus one separator byte. A null text is treated as empty.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(content).cast("long") + 1).alias("size")
    entries = durable(
        Corpus(spark, data_dir)
        .table("documents")
        .select("doc_id", size, F.crc32(content).alias("crc"))
    )
    sharded = sharding.assign_shards(
        entries, sharding.build_uniform_topology(N_SHARDS), identity=entries.columns
    )
    shard_after_resize = sharding.shard_of(
        F.col("doc_id"), sharding.build_uniform_topology(N_SHARDS + 1)
    ).alias("grown_shard")
    checksum = F.col("crc").alias("text_crc32")
    strategy = F.lit("key").alias("law")
    return sharded.select(
        "doc_id", "size", checksum, strategy, "shard", "slot", shard_after_resize
    )


def _score_and_predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, excluding held-out labels from training."""
    corpus = _open_corpus_with_small_batches(spark, data_dir)
    model = quality.QualityModel.fit(
        corpus.table("documents"), corpus.training_labels("quality")
    )
    return _score_and_predict(
        corpus.documents(), model.score("text"), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its most toxic passage, excluding held-out labels from training."""
    corpus = _open_corpus_with_small_batches(spark, data_dir)
    model = toxicity.ToxicityModel.fit(
        corpus.table("documents"), corpus.training_labels("toxic")
    )
    return _score_and_predict(
        corpus.documents(), model.score("text"), toxicity.THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models fitted on 6 of 7 folds."""
    docs = _open_corpus_with_small_batches(spark, data_dir).documents()
    held_out = in_fold(7, 2)
    scored = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the three base phrases in each document, and the labels and top score of all matches."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    scanned = licenses.scan_licenses(Corpus(spark, data_dir).documents(), TEMPLATES)
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_template_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )
