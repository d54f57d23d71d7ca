"""The corpus operators applied to whole stored tables, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row per input row, with digests in
place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (
    collocations,
    decontaminate,
    hard_negatives,
    host_reputation,
    jaccard_join,
    mixing,
    repeated_passages,
    secret_scan,
    sequence_packing,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from rosterflow.session import stored
from rosterflow.sources.tables import read_table

# Editorial rules on hosts and paths.
URL_RULES = (
    host_reputation.Rule("allow", "org", "/"),
    host_reputation.Rule("block", "example.org", "/es/"),
    host_reputation.Rule("block", "example.org", "/en/1"),
    host_reputation.Rule("allow", "com", "/fr/"),
    host_reputation.Rule("block", "com", "/de/"),
)
# Passes that a small source may be repeated in the mixture.
MOST_PASSES = 4.0
SHARDS = 16
# Tokens in a training sequence.
SEQUENCE_TOKENS = 1024
# One text in so many is held out of training.
FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document copy of the temperature-weighted source mixture, with its block."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    counted = token_files.token_counts(documents, tokenizer_path(TOKENIZER_FILE))
    return mixing.mix_by_repetition(counted, MOST_PASSES)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return host_reputation.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(documents, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0)))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files; the place, length and checksum of each, read back."""
    documents = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(documents, tokenizer_path(TOKENIZER_FILE), end_id=0)
    return token_files.read_token_files(files)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the long passages that occurred before."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per credential shape, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), tokenizer_path(VOCABULARY_FILE))
    shapes = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        secret_scan.count_of("assign").alias("n_assign"),
        secret_scan.count_of("access").alias("n_access"),
        secret_scan.count_of("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(shapes), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = vector_search.usable_vectors(read_table(spark, tables_dir, "embeddings"), scale=64)
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    placed = sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = sequence_packing.token_pieces(documents, tokenizer_path(TOKENIZER_FILE), end_id=2, capacity=SEQUENCE_TOKENS)
    return sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest 2000 phrases of every language, with the counts behind their scores."""
    return collocations.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with one label in seven moved on to imitate label noise."""
    table = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # The label travels with the id through the check of the components.
    labelled = table.select(F.struct("vec_id", label.alias("label")).alias("vec_id"), "embedding")
    rows = stored(vector_search.usable_vectors(labelled, scale=256).select("vec_id.*", "vector"), "labelled-vectors")
    return hard_negatives.hard_negatives(rows.where("vec_id % 50 = 0"), rows)
