"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It works on all that
the stage before it kept; ``run`` stores every result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import decontaminate, jaccard_join, mixing, queries, token_files, toxicity
from rosterflow.session import stored
from rosterflow.sources.tables import read_table

# Score from which a document counts as toxic.
TOXIC = 0.5
# Passes that a small source may be repeated in the corpus.
MOST_PASSES = 2.0


def numbered(docs: DataFrame) -> DataFrame:
    """Every row as ``doc``, with a ``number`` of its own since ids repeat or are missing; stored, so that each read gives the same ones."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model trained on all labels doesn't find toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    # The text goes to Python once, beside the other columns.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    kept = toxicity.score_texts(rows, model).where(F.col("toxicity") < TOXIC)
    return kept.select(*[c if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each near-duplicate class the row with the smallest id; one without an id only if all lack it.

    Rows repeated under one id count as duplicates too. Texts without words are in no class and stay.
    """
    rows = numbered(docs)
    classes = jaccard_join.near_duplicates(rows.select(F.col("number").alias("doc_id"), "doc.text"))
    linked = classes.where("n_links > 0").select(F.col("doc_id").alias("number"), "class_id")
    members = stored(linked.join(rows.select("number", "doc.doc_id"), "number"), "class-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    kept = members.groupBy("class_id").agg(first["number"].alias("number"))
    dropped = members.select("number").join(kept, "number", "left_anti")
    return rows.join(dropped, "number", "left_anti").select("doc.*")


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row at least once, and those of small sources as often as the target mixture says.

    The rows come in the mixture's order: block by block, each with the sources in their target
    weights, and at random within a block.
    """
    rows = numbered(docs)
    texts = rows.select(F.col("number").alias("doc_id"), "doc.source", "doc.text")
    counted = token_files.token_counts(texts, queries.tokenizer_path(queries.TOKENIZER_FILE))
    mixed = mixing.mix_by_repetition(counted, MOST_PASSES).select(F.col("doc_id").alias("number"), "block", "place")
    copies = rows.join(mixed, "number").repartitionByRange("block", "place").sortWithinPartitions("block", "place")
    return copies.select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus in the order of ``docs``, and the place of each document in them."""
    files = token_files.write_token_files(docs, queries.tokenizer_path(queries.TOKENIZER_FILE), end_id=0, order=())
    return token_files.read_token_files(files)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; returns the token index."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
