"""From raw documents to token ids, in stages that each hand a table of documents to the next.

Low quality goes first, so that later stages compare less; then all but one of each group
of near copies, strings that recur across documents, and documents that quote benchmarks.
What is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import decontamination, pieces, quality, repeats, simhash
from sensorflow.llm.tasks import stored
from sensorflow.session import read_table

#: Bytes of a repeated passage: what some 50 words take at least.
PASSAGE = 240


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once; a cut character goes too."""
    # Other columns may have any name, so they go through under names of our own.
    others = {f"other_{i}": c for i, c in enumerate(c for c in docs.columns if c not in ("doc_id", "text"))}
    plain = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for name, c in others.items()])
    left = repeats.remove_repeats(plain, *others, window=PASSAGE)
    left = left.select("doc_id", repeats.whole_characters("kept").alias("text"), *[F.col(n).alias(c) for n, c in others.items()])
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select([f"`{c}`" for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.drop_quoting(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return pieces.encode_texts(docs, pieces.read_model(pieces.tokenizer_folder()), decode=True)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicate documents", one_of_each_group),
    ("repeated strings", without_repeats),
    ("benchmark quotations", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; each one's result is stored before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
