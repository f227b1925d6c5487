"""From crawled documents to token ids for training, in five stages.

Each stage reads the table that the one before has written, so a failed run can go on from
there, and works on all documents still in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.llm import byte_bpe, jaccard_join, mixing, quality, suffix_dedup
from roadcast.llm.texts import tokenizer_file
from roadcast.storage import new_run_folder, write_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return jaccard_join.keep_first(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones already hold."""
    cut = suffix_dedup.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with their ``position`` in an order that mixes the sources by their weights."""
    return mixing.mix(docs, mixing.CORPUS_WEIGHTS).orderBy("position")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids and ``position``, in the order of the mix.

    Files are not read back in the order of their rows, so the position goes along with the id. Texts are
    sorted before they are encoded: a sort reads its input twice."""
    placed = docs.orderBy("position").select(F.struct("doc_id", "position").alias("doc_id"), "text")
    encoded = byte_bpe.encode_documents(placed, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id.doc_id", "n_tokens", "ids", "doc_id.position")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", first_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' tables stay in the shared folder.

    The result is sorted by ``position``, the place in the mix of sources."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{i}")
    return docs.orderBy("position")
