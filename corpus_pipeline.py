"""From raw documents to token ids: rules, near-duplicates, repeated passages, test items, encoding.

Each stage takes the documents that the one before kept, as read from Parquet, and
returns them with the same columns; the last returns each document's token ids and
the text that they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicelake.llm import bagminhash, bpe, chunk_dedup, decontaminate, line_quality
from devicelake.llm.jobs import tokenizer_file
from devicelake.session import new_work_dir
from devicelake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules; remove lines that many documents of a host share."""
    return line_quality.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return bagminhash.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds already."""
    return chunk_dedup.without_repeats(docs)


def test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, and decode them again."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.with_decoded(bpe.encode_documents(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", test_items),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
