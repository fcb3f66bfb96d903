"""Corpus jobs: each applies one operator to a whole table of the folder ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.llm import (bagminhash, bpe, chunk_dedup, decontaminate, fill_middle, language_id, licenses, line_quality, pitman_yor,
                            ranked_search, suffix_dedup, token_store, warc_index)
from devicelake.session import new_work_dir
from devicelake.sources.tables import read_table


#: Tags that begin or end a paragraph; others stand inside one.
BLOCK_TAGS = ("address|article|aside|blockquote|body|button|caption|center|dd|details|dialog|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|"
              "legend|li|main|menu|nav|ol|option|p|pre|section|select|summary|table|tbody|td|textarea|tfoot|th|thead|tr|ul")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token ids as an entropy-coded store, then read it back: position, size and checksum of each document."""
    path = new_work_dir(spark, "token-store")
    token_store.write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with a byte-level BPE vocabulary; digests of both results."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.digests(bpe.encode_documents(read_table(spark, base_dir, "documents"), path), path)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then find and read each by its URL through the capture index."""
    path = new_work_dir(spark, "warc")
    pages = read_table(spark, base_dir, "pages")
    warc_index.write_archive(pages, path)
    return warc_index.read_captures(spark, path, pages)


def page_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence of every page: its own notice, or that of the nearest part of its site with a licence page.

    A page's title is its heading, its address without query the path.
    """
    pages = read_table(spark, base_dir, "pages")
    body = F.regexp_replace("html", r"(?s)<(script|style|title)\b.*?</\1>", "\n\n")
    lines = F.regexp_replace(F.regexp_replace(body, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n\n"), r"(?i)<br\b[^>]*>", "\n")
    files = pages.select(
        F.col("page_id").alias("file_id"), F.regexp_replace("url", r"^[a-z]+://|[?#].*$", "").alias("path"),
        F.regexp_extract("html", r"(?s)<title>(.*?)</title>", 1).alias("heading"), F.regexp_replace(lines, r"<[^>]*>", "").alias("text"))
    return licenses.scan(files).withColumnRenamed("file_id", "page_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold test items, with the share of each item's word runs they contain."""
    return decontaminate.leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it passes the rules."""
    return line_quality.assess(read_table(spark, base_dir, "documents"))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, found by sparse suffix arrays."""
    return suffix_dedup.repeated_passages(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return bagminhash.near_duplicate_classes(read_table(spark, base_dir, "documents"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents under a language model learned from four fifths of them."""
    return pitman_yor.score(read_table(spark, base_dir, "documents"))


def copied_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with passages copied from earlier ones, found by content-defined chunks."""
    return chunk_dedup.repeated_passages(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    found = language_id.predict(documents.select("doc_id", "text", held_out.alias("held_out")), documents.where(~held_out),
                                tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"),
                                        new_work_dir(spark, "search-index"), k=50)


def fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents as compressed frames, move their middles to the end, and read the results back."""
    path = new_work_dir(spark, "frames")
    fill_middle.write_frames(read_table(spark, base_dir, "documents"), f"{path}/texts")
    fill_middle.rearrange(spark.read.parquet(f"{path}/texts")).write.option("compression", "none").parquet(f"{path}/rearranged")
    return fill_middle.digests(spark.read.parquet(f"{path}/rearranged"))
