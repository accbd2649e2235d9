"""The text operators as jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``documents``, ``pages`` or ``embeddings``
whole, and returns one row for each row or document of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.backoff_scores import score_documents
from subscope.llm.benchmark_leaks import find_leaks
from subscope.llm.hard_negatives import mine_negatives
from subscope.llm.language_id import identify_language, train_on
from subscope.llm.mixture import mix_sources
from subscope.llm.repeated_bytes import cut_repeated_bytes
from subscope.llm.repeated_spans import remove_repeats
from subscope.llm.shingle_join import link_similar
from subscope.llm.storage import new_folder
from subscope.llm.token_counts import count_tokens
from subscope.llm.url_filter import UrlRule, judge_urls
from subscope.llm.vector_codes import compress_vectors
from subscope.llm.vector_join import link_vectors
from subscope.llm.web_archive import find_captures, read_captures, url_key, write_archives, write_index

URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_table(spark, tables_dir, "documents"), model)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2, 3 in turn, within three epochs of each."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = train_on(documents, ~held_out)
    return identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90% alike."""
    return link_similar(_table(spark, tables_dir, "documents"), length=3, percent=90)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is 0.93 or more."""
    return link_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.93)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding; every seventh row counts under the next label."""
    vectors = _table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", label), lambda id: id % 100 == 0)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every embedding to a code of 16 bytes."""
    return compress_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur twice, and report what is left of every document."""
    cut = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all strings of 200 bytes that occur twice, and report what is left of every document."""
    cut = cut_repeated_bytes(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and its place."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a trigram model of all others."""
    return score_documents(_table(spark, tables_dir, "documents"), order=3)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, look up every URL in their index and read the records back."""
    pages = _table(spark, tables_dir, "pages")
    folder = new_folder(spark, "web-archive")
    index = write_index(write_archives(pages, folder), folder)
    captures = find_captures(pages.select(url_key("url").alias("key")), index, folder)
    return read_captures(captures, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
