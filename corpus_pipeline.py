"""Turn a table of raw documents into a training mix.

Each stage takes what the one before it kept, and all but the last return the columns of the documents::

    from corpus_pipeline import run

    mix = run(spark, "/data/tables")    # reads documents.parquet and benchmark.parquet there

A stage is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.benchmark_leaks import find_leaks
from subscope.llm.language_id import UNKNOWN, identify_language, train_on
from subscope.llm.mixture import mix_sources
from subscope.llm.repeated_spans import remove_repeats
from subscope.llm.shingle_join import link_similar
from subscope.llm.storage import stored

LEAST_SCORE = 0.5
REPEATED_WORDS = 50
LEAST_LEAKED_WORDS = 3


def _packed(docs: DataFrame, *named: str) -> DataFrame:
    """The ``named`` columns, and all others in one column ``rest``, where no operator's columns can clash with them."""
    return docs.select(*named, F.struct(F.lit(0).alias("rest"), *(docs[c].alias(f"_{c}") for c in docs.columns if c not in named)).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, in their order."""
    held = packed.schema["rest"].dataType.names
    return [F.col("rest").getField(f"_{c}").alias(c) if f"_{c}" in held else F.col(c) for c in docs.columns]


def with_row_key(docs: DataFrame, *named: str) -> DataFrame:
    """Packed documents with ``row_key``, which tells rows apart by id and text, also those that share an id or have none."""
    return _packed(docs, "doc_id", "text", *named).withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language of the labelled ones.

    Without any labelled document there is nothing to compare with, and all stay.
    """
    network = train_on(docs, F.lit(True))
    if network is None:
        return docs
    packed = _packed(docs, "text")
    known = identify_language(packed, network).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return known.select(_unpacked(packed, docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies (five-word shingles, similarity 0.8), keep the document with the smallest id.

    A document without an id stays only if none of its group has one.  Texts that share an id are documents of their own.
    Rows that repeat both id and text are copies too: one of them stays.
    """
    keyed = with_row_key(docs)
    linked = link_similar(keyed, id="row_key", length=5, percent=80).groupBy("row_key").agg(F.count("*").alias("times"), F.min("component_id").alias("component_id"))
    linked = stored(linked.where("times > 1 or component_id <> row_key"), "copies")
    others = linked.where("component_id <> row_key").select("row_key", "component_id")
    grouped = others.union(others.select("component_id", "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    firsts = keyed.select("row_key", "doc_id").join(grouped, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    copies = stored(grouped.select("row_key").join(firsts, "row_key", "left_anti"), "left-out")
    repeated = linked.where("times > 1").select("row_key").join(copies, "row_key", "left_anti")
    once = keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["doc_id", "text"])
    columns = _unpacked(keyed, docs)
    return keyed.join(copies.union(repeated), "row_key", "left_anti").select(columns).union(once.select(columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur elsewhere; drop documents of which nothing is left."""
    sized = [c for c in docs.columns if c == "n_chars"]
    packed = _packed(docs, "text", *sized)
    cut = remove_repeats(packed, length=REPEATED_WORDS).where("n_removed = 0 or n_removed < n_words")
    for c in sized:
        cut = cut.withColumn(c, F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType))
    return cut.select(_unpacked(packed, docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a slightly changed one.

    Items of one or two words, such as bare answers, are ordinary words of any text and drop nothing.
    """
    keyed = with_row_key(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id="row_key").where(F.col("end") - F.col("begin") >= LEAST_LEAKED_WORDS).select("row_key").distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(_unpacked(keyed, docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights.  ``repetition`` counts a document's copies from 1."""
    docs = docs.drop("repetition")
    keyed = with_row_key(docs, "source")
    copies = mix_sources(keyed, id="row_key").where("copies > 0").groupBy("row_key").agg(F.max("copies").alias("copies"))
    repeated = keyed.join(copies, "row_key").withColumn("repetition", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*_unpacked(keyed, docs), "repetition")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
