"""Rare languages are learned however many documents the others have."""

from pyspark.sql import functions as F

from subscope.llm.language_id import identify_language, train_on


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    # Made-up languages: 20,000 documents of one set of letters, three of another.
    documents = spark.range(20_003).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(F.col("doc_id") < 3, "xb").otherwise("xa").alias("lang"),
        F.translate(F.sha2(F.col("doc_id").cast("string"), 256), "0123456789abcdef", "abcdefgh abcdefg").alias("common"),
        F.translate(F.sha2(F.col("doc_id").cast("string"), 256), "0123456789abcdef", "opqrstuv opqrstu").alias("rare"),
    ).select("doc_id", "lang", F.when(F.col("lang") == "xb", F.col("rare")).otherwise(F.col("common")).alias("text"))
    network = train_on(documents, F.lit(True), sample=400)
    assert network.languages == ["xa", "xb"]
    found = identify_language(documents.where("doc_id < 6"), network).collect()
    assert all(r.lang_pred == r.lang for r in found)
