"""A compact test whether a key may be in a set, for keeping rows out of a shuffle.

A Bloom filter with one hash: a bitmap in which every key of the set has its bit.  A
key whose bit isn't set is surely not in the set.  The bitmap is built by Spark
aggregations and reaches the executors as one array, whose size is bounded; with more keys than it was
made for it lets more rows pass, and never keeps one out that is in the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
# The bitmap has so many 64-bit words: eight kilobytes at least, eight megabytes at most.
LEAST_WORDS, MOST_WORDS = 1 << 10, 1 << 20


def _bit_of(key: Column, words: int) -> tuple[Column, Column]:
    """The word that holds a key's bit, and that bit."""
    place = F.pmod(F.xxhash64(key), F.lit(words * 64))
    return F.shiftright(place, 6).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def may_contain(keys: DataFrame, name: str) -> Column:
    """A condition on column ``name`` that holds for every value in column ``name`` of ``keys``, and for few others."""
    most = keys.count() * BITS_PER_KEY // 64
    words = min(MOST_WORDS, max(LEAST_WORDS, 1 << most.bit_length()))
    word, bit = _bit_of(F.col(name), words)
    held = keys.select(word.alias("word"), bit.alias("bit")).union(keys.sparkSession.range(words).select(F.col("id").cast("int"), F.lit(0).cast("long")))
    by_word = held.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    bitmap = by_word.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bitmap")).scalar()
    return F.get(bitmap, word).bitwiseAND(bit) != 0
