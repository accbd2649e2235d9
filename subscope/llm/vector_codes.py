"""Compress vectors to short codes.

Vectors become integers and are cut into equal parts.  Each part position has a codebook of a few entries,
and a vector's code names the nearest entry for each of its parts.  Codebooks start from the rows with the
smallest ids and move to the mean of what they stand for, over all rows, a few times.

All distances are exact integers, so a code depends neither on the order of rows nor on how Spark
deals them out.  Only codebooks, which have a fixed size, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.grouping import join_totals
from subscope.llm.integer_vectors import exact_products, matrix, to_integers
from subscope.llm.storage import stored

BATCH_VECTORS = 4096


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the index of the nearest entry, the first of equals, and its squared distance."""
    parts, _, width = codebooks.shape
    codes, errors = np.empty((2, len(vectors), parts), dtype=np.int64)
    for p, entries in enumerate(codebooks):
        own = vectors[:, p * width : (p + 1) * width]
        squares = (own * own).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)
        distances = squares - 2 * exact_products(own, entries)
        codes[:, p] = distances.argmin(axis=1)
        errors[:, p] = distances.min(axis=1)
    return codes, errors


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_VECTORS):
            yield batch.slice(at, BATCH_VECTORS)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in _slices(batches):
            values = matrix(batch.column("vector"))
            codes, _ = nearest(values, codebooks)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], values[:, p * width : (p + 1) * width])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "members": counts[part, entry], "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    found = vectors.select("vector").mapInArrow(add_up, "part bigint, entry bigint, members bigint, sums array<bigint>")
    totals = found.groupBy("part", "entry").agg(F.sum("members").alias("members"), *[F.sum(F.col("sums")[k]).alias(f"sum{k}") for k in range(width)])
    out = codebooks.copy()
    for row in totals.collect():
        out[row.part, row.entry] = [row[f"sum{k}"] // row.members for k in range(width)]
    return out


def compress_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> DataFrame:
    """Give each vector a code of ``parts`` codebook indices, two hexadecimal digits each.

    Returns ``id``, code, error (squared distance between the vector and what its code stands for), label_error (the
    errors of all rows with the same label, null being one too) and codebooks_sha256 (of all entries' numbers).
    A component x counts as floor(scale * x).  Vectors that are null or hold a null or a number that isn't finite get no
    row, nor do those whose length isn't that of the row with the smallest id, or empty ones.  That length must be a
    multiple of ``parts``.  Repeated rows each get a row, and ids may be null or repeat.  With fewer than ``entries``
    rows, codebooks are smaller.  Squared lengths must fit 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    whole = to_integers(vectors, id, vector, label, scale).where(F.size("vector") > 0)
    order = [F.asc_nulls_last("id"), "vector"]
    first = whole.orderBy(*order).select(F.size("vector").alias("size")).first()
    size = first["size"] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("vector") == size)
    start = np.array([r.vector for r in whole.orderBy(*order).limit(entries).collect()], dtype=np.int64).reshape(-1, parts, size // parts)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        codebooks = _moved(whole, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            codes, errors = nearest(matrix(batch.column("vector")), codebooks)
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(digits, pa.string()), pa.array(errors.sum(axis=1))], names=["id", "label", "code", "error"])

    kinds = {c: whole.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = stored(whole.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint"), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    return join_totals(coded, totals, "label", "members").select(F.col("id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
