"""Vectors of floating-point numbers as vectors of integers, and exact inner products of these."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def to_integers(vectors: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Columns id, label and vector, where a component x becomes floor(scale * x); rows without a finite vector are left out."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(finite(vector)).select(F.col(id).alias("id"), F.col(label).alias("label"), whole.alias("vector"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Cut integers into limbs of so many bits, the lowest first; the last one has the sign."""
    out = []
    while len(numbers) and (numbers.min(initial=0) < -(1 << bits) or numbers.max(initial=0) >= 1 << bits):
        out.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*out, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, which must fit 64 bits.

    Floating-point matrix products are fast, and exact as long as their sums stay within 2**53.  Limbs are short enough
    for that; their products are put together as integers.
    """
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total
