"""Embedding columns as NumPy matrices, and which vectors can be compared at all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite numbers and is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared, in double precision."""
    vector = F.col("embedding").cast("array<double>")
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))))


def unit_rows(vectors: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as matrix rows, padded with zeros, and the length that each had."""
    rows = [np.frombuffer(v, dtype=np.float64) for v in vectors]
    sizes = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), int(sizes.max(initial=1))))
    for i, r in enumerate(rows):
        r = r / np.abs(r).max()  # squares of very large or small numbers would overflow or vanish
        out[i, : len(r)] = r / np.sqrt((r * r).sum())
    return out, sizes


def packed(column: pa.Array) -> pa.Array:
    """Lists of doubles as one binary value each, which moves and sorts faster."""
    return pa.array([np.asarray(v, dtype=np.float64).tobytes() for v in column.to_pylist()], type=pa.binary())


def signs(x: np.ndarray, seed: int, n: int) -> np.ndarray:
    """n bits per row: on which side of seeded random planes the vector lies."""
    planes = np.random.default_rng(seed).standard_normal((x.shape[1], n))
    return x @ planes > 0
