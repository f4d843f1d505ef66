"""Whitening of embeddings by an exact covariance.

Entries become fixed-point integers.  Each batch of vectors is shifted to
start at zero and cut into bit planes: one bit per row, 64 rows to a word.
The number of common bits of two planes, weighted by their places, adds up to
the exact cross-products of all dimensions.  Tasks send one total per pair of
dimensions; the covariance is centred in integers and only then becomes
floating point for the eigenvectors.

Vectors that are NULL, empty or hold NULL or non-finite entries take no part,
nor do those whose length is not the most common one.  Entries beyond
``LARGEST`` count as that value.  Repeated rows and ids count separately.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1024
SHIFT = 100_000
LARGEST = 2.0**14
#: Variance below this share of the total is rounding, not a component.
LEAST_SHARE = 1e-12
TOTAL = T.DecimalType(38, 0)


def fixed_point_groups(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a batch by length: their row numbers and a matrix of fixed-point integers."""
    starts = lists.offsets.to_numpy()[:-1]
    lengths = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()), 0)
    values = lists.values.to_numpy(zero_copy_only=False).astype(np.float64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        x = values[starts[rows][:, None] + np.arange(length)]
        finite = np.isfinite(x).all(axis=1)
        if finite.any():
            yield rows[finite], np.floor(SCALE * np.clip(x[finite], -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of ``x[:, a] * x[:, b]`` as Python integers, from common bits of bit planes."""
    lowest = x.min(axis=0)
    y = x - lowest
    n, dims = x.shape
    bits = max(1, int(y.max()).bit_length())
    padded = np.zeros((dims, -(-n // 64) * 64), dtype=np.int64)
    padded[:, :n] = y.T
    planes = np.stack([np.packbits((padded >> p & 1).astype(np.uint8), axis=1).view(np.uint64) for p in range(bits)])
    by_place = np.zeros((2 * bits - 1, dims, dims), dtype=np.int64)
    for a in range(dims):
        for p in range(bits):
            common = np.bitwise_count(planes[:, a:] & planes[p, a]).sum(axis=2, dtype=np.int64)
            by_place[p : p + bits, a, a:] += common
    total = sum(by_place[place].astype(object) << place for place in range(2 * bits - 1))
    total = np.triu(total) + np.triu(total, 1).T
    sums, low = y.sum(axis=0).astype(object), lowest.astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of one task: rows ``(dims, a, b, total)``, where ``b`` is -1 for plain sums and ``a`` too for the count."""
    found: dict[int, list] = {}
    for batch in batches:
        for _, x in fixed_point_groups(batch.column(0)):
            held = found.setdefault(x.shape[1], [0, 0, 0])
            for i, part in enumerate((len(x), x.sum(axis=0).astype(object), cross_products(x))):
                held[i] = held[i] + part
    for dims, (n, sums, products) in found.items():
        rows = [(-1, -1, n), *((a, -1, sums[a]) for a in range(dims)), *((a, b, products[a, b]) for a in range(dims) for b in range(a, dims))]
        a, b, total = zip(*rows)
        columns = [pa.array([dims] * len(rows), pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["dims", "a", "b", "total"])


@dataclass
class Whitening:
    """Components of a set of vectors and what is needed to project on them."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per column
    eigenvalues: np.ndarray
    explained: list[float]

    def apply(self, embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
        """``vec_id``, ``deviation`` (exact; NULL beyond 38 digits) and ``whitened`` (one value per component)."""
        n, dims = self.n, len(self.sums)
        # The mean in whole steps and its rest, in two halves, keep all sums within 64 bits.
        whole = np.array([s // n for s in self.sums], dtype=np.int64)
        rest = np.array([s % n for s in self.sums], dtype=np.int64)
        halves = np.stack([rest >> 20, rest & (2**20 - 1)], axis=1)
        rest_squares = sum(int(r) ** 2 for r in rest)
        projection = self.components / np.sqrt(self.eigenvalues)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, x in fixed_point_groups(batch.column(1)):
                    if x.shape[1] != dims:
                        continue
                    step = x - whole
                    squares, mixed = (step * step).sum(axis=1).tolist(), (step @ halves).tolist()
                    exact = [n * n * square - 2 * n * ((high << 20) + low) + rest_squares for square, (high, low) in zip(squares, mixed)]
                    whitened = (step - rest / n) @ projection
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows)),
                            pa.array([Decimal(d) if d < 10**38 else None for d in exact], pa.decimal128(38, 0)),
                            pa.array(list(whitened), pa.list_(pa.float64())),
                        ],
                        ["vec_id", "deviation", "whitened"],
                    )

        schema = T.StructType([T.StructField("vec_id", embeddings.schema[vec_id].dataType), T.StructField("deviation", TOTAL), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
        return embeddings.select(vec_id, F.col(vector).cast("array<double>")).mapInArrow(project, schema)


def fit_whitening(embeddings: DataFrame, count: int, vector: str = "embedding") -> Whitening | None:
    """The ``count`` components of largest variance, or fewer where the vectors vary in fewer directions.

    ``None`` without usable vectors.  One number per pair of dimensions reaches the driver.
    """
    parts = embeddings.select(F.col(vector).cast("array<double>")).mapInArrow(_scatter, "dims int, a int, b int, total decimal(38,0)")
    totals = {(r.dims, r.a, r.b): int(r.total) for r in parts.groupBy("dims", "a", "b").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return None
    n, dims = max((total, dims) for (dims, a, _), total in totals.items() if a == -1)
    sums = [totals[dims, a, -1] for a in range(dims)]
    covariance = np.empty((dims, dims))
    for a in range(dims):
        for b in range(a, dims):
            # Whole numbers up to the division, which rounds once.
            covariance[a, b] = covariance[b, a] = (n * totals[dims, a, b] - sums[a] * sums[b]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [i for i in np.argsort(-values)[:count] if values[i] > LEAST_SHARE * trace]
    return Whitening(n, sums, vectors[:, order], values[order], [float(values[i] / trace) for i in order])


def identity_error(whitened: DataFrame, count: int, column: str = "whitened") -> float:
    """Largest entry, without sign, of the covariance of ``count`` whitened values minus the identity."""
    if not count:
        return 0.0
    value = [F.get(column, F.lit(i)) for i in range(count)]

    def error(a: int, b: int) -> Column:
        return F.abs(F.covar_pop(value[a], value[b]) - F.lit(1.0 if a == b else 0.0))

    return max(whitened.agg(*[error(a, b) for a in range(count) for b in range(a, count)]).first())
