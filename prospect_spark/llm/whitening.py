"""Whitening of embeddings from exact integer statistics.

Each entry c becomes the integer floor(SCALE * c).  The statistics take every
distinct integer vector once.  Their cross-products are counted on bits: a
block of vectors is shifted to start at zero, each bit of each dimension is
packed across the rows into words, and the set bits of two such planes in
common, weighted by their places, add up to the exact product.  The sums are
centred as integers before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.session import work_folder

SCALE = 64
#: Entries whose scaled value is not below this count as not finite: their products must fit the sums.
LIMIT = 1 << 44
#: Vectors whose bits are packed together.
BLOCK = 1 << 14
_LONG = 1 << 63


def integer_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix of scaled integers) for each length of vector; rows without a complete, finite vector are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False) * SCALE
    row = np.repeat(np.arange(len(lengths)), lengths)
    bad = np.bincount(row[~(np.abs(values) < LIMIT)], minlength=len(lengths)) > 0
    for length in np.unique(lengths[~bad & (lengths > 0)]):
        rows = np.flatnonzero(~bad & (lengths == length))
        keep = np.zeros(len(lengths), bool)
        keep[rows] = True
        yield rows, np.floor(values[keep[row]]).astype(np.int64).reshape(-1, length)


def cross_products(matrix: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns, as Python integers, by counting common bits."""
    rows, dims = matrix.shape
    low = matrix.min(axis=0)
    shifted = (matrix - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((bits * dims, (rows + 63) // 64 * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1)
        planes[bit * dims:(bit + 1) * dims, :packed.shape[1]] = packed
    words = planes.view(np.uint64)
    common = np.zeros((bits * dims, bits * dims), np.int64)
    for i in range(bits * dims):
        common[i, i:] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
    common = (common + np.triu(common, 1).T).reshape(bits, dims, bits, dims)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    products = np.zeros((dims, dims), kind)
    for a in range(bits):
        for b in range(bits):
            products += common[a, :, b].astype(kind) * (1 << a + b)
    sums, low = shifted.sum(axis=0).astype(object), low.astype(object)
    return products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector in the fewest bytes that hold all its entries, so that equal vectors have equal codes."""
    for batch in batches:
        for _, matrix in integer_vectors(batch.column(0)):
            size = np.maximum(np.abs(matrix).max(axis=1), np.abs(matrix + 1).max(axis=1))
            for width, low, high in ((1, 0, 1 << 7), (2, 1 << 7, 1 << 15), (8, 1 << 15, _LONG)):
                part = matrix[(size >= low) & (size < high)].astype(f"<i{width}")
                if len(part):
                    offsets = np.arange(len(part) + 1, dtype=np.int32) * (part.shape[1] * width)
                    codes = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(part.tobytes())])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), part.shape[1], np.int32)), codes], ["dims", "code"])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Matrices of up to BLOCK vectors of one length."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            dims = batch.column(0)[0].as_py()
            codes = batch.column(1).slice(at, BLOCK).to_pylist()
            for width in {len(c) // dims for c in codes}:
                yield np.frombuffer(b"".join(c for c in codes if len(c) == width * dims), f"<i{width}").reshape(-1, dims).astype(np.int64)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums (j = -1) and products of columns over a task's vectors."""
    sums = products = 0
    for matrix in _decoded(batches):
        sums, products = sums + matrix.sum(axis=0).astype(object), products + cross_products(matrix)
    if isinstance(products, np.ndarray):
        i, j = np.triu_indices(len(products))
        values = [Decimal(int(v)) for v in [*sums, *products[i, j]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(len(sums)), i), pa.int32()), pa.array(np.append(np.full(len(sums), -1), j), pa.int32()),
             pa.array(values, pa.decimal128(38, 0))], ["i", "j", "value"])


@dataclass(frozen=True)
class Whitening:
    """Statistics of the distinct vectors, and the directions in which they vary most.

    ``sums`` are exact sums of the scaled entries.  Column k of ``directions`` is
    the unit eigenvector with the k-th largest eigenvalue of the covariance; an
    eigenvalue that rounding cannot tell from zero is given as zero.
    """

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @classmethod
    def fit(cls, rows: DataFrame, vector_column: str, components: int = 16) -> Whitening:
        """Learn from all rows of ``rows`` whose vector is complete and finite.

        The driver gets one number for each pair of dimensions.  If vectors have
        several lengths, the most frequent one counts (the longest, if tied).
        """
        spark = rows.sparkSession
        path = work_folder(spark, "distinct-vectors")
        rows.select(vector_column).mapInArrow(_codes, "dims int, code binary").distinct().write.parquet(path)
        codes = spark.read.parquet(path)
        first = codes.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
        if first is None:
            return cls(0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
        dims, n = first
        codes = codes.where(F.col("dims") == dims)
        found = codes.mapInArrow(_scatter, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
        sums = [0] * dims
        for r in found:
            if r.j < 0:
                sums[r.i] = int(r.value)
        covariance = np.zeros((dims, dims))
        for r in found:
            if r.j >= 0:
                covariance[r.i, r.j] = covariance[r.j, r.i] = (n * int(r.value) - sums[r.i] * sums[r.j]) / (n * n)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        values = np.where(values > dims * np.finfo(float).eps * values[0], values, 0.0)
        trace = np.trace(covariance)
        fitted = cls(n, tuple(sums), np.ascontiguousarray(vectors), values, values / trace if trace else values, None)
        return cls(n, fitted.sums, fitted.directions, values, fitted.explained, fitted._identity_error(codes))

    def _identity_error(self, codes: DataFrame) -> float | None:
        """Largest absolute entry of the whitened vectors' covariance minus the identity, as measured."""
        varied = np.flatnonzero(self.eigenvalues)
        if not len(varied):
            return None

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(varied), len(varied)))
            for matrix in _decoded(batches):
                whitened = self.whiten(matrix)[:, varied]
                total += whitened.T @ whitened
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

        entries = codes.mapInArrow(products, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
        return entries.agg(F.max(F.abs(F.col("value") / self.n - (F.col("i") == F.col("j")).cast("int")))).first()[0]

    def _centred(self, matrix: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, exactly."""
        largest = max(int(np.abs(matrix).max(initial=0)) * self.n, *map(abs, self.sums))
        if len(self.sums) * (2 * largest) ** 2 < _LONG:
            return matrix * self.n - np.array(self.sums, np.int64)
        return matrix.astype(object) * self.n - np.array(self.sums, object)

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        """Scaled integer vectors, centred, along each direction in units of its standard deviation; NaN where nothing varies."""
        centred = (self._centred(matrix) / self.n).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.eigenvalues > 0, centred @ self.directions / np.sqrt(self.eigenvalues), np.nan)

    def transform(self, rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
        """One row for each usable vector of ``rows`` and component, numbered from 1.

        ``deviation`` is the squared length of n times the scaled vector less the
        sums (null if a long can't hold it).  ``whitened`` is null for a direction
        without variance.  Vectors that are null, hold null or non-finite entries
        or have another length than those learnt from give no row; repeated rows
        and null ids are kept.
        """
        schema = pa.schema([("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.float64()),
                            ("explained", pa.float64()), ("identity_error", pa.float64())])
        count = len(self.eigenvalues)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for kept, matrix in integer_vectors(batch.column(1)):
                    if matrix.shape[1] != len(self.sums):
                        continue
                    squares = (self._centred(matrix) ** 2).sum(axis=1)
                    deviation = [int(s) if s < _LONG else None for s in squares.tolist()]
                    size = len(kept) * count
                    columns = [np.tile(np.arange(1, count + 1), len(kept)), np.full(size, self.n), None,
                               self.whiten(matrix).ravel(), np.tile(self.explained, len(kept)), [self.identity_error] * size]
                    columns[2] = pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(kept)), count)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.repeat(kept, count))),
                         *(c if isinstance(c, pa.Array) else pa.array(c, f.type, from_pandas=True) for c, f in zip(columns, schema))],
                        ["id", *schema.names])

        id_type = rows.select(id_column).schema[0].dataType.simpleString()
        out = rows.select(F.col(id_column).alias("id"), vector_column).mapInArrow(
            apply, f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
        return out.withColumnRenamed("id", id_column)
