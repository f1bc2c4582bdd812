"""Whitening of embedding vectors with exact principal components.

Entries are rounded down to a grid of integers, so the sums behind the covariance are exact
and the same for any partitioning. Its components come from the exact characteristic
polynomial, found modulo many primes at once. Each distinct vector counts once, so copies
don't pull the components towards them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import characteristic
from starmart.llm.tables import written

_RESULT = pa.schema([
    ("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
    ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
_DDL = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(vector: str, scale: int) -> Column:
    """Each entry times ``scale``, rounded down."""
    return F.transform(F.col(vector), lambda c: F.floor(F.lit(scale) * c.cast("double")))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(sums: DataFrame) -> list:
    """The sums over all rows of each place in an array."""
    rows = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return [r["total"] for r in sorted(rows, key=lambda r: r["pos"])]


def exact_sums(fit: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums of all entries and of all products of two entries, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size), object)
        for batch in batches:
            rows = _rows(batch.column(0))
            most = max(int(rows.max()), -int(rows.min()), 1) if len(rows) else 1
            exact = (1 << 53) // most**2  # rows whose products a double adds without rounding
            if not exact:
                rows, exact = rows.astype(object), len(rows)
            for at in range(0, len(rows), exact):
                some = rows[at:at + exact]
                some = some if some.dtype == object else some.astype(float)
                for part, value in ((total[:1], some.sum(0)[None]), (total[1:], some.T @ some)):
                    part += value if value.dtype == object else value.astype(np.int64).astype(object)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[Decimal(x) for x in total.ravel()]], pa.list_(pa.decimal128(38, 0)))})

    total = np.array([int(x) for x in _added(fit.mapInArrow(run, "sums array<decimal(38,0)>"))], object).reshape(size + 1, size)
    return total[0], total[1:]


def principal_components(fit: DataFrame, scatter: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The largest positive eigenvalues of an integer scatter matrix and their unit vectors, as columns.

    Primes and components are spread over the cluster; ``fit`` only names the session."""
    context, size, trace = fit.sparkSession.sparkContext, len(scatter), int(np.trace(scatter))
    if not trace:
        return [], np.zeros((size, 0))
    moduli = characteristic.primes(int(log2(2 * characteristic.polynomial_bound(trace, size)) / 30.9) + 2)
    shared = context.broadcast(scatter)
    residues = context.parallelize(moduli).map(lambda p: characteristic.polynomial_modulo(shared.value, p)).collect()
    roots = [r for r in characteristic.largest_roots(characteristic.combined(moduli, residues), count) if r > 0]
    vectors = context.parallelize(list(enumerate(roots)), len(roots)).map(lambda kr: characteristic.null_vector(shared.value, kr[1], kr[0])).collect()
    for k, root in enumerate(roots):  # vectors of one repeated root are independent, but not yet orthogonal
        for j in range(k):
            if root - roots[j] in (-1, 0, 1):
                vectors[k] = vectors[k] - (vectors[k] @ vectors[j]) * vectors[j]
                vectors[k] /= np.linalg.norm(vectors[k])
    return [r / (1 << characteristic.ROOT_BITS) for r in roots], np.column_stack(vectors)


def _squares(rows: np.ndarray) -> list[int | None]:
    """The sum of squares of each row; null if it exceeds 64 bits."""
    most = max(int(rows.max()), -int(rows.min())) if rows.size else 0
    if rows.dtype != object and most <= isqrt((1 << 63) // rows.shape[1]):
        return (rows * rows).sum(1).tolist()
    return [s if s < 1 << 63 else None for s in (sum(int(x) ** 2 for x in row) for row in rows)]


def whitened(vectors: DataFrame, components: int = 16, scale: int = 64, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector and principal component: ``whitened``, its place along that component in standard
    deviations, and ``explained``, the component's share of the variance.

    ``n`` is the number of distinct vectors on the grid. ``deviation`` is n**2 times the squared distance from
    their mean, in grid steps. ``identity_error`` is how far the whitened vectors' covariance is from the
    identity at most. All are the same if a constant is added to every entry.

    Vectors that are null or have null or infinite entries or NaN are left out, also if all
    are. Components without variance are left out; a single distinct vector has none. Copies
    and repeated ids each give rows. All vectors must have one length."""
    kept = vectors.where(usable(vector)).select(F.col(id).cast("long").alias("vec_id"), on_grid(vector, scale).alias("x"))
    fit = written(kept.select("x").distinct(), "distinct_vectors")
    n, least, size = fit.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != size:
        raise ValueError(f"vectors of {least} and {size} entries can't be compared")
    if not size:
        return vectors.sparkSession.createDataFrame([], _DDL)
    sums, products = exact_sums(fit, size)
    scatter = n * products - np.outer(sums, sums)  # n**2 times the covariance
    values, axes = principal_components(fit, scatter, components)
    onto, small = axes / np.sqrt(values), n * int(max(abs(sums)) + 1) < 1 << 62

    def centred(column: pa.ListArray) -> np.ndarray:
        rows = _rows(column)
        fits = small and (not rows.size or n * max(int(rows.max()), -int(rows.min())) < 1 << 62)
        return n * rows - sums.astype(np.int64) if fits else n * rows.astype(object) - sums

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(batch.column(0)).astype(float) @ onto
            yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate((rows.sum(0), (rows.T @ rows).ravel()))], pa.list_(pa.float64()))})

    k = len(values)
    found = np.array(_added(fit.mapInArrow(moments, "sums array<double>")) if k else []) / n
    error = float(abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max()) if k else 0.0
    explained = np.array(values) / float(np.trace(scatter) or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows, size = centred(part.column(1)), len(part)
                each = np.repeat(np.arange(size), k)
                columns = [
                    part.column(0).take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype=np.int32), size), np.full(size * k, n),
                    pa.array(_squares(rows), pa.int64()).take(pa.array(each)), (rows.astype(float) @ onto).ravel(), np.tile(explained, size), np.full(size * k, error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=_RESULT)

    return kept.mapInArrow(run, _DDL)
