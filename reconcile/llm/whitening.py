"""Whitening of embeddings: their strongest directions, each scaled to variance one.

The directions are the leading eigenvectors of the covariance matrix V. V itself is never built.
A block of trial vectors Q goes through a Chebyshev polynomial of V, whose recurrence needs only
the products VQ. Each product is one distributed pass: every task centres its rows X and returns
its share of Xᵀ(XQ), as many numbers as Q has. The polynomial is small on the part of the
spectrum that isn't wanted and grows fast above it, so a few passes leave little but the wanted
directions in Q. QR and a Rayleigh-Ritz step then read them off, and the rounds go on until the
residuals show that no direction can turn any further.

Entries c are taken as whole numbers floor(64 c) + 1,000,000, and centred as (n x - S) / n from
exact sums S, so nothing is lost by cancellation. Each distinct vector counts once.

Defined results for odd input: vectors that are null or hold nulls, NaN or infinite entries are
dropped, and so are those of another length than most have (of equally common lengths the
longest counts). Repeated rows are returned each. Directions without variance are left out, so
fewer than two distinct vectors, or an empty table, give no rows. Sums too large for a 64-bit
number stop the job. Other columns are kept by `whiten`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from reconcile.session import stored

SCALE, SHIFT = 64, 1_000_000
#: A polynomial may raise the strongest direction over the weakest wanted one by this, at most.
MAX_SPREAD = 1e6
#: Residuals, relative to the largest eigenvalue, at which directions count as exact.
EXACT = 1e-14
MAX_ROUNDS = 200


def whole(vector: Column) -> Column:
    """A vector's entries as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)


def usable(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of `embeddings` with a full, finite vector of the usual length, and its whole numbers `x`."""
    vector = F.col(f"`{column}`")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = embeddings.where((F.size(vector) > 0) & finite)
    length = rows.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size(vector) == (length["d"] if length else 0)).withColumn("x", whole(vector))


@dataclass(frozen=True)
class Whitening:
    """Directions (columns) and eigenvalues of the covariance of `n` vectors with sums `sums`."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class _Covariance:
    """Products of the covariance matrix with blocks of vectors, each one pass over the data."""

    def __init__(self, vectors: DataFrame) -> None:
        self.vectors = vectors
        d = vectors.select(F.size("x")).first()
        self.d = d[0] if d else 0
        found = vectors.agg(F.count("x"), *[F.sum(F.get("x", F.lit(i))) for i in range(self.d)]).first()
        self.n, self.sums = found[0], np.array(found[1:], np.int64)

    def times(self, block: np.ndarray) -> np.ndarray:
        n, sums, d = self.n, self.sums, self.d

        def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = (n * _rows(batch["x"], d) - sums) / n
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

        shares = self.vectors.mapInArrow(share, "place long, value double")
        found = dict(map(tuple, shares.groupBy("place").agg(F.sum("value")).collect()))  # as many rows as `block` has numbers
        return np.array([found[i] for i in range(block.size)]).reshape(block.shape) / n

    def trace(self) -> float:
        centred = F.aggregate(
            F.zip_with("x", F.array(*map(F.lit, self.sums.tolist())), lambda x, s: (x * self.n - s) / F.lit(float(self.n))),
            F.lit(0.0),
            lambda total, c: total + c * c,
        )
        return self.vectors.agg(F.sum(centred)).first()[0] / self.n


def _lower_bound(covariance: _Covariance, steps: int, random: np.random.Generator) -> float:
    """A value below all eigenvalues, from a few Lanczos steps."""
    q = random.standard_normal((covariance.d, 1))
    basis, small = [q / np.linalg.norm(q)], np.zeros((steps, steps))
    for k in range(steps):
        w = covariance.times(basis[-1])
        for _ in range(2):
            for j, b in enumerate(basis):
                part = (b.T @ w).item()
                small[j, k] += part
                w = w - part * b
        rest = float(np.linalg.norm(w))
        if k + 1 == steps or rest < 1e-9 * small[0, 0]:
            return max(0.0, float(np.linalg.eigvalsh((small + small.T)[: k + 1, : k + 1] / 2)[0]) - rest)
        basis.append(w / rest)
    return 0.0


def _filtered(covariance: _Covariance, block: np.ndarray, low: float, high: float, top: float, wanted: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that stays small on [low, high], times `block`."""
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-12 * high)
    gain = lambda e: np.arccosh(max(1.0, (e - centre) / half))  # noise-free growth by degree
    degree = int(np.clip(np.log(MAX_SPREAD) / max(gain(top) - gain(wanted), 1e-9), 1, 12))
    # Scaled so that the largest value stays near one.
    scale = first = half / (top - centre)
    before, now = block, (covariance.times(block) - centre * block) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (covariance.times(now) - centre * now) - scale * following * before
        scale = following
    return now


def fit(vectors: DataFrame, components: int = 16, seed: int = 0) -> Whitening:
    """The strongest `components` directions of distinct whole-number vectors (column x)."""
    covariance = _Covariance(vectors)
    d = covariance.d
    if covariance.n < 2:
        return Whitening(covariance.n, covariance.sums, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    random = np.random.default_rng(seed)
    wanted, width = min(components, d), min(d, 2 * components)
    block = np.linalg.qr(random.standard_normal((d, width)))[0]
    low = _lower_bound(covariance, min(d, 8), random) if width < d else 0.0
    best = np.inf
    for _ in range(MAX_ROUNDS):
        image = covariance.times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.abs(image - block * values)[:, :wanted].max() / max(values[0], 1e-300)
        if width == d or residual <= EXACT or (residual < 1e-11 and residual > best / 2):
            break
        best = min(best, residual)
        block = np.linalg.qr(_filtered(covariance, block, min(low, values[-1]), values[-1], values[0], values[wanted - 1]))[0]
    else:
        raise RuntimeError(f"directions not exact after {MAX_ROUNDS} rounds: residual {best:.1e}")
    kept = int((values[:wanted] > 1e-12 * max(values[0], 1e-300)).sum())
    directions, variances = block[:, :kept], values[:kept]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance.times(scaled) - np.eye(kept)).max() if kept else 0.0
    return Whitening(covariance.n, covariance.sums, directions, variances, covariance.trace(), float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """`rows` (with the column x) plus `whitened`: an array with one number for each direction."""
    schema = StructType([*(f for f in rows.schema.fields if f.name != "whitened"), StructField("whitened", ArrayType(DoubleType()))])
    scaled = model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (model.n * _rows(batch["x"], len(model.sums)) - model.sums) / max(model.n, 1) @ scaled
            offsets = np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1]
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return rows.drop("whitened").mapInArrow(project, schema)


def whitened_components(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row for each usable row of `embeddings` (vec_id, embedding) and direction, the strongest first.

    vec_id, component (from 1), n (distinct vectors), deviation (squared distance from the mean,
    times n squared), whitened, explained (the direction's share of the variance) and
    identity_error (how far the whitened vectors' covariance is from the identity, at most).
    """
    rows = usable(embeddings.select("vec_id", "embedding")).select("vec_id", "x")
    model = fit(stored(rows.select("x").distinct()), components)
    sums = F.array(*map(F.lit, model.sums.tolist())).cast(ArrayType(LongType()))
    apart = F.zip_with("x", sums, lambda x, s: x * F.lit(model.n) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, c: total + c * c)
    explained = F.array(*map(F.lit, (model.variances / max(model.total_variance, 1e-300)).tolist())).cast(ArrayType(DoubleType()))
    found = whiten(rows, model).withColumn("deviation", deviation)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
