"""Whitening of vectors by spectrum slicing.

The leading principal components come from the covariance of all vectors, a
matrix as wide as one vector.  Executors sum it; the driver finds its largest
eigenvalues one by one.  The LDL' factors of the covariance less a shift have
as many positive pivots as there are eigenvalues above the shift (the inertia),
so bisecting the shift isolates the n-th largest.  Rayleigh quotient iteration
then finds value and vector to full precision, and two more counts certify that
it is the n-th and not a neighbour.

Components of the vectors are whole numbers (``v``, see
:func:`fundlens.llm.nearest.quantized`).  They are centred by the nearest whole
mean before they are multiplied, so all sums are exact as long as they stay
below 2^53, and a constant added to every component changes nothing.

Defined cases: shorter vectors count as filled up with zeros; repeated rows
count as often as they occur; components without variance are left out, so a
table of equal vectors, or of one or none, has no component at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

CHUNK_ROWS = 4096
LEAST_SHARE = 1e-11  # of the total variance; below it rounding hides a component
MOST_STEPS = 40


@dataclass
class Whitening:
    """A fitted transform: ``count`` vectors with component ``sums``,
    ``axes`` (one unit eigenvector per row) and their ``variances``."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return [float(v / self.total_variance) for v in self.variances]


def _rows(column: pa.Array, width: int) -> Iterable[np.ndarray]:
    """The vectors of a list column, filled up to ``width``, as matrices of at
    most ``CHUNK_ROWS`` rows."""
    for first in range(0, len(column), CHUNK_ROWS):
        part = column.slice(first, CHUNK_ROWS)
        flat = part.flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(np.asarray(part.offsets))
        out = np.zeros((len(part), width), dtype=flat.dtype)
        row = np.repeat(np.arange(len(part)), sizes)
        out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
        yield out


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(matrix of rows)``, itself a matrix, over all rows.

    Each task adds up its own rows first.  The partial matrices are shuffled by
    matrix row and added there, so neither the driver nor one task receives a
    matrix per task."""

    def partial(batches):
        total = None
        for batch in batches:
            for rows in _rows(batch.column(0), width):
                part = measure(rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["place", "sums"]
            )

    def added(batches):
        totals = {}
        for batch in batches:
            for place, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums = sums.values.to_numpy()
                totals[place] = totals[place] + sums if place in totals else sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["place", "sums"]
        )

    schema = "place int, sums array<double>"
    parts = vectors.mapInArrow(partial, schema).repartition("place").mapInArrow(added, schema)
    return np.array([r["sums"] for r in sorted(parts.collect(), key=lambda r: r["place"])])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same
    eigenvalues, by Householder reflections."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x /= length
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL'
    factors of the shifted matrix.  In tridiagonal form they are stable without
    exchanging rows."""
    pivot, above = 1.0, 0
    for own, square in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = own - shift - square / pivot or -1e-300
        above += pivot > 0
    return above


def _refined(matrix: np.ndarray, shift: float, known: np.ndarray, number: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to ``known``."""
    size = np.abs(matrix).max()
    free = lambda x: x - known.T @ (known @ x)
    x = free(np.random.default_rng(number).normal(size=len(matrix)))
    x /= np.linalg.norm(x)
    value, last = shift, np.inf
    for _ in range(MOST_STEPS):
        try:
            y = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            y = np.linalg.solve(matrix - (value + 1e-14 * size) * np.eye(len(matrix)), x)
        x = free(free(y / np.linalg.norm(y)))
        x /= np.linalg.norm(x)
        value = float(x @ matrix @ x)
        rest = np.linalg.norm(free(matrix @ x) - value * x)
        if rest >= last / 2 and last < 1e-12 * size * len(matrix):
            break
        last = rest
    return value, x


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as rows; fewer if the rest has no variance."""
    values, axes = [], np.empty((0, len(matrix)))
    total = float(np.trace(matrix))
    diagonal, beside = tridiagonal(matrix)
    above = lambda shift: eigenvalues_above(diagonal, beside, shift)
    blur = 1e-13 * total
    least = max(LEAST_SHARE * total, 0.0)
    for number in range(1, min(most, len(matrix)) + 1):
        if not total > 0 or above(least) < number:
            break
        low, high = least, total + blur
        while True:  # the number-th largest lies between low and high
            middle = (low + high) / 2
            if above(middle) >= number:
                low = middle
            else:
                high = middle
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low <= blur:
                value, axis = _refined(matrix, (low + high) / 2, axes, number)
                certain = above(value - blur) >= number > above(value + blur)
                if certain or high - low <= blur:
                    break
        values.append(value)
        axes = np.vstack([axes, axis])
    return np.array(values), axes


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fits on every row of ``vectors`` (column ``v``)."""
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return Whitening(0, np.zeros(0), np.empty((0, 0)), np.zeros(0), 0.0)
    found = _summed(vectors.select("v"), width, lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0, dtype=np.float64)])[None, :])
    count, sums = int(found[0][0]), found[0][1:]
    centre = np.rint(sums / count)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows.astype(np.float64) - centre
        return centred.T @ centred

    off = (sums - count * centre) / count
    covariance = _summed(vectors.select("v"), len(sums), products) / count - np.outer(off, off)
    variances, axes = leading_components(covariance, components)
    return Whitening(count, sums, axes, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, its values along the components in units
    of their standard deviation, and ``deviation``, the exact squared distance
    from the mean times the squared number of fitted vectors (null where that
    exceeds a long)."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    fields = [*kept, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]
    names = [f.name for f in fields]
    place = [f.name for f in kept].index("v")

    def run(batches):
        known = shared.value
        scaled = (known.axes / np.sqrt(known.variances)[:, None]).T
        for batch in batches:
            whitened, deviation = [], []
            for rows in _rows(batch.column(place), len(known.sums)):
                apart = known.count * rows - known.sums.astype(np.int64)
                whitened.append((apart / known.count) @ scaled)
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
                deviation.append(pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits))
            flat = np.concatenate(whitened) if whitened else np.empty((0, len(known.axes)))
            offsets = pa.array(np.arange(len(batch) + 1) * len(known.axes), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(flat.ravel())), pa.concat_arrays(deviation or [pa.array([], pa.int64())])],
                names=names,
            )

    return vectors.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, StructType(fields))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity:
    the largest difference of any entry."""
    values = whitened.select("whitened")
    width = whitened.agg(F.max(F.size("whitened"))).first()[0]
    if not width:
        return 0.0
    found = _summed(values, width, lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0)])[None, :])
    count, mean = found[0][0], found[0][1:] / found[0][0]
    covariance = _summed(values, len(mean), lambda rows: (rows - mean).T @ (rows - mean)) / count
    return float(np.abs(covariance - np.eye(len(mean))).max())
