"""Whitening of embeddings by shifted CholeskyQR.

The covariance of long, badly scaled vectors loses digits when it is formed and
decomposed directly.  Here the centred rows are orthogonalised instead: each
pass sums the Gram matrix of the rows on the cluster, takes its Cholesky factor
R, and the next pass divides the rows by it through triangular solves.  A small
shift keeps the first factors regular even where dimensions depend on each
other; repeating the pass removes what the shift leaves.  The product of the
factors is the R of the rows' QR decomposition, and its singular vectors are
the components.

Only sums over the dimensions reach the driver; no pass shuffles or stores a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.vectors import finite, to_matrix

SCALE, OFFSET = 1024, 100_000
_LARGEST = 1 << 40  # larger entries count as this
PASSES = 3
_NO_VARIANCE = 1e-13  # share of the total variance below which a component is rounding


def whole_numbers(column: pa.ListArray, width: int) -> np.ndarray:
    """floor(1024 * c) + 100000 of every entry."""
    scaled = np.floor(SCALE * np.clip(to_matrix(column, width), -_LARGEST, _LARGEST))
    return np.clip(scaled, -_LARGEST, _LARGEST).astype(np.int64) + OFFSET


@dataclass
class Centre:
    """The exact mean of whole-number rows: ``whole + part / rows`` in each dimension."""

    rows: int
    whole: np.ndarray
    part: np.ndarray  # 0 to rows - 1

    @classmethod
    def of(cls, rows: int, sums: list[int]) -> Centre:
        return cls(rows, np.array([s // rows for s in sums], np.int64), np.array([s % rows for s in sums], np.int64))

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part / self.rows


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inverse(upper)`` by substitution."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _summed_products(vectors: DataFrame, transform: Callable[[pa.ListArray], np.ndarray]) -> np.ndarray:
    """The sum over all rows r of ``transform(r)`` times its own transpose."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = transform(batch.column(0))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(total.size), pa.int64()), "value": total.reshape(-1)})

    cells = vectors.select("vector").mapInArrow(gram, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")["value"].to_numpy()  # a value for each pair of dimensions
    width = int(round(len(found) ** 0.5))
    return found.reshape(width, width)


def _dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sums of their whole numbers by dimension."""
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows, width = size[0], size[1] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)  # Python's numbers don't overflow
        for batch in batches:
            if batch.num_rows:
                total = total + whole_numbers(batch.column(0), width).sum(axis=0).astype(object)
        yield pa.record_batch({
            "dimension": pa.array(range(width), pa.int32()), "value": pa.array(map(str, total), pa.string())})

    parts = vectors.select("vector").mapInArrow(add, "dimension int, value string")
    sums = parts.groupBy("dimension").agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value")).collect()
    return rows, [int(r["value"]) for r in sorted(sums, key=lambda r: r["dimension"])]


@dataclass
class Whitening:
    """Components as columns, with the variance of each."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, most_components: int = 8) -> Whitening | None:
    """Components of the ``vector`` column by falling variance; None if no row has a usable vector.

    Components without variance can't be whitened and are left out.
    """
    rows, sums = _dimension_sums(vectors)
    if not rows or not sums:
        return None
    centre, width = Centre.of(rows, sums), len(sums)
    factors: list[np.ndarray] = []

    def orthogonalised(column: pa.ListArray) -> np.ndarray:
        out = centre.centred(whole_numbers(column, width))
        for factor in factors:
            out = solve_rows(out, factor)
        return out

    total = 0.0
    for _ in range(PASSES):
        gram = _summed_products(vectors, orthogonalised)
        trace = float(np.trace(gram))
        if not trace:
            return Whitening(centre, np.zeros((width, 0)), np.zeros(0), 0.0)
        total = total or trace / rows
        shift = 100 * width * np.finfo(float).eps * trace
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T
        # After the first pass the Gram matrix is close to the identity, which the shift only scales.
        factors.append(factor / np.sqrt(1 + shift) if factors else factor)
    product = factors[0]
    for factor in factors[1:]:
        product = factor @ product
    _, spread, axes = np.linalg.svd(product)
    variances = spread**2 / rows
    kept = min(most_components, int((variances > _NO_VARIANCE * total).sum()))
    components = axes[:kept].T
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(kept)])
    return Whitening(centre, components * signs, variances[:kept], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest distance of an entry of the whitened rows' covariance from the identity matrix."""
    width = len(model.centre.whole)

    def with_one(column: pa.ListArray) -> np.ndarray:
        return np.column_stack([model.apply(whole_numbers(column, width)), np.ones(len(column))])

    sums = _summed_products(vectors, with_one) / model.centre.rows
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(df: DataFrame, row_id: str, vector: str, most_components: int = 8) -> DataFrame:
    """Every usable row's value on each component, scaled to variance 1.

    Returns id, component (from 1), n (rows of the fit), deviation (sum over the
    dimensions of (n*x - S)**2 for whole numbers x with sums S; exact, null
    beyond 38 digits), whitened, explained (the component's share of the
    variance) and identity_error.  Rows whose vector is null or holds a null or a
    value that isn't finite are left out.  Shorter vectors count as filled up with
    zeros.  Ids may repeat or be null; each row counts.  Without rows, or if all
    vectors are equal, the result is empty.
    """
    usable = df.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")).where(finite("vector"))
    model = fit(usable, most_components)
    id_type = df.schema[row_id].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return df.sparkSession.createDataFrame([], schema)
    centre, width, kept = model.centre, len(model.centre.whole), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = whole_numbers(batch.column(1), width)
            away = x - centre.whole
            largest = int(np.abs(away).max(initial=0))
            if largest * max(largest, int(centre.part.max())) * width >= 2**63:
                away = away.astype(object)  # Python's numbers don't overflow
            yield pa.record_batch([
                batch.column(0), pa.array(map(str, (away * away).sum(axis=1)), pa.string()),
                pa.array(map(str, (away * centre.part).sum(axis=1)), pa.string()),
                pa.FixedSizeListArray.from_arrays(model.apply(x).reshape(-1), kept).cast(pa.list_(pa.float64()))],
                names=["id", "squares", "crossed", "whitened"])

    # (n*x - S)**2 with S = n*whole + part, term by term
    n, part = centre.rows, sum(int(p) ** 2 for p in centre.part)
    deviation = F.expr(
        f"try_add(try_subtract(try_multiply({n * n}BD, cast(squares as decimal(38,0))), "
        f"try_multiply({2 * n}BD, cast(crossed as decimal(38,0)))), {part}BD)").cast("decimal(38,0)")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = usable.mapInArrow(project, f"id {id_type}, squares string, crossed string, whitened array<double>")
    return rows.select("id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(usable, model)).alias("identity_error"))
