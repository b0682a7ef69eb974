"""Whitening of vectors: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred rows ``A`` of the fit are orthogonalised without ever being gathered. Each pass sums the small Gram matrix
``Q'Q`` over all tasks, factors it into ``R'R`` and replaces every row by its product with ``R``'s inverse, a triangular
solve. A small shift of the diagonal keeps the first factorisation possible however close to dependent the columns are;
the next passes make up for it. The product of all ``R`` then holds what there is to know of ``A``: its singular value
decomposition gives the components, far more precisely than one of the covariance matrix would.

Only matrices as wide as the vectors leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, written
from crashlens.llm.vectors import matrix, whole_vectors

#: Passes at most, and how far from orthogonal the last one may leave the columns.
PASSES, TOLERANCE = 6, 1e-13
#: Share of the whole variance under which a component is rounding noise.
NOISE = 1e-22

_LONGEST = 2**63


class Whitening(NamedTuple):
    """A fit: number and exact sums of the distinct vectors, the components as columns, and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array(self.sums, dtype="float64") / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums over the dimensions of ``(n * x - sums) ** 2``; None where 64 bits don't hold it."""
        wide = x.astype(object)  # Python's integers have no limit
        squares, products = (wide * wide).sum(axis=1), (wide * np.array(self.sums, dtype=object)).sum(axis=1)
        exact = self.n**2 * squares - 2 * self.n * products + sum(s * s for s in self.sums)
        return [value if value < _LONGEST else None for value in exact]


def _summed(rows: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of what ``of`` makes of them, an array of bounded size."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = of(matrix(batch.column("x"), width))
                total = made if total is None else total + made
        if total is not None:
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    summed = rows.select("x").mapInArrow(partial, f"cell long, value {kind}").groupBy("cell")
    # Sums of whole numbers may pass 64 bits.
    value = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value"))
    return np.array([row.value for row in summed.agg(value.alias("value")).orderBy("cell").collect()])


def solve_upper(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for k in range(len(upper)):
        out[:, k] = (rows[:, k] - out[:, :k] @ upper[:k, k]) / upper[k, k]
    return out


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The first ``components`` of the distinct vectors in ``x``, by falling variance.

    There are fewer where the vectors vary in fewer directions, and none for a single vector. None for no vectors.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    fit = written(vectors.select(filled.alias("x")).distinct(), "distinct_vectors")
    n = fit.count()
    sums = [int(value) for value in _summed(fit, width, lambda x: x.sum(axis=0), "long")] if width else []
    mean = np.array(sums, dtype="float64") / n

    def gram(last: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The Gram matrix of the centred rows after ``last``."""

        def own(x: np.ndarray) -> np.ndarray:
            q = last(x - mean)
            return q.T @ q

        made = _summed(fit, width, own, "double")
        return made.reshape(round(len(made) ** 0.5), -1)

    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        for upper in factors:
            rows = solve_upper(rows, upper)
        return rows

    product, left = np.eye(width), gram(orthogonal) if width else np.zeros((0, 0))
    total = float(np.trace(left))
    while total > 0 and len(factors) < PASSES and np.abs(left - np.eye(width)).max() > TOLERANCE * width:
        size = np.linalg.norm(left, 2)
        try:
            if not factors:
                raise np.linalg.LinAlgError
            upper = np.linalg.cholesky(left).T
        except np.linalg.LinAlgError:
            upper = np.linalg.cholesky(left + 11 * width * (width + 1) * np.finfo("float64").eps * size * np.eye(width)).T
        factors.append(upper)
        product = upper @ product
        left = gram(orthogonal)

    # Dependent columns leave directions of no length behind, so what is left of the Gram matrix counts as well.
    lengths, turned = np.linalg.eigh(left)
    _, singular, directions = np.linalg.svd(np.sqrt(np.maximum(lengths, 0))[:, None] * turned.T @ product)
    kept = int((singular[:components] ** 2 > NOISE * total).sum()) if total > 0 else 0
    chosen, variances = directions[:kept].T, singular[:kept] ** 2 / n
    error = float(np.abs(gram(lambda rows: rows @ chosen / np.sqrt(variances)) / n - np.eye(kept)).max()) if kept else 0.0
    return Whitening(n, sums, chosen, variances, total / n, error)


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    ``vectors`` are ``id, x`` as ``vectors.whole_vectors`` gives them; repeated rows stay, but count once in the fit.
    ``deviation`` is the vector's exact squared distance from the mean, times ``n * n``, or NULL over 64 bits. See
    ``fit_whitening`` for vectors that vary in fewer directions than ``components``.
    """
    ddl = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], ddl)
    kept, width = len(model.variances), len(model.sums)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            rows = len(x) * kept
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("id").to_numpy().repeat(kept),
                "component": np.tile(np.arange(1, kept + 1, dtype="int32"), len(x)),
                "n": np.full(rows, model.n),
                "deviation": pa.array([value for value in model.deviations(x) for _ in range(kept)], pa.int64()),
                "whitened": model.whitened(x).ravel(),
                "explained": np.tile(model.variances / model.total_variance, len(x)) if kept else np.empty(0),
                "identity_error": np.full(rows, model.identity_error),
            })

    return vectors.select("id", "x").mapInArrow(whiten, ddl)


def run_whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four components with the most variance."""
    return whitened_vectors(whole_vectors(read_table(spark, root, "embeddings")))
