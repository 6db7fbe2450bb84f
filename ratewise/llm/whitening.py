"""Whitening of embeddings along their principal components, by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored
from ratewise.sources.tables import read_table

BLOCK_NUMBERS = 1 << 20
EXACT = 1e-14


@dataclass(frozen=True)
class Whitening:
    """Integer centre and the rest of the mean, unit components as columns, their variances and the total variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean in two parts, so that neither loses digits."""
        return (np.array([s // self.rows for s in self.sums], np.int64),
                np.array([s % self.rows / self.rows for s in self.sums]))


def matrix_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Rows ``id, vector`` packed as matrices of whole numbers: ``ids, vectors``."""
    size = max(1, BLOCK_NUMBERS // width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                ids, vectors = (batch.column(k).slice(start, size) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array([ids.to_numpy().tobytes()]),
                                                  pa.array([vectors.flatten().to_numpy().tobytes()])], ["ids", "vectors"])

    return rows.select("id", "vector").mapInArrow(pack, "ids binary, vectors binary")


def summed(blocks: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of a short vector that each gives; tasks add up their own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                found = of_block(np.frombuffer(value.as_buffer(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    kind = "long" if of_block(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    cells = (blocks.select("vectors").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")))
    return np.array([r.value for r in sorted(cells.collect())])


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                   seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a tall matrix X and its right singular vectors, as columns.

    ``product`` gives X'Xy for a vector y: each block of rows multiplies its Xy
    at once by its X', so one pass serves both steps of the recurrence.  The
    left vectors are as long as the table and never leave it; each is kept as
    the short y with u = Xy, and u'w is y'(X'w).  Both sides are made orthogonal
    to all earlier vectors, twice.  It ends when the wanted vectors are exact,
    or when the right vectors span all dimensions.
    """
    random = np.random.default_rng(seed)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))
    alphas: list[float] = []
    betas: list[float] = []
    following = random.normal(size=width)
    following /= np.linalg.norm(following)
    scale = 0.0
    while True:
        right = np.column_stack([right, following])
        step = following - (betas[-1] * left[:, -1] if betas else 0)
        image = product(step)
        for _ in range(2):
            # Take the parts along earlier left vectors out of u = Xy, by their short forms.
            along = left.T @ image
            step, image = step - left @ along, image - images @ along
        alpha = math.sqrt(max(0.0, float(step @ image)))
        scale = max(scale, alpha)
        if alpha > EXACT * scale:
            step, image = step / alpha, image / alpha
        else:
            alpha, step, image = 0.0, np.zeros(width), np.zeros(width)
        alphas.append(alpha)
        left, images = np.column_stack([left, step]), np.column_stack([images, image])
        following = image - alpha * right[:, -1]
        for _ in range(2):
            following = following - right @ (right.T @ following)
        beta = float(np.linalg.norm(following))
        size = len(alphas)
        small = np.diag(alphas) + np.diag(betas, 1)
        outer, values, inner = np.linalg.svd(small)
        residuals = beta * np.abs(outer[-1, :wanted])
        if size == width or size >= wanted and beta and residuals.max() <= EXACT * values[0]:
            return values[:wanted], right @ inner[:wanted].T
        if beta <= EXACT * scale:
            # These vectors span all that X does to them: go on with a new direction.
            beta, following = 0.0, random.normal(size=width)
            for _ in range(2):
                following = following - right @ (right.T @ following)
            following /= np.linalg.norm(following)
        else:
            following /= beta
        betas.append(beta)


def fit_whitening(blocks: DataFrame, width: int, components: int) -> Whitening:
    """Principal components of all rows; only vectors as long as a row come to the driver."""
    found = summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    rows, sums = int(found[-1]), [int(s) for s in found[:-1]]
    start = Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    whole, rest = start.centre

    def product(y: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - rest
            return centred.T @ (centred @ y)
        return summed(blocks, width, both)

    total = float(summed(blocks, width, lambda x: np.array([(((x - whole) - rest) ** 2).sum()]))[0])
    if not total:
        return start
    values, vectors = bidiagonalised(product, width, min(components, width))
    # Directions in which the rows don't differ can't be scaled to a deviation of one.
    real = values > 1e-9 * values[0]
    return Whitening(rows, sums, vectors[:, real], values[real] ** 2 / rows, total / rows)


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64,
             shift: int = 1_000_000, components: int = 32) -> DataFrame:
    """Every vector along the first ``components`` principal components, each with a deviation of one.

    Entries become whole numbers, ``floor(scale * x) + shift``.  Returns a row
    per vector and component, numbered by falling variance: ``vec_id,
    component, n, deviation, whitened, explained, identity_error``.  ``n``
    counts the vectors; ``deviation`` is the exact sum over dimensions of the
    squares of ``n * x - sum``, a decimal of 38 digits; ``explained`` is the
    component's share of the variance; ``identity_error`` says how far the
    covariance of the result is from the identity at most.

    Null vectors, those with null or non-finite entries and those of another
    width than most take no part.  Rows that repeat an id are returned each.
    Components without variance are left out, so equal vectors or an empty
    table give no rows.
    """
    spark = vectors.sparkSession
    output = "vec_id long, component int, n long, squares long, products long, whitened double, explained double"
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale) + shift).alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 0
    if width:
        # A missing id can't be packed with the others; the smallest number stands for it.
        missing = -(1 << 63)
        blocks = stored(matrix_blocks(rows.where(F.size("vector") == width).withColumn("id", F.coalesce("id", F.lit(missing))), width), "vectors")
        model = fit_whitening(blocks, width, components)
    if not width or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    whole, rest = model.centre
    turn = model.components / np.sqrt(model.variances)
    count, n = turn.shape[1], model.rows
    over = np.array([s % n for s in model.sums], np.int64)

    def moments(x: np.ndarray) -> np.ndarray:
        z = ((x - whole) - rest) @ turn
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    # The means are zero but for rounding, so taking them out afterwards loses nothing.
    found = summed(blocks, width, moments) / n
    error = float(np.abs(found[:count * count].reshape(count, count) - np.outer(found[-count:], found[-count:]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in zip(batch.column(0), batch.column(1)):
                every, x = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.int64).reshape(-1, width) - whole
                for start in range(0, len(x), 4096):
                    part, own = x[start:start + 4096], every[start:start + 4096]
                    each = lambda column: np.repeat(column, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(each(own), mask=each(own == missing)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                         pa.array(np.full(len(part) * count, n)), pa.array(each((part ** 2).sum(axis=1))), pa.array(each(part @ over)),
                         pa.array(((part - rest) @ turn).ravel()), pa.array(np.tile(model.variances / model.total, len(part)))],
                        ["vec_id", "component", "n", "squares", "products", "whitened", "explained"])

    # (n x - s)^2 with x and s counted from the whole part of the mean: n^2 x^2 - 2 n x s + s^2.
    squares = sum(int(s) ** 2 for s in over)
    wide = lambda k: f"CAST({k} AS DECIMAL(19, 0))"
    deviation = F.expr(f"CAST({wide('n')} * ({wide('n')} * {wide('squares')} - 2 * {wide('products')}) + {squares}BD AS DECIMAL(38, 0))")
    return blocks.mapInArrow(project, output).select("vec_id", "component", "n", deviation.alias("deviation"), "whitened", "explained",
                                                     F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their first 32 components; a deviation beyond 64 bits is null."""
    found = whitened(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
