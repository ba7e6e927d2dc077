"""PCA whitening: center the embeddings and scale their principal components to unit variance.

The covariance matrix is aggregated from per-task partial sums and eigendecomposed by `backlot.llm.spectral`. The
resulting projection is broadcast, so the vectors are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    forall,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from backlot.functions.arrays import array_literal
from backlot.llm.rows import unwrap_rows, wrap_rows
from backlot.llm.spectral import EPSILON, compute_eigenpairs
from backlot.llm.tasks import Batches, map_batches
from backlot.operators.columns import named, project
from backlot.operators.nesting import collect_sorted_list

NUM_COMPONENTS = 32

# Caps the collected covariance matrix and the broadcast projection at 128 MB each.
MOST_DIMENSIONS = 4096


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``count`` vectors: their ``sums`` and the ``variances`` along the columns of ``components``.

    Integer sums are exact. ``total_variance`` includes the variance of the discarded components.
    """

    count: int
    sums: list[int] | list[float]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep the rows whose ``embedding`` is non-null and contains only finite values."""
    return embeddings.where(
        forall("embedding", lambda value: F.abs(value.cast("double")) < float("inf"))
    )


def _filter_by_dimension(embeddings: DataFrame, num_dims: int) -> DataFrame:
    return filter_finite_vectors(embeddings.where(F.size("embedding") == num_dims))


def _center_vectors(vectors: pa.Array, center: np.ndarray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(center)) - center
    )


def _compute_count_and_sums(embeddings: DataFrame) -> tuple[int, list]:
    """Return the count and element-wise sums of the finite vectors of the most common length (the longest on ties)."""
    exploded = filter_finite_vectors(embeddings).select(
        F.size("embedding").alias("size"), posexplode("embedding")
    )
    totals = exploded.groupBy("size", "pos").agg(
        *named(vectors=F.count("*"), total=F.sum("col"))
    )
    by_size = totals.groupBy("size").agg(
        *named(
            vectors=F.max("vectors"), sums=collect_sorted_list(col("total"), ["pos"])
        )
    )
    most_common = by_size.orderBy(desc("vectors"), desc("size")).first()
    return (most_common.vectors, most_common.sums) if most_common else (0, [])


def _compute_covariance(
    vectors: DataFrame, column: str, center: np.ndarray
) -> np.ndarray:
    """Compute the population covariance of a vector column, given a ``center`` close to the mean.

    Vectors are centered before multiplication, so a large offset causes no loss of precision. An appended coordinate
    of 1 yields the count and the residual sums that correct for an inexact center. Each task emits the upper triangle
    of its Gram matrix, and Spark sums the results.
    """
    size = len(center) + 1

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [_center_vectors(batch[column], center), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.flat[flat_indices]}
        )

    partial_sums = map_batches(
        vectors.select(column), compute_partial_gram, "cell bigint, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper_triangle = np.zeros((size, size))
    upper_triangle.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    moments = (upper_triangle + np.triu(upper_triangle, 1).T) / max(
        upper_triangle[-1, -1], 1
    )
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def fit_whitening(
    embeddings: DataFrame, num_components: int = NUM_COMPONENTS
) -> WhiteningModel:
    """Fit up to ``num_components`` principal components to all rows of ``embedding``, in descending order of variance.

    A vector is excluded if it is null or empty, contains a null or non-finite value, or is not of the most common
    length. Duplicate rows are all counted. Zero-variance directions cannot be scaled and are dropped, so an empty table
    or copies of a single vector yield no components. Components with equal variance get an arbitrary orthogonal basis.
    Raises ``ValueError`` if there are more than `MOST_DIMENSIONS` dimensions or the squared values overflow.
    """
    if num_components < 1:
        raise ValueError("there must be at least one component")
    count, sums = _compute_count_and_sums(embeddings)
    if not count:
        return WhiteningModel(0, [], np.empty(0), np.empty((0, 0)), 0.0)
    if len(sums) > MOST_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MOST_DIMENSIONS} dimensions, but these have {len(sums)}"
        )
    covariance = _compute_covariance(
        _filter_by_dimension(embeddings, len(sums)), "embedding", np.divide(sums, count)
    )
    if not np.isfinite(covariance).all():
        raise ValueError("the vectors are too large for their covariance to be held")
    variances, eigenvectors = compute_eigenpairs(covariance)
    noise_floor = (
        len(sums)
        * EPSILON
        * max(variances[0], EPSILON * (max(map(abs, sums)) / count) ** 2)
    )
    num_retained = min(num_components, np.count_nonzero(variances > noise_floor))
    return WhiteningModel(
        count,
        sums,
        variances[:num_retained],
        eigenvectors[:, :num_retained],
        float(np.trace(covariance)),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` vector with one value per component. The rows need not be those the model was fitted to.

    Rows are dropped if their ``embedding`` is null, contains a null or non-finite value, or differs in length from the
    fitted vectors. All other rows are returned, including duplicates. An existing ``whitened`` column is replaced.
    """
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = embeddings.sparkSession.sparkContext.broadcast(
        (model.mean, projection)
    )

    def whiten_batches(batches: Batches) -> Batches:
        mean, matrix = broadcast_params.value
        for batch in batches:
            whitened = _center_vectors(batch["vector"], mean) @ matrix
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                }
            )

    wrapped = wrap_rows(
        _filter_by_dimension(embeddings, len(model.sums)), vector="embedding"
    )
    schema = StructType([wrapped.schema["row"]]).add(
        "whitened", ArrayType(DoubleType())
    )
    return unwrap_rows(map_batches(wrapped, whiten_batches, schema), ["whitened"])


def identity_error(whitened: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference between the covariance of a `whiten` result and the identity matrix."""
    return float(
        np.abs(
            _compute_covariance(whitened, "whitened", np.zeros(num_components))
            - np.eye(num_components)
        ).max(initial=0)
    )


def _deviation(model: WhiteningModel) -> Column:
    data_type = (
        DoubleType()
        if any(isinstance(total, float) for total in model.sums)
        else LongType()
    )

    def scaled_difference(value: Column, total: Column) -> Column:
        return try_subtract(
            try_multiply(value.cast(data_type), lit(model.count).cast(data_type)), total
        )

    differences = zip_with(
        "embedding", array_literal(model.sums, data_type), scaled_difference
    )
    squares = transform(
        differences, lambda difference: try_multiply(difference, difference)
    )
    return aggregate(squares, lit(0).cast(data_type), try_add)


def build_whitening_report(
    embeddings: DataFrame, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Fit and whiten ``(vec_id, embedding)``, and return each ``whitened`` value with fit diagnostics.

    There is one row per vector and 1-based ``component``, with that component's ``explained`` variance ratio. ``n`` is
    the vector count, and ``identity_error`` is measured over all whitened vectors. ``deviation`` is the vector's
    squared distance from the mean times ``n`` squared. For integer input it is exact, or null on 64-bit overflow.

    See `fit_whitening` for which rows and components are excluded; with no components the result is empty. A null
    ``vec_id`` is passed through, and other columns are ignored.
    """
    vectors = embeddings.select("vec_id", "embedding")
    model = fit_whitening(vectors, num_components)
    whitened = whiten(vectors, model)
    with_deviation = project(
        whitened, "vec_id", "whitened", deviation=_deviation(model)
    )
    return project(
        with_deviation.select("vec_id", "deviation", posexplode("whitened")),
        "vec_id",
        component=col("pos") + 1,
        n=lit(model.count).cast("long"),
        deviation="deviation",
        whitened="col",
        explained=array_literal(model.explained.tolist(), DoubleType())[col("pos")],
        identity_error=lit(identity_error(whitened, len(model.variances))),
    )
