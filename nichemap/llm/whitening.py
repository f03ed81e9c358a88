"""PCA whitening of embeddings, fitted and applied on deduplicated vectors.

Duplicate documents have the same embedding, so quantized points are deduplicated first. The covariance is a product
of centred matrices, with points weighted equally or by row count, and the results are joined back to the input.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, max_by, size, struct

from nichemap.functions.columns import all_not_null, unique_column_name
from nichemap.llm.arrays import to_binary_array, counts_to_offsets
from nichemap.llm.frames import with_struct_fields
from nichemap.llm.grid import (
    QuantizationGrid,
    sum_over_batches,
    restore_nulls,
    widen_if_needed,
)
from nichemap.llm.scratch import Scratch, store
from nichemap.llm.texts import Texts
from nichemap.models.workers import (
    broadcast_loader,
    matrix_to_list_array,
    list_array_to_matrix,
)
from nichemap.operators.partitioning import HotKeyCounts, lookup_join

# Caps the covariance matrix at 128 MiB. Each task accumulates one, and the total is decomposed on a single node.
MAX_DIMENSIONS = 4_096

# Components below this explained variance ratio are rounding noise and cannot be scaled to unit variance.
_MIN_VARIANCE_RATIO = 1e-11

_OUTPUT_COLUMNS = ("whitened", "deviation")
_OUTPUT_SCHEMA = "whitened array<double>, deviation long"


@dataclass(frozen=True, eq=False)
class ExactMean:
    """The exact mean of a set of points, stored as the total weight `n` and the weighted coordinate `sums`."""

    n: int
    sums: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean, handling its integer part exactly so points far from the origin lose no precision."""
        n = self.n or 1
        return (points - (self.sums // n).astype(np.int64)) - (
            self.sums % n / n
        ).astype(np.float64)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return the exact squared norm of `n * point - sums`, or null on int64 overflow."""
        wrapped = points.astype(np.uint64) * np.uint64(self.n) - (
            self.sums % 2**64
        ).astype(np.uint64)
        sq_norms = np.vecdot(wrapped, wrapped).view(np.int64)
        centred = self.centred(points)
        return pa.array(
            sq_norms,
            mask=(sq_norms < 0)
            | (np.vecdot(centred, centred) * float(self.n) ** 2 > 1.5 * 2**63),
        )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening transform. The columns of `axes` are unit covariance eigenvectors, by descending `variances`."""

    centre: ExactMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of_covariance(
        cls, mean: ExactMean, covariance: np.ndarray, components: int | None
    ) -> "Whitening":
        """Build the transform from a covariance matrix, making each axis's largest-magnitude entry positive."""
        variances, axes = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > _MIN_VARIANCE_RATIO * covariance.trace()
        )[::-1][:components]
        signs = np.sign(axes[np.abs(axes[:, top_indices]).argmax(axis=0), top_indices])
        return cls(
            mean,
            axes[:, top_indices] * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Centre the points, project them onto the principal axes and scale to unit variance."""
        return self.centre.centred(points) @ (self.axes / np.sqrt(self.variances))


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened rows, the fitted transform, and the output covariance's maximum absolute error from identity."""

    rows: DataFrame
    transform: Whitening
    identity_error: float
    grid: QuantizationGrid

    def project(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Apply the fitted transform to new rows, such as search queries, without refitting or shuffling.

        Adds the same columns as `whiten` and handles invalid vectors the same way.
        """
        grid, transform = self.grid, self.transform
        get_transform = broadcast_loader(lambda: transform)

        @arrow_udf(_OUTPUT_SCHEMA)
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            return restore_nulls(
                vectors, _whiten_points(get_transform(), grid.points(vectors))
            )

        return with_struct_fields(
            df, whiten_vectors(grid.usable(vector_column)), _OUTPUT_COLUMNS
        )


def whiten(
    df: DataFrame,
    components: int | None = None,
    weight_by_count: bool = False,
    scale: float = 256,
    dimensions: int | None = None,
    vector_column: str = "embedding",
) -> WhiteningResult:
    """Quantize each vector and project it onto the top `components` principal axes, scaled to unit variance.

    Distinct points are weighted equally in the fit, or by row count if `weight_by_count` is set. Adds or replaces
    two columns: `whitened`, an array with one value per component, and `deviation` (see `ExactMean`).

    All rows are returned, and identical points get identical values. Both columns are null for vectors rejected by
    `QuantizationGrid.usable`. `dimensions` defaults to the most common vector length, with ties going to the larger.
    Zero-variance components are dropped, so a single point yields empty arrays. Components with equal variance form
    an arbitrary orthonormal basis of their subspace. Empty input returns no rows and an identity error of 0.
    """
    grid = QuantizationGrid(dimensions or _most_common_length(df, vector_column), scale)
    if grid.dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of more than {MAX_DIMENSIONS} components cannot be whitened"
        )
    unpack = partial(_unpack_points, dimensions=grid.dimensions)
    key = unique_column_name(df, "point")

    @arrow_udf("binary")
    def quantize_and_pack(vectors: pa.Array) -> pa.Array:
        return restore_nulls(vectors, _pack_points(grid.points(vectors)))

    keyed_df = with_struct_fields(
        df, struct(quantize_and_pack(grid.usable(vector_column))), [key]
    ).drop(*_OUTPUT_COLUMNS)
    weight = col("count") if weight_by_count else lit(1).cast("long")
    with Scratch(df.sparkSession, "points") as scratch:
        distinct_df = scratch.store(
            keyed_df.where(all_not_null(key)).groupBy(key).count()
        )
        weighted_df = distinct_df.select(key, weight)
        mean = _compute_mean(weighted_df, unpack, grid.dimensions)
        covariance = _mean_outer_product(
            weighted_df,
            lambda keys: mean.centred(unpack(keys)),
            grid.dimensions,
            mean.n,
        )
        transform = Whitening.of_covariance(mean, covariance, components)
        results = store(
            _with_whitened_columns(distinct_df, key, unpack, transform), "whitened"
        )

    joined = lookup_join(
        keyed_df,
        results.drop("count"),
        [key],
        "left",
        like=HotKeyCounts(results, [key], "count"),
    )
    return WhiteningResult(
        joined.drop(key),
        transform,
        _identity_error(results.select("whitened", weight), transform),
        grid,
    )


def _most_common_length(df: DataFrame, vector_column: str) -> int:
    lengths = (
        df.groupBy(size(vector_column).alias("length")).count().where(col("length") > 0)
    )
    return lengths.agg(max_by("length", struct("count", "length"))).first()[0] or 1


def _pack_points(points: np.ndarray) -> pa.BinaryArray:
    """Pack each point using the narrowest integer type that fits, usually int8. Equal points yield equal bytes."""
    widths = 2 ** np.searchsorted(
        [2**7, 2**15, 2**31], np.maximum(points, ~points).max(axis=1), "right"
    )
    raw_bytes = (
        points.astype("<i8")
        .view(np.uint8)
        .reshape(*points.shape, 8)[:, :, : widths.max(initial=1)]
    )
    mask = np.broadcast_to(
        np.arange(raw_bytes.shape[2]) < widths[:, None, None], raw_bytes.shape
    )
    return to_binary_array(counts_to_offsets(widths * points.shape[1]), raw_bytes[mask])


def _unpack_points(keys: pa.Array, dimensions: int) -> np.ndarray:
    widths = np.diff(Texts.of(keys).offsets) // dimensions
    points = np.empty((len(keys), dimensions), np.int64)
    for width in np.unique(widths):
        points[widths == width] = (
            Texts.of(keys.filter(widths == width))
            .data.view(f"<i{width}")
            .reshape(-1, dimensions)
        )
    return points


def _compute_mean(
    weighted_df: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], width: int
) -> ExactMean:
    def sum_points_and_weights(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch[1].to_numpy()
        return weights @ widen_if_needed(
            np.column_stack([to_matrix(batch[0]), np.ones_like(weights)]),
            2**62 / weights.sum(),
        )

    totals = sum_over_batches(
        weighted_df, sum_points_and_weights, (width + 1,), exact=True
    )
    return ExactMean(totals[-1], totals[:-1])


def _mean_outer_product(
    weighted_df: DataFrame,
    to_matrix: Callable[[pa.Array], np.ndarray],
    width: int,
    n: int,
) -> np.ndarray:
    """Compute the weighted mean of each row's outer product with itself."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch[0])
        return (matrix.T * batch[1].to_numpy()) @ matrix

    return sum_over_batches(weighted_df, sum_outer_products, (width, width)) / (n or 1)


def _with_whitened_columns(
    distinct_df: DataFrame,
    key: str,
    unpack: Callable[[pa.Array], np.ndarray],
    transform: Whitening,
) -> DataFrame:
    get_transform = broadcast_loader(lambda: transform)

    @arrow_udf(_OUTPUT_SCHEMA)
    def unpack_and_whiten(keys: pa.Array) -> pa.Array:
        return _whiten_points(get_transform(), unpack(keys))

    return with_struct_fields(distinct_df, unpack_and_whiten(key), _OUTPUT_COLUMNS)


def _whiten_points(transform: Whitening, points: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [
            matrix_to_list_array(transform.apply(points)),
            transform.centre.deviations(points),
        ],
        _OUTPUT_COLUMNS,
    )


def _identity_error(weighted_df: DataFrame, transform: Whitening) -> float:
    """Return `max(abs(covariance - identity))` for the stored results, centred on their own mean."""
    width = len(transform.variances)
    n = transform.centre.n
    if not width:
        return 0.0
    mean = (
        sum_over_batches(
            weighted_df,
            lambda batch: batch[1].to_numpy() @ list_array_to_matrix(batch[0], width),
            (width,),
        )
        / n
    )
    covariance = _mean_outer_product(
        weighted_df,
        lambda vectors: list_array_to_matrix(vectors, width) - mean,
        width,
        n,
    )
    return float(np.abs(covariance - np.eye(width)).max())
