"""Arrow-based conversion between Spark and NumPy, and vectorized distance computations."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Distances per batch, small enough to fit in the CPU cache.
DISTANCE_BATCH_SIZE = 2**17


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from small local data, such as centroids or parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(
    row_vectors: np.ndarray, column_vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances between two sets of vectors in row batches, accurate to about nine digits.

    Most of the work is a single matrix multiplication. It suffers catastrophic cancellation for nearly equal
    vectors, so those few entries are recomputed directly from their differences.
    """
    origin = column_vectors.mean(axis=0)
    a = row_vectors - origin
    b = column_vectors - origin
    squared_norms = np.square(a).sum(axis=1, keepdims=True)
    left = np.hstack([a, squared_norms, np.ones_like(squared_norms)])
    right = np.vstack([-2 * b.T, np.ones(len(b)), np.square(b).sum(axis=1)])
    rows_per_batch = max(DISTANCE_BATCH_SIZE // len(column_vectors), 1)
    for start in range(0, len(row_vectors), rows_per_batch):
        batch = slice(start, start + rows_per_batch)
        distances = left[batch] @ right
        i, j = np.divmod(
            np.flatnonzero(distances < 1e-6 * squared_norms[batch]), len(column_vectors)
        )
        distances[i, j] = np.square(row_vectors[batch][i] - column_vectors[j]).sum(
            axis=1
        )
        yield batch, distances


def centre_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centre, summed in `nearest_centre` order so that ties match."""
    distances = np.zeros((len(centres), len(vectors)))
    for dim in range(vectors.shape[1]):
        diff = vectors[:, dim] - centres[:, dim, None]
        distances += np.square(diff, out=diff)
    return distances


def find_nearest_rows(
    vectors: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest neighbour in `targets` and the squared distance to it."""
    nearest = np.concatenate(
        [
            distances.argmin(axis=1)
            for _, distances in squared_distances(vectors, targets)
        ]
    )
    return nearest, np.square(vectors - targets[nearest]).sum(axis=1)
