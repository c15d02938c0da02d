"""Compress embeddings to one byte per subvector, using product quantization with exact integer arithmetic.

Input rows have a ``vec_id`` and an ``embedding``. Components are scaled and floored once, and no floating point is used
after that, so codebooks and codes are deterministic across clusters and partitionings. Each training iteration scans
all vectors, and each task emits only partial sums the size of the codebooks.

- Rows are dropped if their vector is null or contains a null, NaN or infinite component.
- Vectors are zero-padded to the maximum length, rounded up to a multiple of the number of subvectors. An empty vector
  is treated as all zeros.
- Scaled components are clipped to a magnitude of 2^62. An error that overflows 64 bits is null; the code stays exact.
- Duplicate rows are each used in training and each encoded. When selecting the initial centroids, null ids sort last
  and ties on id are broken by the vector.
- Codebooks are smaller if there are fewer vectors than centroids. An empty input gives empty codebooks and no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.frames import unique_column_name
from careops.llm.hadamard import overflow_safe_dtype, nearest
from careops.operators.shaping import summarize

# Spark orders NaN above infinity, so the two comparisons also exclude NaN.
IS_VALID_EMBEDDING = """size(array_compact(embedding)) = array_size(embedding) AND coalesce(
    array_max(embedding) < double('Infinity') AND array_min(embedding) > double('-Infinity'), true)"""

MAX_COMPONENT = 2**62


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, one per subvector.

    Attributes:
        entries: Integer centroids, with shape ``(num_subvectors, num_centroids, subvector_dim)``.
        scale: Factor that components are multiplied by before flooring.
    """

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 hex digest of all centroid components, in order, as comma-separated decimal numbers."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale and split vectors into an integer array of shape ``(num_subvectors, num_vectors, subvector_dim)``."""
        num_subvectors, _, subvector_dim = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy()
        if lengths.max(initial=0) > num_subvectors * subvector_dim:
            raise ValueError(
                f"A vector has {lengths.max()} components, but the codebooks cover {num_subvectors * subvector_dim}"
            )
        limit = MAX_COMPONENT / self.scale
        components = vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
        padded = np.zeros((len(vectors), num_subvectors * subvector_dim), np.int64)
        padded[np.arange(num_subvectors * subvector_dim) < lengths[:, None]] = np.floor(
            components * self.scale
        )
        return padded.reshape(len(vectors), num_subvectors, subvector_dim).transpose(
            1, 0, 2
        )

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indices, by subvector and vector, and each vector's total squared error."""
        num_subvectors, num_centroids, subvector_dim = self.entries.shape
        magnitude = int(max(np.abs(subvectors).max(), np.abs(self.entries).max()))
        dtype = overflow_safe_dtype(
            magnitude, subvector_dim, max(num_centroids, num_subvectors)
        )
        assignments, errors = zip(
            *map(nearest, subvectors.astype(dtype), self.entries.astype(dtype)),
            strict=True,
        )
        return np.stack(assignments), sum(errors)


def train_codebooks(
    vectors: DataFrame,
    *,
    num_subvectors: int = 4,
    num_centroids: int = 256,
    num_iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train the codebooks on all vectors using k-means (Lloyd's algorithm).

    Args:
        vectors: The training data.
        num_subvectors: Number of equal-length, contiguous subvectors that each vector is split into.
        num_centroids: Size of each codebook, at most 256. Centroids are initialized from the vectors with the smallest
            ids.
        num_iterations: Number of times each centroid is updated to the floored mean of its assigned subvectors.
            Centroids with no assignments are left unchanged.
        scale: Factor that components are multiplied by before flooring.
    """
    if not 0 < num_centroids <= 256:
        raise ValueError(
            f"A code has one byte per part, which cannot tell {num_centroids} entries apart"
        )
    valid_vectors = vectors.filter(IS_VALID_EMBEDDING).select("vec_id", "embedding")
    max_dim = summarize(valid_vectors, longest="max(size(embedding))").first()[0] or 1
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .collect()
    )

    codebooks = Codebooks(
        np.zeros((num_subvectors, 0, -(-max_dim // num_subvectors)), np.int64), scale
    )
    codebooks = replace(
        codebooks,
        entries=codebooks.cut(
            pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
        ),
    )
    for _ in range(num_iterations if seeds else 0):
        codebooks = _update_centroids(valid_vectors.select("embedding"), codebooks)
    return codebooks


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    partial_sums = vectors.mapInArrow(
        partial(_sum_by_centroid, codebooks),
        "cell int, total decimal(38, 0), members long",
    )
    centroids = codebooks.entries.flatten()
    for index, total, count in summarize(
        partial_sums, "cell", total="sum(total)", members="sum(members)"
    ).collect():
        centroids[index] = int(total) // count
    return replace(codebooks, entries=centroids.reshape(codebooks.entries.shape))


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-component sum and count of the subvectors assigned to each centroid in this partition."""
    totals = np.zeros(codebooks.entries.shape, object)
    cluster_sizes = np.zeros(codebooks.entries.shape[:2], np.int64)
    for batch in filter(len, batches):
        subvectors = codebooks.cut(batch["embedding"])
        centroid_indices = (
            np.arange(len(subvectors))[:, None],
            codebooks.assign(subvectors)[0],
        )
        dtype = (
            np.int64 if int(np.abs(subvectors).max()) * len(batch) < 2**63 else object
        )
        batch_sums = np.zeros(totals.shape, dtype)
        np.add.at(batch_sums, centroid_indices, subvectors.astype(dtype))
        np.add.at(cluster_sizes, centroid_indices, 1)
        totals += batch_sums
    counts = cluster_sizes.repeat(totals.shape[2])
    flat_indices = np.flatnonzero(counts)
    decimal_totals = pa.array(totals.take(flat_indices).tolist(), pa.decimal128(38, 0))
    yield pa.record_batch(
        {
            "cell": flat_indices.astype(np.int32),
            "total": decimal_totals,
            "members": counts[flat_indices],
        }
    )


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid rows with their ``code`` (one byte per subvector) and squared ``error``, without a shuffle."""

    @F.arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        assignments, errors = codebooks.assign(codebooks.cut(embeddings))
        codes = pa.array(map(bytes, assignments.T.astype(np.uint8)), pa.binary())
        nullable_errors = pa.array(
            [error if error < 2**63 else None for error in errors.tolist()], pa.int64()
        )
        return pa.StructArray.from_arrays([codes, nullable_errors], ["code", "error"])

    result_col = unique_column_name(vectors, "found")
    encoded = vectors.filter(IS_VALID_EMBEDDING).withColumn(
        result_col, encode("embedding")
    )
    return encoded.withColumns(
        {name: F.col(result_col)[name] for name in ("code", "error")}
    ).drop(result_col)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the rows that have a non-null ``code``, with the reconstructed ``embedding`` including its padding."""
    num_subvectors, _, subvector_dim = codebooks.entries.shape

    @F.arrow_udf("array<double>")
    def decode(packed_codes: pa.Array) -> pa.Array:
        assignments = np.frombuffer(
            b"".join(packed_codes.to_pylist()), np.uint8
        ).reshape(len(packed_codes), num_subvectors)
        components = (
            codebooks.entries[np.arange(num_subvectors), assignments].ravel()
            / codebooks.scale
        )
        return pa.ListArray.from_arrays(
            np.arange(len(packed_codes) + 1, dtype=np.int32)
            * num_subvectors
            * subvector_dim,
            components,
        )

    return codes.filter("code IS NOT NULL").withColumn("embedding", decode("code"))
