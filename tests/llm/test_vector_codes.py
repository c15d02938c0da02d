"""Tests for product quantisation and nearest-centroid search against brute force. All vectors are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careops.llm import hadamard
from careops.llm.queries import embedding_codes
from careops.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.support import digest, table, with_conflicting_columns, write_table
from tests.support import sort_rows, rows


def compute_reference_codes(
    records: list[tuple], num_centroids: int = 256
) -> list[tuple]:
    valid_rows = [
        row
        for row in records
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = -(-max(len(vector) for _, vector, _ in valid_rows) // 4)
    int_vectors = [
        [math.floor(1024 * x) for x in vector] + [0] * (4 * width - len(vector))
        for _, vector, _ in valid_rows
    ]
    codes, errors, components = [""] * len(valid_rows), [0] * len(valid_rows), []
    for start in range(0, 4 * width, width):
        subvectors = np.array(
            [vector[start : start + width] for vector in int_vectors], object
        )
        subvectors = (
            subvectors.astype(int) if abs(subvectors).max() < 10**6 else subvectors
        )
        codebook = subvectors[:num_centroids].copy()
        for iteration in range(5):
            distances = (
                ((codebook - subvector) ** 2).sum(axis=1).tolist()
                for subvector in subvectors
            )
            nearest = [(min(row), row.index(min(row))) for row in distances]
            assignments = np.array([centroid_id for _, centroid_id in nearest])
            for centroid_id in set(assignments) if iteration < 4 else ():
                codebook[centroid_id] = subvectors[assignments == centroid_id].sum(
                    axis=0
                ) // int((assignments == centroid_id).sum())
        codes = [
            f"{code}{centroid_id:02x}"
            for code, (_, centroid_id) in zip(codes, nearest, strict=True)
        ]
        errors = [
            error + distance
            for error, (distance, _) in zip(errors, nearest, strict=True)
        ]
        components += codebook.ravel().tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors, strict=True):
        error_by_label[label] += error
    codebook_digest = digest(",".join(map(str, components)))

    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    return sort_rows(
        (
            vec_id,
            code,
            null_on_overflow(error),
            null_on_overflow(error_by_label[label]),
            codebook_digest,
        )
        for (vec_id, _, label), code, error in zip(
            valid_rows, codes, errors, strict=True
        )
    )


def stored(path) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{path}/embeddings.parquet").to_pylist()
    ]


@pytest.mark.parametrize("length", [1, 2, 4, 16, 64])
def test_hadamard_coefficients_are_in_sequency_order(length):
    basis = hadamard.transform(np.eye(length, dtype=np.int64)).T
    assert (np.diff(basis, axis=1) != 0).sum(axis=1).tolist() == list(range(length))
    assert (basis @ basis.T == length * np.eye(length)).all()


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 21),
    st.integers(1, 40),
    st.sampled_from([1, 3, 1000, 2**27, 2**62]),
    st.integers(0, 2**32),
)
def test_nearest_matches_exhaustive_search(width, num_centroids, magnitude, seed):
    vectors = np.random.default_rng(seed).integers(
        -magnitude, magnitude, (140 + num_centroids, width), endpoint=True
    )
    points = vectors[:140].astype(object)
    codebook = vectors[140:].astype(object)
    dtype = hadamard.overflow_safe_dtype(magnitude, width, num_centroids)

    assignments, errors = hadamard.nearest(points.astype(dtype), codebook.astype(dtype))

    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    assert (assignments.tolist(), errors.tolist()) == (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def test_most_candidates_are_pruned_early_on_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(1).integers(-50, 50, (384, 16)).cumsum(axis=1)
    candidate_counts = []
    original_flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: candidate_counts.append(mask.sum()) or original_flatnonzero(mask),
    )
    hadamard.nearest(random_walks[:128], random_walks[128:])
    assert candidate_counts[0] < 0.02 * 128 * 256 and candidate_counts[-1] == 128


def test_sample_embedding_codes_match_reference(spark, data_dir):
    assert rows(
        embedding_codes(spark, str(data_dir / "sf0.01"))
    ) == compute_reference_codes(stored(data_dir / "sf0.01"))


def test_edge_case_vector_codes_match_reference(spark, tmp_path, either_join):
    rng = Random(3)
    labels = [1, 1, 2, None]
    coarse_rows = [
        (n, [rng.randint(-3, 3) / 1500 for _ in range(10)], rng.choice(labels))
        for n in range(300)
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [0.5, None], 1),
        (-3, [math.nan], 1),
        (-4, [math.inf], 1),
        (-5, [-math.inf], 1),
    ]
    edge_cases = [
        (-6, [], 2),
        (-7, [0.25], None),
        (None, [0.1] * 10, 2),
        (7, [-0.3] * 10, 1),
        *coarse_rows[:5],
        (999, [3e12], 9),
    ]
    sf_dir = write_table(
        tmp_path,
        "embeddings",
        [*coarse_rows, *invalid_rows, *edge_cases, (998, [1e12], 9)],
    )
    assert rows(embedding_codes(spark, sf_dir)) == compute_reference_codes(
        stored(sf_dir)
    )


def test_round_trip_is_lossless_when_each_vector_is_a_centroid(spark, tmp_path):
    records = [
        (n, [n / 8, -n / 4, 0.5, n, 1, 2 * n, 3 - n, -0.125], 0) for n in range(5)
    ]
    vectors_df = with_conflicting_columns(
        table(spark, tmp_path, "embeddings", records), "code error found cell"
    )
    codebooks = train_codebooks(vectors_df)
    encoded_df = encode_vectors(vectors_df, codebooks)

    assert rows(encoded_df, "vec_id code error found") == [
        (n, bytes([n] * 4), 0, "mine") for n in range(5)
    ]
    assert rows(
        decode_vectors(encoded_df.drop("embedding"), codebooks), "vec_id embedding"
    ) == [row[:2] for row in records]


@pytest.mark.parametrize("records", [[], [(1, None, 1)]])
def test_table_without_valid_vectors_returns_no_rows(spark, tmp_path, records):
    assert (
        rows(embedding_codes(spark, write_table(tmp_path, "embeddings", records))) == []
    )
