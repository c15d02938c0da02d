"""Exact nearest-codeword search in the Walsh-Hadamard domain, using integer arithmetic.

A transform of length P scales every squared distance by P. The squared differences of the first few coefficients are
therefore a lower bound on the scaled distance, and a codeword is pruned as soon as that bound exceeds the full
distance to another. Low-sequency coefficients come first, since they hold most of the energy of correlated data.

Arrays use the narrowest integer dtype that cannot overflow, falling back to Python ints; see
:func:`overflow_safe_dtype`.
"""

import numpy as np

# Points are searched in small batches so that their partial distance matrix fits in the CPU cache.
POINTS_PER_BATCH = 128


def padded_length(width: int) -> int:
    """Return the smallest power of two that is at least ``width``."""
    return 1 << max(width - 1, 0).bit_length()


def overflow_safe_dtype(magnitude: int, width: int, entries: int) -> type:
    """Return a dtype in which the search cannot overflow, given components of absolute value at most ``magnitude``."""
    max_distance = padded_length(width) * width * (2 * magnitude) ** 2
    if (max_distance + 1) * entries >= 2**63:
        return object
    return np.int32 if max_distance < 2**31 else np.int64


def sequency_order(length: int) -> list[int]:
    """Return the Hadamard matrix row indices ordered by number of sign changes, i.e. the bit-reversed Gray codes."""
    bits = length.bit_length() - 1
    return [
        int(f"{sequency ^ sequency >> 1:0{bits}b}"[::-1], 2)
        for sequency in range(length)
    ]


def transform(points: np.ndarray) -> np.ndarray:
    """Return the sequency-ordered Walsh-Hadamard transform of each zero-padded row, by addition and subtraction."""
    count, width = points.shape
    length = padded_length(width)
    values = np.zeros((length, count), points.dtype)
    values[:width] = points.T
    for step in range(length.bit_length() - 1):
        halves = values.reshape(length >> step + 1, 2, count << step)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return np.ascontiguousarray(values.reshape(length, count)[sequency_order(length)].T)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest codeword (lowest index on ties) and its squared Euclidean distance."""
    spectra = transform(points)
    codebook = transform(entries)
    batches = (
        spectra[start : start + POINTS_PER_BATCH]
        for start in range(0, len(spectra), POINTS_PER_BATCH)
    )
    scores = np.concatenate(
        [_find_nearest_codewords(batch, codebook) for batch in batches]
    )
    return (scores % len(codebook)).astype(np.intp), scores // (
        len(codebook) * codebook.shape[1]
    )


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's minimum score, ``scaled distance * codebook size + codeword index``, which cannot tie."""
    num_codewords = np.int64(len(codebook))
    length = codebook.shape[1]
    prefix_len, stride = max(length // 2, 1), max(length // 4, 1)
    point_ids = np.arange(len(points))
    columns = codebook.T.copy()

    def compute_remaining_score(best_ids: np.ndarray) -> np.ndarray:
        return ((points[:, prefix_len:] - codebook[best_ids, prefix_len:]) ** 2).sum(
            axis=1
        ) * num_codewords

    partial_scores = np.zeros((len(points), num_codewords), points.dtype)
    for coefficient in range(prefix_len):
        partial_scores += (points[:, coefficient, None] - columns[coefficient]) ** 2
    partial_scores = partial_scores * num_codewords + np.arange(num_codewords)

    # Compute the full score of the best codeword so far and use it as the upper bound for pruning the others.
    best_ids = partial_scores.argmin(axis=1)
    upper_bounds = partial_scores[point_ids, best_ids] + compute_remaining_score(
        best_ids
    )
    candidates = np.flatnonzero(partial_scores <= upper_bounds[:, None])
    offsets = candidates.searchsorted(np.arange(len(points) + 1) * num_codewords)
    scores = partial_scores.take(candidates)
    codeword_ids = candidates - (point_ids * num_codewords).repeat(np.diff(offsets))
    while prefix_len < length:
        candidate_counts = np.diff(offsets)
        increments = np.zeros(len(scores), points.dtype)
        for coefficient in range(prefix_len, prefix_len + stride):
            increments += (
                points[:, coefficient].repeat(candidate_counts)
                - columns[coefficient].take(codeword_ids)
            ) ** 2
        scores, prefix_len = scores + increments * num_codewords, prefix_len + stride
        best_scores = np.minimum.reduceat(scores, offsets[:-1])
        upper_bounds = np.minimum(
            upper_bounds,
            best_scores
            + compute_remaining_score((best_scores % num_codewords).astype(np.intp)),
        )
        candidates = np.flatnonzero(scores <= upper_bounds.repeat(candidate_counts))
        scores = scores.take(candidates)
        codeword_ids = codeword_ids.take(candidates)
        offsets = candidates.searchsorted(offsets)
    return upper_bounds
