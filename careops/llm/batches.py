"""Array helpers for the work that tasks do on Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch(NamedTuple):
    """The words of several texts, end to end."""

    vocabulary: pa.Array
    indices: np.ndarray
    owners: np.ndarray


def returning_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a task function hand freed memory back when it ends. Its worker lives on while later stages need room."""

    @wraps(task)
    def run(*args, **options) -> Iterator:
        yield from task(*args, **options)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return run


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch between texts into parts of about ``size`` bytes, which bounds the arrays made from each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def tokenize_batch(texts: pa.Array) -> TokenizedBatch:
    """Each word as its index in the vocabulary, beside the number of the text that owns it."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(real).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(pieces).filter(real).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which spreads every bit of a 64-bit number over all others."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Combine every ``length`` consecutive values, by doubling. The last step may take in a value twice."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive 64-bit codes."""
    return sliding_reduce(
        codes, length, lambda left, right: splitmix64_mix(left * _GOLDEN_RATIO + right)
    )


def segment_sum(owners: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` that each of ``size`` owners has."""
    return np.stack(
        [np.bincount(owners, column, size) for column in values.T], axis=1
    ).astype(values.dtype)


class PackedSequences:
    """Lays sequences out step by step, longest first, so that a recurrence advances all of them at once unpadded."""

    def __init__(self, lengths: np.ndarray):
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._starts = np.cumsum(self._widths) - self._widths
        steps = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        self._slots = self._starts[steps] + np.repeat(ranks, lengths)
        self.first = slice(0, np.count_nonzero(lengths))

    def pack(self, items: np.ndarray) -> np.ndarray:
        """Reorder rows from sequence by sequence to step by step."""
        packed = np.empty_like(items)
        packed[self._slots] = items
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Undo :meth:`pack`."""
        return packed.take(self._slots, axis=0)

    def moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """For each step but the first, the packed rows of its items' predecessors and those of the items."""
        steps = range(1, len(self._widths))
        for step in reversed(steps) if backwards else steps:
            before = self._starts[step - 1]
            here = self._starts[step]
            width = self._widths[step]
            yield slice(before, before + width), slice(here, here + width)
