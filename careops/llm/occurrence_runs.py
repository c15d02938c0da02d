"""Executor-side functions that build, merge-join and filter phrase occurrence relations.

A relation ``(piece, position, phrase_id)``, where ``piece`` identifies a delimited text segment, is stored in sorted
runs. A run covers a few megabytes of whole documents, is sorted by segment and position, and is serialized into one
compressed value. No segment spans two runs, so the merge join needs no shuffle, and a run's candidates are
pre-aggregated within the task. The groups are emitted in buckets (the ``parcels`` column), one per hash partition
(``share``) of the keys, which takes far fewer bytes than one row per group.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from careops.llm.batches import hash_strings, returning_memory, splitmix64_mix

SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# Lowercases A to Z, and normalizes segment delimiters to a period and tabs to a space.
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'.' * len(SEGMENT_DELIMITERS)}".encode(),
)

_COLUMN_ENCODINGS = {
    "piece": "DELTA_BINARY_PACKED",
    "position": "BYTE_STREAM_SPLIT",
    "phrase_id": "BYTE_STREAM_SPLIT",
}

Batches = Iterator[pa.RecordBatch]


class Occurrences(NamedTuple):
    """One sorted run. For candidates not yet known to be frequent, ``phrase_id`` is the run-local group id."""

    piece: np.ndarray
    position: np.ndarray
    phrase_id: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> Self:
        """Deserialize a run written by :meth:`pack`."""
        table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(
            use_threads=False
        )
        return cls(*(column.to_numpy() for column in table.columns))

    def pack(self) -> pa.Array:
        """Serialize the run as Parquet into a one-element binary array, using under three bytes per occurrence."""
        sink = pa.BufferOutputStream()
        options = {
            "compression": "zstd",
            "use_dictionary": False,
            "write_statistics": False,
        }
        pq.write_table(
            pa.table(self._asdict()), sink, column_encoding=_COLUMN_ENCODINGS, **options
        )
        return pa.array([sink.getvalue().to_pybytes()])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Return each row's group id, followed by the count, first value and second value of each distinct pair."""
    pairs, group_ids, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True, return_counts=True
    )
    return [
        values.astype(np.int32)
        for values in (group_ids, counts, pairs >> 32, pairs & 0xFFFFFFFF)
    ]


def _group_by_pair(
    shares: int, **key_columns: pa.DictionaryArray
) -> tuple[np.ndarray, pa.StructArray]:
    """Group rows by two columns. Return each row's group id and the hash buckets of groups, in group id order."""
    group_ids, counts, *indices = _factorize_pairs(
        *(column.indices.to_numpy() for column in key_columns.values())
    )
    hashes = np.uint64(0)
    for values, index in zip(
        (column.dictionary for column in key_columns.values()), indices, strict=True
    ):
        codes = (
            hash_strings(values)
            if values.type == pa.string()
            else values.to_numpy().view(np.uint64)
        )
        hashes = splitmix64_mix(hashes + codes[index])
    bucket_ids = (hashes % shares).astype(np.min_scalar_type(shares))

    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int64)
    remapped_ids = np.empty(len(order), np.int32)
    remapped_ids[order] = np.arange(len(order))
    offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=shares)).astype(
        np.int32
    )
    key_values = [
        column.dictionary.take(index[order])
        for column, index in zip(key_columns.values(), indices, strict=True)
    ]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (*key_values, counts[order])
    ]
    names = ["share", "first_no", *key_columns, "count"]
    return remapped_ids[group_ids], pa.StructArray.from_arrays(
        [bucket_ids[offsets[:-1]], offsets[:-1], *list_arrays], names
    )


def _tokenize_documents(
    docs: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray, pa.DictionaryArray]:
    """Split the documents into words and return the segment id, language and normalized text of each word."""
    _, offsets, content = pa.concat_arrays(
        [docs["text"].cast(pa.string()).fill_null("")]
    ).buffers()
    texts = pa.StringArray.from_buffers(
        len(docs),
        offsets,
        pa.py_buffer(content.to_pybytes().translate(_NORMALIZATION_TABLE)),
    )
    segments = pc.split_pattern(texts, ".")
    words = pc.split_pattern(segments.flatten(), " ")
    non_empty = pc.not_equal(words.flatten(), "")
    segment_ids = (
        pc.list_parent_indices(words).filter(non_empty).to_numpy().astype(np.int32)
    )
    langs = (
        docs["lang"]
        .cast(pa.string())
        .dictionary_encode()
        .take(pc.list_parent_indices(segments))
        .take(segment_ids)
    )
    return segment_ids, langs, words.flatten().filter(non_empty).dictionary_encode()


@returning_memory
def word_runs(shares: int, batches: Batches) -> Batches:
    """Yield a run of words per document batch, with its hash buckets and the number of preceding words in the task."""
    words_before = 0
    for segment_ids, langs, words in map(_tokenize_documents, filter(len, batches)):
        # Arrow's pool would otherwise retain the memory used for tokenizing, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        if not len(segment_ids):
            continue
        sizes = np.bincount(segment_ids)
        positions = (
            np.arange(len(segment_ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ).astype(np.int32)
        group_ids, buckets = _group_by_pair(shares, lang=langs, phrase=words)
        columns = {
            "words_before": [words_before],
            "occurrences": Occurrences(segment_ids, positions, group_ids).pack(),
        }
        yield pa.record_batch(
            columns | {"parcels": pa.ListArray.from_arrays([0, len(buckets)], buckets)}
        )
        words_before += len(segment_ids)


def join_adjacent(run: Occurrences, shares: int) -> tuple[Occurrences, pa.StructArray]:
    """Self-join a run on the same segment and the next position, and group the matches by their pair of phrase ids.

    Both sides are the same sorted rows, so the merge join only needs to compare each row with the next. Two phrases
    that start at adjacent positions combine into a candidate that is one word longer.
    """
    left = np.flatnonzero(
        (run.piece[:-1] == run.piece[1:]) & (run.position[:-1] + 1 == run.position[1:])
    )
    phrases = pa.array(run.phrase_id).dictionary_encode()
    group_ids, buckets = _group_by_pair(
        shares, left_id=phrases.take(left), right_id=phrases.take(left + 1)
    )
    return Occurrences(run.piece[left], run.position[left], group_ids), buckets


def filter_frequent(
    candidates: Occurrences, group_ids: np.ndarray, phrase_ids: np.ndarray
) -> Occurrences:
    """Keep the candidates in the given frequent groups and replace their group ids with phrase ids, preserving order."""
    id_lookup = np.full(candidates.phrase_id.max() + 1, -1)
    id_lookup[group_ids] = phrase_ids
    mapped_ids = id_lookup[candidates.phrase_id]
    matches = np.flatnonzero(mapped_ids >= 0)
    return Occurrences(
        candidates.piece[matches], candidates.position[matches], mapped_ids[matches]
    )


@returning_memory
def filtered_runs(batches: Batches) -> Batches:
    """Yield runs of frequent phrases, given candidate runs and the group ids and phrase ids of their frequent groups."""
    for batch in batches:
        for run_id, packed, *id_columns in zip(*batch.columns, strict=True):
            frequent = filter_frequent(
                Occurrences.unpack(packed),
                *(column.values.to_numpy() for column in id_columns),
            )
            yield pa.record_batch(
                {"run": pa.repeat(run_id, 1), "occurrences": frequent.pack()}
            )


@returning_memory
def extended_runs(shares: int, batches: Batches) -> Batches:
    """Extend runs of frequent phrases into runs of candidates that are one word longer."""
    for batch in batches:
        for run_id, packed in zip(*batch.columns, strict=True):
            candidates, buckets = join_adjacent(Occurrences.unpack(packed), shares)
            columns = {"run": pa.repeat(run_id, 1), "occurrences": candidates.pack()}
            yield pa.record_batch(
                columns
                | {"parcels": pa.ListArray.from_arrays([0, len(buckets)], buckets)}
            )
            pa.default_memory_pool().release_unused()
