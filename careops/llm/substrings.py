"""Substring deduplication: remove passages that also occur in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the smallest hash in every window of
``min_words`` words as an anchor, so identical windows share an anchor. Each occurrence of an anchor is joined only to
the earliest one, which keeps the cost linear regardless of how many documents share it. The resulting seed is extended
word by word in both directions, and the match is kept if it is at least ``min_words`` long.

Two later documents may share a window that is missing from the earliest document with its anchor. Seeded windows that
remain unmatched are therefore used as full-length anchors in a second pass, which finds all remaining duplicates.
Words are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.batches import (
    hash_ngrams,
    hash_strings,
    returning_memory,
    slice_by_bytes,
    sliding_reduce,
    tokenize_batch,
)
from careops.llm.expressions import (
    EMPTY_SPANS,
    SPANS_TYPE,
    excerpt,
    let,
    merge_spans,
    words_with_trailing_space,
)
from careops.llm.frames import (
    select_with_doc_key,
    store,
    storing_only_result,
    join_findings,
)
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

MIN_WORDS = 50
ANCHOR_WORDS = 20

# Seeds that align the same document pair at the same offset share one excerpt per block of this many words.
_MAX_CHAIN_WORDS = 512
_WORD_HASH_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_ANCHOR_SCHEMA = "doc_id long, doc_key long, anchor long, position int, recurs boolean"
_ENCODED_SCHEMA = (
    "doc_key long, doc_id long, is_source boolean, is_target boolean, codes binary"
)
_EXTENDED_SCHEMA = """doc_id long, doc_key long, codes binary, start array<int>, end array<int>,
    anchor array<long>, position array<int>"""


def _iter_word_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice without its ``text`` column, along with the hash and row index of each of its words."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            vocabulary, indices, row_indices = tokenize_batch(batch["text"][row_slice])
            yield batch[row_slice].drop_columns("text"), hash_strings(vocabulary)[
                indices
            ], row_indices


@returning_memory
def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, word_hashes, row_indices in _iter_word_hashes(batches):
        hashes_by_row = np.split(
            word_hashes, np.searchsorted(row_indices, np.arange(1, len(ids)))
        )
        yield ids.append_column(
            "codes", pa.array([row.tobytes() for row in hashes_by_row], pa.binary())
        )


def _select_minimizers(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``window_size`` hashes, taking the leftmost on ties."""
    sort_keys = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    return (sliding_reduce(sort_keys, window_size, np.minimum) & _POSITION_MASK).view(
        np.int64
    )


@returning_memory
def _winnow_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct anchors, with their first position and whether they recur in that document."""
    for ids, word_hashes, row_indices in _iter_word_hashes(batches):
        ngram_hashes = hash_ngrams(word_hashes, anchor_words)
        minimizers = _select_minimizers(ngram_hashes, min_words - anchor_words + 1)
        minimizers = minimizers[
            row_indices[: len(minimizers)] == row_indices[min_words - 1 :]
        ]
        minimizers = minimizers[np.diff(minimizers, prepend=-1) != 0]
        doc_anchor_keys = ngram_hashes[minimizers] + row_indices[minimizers].astype(
            np.uint64
        )
        _, first_indices, counts = np.unique(
            doc_anchor_keys, return_index=True, return_counts=True
        )
        order = np.argsort(first_indices)
        selected = minimizers[first_indices[order]]
        positions = (
            selected - np.searchsorted(row_indices, row_indices[selected])
        ).astype(np.int32)
        columns = [
            *ids.take(row_indices[selected]).columns,
            ngram_hashes[selected].view(np.int64),
            positions,
            counts[order] > 1,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "doc_key", "anchor", "position", "recurs"]
        )


def _build_seed_chains(
    anchors: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Group seeds into chains, each with the word range over which it can be extended against an earlier document."""
    anchor_stats = summarize(
        anchors,
        "anchor",
        source="min(struct(doc_id, doc_key, position))",
        last_id="max(doc_id)",
        recurs_somewhere="bool_or(recurs)",
        _rows="count(*)",
    )
    shared_anchors = store(
        anchor_stats.filter("last_id > source.doc_id").drop("last_id")
    )
    joined = salted_join(
        anchors.drop("recurs"),
        shared_anchors.drop("_rows"),
        "anchor",
        sizes=shared_anchors,
    )
    # Only the first occurrence of an anchor in each text is aligned. If it recurs in any text, also seed the earliest
    # document, with no source to extend against, so its windows become second-pass anchors for the other occurrences.
    seeds = project(
        joined.filter("doc_key != source.doc_key OR recurs_somewhere"),
        "doc_id doc_key position",
        source_key="if(doc_id > source.doc_id, source.doc_key, NULL)",
        shift="source.position - position",
        chain=f"position div {_MAX_CHAIN_WORDS}",
    )
    chains = summarize(
        seeds, "doc_id doc_key source_key shift chain", seeds="collect_set(position)"
    )
    start_expr = f"greatest(array_min(seeds) - {min_words - anchor_words}, -shift, 0)"
    return store(
        project(
            chains,
            "doc_id doc_key source_key shift seeds",
            start=start_expr,
            end=f"array_max(seeds) + {min_words}",
        )
    )


def _mark_matched_windows(
    word_hashes: np.ndarray, chains: list[dict], min_words: int
) -> np.ndarray:
    """Return a mask over window start positions, true where an extended seed covers the whole window."""
    matched = np.zeros(len(word_hashes) - min_words + 1, bool)
    for chain in chains:
        if chain["excerpt"] is not None:
            source = np.frombuffer(chain["excerpt"], np.uint64)
            target = word_hashes[chain["start"] :][: len(source)]
            boundaries = chain["start"] + np.concatenate(
                [[-1], np.flatnonzero(target != source[: len(target)]), [len(target)]]
            )
            end_indices = np.unique(np.searchsorted(boundaries, chain["seeds"]))
            for left, right in zip(
                boundaries[end_indices - 1] + 1, boundaries[end_indices], strict=True
            ):
                if right - left >= min_words:
                    matched[left : right - min_words + 1] = True
    return matched


def _extend_document(
    word_hashes: np.ndarray, chains: list[dict], min_words: int, anchor_words: int
) -> tuple:
    """Return the starts and ends of duplicate spans, and the hashes and positions of unmatched seeded windows."""
    window_hashes = hash_ngrams(word_hashes, min_words)
    ngram_hashes = hash_ngrams(word_hashes, anchor_words)
    is_duplicate = np.isin(
        window_hashes,
        window_hashes[_mark_matched_windows(word_hashes, chains, min_words)],
    )
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    is_seed = np.isin(
        ngram_hashes,
        ngram_hashes[[seed for chain in chains for seed in chain["seeds"]]],
    )
    unmatched = np.flatnonzero(
        is_seed[_select_minimizers(ngram_hashes, min_words - anchor_words + 1)]
        & ~is_duplicate
    )
    hashes, first_indices = np.unique(window_hashes[unmatched], return_index=True)
    return (
        boundaries[::2],
        boundaries[1::2] + min_words - 1,
        hashes.view(np.int64),
        unmatched[first_indices],
    )


@returning_memory
def _extend_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    element_types = {
        "start": pa.int32(),
        "end": pa.int32(),
        "anchor": pa.int64(),
        "position": pa.int32(),
    }
    for batch in batches:
        for row_slice in slice_by_bytes(batch["codes"]):
            results = [
                _extend_document(
                    np.frombuffer(word_hashes.as_py(), np.uint64),
                    chains.as_py(),
                    min_words,
                    anchor_words,
                )
                for word_hashes, chains in zip(
                    batch["codes"][row_slice], batch["chains"][row_slice], strict=True
                )
            ]
            output = batch[row_slice].select(["doc_id", "doc_key", "codes"])
            for (name, element_type), column in zip(
                element_types.items(), zip(*results, strict=True), strict=True
            ):
                output = output.append_column(
                    name, pa.array(column, pa.list_(element_type))
                )
            yield output


def _extend_seed_chains(
    chains: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    min_words: int,
    anchor_words: int,
) -> DataFrame:
    """Join each target document to the source excerpts of its chains and extend the seeds.

    The total size of a document's excerpts is a bounded multiple of its own length.
    """
    sources = project(sources, "codes", source_key="doc_key")
    with_excerpt = project(
        salted_join(chains.filter("source_key IS NOT NULL"), sources, "source_key"),
        "doc_id doc_key seeds start",
        excerpt=f"substring(codes, {_WORD_HASH_BYTES} * (start + shift) + 1, {_WORD_HASH_BYTES} * (end - start))",
    )
    without_excerpt = project(
        chains.filter("source_key IS NULL"), "doc_id doc_key seeds start"
    )
    chains_by_doc = summarize(
        union_by_name([with_excerpt, without_excerpt]),
        "doc_id doc_key",
        chains="collect_list(struct(seeds, start, excerpt))",
    )
    extend = partial(_extend_batches, min_words=min_words, anchor_words=anchor_words)
    return chains_by_doc.join(targets, ["doc_id", "doc_key"]).mapInArrow(
        extend, _EXTENDED_SCHEMA
    )


@storing_only_result
def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and the maximal word ``spans`` of each document that repeats an earlier one.

    A word belongs to a span if it is part of ``min_words`` consecutive words that also occur in a document with a
    smaller ``doc_id``. Duplicates within a text, or between rows with the same id, do not count. Rows with a null id
    are ignored. ``anchor_words`` only affects performance: longer anchors are more numerous but produce fewer
    false-positive seeds.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"An anchor must have from 1 to {min_words} words, not {anchor_words}"
        )
    texts = select_with_doc_key(docs).filter("doc_id IS NOT NULL")
    anchors = store(
        texts.mapInArrow(
            partial(_winnow_anchors, min_words=min_words, anchor_words=anchor_words),
            _ANCHOR_SCHEMA,
        )
    )
    chains = _build_seed_chains(anchors, min_words, anchor_words)

    endpoints = chains.selectExpr(
        "stack(2, source_key, true, doc_key, false) AS (doc_key, gives)"
    )
    roles = store(
        summarize(
            endpoints,
            "doc_key",
            is_source="bool_or(gives)",
            is_target="bool_or(NOT gives)",
        )
    )
    candidate_docs = texts.join(roles.hint("shuffle_hash"), "doc_key").dropDuplicates(
        ["doc_key", "doc_id"]
    )
    encoded = store(candidate_docs.mapInArrow(_encode_batches, _ENCODED_SCHEMA))
    first_pass = _extend_seed_chains(
        chains,
        encoded.filter("is_source"),
        encoded.filter("is_target"),
        min_words,
        anchor_words,
    )
    first_pass = store(
        derive_columns(first_pass, codes="if(size(anchor) > 0, codes, NULL)")
    )

    pending_docs = first_pass.filter("codes IS NOT NULL").select(
        "doc_id", "doc_key", "codes"
    )
    unmatched_windows = first_pass.selectExpr(
        "doc_id", "doc_key", "inline(arrays_zip(anchor, position))", "false AS recurs"
    )
    second_pass = _extend_seed_chains(
        _build_seed_chains(unmatched_windows, min_words, min_words),
        pending_docs,
        pending_docs,
        min_words,
        min_words,
    )

    spans_expr = f"flatten(collect_list(CAST(arrays_zip(start, end) AS {SPANS_TYPE})))"
    doc_spans = summarize(
        union_by_name([first_pass, second_pass]).filter("size(start) > 0"),
        "doc_id doc_key",
        spans=spans_expr,
    )
    return project(doc_spans, "doc_id doc_key", spans=merge_spans("spans"))


def _remove_spans(text: str, spans: str) -> str:
    """Build a SQL expression that keeps the words outside the spans and the whitespace following each, right-trimmed."""
    starts = f"array_prepend({spans}.end, 0)"
    ends = f"array_append({spans}.start, size(pieces))"
    gaps = f"zip_with({starts}, {ends}, (first, last) -> {excerpt('pieces', 'first', 'last')})"
    remaining_text = let(
        "pieces", words_with_trailing_space(text), f"array_join({gaps}, '')"
    )
    return rf"trim(TRAILING ' \t\n\u000B\u000C\r' FROM {remaining_text})"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each row's ``text`` and list them in ``removed_spans``.

    All rows are kept. Null texts and texts without duplicate spans are unchanged, and fully duplicated texts become
    empty. Each text is searched in full by a single task, regardless of its length.
    """
    joined, repeats_col = join_findings(
        docs, find_repeats(docs, min_words, anchor_words)
    )
    output_columns = {
        "text": F.expr(
            f"if({repeats_col} IS NULL, text, {_remove_spans('text', f'{repeats_col}.spans')})"
        ),
        "removed_spans": F.expr(f"coalesce({repeats_col}.spans, {EMPTY_SPANS})"),
    }
    return joined.withColumns(output_columns).drop(repeats_col)
