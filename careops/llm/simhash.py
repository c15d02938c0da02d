"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

Two fingerprints within Hamming distance ``d`` differ by at most one bit in at least one of ``d // 2 + 1`` segments.
Each distinct fingerprint is therefore indexed under every segment, with each bit of the segment wildcarded in turn.
Fingerprints with the same signature form a bucket, whose members are compared pairwise.

Oversized buckets are split recursively by applying the same rule to the bits in which their members can still differ,
so no match is lost. Tasks emit a spanning forest of the verified matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.frames import (
    DOC_KEY,
    broadcast_if_small,
    select_with_doc_key,
    store,
    store_and_aggregate,
    storing_only_result,
    unique_column_name,
)
from careops.operators.graphs import connected_components
from careops.operators.joins import salted_join
from careops.operators.shaping import project, union_by_name, summarize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum number of fingerprints in a bucket that is compared pairwise.
BUCKET_SIZE = 512

_VOTE_CHUNK_SIZE = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_CHUNK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a long, by a strict majority vote on each bit of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and a text without words
    has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py() or b"", shingle_words) for text in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], segments: int
) -> Iterator[pa.RecordBatch]:
    """Extend the ``mask`` of bits known to match with every single-wildcard variant of each remaining segment.

    ``side`` is 1 or 2 depending on the value of the wildcard bit. A bucket with only one side can be skipped: it is a
    subset of the bucket for its segment's first variant, whose members are flagged as being on both sides.
    """
    for batch in batches:
        masks, fingerprints = (
            batch[name].to_numpy() for name in ("mask", "fingerprint")
        )
        for mask in np.unique(masks):
            members = fingerprints[masks == mask]
            bits = np.int64(1) << np.arange(64)
            for segment in np.array_split(bits[bits & mask == 0], segments):
                sides = np.where(members & segment[:, None], 2, 1).astype(np.int8)
                sides[0] = 3
                variant_masks = np.repeat(
                    mask | (np.bitwise_or.reduce(segment) ^ segment), len(members)
                )
                columns = [variant_masks, np.tile(members, len(segment)), sides.ravel()]
                yield pa.record_batch(columns, ["mask", "fingerprint", "side"])


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of the given node pairs, compressing paths so each node points to the smallest node in its set."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints within each bucket and yield a spanning forest of the matches for each batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        fingerprints, nodes = np.unique(members, return_inverse=True)
        parents = np.arange(len(fingerprints))
        active = np.arange(len(members))
        for offset in count(1):
            active = active[active + offset < bucket_ends[active]]
            if not active.size:
                break
            matches = active[
                np.bitwise_count(
                    (members[active] ^ members[active + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            parents = _union_sets(parents, nodes[matches], nodes[matches + offset])
        is_child = parents != np.arange(len(parents))
        yield pa.record_batch(
            [fingerprints[is_child], fingerprints[parents[is_child]]], ["a", "b"]
        )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as linking every pair within Hamming distance ``max_distance``.
    """
    segments = max_distance // 2 + 1
    if max_distance < 0 or bucket_size < 4**segments:
        raise ValueError(
            f"A distance of {max_distance} needs buckets of {4**segments} or more, and cannot be negative"
        )
    pending = project(fingerprints, "fingerprint", mask="0L")
    buckets = []
    while True:
        variants = pending.mapInArrow(
            partial(_generate_signatures, segments=segments),
            "mask long, fingerprint long, side byte",
        )
        signatures = variants.withColumn(
            "signature", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_stats = summarize(
            signatures, "signature", _rows="count(*)", sides="bit_or(side)"
        )
        candidates = store(bucket_stats.filter("_rows > 1 AND sides = 3").drop("sides"))
        members, stats = store_and_aggregate(
            project(
                salted_join(
                    signatures,
                    broadcast_if_small(candidates),
                    "signature",
                    sizes=candidates,
                ),
                "signature mask fingerprint",
                fits=f"least(_rows, pow(2, bit_count(~mask))) <= {bucket_size}",
            ),
            crowded="count_if(NOT fits)",
        )
        buckets.append(
            summarize(
                members.filter("fits"), "signature", members="collect_set(fingerprint)"
            )
        )
        if not stats["crowded"]:
            return union_by_name(buckets).mapInArrow(
                partial(_verify_buckets, max_distance=max_distance), "a long, b long"
            )
        pending = project(members.filter("NOT fits"), "fingerprint mask").distinct()


@storing_only_result
def group_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``is_representative`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the component, or null if all its ids are null. The document with that id is the representative, with
    ties broken by the smallest key. Texts without words form one group, and duplicate rows get the same result. Long
    texts are not truncated.
    """
    doc_fingerprints = store(
        select_with_doc_key(docs)
        .withColumn("fingerprint", fingerprint(F.col("text"), shingle_words))
        .drop("text")
    )
    first_doc_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, doc_key))"
    fingerprint_stats = store(
        summarize(
            doc_fingerprints, "fingerprint", first=first_doc_expr, _rows="count(*)"
        )
    )

    components = connected_components(
        link_fingerprints(fingerprint_stats, max_distance, bucket_size)
    )
    linked = store(
        fingerprint_stats.join(
            project(components, "component", fingerprint="node"), "fingerprint"
        )
    )
    representatives = store(
        summarize(linked, "component", leader="min(first)", _rows="count(*)")
    )
    assignments = salted_join(
        project(linked, "fingerprint component"),
        representatives.drop("_rows"),
        "component",
        sizes=representatives,
    )
    groups = store(
        project(
            fingerprint_stats.join(assignments, "fingerprint", "left"),
            "fingerprint",
            leader="coalesce(leader, first)",
        )
    )
    return project(
        salted_join(doc_fingerprints, groups, "fingerprint", sizes=fingerprint_stats),
        "doc_id doc_key fingerprint",
        component_id="leader.doc_id",
        is_representative="doc_key = leader.doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the representative of each :func:`group_near_copies` group, dropping exact duplicates of it too."""
    groups = group_near_copies(docs, shingle_words, max_distance)
    join_key = unique_column_name(docs, "identity")
    representatives = (
        groups.filter("is_representative")
        .selectExpr(f"struct(doc_key, doc_id) AS {join_key}")
        .distinct()
    )
    keyed_docs = docs.withColumn(
        join_key,
        F.expr(f"struct({DOC_KEY} AS doc_key, CAST(doc_id AS BIGINT) AS doc_id)"),
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(store(representatives), join_key)
        .drop(join_key)
    )
