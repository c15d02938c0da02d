"""Mixes sources according to target weights and distributes the result across shards, without a global random sort.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word count. The source's
target is converted to an exact block quota. Quotas are split down a binary tree over the shards: each node assigns its
left subtree a multivariate hypergeometric sample, so shard composition is distributed as under a uniform shuffle of
all blocks. Shards take disjoint ranges of each source's draws, a keyed permutation maps draws to blocks, and each
shard shuffles its own blocks. Nodes are seeded by their position in the tree, so a task can compute a shard's
allocation by descending from the root.

The plan uses only word counts, and depends on the seed but not on partitioning. The texts are joined in at the end.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.batches import splitmix64_mix
from careops.llm.expressions import excerpt, let, words_with_trailing_space, word_count
from careops.llm.frames import select_with_doc_key, store
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, summarize

BLOCK_WORDS = 1024
SHARD_BLOCKS = 256
MAX_EPOCHS = 3

# One row per source is collected to the driver and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

_DRAW_SCHEMA = "shard long, slot long, stream long, epoch long, block long, length long"

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    Attributes:
        documents: One row per input row, with ``doc_id``, ``source``, its ``size`` in words, ``source_size``, the
            source's ``target``, and the number of words ``taken`` from the row, including repeats.
        pieces: The document fragments that fill each block: ``shard``, the block's ``slot`` in the shard, the
            fragment's ``offset`` in the block, ``epoch``, ``source``, the document's ``doc_id``, ``doc_key`` and
            ``start`` offset in its source, and the fragment's ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the rest."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative")
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        targets[index] = min(
            remaining * positive_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        remaining = remaining - targets[index]
        remaining_weight = remaining_weight - positive_weights[index]
    return targets


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, wanted: int
) -> np.ndarray:
    """Sample ``wanted`` items without replacement and return the count per category (multivariate hypergeometric).

    NumPy's sampler is limited to a billion items. This one selects each item independently and then corrects the total
    in the same way. All items are treated symmetrically throughout, so the final subset is uniform.
    """
    sampled = np.zeros_like(category_sizes)
    while deficit := wanted - int(sampled.sum()):
        pool = category_sizes - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def allocate_shard_draws(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and the number of draws allocated to the shard from each source."""
    starts = np.zeros_like(quotas)
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        left_quotas = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            quotas,
            (middle - low) * shard_blocks,
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            starts = starts + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return starts, quotas


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each value, using a Feistel network with cycle walking.

    Values greater than or equal to their size are returned unchanged.
    """
    values = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(values < sizes)
    while pending.size:
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(6):
            left, right = right, left ^ (
                splitmix64_mix(splitmix64_mix(keys[pending] + round_index) + right)
                & mask
            )
        values[pending] = (left << half_width) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _compute_block_quotas(
    sizes: np.ndarray, wanted: np.ndarray, block_words: int
) -> np.ndarray:
    epochs, remainder = np.divmod(wanted, np.maximum(sizes, 1))
    return epochs * -(-sizes // block_words) - (-remainder // block_words)


def _draw_blocks(
    batches: Iterator[pa.RecordBatch],
    sizes: np.ndarray,
    wanted: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks. A source's partial block ends each epoch; its last draw is truncated to the target."""
    quotas = _compute_block_quotas(sizes, wanted, block_words)
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        starts, counts = allocate_shard_draws(quotas, shard, shard_blocks, seed)
        streams = np.repeat(np.arange(len(counts)), counts)
        draws = np.arange(len(streams)) + (starts - np.cumsum(counts) + counts)[streams]
        stream_sizes = sizes[streams]
        epochs, epoch_positions = np.divmod(draws, -(-stream_sizes // block_words))
        keys = splitmix64_mix(
            splitmix64_mix(streams.astype(np.uint64) + (seed << 32))
            + epochs.astype(np.uint64)
        )
        epoch_words = np.minimum(stream_sizes, wanted[streams] - epochs * stream_sizes)
        yield pa.record_batch(
            {
                "shard": np.full(len(streams), shard),
                "slot": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(streams)
                ),
                "stream": streams,
                "epoch": epochs,
                "block": permute(epoch_positions, stream_sizes // block_words, keys),
                "length": np.minimum(
                    epoch_words - epoch_positions * block_words, block_words
                ),
            }
        )


def _assign_stream_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``start`` offset in its source's stream, and the ``bucket`` and ``place`` that identify it there.

    For a source with n rows, the prefix sum is computed within about sqrt(n) buckets and then across them, so no
    single task processes a whole source.
    """
    bucketed_df = doc_sizes_df.withColumn(
        "bucket", F.expr(f"pmod(xxhash64(doc_key, {seed}), ceil(sqrt(source_rows)))")
    )
    bucket_sizes_df = summarize(bucketed_df, "stream bucket", size="sum(size)")
    offsets_df = project(
        bucket_sizes_df,
        "stream bucket",
        base="sum(size) OVER (PARTITION BY stream ORDER BY bucket) - size",
    )
    window_spec = f"PARTITION BY stream, bucket ORDER BY xxhash64({seed}, doc_key), doc_id ROWS UNBOUNDED PRECEDING"
    return bucketed_df.join(offsets_df, ["stream", "bucket"]).selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS place",
        f"base + sum(size) OVER ({window_spec}) - size AS start",
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    size_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that samples each ``source`` to its target size, rounded to a whole number of words.

    Null is treated as a regular source. All rows are included, even duplicates and rows with a null id. A row with no
    words is listed with ``taken`` set to 0, and a long row spans as many blocks as it needs.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        weights: The weight of each source, defaulting to 0 if missing; or a function that computes the weights from
            the sources in the data, passed in code point order with null last.
        size_ratio: Size of the mix as a multiple of the total size of the documents.
        max_epochs: Maximum number of times a word can be sampled.
        block_words: Number of words per block.
        shard_blocks: Number of blocks per shard. The last shard may have fewer.
        seed: Seed for all random choices, from 0 to 2**32 - 1.
    """
    spark = docs.sparkSession
    doc_sizes_df = store(
        project(
            select_with_doc_key(docs, "text source"),
            "doc_id doc_key source",
            size=word_count("text"),
        )
    )
    source_totals_df = summarize(
        doc_sizes_df, "source", source_size="sum(size)", source_rows="count(*)"
    )
    sources = (
        source_totals_df.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
        )

    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    weights = weights(names) if callable(weights) else weights
    total = Fraction(size_ratio) * int(sizes.sum())
    targets = compute_capped_targets(
        sizes.tolist(), [weights.get(name, 0) for name in names], total, max_epochs
    )
    target_words = np.array([round(target) for target in targets], np.int64)
    sources = sources.append_column("stream", pa.array(range(len(names)), pa.int64()))
    sources = sources.append_column(
        "target", pa.array(map(float, targets), pa.float64())
    )

    num_shards = math.ceil(
        _compute_block_quotas(sizes, target_words, block_words).sum() / shard_blocks
    )
    draw_fn = partial(
        _draw_blocks,
        sizes=sizes,
        wanted=target_words,
        block_words=block_words,
        shard_blocks=shard_blocks,
        seed=seed,
    )
    draws_df = store(spark.range(num_shards).mapInArrow(draw_fn, _DRAW_SCHEMA))

    sources_df = F.broadcast(
        spark.createDataFrame(sources).withColumnRenamed("source", "name")
    )
    doc_offsets_df = _assign_stream_offsets(
        doc_sizes_df.join(sources_df, F.expr("source <=> name")), seed
    )
    blocks_expr = f"explode(sequence(start div {block_words}, (start + greatest(size - 1, 0)) div {block_words})) AS block"
    start_expr = f"greatest(start, block * {block_words})"
    end_expr = f"least(start + size, block * {block_words} + length)"
    fragments_df = project(
        doc_offsets_df.selectExpr("*", blocks_expr).join(
            draws_df, ["stream", "block"], "left"
        ),
        "stream bucket place doc_id doc_key source start size source_size target shard slot epoch",
        offset=f"{start_expr} - block * {block_words}",
        first_word=f"{start_expr} - start",
        n_words=f"if(length IS NULL, 0, greatest({end_expr} - {start_expr}, 0))",
    )
    documents_df = summarize(
        fragments_df,
        "stream bucket place doc_id source size source_size target",
        taken="sum(n_words)",
    )
    return MixPlan(
        documents=documents_df.drop("stream", "bucket", "place"),
        pieces=fragments_df.filter("n_words > 0").drop(
            "stream", "bucket", "place", "size", "source_size", "target"
        ),
    )


def join_mix_text(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the plan's fragments with their ``text``. Each shard is in a single partition, sorted in reading order."""
    fragment_struct = "struct(shard, slot, offset, epoch, first_word, n_words)"
    join_key = {"doc": "concat_ws(':', doc_key, doc_id)"}
    fragments_df = summarize(
        derive_columns(plan.pieces, **join_key),
        "source start doc_id doc",
        pieces=f"collect_list({fragment_struct})",
    )
    texts_df = project(select_with_doc_key(docs), "text", **join_key).dropDuplicates(
        ["doc"]
    )
    text_expr = f"rtrim({excerpt('spaced', 'piece.first_word', 'piece.first_word + piece.n_words')})"
    transform_expr = (
        f"transform(pieces, piece -> named_struct('piece', piece, 'text', {text_expr}))"
    )
    fragments_expr = let("spaced", words_with_trailing_space("text"), transform_expr)
    joined_df = salted_join(store(fragments_df), texts_df, "doc").selectExpr(
        "doc_id", "source", f"inline({fragments_expr})"
    )
    sharded_df = joined_df.select("doc_id", "source", "piece.*", "text").repartition(
        "shard"
    )
    return sharded_df.sortWithinPartitions("shard", "slot", "offset")
