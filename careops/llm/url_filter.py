"""Allow or block URLs by looking up rules in a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the listed keys. The second contains the unlisted corpus keys that pass the first, the third
the listed keys that pass the second, and so on until a level has no false positives. Because the cascade is built
against every key the corpus can query, it is exact for that corpus at a few bytes per listed key, and pages are
classified map-side without a join. The filters are built by Spark jobs; only their bit arrays are collected.

Each URL is looked up first by its host suffixes, then by its path prefixes under only those suffixes that have rules.
The cost per URL is therefore bounded by its length, regardless of the number of rules.
"""

import math
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.functions import literal
from careops.llm.batches import splitmix64_mix
from careops.llm.frames import store, store_and_aggregate, unique_column_name
from careops.operators.shaping import (
    derive_columns,
    create_literal_df,
    project,
    union_by_name,
    summarize,
)

# Keeps a cascade under 200 MB even against 10**12 unlisted keys. Longer lists are split into shards.
KEYS_PER_CASCADE = 20_000_000

# Keywords that flag a host as gambling or adult content when they appear as a whole word in its name.
BLOCKED_HOST_KEYWORDS = ("bets", "betting", "casino", "poker", "porn", "xxx")

# Each level costs two Spark jobs, so use a lower rate than the 1/2 that would minimize the size of the cascade.
_FALSE_POSITIVE_RATE = 1 / 16
_MIN_BITS = 1 << 10

# Estimated number of lookup keys per URL. Only used to size the first level.
_KEYS_PER_URL = 10

# Keys have the format "<kind> <name>".
_KEY_NAME_EXPR = "substring(key, instr(key, ' ') + 1)"


def _bit_positions(
    keys: pa.Array, seed: int, num_probes: int, num_words: int
) -> np.ndarray:
    """Return the bit positions of each key in a filter of ``num_words`` 64-bit words, one row per key."""
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(key, seed) for key in key_bytes),
        np.uint64,
        len(key_bytes),
    )
    return splitmix64_mix(
        hashes[:, None] + np.arange(num_probes, dtype=np.uint64)
    ) % np.uint64(64 * num_words)


class BloomFilter(NamedTuple):
    """One level of the cascade. Each level has its own hash seed, so collisions do not carry over to the next."""

    seed: int
    probes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a mask of the keys whose bits are all set in the filter."""
        positions = _bit_positions(keys, self.seed, self.probes, len(self.words))
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


def is_listed(levels: Sequence[BloomFilter], keys: pa.Array) -> np.ndarray:
    """Return a mask of the listed keys: those that pass an odd number of levels before the first rejection."""
    listed = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for level in levels:
        candidates = candidates[level.passes(keys.take(candidates))]
        listed[candidates] = ~listed[candidates]
    return listed


def _filter_listed_keys(
    spark: SparkSession, levels: Sequence[BloomFilter], keys_expr: str
) -> Column:
    """Filter an array of keys to those that the cascade reports as listed."""
    broadcast_levels = spark.sparkContext.broadcast([tuple(level) for level in levels])

    @F.arrow_udf("array<string>")
    def filter_keys(key_lists: pa.Array) -> pa.Array:
        encoded = key_lists.flatten().dictionary_encode()
        listed_mask = is_listed(
            [BloomFilter(*level) for level in broadcast_levels.value],
            encoded.dictionary,
        )[encoded.indices.to_numpy()]
        row_indices = pc.list_parent_indices(key_lists).to_numpy()[listed_mask]
        offsets = np.searchsorted(row_indices, np.arange(len(key_lists) + 1))
        return pa.ListArray.from_arrays(
            offsets, key_lists.flatten().filter(listed_mask)
        )

    return filter_keys(F.expr(keys_expr))


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, error_rate: float, seed: int
) -> BloomFilter:
    num_words = math.ceil(
        max(-num_keys * math.log(error_rate) / math.log(2) ** 2, _MIN_BITS) / 64
    )
    num_probes = min(max(round(64 * num_words / num_keys * math.log(2)), 1), 16)

    @F.arrow_udf("array<long>")
    def compute_positions(batch: pa.Array) -> pa.Array:
        positions = (
            _bit_positions(batch, seed, num_probes, num_words).astype(np.int64).ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * num_probes, positions
        )

    set_bits = keys.select(F.explode(compute_positions("key")).alias("position"))
    set_bits = project(
        set_bits, word="position div 64", bit="shiftleft(1L, int(position % 64))"
    )
    nonzero_words = summarize(set_bits, "word", bits="bit_or(bit)").toArrow()
    level = BloomFilter(seed, num_probes, np.zeros(num_words, np.uint64))
    level.words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return level


def build_bloom_cascade(
    listed: DataFrame, universe: DataFrame, universe_size: int
) -> list[BloomFilter]:
    """Build a cascade that tests exactly whether a ``key`` from ``universe`` is among the distinct ``listed`` keys.

    ``universe`` may contain duplicates and is scanned once. ``universe_size`` may be an estimate, as it is only used to
    size the first level.
    """

    def apply_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
        return keys.select(
            F.explode(
                _filter_listed_keys(keys.sparkSession, [level], "array(key)")
            ).alias("key")
        )

    listed, stats = store_and_aggregate(listed, keys="count(*)")
    if not stats["keys"]:
        return []
    levels = [
        _build_bloom_filter(
            listed,
            stats["keys"],
            min(stats["keys"] / max(universe_size, 1), _FALSE_POSITIVE_RATE),
            seed=0,
        )
    ]
    false_positives = (
        apply_filter(universe, levels[0]).distinct().join(listed, "key", "left_anti")
    )
    previous_keys = listed
    while True:
        false_positives, stats = store_and_aggregate(false_positives, keys="count(*)")
        if not stats["keys"]:
            return levels
        levels.append(
            _build_bloom_filter(
                false_positives, stats["keys"], _FALSE_POSITIVE_RATE, seed=len(levels)
            )
        )
        false_positives, previous_keys = (
            apply_filter(previous_keys, levels[-1]),
            false_positives,
        )


def _ascii_lower_sql(host: str) -> str:
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` and the ``path`` of each ``url``. Both are empty if the URL has no ``://``."""
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    return derive_columns(pages, host=_ascii_lower_sql(host), path=path)


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    return create_literal_df(spark, "verdict string, host string, path string", rules)


def build_host_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Return the distinct hosts in the corpus whose name contains one of the keywords as a whole word."""
    has_keyword = f"arrays_overlap(split(host, '[^a-z]+'), array({', '.join(map(literal, keywords))}))"
    return parse_urls(pages.select("url")).filter(has_keyword).select("host").distinct()


def _lookup_listed_keys(
    df: DataFrame,
    keys_expr: str,
    output_col: str,
    listed: DataFrame,
    num_lookups: int,
    keys_per_cascade: int,
) -> DataFrame:
    """Add ``output_col`` with the keys from each row's ``keys_expr`` array that are in ``listed``.

    The listed keys are hashed into shards of roughly ``keys_per_cascade`` keys at most, with one cascade per shard.
    """
    listed, stats = store_and_aggregate(listed.distinct(), keys="count(*)")
    df = derive_columns(df, **{output_col: "CAST(array() AS array<string>)"})
    num_shards = math.ceil(stats["keys"] / keys_per_cascade)
    keys_col = unique_column_name(df, "keys")
    for shard in range(num_shards):
        in_shard = f"pmod(xxhash64(key), {num_shards}) = {shard}"
        # Use a generator (stack) to keep the nested lambdas out of the Python UDF call, where Spark cannot run them.
        df = derive_columns(
            store(df) if shard else df,
            **{keys_col: f"stack(1, filter({keys_expr}, key -> {in_shard}))"},
        )
        levels = build_bloom_cascade(
            listed.filter(in_shard),
            project(df, key=f"explode({keys_col})"),
            num_lookups // num_shards,
        )
        df = df.withColumn(
            output_col,
            F.concat(
                output_col, _filter_listed_keys(df.sparkSession, levels, keys_col)
            ),
        ).drop(keys_col)
    return df


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Annotate every row with the ``host`` and ``path`` of its ``url``, the applied ``rule`` if any, and a ``verdict``.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The longest matching rule
    applies, and block takes precedence over allow on ties. If no rule matches, blocklisted hosts and their subdomains
    are blocked and everything else is allowed, including null or malformed URLs. Long URLs are not truncated.

    Args:
        pages: Rows with a ``url``. They are scanned more than once and must not change between scans.
        rules: Rows of ``verdict`` (allow or block), ``host`` and ``path``. A path must be empty, null or start with
            ``/``. Duplicate rules count once, and rules with no host or an invalid verdict or path are ignored.
        blocklist: Rows with a ``host``.
        keys_per_cascade: Limits the broadcast size. Each further shard of this many rules and hosts adds one pass.
    """
    entries = project(
        rules.filter("verdict IN ('allow', 'block')"),
        "host",
        kind="verdict",
        path="coalesce(path, '')",
    )
    if blocklist is not None:
        entries = union_by_name(
            [entries, project(blocklist, "host", kind="'listed'", path="''")]
        )
    entries, max_lengths = store_and_aggregate(
        derive_columns(
            entries.filter("host != '' AND path RLIKE '^(/|$)'"),
            host=_ascii_lower_sql("host"),
        ),
        labels="coalesce(max(size(split(host, '[.]'))), 1)",
        chars="coalesce(max(length(path)), 0)",
    )
    hosts_col = unique_column_name(pages, "hosts")
    rules_col = unique_column_name(pages, "fitting")
    num_pages = pages.count()

    def build_keys_expr(kinds: str, name_expr: str, bounds: str) -> str:
        keys = ", ".join(f"concat('{kind} ', {name_expr})" for kind in kinds.split())
        return f"flatten(transform(sequence({bounds}), n -> array({keys})))"

    depth_bounds = f"1, least(size(split(host, '[.]')), {max_lengths['labels']})"
    host_suffixes = build_keys_expr(
        "listed ruled", "substring_index(host, '.', -n)", depth_bounds
    )
    host_keys = project(
        entries, key="concat(if(kind = 'listed', kind, 'ruled'), ' ', host)"
    )
    df = _lookup_listed_keys(
        parse_urls(pages),
        host_suffixes,
        hosts_col,
        host_keys,
        _KEYS_PER_URL * num_pages,
        keys_per_cascade,
    )

    prefixes_per_host = build_keys_expr(
        "allow block",
        f"{_KEY_NAME_EXPR}, left(path, n)",
        f"0, least(length(path), {max_lengths['chars']})",
    )
    path_prefixes = f"flatten(transform(filter({hosts_col}, key -> startswith(key, 'ruled')), key -> {prefixes_per_host}))"
    rule_keys = project(
        entries.filter("kind != 'listed'"), key="concat(kind, ' ', host, path)"
    )
    df = _lookup_listed_keys(
        df,
        path_prefixes,
        rules_col,
        rule_keys,
        _KEYS_PER_URL * num_pages,
        keys_per_cascade,
    )

    longest_match = f"""array_max(transform({rules_col}, key -> named_struct(
        'length', length(key), 'verdict', substring_index(key, ' ', 1), 'rule', {_KEY_NAME_EXPR})))"""
    default_verdict = (
        f"if(exists({hosts_col}, key -> startswith(key, 'listed')), 'block', 'allow')"
    )
    return derive_columns(
        df,
        rule=f"{longest_match}.rule",
        verdict=f"coalesce({longest_match}.verdict, {default_verdict})",
    ).drop(hosts_col, rules_col)
