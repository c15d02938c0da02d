"""Build a globally sorted capture index of WARC archives with an external merge sort.

Each entry is a CDXJ-style line of URL key, timestamp and JSON details, so sorting the lines produces each URL's capture
history. Each scan task sorts its entries into runs. All runs are then range-partitioned on the same sampled splitters,
and the runs in each range are merged with a loser tree (Knuth, TAOCP 5.4.1). Partitioning on whole lines rather than
URLs spreads the history of a frequently captured URL over several tasks.

Runs are shuffled in blocks. A merge needs a run's next block exactly when it has consumed the last line of the previous
one, so Spark sorts blocks in that order and a task holds only one block per run. If there are more than ``fan_in``
runs, the merge takes multiple passes.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from careops.llm.frames import store, store_and_aggregate
from careops.llm.warc import WarcRecord, scan_archive
from careops.operators.shaping import derive_columns, project

RUN_LINES = 100_000
BLOCK_LINES = 32
MERGE_FAN_IN = 1024

_SAMPLES_PER_SHARD = 32
_SPLITTER_CHARS = 1024
_BLOCK_SCHEMA = "shard int, run long, after string, position long, lines array<string>"
_DETAILS_SCHEMA = """url string, record_type string, digest string, payload_bytes long, page_id long, refers_to long,
    archive string, offset long, length long"""
_URL_PATTERN = re.compile(
    r"""[a-z][a-z0-9+.-]*:// (?:[^/?#]*@)? (?:www\d*\.)? (?P<host>[^/?#]*?) (?::80|:443|(?P<port>:\d+))?
    (?P<path>/[^?#]*)? (?:\?(?P<query>[^#]*))? (?:\#.*)?""",
    re.VERBOSE,
)


def url_key(url: str) -> str:
    """The sort-friendly form of a URL: ``https://www.Example.org/a?z=1&b=2#top`` becomes ``org,example)/a?b=2&z=1``."""
    url = url.lower().replace(" ", "%20")
    if not (match := _URL_PATTERN.fullmatch(url)):
        return url
    host, port, path, query = match.groups("")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def merge_sorted(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """K-way merge sorted runs with a loser tree, using one comparison per tree level for each line."""
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (
            heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    # Node n has children 2n and 2n + 1. The leaves are the runs; each internal node stores the loser of its comparison.
    winners = [0] * len(runs) + list(range(len(runs)))
    losers = [0] * len(runs)
    for node in reversed(range(1, len(runs))):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), len(runs) + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _format_index_line(archive: str, record: WarcRecord) -> str:
    def parse_optional_int(text: str | None) -> int | None:
        return int(text) if text else None

    headers = record.headers
    url = record.headers["warc-target-uri"].strip("<>")
    is_revisit = headers["warc-type"] == "revisit"
    details = {
        "page_id": parse_optional_int(headers.get("page-id")),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "url": url,
        "record_type": headers["warc-type"],
        "digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            parse_optional_int(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "refers_to": parse_optional_int(headers.get("refers-to-page-id")),
    }
    return f"{url_key(url)} {re.sub(r'[^0-9]', '', headers['warc-date'])[:14]} {json.dumps(details)}"


def _to_blocks(
    runs: Iterable[tuple[int, int, Iterable[str]]],
) -> Iterator[pa.RecordBatch]:
    """Split each run into blocks, recording each block's ``position`` and the previous block's last line (``after``)."""

    def iter_blocks() -> Iterator[dict]:
        for shard, run_id, lines in runs:
            prev_line = None
            for index, block in enumerate(batched(lines, BLOCK_LINES)):
                yield {
                    "shard": shard,
                    "run": run_id,
                    "after": prev_line,
                    "position": index * BLOCK_LINES,
                    "lines": block,
                }
                prev_line = block[-1]

    field_types = [
        pa.int32(),
        pa.int64(),
        pa.string(),
        pa.int64(),
        pa.list_(pa.string()),
    ]
    schema = pa.schema(
        zip(["shard", "run", "after", "position", "lines"], field_types, strict=True)
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), schema)
        for rows in batched(iter_blocks(), 256)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _sort_runs(
    batches: Iterator[pa.RecordBatch], run_lines: int
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    archives = (row["archive"] for row in _rows(batches))
    records = (
        (archive, record) for archive in archives for record in scan_archive(archive)
    )
    entries = (
        _format_index_line(*pair)
        for pair in records
        if pair[1].headers.get("warc-type") in ("response", "revisit")
    )
    runs = enumerate(batched(entries, run_lines))
    return _to_blocks(
        (task_context.partitionId(), run_id, sorted(lines)) for run_id, lines in runs
    )


def _partition_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Range-partition lines into shards. The first block of a run in each shard gets a null ``after``."""
    get_shard = partial(bisect_right, splitters.value)
    for batch in batches:
        split_blocks = []
        for block in batch.to_pylist():
            for shard, lines in groupby(block["lines"], get_shard):
                is_continuation = (
                    block["after"] is not None and get_shard(block["after"]) == shard
                )
                prev_line = block["after"] if is_continuation else None
                split_blocks.append(
                    block | {"shard": shard, "after": prev_line, "lines": list(lines)}
                )
        yield pa.RecordBatch.from_pylist(split_blocks, batch.schema)


def _merge_blocks(blocks: Iterator[dict]) -> Iterator[str]:
    """Merge runs from a block stream. Expects every run's first block, then the rest in the order they are consumed."""
    next_block = next(blocks, None)

    def iter_remaining_lines(run_id: int) -> Iterator[str]:
        nonlocal next_block
        while next_block and next_block["run"] == run_id:
            lines, next_block = next_block["lines"], next(blocks, None)
            yield from lines

    runs = []
    while next_block and next_block["after"] is None:
        runs.append(chain(next_block["lines"], iter_remaining_lines(next_block["run"])))
        next_block = next(blocks, None)
    return merge_sorted(runs)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merge_groups = groupby(_rows(batches), itemgetter("shard", "merge"))
    return _to_blocks(
        (shard, merge_id, _merge_blocks(blocks))
        for (shard, merge_id), blocks in merge_groups
    )


def _sample_splitters(blocks_df: DataFrame, block_count: int, shards: int) -> list[str]:
    """Choose balanced range boundaries from a sample of the blocks' first lines. Sample size is bounded per shard."""
    sample_size = _SAMPLES_PER_SHARD * shards
    sampled_df = blocks_df.filter(
        f"pmod(xxhash64(shard, run, position), {max(block_count, 1)}) < {sample_size}"
    )
    sample = sorted(
        line
        for (line,) in sampled_df.selectExpr(
            f"left(lines[0], {_SPLITTER_CHARS})"
        ).collect()
    )
    return (
        sorted({sample[shard * len(sample) // shards] for shard in range(1, shards)})
        if sample
        else []
    )


def build_capture_histories(
    archives_df: DataFrame,
    shards: int | None = None,
    run_lines: int = RUN_LINES,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Build the capture index, with one row per response or revisit record in the given archives.

    ``shard`` and ``position`` give the global order by ``url_key`` and ``timestamp``, with ties broken by the JSON
    details. The detail columns are ``url``, ``record_type``, ``digest``, ``payload_bytes``, ``page_id``, ``refers_to``
    (the ``page_id`` that a revisit references), and the record's ``archive``, ``offset`` and ``length``. Archives are
    not deduplicated, so one listed twice is indexed twice.

    Args:
        archives_df: DataFrame with an ``archive`` column of URIs. Each partition is scanned by one task.
        shards: Number of key ranges. Defaults to ``spark.sql.shuffle.partitions``.
        run_lines: Maximum number of entries to sort in memory.
        fan_in: Maximum number of runs to merge at once.
    """
    if fan_in < 2:
        raise ValueError("A merge must take at least two runs")
    spark = archives_df.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_runs_df = archives_df.select("archive").mapInArrow(
        partial(_sort_runs, run_lines=run_lines), _BLOCK_SCHEMA
    )
    # Before range partitioning, run IDs are local to the scan task and ``shard`` holds that task's partition ID.
    blocks_df, stats = store_and_aggregate(
        sorted_runs_df,
        blocks="count(*)",
        tasks="coalesce(max(shard), 0) + 1",
        runs="coalesce(max(run), 0) + 1",
    )
    partition_fn = partial(
        _partition_runs,
        splitters=spark.sparkContext.broadcast(
            _sample_splitters(blocks_df, stats["blocks"], shards)
        ),
    )
    renumbered_df = derive_columns(blocks_df, run=f"run * {stats['tasks']} + shard")
    blocks_df = renumbered_df.mapInArrow(partition_fn, _BLOCK_SCHEMA)
    num_runs = stats["tasks"] * stats["runs"]
    while True:
        grouped_df = blocks_df.selectExpr(
            "*", f"run div {fan_in} AS merge"
        ).repartitionById(shards, "shard")
        blocks_df = grouped_df.sortWithinPartitions(
            "shard", "merge", "after", "run"
        ).mapInArrow(_merge_runs, _BLOCK_SCHEMA)
        if (num_runs := -(-num_runs // fan_in)) == 1:
            break
        blocks_df = store(blocks_df)

    lines_df = blocks_df.selectExpr(
        "shard", "position", "posexplode(lines) AS (number, line)"
    )
    fields_df = project(
        lines_df, "shard", position="position + number", field="split(line, ' ', 3)"
    )
    entries_df = derive_columns(
        fields_df,
        url_key="field[0]",
        timestamp="field[1]",
        details=f"from_json(field[2], '{_DETAILS_SCHEMA}')",
    )
    return entries_df.select("shard", "position", "url_key", "timestamp", "details.*")
