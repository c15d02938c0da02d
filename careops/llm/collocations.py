"""Find collocations in each language using set-oriented mining (SETM; Houtsma and Swami, 1995).

Texts are lowercased (A-Z only), split into segments at punctuation and line breaks, and tokenized on spaces and tabs.
For each phrase length, a sorted relation of candidate phrase occurrences is materialized. Its groups are counted, the
relation is semi-joined with the frequent groups, and the result is merge-joined with itself on the next position in the
same segment to produce the next relation. Ids are assigned rather than hashed, so all counts are exact. Each group is
pre-aggregated to one entry per run before every shuffle, so the most common word causes no more skew than any other
frequent word.

A null text has no words and a null ``lang`` becomes ``und``. Duplicate rows are each counted. Texts are never truncated
or split across runs. Other columns are ignored, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame

from careops.llm.frames import (
    store,
    store_and_aggregate,
    storing_only_result,
    with_setting,
)
from careops.llm.occurrence_runs import extended_runs, filtered_runs, word_runs
from careops.operators.joins import salted_join
from careops.operators.running import with_preceding_aggregates
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.sources.scratch import discard_materialized

RUN_BYTES = 4 << 20

# Limit row groups to one row: a run takes megabytes, and Parquet's writer and reader both buffer up to a row group.
SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "1"}

# Use enough splits (``share`` values) to balance the shuffle partitions.
SPLITS_PER_PARTITION = 12

_PHRASE_COLUMNS = "lang phrase_id n_words phrase frequency left_id right_id"

# Unique because a run's id is the index of its first word and a run has no more groups than words.
_GROUP_ID_EXPR = "run + group_no"


def _run_schema(id_column: str, key: str) -> str:
    parcel_type = f"struct<share long, first_no int, {key}, count array<int>>"
    return f"{id_column} long, occurrences binary, parcels array<{parcel_type}>"


def _store_runs(runs: DataFrame, batch_bytes: int = 1) -> DataFrame:
    """Materialize ``runs``, flushing Arrow input batches once they reach ``batch_bytes`` (by default, after each row)."""
    with with_setting(
        runs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(batch_bytes),
    ):
        return store(runs, **SINGLE_ROW_GROUP_OPTIONS)


def _find_frequent_groups(
    runs: DataFrame, key: str, min_count: int
) -> tuple[DataFrame, int]:
    """Return each run's globally frequent groups, with ``frequency`` and ``phrase_id``, and their row count."""
    parcels = runs.selectExpr("run", "inline(parcels)").repartition("share")
    exploded = parcels.selectExpr(
        "run", "share", "first_no", f"posexplode(arrays_zip({key}, count))"
    )
    groups = exploded.selectExpr("run", "share", "first_no + pos AS group_no", "col.*")
    window_spec = f"OVER (PARTITION BY xxhash64({key}), share, {key})"
    group_counts = derive_columns(
        groups,
        frequency=f"sum(count) {window_spec}",
        phrase_id=f"min({_GROUP_ID_EXPR}) {window_spec}",
    )
    frequent_groups = group_counts.filter(f"frequency >= {min_count}").drop(
        "share", "count"
    )
    frequent_groups, stats = store_and_aggregate(frequent_groups, size="count(*)")
    return frequent_groups, stats["size"]


def _extend_phrases(
    runs: DataFrame, frequent_groups: DataFrame, shares: int
) -> DataFrame:
    """Materialize the relation for the next phrase length and discard the current one.

    Each run's collected list of frequent groups is bounded by the size of the run.
    """
    groups_by_run = summarize(
        frequent_groups.repartition("run"),
        "run",
        groups="collect_list(struct(group_no, phrase_id))",
    )
    joined = runs.join(groups_by_run.hint("merge"), "run").select(
        "run", "occurrences", "groups.group_no", "groups.phrase_id"
    )
    pruned_runs = _store_runs(
        joined.mapInArrow(filtered_runs, "run long, occurrences binary")
    )
    discard_materialized(runs, frequent_groups)
    schema = _run_schema("run", "left_id array<long>, right_id array<long>")
    next_runs = _store_runs(
        pruned_runs.mapInArrow(partial(extended_runs, shares), schema)
    )
    discard_materialized(pruned_runs)
    return next_runs


def _spelled(groups: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Build each group's phrase text by appending the last word of its right phrase to its left phrase."""
    prefixes = project(
        shorter_phrases,
        "lang",
        left_id="phrase_id",
        n_words="n_words + 1",
        start="phrase",
    )
    last_words = project(
        shorter_phrases, right_id="phrase_id", last="substring_index(phrase, ' ', -1)"
    )
    joined = salted_join(
        salted_join(groups, prefixes, "left_id"), last_words, "right_id"
    )
    return project(
        derive_columns(joined, phrase="concat(start, ' ', last)"), _PHRASE_COLUMNS
    )


@storing_only_result
def frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Find all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a language.

    ``run_bytes`` is the target amount of input text per run. It affects only performance.

    Returns:
        ``lang``, ``phrase_id``, ``n_words``, the space-joined ``phrase``, its ``frequency`` including overlapping
        occurrences, the ids of the phrase without its last word (``left_id``) and without its first (``right_id``),
        and the language's total word count (``lang_words``). Ids are unique among phrases of the same length.
    """
    texts = project(docs, "text", lang="coalesce(CAST(lang AS STRING), 'und')")
    shares = SPLITS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    schema = _run_schema("words_before", "lang array<string>, phrase array<string>")
    runs = texts.mapInArrow(partial(word_runs, shares), schema)
    runs = _store_runs(
        derive_columns(
            runs, run="shiftleft(bigint(spark_partition_id()), 36) + words_before"
        ),
        run_bytes,
    )
    word_counts = runs.selectExpr(
        "inline(arrays_zip(flatten(parcels.lang), flatten(parcels.count))) AS (lang, count)"
    )
    lang_totals = store(summarize(word_counts, "lang", lang_words="sum(count)"))

    is_canonical = f"phrase_id = {_GROUP_ID_EXPR}"
    frequent_groups, num_frequent = _find_frequent_groups(
        runs, "lang, phrase", min_count
    )
    levels = [
        store(
            project(
                frequent_groups.filter(is_canonical),
                "lang phrase_id phrase frequency",
                n_words="1",
            )
        )
    ]
    while num_frequent and len(levels) < max_words:
        runs = _extend_phrases(runs, frequent_groups, shares)
        frequent_groups, num_frequent = _find_frequent_groups(
            runs, "left_id, right_id", min_count
        )
        levels.append(store(_spelled(frequent_groups.filter(is_canonical), levels[-1])))

    levels[0] = derive_columns(
        levels[0], left_id="CAST(NULL AS BIGINT)", right_id="CAST(NULL AS BIGINT)"
    )
    return project(
        salted_join(union_by_name(levels), lang_totals, "lang"),
        f"{_PHRASE_COLUMNS} lang_words",
    )


def rank_collocations(
    phrases: DataFrame, *, top: int = 2000, absorbed_percent: int = 100
) -> DataFrame:
    """Rank each language's multi-word phrases by association score.

    Splitting a phrase of frequency ``a`` into parts of frequencies ``l`` and ``r`` scores ``1000 * a * n / (l * r)``,
    rounded down, in a language of ``n`` words. A phrase takes its minimum score, with ties going to the earliest split.

    Args:
        phrases: Output of :func:`frequent_phrases`.
        top: Number of phrases to keep per language, ordered by score, then frequency, then the phrase's bytes.
        absorbed_percent: Drop a phrase if a longer frequent phrase contains it and has at least this percentage of its
            frequency. Checking one-word extensions is enough, since no phrase is more frequent than its subphrases.

    Returns:
        ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    subphrases = project(
        phrases.filter("n_words > 2"),
        n_words="n_words - 1",
        extended="frequency",
        phrase_id="explode(array(left_id, right_id))",
    )
    extensions = summarize(subphrases, "n_words phrase_id", extended="max(extended)")
    candidates = phrases.filter("n_words > 1").join(
        extensions, ["n_words", "phrase_id"], "left"
    )
    unabsorbed = candidates.filter(
        f"extended IS NULL OR 100 * extended < {absorbed_percent} * frequency"
    )

    splits = derive_columns(
        unabsorbed,
        a="frequency",
        n="lang_words",
        cut="explode(sequence(1, n_words - 1))",
    )
    splits = project(splits, "lang phrase n_words a n cut")
    for side, signed_word_count in (("l", "cut"), ("r", "cut - n_words")):
        part_frequencies = project(
            phrases, part="array(lang, phrase)", **{side: "frequency"}
        )
        keyed_splits = derive_columns(
            splits,
            part=f"array(lang, substring_index(phrase, ' ', {signed_word_count}))",
        )
        splits = salted_join(keyed_splits, part_frequencies, "part").drop("part")
    score = "(CAST(a AS DECIMAL(38)) * n * 1000) DIV (CAST(l AS DECIMAL(38)) * r)"
    min_scores = summarize(
        splits, "lang phrase a n", weakest=f"min(struct({score} AS score, cut, l, r))"
    )
    scored = min_scores.selectExpr(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )

    with_sort_keys = derive_columns(store(scored), by_score="-score", by_count="-a")
    preceding_counts = with_preceding_aggregates(
        with_sort_keys, "lang", "by_score by_count phrase", better=("sum", "1")
    )
    ranked = derive_columns(preceding_counts, rank="coalesce(better, 0) + 1")
    return project(ranked.filter(f"rank <= {top}"), "lang rank phrase a l r n score")
