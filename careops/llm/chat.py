"""Format conversations as training windows within a token budget. Executors run only Spark SQL.

Each turn is rendered as ``<turn>role<body>text</turn>`` followed by a newline. Markers inside a role or text are
escaped with a backslash after the ``<``, as are sequences that already look like escaped markers, so the template can
be parsed back losslessly and all other text is unchanged.

Window boundaries are computed from prefix sums of per-turn token counts. Every window starts with the system turn and
some recent history. These are repeated for context only: the loss mask covers each assistant text exactly once.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.frames import store, store_and_aggregate, storing_only_result
from careops.operators.joins import salted_join
from careops.operators.running import with_preceding_aggregates
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

OPEN = "<turn>"
BODY = "<body>"
CLOSE = "</turn>\n"
MARKER_TOKENS = 3
TOKEN_BUDGET = 1024
HISTORY_TURNS = 2
HISTORY_TOKENS = 256

# Conversations with at most this many turns are packed in a single row. Longer ones are distributed across tasks.
SECTION_TURNS = 256

_MARKER_SUFFIX_PATTERN = r"\\*(?:/?turn|body)>"
_PREFIX_SUMS = {"position": "1", "tokens_before": "tokens", "chars_before": "chars"}
_SYSTEM_PROMPT_AGGREGATES = {"head": "max(head)", "head_tokens": "max(head_tokens)"}
_UNFINISHED_CHAIN_COUNT = "count_if(first = 0 AND jump < n_turns)"


def escape(text: str) -> str:
    """Return a SQL expression that escapes all template markers in ``text``."""
    return rf"regexp_replace({text}, r'<({_MARKER_SUFFIX_PATTERN})', r'<\\$1')"


def unescape(text: str) -> str:
    """Return a SQL expression that reverses :func:`escape`."""
    return rf"regexp_replace({text}, r'<\\({_MARKER_SUFFIX_PATTERN})', r'<$1')"


def estimated_tokens(text: str) -> str:
    """Return a SQL expression that estimates the token count without a vocabulary.

    Counts one token per run of up to six letters or three digits, and one per other non-whitespace character.
    """
    return rf"regexp_count({text}, r'\p{{L}}{{1,6}}|\p{{N}}{{1,3}}|\S')"


class _WindowLimits(NamedTuple):
    budget: int
    history_turns: int
    history_tokens: int

    def history_fits(self, oldest_turn: str, first_turn: str) -> str:
        """Return a SQL predicate for whether the history from ``oldest_turn`` to ``first_turn`` fits the token limits."""
        history_size = f"{first_turn}.before - {oldest_turn}.before"
        return f"({history_size} <= {self.history_tokens} AND head_tokens + {history_size} + {first_turn}.tokens <= {self.budget})"


def format_windows(conversations: DataFrame, **options) -> DataFrame:
    """Return one row per conversation window. See :func:`build_window_sets` for the options and output columns."""
    return union_by_name(build_window_sets(conversations, **options))


def build_window_sets(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    count_tokens: Callable[[str], str] = estimated_tokens,
    section_turns: int = SECTION_TURNS,
) -> list[DataFrame]:
    """Build one DataFrame of windows for short conversations and, if there are any, a second for long ones.

    The first DataFrame stays partitioned by ``conv_id``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. The first turn is the
    system turn if its role is ``system``. Turns are never truncated: one that does not fit gets its own window, flagged
    as ``over_budget``.

    Args:
        conversations: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        budget: Maximum tokens per window, including markers, the system turn and history.
        history_turns: Maximum number of history turns repeated in a window.
        history_tokens: Maximum tokens of history. History is also trimmed to make room for the first new turn.
        count_tokens: Function that builds the SQL token count for a text expression.
        section_turns: Maximum number of turns for a conversation to be packed in a single row, which shuffles its texts
            only once. Does not affect the resulting windows.

    Returns:
        DataFrames with ``conv_id``; ``first_turn``, the position of the first new turn and the sort key for windows;
        ``text``; ``context_turns``, the number of repeated leading turns; ``loss_spans``, half-open code point ranges
        of ``text``; ``n_tokens``; and ``over_budget``.
    """
    if history_turns < 0:
        raise ValueError("History cannot have a negative number of turns")
    limits = _WindowLimits(budget, history_turns, history_tokens)
    coalesced_columns = {
        column: f"coalesce({column}, '')" for column in ("role", "text")
    }
    # Wrap the id in a struct to make the join key null-safe.
    turns = project(
        conversations, "conv_id turn", conv="struct(conv_id)", **coalesced_columns
    )
    turn_counts = summarize(turns, "conv", n_turns="count(*)").filter(
        f"n_turns > {section_turns}"
    )
    turn_counts, stats = store_and_aggregate(turn_counts, long="count(*)")
    token_count = f"CAST({MARKER_TOKENS} + {count_tokens(escape('role'))} + {count_tokens(escape('text'))} AS BIGINT)"
    size_columns = {"tokens": token_count, "chars": f"length({_format_turn()})"}
    if not stats["long"]:
        return [
            _render_windows(
                _compute_short_conversation_spans(
                    derive_columns(turns, **size_columns), limits
                ),
                budget,
            )
        ]
    turns = derive_columns(
        salted_join(turns, turn_counts, "conv", "left"), **size_columns
    )
    short_df = turns.filter("n_turns IS NULL")
    long_df = turns.filter("n_turns IS NOT NULL")
    return [
        _render_windows(spans, budget)
        for spans in (
            _compute_short_conversation_spans(short_df, limits),
            _compute_long_conversation_spans(long_df, limits),
        )
    ]


def _format_turn() -> str:
    return f"concat('{OPEN}', {escape('role')}, '{BODY}', {escape('text')}, '{CLOSE}')"


def _add_prefix_sums(turns: DataFrame, key: str) -> DataFrame:
    """Pack each turn and its prefix sums into a ``turn`` struct.

    The system turn is prepended to every window as ``head``, so its struct has zero tokens and empty text.
    """
    is_system = "position = 0 AND role = 'system'"
    head_tokens = f"if({is_system}, tokens, 0)"
    turn_struct = f"""struct(position, tokens_before + {head_tokens} AS before, tokens - {head_tokens} AS tokens,
        chars_before + chars AS chars_through, if(role = 'assistant', length({escape("text")}), NULL) AS target_chars,
        if({is_system}, '', {_format_turn()}) AS written)"""
    return project(
        turns,
        key,
        turn=turn_struct,
        head=f"if({is_system}, {_format_turn()}, '')",
        head_tokens=head_tokens,
    )


def _compute_short_conversation_spans(
    turns: DataFrame, limits: _WindowLimits
) -> DataFrame:
    """Compute each window as indexes into the ``turns`` array.

    History starts at ``oldest``, and new turns run from ``first`` to ``last`` inclusive.
    """
    window_spec = "OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)"
    prefix_sums = derive_columns(
        turns,
        **{
            name: f"sum({value}) {window_spec} - {value}"
            for name, value in _PREFIX_SUMS.items()
        },
    )
    packed = summarize(
        _add_prefix_sums(prefix_sums, "conv_id"),
        "conv_id",
        turns="sort_array(collect_list(turn))",
        **_SYSTEM_PROMPT_AGGREGATES,
    )

    history_range = f"sequence(greatest(i - {limits.history_turns}, 0), i)"
    oldest_index = f"array_min(filter({history_range}, j -> j = i OR {limits.history_fits('turns[j]', 'turns[i]')}))"
    current_span = "try_element_at(spans, -1)"
    fits_budget = f"""head_tokens + turns[i].before + turns[i].tokens - turns[{current_span}.oldest].before <= {limits.budget}
        OR turns[i].before = turns[{current_span}.first].before"""
    extended_span = f"named_struct('oldest', {current_span}.oldest, 'first', {current_span}.first, 'last', i)"
    spans = f"""aggregate(
        sequence(0, size(turns) - 1),
        CAST(array() AS array<struct<oldest: int, first: int, last: int>>),
        (spans, i) -> if({fits_budget},
            array_append(slice(spans, 1, size(spans) - 1), {extended_span}),
            array_append(spans, named_struct('oldest', {oldest_index}, 'first', i, 'last', i))))"""
    return packed.selectExpr("*", f"inline({spans})")


def _compute_long_conversation_spans(
    turns: DataFrame, limits: _WindowLimits
) -> DataFrame:
    """Compute the same windows as :func:`_compute_short_conversation_spans`, with at most one window's turns per row.

    A window's end depends only on its first new turn. A candidate window is therefore computed for every turn from
    token counts, and only the candidates reachable from the conversation's first turn are kept.
    """
    aggregates = {name: ("sum", value) for name, value in _PREFIX_SUMS.items()}
    indexed_turns = store(
        _add_prefix_sums(
            with_preceding_aggregates(
                store(turns), "conv", "turn role text", **aggregates
            ).fillna(0, list(aggregates)),
            "conv",
        )
    )
    system_prompts = store(
        summarize(
            indexed_turns, "conv", n_turns="count(*)", **_SYSTEM_PROMPT_AGGREGATES
        )
    )
    token_counts = project(
        indexed_turns, "conv", turn="struct(turn.position, turn.before, turn.tokens)"
    )

    first_positions = f"explode(sequence(turn.position, least(turn.position + {limits.history_turns}, n_turns - 1)))"
    history_candidates = derive_columns(
        salted_join(token_counts, system_prompts.drop("head"), "conv"),
        first=first_positions,
    )
    window_starts = summarize(
        history_candidates,
        "conv first n_turns head_tokens",
        own="max(turn)",
        reach="collect_list(turn)",
    )
    history_start = f"array_min(filter(reach, turn -> turn = own OR {limits.history_fits('turn', 'own')}))"
    probes = project(
        derive_columns(window_starts, start=history_start),
        "conv first n_turns",
        oldest="start.position",
        least="if(own.tokens = 0, least(first + 1, n_turns - 1), first)",
        through=f"start.before + {limits.budget} - head_tokens",
    )
    turn_ends = project(
        token_counts, "conv", ended="turn.position", through="turn.before + turn.tokens"
    )
    asof_matches = with_preceding_aggregates(
        union_by_name([probes, turn_ends]),
        "conv",
        "through ended first",
        fitting=("max", "ended"),
    )
    candidate_windows = project(
        asof_matches.filter("ended IS NULL"),
        "conv oldest first n_turns",
        last="greatest(fitting, least)",
    )

    window_positions = derive_columns(
        _filter_reachable_windows(candidate_windows),
        position="explode(sequence(oldest, last))",
    )
    window_turns = window_positions.join(
        project(indexed_turns, "conv turn", position="turn.position"),
        ["conv", "position"],
    )
    packed = summarize(
        window_turns, "conv oldest first last", turns="sort_array(collect_list(turn))"
    )
    return derive_columns(
        salted_join(
            packed,
            system_prompts,
            "conv",
            sizes=project(system_prompts, "conv", _rows="n_turns"),
        ),
        conv_id="conv.conv_id",
        **{column: f"int({column} - oldest)" for column in ("oldest", "first", "last")},
    )


@storing_only_result
def _filter_reachable_windows(windows: DataFrame) -> DataFrame:
    """Keep the chain of consecutive windows starting at turn 0. Uses pointer jumping, so n windows take log n passes."""
    links, stats = store_and_aggregate(
        derive_columns(windows, jump="last + 1", real="first = 0"),
        open=_UNFINISHED_CHAIN_COUNT,
    )
    while stats["open"]:
        targets = project(
            links.filter("real AND jump < n_turns"), "conv", first="jump", hit="true"
        )
        next_jumps = project(links, "conv", jump="first", further="jump")
        joined = links.join(targets, ["conv", "first"], "left")
        finished = joined.filter("jump = n_turns")
        advanced = derive_columns(
            joined.filter("jump < n_turns").join(next_jumps, ["conv", "jump"]),
            jump="further",
        )
        next_links = derive_columns(
            union_by_name([finished, advanced]), real="real OR hit IS NOT NULL"
        ).select(links.columns)
        links, stats = store_and_aggregate(next_links, open=_UNFINISHED_CHAIN_COUNT)
    return project(links.filter("real"), "conv oldest first last")


def _render_windows(spans: DataFrame, budget: int) -> DataFrame:
    window_offset = (
        "turns[oldest].chars_through - length(turns[oldest].written) - length(head)"
    )
    text_end = f"turn.chars_through - {len(CLOSE)} - ({window_offset})"
    target_turns = "filter(slice(turns, first + 1, last - first + 1), turn -> turn.target_chars IS NOT NULL)"
    history = (
        "filter(slice(turns, oldest + 1, first - oldest), turn -> turn.written != '')"
    )
    loss_span = f"named_struct('start', int({text_end} - turn.target_chars), 'end', int({text_end}))"
    windows = project(
        spans,
        "conv_id",
        first_turn="turns[first].position",
        text="concat(head, array_join(slice(turns, oldest + 1, last - oldest + 1).written, ''))",
        context_turns=f"size({history}) + if(head != '' AND turns[first].position > 0, 1, 0)",
        loss_spans=f"transform({target_turns}, turn -> {loss_span})",
        n_tokens="head_tokens + turns[last].before + turns[last].tokens - turns[oldest].before",
    )
    return windows.withColumn("over_budget", F.expr(f"n_tokens > {budget}"))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into unescaped ``new_turns`` (role and text structs) and ``loss_text`` columns."""
    role = f"substring(substring_index(turn, '{BODY}', 1), {len(OPEN) + 1})"
    body = f"substring_index(turn, '{BODY}', -1)"
    new_turns = f"filter(split(text, '{CLOSE}'), (turn, index) -> index >= context_turns AND turn != '')"
    span_text = unescape("substring(text, span.start + 1, span.end - span.start)")
    parsed_columns = {
        "new_turns": f"transform({new_turns}, turn -> named_struct('role', {unescape(role)}, 'text', {unescape(body)}))",
        "loss_text": f"array_join(transform(loss_spans, span -> {span_text}), '')",
    }
    return windows.withColumns(
        {name: F.expr(expr) for name, expr in parsed_columns.items()}
    )
