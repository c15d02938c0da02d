"""Spark SQL expression builders for text and word spans."""

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Half-open ranges of 0-based word positions.
SPANS_TYPE = "array<struct<start: int, end: int>>"
EMPTY_SPANS = f"CAST(array() AS {SPANS_TYPE})"


def words(text: str, pattern: str = WORD_PATTERN) -> str:
    """Tokenize ``text`` into an ordered array of words."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{pattern}', 0)"


def word_count(text: str, pattern: str = WORD_PATTERN) -> str:
    """Count the words in ``text``."""
    return f"CAST(size({words(text, pattern)}) AS BIGINT)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once.

    A column is not sufficient: the optimizer may inline it into a lambda, where it is recomputed for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def words_with_trailing_space(text: str) -> str:
    """Tokenize ``text`` into words, keeping each word's trailing whitespace."""
    return words(text, f"{WORD_PATTERN}[{WHITE_SPACE}]*")


def excerpt(tokens: str, start: str, end: str) -> str:
    """Concatenate ``tokens[start:end]``. Avoids ``slice``, which would copy the whole array inside a lambda."""
    selected = (
        f"transform(sequence(int({start}), int({end}) - 1), place -> {tokens}[place])"
    )
    return f"if({start} < {end}, array_join({selected}, ''), '')"


def merge_spans(spans: str) -> str:
    """Sort spans and merge those that overlap or are adjacent.

    With starts and ends sorted separately, there is a gap wherever the n-th end is less than the next start.
    """
    merged_starts = "filter(starts, (place, n) -> n = 0 OR ends[n - 1] < place)"
    merged_ends = (
        "filter(ends, (place, n) -> n + 1 = size(ends) OR place < starts[n + 1])"
    )
    merged_spans = f"CAST(arrays_zip({merged_starts}, {merged_ends}) AS {SPANS_TYPE})"
    return let(
        "starts",
        f"sort_array({spans}.start)",
        let("ends", f"sort_array({spans}.end)", merged_spans),
    )


def count_span_words(spans: str) -> str:
    """Count the words covered by ``spans``, which must not overlap."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"
