"""Find benchmark passages in training documents with a positional inverted index. Executors run only Spark SQL.

The index stores a posting for every word that may be queried. A phrase lookup starts from its rarest term, whose
postings, shifted by the term's offset in the phrase, give the candidate start positions. These are intersected with the
shifted postings of the second rarest term, which eliminates most candidates, and then with those of all remaining
terms. Before each step, bounded-size bitmaps prefilter the postings map-side to reduce shuffle volume.

A term is a run of ASCII letters, digits and non-ASCII characters with A-Z lowercased, stored as its 64-bit hash.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.expressions import EMPTY_SPANS, merge_spans, words
from careops.llm.frames import (
    select_with_doc_key,
    store,
    storing_only_result,
    join_findings,
)
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

WINDOW_WORDS = 10
SLOP = 2

# List the separators individually so that Java matches them with a lookup table, which is twice as fast as ranges.
TERM_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maximum number of 64-bit words in a prefilter bitmap, which also caps the number of broadcast rows.
BITMAP_FILTER_WORDS = 1 << 20

# Postings are joined on blocks of this many positions, which bounds the join fan-out per candidate.
_BLOCK_SIZE = 32
_CANDIDATE_COLUMNS = "phrase doc_id doc_key origin"


def _hash_term(word: str) -> str:
    # ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so use it only for ASCII words.
    ascii_lowered = f"translate({word}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"xxhash64(if(octet_length({word}) = length({word}), lower({word}), {ascii_lowered}))"


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build postings (``term``, ``doc_id``, ``doc_key``, ``position``) for all words, or at least those in ``vocabulary``.

    Each partition becomes an index segment when written. No shuffle is needed, and a frequent term's posting list stays
    distributed across all segments. Postings stay in text order, so their ids compress very well.
    """
    tokens = select_with_doc_key(docs).selectExpr(
        "doc_id",
        "doc_key",
        f"posexplode({words('text', TERM_PATTERN)}) AS (position, word)",
    )
    # Emit the term from a generator so the optimizer does not compute it twice, for the prefilter and for the posting.
    postings = project(
        tokens, "doc_id doc_key position", term=f"stack(1, {_hash_term('word')})"
    )
    return (
        postings
        if vocabulary is None
        else prefilter_postings(postings, vocabulary, "term")
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct sliding windows: ``item_id``, ``terms`` and a ``phrase`` hash shared by equal windows.

    An item shorter than ``window_words`` produces one window, and an item with no words produces none.
    """
    items = project(
        benchmark,
        "item_id",
        terms=f"transform({words('text', TERM_PATTERN)}, word -> {_hash_term('word')})",
    )
    start_positions = (
        f"explode(sequence(1, greatest(size(terms) - {window_words} + 1, 1))) AS first"
    )
    windows = items.filter("size(terms) > 0").selectExpr("*", start_positions)
    windows = project(windows, "item_id", terms=f"slice(terms, first, {window_words})")
    return project(windows, "item_id terms", phrase="xxhash64(terms)").distinct()


def prefilter_postings(
    postings: DataFrame,
    wanted: DataFrame,
    key: str,
    sieve_words: int = BITMAP_FILTER_WORDS,
) -> DataFrame:
    """Keep postings whose ``key``, a 64-bit hash, may be in ``wanted``, without shuffling the postings.

    Each key in ``wanted`` sets one bit of a broadcast bitmap. There are no false negatives, but false positives
    increase as the bitmap fills, so an exact join must follow.
    """
    word_index = f"pmod(shiftright({key}, 6), {sieve_words})"
    bit_index = f"int({key} & 63)"
    bitmap_words = summarize(
        project(wanted, word=word_index, bit=f"shiftleft(1L, {bit_index})"),
        "word",
        bits="bit_or(bit)",
    )
    bitmap = F.broadcast(store(bitmap_words.repartition(1)))
    return postings.join(
        bitmap,
        F.expr(f"word = {word_index} AND getbit(bits, {bit_index}) = 1"),
        "left_semi",
    )


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, wanted: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates for which every ``wanted`` term of the phrase occurs within ``slop`` of its expected position."""
    required_terms = store(
        summarize(wanted, "phrase", needs="collect_list(struct(term, offset))")
    )
    candidate_terms = salted_join(candidates, required_terms, "phrase", "left")
    probes = candidate_terms.selectExpr(
        *candidates.columns, "size(needs) AS needed", "inline(needs)"
    )
    blocks = f"sequence((origin + offset - {slop}) div {_BLOCK_SIZE}, (origin + offset + {slop}) div {_BLOCK_SIZE})"
    postings = project(
        index, "doc_key term position", block=f"position div {_BLOCK_SIZE}"
    )
    joined = probes.selectExpr("*", f"explode({blocks}) AS block").join(
        postings, ["doc_key", "term", "block"]
    )
    displacement = "abs(position - origin - offset)"
    nearest_matches = summarize(
        joined.filter(f"{displacement} <= {slop}"),
        f"{_CANDIDATE_COLUMNS} length needed offset",
        distance=f"min(greatest(distance, {displacement}))",
    )
    match_counts = summarize(
        nearest_matches,
        f"{_CANDIDATE_COLUMNS} length needed",
        distance="max(distance)",
        present="count(*)",
    )
    matched_dfs = [
        match_counts.filter("present = needed"),
        candidate_terms.filter("needs IS NULL"),
    ]
    return store(union_by_name([df.select(*candidates.columns) for df in matched_dfs]))


def search(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    sieve_words: int = BITMAP_FILTER_WORDS,
) -> DataFrame:
    """Find every occurrence of the ``terms`` of each ``phrase``, with its ``doc_id`` and ``doc_key``.

    The rarest term anchors the phrase to the half-open range [``start``, ``end``). The phrase matches if every other
    term occurs within ``slop`` words of its expected position. ``distance`` is the largest such displacement: 0 for an
    exact match and positive for a proximity match. ``sieve_words``, the bitmap size, affects only performance.
    """
    terms = phrases.select("phrase", "terms").distinct()
    terms = store(
        terms.selectExpr(
            "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
    )
    query_postings = prefilter_postings(index, terms, "term", sieve_words)
    frequencies = store(summarize(query_postings, "term", _rows="count(*)"))
    rarity_rank = (
        "row_number() OVER (PARTITION BY phrase ORDER BY _rows NULLS FIRST, offset)"
    )
    ranked_terms = store(
        salted_join(terms, frequencies, "term", "left").withColumn(
            "rarity", F.expr(rarity_rank)
        )
    )

    rarest_terms = store(ranked_terms.filter("rarity = 1 AND _rows > 0"))
    posting_counts = rarest_terms.select("term", "_rows").distinct()
    rare_postings = store(
        prefilter_postings(
            index,
            ranked_terms.filter("rarity <= 2").join(
                rarest_terms, "phrase", "left_semi"
            ),
            "term",
            sieve_words,
        )
    )
    anchors = salted_join(
        rare_postings,
        project(rarest_terms, "term phrase length offset"),
        "term",
        sizes=posting_counts,
    )
    candidates = store(
        project(
            anchors,
            "phrase doc_id doc_key length",
            origin="position - offset",
            distance="0",
        )
    )
    candidates = _intersect_postings(
        candidates, rare_postings, ranked_terms.filter("rarity = 2"), slop
    )

    # The remaining terms are frequent, but their postings are only needed for documents that still have a candidate.
    remaining_postings = prefilter_postings(
        query_postings, candidates, "doc_key", sieve_words
    )
    matches = _intersect_postings(
        candidates, remaining_postings, ranked_terms.filter("rarity > 2"), slop
    )
    return project(
        matches, "phrase doc_id doc_key distance", start="origin", end="origin + length"
    ).distinct()


def group_matches_by_item_set(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Group matches by document and the set of ``items`` sharing the matched window, collecting exact-match ``spans``.

    This avoids row explosion: an instruction shared by a thousand items produces one row per document instead of one
    per item and occurrence.
    """
    item_sets = summarize(windows, "phrase", items="sort_array(collect_set(item_id))")
    item_sets = store(derive_columns(item_sets, item_set="unhex(md5(to_json(items)))"))
    joined = salted_join(matches, item_sets.drop("items"), "phrase")
    exact_spans = "collect_set(struct(start, end)) FILTER (WHERE distance = 0)"
    grouped = summarize(joined, "doc_id doc_key item_set", spans=exact_spans)
    return salted_join(
        store(grouped),
        store(item_sets.drop("phrase").dropDuplicates(["item_set"])),
        "item_set",
    )


@storing_only_result
def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    windows = store(build_benchmark_windows(benchmark, window_words))
    index = store(build_index(docs, project(windows, term="explode(terms)")))
    findings = summarize(
        group_matches_by_item_set(store(search(index, windows, slop)), windows),
        "doc_id doc_key",
        spans="flatten(collect_list(spans))",
        exact="sort_array(array_distinct(flatten(collect_list(items) FILTER (WHERE size(spans) > 0))))",
        close="sort_array(array_distinct(flatten(collect_list(items))))",
    )
    return findings.withColumn("spans", F.expr(merge_spans("spans")))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark``, a table of ``item_id`` and ``text``.

    ``hit_spans`` holds the term ranges covered by exact window matches, and ``hit_items`` the sorted ids of the items
    those windows come from. ``near_items`` lists items with only proximity matches. All three are empty for a clean
    document. Each row is checked independently on its full text, regardless of id or length. Duplicate items count
    once, and an item with a null id produces hits but is not listed. With an empty benchmark, every document is clean.
    """
    joined, findings_col = join_findings(
        docs, _find_contamination(docs, benchmark, window_words, slop)
    )
    output_columns = {
        "hit_spans": f"coalesce({findings_col}.spans, {EMPTY_SPANS})",
        "hit_items": f"coalesce({findings_col}.exact, array())",
        "near_items": f"coalesce(array_except({findings_col}.close, {findings_col}.exact), array())",
    }
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in output_columns.items()}
    ).drop(findings_col)
