"""Predefined corpus jobs that take ``(spark, data_dir)``. Each applies one operator to a table and returns a report."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from careops.llm.capture_index import build_capture_histories
from careops.llm.chat import parse_windows, build_window_sets
from careops.llm.collocations import frequent_phrases, rank_collocations
from careops.llm.decontamination import TERM_PATTERN, mark_contamination
from careops.llm.expressions import word_count, words, count_span_words
from careops.llm.extraction import extract_main_text, train_block_labeller
from careops.llm.frames import store
from careops.llm.languages import identify_languages, train_language_crf
from careops.llm.mixing import Source, Weights, plan_mix
from careops.llm.quality import BASE_RULES, apply_quality_rules
from careops.llm.simhash import group_near_copies
from careops.llm.substrings import remove_repeats
from careops.llm.token_counts import count_tokens
from careops.llm.url_filter import filter_urls, build_host_blocklist, create_url_rules
from careops.llm.vector_codes import encode_vectors, train_codebooks
from careops.llm.warc import write_archives
from careops.operators.joins import salted_join
from careops.operators.shaping import project, union_by_name, summarize
from careops.sources.scratch import new_scratch_dir

# Selects the 25% of documents that are held out from language identification training.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_expected_sql(job_name: str) -> str:
    """Load the brute-force DuckDB query for a job's expected result. Only some jobs have one in ``sql``."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier document, and hash the remaining words."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    words_df = project(
        deduplicated_df,
        "doc_id",
        kept=words("text"),
        removed=count_span_words("removed_spans"),
    )
    digest_expr = "sha2(array_join(kept, ' '), 256)"
    return project(
        words_df,
        "doc_id",
        n_words="size(kept) + removed",
        n_removed="removed",
        kept_sha256=digest_expr,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a scratch directory and return each page's capture index entry."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_dir(spark, "archives")
    )
    return build_capture_histories(archives).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and its text under the loss mask.

    Each hash needs a single string, so unlike the formatting step this report collects a conversation into one row.
    """
    return union_by_name(map(_compute_window_digests, build_window_sets(conversations)))


def _compute_window_digests(formatted: DataFrame) -> DataFrame:
    windows_df = project(
        parse_windows(formatted),
        "conv_id first_turn loss_text",
        turns="size(new_turns)",
        chars="length(text)",
        said=r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
    )
    sorted_windows_expr = (
        "sort_array(collect_list(struct(first_turn, said, loss_text)))"
    )
    return project(
        summarize(
            windows_df,
            "conv_id",
            parts=sorted_windows_expr,
            n_turns="sum(turns)",
            chars="sum(chars)",
        ),
        "conv_id n_turns",
        turns_sha256="sha2(array_join(parts.said, ''), 256)",
        loss_chars="CAST(length(array_join(parts.loss_text, '')) AS BIGINT)",
        loss_sha256="sha2(array_join(parts.loss_text, ''), 256)",
        formatted_chars="chars",
        n_windows="size(parts)",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: the overlapping word count and the matched items."""
    docs = project(
        read_table(spark, data_dir, "documents"),
        "doc_id text",
        n_words=word_count("text", TERM_PATTERN),
    )
    contamination_df = mark_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return project(
        contamination_df,
        "doc_id n_words",
        n_hit=count_span_words("hit_spans"),
        n_items="CAST(size(hit_items) AS BIGINT)",
        items_sha256="sha2(array_join(sort_array(CAST(hit_items AS array<string>)), ','), 256)",
        contaminated="size(hit_spans) > 0",
        n_near_items="CAST(size(near_items) AS BIGINT)",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = group_near_copies(read_table(spark, data_dir, "documents"))
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with round-robin source weights."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), rotating_weights)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_crf(docs.filter(f"NOT {IS_HELD_OUT}"))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the site rules, falling back to a host blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = filter_urls(
        pages, create_url_rules(spark, URL_RULES), build_host_blocklist(pages)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, train_block_labeller(pages))
    return project(
        extracted_df, "page_id url text", n_chars="CAST(length(text) AS BIGINT)"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, whether it fails a base rule, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts_df = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        reported=metric_names,
    )
    base_failed_expr = " OR ".join(BASE_RULES.values()).format_map(
        {name: name for name in metric_names}
    )
    return verdicts_df.selectExpr(
        "doc_id",
        *metric_names,
        f"{base_failed_expr} AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error, and the total error for its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = store(
        project(
            encode_vectors(vectors, codebooks),
            "vec_id code error",
            label="struct(label)",
        )
    )
    label_errors_df = store(
        summarize(
            codes_df,
            "label",
            label_error="if(count(error) = count(*), try_sum(error), NULL)",
        )
    )
    return salted_join(codes_df, label_errors_df, "label").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    return project(
        counts_df, "doc_id n_bytes n_tokens", over_limit=f"n_tokens > {TOKEN_LIMIT}"
    )


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations for each language."""
    return rank_collocations(frequent_phrases(read_table(spark, data_dir, "documents")))
