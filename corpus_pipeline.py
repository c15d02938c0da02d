"""Five-stage pipeline that turns a table of raw documents into a shuffled training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Null ids, null sources and duplicate rows are handled as documented by each operator.
Every stage processes texts without truncation and accepts an empty table.
"""

import inspect
from functools import partial
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm.decontamination import mark_contamination
from careops.llm.frames import eager_shuffle_cleanup
from careops.llm.languages import identify_languages, train_language_crf
from careops.llm.mixing import join_mix_text, plan_mix
from careops.llm.queries import IS_HELD_OUT, read_table, rotating_weights
from careops.llm.simhash import drop_near_duplicates
from careops.llm.substrings import remove_repeats
from careops.sources.scratch import run_checkpointed_steps

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack all columns into a ``row`` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS row")


def _unpack_rows(rows: DataFrame, **column_updates: str) -> DataFrame:
    """Flatten the ``row`` struct, updating its fields from SQL expressions. Updates to missing fields are ignored."""
    row_struct = F.col("row")
    columns = rows.schema["row"].dataType.names
    for name in column_updates.keys() & columns:
        row_struct = row_struct.withField(name, F.expr(column_updates[name]))
    return rows.select(row_struct.alias("row")).select("row.*")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and set ``lang`` to the predicted language.

    A dominant language covers at least half of the words; ties go to the first language in code point order.
    If there are no labelled training documents, only documents with no letters are dropped.
    """
    crf = train_language_crf(docs.filter(f"NOT {IS_HELD_OUT}"))
    if not crf.languages:
        return docs.filter(r"text RLIKE r'\p{L}'")
    labelled_df = identify_languages(_pack_rows(docs), crf)
    return _unpack_rows(
        labelled_df.filter(f"score >= {MIN_LANGUAGE_SHARE}"), lang="lang_pred"
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, update ``n_chars``, and drop documents that become empty."""
    deduplicated_df = remove_repeats(_pack_rows(docs)).filter(
        "size(removed_spans) = 0 OR text != ''"
    )
    return _unpack_rows(
        deduplicated_df,
        text="text",
        n_chars="if(size(removed_spans) = 0, row.n_chars, length(text))",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact match for any benchmark window."""
    marked_df = mark_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark"), slop=0
    )
    return _unpack_rows(marked_df.filter("size(hit_spans) = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted mix as document chunks, to be read in ``shard``, ``slot``, ``offset`` order."""
    return join_mix_text(docs, plan_mix(docs, rotating_weights))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def _compute_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash that changes whenever the input files, stages, stage options or operator source code change."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    input_fingerprint = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    operator_sources = sorted(
        entry.read_bytes()
        for entry in files("careops.llm").iterdir()
        if entry.name.endswith(".py")
    )
    stage_sources = [(name, inspect.getsource(stage)) for name, stage in STAGES]
    return sha256(
        repr(
            (input_fingerprint, operator_sources, stage_sources, MIN_LANGUAGE_SHARE)
        ).encode()
    ).hexdigest()


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output as Parquet in shared scratch space.

    Each checkpoint is deleted once the next is complete. If a run is interrupted, a rerun on the same files resumes
    after the last completed stage.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    with eager_shuffle_cleanup(spark):
        return run_checkpointed_steps(
            read_table(spark, sf_dir, "documents"),
            steps,
            _compute_run_fingerprint(spark, sf_dir),
        )
