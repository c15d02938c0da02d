"""Word-level and document-level language identification with a conditional random field (CRF).

Only document-level labels are available. The CRF is therefore trained on synthetic code-switched text with known word
labels, built by concatenating segments of sampled documents in different languages.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm.batches import slice_by_bytes, segment_sum
from careops.llm.crf import WordSequences, LanguageCRF, encode_sequences
from careops.llm.fitting import Adagrad, load_arrays, save_arrays
from careops.llm.frames import DOC_KEY, unique_column_name
from careops.operators.shaping import project, summarize

UNDETERMINED = "und"

# Default size limits for the training sample.
SAMPLE_DOCUMENTS = 4000
EXCERPT_CHARS = 1000
SAMPLE_LANGUAGES = 200

# Minimum number of occurrences in a language's sample for a word to be added to that language's lexicon.
_LEXICON_MIN_COUNT = 4
_SEGMENT_WORD_RANGE = (3, 30)
_SEGMENTS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 64
_TRAINING_STEPS = 120

# Inference memory budget: bytes of text per slice multiplied by the number of languages.
_WORKING_SET_BYTES = 32 << 20

_PREDICTION_SCHEMA = """struct<lang_pred: string, score: double,
    lang_spans: array<struct<start: int, end: int, lang: string>>>"""


def _sample_by_language(
    labelled_df: DataFrame, max_documents: int, max_languages: int, excerpt_chars: int
) -> pa.Table:
    """Return a deterministic, hash-based stratified sample with roughly the same number of excerpts per language."""
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    lang_counts = (
        summarize(labelled_df, "lang", documents="count(*)")
        .orderBy(F.desc("documents"), "lang")
        .limit(max_languages)
    )
    lang_counts = lang_counts.toArrow()
    hashed_df = project(labelled_df, "lang text", luck=f"pmod({DOC_KEY}, {1 << 52})")
    excerpts_df = project(
        hashed_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(lang_counts)), "lang"
        ),
        "lang",
        place=f"luck / {1 << 52} * documents",
        text=f"substring(text, 1 + int(luck % greatest(length(text) - {excerpt_chars}, 1)), {excerpt_chars})",
    )
    sampled_df = excerpts_df.filter(
        rf"place < {max_documents / max(len(lang_counts), 1)} AND text RLIKE r'\p{{L}}'"
    )
    return sampled_df.orderBy("place", "lang", "text").limit(max_documents).toArrow()


def _generate_mixed_sequences(
    rng: np.random.Generator, corpus: WordSequences, lang_offsets: np.ndarray
) -> tuple[WordSequences, np.ndarray]:
    """Return sequences of random segments from a corpus sorted by language, and the language label of each word."""
    languages = rng.integers(
        len(lang_offsets) - 1, size=_SEQUENCES_PER_STEP * _SEGMENTS_PER_SEQUENCE
    )
    segment_lengths = rng.integers(*_SEGMENT_WORD_RANGE, size=len(languages))
    labels = np.repeat(languages, segment_lengths)
    positions = np.repeat(
        rng.integers(1 << 40, size=len(languages)), segment_lengths
    ) + np.arange(len(labels))
    vocab_ids, words = np.unique(
        corpus.words[lang_offsets[labels] + positions % np.diff(lang_offsets)[labels]],
        return_inverse=True,
    )
    return (
        WordSequences(
            corpus.spellings.take(vocab_ids),
            words,
            segment_lengths.reshape(-1, _SEGMENTS_PER_SEQUENCE).sum(axis=1),
        ),
        labels,
    )


def train_language_crf(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_languages: int = SAMPLE_LANGUAGES,
    excerpt_chars: int = EXCERPT_CHARS,
    seed: int = 0,
) -> LanguageCRF:
    """Train a CRF on a bounded sample of rows with ``text`` and ``lang`` columns.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages. Rows with the same id
    and text are sampled together or not at all, and are not deduplicated.

    Args:
        labelled_df: The labelled rows to sample from.
        sample_documents: Maximum number of rows in the sample, split equally among its languages.
        sample_languages: Maximum number of labels in the sample. The most frequent are kept, with ties broken by code
            point order. Rarer labels, such as misspelt ones, are ignored. The model needs half a megabyte per label.
        excerpt_chars: Length of the single excerpt taken from each sampled row.
        seed: Random seed for combining the excerpts into training sequences.
    """
    sample = _sample_by_language(
        labelled_df, sample_documents, sample_languages, excerpt_chars
    ).sort_by("lang")
    corpus, _ = encode_sequences(sample["text"].combine_chunks())
    languages = sample["lang"].combine_chunks().dictionary_encode()
    labels = np.repeat(languages.indices.to_numpy(), corpus.lengths)

    counts = np.zeros((len(corpus.spellings), len(languages.dictionary)), np.int32)
    np.add.at(counts, (corpus.words, labels), 1)
    in_lexicon = counts >= _LEXICON_MIN_COUNT
    lexicon_ids = np.flatnonzero(in_lexicon.any(axis=1))
    crf = LanguageCRF(
        languages.dictionary.to_pylist(),
        corpus.spellings.take(lexicon_ids),
        in_lexicon[lexicon_ids],
    )

    if len(crf.languages) > 1:
        rng = np.random.default_rng(seed)
        optimizer = Adagrad(crf.weights, rate=0.2, damping=1.0)
        lang_offsets = np.searchsorted(labels, np.arange(len(crf.languages) + 1))
        for _ in range(_TRAINING_STEPS):
            optimizer.step(
                crf.gradients(*_generate_mixed_sequences(rng, corpus, lang_offsets))
            )
    return crf


def save_language_crf(spark: SparkSession, crf: LanguageCRF, path: str) -> None:
    """Save a CRF to a new directory so that later runs can skip training."""
    names = np.array(json.dumps([crf.languages, crf.lexicon.to_pylist()]).encode())
    save_arrays(spark, path, names=names, listed_in=crf.listed_in[:-1], **crf.weights)


def load_language_crf(spark: SparkSession, path: str) -> LanguageCRF:
    """Load a CRF saved by :func:`save_language_crf`."""
    arrays = load_arrays(spark, path)
    languages, lexicon = json.loads(arrays.pop("names").item())
    crf = LanguageCRF(
        languages, pa.array(lexicon, pa.string()), arrays.pop("listed_in")
    )
    crf.weights = arrays
    return crf


def _predict_languages(crf: LanguageCRF, texts: pa.Array) -> pa.StructArray:
    lang_names = pa.array([*crf.languages, UNDETERMINED])
    sequences, positions = encode_sequences(texts)
    doc_indices = np.repeat(np.arange(len(texts)), sequences.lengths)
    marginals = (
        crf.marginals(sequences) if crf.languages else np.zeros((len(doc_indices), 1))
    )
    lang_scores = (
        segment_sum(doc_indices, marginals, len(texts))
        / np.maximum(sequences.lengths, 1)[:, None]
    )

    word_labels = marginals.argmax(axis=1)
    boundaries = np.flatnonzero(
        np.diff(doc_indices * len(lang_names) + word_labels, prepend=-1, append=-1)
    )
    starts, ends = boundaries[:-1], boundaries[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            positions[starts].astype(np.int32),
            (positions[ends] + 1).astype(np.int32),
            lang_names.take(word_labels[starts]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            lang_names.take(
                np.where(
                    sequences.lengths > 0,
                    lang_scores.argmax(axis=1),
                    len(crf.languages),
                )
            ),
            lang_scores.max(axis=1).round(4),
            pa.ListArray.from_arrays(
                np.searchsorted(doc_indices[starts], np.arange(len(texts) + 1)), spans
            ),
        ],
        ["lang_pred", "score", "lang_spans"],
    )


def identify_languages(docs: DataFrame, crf: LanguageCRF) -> DataFrame:
    """Add language predictions to every row, based only on its full ``text``.

    ``lang_pred`` is the language with the largest expected fraction of the words, and ``score`` is that fraction. Ties
    are broken by code point order.

    ``lang_spans`` holds the ranges of consecutive words with the same most likely language. A text that is null or has
    no letters gets ``und`` with score 0 and no spans. A model with no languages predicts ``und`` for every row.
    """
    slice_bytes = _WORKING_SET_BYTES // max(len(crf.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(crf, texts[chunk])
                for chunk in slice_by_bytes(texts, slice_bytes)
            ]
        )

    prediction_col = unique_column_name(docs, "found")
    output_columns = {
        name: F.col(f"{prediction_col}.{name}")
        for name in ("lang_pred", "score", "lang_spans")
    }
    # Exploding a one-element array stops the optimizer from inlining the UDF into a later filter and running it twice.
    return (
        docs.withColumn(prediction_col, F.explode(F.array(predict("text"))))
        .withColumns(output_columns)
        .drop(prediction_col)
    )
