"""Tests for the CRF against brute-force enumeration, and for language identification accuracy on held-out data."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from careops.llm.batches import splitmix64_mix
from careops.llm.crf import (
    FEATURE_BITS,
    LanguageCRF,
    forward_backward,
    encode_sequences,
)
from careops.llm.languages import (
    identify_languages,
    load_language_crf,
    save_language_crf,
    train_language_crf,
)
from careops.llm.queries import IS_HELD_OUT, document_languages, read_table
from tests.llm.support import table, with_conflicting_columns, words, write_table
from tests.support import rows


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def field(documents):
    return train_language_crf(documents.filter(f"NOT {IS_HELD_OUT}"))


@pytest.fixture(scope="module")
def held_out(documents, field):
    return identify_languages(documents.filter(IS_HELD_OUT), field).collect()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = list(product(range(3), repeat=end - start)) if end > start else []
        weights = np.exp(
            [
                emissions[range(start, end), path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights, strict=True):
            marginals[range(start, end), path] += weight / sum(weights)
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(weights)
    actual = forward_backward(emissions, transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_identifies_languages_of_held_out_documents(held_out, field):
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert all(0 <= row.score <= 1 for row in held_out)
    assert list(field.weights["transitions"].argmax(axis=1)) == [0, 1, 2, 3]


def test_detects_language_switches_and_scores_full_text(
    spark, tmp_path, held_out, field
):
    monolingual_rows = [row for row in held_out if len(row.lang_spans) == 1]
    words_by_lang = {
        row.lang: words(row.text)[:60]
        for row in monolingual_rows
        if len(words(row.text)) > 60
    }
    texts = [
        " ".join(
            words_by_lang["de"][:20] + words_by_lang["fr"] + words_by_lang["es"][:20]
        ),
        " ".join(words_by_lang["en"] * 100 + words_by_lang["de"] * 400),
    ]
    docs = [*enumerate([*texts, None, "", "12 + 3 😀"]), (None, texts[0])]
    labelled_df = identify_languages(
        with_conflicting_columns(
            table(spark, tmp_path, "documents", docs), "found score"
        ),
        field,
    )
    multilingual_row, long_row, *no_letter_rows, null_id_row = rows(
        labelled_df, "doc_id lang_pred score lang_spans found"
    )

    assert (
        multilingual_row[1:3] == ("fr", pytest.approx(0.6, abs=0.05))
        and null_id_row[1:] == multilingual_row[1:]
    )
    assert [span.lang for span in multilingual_row[3]] == ["de", "fr", "es"]
    assert [span.end for span in multilingual_row[3]] == pytest.approx(
        [20, 80, 100], abs=2
    )
    assert long_row[1:3] == ("de", pytest.approx(0.8, abs=0.03))
    assert [row[1:] for row in no_letter_rows] == [("und", 0, [], "mine")] * 3


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(n, "some words", f"l{n}") for n in range(12)] + [
        (12, "123", "digits"),
        (13, None, "none"),
    ]
    report_rows = document_languages(
        spark, write_table(tmp_path, "documents", docs)
    ).collect()
    training_labels = {f"l{row.doc_id}" for row in report_rows if not row.held_out}
    assert 0 < len(training_labels) < len(docs) and {
        row.lang_pred for row in report_rows
    } <= training_labels | {"und"}


@pytest.mark.parametrize("docs", [[], [(1, "no label"), (2, None)]])
def test_language_is_undetermined_without_training_labels(spark, tmp_path, docs):
    report_df = document_languages(spark, write_table(tmp_path, "documents", docs))
    assert rows(report_df, "lang_pred score") == [("und", 0)] * len(docs)


def random_crf() -> LanguageCRF:
    crf = LanguageCRF(["x", "y"], pa.array(["ab"]), np.array([[True, False]]))
    rng = np.random.default_rng(1)
    crf.weights = {
        name: rng.normal(0, 0.2, values.shape) for name, values in crf.weights.items()
    }
    return crf


def enumerate_labelling_probabilities(
    crf: LanguageCRF, tokens: list[str]
) -> dict[tuple, float]:
    """Return the probability of every label sequence for ``tokens``, enumerating their features explicitly."""
    emissions = []
    for token in tokens:
        padded_token = f"^{token}$"
        score = crf.weights["lexicon"][0] * (token == "ab")
        for start, end in product(range(len(padded_token) + 1), repeat=2):
            if 0 < end - start <= (5 if start == 0 or end == len(padded_token) else 3):
                ngram_hash = np.zeros(1, np.uint64)
                for character in padded_token[start:end]:
                    ngram_hash = splitmix64_mix(ngram_hash + ord(character))
                score = (
                    score
                    + crf.weights["spelling"][int(ngram_hash[0]) >> 64 - FEATURE_BITS]
                )
        emissions.append(score)
    transitions = crf.weights["transitions"]
    weights = {
        path: np.exp(
            sum(map(np.take, emissions, path))
            + sum(transitions[transition] for transition in pairwise(path))
        )
        for path in product(range(2), repeat=len(tokens))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_predictions_match_brute_force(spark, tmp_path):
    tokens_by_text = {
        "Ab, 12 cdéfgh!": ["ab", "cdéfgh"],
        "q": ["q"],
        "it's ab AB zz-top": ["its", "ab", "ab", "zztop"],
    }
    crf = random_crf()
    labelled_df = identify_languages(
        table(spark, tmp_path, "documents", list(enumerate(tokens_by_text))), crf
    )
    for row in labelled_df.collect():
        y_fraction = sum(
            np.mean(path) * prob
            for path, prob in enumerate_labelling_probabilities(
                crf, tokens_by_text[row.text]
            ).items()
        )
        assert row.lang_pred == ("y" if y_fraction > 0.5 else "x")
        assert row.score == pytest.approx(max(y_fraction, 1 - y_fraction), abs=1e-4)


def test_gradients_match_finite_differences():
    crf = random_crf()
    tokens = ["ab", "cde", "ab"]
    labels = (0, 1, 1)
    for name, gradient in crf.gradients(
        encode_sequences(pa.array([" ".join(tokens)]))[0], np.array(labels)
    ).items():
        perturbation = np.random.default_rng(2).normal(0, 1e-6, gradient.shape)
        baseline_prob = enumerate_labelling_probabilities(crf, tokens)[labels]
        crf.weights[name] += perturbation
        loss_delta = np.log(
            baseline_prob / enumerate_labelling_probabilities(crf, tokens)[labels]
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        ), name


def test_ties_resolve_to_first_language(spark, tmp_path):
    untrained_crf = LanguageCRF(["x", "y"], pa.array([], pa.string()), np.zeros((0, 2)))
    labelled_df = identify_languages(
        table(spark, tmp_path, "documents", [(1, "any words")]), untrained_crf
    )
    assert rows(labelled_df, "lang_pred score") == [("x", 0.5)]


def test_learns_most_frequent_labels_despite_high_label_cardinality(spark, tmp_path):
    docs = (
        [(1, "aaa bab", "x")] * 3
        + [(2, "zzz yzy", "y")] * 2
        + [(n, "bab", f"stray{n}") for n in range(3, 303)]
    )
    input_df = table(spark, tmp_path, "documents", docs)
    crf = train_language_crf(input_df, sample_languages=2)
    assert rows(identify_languages(input_df, crf).groupBy("lang_pred").count()) == [
        ("x", 303),
        ("y", 2),
    ]


def test_crf_save_and_load_preserves_predictions(
    spark, tmp_path, documents, field, held_out
):
    save_language_crf(spark, field, str(tmp_path / "model"))
    loaded_crf = load_language_crf(spark, str(tmp_path / "model"))
    assert (
        identify_languages(documents.filter(IS_HELD_OUT), loaded_crf).collect()
        == held_out
    )
