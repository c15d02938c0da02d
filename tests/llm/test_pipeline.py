"""End-to-end pipeline tests on a corpus with injected cases for each stage. All texts are synthetic."""

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from careops.llm.frames import store
from careops.sources.scratch import new_scratch_dir
from tests.llm.support import table, with_conflicting_columns, words, write_table
from tests.support import rows


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(1)

    def generate_text(length, letters="abcdefgh"):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(length))

    passage = generate_text(60)
    benchmark_text = generate_text(12)
    original = generate_text(300)
    alphabets = [("x", "abcdefgh"), ("y", "rstuvwxy")] * 10
    docs = [
        (n, generate_text(100, letters), lang, f"s{n % 3}")
        for n, (lang, letters) in enumerate(alphabets)
    ]
    docs += [
        (20, original, "x"),
        (21, f"{passage} {generate_text(200)}", "x"),
        (22, generate_text(30_000), None),
        (None, generate_text(40), "x"),
    ]
    docs += [(30, None, "x"), (31, "1 2 3", "y"), (40, original.upper(), "x"), docs[0]]
    docs += [
        (50, f"{generate_text(100)}\n{passage}", "x"),
        (51, passage, "x"),
        (60, f"{generate_text(80)} {benchmark_text}", "x"),
    ]
    sf_dir = write_table(tmp_path, "benchmark", [(1, benchmark_text)])
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", docs),
        "row score removed_spans hit_spans found",
    )
    columns, expected_ids = docs_df.columns, {doc[0] for doc in docs}

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31}, {40}, {51}, {60}], strict=False
    ):
        docs_df = store(stage(spark, docs_df, sf_dir))
        expected_ids -= dropped_ids
        output_rows = docs_df.collect()
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in output_rows} == expected_ids
        )

    by_id = {row.doc_id: row for row in output_rows}
    assert len(output_rows) == len(expected_ids) and {
        row[5:] for row in output_rows
    } == {("mine",) * 5}
    assert all(
        by_id[doc[0]].text == doc[1] for doc in docs if doc[0] in expected_ids - {50}
    )
    assert (len(words(by_id[50].text)), by_id[50].n_chars, by_id[22].lang) == (
        100,
        599,
        "x",
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, sf_dir).collect()
    assert {chunk.doc_id for chunk in chunks} <= expected_ids
    assert (
        abs(
            sum(len(words(chunk.text)) for chunk in chunks)
            - sum(len(words(row.text)) for row in output_rows)
        )
        <= 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", [])
    assert corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).isEmpty()


def test_language_stage_drops_ambiguous_text_and_handles_missing_labels(
    spark, tmp_path
):
    rng = Random(2)
    alphabets = {"x": "abcdefg", "y": "klmnopq", "z": "tuvwxyz"}

    def generate_text(lang):
        return " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(40))

    docs = [(n, generate_text(lang), lang) for n, lang in enumerate("xyz" * 6)]
    docs_df = table(
        spark,
        tmp_path,
        "documents",
        [
            *docs,
            (50, " ".join(map(generate_text, "xyz"))),
            (51, "42"),
            (52, generate_text("y")),
        ],
    )
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, str(tmp_path)
    )
    assert rows(identified_df, "doc_id lang") == [
        *((n, lang) for n, _, lang in docs),
        (52, "y"),
    ]
    unlabelled_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df.filter("lang IS NULL"), str(tmp_path)
    )
    assert rows(unlabelled_df, "doc_id lang") == [(50, None), (52, None)]


def test_failed_run_resumes_from_checkpoint_only_for_same_input(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    failing_stages = [4]
    scratch_dir = Path(new_scratch_dir(spark, "step")).parents[1]
    existing_checkpoints = set(scratch_dir.glob("chains/*/*"))

    def make_stage(stage_number):
        def stage(spark, docs, sf_dir):
            started_stages.append(stage_number)
            if stage_number in failing_stages:
                raise RuntimeError("stopped for the test")
            return docs.selectExpr(f"concat(text, {stage_number}) AS text")

        return str(stage_number), stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage(stage_number) for stage_number in range(1, 6)],
    )
    for name in ("documents", "benchmark"):
        first_dir, second_dir = (
            write_table(tmp_path / text, name, [(1, text)]) for text in ("a", "b")
        )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, first_dir)
    failing_stages.clear()

    assert rows(corpus_pipeline.run(spark, second_dir)) == [("b12345",)]
    assert rows(corpus_pipeline.run(spark, first_dir)) == [("a12345",)]
    assert started_stages == [1, 2, 3, 4, 1, 2, 3, 4, 5, 4, 5]
    assert len(set(scratch_dir.glob("chains/*/*")) - existing_checkpoints) == 1
