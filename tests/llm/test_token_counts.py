"""Tests for token counts against full-text encoding by the tokenizer libraries."""

import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from careops.llm.pre_tokens import TokenizerFile, count_pre_tokens
from careops.llm.queries import TOKENIZER, document_tokens
from careops.llm.token_counts import count_tokens, count_pre_token_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

TOKENIZER_FILES = [TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]

# Synthetic fragments that exercise error-prone pre-token boundaries.
FRAGMENTS = [
    *"ab Z9 '.\n\t\r\x0b\x1c\x00\x7f\x85\xa0éßИΣ́ ᠎  　你😀▁\U0001e4d0",
    *("  ", " \n ", "'s", "'LL", "'l", "l", "re", "d", " the", "\xad"),
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<s>", "</s>"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_token_counts(name: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
                    texts, num_threads=1
                ),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def generate_random_text(rng: Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_piece_counts_sum_to_encoded_length(name):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_random_text(rng) for _ in range(20_000))]
    vocabulary = TokenizerFile.read(tokenizer_path(name)).load()

    result = count_pre_tokens(pa.array(["left out", *texts])[1:], vocabulary)

    piece_counts = np.array(
        [vocabulary.pieces(pre_token) for pre_token in result.pre_tokens.to_pylist()]
    )
    totals = np.bincount(
        result.owners, piece_counts[result.indices] * result.counts, len(texts)
    )
    assert totals.tolist() == get_token_counts(name, texts)


@pytest.mark.parametrize(
    ("name", "common"), [(TOKENIZER, 0), (TOKENIZER, 40), (TOKENIZER_FILES[2], 100_000)]
)
def test_token_counts_match_tokenizer_library(
    spark, tmp_path, either_join, name, common
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng) for _ in range(200)),
        random_text(rng, 200_000),
        "ab" * 50_000,
        "x" * 99,
    ]
    records = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (3, "one"),
        (3, "the same id again"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", records),
        "n_tokens pre_token row_no rare pieces",
    )

    counts_df = count_tokens(docs_df, name, common_pre_tokens=common)

    token_counts = get_token_counts(name, [text for _, text in records])
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(records, token_counts, strict=True)
    ]
    assert rows(counts_df) == sort_rows(expected)


def test_sample_token_counts_match_tokenizer_library(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    token_counts = get_token_counts(TOKENIZER, docs["text"])
    expected = [
        (doc_id, n, n > 512)
        for doc_id, n in zip(docs["doc_id"], token_counts, strict=True)
    ]
    assert rows(
        document_tokens(spark, str(data_dir / "sf0.01")), "doc_id n_tokens over_limit"
    ) == sort_rows(expected)


def test_each_distinct_pre_token_is_tokenized_once(spark, tmp_path):
    docs_df = table(
        spark, tmp_path, "documents", [(1, "go go go"), (2, "go zzyzx"), (3, "go go")]
    )
    pieces_df = count_pre_token_pieces(
        docs_df, TokenizerFile.read(tokenizer_path(TOKENIZER))
    )
    assert rows(pieces_df) == [(" go", 2, 1), (" zzyzx", 1, 3), ("go", 3, 1)]


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, tmp_path, records):
    counts_df = count_tokens(table(spark, tmp_path, "documents", records), TOKENIZER)
    assert rows(counts_df) == [(doc_id, 0, 0) for doc_id, _ in records]


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path(TOKENIZER)).read_text(encoding="utf-8"))
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "prefixed.json").write_text(json.dumps(config), encoding="utf-8")
    with pytest.raises(ValueError, match="neighbouring words"):
        TokenizerFile.read(str(tmp_path / "prefixed.json"))
