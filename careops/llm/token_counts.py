"""Count the tokens in documents without encoding them.

The tokenizer model runs once per distinct pre-token in the corpus. A document's token count is the sum, over its
pre-tokens, of frequency times piece count. A bounded list of the most common pre-tokens is joined map-side, in the
tasks that read the texts. Only the frequencies of the remaining pre-tokens are shuffled, never the texts themselves.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.batches import returning_memory, slice_by_bytes
from careops.llm.frames import store, storing_only_result
from careops.llm.pre_tokens import PreTokenCounts, TokenizerFile, count_pre_tokens
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

# Longer pre-tokens are excluded from the lookup table sent to every task, to bound its size in bytes.
MAX_SHORT_PRE_TOKEN_LENGTH = 64
SLICE_BYTES = 2 << 20

_PARTIAL_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: string, frequency: long>>"


@storing_only_result
def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    tokenizer_dir: str | None = None,
    common_pre_tokens: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (the UTF-8 size of the text) and ``n_tokens`` for each input row.

    Counts match the tokenizer's own library, without BOS/EOS tokens, truncation or padding. Special tokens that appear
    literally in a text follow the library's default handling. Null and empty texts have zero tokens. Each text is
    counted in full by a single task, regardless of its length. Rows with duplicate or null ids are counted separately,
    other columns are ignored, and an empty input returns no rows.

    Args:
        docs: The input documents.
        tokenizer: A ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file, whose tokens must not span
            words. The file is read only on the driver.
        tokenizer_dir: Base directory for a relative file name. Defaults to the ``TOKENIZER_DIR`` environment variable.
        common_pre_tokens: Number of pre-tokens in the lookup table sent to every task. Does not affect the counts.
    """
    file = TokenizerFile.read(
        os.path.join(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    )
    texts = project(docs, "text", doc_id="CAST(doc_id AS BIGINT)")
    piece_counts = store(count_pre_token_pieces(texts, file))

    short_pre_tokens = piece_counts.filter(
        f"octet_length(pre_token) <= {MAX_SHORT_PRE_TOKEN_LENGTH}"
    )
    common = (
        short_pre_tokens.orderBy(F.desc("documents"), "pre_token")
        .limit(common_pre_tokens)
        .drop("documents")
        .toArrow()
    )
    partial_counts = texts.mapInArrow(
        partial(_count_common_tokens, file, common.combine_chunks()),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # Assign row ids in the task that materializes the rows, so a task retry cannot produce inconsistent ids.
    partial_counts = store(
        derive_columns(partial_counts, row_no="monotonically_increasing_id()")
    )

    rare_counts = salted_join(
        partial_counts.selectExpr("row_no", "inline(rare)"),
        piece_counts.drop("documents"),
        "pre_token",
        sizes=project(piece_counts, "pre_token", _rows="documents").filter(
            f"octet_length(pre_token) > {MAX_SHORT_PRE_TOKEN_LENGTH}"
        ),
    )
    subtotals = union_by_name(
        [
            partial_counts.drop("rare"),
            project(rare_counts, "row_no", n_tokens="frequency * pieces"),
        ]
    )
    totals = summarize(
        subtotals,
        "row_no",
        doc_id="max(doc_id)",
        n_bytes="max(n_bytes)",
        n_tokens="sum(n_tokens)",
    )
    return totals.drop("row_no")


def count_pre_token_pieces(docs: DataFrame, file: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` with its document frequency (``documents``) and piece count (``pieces``)."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_extract_distinct_pre_tokens, file), "pre_token string, documents long"
    )
    doc_frequencies = summarize(partial_counts, "pre_token", documents="sum(documents)")
    return doc_frequencies.mapInArrow(
        partial(_count_pieces, file), "pre_token string, documents long, pieces long"
    )


def _iter_slice_counts(
    file: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, PreTokenCounts]]:
    vocabulary = file.load()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice], count_pre_tokens(
                batch["text"][row_slice], vocabulary
            )


@returning_memory
def _extract_distinct_pre_tokens(
    file: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, slice_counts in _iter_slice_counts(file, batches):
        yield pa.record_batch(
            {
                "pre_token": slice_counts.pre_tokens,
                "documents": np.bincount(slice_counts.indices),
            }
        )


def _count_pieces(
    file: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = None
    for batch in batches:
        vocabulary = vocabulary or file.load()
        piece_counts = map(vocabulary.pieces, batch["pre_token"].to_pylist())
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


@returning_memory
def _count_common_tokens(
    file: TokenizerFile, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for common pre-tokens, and the frequencies of its ``rare`` pre-tokens."""
    for docs, slice_counts in _iter_slice_counts(file, batches):
        common_indices = pc.index_in(slice_counts.pre_tokens, common["pre_token"])
        piece_counts = (
            common["pieces"]
            .take(common_indices)
            .fill_null(-1)
            .to_numpy()[slice_counts.indices]
        )
        is_rare = piece_counts < 0
        token_counts = np.zeros(len(docs), np.int64)
        np.add.at(
            token_counts,
            slice_counts.owners,
            slice_counts.counts * piece_counts.clip(0),
        )
        rare_counts = pa.StructArray.from_arrays(
            [
                slice_counts.pre_tokens.take(slice_counts.indices[is_rare]),
                slice_counts.counts[is_rare],
            ],
            ["pre_token", "frequency"],
        )
        offsets = (
            slice_counts.owners[is_rare]
            .searchsorted(np.arange(len(docs) + 1))
            .astype(np.int32)
        )
        byte_counts = pc.binary_length(docs["text"]).fill_null(0).cast(pa.int64())
        columns = [
            docs["doc_id"],
            byte_counts,
            token_counts,
            pa.ListArray.from_arrays(offsets, rare_counts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens", "rare"])
