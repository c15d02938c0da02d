"""A bidirectional LSTM that classifies the sequence of blocks on a page as main content or boilerplate.

The design follows Leonhardt, Anand and Khosla (2020): each block is represented by a tag path embedding and a word
embedding. The path embedding sums the features of all the block's enclosing elements. Each feature is stored once for
the range of blocks it covers, so the cost stays linear regardless of DOM depth.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careops.llm.batches import (
    PackedSequences,
    hash_strings,
    tokenize_batch,
    segment_sum,
)
from careops.llm.html_blocks import Block, get_ancestor_ranges
from careops.llm.page_layouts import detect_boilerplate_marker, classify_element_role

# Embedding table shapes as (hash buckets, dimensions), and the number of hidden units per LSTM direction.
PATH_EMBEDDING_SHAPE = (1 << 15, 12)
WORD_EMBEDDING_SHAPE = (1 << 13, 4)
HIDDEN_UNITS = 16

_NUM_DENSE_FEATURES = 8
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class EmbeddingBag(NamedTuple):
    """Weighted embedding lookups, where lookup ``i`` applies to the block range ``[firsts[i], ends[i])``."""

    firsts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def sums(self, embeddings: np.ndarray, num_blocks: int) -> np.ndarray:
        """Return the weighted sum of embeddings for each block."""
        run_starts = np.flatnonzero(
            np.diff(self.firsts, prepend=-1) | np.diff(self.ends, prepend=-1)
        )
        run_sums = np.add.reduceat(
            embeddings.take(self.rows, axis=0) * self.weights,
            run_starts,
            dtype=np.float64,
        )
        deltas = segment_sum(
            self.firsts[run_starts], run_sums, num_blocks + 1
        ) - segment_sum(self.ends[run_starts], run_sums, num_blocks + 1)
        return deltas.cumsum(axis=0)[:-1].astype(embeddings.dtype)

    def gradient(self, grad_output: np.ndarray, num_embeddings: int) -> np.ndarray:
        """Backpropagate the gradient of the per-block sums to the embedding table."""
        prefix_sums = np.pad(
            grad_output.cumsum(axis=0, dtype=np.float64), [(1, 0), (0, 0)]
        )
        range_sums = prefix_sums.take(self.ends, axis=0) - prefix_sums.take(
            self.firsts, axis=0
        )
        return segment_sum(
            self.rows,
            range_sums.astype(grad_output.dtype) * self.weights,
            num_embeddings,
        )


class PageBatch(NamedTuple):
    """Model input for a batch of pages, with their blocks concatenated."""

    lengths: np.ndarray
    bags: dict[str, EmbeddingBag]
    measures: np.ndarray


def _hash_to_buckets(vocabulary: pa.Array, num_buckets: int) -> np.ndarray:
    return (hash_strings(pc.utf8_lower(vocabulary)) % np.uint64(num_buckets)).astype(
        np.intp
    )


def extract_path_features(
    blocks: list[Block], include_markers: bool = True
) -> Iterator[tuple[str, int, int]]:
    """Yield a page's path features with the half-open block range each covers. No block gets a feature twice.

    The features are tags, full class names, the words of compound class names and, if ``include_markers`` is set,
    boilerplate markers. All except tags are prefixed with the element's role. Each block also gets features for its
    own tag and its parent's tag.
    """
    ancestor_ranges = get_ancestor_ranges(blocks)
    end_by_feature = {}
    for element, (start, end) in ancestor_ranges.items():
        role = classify_element_role(
            element,
            (end - start) / len(blocks),
            next(iter(ancestor_ranges)).plain_chars,
        )
        features = [element.tag, f"{role}()"]
        for words in element.classes:
            features += [
                f"{role}.{'-'.join(words)}",
                *(f"{role}-{word}" for word in words if len(words) > 1),
            ]
        if include_markers and (marker := detect_boilerplate_marker(element)):
            features.append(role + marker)
        for feature in features:
            if end_by_feature.get(feature, 0) <= start:
                end_by_feature[feature] = end
                yield feature, start, end
    for index, block in enumerate(blocks):
        yield f"{block.element.tag}$", index, index + 1
        yield f"{block.element.parent.tag}>", index, index + 1


def encode_pages(
    pages: Sequence[list[Block]], num_unmarked_pages: int = 0
) -> PageBatch:
    """Encode blocks as hashed path and word features, plus dense length, link, context and punctuation features.

    Boilerplate markers are omitted for the first ``num_unmarked_pages`` pages, so the model does not learn to rely on
    them alone.
    """
    dense_features, path_features = [], []
    for page_index, blocks in enumerate(pages):
        plain_chars, offset = max(
            sum(len(block.text) - block.link_chars for block in blocks), 1
        ), len(dense_features)
        path_features += [
            (name, offset + start, offset + end)
            for name, start, end in extract_path_features(
                blocks, page_index >= num_unmarked_pages
            )
        ]
        for text, element, link_chars, num_closed, num_opened in blocks:
            ancestor_ratios = (
                element.parent.plain_chars / plain_chars,
                element.parent.parent.plain_chars / plain_chars,
            )
            depth_changes = min(num_closed, 4) / 2, min(num_opened, 4) / 2
            dense_features.append(
                (
                    len(text),
                    len(text) / plain_chars,
                    link_chars / len(text),
                    *ancestor_ratios,
                    *depth_changes,
                    text[-1] in ".!?",
                )
            )
    dense_features = np.array(dense_features, np.float32).reshape(
        -1, _NUM_DENSE_FEATURES
    )
    dense_features[:, 0], dense_features[:, 1] = np.log(
        dense_features[:, 0].clip(max=1000)
    ) / 2 - 2, dense_features[:, 1].clip(max=1)

    path_names = pa.array(
        [name for name, _, _ in path_features], pa.large_string()
    ).dictionary_encode()
    ranges = np.array([span for _, *span in path_features], np.intp).reshape(-1, 2).T
    path_buckets = _hash_to_buckets(path_names.dictionary, PATH_EMBEDDING_SHAPE[0])[
        path_names.indices.to_numpy()
    ]
    texts = pa.array(
        [block.text for blocks in pages for block in blocks], pa.large_string()
    )
    vocabulary, token_ids, block_ids = tokenize_batch(texts)
    word_weights = 1 / np.bincount(block_ids).clip(min=1).astype(np.float32)
    bags = {
        "paths": EmbeddingBag(
            *ranges, path_buckets, np.ones((len(path_features), 1), np.float32)
        ),
        "words": EmbeddingBag(
            block_ids,
            block_ids + 1,
            _hash_to_buckets(vocabulary, WORD_EMBEDDING_SHAPE[0])[token_ids],
            word_weights[block_ids, None],
        ),
    }
    return PageBatch(
        np.array([len(blocks) for blocks in pages], np.int64), bags, dense_features
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _LstmPass:
    """One LSTM direction run over a batch. ``gate_inputs`` is the input projection for the four gates."""

    def __init__(
        self,
        gate_inputs: np.ndarray,
        recurrent_weights: np.ndarray,
        lengths: np.ndarray,
    ):
        self._layout = PackedSequences(lengths)
        self._recurrent = recurrent_weights
        self._gates = self._layout.pack(gate_inputs)
        self._cells, self._outputs = np.zeros(
            (2, len(gate_inputs), HIDDEN_UNITS), gate_inputs.dtype
        )
        self._advance(self._layout.first, 0)
        for prev_rows, rows in self._layout.moves():
            self._gates[rows] += self._outputs[prev_rows] @ recurrent_weights
            self._advance(rows, self._cells[prev_rows])
        self.outputs = self._layout.unpack(self._outputs)

    def gradients(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of the gate inputs and the recurrent weights."""
        grad_output = self._layout.pack(grad_output)
        grad_cells = np.zeros_like(self._cells)
        grad_gates = np.zeros_like(self._gates)
        grad_recurrent = np.zeros_like(self._recurrent)
        for prev_rows, rows in self._layout.moves(backwards=True):
            grad_gates[rows], grad_cells[prev_rows] = self._retreat(
                rows, self._cells[prev_rows], grad_output[rows], grad_cells[rows]
            )
            grad_output[prev_rows] += grad_gates[rows] @ self._recurrent.T
            grad_recurrent += self._outputs[prev_rows].T @ grad_gates[rows]
        first_rows = self._layout.first
        grad_gates[first_rows], _ = self._retreat(
            first_rows, 0, grad_output[first_rows], grad_cells[first_rows]
        )
        return self._layout.unpack(grad_gates), grad_recurrent

    def _gates_at(self, rows: slice) -> np.ndarray:
        return self._gates[rows].reshape(-1, 4, HIDDEN_UNITS).swapaxes(0, 1)

    def _advance(self, rows: slice, prev_cells: np.ndarray | int) -> None:
        gates = self._gates_at(rows)
        gates[:3], gates[3] = _sigmoid(gates[:3]), np.tanh(gates[3])
        input_gate, forget_gate, output_gate, candidate = gates
        self._cells[rows] = forget_gate * prev_cells + input_gate * candidate
        self._outputs[rows] = output_gate * np.tanh(self._cells[rows])

    def _retreat(
        self,
        rows: slice,
        prev_cells: np.ndarray | int,
        grad_output: np.ndarray,
        grad_from_next: np.ndarray,
    ) -> tuple:
        input_gate, forget_gate, output_gate, candidate = self._gates_at(rows)
        tanh_cells = np.tanh(self._cells[rows])
        grad_cells = grad_from_next + grad_output * output_gate * (1 - tanh_cells**2)
        grad_gates = [
            grad_cells * candidate * input_gate * (1 - input_gate),
            grad_cells * prev_cells * forget_gate * (1 - forget_gate),
            grad_output * tanh_cells * output_gate * (1 - output_gate),
            grad_cells * input_gate * (1 - candidate**2),
        ]
        return np.concatenate(grad_gates, axis=1), grad_cells * forget_gate


class BlockLabeller:
    """The BiLSTM classifier. Embeddings are zero-initialized, so features unseen in training have no effect."""

    def __init__(self, rng: np.random.Generator):
        input_size = (
            PATH_EMBEDDING_SHAPE[1] + WORD_EMBEDDING_SHAPE[1] + _NUM_DENSE_FEATURES + 1
        )
        weights = {
            "paths": np.zeros(PATH_EMBEDDING_SHAPE),
            "words": np.zeros(WORD_EMBEDDING_SHAPE),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction} input"] = rng.normal(
                0, input_size**-0.5, (input_size, 4 * HIDDEN_UNITS)
            )
            weights[f"{direction} recurrent"] = rng.normal(
                0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, 4 * HIDDEN_UNITS)
            )
            weights[f"{direction} output"] = rng.normal(
                0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS
            )
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def scores(self, batch: PageBatch) -> np.ndarray:
        """Return the probability that each block is main content."""
        return self._read(batch)[0]

    def gradients(self, batch: PageBatch, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, keyed by weight name."""
        scores, inputs, passes = self._read(batch)
        grad_logits = (scores - labels).astype(inputs.dtype)
        grad_inputs = np.zeros_like(inputs)
        grads = {}
        for direction, order in _DIRECTIONS.items():
            grads[f"{direction} output"] = (
                grad_logits[order] @ passes[direction].outputs
            )
            grad_output = np.outer(
                grad_logits[order], self.weights[f"{direction} output"]
            )
            grad_gates, grads[f"{direction} recurrent"] = passes[direction].gradients(
                grad_output
            )
            grads[f"{direction} input"] = inputs.T @ grad_gates[order].copy()
            grad_inputs += (grad_gates @ self.weights[f"{direction} input"].T)[order]
        grad_inputs *= 1 - inputs**2
        for name, bag in batch.bags.items():
            num_embeddings, embedding_dim = self.weights[name].shape
            grads[name] = bag.gradient(grad_inputs[:, :embedding_dim], num_embeddings)
            grad_inputs = grad_inputs[:, embedding_dim:]
        return grads

    def _read(
        self, batch: PageBatch
    ) -> tuple[np.ndarray, np.ndarray, dict[str, _LstmPass]]:
        embeddings = [
            np.tanh(bag.sums(self.weights[name], len(batch.measures)))
            for name, bag in batch.bags.items()
        ]
        inputs = np.hstack(
            [*embeddings, batch.measures, np.ones_like(batch.measures[:, :1])]
        )
        logits, passes = 0, {}
        for direction, order in _DIRECTIONS.items():
            gate_inputs = (inputs @ self.weights[f"{direction} input"])[order]
            passes[direction] = _LstmPass(
                gate_inputs,
                self.weights[f"{direction} recurrent"],
                batch.lengths[order],
            )
            logits = (
                logits
                + (passes[direction].outputs @ self.weights[f"{direction} output"])[
                    order
                ]
            )
        return _sigmoid(logits), inputs, passes
