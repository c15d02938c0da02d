"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for word-level language identification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careops.llm.batches import (
    PackedSequences,
    splitmix64_mix,
    tokenize_batch,
    segment_sum,
)

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4


class WordSequences(NamedTuple):
    """Concatenated word sequences, dictionary-encoded as indices into ``spellings``."""

    spellings: pa.Array
    words: np.ndarray
    lengths: np.ndarray


def encode_sequences(texts: pa.Array) -> tuple[WordSequences, np.ndarray]:
    """Encode the lowercased letters of each word that has any, and return each such word's position in its text."""
    vocabulary, indices, text_ids = tokenize_batch(texts)
    has_letters = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[indices]
    spellings = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    positions = (
        np.flatnonzero(has_letters)
        - np.searchsorted(text_ids, np.arange(len(texts)))[text_ids[has_letters]]
    )
    lengths = np.bincount(text_ids[has_letters], minlength=len(texts))
    return (
        WordSequences(
            spellings.dictionary,
            spellings.indices.to_numpy()[indices[has_letters]],
            lengths,
        ),
        positions,
    )


def _extract_char_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of spelling indices and hashed feature ids for character n-grams, prefixes and suffixes."""
    padded = "".join(
        f"^{spelling}$" for spelling in spellings.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_start = code_points == ord("^")
    is_end = code_points == ord("$")
    spelling_ids = np.cumsum(is_start) - 1
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    features = []
    for offset in range(MAX_AFFIX_LENGTH + 1):
        hashes = splitmix64_mix(hashes[:-1] + code_points[offset:])
        is_affix = is_start[: len(hashes)] | is_end[offset:]
        mask = (spelling_ids[: len(hashes)] == spelling_ids[offset:]) & (
            is_affix | (offset < MAX_NGRAM_LENGTH)
        )
        features.append(
            (
                spelling_ids[offset:][mask],
                (hashes[mask] >> (64 - FEATURE_BITS)).astype(np.intp),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*features, strict=True))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and the expected transition count for each pair of labels."""
    layout = PackedSequences(lengths)
    emissions = layout.pack(np.exp(scores - scores.max(axis=1, keepdims=True)))
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    pair_sums = np.zeros_like(transition_potentials)
    for previous, current in layout.moves():
        forward[current] = _normalise_rows(
            forward[previous] @ transition_potentials * emissions[current]
        )
    for previous, current in layout.moves(backwards=True):
        weighted_backward = backward[current] * emissions[current]
        unscaled_backward = weighted_backward @ transition_potentials.T
        scale = np.einsum("ij,ij->i", forward[previous], unscaled_backward)[:, None]
        backward[previous] = unscaled_backward / scale
        pair_sums += forward[previous].T @ (weighted_backward / scale)
    return (
        layout.unpack(_normalise_rows(forward * backward)),
        pair_sums * transition_potentials,
    )


class LanguageCRF:
    """CRF language tagger. ``lexicon`` holds common words, and ``listed_in`` is their language membership matrix."""

    def __init__(self, languages: list[str], lexicon: pa.Array, listed_in: np.ndarray):
        self.languages, self.lexicon = languages, lexicon
        # Append a row of zeros for out-of-vocabulary words.
        self.listed_in = np.pad(listed_in, [(0, 1), (0, 0)]).astype(np.float32)
        row_counts = {
            "spelling": 1 << FEATURE_BITS,
            "lexicon": len(languages),
            "transitions": len(languages),
        }
        self.weights = {
            name: np.zeros((num_rows, len(languages)), np.float32)
            for name, num_rows in row_counts.items()
        }

    def marginals(self, sequences: WordSequences) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its full sequence."""
        return self._infer(sequences, *self._features(sequences.spellings))[0]

    def gradients(
        self, sequences: WordSequences, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the negative log-likelihood: expected minus observed feature counts."""
        spelling_ids, feature_ids, lexicon_features = self._features(
            sequences.spellings
        )
        marginals, expected_transitions = self._infer(
            sequences, spelling_ids, feature_ids, lexicon_features
        )
        one_hot = np.eye(len(self.languages), dtype=np.float32)[labels]
        errors = segment_sum(
            sequences.words, marginals - one_hot, len(sequences.spellings)
        )
        successor_indices = np.setdiff1d(
            np.arange(1, len(labels)), np.cumsum(sequences.lengths)
        )
        return {
            "spelling": segment_sum(
                feature_ids, errors.take(spelling_ids, axis=0), 1 << FEATURE_BITS
            ),
            "lexicon": lexicon_features.T @ errors,
            "transitions": expected_transitions
            - one_hot[successor_indices - 1].T @ one_hot[successor_indices],
        }

    def _features(
        self, spellings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lexicon_indices = (
            pc.index_in(spellings, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return *_extract_char_features(spellings), self.listed_in[lexicon_indices]

    def _infer(
        self,
        sequences: WordSequences,
        spelling_ids: np.ndarray,
        feature_ids: np.ndarray,
        lexicon_features: np.ndarray,
    ) -> tuple:
        scores = lexicon_features @ self.weights["lexicon"]
        for language, weights in enumerate(self.weights["spelling"].T):
            scores[:, language] += np.bincount(
                spelling_ids, weights.take(feature_ids), len(scores)
            )
        return forward_backward(
            scores.take(sequences.words, axis=0),
            self.weights["transitions"],
            sequences.lengths,
        )
