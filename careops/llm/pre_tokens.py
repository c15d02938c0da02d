"""Pre-tokenization: splitting text into the spans (pre-tokens) that a tokenizer encodes independently of each other.

Tokenizer libraries take microseconds per pre-token. Byte-level and SentencePiece models have fixed rules, so their
boundaries are found with vectorized array operations instead, and the pre-tokens are zero-copy views of the text bytes.
"""

import re
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The English contraction suffixes that byte-level tokenizers keep together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Synthetic text whose whitespace is chosen to detect tokenizers that depend on context across word boundaries.
_PROBE_TEXT = (
    "  It's 12,5 km of the  road,\n\n to Zürich . \t«Мир труд» 你好 in the end.  "
)


class TextSpans(NamedTuple):
    """Ordered substrings of a batch of texts, with the index of each one's source text in ``owners``."""

    strings: pa.Array
    owners: np.ndarray


class _TextBuffer:
    """The concatenated UTF-8 ``data`` of a batch of texts, with their offsets in ``borders``. Nulls count as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.string()).fill_null("")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        self.borders = offsets - offsets[0]

    def cut_at(self, offsets: np.ndarray) -> TextSpans:
        """Split at the given byte offsets, which must be ascending and include every text boundary."""
        strings = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets.astype(np.int32), self.data))
        )
        span_counts = np.diff(offsets.searchsorted(self.borders))
        return TextSpans(strings, np.repeat(np.arange(len(span_counts)), span_counts))

    def cut_before_spaces(self, can_split_after: np.ndarray) -> TextSpans:
        """Split at text boundaries and before each space whose preceding byte is set in the ``can_split_after`` mask."""
        is_start = np.zeros(len(self.data) + 1, bool)
        is_start[1:-1] = (self.data[1:] == 0x20) & can_split_after[:-1]
        is_start[self.borders] = True
        return self.cut_at(np.flatnonzero(is_start))


class Vocabulary(ABC):
    """A loaded tokenizer that exposes pre-tokenization and subword encoding as separate steps."""

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> TextSpans:
        """Split the texts into pre-tokens. A special token that appears literally in a text is a single pre-token."""

    @abstractmethod
    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""

    @abstractmethod
    def length(self, text: str) -> int:
        """Return the number of tokens when the library encodes the whole text."""


class _JsonVocabulary(Vocabulary):
    """Generic adapter for ``tokenizers`` models. Calls the library to pre-tokenize each distinct word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized or " " in t.content
            for t in added_tokens
        ):
            raise ValueError(
                "Added tokens that depend on the text around them cannot be counted by pre-token"
            )
        self._specials = {token.content for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def pre_tokens(self, texts: pa.Array) -> TextSpans:
        buffer = _TextBuffer(texts)
        words, text_indices = buffer.cut_before_spaces(
            (buffer.data > 0x20) & (buffer.data < 0x7F)
        )
        dict_encoded = words.dictionary_encode()
        word_splits = pa.array(
            map(self._split, dict_encoded.dictionary.to_pylist()), pa.list_(pa.string())
        )
        word_splits = word_splits.take(dict_encoded.indices)
        return TextSpans(
            word_splits.flatten(),
            text_indices[pc.list_parent_indices(word_splits).to_numpy()],
        )

    def pieces(self, pre_token: str) -> int:
        return (
            1
            if pre_token in self._specials
            else len(self._model.tokenize(self._spelled(pre_token)))
        )

    def length(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _spelled(self, pre_token: str) -> str:
        return pre_token

    def _split(self, word: str) -> list[str]:
        segments = self._special.split(word)
        pre_tokens = segments[1::2]
        for segment in filter(None, segments[::2]):
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            pre_tokens += (
                [text for text, _ in self._splitter.pre_tokenize_str(normalized)]
                if self._splitter
                else [normalized]
            )
        return pre_tokens


class _ByteLevelVocabulary(_JsonVocabulary):
    """A pre-token is a contraction, a whitespace run, or a run of one other character class with an optional leading space.

    Each character's class is looked up through the library on first use, so results follow its Unicode version.
    """

    _UNKNOWN, _BLANK, _EXAMPLES = 0, 1, {2: "a", 3: "1", 4: "!"}

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._kinds = np.full(0x110000, self._UNKNOWN, np.uint8)
        # The vocabulary maps unprintable bytes to consecutive code points starting at U+0100.
        unprintable = (
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        )
        self._alphabet = {byte: 0x100 + index for index, byte in enumerate(unprintable)}

    def pre_tokens(self, texts: pa.Array) -> TextSpans:
        buffer = _TextBuffer(texts)
        text = str(buffer.data, "utf-8")
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(buffer.data & 0xC0 != 0x80, True))
        text_boundaries = byte_offsets.searchsorted(buffer.borders).tolist()
        special_spans = [
            match.span()
            for bounds in pairwise(text_boundaries)
            for match in self._special.finditer(text, *bounds)
        ]
        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[
            [
                *text_boundaries,
                *(position for span in special_spans for position in span),
            ]
        ] = True

        char_classes = self._kinds_of(code_points)
        is_start = is_hard_boundary.copy()
        is_last_whitespace = (
            (char_classes[:-1] == self._BLANK)
            & (char_classes[1:] != self._BLANK)
            & ~is_hard_boundary[1:-1]
        )
        is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
            is_last_whitespace & (code_points[:-1] == 0x20)
        )
        is_start[:-2] |= is_last_whitespace
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            ends = apostrophes + 1
            for letter in suffix:
                ends = (
                    ends[
                        ~is_hard_boundary[ends]
                        & (code_points.take(ends, mode="clip") == ord(letter))
                    ]
                    + 1
                )
            is_start[ends - len(suffix)], is_start[ends] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return buffer.cut_at(byte_offsets[is_start])

    def _spelled(self, pre_token: str) -> str:
        return pre_token.encode().decode("latin-1").translate(self._alphabet)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        uncached = np.unique(code_points[char_classes == self._UNKNOWN]).tolist()
        for code_point in uncached:
            matching_classes = (
                char_class
                for char_class, example in self._EXAMPLES.items()
                if len(self._split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, self._BLANK)
        return self._kinds.take(code_points) if uncached else char_classes


class _SentencePieceVocabulary(Vocabulary):
    """A pre-token is a word with its leading spaces.

    Most models prepend a space to their input. For those, each pre-token is encoded after a dummy letter so that it
    does not get a second space.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._lead = (
            "a" if model.id_to_piece(model.encode("a")[0]).startswith("\u2581") else ""
        )
        self._lead_pieces = self.length(self._lead)

    def pre_tokens(self, texts: pa.Array) -> TextSpans:
        if self._lead:
            texts = texts.cast(pa.string())
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        buffer = _TextBuffer(texts)
        # U+2581, the SentencePiece whitespace symbol, ends in the byte 0x81.
        return buffer.cut_before_spaces((buffer.data != 0x20) & (buffer.data != 0x81))

    def pieces(self, pre_token: str) -> int:
        return self.length(self._lead + pre_token) - self._lead_pieces

    def length(self, text: str) -> int:
        return len(self._model.encode(text))


class PreTokenCounts(NamedTuple):
    """Sparse pre-token counts per text: text ``owners[i]`` has ``counts[i]`` occurrences of pre-token ``indices[i]``."""

    pre_tokens: pa.Array
    owners: np.ndarray
    indices: np.ndarray
    counts: np.ndarray


def count_pre_tokens(texts: pa.Array, vocabulary: Vocabulary) -> PreTokenCounts:
    """Count the pre-tokens of each text."""
    strings, text_indices = vocabulary.pre_tokens(texts)
    dict_encoded = strings.dictionary_encode()
    packed_keys, counts = np.unique(
        text_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
    )
    return PreTokenCounts(
        dict_encoded.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
    )


class TokenizerFile(NamedTuple):
    """The contents of a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a tokenizer file, raising ``ValueError`` if the probe text shows that its tokens span words."""
        file = cls(Path(path).suffix, Path(path).read_bytes())
        vocabulary = file.load()
        pre_tokens = vocabulary.pre_tokens(pa.array([_PROBE_TEXT])).strings.to_pylist()
        if sum(map(vocabulary.pieces, pre_tokens)) != vocabulary.length(_PROBE_TEXT):
            raise ValueError(
                f"The tokens of {path} depend on neighbouring words and cannot be counted by pre-token"
            )
        return file

    def load(self) -> Vocabulary:
        """Deserialize the tokenizer for use in the current process."""
        if self.suffix == ".model":
            return _SentencePieceVocabulary(
                SentencePieceProcessor(model_proto=self.content)
            )
        if self.suffix != ".json":
            raise ValueError(
                f"A tokenizer file ends in .json or .model, not in {self.suffix!r}"
            )
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        return (
            _ByteLevelVocabulary(tokenizer)
            if is_plain_byte_level and not tokenizer.normalizer
            else _JsonVocabulary(tokenizer)
        )
