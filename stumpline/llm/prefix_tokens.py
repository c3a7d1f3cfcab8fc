"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023). Of the tokens ending at a given
position, exactly one can therefore follow the last token of the preceding prefix, and the count at
that position is that prefix's count plus one. Counting all prefixes takes linear time.
"""

import json
import math
import unicodedata
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import accumulate, chain
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stumpline.llm.batches import Words, flatten_strings, sizes_to_offsets
from stumpline.llm.lockstep import ArrayCache, VectorizedMergeTable
from stumpline.llm.tokenizer import (
    WordCache,
    WordTokenizer,
    read_tokenizer,
    is_word_end_tokenizer,
)

_PAIR_CACHE_SIZE = 1 << 18
# When truncated to two characters, these pieces split into an apostrophe and a letter.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_SPACES = regex.compile(r"\p{White_Space}*")
_SPACED_WORD = regex.compile(r"\p{White_Space}*\P{White_Space}*")

# The vectorized path runs one iteration per byte of the longest piece, so pieces with more
# characters than this are counted individually.
_MAX_VECTORIZED_CHARS = 100
# Characters that may start a contraction, or compose or reorder with the previous one under NFC.
_NEEDS_CONTEXT = regex.compile(r"['\P{NFC_QC=Y}\P{ccc=0}\p{Cn}]")
_IRREGULAR, _LETTER, _DIGIT, _SIGN = range(4)
# A character's class is inferred from how it is pre-tokenized between a letter and a symbol.
_CHAR_CLASS_BY_OFFSETS = {
    ((0, 2), (2, 3)): _LETTER,
    ((0, 1), (1, 2), (2, 3)): _DIGIT,
    ((0, 1), (1, 3)): _SIGN,
}


class MergeTable:
    """Counts the tokens in every prefix of a pre-tokenized piece using a BPE model's merges."""

    def __init__(self, model: dict):
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.origins = {a + b: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        if len(self.origins) < len(merges):
            raise ValueError("Every token must come from a single merge")
        self.can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._can_follow)

        # Map each token's text to its length, word-internal token and word-final token.
        suffix = model["end_of_word_suffix"] or ""
        tokens = {token: token for token in model["vocab"]}
        texts = {token.removesuffix(suffix) for token in tokens}
        self.entries = {
            t: (len(t), tokens.get(t), tokens.get(t + suffix)) for t in texts
        }
        self.spellings = ahocorasick.Automaton()
        for text, entry in self.entries.items():
            self.spellings.add_word(text, entry)
        self.spellings.make_automaton()

    def prefix_counts(self, byte_text: str) -> list[int]:
        """Return the token count of each byte prefix, from length 0, encoded as a whole word."""
        last_tokens = [None]
        inner_counts = [0]
        counts = [0]
        can_follow = self.can_follow
        inner_end = final_end = -1
        for end, (size, inner_token, final_token) in self.spellings.iter(byte_text):
            start = end + 1 - size
            if (
                inner_end < end
                and inner_token
                and can_follow(last_tokens[start], inner_token)
            ):
                inner_end = end
                last_tokens.append(inner_token)
                inner_counts.append(inner_counts[start] + 1)
            if (
                final_end < end
                and final_token
                and can_follow(last_tokens[start], final_token)
            ):
                final_end = end
                counts.append(inner_counts[start] + 1)
        return counts

    def _can_follow(self, previous: str | None, token: str) -> bool:
        return (
            not previous or self._stay_apart(previous, token)
        ) and self._is_reachable(token)

    def _is_reachable(self, token: str) -> bool:
        """Return whether the token's bytes encode to it; an earlier merge may prevent this."""
        if token not in self.origins:
            return True
        rank, left, right = self.origins[token]
        parts_reachable = self.can_follow(None, left) and self.can_follow(None, right)
        return parts_reachable and self._stay_apart(left, right, rank)

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the tokens' boundary.

        Both tokens' merges are undone in reverse order. At each step, the boundary pair must not
        take priority over the merge just undone. Merges of equal rank apply from left to right.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self.origins.get(right, (-1, None, None))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_prefix:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class PrefixCounter(ABC):
    """Extends :class:`MergeTable` from pieces to whole texts.

    Each word is cached as its deltas (``steps``): the change in token count at each character.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = WordTokenizer(tokenizer_json)
        self.merges = MergeTable(json.loads(tokenizer_json)["model"])
        self.steps = WordCache(self._word_steps)
        special_pattern = (
            "|".join(map(regex.escape, self.tokenizer.special_strings)) or "(?!)"
        )
        self._split_at_specials = regex.compile(f"({special_pattern})").split

    @abstractmethod
    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of the first 1, 2, 3, ... characters of each text."""

    @abstractmethod
    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Return prefix counts, plus ``base_count``, for a word segment without special tokens."""

    def _word_steps(self, word: str) -> bytes:
        """Return a word's deltas. A special token counts as ordinary text until it is complete."""
        *parts, remainder = self._split_at_specials(word)
        counts = [0]
        for segment, special in zip(parts[::2], parts[1::2], strict=True):
            counts += self._ordinary_counts(segment + special[:-1], counts[-1])
            counts.append(counts[-len(special)] + 1)
        return _delta_encode(counts[1:] + self._ordinary_counts(remainder, counts[-1]))

    def _counts_by_piece(self, text: str, base_count: int) -> list[int]:
        """Return ``base_count``, then the running count after each character of normalised text."""
        counts = [base_count]
        for _, (start, end) in self.tokenizer.library.pre_tokenizer.pre_tokenize_str(
            text
        ):
            running_total = counts[-1]
            counts += [running_total] * (start + 1 - len(counts))
            counts += [
                running_total + count for count in self._piece_counts(text[start:end])
            ]
        return counts + [counts[-1]] * (len(text) + 1 - len(counts))

    def _piece_counts(self, piece: str) -> list[int]:
        counts_by_byte = self.merges.prefix_counts(self.tokenizer.spelling(piece))
        if piece in _LONG_CONTRACTIONS:
            counts_by_byte[2] = 2
        if piece.isascii():
            return counts_by_byte[1:]
        return [
            counts_by_byte[end] for end in accumulate(map(len, map(str.encode, piece)))
        ]


class WordEndCounter(PrefixCounter):
    """Prefix counter for tokenizers that lowercase, drop whitespace and mark word endings."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._normalised = lru_cache(1 << 16)(
            self.tokenizer.library.normalizer.normalize_str
        )
        self._characters = ArrayCache(self._form_and_kind)
        self._lockstep = VectorizedMergeTable(
            {text: tokens for text, (_, *tokens) in self.merges.entries.items()},
            self.tokenizer.alphabet,
            self.merges.can_follow,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Compute prefix counts from each word's deltas. Whitespace has a delta of zero."""
        data, _ = flatten_strings(texts)
        lead_bytes = data[(data & 0xC0) != 0x80]
        in_word = (lead_bytes != 0x20) & ((lead_bytes < 0x09) | (lead_bytes > 0x0D))
        deltas = np.zeros(len(lead_bytes), np.int32)
        words = Words.of(texts)
        deltas[in_word] = (
            self._steps_of_words(words.vocabulary).take(words.ids).flatten().to_numpy()
        )
        return _cumulative_counts(texts, deltas)

    def _steps_of_words(self, words: pa.Array) -> pa.Array:
        """Return each word's deltas, vectorized for words that split by character class alone."""
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        code_points = np.frombuffer(
            str(flatten_strings(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        char_info = self._characters(code_points.astype(np.int64))
        normalised = char_info >> 2
        char_classes = char_info & 3
        is_start = (char_classes != np.roll(char_classes, 1)) | (char_classes == _DIGIT)
        is_start[offsets[:-1]] = True

        sizes = np.diff(np.flatnonzero(is_start), append=len(is_start))
        is_unsupported = (char_classes == _IRREGULAR) | np.repeat(
            sizes > _MAX_VECTORIZED_CHARS, sizes
        )
        needs_fallback = np.logical_or.reduceat(is_unsupported, offsets[:-1])
        for special in self.tokenizer.special_strings:
            needs_fallback |= pc.match_substring(words, special).to_numpy(
                zero_copy_only=False
            )

        deltas = np.empty(len(code_points), np.int32)
        in_fallback = np.repeat(needs_fallback, lengths)
        fallback_deltas = map(
            self.steps.__getitem__, words.filter(needs_fallback).to_pylist()
        )
        deltas[in_fallback] = np.frombuffer(b"".join(fallback_deltas), np.int32)
        deltas[~in_fallback] = self._steps_of_pieces(
            normalised[~in_fallback], is_start[~in_fallback]
        )
        return pa.ListArray.from_arrays(offsets, deltas)

    def _steps_of_pieces(
        self, code_points: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return deltas for normalised code points. ``is_start`` marks the start of each piece."""
        data = np.frombuffer(
            str(code_points.astype("<u4"), "utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(_character_starts(data)[is_start], len(data))
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, *buffers
        ).dictionary_encode()

        data, byte_offsets = flatten_strings(pieces.dictionary)
        deltas_by_byte = self._lockstep.steps(data, byte_offsets)
        deltas = np.add.reduceat(
            deltas_by_byte, _character_starts(data), dtype=np.int32
        )
        offsets = sizes_to_offsets(pc.utf8_length(pieces.dictionary).to_numpy())
        return (
            pa.ListArray.from_arrays(offsets, deltas)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )

    def _form_and_kind(self, code_point: int) -> int:
        """Pack a normalised code point with its character class in the two low bits."""
        normalised = self._normalised(chr(code_point))
        if len(normalised) != 1 or _NEEDS_CONTEXT.match(chr(code_point)):
            return _IRREGULAR
        pieces = self.tokenizer.library.pre_tokenizer.pre_tokenize_str(
            f"a{normalised}!"
        )
        return ord(normalised) << 2 | _CHAR_CLASS_BY_OFFSETS.get(
            tuple(span for _, span in pieces), _IRREGULAR
        )

    def _word_steps(self, word: str) -> bytes:
        pieces = self.tokenizer.plain_pieces(word)
        if pieces is None:
            return super()._word_steps(word)
        if pieces == [word]:
            return _delta_encode(self._piece_counts(word))
        return b"".join([self.steps[piece] for piece in pieces])

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Map prefix counts back to the original text, as normalisation may change its length."""
        units = (
            text
            if unicodedata.is_normalized("NFC", text)
            else regex.findall(r"\X", text)
        )
        normalised = list(map(self._normalised, units))
        counts = self._counts_by_piece("".join(normalised), base_count)
        ends = accumulate(map(len, normalised))
        return [
            counts[end] for unit, end in zip(units, ends, strict=True) for _ in unit
        ]


class ByteLevelCounter(PrefixCounter):
    """Prefix counter for tokenizers that preserve every byte. Words include leading whitespace."""

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Compute prefix counts from the concatenated word deltas, which cover every character."""
        words = chain.from_iterable(map(_SPACED_WORD.findall, texts.to_pylist()))
        deltas = b"".join(map(self.steps.__getitem__, words))
        return _cumulative_counts(texts, np.frombuffer(deltas, np.int32))

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Return prefix counts, handling leading whitespace separately.

        A whitespace run is a single piece until a following word splits off its last character.
        """
        whitespace = _SPACES.match(text)[0]
        whitespace_counts = [
            base_count + count for count in self._piece_counts(whitespace)
        ]
        return (
            whitespace_counts
            + self._counts_by_piece(text, base_count)[len(whitespace) + 1 :]
        )


def load_prefix_counter(path: str | None = None) -> Callable[[], PrefixCounter]:
    """Read a tokenizer file and return a factory for its counter, to be called once per task."""
    tokenizer_json = read_tokenizer(path)
    return partial(
        WordEndCounter if is_word_end_tokenizer(tokenizer_json) else ByteLevelCounter,
        tokenizer_json,
    )


def _delta_encode(counts: list[int]) -> bytes:
    return array("i", map(sub, counts, chain([0], counts))).tobytes()


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _cumulative_counts(texts: pa.Array, deltas: np.ndarray) -> pa.Array:
    """Return the cumulative sum of the per-character deltas within each text."""
    lengths = pc.utf8_length(texts).to_numpy()
    cumulative = np.zeros(len(deltas) + 1, np.int32)
    offsets = sizes_to_offsets(lengths)
    np.cumsum(deltas, out=cumulative[1:])
    counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], lengths)
    return pa.ListArray.from_arrays(offsets, counts)
