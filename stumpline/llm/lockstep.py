"""Vectorized form of the ``prefix_tokens`` recurrence, advancing many pieces one byte per step.

New words keep appearing throughout a corpus, so a per-word cache isn't enough to make counting
cheap. Adjacent token pairs repeat far more often, and only uncached pairs need a Python call.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np

_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INNER, _FINAL = 0, 1
_NO_TOKEN = 0


class ArrayCache:
    """A fixed-size, direct-mapped cache that applies a function to arrays of non-negative integers."""

    def __init__(self, function: Callable[[int], int]):
        self.function = function
        self.keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self.results = np.zeros(1 << _SLOT_BITS, np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the result for each 64-bit key. A cache miss evicts the entry in the same slot."""
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        results = self.results[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.fromiter(
                map(self.function, new_keys.tolist()), np.int32
            )[inverse]
            self.keys[slots[misses]] = keys[misses]
            inserted = misses[self.keys[slots[misses]] == keys[misses]]
            self.results[slots[inserted]] = results[inserted]
        return results


class VectorizedMergeTable:
    """Counts the tokens in every prefix of a batch of pieces.

    ``surface_forms`` maps each surface form to its word-internal and word-final tokens, and
    ``alphabet`` maps each byte to its character. As in Aho-Corasick matching, a piece's *state* is
    the longest suffix of the input read so far that is also a prefix of a surface form.
    """

    def __init__(
        self,
        surface_forms: Mapping[str, Sequence[str | None]],
        alphabet: str,
        can_follow: Callable[[str | None, str], bool],
    ):
        prefixes = sorted(
            {form[:end] for form in surface_forms for end in range(len(form) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # A token's id is twice the state of its surface form, plus one if it is word-final.
        tokens = [
            token
            for prefix in prefixes
            for token in surface_forms.get(prefix, (None, None))
        ]

        def find_state(text: str) -> int:
            while text not in states:
                text = text[1:]
            return states[text]

        self._advance = ArrayCache(
            lambda key: find_state(prefixes[key >> 8] + alphabet[key & 0xFF])
        )
        self._fits = ArrayCache(
            lambda key: can_follow(tokens[key >> 32], tokens[key & 0xFFFFFFFF])
        )
        self._sizes = np.repeat(list(map(len, prefixes)), 2)

        # For each id, find the longest token that is a suffix of its text, and the next shorter one.
        failure_links = np.add.outer(
            [2 * find_state(p[1:]) for p in prefixes], [_INNER, _FINAL]
        ).ravel()
        self._longest = np.array(
            [i if token else _NO_TOKEN for i, token in enumerate(tokens)]
        )
        for _ in prefixes[-1]:
            is_missing = self._longest == _NO_TOKEN
            self._longest[is_missing] = self._longest[failure_links[is_missing]]
        self._shorter = self._longest[failure_links]

    def steps(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count delta at each byte of the concatenated, non-empty pieces."""
        # Each piece gets one slot for its empty prefix, followed by one per byte.
        padded = np.insert(data, offsets[:-1], 0)
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        last_tokens = np.full(len(padded), _NO_TOKEN, np.int64)
        inner_counts, final_counts = np.zeros((2, len(padded)), np.int32)
        positions = starts + 1
        stops = starts + np.diff(offsets)
        states = np.zeros_like(starts)
        while len(positions):
            states = self._advance(states << 8 | padded[positions]).astype(np.int64)
            inner_tokens = self._last_tokens(
                2 * states + _INNER, positions, last_tokens
            )
            final_tokens = self._last_tokens(
                2 * states + _FINAL, positions, last_tokens
            )
            last_tokens[positions] = inner_tokens
            inner_counts[positions] = (
                inner_counts[positions - self._sizes[inner_tokens]] + 1
            )
            final_counts[positions] = (
                inner_counts[positions - self._sizes[final_tokens]] + 1
            )
            is_active = positions < stops
            positions = positions[is_active] + 1
            stops = stops[is_active]
            states = states[is_active]
        return np.delete(final_counts - np.roll(final_counts, 1), starts)

    def _last_tokens(
        self, token_ids: np.ndarray, positions: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Find the unique token ending at each position that can follow the preceding token."""
        matches = self._longest[token_ids]
        unresolved = np.arange(len(positions))
        while len(unresolved):
            candidates = matches[unresolved]
            if (candidates == _NO_TOKEN).any():
                raise ValueError(
                    "The text has a byte for which the tokenizer has no token"
                )
            prev_tokens = last_tokens[positions[unresolved] - self._sizes[candidates]]
            unresolved = unresolved[self._fits(prev_tokens << 32 | candidates) == 0]
            matches[unresolved] = self._shorter[matches[unresolved]]
        return matches
