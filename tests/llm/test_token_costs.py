"""Tests for token counting on texts with few repeated words."""

from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stumpline.llm import lockstep
from stumpline.llm.prefix_tokens import MergeTable, load_prefix_counter
from stumpline.llm.tokenizer import read_tokenizer

# Syllables for building synthetic test words.
SYLLABLES = ("Th", "ing", "eau", "é", "ß", "Ж", "漢", "7", "?!", "🙂")


@pytest.fixture(scope="module")
def assert_counts():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    counter = load_prefix_counter()()

    def count_tokens(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    def assert_matches_tokenizer(texts):
        expected = [
            [count_tokens(text[: end + 1]) for end in range(len(text))]
            for text in texts
        ]
        assert counter(pa.array(texts)).to_pylist() == expected

    return assert_matches_tokenizer


def test_unseen_words_use_vectorized_counting(assert_counts):
    with mock.patch.object(MergeTable, "prefix_counts", side_effect=AssertionError):
        assert_counts([f"{a}{b}{c} {c}{a}" for a, b, c in product(SYLLABLES, repeat=3)])


def test_counts_stay_aligned_with_long_and_irregular_words(assert_counts):
    words = [
        "ha" * 50,
        "ha" * 50 + "h",
        "we'll",
        "İz",
        "a<|endoftext|>b",
        "no\xa0break",
    ]
    assert_counts([*words, "", " \n", *(f"Before, {word} after2" for word in words)])
    assert_counts(words[1:])
    assert_counts(["", " "])


def test_long_words_bypass_vectorized_counting():
    counter = load_prefix_counter()()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    text = "ab " + "ha" * 5000
    table_cls = lockstep.VectorizedMergeTable
    with mock.patch.object(
        table_cls, "steps", autospec=True, side_effect=table_cls.steps
    ) as spy:
        [counts] = counter(pa.array([text])).to_pylist()
    assert [bytes(call.args[1]) for call in spy.call_args_list] == [b"ab"]
    assert counts[-1] == len(tokenizer.encode(text, add_special_tokens=False))


def test_raises_on_out_of_vocabulary_byte():
    table = lockstep.VectorizedMergeTable(
        {"a": ("a", "a</w>")}, "ab", lambda prev, token: True
    )
    with pytest.raises(ValueError, match="no token"):
        table.steps(np.array([0, 1], np.uint8), np.array([0, 2]))


def test_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr(lockstep, "_SLOT_BITS", 3)
    cache = lockstep.ArrayCache(lambda key: 3 * key)
    for keys in np.random.default_rng(1).integers(0, 40, (20, 30)):
        assert cache(keys).tolist() == (3 * keys).tolist()
