"""Load tokenizer files and encode texts as token ids on executors.

Some BPE tokenizers, such as ``word_bpe_49k.json``, lowercase the text, drop whitespace and add an
end-of-word suffix. They encode each word independently of its context, so each distinct word is
encoded once per task and cached. All other tokenizers encode whole texts.
"""

import json
import os
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stumpline.llm.batches import BatchFunction, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The normalisers and pre-tokenizer pattern that an end-of-word tokenizer file must declare.
_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Below U+0130, NFC is a no-op and lowercasing preserves length in every Unicode version.
_PLAIN_WORD_PATTERN = r"[\x21-\x7E\xA1-į]+"
_WORD_CACHE_SIZE = 600_000


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``.

    The definition is shipped with the tasks, so executors don't need the file. Only end-of-word
    and byte-level BPE tokenizers are supported; others raise an error.
    """
    file = _resolve_tokenizer_path(path)
    if file.suffix == ".json":
        definition = file.read_text("utf-8")
        if is_word_end_tokenizer(definition) or _is_byte_level_tokenizer(definition):
            return definition
    raise ValueError(f"{file} is neither a byte-level tokenizer nor one with word ends")


def load_encoder(path: str | None = None) -> Callable[[], BatchFunction]:
    """Load an encoder factory from a Hugging Face ``.json`` or SentencePiece ``.model`` file.

    Each task calls the factory once to get a function that encodes texts as little-endian uint32
    token ids. No special tokens are added, and truncation and padding are disabled.
    """
    file = _resolve_tokenizer_path(path)
    if file.suffix == ".model":
        return partial(_sentencepiece_encoder, file.read_bytes())
    if file.suffix != ".json":
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
    definition = file.read_text("utf-8")
    if is_word_end_tokenizer(definition):
        return lambda: WordTokenizer(definition).encoder().joined
    return partial(_whole_text_encoder, definition)


class WordCache(dict):
    """Memoises a per-word function, clearing the cache when it is full."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        result = self[word] = self.function(word)
        return result

    def joined(self, texts: pa.Array) -> pa.Array:
        """Concatenate the per-word results for each text."""
        words = Words.of(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        return words.joined(
            pa.array(map(self.__getitem__, distinct_words), pa.binary())
        )


class WordTokenizer:
    """Exposes the individual steps that a tokenizer applies to a single word."""

    def __init__(self, definition: str):
        self.library = _build_tokenizer(definition)
        added_tokens = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        self.special_strings = sorted(added_tokens, key=len, reverse=True)
        self._merge = self.library.model.tokenize
        self._split = regex.compile(_PRETOKENIZER_PATTERN).findall
        self._is_plain = regex.compile(_PLAIN_WORD_PATTERN).fullmatch
        # The vocabulary maps non-printable bytes to characters starting at U+0100.
        non_printable = [
            byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0
        ] + [0xAD]
        self._stand_ins = {
            byte: 0x100 + index for index, byte in enumerate(non_printable)
        }
        self.alphabet = "".join(map(chr, range(256))).translate(self._stand_ins)

    def plain_pieces(self, word: str) -> list[str] | None:
        """Lowercase and pre-tokenize a word, or return None if it needs other preprocessing."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if not self._is_plain(word) or any(
            map(word.__contains__, self.special_strings)
        ):
            return None
        return self._split(word.lower())

    def spelling(self, piece: str) -> str:
        """Convert a piece to the vocabulary's byte-level alphabet, one character per byte."""
        if piece.isascii() and piece.isalnum():
            return piece
        return piece.encode().decode("latin-1").translate(self._stand_ins)

    def encoder(self) -> WordCache:
        """Return a cached encoder that maps words to little-endian uint32 token ids."""

        def encode(word: str) -> bytes:
            pieces = self.plain_pieces(word)
            if pieces is None:
                ids = self.library.encode(word, add_special_tokens=False).ids
            elif pieces == [word]:
                ids = [token.id for token in self._merge(self.spelling(word))]
            else:
                return b"".join([cache[piece] for piece in pieces])
            return _ids_to_bytes(ids)

        cache = WordCache(encode)
        return cache


def _resolve_tokenizer_path(path: str | None) -> Path:
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def is_word_end_tokenizer(definition: str) -> bool:
    """Check whether a tokenizer lowercases, drops whitespace and uses an end-of-word suffix."""
    config = json.loads(definition)
    normalisers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [step["type"] for step in normalisers] == _NORMALISERS
        and [step.get("pattern") for step in pre_tokenizers]
        == [{"Regex": _PRETOKENIZER_PATTERN}, None]
        and bool(config["model"].get("end_of_word_suffix"))
    )


def _is_byte_level_tokenizer(definition: str) -> bool:
    """Check for byte-level BPE with the standard pre-tokenizer and no other text processing."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"], pre_tokenizer.get("type"), model.get("type"))
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
        and not any(regex.search(r"\s", t["content"]) for t in added_tokens)
    )


def _build_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _whole_text_encoder(definition: str) -> BatchFunction:
    tokenizer = _build_tokenizer(definition)
    return _make_batch_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _sentencepiece_encoder(model: bytes) -> BatchFunction:
    return _make_batch_encoder(SentencePieceProcessor(model_proto=model).encode)


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> BatchFunction:
    return lambda texts: pa.array(
        map(_ids_to_bytes, map(encode, texts.to_pylist())), pa.binary()
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
