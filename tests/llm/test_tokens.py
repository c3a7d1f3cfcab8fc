"""Tests for token counting and sequence packing, validated against the reference tokenizer library."""

import json
import os
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stumpline.llm import queries
from stumpline.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from stumpline.llm.prefix_tokens import load_prefix_counter
from stumpline.llm.token_counts import (
    budget_report,
    truncate_to_budget,
    with_prefix_tokens,
)
from stumpline.llm.tokenizer import WordTokenizer, read_tokenizer
from stumpline.sources.datasets import read_table_all_columns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    make_corpus_from_texts,
)
from tests.support import row_multiset, get_executed_plan, values

OTHER_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
COMPOSED = [
    *"aaeelrstv'' \n.!12İΣßé漢🙂 　\x00\x1c",
    "<|endoftext|>",
    "<|",
    "ing",
    "the",
]
DECOMPOSED = [*COMPOSED, *"̸̣́각Åक़‍<"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter():
    return load_prefix_counter()()


@pytest.fixture(scope="module")
def byte_level_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def assert_byte_level_counts(byte_level_file):
    tokenizer = Tokenizer.from_file(byte_level_file)
    counter = load_prefix_counter(byte_level_file)()

    def assert_counts(texts):
        expected = [
            [len(tokenizer.encode(t[: end + 1])) for end in range(len(t))]
            for t in texts
        ]
        assert counter(pa.array(texts)).to_pylist() == expected

    return assert_counts


@pytest.fixture(scope="module")
def encoder():
    return WordTokenizer(read_tokenizer()).encoder()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def text_lists_strategy(fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=25).map("".join), min_size=1
    )


@settings(deadline=None, max_examples=200)
@given(texts=text_lists_strategy(COMPOSED))
def test_prefix_counts_match_reference_tokenizer(encode, counter, texts):
    expected = [
        [len(encode(text[: end + 1])) for end in range(len(text))] for text in texts
    ]
    assert counter(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=200)
@given(texts=text_lists_strategy(DECOMPOSED))
def test_full_text_encoding_matches_reference_tokenizer(
    encode, counter, encoder, texts
):
    totals = [
        counts[-1] if counts else 0 for counts in counter(pa.array(texts)).to_pylist()
    ]
    assert totals == [len(encode(text)) for text in texts]
    assert encoder.joined(pa.array(texts)).to_pylist() == [
        pack_token_ids(encode(text)) for text in texts
    ]


def test_tokenizes_common_characters_and_long_repeats(encode, counter, encoder):
    texts = [
        f"a{c}b {c}{c}! 1{c}'s"
        for c in map(chr, [*range(0x600), *range(0x2000, 0x2200)])
    ]
    texts += [
        unit * count for unit in ("a", "ha", ".", "!?", "🙂") for count in range(1, 80)
    ]
    assert [c[-1] for c in counter(pa.array(texts)).to_pylist()] == [
        len(encode(t)) for t in texts
    ]
    assert encoder.joined(pa.array(texts)).to_pylist() == [
        pack_token_ids(encode(text)) for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    texts=text_lists_strategy([*DECOMPOSED, "  ", "\n\n", "\t", "\x85", "'re", "'ll"])
)
def test_byte_level_prefix_counts_match_reference_tokenizer(
    assert_byte_level_counts, texts
):
    assert_byte_level_counts(texts)


def test_byte_level_counts_for_common_characters_and_long_repeats(
    assert_byte_level_counts,
):
    characters = map(
        chr, [*range(0x300), *range(0x2000, 0x2070), 0x1680, 0x180E, 0xFEFF]
    )
    assert_byte_level_counts([f"a{c}\n\n{c}{c}b {c}! 1{c}'ve" for c in characters])
    assert_byte_level_counts(
        [unit * 70 + "x" for unit in ("a", "ha", "-", " ", "\n", "🙂")]
    )


def test_truncates_text_with_byte_level_tokenizer(spark, byte_level_file):
    tokenizer = Tokenizer.from_file(byte_level_file)
    counts_df = with_prefix_tokens(
        make_corpus_from_texts(spark, EDGE_CASE_TEXTS), byte_level_file
    )
    full_df, truncated_df = (
        df.select("text", "n_tokens")
        for df in (counts_df, truncate_to_budget(counts_df, 5))
    )
    for text, n_tokens in full_df.union(truncated_df).collect():
        assert n_tokens == len(tokenizer.encode(text or ""))
    assert max(values(truncated_df, "n_tokens")) == (5,)


def test_prefix_counter_rejects_unsupported_tokenizers(byte_level_file, tmp_path):
    nfkc_config = {
        **json.loads(read_tokenizer(byte_level_file)),
        "normalizer": {"type": "NFKC"},
    }
    (tmp_path / "normalising.json").write_text(json.dumps(nfkc_config))
    sentencepiece_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    for path in (str(tmp_path / "normalising.json"), sentencepiece_path):
        with pytest.raises(ValueError, match="word ends"):
            load_prefix_counter(path)


def test_token_counts_of_sample_documents(spark, sample_dir, encode):
    documents = read_table_all_columns(spark, sample_dir, "documents").collect()
    counts = (
        (row.doc_id, len(row.text.encode()), len(encode(row.text))) for row in documents
    )
    expected = row_multiset(*((*row, row[-1] > 2048) for row in counts))
    assert values(queries.token_counts(spark, sample_dir)) == expected


def test_persisted_counts_support_truncation_and_budget_report(spark, encode, tmp_path):
    texts = [
        None,
        "",
        "it is internationalisation",
        generate_prose(1, 40),
        "a b c d e  ",
    ]
    with_prefix_tokens(make_corpus_from_texts(spark, texts)).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counted"))

    def find_longest_prefix_within_budget(text):
        return next(
            text[:n] for n in range(len(text), -1, -1) if len(encode(text[:n])) <= 3
        )

    truncated_texts = [
        text and find_longest_prefix_within_budget(text) for text in texts
    ]
    expected = [(text, len(encode(text))) for text in truncated_texts]
    assert values(truncate_to_budget(counts_df, 3), "text", "n_tokens") == row_multiset(
        *expected
    )
    assert "Python" not in get_executed_plan(truncate_to_budget(counts_df, 3))
    totals = sum(n_tokens for _, n_tokens in expected), sum(
        len(text or "") for text in truncated_texts
    )
    assert values(budget_report(counts_df, [0, 3])) == row_multiset(
        (0, 3, 0, 0), (3, 3, *totals)
    )


@given(st.lists(st.integers(1, 20)))
def test_packer_places_each_piece_in_best_fit_window(lengths):
    packer = BestFitPacker(20)
    tokens_by_window = Counter()
    for length in lengths:
        expected_offset = max(
            (used for used in tokens_by_window.values() if used + length <= 20),
            default=0,
        )
        window, offset = packer.place(length)
        assert offset == tokens_by_window[window] == expected_offset
        tokens_by_window[window] += length


def test_packed_sequences_round_trip_all_documents(spark, encode, monkeypatch):
    monkeypatch.setattr("stumpline.llm.batches.BATCH_BYTES", 2000)
    monkeypatch.setattr("stumpline.llm.packing.POOL_TOKENS", 2000)
    rng = random.Random(1)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [generate_prose(n, rng.randint(1, 90)) for n in range(200)]
        )
    )
    rows += [rows[-1], (None, "no id")]
    documents_df = make_corpus(spark, rows).selectExpr(
        "*", "'own' AS ids", "-1 AS start", "0 AS length"
    )
    pieces_df = pack_documents(documents_df, capacity=100, partition_rows=60)
    actual = Counter()
    for sequence in assemble_sequences(pieces_df, capacity=100, pad_id=7).collect():
        padding = 0 if sequence.length.bit_count() == 1 else 100 - sequence.length
        assert sequence.ids[4 * sequence.length :] == pack_token_ids([7] * padding)
        offset = 0
        for span in sequence.spans:
            assert span.offset == offset
            offset += span.length
            actual[
                span.doc_id,
                span.start,
                bytes(sequence.ids[4 * span.offset : 4 * offset]),
            ] += 1
    encoded = [(doc_id, [*encode(text), 2]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, pack_token_ids(ids[start : start + 100]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )


def test_packs_sample_documents_efficiently_without_shuffle(spark, sample_dir, encode):
    documents = collect_by_doc_id(
        read_table_all_columns(spark, sample_dir, "documents")
    )
    manifest_df = queries.packed_pieces(spark, sample_dir)
    pieces = manifest_df.collect()
    for piece in pieces:
        ids = [*encode(documents[piece.doc_id].text), 2]
        piece_bytes = pack_token_ids(ids[piece.start : piece.start + piece.length])
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece_bytes),
        )
    sequence_count = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * sequence_count
    assert "Exchange" not in get_executed_plan(manifest_df)


@pytest.mark.parametrize("name", OTHER_TOKENIZERS)
def test_packed_ids_match_reference_for_other_tokenizers(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1)]
    non_null_texts = [text or "" for text in texts]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(non_null_texts)
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in non_null_texts
        ]
    actual = [b""] * len(texts)
    for piece in sorted(
        pack_documents(
            make_corpus_from_texts(spark, texts), path, 64, end_id=9
        ).collect()
    ):
        actual[piece.doc_id] += piece.ids
    assert actual == [pack_token_ids([*ids, 9]) for ids in expected]


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 40, generate_prose(n, 1 + n % 5)) for n in range(100)]
    forward_df, reversed_df = (
        pack_documents(make_corpus(spark, data), capacity=50)
        for data in (rows, rows[::-1])
    )
    assert values(forward_df) == values(reversed_df)


def test_empty_corpus_produces_no_sequences(spark):
    assert assemble_sequences(pack_documents(make_corpus(spark, []))).collect() == []
