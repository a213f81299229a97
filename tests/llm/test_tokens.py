"""Tests for the tokenization automaton, grammar compression and the token store."""

from __future__ import annotations

import json
import random
from itertools import accumulate, pairwise, product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.automaton import TokenAutomaton
from riskloom.llm.bpe import BpeCodec, CompiledBpe
from riskloom.llm.grammar import MIN_PAIR_FREQUENCY, Grammar
from riskloom.llm.token_shards import TokenStore
from riskloom.llm.vocabulary import Vocabulary
from riskloom.operators.reshape import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_binary_array,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!<>|1aAé世😀\u0301\u0558",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " the",
        "2024",
        "...",
        "<|endoftext|>",
        "<|endof",
    ],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map(
    "".join
)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def compiled(tokenizer_file) -> CompiledBpe:
    return CompiledBpe(Vocabulary.parse(tokenizer_file.content.value))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"aabb", *range(256, len(tokens))], k=2)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)

    automaton = TokenAutomaton(Vocabulary(tokens, merges, {}))
    for word in (
        bytes(letters) for size in range(10) for letters in product(b"ab", repeat=size)
    ):
        symbols = word.decode()
        for left, right, merged in merges:
            symbols = symbols.replace(chr(left) + chr(right), chr(merged))
        assert automaton.encode(word) == list(map(ord, symbols))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1))
def test_encode_matches_reference_on_arbitrary_text(compiled, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(ids_of, compiled.encode(to_binary_array(texts)).to_pylist()))
        == expected
    )


def test_encode_matches_reference_on_random_token_sequences(compiled, library):
    ids = np.random.default_rng(0).permutation(library.get_vocab_size()).tolist()
    text = library.decode(ids, skip_special_tokens=False)
    texts = [text, text.replace(" ", "")]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(ids_of, compiled.encode(to_binary_array(texts)).to_pylist()))
        == expected
    )


def test_unseen_words_are_encoded_in_batches(compiled, library):
    # Random words, almost all of them unique.
    rng = random.Random(0)
    text = " ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(5000))
    original_encode = TokenAutomaton.encode
    with mock.patch.object(
        TokenAutomaton, "encode", autospec=True, side_effect=original_encode
    ) as spy:
        [packed] = compiled.encode(to_binary_array([text])).to_pylist()
    assert ids_of(packed) == library.encode(text, add_special_tokens=False).ids
    assert spy.call_count < 50


def test_encode_matches_reference_on_large_edge_case_batch(compiled, library):
    # Random combinations of all ASCII characters, unusual whitespace and added tokens.
    rng = random.Random(1)
    fragments = [*FRAGMENTS, *map(chr, range(128)), "'re", "'ve", "'d", "'l"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [char * size for char in "a=- 0" for size in (*range(70), 3000)]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(ids_of, compiled.encode(to_binary_array(texts)).to_pylist()))
        == expected
    )


def test_invalid_utf8_and_added_tokens_do_not_cross_text_boundaries(compiled, library):
    # Synthetic texts split inside a multibyte character, an added token and a contraction.
    texts = [
        b"caf\xc3",
        b"\xa9",
        b"<|endof",
        b"text|>",
        b"'",
        b"s",
        b"<|endoftext|>" * 2,
    ]
    actual = compiled.encode(pa.array(texts, pa.large_binary())).to_pylist()
    for text, packed in zip(texts, actual, strict=True):
        decoded = text.decode(errors="replace")
        assert ids_of(packed) == library.encode(decoded, add_special_tokens=False).ids


def test_codec_round_trips_edge_cases(odd_docs, no_docs, tokenizer_file, library):
    codec = BpeCodec(tokenizer_file)
    encoded_df = odd_docs.select("text", codec.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert ids_of(ids) == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert no_docs.select(codec.round_trip("text")).collect() == []


def test_decode_matches_reference_on_arbitrary_ids(spark, tokenizer_file, library):
    rng = np.random.default_rng(1)
    sequences = [[], [50256, 99_999, 64], *rng.integers(90, 300, (50, 9)).tolist()]
    ids_df = create_local_df(
        spark,
        [(np.array(sequence, "<u4").tobytes(),) for sequence in sequences],
        "ids binary",
    )
    decoded_df = ids_df.coalesce(1).select(
        "ids", BpeCodec(tokenizer_file).decode("ids")
    )
    for ids, decoded in decoded_df.collect():
        assert decoded == library.decode(ids_of(ids), skip_special_tokens=False)


def test_rejects_tokenizer_with_normalizer(tokenizer_file):
    config = {
        **json.loads(tokenizer_file.content.value),
        "normalizer": {"type": "Lowercase"},
    }
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(json.dumps(config))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3), max_size=80), st.integers(1, 9), st.data())
def test_grammar_decompresses_arbitrary_ranges(pattern, repeats, data):
    ids = pattern * repeats
    grammar = Grammar.compress(np.array(ids, np.uint32), 4)
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("n_terminals", [50_000, 2**24])
def test_grammar_compresses_runs_and_repeated_sequences(n_terminals):
    ids = np.concatenate(
        [np.full(50_000, n_terminals - 1), np.tile(np.arange(500), 100)]
    )
    grammar = Grammar.compress(ids, n_terminals)
    assert len(grammar.sequence) + grammar.rules.size < 1500
    assert np.array_equal(grammar.expand(), ids)


def test_grammar_fully_compresses_short_repeat_in_long_input():
    ids = np.concatenate(
        [np.tile(np.arange(100), MIN_PAIR_FREQUENCY), np.arange(100, 200_100)]
    )
    grammar = Grammar.compress(ids, 200_100)
    assert len(grammar.sequence) == MIN_PAIR_FREQUENCY + 200_000
    assert np.array_equal(grammar.expand(), ids)


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 9))
def test_no_frequent_pairs_remain_after_compression(pattern, repeats):
    sequence = Grammar.compress(np.array(pattern * repeats, np.uint32), 3).sequence
    symbols = "".join(map(chr, sequence))
    assert all(
        symbols.count(left + right) < MIN_PAIR_FREQUENCY
        for left, right in pairwise(symbols)
    )


def test_store_keeps_token_stream_in_doc_id_order(
    spark, folder, tokenizer_file, library, as_if_large
):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(FRAGMENTS, k=40)), "a") for n in range(90, 50, -1)
    ]
    rows += [(20, prose(20), "a")] * 30
    docs_df = with_conflicting_columns(documents(spark, rows))
    TokenStore.write(docs_df, folder, tokenizer_file, shard_bytes=2000)
    store = TokenStore.open(folder)

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, _ in rows
    ]
    assert_same_rows([(row.doc_id, ids_of(row.ids)) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows[:2]] == [None, None]
    assert all(
        previous.doc_id <= current.doc_id
        for previous, current in pairwise(stored_rows[2:])
    )
    token_counts = [len(row.ids) // 4 for row in stored_rows]
    assert [row.start for row in stored_rows] + [store.n_tokens] == [
        0,
        *accumulate(token_counts),
    ]

    selected_rows = [row for row in stored_rows if row.doc_id in (1, 60)]
    assert_same_rows(store.documents([1, 60, 12345]).collect(), selected_rows)
    start, stop = 700, store.n_tokens - 900
    window = b"".join(row.ids for row in sorted(store.window(start, stop).collect()))
    assert window == b"".join(row.ids for row in stored_rows)[4 * start : 4 * stop]


def test_distinguishes_empty_store_from_missing_store(no_docs, folder, tokenizer_file):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(folder)
    store = TokenStore.write(no_docs, folder, tokenizer_file)
    with pytest.raises(FileExistsError):
        TokenStore.write(no_docs, folder, tokenizer_file)
    assert store.n_tokens == 0
    assert store.documents().collect() == store.window(0, 9).collect() == []
