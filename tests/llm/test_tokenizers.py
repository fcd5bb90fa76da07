"""Compare token counts and BPE IDs with the reference libraries, SentencePiece and Hugging Face Tokenizers."""

from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filmroom.errors import ModelError
from filmroom.llm import bpe, merging, queries, ragged
from filmroom.llm.token_counts import PieceCounter, count_tokens
from tests.llm.brute_force import to_multiset, generate_text

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "S",
    "th",
    "e",
    "é",
    "▁",
    "1",
    "23",
    "日本",
    "😀",
]
PIECES += [
    "\0",
    "\x85",
    "\xa0",
    "\x1c",
    "\u3000",
    "\ufeff",
    "\ufffd",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "!",
    "-",
    "=",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=14).map("".join),
    min_size=1,
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, " "),
    (3, "twice"),
    (3, "twice"),
    (4, "a" * 30_000),
    (5, " " * 1000 + "x"),
    (6, "the" * 85 + " " + "the" * 86),
    (7, "日本語" * 3000),
    (8, generate_text(1, 100_000)),
]


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.load(queries.tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe.load(queries.tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))


def reference_token_ids(tokenizer, texts):
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None)
@given(TEXTS)
def test_token_counts_and_ids_match_reference(
    counter, piece_library, vocabulary, byte_library, texts
):
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, piece_library.encode(texts))
    )
    ids = vocabulary.encode(pa.array(texts))
    assert (
        ids.to_pylist() == reference_token_ids(byte_library, texts)
        and vocabulary.decode(ids).to_pylist() == texts
    )


def test_tokens_are_compatible_iff_concatenation_encodes_to_same_pair(
    vocabulary, byte_library
):
    left, right = np.random.default_rng(0).integers(
        0, [[500] * 5000 + [50_000] * 5000] * 2
    )
    left[::7] = right[::7]
    expected = [
        [
            token.id
            for token in byte_library.model.tokenize(
                "".join(map(byte_library.id_to_token, pair))
            )
        ]
        == list(pair)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert (
        vocabulary.compatible(left, right).tolist() == expected
        and 0.5 < np.mean(expected) < 0.99
    )


@pytest.mark.parametrize("window", [2, 5, 16])
def test_merge_table_matches_sequential_merging_for_random_rules(monkeypatch, window):
    monkeypatch.setattr(merging, "WINDOW_SYMBOLS", window)
    rng = np.random.default_rng(window)
    candidates = ["".join(s) for n in (2, 3, 4) for s in product("ab", repeat=n)]
    for _ in range(60):
        # Ranks can tie, and a piece can rank ahead of the pieces it is built from.
        ranks = {
            piece: int(rng.integers(6)) for piece in candidates if rng.random() < 0.6
        }
        ids = {piece: token_id for token_id, piece in enumerate(["a", "b", *ranks])}
        splits = [
            (piece[:i], piece[i:]) for piece in ranks for i in range(1, len(piece))
        ]
        rules = [
            (ids[a], ids[b], ranks[a + b], ids[a + b])
            for a, b in splits
            if a in ids and b in ids
        ]
        words = [
            rng.choice(list(alphabet), rng.integers(50)).tolist()
            for alphabet in ("ab", "a", "aaab", "ab")
        ]
        symbols = np.array([ids[char] for word in words for char in word])
        merged, offsets = merging.MergeTable(rules).merge(
            symbols, ragged.lengths_to_offsets(list(map(len, words)))
        )
        for word, (start, end) in zip(words, pairwise(offsets), strict=True):
            while pairs := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(word))
                if a + b in ranks
            ]:
                i = min(pairs)[1]
                word[i : i + 2] = [word[i] + word[i + 1]]
            assert merged[start:end].tolist() == [ids[piece] for piece in word]


def test_long_texts_without_word_breaks_match_reference(
    counter, piece_library, vocabulary, byte_library
):
    rng = np.random.default_rng(2)
    alphabets = "etaoinshrdlu", "日本語の文章を数える", "ภาษาไทย", "=-", "ab"
    texts = ["".join(rng.choice(list(alphabet), 10_000)) for alphabet in alphabets]
    texts += [
        "x" + "a" * 5001,
        " " * 5003,
        "ab" * 2000 + "=" * 2001,
        "ÃÂ" * 1001,
        "-" * 3001 + ">",
    ]
    texts += ["".join(texts[0][: 50 * n] + "o" * 97 * n for n in range(1, 6))]
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, piece_library.encode(texts))
    )
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        byte_library, texts
    )


@pytest.mark.parametrize("pattern", [" ", "a", "=-", "the"])
def test_merge_pass_count_is_bounded_for_repeated_patterns(
    counter, piece_library, monkeypatch, pattern
):
    def merge_spy(*args):
        call_counts[-1] += 1
        return original_merge(*args)

    call_counts = []
    original_merge = merging.MergeTable._merge_in_lockstep
    monkeypatch.setattr(merging.MergeTable, "_merge_in_lockstep", merge_spy)
    for text in (pattern * 10_001, pattern * 100_001):
        call_counts.append(0)
        assert counter.count(pa.array([text])).tolist() == [
            len(piece_library.encode(text))
        ]
    assert max(call_counts) < 25


def test_count_tokens_handles_edge_case_rows(frame, counter, piece_library):
    counts_df = count_tokens(frame(EDGE_CASE_ROWS, "n_tokens"), counter)
    assert to_multiset(counts_df) == to_multiset(
        (*row, len(piece_library.encode(row[1] or ""))) for row in EDGE_CASE_ROWS
    )


def test_round_trip_handles_edge_case_rows(frame, vocabulary, byte_library):
    docs_df = frame(EDGE_CASE_ROWS, "token_ids", "decoded")
    ids = reference_token_ids(byte_library, [text for _, text in EDGE_CASE_ROWS])
    expected = to_multiset(
        (*row, token_ids, row[1] or "") for row, token_ids in zip(EDGE_CASE_ROWS, ids)
    )
    assert to_multiset(bpe.round_trip(docs_df, vocabulary)) == expected
    assert (
        to_multiset(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)) == expected
    )


def test_decodes_arbitrary_token_ids(frame, vocabulary, byte_library):
    id_lists = np.random.default_rng(1).integers(0, 400, (50, 6)).tolist()
    df = frame(
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 64, 99_999]]],
        schema="token_ids array<int>",
    )
    expected = [
        byte_library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "", "a"]
    assert to_multiset(bpe.decode(df, vocabulary).select("decoded")) == to_multiset(
        zip(expected)
    )


def test_empty_input_returns_no_rows(frame, counter, vocabulary):
    assert (
        count_tokens(frame([]), counter).collect()
        == bpe.round_trip(frame([]), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ModelError):
        bpe.ByteBpe.load(queries.tokenizer_path("word_bpe_49k.json"))


def test_queries_match_reference_on_sample_data(
    spark, sample_dir, sample_rows, piece_library, byte_library
):
    doc_ids, texts = zip(*sample_rows)
    counts = map(len, piece_library.encode(list(texts)))
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(byte_library, texts)
        )
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
