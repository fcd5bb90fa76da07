"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

A token sequence is the BPE encoding of its word if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each task therefore proposes the greedy
longest match for each distinct word in a chunk, validates all pairs at once, and merges only the words that fail.
"""

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.errors import ModelError
from filmroom.llm import pretokens, ragged
from filmroom.llm.frames import share, sanitize_text, with_arrow_columns
from filmroom.llm.merging import NO_MERGE_RANK, MergeTable
from filmroom.operators.sizing import MEGABYTE, repartition_if_small

_CHUNK_BYTES = 2 * MEGABYTE
_CHUNK_IDS = 1 << 19
_SEGMENT_BYTES = 256


class ByteBpe:
    """Byte-level BPE tokenizer built from token ids, merge rules in rank order, and special token ids."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        id_to_token = {
            token_id: token
            for token, token_id in (*ids.items(), *special_tokens.items())
        }
        self.size = max(id_to_token) + 1
        self._spellings = ragged.unpack(
            pa.array(
                [id_to_token.get(token_id, b"") for token_id in range(self.size + 1)]
            )
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._special = dict(special_tokens)
        self._classes = pretokens.character_classes()

        rules = [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(merges)
        ]
        self._merges = MergeTable(rules)
        left, right, rank, result = np.array(rules, np.int32).reshape(-1, 4).T
        self._left, self._right, self._made_at = np.full((3, self.size), -1, np.int32)
        self._left[result], self._right[result], self._made_at[result] = (
            left,
            right,
            rank,
        )
        if (self._made_at[result] != rank).any() or (
            self._made_at[[left, right]] >= rank
        ).any():
            raise ModelError(
                "every token must come from one merge of tokens made before it"
            )

        merged, offsets = self._merge_exactly(*self._spellings)
        reachable = merged[offsets[:-1][np.diff(offsets) == 1]]
        self._trie = _Trie(
            {id_to_token[token_id]: token_id for token_id in reachable.tolist()}
        )

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Raise ``ModelError`` for any other tokenizer type."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or any(
                (
                    spec["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    *map(model.get, unsupported_options),
                )
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ModelError(f"{path} is not a plain byte-level BPE")
        alphabet = _byte_level_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token.encode() not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            special_tokens | ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, offsets = ragged.unpack(texts)
        starts, ends, special_ids = self._find_special(data, offsets)
        bounds = pretokens.word_offsets(
            data, np.concatenate([offsets, starts, ends]), self._classes
        )
        first = np.searchsorted(bounds, starts)
        last = np.searchsorted(bounds, ends)
        bounds = np.delete(bounds, ragged.positions(first + 1, last - first - 1))

        words, word_offsets, occurrences = ragged.distinct(data, bounds)
        proposed, proposed_offsets = self._propose(words, word_offsets)
        failed_words = self._failing_words(proposed, proposed_offsets)
        corrected, corrected_offsets = self._merge_exactly(
            *ragged.take(words, word_offsets, failed_words)
        )

        lengths = np.concatenate(
            [
                np.diff(proposed_offsets),
                np.diff(corrected_offsets),
                np.ones_like(starts),
            ]
        )
        entries = np.arange(len(word_offsets) - 1)
        entries[failed_words] = len(entries) + np.arange(len(failed_words))
        selected_entries = entries[occurrences]
        selected_entries[np.searchsorted(bounds, starts)] = (
            len(entries) + len(failed_words) + np.arange(len(starts))
        )
        tokens = np.concatenate([proposed, corrected, special_ids], dtype=np.int32)
        tokens, token_offsets = ragged.take(
            tokens, ragged.lengths_to_offsets(lengths), selected_entries
        )
        return ragged.to_list_array(
            tokens, token_offsets[np.searchsorted(bounds, offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((tokens >= 0) & (tokens < self.size), tokens, self.size)
        data, token_offsets = ragged.unpack(
            ragged.pack(*self._spellings).take(lookup_ids)
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = ragged.pack(data, token_offsets[ragged.lengths_to_offsets(lengths)])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding the bytes of each token pair reproduces that pair.

        The merges that built the tokens are undone in reverse order. A pair fails if at any step the symbols
        at its boundary have a merge rule that would have applied before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = NO_MERGE_RANK
        while len(pairs):
            has_boundary_merge = self._merges.ranks(left, right) < rank_limit
            is_compatible[pairs[has_boundary_merge]] = False
            active = ~has_boundary_merge & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            left_is_later = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                left_is_later, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def _propose(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest matches. They are verified later, so long words can be matched in parallel segments."""
        counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
        starts = np.repeat(offsets[:-1], counts) + _SEGMENT_BYTES * ragged.positions(
            np.zeros_like(counts), counts
        )
        tokens, token_offsets = self._trie.longest_matches(
            words, np.append(starts, offsets[-1])
        )
        return tokens, token_offsets[ragged.lengths_to_offsets(counts)]

    def _failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word_ids = ragged.owners(np.diff(offsets))
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_words = word_ids[
            pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]
        ]
        return failed_words[ragged.run_start_mask(failed_words)]

    def _merge_exactly(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._merges.merge(self._byte_ids[data], offsets)

    def _find_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of the special tokens in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or b"(?!)"
        )
        content, bounds = data.tobytes(), offsets.tolist()
        matches = (
            match
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(content, start, end)
        )
        return (
            np.array(
                [(*match.span(), self._special[match[0]]) for match in matches],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )


class _Trie:
    """Prefix tree that maps bytes to token ids. Edge ``n`` leads to node ``n``, and the root is node -1."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in ids for end in range(1, len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], -1)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._tokens = np.array(
            [*(ids.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )

    def longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match from left to right. Words must be non-empty."""
        token_at = np.full(len(data), -1, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            match_ends = starts.copy()
            words = np.arange(len(starts))
            positions = starts
            nodes = np.full(len(starts), -1)
            while len(words):
                nodes = self._edges.get_indexer(nodes * 256 + data[positions])
                positions = positions + 1
                tokens = self._tokens[nodes]
                matched = np.flatnonzero(tokens >= 0)
                token_at[starts[words[matched]]], match_ends[words[matched]] = (
                    tokens[matched],
                    positions[matched],
                )
                active = np.flatnonzero((nodes >= 0) & (positions < ends[words]))
                words = words[active]
                positions = positions[active]
                nodes = nodes[active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        is_token_start = token_at >= 0
        return (
            token_at[is_token_start],
            ragged.lengths_to_offsets(is_token_start)[offsets],
        )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points to bytes. Vocabulary files store printable bytes as is, and the rest as U+0100 onwards."""
    unprintable = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    return dict(enumerate(unprintable, 0x100))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``. Each special token is encoded as a single id.

    Null and empty texts produce no ids. All rows, including duplicates, keep their other columns; an existing
    ``token_ids`` is replaced. Only the tokenizer is broadcast.
    Texts are never truncated, so each must fit in one task's memory; long words are merged in windows.
    """
    broadcast = share(docs.sparkSession, tokenizer)
    return with_arrow_columns(
        repartition_if_small(docs),
        [sanitize_text()],
        lambda texts: [broadcast.value.encode(texts)],
        "token_ids array<int>",
        _CHUNK_BYTES,
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace ``decoded``, the text of ``token_ids``. Null lists, null ids and unknown ids decode as empty."""
    broadcast = share(df.sparkSession, tokenizer)
    return with_arrow_columns(
        df,
        [F.col("token_ids")],
        lambda ids: [broadcast.value.decode(ids)],
        "decoded string",
        _CHUNK_IDS,
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF pass."""
    broadcast = share(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast.value.encode(texts)
        return [ids, broadcast.value.decode(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_arrow_columns(
        repartition_if_small(docs),
        [sanitize_text()],
        encode_and_decode,
        schema,
        _CHUNK_BYTES,
    )
