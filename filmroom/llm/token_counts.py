"""Token counting for SentencePiece BPE models, using vectorised merges applied in rank order.

Each task splits a batch of texts into words, deduplicates them, applies the merges to all words at once and sums
the resulting symbol counts per text. Token lists are never materialised and no shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from filmroom.errors import ModelError
from filmroom.llm import ragged
from filmroom.llm.frames import share, sanitize_text, with_arrow_columns
from filmroom.llm.merging import MergeTable
from filmroom.operators.sizing import MEGABYTE, repartition_if_small

_SPACE_MARK = "▁"
_CHUNK_BYTES = 4 * MEGABYTE


class PieceCounter:
    """Token counter built from the scores of a model's regular pieces.

    Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        scores = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in scores.items()
        }
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ModelError("pieces that span several words are not supported")
        oov_chars = sorted(set("".join(scores)) - scores.keys())
        ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate([*scores, *oov_chars])
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._merges = MergeTable(
            [
                (ids[piece[:split]], ids[piece[split:]], ranks[score], ids[piece])
                for piece, score in scores.items()
                for split in range(1, len(piece))
                if piece[:split] in ids and piece[split:] in ids
            ]
        )
        # The last four symbols are placeholders for unknown characters of one to four bytes.
        self._costs = np.array(
            [1] * len(scores)
            + [len(char.encode()) for char in oov_chars]
            + [1, 2, 3, 4],
            np.int8,
        )
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(ragged.CODE_POINTS), "right"
        )
        self._symbols = (len(ids) + continuation_bytes).astype(np.int32)
        for symbol, symbol_id in ids.items():
            if len(symbol) == 1:
                self._symbols[ord(symbol)] = symbol_id

    @classmethod
    def load(cls, path: str) -> "PieceCounter":
        """Load a BPE ``.model`` file. It must use byte fallback, add a leading space and apply no normalisation."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        probe = " ﬁ  A\t "
        if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK) or not any(
            map(model.is_byte, ids)
        ):
            raise ModelError(f"{path} normalises its input or has no byte fallback")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        return cls(
            {
                model.id_to_piece(i): model.get_score(i)
                for i in ids
                if not any(check(i) for check in reserved_checks)
            }
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = ragged.unpack(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + ragged.lengths_to_offsets(non_empty)

        is_space = np.append(data == ord(" "), True)
        is_word_start = is_space & ragged.run_start_mask(is_space)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        unique_words, unique_offsets, word_ids = ragged.distinct(data, word_offsets)

        code_points, code_offsets = ragged.decode_code_points(unique_words)
        merged_symbols, merged_offsets = self._merges.merge(
            self._symbols[code_points], np.searchsorted(code_offsets, unique_offsets)
        )
        tokens_per_word = ragged.totals(self._costs[merged_symbols], merged_offsets)
        return ragged.totals(
            tokens_per_word[word_ids], np.searchsorted(word_offsets, offsets)
        )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Strings such as ``<s>`` are treated as plain text. All rows, including
    duplicates, keep their other columns; an existing ``n_tokens`` is replaced. Only the vocabulary is broadcast.
    Time and memory are linear in text length, though texts without spaces are a few times more expensive.
    """
    broadcast_counter = share(docs.sparkSession, counter)
    return with_arrow_columns(
        repartition_if_small(docs),
        [sanitize_text()],
        lambda texts: [broadcast_counter.value.count(texts)],
        "n_tokens bigint",
        _CHUNK_BYTES,
    )
