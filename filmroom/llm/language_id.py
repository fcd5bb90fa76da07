"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample. The phrase count times the
logarithm of the sample length estimates the cost of encoding the text with that sample, and the language with the
lowest cost is predicted. A suffix automaton of each sample finds the phrases in one table lookup per byte.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmroom.errors import ModelError
from filmroom.llm import ragged
from filmroom.llm.frames import share, sanitize_text, with_arrow_columns
from filmroom.operators.sizing import MEGABYTE, repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_MODEL_BYTES = 1024 * MEGABYTE

# Parsing is vectorised over segments of this many bytes, so one long text is as fast as many short ones.
# A phrase may span any number of segments.
STRETCH_BYTES = 255
_LEAD_BYTES = 64

_CHUNK_BYTES = 2 * MEGABYTE
_PADDING = 0xFF


class SuffixAutomaton:
    """Accepts the substrings of a sample. A byte that cannot extend the current match starts a new phrase."""

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample))
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unknown_column, np.uint8)
        self._columns[alphabet] = range(len(alphabet))
        self._columns[_PADDING] = padding_column

        states = _build_suffix_transitions(
            self._columns[np.frombuffer(sample, np.uint8)].tolist()
        )
        # The first rows, one per symbol, are entered only at the start of a phrase, so their visits count phrases.
        phrase_start_states = [
            states[states[0][column]] for column in range(len(alphabet))
        ] + [{}, {}]
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(states), 1))
        for row, transitions in enumerate(phrase_start_states + states):
            for column, state in transitions.items():
                table[row, column] = width + state
        self._next = (table * width).ravel()
        self._idle = padding_column * width
        self.phrase_cost = np.log(len(sample) + 1)
        self.nbytes = self._next.nbytes

    def count_phrases(
        self, segments: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each segment, given as a column of padded bytes.

        A continuation segment starts in the previous segment's end state. Parses from different offsets converge
        quickly, so that state is first guessed from the previous segment's last bytes. All segments are then parsed
        in one vectorised pass, and those with a wrong guess are reparsed.
        """
        guessed_states, _ = self._parse(
            segments[-_LEAD_BYTES:], np.full(len(is_continuation), self._idle, np.int32)
        )
        start_states = np.where(is_continuation, np.roll(guessed_states, 1), self._idle)
        end_states, phrase_counts = self._parse(segments, start_states)
        table = self._next.data
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                column < len(is_continuation)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = state = int(end_states[column - 1])
                visited = [
                    state := table[state + symbol]
                    for symbol in self._columns.take(segments[:, column]).tolist()
                ]
                end_states[column], phrase_counts[column] = (
                    state,
                    np.less(visited, self._idle).sum(),
                )
                column += 1
        return phrase_counts

    def _parse(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.uint8)
        for byte_row in segments:
            states = self._next.take(states + self._columns.take(byte_row))
            phrase_counts += states < self._idle
        return states, phrase_counts


class LanguageModel:
    """Language classifier with one suffix automaton per language whose sample contains a letter."""

    def __init__(self, samples: Mapping[str, str]) -> None:
        self._is_letter = np.strings.isalpha(
            np.arange(ragged.CODE_POINTS, dtype="<u4").view("<U1")
        )
        self.automata: dict[str, SuffixAutomaton] = {}
        for language, sample in sorted(samples.items()):
            letters, _ = self._normalise(pa.array([sample]))
            if len(letters):
                self.automata[language] = SuffixAutomaton(letters.tobytes())
            if (
                sum(automaton.nbytes for automaton in self.automata.values())
                > MAX_MODEL_BYTES
            ):
                raise ModelError(
                    "the automata are too large to broadcast; take smaller samples"
                )

    def predict(self, texts: pa.Array) -> list:
        """Return each text's language and score, the length-weighted mean of that language's per-segment probability.

        Within a segment, each additional phrase makes a language ``e`` times less likely.
        """
        if not self.automata:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        data, offsets = self._normalise(texts)
        lengths = np.diff(offsets)
        segments, text_indices = _split_into_segments(data, lengths)
        is_continuation = ~ragged.run_start_mask(text_indices)
        phrase_costs = np.array(
            [automaton.phrase_cost for automaton in self.automata.values()]
        )
        phrase_counts = np.array(
            [
                automaton.count_phrases(segments, is_continuation)
                for automaton in self.automata.values()
            ]
        )
        segment_costs = phrase_counts * (phrase_costs / phrase_costs.mean())[:, None]
        best_languages = np.argmin(
            [np.bincount(text_indices, row, len(texts)) for row in segment_costs],
            axis=0,
        )

        odds = np.exp(segment_costs.min(axis=0) - segment_costs)
        weighted_scores = (
            odds[best_languages[text_indices], np.arange(len(text_indices))]
            / odds.sum(axis=0)
            * (segments != _PADDING).sum(axis=0)
        )
        labels = pa.array([*self.automata, UNDETERMINED]).take(
            np.where(lengths > 0, best_languages, len(self.automata))
        )
        return [
            labels,
            np.bincount(text_indices, weighted_scores, len(texts))
            / np.maximum(lengths, 1),
        ]

    def _normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase the texts, drop leading non-letters, and collapse every other run of non-letters to one space."""
        data, offsets = ragged.unpack(pc.utf8_lower(texts))
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points, code_offsets = ragged.decode_code_points(data[non_ascii])
        is_letter[non_ascii] = np.repeat(
            self._is_letter[code_points], np.diff(code_offsets)
        )
        follows_letter = np.append(False, is_letter)
        follows_letter[offsets] = False
        keep_mask = is_letter | follows_letter[:-1]
        normalised = np.where(is_letter, data, np.uint8(ord(" ")))
        return normalised[keep_mask], offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), offsets
        )


def fit_languages(
    docs: DataFrame, sample_rows: int = 256, excerpt_chars: int = 160
) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``. Duplicate texts count once.

    The sample is bounded: per language, the ``sample_rows`` texts with the lowest hashes each contribute their middle
    ``excerpt_chars`` characters. Using many short excerpts limits the influence of outliers, and excerpts classified
    as another language are dropped. Raises ``ModelError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    excerpt_start = F.greatest(F.lit(0), F.length("text") - excerpt_chars) / 2
    excerpts = docs.filter("lang IS NOT NULL AND text != ''").select(
        "lang",
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
        F.make_valid_utf8(
            F.substring("text", excerpt_start.cast("int") + 1, excerpt_chars)
        ).alias("excerpt"),
    )
    text_counts = dict(
        excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ModelError(f"lang has more than {MAX_LANGUAGES} different values")

    # Prefilter to a small oversample before ranking, so a language's window partition does not grow with the corpus.
    text_count = F.map_from_arrays(
        F.lit(list(text_counts)).cast("array<string>"),
        F.lit(list(text_counts.values())),
    )[F.col("lang")]
    candidates = excerpts.filter(
        F.col("draw") * text_count < 2 * sample_rows + 64
    ).distinct()
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    by_language = defaultdict(list)
    for language, _, excerpt, _ in sorted(
        ranked.filter(F.col("rank") <= sample_rows).collect()
    ):
        by_language[language].append(excerpt)
    return LanguageModel(_drop_mislabelled_excerpts(by_language))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` only.

    Null texts, texts without letters, and all texts under an empty model get ``und`` and 0. Ties go to the
    language that sorts first. All rows, including duplicates, keep their other columns; existing ``lang_pred``
    and ``score`` columns are replaced. Time and memory are linear in text length.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        repartition_if_small(docs),
        [sanitize_text()],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        _CHUNK_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given."""
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    allowed_languages = list(model.automata if languages is None else languages)
    return predictions.filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    ).select("row.*")


def _drop_mislabelled_excerpts(excerpts: Mapping[str, list[str]]) -> dict[str, str]:
    """Build each language's sample, dropping the excerpts that two-fold cross-validation assigns to another language.

    A single foreign quotation in a sample would make it a plausible match for all texts in the quoted language.
    """
    valid_excerpts = defaultdict(list)
    for fold in (0, 1):
        model = LanguageModel(
            {
                language: " ".join(texts[1 - fold :: 2])
                for language, texts in excerpts.items()
            }
        )
        for language, texts in excerpts.items():
            predictions, _ = model.predict(pa.array(texts[fold::2], pa.string()))
            valid_excerpts[language] += [
                text
                for text, prediction in zip(texts[fold::2], predictions.to_pylist())
                if prediction == language
            ]
    # If half or more would be dropped, the folds were too small to be reliable, so keep all excerpts.
    return {
        label: " ".join(
            valid_excerpts[label]
            if 2 * len(valid_excerpts[label]) > len(texts)
            else texts
        )
        for label, texts in excerpts.items()
    }


def _split_into_segments(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of ``STRETCH_BYTES`` bytes, and return them with each column's text index."""
    segment_counts = -(-lengths // STRETCH_BYTES)
    padded = np.full(segment_counts.sum() * STRETCH_BYTES, _PADDING, np.uint8)
    padded[
        ragged.positions(
            ragged.lengths_to_offsets(segment_counts)[:-1] * STRETCH_BYTES, lengths
        )
    ] = data
    return np.ascontiguousarray(padded.reshape(-1, STRETCH_BYTES).T), ragged.owners(
        segment_counts
    )


def _build_suffix_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build the transitions of the minimal suffix automaton (Blumer et al., 1985). State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
