"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no confirmed non-toxic examples.

Spark computes document frequencies over the deduplicated texts for the words and stems found in toxic texts, and
selects as features (``cues``) those far more frequent in toxic texts than in the corpus. Each unlabelled text is then
reduced to its feature set. The sets are hash-partitioned into shards of bounded size, one task per shard trains a
classifier with :mod:`filmroom.llm.positive_unlabelled`, and the parameters are averaged. Features are binary and not
normalized by length, so a long text does not dilute a toxic term.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.llm import ragged
from filmroom.llm.frames import (
    limit_arrow_batch_size,
    share,
    sanitize_text,
    with_arrow_columns,
)
from filmroom.llm.positive_unlabelled import Examples, NonNegativeRisk
from filmroom.operators.joins import KeyFilter, skew_join
from filmroom.operators.reduction import sum_arrays
from filmroom.operators.sizing import MEGABYTE, repartition_if_small
from filmroom.session import run_concurrently, stored

THRESHOLD = 0.3
SHARD_TEXTS = 100_000

# Prefix lengths applied to each word plus a trailing space, giving three terms: two stems and the whole word.
TERM_LENGTHS = (5, 7, 64)

_CHUNK_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class Limits:
    """Size limits and thresholds for feature selection and training.

    The top ``candidates`` terms by document frequency in toxic texts are counted in the corpus, and at most ``cues``
    of the most discriminative become features. A feature must multiply the odds of toxicity by at least ``gain``,
    with a likelihood ratio above ``odds`` to rule out chance. Training uses all unlabelled texts and the
    ``sample_rows`` toxic texts with the lowest hashes.
    """

    candidates: int = 1 << 17
    cues: int = 1 << 13
    gain: float = 3.0
    odds: float = 1000.0
    sample_rows: int = 10_000


class Lexicon:
    """A vocabulary of terms to match against texts. Words are lowercased runs of letters and digits."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = pa.array(terms, pa.string())

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct vocabulary indices of the terms in each text."""
        terms, word_ids, text_indices = _extract_terms(texts)
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return _build_term_sets(term_ids, word_ids, text_indices, len(texts))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier over the features in ``cues``. ``parameters`` holds their weights followed by the bias."""

    cues: Lexicon
    parameters: np.ndarray

    @classmethod
    def constant(cls, score: float) -> "ToxicityModel":
        """Build a bias-only model that predicts ``score`` for every text."""
        log_odds = (
            math.log(score / (1 - score))
            if 0 < score < 1
            else math.copysign(math.inf, score - 0.5)
        )
        return cls(Lexicon([]), np.array([log_odds]))

    def weights(self) -> dict[str, float]:
        """Return each feature's contribution to a text's margin. Whole words end in a space; stems do not."""
        return dict(zip(self.cues.terms.to_pylist(), self.parameters.tolist()))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        return Examples(self.cues.find(texts)).scores(self.parameters)


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    limits: Limits = Limits(),
) -> ToxicityModel:
    """Fit a model on the ``text`` column of confirmed toxic rows and unlabelled rows.

    ``unlabelled_df`` should be the unfiltered corpus, including its confirmed toxic texts, and ``prior`` is the
    fraction of it that is toxic. Texts are deduplicated, and nulls are treated as empty strings. If either input is
    empty, no features are selected or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior}")
    positives_df, corpus_df = run_concurrently(
        toxic_df.sparkSession,
        lambda: repartition_if_small(
            stored(
                toxic_df.select(sanitize_text().alias("text")).distinct(), "toxic-texts"
            )
        ),
        lambda: _distinct_texts(unlabelled_df),
    )
    cues, corpus_size = _select_features(positives_df, corpus_df, prior, limits)
    if prior in (0, 1) or not len(cues.terms):
        return ToxicityModel.constant(prior)
    positive_sample = (
        _extract_feature_sets(positives_df, cues)
        .orderBy("hash")
        .limit(limits.sample_rows)
        .toArrow()["cues"]
        .combine_chunks()
    )
    num_shards = math.ceil(corpus_size / SHARD_TEXTS)
    parameters = _train(
        positive_sample,
        _extract_feature_sets(corpus_df, cues),
        num_shards,
        NonNegativeRisk(prior),
        len(cues.terms),
    )
    return ToxicityModel(cues, parameters)


def fit_from_labels(
    docs_df: DataFrame, labels: DataFrame, limits: Limits = Limits()
) -> ToxicityModel:
    """Run :func:`fit_toxicity` on ``docs_df(doc_id, text)``, given ``labels(doc_id, toxic)`` for a random sample.

    Texts labelled 1 are the positives, even if a conflicting label says 0. Labels of 0 are used only to estimate the
    prior; their texts are otherwise treated as unlabelled. Null labels and labels with no matching document are ignored.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = stored(
        doc_labels.agg(F.expr("max(int(int(toxic) = 1)) AS toxic")), "toxic-labels"
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    labelled_df = skew_join(
        texts_df.select("doc_id", F.xxhash64("text").alias("hash")),
        doc_labels,
        "doc_id",
        ["hash"],
        "inner",
    )
    prior = (
        labelled_df.groupBy("hash")
        .agg(F.max("toxic").alias("toxic"))
        .select(F.avg("toxic"))
        .first()[0]
    )
    toxic_ids_df = doc_labels.filter("toxic = 1").select("doc_id")
    toxic_df = (
        KeyFilter(toxic_ids_df)
        .maybe_in(texts_df, ["doc_id"])
        .distinct()
        .join(toxic_ids_df, "doc_id", "left_semi")
    )
    return fit_toxicity(toxic_df, texts_df, prior or 0.0, limits)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, based only on the full ``text``. Higher means more likely toxic.

    Null, empty and wordless texts get the bias-only score. All rows, including duplicates, keep their other columns;
    an existing ``score`` is replaced. Time and memory are linear in text length. No shuffle is required.
    """
    shared_model = share(docs_df.sparkSession, model)
    return with_arrow_columns(
        repartition_if_small(docs_df),
        [sanitize_text()],
        lambda texts: [shared_model.value.predict(texts)],
        "score double",
        _CHUNK_BYTES,
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(
        docs_df.select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def _distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate the ``text`` column, shuffling only the potential duplicates."""
    texts_df = df.select(sanitize_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    duplicate_filter = KeyFilter(
        stored(
            texts_df.groupBy("hash").count().filter("count > 1").select("hash"),
            "copied-texts",
        )
    )
    return repartition_if_small(
        duplicate_filter.surely_out(texts_df, ["hash"])
        .union(duplicate_filter.maybe_in(texts_df, ["hash"]).distinct())
        .select("text")
    )


def _select_features(
    positives_df: DataFrame, corpus_df: DataFrame, prior: float, limits: Limits
) -> tuple[Lexicon, int]:
    """Return the terms most indicative of toxicity and the number of texts in the corpus."""

    def tokenize(texts: pa.Array) -> list:
        terms, word_ids, text_indices = _extract_terms(texts)
        encoded_terms = terms.dictionary_encode()
        term_sets = _build_term_sets(
            encoded_terms.indices.to_numpy(), word_ids, text_indices, len(texts)
        )
        return [
            pa.ListArray.from_arrays(
                term_sets.offsets, encoded_terms.dictionary.take(term_sets.values)
            )
        ]

    tokenized_df = with_arrow_columns(
        positives_df, [F.col("text")], tokenize, "terms array<string>", _CHUNK_BYTES
    )
    term_counts_df = (
        tokenized_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    top_terms = (
        term_counts_df.orderBy(F.desc("count"), "term")
        .limit(limits.candidates)
        .toArrow()
    )
    shared_candidates = share(
        corpus_df.sparkSession, Lexicon(top_terms["term"].to_pylist())
    )
    num_candidates = len(top_terms)

    def count_candidates(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        term_ids = shared_candidates.value.find(batch["text"]).values.to_numpy()
        yield 0, np.append(np.bincount(term_ids, minlength=num_candidates), len(batch))

    corpus_counts = sum_arrays(
        limit_arrow_batch_size(corpus_df), count_candidates, num_candidates + 1
    ).get(0)
    if corpus_counts is None or not num_candidates:
        return Lexicon([]), 0
    num_toxic = positives_df.count()
    toxic_freq = top_terms["count"].to_numpy() / (num_toxic + 1)
    corpus_freq = np.maximum(corpus_counts[:-1], 1) / (corpus_counts[-1] + 1)
    # Require a minimum effect size too: in a large corpus, even common words show statistically significant differences.
    meets_min_gain = toxic_freq / corpus_freq >= limits.gain / (
        1 + (limits.gain - 1) * prior
    )
    log_likelihood_ratio = (
        meets_min_gain
        * num_toxic
        * (
            toxic_freq * np.log(toxic_freq / corpus_freq)
            + (1 - toxic_freq) * np.log((1 - toxic_freq) / (1 - corpus_freq))
        )
    )
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[: limits.cues]
    return Lexicon(
        top_terms["term"]
        .take(top_indices[log_likelihood_ratio[top_indices] > math.log(limits.odds)])
        .to_pylist()
    ), int(corpus_counts[-1])


def _extract_feature_sets(texts: DataFrame, cues: Lexicon) -> DataFrame:
    features_df = with_arrow_columns(
        texts,
        [F.col("text")],
        lambda batch: [cues.find(batch)],
        "cues array<int>",
        _CHUNK_BYTES,
    )
    return features_df.select(F.xxhash64("text").alias("hash"), "cues")


def _train(
    positive_sample: pa.ListArray,
    features_df: DataFrame,
    num_shards: int,
    risk: NonNegativeRisk,
    cues: int,
) -> np.ndarray:
    """Train one classifier per shard and average the parameters. ``cues`` is the number of features.

    Most feature sets are duplicates, so each distinct set in a shard is shuffled as a single row with a count.
    """
    shared_positives = share(features_df.sparkSession, positive_sample)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("first")
        unlabelled = Examples(
            sorted_shard["cues"].combine_chunks(), sorted_shard["count"].to_numpy()
        )
        return pa.table(
            {
                "place": range(cues + 1),
                "value": risk.fit(Examples(shared_positives.value), unlabelled, cues),
            }
        )

    grouped = features_df.groupBy(
        F.pmod("hash", F.lit(num_shards)).alias("shard"), "cues"
    )
    set_counts_df = grouped.agg(
        F.count("*").alias("count"), F.min("hash").alias("first")
    )
    shard_params_df = set_counts_df.groupBy("shard").applyInArrow(
        train_shard, "place bigint, value double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    param_sums_df = shard_params_df.groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(28, 12)")).cast("double").alias("value")
    )
    return param_sums_df.toArrow().sort_by("place")["value"].to_numpy() / num_shards


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return ``(terms, word_ids, text_indices)``.

    ``terms`` holds the prefixes of the distinct words, grouped in ``TERM_LENGTHS`` order. For each word occurrence,
    ``word_ids`` gives its index among the distinct words and ``text_indices`` gives the index of its text.
    """
    data, offsets = ragged.unpack(pc.utf8_lower(texts))
    is_alnum = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points, code_point_offsets = ragged.decode_code_points(data[non_ascii_indices])
    is_alnum[non_ascii_indices] = np.repeat(
        np.strings.isalnum(code_points.view("<U1")), np.diff(code_point_offsets)
    )
    word_starts, word_lengths = ragged.true_runs(is_alnum, offsets)
    words = ragged.pack(
        data[is_alnum], ragged.lengths_to_offsets(word_lengths)
    ).dictionary_encode()
    padded_words = pc.binary_join_element_wise(
        words.dictionary.view(pa.string()), "", " "
    )
    terms = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in TERM_LENGTHS]
    )
    return (
        terms,
        words.indices.to_numpy(),
        ragged.owners(np.diff(np.searchsorted(word_starts, offsets))),
    )


def _build_term_sets(
    term_ids: np.ndarray, word_ids: np.ndarray, text_indices: np.ndarray, texts: int
) -> pa.ListArray:
    """Return each text's sorted, distinct term IDs, skipping -1 (out of vocabulary). ``texts`` is the number of texts."""
    pairs = []
    for term_id_by_word in term_ids.reshape(len(TERM_LENGTHS), -1):
        token_term_ids = term_id_by_word[word_ids]
        pairs.append(
            text_indices[token_term_ids >= 0] << 32
            | token_term_ids[token_term_ids >= 0]
        )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[ragged.run_start_mask(pairs)]
    return ragged.to_list_array(
        pairs.astype(np.int32), np.searchsorted(pairs, np.arange(texts + 1) << 32)
    )
