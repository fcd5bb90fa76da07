"""Sample documents similar to a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

Corpora contain many duplicate lines, so features are computed per line. Texts are split on newlines, and each
distinct line in the corpus is featurized once and weighted by its occurrence count. The few n-grams that span a
newline are computed per document and added separately. Text is shuffled once, as distinct lines; after that only
digests and sums are shuffled, and only the two histograms are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.llm import ragged
from filmroom.llm.frames import digest, document_key, sanitize_text, with_arrow_columns
from filmroom.llm.hashed_ngrams import HashedNgrams
from filmroom.operators.joins import broadcast_or_skew_join, skew_join
from filmroom.operators.ordering import Order, add_row_index
from filmroom.operators.reduction import sum_arrays
from filmroom.operators.sizing import MEGABYTE, repartition_if_small
from filmroom.session import run_concurrently, stored

_CHUNK_BYTES = 2 * MEGABYTE
_FEATURES_SCHEMA = "n_words bigint, buckets binary"

# The noise limits skew: even among documents of equal weight, fewer than 1 in 2,700 have any given score.
_SCORE_DESC_ORDER = Order(
    ("-score", "doc_id NULLS LAST", "key"),
    (*Order.by_number("-score").ranges, ("-score",)),
)


@dataclass(frozen=True)
class Segments:
    """Hashed n-gram features of a corpus, materialized per line.

    ``lines`` has the ``digest``, ``occurrences`` and ``buckets`` of each distinct line. ``documents`` has one row per
    input row, with the ``digests`` of its lines and the ``buckets`` of its cross-line n-grams.
    """

    ngrams: HashedNgrams
    lines: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, ngrams: HashedNgrams) -> "Segments":
        """Split the texts in ``docs(doc_id, text)`` into lines and compute their features."""
        non_empty_lines = F.array_remove(F.split(sanitize_text(), "\n"), "")

        def materialize_line_features() -> DataFrame:
            line_counts = (
                docs.select(F.explode_outer(non_empty_lines).alias("line"))
                .groupBy("line")
                .count()
                .na.drop()
            )
            features = with_arrow_columns(
                line_counts,
                [F.col("line")],
                ngrams.within_lines,
                _FEATURES_SCHEMA,
                _CHUNK_BYTES,
            )
            columns = digest(F.col("line")).alias("digest"), F.col("count").alias(
                "occurrences"
            )
            return stored(features.select(*columns, "buckets"), "line-features")

        def materialize_document_features() -> DataFrame:
            texts = repartition_if_small(docs.select("doc_id", "text"))
            features = with_arrow_columns(
                texts,
                [sanitize_text()],
                ngrams.across_lines,
                _FEATURES_SCHEMA,
                _CHUNK_BYTES,
            )
            columns = document_key().alias("key"), F.transform(
                non_empty_lines, digest
            ).alias("digests")
            row_id = F.monotonically_increasing_id().alias("row")
            return stored(
                features.select(row_id, *columns, "n_words", "buckets"), "seam-features"
            )

        return cls(
            ngrams,
            *run_concurrently(
                docs.sparkSession,
                materialize_line_features,
                materialize_document_features,
            ),
        )

    def histogram(self) -> np.ndarray:
        """Count the features in each hash bucket across the corpus."""
        ngrams = self.ngrams

        def compute_partial_histogram(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            buckets, offsets = ngrams.unpack(batch["buckets"])
            occurrences = np.repeat(
                batch["occurrences"].to_numpy().astype(np.float64), np.diff(offsets)
            )
            yield 0, np.bincount(buckets, occurrences, ngrams.buckets)

        features = self.lines.select("buckets", "occurrences").union(
            self.documents.selectExpr("buckets", "1L")
        )
        return sum_arrays(features, compute_partial_histogram, ngrams.buckets).get(
            0, np.zeros(ngrams.buckets)
        )

    def weigh(self, log_ratios: np.ndarray) -> DataFrame:
        """Sum ``log_ratios`` over each row's features, returning ``(key, doc_id, n_words, n_features, weight)``."""
        ngrams = self.ngrams

        def aggregate_features(packed_buckets: pa.Array) -> list:
            buckets, offsets = ngrams.unpack(packed_buckets)
            return [np.diff(offsets), ragged.totals(log_ratios.take(buckets), offsets)]

        def compute_weights(df: DataFrame, *passthrough_columns: str) -> DataFrame:
            weighted_df = with_arrow_columns(
                df,
                [F.col("buckets")],
                aggregate_features,
                "n_features bigint, weight bigint",
                _CHUNK_BYTES,
            )
            return weighted_df.select(*passthrough_columns, "n_features", "weight")

        doc_columns = ["row", "key", "n_words"]
        doc_lines = self.documents.select(
            *doc_columns, F.posexplode("digests").alias("place", "digest")
        )
        line_weights = skew_join(
            doc_lines,
            compute_weights(self.lines, "digest"),
            "digest",
            ["row", "place"],
            "inner",
        )
        partial_weights = compute_weights(self.documents, *doc_columns).unionByName(
            line_weights.drop("place", "digest")
        )
        doc_weights = partial_weights.groupBy(*doc_columns).agg(
            *(F.sum(name).alias(name) for name in ("n_features", "weight"))
        )
        return doc_weights.select(
            "key", "key.doc_id", "n_words", "n_features", "weight"
        )


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to source probability, scaled by 1,000 and rounded down.

    Add-one (Laplace) smoothing is applied to both histograms.
    """
    ratios = (
        (target + 1)
        * (source.sum() + len(source))
        / ((source + 1) * (target.sum() + len(target)))
    )
    return np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def importance_weights(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Compute ``(key, doc_id, n_words, n_features, weight)`` for every row of ``docs``.

    ``weight`` is the natural log-likelihood ratio of the text's n-grams under ``target`` versus ``docs``, scaled by
    1,000. A text that is null, empty or has no words has no features and weight 0. Duplicate rows are counted and
    returned separately. An empty target is treated as the uniform distribution. Other columns are ignored.
    Time and memory are linear in text length, at about 40 bytes of memory per input byte.
    """
    target_docs = target.select(F.lit(0).alias("doc_id"), "text")
    source_segments, target_histogram = run_concurrently(
        docs.sparkSession,
        lambda: Segments.of(docs, ngrams),
        lambda: Segments.of(target_docs, ngrams).histogram(),
    )
    return stored(
        source_segments.weigh(
            bucket_log_ratios(source_segments.histogram(), target_histogram)
        ),
        "importance-weights",
    )


def draw(
    weights: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Sample a fraction ``share`` of the rows with at least ``min_words`` words, in proportion to their importance.

    Adds ``score``, the weight plus Gumbel noise that depends only on ``seed`` and ``doc_id``. The top-scoring rows are
    sampled and get a 1-based ``rank``; other rows have a null rank. The sample size is rounded down. Ties are broken
    by ascending id; a null id is hashed as an empty string and sorts last. Duplicate rows get consecutive ranks.
    """
    id_hash = F.sha2(
        F.concat_ws("", F.lit(f"{seed:d}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (
        F.conv(F.substring(id_hash, 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    scored_df = weights.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size = math.floor(Fraction(str(share)) * weights.filter(is_eligible).count())
    indexed_df = add_row_index(
        scored_df.filter(is_eligible), _SCORE_DESC_ORDER, name="rank"
    )
    ranked_df = indexed_df.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`draw`, unchanged. All duplicates of a sampled row are kept."""
    sampled_df = draw(importance_weights(docs, target), share, min_words, seed).filter(
        "rank IS NOT NULL"
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return broadcast_or_skew_join(
        keyed_docs, sampled_df.select("key").distinct(), "key", ["key"], "inner"
    ).select("row.*")
