"""Corpus-wide counts of hashed features, for operators that have about as many features as words.

One row per feature would be ten times the size of the text. Instead, distinct texts are grouped into blocks of a
few megabytes. Each block pre-aggregates its features and shuffles them to hash buckets as packed arrays, about four
bytes each, and each bucket returns the features that occur more than once. A feature costs one entry per block
regardless of its frequency. Block assignment depends only on the texts, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmroom.llm import ragged
from filmroom.llm.frames import digest, limit_arrow_batch_size, sanitize_text
from filmroom.operators.sizing import MEGABYTE
from filmroom.session import stored

BLOCK_BYTES = 2 * MEGABYTE

_BLOCKS_PER_BUCKET = 4
_ROW_BYTES = 64
_MAX_CACHED_TEXTS = 200_000
_MESSAGE_SCHEMA = "block int, bucket int, tails binary, counts binary, marks binary"

FeatureExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]


class FeatureCounts:
    """Lookup table of corpus-wide counts for one block's features.

    Features are keyed by their bucket and 32 more bits of hash. The rare features that collide are counted
    together, consistently across blocks, so a count may be an overestimate but never an underestimate.
    """

    def __init__(self, responses: pa.Table, buckets: int) -> None:
        bucket_ids, tails, counts, marks = _open(responses, "bucket")
        self._slots = pd.Index(bucket_ids.astype(np.uint64) << np.uint64(32) | tails)
        self._counts = np.append(counts, np.uint32(1))
        self._marks = np.append(marks, np.uint32(0))
        self._buckets = buckets

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's count and, for a repeated feature, the minimum mark across its occurrences."""
        indices = self._slots.get_indexer(_slots(hashes, self._buckets))
        return self._counts[indices], self._marks[indices]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus as ``members(doc_id, digest, n_bytes)``, one per input row, and ``texts(block, digest, doc_id, text)``.

    ``texts`` holds each distinct text once, with its smallest id, sorted by digest within each block.
    """

    members: DataFrame
    texts: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> "TextBlocks":
        """Group the texts of ``docs`` into blocks, treating null as empty. Deduplication starts on the map side."""
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        texts = texts.withColumn("digest", digest(F.col("text")))
        members = stored(
            texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes")),
            "text-digests",
        )
        total_bytes = (
            members.select(F.sum(F.col("n_bytes") + _ROW_BYTES)).first()[0] or 0
        )
        n_blocks = max(
            -(-total_bytes // BLOCK_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        locally_deduped = limit_arrow_batch_size(texts).mapInArrow(
            _drop_local_duplicates, texts.schema
        )
        with_block = locally_deduped.withColumn(
            "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).cast("int")
        )
        dedup_window = Window.partitionBy("block", "digest").orderBy(
            F.asc_nulls_last("doc_id")
        )
        ranked = with_block.repartition("block").withColumn(
            "copy", F.row_number().over(dedup_window)
        )
        return cls(
            members,
            ranked.where("copy = 1").drop("copy"),
            -(-n_blocks // _BLOCKS_PER_BUCKET),
        )

    def with_tally(
        self,
        extract_features: FeatureExtractor,
        finalize: Callable[[pa.Table, FeatureCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count features across all blocks, then call ``finalize`` on each block with its feature counts.

        ``extract_features`` returns a block's 64-bit hashes, one per occurrence, and optionally a 32-bit mark for each.
        """
        buckets = self.buckets

        def count_block_features(block: pa.Table) -> pa.Table:
            return _partition_features(
                block["block"][0].as_py(), *extract_features(block), buckets
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return finalize(block.sort_by("digest"), FeatureCounts(responses, buckets))

        messages = self.texts.groupBy("block").applyInArrow(
            count_block_features, _MESSAGE_SCHEMA
        )
        responses = messages.groupBy("bucket").applyInArrow(
            _aggregate_messages, _MESSAGE_SCHEMA
        )
        return (
            self.texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(finalize_block, schema)
        )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose text this task has already emitted with an equal or smaller id, using a bounded cache."""
    min_keys: dict[bytes, tuple] = {}
    for batch in batches:
        if len(min_keys) > _MAX_CACHED_TEXTS:
            min_keys.clear()
        selected_rows = {}
        for row, (text_digest, doc_id) in enumerate(
            zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist())
        ):
            sort_key = (doc_id is None, doc_id or 0)
            if text_digest not in min_keys or sort_key < min_keys[text_digest]:
                min_keys[text_digest], selected_rows[text_digest] = sort_key, row
        yield batch.take(pa.array(selected_rows.values(), pa.int64()))


def _slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return keys with the bucket id in the upper 32 bits and the hash's lower 32 bits unchanged."""
    low_mask = np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) & ~low_mask) | (
        hashes & low_mask
    )


def _partition_features(
    block_id: int, hashes: np.ndarray, marks: np.ndarray | None, buckets: int
) -> pa.Table:
    slots = _slots(hashes, buckets)
    marks = np.zeros(len(slots), np.uint32) if marks is None else marks[slots.argsort()]
    slots.sort()
    runs = ragged.run_offsets(slots)
    slots = slots[runs[:-1]]
    counts = np.diff(runs)
    marks = np.minimum.reduceat(marks, runs[:-1])
    bucket_ids = slots >> np.uint64(32)
    offsets = ragged.run_offsets(bucket_ids)
    return _pack_messages(
        np.full(len(offsets) - 1, block_id),
        bucket_ids[offsets[:-1]],
        offsets,
        slots,
        counts,
        marks,
    )


def _aggregate_messages(letters: pa.Table) -> pa.Table:
    block_ids, tails, counts, marks = _open(letters, "block")
    sorted_keys = np.sort(
        tails.astype(np.uint64) << np.uint64(32)
        | np.arange(len(tails), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    runs = ragged.run_offsets(sorted_keys >> np.uint64(32))
    totals = np.minimum(ragged.totals(counts[order], runs), np.iinfo(np.uint32).max)
    min_marks = np.minimum.reduceat(marks[order], runs[:-1])

    repeated = np.flatnonzero(totals > 1)
    entries, entry_offsets = ragged.take(order, runs, repeated)
    block_order = entries.argsort()
    entries = entries[block_order]
    features = np.repeat(repeated, np.diff(entry_offsets))[block_order]
    offsets = ragged.run_offsets(block_ids[entries])
    bucket_ids = np.full(len(offsets) - 1, letters["bucket"][0].as_py())
    return _pack_messages(
        block_ids[entries[offsets[:-1]]],
        bucket_ids,
        offsets,
        tails[entries],
        totals[features],
        min_marks[features],
    )


def _pack_messages(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    offsets: np.ndarray,
    *entries: np.ndarray,
) -> pa.Table:
    packed = [ragged.pack(values.astype(np.uint32), offsets) for values in entries]
    names = ["block", "bucket", "tails", "counts", "marks"]
    return pa.table(
        [block_ids.astype(np.int32), bucket_ids.astype(np.int32), *packed], names
    )


def _open(letters: pa.Table, sender_col: str) -> tuple[np.ndarray, ...]:
    """Unpack messages into the sender id, tail (lower 32 hash bits), count and mark of each entry."""
    (tails, offsets), (counts, _), (marks, _) = (
        ragged.unpack(letters[name]) for name in ("tails", "counts", "marks")
    )
    sender_ids = np.repeat(letters[sender_col].to_numpy(), np.diff(offsets) // 4)
    return (
        sender_ids,
        tails.view(np.uint32),
        counts.view(np.uint32),
        marks.view(np.uint32),
    )
