"""Exact substring deduplication using sharded suffix arrays.

All occurrences of a substring must land in the same shard. Each substring is therefore assigned an anchor (its
minimizer) and routed by that anchor's partition key, ``home``. The key is derived from one text containing the
anchor, so the substrings of a long duplicated passage are shuffled as a single fragment. A substring whose anchor
is unique in the corpus cannot be a duplicate and is filtered out before the shuffle. Each shard builds a suffix
array, in which equal substrings are adjacent.

Keys too large for one shard are salted. Each salted partition is deduplicated locally, and the remaining first
occurrences are then deduplicated across partitions by digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmroom.llm import ragged, spans
from filmroom.llm.blocks import FeatureCounts, TextBlocks
from filmroom.llm.frames import digest, sanitize_text
from filmroom.llm.induced_sorting import permuted_lcp, suffix_array
from filmroom.operators.joins import broadcast_or_skew_join
from filmroom.session import stored

SHARD_BYTES = 1 << 18
HOME_BYTES = 1 << 20

# Texts are split into segments of this many start positions, which bounds fragment size regardless of text length.
STRETCH_STARTS = 1 << 15

_TASK_BYTES = 1 << 21
_CACHED_BYTES = 1 << 16
_FRAGMENT_SCHEMA = (
    "home bigint, doc_id bigint, digest binary, start int, content binary"
)
_MATCH_SCHEMA = "doc_id bigint, digest binary, start int, end int, undecided binary"


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross documents, may overlap,
    and are matched against the original input. Each input row yields ``doc_id``, ``n_bytes``, ``removed``
    (the maximal removed spans) and ``kept`` (the remaining bytes; a span may split a multi-byte character).

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts sharing an id are ordered by digest. Other columns are ignored.
    Texts are never truncated, so each must fit in a single task's memory.
    """
    if min_bytes < 12:
        raise ValueError("repeats must have at least 12 bytes")
    corpus = TextBlocks.of(docs)
    fragments = corpus.with_tally(
        lambda block: _Anchors.of(block, min_bytes).features(block),
        lambda block, anchor_counts: _Anchors.of(block, min_bytes).fragments(
            block, anchor_counts
        ),
        _FRAGMENT_SCHEMA,
    )
    duplicate_spans = _find_repeats(stored(fragments, "fragments"), min_bytes)
    merged_spans = duplicate_spans.groupBy("digest").agg(
        spans.merge_spans(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id")
    duplicate_docs = corpus.members.filter(F.col("n_bytes") >= min_bytes).groupBy(
        "digest"
    )
    duplicate_docs = duplicate_docs.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("content")
    )
    texts = texts.withColumns(
        {"digest": digest(F.col("content")), "size": F.length("content")}
    )
    full_span = F.array(spans.span(F.lit(0), F.col("size")))
    removed = F.when(sort_key != F.col("first"), full_span).otherwise(
        F.coalesce("cuts", spans.empty_spans())
    )
    annotated = broadcast_or_skew_join(
        texts, merged_spans.join(duplicate_docs, "digest", "full"), "digest", ["doc_id"]
    ).withColumn("removed", removed)
    kept_slices = spans.slice_uncovered(
        F.col("removed"), F.col("content"), F.col("size"), F.substring
    )
    kept_bytes = F.array_join(kept_slices.cast("array<string>"), "").cast("binary")
    return annotated.select(
        "doc_id",
        F.col("size").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


def _find_repeats(fragments: DataFrame, length: int) -> DataFrame:
    """Return a ``(digest, start, end)`` byte span for each run of substrings that also occur earlier."""
    key_sizes = stored(
        fragments.groupBy("home").agg(F.sum(F.length("content")).alias("size")), "homes"
    )
    total_bytes = key_sizes.select(F.sum("size")).first()[0] or 0
    skewed_keys = key_sizes.filter(F.col("size") > HOME_BYTES).select(
        "home", F.ceil(F.col("size") / HOME_BYTES).alias("parts")
    )
    salt = F.pmod(F.xxhash64("digest", "start"), F.col("parts"))
    shard = F.pmod(F.xxhash64("home", salt), F.lit(total_bytes // SHARD_BYTES + 1))
    sharded = broadcast_or_skew_join(
        fragments, skewed_keys, "home", ["digest", "start"]
    ).withColumn("shard", shard)
    # Suffix sorting is expensive for its input size, so fix the partition count to stop Spark coalescing tasks.
    n_partitions = max(
        total_bytes // _TASK_BYTES,
        fragments.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = sharded.repartition(n_partitions, "shard")
    matches = sharded.groupBy("shard").applyInArrow(
        lambda rows: _search_shard(rows, length), _MATCH_SCHEMA
    )
    matches = stored(matches, "repeats")

    offsets = F.explode(F.sequence(F.lit(0), F.length("undecided") - length)).alias(
        "step"
    )
    substrings = matches.filter("undecided IS NOT NULL").select("*", offsets)
    substrings = substrings.select(
        "doc_id",
        "digest",
        (F.col("start") + F.col("step")).alias("start"),
        digest(F.substring("undecided", F.col("step") + 1, length)).alias("string"),
    )
    window = Window.partitionBy("string").orderBy(
        F.asc_nulls_last("doc_id"), "digest", "start"
    )
    cross_shard_duplicates = substrings.withColumn(
        "number", F.row_number().over(window)
    ).filter("number > 1")
    local_duplicates = matches.filter("undecided IS NULL").select(
        "digest", "start", "end"
    )
    return local_duplicates.union(
        cross_shard_duplicates.select("digest", "start", F.col("start") + length)
    )


def _search_shard(fragments: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate runs, plus the unresolved runs of its salted keys along with their bytes."""
    fragments = fragments.sort_by(
        [(name, "ascending") for name in ("doc_id", "digest", "start")]
    )
    data, offsets = ragged.unpack(fragments["content"])
    symbols = np.append(data + np.uint16(1), np.uint16(0))
    suffixes = suffix_array(symbols)
    group_offsets = np.append(
        np.flatnonzero(permuted_lcp(symbols, suffixes)[suffixes] < length),
        len(suffixes),
    )

    invalid, retained, unresolved, duplicate = range(4)
    n_starts = np.diff(offsets) - length + 1
    is_salted = fragments["parts"].is_valid().to_numpy()
    state = np.full(len(symbols), invalid, np.int8)
    state[ragged.positions(offsets[:-1], n_starts)] = np.repeat(
        np.where(is_salted, unresolved, retained), n_starts
    )
    is_valid = state[suffixes] != invalid
    earliest = np.minimum.reduceat(
        np.where(is_valid, suffixes, len(suffixes)), group_offsets[:-1]
    )
    state[
        suffixes[is_valid & (suffixes > np.repeat(earliest, np.diff(group_offsets)))]
    ] = duplicate

    run_offsets = ragged.run_offsets(state)
    output_mask = state[run_offsets[:-1]] >= unresolved
    run_starts = run_offsets[:-1][output_mask]
    sizes = np.diff(run_offsets)[output_mask] + length - 1
    fragment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    start = (
        fragments["start"].to_numpy()[fragment_idx] + run_starts - offsets[fragment_idx]
    )
    contents = [
        data[pos : pos + size].tobytes() if state[pos] == unresolved else None
        for pos, size in zip(run_starts, sizes)
    ]
    return pa.table(
        {
            "doc_id": fragments["doc_id"].take(fragment_idx),
            "digest": fragments["digest"].take(fragment_idx),
            "start": start.astype(np.int32),
            "end": (start + sizes).astype(np.int32),
            "undecided": pa.array(contents, pa.binary()),
        }
    )


@dataclass(frozen=True)
class _Anchors:
    """Runs of consecutive substrings in a block that share an anchor.

    Each run has a text index, a start offset within that text, a substring count and an anchor hash.
    """

    length: int
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, length: int) -> "_Anchors":
        empty_columns = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
        column_chunks = zip(
            empty_columns, *_anchor_runs(*ragged.unpack(block["text"]), length)
        )
        return cls(length, *map(np.concatenate, column_chunks))

    def features(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hashes and, for each, a key derived from its text and segment."""
        text_hashes = ragged.unpack(block["digest"])[0].view(np.uint64)[::2]
        segment_idx = (self.start // STRETCH_STARTS).astype(np.uint64)
        return self.hashes, (text_hashes[self.text] + segment_idx).astype(np.uint32)

    def fragments(self, block: pa.Table, anchor_counts: FeatureCounts) -> pa.Table:
        """Extract the bytes of runs with a non-unique anchor, merging adjacent runs that share a partition key."""
        occurrences, partition_keys = anchor_counts.of(self.hashes)
        text_idx, start, count, key = (
            values[occurrences > 1]
            for values in (self.text, self.start, self.count, partition_keys)
        )
        start_mask = (
            ragged.run_start_mask(text_idx)
            | ragged.run_start_mask(key)
            | (start % STRETCH_STARTS == 0)
        )
        start_mask[1:] |= start[1:] != (start + count)[:-1]
        sizes = (
            ragged.totals(count, np.flatnonzero(np.append(start_mask, True)))
            + self.length
            - 1
        )
        text_idx = text_idx[start_mask]
        start = start[start_mask]
        data, offsets = ragged.unpack(block["text"])
        return pa.table(
            {
                "home": key[start_mask].astype(np.int64),
                "doc_id": block["doc_id"].take(text_idx),
                "digest": block["digest"].take(text_idx),
                "start": start.astype(np.int32),
                "content": ragged.pack(
                    data[ragged.positions(offsets[text_idx] + start, sizes)],
                    ragged.lengths_to_offsets(sizes),
                ),
            }
        )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of anchor runs as arrays of text index, start offset, substring count and anchor hash.

    An anchor spans two thirds of a substring. It is the window whose first eight bytes have the lowest hash,
    with ties going to the leftmost.
    """
    anchor_bytes = 2 * length // 3
    n_starts = np.maximum(np.diff(offsets) - length + 1, 0)
    n_segments = -(-n_starts // STRETCH_STARTS)
    text_indices = ragged.owners(n_segments)
    segment_starts = ragged.positions(0, n_segments) * STRETCH_STARTS
    sizes = (
        np.minimum(n_starts[text_indices] - segment_starts, STRETCH_STARTS) + length - 1
    )
    for batch in ragged.slice_by_budget(sizes, _CACHED_BYTES):
        text_idx, starts, chunk_offsets = (
            text_indices[batch],
            segment_starts[batch],
            ragged.lengths_to_offsets(sizes[batch]),
        )
        chunk = np.concatenate(
            [
                data[pos : pos + size]
                for pos, size in zip(offsets[text_idx] + starts, sizes[batch])
            ]
        )
        sort_keys = ragged.sliding_uint64_view(chunk) * np.uint64(0x9E3779B97F4A7C15)
        sort_keys.view(np.uint32)[::2] = np.arange(len(sort_keys))
        anchor_pos = np.full(len(chunk), -1, np.int32)
        min_keys = ragged.sliding_min(sort_keys, length - anchor_bytes + 1)
        anchor_pos[: len(min_keys)] = min_keys.view(np.int32)[::2]
        anchor_pos[chunk_offsets[1:, None] - np.arange(1, length)] = -1

        run_offsets = ragged.run_offsets(anchor_pos)
        is_valid = anchor_pos[run_offsets[:-1]] >= 0
        run_starts = run_offsets[:-1][is_valid]
        segment_idx = ragged.owners(np.diff(np.searchsorted(run_starts, chunk_offsets)))
        hashes = ragged.window_hashes(
            chunk, anchor_pos[run_starts].astype(np.int64), anchor_bytes
        )
        yield text_idx[segment_idx], starts[segment_idx] + run_starts - chunk_offsets[
            segment_idx
        ], np.diff(run_offsets)[is_valid], hashes
