"""Build a prefix trie of conversations and measure the savings from deduplicating shared prefixes.

Each node represents a prefix of turns. Its key is the XOR of the 128-bit hashes of each turn and its position.
Because that is a cumulative aggregate, all depths are computed at once and no text is shuffled. Subtree totals are
computed by :mod:`filmroom.llm.contraction`.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.llm.contraction import subtree_totals
from filmroom.llm.frames import digest, limit_arrow_batch_size, sanitize_text
from filmroom.operators.joins import skew_join
from filmroom.operators.ordering import Order, add_row_index, add_preceding_aggregates
from filmroom.session import stored

PIECE_BITS = 16

_TURN_ORDER = Order(("turn", "content"), Order.by_number("turn").ranges)
# Two independent hashes of a turn and its position, each computed from one half of the turn's digest.
_TURN_HASH_EXPRS = {
    "high": "xxhash64(depth, substring(content, 1, 8))",
    "low": "xxhash64(depth, substring(content, 9, 8))",
}


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to the ``key`` of its terminal node.

    A node's members are the conversations that start with its prefix. ``nodes`` has these columns:

    - ``key``: the hash of the prefix.
    - ``content``: the digest of the last turn.
    - ``conv_id``, ``depth``: the smallest member id and the number of turns. Together they also identify the node.
    - ``parent_conv_id``: null for the root.
    - ``n_convs``, ``n_children``, ``n_leaves``: the number of members, children, and leaves in the subtree.
    - ``saved_tokens``: the subtree sum of each node's character count times ``n_convs - 1``.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn. ``turns`` must be the trie's source table."""
        distinct_turns = (
            _select_turn_contents(turns)
            .dropDuplicates(["conv_id", "content"])
            .select("conv_id", "content", "role", "text")
        )
        return self.nodes.join(distinct_turns, ["conv_id", "content"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the hash of the sorted, comma-separated ids of the conversations ending at each node.

        There can be any number of duplicate conversations, so ids are concatenated in bounded chunks across tasks.
        Only the hashing, which cannot be parallelized, reads a node's chunks sequentially.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        chunks = self.endings.groupBy(
            "key", F.shiftright("conv_id", PIECE_BITS).alias("piece")
        ).agg(joined_ids)
        sorted_chunks = (
            chunks.repartition("key")
            .sortWithinPartitions("key", "piece")
            .select("key.*", "ids")
        )
        digests = limit_arrow_batch_size(sorted_chunks).mapInArrow(
            _hash_pieces, "high bigint, low bigint, ends_sha256 string"
        )
        keyed_digests = digests.select(
            F.struct("high", "low").alias("key"), "ends_sha256"
        )
        return self.nodes.join(keyed_digests, "key", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from ``turns(conv_id, turn, role, text)``. ``conversations(conv_id)`` can add empty conversations.

    Turns are sorted by ``turn``, nulls first; its values are only used for ordering. Ties are broken by a digest of
    role and text, and a duplicate row counts as an additional turn. A null role or text is treated as empty. Rows
    with a null ``conv_id`` are dropped, and the trie has no root if there are no conversations. Other columns are
    ignored. Each text is hashed once regardless of length, and long conversations are distributed across tasks.
    """
    node_paths = stored(_build_node_paths(turns, conversations), "trie-visits")
    node_stats = node_paths.groupBy("key", "above", "depth", "content", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    # Keys are too wide to aggregate with XOR, so assign surrogate ids. Materialize the result to keep them stable.
    indexed_nodes = stored(
        node_stats.withColumn("node", F.monotonically_increasing_id()), "trie-nodes"
    )
    parents = indexed_nodes.selectExpr(
        "key AS above", "node AS parent", "conv_id AS parent_conv_id"
    )
    linked_nodes = stored(
        skew_join(indexed_nodes, parents, "above", ["node"]).drop("above"), "trie-links"
    )

    node_savings = linked_nodes.selectExpr(
        "node", "parent", "(n_convs - 1) * chars AS saved_tokens"
    )
    nodes = linked_nodes.join(
        subtree_totals(node_savings, ["saved_tokens"]), "node"
    ).drop("node", "parent", "chars")
    terminal_key = F.struct(
        *(F.max_by(f"key.{field}", "depth").alias(field) for field in _TURN_HASH_EXPRS)
    )
    return PrefixTrie(
        nodes, node_paths.groupBy("conv_id").agg(terminal_key.alias("key"))
    )


def _select_turn_contents(turns: DataFrame) -> DataFrame:
    role = sanitize_text("role")
    text = sanitize_text()
    content_digest = digest(F.concat_ws(":", F.octet_length(role), role, text))
    columns = (
        role.alias("role"),
        text.alias("text"),
        content_digest.alias("content"),
        F.length(text).cast("long").alias("chars"),
    )
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), *columns
    )


def _build_node_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per node on each conversation's path, with the node's ``key`` and its parent key in ``above``."""
    turn_metadata = stored(
        _select_turn_contents(turns).drop("role", "text"), "trie-turns"
    )
    indexed_turns = add_row_index(turn_metadata, _TURN_ORDER, ["conv_id"], "depth")
    key_fields_sql = ", ".join(
        f"{field} ^ {hash_expr} AS {field}"
        for field, hash_expr in _TURN_HASH_EXPRS.items()
    )
    non_root_rows = add_preceding_aggregates(
        indexed_turns,
        "bit_xor",
        _TURN_HASH_EXPRS,
        Order.by_position("depth"),
        ["conv_id"],
        "0L",
    ).selectExpr(
        "conv_id",
        f"struct({key_fields_sql}) AS key",
        "struct(high, low) AS above",
        "depth + 1 AS depth",
        "content",
        "chars",
    )
    conv_ids = turn_metadata.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").na.drop())
    root_rows = conv_ids.distinct().selectExpr(
        "conv_id", "struct(0L AS high, 0L AS low) AS key", "0L AS depth", "0L AS chars"
    )
    return non_root_rows.unionByName(root_rows, allowMissingColumns=True)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, chunks in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256(next(chunks)[2].encode())
            for _, _, ids in chunks:
                hasher.update(f",{ids}".encode())
            yield *key, hasher.hexdigest()

    for output_rows in batched(iter_digests(), 10_000):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*output_rows)],
            ["high", "low", "ends_sha256"],
        )
