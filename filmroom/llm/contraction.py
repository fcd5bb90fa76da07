"""Subtree aggregation over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes the leaves into their parents, then compresses single-child chains by splicing out a third of
their nodes. A removed node adds its partial sums to its parent. The forest shrinks geometrically regardless of
depth, so the number of rounds is logarithmic in its size and the total rows shuffled are a small multiple of
that size. Undoing the rounds in reverse order gives the total for every node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.session import Scratch

# Only one of two adjacent nodes can have the lower hash, so they are never both spliced in the same round.
_NODE_ACTION_SQL = """CASE WHEN leaf THEN 'raked'
                WHEN degree = 1 AND parent IS NOT NULL
                     AND xxhash64(node, round) < least(xxhash64(parent, round), xxhash64(child, round)) THEN 'spliced'
                ELSE 'stays' END AS fate"""


def subtree_totals(forest: DataFrame, value_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``node`` and ``n_children``, plus ``n_leaves`` and the sum of each of ``value_cols`` over its subtree.

    ``forest`` must be acyclic, with one row per 64-bit ``node``, its ``parent`` (null for a root), and integer
    ``value_cols``. A subtree includes its own root. Child values are pre-aggregated on the map side, so a parent
    may have any number of children.
    """
    scratch = Scratch("contraction")
    return _expand(
        contract(forest, scratch, value_cols), scratch, ["n_leaves", *value_cols]
    )


def contract(
    forest: DataFrame, scratch: Scratch, value_cols: Sequence[str] = ()
) -> list[DataFrame]:
    """Return one materialised table per round: its input nodes with their partial sums and action (``fate``)."""
    sum_cols = ["n_leaves", *value_cols]
    # Once a node has a single child left, the XOR of its child ids is that child's id.
    child_stats = (
        forest.groupBy("parent")
        .agg(F.count("*"), F.bit_xor("node"))
        .toDF("node", "degree", "child")
    )
    nodes = (
        forest.select("node", "parent", *value_cols)
        .join(child_stats, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "0 AS round",
            "coalesce(degree, 0) AS n_children",
            "coalesce(degree, 0) AS degree",
            "coalesce(child, 0) AS child",
            "bigint(degree IS NULL) AS n_leaves",
            *value_cols,
        )
    )
    rounds = [scratch.store(_rake(nodes, sum_cols))]
    while not rounds[-1].filter("fate = 'stays'").isEmpty():
        rounds.append(scratch.store(_rake(_compress(rounds[-1], sum_cols), sum_cols)))
    return rounds


def _rake(nodes: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Aggregate the leaves into their parents and assign each node's action (``fate``)."""
    leaves = nodes.filter("degree = 0 AND parent IS NOT NULL")
    messages = leaves.selectExpr(
        "parent AS receiver", "-1L AS degree", "node AS child", *sum_cols
    )
    raked = _apply_messages(
        nodes.withColumn("leaf", F.expr("degree = 0")), messages, ["child"]
    )
    return raked.selectExpr("* EXCEPT (leaf)", _NODE_ACTION_SQL)


def _compress(round_nodes: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Return the remaining nodes, with the parent and child of each spliced node linked to each other."""
    to_parent = f"struct(parent AS receiver, 0L AS parent, node ^ child AS child, {', '.join(sum_cols)})"
    zero_sums = ", ".join(f"0L AS {name}" for name in sum_cols)
    to_child = (
        f"struct(child AS receiver, node ^ parent AS parent, 0L AS child, {zero_sums})"
    )
    messages = round_nodes.filter("fate = 'spliced'").selectExpr(
        f"inline(array({to_parent}, {to_child}))"
    )
    remaining = (
        round_nodes.filter("fate = 'stays'")
        .drop("fate")
        .withColumn("round", F.col("round") + 1)
    )
    return _apply_messages(remaining, messages, ["parent", "child"])


def _apply_messages(
    nodes: DataFrame, messages: DataFrame, link_cols: list[str]
) -> DataFrame:
    """Aggregate ``messages`` by ``receiver`` and apply them to ``nodes``: XOR ``link_cols`` and add the rest."""
    names = [name for name in messages.columns if name != "receiver"]
    aggregates = (
        (F.bit_xor if name in link_cols else F.sum)(name).alias(name) for name in names
    )
    merged = messages.groupBy(F.col("receiver").alias("node")).agg(
        F.struct(*aggregates).alias("note")
    )
    updates = {
        name: F.expr(
            f"{name} {'^' if name in link_cols else '+'} coalesce(note.{name}, 0)"
        )
        for name in names
    }
    return nodes.join(merged, "node", "left").withColumns(updates).drop("note")


def _expand(
    rounds: list[DataFrame], scratch: Scratch, sum_cols: list[str]
) -> DataFrame:
    """Undo the rounds to compute totals. Raked nodes are already complete; spliced nodes add their child's total.

    The totals so far replace each round's table as it is undone, so the query plan does not grow with the rounds.
    """
    columns = ["node", "n_children", *sum_cols]
    parent_sql = ", ".join(
        [
            "above.node",
            "above.n_children",
            *(f"above.{name} + {name} AS {name}" for name in sum_cols),
        ]
    )
    child_and_parent_sql = (
        f"inline(array(struct({', '.join(columns)}), struct({parent_sql})))"
    )
    totals = rounds[-1].select(*columns)
    for round_nodes in reversed(rounds[:-1]):
        spliced = (
            round_nodes.filter("fate = 'spliced'")
            .select(F.struct(*columns), "child")
            .toDF("above", "node")
        )
        restored = (
            totals.join(spliced, "node", "left")
            .selectExpr(child_and_parent_sql)
            .filter("node IS NOT NULL")
        )
        raked = round_nodes.filter("fate = 'raked'").select(*columns)
        totals = scratch.store(restored.union(raked), replacing=[totals, round_nodes])
    return totals
