"""Exact, deterministic splitting, shuffling and batching. These operate on keys and never shuffle image data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.conditions import ALL, SINGLE_CONDITION_TARGETS
from filmroom.functions.expressions import array_of, ceil_div, seeded_digest
from filmroom.operators.ordering import FILE_ORDER, Order, add_row_index

TRAIN, VAL = "train", "val"
FIT_BATCH_SIZE = 128
SCORE_BATCH_SIZE = 512

_PREFIX_DIGITS = 4
_NUM_PREFIXES = 16**_PREFIX_DIGITS
_DIGEST_UPPER_BOUND = "g"
_ROTATIONS = 3


@dataclass(frozen=True)
class SplitRule:
    """Order rows by the seeded digest of their unique ``key`` and use the first ``ratio`` of them for training."""

    ratio: float = 0.9
    seed: int = 42
    key: str = "row_no"

    def __post_init__(self) -> None:
        if not 0 <= self.ratio <= 1:
            raise ValueError(f"ratio must lie between 0 and 1, not {self.ratio}")

    @property
    def digest(self) -> str:
        """The SQL expression for a row's digest."""
        return seeded_digest(self.key, self.seed)

    @property
    def share(self) -> Fraction:
        """The decimal ratio as an exact fraction, avoiding floating-point rounding."""
        return Fraction(str(self.ratio))

    def training_rows(self, row_count: int) -> int:
        """Return the size of the training split for a dataset of ``row_count`` rows."""
        return math.floor(self.share * row_count)


@dataclass(frozen=True)
class DigestBoundaries:
    """A dataset's row count and boundary digests, each with exactly the requested number of rows below it."""

    rows: int
    digests: list[str]


def find_digest_boundaries(
    df: DataFrame,
    dataset_filters: Sequence[str],
    digest_expr: str,
    get_ranks: Callable[[int], Sequence[int]],
) -> list[DigestBoundaries]:
    """Find each dataset's boundary digests at the ranks that ``get_ranks`` returns for its row count.

    Each dataset is defined by a SQL predicate on ``df``. To avoid a global sort, a histogram of 65,536 digest
    prefixes per dataset locates the prefix containing each rank, and only rows with those prefixes are sorted.
    Rows can then be split without a shuffle by comparing their digest with a boundary.
    """
    prefix_expr = f"int(conv(left(digest, {_PREFIX_DIGITS}), 16, 10))"
    bin_starts = array_of(
        f"if({predicate}, {index * _NUM_PREFIXES}, NULL)"
        for index, predicate in enumerate(dataset_filters)
    )
    binned_df = (
        df.selectExpr(f"{digest_expr} AS digest", f"{bin_starts} AS starts")
        .selectExpr("digest", "explode(starts) AS start")
        .filter("start IS NOT NULL")
        .selectExpr("digest", f"start + {prefix_expr} AS bin")
    )
    bin_counts = binned_df.groupBy("bin").count().toArrow()
    histogram = np.zeros(len(dataset_filters) * _NUM_PREFIXES, np.int64)
    histogram[bin_counts["bin"].to_numpy()] = bin_counts["count"].to_numpy()

    sizes, positions = [], []
    for index, counts in enumerate(
        histogram.reshape(len(dataset_filters), _NUM_PREFIXES)
    ):
        cumulative_counts = np.cumsum(counts)
        sizes.append(int(cumulative_counts[-1]))
        ranks = np.array(get_ranks(sizes[-1]), np.int64)
        prefixes = np.minimum(
            np.searchsorted(cumulative_counts, ranks, side="right"), _NUM_PREFIXES - 1
        )
        offsets = ranks - (cumulative_counts - counts)[prefixes]
        positions.append(
            list(zip((index * _NUM_PREFIXES + prefixes).tolist(), offsets.tolist()))
        )
    digests = _find_digests_at_offsets(
        binned_df, {pos for dataset in positions for pos in dataset}
    )
    return [
        DigestBoundaries(size, [digests[pos] for pos in dataset])
        for size, dataset in zip(sizes, positions)
    ]


def exact_split(df: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add a ``split`` column: ``train`` for exactly the rule's fraction of the rows and ``val`` for the rest."""
    return _split(df, rule)[0]


def split_sizes(
    manifest: DataFrame, rule: SplitRule = SplitRule(), batch_size: int = FIT_BATCH_SIZE
) -> DataFrame:
    """Return each split's row count, batch count and last batch size, for the full manifest and per condition."""
    count_exprs = [f"'{ALL}', count(*)"]
    count_exprs += [
        f"'{target.name}', count_if(path IS NOT NULL AND {target.is_sample})"
        for target in SINGLE_CONDITION_TARGETS
    ]
    train_count = f"(cast(total AS decimal(19)) * {rule.share.numerator} div {rule.share.denominator})"
    return (
        manifest.selectExpr(f"map({', '.join(count_exprs)}) AS totals")
        .selectExpr("explode(totals) AS (dataset, total)")
        .selectExpr(
            "dataset",
            f"stack(2, '{TRAIN}', {train_count}, '{VAL}', total - {train_count}) AS (split, n)",
        )
        .selectExpr(
            "*",
            f"{ceil_div('n', batch_size)} AS batches",
            f"int(if(n = 0, 0, (n - 1) % {batch_size} + 1)) AS last_batch",
        )
    )


def shuffle_epochs(
    df: DataFrame,
    epochs: int,
    rule: SplitRule = SplitRule(),
    batch_size: int = FIT_BATCH_SIZE,
) -> DataFrame:
    """Split the keys once, then assign a new ``row_idx`` and ``batch_no`` within each split for every epoch."""
    batched_df = assign_epoch_batches(
        assign_split_positions(df.select(rule.key), rule), epochs, rule.seed, batch_size
    )
    return batched_df.drop("place", "size")


def assign_split_positions(df: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add the columns needed to order any epoch: ``split``, its ``size`` and the row's 0-based index in it, ``place``."""
    split_df, row_count = _split(df, rule)
    train_count = rule.training_rows(row_count)
    indexed_df = add_row_index(
        split_df, Order.at_random(rule.seed, [rule.key], row_count), ["split"], "place"
    )
    return indexed_df.withColumn(
        "size",
        F.expr(f"if(split = '{TRAIN}', {train_count}L, {row_count - train_count}L)"),
    )


def assign_epoch_batches(
    indexed_df: DataFrame, epochs: int, seed: int = 42, batch_size: int = FIT_BATCH_SIZE
) -> DataFrame:
    """Repeat indexed samples for each ``epoch`` with a new ``row_idx`` and ``batch_no``, without sorting."""
    repeated_df = indexed_df.selectExpr(
        "*", f"explode(slice(sequence(0, {epochs:d}), 1, {epochs:d})) AS epoch"
    )
    permuted_df = permute(
        repeated_df, "place", "size", f"{seed:d}, epoch, split", "row_idx"
    )
    return permuted_df.withColumn("batch_no", F.expr(f"row_idx div {batch_size:d}"))


def permute(
    df: DataFrame, position: str, size: str, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` by mapping ``position`` through a random permutation of 0 .. ``size`` - 1 seeded by ``key``.

    Positions are arranged in a square grid whose last row may be incomplete. Grid rows and columns are rotated
    alternately, each by a hash of its index. Every rotation is a bijection, and each record's new position is
    computed independently of other records. ``position``, ``size`` and ``key`` are SQL expressions.
    """
    grid_df = df.selectExpr(
        "*", f"greatest(ceil(sqrt({size})), 1) AS _side", f"xxhash64({key}) AS _key"
    ).selectExpr(
        "*", f"{position} div _side AS _line", f"{position} % _side AS _column"
    )
    row_rotation = "_column", "_line", f"least(_side, {size} - _line * _side)"
    column_rotation = "_line", "_column", f"({size} - _column + _side - 1) div _side"
    for step, (shifted_col, fixed_col, length) in enumerate(
        (row_rotation, column_rotation) * _ROTATIONS
    ):
        shift = f"shiftrightunsigned(xxhash64(_key, {step}, {fixed_col}), 2)"
        grid_df = grid_df.withColumn(
            shifted_col, F.expr(f"({shifted_col} + {shift}) % ({length})")
        )
    return grid_df.withColumn(output_col, F.expr("_line * _side + _column")).drop(
        "_side", "_key", "_line", "_column"
    )


def assign_batches(
    df: DataFrame,
    batch_size: int = SCORE_BATCH_SIZE,
    order: Order = FILE_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Batch each group in order, adding ``batch_no``, ``slot`` and ``batch_size``. A partial last batch is kept."""
    batched_df = add_row_index(df, order, by, "_position").selectExpr(
        "* EXCEPT (_position)",
        f"_position div {batch_size:d} AS batch_no",
        f"int(_position % {batch_size:d}) AS slot",
    )
    return batched_df.selectExpr(
        "*",
        f"int(count(*) OVER (PARTITION BY {', '.join([*by, 'batch_no'])})) AS batch_size",
    )


def _split(df: DataFrame, rule: SplitRule) -> tuple[DataFrame, int]:
    (boundaries,) = find_digest_boundaries(
        df, ["true"], rule.digest, lambda size: [rule.training_rows(size)]
    )
    split_expr = f"if({rule.digest} < '{boundaries.digests[0]}', '{TRAIN}', '{VAL}')"
    return df.withColumn("split", F.expr(split_expr)), boundaries.rows


def _find_digests_at_offsets(
    binned_df: DataFrame, positions: set[tuple[int, int]]
) -> dict[tuple[int, int], str]:
    """Return the boundary digest for each (bin, offset). Offset 0 uses the bin's prefix, so it needs no scan."""
    lookup_positions = sorted(pos for pos in positions if pos[1] > 0)
    digests = {
        (bin_id, offset): f"{bin_id % _NUM_PREFIXES:0{_PREFIX_DIGITS}x}"
        for bin_id, offset in positions
    }
    if lookup_positions:
        matched_df = (
            binned_df.filter(
                f"bin IN ({', '.join(str(bin_id) for bin_id, _ in lookup_positions)})"
            )
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY bin ORDER BY digest) - 1 AS offset",
            )
            .filter(
                f"concat(bin, ':', offset) IN ({', '.join(f"'{bin_id}:{offset}'" for bin_id, offset in lookup_positions)})"
            )
        )
        digests |= dict.fromkeys(lookup_positions, _DIGEST_UPPER_BOUND)
        digests |= {(row.bin, row.offset): row.digest for row in matched_df.collect()}
    return digests
