"""Near-duplicate document clustering with an exact Jaccard similarity join on word shingles (after Xiao et al., 2008).

With shingles ordered rarest first, two sets that reach the threshold share a shingle in their prefixes. Joining on
those shingles generates candidate pairs, which are pruned by length, positional and suffix filters. Each remaining
pair is verified once against its full sets.

To avoid all-pairs comparison in large groups of near duplicates, the texts in each shingle's posting list are first
compared with one pivot, which connects most groups in linear work. After that, only texts in different components
are compared. Skipped pairs cannot affect the connected components.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmroom.llm import shingles
from filmroom.llm.blocks import TextBlocks
from filmroom.llm.components import connected_components
from filmroom.llm.frames import digest, sanitize_text
from filmroom.operators.joins import KeyFilter, broadcast_or_skew_join, skew_join
from filmroom.session import Scratch, stored

# Posting lists are compared in tiles of about this many texts per side, to spread hot shingles across tasks.
TILE_TEXTS = 512

# Run another pivot round while more than this many candidate pairs remain per prefix entry, provided that the
# last round reduced the pair count to at most this fraction of its previous value.
MEETINGS_PER_ENTRY = 32
_MAX_REMAINING_RATIO = 0.75

_ENTRY_COLUMNS = ("position", "node", "size", *shingles.SIGNATURE_COLUMNS)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """``members(doc_id, text_id)`` for every row, and ``links(left_id, right_id, similarity)`` between ``text_id``s."""

    members: DataFrame
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are
    split on ASCII whitespace, A to Z are lowercased, and a text of fewer than ``shingle_words`` words is one shingle.

    A null or wordless text has no shingles or links and keeps its own id. Duplicate rows each produce an output
    row. A row with a null id joins its group but cannot supply the ``component_id``. Other columns are ignored.
    Texts are never truncated, so each text and its shingles must fit in one task's memory.
    """
    return _assign_duplicate_groups(docs, shingle_words, threshold).drop(
        "digest", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of :func:`near_duplicate_groups`.

    Ties on id are broken by the smallest digest, then arbitrarily among rows with the same id and text. Rows
    without words belong to no group and are all kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, threshold).filter(
        "n_shingles > 0"
    )
    members = members.groupBy("root", F.struct("doc_id", "digest").alias("key")).count()
    members = stored(members, "group-members")
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.sum("count").alias("rows"))
        .filter("rows > 1")
    )
    keep_flags = broadcast_or_skew_join(
        members, duplicate_groups, "root", ["key"], "inner"
    ).withColumn("stays", sort_key == F.col("first"))
    keep_flags = keep_flags.filter("NOT stays OR count > 1").select("key", "stays")

    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(sanitize_text()).alias("digest"),
    )
    flagged_docs = broadcast_or_skew_join(
        docs.select(join_key.alias("key"), F.struct("*").alias("row")),
        keep_flags,
        "key",
        ["key"],
    )
    return (
        flagged_docs.filter("stays IS NULL")
        .union(flagged_docs.filter("stays").dropDuplicates(["key"]))
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Return each linked pair of distinct texts once, with its exact similarity. A text is identified by its smallest id.

    Links and edge cases follow :func:`near_duplicate_groups`. Prefer that function if only groups are needed: a
    thousand near duplicates produce half a million links.
    """
    corpus, profiles, exact_threshold = _profile_corpus(docs, shingle_words, threshold)
    entries = _prefix_entries(profiles)
    candidates = _remaining_candidate_pairs(
        entries,
        stored(_unresolved_posting_lists(entries), "prefix-lists"),
        exact_threshold,
    )
    links = _verify(candidates, profiles, exact_threshold, None).filter("linked")
    for side, other_side in (("left", "right"), ("right", "left")):
        links = skew_join(
            links,
            profiles.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"),
            side,
            [other_side],
            "inner",
        )
    members = skew_join(
        corpus.members,
        profiles.selectExpr("digest", "doc_id AS text_id"),
        "digest",
        ["doc_id"],
        "inner",
    )
    return SimilarityJoinResult(
        members.select("doc_id", "text_id"),
        links.select("left_id", "right_id", "similarity"),
    )


def _profile_corpus(
    docs: DataFrame, width: int, threshold: float
) -> tuple[TextBlocks, DataFrame, Fraction]:
    """Return the corpus, each distinct text's stored profile, and the threshold as a fraction to avoid float rounding."""
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    corpus = TextBlocks.of(docs)
    profiles = corpus.with_tally(
        lambda block: (shingles.shingle_sets(block["text"], width)[0], None),
        lambda block, shingle_counts: shingles.build_profiles(
            block, shingle_counts, width, exact_threshold
        ),
        shingles.PROFILE_SCHEMA,
    )
    return corpus, stored(profiles, "shingle-profiles"), exact_threshold


def _prefix_entries(profiles: DataFrame) -> DataFrame:
    """Explode profiles to one row per text and shared prefix shingle. Each text starts as its own component's root."""
    return profiles.select(
        "node", "size", F.col("node").alias("root"), F.inline("prefix")
    )


def _assign_duplicate_groups(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    corpus, profiles, exact_threshold = _profile_corpus(docs, width, threshold)
    with Scratch("prefix-join") as scratch:
        roots = _cluster_similar_texts(profiles, exact_threshold, scratch)
    texts = profiles.select("node", "digest", "doc_id", "size").join(
        roots, "node", "left"
    )
    texts = stored(texts.withColumn("root", F.coalesce("root", "node")), "text-groups")
    group_ids = texts.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    labelled_texts = skew_join(
        texts.drop("doc_id"), group_ids, "root", ["node"], "inner"
    )
    component_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return skew_join(
        corpus.members, labelled_texts, "digest", ["doc_id"], "inner"
    ).select(
        "doc_id",
        "digest",
        "root",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def _cluster_similar_texts(
    profiles: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return ``(node, root)`` for each text connected to an earlier one. The result does not depend on ``scratch``."""
    entries = _prefix_entries(profiles)
    verified_pairs = None
    previous_pair_count = None
    posting_lists = scratch.store(_unresolved_posting_lists(entries))
    while True:
        with_pivots = skew_join(
            entries,
            posting_lists.select("shingle", "pivot", "pivot_root"),
            "shingle",
            ["node"],
            "inner",
        )
        candidates = with_pivots.filter("root != pivot_root").select(
            F.struct(*_ENTRY_COLUMNS).alias("x"), F.col("pivot").alias("y")
        )
        verified_pairs = _verify(
            candidates.filter(_candidate_filter(threshold)),
            profiles,
            threshold,
            verified_pairs,
        )
        roots = connected_components(verified_pairs.filter("linked"))

        non_pivots = (
            with_pivots.filter("node != pivot.node")
            .select("shingle", *_ENTRY_COLUMNS)
            .join(roots, "node", "left")
        )
        entries = scratch.store(
            non_pivots.withColumn("root", F.coalesce("root", "node")),
            replacing=[entries, posting_lists],
        )
        posting_lists = scratch.store(_unresolved_posting_lists(entries))
        pair_count, entry_count = posting_lists.selectExpr(
            "sum(double(texts) * (texts - major.texts))", "sum(texts)"
        ).first()
        if not entry_count:
            return roots
        if pair_count <= MEETINGS_PER_ENTRY * entry_count or (
            previous_pair_count
            and pair_count > _MAX_REMAINING_RATIO * previous_pair_count
        ):
            verified_pairs = _verify(
                _remaining_candidate_pairs(entries, posting_lists, threshold),
                profiles,
                threshold,
                verified_pairs,
            )
            return connected_components(verified_pairs.filter("linked"))
        previous_pair_count = pair_count


def _unresolved_posting_lists(entries: DataFrame) -> DataFrame:
    """Return the shingles whose texts span multiple components, each with its largest component and a pivot from it.

    The pivot is the text with the fewest rarer shingles, which makes it the most representative.
    """
    components = entries.groupBy("shingle", "root").agg(
        F.count("*").alias("texts"), F.min(F.struct(*_ENTRY_COLUMNS)).alias("pivot")
    )
    largest_component = F.min(
        F.struct((-F.col("texts")).alias("rank"), "pivot", "root", "texts")
    )
    posting_lists = components.groupBy("shingle").agg(
        F.sum("texts").alias("texts"), largest_component.alias("major")
    )
    return posting_lists.filter("texts > major.texts").selectExpr(
        "*", "major.pivot", "major.root AS pivot_root"
    )


def _remaining_candidate_pairs(
    entries: DataFrame, posting_lists: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each shingle, pair every text outside the largest component with the texts in other components."""
    tiling = posting_lists.select(
        "shingle",
        "pivot_root",
        F.ceil((F.col("texts") - F.col("major.texts")) / TILE_TEXTS).alias("rows"),
        F.ceil(F.col("texts") / TILE_TEXTS).alias("columns"),
    )
    entries = skew_join(entries, tiling, "shingle", ["node"], "inner")

    def assign_tiles(
        df: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            F.pmod(F.xxhash64("node"), F.col(hashed_axis)).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)).alias(
                replicated_axis
            ),
            F.struct(
                *_ENTRY_COLUMNS, "root", F.expr("root = pivot_root AS major")
            ).alias(alias),
        )

    minor_entries = assign_tiles(
        entries.filter("root != pivot_root"), "x", "rows", "columns"
    )
    pairs = minor_entries.join(
        assign_tiles(entries, "y", "columns", "rows"), ["shingle", "rows", "columns"]
    )
    return pairs.filter(
        F.expr("y.major OR x.root < y.root") & _candidate_filter(threshold)
    )


def _candidate_filter(threshold: Fraction) -> Column:
    """Build the length, positional and suffix filters. Every true match passes them at its first shared shingle."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    length_filter = f"{denominator} * least(x.size, y.size) >= {numerator} * greatest(x.size, y.size)"
    max_overlap = "least(x.size - x.position, y.size - y.position)"
    positional_filter = (
        f"{denominator + numerator} * {max_overlap} >= {numerator} * (x.size + y.size)"
    )
    # Each differing parity bit in the signatures means the suffixes differ by at least one shingle in that bucket.
    hamming_distance = " + ".join(
        f"bit_count(x.{column} ^ y.{column})" for column in shingles.SIGNATURE_COLUMNS
    )
    suffix_filter = f"{denominator + numerator} * (x.position + y.position + {hamming_distance}) <= {denominator - numerator} * (x.size + y.size)"
    return F.expr(f"{length_filter} AND {positional_filter} AND {suffix_filter}")


def _verify(
    meetings: DataFrame,
    profiles: DataFrame,
    threshold: Fraction,
    judged: DataFrame | None,
) -> DataFrame:
    """Verify the new candidate pairs in ``meetings`` and append them to ``judged(left, right, similarity, linked)``."""
    pairs = meetings.selectExpr(
        "least(x.node, y.node) AS left", "greatest(x.node, y.node) AS right"
    ).distinct()
    if judged is not None:
        pairs = pairs.join(judged, ["left", "right"], "left_anti")
    with Scratch("candidate-pairs") as scratch:
        verified_pairs = stored(
            _verify_candidates(scratch.store(pairs), profiles, threshold),
            "verified-pairs",
        )
    return verified_pairs if judged is None else judged.union(verified_pairs)


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each pair's exact Jaccard ``similarity``, and set ``linked`` if it reaches the threshold."""
    pairs = candidates
    shingle_sets = profiles.filter("size(shared) > 0").select("node", "size", "shared")
    for side, other_side in (("left", "right"), ("right", "left")):
        candidate_sets = KeyFilter(candidates.select(side)).maybe_in(
            shingle_sets, ["node"]
        )
        pairs = skew_join(
            pairs,
            candidate_sets.toDF(side, f"{side}_size", f"{side}_set"),
            side,
            [other_side],
            "inner",
        )
    intersection_expr = "bigint(size(array_intersect(left_set, right_set))) AS common"
    overlaps = pairs.selectExpr("*", intersection_expr).withColumn(
        "either", F.expr("left_size + right_size - common")
    )
    linked_expr = (
        f"{threshold.denominator} * common >= {threshold.numerator} * either AS linked"
    )
    return overlaps.selectExpr(
        "left", "right", "common / either AS similarity", linked_expr
    )
