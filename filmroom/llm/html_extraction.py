"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each page is parsed once, map-side, into an outline and its text runs. A host's distinct shapes are aligned in groups
of bounded size, and the resulting wrappers are merged level by level until one remains. Spark then aggregates slot
and value statistics over the host's pages to select the runs each page keeps. Raw HTML is not shuffled by these steps.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmroom.llm.frames import limit_arrow_batch_size, sanitize_text
from filmroom.llm.html_articles import COUNT_FIELDS, Page, extract_page_features
from filmroom.llm.html_outlines import align, key, wrapper_to_outline
from filmroom.operators.joins import broadcast_or_skew_join
from filmroom.operators.sizing import repartition_if_small
from filmroom.session import stored

GROUP_SHAPES = 128

_BATCH_ROWS = 256
_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Each alignment level has two row types. Mapping rows hold the slot and repeat flag for each position in a shape;
# at intermediate levels, slots are positions in the parent wrapper (``above``). Wrapper rows hold a group's wrapper.
_ALIGNED_SCHEMA = """shape bigint, above bigint, slots array<bigint>, repeats array<boolean>,
              host string, n_pages bigint, outline binary, wrapper string"""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the headline and article of each row in ``pages(page_id, url, html)`` as ``(page_id, url, text)``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Character references are
    decoded (U+FFFD if out of range), and whitespace and block boundaries collapse to single spaces. Unclosed and
    unmatched tags are repaired. There is no limit on page length or depth; a task holds a page's blocks in memory.

    A null page, or one with no article, yields an empty string. Pages without a URL are grouped as one host, and a
    host's only page is classified from its markup alone. Duplicate rows are preserved. Other columns are ignored.
    """
    parsed_df = _parse(pages)
    selected_df = broadcast_or_skew_join(
        parsed_df.select("row", "page_id", "url", "runs"),
        _select_content_runs(parsed_df),
        "row",
        ["row"],
    )
    return selected_df.selectExpr(
        "page_id",
        "url",
        "array_join(transform(kept, number -> runs[number]), ' ') AS text",
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``(host, n_pages, wrapper)`` for each host, to inspect the wrappers :func:`extract_main_text` infers."""
    levels_df = reduce(DataFrame.union, _build_alignment_levels(_parse(pages)))
    return levels_df.where("wrapper IS NOT NULL").select("host", "n_pages", "wrapper")


def _parse(pages: DataFrame) -> DataFrame:
    """Materialize :func:`extract_page_features` for each page, with a unique ``row`` ID and a ``hash`` of its HTML."""

    def parse_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield extract_page_features(row.pop("html"), row["host"]) | row

    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST, 1)).alias("host")
    sanitized_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        host,
        sanitize_text("html").alias("html"),
    )
    schema = f"""page_id {pages.schema["page_id"].dataType.simpleString()}, url string, host string, hash bigint,
                 shape bigint, outline binary, runs array<string>, texts array<bigint>"""
    features_df = _map_partitions(
        repartition_if_small(sanitized_df).withColumn("hash", F.xxhash64("html")),
        parse_partition,
        schema,
    )
    return stored(
        features_df.withColumn("row", F.monotonically_increasing_id()),
        "parsed-pages",
        "zstd",
    )


def _build_alignment_levels(parsed_df: DataFrame) -> list[DataFrame]:
    """Align one page per shape, most frequent first, then merge the wrappers level by level until each host has one."""
    agg_exprs = F.min_by("outline", "hash").alias("outline"), F.count("*").alias(
        "n_pages"
    )
    shapes_df = stored(
        parsed_df.groupBy("host", "shape").agg(*agg_exprs), "page-shapes"
    )
    levels = []
    while not levels or not shapes_df.isEmpty():
        large_hosts_df = (
            shapes_df.groupBy("host")
            .agg(F.ceil(F.count("*") / GROUP_SHAPES).alias("groups"))
            .where("groups > 1")
        )
        grouped_df = broadcast_or_skew_join(
            shapes_df, large_hosts_df, "host", ["shape"]
        ).withColumn("group", F.pmod("shape", "groups"))
        sorted_df = grouped_df.repartition("host", "group").sortWithinPartitions(
            "host", "group", F.desc("n_pages"), "shape"
        )
        levels.append(
            stored(
                _map_partitions(sorted_df, _align_groups, _ALIGNED_SCHEMA),
                "page-wrappers",
            )
        )
        shapes_df = levels[-1].where("outline IS NOT NULL").select(shapes_df.columns)
    return levels


def _align_groups(rows: Iterator[dict]) -> Iterator[dict]:
    for (host, group), members in groupby(
        rows, lambda row: (row["host"], row["group"])
    ):
        members = list(members)
        wrapper, matched_terms = align(member["outline"] for member in members)
        parent_shape = (
            None if group is None else key(*(member["shape"] for member in members))
        )
        for member, terms in zip(members, matched_terms):
            slots = [
                key(host, "slot", term.place) if group is None else term.place
                for term in terms
            ]
            yield {
                "shape": member["shape"],
                "above": parent_shape,
                "slots": slots,
                "repeats": [t.repeated for t in terms],
            }
        result = (
            {"wrapper": str(wrapper)}
            if group is None
            else {"shape": parent_shape, "outline": wrapper_to_outline(wrapper)}
        )
        yield {
            "host": host,
            "n_pages": sum(member["n_pages"] for member in members),
            **result,
        }


def _slots(levels: list[DataFrame]) -> DataFrame:
    """Return ``(shape, slots, repeats)`` for each page shape, resolved top-down from the final alignment level."""
    columns = "shape", "above", "slots", "repeats"
    *lower_levels, resolved_df = (
        level_df.where("slots IS NOT NULL").select(*columns) for level_df in levels
    )
    for level_df in reversed(lower_levels):
        wrappers_df = resolved_df.selectExpr(
            "shape AS above", "struct(slots, repeats) AS wrapper"
        )
        lookup_exprs = (
            f"transform(slots, place -> wrapper.{name}[place]) AS {name}"
            for name in ("slots", "repeats")
        )
        remapped_df = broadcast_or_skew_join(
            level_df, wrappers_df, "above", ["shape"], "inner"
        ).selectExpr("shape", "above", *lookup_exprs)
        resolved_df = level_df.where("above IS NULL").union(remapped_df)
    return resolved_df.drop("above")


def _select_content_runs(parsed_df: DataFrame) -> DataFrame:
    """Return ``(row, kept)``: the indices of each page's content runs, selected using host-level statistics."""

    def fingerprint_pages(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            page = Page(row)
            doc_freqs = dict(row["counts"] or ())
            page.clear(layout_slots := page.lead(doc_freqs))
            yield row | {
                "lead": layout_slots,
                "marks": page.marks(doc_freqs),
                "shared": page.shared_values(doc_freqs),
            }

    def aggregate_slot_stats(rows: Iterator[dict]) -> Iterator[dict]:
        for batch in batched(rows, _BATCH_ROWS):
            totals = defaultdict(Counter)
            for row in batch:
                for slot, stats in (
                    Page(row, dict(row["counts"] or ()))
                    .clear(row["lead"])
                    .tallies()
                    .items()
                ):
                    totals[slot].update(stats)
            yield from ({"slot": slot, **total} for slot, total in totals.items())

    def select_runs(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {
                "kept": Page(
                    row, dict(row["counts"] or ()), dict(row["totals"] or ())
                ).kept_runs()
            }

    shapes_df = _slots(_build_alignment_levels(parsed_df))
    pages_df = broadcast_or_skew_join(
        parsed_df.select("row", "hash", "host", "shape", "outline"),
        shapes_df,
        "shape",
        ["row"],
    )
    texts_df = parsed_df.select("row", F.explode("texts").alias("item"))
    schema = "row bigint, hash bigint, lead array<bigint>, marks array<bigint>, shared array<bigint>"
    annotated_df = stored(
        _map_partitions(
            broadcast_or_skew_join(
                pages_df, _counts_by_page(texts_df, texts_df), "row", ["row"]
            ),
            fingerprint_pages,
            schema,
        ),
        "page-marks",
    )

    # Deduplicate pages by fingerprint so a duplicated article is not mistaken for template text.
    fingerprints_df = annotated_df.selectExpr(
        "row", "struct(hash, row) AS page", "explode(marks) AS mark"
    )
    canonical_df = (
        fingerprints_df.groupBy("mark")
        .agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = broadcast_or_skew_join(
        fingerprints_df, canonical_df.drop("n"), "mark", ["row"], "inner"
    ).where("page != first")
    articles_df = stored(
        annotated_df.select("row", "lead", "shared").join(
            duplicates_df, "row", "left_anti"
        ),
        "page-articles",
    )

    values_df, article_values_df = (
        df.select("row", F.explode("shared").alias("item"))
        for df in (annotated_df, articles_df)
    )
    pages_df = broadcast_or_skew_join(
        pages_df, _counts_by_page(values_df, article_values_df), "row", ["row"]
    )
    schema = f"slot bigint, {', '.join(f'{name} double' for name in COUNT_FIELDS)}"
    partial_stats_df = _map_partitions(
        broadcast_or_skew_join(
            pages_df, articles_df.select("row", "lead"), "row", ["row"], "inner"
        ),
        aggregate_slot_stats,
        schema,
    )
    sums = F.struct(*(F.sum(name).alias(name) for name in COUNT_FIELDS))
    slots_df = shapes_df.select(
        "shape", F.explode(F.array_distinct("slots")).alias("slot")
    )
    slots_df = broadcast_or_skew_join(
        slots_df,
        partial_stats_df.groupBy("slot").agg(sums.alias("total")),
        "slot",
        ["shape"],
        "inner",
    )
    totals_df = slots_df.groupBy("shape").agg(
        F.expr("map_from_entries(collect_list(struct(slot, total))) AS totals")
    )
    return _map_partitions(
        broadcast_or_skew_join(pages_df, totals_df, "shape", ["row"]),
        select_runs,
        "row bigint, kept array<int>",
    )


def _counts_by_page(items_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return ``(row, counts)``, mapping each page's items to their count in ``corpus_df`` where it exceeds one."""
    matched_df = broadcast_or_skew_join(
        items_df,
        corpus_df.groupBy("item").count().where("count > 1"),
        "item",
        ["row"],
        "inner",
    )
    return matched_df.groupBy("row").agg(
        F.expr("map_from_entries(collect_set(struct(item, count))) AS counts")
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, converting rows to Python objects in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        for output_rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return limit_arrow_batch_size(rows).mapInArrow(map_batches, schema)
