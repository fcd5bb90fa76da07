"""Passage deduplication using sliding windows of consecutive lines.

Only window hashes are shuffled. First occurrences are found with partial aggregation, so even a window shared by a
third of all documents costs one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmroom.llm import spans
from filmroom.llm.frames import document_key
from filmroom.operators.joins import broadcast_or_skew_join
from filmroom.session import stored


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every window of lines that also occurs earlier; add ``n_lines`` and ``n_lines_removed``.

    Lines are split on line feeds and compared exactly. A window is ``window_lines`` consecutive non-blank lines;
    blank lines between them are removed with it. Earlier means a smaller ``doc_id``, or an earlier line in the same
    document. Duplicates are detected on the original input, and windows may overlap.

    A null text stays null and has no lines, and a text with too few lines is unchanged. Rows with the same id and
    text count as one document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Other columns are preserved; existing ``n_lines`` and ``n_lines_removed`` columns are replaced.
    Texts are never truncated, so each text and its lines must fit in one task's memory.
    """
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    windows = stored(
        keyed_docs.select(
            "key", F.inline(_hash_line_windows(_split_lines(), window_lines))
        ),
        "line-windows",
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "start")
    first_occurrences = windows.groupBy("hash").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("occurrences")
    )
    repeated_hashes = first_occurrences.filter("occurrences > 1").drop("occurrences")
    duplicates = broadcast_or_skew_join(
        windows, repeated_hashes, "hash", ["key", "start"], "inner"
    ).filter(sort_key != F.col("first"))
    duplicate_spans = duplicates.groupBy("key").agg(
        spans.merge_spans(F.collect_set(F.struct("start", "end"))).alias("cuts")
    )

    docs_with_spans = broadcast_or_skew_join(
        keyed_docs, duplicate_spans, "key", ["key"]
    ).withColumn("lines", _split_lines())
    deduplicated_text = F.array_join(
        F.flatten(
            spans.slice_uncovered(
                F.col("cuts"), F.col("lines"), F.size("lines"), F.slice
            )
        ),
        "\n",
    )
    result = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("cuts"), F.col("row.text")).otherwise(deduplicated_text),
        )
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"))
        .withField(
            "n_lines_removed", F.coalesce(spans.covered_length(F.col("cuts")), F.lit(0))
        )
    )
    return docs_with_spans.select(result.alias("result")).select("result.*")


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return an array of ``(hash, start, end)`` structs, with a 128-bit hash for each window."""

    def build_windows(non_blank_lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            texts = [
                non_blank_lines[index + offset]["line"] for offset in range(window_size)
            ]
            window_hash = F.struct(
                *(
                    F.xxhash64(F.lit(half), *texts).alias(half)
                    for half in ("high", "low")
                )
            )
            end = non_blank_lines[index + window_size - 1]["number"] + 1
            return F.struct(
                window_hash.alias("hash"),
                first_line["number"].alias("start"),
                end.alias("end"),
            )

        return F.transform(
            F.slice(
                non_blank_lines,
                1,
                F.greatest(F.size(non_blank_lines) - window_size + 1, F.lit(0)),
            ),
            hash_window,
        )

    numbered_lines = F.transform(
        lines, lambda line, number: F.struct(line.alias("line"), number.alias("number"))
    )
    return spans.let(
        F.filter(numbered_lines, lambda entry: entry["line"].rlike(r"\S")),
        build_windows,
    )
