"""Benchmark decontamination as a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A match must contain all
of them, so the required prefix is the single rarest shingle. That shingle is the join key against the documents;
candidates are pruned by length and position, and the rest are verified word by word. A bounded-size Bloom filter
pre-filters the shingles during the scan, so document text is never shuffled, regardless of the size of the
benchmark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmroom.llm import spans
from filmroom.llm.frames import document_key
from filmroom.operators.joins import KeyFilter, broadcast_or_skew_join
from filmroom.operators.sizing import repartition_if_small
from filmroom.session import materialise, stored

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[a-z0-9\x80-\x{10FFFF}]++"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per document describing which of its words match a window of ``benchmark(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter; ASCII case is ignored.
    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (maximal runs of matched words) and
    ``item_ids`` (the items with a matching window, sorted).

    Null texts have no words, and items without words have no windows. Rows with the same id and text count as one
    document, and rows with the same ``item_id`` as one item. An item with a null id still matches but is not listed.
    Other columns in either table are ignored.
    Texts are never truncated, so each must fit in one task's memory together with its words.
    """
    return (
        _find_matches(docs, benchmark, window_words, shingle_words)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` match, unchanged and including duplicates."""
    contaminated_keys = (
        _find_matches(docs, benchmark, window_words, shingle_words)
        .filter("n_hit > 0")
        .select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return broadcast_or_skew_join(
        keyed_docs, contaminated_keys, "key", ["key"], "left_anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    windows = materialise(_benchmark_windows(benchmark, window_words))
    windows = windows.withColumn(
        "width", F.least(F.size("window"), F.lit(shingle_words))
    )
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [shingle_words]
    shingles = _document_shingles(
        repartition_if_small(docs.select("doc_id", "text")), widths
    )
    prefixes = materialise(_index_by_rarest_shingle(windows, shingles, widths))

    # Position 0 passes the filter with a sentinel key, so every document keeps at least one row.
    filter_keys = prefixes.select("shingle").union(docs.sparkSession.range(0, 1, 1, 1))
    filtered = KeyFilter(filter_keys).maybe_in(shingles, ["if(at = 0, 0L, shingle)"])
    lookback = F.least("at", F.lit(window_words - 1))
    context = F.slice("words", F.col("at") - lookback + 1, lookback + window_words)
    probes = stored(
        filtered.select("key", "n_words", "at", "shingle", context.alias("context")),
        "probes",
    )
    candidates = broadcast_or_skew_join(probes, prefixes, "shingle", ["key", "at"])

    start = F.col("at") - F.col("offset")
    size = F.size("window")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    is_match = F.when(
        in_bounds,
        F.slice("context", lookback - F.col("offset") + 1, size) == F.col("window"),
    ).otherwise(False)
    matches = (
        candidates.filter(is_match | (F.col("at") == 0))
        .groupBy("key", "n_words")
        .agg(
            F.collect_set(F.when(is_match, F.sequence(start, start + size - 1))).alias(
                "places"
            ),
            F.collect_set(F.when(is_match, F.col("item_ids"))).alias("items"),
        )
    )
    hit_positions = F.array_distinct(F.flatten("places"))
    return matches.select(
        "key",
        F.col("n_words").cast("long"),
        F.size(hit_positions).cast("long").alias("n_hit"),
        spans.merge_spans(
            F.transform(hit_positions, lambda pos: spans.span(pos, pos + 1))
        ).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"),
    )


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), _CAPITALS, _CAPITALS.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _shingle_hash(words_col: str, start_col: str, widths: list[int]) -> Column:
    """Hash ``width`` words starting at ``start_col``. Smaller widths are only needed for very short items."""
    hash_expr = F.lit(0)
    for width in widths:
        words = (F.get(words_col, F.col(start_col) + offset) for offset in range(width))
        hash_expr = F.when(
            F.col("width") == width, F.xxhash64(F.lit(width), *words)
        ).otherwise(hash_expr)
    return hash_expr.alias("shingle")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with the ids of the items that contain it."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.select("*", F.explode(starts).alias("start"))
    return exploded.groupBy(
        F.slice("words", "start", window_words).alias("window")
    ).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and width, including position 0 for documents without words."""
    tokenized = docs.select(document_key().alias("key"), _words()).withColumn(
        "n_words", F.size("words")
    )
    with_width = tokenized.withColumn("width", F.explode(F.lit(widths)))
    exploded = with_width.withColumn(
        "at",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))),
    )
    return exploded.select("*", _shingle_hash("words", "at", widths))


def _index_by_rarest_shingle(
    windows: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Key each window by its rarest shingle. Windows with a shingle absent from the corpus cannot match."""
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    window_shingles = windows.withColumn("offset", offsets).select(
        "*", _shingle_hash("window", "offset", widths)
    )
    counts = (
        KeyFilter(window_shingles.select("shingle"))
        .maybe_in(shingles, ["shingle"])
        .groupBy("shingle")
        .count()
    )
    with_counts = window_shingles.join(counts, "shingle", "left").fillna(0, "count")
    rarest = with_counts.groupBy("window", "item_ids").agg(
        F.min(F.struct("count", "offset", "shingle")).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        "rarest.shingle", "rarest.offset", "window", "item_ids"
    )
