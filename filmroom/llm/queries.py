"""Queries that run the text operators with standard settings, given a Spark session and a data directory."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.llm import bpe, spans
from filmroom.llm.decontamination import find_contamination
from filmroom.llm.html_extraction import extract_main_text
from filmroom.llm.jaccard_join import near_duplicate_groups
from filmroom.llm.language_id import fit_languages, identify_language
from filmroom.llm.line_dedup import deduplicate_lines
from filmroom.llm.prefix_trie import build_trie
from filmroom.llm.resampling import draw, importance_weights
from filmroom.llm.sharding import shuffle_into_shards
from filmroom.llm.suffix_dedup import deduplicate_substrings
from filmroom.llm.token_counts import PieceCounter, count_tokens
from filmroom.llm.toxicity import THRESHOLD, fit_from_labels, score_toxicity

CONTEXT_TOKENS = 4096
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def expected_sql(name: str) -> str:
    """Load a query's independent DuckDB reference SQL, which reads from views named after the tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        10,
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counter = PieceCounter.load(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 3-line windows that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs, window_lines=3)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count, returning each one's position and text checksum."""
    sharded_docs = shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text = F.coalesce("text", F.lit(""))
    return sharded_docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, returning removal counts and a digest of each remaining text."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        spans.covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer = bpe.ByteBpe.load(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank the 5% that are sampled by those weights."""
    weights = importance_weights(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return draw(weights, share=0.05, min_words=20, seed=42).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    model = fit_from_labels(
        docs.filter("NOT held_out"),
        read_table(spark, data_dir, "labels").filter(~is_held_out),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return statistics for each trie node and a digest of the ids of the conversations that end there."""
    report_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return (
        build_trie(turns, conversations)
        .with_ending_digests()
        .select(*report_columns, "ends_sha256")
    )
