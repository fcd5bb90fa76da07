"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, regardless of name.
Each result is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmroom.llm import bpe
from filmroom.llm.decontamination import drop_contaminated
from filmroom.llm.frames import sanitize_text
from filmroom.llm.jaccard_join import drop_near_duplicates
from filmroom.llm.language_id import fit_languages, filter_by_language
from filmroom.llm.line_dedup import deduplicate_lines
from filmroom.llm.queries import read_table, tokenizer_path
from filmroom.session import build_session, new_scratch_path
from filmroom.sources.run_folder import RunFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and keep texts that are at least 50% in a known language.

    Null texts and texts without letters are dropped. A row's ``lang`` may be null. If no row is labelled,
    languages cannot be identified, so a warning is logged and every text containing a letter is kept.
    """
    model = fit_languages(docs)
    if model.automata:
        return filter_by_language(docs, model, min_score=0.5)
    logging.getLogger(__name__).warning(
        "no document has a language label, so none is rejected for its language"
    )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier three-line spans, update ``n_chars``, and drop documents that become blank.

    Rows with no lines removed pass through unchanged, including duplicate rows and null or blank texts.
    """
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given")), window_lines=3
    )
    is_unchanged = F.col("n_lines_removed") == 0
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("given")).otherwise(updated_row)
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping the lowest id. Keep texts without words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 10-word n-gram with a benchmark item. Keep all others, including null texts."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a lossless round-trip flag. Null text is treated as empty."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text"),
        bpe.ByteBpe.load(tokenizer_path("byte_bpe_50k.json")),
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text()).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Results are written under ``output``, which defaults to a new path in the shared scratch folder. Rerunning
    with the same ``output`` skips completed stages.
    """
    run_folder = RunFolder(spark, output or new_scratch_path(spark, "corpus")).claim(
        tables=sf_dir
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the stages' results; give it again to continue after a stop",
    )
    options = parser.parse_args()
    spark = build_session()
    run(spark, options.data, options.output)
    for name, _ in STAGES:
        print(
            f"{name}: {RunFolder(spark, options.output).read(name).count()} documents"
        )


if __name__ == "__main__":
    main()
