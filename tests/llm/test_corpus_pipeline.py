"""Check each pipeline stage against its expected behaviour on the previous stage's actual output."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from filmroom.llm import queries
from filmroom.session import stored
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import to_multiset


def test_each_stage_processes_full_output_of_previous_stage(spark, frame, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    text = " ".join(reversed(sample_df.filter("n_chars > 2000").first().text.split()))
    edge_cases = [
        (5000, None, "en"),
        (5001, "", None),
        (5002, "1 2 3", "en"),
        (None, text[:600], None),
    ]
    edge_cases += [(5003, text[600:], "en")] * 2 + [
        (5004, f"{text[600:]} end", "en"),
        (5005, "the and of " * 100_000, "en"),
    ]
    docs = sample_df.unionByName(
        frame(edge_cases, schema="doc_id bigint, text string, lang string"),
        allowMissingColumns=True,
    )
    docs = docs.withColumns(
        {
            name: F.col("doc_id")
            for name in ("row", "key", "given", "score", "n_lines", "stays")
        }
    )

    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert (
        stage_dfs[-2]
        .filter(
            "NOT (row <=> doc_id AND n_lines <=> doc_id) OR n_chars != length(text)"
        )
        .isEmpty()
    )
    input_rows, lang_filtered, line_deduped, doc_deduped, decontaminated = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    rejected_ids = {
        doc_id for doc_id, _ in to_multiset(input_rows) - to_multiset(lang_filtered)
    }
    assert (
        to_multiset(lang_filtered) <= to_multiset(input_rows)
        and {5000, 5001, 5002} <= rejected_ids
        and len(rejected_ids) < 12
    )

    assert to_multiset(line_deduped) == to_multiset(
        row[:2]
        for row in brute_force.remove_duplicate_lines(lang_filtered)
        if row[1].strip()
    )

    components = brute_force.find_jaccard_components(line_deduped, 5, 0.8)
    assert to_multiset(doc_deduped) == to_multiset(
        {
            row
            for row, (doc_id, _, component_id) in zip(line_deduped, components)
            if doc_id == component_id
        }
    )

    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, _, hits, _ in brute_force.contamination(doc_deduped, items)
        if hits
    }
    assert to_multiset(decontaminated) == to_multiset(
        row for row in doc_deduped if row[0] not in contaminated_ids
    )
    assert (
        len(lang_filtered) > len(line_deduped) > len(doc_deduped) > len(decontaminated)
    )

    reference_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path("byte_bpe_50k.json")
    )
    tokenized = [
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in decontaminated
    ]
    assert to_multiset(stage_dfs[-1]) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in tokenized
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, frame, sample_dir):
    docs = frame([(1, "été"), (2, "404"), (3, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert to_multiset(
        corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
    ) == to_multiset([(1, "été", None)])


def test_empty_tables_pass_through_all_stages(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
        and result.isEmpty()
    )
