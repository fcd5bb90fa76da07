"""Check cross-parsing against a naive substring search, and language predictions against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmroom.errors import ModelError
from filmroom.llm import language_id, queries
from filmroom.llm.language_id import (
    LanguageModel,
    SuffixAutomaton,
    fit_languages,
    identify_language,
    filter_by_language,
)
from tests.llm.brute_force import to_multiset

SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH = "the quick brown fox jumps over the lazy dog and then the dog sleeps in the warm sun "
RUSSIAN = (
    "быстрая лиса прыгает через ленивую собаку а потом собака спит на тёплом солнце "
)
LABELLED_ROWS = [
    (1, ENGLISH, "en"),
    (None, RUSSIAN, "ru"),
    (3, None, "xx"),
    (4, "123", "yy"),
    (5, "no label", None),
]


def phrase_starts(text: bytes, sample: bytes) -> list[int]:
    starts, end = [], 0
    while end < len(text):
        starts.append(end)
        end += 1
        while end < len(text) and text[starts[-1] : end + 1] in sample:
            end += 1
    return starts


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.text("abcd", max_size=60),
    st.sampled_from([1, 2, 8, 64]),
)
def test_phrase_count_matches_greedy_parse_for_any_chunk_size(sample, text, chunk_size):
    columns = (
        np.frombuffer(text.encode().ljust(64, b"\xff"), np.uint8)
        .reshape(-1, chunk_size)
        .T
    )
    counts = SuffixAutomaton(sample.encode()).count_phrases(
        columns, np.arange(64 // chunk_size) > 0
    )
    assert counts.sum() == len(phrase_starts(text.encode(), sample.encode()))


def test_predictions_and_scores_match_full_text_reference_parse():
    rng = np.random.default_rng(0)
    samples = {
        lang: "".join(rng.choice(list(lang), size))
        for lang, size in (("aab", 1500), ("abc", 2000))
    }
    texts = [
        samples["aab"][100:1400],
        samples["abc"][:700] + samples["aab"],
        "a" * 3001,
        "cab" * 700,
        "abba",
    ]
    texts += ["".join(rng.choice(list("aaaaaaabbbbbbbc"), 900)) for _ in range(5)]
    costs = np.log([len(sample) + 1 for sample in samples.values()])
    predictions, scores = LanguageModel(samples).predict(pa.array(texts))
    for text, lang, score in zip(texts, predictions.to_pylist(), scores, strict=True):
        chunk_sizes = np.bincount(np.arange(len(text)) // 255)
        starts_by_lang = [
            np.array(phrase_starts(text.encode(), sample.encode()))
            for sample in samples.values()
        ]
        chunk_costs = (
            np.array(
                [
                    np.bincount(starts // 255, minlength=len(chunk_sizes))
                    for starts in starts_by_lang
                ]
            ).T
            * costs
            / costs.mean()
        )
        best_index = chunk_costs.sum(axis=0).argmin()
        likelihoods = np.exp(-chunk_costs)
        assert lang == list(samples)[best_index]
        assert score == pytest.approx(
            (likelihoods[:, best_index] / likelihoods.sum(axis=1))
            @ chunk_sizes
            / len(text)
        )


def test_edge_case_rows(frame):
    model = fit_languages(
        frame(LABELLED_ROWS + LABELLED_ROWS, "draw", "rank", schema=SCHEMA)
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3 € 😀": "und",
        "THE DOG": "en",
        "Собака!": "ru",
    }
    cases[ENGLISH * 1000 + RUSSIAN * 20_000] = "ru"
    docs = frame([(None, text) for text in [*cases, *cases]], "score", "lang_pred")
    result = identify_language(docs, model).collect()
    assert list(model.automata) == ["en", "ru"]
    assert to_multiset((row.text, row.lang_pred) for row in result) == to_multiset(
        [*cases.items()] * 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in result
    )


def test_ties_are_broken_alphabetically(frame):
    model = fit_languages(frame([(1, ENGLISH, "b"), (2, ENGLISH, "a")], schema=SCHEMA))
    assert identify_language(frame([(1, "the fox")]), model).first()[2:] == ("a", 0.5)


def test_mislabelled_text_is_excluded_from_training_sample(frame):
    rows = [
        (n, f"{n} {text}", lang)
        for n in range(6)
        for text, lang in ((ENGLISH, "en"), (RUSSIAN, "ru"))
    ]
    mislabelled_text = " ".join(reversed(RUSSIAN.split()))
    model = fit_languages(frame([*rows, (9, mislabelled_text, "en")], schema=SCHEMA))
    assert (
        identify_language(frame([(1, mislabelled_text)]), model).first().lang_pred
        == "ru"
    )


def test_empty_tables(frame):
    model = fit_languages(frame([], schema=SCHEMA))
    assert identify_language(frame([(1, ENGLISH)]), model).first()[2:] == ("und", 0)
    assert identify_language(frame([]), model).collect() == []


def test_model_size_is_bounded(frame, monkeypatch):
    docs = frame(
        [(doc_id, f"{doc_id} {ENGLISH * 50}", "en") for doc_id in range(300)],
        schema=SCHEMA,
    )
    assert (
        np.exp(
            fit_languages(docs, sample_rows=5, excerpt_chars=20)
            .automata["en"]
            .phrase_cost
        )
        <= 5 * 21 + 1
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ModelError):
        fit_languages(docs.withColumn("lang", F.col("doc_id").cast("string")))


def test_filter_drops_unidentified_mixed_and_unrequested_languages(frame):
    model = fit_languages(frame(LABELLED_ROWS, schema=SCHEMA))
    docs = frame(
        [
            (1, ENGLISH),
            (2, RUSSIAN),
            (3, "404"),
            (4, None),
            (5, ENGLISH * 20 + RUSSIAN * 10),
        ],
        "score",
        "row",
    )
    assert to_multiset(filter_by_language(docs, model, 0.8)) == to_multiset(
        docs.filter("doc_id <= 2")
    )
    assert [
        row.doc_id for row in filter_by_language(docs, model, 0.8, ["ru"]).collect()
    ] == [2]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.language_id(spark, sample_dir)
    joined_df = docs.join(predictions_df, "doc_id")
    held_out = joined_df.filter("held_out").collect()
    assert (
        300 < len(held_out) < 370
        and np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97
    )

    relabelled_df = joined_df.withColumn(
        "lang", F.expr("if(held_out, 'zz', lang)")
    ).select(*docs.columns)
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.language_id(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )
