"""Check the risk estimator against its definition and evaluate the classifier on held-out labels.

The insults are nonsense words made up for these tests.
"""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmroom.llm import queries, toxicity
from filmroom.llm.positive_unlabelled import Examples, NonNegativeRisk
from filmroom.llm.toxicity import (
    Lexicon,
    Limits,
    ToxicityModel,
    drop_toxic,
    fit_from_labels,
    fit_toxicity,
)
from tests.llm.brute_force import to_multiset, generate_text

INSULTS = ("grobnik", "Zärfel", "бульк")
MODEL = ToxicityModel(
    Lexicon(["ab ", "ababa", "é ", "bbbbbbb"]), np.array([1.0, 2.0, 4.0, 0.5, -3.0])
)


def corpus(first: int, count: int) -> list[tuple[int, str]]:
    """Generate ``count`` (doc_id, text) rows starting at ID ``first``, with an insult in every fifth text."""
    texts = (
        (n, generate_text(n, 30, 200), random.Random(n).choice(INSULTS))
        for n in range(first, first + count)
    )
    return [
        (n, f"{text}, «{insult}»!" if n % 5 == 0 else text) for n, text, insult in texts
    ]


@pytest.mark.parametrize(("prior", "clamped"), [(0.2, False), (0.95, True)])
def test_risk_is_prior_corrected_and_non_negative(prior, clamped):
    def score(features):
        return 1 / (
            1 + math.exp(-parameters[-1] - sum(parameters[i] for i in features))
        )

    positives = [[0], [0, 1]]
    unlabelled = [[], [], [1], [0, 1]]
    parameters = np.array([3.0, 0.5, -2.0])
    positive_mean = np.mean([score(example) for example in positives])
    negative_risk = (
        np.mean([score(example) for example in unlabelled]) - prior * positive_mean
    )
    examples = Examples(pa.array(positives)), Examples(
        pa.array(unlabelled[1:]), np.array([2, 1, 1])
    )
    loss, _ = NonNegativeRisk(prior, 1, 0).evaluate(parameters, *examples)
    assert (negative_risk < 0) == clamped and loss == pytest.approx(
        prior * (1 - positive_mean) + max(0, negative_risk)
    )

    risk = NonNegativeRisk(prior)
    losses = [
        [
            risk.evaluate(parameters + sign * step, *examples)[0]
            for step in 1e-6 * np.eye(3)
        ]
        for sign in (1, -1)
    ]
    assert risk.evaluate(parameters, *examples)[1] == pytest.approx(
        np.subtract(*losses) / 2e-6, abs=1e-8
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abB É_1…\n", max_size=25), max_size=6))
def test_score_is_sigmoid_of_summed_term_weights(texts):
    expected = []
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        terms = {
            f"{word} "[:length] for word in words for length in toxicity.TERM_LENGTHS
        }
        expected.append(
            1 / (1 + math.exp(3 - sum(MODEL.weights().get(term, 0) for term in terms)))
        )
    assert MODEL.predict(pa.array(texts, pa.string())).tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize("shard_texts", [toxicity.SHARD_TEXTS, 400])
def test_detects_unlabelled_and_unseen_toxic_texts_despite_many_duplicates(
    frame, monkeypatch, shard_texts
):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", shard_texts)
    rows = corpus(0, 1500)
    model = fit_toxicity(
        frame(rows[::15]), frame(rows + [rows[5]] * 1000, "hash", "cues"), prior=0.2
    )
    docs_df = frame(corpus(0, 2000), "score", "row")
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id % 5 != 0")
    )
    assert {f"{insult.lower()} " for insult in INSULTS} <= model.weights().keys()


def test_model_respects_size_limits_with_edge_case_labels(frame):
    rows = corpus(0, 600) + [(None, None), (700, None), (701, "")]
    labels = [(n, int(n % 5 == 0)) for n in range(0, 600, 2)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (700, 1),
        (999, 1),
    ]
    labels = frame(labels * 2, "text", schema="doc_id bigint, toxic int")
    model = fit_from_labels(
        frame(rows * 2, "toxic"), labels, Limits(candidates=30, cues=2, sample_rows=40)
    )
    assert len(model.weights()) == 2 and all(
        term.strip() in "".join(INSULTS).lower() for term in model.weights()
    )


def test_scores_full_text_of_edge_case_rows(frame):
    logits = {
        None: -3,
        "": -3,
        "?!": -3,
        "É": 1,
        f"{generate_text(1, 400_000)} é": 1,
        "b" * 1_000_000: -2.5,
    }
    rows = toxicity.score_toxicity(
        frame([(None, text) for text in logits] * 2, "score"), MODEL
    ).collect()
    assert len(rows) == 12 and all(
        row.score == pytest.approx(1 / (1 + math.exp(-logits[row.text])))
        for row in rows
    )


@pytest.mark.parametrize(
    ("count", "labels", "score"),
    [(0, [], 0), (9, [0, 0], 0), (9, [1, 1], 1), (9, [0, 1], 0.5)],
)
def test_predicts_prior_without_training_signal(frame, count, labels, score):
    model = fit_from_labels(
        frame(corpus(0, count)),
        frame(enumerate(labels), schema="doc_id bigint, toxic int"),
    )
    assert model.predict(pa.array(["", "grobnik"])).tolist() == pytest.approx(
        [score] * 2
    )
    assert toxicity.score_toxicity(frame([]), model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, given_dir, tmp_path
):
    input_dir = str(given_dir / "sf0.1")
    result_df = queries.toxicity(spark, input_dir).cache()
    labelled_df = result_df.join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert (
        flag_rates[1] > 0.85
        and flag_rates[0] < 0.03
        and result_df.filter("predicted != int(score >= 0.3)").isEmpty()
    )

    flipped_df = labelled_df.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, input_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(queries.toxicity(spark, str(tmp_path))) == to_multiset(result_df)
    result_df.unpersist()
