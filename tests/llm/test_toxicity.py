"""Tests for the toxicity classifier trained with positive-unlabelled (PU) learning."""

import random
import zlib

import numpy as np
import pytest

from starloom.llm.pu_learning import non_negative_risk
from starloom.llm.queries import toxicity_scores
from starloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_edge_case_documents,
    read_rows,
    with_conflicting_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up insults.
INSULTS = ["zorpish", "grawlix", "quuxface", "fnordy"]


@pytest.mark.parametrize("fit", [0, 6])
def test_risk_is_positive_and_gradient_matches_finite_differences(fit):
    is_positive = np.arange(40) < 10
    margins = np.random.default_rng(9).normal(size=40) + fit * np.where(
        is_positive, 1, -1
    )
    risk, gradient = non_negative_risk(margins, is_positive, 0.3)
    perturbed_risks = [
        non_negative_risk(margins + step, is_positive, 0.3)[0]
        for step in 1e-6 * np.eye(40)
    ]
    assert risk > 0
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, abs=1e-6
    )
    assert gradient[~is_positive].any() == (not fit)


def test_flags_unlabelled_toxic_documents_among_edge_cases(spark):
    rng = random.Random(10)
    vocabulary = generate_words(300, "vocabulary")
    texts = {
        i: " ".join(
            rng.choices(vocabulary, k=60) + rng.choices(INSULTS, k=3 * (i < 240))
        )
        for i in range(1200)
    }
    texts |= {i: texts[0] for i in range(2000, 2600)}
    texts[3000] = LONG_TEXT + " " + " ".join(INSULTS * 500).upper()
    positives = [(i, 1) for i in (*range(80), *range(2000, 2600))]
    labels = create_df(
        spark, [*positives, (0, 0), (500, None), (None, 1), (9999, 1)], LABELS_SCHEMA
    )
    docs = create_edge_case_documents(spark, texts)

    model = train_toxicity_model(
        docs, with_conflicting_columns(labels), prior=0.2, max_examples=1500
    )
    rows = collect_by_id(score_toxicity(docs, model))
    assert set(rows) == {*texts, *EDGE_CASE_TEXTS}
    flagged = {key for key, row in rows.items() if row.predicted}
    assert flagged == {*range(240), *range(2000, 2600), 3000}
    assert 0 < rows[-7].score == rows[-6].score <= 0.2


def test_documents_with_rarely_labelled_insult_score_above_clean_documents(spark):
    rng = random.Random(11)
    vocabulary = generate_words(40, "vocabulary")
    common, rare = INSULTS[:2]
    insults = dict.fromkeys(range(60), common) | dict.fromkeys(range(60, 66), rare)
    texts = [
        " ".join([*rng.sample(vocabulary, 40), insults.get(i, "")]) for i in range(600)
    ]
    labels = create_df(spark, [(i, 1) for i in (*range(20), 60, 61)], LABELS_SCHEMA)
    docs = create_df(spark, enumerate(texts))

    rows = collect_by_id(
        score_toxicity(docs, train_toxicity_model(docs, labels, prior=0.11))
    )
    clean_rows = [row for key, row in rows.items() if key not in insults]
    assert rows[59].score > rows[65].score > max(row.score for row in clean_rows)
    assert not any(row.predicted for row in clean_rows)


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "some text")])
    labels = create_df(spark, [(1, 1)], LABELS_SCHEMA)
    for tables in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        model = train_toxicity_model(*tables)
        assert score_toxicity(docs, model).first().predicted == 0
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_precision_and_recall_on_held_out_sample_documents(spark, large_sample_dir):
    rows = collect_by_id(toxicity_scores(spark, large_sample_dir))
    for key, row in rows.items():
        assert row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    labels = read_rows(large_sample_dir, "labels")
    labelled = [(rows[label["doc_id"]], label["toxic"]) for label in labels]
    held_out = [(row.predicted, toxic) for row, toxic in labelled if row.held_out]
    predicted, toxic = np.array(held_out).T
    assert predicted @ toxic > 0.9 * max(predicted.sum(), toxic.sum())
