"""Quality and toxicity classifiers on invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tapeline.llm import quality, toxicity
from tapeline.llm.trees import fit_classifier

# Made-up insults stand in for real ones.
INSULTS = ["grobnik", "zulpar", "vemtosh"]


def _corpus(make_documents, spark, label):
    draw = random.Random(3)
    words = ["".join(draw.choice("abdeilmnorst") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        text = [draw.choice(words) for _ in range(draw.randint(20, 80))]
        bad = draw.random() < 0.3
        if bad and label == "toxic":
            text[5:5] = ["you", draw.choice(INSULTS), draw.choice(INSULTS)]
        if bad and label == "quality":
            text = text[:3] * 20
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad if label == "toxic" else not bad)))
    labels.append((10_000, None))
    return make_documents(rows), spark.createDataFrame(labels, f"doc_id long, {label} int")


def _held_out_accuracy(scored, labels, column, label, threshold):
    rows = scored.join(labels, "doc_id").where("doc_id % 3 = 1").select(column, label).collect()
    return np.mean([(r[0] >= threshold) == (r[1] == 1) for r in rows])


def test_quality_of_held_out_documents(spark, make_documents):
    documents, labels = _corpus(make_documents, spark, "quality")
    model = quality.fit_quality_model(documents, labels, F.col("doc_id") % 3 != 1)
    scored = quality.score_quality(documents, model)
    assert _held_out_accuracy(scored, labels, "quality_score", "quality", 0.5) > 0.97


def test_toxicity_of_held_out_documents(spark, make_documents):
    documents, labels = _corpus(make_documents, spark, "toxic")
    model = toxicity.fit_toxicity_model(documents, labels, F.col("doc_id") % 3 != 1)
    assert set(INSULTS) <= set(model.lexicon)
    scored = toxicity.score_toxicity(documents, model)
    assert _held_out_accuracy(scored, labels, "toxicity_score", "toxic", 0.3) > 0.97


def test_odd_texts_and_missing_labels_get_scores(spark, make_documents):
    odd = make_documents([(1, None), (2, ""), (2, ""), (None, " \n"), (4, "word " * 200_000), (5, "\x00🙂")])
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in (
        (quality.fit_quality_model, quality.score_quality),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity),
    ):
        scored = score(odd, fit(odd, no_labels, F.lit(True)))
        values = [r[-1] for r in scored.collect()]
        assert len(values) == 6 and all(0 <= v <= 1 for v in values)
        assert scored.where("false").count() == 0


def test_isotonic_steps_do_not_fall():
    x = np.random.default_rng(0).normal(size=200)
    steps, levels = toxicity.isotonic_steps(x, (x + np.random.default_rng(1).normal(size=200) > 0).astype(int))
    assert (np.diff(steps) >= 0).all() and (np.diff(levels) >= 0).all()
    assert toxicity.isotonic_steps(np.ones(4), np.array([0, 1, 1, 0]))[1].tolist() == [0.5, 0.5]


def test_trees_walked_at_once_give_what_each_tree_gives():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(500, 4)).round(1)
    model = fit_classifier(x, (x[:, 0] * x[:, 2] > 0).astype(int), trees=20, depth=3, rate=0.3)
    for row, got in zip(x[:60], model.margins(x[:60])):
        want = model.base
        for measure, limit, leaf in zip(*(a.reshape(20, -1) for a in (model.measure, model.limit, model.leaf))):
            node = 0
            while node < len(measure):
                node = 2 * node + 1 + int(row[measure[node]] > limit[node])
            want += leaf[node - len(measure)]
        assert abs(want - got) < 1e-9
    assert np.mean((model.probabilities(x) > 0.5) == (x[:, 0] * x[:, 2] > 0)) > 0.95
