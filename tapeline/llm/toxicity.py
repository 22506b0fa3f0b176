"""Toxicity classifier: calibrated boosted trees over lexicon and style densities."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.llm.training import labelled_sample
from tapeline.llm.trees import TreeClassifier, fit_classifier

WORD = re.compile(r"[^\W_]+(?:[^\w\s][^\W_]+)*")
LETTERS = re.compile(r"[^\W\d_]+")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos usted ustedes ti tus vosotros".split()
)
# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEM_LENGTHS = (4, 5, 6)
NEAR = 3
FEATURES = [
    "lexicon_density",
    "distinct_hits",
    "hits",
    "strongest_hit",
    "second_person_near_hits",
    "second_person_density",
    "capital_share",
    "exclamation_density",
    "punctuation_density",
    "disguised_density",
    "disguised_hit_density",
    "words",
]


def word_terms(word: str) -> list[str]:
    """The word itself and its first letters as stems, the latter marked with ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            terms = {t for w in set(LETTERS.findall(text.lower())) for t in word_terms(w)}
            (toxic if label else clean).update(terms)
    terms = [*toxic, *(t for t in clean if t not in toxic)]
    for start in range(0, len(terms), 100_000):
        part = terms[start : start + 100_000]
        yield pd.DataFrame({"term": part, "toxic": [toxic[t] for t in part], "clean": [clean[t] for t in part]})


def learn_lexicon(sample: DataFrame, max_terms: int = 5_000) -> dict[str, float]:
    """Words and stems that occur in toxic documents far more often than chance allows, with their log odds.

    A term stays if the chance of its toxic share under the overall share
    (Chernoff bound) is below one in ten for the whole vocabulary together.
    """
    totals = sample.agg(F.sum("label").alias("t"), F.count("*").alias("n")).first()
    if not totals["t"] or totals["t"] == totals["n"]:
        return {}
    base = totals["t"] / totals["n"]
    counted = sample.select("text", "label").mapInPandas(_count_terms, "term string, toxic long, clean long")
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = n * (share * F.log(share / base) + rest)
    vocabulary = 1e6
    terms = (
        counted.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 0) & (share > max(0.5, base)))
        .where(evidence > float(np.log(10 * vocabulary)) * 0.75)
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
        .select("term", F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)).alias("odds"))
    )
    return {r["term"]: r["odds"] for r in terms.collect()}


def toxicity_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values named in ``FEATURES``; all are 0 for an empty text."""
    text = text or ""
    plain = text.lower()
    words = LETTERS.findall(plain)
    count = max(1, len(words))
    strength = {}
    for word in set(words):
        found = [lexicon[t] for t in word_terms(word) if t in lexicon]
        if found:
            strength[word] = max(found)
    places = [i for i, w in enumerate(words) if w in strength] if strength else []
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    disguised = [w for w in set(plain.split()) if not w.isalpha() and any(map(w.__contains__, "013457@$!*"))]
    joined = [re.sub(r"[\W_]+", "", w.translate(DISGUISES)) for w in disguised if WORD.search(w)]
    uncovered = sum(any(t in lexicon for t in word_terms(w)) for w in joined if w and w not in strength)
    size = max(1, len(text))
    return [
        len(places) / count,
        len(strength),
        len(places),
        max(strength.values(), default=0.0),
        addressed / max(1, len(places)),
        sum(map(words.count, SECOND_PERSON.intersection(words))) / count,
        1 - len(text.encode().translate(None, UPPER)) / max(1, len(text.encode())),
        text.count("!") / count,
        sum(map(text.count, ".,;:!?")) / size,
        len(disguised) / count,
        uncovered / count,
        len(words),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: TreeClassifier
    steps: np.ndarray
    levels: np.ndarray

    def features(self, texts: pd.Series) -> np.ndarray:
        return np.array([toxicity_features(t, self.lexicon) for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))

    def scores(self, texts: pd.Series) -> np.ndarray:
        return np.interp(self.trees.margins(self.features(texts)), self.steps, self.levels)


def isotonic_steps(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing calibration curve by pooling adjacent violators, as margins and their probabilities."""
    pools: list[list[float]] = []
    for x, y in sorted(zip(margins.tolist(), labels.tolist()), key=lambda row: (row[0], -row[1])):
        pools.append([x, x, y, 1.0])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            low, _, y1, n1 = pools[-2]
            _, high, y2, n2 = pools[-1]
            pools[-2:] = [[low, high, y1 + y2, n1 + n2]]
    if not pools:
        return np.array([0.0]), np.array([0.0])
    return np.array([x for p in pools for x in p[:2]]), np.repeat([y / n for _, _, y, n in pools], 2)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, usable: Column, max_rows: int = 24_000) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled rows for which ``usable`` (a condition on ``doc_id``) holds.

    One half of the sample gives the lexicon, most of the other half the trees,
    and the rest the calibration, so no step is judged on rows it has seen.
    A repeated id takes its largest label; without labelled rows all scores are 0.
    """
    sample = labelled_sample(documents, labels, "toxic", usable, max_rows)
    lexicon = learn_lexicon(sample.where("part < 50"))
    partial = ToxicityModel(lexicon, None, None, None)
    measured = F.pandas_udf(lambda texts: pd.Series(list(partial.features(texts))), T.ArrayType(T.DoubleType()))
    rows = sample.where("part >= 50").select("doc_id", "label", "part", measured("text").alias("x")).toArrow().sort_by("doc_id")
    x = np.array(rows["x"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES))
    y, part = rows["label"].to_numpy(), rows["part"].to_numpy()
    trees = fit_classifier(x[part < 85], y[part < 85], trees=60, depth=3, rate=0.15)
    return ToxicityModel(lexicon, trees, *isotonic_steps(trees.margins(x[part >= 85]), y[part >= 85]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity_score`` from 0 to 1, in place of a column of that name.

    Null and empty texts get a score too, and equal texts equal ones.
    """
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), T.DoubleType())
    return documents.withColumn("toxicity_score", score("text"))
