"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.llm.training import labelled_sample
from tapeline.llm.trees import TreeClassifier, fit_classifier

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = b".,;:!?"
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~"

STATISTICS = [
    "characters",
    "words",
    "mean_word_length",
    "long_word_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_neighbour_share",
    "distinct_line_share",
    "words_per_line",
    "upper_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "non_ascii_share",
]


def document_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; shares are 0 for an empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line]
    count, size = max(1, len(words)), max(1, len(raw))
    lengths = list(map(len, words))

    def share(kind: bytes) -> float:
        return (len(raw) - len(raw.translate(None, kind))) / size

    tally = Counter(words)
    return [
        len(text),
        len(words),
        sum(lengths) / count,
        sum(map((12).__lt__, lengths)) / count,
        sum(map((4).__gt__, lengths)) / count,
        len(tally) / count,
        max(tally.values(), default=0) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        share(UPPER),
        share(DIGITS),
        share(STOPS),
        share(b"!"),
        share(SYMBOLS),
        1 - len(text.encode("ascii", "ignore")) / size if raw else 0.0,
    ]


def statistics_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([document_statistics(t) for t in texts], dtype=np.float64).reshape(-1, len(STATISTICS))


def fit_quality_model(documents: DataFrame, labels: DataFrame, usable: Column, max_rows: int = 20_000) -> TreeClassifier:
    """Fit on about ``max_rows`` labelled rows for which ``usable`` (a condition on ``doc_id``) holds.

    Statistics are computed on the executors; only they and the labels reach
    the driver.  Null and empty texts count like others.  A repeated id takes
    its largest label; without any labelled row every text gets an even score.
    """
    sample = labelled_sample(documents, labels, "quality", usable, max_rows)
    measured = F.pandas_udf(lambda texts: pd.Series(list(statistics_matrix(texts))), T.ArrayType(T.DoubleType()))
    rows = sample.select("doc_id", "label", measured("text").alias("x")).toArrow().sort_by("doc_id")
    x = np.array(rows["x"].to_pylist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit_classifier(x, rows["label"].to_numpy(), trees=80, depth=4, rate=0.15)


def quality_score(model: TreeClassifier) -> Column:
    """Score from 0 to 1 of the ``text`` column; null and empty texts get one too."""
    return F.pandas_udf(lambda texts: pd.Series(model.probabilities(statistics_matrix(texts))), T.DoubleType())("text")


def score_quality(documents: DataFrame, model: TreeClassifier) -> DataFrame:
    """``documents`` with their ``quality_score``, in place of a column of that name; one row for each, equal texts alike."""
    return documents.withColumn("quality_score", quality_score(model))
