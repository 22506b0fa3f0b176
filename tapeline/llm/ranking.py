"""Ranked full-text search with hashed sketches of each document's greatest term impacts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.blocks import query_blocks
from tapeline.llm.words import split_words, text_slices
from tapeline.session import write_table

SKETCH = 1_024
RESCORED_AT_ONCE = 32
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z.
BYTES = np.arange(256, dtype=np.uint8)
UPPER = (BYTES >= 65) & (BYTES <= 90)
NOT_TERM = ~((BYTES >= 128) | UPPER | ((BYTES >= 97) & (BYTES <= 122)) | ((BYTES >= 48) & (BYTES <= 57)))
LOWERED = np.where(UPPER, BYTES + 32, BYTES).astype(np.uint8)


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, first = split_words(texts, NOT_TERM, LOWERED)
    return words.dictionary_encode(), first


def term_counts(codes: np.ndarray, first: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences of each term of each text, in that order."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs, count = np.unique(text * max(1, kinds) + codes, return_counts=True)
    return *np.divmod(pairs, max(1, kinds)), count


def _count_terms(vocabulary: pa.Array):
    """One row per asked term with its document count; numbers -1 and -2 stand for documents with terms and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch):
                terms, first = _terms(part["text"])
                asked = pc.fill_null(pc.index_in(terms.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
                _, term, _ = term_counts(terms.indices.to_numpy(zero_copy_only=False), first, len(asked))
                number = asked[term]
                holding += np.bincount(number[number >= 0], minlength=len(vocabulary))
                documents, total = documents + int((np.diff(first) > 0).sum()), total + int(first[-1])
        seen = np.flatnonzero(holding)
        columns = [np.concatenate([[-1, -2], seen]), np.concatenate([[documents, total], holding[seen]])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    return run


def term_impacts(count: np.ndarray, terms: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What occurrences count for, in millionths: more for each one but less each time, and less in long documents."""
    length = 75 + (25 * terms * documents) // max(1, total)
    return (1_000_000_000 * count) // (1_000 * count + 12 * length)


class BestDocuments:
    """The ``k`` best documents of one item so far, equal scores by smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.threshold
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _search(vocabulary: pa.Array, weights: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, k: int):
    """``items`` holds each item's term numbers and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(k) for _ in items]
        place = np.array([crc32(t) % SKETCH for t in vocabulary.to_pylist()], dtype=np.int64)
        lookup = np.zeros((SKETCH, len(items)), dtype=np.float32)
        for number, (terms, uses) in enumerate(items):
            np.add.at(lookup[:, number], place[terms], uses * weights[terms])
        for batch in batches:
            for part in text_slices(batch):
                words, first = _terms(part["text"])
                kinds, ids = words.dictionary, part["doc_id"].to_numpy()
                text, term, count = term_counts(words.indices.to_numpy(zero_copy_only=False), first, len(kinds))
                impact = term_impacts(count, np.diff(first)[text], documents, total)
                sketch = np.zeros((len(ids), SKETCH), dtype=np.float32)
                np.maximum.at(sketch, (text, np.array([crc32(t) % SKETCH for t in kinds.to_pylist()], dtype=np.int64)[term]), impact)
                # The margin covers rounding, so a bound is never below the score.
                bounds = (sketch @ lookup) * np.float32(1.001)

                asked = pc.fill_null(pc.index_in(kinds, vocabulary), -1).to_numpy(zero_copy_only=False)[term]
                known = asked >= 0
                keys, values = text[known] * len(vocabulary) + asked[known], impact[known]
                order = np.argsort(keys)
                keys, values = np.append(keys[order], -1), np.append(values[order], 0)
                for number, (terms, uses) in enumerate(items):
                    top, bound = best[number], bounds[:, number]
                    hopeful = np.flatnonzero(bound >= top.threshold)
                    hopeful = hopeful[np.argsort(-bound[hopeful])]
                    for at in range(0, len(hopeful), RESCORED_AT_ONCE):
                        chosen = hopeful[at : at + RESCORED_AT_ONCE]
                        if bound[chosen[0]] < top.threshold:
                            break
                        wanted = chosen[:, None] * len(vocabulary) + terms
                        spot = np.searchsorted(keys[:-1], wanted)
                        scores = np.where(keys[spot] == wanted, values[spot], 0) @ (uses * weights[terms])
                        top.add(ids[chosen], scores)
        number = np.repeat(np.arange(len(items)), [len(b.ids) for b in best])
        columns = [number, *(np.concatenate([np.empty(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "doc_id", "score"])

    return run


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    An item's score in a document sums, over its terms with repeats, the term's
    weight times its impact there; rare terms weigh more.  Weights and the mean
    length come from all documents.  Documents that score 0 are left out, and
    equal scores rank by ascending ``doc_id``.  Null and empty texts match
    nothing.  Documents without an id count in the statistics but are not
    ranked.  Rows that repeat an id are ranked as documents of their own.
    Equal rows of ``items`` count once; an id with several texts gets a ranking for each.

    Each document's impacts fold into a sketch that keeps the greatest one per
    hashed place.  One product of sketches and item weights gives an upper bound
    for every document and item.  Documents are scored exactly by falling bound
    until the bound is below the worst score kept.  Tasks return their ``k`` best
    per item only, and items are sent out in blocks of bounded size.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    paths = []
    for block in query_blocks(items.select("item_id", "text").distinct(), F.octet_length("text")):
        words, first = _terms(block["text"].combine_chunks())
        vocabulary, kinds = words.dictionary, len(words.dictionary)
        item, term, uses = term_counts(words.indices.to_numpy(zero_copy_only=False), first, kinds)
        edges = np.searchsorted(item, np.arange(len(first)))
        numbered = [(term[a:b], uses[a:b]) for a, b in zip(edges, edges[1:])]

        counted = texts.select("text").mapInArrow(_count_terms(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = dict(counted.toArrow().to_pandas().itertuples(index=False))
        n_documents, n_terms = int(counts.get(-1, 0)), int(counts.get(-2, 0))
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(kinds)]

        search = _search(vocabulary, np.array(weights, dtype=np.int64), numbered, n_documents, n_terms, k)
        found = texts.where("doc_id is not null").mapInArrow(search, "number long, doc_id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = pa.table({"number": np.arange(len(block)), "item_id": block["item_id"]})
        found = found.join(F.broadcast(spark.createDataFrame(names)), "number")
        paths.append(write_table(found.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    if not paths:
        id_type = items.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return spark.read.parquet(*paths)
