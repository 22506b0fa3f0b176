"""Removal of passages that repeat across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import drop_table, write_table

# A sentence ends at a line end, or at white space behind a stop that follows a
# word; long sentences are told apart at their commas too, so that a passage
# pasted into the middle of a sentence still has whole parts of its own.
SENTENCE_END = re.compile(
    r"""[.!?…,;:\r\n。！？；，](?:(?<=[\r\n。！？；，])\s*|(?<=[\w)\]"'»”].)\s+)"""
)
# A sentence of more characters is cut behind every word whose hash is a multiple of 8,
# so that lists and lines without stops fall into the same parts wherever they stand.
LONG_SENTENCE = 200
WORD = re.compile(r"\S+\s*")
FILTER_BITS = 1 << 27
SPAN_COLUMNS = {"span": pa.int64(), "check": pa.int64(), "doc": pa.int64(), "copy": pa.int64(), "first": pa.int32(), "last": pa.int32()}
# Bases of the two hashes of a span, which are equal only for equal spans in a corpus of any size.
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def sentence_bounds(text: str) -> list[tuple[int, int]]:
    """Start and end of each non-empty sentence part of a text, without the space behind it."""
    bounds, start = [], 0
    for gap in SENTENCE_END.finditer(text):
        end = gap.start() + (text[gap.start()] not in "\r\n")
        if end > start:
            bounds.append((start, end))
        start = gap.end()
    if start < len(text):
        bounds.append((start, len(text)))
    if all(end - start <= LONG_SENTENCE for start, end in bounds):
        return bounds
    return [part for bound in bounds for part in _parts_of_sentence(text, *bound)]


def _parts_of_sentence(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    if end - start > LONG_SENTENCE and len(" ".join(text[start:end].split())) > LONG_SENTENCE:
        for word in WORD.finditer(text, start, end):
            if word.end() < end and xxhash.xxh32_intdigest(word[0].rstrip()) % 8 == 0:
                yield start, word.end()
                start = word.end()
    yield start, end


@cache
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def sentence_spans(text: str, sentences: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes, first and last sentence of each run of several consecutive sentences.

    From each sentence the shortest run of at least ``sentences`` sentences and
    ``words`` words is taken forwards, and likewise backwards, so each sentence
    of a long enough repeated stretch lies in a run that is inside the stretch.
    A run's hash is a polynomial in its sentences' hashes, read off running sums.
    White space of any kind and length separates words and counts as one space.
    """
    parts = [text[a:b].split() for a, b in sentence_bounds(text)]
    count = len(parts)
    if count < sentences:
        return (np.empty(0, np.int64),) * 4
    total = np.zeros(count + 1, dtype=np.int64)
    np.cumsum([len(p) for p in parts], out=total[1:])
    place = np.arange(count)
    last = np.maximum(np.searchsorted(total, total[:-1] + words) - 1, place + sentences - 1)
    start = np.minimum(np.searchsorted(total, total[1:] - words, side="right") - 1, place - sentences + 1)
    ahead, behind = last < count, start >= 0
    runs = np.unique(np.concatenate([place[ahead] * count + last[ahead], start[behind] * count + place[behind]]))
    first, last = runs // count, runs % count
    size = 1 << count.bit_length()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(" ".join, parts)), np.uint64, count)
    spans = []
    for base in BASES:
        sums = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(base, size)[:count], out=sums[1:])
        span = (sums[last + 1] - sums[first]) * _powers(pow(base, -1, 1 << 64), size)[first]
        spans.append((span ^ (span >> np.uint64(31))).view(np.int64))
        # The second hash starts from other values, so that both seldom fail together.
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return *spans, first, last


def _spans_of(sentences: int, words: int, wanted: np.ndarray | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small slices, so that only a few texts exist as Python strings at a time.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [sentence_spans(text, sentences, words) for text in part["text"].to_pylist()]
                sizes = [len(spans) for spans, *_ in found]
                span, check, first, last = (np.concatenate(c) for c in zip(*found))
                doc, copy = np.repeat(part["doc"].to_numpy(), sizes), np.repeat(part["copy"].to_numpy(), sizes)
                out = {"span": span, "check": check, "doc": doc, "copy": copy, "first": first, "last": last}
                if wanted is not None:
                    bit = span & (FILTER_BITS - 1)
                    keep = (wanted[bit >> 3] >> (bit & 7)) & 1 == 1
                    out = {name: values[keep] for name, values in out.items()}
                columns = [pa.array(out[name], kind) for name, kind in SPAN_COLUMNS.items()]
                yield pa.RecordBatch.from_arrays(columns, list(SPAN_COLUMNS))

    return run


def span_filter(spans: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (16 MB) in which the bit of every given span hash is set."""
    bit = F.col("span").bitwiseAND(F.lit(FILTER_BITS - 1))
    maps = spans.select((F.bitmap_bucket_number(bit + 1) - 1).alias("bucket"), F.bitmap_bit_position(bit + 1).alias("at"))
    out = np.zeros(FILTER_BITS >> 3, dtype=np.uint8)
    for row in maps.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).toLocalIterator():
        out[row["bucket"] * 4096 : (row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def without_sentences(text: str, numbers: np.ndarray) -> str:
    """The text without the sentences of the given numbers."""
    bounds = sentence_bounds(text)
    gone = np.zeros(len(bounds), dtype=bool)
    gone[numbers] = True
    starts = [start for start, _ in bounds] + [len(text)]
    return "".join(text[starts[i] : starts[i + 1]] for i in np.flatnonzero(~gone)).rstrip()


def remove_repeated_passages(documents: DataFrame, sentences: int = 2, words: int = 24, count: str = "cut_sentences") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the number of cut sentences in a column named ``count``.

    Every run of several consecutive sentences with enough words is hashed and
    matched over the whole corpus.  The run in the smallest ``doc_id``, and
    there the first, stays; sentences in any other one go, also within one
    document.  Null and empty texts stay as they are.  Rows equal in id and
    text count as one document and are cut alike; rows without an id come last.

    Only hashes are grouped, summed before the shuffle.  The second reading
    sends on just the spans whose bit is set in a bitmap of the repeated ones.
    """
    spark = documents.sparkSession
    documents = documents.drop(count)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    texts = documents.where("text is not null").select(doc, F.xxhash64("text").alias("copy"), "text")
    schema = "span long, check long, doc long, copy long, first int, last int"
    place = F.struct("doc", "copy", "first", "last")

    seen = texts.mapInArrow(_spans_of(sentences, words), schema)
    # A row that repeats both id and text repeats its places too, so two different places make a repeat.
    tally = seen.groupBy("span", "check").agg(F.min(place).alias("origin"), F.max(place).alias("other"))
    repeated_path = write_table(tally.where("origin <> other").select("span", "check", "origin"), "repeated-spans")
    repeated = spark.read.parquet(repeated_path)
    wanted = span_filter(repeated)

    again = texts.mapInArrow(_spans_of(sentences, words, wanted), schema)
    extra = again.join(repeated, ["span", "check"]).where(place != F.col("origin"))
    cuts = extra.groupBy("doc", "copy").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("numbers"))
    cuts = spark.read.parquet(write_table(cuts, "repeated-passages"))
    drop_table(spark, repeated_path)

    # Not taken as deterministic, so that a filter on the result doesn't cut every text again.
    cut = F.pandas_udf(
        lambda texts, numbers: pd.Series([t if n is None else without_sentences(t, n) for t, n in zip(texts, numbers)], dtype=object),
        "string",
    ).asNondeterministic()
    cuts = cuts.select(F.col("doc").alias("__doc"), F.col("copy").alias("__copy"), F.col("numbers").alias("__numbers"))
    joined = documents.join(cuts, (doc == F.col("__doc")) & (F.xxhash64("text") == F.col("__copy")), "left")
    return joined.select(
        *[cut("text", "__numbers").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns],
        F.coalesce(F.size("__numbers"), F.lit(0)).alias(count),
    )
