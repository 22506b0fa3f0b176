"""Stretches of text that repeat the same words over and over, found with multi-scale minimizers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapeline.llm.words import WHITE_SPACE, split_words, text_slices

# Periods below this are found by comparing the words with themselves that many places on.
SHORT_PERIOD = 16
REPEATS = 4
LEAST_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sliding(best: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The least or greatest of each full window, whose length is a power of two."""
    step = 1
    while step < window:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places whose value is the least of some window that holds them."""
    lowest = _sliding(np.minimum, grams, window)
    most = np.iinfo(np.uint64).min
    ends = np.full(window - 1, most, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([ends, lowest, ends]), window) == grams)


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words two sequences share."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(end, at + size)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, size = stop, size * 2
    return end


def _short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, min(SHORT_PERIOD, len(words))):
        same = np.zeros(len(words) - period + 2, dtype=np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        long = length >= max(LEAST_WORDS, REPEATS * period)
        yield np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1)


def _long_runs(words: np.ndarray, text_words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs with periods from ``SHORT_PERIOD`` on, one scale of periods from ``scale`` to twice that at a time.

    At each scale the minimizers are chosen among the hashes of ``2 * scale``
    words.  A run is at least four periods long, so it holds a whole window of
    such hashes and the same window one period on; both have their minimum at
    the same place.  No nearer place has an equal hash, as the run would then
    have a smaller period.  So the next equal minimizer is one period away.
    """
    place, grams, size, scale = np.arange(len(words)), _mix(words.astype(np.uint64) + np.uint64(1)), 1, SHORT_PERIOD
    while True:
        wide = text_words[place] >= REPEATS * scale
        place, grams = place[wide], grams[wide]
        if not len(place):
            return
        while size < 2 * scale:
            ahead = np.zeros_like(grams)
            ahead[:-size] = grams[size:]
            grams, size = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + ahead), size * 2
        chosen = _minimizers(grams, scale)
        chosen = chosen[np.argsort(grams[chosen], kind="stable")]
        near, next_ = chosen[:-1], chosen[1:]
        lag = place[next_] - place[near]
        seeds = np.flatnonzero((grams[near] == grams[next_]) & (lag >= scale) & (lag < 2 * scale))
        starts, lags = place[near[seeds]], lag[seeds]
        found, known, end = [], 0, 0
        for at in np.lexsort((starts, lags)).tolist():
            start, period = int(starts[at]), int(lags[at])
            if period == known and start + period < end:
                continue
            known, end = period, start + period + _equal_ahead(words[start:], words[start + period :])
            start -= _equal_ahead(words[:start][::-1], words[: start + period][::-1])
            if end - start >= REPEATS * period:
                found.append((start, end - start, period))
        yield np.array(found, dtype=np.int64).reshape(-1, 3)
        scale *= 2


def word_runs(words: np.ndarray, text_words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every periodic run, by start and period.

    ``words`` holds word numbers of one or more texts, each followed by a number
    of its own that no other place has; ``text_words`` gives for each place the
    number of words of its text.  A run is at least four periods and six words
    long and cannot be extended.
    """
    runs = np.concatenate([np.empty((0, 3), np.int64), *_short_runs(words), *_long_runs(words, text_words)])
    # A run also shows at multiples of its period, over exactly the same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = np.zeros(len(runs), dtype=bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, first = split_words(part["text"], WHITE_SPACE)
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            count, texts = np.diff(first), np.arange(len(first) - 1)
            ends = first[1:] + texts
            spaced = np.empty(len(codes) + len(texts), dtype=np.int64)
            text_of = np.repeat(texts, count + 1)
            is_word = np.ones(len(spaced), dtype=bool)
            is_word[ends] = False
            spaced[is_word], spaced[ends] = codes, -1 - texts
            runs = word_runs(spaced, count[text_of])

            owner = text_of[runs[:, 0]]
            # Words behind a run's first period go: +1 where such a stretch starts, -1 behind its end.
            cover = np.zeros(len(spaced) + 1, dtype=np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(cover[:-1])[is_word] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[first]
            kept_words = words if kept.all() else words.filter(pa.array(kept))
            collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), kept_words), pa.scalar(b" ", pa.large_binary()))
            columns = [runs[:, 0] - first[owner] - owner, runs[:, 1], runs[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first))), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, collapsed.cast(pa.large_string()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document, and its text without the repetitions: ``doc_id``, ``runs``, ``collapsed``.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, by start and
    period.  A run is a stretch in which each word equals the one a period
    before it.  It spans at least four periods and six words, has no smaller
    period, and ends where the next word breaks the pattern.  ``collapsed``
    holds the words that no run repeats, joined by one space: of each run its
    first period stays.

    Words are separated by ASCII white space.  Null, empty and short texts have
    no runs and collapse to their words.  Every row gives one row, whatever its
    id; other columns are not read.  Texts are worked on where they are read,
    in slices of bounded size, so nothing is shuffled.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(_find, schema)
