"""Words of many texts at once, as Arrow arrays without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about 4 MB of text each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0)
    start = held = 0
    for at, size in enumerate(sizes.to_pylist()):
        if at > start and held + size > SLICE_BYTES:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def split_words(texts: pa.Array, breaks: np.ndarray, fold: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one binary array, and the place of each text's first word in it, with the total at the end.

    ``breaks`` says for each of the 256 byte values whether it separates words,
    and ``fold`` gives the byte that stands for it.  Null texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~breaks[data]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    places = np.concatenate([[0], np.cumsum(end - begin)])
    letters = data[inside] if fold is None else fold[data[inside]]
    words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return words, np.searchsorted(begin, offsets)
