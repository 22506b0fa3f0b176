"""Exact BPE encoding and decoding of whole texts, very long ones in parallel parts."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space at which a text may be cut for a tokenizer that drops white space.
GAPS = re.compile(r"[ \n\t\r]+")
# Stands between words that are encoded in one call; it has a single id.
SEPARATOR = "~"
PART_CHARS = 65_536
REMEMBERED = 300_000

Part = tuple[np.ndarray, np.ndarray, np.ndarray]


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, once per process, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab 1", "ab", "1")]
    if ids[0] != ids[1] + ids[2]:
        raise ValueError(f"{path} keeps white space in its tokens; texts can't be cut there")
    return tokenizer


class Encoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    White space ends every word of the supported tokenizers, so the ids of a
    text are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.known: dict[str, bytes] = {}
        same = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("AB", "ab")]
        self.folds_case = same[0] == same[1]
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [GAPS.split(self._fold(t)) for t in texts]
        fresh = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        plain = [w for w in fresh if SEPARATOR not in w]
        for start in range(0, len(plain), 2048):
            words = plain[start : start + 2048]
            line = f" {SEPARATOR} ".join([*words, ""])
            ids = np.array(self.tokenizer.encode(line, add_special_tokens=False).ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.separator)
            begins = np.concatenate([[0], ends[:-1] + 1])
            packed = ids.tobytes()
            self.known.update({w: packed[4 * b : 4 * e] for w, b, e in zip(words, begins.tolist(), ends.tolist())})
        for word in fresh:
            if SEPARATOR in word:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.known[word] = np.array(ids, dtype="<u4").tobytes()
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > REMEMBERED:
            # Common words came early and stay; later ones are mostly rare.
            for word in fresh:
                del self.known[word]
        return packed

    def _fold(self, text: str) -> str:
        """The text with A-Z lower-cased if the ids don't depend on it, so that fewer words need remembering."""
        folded = text.encode().lower().decode()
        return folded if self.folds_case and not any(t in folded for t in self.special) else text

    def decode(self, packed: list[bytes]) -> list[str]:
        ids = [np.frombuffer(p, dtype="<u4").tolist() for p in packed]
        if self.tokenizer.decoder is None:
            return [" ".join(map(self.pieces.__getitem__, i)) for i in ids]
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


def stands_apart(text: str, at: int) -> bool:
    """Whether the character at a position neither combines nor composes with the one before it."""
    if at <= 0 or at >= len(text):
        return True
    before, here = text[at - 1], text[at]
    normal = unicodedata.normalize
    return not unicodedata.combining(here) and normal("NFC", before + here) == normal("NFC", before) + normal("NFC", here)


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder per process, so that later tasks know the words of earlier ones."""
    return Encoder(path)


def cut_points(text: str, part_chars: int = PART_CHARS) -> list[int]:
    """Where a long text is halved, and its halves again, until no part exceeds ``part_chars``.

    A cut goes to the white space nearest before the middle, within a quarter
    of the part.  Unbroken text is cut in the middle, but never between
    characters that combine; a run of only such characters stays whole.
    """
    found, todo = [], [(0, len(text))]
    while todo:
        start, end = todo.pop()
        if end - start <= max(2, part_chars):
            continue
        middle = (start + end) // 2
        gap = max(text.rfind(c, middle - (end - start) // 4, middle) for c in " \n\t\r")
        at = gap if gap > start else middle
        while at > start and not stands_apart(text, at):
            at -= 1
        if at == start:
            continue
        found.append(at)
        todo += [(start, at), (at, end)]
    return sorted(found)


def encode_part(tokenizer: Tokenizer, text: str, offset: int = 0) -> Part:
    """Ids of a piece of text, with the start and end of each token in the whole text."""
    found = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + offset
    return np.array(found.ids, dtype=np.int64), spans[:, 0], spans[:, 1]


def join_parts(tokenizer: Tokenizer, text: str, left: Part, right: Part, start: int, cut: int, end: int) -> Part:
    """Tokens of ``text[start:end]`` from those of its two sides of ``cut``.

    A window around the cut is encoded again and doubled until it gives a token
    of the left side and a later one of the right side exactly as that side
    has it.  From such a token outwards, each side is right as it stands.
    """
    if text[cut].isspace() and text[cut] in " \n\t\r" or not len(left[0]) or not len(right[0]):
        if text[cut] in " \n\t\r":
            return tuple(np.concatenate(p) for p in zip(left, right))
        return encode_part(tokenizer, text[start:end], start)
    left_clean, right_clean = (np.flatnonzero(_clean_starts(text, side)) for side in (left, right))
    if not len(left_clean) or not len(right_clean):
        return encode_part(tokenizer, text[start:end], start)
    width = 8
    while True:
        before = np.searchsorted(left_clean, len(left[0]) - width, side="right") - 1
        first = int(left_clean[before]) if before >= 0 else 0
        last = int(right_clean[at]) if (at := np.searchsorted(right_clean, width)) < len(right_clean) else len(right[0])
        low = int(left[1][first]) if first else start
        high = int(right[1][last]) if last < len(right[0]) else end
        window = encode_part(tokenizer, text[low:high], low)
        whole = _clean_starts(text, window)
        a = _first_match(window, whole, left, left_clean[left_clean >= first], range(len(whole))) if first else (0, 0)
        b = (len(whole), len(right[0]))
        if last < len(right[0]):
            b = _first_match(window, whole, right, right_clean[right_clean < last], range(len(whole) - 1, -1, -1))
        if a and b and a[0] < b[0]:
            return tuple(np.concatenate([p[: a[1]], w[a[0] : b[0]], q[b[1] :]]) for p, w, q in zip(left, window, right))
        width *= 2


def _clean_starts(text: str, part: Part) -> np.ndarray:
    """Whether each token starts a character of its own that nothing before it can change."""
    _, starts, ends = part
    clean = np.ones(len(starts), dtype=bool)
    clean[1:] = starts[1:] >= ends[:-1]
    for i in np.flatnonzero(clean):
        clean[i] = stands_apart(text, int(starts[i]))
    return clean


def _first_match(window: Part, whole: np.ndarray, side: Part, places: np.ndarray, order: range) -> tuple[int, int] | None:
    """The first window token, in the given order, that a side has with the same id and place; both positions."""
    known = {(int(side[0][n]), int(side[1][n]), int(side[2][n])): int(n) for n in places}
    for n in order:
        if whole[n] and (key := (int(window[0][n]), int(window[1][n]), int(window[2][n]))) in known:
            return n, known[key]
    return None


def join_tree(tokenizer: Tokenizer, text: str, parts: list[Part], cuts: list[int]) -> np.ndarray:
    """Ids of the whole text, joining neighbouring parts in pairs until one is left."""
    edges = [0, *cuts, len(text)]
    while len(parts) > 1:
        joined = [
            join_parts(tokenizer, text, parts[i], parts[i + 1], edges[i], edges[i + 1], edges[i + 2])
            for i in range(0, len(parts) - 1, 2)
        ]
        parts = joined + parts[len(joined) * 2 :]
        edges = edges[::2] if len(edges) % 2 else [*edges[::2], edges[-1]]
    return parts[0][0]


def encode_and_decode(documents: DataFrame, tokenizer_path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Token ids and decoded text of every document: ``doc_id``, ``token_ids``, ``decoded``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  Ids equal those
    of the tokenizer over the whole text without added special tokens.  Null
    counts as empty, which has no tokens.  Repeated ids stay separate rows.

    Most texts are encoded where they are read.  A text over ``part_chars``
    characters is halved repeatedly, its parts are encoded in separate tasks,
    and one task per document joins the parts; such a document is never larger
    than the row it came from.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id"), text.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, token_ids binary, decoded string"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            # Small slices, so that only a few texts exist as Python strings at a time.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = encoder.encode(part["text"].to_pylist())
                columns = [part["doc_id"], pa.array(packed, pa.binary()), pa.array(encoder.decode(packed), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, copy, long_text in zip(batch["doc_id"], batch["copy"], batch["text"]):
                edges = [0, *cut_points(long_text, part_chars), len(long_text)]
                for start, end in zip(edges, edges[1:]):
                    yield pd.DataFrame({"doc_id": [doc_id], "copy": [copy], "start": [start], "piece": [long_text[start:end]]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for _, row in batch.iterrows():
                found = encode_part(tokenizer, row["piece"], row["start"])
                packed = [[p.astype("<i8").tobytes()] for p in found]
                yield row.to_frame().T.assign(ids=packed[0], starts=packed[1], ends=packed[2])

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load_tokenizer(tokenizer_path)
        pieces = pieces.sort_values("start")
        parts = [tuple(np.frombuffer(p, "<i8") for p in row) for row in zip(pieces["ids"], pieces["starts"], pieces["ends"])]
        ids = join_tree(tokenizer, "".join(pieces["piece"]), parts, pieces["start"].tolist()[1:])
        decoded = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return pd.DataFrame({"doc_id": pieces["doc_id"].iloc[:1], "token_ids": [ids.astype("<u4").tobytes()], "decoded": [decoded]})

    short = rows.where(F.length("text") <= part_chars).mapInArrow(whole, result)
    # A random name keeps rows apart that repeat an id; it travels with the parts from one shuffle on.
    long = rows.where(F.length("text") > part_chars).withColumn("copy", F.expr("uuid()"))
    pieces = long.mapInPandas(cut, f"doc_id {id_type}, copy string, start long, piece string")
    encoded = pieces.repartition("copy", "start").mapInPandas(
        encode, f"{pieces._jdf.schema().toDDL()}, ids binary, starts binary, ends binary"
    )
    return short.unionByName(encoded.groupBy("copy").applyInPandas(join, result))
