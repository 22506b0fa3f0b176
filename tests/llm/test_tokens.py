"""Encoding equals the tokenizers library over the whole text, however a text is cut."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.tokens import Encoder, cut_points, encode_and_decode, encode_part, join_tree, load_tokenizer

ALPHABET = ["a", "b", "the", "ing", "'", "'s", "!", "1", " ", "\n", "é", "İ", "ß", "Σ", "中", "🙂", "\u0323", "\u0301", "\u11a8", "가", "~", "<|endoftext|>", "<|", "\xa0"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(ALPHABET), max_size=80).map("".join), st.integers(2, 20))
def test_joined_parts_equal_the_whole(text, part_chars):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    want = tokenizer.encode(text, add_special_tokens=False).ids
    cuts = cut_points(text, part_chars)
    edges = [0, *cuts, len(text)]
    parts = [encode_part(tokenizer, text[a:b], a) for a, b in zip(edges, edges[1:])]
    assert join_tree(tokenizer, text, parts, cuts).tolist() == want
    encoder = Encoder(path)
    packed = encoder.encode([text])
    assert np.frombuffer(packed[0], "<u4").tolist() == want
    assert encoder.decode(packed) == [tokenizer.decode(want, skip_special_tokens=False)]


@pytest.mark.parametrize("part_chars", [50, 100_000])
def test_documents_of_all_sizes(make_documents, tokenizer_path, part_chars):
    texts = [None, "", " ", "Hello World's end <|endoftext|>", "abcdefgh" * 300, "some words, again. " * 90, "\u0323" * 120]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (None, texts[5])]
    tokenizer = load_tokenizer(tokenizer_path)
    got = encode_and_decode(make_documents(rows), tokenizer_path, part_chars).collect()
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r[0], np.frombuffer(r[1], "<u4").tolist()) for r in got], key=key) == sorted(want, key=key)
    assert all(r[2] == tokenizer.decode(np.frombuffer(r[1], "<u4").tolist(), skip_special_tokens=False) for r in got)
    assert encode_and_decode(make_documents([]), tokenizer_path).count() == 0
