"""Sequences that documents are packed into, put together again and compared with the tokenizer's own ids."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tillwatch.llm import packing


def test_the_best_fill_is_found():
    rng = np.random.default_rng(8)
    for _ in range(300):
        counts = {int(x): int(rng.integers(1, 5)) for x in rng.integers(1, 40, 4)}
        room = int(rng.integers(0, 90))
        chosen = packing.best_fill(counts, room)
        totals = {sum(x * n for x, n in zip(counts, ns)) for ns in product(*(range(n + 1) for n in counts.values()))}
        assert sum(x * n for x, n in chosen.items()) == max(t for t in totals if t <= room)
        assert all(0 < n <= counts[x] for x, n in chosen.items())


@pytest.fixture(scope="module")
def tokenizer_file(rank_file) -> str:
    return os.path.join(os.path.dirname(rank_file), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer_file, reference):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    rng = np.random.default_rng(3)
    letters = list("abtheInGRSTION  \n\t.,'éÉΣσİ日🙂<|>019²̧́　\x1c\x85\r") + ["  ", "'s", "tion", "<|endoftext|>"]
    texts = ["", " ", "a" * 3000, *("".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(3000))]
    for text, packed in zip(texts, words.encode(texts)):
        assert np.frombuffer(packed, np.int32).tolist() == reference(text), repr(text)


@pytest.mark.parametrize(("capacity", "waiting"), [(2048, 1024), (64, 5)])
def test_every_id_lies_in_one_gapless_sequence(docs_of, odd_rows, tokenizer_file, reference, capacity, waiting):
    rng = np.random.default_rng(4)
    texts = {100 + i: " ".join(["word", "été", "x1"][k] for k in rng.integers(0, 3, rng.integers(0, 300))) for i in range(200)}
    # Ids are made unique, so that pieces can be told apart.
    rows = [*texts.items(), *((i, text) for i, (_, text) in enumerate(odd_rows))]
    docs = docs_of(rows).repartition(3)
    pieces = packing.pack(docs.sparkSession, docs, tokenizer_file, capacity, waiting=waiting).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) > 0
        own[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in rows:
        parts = sorted(own.pop(i), key=lambda p: p["start"])
        assert [x for p in parts for x in p["ids"]] == [*reference(text), 1]
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)]).tolist()[:-1]
        assert {p["doc_tokens"] for p in parts} == {len(reference(text)) + 1}
    assert not own
    sizes = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        sizes.append(sum(p["length"] for p in parts))
        assert [p["offset"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)]).tolist()[:-1]
    assert all(size.bit_count() == 1 and size <= capacity for size in sizes) and sizes.count(capacity) >= len(sizes) - 3 * capacity.bit_length()


def test_odd_tables(docs_of, odd_rows, tokenizer_file, reference):
    docs = docs_of(odd_rows)
    found = packing.pack(docs.sparkSession, docs, tokenizer_file).collect()
    assert sum(p["length"] for p in found) == sum(len(reference(text)) + 1 for _, text in odd_rows)
    assert packing.pack(docs.sparkSession, docs.limit(0), tokenizer_file).count() == 0
