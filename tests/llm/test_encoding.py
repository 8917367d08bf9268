"""Token ids against the tiktoken library, and counts of sections that add up."""

from __future__ import annotations

import numpy as np
import pytest

from tillwatch.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def reference(rank_file):
    import tiktoken

    ranks = byte_bpe.ranks_of(byte_bpe.read_ranks(rank_file))
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_encode_like_the_library(rank_file, reference):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file))
    rng = np.random.default_rng(3)
    letters = list("abtheingrstion  \n\t.,'é日🙂<|>019²") + ["  ", "'s", "tion"]
    for text in ["", " ", "a" * 3000, " " * 500, "\n \n", "don't  stop's", *("".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(3000))]:
        assert bpe.encode(text).tolist() == reference.encode_ordinary(text), text


def test_frequent_chunks_outlast_rare_ones(rank_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_CHUNKS", 20)
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file))
    ids = bpe.encode("the milk").tolist()
    for i in range(100):
        bpe.encode(f"rare{i}")
        assert " milk" in bpe and len(bpe) < 30
    assert bpe.encode("the milk").tolist() == ids


def test_round_trip_of_odd_rows(spark, docs_of, odd_rows, rank_file, reference):
    out = byte_bpe.decode(spark, byte_bpe.encode(spark, docs_of(odd_rows), rank_file, carried=("text",)), rank_file).collect()
    assert sorted(map(repr, ((r["doc_id"], r["text"]) for r in out))) == sorted(map(repr, odd_rows))
    for row in out:
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
    assert byte_bpe.encode(spark, docs_of([]), rank_file).count() == 0


def test_tokens_at_a_boundary_go_to_one_section():
    starts, ends = np.array([0, 3, 4]), np.array([2, 7, 8])
    assert token_counts.owners(starts, ends, "first").tolist() == [0, 0, 2]
    assert token_counts.owners(starts, ends, "last").tolist() == [0, 2, 2]
    assert token_counts.owners(starts, ends, "most").tolist() == [0, 2, 2]
    assert token_counts.owners(starts, np.array([], int), "most").tolist() == []


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_to_the_document(spark, docs_of, odd_rows, rank_file, reference, rule):
    texts = {i: t for i, t in odd_rows if i is not None and i != 4} | {20: "two\n\n\nlines  \n  more"}
    found = token_counts.count_tokens(spark, docs_of(texts.items()), rank_file, fields=("lang", "text"), rule=rule).collect()
    for i, text in texts.items():
        own = [r for r in found if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in own) == len(reference.encode_ordinary("en\n" + (text or "")))
        assert sum(r["n_chars"] for r in own) == len(text or "") + 3
    assert [(r["field"], r["section"], r["n_tokens"]) for r in token_counts.count_tokens(spark, docs_of([(1, None)]), rank_file).collect()] == [("text", 0, 0)]
