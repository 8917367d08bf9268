"""Repeated passages against a search for every window of every text."""

from __future__ import annotations

import numpy as np
import pytest

from tillwatch.llm import repeats


def by_brute_force(texts: dict[int, str], least: int, keep_first: bool) -> dict[int, bytes]:
    seen: dict[bytes, list[tuple[int, int]]] = {}
    for i in sorted(texts):
        data = texts[i].encode()
        for at in range(len(data) - least + 1):
            seen.setdefault(data[at : at + least], []).append((i, at))
    covered = {i: np.zeros(len(t.encode()), bool) for i, t in texts.items()}
    for places in seen.values():
        if len(places) > 1:
            for i, at in places[keep_first:]:
                covered[i][at : at + least] = True
    return {i: bytes(np.frombuffer(t.encode(), np.uint8)[~covered[i]]) for i, t in texts.items()}


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Random texts that share passages just below, at and over the least length, some within one text."""
    rng = np.random.default_rng(5)
    fresh = lambda n: "".join(rng.choice(list("abcdeé ")) for _ in range(n))
    shared = [fresh(n) for n in (30, 38, 40, 41, 60, 90, 200)]
    made = {i: "".join(fresh(rng.integers(0, 60)) + shared[rng.integers(len(shared))] for _ in range(4)) for i in range(60)}
    return made | {100: "a" * 500, 101: "xy" * 300, 102: made[3], 103: made[3], 104: "", 105: shared[6][:40], 106: "abc " * 5 + shared[6] + "abc " * 30}


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("group", [20_000, 3])
def test_every_repeated_byte_is_found(docs_of, texts, keep_first, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    docs = docs_of(texts.items())
    out = repeats.cut_out(docs, repeats.repeated_spans(docs, 40, keep_first)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in out} == by_brute_force(texts, 40, keep_first)


def test_odd_rows(docs_of, odd_rows):
    docs = docs_of(odd_rows)
    out = repeats.cut_out(docs, repeats.repeated_spans(docs, 400, False)).collect()
    assert len(out) == len(odd_rows)
    assert {r["doc_id"]: (len(r["kept"]), r["n_removed"], r["n_spans"]) for r in out}[7] == (0, 20_000, 1)
    assert repeats.cut_out(docs_of([]), repeats.repeated_spans(docs_of([]), 400)).count() == 0
