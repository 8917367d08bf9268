"""Near duplicates, fingerprints and benchmark passages against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, fingerprints, simhash
from tillwatch.llm.components import connected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(205, 203), (203, 204), (7, 7)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 203 for i in (203, 204, 205)}


def test_fingerprint_of_a_simple_text():
    from xxhash import xxh64_intdigest

    one = xxh64_intdigest(b"a b\xc3\x89 c d", 42)
    assert simhash.fingerprint(" A\tBÉ \n c D", 4) == one
    assert simhash.fingerprint("x y", 4) == xxh64_intdigest(b"x y", 42)
    assert simhash.fingerprint(" \n ", 4) == 0


@pytest.mark.parametrize("group", [4096, 20])
def test_links_connect_what_lies_within_the_radius(spark, group):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, *(centres ^ sum((np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64) for _ in range(k)), np.uint64(0)) for k in range(1, 7) for _ in range(4))]))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    label = np.arange(len(prints))
    for _ in prints:
        label = np.where(near, label[None, :], len(prints)).min(1)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "simhash long")
    component = {r["node"]: r["component"] for r in connected(simhash.links(frame, 4, group)).collect()}
    found: dict[int, set[int]] = {}
    want: dict[int, set[int]] = {}
    for p, own in zip(prints.view(np.int64).tolist(), label.tolist()):
        found.setdefault(component.get(p, p), set()).add(p)
        want.setdefault(own, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_one_document_of_each_group_stays(docs_of, odd_rows):
    rows = [*odd_rows, (30, "One line."), (None, "One line.")]
    stay = simhash.one_of_each(docs_of(rows), 4, 4)
    assert sorted(map(repr, ((r["doc_id"], r["text"][:20] if r["text"] else r["text"]) for r in stay.collect()))) == sorted(map(repr, [
        (1, None), (4, "One line."), (None, "No id, but a text of some words"[:20]), (6, odd_rows[8][1][:20]), (7, "a" * 20), (8, odd_rows[10][1][:20]), (9, odd_rows[11][1][:20])]))
    assert stay.columns == docs_of([]).columns
    assert simhash.one_of_each(docs_of([]), 4, 4).count() == 0


def test_fingerprints_ignore_order_and_add_up(docs_of, odd_rows):
    a, b = "First one, with clauses.\nSecond: another", "Third paragraph.\nSecond: another"
    rows = [(100, a), (101, "\n".join(reversed(a.split("\n")))), (102, b), (103, a + "\n" + b), (104, a + "!")]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs_of([*rows, *odd_rows]), ["doc_id"]).collect()}
    assert found[100] == found[101] and len({tuple(found[i]) for i in (100, 102, 103, 104)}) == 4
    assert found[1] == found[2] and len(found) == len({i for i, _ in odd_rows}) + 5
    pair = docs_of([(1, "")]).select(*(F.array(*map(F.lit, found[i])).alias(f"f{i}") for i in (100, 102, 103)))
    row = pair.select(fingerprints.combined(F.col("f100"), F.col("f102")), fingerprints.without(F.col("f103"), F.col("f102")), fingerprints.likeness(F.col("f100"), F.col("f100")),
                      fingerprints.likeness(F.col("f103"), F.col("f100")), F.length(fingerprints.printed(F.col("f100")))).first()
    assert row[0] == found[103] and row[1] == found[100] and row[2] == 1.0 and 0.4 < row[3] < 1 and row[4] == 16 * 39


def test_benchmark_passages_are_found_with_words_changed(spark, docs_of, odd_rows):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    items = {i: [word() for _ in range(rng.integers(17, 60))] for i in range(40)} | {40: [word() for _ in range(500)]}
    held = lambda equal: any(sum(equal[k : k + 13]) >= 0.8 * 13 for k in range(len(equal) - 12)) or sum(equal) >= 0.8 * len(equal)
    rows, want = list(odd_rows), set()
    for i, item in items.items():
        around = [word() for _ in range(30)]
        fifth = [word() if k % 5 == i % 5 and k else w for k, w in enumerate(item)]
        shifted = item[:9] + [word()] + item[9:]
        half = item[: len(item) // 2]
        rows += [(1000 + i, " ".join(around + item + around).upper()), (2000 + i, ", ".join(around + fifth)), (3000 + i, " ".join(shifted)), (4000 + i, " ".join(around + half + around)), (5000 + i, " ".join(around))]
        want |= {(1000 + i, i), (3000 + i, i)} | ({(2000 + i, i)} if held([a == b for a, b in zip(fifth, item)]) else set())
        want |= {(4000 + i, i)} if held([k < len(half) for k in range(len(item))]) else set()
    benchmark = spark.createDataFrame([*((i, " ".join(item)) for i, item in items.items()), (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    found = decontamination.overlaps(docs_of(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and (4040, 40) in want
    assert {r["doc_id"]: r["share"] for r in found}[4040] == 0.5
    assert decontamination.overlaps(docs_of([]), benchmark).count() == 0 == decontamination.overlaps(docs_of(rows), benchmark.limit(0)).count()


def test_short_items_and_text_without_spaces_are_found(spark, docs_of, odd_rows):
    items = [(1, "Ouagadougou"), (2, "Who wrote it?"), (3, "What is the capital city?"), (4, "日本の首都はどこですか。"), (5, "?!"), (6, "一二")]
    texts = {100: "(Ouagadougou)", 101: "They asked: who wrote IT, then left", 102: "So what is the capital city of it", 103: "問題:日本の首都はどこですか?東京です。", 104: "第一、二番",
             200: "who it wrote", 201: "What is a capital city", 202: "Ouagadougous", 203: "日本の山はどこ", 204: "二一"}
    found = decontamination.overlaps(docs_of([*odd_rows, *texts.items()]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 1), (101, 2), (102, 3), (103, 4), (104, 6)}
