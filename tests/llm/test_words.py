"""Spelling variants and collocations against plain Python that compares all words and counts all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tillwatch.llm import collocations, variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants_by_brute_force(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    form, near = {}, {w: [v for v in counts if one_apart(v, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_of_all_words(spark):
    rng = np.random.default_rng(1)
    letters = list("abcdeéÿz")
    base = ["".join(rng.choice(letters, rng.integers(6, 12))) for _ in range(40)] + ["aaaaaa", "aaaaaaaaaaaaaaaaaaaa"]
    words = ["typewriter"] * 700 + ["typewritter"] * 100 + ["tipewritter"] * 10
    for word in base:
        n = int(rng.integers(5, 200))
        words += [word] * n
        for _ in range(12):
            at, letter = rng.integers(len(word)), rng.choice(letters)
            other = [word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]][rng.integers(3)]
            words += [other] * int(rng.integers(3, 60))
            words += [other[::-1]] * int(rng.integers(3, 60))
    rows = spark.createDataFrame([(w, "x") for w in [*words, None, ""]], "word string, form string")
    want = variants_by_brute_force(words)
    assert ("tipewritter", "typewritter", "typewriter", 10, 1, 100) in want
    assert {tuple(r) for r in variants.spelling_variants(rows).collect()} == want
    assert variants.spelling_variants(rows.limit(0)).count() == 0


def test_runs_of_letters(spark, docs_of, odd_rows):
    rows = {r["doc_id"]: [] for r in docs_of([*odd_rows, (20, "Él ÀB-c3ABC  ñandú")]).collect()}
    for r in variants.word_runs(docs_of([*odd_rows, (20, "Él ÀB-c3ABC  ñandú")])).collect():
        rows[r["doc_id"]].append(r["word"])
    assert rows[20] == ["Él", "Àb", "c", "abc", "ñandú"] and rows[1] == rows[2] == [] and rows[7] == ["a" * 20_000]


def phrases_by_brute_force(rows: list[tuple], least: int, most: int, share: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total = Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        for phrase, a in frequent.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(longer) > len(phrase) and 100 * f >= share * a and inside(longer) for longer, f in frequent.items()):
                continue
            score, k = min((1000 * a * total[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("chunk", "share"), [(1, 100), (5, 60), (64, 100)])
def test_phrases_of_all_texts(spark, odd_rows, chunk, share):
    rng = np.random.default_rng(6)
    words = ["a", "B", "éÉ", "dd", "e-f", "\xa0", "g", "hh", "i", "\x1c"]
    between = [" ", "  ", "\t", " ", " ", " ", ". ", ",", "\n", " ?! "]
    text = lambda n: "".join(rng.choice(words, p=[0.3, 0.2, *[0.5 / 8] * 8]) + rng.choice(between) for _ in range(n))
    passage = text(60)
    rows = [(text(rng.integers(0, 40)) + passage + text(rng.integers(0, 40)), ["en", "de", None][i % 3]) for i in range(120)]
    rows += [(t, None) for i, t in odd_rows if i != 6] + [(passage, "en")] * 50 + [("x y z " * 3000, "xx")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, phrase string").repartition(3)
    found = collocations.collocations(docs, least=20, most=50, share=share, chunk=chunk).collect()
    want = phrases_by_brute_force(rows, 20, 50, share)
    assert len(want) > 100 and sorted(map(tuple, found)) == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_each_word_is_one_chunks_own():
    text = collocations.plain(" ".join(f"w{i % 700} ,"[: 5 + i % 3] for i in range(5000)))
    found = list(collocations.chunks(text, 4, 64))
    assert len(found) > 20 and sum(own for _, own in found) == len(text.split())
    assert b"\n".join(b" ".join(chunk.split()[:own]) for chunk, own in found).split() == text.split()
