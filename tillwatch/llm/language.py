"""Language identification with high-dimensional profiles.

Each letter has a random vector of plus and minus ones. The vector of a letter triple is
the product of its letters' vectors, each permuted by its place, so that order counts.
A text's profile is the sum over its triples; a language's profile is the mean over the
texts known to be in it. A text is in the language whose profile is closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import bounded_sample, id_and_text, parts

DIMENSIONS = 1024
#: Letters share this many random vectors by their code; 0 stands for anything but a letter.
SYMBOLS = 256
UNKNOWN = "und"


class Triples:
    """Profiles of texts. Vectors of triples are kept, up to ``most`` of them."""

    def __init__(self, most: int = 30_000):
        letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.symbol = np.where(letter, np.arange(0x110000) % (SYMBOLS - 1) + 1, 0).astype(np.int32)
        vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.placed = [np.roll(vectors, place, axis=1) for place in (2, 1, 0)]
        self.row = np.zeros(SYMBOLS**3, np.int32)  # pages that no triple touches take no memory
        self.kept = np.zeros((most + 1, DIMENSIONS), np.int8)
        self.n = 0

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        a, b, c = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
        return self.placed[0][a] * self.placed[1][b] * self.placed[2][c]

    def profile(self, text: str) -> np.ndarray | None:
        """The profile at length 1, or None for a text without letters."""
        symbols = self.symbol[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
        codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        codes = np.sort(codes[symbols[1:-1] > 0])
        if not len(codes):
            return None
        at = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        codes, counts = codes[at], np.diff(np.append(at, len(codes))).astype(np.float32)
        fresh = codes[self.row[codes] == 0][: len(self.kept) - 1 - self.n]
        self.kept[self.n + 1 : self.n + 1 + len(fresh)] = self.vectors(fresh)
        self.row[fresh] = np.arange(self.n + 1, self.n + 1 + len(fresh))
        self.n += len(fresh)
        rows = self.row[codes]
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(codes), 512):
            known = self.kept[rows[i : i + 512]]
            if (other := rows[i : i + 512] == 0).any():
                known[other] = self.vectors(codes[i : i + 512][other])
            total += counts[i : i + 512] @ known.astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


_TRIPLES: list[Triples] = []


def triples() -> Triples:
    """This worker's triples; kept between tasks."""
    if not _TRIPLES:
        _TRIPLES.append(Triples())
    return _TRIPLES[0]


@dataclass(frozen=True)
class LanguageProfiles:
    names: tuple[str, ...]
    profiles: np.ndarray  # a row of length 1 for each name


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 4000) -> LanguageProfiles:
    """Profiles of the languages in ``lang_col``; rows without one are ignored.

    A language is learned from about ``most`` of its texts, or all where there are fewer, chosen
    by the hash of the id. Sums of a partition are added up by Spark, so the driver gets one
    profile for each language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang is not null and id is not null").distinct()
    chosen = bounded_sample(known, "lang", "id", most)
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in parts(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if (profile := triples().profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total.astype(np.float64))], ["lang", "dimension", "value"])

    summed = rows.mapInArrow(run, "lang string, dimension int, value double").groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for lang, dimension, value in summed.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[dimension] = round(value, 6)  # whatever the order of the sum
    names = tuple(sorted(found))
    return LanguageProfiles(names, np.array([found[n] / max(np.linalg.norm(found[n]), 1e-9) for n in names]).reshape(len(names), DIMENSIONS).astype(np.float32))


def identify(text: str | Column, languages: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score`` (the cosine, 0 at least) for each whole text.

    A text that is null or has no letters is ``und`` with score 0, as is any where no language is
    known.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            profile = triples().profile(text.as_py() or "") if languages.names else None
            cosines = languages.profiles @ profile if profile is not None else np.zeros(0)
            names.append(languages.names[int(cosines.argmax())] if len(cosines) else UNKNOWN)
            scores.append(min(1.0, max(0.0, float(cosines.max(initial=0)))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run(text)
