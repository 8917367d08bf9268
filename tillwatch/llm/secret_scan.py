"""Secrets in texts: known patterns, and strings that look random.

Patterns find assigned passwords and tokens, access keys and long hex strings. Secrets of
other forms are found by two character models, one of random strings and one of ordinary
words and identifiers: a long string of which the first says much more is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import bounded_sample, id_and_text, parts

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans of the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
LEAST_VALUE = 8

#: Strings that the character models judge, and the shortest that they learn from.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_-]{6,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: The log-likelihood ratio a character from which a string counts as random.
LEAST_RATIO = 1.0

SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the patterns find, ends exclusive, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


@dataclass(frozen=True)
class CharacterModels:
    """The log-likelihood ratio of each character after each other one, random against ordinary."""

    ratio: np.ndarray

    def judge(self, value: str) -> float:
        codes = codes_of(value)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


_CODE = np.zeros(128, np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)


def codes_of(value: str) -> np.ndarray:
    """0 for the start, then the characters' places in the alphabet."""
    return np.concatenate([[0], _CODE[np.frombuffer(value.encode("ascii"), np.uint8)]])


def labelled_strings(text: str) -> Iterator[tuple[bool, str]]:
    """Strings of a text with a label: secret for values that the patterns find, ordinary for the rest."""
    at = 0
    for kind, start, end in pattern_spans(text):
        if start >= at:
            yield from ((False, m[0]) for m in ORDINARY.finditer(text, at, start))
            value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
            yield True, re.sub(r"[^A-Za-z0-9+/_=-]", "", value) or "="
        at = max(at, end)
    yield from ((False, m[0]) for m in ORDINARY.finditer(text, at))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 20_000) -> CharacterModels:
    """Both models, from the labelled strings of about ``most`` documents chosen by the hash of their id.

    Spark counts which characters follow each other, so the driver gets one number for each pair.
    Random strings are taken to use all characters alike as far as nothing else was seen.
    """
    known = docs.select(F.lit(1).alias("all"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = id_and_text(bounded_sample(known, "all", "id", most), "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(ALPHABET) + 1
        counts = np.zeros((2, n, n), np.int64)
        for part in parts(batches):
            for text in part.column(1).to_pylist():
                for secret, value in labelled_strings(text):
                    codes = codes_of(value)
                    np.add.at(counts[int(secret)], (codes[:-1], codes[1:]), 1)
        flat = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(flat.astype(np.int32)), pa.array(counts.ravel()[flat])], ["pair", "n"])

    n = len(ALPHABET) + 1
    counts = np.zeros(2 * n * n)
    for pair, seen in rows.mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = seen
    ordinary, secret = counts.reshape(2, n, n)
    # Few pairs of a random string were seen, so its model leans on equal shares.
    share = lambda seen, prior: np.log((seen + prior) / (seen + prior).sum(axis=1, keepdims=True))
    return CharacterModels(share(secret, 50.0) - share(ordinary, 0.5))


def all_spans(text: str, models: CharacterModels) -> list[tuple[str, int, int]]:
    """The patterns' spans, and random strings that none of these touches."""
    found = pattern_spans(text)
    for m in CANDIDATE.finditer(text):
        if not any(start < m.end() and m.start() < end for _, start, end in found) and models.judge(m[0]) >= LEAST_RATIO:
            found.append((RANDOM, *m.span()))
    return sorted(found, key=lambda span: (span[1], (*PATTERN_KINDS, RANDOM).index(span[0])))


def spans(text: str | Column, models: CharacterModels) -> Column:
    """An array of kind, start and end (code points, end exclusive) for a text column; null for null."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else [{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t, models)] for t in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def redacted(text: str | Column, models: CharacterModels, mark: str = "[secret]") -> Column:
    """A text column with ``mark`` in place of every secret; where spans overlap, of all they cover."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        def one(value: str | None) -> str | None:
            out, at = [], 0
            for _, start, end in all_spans(value, models) if value else ():
                if start >= at:
                    out += [value[at:start], mark]
                at = max(at, end)
            return "".join([*out, value[at:]]) if out else value

        return pa.array([one(t.as_py()) for t in texts], pa.string())

    return replace(text)
