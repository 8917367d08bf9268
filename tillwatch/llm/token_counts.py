"""Token counts of the fields and sections of documents.

Encoding each section by itself counts other tokens than training sees, as tokens can
reach over the end of a section. So the whole document is encoded once, every token
keeps the characters that it covers, and the tokens are joined to the sections by these
intervals. One that crosses a boundary is counted once, by the rule that the caller names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.byte_bpe import encoder, read_ranks
from tillwatch.llm.rows import parts, type_of

#: To which section a token belongs that lies in more than one: that of its first byte, that of
#: its last byte, or the one with most of its bytes (of equals the first).
RULES = ("first", "last", "most")


def owners(starts: np.ndarray, token_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, by the byte offsets where sections start and tokens end."""
    token_starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(starts, token_starts, "right") - 1
    last = np.searchsorted(starts, token_ends - 1, "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, most = first.copy(), np.zeros(len(first), np.int64)
    bounds = np.append(starts, token_ends[-1] if len(token_ends) else 0)
    for step in range(int((last - first).max(initial=0)) + 1):
        section = np.minimum(first + step, last)
        shared = np.minimum(token_ends, bounds[section + 1]) - np.maximum(token_starts, bounds[section])
        best = np.where(shared > most, section, best)
        most = np.maximum(most, shared)
    return best


def count_tokens(spark: SparkSession, docs: DataFrame, rank_file: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",),
                 section_end: str = r"\n", rule: str = "first") -> DataFrame:
    """Tokens of each section of each field: id, field, section (from 0), n_chars, n_tokens.

    The document is its fields joined by line ends, encoded as one text. A field's sections end
    after each match of ``section_end``; the line end between two fields belongs to the first of
    them. Empty sections are left out, but for a document without any characters, which has one
    section of no tokens. The counts of a document add up to the tokens of the whole.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    rows = docs.select(F.col(id_col).alias("id"), *(F.coalesce(F.col(f), F.lit("")).alias(f"field{i}") for i, f in enumerate(fields)))
    schema = f"id {type_of(rows, 'id')}, field string, section int, n_chars long, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = encoder(ranks), re.compile(section_end)
        lengths = np.zeros(max(bpe.token) + 1, np.int64)
        for token_id, token in bpe.token.items():
            lengths[token_id] = len(token)
        for part in parts(batches):
            which: list[int] = []
            names: list[str] = []
            numbers: list[int] = []
            chars: list[int] = []
            tokens: list[np.ndarray] = []
            texts = zip(*(part.column(i + 1).to_pylist() for i in range(len(fields))))
            for row, values in enumerate(texts):
                sizes = []
                for i, value in enumerate(values):
                    value += "\n" * (i + 1 < len(values))
                    cuts = sorted({0, len(value), *(m.end() for m in end.finditer(value))})
                    pieces = [value[a:b] for a, b in zip(cuts, cuts[1:])]
                    sizes += [len(p.encode()) for p in pieces]
                    chars += map(len, pieces)
                    names += [fields[i]] * len(pieces)
                    numbers += range(len(pieces))
                if not sizes:
                    sizes, chars, names, numbers = [0], [*chars, 0], [*names, fields[0]], [*numbers, 0]
                starts = np.cumsum([0, *sizes[:-1]])
                ends = np.cumsum(lengths[bpe.encode("\n".join(values))])
                tokens.append(np.bincount(owners(starts, ends, rule), minlength=len(sizes)))
                which += [row] * len(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(which, pa.int64())), pa.array(names), pa.array(numbers, pa.int32()), pa.array(chars, pa.int64()),
                 pa.array(np.concatenate(tokens).astype(np.int64))], ["id", "field", "section", "n_chars", "n_tokens"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
