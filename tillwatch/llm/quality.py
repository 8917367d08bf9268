"""A quality score from how well good and bad text predict a document.

Two compression dictionaries are trained, one on documents labelled good and one on
documents labelled bad. A text that compresses better with the good one resembles good
text. A logistic curve, fitted on labelled documents that neither dictionary has seen,
turns the normalised difference of the two sizes into a probability.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import bounded_sample, id_and_text

#: Bytes of a text that are compressed at a time. Over more, a text would become its own dictionary.
BLOCK = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the weights of the logistic curve over ``sizes``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list:
        import zstandard

        out = []
        for content in (self.bad, self.good):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
        return out

    def score(self, text: str, compressors: list) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, sum(map(operator.mul, self.weights, sizes(text, compressors)))))))


def sizes(text: str, compressors: list) -> list[float]:
    """What the curve reads: the normalised difference of the sizes, the share of its bytes that the
    text compresses to (little for repetitions), the inverse of its length, and 1."""
    data = text.encode()
    bad, good = (sum(len(c.compress(data[i : i + BLOCK])) for i in range(0, len(data) or 1, BLOCK)) for c in compressors)
    return [10 * (bad - good) / (bad + good), float(np.log((good + 1) / (len(data) + 1))), 30 / (len(data) + 30), 1.0]


def fitted(x: np.ndarray, y: np.ndarray, rounds: int = 40, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary trained on pieces of the texts; plain content where they are too few to train on."""
    import zstandard

    pieces = [data[i : i + BLOCK] for data in (t.encode() for t in texts) for i in range(0, len(data), BLOCK)]
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, pieces)) // 8)), pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          most: int = 3000, dictionary_size: int = 112_640) -> QualityModel:
    """A model from documents labelled 1 (good) and 0 (bad); other labels are ignored.

    It learns from about ``most`` documents of each label, chosen by the hash of the id. Half of
    them build the dictionaries, the others fit the curve. Where a label has no documents, every
    text gets the score 0.5.
    """
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null").distinct()
    chosen = bounded_sample(ids, "label", "id", most)
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow()
    found = sorted(zip(rows["id"].to_pylist(), rows["text"].to_pylist(), rows["label"].to_pylist()))
    if len({label for *_, label in found}) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0, 0.0))
    built, fit = [], []
    for label in (0, 1):
        own = [row for row in found if row[2] == label]
        built.append(dictionary([text for _, text, _ in own[::2]], dictionary_size))
        fit += own[1::2] or own
    model = QualityModel(bad=built[0], good=built[1], weights=())
    compressors = model.compressors()
    x = np.array([sizes(text, compressors) for _, text, _ in fit])
    return QualityModel(model.good, model.bad, tuple(fitted(x, np.array([label for *_, label in fit], float))))


def score(text: str | Column, model: QualityModel) -> Column:
    """The score of each whole text, from 0 (bad) to 1 (good); a null text is an empty one."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            yield pa.array([model.score(t.as_py() or "", compressors) for t in texts], pa.float64())

    return run(text)
