from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, lang string, id string, text_hash string, words string, spans string"


@pytest.fixture(scope="session")
def rank_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents of the given (doc_id, text) rows, with columns whose names the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", "x", "x", "x") for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null, empty, repeated, very long and strange texts; null and repeated ids."""
    long_text = " ".join(f"word{i % 977} é{i}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "One line."), (4, "One line."), (5, "One line."), (None, "No id, but a text of some words"), (None, None),
            (6, long_text), (7, "a" * 20_000), (8, "日本語のテキスト\x00 and 🙂"), (9, "</s> \\< [INST] <\\ [x]")]
