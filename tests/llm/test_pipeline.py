"""All stages of the corpus pipeline over odd rows, and over a folder of tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages use inside.
EXTRA = ("kept_row", "found_hash", "row", "doc", "text_hash", "component", "score")


@pytest.fixture(scope="module")
def docs(docs_of, odd_rows):
    return docs_of(odd_rows).select("doc_id", "text", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in EXTRA), F.length("text").alias("n_chars"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_return_whole_rows(spark, docs, sf001, name, stage):
    out = stage(spark, docs, sf001)
    assert out.schema.names == docs.schema.names
    before, after = ({repr(tuple(r)) for r in frame.drop("text", "n_chars").collect()} for frame in (docs, out))
    assert after <= before
    kept = {r["doc_id"] for r in out.collect()}
    if name in ("decontamination", "secrets"):
        assert out.count() == docs.count()
    if name == "near_duplicates":
        assert {1, 6, 7, 8, 9, 4} <= kept and not kept & {2, 3, 5}
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_a_run_keeps_clean_documents_and_their_texts(spark, rank_file, sf001):
    ids = corpus_pipeline.run(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    assert ids.where("not exact or n_tokens <> size(token_ids)").count() == 0
    assert 0.5 * total < ids.count() == ids.select("doc_id").distinct().count() < total
