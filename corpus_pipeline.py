"""A training corpus from raw documents: filtered, deduplicated, cleaned and encoded.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before kept. All
but the last return the columns of ``documents``. ``run`` writes each stage's result to the
shared folder before the next one reads it, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import byte_bpe, decontamination, jobs, quality, secret_scan, simhash
from tillwatch.llm.rows import held_out
from tillwatch.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject. A null text is judged as an empty one."""
    model = quality.train(docs, jobs.read(spark, root, "labels").where(~held_out()))
    return docs.where(quality.score("text", model) >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates. Null texts and texts without words are one group."""
    return simhash.one_of_each(docs, jobs.SHINGLE, jobs.RADIUS)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage. Null and empty texts hold none."""
    found = decontamination.overlaps(docs, jobs.read(spark, root, "benchmark")).select("text_hash").distinct()
    marked = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return marked.join(found, "text_hash", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars`` follows the new text. Null texts stay null."""
    clean = docs.withColumn("text", secret_scan.redacted("text", secret_scan.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = byte_bpe.decode(spark, byte_bpe.encode(spark, docs, jobs.vocabulary(), carried=("text",)), jobs.vocabulary())
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
