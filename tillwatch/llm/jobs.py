"""The operators with production settings, over the text tables in a folder.

Each job takes ``(spark, root)`` and reads ``documents`` and what else it needs as Parquet
under ``root``. Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwatch.llm import byte_bpe, collocations, decontamination, language, packing, quality, repeats, secret_scan, simhash, token_counts
from tillwatch.llm.rows import held_out

#: Words of a shingle and bits that may differ between near duplicates.
SHINGLE, RADIUS = 4, 4
#: Bytes of a passage that counts as repeated.
LEAST_PASSAGE = 400
ROWS_IN_BATCH = 1000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of texts. Python workers get few rows at a time, as each can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_IN_BATCH)
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hex_digest(value: Column) -> Column:
    return F.sha2(value, 256)


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the share of it."""
    found = decontamination.overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "share")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    encoded = byte_bpe.encode(spark, read(spark, root, "documents"), vocabulary())
    return byte_bpe.decode(spark, encoded, vocabulary()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), hex_digest(F.array_join("token_ids", ",")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What of every document lies outside passages that occur elsewhere too, all occurrences removed."""
    docs = read(spark, root, "documents")
    kept = repeats.cut_out(docs, repeats.repeated_spans(docs, LEAST_PASSAGE, keep_first=False))
    return kept.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", hex_digest(F.col("kept")).alias("kept_sha256"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each line of every document."""
    return token_counts.count_tokens(spark, read(spark, root, "documents"), vocabulary())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, root, "documents")
    model = quality.train(docs, read(spark, root, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality.score("text", model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents"), SHINGLE, RADIUS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those with a known one that aren't held out."""
    docs = read(spark, root, "documents")
    languages = language.train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify("text", languages).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = read(spark, root, "documents")
    found = docs.select("doc_id", secret_scan.spans(F.coalesce("text", F.lit("")), secret_scan.train(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.PATTERN_KINDS), hex_digest(listed(F.filter("found", lambda s: s["kind"] != secret_scan.RANDOM))).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(read(spark, root, "documents"))


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """The CRC-32 of token ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4")) for x in ids], pa.int64())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(spark, read(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", ids_checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
