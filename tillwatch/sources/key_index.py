"""Which keys a table holds, kept beside it so that a load need not read the table.

Keys lie in buckets by their hash. Each bucket also has a Bloom filter, which is a small part of
its size: a key that it rejects is new. Only for the others are keys read, and only those of
their own buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that a bucket is laid out for, bits of the filter for each of them, and how many of these a key sets.
BUCKET_KEYS, KEY_BITS, PROBES = 5_000_000, 12, 4


@dataclass(frozen=True)
class KeyIndex:
    """The index under ``path``: how many buckets it has, and 64-bit words in the filter of each."""

    path: str
    buckets: int
    words: int

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def probes(self, keys: DataFrame) -> DataFrame:
        """key, bucket, and the places in the filter (word, bit) that the key sets."""
        places = F.array(*(F.pmod(F.xxhash64(F.lit(i), "key"), F.lit(64 * self.words)) for i in range(PROBES)))
        return keys.select("key", self.bucket("key").alias("bucket"), F.explode(places).alias("place")).select(
            "key", "bucket", F.shiftright("place", 6).alias("word"), F.col("place").bitwiseAND(F.lit(63)).cast("int").alias("bit"))

    def add(self, keys: DataFrame, load: int) -> None:
        """Take in the keys (``key``) of one load. Doing so again replaces what it added before."""
        def put(rows: DataFrame, table: str) -> None:
            (rows.withColumn("load", F.lit(load)).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "load").parquet(f"{self.path}/{table}"))

        put(keys.select("key", self.bucket("key").alias("bucket")), "keys")
        put(self.probes(keys).groupBy("bucket", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")), "filters")

    def read(self, table: str, schema: str, buckets: list[int], before: int) -> DataFrame:
        spark = SparkSession.active()
        try:
            rows = spark.read.schema(f"{schema}, bucket int, load long").parquet(f"{self.path}/{table}")
        except AnalysisException:  # nothing has been added yet
            return spark.createDataFrame([], f"{schema}, bucket int")
        return rows.where(F.col("bucket").isin(buckets) & (F.col("load") < before)).drop("load")

    def maybe_known(self, keys: DataFrame, before: int) -> DataFrame:
        """The keys (key, bucket) that their filters don't reject; few of these are new."""
        asked = self.probes(keys).checkpoint(eager=True)
        buckets = [row[0] for row in asked.select("bucket").distinct().collect()]
        bits = self.read("filters", "word long, bits long", buckets, before)
        held = asked.join(bits, ["bucket", "word"]).where(F.expr("shiftright(bits, bit) & 1") == 1)
        return held.groupBy("key", "bucket").agg(F.count_distinct("word", "bit").alias("found")).join(
            asked.groupBy("key").agg(F.count_distinct("word", "bit").alias("asked")), "key").where("found = asked").select("key", "bucket")

    def known(self, keys: DataFrame, before: int = 1 << 62) -> DataFrame:
        """Those of the keys (``key``) that loads numbered below ``before`` have added."""
        maybe = self.maybe_known(keys, before).checkpoint(eager=True)
        buckets = [row[0] for row in maybe.select("bucket").distinct().collect()]
        return maybe.join(self.read("keys", "key string", buckets, before), ["bucket", "key"], "left_semi").select("key")


def open_index(spark: SparkSession, path: str, keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> KeyIndex:
    """The index at ``path``; if there is none yet, one of ``keys`` (``key``), laid out for twice as many."""
    try:
        layout = spark.read.schema("buckets int, words int").parquet(f"{path}/layout").first()
    except AnalysisException:
        layout = None
    if layout is not None:
        return KeyIndex(path, *layout)
    keys = keys.where("key is not null").distinct()
    index = KeyIndex(path, 1 + 2 * keys.count() // bucket_keys, bucket_keys * KEY_BITS // 64 + 1)
    index.add(keys, -1)
    # Written last, so that an index that wasn't finished is made anew.
    spark.createDataFrame([(index.buckets, index.words)], "buckets int, words int").write.mode("overwrite").parquet(f"{path}/layout")
    return index
