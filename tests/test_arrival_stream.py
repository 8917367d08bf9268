"""The index of known keys, and landing rows that arrive once although the stream is stopped."""

from __future__ import annotations

import pytest
from tillwatch.session import work_dir
from tillwatch.sources.key_index import open_index


def test_index_knows_what_was_added(spark):
    keys = lambda *names: spark.createDataFrame([(k,) for k in names], "key string")
    path = work_dir(spark, "index")
    index = open_index(spark, path, keys(*(f"k{i}" for i in range(3000)), "k1", None), bucket_keys=300)
    assert index.buckets == 21
    asked = keys(*(f"k{i}" for i in range(2990, 3400)), None)
    assert {r["key"] for r in index.known(asked).collect()} == {f"k{i}" for i in range(2990, 3000)}
    assert index.maybe_known(asked, 1).count() < 60
    index = open_index(spark, path, keys())
    for _ in range(2):
        index.add(keys("k3000", "k3001"), 4)
    assert index.known(asked, before=4).count() == 10 and index.known(asked).count() == 12
    assert open_index(spark, work_dir(spark, "index"), keys()).known(asked).count() == 0
