"""Read string members of JSON texts, and nothing else.

``from_json`` turns numbers into strings, accepts single quotes and stops at the end of
the first value. Where a contract asks for string members of one JSON object, these rows
must count as malformed instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_members(text: Column, paths: Mapping[str, str]) -> Column:
    """A struct of the members at ``paths`` (such as ``run.runId``); each is null unless it is a string.

    The struct is null where the text isn't one JSON value: in an array it would be invalid or
    have company.
    """
    def read(value: Column) -> Column:
        member = lambda path: F.when(F.schema_of_variant(F.variant_get(value, f"$[0].{path}", "variant")) == "STRING", F.variant_get(value, f"$[0].{path}", "string"))
        alone = value.isNotNull() & F.variant_get(value, "$[1]", "variant").isNull()
        return F.when(alone, F.struct(*(member(path).alias(name) for name, path in paths.items())))

    return F.get(F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))), read), F.lit(0))
