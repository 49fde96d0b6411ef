"""Build and query constants that are too large to construct from individual ``lit`` calls."""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Convert a possibly nested list or dict to an expression that Catalyst constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def look_up(mapping: Mapping[str, object], value_type: str, key: Column) -> Column:
    """Return the value for a key, or null. Spark map lookups are linear, so the map is split into hash buckets."""
    buckets = [{} for _ in range(len(mapping) // 4 + 1)]
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket_index = F.pmod(F.crc32(key), F.lit(len(buckets))).cast("int")
    return F.try_element_at(
        F.get(
            nested_literal(buckets, f"array<map<string,{value_type}>>"), bucket_index
        ),
        key,
    )


def name_to_index(names: Iterable[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or null if it is not found."""
    return F.try_element_at(
        nested_literal(
            {key: index for index, key in enumerate(names)}, "map<string,int>"
        ),
        name,
    )


def index_to_name(names: Iterable[str], index: Column) -> Column:
    """Return the name at a zero-based index, or null if the index is null."""
    return F.get(nested_literal(list(names), "array<string>"), index)
