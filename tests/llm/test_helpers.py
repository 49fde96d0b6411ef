import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formsift.llm.arrays import byte_view, sizes_to_offsets, pack_counts, unpack_counts
from formsift.llm.components import connected_components
from formsift.llm.hashing import word_hashes
from formsift.llm.joins import salted_join
from formsift.session import with_defaults
from formsift.sources.tables import create_small_table
from tests.comparing import get_physical_plan
from tests.llm.corpora import split_words


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(max_size=5), max_size=30),
    st.integers(0, 20),
    st.integers(0, 20),
)
def test_byte_view_handles_sliced_arrays(texts, start, size):
    data, offsets = byte_view(pa.array(texts, pa.string())[start : start + size])
    actual = [bytes(data[begin:end]).decode() for begin, end in pairwise(offsets)]
    assert actual == [text or "" for text in texts[start : start + size]]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\0 \t\n\x1c", max_size=30), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**62), max_size=5), max_size=5
    )
)
def test_pack_counts_round_trips(count_lists):
    counts = np.array(
        [count for row_counts in count_lists for count in row_counts], np.int64
    )
    packed = pack_counts(
        counts,
        sizes_to_offsets(
            np.array([len(row_counts) for row_counts in count_lists], np.int64)
        ),
    )
    assert [
        unpack_counts(packed[i : i + 1]).tolist() for i in range(len(count_lists))
    ] == count_lists


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6_000).select(
        "id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("name")
    )
    lookup_df = spark.range(3_000).select(
        F.col("id").alias("name"), (F.col("id") + 1).alias("value")
    )
    with with_defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_rows = (
            salted_join(skewed_df, lookup_df, ["name"], "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined_rows) == list(range(6_000))
    assert all(
        row.value == (row.name + 1 if row.name < 3_000 else None) for row in joined_rows
    )
    assert np.bincount([row.task for row in joined_rows]).max() < 2_000


def test_long_hot_keys_are_not_broadcast(spark):
    join_key = F.concat(
        F.repeat(F.lit("x"), 50_000), (F.col("id") % 3).cast("string")
    ).alias("name")
    skewed_df = spark.range(900).select("id", join_key)
    lookup_df = spark.range(2).select(join_key, F.col("id").alias("value"))
    joined_df = salted_join(skewed_df, lookup_df, ["name"]).select("id", "value")
    assert sorted(joined_df.collect()) == [(i, i % 3) for i in range(900) if i % 3 < 2]
    assert set(
        re.findall(
            r"HashedRelationBroadcastMode\(List\(input\[0, (\w+)",
            get_physical_plan(joined_df),
        )
    ) == {"bigint"}


def test_salted_join_matches_wider_key_type_and_leaves_null_keys_unmatched(spark):
    skewed_df = spark.range(900).select(
        "id", F.when(F.col("id") < 600, 7).alias("name")
    )
    lookup_df = create_small_table(
        spark,
        [(7, "seven"), (1 << 40, "large"), (None, "none")],
        "name bigint, value string",
    )
    counts_df = (
        salted_join(skewed_df, lookup_df, ["name"], "left").groupBy("value").count()
    )
    assert dict(counts_df.collect()) == {"seven": 600, None: 300}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 160))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges_df = create_small_table(
        spark,
        [*edges, *edges[:5], (7, 7), (None, 3), (None, None)],
        "a bigint, b bigint",
    )
    expected = reference_connected_components(range(300), edges)
    actual = dict(connected_components(edges_df).table.collect())
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
