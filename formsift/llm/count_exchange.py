"""Aggregate hash counts from many requesters and return the corpus-wide totals to each of them.

A requester (``asker``) shards its distinct hashes and sends each shard one packed row, a *request*. Each shard sums
its requests and responds with the totals in request order, so the hashes need not be shuffled back.

With more than ``FAN_IN`` requesters, this becomes a tree aggregation: requesters are hashed into groups (``team``),
and each group's shards sum their own requests and forward them to the next level. A task therefore receives at most
about ``FAN_IN`` rows, even for a hash shared by every requester, and rows never become tiny.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.scrambling import mix
from formsift.llm.arrays import (
    to_binary_array,
    byte_view,
    pack_counts,
    run_offsets,
    unpack_counts,
)

FAN_IN = 1024

# Hashes are counted separately per topic. Across all responses for a topic, ``total`` sums to the overall count
# and ``n_counted`` sums to the number of hashes with a nonzero count.
REQUEST_SCHEMA = (
    "asker bigint, topic bigint, shard bigint, hashes binary, counts binary"
)
_RESPONSE_SCHEMA = "asker bigint, topic bigint, shard bigint, counts binary, total bigint, n_counted bigint"


class Sharding(NamedTuple):
    """A hash partitioner whose shard assignment is independent at each ``level``."""

    n_shards: int
    level: int = 0

    def shards(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each hash."""
        bits = (mix(hashes + self.level) if self.level else hashes) >> 32
        return (bits * self.n_shards >> 32).astype(np.min_scalar_type(self.n_shards))

    def questions(
        self,
        requester: int,
        topic: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        parent: int = 0,
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows for distinct hashes, all from shard ``parent`` of the previous level."""
        shards = self.shards(hashes)
        order = np.argsort(shards, kind="stable")
        offsets = run_offsets(shards[order])
        columns = {
            "asker": np.full(len(offsets) - 1, requester),
            "topic": np.full(len(offsets) - 1, topic),
            "shard": parent * self.n_shards
            + shards[order[offsets[:-1]]].astype(np.int64),
            "hashes": to_binary_array(hashes[order], offsets),
            "counts": pack_counts(counts[order], offsets),
        }
        return pa.table(columns)

    def totals(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the total for each hash, given the responses to all requests for these hashes."""
        totals = np.empty(len(hashes), np.int64)
        totals[np.argsort(self.shards(hashes), kind="stable")] = unpack_counts(
            responses.sort_by("shard")["counts"]
        )
        return totals


class _ShardRequests:
    """The requests received by one shard, with their distinct ``hashes`` and the ``sums`` of their counts."""

    def __init__(self, questions: pa.Table):
        self._questions = questions.sort_by("asker")
        data, self._offsets = byte_view(self._questions["hashes"])
        self._numbers, self.hashes = pd.factorize(data.view(np.uint64))
        self.sums = np.bincount(
            self._numbers, unpack_counts(self._questions["counts"])
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, total: int, n_counted: int) -> pa.Table:
        """Build one response row per request. Only the first row carries ``total`` and ``n_counted``."""
        is_first = np.arange(len(self._questions)) == 0
        columns = {name: self._questions[name] for name in ("asker", "topic", "shard")}
        counts = pack_counts(totals[self._numbers], self._offsets // 8)
        return pa.table(
            columns
            | {
                "counts": counts,
                "total": is_first * total,
                "n_counted": is_first * n_counted,
            }
        )


def _aggregate_and_respond(questions: pa.Table) -> pa.Table:
    aggregated = _ShardRequests(questions)
    return aggregated.answers(
        aggregated.sums, aggregated.sums.sum(), np.count_nonzero(aggregated.sums)
    )


def answer(questions: DataFrame, n_requesters: int, level: int = 1) -> DataFrame:
    """Return one response per request in ``questions``, keyed by ``asker``, ``topic`` and ``shard``."""
    n_groups = math.ceil(n_requesters / FAN_IN)
    if n_groups <= 1:
        return questions.groupBy("topic", "shard").applyInArrow(
            _aggregate_and_respond, _RESPONSE_SCHEMA
        )
    sharding = Sharding(min(n_groups, FAN_IN), level)

    def forward_requests(key: tuple, requests: pa.Table) -> pa.Table:
        (group, topic, shard), aggregated = (
            value.as_py() for value in key
        ), _ShardRequests(requests)
        return sharding.questions(
            group, topic, aggregated.hashes, aggregated.sums, shard
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        aggregated = _ShardRequests(requests)
        sums = (responses[name].to_numpy().sum() for name in ("total", "n_counted"))
        return aggregated.answers(sharding.totals(aggregated.hashes, responses), *sums)

    groups = questions.withColumn(
        "team", F.pmod(F.xxhash64("asker"), n_groups)
    ).groupBy("team", "topic", "shard")
    responses = answer(
        groups.applyInArrow(forward_requests, REQUEST_SCHEMA), n_groups, level + 1
    )
    responses = responses.withColumn(
        "parent", F.expr(f"shard div {sharding.n_shards}")
    ).groupBy("asker", "topic", "parent")
    return groups.cogroup(responses).applyInArrow(relay_responses, _RESPONSE_SCHEMA)
