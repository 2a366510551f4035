"""Shuffle large numbers of small integer records as packed messages instead of rows.

Each task sends one compressed message per address, so a record costs a few bytes and needs no
processing in the JVM. With thousands of shards these messages would be tiny, so fan-out is capped:
a task addresses at most a fixed number of shard ranges, and relay stages repartition the records
into progressively narrower ranges.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm.arrays import compress_ints, run_offsets, decompress_ints

MESSAGE_SCHEMA = "address bigint, sender bigint, columns array<binary>"

_FAN_OUT = 512


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle to ``shards`` destinations, numbered from 0."""

    shards: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to shard ids using equal-width hash ranges."""
        return (((hashes >> 32) * np.uint64(self.shards)) >> 32).view(np.int64)

    def send(
        self, sender: int, shard_ids: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into messages addressed to their shards. Runs on executors.

        ``sender`` distributes the messages across relays. It must be stable across task retries
        so that records are routed deterministically.
        """
        return _pack_messages(sender, [shard_ids, *columns], self._ranges()[0])

    def deliver(self, messages: DataFrame, below: int | None = None) -> GroupedData:
        """Route and group messages by shard, keeping only shard ids less than ``below`` if set."""

        def filter_by_shard_limit(messages: DataFrame, width: int) -> DataFrame:
            limit = self.shards if below is None else below
            in_range = messages.filter(F.col("address") * width < limit)
            return in_range.select("address", "sender", "columns")

        def relay(messages: DataFrame, width: int, next_width: int) -> DataFrame:
            bucketed = messages.withColumn("sender", F.col("sender") % width)
            return bucketed.groupBy("address", "sender").applyInArrow(
                lambda bucket: _pack_messages(
                    bucket["sender"][0].as_py(), _unpack_columns(bucket), next_width
                ),
                MESSAGE_SCHEMA,
            )

        for width, next_width in pairwise(self._ranges()):
            messages = relay(filter_by_shard_limit(messages, width), width, next_width)
        return filter_by_shard_limit(messages, 1).groupBy("address")

    def _ranges(self) -> list[int]:
        """Return the number of shards per address at each hop, ending with 1."""
        hops = next(hops for hops in count(1) if _FAN_OUT**hops >= self.shards)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= self.shards)
        return [fan_out**hop for hop in reversed(range(hops))]


def get_shard_id(messages: pa.Table) -> int:
    """Return the id of the shard these messages were delivered to. Runs on executors."""
    return messages["address"][0].as_py()


def unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack a shard's messages into one signed integer array per column. Runs on executors."""
    return _unpack_columns(messages, first=1)


def _unpack_columns(messages: pa.Table, first: int = 0) -> list[np.ndarray]:
    packed = list(zip(*messages["columns"].to_numpy()))
    return [
        np.concatenate([decompress_ints(chunk) for chunk in column])
        for column in packed[first:]
    ]


def _pack_messages(sender: int, columns: list[np.ndarray], width: int) -> pa.Table:
    """Pack records into one message per range of ``width`` shards. Column 0 is the shard id."""
    order = np.argsort(columns[0], kind="stable")
    addresses = columns[0][order].astype(np.int64) // width
    offsets = run_offsets(addresses)
    packed = [
        [compress_ints(column[order[start:end]]) for column in columns]
        for start, end in pairwise(offsets)
    ]
    packed = pa.array(packed, pa.list_(pa.binary()))
    senders = np.full(len(packed), sender)
    return pa.table(
        {"address": addresses[offsets[:-1]], "sender": senders, "columns": packed}
    )
