"""Distributed request/response exchange that aggregates 64-bit fingerprints across blocks of rows.

Fingerprints are hash-partitioned across owner nodes, one per block, and each owner computes the corpus-wide result
for its fingerprints. With an all-to-all shuffle, the packet count would grow quadratically with corpus size and each
packet would shrink to a single fingerprint, so packets are routed through a butterfly network instead. Node ids are
mixed-radix numbers, and each level replaces one digit of the sender's id with the owner's. A node therefore sends at
most ``MAX_FAN_OUT`` packets and handles about one block's worth of fingerprints. Counts are pre-aggregated before
forwarding, so a hot key present in every block costs a node at most one entry per packet. Replies take the reverse
route.

With 8 MB blocks, one level handles 8 GB, two handle 8 TB and three handle 8 PB. Only packets pass through the extra
levels, and because their keys are sorted, Elias-Fano encoding stores a key and its count in about three bytes.

Owners identify a fingerprint by 32 of its bits, so about one in 4,000 collides with another and shares its result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.llm.arrays import lengths_to_offsets
from claimwright.llm.elias_fano import (
    decode_ascending,
    decode_counts,
    encode_ascending,
    encode_counts,
)
from claimwright.llm.tasks import make_group_function
from claimwright.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 1024**2
MAX_FAN_OUT = 1_024

PACKETS = "sender int, receiver int, keys binary, values binary"
LARGEST_VALUE = 2**32 - 1

# Returns all fingerprints of a block, with one entry per occurrence to be counted.
BlockFingerprints = Callable[[pa.Table], np.ndarray]

# Maps the keys and counts from all of an owner's packets to one result per entry. Zero results are not sent.
Decision = Callable[[np.ndarray, np.ndarray], np.ndarray]

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Level:
    """Routing level for one node id digit. Keys store the remaining routing digits above 32 fingerprint bits."""

    radix: int
    stride: int

    def send(self, node_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition sorted keys into packets by their leading digit, and strip that digit."""
        span = np.uint64(self.stride << 32)
        digits = np.arange(self.radix + 1)
        offsets = keys.searchsorted(digits.astype(np.uint64) * span)
        receivers = node_id + (digits[:-1] - self._digit(node_id)) * self.stride
        return self._packets(
            np.full(self.radix, node_id), receivers, keys % span, counts, offsets
        )

    def open(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode one or more packets into concatenated keys, concatenated values and per-packet offsets."""
        keys = [decode_ascending(encoded) for encoded in packets["keys"].to_pylist()]
        values = [
            decode_counts(encoded).astype(np.uint32)
            for encoded in packets["values"].to_pylist()
        ]
        return (
            np.concatenate(keys),
            np.concatenate(values),
            lengths_to_offsets(list(map(len, keys))),
        )

    def reply(self, reduce_fn: Decision, packets: pa.Table) -> pa.Table:
        keys, counts, offsets = self.open(packets)
        results = reduce_fn(keys, counts)
        senders = packets["sender"].to_numpy()
        receivers = packets["receiver"].to_numpy()
        nonzero = results > 0
        return self._packets(
            senders,
            receivers,
            keys[nonzero],
            results[nonzero],
            lengths_to_offsets(nonzero)[offsets],
        )

    def lookup(self, replies: pa.Table) -> Lookup:
        """Build a lookup from all replies to one node, using the original keys with their leading digit restored."""
        if not replies.num_rows:
            return lambda keys: np.zeros(len(keys), np.uint32)
        replies = replies.sort_by("receiver")
        suffixes, results, offsets = self.open(replies)
        prefixes = self._digit(replies["receiver"].to_numpy()).astype(
            np.uint64
        ) * np.uint64(self.stride << 32)
        reply_keys = prefixes.repeat(np.diff(offsets)) + suffixes

        def lookup_results(keys: np.ndarray) -> np.ndarray:
            indices = np.minimum(reply_keys.searchsorted(keys), len(reply_keys) - 1)
            return np.where(reply_keys[indices] == keys, results[indices], 0)

        return lookup_results

    def _digit(self, node_id):
        return node_id // self.stride % self.radix

    def _packets(
        self,
        senders,
        receivers,
        keys: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        non_empty, values = np.flatnonzero(np.diff(offsets)), np.minimum(
            values, LARGEST_VALUE
        )
        slices = list(map(slice, offsets[non_empty], offsets[non_empty + 1]))
        packets = {
            "sender": senders[non_empty].astype(np.int32),
            "receiver": receivers[non_empty].astype(np.int32),
            "keys": pa.array(
                [encode_ascending(keys[packet_slice]) for packet_slice in slices],
                pa.binary(),
            ),
            "values": pa.array(
                [encode_counts(values[packet_slice]) for packet_slice in slices],
                pa.binary(),
            ),
        }
        return pa.table(packets)


@dataclass(frozen=True)
class Exchange:
    """Butterfly network between blocks numbered from 0 to ``n_blocks`` - 1 in an int column ``block``."""

    levels: tuple[_Level, ...]

    @property
    def n_blocks(self) -> int:
        return math.prod(level.radix for level in self.levels)

    def questions(
        self, blocks: GroupedData, fingerprint_fn: BlockFingerprints
    ) -> list[DataFrame]:
        """Return one DataFrame of request packets per level."""

        def build_requests(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                self._keys(fingerprint_fn(block)), return_counts=True
            )
            return self.levels[0].send(block["block"][0].as_py(), keys, counts)

        requests = [blocks.applyInArrow(build_requests, PACKETS)]
        for prev_level, level in zip(self.levels, self.levels[1:]):
            requests.append(
                requests[-1]
                .groupBy("receiver")
                .applyInArrow(
                    make_group_function(_forward_packets, prev_level, level), PACKETS
                )
            )
        return requests

    def map_with_answers(
        self,
        blocks: GroupedData,
        fingerprint_fn: BlockFingerprints,
        reduce_fn: Decision,
        map_fn: Callable[[pa.Table, Lookup], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Call ``map_fn`` with each block and a lookup from its fingerprints to their ``reduce_fn`` results."""
        *relay_requests, owner_requests = self.questions(blocks, fingerprint_fn)
        replies = owner_requests.groupBy("receiver").applyInArrow(
            make_group_function(self.levels[-1].reply, reduce_fn), PACKETS
        )
        for packets, level, next_level in reversed(
            list(zip(relay_requests, self.levels, self.levels[1:]))
        ):
            cogrouped = packets.groupBy("receiver").cogroup(replies.groupBy("sender"))
            replies = cogrouped.applyInArrow(
                _make_reply_router(level, next_level), PACKETS
            )

        def process_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            lookup_results = self.levels[0].lookup(block_replies)
            return map_fn(
                block, lambda fingerprints: lookup_results(self._keys(fingerprints))
            )

        return blocks.cogroup(replies.groupBy("sender")).applyInArrow(
            process_block, from_arrow_schema(schema)
        )

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return ((fingerprints >> 32) * self.n_blocks >> 32 << 32) | (
            fingerprints & 0xFFFFFFFF
        )


def build_exchange(spark: SparkSession, n_bytes: int) -> Exchange:
    """Build an exchange for ``n_bytes`` of rows, with the fewest levels the fan-out allows and balanced radices."""
    n_nodes = max(get_shuffle_partitions(spark), math.ceil(n_bytes / BLOCK_BYTES))
    n_levels = 1
    levels = []
    while MAX_FAN_OUT**n_levels < n_nodes:
        n_levels += 1
    for remaining in range(n_levels, 0, -1):
        stride = math.prod(level.radix for level in levels)
        radix = next(
            radix
            for radix in range(1, MAX_FAN_OUT + 1)
            if stride * radix**remaining >= n_nodes
        )
        levels.insert(0, _Level(radix, stride))
    return Exchange(tuple(levels))


def _forward_packets(before: _Level, level: _Level, packets: pa.Table) -> pa.Table:
    keys, counts, _ = before.open(packets)
    keys, inverse = np.unique(keys, return_inverse=True)
    return level.send(
        packets["receiver"][0].as_py(), keys, np.bincount(inverse, counts)
    )


def _make_reply_router(
    level: _Level, next_level: _Level
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def route_replies(packets: pa.Table, replies: pa.Table) -> pa.Table:
        return level.reply(lambda keys, _: next_level.lookup(replies)(keys), packets)

    return route_replies
