"""Multi-stage shuffle that routes key lookups from batches to hash shards with bounded fan-out.

In an all-to-all shuffle, blocks would shrink towards a single key as the corpus grows, and a hot
key would reach its shard once per batch. Each sender therefore writes to a bounded number of
receivers. Each shuffle resolves one digit of a key's shard id, and intermediate groups merge
duplicate keys before forwarding them. Replies follow the same route in reverse.

In both requests and replies, ``batch`` is the requesting group and ``shard`` the responding group.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# At this fan-out a block holds about five keys, and row overhead costs as many bytes as another shuffle.
MAX_FAN_OUT = 2**16


@dataclass(frozen=True)
class Relay:
    """A routing plan of ``hops`` shuffles, with at most ``fan_out`` receivers per group per hop."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, num_batches: int) -> "Relay":
        """Build a relay with at least one shard per batch, minimising hops and then fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_batches)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= num_batches), hops
        )

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def receivers(self, shard_ids: np.ndarray, sender: int, hop: int) -> np.ndarray:
        """Return next-hop ids: the sender id with digit ``hop`` taken from each target shard id."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        digit_deltas = (
            shard_ids.view(np.int64) // stride % self.fan_out
            - sender // stride % self.fan_out
        )
        return sender % self.shards + digit_deltas * stride

    def replies(
        self,
        requests: DataFrame,
        schema: str,
        forward_requests: Callable[[pa.Table, int], pa.Table],
        handle_requests: Callable[[pa.Table], pa.Table],
        propagate_replies: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Route requests already addressed for hop 0 to their shards and return the replies.

        Each final shard calls ``handle_requests`` on its requests. Each intermediate group calls
        ``forward_requests`` with its requests and the next hop, then ``propagate_replies`` with
        the same requests, in the same order, and their replies.
        """

        def run_hop(requests: DataFrame, hop: int) -> DataFrame:
            by_shard = requests.groupBy("shard")
            if hop == self.hops:
                return by_shard.applyInArrow(handle_requests, schema)
            forwarded = by_shard.applyInArrow(
                lambda blocks: forward_requests(blocks.sort_by("batch"), hop),
                requests.schema,
            )
            return by_shard.cogroup(
                run_hop(forwarded, hop + 1).groupBy("batch")
            ).applyInArrow(
                lambda blocks, replies: propagate_replies(
                    blocks.sort_by("batch"), replies
                ),
                schema,
            )

        return run_hop(requests, 1)
