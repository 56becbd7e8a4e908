"""Skew-resistant request/response exchange between corpus partitions and key buckets.

Keys are evenly distributed across buckets, but a hot key, such as a common word, causes every
partition to send a request to the same bucket. To bound the fan-in, requests are routed through an
aggregation tree of *relays*. Each relay merges the requests of a bounded number of senders into one
and fans the response back out to them. Responses do not depend on the depth of the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from opsight.llm.frames import stage

# Approximate maximum number of senders per relay or bucket.
FAN_IN = 2**17


@dataclass(frozen=True)
class Exchange:
    """Callbacks and schemas for an exchange of requests and responses.

    Both have a `bucket` column and the column named by `sender`. `answer` handles all requests for
    a bucket. `merge` combines a relay's requests into one and returns its `merged_columns` values.
    `share_out` takes the same requests plus the relay's response and returns per-sender responses.
    Senders share a relay only if they match on the `alike` columns.
    """

    sender: str
    answer: Callable[[pa.Table], pa.Table]
    answer_schema: str
    merge: Callable[[pa.Table], dict[str, bytes]]
    merged_columns: str
    share_out: Callable[[pa.Table, pa.Table], pa.Table]
    alike: Sequence[str] = ()

    def run(self, requests: DataFrame, n_senders: int) -> DataFrame:
        """Return the responses to `requests` from approximately `n_senders` senders."""
        if n_senders <= FAN_IN:
            return requests.groupBy("bucket").applyInArrow(
                self.answer, self.answer_schema
            )
        n_relays = -(-n_senders // FAN_IN)
        group_keys = ["bucket", "relay", *self.alike]

        def merge_requests(group: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [group.select(group_keys)[:1].to_pylist()[0] | self.merge(group)]
            )

        relay_id = pmod(xxhash64(self.sender), lit(n_relays))
        routed_requests = stage(requests.withColumn("relay", relay_id))
        schema = f"{routed_requests.select(*group_keys).schema.toDDL()}, {self.merged_columns}"
        merged_requests = routed_requests.groupBy(*group_keys).applyInArrow(
            merge_requests, schema
        )
        responses = self.run(
            merged_requests.withColumnRenamed("relay", self.sender), n_relays
        )
        responses_by_relay = responses.withColumnRenamed(self.sender, "relay").groupBy(
            *group_keys
        )
        cogrouped = routed_requests.groupBy(*group_keys).cogroup(responses_by_relay)
        return cogrouped.applyInArrow(self.share_out, self.answer_schema)
