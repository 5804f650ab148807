"""Find the earliest piece of text containing each anchor, without any task receiving data from every corpus block.

An anchor's upper bits identify the node that resolves it. Blocks route their claims there through a butterfly
network: each hop changes one digit of the node id and merges claims for the same anchor. Each node therefore
communicates with at most ``MAX_FANOUT`` peers, even for an anchor present in every block, and sends a single row
per peer. Responses follow the same route in reverse.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cohortcast.llm.arrays import RaggedArray, run_start_mask, lists_to_ragged
from cohortcast.runtime import get_shuffle_partitions

MESSAGE_SCHEMA = """sender int, node int, buckets array<int>, anchors array<int>, ordinals array<long>,
    pieces array<int>, shared array<boolean>"""
# With 4 MiB blocks, one hop handles 32 GiB of text and two hops handle 256 TiB.
MAX_FANOUT = 8192


class AnchorClaims(NamedTuple):
    """Anchors, each with a document and piece containing it and a flag for whether it was seen in another document."""

    anchors: np.ndarray
    ordinals: np.ndarray
    pieces: np.ndarray
    shared: np.ndarray

    @classmethod
    def from_messages(cls, messages: pa.Table) -> Self:
        names = ("buckets", *cls._fields)
        buckets, anchors, *rest = (
            lists_to_ragged(messages[name].combine_chunks()).values for name in names
        )
        return cls(buckets.astype(np.int64) << 32 | anchors.view(np.uint32), *rest)

    def as_messages(self, sender: int, receivers: np.ndarray) -> pa.Table:
        """Serialize the claims as one row per run of equal receivers.

        Anchors are split into 32-bit halves because the upper half compresses well.
        """
        run_starts = np.flatnonzero(run_start_mask(receivers))
        offsets = np.append(run_starts, len(receivers))
        halves = {
            "buckets": (self.anchors >> 32).astype(np.int32),
            "anchors": self.anchors.astype(np.int32),
        }
        lists = {
            name: RaggedArray(values, offsets).as_lists()
            for name, values in (self._asdict() | halves).items()
        }
        senders = np.full(len(run_starts), sender, np.int32)
        return pa.table(
            {"sender": senders, "node": receivers[run_starts].astype(np.int32), **lists}
        )

    def take(self, chosen: np.ndarray) -> Self:
        return self._make(column[chosen] for column in self)

    def earliest_first(self) -> Self:
        return self.take(np.lexsort((self.pieces, self.ordinals)))

    def merged(self) -> Self:
        """Keep the first claim per anchor. Claims must be in document order; the result is sorted by anchor."""
        claims = self.take(np.argsort(self.anchors, kind="stable"))
        is_first = run_start_mask(claims.anchors)
        shared = np.logical_or.reduceat(
            claims.shared | (run_start_mask(claims.ordinals) & ~is_first),
            np.flatnonzero(is_first),
        )
        return claims.take(is_first)._replace(shared=shared)

    def find(self, anchors: np.ndarray) -> np.ndarray:
        """Return the index of each anchor in these claims, or -1 if not found. Claims must already be merged."""
        return pd.Index(self.anchors).get_indexer(anchors)


@dataclass(frozen=True)
class ClaimRoutingNetwork:
    """A butterfly network with ``n_hops``-digit node ids in base ``fan``. Anchors must be below ``n_nodes << 32``."""

    fan: int
    n_hops: int

    @classmethod
    def for_blocks(cls, n_blocks: int) -> Self:
        """Build a network with at least one node per block, minimizing hops first and then nodes."""
        n_hops = next(n_hops for n_hops in count(1) if MAX_FANOUT**n_hops >= n_blocks)
        return cls(
            next(fanout for fanout in count(1) if fanout**n_hops >= n_blocks), n_hops
        )

    @property
    def n_nodes(self) -> int:
        return self.fan**self.n_hops

    def by_node(self, df: DataFrame) -> GroupedData:
        """Group rows by node. Nodes are few and equal in size, so round-robin assignment has less skew than hashing."""
        return df.repartitionById(
            min(self.n_nodes, get_shuffle_partitions(df.sparkSession)), "node"
        ).groupBy("node")

    def settle(
        self, blocks: GroupedData, extract_claims: Callable[[pa.Table], AnchorClaims]
    ) -> GroupedData:
        """Resolve the earliest claim for each anchor that occurs in at least two documents.

        Returns messages, grouped by node, that give each block the results for its own anchors.
        ``extract_claims`` must return a block's claims in document order.
        """
        inboxes = [self._send(blocks, extract_claims, self.n_hops - 1)]
        for digit in reversed(range(self.n_hops - 1)):
            inboxes.append(
                self._send(
                    inboxes[-1],
                    lambda inbox: AnchorClaims.from_messages(inbox).earliest_first(),
                    digit,
                )
            )
        responses = self.by_node(
            inboxes.pop().applyInArrow(_resolve_claims, MESSAGE_SCHEMA)
        )
        for inbox in reversed(inboxes):
            responses = self.by_node(
                inbox.cogroup(responses).applyInArrow(_relay_responses, MESSAGE_SCHEMA)
            )
        return responses

    def _send(
        self,
        nodes: GroupedData,
        extract_claims: Callable[[pa.Table], AnchorClaims],
        digit: int,
    ) -> GroupedData:
        """Run one hop: merge each node's claims and route each to the peer whose id matches its anchor at ``digit``."""
        fanout, stride = self.fan, self.fan**digit

        def route_claims(table: pa.Table) -> pa.Table:
            node = table["node"][0].as_py()
            claims = extract_claims(table).merged()
            return claims.as_messages(
                node,
                node
                + ((claims.anchors >> 32) // stride % fanout - node // stride % fanout)
                * stride,
            )

        return self.by_node(nodes.applyInArrow(route_claims, MESSAGE_SCHEMA))


def _resolve_claims(inbox: pa.Table) -> pa.Table:
    """Pick the earliest claim per shared anchor at the final node, which has received all claims for its anchors.

    Most anchors have a single claim and are filtered out before sorting.
    """
    claims = AnchorClaims.from_messages(inbox)
    candidates = claims.take(
        claims.shared | pd.Index(claims.anchors).duplicated(keep=False)
    )
    earliest = candidates.earliest_first().merged()
    return _build_responses(inbox, earliest.take(earliest.shared))


def _relay_responses(inbox: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(inbox, AnchorClaims.from_messages(answers))


def _build_responses(inbox: pa.Table, resolved: AnchorClaims) -> pa.Table:
    """Build a response for each sender with the resolved claims for the anchors it sent."""
    indices = resolved.find(AnchorClaims.from_messages(inbox).anchors)
    senders = np.repeat(
        inbox["sender"].to_numpy(),
        lists_to_ragged(inbox["anchors"].combine_chunks()).lengths,
    )
    return resolved.take(indices[indices >= 0]).as_messages(
        inbox["node"][0].as_py(), senders[indices >= 0]
    )
