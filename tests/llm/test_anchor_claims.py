import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm.anchor_claims import MAX_FANOUT, ClaimRoutingNetwork, AnchorClaims
from cohortcast.runtime import create_local_df


def test_network_adds_hop_to_stay_within_max_fanout():
    assert ClaimRoutingNetwork.for_blocks(1) == ClaimRoutingNetwork(fan=1, n_hops=1)
    assert ClaimRoutingNetwork.for_blocks(MAX_FANOUT) == ClaimRoutingNetwork(
        fan=MAX_FANOUT, n_hops=1
    )
    assert ClaimRoutingNetwork.for_blocks(MAX_FANOUT + 1).n_hops == 2
    assert ClaimRoutingNetwork.for_blocks(25_000_000) == ClaimRoutingNetwork(
        fan=5000, n_hops=2
    )


@pytest.mark.parametrize(
    "network",
    [ClaimRoutingNetwork(25, 1), ClaimRoutingNetwork(5, 2), ClaimRoutingNetwork(3, 3)],
    ids=str,
)
def test_each_block_receives_earliest_claim_for_its_shared_anchors_only(spark, network):
    rng = random.Random(1)
    hot_anchor, *other_anchors = rng.sample(range(network.n_nodes << 32), 300)
    rows = [(block, hot_anchor, 50 - block, 0) for block in range(25)]
    rows += [
        (
            rng.randrange(25),
            rng.choice(other_anchors),
            rng.randint(-2, 2),
            rng.randrange(3),
        )
        for _ in range(600)
    ]

    def build_claims(block: pa.Table) -> AnchorClaims:
        columns = (block[name].to_numpy() for name in ("anchor", "ordinal", "piece"))
        return AnchorClaims(
            *columns, shared=np.zeros(len(block), bool)
        ).earliest_first()

    def unpack_messages(messages: pa.Table) -> pa.Table:
        claims = AnchorClaims.from_messages(messages)
        return pa.table(
            [pa.repeat(messages["node"][0], len(claims.anchors)), *claims[:3]],
            column_names,
        )

    claims_df = create_local_df(
        spark, rows, "node int, anchor long, ordinal long, piece int"
    )
    column_names = claims_df.columns
    actual = (
        network.settle(network.by_node(claims_df), build_claims)
        .applyInArrow(unpack_messages, claims_df.schema)
        .collect()
    )

    locations_by_anchor = defaultdict(list)
    for _, anchor, *location in rows:
        locations_by_anchor[anchor].append(location)
    earliest = {
        anchor: min(locs)
        for anchor, locs in locations_by_anchor.items()
        if min(locs)[0] != max(locs)[0]
    }
    assert sorted(actual) == sorted(
        {
            (block, anchor, *earliest[anchor])
            for block, anchor, *_ in rows
            if anchor in earliest
        }
    )
