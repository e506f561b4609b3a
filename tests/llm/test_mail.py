from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyfield.llm.mail import MAX_FANOUT, MessageBatch, Post, delta_encode


def simulate_shuffle(tables, rng):
    """Group packets by destination address, in random arrival order."""
    packets = pa.concat_tables(tables)
    packets = packets.take(rng.permutation(len(packets)))
    addresses = packets["address"].to_numpy()
    return {
        address: packets.filter(addresses == address)
        for address in set(addresses.tolist())
    }


@pytest.mark.parametrize("kind", [np.int64, np.uint8, bool])
@pytest.mark.parametrize(
    ("n_groups", "max_fanout", "n_hops"),
    [(1, 2, 1), (30, 30, 1), (30, 6, 2), (27, 3, 3)],
)
def test_records_are_delivered_exactly_once_in_sender_order(
    kind, n_groups, max_fanout, n_hops
):
    rng = np.random.default_rng(1)
    router = Post.among(n_groups, max_fanout)
    expected = defaultdict(list)
    sent = []
    assert router.n_hops == n_hops
    for sender in range(n_groups):
        receivers = np.sort(rng.integers(n_groups, size=0 if sender == 3 else 50))
        fields = rng.choice(
            [0, 0, 1, 300, -1, -(2**63), 2**63 - 1], (2, len(receivers))
        ).astype(kind)
        sent.append(router.parcels(MessageBatch.of(sender, receivers, fields)))
        for receiver, *record in zip(receivers.tolist(), *fields.tolist()):
            expected[receiver].append((sender, *record))
    for hop in range(1, n_hops + 1):
        received = simulate_shuffle(sent, rng)
        assert max(map(len, [*sent, *received.values()])) <= max_fanout
        sent = [
            router.forwarded(packets, hop + 1)
            for packets in received.values()
            if hop < n_hops
        ]
    decoded = {
        receiver: MessageBatch.opened(packets) for receiver, packets in received.items()
    }
    assert {
        key: list(zip(batch.senders().tolist(), *batch.records.tolist()))
        for key, batch in decoded.items()
    } == expected


def test_delta_encoding_round_trips_despite_overflow():
    receivers = np.array([0, 0, 0, 4, 7, 7])
    values = np.array([-(2**63), 5, 2**63 - 1, 9, 2**63 - 1, -(2**63)])
    batch = MessageBatch.of(1, receivers, [delta_encode(values, receivers)])
    assert batch.sums(batch.records[0]).tolist() == values.tolist()


def test_two_hops_suffice_for_100_tb_of_blocks():
    n_blocks = 25_000_000
    router = Post.among(n_blocks)
    receivers = np.sort(np.random.default_rng(2).integers(n_blocks, size=700_000))
    packets = router.parcels(
        MessageBatch.of(n_blocks - 1, receivers, [receivers % 1000])
    )
    assert router.n_hops == 2 and len(packets) <= MAX_FANOUT
    assert packets.nbytes < 8 * len(receivers)


def test_empty_batch_round_trips_and_invalid_fanout_raises():
    assert MessageBatch.opened(Post.among(5).parcels(MessageBatch())).is_empty
    with pytest.raises(ValueError, match="two parcels"):
        Post.among(5, max_fanout=1)
