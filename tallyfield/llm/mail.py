"""All-to-all exchange of arrays among many Spark groups, without one shuffle row per pair of groups.

A group sends *messages* to other groups. All messages with the same next hop are batched into one compressed
*packet*, which is one shuffle row. With few groups, packets are sent directly. With many, they are routed through
relays, each of which collects the messages of several senders for a range of receivers and routes them by the next
digit of the address. This bounds the number of packets that a group sends or receives, and a relay holds about as
much data as one group sends.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallyfield.llm.batches import (
    iter_equal_runs,
    lengths_to_offsets,
    ranges,
    to_python_list,
)

MESSAGE_SCHEMA = "address long, origin long, payload binary"
MAX_FANOUT = 8192

# Header of a packed matrix: dtype code, row count, byte plane count and column count.
_MATRIX_HEADER_FORMAT = "<cBBI"


def _pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix: booleans as bits, integers as byte planes without the all-zero high planes."""
    if matrix.dtype == bool:
        n_planes, data = 0, np.packbits(matrix)
    else:
        matrix = np.ascontiguousarray(matrix)
        n_planes = -(-int(matrix.view(f"u{matrix.itemsize}").max()).bit_length() // 8)
        data = (
            matrix.view(np.uint8)
            .reshape(*matrix.shape, -1)[:, :, :n_planes]
            .swapaxes(1, 2)
        )
    return (
        struct.pack(
            _MATRIX_HEADER_FORMAT,
            matrix.dtype.char.encode(),
            len(matrix),
            n_planes,
            matrix.shape[1],
        )
        + data.copy().data
    )


def _unpack_matrix(data: memoryview) -> tuple[np.ndarray, memoryview]:
    """Deserialize the first matrix in ``data`` and return it with the remaining bytes."""
    dtype_code, n_rows, n_planes, n_columns = struct.unpack_from(
        _MATRIX_HEADER_FORMAT, data
    )
    data = data[struct.calcsize(_MATRIX_HEADER_FORMAT) :]
    n_cells = n_rows * n_columns
    if dtype_code == b"?":
        bits = np.frombuffer(data, np.uint8, -(-n_cells // 8))
        return (
            np.unpackbits(bits, count=n_cells).view(bool).reshape(n_rows, -1),
            data[len(bits) :],
        )
    planes = np.frombuffer(data, np.uint8, n_cells * n_planes).reshape(
        n_rows, n_planes, n_columns
    )
    matrix = np.zeros((n_rows, n_columns), dtype_code.decode())
    byte_view = matrix.view(np.uint8).reshape(n_rows, n_columns, -1)
    for plane in range(n_planes):
        byte_view[:, :, plane] = planes[:, plane]
    return matrix, data[planes.size :]


def _receiver_start_indices(receivers: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, receivers[1:] != receivers[:-1])[: len(receivers)]
    )


def delta_encode(values: np.ndarray, receivers: np.ndarray) -> np.ndarray:
    """Delta-encode the values per receiver. Ascending values compress much better in this form."""
    deltas = np.diff(values, prepend=0)
    starts = _receiver_start_indices(receivers)
    deltas[starts] = values[starts]
    return deltas


class MessageBatch(NamedTuple):
    """A batch of messages, sorted by receiver and then by sender.

    Each column of ``heads`` is a message header: sender, receiver, record count (at least one), and any extra
    metadata. Each column of ``records`` is a record; records are stored contiguously in message order.
    """

    heads: np.ndarray = np.zeros((3, 0), np.int64)
    records: np.ndarray = np.zeros((0, 0), np.int64)

    @classmethod
    def of(
        cls, sender: int, receivers: np.ndarray, fields: Sequence[np.ndarray]
    ) -> Self:
        """Build one message per receiver, given the receiver of each record in ascending order."""
        starts = _receiver_start_indices(receivers)
        headers = (
            np.full(len(starts), sender),
            receivers[starts],
            np.diff(starts, append=len(receivers)),
        )
        return cls(np.array(headers, np.int64), np.array(fields))

    @classmethod
    def opened(cls, packets: pa.Table) -> Self:
        """Deserialize the messages in a group's packets. The result does not depend on their arrival order."""
        headers, records = [], []
        for payload in to_python_list(packets.sort_by("origin")["payload"]):
            header, remaining = _unpack_matrix(
                memoryview(zstandard.decompress(payload))
            )
            headers.append(header)
            records.append(_unpack_matrix(remaining)[0])
        return (
            cls(np.concatenate(headers, axis=1), np.concatenate(records, axis=1))
            if headers
            else cls()
        )

    @property
    def is_empty(self) -> bool:
        """Whether the batch has no messages, in which case ``records`` has no fields either."""
        return not self.heads.size

    def senders(self) -> np.ndarray:
        """Return the sender of each record."""
        return np.repeat(self.heads[0], self.heads[2])

    def sums(self, deltas: np.ndarray) -> np.ndarray:
        """Decode a field that was encoded with :func:`delta_encode`."""
        values = deltas.cumsum()
        starts = lengths_to_offsets(self.heads[2])[:-1]
        values -= np.repeat(values[starts] - deltas[starts], self.heads[2])
        return values

    def answered(self, responses: np.ndarray) -> Self:
        """Build the replies to the senders, with one response per record."""
        return self._replace(heads=self.heads[[1, 0, 2]], records=responses[None])


@dataclass(frozen=True)
class Post:
    """Routes messages in ``n_hops`` shuffles, each of which resolves one base-``radix`` digit of the receiver."""

    radix: int
    n_hops: int

    @classmethod
    def among(cls, n_groups: int, max_fanout: int = MAX_FANOUT) -> Self:
        """Create the router with the fewest hops for groups numbered from 0, each sending at most ``max_fanout`` packets."""
        if max_fanout < 2:
            raise ValueError("a group must be allowed to send at least two parcels")
        n_hops = 1
        while max_fanout**n_hops < n_groups:
            n_hops += 1
        radix = round(n_groups ** (1 / n_hops))
        return cls(radix + (radix**n_hops < n_groups), n_hops)

    def _address(
        self, senders: np.ndarray, receivers: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return each message's address after ``hop``: the receiver's leading digits, followed by the sender's."""
        block_size = self.radix ** (self.n_hops - hop)
        return receivers // block_size * block_size + senders // self.radix**hop

    def parcels(self, messages: MessageBatch, hop: int = 1) -> pa.Table:
        """Serialize a group's messages into packets, as ``MESSAGE_SCHEMA`` rows."""
        origins, addresses = (
            self._address(*messages.heads[:2], completed_hops)
            for completed_hops in (hop - 1, hop)
        )
        offsets = lengths_to_offsets(messages.heads[2])
        starts = _receiver_start_indices(addresses)
        payloads = [
            zstandard.compress(
                _pack_matrix(messages.heads[:, i:j])
                + _pack_matrix(messages.records[:, offsets[i] : offsets[j]]),
                1,
            )
            for i, j in iter_equal_runs(addresses)
        ]
        columns = addresses[starts], origins[starts], pa.array(payloads, pa.binary())
        return pa.table(list(columns), ["address", "origin", "payload"])

    def forwarded(self, packets: pa.Table, hop: int) -> pa.Table:
        """Regroup a relay's incoming packets into its outgoing packets for the given hop."""
        headers, records = MessageBatch.opened(packets)
        order = np.argsort(headers[1], kind="stable")
        record_indices = ranges(
            lengths_to_offsets(headers[2])[order], headers[2][order]
        )
        return self.parcels(
            MessageBatch(headers[:, order], records.take(record_indices, axis=1)), hop
        )

    def delivered(self, packets: DataFrame, hop: int = 1) -> GroupedData:
        """Route all packets through the remaining hops and return them grouped by receiver."""
        grouped = packets.groupBy("address")
        if hop == self.n_hops:
            return grouped
        return self.delivered(
            grouped.applyInArrow(
                lambda table: self.forwarded(table, hop + 1), MESSAGE_SCHEMA
            ),
            hop + 1,
        )
