"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Documents are hash-partitioned into blocks whose size is independent of the corpus size. Each block takes four passes:

1. Build a count-min sketch of its word windows (Cormode and Muthukrishnan, 2005). The block sketches are summed, and
   each block is told which of its counters reached two. The sketch width scales with the corpus and the merge is
   partitioned into tiles, so no task holds the full sketch and nothing is broadcast.
2. Emit only the windows with an estimated count of two or more, to be grouped by their 128-bit fingerprint. The
   sketch never underestimates, so no duplicate is missed; the grouping eliminates the false positives.
3. Send the words of each grouped window to the next block in its group. Adjacent windows are merged into one
   passage, so a duplicate shuffles roughly its own length rather than one window per word.
4. Compare the received passages with its own words, which verifies that every group is an exact match, and remove
   the words of the windows that first occur in an earlier document.

A block emits each window's fingerprint and text at most once, however many documents contain it, so even a passage in
a third of all documents does not become a hot key. All passes reuse one shuffle of the texts. When there are too many
blocks for a direct all-to-all exchange, :mod:`~tallyfield.llm.mail` batches their messages through relays.
"""

import math
import re
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyfield.functions.expressions import identifier
from tallyfield.llm.batches import (
    lengths_to_offsets,
    ranges,
    get_shuffle_partitions,
    split_words,
    to_python_list,
)
from tallyfield.llm.mail import (
    MAX_FANOUT,
    MESSAGE_SCHEMA,
    MessageBatch,
    Post,
    delta_encode,
)
from tallyfield.llm.text import WHITESPACE, WHITESPACE_CHARS, NON_WHITESPACE

BLOCK_BYTES = 4 * 2**20
# The sketch has one row of counters for each half of a fingerprint.
SKETCH_DEPTH = 2

# The odd multipliers of the SplitMix64 generator, one for each half of a fingerprint.
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LAST_ID = np.iinfo(np.int64).max
_WORD_AND_GAP = re.compile(f"{NON_WHITESPACE}+{WHITESPACE}*")
_RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


class FingerprintCollisionError(RuntimeError):
    """Raised when different windows share a fingerprint, to avoid removing them. Retry with a different seed."""


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Stably argsort 64-bit hashes. Packing the index into the low bits leaves only a few prefix ties to re-sort."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes.view(np.uint64) & ~index_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    keys.sort()
    order = (keys & index_mask).view(np.int64)
    same_prefix = (keys[1:] ^ keys[:-1]) <= index_mask
    tied = np.flatnonzero(np.append(same_prefix, False) | np.append(False, same_prefix))
    order[tied] = order[tied][
        np.argsort(hashes.view(np.uint64)[order[tied]], kind="stable")
    ]
    return order


def _assign_group_ids(
    order: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group starts in sorted order and each item's group id, given which adjacent items differ."""
    is_group_start = np.append(True, is_boundary)[: len(order)]
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return np.flatnonzero(is_group_start), group_ids


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group fingerprints given as 64-bit halves. Return the stable sort order, group starts and group ids."""
    order = _stable_argsort(high)
    is_boundary = np.diff(high.take(order)) != 0
    tied = np.flatnonzero(~is_boundary)
    if (low[order[tied]] != low[order[tied + 1]]).any():
        order = np.lexsort((low, high))
        is_boundary = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    return order, *_assign_group_ids(order, is_boundary)


class _DocumentBlock:
    """A block's rows and their words, sorted so that the order is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = split_words(self.rows["text"].combine_chunks())

    def passages(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join each word range with spaces, and return the byte length of each and their concatenated bytes."""
        words = self.words.distinct.take(self.words.codes[ranges(starts, lengths)])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), words), " "
        )
        sizes = pc.binary_length(joined).to_numpy()
        return sizes, np.frombuffer(joined.buffers()[2], np.uint8, sizes.sum())


class _WindowedBlock(_DocumentBlock):
    """A block with its sliding word windows. Starts are word offsets; distinct windows are in fingerprint order."""

    def __init__(self, rows: pa.Table, size: int, seed: int):
        super().__init__(rows)
        n_windows = np.maximum(np.diff(self.words.offsets) - size + 1, 0)
        self.size, self.starts = size, ranges(self.words.offsets[:-1], n_windows)
        self.ids = np.repeat(
            self.rows["doc_id"].fill_null(_LAST_ID).to_numpy(), n_windows
        )
        digests = b"".join(
            map(
                xxh3_128_digest,
                to_python_list(self.words.distinct.cast(pa.binary())),
                repeat(seed),
            )
        )
        halves = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        high, low = (
            self._chain(half.take(self.words.codes), mixer)
            for half, mixer in zip(halves, _MIXERS)
        )
        order, group_starts, self.numbers = _group_fingerprints(high, low)
        first_indices = order[group_starts]
        self.high = high[first_indices]
        self.low = low[first_indices]
        self.first_start, self.first_id = (
            self.starts[first_indices],
            self.ids[first_indices],
        )
        self.repeats = np.delete(np.arange(len(order)), first_indices)

    def _chain(self, hashes: np.ndarray, mixer: int) -> np.ndarray:
        """Compute one hash per window by combining pairs of hashes, doubling the number of words covered each step."""
        length = 1
        while length < self.size:
            step = min(length, self.size - length)
            mixed = hashes[:-step] * np.uint64(mixer)
            mixed ^= mixed >> 31
            mixed += hashes[step:]
            hashes, length = mixed, length + step
        return hashes[self.starts]

    def is_shared(self) -> np.ndarray:
        """Return a mask of the distinct windows that occur in at least two of the block's documents."""
        window_ids = self.numbers[self.repeats]
        shared = np.zeros(len(self.high), bool)
        shared[window_ids[self.ids[self.repeats] > self.first_id[window_ids]]] = True
        return shared

    def verify_repeats(self) -> None:
        """Check that each repeated window matches the block's first window with that fingerprint, word for word."""
        starts = self.starts[self.repeats]
        first_starts = self.first_start[self.numbers[self.repeats]]
        codes = self.words.codes
        if any(
            (codes[starts + offset] != codes[first_starts + offset]).any()
            for offset in range(self.size)
        ):
            raise FingerprintCollisionError(f"within block {self.number}")


@dataclass(frozen=True)
class _DedupPasses:
    """The deduplication stages, each run per block, sketch tile or fingerprint shard."""

    window: int
    seed: int
    width: int
    tile_cells: int
    n_shards: int
    post: Post

    def _sketch_of(self, windows: _WindowedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's non-zero sketch cells and, for each sketch row, every window's index into them."""
        hashes_per_cell = (2**64 - 1) // self.width + 1
        cells = []
        cell_indices = []
        sketch_rows = (
            (windows.high, np.arange(len(windows.high))),
            (windows.low, _stable_argsort(windows.low)),
        )
        for row, (hashes, order) in enumerate(sketch_rows):
            buckets = (hashes.take(order) // hashes_per_cell).view(np.int64)
            group_starts, group_ids = _assign_group_ids(
                order, buckets[1:] != buckets[:-1]
            )
            cell_indices.append(group_ids + sum(map(len, cells)))
            cells.append(buckets[group_starts] + row * self.width)
        return np.concatenate(cells), np.array(cell_indices)

    def sketch(self, block: pa.Table) -> pa.Table:
        """Count the documents per window, capped at two, and send the non-zero counters to their tiles."""
        windows = _WindowedBlock(block, self.window, self.seed)
        cells, cell_indices = self._sketch_of(windows)
        is_saturated = (
            np.bincount(
                cell_indices.ravel(), np.tile(1 + windows.is_shared(), SKETCH_DEPTH)
            )
            > 1
        )
        tiles, cells = np.divmod(cells, self.tile_cells)
        # Delta-encode the cell indices, with an extra low bit that flags a count of two.
        return self.post.parcels(
            MessageBatch.of(
                windows.number, tiles, [2 * delta_encode(cells, tiles) + is_saturated]
            )
        )

    def merge(self, messages: pa.Table) -> pa.Table:
        """Sum one tile across all block sketches, and reply to each block with which of its counters reached two."""
        inbox = MessageBatch.opened(messages)
        counts = np.zeros(self.tile_cells, np.uint32)
        (encoded,) = inbox.records
        cells = inbox.sums(encoded >> 1)
        np.add.at(counts, cells, 1 + (encoded.astype(np.uint32) & 1))
        return self.post.parcels(inbox.answered((counts > 1).take(cells)))

    def nominate(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the candidate duplicates (windows whose counters all reached two) to their fingerprint shards."""
        if (inbox := MessageBatch.opened(messages)).is_empty:
            return self.post.parcels(inbox)
        windows, (is_saturated,) = (
            _WindowedBlock(block, self.window, self.seed),
            inbox.records,
        )
        _, cell_indices = self._sketch_of(windows)
        candidates = np.flatnonzero(is_saturated[cell_indices].all(axis=0))
        shards = ((windows.high[candidates] >> 32) * self.n_shards >> 32).view(np.int64)
        ordered = candidates[np.argsort(shards << 32 | windows.first_start[candidates])]
        locations = (
            delta_encode(column[ordered], shards)
            for column in (windows.first_start, windows.first_id)
        )
        halves = (half[ordered].view(np.int64) for half in (windows.high, windows.low))
        return self.post.parcels(
            MessageBatch.of(windows.number, shards, [*locations, *halves])
        )

    def link(self, messages: pa.Table) -> pa.Table:
        """Group a shard's windows by fingerprint, sort by document id, and send each its successor's location."""
        inbox = MessageBatch.opened(messages)
        blocks, (starts, doc_ids) = inbox.senders(), map(inbox.sums, inbox.records[:2])
        order, group_starts, group_ids = _group_fingerprints(*inbox.records[2:])
        is_duplicate = (
            np.minimum.reduceat(doc_ids[order], group_starts)[group_ids] < doc_ids
        )
        members = order[np.diff(group_starts, append=len(order))[group_ids[order]] > 1]
        members = members[np.lexsort((doc_ids[members], group_ids[members]))]
        linked = np.flatnonzero(np.diff(group_ids[members]) == 0)
        successors = np.full(len(order), -1)
        successors[members[linked]] = members[linked + 1]
        sources = np.flatnonzero(successors >= 0)
        links = [
            delta_encode(starts[sources], blocks[sources]),
            *(column[successors[sources]] for column in (blocks, starts, is_duplicate)),
        ]
        return self.post.parcels(
            MessageBatch.of(messages["address"][0].as_py(), blocks[sources], links)
        )

    def quote(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the words of each linked window to the next block in its group, one message per consecutive run."""
        if (inbox := MessageBatch.opened(messages)).is_empty:
            return self.post.parcels(inbox)
        block = _DocumentBlock(rows)
        links = np.vstack([inbox.sums(inbox.records[0]), inbox.records[1:]])
        source_starts, receivers, target_starts, is_duplicate = links = links[
            :, np.lexsort(links[:2])
        ]
        # A run continues while the source and target offsets both advance by one word and nothing else changes.
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(links).T != (1, 0, 1, 0)).any(axis=1))
        )
        n_windows = np.diff(run_starts, append=len(source_starts))
        sizes, passage_bytes = block.passages(
            source_starts[run_starts], n_windows + self.window - 1
        )
        headers = (
            np.full(len(run_starts), block.number),
            receivers[run_starts],
            sizes,
            target_starts[run_starts],
            n_windows,
            is_duplicate[run_starts],
        )
        return self.post.parcels(MessageBatch(np.array(headers), passage_bytes[None]))

    def _copied(self, windows: _WindowedBlock, passages: MessageBatch) -> np.ndarray:
        """Return the start offsets of the windows that occur verbatim in an earlier document, in any block."""
        windows.verify_repeats()
        is_remote_duplicate = np.zeros(len(windows.words.codes), bool)
        if not passages.is_empty:
            sizes, starts, n_windows, is_duplicate = passages.heads[2:]
            local_sizes, local_bytes = windows.passages(
                starts, n_windows + self.window - 1
            )
            if not (
                np.array_equal(local_sizes, sizes)
                and np.array_equal(local_bytes, passages.records[0])
            ):
                raise FingerprintCollisionError(
                    f"between blocks, one of which is {windows.number}"
                )
            is_remote_duplicate[ranges(starts, n_windows * is_duplicate)] = True
        window_ids = windows.numbers[windows.repeats]
        is_duplicate_repeat = is_remote_duplicate[windows.first_start[window_ids]] | (
            windows.first_id[window_ids] < windows.ids[windows.repeats]
        )
        return np.append(
            np.flatnonzero(is_remote_duplicate),
            windows.starts[windows.repeats[is_duplicate_repeat]],
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove every word covered by a duplicate window."""
        windows = _WindowedBlock(rows, self.window, self.seed)
        block = windows.rows
        offsets = windows.words.offsets
        duplicate_starts = self._copied(windows, MessageBatch.opened(messages))
        covered = np.zeros(offsets[-1], bool)
        for offset in range(self.window):
            covered[duplicate_starts + offset] = True
        n_removed = np.diff(lengths_to_offsets(covered)[offsets])
        texts = to_python_list(block["text"])
        spans = [[] for _ in n_removed]
        for row in np.flatnonzero(n_removed):
            is_removed = covered[offsets[row] : offsets[row + 1]]
            texts[row] = "".join(
                compress(_WORD_AND_GAP.findall(texts[row]), (~is_removed).tolist())
            ).rstrip(WHITESPACE_CHARS)
            boundaries = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            spans[row] = list(zip(boundaries[::2], boundaries[1::2]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": n_removed,
                "removed": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
                ),
                "others": block["others"],
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    cells_per_byte: float = 0.6,
    seed: int = 0,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed``, the ``removed`` ranges
    of word positions (zero-based, end-exclusive), and all input columns except the text as the struct ``others``.
    Windows are matched against the original input. Remaining words keep their trailing whitespace, and a text without
    duplicates is unchanged. Repeats within a document, or among rows with the same id, are kept; null ids sort last.
    Hash matches are always verified against the text: if different windows share a fingerprint, the job fails with
    :class:`FingerprintCollisionError` and can be retried with a different ``seed``. A document is never split across
    blocks, regardless of its length.

    The sizing parameters affect only performance. ``cells_per_byte`` of text sets the sketch width; the default gives
    about 4% false positives. A worker holds one block at a time, about ``block_bytes`` across all columns, regardless
    of corpus size. Above ``max_fanout`` blocks (32 GB by default), messages are relayed, which adds a shuffle.
    """
    other_columns = F.struct(
        *(identifier(column) for column in docs.columns if column != "text")
    ).alias("others")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        other_columns,
    )
    sizes = texts.selectExpr(
        "sum(octet_length(text) + 16)", "sum(octet_length(string(others)))"
    ).first()
    text_bytes, other_bytes = (size or 0 for size in sizes)
    n_blocks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil((text_bytes + other_bytes) / block_bytes),
    )
    width = max(math.ceil(cells_per_byte * text_bytes), 2)
    n_partitions = math.ceil(n_blocks / 2)
    router = Post.among(n_blocks, max_fanout)
    passes = _DedupPasses(
        window,
        seed,
        width,
        math.ceil(SKETCH_DEPTH * width / n_partitions),
        n_partitions,
        router,
    )

    def group_by_block() -> GroupedData:
        blocked_df = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        )
        return blocked_df.toDF(*blocked_df.columns).groupBy("block")

    sketches = router.delivered(
        group_by_block().applyInArrow(
            lambda block: passes.sketch(block), MESSAGE_SCHEMA
        )
    )
    counters = router.delivered(
        sketches.applyInArrow(lambda tile: passes.merge(tile), MESSAGE_SCHEMA)
    )
    candidates = (
        group_by_block()
        .cogroup(counters)
        .applyInArrow(
            lambda block, messages: passes.nominate(block, messages), MESSAGE_SCHEMA
        )
    )
    links = router.delivered(
        router.delivered(candidates).applyInArrow(
            lambda shard: passes.link(shard), MESSAGE_SCHEMA
        )
    )
    passages = (
        group_by_block()
        .cogroup(links)
        .applyInArrow(
            lambda block, messages: passes.quote(block, messages), MESSAGE_SCHEMA
        )
    )
    schema = f"{_RESULT}, {texts.select('others').schema.toDDL()}"
    return (
        group_by_block()
        .cogroup(router.delivered(passages))
        .applyInArrow(lambda rows, messages: passes.cut(rows, messages), schema)
    )
