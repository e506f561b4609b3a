"""Forward-backward algorithm over all segmentations of a batch of words into vocabulary pieces."""

from collections import deque
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np

from tallyfield.llm.batches import lengths_to_offsets

# Each word is prefixed with a space and terminated by a line feed, which never occurs in a piece.
WORD_START, _WORD_END = b" ", b"\n"

# Longer words are split into segments, so that the number of steps grows only with the square root of their length.
LONG_WORD_BYTES = 1024


class PieceTrie:
    """Prefix trie of the pieces, with nodes numbered breadth-first so that the keys ``parent * 256 + byte`` are sorted."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.no_piece = len(pieces)
        self.steps = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        self.pieces = np.array(
            [piece_ids.get(prefix, self.no_piece) for prefix in node_ids if prefix],
            np.int32,
        )

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the piece matching ``data`` at each ``[position, length - 1]``, or ``no_piece``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = []
        while len(starts):
            keys = nodes * 256 + data[starts + len(matches_by_length)]
            transitions = np.searchsorted(self.steps, keys).clip(
                max=len(self.steps) - 1
            )
            found = self.steps[transitions] == keys
            starts = starts[found]
            nodes = transitions[found] + 1
            matches_by_length.append(np.full(len(data), self.no_piece, np.int32))
            matches_by_length[-1][starts] = self.pieces[nodes - 1]
        return np.stack(matches_by_length, axis=1)


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis."""
    max_term = terms.max(axis=0, initial=np.finfo(float).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def _forward_long_word(incoming_edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the forward log score at each position of one word, given the piece of each length that ends there.

    A segment's final scores depend linearly on those of the previous segment. The transfer matrices of all segments
    are computed in parallel and chained, then each segment is run again from its true initial state.
    """
    (n_positions, max_piece_length), size = (
        incoming_edges.shape,
        isqrt(len(incoming_edges)) + 1,
    )
    padded = np.pad(
        incoming_edges,
        ((0, size * size - n_positions), (0, 0)),
        constant_values=len(weights) - 1,
    )

    def iter_windows(window: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the most recent scores after each step, indexed by lag, initial state and segment."""
        for pieces in padded.reshape(size, size, max_piece_length).transpose(1, 2, 0):
            window = np.concatenate(
                [_logsumexp(window + weights[pieces][:, None])[None], window[:-1]]
            )
            yield window

    identity = np.where(np.eye(max_piece_length), 0, -np.inf)
    (transfer_matrices,) = deque(
        iter_windows(identity[:, :, None].repeat(size, axis=2)), 1
    )
    initial_states = [identity[0]]
    for segment in range(size - 1):
        initial_states.append(
            _logsumexp((transfer_matrices[:, :, segment] + initial_states[-1]).T)
        )
    scores = [
        window[0, 0].copy()
        for window in iter_windows(np.transpose(initial_states)[:, None])
    ]
    return np.transpose(scores).ravel()[:n_positions]


class Lattice:
    """Segmentation lattice whose nodes are byte positions and whose edges are pieces with natural log weights."""

    def __init__(
        self, words: Sequence[bytes], trie: PieceTrie, log_probabilities: np.ndarray
    ):
        data = np.frombuffer(
            WORD_START + (_WORD_END + WORD_START).join(words) + _WORD_END, np.uint8
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 2)
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.edges = trie.matches(data)
        self.weights = np.append(log_probabilities, -np.inf)
        self.is_long = self.last - self.first > LONG_WORD_BYTES

    def _steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distance from a word boundary, the short words at least that long, and the piece lengths that fit."""
        word_lengths = np.where(self.is_long, 0, self.last - self.first)
        active_words = np.arange(len(word_lengths))
        for distance in range(1, word_lengths.max() + 1):
            active_words = active_words[word_lengths[active_words] >= distance]
            yield distance, active_words, np.arange(
                1, min(distance, self.edges.shape[1]) + 1
            )[:, None]

    def _forward(self) -> np.ndarray:
        alpha = np.zeros(len(self.edges))
        for distance, active_words, lengths in self._steps():
            pos = self.first[active_words] + distance
            alpha[pos] = np.logaddexp.reduce(
                alpha[pos - lengths]
                + self.weights[self.edges[pos - lengths, lengths - 1]]
            )
        for first, last in zip(self.first[self.is_long], self.last[self.is_long]):
            # No piece extends past the end of the word, so the entries that np.roll wraps around are all ``no_piece``.
            incoming_edges = np.column_stack(
                [
                    np.roll(column, shift)
                    for shift, column in enumerate(self.edges[first:last].T)
                ]
            )
            alpha[first + 1 : last + 1] = _forward_long_word(
                incoming_edges, self.weights
            )
        return alpha

    def _backward(self) -> np.ndarray:
        beta = np.zeros(len(self.edges))
        for distance, active_words, lengths in self._steps():
            pos = self.last[active_words] - distance
            beta[pos] = np.logaddexp.reduce(
                beta[pos + lengths] + self.weights[self.edges[pos, lengths - 1]]
            )
        for first, last in zip(self.first[self.is_long], self.last[self.is_long]):
            beta[first:last] = _forward_long_word(
                self.edges[first:last][::-1], self.weights
            )[::-1]
        return beta

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward()[self.last]

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its frequency in ``counts``."""
        alpha = self._forward()
        beta = self._backward()
        n_pieces = len(self.weights) - 1
        start, column = np.nonzero(self.edges < n_pieces)
        piece_ids = self.edges[start, column]
        word_ids = np.repeat(np.arange(len(counts)), self.last - self.first + 1)[start]
        posterior = np.exp(
            alpha[start]
            + self.weights[piece_ids]
            + beta[start + column + 1]
            - alpha[self.last][word_ids]
        )
        return np.bincount(piece_ids, posterior * counts[word_ids], n_pieces)
