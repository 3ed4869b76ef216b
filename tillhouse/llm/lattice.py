"""SentencePiece vocabulary and the segmentation lattice for a batch of strings."""

from bisect import insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# Scores are fixed-point integers in this unit, so sums and ties do not depend on the order of addition.
# They are multiples of 256, which leaves the low byte free to store the piece length.
SCORE_UNIT = 2.0**-24
_LENGTH_BITS = 0xFF
_UNREACHABLE_SCORE = -(2**61)
_NO_PIECE = -1
_SEPARATOR, _SYMBOLS = 256, 257


class Vocabulary:
    """The pieces of a byte-fallback model, stored as UTF-8 with the word marker replaced by a space.

    Unigram scores are log probabilities and are used directly. BPE models store merge ranks instead,
    which are converted to probabilities using Zipf's law. The best path may then differ from the result
    of greedy merging, but it encodes the same text with the same vocabulary.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_to_id = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        if len(byte_to_id) != 256:
            raise ValueError(
                "the model has no byte fallback, and could not spell every text"
            )
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        texts = {
            i: model.id_to_piece(i).replace("▁", " ")
            for i in ids
            if not any(test(i) for test in special)
        }
        pieces = {i: text.encode() for i, text in texts.items()}

        id_to_bytes = pieces | {i: bytes([byte]) for byte, i in byte_to_id.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.byte_pieces = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        # Both arrays end with a sentinel entry for _NO_PIECE.
        self.scores = np.append(
            _scores(np.array([model.get_score(i) for i in ids]), list(pieces)),
            _UNREACHABLE_SCORE,
        )
        self.is_character = np.array(
            [*(len(texts.get(i, "")) == 1 for i in ids), False]
        )

        # Build a trie of the pieces: node 0 is the root, and the transition at index n - 1 leads to node n.
        transitions, node_pieces = {}, {}
        # Byte pairs that can be adjacent within a piece or a UTF-8 character.
        self.can_join = np.zeros((256, 256), bool)
        self.can_join[:, 0x80:0xC0] = True
        for i, piece in pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _SYMBOLS + byte, len(transitions) + 1
                )
            node_pieces[node] = i
            self.can_join[list(piece[:-1]), list(piece[1:])] = True
        self.steps = pd.Index(list(transitions))
        self.node_pieces = np.array(
            [node_pieces.get(node, _NO_PIECE) for node in range(len(transitions) + 1)],
            np.int32,
        )


class Lattice:
    """All piece matches in a batch of non-empty strings, with the forward Viterbi score of every prefix.

    The strings are concatenated, each preceded by a separator, and processed together with vectorised operations.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._scores = vocabulary.scores
        self._origins = offsets + np.arange(len(offsets))
        self._symbols = np.insert(data.astype(np.int16), offsets, _SEPARATOR)
        self._pieces = _matches(vocabulary, self._symbols)
        self._best, self._second, self._last_length = self._viterbi()

    def best_scores(self) -> np.ndarray:
        return self._best[self._origins[1:] - 1]

    def margins(self) -> np.ndarray:
        """Return the score gap between each string's two best paths, or a very large value if it has only one."""
        return self.best_scores() - self._second[self._origins[1:] - 1]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids of each string's best path."""
        is_piece_end = np.zeros(len(self._symbols), bool)
        positions = self._origins[1:] - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._last_length[positions]
            positions = positions[self._symbols[positions] != _SEPARATOR]
        ends = np.flatnonzero(is_piece_end)
        ids = self._pieces[self._last_length[ends] - 1, ends]
        return pa.ListArray.from_arrays(np.searchsorted(ends, self._origins), ids)

    def n_best(
        self, start: int, stop: int, num_paths: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the top paths through a range of strings, best first, as (score gap to the best, ids per string).

        Runs A* search backwards from the end. The forward Viterbi score is an exact heuristic, so every
        hypothesis completes at its estimated score and no expansion is wasted. The queue can therefore
        be pruned to the number of paths still needed.
        """
        best = self._best.item
        scores = self._scores.item
        symbols = self._symbols.item
        goal = self._origins.item(start)
        tiebreaker = count(1)
        queue = [(0, self._origins.item(stop) - 1, 0, None)]
        while queue:
            cost, position, _, tail = queue.pop(0)
            if position == goal:
                yield cost, _unwind_paths(tail)
                num_paths -= 1
            elif symbols(position) == _SEPARATOR:
                insort(queue, (cost, position - 1, next(tiebreaker), (_NO_PIECE, tail)))
            else:
                for length, piece in enumerate(self._pieces[:, position].tolist(), 1):
                    if piece != _NO_PIECE:
                        extra_cost = best(position) - (
                            best(position - length) + scores(piece)
                        )
                        insort(
                            queue,
                            (
                                cost + extra_cost,
                                position - length,
                                next(tiebreaker),
                                (piece, tail),
                            ),
                        )
            del queue[num_paths:]

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the top two path scores at each position, and the length of the best path's last piece."""
        best = np.zeros(len(self._symbols), np.int64)
        second = np.full(len(self._symbols), _UNREACHABLE_SCORE)
        last_length = np.zeros(len(self._symbols), np.int64)
        all_lengths = np.arange(1, len(self._pieces) + 1)[:, None]
        positions = self._origins[:-1] + 1
        for depth in count(1):
            if not len(positions):
                break
            lengths = all_lengths[:depth]
            totals = (
                best[positions - lengths]
                + self._scores[self._pieces[:depth].take(positions, axis=1)]
                + lengths
            )
            top = totals.max(axis=0)
            last_length[positions] = top & _LENGTH_BITS
            previous = positions - (top & _LENGTH_BITS)
            runner_up = np.where(
                totals == top, top - best[previous] + second[previous], totals
            ).max(axis=0)
            best[positions] = np.maximum(top & ~_LENGTH_BITS, _UNREACHABLE_SCORE)
            second[positions] = np.maximum(
                runner_up & ~_LENGTH_BITS, _UNREACHABLE_SCORE
            )
            positions = positions[self._symbols[positions + 1] != _SEPARATOR] + 1
        return best, second, last_length


def _scores(raw_scores: np.ndarray, piece_ids: list[int]) -> np.ndarray:
    """Convert model scores to fixed-point log probabilities. Fallback bytes score well below the rarest piece."""
    log_probs = raw_scores[piece_ids]
    if (log_probs == np.round(log_probs)).all():
        frequencies = 1 / (np.arange(len(piece_ids)) + 10)
        log_probs = np.log(frequencies / frequencies.sum())
    scores = np.full(len(raw_scores), log_probs.min() - 10)
    scores[piece_ids] = log_probs
    return np.round(scores / SCORE_UNIT).astype(np.int64) & ~_LENGTH_BITS


def _matches(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Walk the trie from all positions at once. Entry ``[n - 1, i]`` is the ``n``-byte piece ending at ``i``."""
    rows, is_covered = [], symbols == _SEPARATOR
    positions = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    while len(positions):
        nodes = vocabulary.steps.get_indexer(nodes * _SYMBOLS + symbols[positions]) + 1
        active = np.flatnonzero(nodes)
        positions = positions[active]
        nodes = nodes[active]
        rows.append(np.full(len(symbols), _NO_PIECE, np.int32))
        rows[-1][positions] = piece_ids = vocabulary.node_pieces[nodes]
        is_covered[
            positions[vocabulary.is_character[piece_ids]]
            - np.arange(len(rows))[:, None]
        ] = True
        positions = positions + 1
    rows[0][~is_covered] = vocabulary.byte_pieces[symbols[~is_covered]]
    return np.stack(rows)


def _unwind_paths(tail: tuple | None) -> list[list[int]]:
    paths = [[]]
    while tail:
        piece, tail = tail
        if piece == _NO_PIECE:
            paths.append([])
        else:
            paths[-1].append(piece)
    return paths
