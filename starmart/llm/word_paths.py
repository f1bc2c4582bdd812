"""The Viterbi search for many short words at once.

All words advance together, one character at a time. From each place the search follows the
pieces that begin there and keeps, for each place where one ends, the best piece upto it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Characters of the longest word that is searched with others, and pairs of pieces that are remembered.
LONGEST, REMEMBERED_PAIRS = 100, 1 << 19


class Numbers:
    """Values of whole numbers from 0 on, for arrays of them at a time; ``room`` is a power of two, far above their count."""

    def __init__(self, room: int):
        self.shift, self.keys, self.values = np.uint64(65 - room.bit_length()), np.full(room, -1), np.zeros(room, np.int32)
        self.size = 0

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each number, or a free one for it, and whether it is there."""
        at = (wanted.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        held = self.keys[at]
        taken = np.flatnonzero((held != wanted) & (held >= 0))
        while len(taken):
            at[taken] = (at[taken] + 1) % len(self.keys)
            held[taken] = self.keys[at[taken]]
            taken = taken[(held[taken] != wanted[taken]) & (held[taken] >= 0)]
        return at, held == wanted

    def add(self, new: np.ndarray, values: np.ndarray) -> None:
        """Add distinct numbers that are not there yet."""
        self.size += len(new)
        while len(new):
            at, _ = self.find(new)
            self.keys[at] = new
            placed = self.keys[at] == new
            self.values[at[placed]] = values[placed]
            new, values = new[~placed], values[~placed]


class WordPaths:
    """Finds the ids of words.

    ``may_follow`` tells whether one piece may stand behind another; without it, the path with
    the highest sum of ``scores`` is the best. ``ids`` gives those of a piece or of an unknown character."""

    def __init__(self, scores: dict[str, float], ids: Callable[[str], list[int]], may_follow: Callable[[str, str], bool] | None):
        self.pieces = [p for p in scores if all(c in scores for c in p)]
        self.unknown, self.lowest = len(self.pieces), min(scores.values(), default=0.0) - 10.0
        self.scores = np.array([scores[p] for p in self.pieces])
        self.ids = np.array([*(ids(p)[0] for p in self.pieces), 0], np.int32)
        self.ids_of, self.may_follow = ids, may_follow
        letters = sorted({c for p in self.pieces for c in p})
        self.letters = np.zeros(0x110000, np.int32)
        self.letters[[ord(c) for p in scores for c in p]] = -1  # only in longer pieces
        self.letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 2  # the last number ends a word
        # Each beginning of a piece is a node, reached from the one that is a character shorter.
        nodes = {"": 0}
        for p in self.pieces:
            for n in range(1, len(p) + 1):
                nodes.setdefault(p[:n], len(nodes))
        steps = np.array([nodes[b[:-1]] * self.width + int(self.letters[ord(b[-1])]) for b in nodes if b], np.int64)
        self.steps = Numbers(1 << (8 * len(nodes)).bit_length())
        self.steps.add(steps, np.arange(1, len(steps) + 1))
        self.piece_at = np.full(len(nodes), -1, np.int64)
        self.piece_at[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))
        self.pairs = Numbers(4 * REMEMBERED_PAIRS)

    def _may_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        wanted = last * len(self.pieces) + piece
        at, known = self.pairs.find(wanted)
        if not known.all():
            new = np.unique(wanted[~known])
            if self.pairs.size + len(new) > REMEMBERED_PAIRS:
                new = np.unique(wanted)
                self.pairs = Numbers(max(4 * REMEMBERED_PAIRS, 1 << (4 * len(new)).bit_length()))
            pairs = zip(*(x.tolist() for x in np.divmod(new, len(self.pieces))))
            self.pairs.add(new, np.array([self.may_follow(self.pieces[a], self.pieces[b]) for a, b in pairs]))
            at, _ = self.pairs.find(wanted)
        return self.pairs.values[at] > 0

    def encode(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word as 32-bit numbers; None for words that are empty, too long, or have a
        character that is no piece but in one."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        characters = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), "<u4")
        letters = self.letters[characters]
        letters[ends] = self.width - 1
        first = ends - sizes
        suited = (sizes > 0) & (sizes <= LONGEST) & ~np.logical_or.reduceat(letters < 0, first) if len(words) else sizes > 0
        # For each place: the piece that ends there, where that begins, and the score upto there.
        last, back, total = np.full(len(letters), -1), np.zeros(len(letters), np.int64), np.zeros(len(letters))

        def pass_unknown(at: np.ndarray) -> None:
            """No piece ends at these places, so the character before them is unknown."""
            at = at[last[at] < 0]
            last[at], back[at], total[at] = self.unknown, at - 1, total[at - 1] + self.lowest

        going = np.flatnonzero(suited)
        going = going[np.argsort(-sizes[going], kind="stable")]
        begins, lengths = first[going], -sizes[going]
        for place in range(int(-lengths[0]) if len(going) else 0):
            start = begins[:np.searchsorted(lengths, -place)] + place
            if place:
                pass_unknown(start)
            node, end = np.zeros(len(start), np.int64), start
            while len(start):
                at, goes_on = self.steps.find(node * self.width + letters[end])
                start, node, end = start[goes_on], self.steps.values[at[goes_on]].astype(np.int64), end[goes_on] + 1
                piece = self.piece_at[node]
                if self.may_follow:
                    fits = np.flatnonzero((piece >= 0) & (last[end] < 0))
                    if place:
                        before = last[start[fits]]
                        allowed = before == self.unknown
                        allowed[~allowed] = self._may_follow(before[~allowed], piece[fits[~allowed]])
                        fits = fits[allowed]
                else:
                    score = total[start] + self.scores[piece]
                    fits = np.flatnonzero((piece >= 0) & ((last[end] < 0) | (score > total[end])))
                    total[end[fits]] = score[fits]
                last[end[fits]], back[end[fits]] = piece[fits], start[fits]
        pass_unknown(ends[suited])
        on_path, at, stop = np.zeros(len(letters), bool), ends[suited], first[suited]
        while len(at):
            on_path[at] = True
            at = back[at]
            at, stop = at[at > stop], stop[at > stop]
        on_path = np.flatnonzero(on_path)
        ids = self.ids[last[on_path]]
        sizes = np.zeros(len(letters), np.int64)
        sizes[on_path] = 1
        unknown = np.flatnonzero(last[on_path] == self.unknown)
        if len(unknown):
            found = characters[on_path[unknown] - 1]
            for character in np.unique(found).tolist():
                sizes[on_path[unknown[found == character]]] = len(self.ids_of(chr(character)))
            places = np.cumsum(sizes[on_path]) - sizes[on_path]
            ids = np.repeat(ids, sizes[on_path])
            for character in np.unique(found).tolist():
                for i, own in enumerate(self.ids_of(chr(character))):
                    ids[places[unknown[found == character]] + i] = own
        upto, ids = (4 * np.cumsum(sizes)[ends]).tolist(), ids.tobytes()
        return [ids[a:b] if fine else None for a, b, fine in zip([0, *upto], upto, suited.tolist())]
