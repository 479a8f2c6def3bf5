"""SentencePiece BPE encoding as a best-path search over the lattice of pieces that occur in a text.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Give a transition between two pieces weight -1 if
the pair is valid and minus infinity otherwise. The max-plus best path then has exactly the ids that the model's merges
produce, and the only state a path needs is its last piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from ledgermill.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    expand_spans,
)

# Text separator. This byte never occurs in UTF-8, so no piece can span it.
GAP = 0xFF

_SENTINEL_CHAR = "\U0010ffff"
_CACHE_BITS = 21


@dataclass(frozen=True)
class Paths:
    """The valid paths from a batch of lattice walks, with each path's walk index, last piece, overhang and length."""

    walks: np.ndarray
    last_pieces: np.ndarray
    overhangs: np.ndarray
    lengths: np.ndarray
    last_steps: np.ndarray
    step_pieces: np.ndarray
    step_parents: np.ndarray

    def backtrace(self, indices: np.ndarray) -> RaggedArray:
        """Return the piece ids of the paths at ``indices``, one path per walk, ordered by walk."""
        indices = indices[np.argsort(self.walks[indices])]
        offsets = lengths_to_offsets(self.lengths[indices])
        steps = self.last_steps[indices]
        remaining = self.lengths[indices]
        pieces = np.zeros(offsets[-1], "i4")
        starts = offsets[:-1]
        while remaining.any():
            steps = steps[remaining > 0]
            starts = starts[remaining > 0]
            remaining = remaining[remaining > 0] - 1
            pieces[starts + remaining] = self.step_pieces[steps]
            steps = self.step_parents[steps]
        return RaggedArray(pieces, offsets)


class PieceVocabulary:
    """Maps piece ids to UTF-8 ``surfaces``, with the whitespace marker replaced by a plain space.

    ``texts`` holds the text of each regular piece and is empty for special ones.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not model.is_byte(int(self.byte_ids[0])):
            raise ValueError("The model has no byte fallback")
        self.unknown = model.unk_id()
        self.adds_space = model.id_to_piece(model.encode("a")[0]).startswith("▁")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.texts = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else model.id_to_piece(piece).replace("▁", " ")
            )
            for piece in range(model.get_piece_size())
        ]
        surfaces = [text.encode() for text in self.texts]
        surfaces[self.unknown] = model.decode([self.unknown]).encode()
        for byte, piece in enumerate(self.byte_ids):
            surfaces[piece] = bytes([byte])
        self.surfaces = RaggedArray(
            np.frombuffer(b"".join(surfaces), "u1"),
            lengths_to_offsets(list(map(len, surfaces))),
        )
        self.sizes = self.surfaces.lengths


class Lattice(PieceVocabulary):
    """Matches vocabulary pieces in UTF-8 bytes and finds the valid paths through them."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        super().__init__(model)
        self._model = model
        self._opening = model.encode(_SENTINEL_CHAR)
        surfaces = [text.encode() for text in self.texts]
        self._build_trie(surfaces)
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [
                left << 8 | right
                for surface in surfaces
                for left, right in zip(surface, surface[1:])
            ]
        ] = True
        self._verdicts = np.full(1 << _CACHE_BITS, -1)

    def _build_trie(self, surfaces: list[bytes]) -> None:
        children, piece_by_node = {}, {}
        for piece, surface in enumerate(surfaces):
            node = 0
            for byte in surface:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_by_node[node] = piece
        self._children = np.zeros(
            (len(children) + 1) << 8, np.min_scalar_type(len(children))
        )
        self._children[list(children)] = list(children.values())
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def edges(self, data: np.ndarray) -> RaggedArray:
        """Return the pieces that start at each byte position, or the byte fallback piece if none match.

        ``data`` must end with ``GAP``.
        """
        starts, nodes, matches = np.arange(len(data)), np.zeros(len(data), np.intp), []
        while len(starts):
            nodes = self._children[nodes << 8 | data[starts + len(matches)]]
            starts, nodes = starts[nodes > 0], nodes[nodes > 0].astype(np.intp)
            pieces = self._piece_at[nodes]
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
        counts = np.bincount(
            np.concatenate([starts for starts, _ in matches]), minlength=len(data)
        )
        unmatched = np.flatnonzero(counts == 0)
        starts, pieces = map(
            np.concatenate, zip(*matches, (unmatched, self.byte_ids[data[unmatched]]))
        )
        return RaggedArray(
            pieces[np.argsort(starts, kind="stable")],
            lengths_to_offsets(np.maximum(counts, 1)),
        )

    def _are_neighbours(self, left: int, right: int) -> bool:
        pieces = [piece for piece in (left, right) if self.texts[piece]]
        return (
            self._model.encode(_SENTINEL_CHAR + self.texts[left] + self.texts[right])
            == self._opening + pieces
        )

    def _may_follow(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Return whether each transition is valid. Uses a fixed-size cache, calling the model once per missed pair."""
        pairs = left_pieces * len(self.sizes) + right_pieces
        slots = (pairs.view("u8") * GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view("i8")
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            missed_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid = [
                self._are_neighbours(*divmod(pair, len(self.sizes)))
                for pair in missed_pairs.tolist()
            ]
            entries[misses] = self._verdicts[slots[misses]] = (
                missed_pairs << 1 | is_valid
            )[inverse]
        return (entries & 1).astype(bool)

    def walk(
        self,
        edges: RaggedArray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_pieces: np.ndarray,
    ) -> Paths:
        """Extend all valid paths from each start, given its preceding piece, until they reach or pass its end.

        Encodings are unique, so at most one path per walk reaches any position and the running time is linear.
        """
        walks = np.arange(len(starts))
        positions = starts
        pieces = last_pieces
        parents = np.zeros_like(starts)
        steps, completed, step_offset = [], [], 0
        while len(walks):
            overhangs = positions - ends[walks]
            done = np.flatnonzero(overhangs >= 0)
            active = np.flatnonzero(overhangs < 0)
            completed.append(
                (
                    walks[done],
                    pieces[done],
                    overhangs[done],
                    np.full(len(done), len(steps)),
                    step_offset + done,
                )
            )
            steps.append((pieces, parents))
            edge_starts = edges.offsets[positions[active]]
            counts = edges.offsets[positions[active] + 1] - edge_starts
            sources = np.repeat(active, counts)
            next_pieces = edges.values[expand_spans(edge_starts, counts)]
            is_valid = self._may_follow(pieces[sources], next_pieces)
            sources = sources[is_valid]
            pieces = next_pieces[is_valid]
            parents = step_offset + sources
            step_offset = step_offset + len(walks)
            walks = walks[sources]
            positions = positions[sources] + self.sizes[pieces]
        return Paths(
            *map(np.concatenate, zip(*completed)), *map(np.concatenate, zip(*steps))
        )

    def lay_out(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the edges of the ``GAP``-terminated texts and each text's start offset. Requires at least one text."""
        return self.edges(
            np.insert(texts.values, texts.offsets[1:], GAP)
        ), texts.offsets[:-1] + np.arange(len(texts))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as the piece ids along its best path."""
        if not len(texts):
            return RaggedArray.from_rows([], "i4")
        edges, starts = self.lay_out(texts)
        paths = self.walk(
            edges,
            starts,
            starts + texts.lengths,
            np.full(len(texts), self.byte_ids[GAP]),
        )
        return paths.backtrace(np.arange(len(paths.walks)))
