"""SentencePiece vocabulary and word segmentation lattices."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.arrays import (
    from_byte_buffers,
    iter_lockstep_positions,
    lengths_to_offsets,
    runs,
    is_utf8_start_byte,
    to_byte_buffers,
)

SPACE_SYMBOL = "▁"
NO_PIECE = -1

_WORDS_PER_PASS = 2**14
_MIN_LOCKSTEP_WORDS = 24
# Encoding this text detects models that normalise their input or lack a dummy prefix or byte fallback.
_NORMALIZATION_PROBE_TEXT = "A  ﬁ\tｘé \U0010ffff "


def read_model(path: str) -> bytes:
    """Read a serialized SentencePiece model, raising ``ValueError`` if its configuration is unsupported."""
    model_proto = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    probe_pieces = processor.encode(_NORMALIZATION_PROBE_TEXT, out_type=str)
    pieces = processor.id_to_piece(list(range(len(processor))))
    has_multiword_piece = any(
        SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces
    )
    if (
        has_multiword_piece
        or not probe_pieces[0].startswith(SPACE_SYMBOL)
        or processor.decode(processor.encode(_NORMALIZATION_PROBE_TEXT))
        != _NORMALIZATION_PROBE_TEXT
    ):
        raise ValueError(
            f"{path} must have byte fallback, a dummy prefix, no normalisation and no piece of two words"
        )
    return model_proto


def with_dummy_prefix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each text and return the data and offset buffers."""
    return to_byte_buffers(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
    )


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: spaces preceded by a non-space byte. No piece crosses these boundaries."""
    is_space = data == ord(" ")
    return is_space & ~np.roll(is_space, 1)


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattices for a batch of words. Word ``w`` has start node ``first[w]`` and one node after each byte.

    To enumerate the pieces ending at a node, start from ``longest`` and follow the ``Vocabulary.shorter`` suffix links.
    """

    first: np.ndarray
    lengths: np.ndarray
    longest: np.ndarray

    def sweep(self) -> Iterator[np.ndarray | range]:
        """Yield nodes in topological order: arrays vectorized across words, then ranges for the longest words' tails."""
        for start in range(0, len(self.first), _WORDS_PER_PASS):
            start_nodes = self.first[start : start + _WORDS_PER_PASS]
            lengths = self.lengths[start : start + _WORDS_PER_PASS]
            lockstep_depth = (
                np.sort(lengths)[-_MIN_LOCKSTEP_WORDS]
                if len(lengths) >= _MIN_LOCKSTEP_WORDS
                else 0
            )
            yield from iter_lockstep_positions(
                start_nodes + 1, np.minimum(lengths, lockstep_depth)
            )
            for word in np.flatnonzero(lengths > lockstep_depth):
                yield range(
                    start_nodes[word] + lockstep_depth + 1,
                    start_nodes[word] + lengths[word] + 1,
                )


class Vocabulary:
    """A model's pieces as UTF-8 bytes, with an Aho-Corasick automaton for matching them in words."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = list(range(len(processor)))
        self._byte_pieces = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self.is_text = ~np.any(
            [
                processor.is_control(piece_ids),
                processor.is_unknown(piece_ids),
                processor.is_byte(piece_ids),
            ],
            axis=0,
        )
        pieces = zip(processor.id_to_piece(piece_ids), self.is_text)
        self.texts = [
            piece.replace(SPACE_SYMBOL, " ") if is_text else ""
            for piece, is_text in pieces
        ]
        piece_bytes = [text.encode() for text in self.texts]
        self._build_automaton(
            {
                pattern: piece_id
                for piece_id, pattern in enumerate(piece_bytes)
                if pattern
            }
        )
        for byte, piece_id in enumerate(self._byte_pieces):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._spellings = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array(list(map(len, piece_bytes)))

    def _build_automaton(self, piece_to_id: dict[bytes, int]) -> None:
        prefixes = sorted(
            {
                pattern[:end]
                for pattern in piece_to_id
                for end in range(len(pattern) + 1)
            },
            key=len,
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        depths, parents, last_bytes, piece_ids = np.array(
            [
                (
                    len(prefix),
                    prefix_to_state[prefix[:-1]],
                    sum(prefix[-1:]),
                    piece_to_id.get(prefix, NO_PIECE),
                )
                for prefix in prefixes
            ]
        ).T
        self._next = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self._longest = np.full(len(prefixes), NO_PIECE)
        self.shorter = np.full(len(self.texts) + 1, NO_PIECE)
        for start, count in list(zip(*runs(depths)))[1:]:
            states = np.arange(start, start + count)
            failure_links = self._next[parents[states], last_bytes[states]]
            self._next[parents[states], last_bytes[states]] = states
            self._next[states] = self._next[failure_links]
            is_piece = piece_ids[states] != NO_PIECE
            self._longest[states] = np.where(
                is_piece, piece_ids[states], self._longest[failure_links]
            )
            self.shorter[piece_ids[states[is_piece]]] = self._longest[
                failure_links[is_piece]
            ]

    def lattice(self, words: pa.BinaryArray) -> Lattice:
        """Build the segmentation lattice for ``words``, using byte fallback for characters at which no piece ends."""
        data, offsets = to_byte_buffers(words)
        start_nodes = offsets[:-1] + np.arange(len(words))
        lengths = np.diff(offsets)
        preceding_bytes = np.insert(data, offsets[:-1], 0)
        states = np.zeros(len(preceding_bytes), self._next.dtype)
        for nodes in Lattice(start_nodes, lengths, states).sweep():
            if isinstance(nodes, range):
                for node in nodes:
                    states[node] = self._next.item(
                        states.item(node - 1), preceding_bytes.item(node)
                    )
            else:
                states[nodes] = self._next[states[nodes - 1], preceding_bytes[nodes]]
        longest_match = self._longest[states]

        is_continuation = ~is_utf8_start_byte(preceding_bytes)
        needs_byte_fallback = (longest_match == NO_PIECE) & ~np.roll(
            is_continuation, -1
        )
        needs_byte_fallback[start_nodes] = False
        nodes = np.flatnonzero(needs_byte_fallback)
        while len(nodes):
            longest_match[nodes] = self._byte_pieces[preceding_bytes[nodes]]
            nodes = nodes[is_continuation[nodes]] - 1
        return Lattice(start_nodes, lengths, longest_match)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes, stripping the dummy prefix."""
        piece_ids = ids.flatten().to_numpy()
        data, piece_offsets = to_byte_buffers(self._spellings.take(piece_ids))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_positions = text_starts[
            (data[text_starts] == ord(" "))
            & self.is_text[
                piece_ids[np.searchsorted(piece_offsets, text_starts, "right") - 1]
            ]
        ]
        return from_byte_buffers(
            np.delete(data, prefix_positions),
            offsets - np.searchsorted(prefix_positions, offsets),
        )
