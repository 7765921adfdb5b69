"""Split a chunk of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)


@dataclass(frozen=True)
class Words:
    """Texts encoded as indices into a dictionary of distinct words. Every input byte is preserved."""

    distinct: pa.BinaryArray
    indices: np.ndarray
    starts: np.ndarray
    """Byte offset of each word in the concatenated texts, followed by the end offset."""
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split texts, given as a byte buffer and offsets, before each byte flagged in ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        encoded = from_byte_buffers(data, starts).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, offsets),
        )

    def substitute(self, replacements: pa.Array) -> pa.BinaryArray:
        """Rebuild the texts, replacing each distinct word with its entry in ``replacements``."""
        data, starts = to_byte_buffers(replacements.take(self.indices))
        return from_byte_buffers(data, starts[self.offsets])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ``width``-word shingle in each text, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    has one shingle, and a text with no words has none.
    """
    word_hashes, word_counts = _hash_words(texts)
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return hashes[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts within that text, and the per-text offsets."""
    hashes, offsets = shingle_hashes(texts, width)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    return hashes[encoded.indices.to_numpy()[non_empty]], np.diff(
        np.searchsorted(non_empty, word_lists.offsets.to_numpy())
    )
