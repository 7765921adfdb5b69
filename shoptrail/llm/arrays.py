"""NumPy and Arrow idioms for the work inside a task.

Ragged data is a flat array with ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value of ragged data, the item that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which none of the keys changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def slice_by_budget(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``budget``. An item that is heavier stands alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the ``values`` that occur in a sorted array, and where they stand in it."""
    places = np.searchsorted(ordered, values)
    within = np.flatnonzero(places < len(ordered))
    found = within[ordered[places[within]] == values[within]]
    return found, places[found]


def to_byte_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binary values, without a copy where they are in one chunk."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64_keys(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as a number that sorts as they do."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def iter_lockstep_positions(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """The first position of every item, then the second of every item that has one, and so on.

    Items come longest first in each array, so those that go on keep their index.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    ascending = np.sort(lengths)
    for depth in range(lengths.max(initial=0)):
        yield starts[: len(starts) - np.searchsorted(ascending, depth, "right")] + depth


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are the first of a character."""
    return data & 0xC0 != 0x80
