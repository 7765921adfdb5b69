"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each input character can be kept, replaced with a letter it resembles, or dropped. These candidate edits form
a lattice, and Viterbi decoding finds the path that minimizes the channel cost plus the cost under a character
4-gram language model. The model is trained on the whole corpus and resets its context at each word boundary, so
each distinct word in a chunk is decoded only once. Two words share a lattice only if the space between them is
likely to be spurious. Costs are negative log probabilities, in nats.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    runs,
    is_utf8_start_byte,
    to_byte_buffers,
)
from shoptrail.llm.corpus import (
    apply_in_chunks,
    sanitize_utf8,
    split_text_batches,
    limit_arrow_batch_size,
)
from shoptrail.llm.words import Words, is_whitespace

# Maps digits, special characters and Cyrillic homoglyphs to the letters they may represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "!": "il",
        "#": "h",
        "$": "s",
        "(": "c",
        "*": "aeiou",
        "+": "t",
        "@": "a",
        "|": "li",
    },
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
}
# These characters are always treated as punctuation at the end of a word.
_NON_FINAL_CHARACTERS = "!(*|"
SEPARATORS = " .-_*/~"
_SINGLE_CHARACTER_PATTERN = r"^[[:punct:]]?\S[[:punct:]]{0,3}\s*$"

SUBSTITUTION_COST = 2.5
SPACING_COST = 0.25
SPLITTING_COST = 6.0
# Spaces are very common, so one is a candidate for deletion only if merging its two words lowers the cost this much.
SPACE_DELETION_COST = 10.0
# In spaced-out text, the letter separator rarely marks a word boundary as well, unless it is doubled.
BREAK_INSERTION_COST = 6.0
ELONGATION_COST = 0.5
DOUBLING_COST = 7.0

# The model's alphabet is a word boundary, a to z, and four character classes of about ten characters each.
_BOUNDARY = 0
_OTHER_LETTER = 27
_DIGIT = 28
_PUNCTUATION = 29
_SIGN = 30
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_CLASS_MEMBER_COST = 2.3

_COST_UNITS_PER_NAT = 16
_MAX_LATTICE_LENGTH = 256
_CHARACTERS_PER_PASS = 2**16
_LITERAL, _DROPPED, _FIRST_LOOK_ALIKE = 0, 1, 2
_TABLE_SIZE = 0x500


def _build_symbol_table() -> np.ndarray:
    symbols = np.full(256, _SIGN, np.int8)
    symbols[0xC3:0xE2] = symbols[0xE3:0xF0] = _OTHER_LETTER
    symbols[list(string.ascii_lowercase.encode())] = range(1, 27)
    for characters, symbol in (
        (string.whitespace, _BOUNDARY),
        (string.digits, _DIGIT),
        (".,;:!?", _PUNCTUATION),
    ):
        symbols[list(characters.encode())] = symbol
    return symbols


def _build_homoglyph_table() -> np.ndarray:
    table = np.zeros((_TABLE_SIZE, max(map(len, HOMOGLYPHS.values()))), np.int8)
    for homoglyph, letters in HOMOGLYPHS.items():
        table[ord(homoglyph), : len(letters)] = [
            string.ascii_lowercase.index(letter) + 1 for letter in letters
        ]
    return table


_SYMBOL_OF = _build_symbol_table()
_LOOK_ALIKES_OF = _build_homoglyph_table()


@dataclass(frozen=True)
class Restorer:
    """Restores obfuscated text. ``costs[context, symbol]`` holds the language model costs, in units of 1/16 nat."""

    costs: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "Restorer":
        """Train on the character 4-grams in ``text``. There are at most 2^20 distinct ones, at any corpus size."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (_count_ngrams(chunk["text"]) for chunk in split_text_batches(batches)),
                np.zeros(1),
            )
            yield pa.record_batch(
                {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        limit_arrow_batch_size(documents.sparkSession)
        partial_counts = documents.select(
            sanitize_utf8("text").alias("text")
        ).mapInArrow(count_partition, "gram long, count double")
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.bincount(
            totals["gram"].to_numpy(),
            totals["count"].to_numpy(),
            _NUM_CONTEXTS * _SYMBOLS,
        )
        costs = _quantize_costs(
            -np.log(_smooth_witten_bell(counts.reshape(_NUM_CONTEXTS, _SYMBOLS)))
        )
        costs[0, _BOUNDARY] = 0
        return cls(costs)

    def restored(self, text_column: str = "text") -> Column:
        """Return the most likely deobfuscated text, in lowercase. Null input yields an empty string."""

        @F.arrow_udf("string")
        def restore(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self.restore, texts)

        return restore(sanitize_utf8(text_column))

    def restore(self, texts: pa.Array) -> pa.StringArray:
        units = self._units(pc.utf8_lower(texts))
        lattice = _Lattice(_normalize_unicode(units.distinct.cast(pa.string())))
        edits = np.full(len(lattice.codes), _LITERAL, np.int8)
        starts, lengths = lattice.ambiguous_stretches()
        for span_slice in slice_by_budget(lengths, _CHARACTERS_PER_PASS):
            self._decode(lattice, starts[span_slice], lengths[span_slice], edits)
        return units.substitute(lattice.spell(edits)).cast(pa.string())

    def _units(self, texts: pa.Array) -> Words:
        """Tokenize into words with trailing whitespace, merging runs of single characters and word fragments."""
        data, offsets = to_byte_buffers(texts)
        is_space = is_whitespace(data)
        split_mask = np.roll(is_space, 1) & ~is_space
        words = Words.cut(data, offsets, split_mask)
        is_single_char = pc.match_substring_regex(
            words.distinct.cast(pa.string()), _SINGLE_CHARACTER_PATTERN
        )
        is_single_char = is_single_char.to_numpy(zero_copy_only=False)[words.indices]
        split_mask[words.starts[1:-1][is_single_char[:-1] & is_single_char[1:]]] = False
        split_mask[words.starts[self._after_doubted_spaces(words)]] = False
        return Words.cut(data, offsets, split_mask)

    def _after_doubted_spaces(self, words: Words) -> np.ndarray:
        """Return the indices of words whose first three symbols are far more likely to continue the previous word."""
        data, offsets = to_byte_buffers(words.distinct)
        char_starts = np.flatnonzero(is_utf8_start_byte(data))
        symbols = _SYMBOL_OF[data[char_starts]].astype(np.int32)
        bounds = np.searchsorted(char_starts, offsets)
        lengths = np.diff(bounds)
        positions = range(_ORDER - 1)
        prefix_symbols = [
            symbols.take(bounds[:-1] + pos, mode="clip") * (pos < lengths)
            for pos in positions
        ]
        suffix_symbols = [
            symbols.take(bounds[1:] - 2 - pos, mode="clip") * (pos + 1 < lengths)
            for pos in positions
        ]
        end_contexts = sum(
            symbol * _SYMBOLS**pos for pos, symbol in enumerate(suffix_symbols)
        )

        def score_prefixes(
            word_ids: np.ndarray, context: np.ndarray | int
        ) -> np.ndarray:
            total = 0
            for symbol in (
                symbols_at_pos[word_ids] for symbols_at_pos in prefix_symbols
            ):
                total = total + self.costs[context, symbol]
                context = _advance_contexts(context, symbol)
            return total

        has_one_space = (data[offsets[1:] - 1] == ord(" ")) & _is_letter(
            suffix_symbols[0]
        )
        end_costs = np.where(
            has_one_space, self.costs[end_contexts, _BOUNDARY], np.float32(-np.inf)
        )
        start_costs = np.where(
            _is_letter(prefix_symbols[0]),
            score_prefixes(np.arange(len(lengths)), 0),
            np.float32(-np.inf),
        )
        merge_thresholds = (
            end_costs[words.indices[:-1]]
            + start_costs[words.indices[1:]]
            - _quantize_costs(SPACE_DELETION_COST)
        )
        candidates = np.flatnonzero(merge_thresholds > 0)
        return (
            1
            + candidates[
                score_prefixes(
                    words.indices[candidates + 1],
                    end_contexts[words.indices[candidates]],
                )
                < merge_thresholds[candidates]
            ]
        )

    def _decode(
        self,
        lattice: "_Lattice",
        starts: np.ndarray,
        lengths: np.ndarray,
        edits: np.ndarray,
    ) -> None:
        """Run Viterbi on many spans at once, updating ``edits``. Paths are keyed by span and last three symbols."""
        span = np.arange(len(starts))
        context = np.zeros_like(starts)
        cost = np.zeros_like(starts)
        active_paths, history = span, []
        while len(active_paths):
            path, edit, symbol, channel_cost = lattice.readings_at(
                starts[span[active_paths]] + len(history)
            )
            parent = active_paths[path]
            is_kept = edit != _DROPPED
            span, context = span[parent], context[parent]
            cost = cost[parent] + channel_cost + is_kept * self.costs[context, symbol]
            context = np.where(is_kept, _advance_contexts(context, symbol), context)
            ending_paths = np.flatnonzero(lengths[span] == len(history) + 1)
            cost[ending_paths] += self.costs[context[ending_paths], _BOUNDARY]
            context[ending_paths] = 0

            state = span * _NUM_CONTEXTS + context
            order = np.argsort(state << 24 | cost, kind="stable")
            best = order[runs(state[order])[0]]
            span = span[best]
            context = context[best]
            cost = cost[best]
            is_finished = lengths[span] == len(history) + 1
            history.append(
                (span, edit[best], parent[best], np.flatnonzero(is_finished))
            )
            active_paths = np.flatnonzero(~is_finished)

        paths = active_paths
        for step, (span, edit, parent, finished_paths) in reversed(
            list(enumerate(history))
        ):
            paths = np.concatenate([paths, finished_paths])
            edits[starts[span[paths]] + step] = edit[paths]
            paths = parent[paths]


class _Lattice:
    """The candidate edits (keep, drop or substitute) for every character in an array of text units."""

    def __init__(self, units: pa.StringArray):
        data, _ = to_byte_buffers(units)
        self.codes = codes = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self._offsets = lengths_to_offsets(pc.utf8_length(units).to_numpy())
        self._symbols = symbols = _SYMBOL_OF[data[is_utf8_start_byte(data)]]
        continues_unit = np.ones(len(codes) + 1, bool)
        continues_unit[self._offsets] = False

        def lag(mask: np.ndarray) -> np.ndarray:
            return np.roll(mask, 1) & continues_unit[:-1]

        def lead(mask: np.ndarray) -> np.ndarray:
            return np.roll(mask, -1) & continues_unit[1:]

        def is_in(characters: Iterable[str]) -> np.ndarray:
            return np.isin(np.arange(_TABLE_SIZE), list(map(ord, characters))).take(
                codes, mode="clip"
            )

        is_letter = _is_letter(symbols)
        is_homoglyph = is_in(HOMOGLYPHS)
        is_separator = is_in(SEPARATORS)
        is_repeat = (codes == np.roll(codes, 1)) & continues_unit[:-1]
        is_elongated = is_repeat & (lag(is_repeat) | lead(is_repeat))
        is_word_char = is_letter | (is_homoglyph & ~is_separator)
        in_punctuation_run = (symbols > _DIGIT) & (is_elongated | lead(is_elongated))
        is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)

        def find_adjacent_separators(
            mask: np.ndarray, shift: Callable[[np.ndarray], np.ndarray]
        ) -> np.ndarray:
            """Flag up to two consecutive separators next to each character selected by ``mask``."""
            return is_separator & shift(mask | (is_separator & shift(mask)))

        between_isolated = find_adjacent_separators(
            is_isolated, lag
        ) & find_adjacent_separators(is_isolated, lead)
        is_interior = is_isolated & lag(between_isolated) & lead(between_isolated)
        is_letter_spacing = find_adjacent_separators(
            is_interior, lag
        ) | find_adjacent_separators(is_interior, lead)
        word_continues = lead((is_word_char & ~is_repeat) | is_letter_spacing)
        self._is_letter = is_letter
        self._substitutes = (
            is_homoglyph
            & ~in_punctuation_run
            & (word_continues | ~is_in(_NON_FINAL_CHARACTERS))
        )
        self._keep_costs = ((symbols >= _OTHER_LETTER) & ~is_repeat) * _quantize_costs(
            _CLASS_MEMBER_COST
        )
        self._keep_costs[is_letter_spacing & ~is_repeat] += _quantize_costs(
            BREAK_INSERTION_COST
        )
        self._drop_costs = np.zeros(len(codes), np.int16)
        for mask, cost in (
            (is_repeat & is_letter, DOUBLING_COST),
            (is_elongated & is_word_char, ELONGATION_COST),
            (is_separator & lag(is_word_char) & lead(is_word_char), SPLITTING_COST),
            (is_letter_spacing & ~is_repeat, SPACING_COST),
        ):
            self._drop_costs[mask] = _quantize_costs(cost)

    def ambiguous_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of spans with a letter and multiple paths. Long units yield several spans."""
        span_counts = -(-np.diff(self._offsets) // _MAX_LATTICE_LENGTH)
        starts = (
            self._offsets[parent_indices(span_counts)]
            + concat_ranges(0, span_counts) * _MAX_LATTICE_LENGTH
        )
        is_ambiguous = np.logical_or.reduceat(
            self._substitutes | (self._drop_costs > 0), starts
        )
        needs_decoding = is_ambiguous & np.logical_or.reduceat(self._is_letter, starts)
        return (
            starts[needs_decoding],
            np.diff(starts, append=len(self.codes))[needs_decoding],
        )

    def readings_at(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the candidate edits at ``positions`` as parallel arrays: position index, edit, symbol and cost."""
        droppable = np.flatnonzero(self._drop_costs[positions])
        substitutable = np.flatnonzero(self._substitutes[positions])
        letters = _LOOK_ALIKES_OF[self.codes[positions[substitutable]]]
        rows, columns = np.nonzero(letters)
        edit_groups = (
            (
                np.arange(len(positions)),
                _LITERAL,
                self._symbols[positions],
                self._keep_costs[positions],
            ),
            (droppable, _DROPPED, _BOUNDARY, self._drop_costs[positions[droppable]]),
            (
                substitutable[rows],
                _FIRST_LOOK_ALIKE + columns,
                letters[rows, columns],
                _quantize_costs(SUBSTITUTION_COST),
            ),
        )
        return tuple(
            map(
                np.concatenate,
                zip(*(np.broadcast_arrays(*group) for group in edit_groups)),
            )
        )

    def spell(self, edits: np.ndarray) -> pa.BinaryArray:
        """Apply ``edits`` and return the resulting text of each unit."""
        codes = self.codes.copy()
        substituted = np.flatnonzero(edits >= _FIRST_LOOK_ALIKE)
        codes[substituted] = _LOOK_ALIKES_OF[
            codes[substituted], edits[substituted] - _FIRST_LOOK_ALIKE
        ] + (ord("a") - 1)
        dropped = np.flatnonzero(edits == _DROPPED)
        data = np.frombuffer(
            np.delete(codes, dropped).tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
        return from_byte_buffers(
            data, char_offsets[self._offsets - np.searchsorted(dropped, self._offsets)]
        )


def _is_letter(symbols: np.ndarray) -> np.ndarray:
    return (symbols > _BOUNDARY) & (symbols < _DIGIT)


def _advance_contexts(contexts: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    """Append one symbol to each n-gram context, resetting the context at a word boundary."""
    return (contexts * _SYMBOLS + symbols) % _NUM_CONTEXTS * (symbols != _BOUNDARY)


def _normalize_unicode(units: pa.StringArray) -> pa.StringArray:
    """Convert full-width and styled letters to plain ones (NFKC) and remove invisible format characters."""
    needs_normalization = pc.match_substring_regex(
        units, r"[\x{AD}\x{2000}-\x{10FFFF}]"
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(units.filter(needs_normalization), "NFKC"), r"\p{Cf}", ""
    )
    return pc.replace_with_mask(units, needs_normalization, pc.utf8_lower(normalized))


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    words, counts = pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
    words = pc.binary_join_element_wise(pc.utf8_lower(words.cast(pa.string())), " ", "")
    data, _ = to_byte_buffers(words)
    symbols = _SYMBOL_OF[data[is_utf8_start_byte(data)]].astype(np.int32)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols != _BOUNDARY
        ngrams += lagged_symbols * in_word * _SYMBOLS**lag
    weights = np.repeat(
        counts.to_numpy().astype(float), pc.utf8_length(words).to_numpy()
    )
    return np.bincount(ngrams, weights, _NUM_CONTEXTS * _SYMBOLS)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return per-context probabilities, recursively interpolated with lower-order models (Witten and Bell, 1991)."""
    if len(counts) == 1:
        backoff_probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    else:
        backoff_probs = np.tile(
            _smooth_witten_bell(counts.reshape(_SYMBOLS, -1, _SYMBOLS).sum(axis=0)),
            (_SYMBOLS, 1),
        )
    n_distinct = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    return (counts + n_distinct * backoff_probs) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )


def _quantize_costs(nats: float | np.ndarray) -> np.ndarray:
    """Quantize costs to integers so that path selection is deterministic across machines."""
    return np.round(np.multiply(nats, _COST_UNITS_PER_NAT)).astype(np.int16)
