"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its
own text (Berglund and van der Merwe, 2023). The last token of a prefix is therefore the unique piece ending there
that can follow the last token of the preceding prefix, and the count is that prefix's count plus one.
Token budget queries then become lookups. Counts are not monotonic: one more character can complete a long piece.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    is_utf8_start_byte,
    to_lists,
)
from shoptrail.llm.corpus import (
    apply_in_chunks,
    sanitize_utf8,
    limit_arrow_batch_size,
    with_struct_fields,
)
from shoptrail.llm.pieces import (
    NO_PIECE,
    SPACE_SYMBOL,
    Lattice,
    Vocabulary,
    read_model,
    with_dummy_prefix,
    find_word_starts,
)
from shoptrail.llm.words import Words

_PAIR_TABLE_BITS = 22


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens as a SentencePiece BPE model does, excluding BOS and EOS tokens.

    Rows are counted independently and null text is treated as empty. Output columns overwrite any of the same name.
    """

    model_path: str

    def with_counts(self, documents: DataFrame, limit: int = 4096) -> DataFrame:
        """Add ``n_tokens``, ``over_limit``, and ``fit_chars`` and ``fit_tokens`` of the longest prefix that fits."""
        if limit < 0:
            raise ValueError("the limit must not be negative")

        def summarize(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
            totals = counts[offsets[1:] - 1].astype(np.int64)
            fit_indices = offsets[1:] - 1
            for row in np.flatnonzero(totals > limit):
                fit_indices[row] = (
                    offsets[row]
                    + np.flatnonzero(counts[offsets[row] : offsets[row + 1]] <= limit)[
                        -1
                    ]
                )
            fields = [
                totals,
                totals > limit,
                fit_indices - offsets[:-1],
                counts[fit_indices].astype(np.int64),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "over_limit", "fit_chars", "fit_tokens"]
            )

        limit_arrow_batch_size(documents.sparkSession)
        schema = "n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
        return with_struct_fields(
            documents, self._from_prefix_counts(summarize, schema)
        )

    def with_prefix_counts(self, documents: DataFrame) -> DataFrame:
        """Add ``prefix_counts``, where element ``i`` is the token count of the first ``i`` characters encoded alone."""
        limit_arrow_batch_size(documents.sparkSession)
        return documents.withColumn(
            "prefix_counts", self._from_prefix_counts(to_lists, "array<int>")
        )

    def _from_prefix_counts(
        self, build_result: Callable[[np.ndarray, np.ndarray], pa.Array], schema: str
    ) -> Column:
        model = read_model(self.model_path)

        @F.arrow_udf(schema)
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = None
            for texts in batches:
                counter = counter or PrefixCounter(model)
                yield apply_in_chunks(
                    lambda chunk: build_result(*counter.counts(chunk)), texts
                )

        return count_tokens(sanitize_utf8("text"))


def max_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, using precomputed counts."""
    position_from_end = F.array_position(
        F.reverse(F.transform(prefix_counts, lambda count: count <= budget)), True
    )
    return F.when(
        position_from_end > 0, F.size(prefix_counts) - position_from_end
    ).otherwise(0)


def truncate_to_token_budget(
    text: Column, prefix_counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the text that fits the token budget, which may vary by row."""
    return F.left(text, max_prefix_length(prefix_counts, budget))


class PrefixCounter:
    """Evaluates the recurrence on the distinct words of a chunk, caching which piece pairs are valid."""

    def __init__(self, model: bytes):
        self._vocabulary = vocabulary = Vocabulary(model)
        self._pair_table = np.full(2**_PAIR_TABLE_BITS, -1)
        self._word_start = vocabulary.library.unk_id()
        # No piece contains this character, so prepending it stops a pair from merging with the dummy prefix.
        self._shield = "\U0010ffff" if "\n" in vocabulary.texts else "\n"

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of every prefix of each text, from empty to full length, and the per-text offsets."""
        data, offsets = with_dummy_prefix(
            pc.replace_substring(texts, SPACE_SYMBOL, " ")
        )
        words = Words.cut(data, offsets, find_word_starts(data))
        lattice = self._vocabulary.lattice(words.distinct)
        node_counts = self._count_nodes(lattice)
        first_nodes = lattice.first[words.indices]
        lengths = np.diff(words.starts)
        tokens_before = lengths_to_offsets(node_counts[first_nodes + lengths])
        tokens_before = tokens_before[:-1] - np.repeat(
            tokens_before[words.offsets[:-1]], np.diff(words.offsets)
        )
        counts = (
            np.repeat(tokens_before.astype(np.int32), lengths)
            + node_counts[concat_ranges(first_nodes + 1, lengths)]
        )
        counts[offsets[:-1]] = 0
        return counts[np.roll(is_utf8_start_byte(data), -1)], lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + 1
        )

    def _count_nodes(self, lattice: Lattice) -> np.ndarray:
        lengths = self._vocabulary.lengths
        next_shorter = self._vocabulary.shorter
        last_piece = lattice.longest.copy()
        counts = np.zeros(len(lattice.longest), np.int32)
        last_piece[lattice.first] = self._word_start
        is_valid_pair = functools.lru_cache(2**16)(
            lambda left, right: self._encodes_as([left], [right])[0]
        )
        for nodes in lattice.sweep():
            if isinstance(nodes, range):
                for node in (
                    node for node in nodes if last_piece.item(node) != NO_PIECE
                ):
                    piece = last_piece.item(node)
                    while next_shorter.item(piece) != NO_PIECE:
                        if is_valid_pair(
                            last_piece.item(node - lengths.item(piece)), piece
                        ):
                            break
                        piece = next_shorter.item(piece)
                    last_piece[node], counts[node] = (
                        piece,
                        counts.item(node - lengths.item(piece)) + 1,
                    )
            else:
                unresolved = nodes = nodes[last_piece[nodes] != NO_PIECE]
                while len(
                    unresolved := unresolved[
                        next_shorter[last_piece[unresolved]] != NO_PIECE
                    ]
                ):
                    pieces = last_piece[unresolved]
                    unresolved = unresolved[
                        ~self._may_follow(
                            last_piece[unresolved - lengths[pieces]], pieces
                        )
                    ]
                    last_piece[unresolved] = next_shorter[last_piece[unresolved]]
                counts[nodes] = counts[nodes - lengths[last_piece[nodes]]] + 1
        return counts

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Memoize ``_encodes_as`` in a fixed-size hash table. Each entry packs a pair and its one-bit result."""
        pairs = left_ids << 31 | right_ids
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _PAIR_TABLE_BITS).view(
            np.int64
        )
        entries = self._pair_table[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = self._encodes_as(
                (new_pairs >> 31).tolist(), (new_pairs & 2**31 - 1).tolist()
            )
            self._pair_table[slots[misses]] = entries[misses] = (
                new_pairs << 1 | results
            )[inverse]
        return entries & 1 == 1

    def _encodes_as(self, left_ids: list[int], right_ids: list[int]) -> list[bool]:
        """Check whether each pair's text encodes with the right piece last, which implies the left piece is intact."""
        texts = self._vocabulary.texts
        probes = [
            self._shield + texts[left] + texts[right]
            for left, right in zip(left_ids, right_ids)
        ]
        return [
            ids[-1] == right
            for ids, right in zip(
                self._vocabulary.library.encode(probes, num_threads=1), right_ids
            )
        ]
