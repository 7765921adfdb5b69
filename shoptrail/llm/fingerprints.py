"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Terms are weighted by term frequency. For each sample, a term's hash seeds two gamma variates and one uniform
variate, which quantise its log weight to a step and assign that step a score. The sample is the (term, step)
pair with the lowest score. The probability that two documents produce the same sample equals their generalised
Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    mix64,
    lengths_to_offsets,
    to_lists,
)
from shoptrail.llm.corpus import apply_in_chunks, text_or_empty, limit_arrow_batch_size
from shoptrail.llm.words import count_shingles

_DIGITS_PER_SAMPLE = 8
_SCORES_PER_PASS = 2**15
_MAX_SCORES_IN_MEMORY = 2**23


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``samples`` samples, each encoded as eight hexadecimal digits.

    A term is a shingle of ``term_words`` words, ignoring ASCII case. A fingerprint depends only on its own
    text. Null texts and texts with no words get an all-zero fingerprint, which is dissimilar to all others.
    """

    samples: int = 64
    term_words: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.samples, self.term_words) < 1:
            raise ValueError("samples and term_words must be positive")

    def with_fingerprints(self, df: DataFrame, **text_columns: str) -> DataFrame:
        """Add or replace a fingerprint column per ``output="input"`` keyword (default: ``fingerprint="text"``)."""

        # Process a row's texts in one UDF call so that content shared by versions of a document is scored only once.
        @F.arrow_udf("array<string>")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            encoded = texts.flatten().dictionary_encode()
            flat_fingerprints = apply_in_chunks(self.of_texts, encoded.dictionary).take(
                encoded.indices
            )
            return to_lists(
                flat_fingerprints, lengths_to_offsets(texts.value_lengths().to_numpy())
            )

        limit_arrow_batch_size(df.sparkSession)
        column_mapping = text_columns or {"fingerprint": "text"}
        fingerprints = fingerprint_udf(
            F.array(*map(text_or_empty, column_mapping.values()))
        )
        return df.withColumns(
            {name: fingerprints[index] for index, name in enumerate(column_mapping)}
        )

    def of_texts(self, texts: pa.Array) -> pa.StringArray:
        terms, counts, offsets = count_shingles(texts, self.term_words)
        # Scores depend only on the term and its weight, so deduplicate (term, weight) pairs within the batch.
        pair_ids = (
            pa.array(terms + counts.view(np.uint64) * GOLDEN_GAMMA)
            .dictionary_encode()
            .indices.to_numpy()
        )
        unique_indices = np.empty(pair_ids.max(initial=-1) + 1, np.int64)
        unique_indices[pair_ids] = np.arange(len(pair_ids))
        terms = terms[unique_indices]
        log_weights = np.log(counts[unique_indices], dtype=np.float32)

        non_empty_rows = np.flatnonzero(np.diff(offsets))
        doc_pair_ids = [
            pair_ids[offsets[row] : offsets[row + 1]] for row in non_empty_rows
        ]
        salts = mix64(
            mix64(np.array([self.seed]))
            + np.arange(self.samples, dtype=np.uint64) * GOLDEN_GAMMA
        )
        signatures = np.zeros((len(texts), self.samples), ">u4")
        num_passes = min(
            self.samples, -(-len(terms) * self.samples // _MAX_SCORES_IN_MEMORY)
        )
        for columns in (
            np.array_split(np.arange(self.samples), num_passes) if num_passes else []
        ):
            scores, chunk_size = (
                np.empty((len(terms), len(columns)), np.float32),
                _SCORES_PER_PASS // len(columns) + 1,
            )
            for start in range(0, len(terms), chunk_size):
                rows = slice(start, start + chunk_size)
                scores[rows], _ = _draw_weighted_samples(
                    terms[rows, None] + salts[columns], log_weights[rows, None]
                )
            min_pair_ids = np.array(
                [ids[scores.take(ids, axis=0).argmin(axis=0)] for ids in doc_pair_ids]
            )
            keys = terms[min_pair_ids] + salts[columns]
            _, steps = _draw_weighted_samples(keys, log_weights[min_pair_ids])
            signatures[np.ix_(non_empty_rows, columns)] = (
                mix64(~keys + steps.astype(np.uint64) * GOLDEN_GAMMA) >> 32
            )
        digits = np.frombuffer(signatures.tobytes().hex().encode(), np.uint8)
        return from_byte_buffers(
            digits, np.arange(len(texts) + 1) * self.samples * _DIGITS_PER_SAMPLE
        ).cast(pa.string())


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        F.regexp_extract_all(column, F.lit(f".{{{_DIGITS_PER_SAMPLE}}}"), 0)
        for column in (first, second)
    ]
    matches = F.filter(
        F.zip_with(*samples, lambda left, right: left == right),
        lambda is_equal: is_equal,
    )
    return F.size(matches) / (F.octet_length(first) / _DIGITS_PER_SAMPLE)


def _draw_weighted_samples(
    keys: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and quantised step for each key, where a key identifies a (term, sample) pair."""
    bits = mix64(keys)
    uniform16 = (bits[..., None].view(np.uint16) + np.float32(0.5)) / np.float32(2**16)
    uniform23 = (
        (mix64(bits)[..., None].view(np.uint32) >> 9).astype(np.float32)
        + np.float32(0.5)
    ) / np.float32(2**23)
    step_size = -np.log(uniform16[..., 0] * uniform16[..., 1])
    phase = uniform16[..., 2].copy()
    scale = -np.log(uniform23[..., 0] * uniform23[..., 1])
    steps = np.floor(log_weights / step_size + phase)
    return np.log(scale) - step_size * (steps - phase + 1), steps
