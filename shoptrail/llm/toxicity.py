"""Toxicity scoring for text that is first deobfuscated to undo leetspeak, spacing and repetition.

The score is based on a lexicon learned from labelled documents. A *term* is a whole word, or a stem such as
``abc*`` that matches every longer word with that prefix. Each word contributes the weight of its first matching
term, and a logistic regression maps a document's total to a probability. Because the weights are summed
rather than averaged, a few insults are not diluted by a long text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_lists,
)
from shoptrail.llm.corpus import (
    apply_in_chunks,
    sanitize_utf8,
    store,
    split_text_batches,
    limit_arrow_batch_size,
)
from shoptrail.llm.deobfuscation import Restorer
from shoptrail.llm.words import shingle_hashes
from shoptrail.storage import temporary_results

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
_MAX_TERMS = 4096
_MIN_ODDS_RATIO = 3
_MAX_MENTIONS = 3
_NUM_MINHASHES = 3
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents on ``text`` alone, so identical texts get identical scores. Null text is scored as empty."""

    restorer: Restorer
    lexicon: dict[str, float]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
    ) -> "ToxicityModel":
        """Fit the character model on all documents and the classifier on at most ``max_examples`` labelled ones.

        ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and conflicts resolve
        to 1. Near-duplicates count once. If there are no toxic examples, no text reaches the threshold.
        """
        restorer = Restorer.fit(documents)
        with temporary_results(documents.sparkSession):
            examples, n_toxic, n_examples = _build_training_examples(
                documents, labels, max_examples, restorer
            )
            candidates = (
                _find_candidate_terms(examples, n_toxic, n_examples)
                if 0 < n_toxic < n_examples
                else []
            )
            is_toxic, mentions = _collect_mentions(examples, candidates)
        lexicon = _select_terms(candidates, is_toxic, mentions)
        return cls(
            restorer, lexicon, _fit_logistic(mentions.features(lexicon), is_toxic)
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the text is toxic."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            mentions = _Mentions.of(self.restorer.restore(texts), list(self.lexicon))
            return pa.array(
                _sigmoid(
                    (mentions.features(self.lexicon) * self.coefficients).sum(axis=1)
                )
            )

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(score_chunk, texts)

        return toxicity(sanitize_utf8(text_column))

    def with_scores(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add or overwrite the ``score`` and ``predicted`` (1 at or above the threshold) columns."""
        limit_arrow_batch_size(documents.sparkSession)
        scored = documents.withColumn("score", self.score())
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        limit_arrow_batch_size(documents.sparkSession)
        return documents.filter(self.score() < threshold)


@dataclass(frozen=True)
class _Mentions:
    """Sparse word ``counts`` in COO format, sorted by text: ``texts`` holds rows, ``words`` indexes ``vocabulary``."""

    vocabulary: pa.StringArray
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: Sequence[str] | None = None) -> "_Mentions":
        """Count the words (runs of letters) in each text. Given ``terms``, skip words whose prefix matches none."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten().dictionary_encode()
        word_lists = pc.split_pattern_regex(tokens.dictionary, r"[^\pL\pM]+")
        words = word_lists.flatten()
        token_indices = pc.list_parent_indices(word_lists)
        keep_mask = pc.not_equal(words, "")
        if terms is not None:
            prefixes = pa.array(
                [term[: _STEM_LENGTHS.start] for term in terms], pa.string()
            )
            keep_mask = pc.is_in(
                pc.utf8_slice_codeunits(words, 0, _STEM_LENGTHS.start), prefixes
            )
        encoded = words.filter(keep_mask).dictionary_encode()
        pairs = _join_and_count_pairs(
            pc.list_parent_indices(token_lists).to_numpy(),
            tokens.indices.to_numpy(),
            token_indices.filter(keep_mask).to_numpy(),
            encoded.indices.to_numpy(),
        )
        return cls(encoded.dictionary, *pairs, pc.binary_length(texts).to_numpy())

    def features(self, lexicon: dict[str, float]) -> np.ndarray:
        """Build each text's features: intercept, log total term weight, and log length (0 if the weight is 0)."""
        word_ids, term_ids = _match_terms(self.vocabulary, list(lexicon))
        first_term = np.full(len(self.vocabulary), len(lexicon))
        np.minimum.at(first_term, word_ids, term_ids)
        weights = np.array([*lexicon.values(), 0.0])[
            first_term[self.words]
        ] * np.minimum(self.counts, _MAX_MENTIONS)
        total_weights = np.bincount(self.texts, weights, len(self.text_lengths))
        lengths = (total_weights > 0) * self.text_lengths
        return np.column_stack(
            [np.ones(len(total_weights)), np.log1p(total_weights), np.log1p(lengths)]
        )


def _join_and_count_pairs(
    left_ids: np.ndarray,
    left_keys: np.ndarray,
    right_keys: np.ndarray,
    right_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Inner join on ``left_keys == right_keys`` and return each distinct ``(left_id, right_id)`` with its count."""
    fan_out = np.bincount(right_keys, minlength=left_keys.max(initial=-1) + 1)
    matched_ids = right_ids[np.argsort(right_keys, kind="stable")][
        concat_ranges(lengths_to_offsets(fan_out)[left_keys], fan_out[left_keys])
    ]
    pairs = np.sort(np.repeat(left_ids, fan_out[left_keys]) << 32 | matched_ids)
    starts, counts = runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def _expand_to_terms(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Expand each word into all terms that match it, returning parallel arrays of word indices and terms."""
    lengths = pc.utf8_length(words).to_numpy()
    indices, terms = [np.arange(len(words))], [words]
    for length in _STEM_LENGTHS:
        indices.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.take(indices[-1]), 0, length), "*", ""
            )
        )
    return np.concatenate(indices), pa.concat_arrays(terms)


def _match_terms(
    words: pa.StringArray, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and term index of every match."""
    word_ids, expanded_terms = _expand_to_terms(words)
    term_ids = (
        pc.index_in(expanded_terms, pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return word_ids[term_ids >= 0], term_ids[term_ids >= 0]


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, restorer: Restorer
) -> tuple[DataFrame, int, int]:
    """Return up to ``max_examples`` rows of deobfuscated ``text`` and ``toxic``, plus the toxic and total counts.

    An example that shares a MinHash value with an earlier one of the same label is dropped as a near-duplicate.
    Otherwise every word of a heavily duplicated text would look predictive.
    """

    @F.arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_hashes(texts, 5)
        non_empty = np.diff(offsets) > 0
        minhashes = [
            np.minimum.reduceat(mix64(shingles + seed), offsets[:-1][non_empty])
            for seed in range(_NUM_MINHASHES)
        ]
        return to_lists(
            np.column_stack(minhashes).ravel().view(np.int64),
            lengths_to_offsets(non_empty * _NUM_MINHASHES),
        )

    label = F.col("toxic").try_cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = store(
        deduplicated.select("doc_id", "toxic", restorer.restored().alias("text"))
    )

    sketches = (
        examples.select("doc_id", "toxic", compute_minhashes("text").alias("hashes"))
        .toArrow()
        .sort_by("doc_id")
    )
    seen, keep_mask = set(), []
    for is_toxic, hashes in zip(
        sketches["toxic"].to_pylist(), sketches["hashes"].to_pylist()
    ):
        keys = {(is_toxic, value) for value in hashes}
        keep_mask.append(seen.isdisjoint(keys))
        seen |= keys
    unique_sketches = sketches.filter(pa.array(keep_mask, pa.bool_()))
    unique_ids = F.broadcast(
        documents.sparkSession.createDataFrame(unique_sketches.select(["doc_id"]))
    )
    return (
        examples.join(unique_ids, "doc_id", "left_semi"),
        sum(unique_sketches["toxic"].to_pylist()),
        len(unique_sketches),
    )


def _find_candidate_terms(
    examples: DataFrame, n_toxic: int, n_examples: int
) -> list[str]:
    """Return the terms most overrepresented in toxic examples, ordered from most to least specific."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, 2**21):
            mentions = _Mentions.of(chunk["text"])
            word_ids, terms = _expand_to_terms(mentions.vocabulary)
            encoded = terms.dictionary_encode()
            text_ids, term_ids, _ = _join_and_count_pairs(
                mentions.texts, mentions.words, word_ids, encoded.indices.to_numpy()
            )
            toxic_term_ids = term_ids[
                chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            ]
            counts = [
                np.bincount(indices, minlength=len(encoded.dictionary))
                for indices in (toxic_term_ids, term_ids)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "toxic", "examples"]
            )

    toxic_count = F.col("toxic")
    doc_count = F.col("examples")
    base_rate = n_toxic / n_examples
    top_terms = (
        examples.mapInArrow(count_terms, "term string, toxic long, examples long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples"))
        .filter(
            (toxic_count > 2)
            & (
                toxic_count * (1 - base_rate)
                >= _MIN_ODDS_RATIO * base_rate * (doc_count - toxic_count)
            )
        )
        .orderBy(
            ((toxic_count - doc_count * base_rate) / F.sqrt(doc_count)).desc(), "term"
        )
        .limit(_MAX_TERMS)
    )
    return sorted(
        (row.term for row in top_terms.collect()),
        key=lambda term: (term[-1] == "*", -len(term), term),
    )


def _collect_mentions(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, _Mentions]:
    """Collect each example's label and the counts of its words that match a term."""

    def find_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            mentions = _Mentions.of(chunk["text"], terms)
            is_match = np.isin(
                mentions.words, _match_terms(mentions.vocabulary, terms)[0]
            )
            offsets = lengths_to_offsets(
                np.bincount(mentions.texts[is_match], minlength=len(chunk))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.string()),
                    "toxic": chunk["toxic"],
                    "length": mentions.text_lengths.astype(np.int64),
                    "words": to_lists(
                        mentions.vocabulary.take(mentions.words[is_match]), offsets
                    ),
                    "counts": to_lists(mentions.counts[is_match], offsets),
                }
            )

    schema = "doc_id string, toxic boolean, length long, words array<string>, counts array<long>"
    collected = examples.mapInArrow(find_mentions, schema).toArrow().sort_by("doc_id")
    words = collected["words"].combine_chunks()
    counts = collected["counts"].combine_chunks().flatten().to_numpy()
    encoded = words.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(words).to_numpy()
    mentions = _Mentions(
        encoded.dictionary,
        text_ids,
        encoded.indices.to_numpy(),
        counts,
        collected["length"].to_numpy(),
    )
    return collected["toxic"].to_numpy(), mentions


def _select_terms(
    candidates: Sequence[str], is_toxic: np.ndarray, mentions: _Mentions
) -> dict[str, float]:
    """Greedily select the most predictive term and remove its words until the best gain is not significant.

    A term's gain is the larger of its gain over all examples and over those not yet covered by a selected term.
    """
    word_ids, term_ids = _match_terms(mentions.vocabulary, candidates)
    lexicon = {}
    all_examples = np.ones(len(is_toxic), bool)
    uncovered = np.ones(len(is_toxic), bool)
    while len(term_ids):
        text_ids, matched_term_ids, _ = _join_and_count_pairs(
            mentions.texts, mentions.words, word_ids, term_ids
        )
        gains = np.maximum(
            *(
                _log_likelihood_gains(text_ids, matched_term_ids, is_toxic, mask)
                for mask in (all_examples, uncovered)
            )
        )
        best = gains.argmax()
        # Multiple-testing correction: each example adds about 20 recurring terms, and the best of N gains log(N) by chance.
        if gains[best] < math.log(20 * len(is_toxic)):
            break
        matched_text_ids = text_ids[matched_term_ids == best]
        base_clean_rate = 1 - is_toxic.mean()
        clean_rate = ((~is_toxic[matched_text_ids]).sum() + base_clean_rate) / (
            len(matched_text_ids) + 1
        )
        lexicon[candidates[best]] = max(0.0, math.log(base_clean_rate / clean_rate))
        uncovered[matched_text_ids] = False
        remaining = ~np.isin(word_ids, word_ids[term_ids == best])
        word_ids = word_ids[remaining]
        term_ids = term_ids[remaining]
    return lexicon


def _log_likelihood_gains(
    text_ids: np.ndarray, term_ids: np.ndarray, is_toxic: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain of splitting the examples in ``mask`` on each term; 0 unless it raises the toxic rate."""
    toxic_counts, doc_counts = (
        np.bincount(term_ids, subset[text_ids]) for subset in (is_toxic & mask, mask)
    )
    n_toxic = (is_toxic & mask).sum()
    n_examples = mask.sum()
    split_log_likelihood = _log_likelihood(toxic_counts, doc_counts) + _log_likelihood(
        n_toxic - toxic_counts, n_examples - doc_counts
    )
    return (split_log_likelihood - _log_likelihood(n_toxic, n_examples)) * (
        toxic_counts * n_examples > doc_counts * n_toxic
    )


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in (successes, trials - successes)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _RIDGE_PENALTY * coefficients
        )
    return coefficients
