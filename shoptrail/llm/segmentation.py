"""SentencePiece encoding and decoding, and sampling distinct segmentations without replacement.

Sampling uses the Gumbel-top-k trick (Kool et al., 2019): perturb each segmentation's log-probability with
independent Gumbel noise and take the top ``k``. A* search finds them without enumerating every segmentation. It
runs backward from the end of the text and uses the exact remaining lattice mass as its heuristic. Noise is
sampled top-down: a set of segmentations is assigned its maximum perturbed score, one subset inherits that score,
and the others are sampled from Gumbel distributions truncated at it (Maddison et al., 2014).
"""

import heapq
import math
import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    iter_lockstep_positions,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    is_utf8_start_byte,
    to_lists,
)
from shoptrail.llm.corpus import (
    sanitize_utf8,
    split_text_batches,
    limit_arrow_batch_size,
)
from shoptrail.llm.pieces import (
    NO_PIECE,
    Vocabulary,
    read_model,
    with_dummy_prefix,
    find_word_starts,
)
from shoptrail.llm.words import Words

MAX_WORD_BYTES = 512

_WORDS_PER_PASS = 2**15
_SAMPLED_BYTES_PER_BATCH = 2**20
_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


@dataclass(frozen=True)
class PieceCodec:
    """Encodes text to SentencePiece token ids and decodes them back. Null text is treated as empty."""

    model_path: str

    def encode(self, text_column: str = "text") -> Column:
        """Encode text to token ids using the model's deterministic segmentation."""
        model = read_model(self.model_path)

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model)
            for texts in batches:
                yield pa.array(
                    processor.encode(texts.to_pylist(), num_threads=1),
                    pa.list_(pa.int32()),
                )

        return encode(sanitize_utf8(text_column))

    def decode(self, ids_column: str = "ids") -> Column:
        """Decode token ids to text. Null, control and out-of-range ids are skipped; invalid UTF-8 becomes U+FFFD."""
        model = read_model(self.model_path)

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Vocabulary(model).decode, batches)

        vocab_size = len(SentencePieceProcessor(model_proto=model))
        return F.make_valid_utf8(
            decode(
                F.filter(ids_column, lambda piece: piece.between(0, vocab_size - 1))
            ).cast("string")
        )

    def sample(
        self,
        documents: DataFrame,
        samples: int = 3,
        alpha: float = 1.0,
        seed: int = 0,
        key: str = "doc_id",
    ) -> DataFrame:
        """Sample ``samples`` distinct segmentations of each row's full ``text``, or all of them if there are fewer.

        A segmentation's probability is proportional to the product of its piece probabilities, raised to ``alpha``.
        Returns the ``key``, the ``sample`` index in draw order, its ``ids``, its ``log_probability``, its log
        inclusion probability (``log_inclusion``), and whether it decodes to the input text (``round_trip``).
        Weighting each sample by probability divided by inclusion probability gives unbiased estimates.

        The noise depends only on ``seed`` and the key, which may be null, so retries and duplicate rows produce the
        same samples. Empty text has one segmentation with no ids. Long runs without spaces are split into chunks
        of about ``MAX_WORD_BYTES``, and no piece crosses a chunk boundary. Other columns are ignored.
        """
        if samples < 1 or not 0 <= alpha <= 8:
            raise ValueError("samples must be positive, and alpha between 0 and 8")
        model = read_model(self.model_path)

        def sample_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = weights = None
            for batch in split_text_batches(batches):
                if vocabulary is None:
                    vocabulary = Vocabulary(model)
                    weights = alpha * piece_log_probabilities(vocabulary)
                yield from _WeightedLatticeBatch(vocabulary, weights, batch).samples(
                    samples
                )

        limit_arrow_batch_size(documents.sparkSession)
        seeds = F.xxhash64(F.lit(seed).cast("long"), key)
        input_df = documents.select(
            F.col(key).alias("key"),
            seeds.alias("seed"),
            sanitize_utf8("text").alias("text"),
        )
        schema = StructType(
            [input_df.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)]
        )
        return input_df.mapInArrow(sample_partition, schema).withColumnRenamed(
            "key", key
        )


def piece_log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return the log-probability of each piece, with a trailing 0 for ``NO_PIECE``.

    Unigram model scores are already log-probabilities. BPE scores are ranks and are converted using Zipf's law.
    """
    scores = np.array(vocabulary.library.get_score(list(range(len(vocabulary.texts)))))
    if (scores == scores.round()).all():
        ranks = np.minimum(1 - scores, len(scores))
        scores = -np.log(ranks * (1 / ranks[vocabulary.is_text]).sum())
    return np.append(scores * vocabulary.is_text, 0.0)


class _PathPoint(NamedTuple):
    """A position on a sample's path and the log-probability of the pieces after it."""

    place: int
    log_suffix: float


class _SearchRegion(NamedTuple):
    """The set of segmentations that match an existing ``sample`` from ``point`` to the end of the text.

    They either continue backward with a piece not in ``banned``, or diverge from the sample before reaching ``stop``.
    """

    sample: int
    point: _PathPoint
    banned: tuple[int, ...] = ()
    stop: _PathPoint | None = None


class _WeightedLatticeBatch:
    """A batch of texts and their word lattices. A position (``place``) is the offset just after a byte of the batch.

    A path is an array that stores each piece at its end position and ``NO_PIECE`` elsewhere.
    """

    def __init__(
        self, vocabulary: Vocabulary, weights: np.ndarray, batch: pa.RecordBatch
    ):
        self._vocabulary = vocabulary
        self._weights = weights
        self._portion = batch
        data, self._offsets = with_dummy_prefix(batch["text"])
        self._words = words = Words.cut(
            data, self._offsets, _find_split_points(data, self._offsets)
        )
        self._lattice = lattice = vocabulary.lattice(words.distinct)
        self._end_nodes = (lattice.first + lattice.lengths)[words.indices]
        self._log_mass = self._sum_paths()

    def samples(self, n_samples: int) -> Iterator[pa.RecordBatch]:
        seeds = self._portion["seed"].to_numpy().view(np.uint64)
        for rows in slice_by_budget(
            np.diff(self._offsets) * n_samples, _SAMPLED_BYTES_PER_BATCH
        ):
            base_offset = self._offsets[rows.start]
            paths = np.stack(
                [
                    self._dive(rows, mix64(seeds[rows] + np.uint64(sample)))
                    for sample in range(n_samples)
                ]
            )
            records, ids = [], []
            for row in range(rows.start, rows.stop):
                row_paths = paths[
                    :,
                    self._offsets[row]
                    - base_offset : self._offsets[row + 1]
                    - base_offset,
                ]
                for sample, scores in enumerate(
                    self._search(row, row_paths, random.Random(seeds.item(row)))
                ):
                    records.append((row, sample, *scores))
                    ids.append(
                        row_paths[sample].compress(row_paths[sample] != NO_PIECE)
                    )
            row_indices, sample, log_probability, log_inclusion = map(
                list, zip(*records)
            )
            ids = to_lists(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))
            texts = self._portion["text"].take(row_indices).cast(pa.binary())
            yield pa.record_batch(
                {
                    "key": self._portion["key"].take(row_indices),
                    "sample": pa.array(sample, pa.int32()),
                    "ids": ids,
                    "log_probability": log_probability,
                    "log_inclusion": log_inclusion,
                    "round_trip": pc.equal(self._vocabulary.decode(ids), texts),
                }
            )

    def _sum_paths(self) -> np.ndarray:
        """Run the forward algorithm: compute the log total weight of all paths to each node from the start of its word."""
        lattice = self._lattice
        lengths = self._vocabulary.lengths
        log_mass = np.zeros(len(lattice.longest))
        for start in range(0, len(lattice.first), _WORDS_PER_PASS):
            words = slice(start, start + _WORDS_PER_PASS)
            for nodes in iter_lockstep_positions(
                lattice.first[words] + 1, lattice.lengths[words]
            ):
                pieces, total = lattice.longest[nodes], None
                while len(active := np.flatnonzero(pieces != NO_PIECE)):
                    nodes, pieces = nodes[active], pieces[active]
                    edge_log_mass = (
                        log_mass[nodes - lengths[pieces]] + self._weights[pieces]
                    )
                    log_mass[nodes] = total = (
                        edge_log_mass
                        if total is None
                        else np.logaddexp(total[active], edge_log_mass)
                    )
                    pieces = self._vocabulary.shorter[pieces]
        return log_mass

    def _dive(self, rows: slice, seeds: np.ndarray) -> np.ndarray:
        """Sample one path through each text by backward sampling.

        From any region, A* follows the subsets that inherit its score directly to a segmentation, sampling each step
        in proportion to mass. Words are independent, so these steps are precomputed for all words at once.
        """
        lengths = self._vocabulary.lengths
        shorter = self._vocabulary.shorter
        log_mass = self._log_mass
        bounds = self._words.offsets[rows.start : rows.stop + 1]
        base_offset = self._offsets[rows.start]
        path = np.full(self._offsets[rows.stop] - base_offset, NO_PIECE, np.int32)
        nodes = self._end_nodes[bounds[0] : bounds[-1]]
        positions = self._words.starts[bounds[0] + 1 : bounds[-1] + 1]
        path_offsets = positions - base_offset - 1 - nodes
        rng_states = mix64(
            np.repeat(seeds, np.diff(bounds))
            + concat_ranges(0, np.diff(bounds)).view(np.uint64)
        )
        pieces = self._lattice.longest[nodes]
        while len(nodes):
            rng_states += GOLDEN_GAMMA
            pending = np.flatnonzero(shorter[pieces] != NO_PIECE)
            uniforms = (mix64(rng_states[pending]) >> 11).view(np.int64) / 2**53
            totals = log_mass[nodes[pending]]
            while len(pending):
                candidates = pieces[pending]
                uniforms -= np.exp(
                    log_mass[nodes[pending] - lengths[candidates]]
                    + self._weights[candidates]
                    - totals
                )
                rejected = np.flatnonzero(
                    (uniforms >= 0) & (shorter[candidates] != NO_PIECE)
                )
                pending = pending[rejected]
                uniforms = uniforms[rejected]
                totals = totals[rejected]
                pieces[pending] = shorter[candidates[rejected]]
            path[nodes + path_offsets] = pieces
            nodes = nodes - lengths[pieces]
            pieces = self._lattice.longest[nodes]
            active = np.flatnonzero(pieces != NO_PIECE)
            nodes = nodes[active]
            pieces = pieces[active]
            path_offsets = path_offsets[active]
            rng_states = rng_states[active]
        return path

    def _search(
        self, row: int, paths: np.ndarray, rng: random.Random
    ) -> list[tuple[float, float]]:
        """Rewrite a text's presampled paths into its top-k segmentations. Return each one's log-probability and log-inclusion."""
        start = self._offsets.item(row)
        end = self._offsets.item(row + 1)
        if end - start == 1:
            paths[0] = NO_PIECE
            return [(0.0, 0.0)]
        log_total = self._log_mass[
            self._end_nodes[self._words.offsets[row] : self._words.offsets[row + 1]]
        ].sum()
        log_probabilities, threshold = [], -math.inf
        frontier = [(-_sample_gumbel(rng, 0.0), _SearchRegion(0, _PathPoint(end, 0.0)))]
        while frontier:
            negated_score, region = heapq.heappop(frontier)
            sample, point, banned, stop = region
            if stop:
                if not (
                    branch_point := self._draw_fork(paths[sample], start, region, rng)
                ):
                    continue
                (_, best_subregion), next_point = self._fork(
                    paths[sample], start, _SearchRegion(sample, branch_point)
                )
                heapq.heappush(frontier, (negated_score, best_subregion))
                remaining_regions = [
                    _get_region_between(sample, point, branch_point),
                    _get_region_between(sample, next_point, stop),
                ]
            elif len(log_probabilities) == len(paths):
                threshold = -negated_score
                break
            else:
                path = paths[len(log_probabilities)]
                if log_probabilities:
                    path[point.place - start :] = paths[sample, point.place - start :]
                    self._finish_word(path, start, region, rng)
                alternatives, next_point = self._fork(
                    path, start, _SearchRegion(len(log_probabilities), point, banned)
                )
                log_probability = min(
                    0.0, float(self._weights.take(path).sum() - log_total)
                )
                remaining_regions = [
                    alternatives,
                    _get_region_between(
                        len(log_probabilities),
                        next_point,
                        _PathPoint(start, log_probability),
                    ),
                ]
                log_probabilities.append(log_probability)
            for log_mass, subregion in filter(None, remaining_regions):
                heapq.heappush(
                    frontier,
                    (
                        _log_sum_exp([negated_score, -_sample_gumbel(rng, log_mass)]),
                        subregion,
                    ),
                )
        return [
            (log_probability, _log_inclusion_probability(log_probability - threshold))
            for log_probability in log_probabilities
        ]

    def _fork(
        self, path: np.ndarray, start: int, region: _SearchRegion
    ) -> tuple[tuple[float, _SearchRegion] | None, _PathPoint]:
        """Exclude the path's piece from a region. Return the log-mass and remaining region, if any, and the next point."""
        sample, (position, log_suffix), banned, _ = region
        selected_piece = path.item(position - start - 1)
        choices = self._choices(position)
        next_point = _PathPoint(
            position - self._vocabulary.lengths.item(selected_piece),
            log_suffix + choices.pop(selected_piece),
        )
        if log_probabilities := [
            log_probability
            for piece, log_probability in choices.items()
            if piece not in banned
        ]:
            return (
                log_suffix + _log_sum_exp(log_probabilities),
                _SearchRegion(sample, region.point, (*banned, selected_piece)),
            ), next_point
        return None, next_point

    def _draw_fork(
        self, path: np.ndarray, start: int, region: _SearchRegion, rng: random.Random
    ) -> _PathPoint | None:
        """Sample the point where a region's best segmentation diverges from the path, weighted by the diverging mass."""
        (position, log_suffix), stop, branch_point = region.point, region.stop, None
        target = log_suffix + math.log1p(
            rng.random() * math.expm1(stop.log_suffix - log_suffix)
        )
        longest = self._lattice.longest.item
        shorter = self._vocabulary.shorter.item
        log_mass = self._log_mass.item
        node = self._node_at(position)
        while position > stop.place and (log_suffix >= target or not branch_point):
            if longest(node) == NO_PIECE:
                node = self._node_at(position)
            if shorter(longest(node)) != NO_PIECE:
                branch_point = position, log_suffix
            length = self._vocabulary.lengths.item(
                piece := path.item(position - start - 1)
            )
            log_suffix += (
                log_mass(node - length) + self._weights.item(piece) - log_mass(node)
            )
            position, node = position - length, node - length
        return branch_point and _PathPoint(*branch_point)

    def _finish_word(
        self, path: np.ndarray, start: int, region: _SearchRegion, rng: random.Random
    ) -> None:
        """Resample the path from a region's position back to the start of its word. Earlier words keep their presampled pieces."""
        position, banned = region.point.place, region.banned
        word_start = self._words.starts.item(
            self._words.starts.searchsorted(position) - 1
        )
        path[word_start - start : position - start] = NO_PIECE
        while position > word_start:
            allowed = (
                (piece, log_probability)
                for piece, log_probability in self._choices(position).items()
                if piece not in banned
            )
            piece, _ = max(allowed, key=lambda choice: _sample_gumbel(rng, choice[1]))
            path[position - start - 1] = piece
            position, banned = position - self._vocabulary.lengths.item(piece), ()

    def _choices(self, position: int) -> dict[int, float]:
        """Map each piece that can end at a position to its conditional log-probability."""
        node = self._node_at(position)
        choices = {}
        piece = self._lattice.longest.item(node)
        total = self._log_mass.item(node)
        while piece != NO_PIECE:
            prefix_log_mass = self._log_mass.item(
                node - self._vocabulary.lengths.item(piece)
            )
            choices[piece] = prefix_log_mass + self._weights.item(piece) - total
            piece = self._vocabulary.shorter.item(piece)
        return choices

    def _node_at(self, position: int) -> int:
        next_word = int(self._words.starts.searchsorted(position))
        return self._end_nodes.item(next_word - 1) - (
            self._words.starts.item(next_word) - position
        )


def _get_region_between(
    sample: int, point: _PathPoint, stop: _PathPoint
) -> tuple[float, _SearchRegion] | None:
    """Return the log-mass and region of paths diverging from a sample between two points. The mass never rounds to zero."""
    if point.place <= stop.place:
        return None
    branch_probability = max(
        -math.expm1(stop.log_suffix - point.log_suffix), math.ulp(1)
    )
    return point.log_suffix + math.log(branch_probability), _SearchRegion(
        sample, point, stop=stop
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word starts and of the character boundaries at which overlong words are split."""
    is_split_point = find_word_starts(data)
    is_split_point[offsets[:-1]] = True
    starts = np.flatnonzero(is_split_point)
    n_breaks = (np.diff(starts, append=len(data)) - 1) // MAX_WORD_BYTES
    breaks = (
        starts[parent_indices(n_breaks)] + concat_ranges(1, n_breaks) * MAX_WORD_BYTES
    )
    while (is_continuation_byte := ~is_utf8_start_byte(data[breaks])).any():
        breaks -= is_continuation_byte
    is_split_point[breaks] = True
    return is_split_point


def _sample_gumbel(rng: random.Random, location: float) -> float:
    return location - math.log(rng.expovariate(1) or math.ulp(0))


def _log_sum_exp(log_values: list[float]) -> float:
    max_value = max(log_values)
    return max_value + math.log(
        sum([math.exp(value - max_value) for value in log_values])
    )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a Gumbel-perturbed score exceeds a threshold, where ``margin`` is score minus threshold."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
