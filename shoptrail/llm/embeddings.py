"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity ``t`` are ``epsilon = sqrt(2 - 2t)`` apart, and projecting them onto principal
axes never increases that distance. Vectors are sorted by their cell in a grid of that width over the leading axes.
A pair of intervals in this order is pruned if their bounding boxes are more than epsilon apart; otherwise both are
split and joined recursively. Spark runs the recursion down to blocks of bounded size, and each task continues it
for a pair of blocks. No pair within epsilon is missed, and matches are counted in the task rather than materialized.

Pruning depends on the data: it is ineffective for vectors that are spread evenly over many dimensions.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import parent_indices, concat_ranges, runs, to_lists
from shoptrail.llm.corpus import store, limit_arrow_batch_size
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.session import shuffle_width
from shoptrail.storage import temporary_results

_PROJECTED_COMPONENTS = 512
_FAN_OUT_BITS = 4
_LEAF_VECTORS = 128
_ROUNDING_MARGIN = 1e-6
_BLOCK_SCHEMA = "space long, block long, low array<double>, high array<double>, ids binary, copies binary, units binary"


@dataclass(frozen=True)
class EmbeddingJoin:
    """Links vectors with the same ``label`` and dimension whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. Vectors that are null, zero, unlabeled, or have a null or non-finite
    component are never linked. Rows with a null ``vec_id`` are dropped, and duplicate ids keep the greatest
    (label, embedding). Other columns are ignored. The number of grid ``axes`` and ``block_vectors`` only affect
    performance.
    """

    threshold: float = 0.98
    axes: int = 16
    block_vectors: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or min(self.axes, self.block_vectors) < 1:
            raise ValueError(
                "the threshold must be a cosine, and axes and block_vectors positive"
            )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the lowest connected id) and ``kept`` for each vector."""
        limit_arrow_batch_size(embeddings.sparkSession)
        with temporary_results(embeddings.sparkSession) as output_path:
            return store(self._components(embeddings), output_path)

    def _components(self, embeddings: DataFrame) -> DataFrame:
        vectors = embeddings.filter(F.col("vec_id").isNotNull()).groupBy(
            F.col("vec_id").cast("long").alias("vec_id")
        )
        vectors = store(
            vectors.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
                "vec_id", "row.*"
            )
        )
        is_finite = F.forall(
            "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
        )
        is_normalizable = is_finite & F.exists("embedding", lambda value: value != 0)
        is_valid = F.coalesce(
            F.col("label").isNotNull() & is_normalizable, F.lit(False)
        )

        duplicate_groups = vectors.filter(is_valid).groupBy("label", "embedding")
        distinct_vectors = store(
            duplicate_groups.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        matches = store(self._join(distinct_vectors))
        edges = (
            matches.filter(F.col("node") != F.col("lowest"))
            .select("node", "lowest")
            .toDF("high", "low")
        )
        assignments = (
            distinct_vectors.join(
                matches.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
            .join(connected_components(edges), "node", "left")
            .withColumn(
                "n_links", F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
            )
            .select(
                "label",
                "embedding",
                "n_links",
                F.coalesce("root", "node").alias("component_id"),
            )
        )
        valid_df = salted_join(
            vectors.filter(is_valid), assignments, "label", "embedding"
        )
        invalid_df = vectors.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
        result = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
        return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _ROUNDING_MARGIN

    def _join(self, vectors: DataFrame) -> DataFrame:
        """Per block pair, return each matched ``node``, its match count (``partners``) and ``lowest`` connected node."""
        axes = _compute_principal_axes(vectors, self.axes)
        blocks = store(self._blocks(vectors, axes))

        def select_side(side: str) -> DataFrame:
            return blocks.select("block", F.struct("ids", "copies", "units")).toDF(
                side, f"{side}_vectors"
            )

        def join_block_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in batch.to_pylist()):
                sides = [pair["left_vectors"]] + [pair["right_vectors"]] * (
                    pair["left"] != pair["right"]
                )
                yield self._join_blocks(sides, axes)

        # Each pair is only a few bytes here but expensive to process, so AQE must not coalesce these partitions.
        num_partitions = shuffle_width(vectors.sparkSession)
        pairs = self.close_blocks(
            blocks.select("space", "block", "position", "low", "high")
        )
        for side in ("left", "right"):
            pairs = pairs.repartition(num_partitions, side).join(
                select_side(side), side
            )
        return pairs.mapInArrow(
            join_block_pairs, "node long, partners long, lowest long"
        )

    def _blocks(self, vectors: DataFrame, axes: np.ndarray) -> DataFrame:
        """Split the grid order into blocks, each with a bounding box and unit vectors, keyed by its first node."""

        @F.arrow_udf("array<int>")
        def compute_grid_cells(embeddings: pa.Array) -> pa.Array:
            cells = np.floor(
                _normalize_vectors(embeddings, len(axes)) @ axes / self.epsilon
            ).astype(np.int32)
            return to_lists(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

        def build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
            unit_vectors = _normalize_vectors(
                rows["embedding"], len(rows["embedding"][0])
            )
            points = _project(unit_vectors, axes)
            block = {
                "space": rows["space"][0].as_py(),
                "block": rows["node"][0].as_py(),
                "low": points.min(axis=0),
                "high": points.max(axis=0),
                "ids": rows["node"].to_numpy().tobytes(),
                "copies": rows["copies"].to_numpy().tobytes(),
                "units": unit_vectors.tobytes(),
            }
            return pa.RecordBatch.from_pylist([block])

        def split_into_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for batch in batches:
                rows = pa.concat_batches([*pending, batch])
                _, counts = runs(rows["space"].to_numpy())
                starts = np.flatnonzero(
                    concat_ranges(0, counts) % self.block_vectors == 0
                ).tolist()
                yield from (
                    build_block(rows[start:stop])
                    for start, stop in zip(starts, starts[1:])
                )
                pending = [rows[starts[-1] :]]
            yield from map(build_block, pending)

        space_key = F.xxhash64("label", F.size("embedding")).alias("space")
        grid_df = vectors.select(
            space_key,
            compute_grid_cells("embedding").alias("cell"),
            "node",
            "copies",
            "embedding",
        )
        sort_keys = ["space", "cell", "node"]
        sorted_df = (
            grid_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("cell")
        )
        return sorted_df.mapInArrow(split_into_blocks, _BLOCK_SCHEMA).withColumn(
            "position", F.monotonically_increasing_id()
        )

    def close_blocks(self, boxes: DataFrame) -> DataFrame:
        """Return the ``left`` and ``right`` block of each candidate pair, pruning intervals from coarse to fine."""
        boxes = store(
            Timeline.of(boxes, ["space"], ["position"])
            .preceding(index=cumulative_count(F.lit(True)))
            .rows
        )
        max_index, n_axes = boxes.agg(F.max("index"), F.max(F.size("low"))).first()
        lower_bounds = F.array(
            *(F.min(F.col("low")[axis]) for axis in range(n_axes or 1))
        )
        upper_bounds = F.array(
            *(F.max(F.col("high")[axis]) for axis in range(n_axes or 1))
        )

        pairs = (
            boxes.filter(F.col("index") == 0)
            .select("space", "index", "index")
            .toDF("space", "left", "right")
        )
        for shift in reversed(range(0, (max_index or 1).bit_length(), _FAN_OUT_BITS)):
            intervals = boxes.groupBy(
                "space", F.shiftright("index", shift).alias("index")
            )
            children = intervals.agg(
                lower_bounds.alias("low"),
                upper_bounds.alias("high"),
                F.min("block").alias("block"),
            )
            parent_index = F.shiftright("index", _FAN_OUT_BITS)
            child = F.struct("index", "block", "low", "high")
            for side in ("left", "right"):
                side_df = children.select(
                    "space", parent_index.alias(side), child.alias(f"{side}_part")
                )
                pairs = pairs.join(side_df, ["space", side])
            left = F.col("left_part")
            right = F.col("right_part")
            candidates = pairs.filter(
                (left["index"] <= right["index"])
                & (_squared_box_distance(left, right) <= self.epsilon**2)
            )
            key_field = "index" if shift else "block"
            pairs = store(
                candidates.select(
                    "space",
                    left[key_field].alias("left"),
                    right[key_field].alias("right"),
                )
            )
        return pairs.drop("space")

    def _join_blocks(self, sides: list[dict], axes: np.ndarray) -> pa.RecordBatch:
        """Run a similarity self-join on one block, or a similarity join between two blocks."""
        ids, copies, unit_vectors = (
            np.concatenate([np.frombuffer(side[name], dtype) for side in sides])
            for name, dtype in (
                ("ids", np.int64),
                ("copies", np.int64),
                ("units", np.float64),
            )
        )
        unit_vectors = unit_vectors.reshape(len(ids), -1)
        left = range(len(sides[0]["ids"]) // 8)
        right = range(len(left), len(ids)) or left
        id_order = np.argsort(ids)
        match_counts = np.zeros_like(ids)
        rank = np.argsort(id_order)
        roots = np.arange(len(ids))
        for rows, columns in find_candidate_intervals(
            _project(unit_vectors, axes), left, right, self.epsilon
        ):
            is_match = unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
            is_match = np.triu(is_match, 1) if rows == columns else is_match
            if is_match.any():
                match_counts[rows] += is_match @ copies[columns]
                match_counts[columns] += copies[rows] @ is_match
                endpoints = np.nonzero(is_match)
                roots = _merge_components(
                    roots, rank[rows][endpoints[0]], rank[columns][endpoints[1]]
                )
        matches = pa.record_batch(
            {
                "node": ids,
                "partners": match_counts,
                "lowest": ids[id_order[roots[rank]]],
            }
        )
        return matches.filter(match_counts > 0)


def find_candidate_intervals(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf interval pairs of two identical or disjoint ranges that may contain points within epsilon."""

    @functools.cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def split_interval(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval]
            if len(interval) <= _LEAF_VECTORS
            else [interval[:middle], interval[middle:]]
        )

    def join_intervals(first: range, second: range) -> Iterator[tuple[slice, slice]]:
        (first_low, first_high), (second_low, second_high) = get_bounding_box(
            first
        ), get_bounding_box(second)
        gaps = np.maximum(
            np.maximum(first_low - second_high, second_low - first_high), 0
        )
        if gaps @ gaps > epsilon**2:
            return
        if max(len(first), len(second)) <= _LEAF_VECTORS:
            yield slice(first.start, first.stop), slice(second.start, second.stop)
            return
        for first_child in split_interval(first):
            for second_child in split_interval(second):
                if first_child.start <= second_child.start:
                    yield from join_intervals(first_child, second_child)

    return join_intervals(left, right)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the ``src``-``dst`` edges and return each node's lowest reachable node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _squared_box_distance(first: Column, second: Column) -> Column:
    def compute_axis_gaps(low: Column, high: Column) -> Column:
        return F.zip_with(
            low, high, lambda start, end: F.greatest(start - end, F.lit(0.0))
        )

    gaps = F.concat(
        compute_axis_gaps(first["low"], second["high"]),
        compute_axis_gaps(second["low"], first["high"]),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)


def _normalize_vectors(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``n_dims`` components."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(embeddings).to_numpy()
    rows = parent_indices(lengths)
    columns = concat_ranges(0, lengths)
    starts = np.flatnonzero(columns == 0)
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    unit_vectors = np.zeros((len(lengths), n_dims))
    in_bounds = columns < n_dims
    unit_vectors[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return unit_vectors


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]


def _compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Run PCA on the leading dimensions of the normalized vectors and return the top axes as orthonormal columns."""
    n_dims = min(
        vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, _PROJECTED_COMPONENTS
    )

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1) ** 2)
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _normalize_vectors(batch["embedding"], n_dims)]
            )
            sums += (augmented.T @ augmented).ravel()
        yield pa.record_batch({"sums": pa.array([sums])})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_outer_products, "sums array<double>"
    )
    (total,) = partial_sums.agg(Summarizer.sum(array_to_vector("sums"))).first()
    moments = total.toArray().reshape(n_dims + 1, n_dims + 1) / max(total[0], 1)
    _, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]))
    return axes[:, ::-1][:, :n_axes].copy()
