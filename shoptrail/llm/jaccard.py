"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

If all sets are sorted by the same global ordering, two sets that meet the threshold must share a shingle
in their prefixes. This holds for every ordering, so only pairs whose prefixes overlap under all of the
orderings are verified. The first ordering is by ascending document frequency. The others put shingles
unique to one document first and permute the rest by hash.

1. Compute each shingle's document frequency and its ``hub``, the lowest id of the documents containing it.
2. Replicate each document to the hubs of its prefix under the first ordering, one ``visits`` entry per hub.
   Most documents have only unique shingles in their prefix and are not replicated at all.
3. Split each hub's documents into blocks of bounded size, and self-join each block.
4. If a hub has several blocks and its documents are not yet all connected, join the documents outside its
   largest component (the ``stray_*`` blocks) with every block that could contain a match.

The later a hub appears in a document's prefix, the lower the maximum overlap, and so the smaller a match must
be. ``reach`` is this upper bound on the size of a match. A document is *indexed* at a hub (``hosts``) if the
bound is at least its own size, and *probe-only* (``guests``) otherwise. Every matching pair includes an indexed
document. A *tile* is a unit of join work: one block, or a pair of blocks.

When computing components, already connected pairs are never verified or emitted, so a duplicate cluster takes
time linear in its size, and no edge that could change a component is missed. When computing all edges, identical
sets are deduplicated to one representative, and every representative is treated as outside the largest component.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    find_in_sorted,
    from_byte_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    to_byte_buffers,
    to_lists,
)
from shoptrail.llm.corpus import Corpus, broadcast_if_small, store, split_text_batches
from shoptrail.llm.exchange import (
    Postings,
    RecordLayout,
    hash_to_bucket,
    hot_keys,
    map_sorted_partitions,
    iter_complete_groups,
)
from shoptrail.llm.words import count_shingles
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import lookup_join, salted_join
from shoptrail.storage import temporary_results

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_DOCUMENTS_PER_BLOCK = 4, 1024
_BRIDGE_SAMPLE_INTERVAL = 16
_MAX_MATRIX_CELLS = 2**22

# Set sizes are shuffled with the postings as sentinel records, marked first by a negative bucket, then by frequency 0.
_POSTING_LAYOUT = RecordLayout(doc_id=np.int64, shingle=np.uint64)
_COUNTED_POSTING_LAYOUT = RecordLayout(
    doc_id=np.int64, shingle=np.uint64, frequency=np.float32, hub=np.int64
)
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, n_shared long, shared binary, visits array<struct<hub long, reach long>>"
_PAIR_SCHEMA = "low long, high long, overlap long, similarity double"


class SimilarityGraph(NamedTuple):
    """A corpus's similarity graph. Identical non-empty sets form an equivalence class keyed by its lowest doc id."""

    members: DataFrame
    """One row per document: ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, its number of matches."""
    pairs: DataFrame
    """One row per matching pair of classes: ``low``, ``high``, ``overlap`` (intersection size) and ``similarity``."""


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Shingles are compared by 64-bit hashes. A null text or a text without words has an empty set and matches
    nothing; a text shorter than one shingle uses all its words as a single shingle. Columns other than
    ``doc_id`` and ``text`` are ignored. See ``Corpus`` for the handling of null and duplicate ids.

    The remaining parameters only affect performance: ``orders`` is the number of global orderings,
    ``block_shingles`` the target block size, and ``hot_documents`` the document frequency at which a shingle
    is treated as a hot key and salted across tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    orders: int = 3
    block_shingles: int = 2**18
    hot_documents: int = 2**14

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingle_words and orders be positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
        return self._components(Corpus.of(documents))

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the lowest id in each connected component, preserving all columns."""
        corpus = Corpus.of(documents)
        is_duplicate = F.col("doc_id") != F.col("component_id")
        duplicates = broadcast_if_small(
            self._components(corpus).filter(is_duplicate).select("doc_id")
        )
        return corpus.documents.join(
            duplicates, corpus.documents["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    def links(self, documents: DataFrame) -> SimilarityGraph:
        """Build the full similarity graph. Unlike ``components``, this verifies every non-identical near-duplicate pair."""
        corpus = Corpus.of(documents)
        with temporary_results(documents.sparkSession) as output_path:
            shingle_sets = store(self._ordered_sets(corpus))
            is_fully_shared = (F.col("n_shared") == F.col("n_shingles")) & (
                F.col("n_shared") > 0
            )
            digest = F.when(is_fully_shared, F.sha2("shared", 256)).otherwise(
                F.col("doc_id").cast("string")
            )
            digests = store(
                shingle_sets.select("doc_id", "n_shingles", digest.alias("digest"))
            )
            by_digest = digests.groupBy("digest")
            classes = store(
                by_digest.agg(
                    F.min("doc_id").alias("class_id"), F.count("*").alias("size")
                )
            )
            representatives = store(
                shingle_sets.join(
                    classes.select(F.col("class_id").alias("doc_id")),
                    "doc_id",
                    "left_semi",
                )
            )
            pairs = store(self._pairs(representatives), f"{output_path}/pairs")
            members = salted_join(digests, _with_link_counts(classes, pairs), "digest")
            return SimilarityGraph(
                store(members.drop("digest"), f"{output_path}/members"), pairs
            )

    def _components(self, corpus: Corpus) -> DataFrame:
        with temporary_results(corpus.documents.sparkSession) as output_path:
            shingle_sets = store(self._ordered_sets(corpus))
            return store(
                _with_component_id(
                    shingle_sets.select("doc_id", "n_shingles"),
                    self._roots(shingle_sets),
                ),
                output_path,
            )

    def _visits(self, shingle_sets: DataFrame) -> DataFrame:
        max_weight, min_weight = (
            F.lit(max(1, self.block_shingles // n_docs))
            for n_docs in _DOCUMENTS_PER_BLOCK
        )
        weight = F.least(F.greatest("n_shared", min_weight), max_weight).alias("weight")
        return shingle_sets.select(
            "doc_id", "n_shingles", "shared", weight, F.inline("visits")
        )

    def _roots(self, shingle_sets: DataFrame) -> DataFrame:
        hub_docs = self._visits(shingle_sets)
        skewed_hubs = store(self._crowded_hubs(hub_docs))
        if n_skewed := skewed_hubs.count():
            # Prune documents whose size bound is below the smallest indexed set, which may leave far fewer blocks.
            with_min_size = lookup_join(
                hub_docs, skewed_hubs.drop("blocks"), "hub", n_skewed, "left"
            )
            hub_docs = with_min_size.filter(
                F.col("reach") >= F.zeroifnull("smallest_host")
            ).drop("smallest_host")
            skewed_hubs = store(self._crowded_hubs(hub_docs))
        roots = connected_components(
            self._links(
                _assign_intra_block_tiles(
                    lookup_join(hub_docs, skewed_hubs, "hub", n_skewed, "left")
                )
            )
        )
        if n_skewed:
            disconnected_hubs = store(
                self._divided_hubs(
                    _with_component_id(
                        lookup_join(hub_docs, skewed_hubs, "hub", n_skewed), roots
                    )
                )
            )
            if n_disconnected := disconnected_hubs.count():
                is_outside_main = F.col("component_id") != F.col("main")
                tiles = _assign_cross_block_tiles(
                    _with_component_id(
                        lookup_join(hub_docs, disconnected_hubs, "hub", n_disconnected),
                        roots,
                    ),
                    is_outside_main,
                )
                roots = connected_components(self._links(tiles).union(roots))
        return roots

    def _pairs(self, shingle_sets: DataFrame) -> DataFrame:
        def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, iter_complete_groups(batches, "tile")):
                for start, length in zip(*runs(batch["tile"].to_numpy())):
                    yield self._pair_tile(batch.slice(start, length))

        hub_docs = self._visits(shingle_sets)
        block_counts = (
            self._blocks(weight).alias(f"stray_{kind}")
            for kind, weight in _sum_weights_by_kind().items()
        )
        hubs = hub_docs.groupBy("hub").agg(
            *block_counts, _min_indexed_size(), F.count("*").alias("visitors")
        )
        hubs = store(
            hubs.filter((F.col("stray_hosts") > 0) & (F.col("visitors") > 1)).drop(
                "visitors"
            )
        )
        eligible_docs = lookup_join(hub_docs, hubs, "hub", hubs.count()).filter(
            F.col("reach") >= F.col("smallest_host")
        )
        tiles = _assign_cross_block_tiles(
            eligible_docs.withColumns(
                {"main_hosts": F.lit(0), "main_guests": F.lit(0)}
            ),
            F.lit(True),
        )
        tile_rows = tiles.select(
            F.explode("tiles").alias("tile"), "block", "doc_id", "n_shingles", "shared"
        )
        return map_sorted_partitions(
            tile_rows, "tile", join_tiles, _PAIR_SCHEMA
        ).distinct()

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _prefix_lengths(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return each document's prefix length, excluding the shingles unique to that document."""
        numerator, denominator = self._ratio
        min_overlap = -(-sizes * numerator // denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    def _postings(self, batch: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
        shingles, _, offsets = count_shingles(batch["text"], self.shingle_words)
        sizes = np.diff(offsets)
        return (
            Postings(
                shingles,
                np.repeat(batch["doc_id"].to_numpy(), sizes),
                np.ones(len(shingles), bool),
            ),
            sizes,
        )

    def _ordered_sets(self, corpus: Corpus) -> DataFrame:
        """Return each document's set size, its prefix hubs and, if it has any hubs, its shared shingles, rarest first."""
        n_buckets = corpus.shares(_TEXT_BYTES_PER_BUCKET)
        hot_shingles = hot_keys(
            corpus.texts, lambda batch: self._postings(batch)[0], self.hot_documents
        )

        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                (shingles, posting_doc_ids, _), sizes = self._postings(batch)
                buckets = hash_to_bucket(shingles, n_buckets)
                is_hot = find_in_sorted(hot_shingles.key, shingles)[0]
                buckets[is_hot] = hash_to_bucket(posting_doc_ids[is_hot], n_buckets)
                yield _POSTING_LAYOUT.pack(buckets, posting_doc_ids, shingles)
                doc_ids = batch["doc_id"].to_numpy()
                yield _POSTING_LAYOUT.pack(
                    ~hash_to_bucket(doc_ids, n_buckets), doc_ids, sizes
                )

        def count_frequencies(
            bucket: int, doc_ids: np.ndarray, shingles: np.ndarray
        ) -> pa.RecordBatch:
            if bucket < 0:
                return _COUNTED_POSTING_LAYOUT.pack(
                    hash_to_bucket(doc_ids, n_buckets),
                    doc_ids,
                    shingles,
                    np.zeros(len(doc_ids)),
                    doc_ids,
                )
            order = np.argsort(shingles)
            starts, lengths = runs(shingles[order])
            frequencies = np.empty_like(doc_ids)
            hubs = np.empty_like(doc_ids)
            frequencies[order] = np.repeat(lengths, lengths)
            hubs[order] = np.repeat(
                np.minimum.reduceat(doc_ids[order], starts), lengths
            )
            is_hot, hot_indices = find_in_sorted(hot_shingles.key, shingles)
            frequencies[is_hot], hubs[is_hot] = (
                hot_shingles.load[hot_indices] + 1,
                hot_shingles.doc_id[hot_indices],
            )
            shared = np.flatnonzero(frequencies > 1)
            doc_ids = doc_ids[shared]
            return _COUNTED_POSTING_LAYOUT.pack(
                hash_to_bucket(doc_ids, n_buckets),
                doc_ids,
                shingles[shared],
                frequencies[shared],
                hubs[shared],
            )

        counted_postings = _POSTING_LAYOUT.reduce(
            corpus.texts.mapInArrow(emit_postings, _POSTING_LAYOUT.schema),
            count_frequencies,
            _COUNTED_POSTING_LAYOUT.schema,
        )
        return _COUNTED_POSTING_LAYOUT.reduce(
            counted_postings, self._order_by_rarity, _SHINGLE_SET_SCHEMA
        )

    def _order_by_rarity(
        self,
        _: int,
        doc_ids: np.ndarray,
        shingles: np.ndarray,
        frequencies: np.ndarray,
        hubs: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.lexsort((shingles, hubs, frequencies, doc_ids))
        starts, lengths = runs(doc_ids[order])
        sizes = shingles[order[starts]].view(np.int64)
        prefix_lengths = self._prefix_lengths(sizes, lengths - 1)
        n_shared = np.where(prefix_lengths > 0, lengths - 1, 0)
        doc_indices = parent_indices(prefix_lengths)
        prefix_positions = concat_ranges(starts + 1, prefix_lengths)
        prefix_hubs = hubs[order[prefix_positions]]
        by_hub = np.lexsort((prefix_hubs, doc_indices))
        first_occurrences = by_hub[runs(doc_indices, prefix_hubs[by_hub])[0]]
        doc_indices, (numerator, denominator) = (
            doc_indices[first_occurrences],
            self._ratio,
        )
        max_overlap = (starts + lengths)[doc_indices] - prefix_positions[
            first_occurrences
        ]
        max_match_sizes = (
            max_overlap * (numerator + denominator) // numerator - sizes[doc_indices]
        )
        hub_entries = pa.StructArray.from_arrays(
            [prefix_hubs[first_occurrences], max_match_sizes], ["hub", "reach"]
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[order[starts]],
                "n_shingles": sizes,
                "n_shared": n_shared,
                "shared": from_byte_buffers(
                    shingles[order[concat_ranges(starts + 1, n_shared)]],
                    8 * lengths_to_offsets(n_shared),
                ),
                "visits": to_lists(
                    hub_entries,
                    lengths_to_offsets(np.bincount(doc_indices, minlength=len(sizes))),
                ),
            }
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)

    def _crowded_hubs(self, hub_docs: DataFrame) -> DataFrame:
        """Return the skewed hubs that need multiple ``blocks``, with their minimum indexed set size (``smallest_host``)."""
        hubs = hub_docs.groupBy("hub").agg(
            self._blocks(F.sum("weight")).alias("blocks"), _min_indexed_size()
        )
        return hubs.filter(F.col("blocks") > 1)

    def _divided_hubs(self, hub_docs: DataFrame) -> DataFrame:
        """Return hubs whose components may still merge, with the largest component (``main``) and block counts by kind."""
        weights = (
            weight.alias(kind) for kind, weight in _sum_weights_by_kind().items()
        )
        components = hub_docs.groupBy("hub", "component_id").agg(*weights)
        largest = F.max(
            F.struct(
                F.col("hosts") + F.col("guests"), "component_id", "hosts", "guests"
            )
        )
        hubs = components.groupBy("hub").agg(
            largest["component_id"].alias("main"),
            *(
                self._blocks(F.sum(kind) - largest[kind]).alias(f"stray_{kind}")
                for kind in ("hosts", "guests")
            ),
            *(
                self._blocks(largest[kind]).alias(f"main_{kind}")
                for kind in ("hosts", "guests")
            ),
        )
        return hubs.filter(
            (F.col("stray_hosts") > 0) | (F.least("stray_guests", "main_hosts") > 0)
        )

    def _links(self, hub_docs: DataFrame) -> DataFrame:
        """Return enough ``(high, low)`` edges to connect the matching components within each tile."""

        def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, iter_complete_groups(batches, "tile")):
                old_components = batch["component_id"].to_numpy()
                bounds = zip(*runs(batch["tile"].to_numpy()))
                new_components = np.concatenate(
                    [
                        self._join_tile(batch.slice(start, length))
                        for start, length in bounds
                    ]
                )
                yield pa.record_batch(
                    {"high": old_components, "low": new_components}
                ).filter(old_components != new_components)

        tile_rows = hub_docs.select(
            F.explode("tiles").alias("tile"), "component_id", "n_shingles", "shared"
        )
        return map_sorted_partitions(
            tile_rows, "tile", join_tiles, "high long, low long"
        )

    def _join_tile(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return each document's component id after merging the matches within the tile."""
        components = tile["component_id"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        if (components == components[0]).all():
            return components
        shared = _SharedShingles(tile["shared"])
        candidates = self.candidates(
            shared.distinct, shared.indices, shared.counts, sizes
        )
        n_shared = shared.counts
        for row in range(1, len(sizes)):
            pending = np.flatnonzero(
                candidates[row, :row] & (components[:row] != components[row])
            )
            pending = pending[
                self._suffices(
                    np.minimum(n_shared[pending], n_shared[row]),
                    sizes[pending] + sizes[row],
                )
            ]
            # The first match usually merges a whole component, so start with a small batch and grow it exponentially.
            batch_size = 2
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                matches = batch[
                    self._suffices(
                        shared.overlaps(row, batch), sizes[batch] + sizes[row]
                    )
                ]
                merged_ids = components[np.append(matches, row)]
                components[
                    (components[:, None] == np.unique(merged_ids)).any(axis=1)
                ] = merged_ids.min()
                pending = pending[components[pending] != components[row]]
        return components

    def _pair_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the matching pairs within a single-block tile, or across the blocks of a two-block tile."""
        doc_ids, blocks, sizes = (
            tile[name].to_numpy() for name in ("doc_id", "block", "n_shingles")
        )
        shared = _SharedShingles(tile["shared"])
        candidates = self.candidates(
            shared.distinct, shared.indices, shared.counts, sizes
        ) & (doc_ids[:, None] < doc_ids)
        if (blocks != blocks[0]).any():
            candidates &= blocks[:, None] != blocks
        low, high = np.nonzero(candidates)
        overlaps = np.empty_like(low)
        summed_sizes = sizes[low] + sizes[high]
        for start, length in zip(*runs(low)):
            overlaps[start : start + length] = shared.overlaps(
                low[start], high[start : start + length]
            )
        pairs = {
            "low": doc_ids[low],
            "high": doc_ids[high],
            "overlap": overlaps,
            "similarity": overlaps / (summed_sizes - overlaps),
        }
        return pa.record_batch(pairs).filter(self._suffices(overlaps, summed_sizes))

    def _suffices(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return denominator * overlaps >= numerator * (summed_sizes - overlaps)

    def candidates(
        self,
        distinct_shingles: np.ndarray,
        shingle_indices: np.ndarray,
        n_shared: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of the document pairs whose prefixes overlap under every ordering.

        ``shingle_indices`` holds each document's shared shingles, rarest first, as indices into ``distinct_shingles``.
        """
        prefix_lengths = self._prefix_lengths(sizes, n_shared)
        prefix_positions = concat_ranges(
            lengths_to_offsets(n_shared)[:-1], prefix_lengths
        )
        doc_indices = parent_indices(prefix_lengths)
        is_candidate = _build_shared_token_matrix(
            doc_indices, shingle_indices[prefix_positions], len(sizes)
        )
        document_base = parent_indices(n_shared) * len(distinct_shingles)
        for seed in range(1, self.orders):
            ranks = np.argsort(np.argsort(mix64(distinct_shingles + np.uint64(seed))))
            reordered = np.sort(document_base + ranks[shingle_indices]) - document_base
            is_candidate &= _build_shared_token_matrix(
                doc_indices, reordered[prefix_positions], len(sizes)
            )
        return is_candidate


class _SharedShingles:
    """The non-unique shingles of a tile's documents, dictionary-encoded as ``indices`` into ``distinct``."""

    def __init__(self, shared: pa.BinaryArray):
        data, offsets = to_byte_buffers(shared)
        self.distinct, self.indices = np.unique(
            data.view(np.uint64), return_inverse=True
        )
        self._offsets = offsets // 8
        self.counts = np.diff(self._offsets)
        self._held = np.zeros(len(self.distinct), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the size of the shingle intersection between ``row`` and each of ``other_rows``."""
        self._held[
            row_shingles := self.indices[self._offsets[row] : self._offsets[row + 1]]
        ] = True
        hits = self._held[
            self.indices[
                concat_ranges(self._offsets[other_rows], self.counts[other_rows])
            ]
        ]
        self._held[row_shingles] = False
        return np.add.reduceat(hits, lengths_to_offsets(self.counts[other_rows])[:-1])


def _assign_intra_block_tiles(hub_docs: DataFrame) -> DataFrame:
    """Add ``tiles``, one per block. A sample of documents is replicated to a second block to bridge a cluster's blocks."""
    primary_hash, bridge_hash, sample_hash = (
        F.xxhash64("hub", "doc_id", F.lit(seed)) for seed in range(3)
    )
    block_hashes = F.when(
        F.pmod(sample_hash, F.lit(_BRIDGE_SAMPLE_INTERVAL)) == 0,
        F.array(primary_hash, bridge_hash),
    ).otherwise(F.array(primary_hash))
    tiles = F.transform(
        block_hashes,
        lambda block_hash: F.xxhash64(
            "hub", F.pmod(block_hash, F.coalesce("blocks", F.lit(1)))
        ),
    )
    return hub_docs.withColumns(
        {"component_id": F.col("doc_id"), "tiles": F.array_distinct(tiles)}
    )


def _is_indexed() -> Column:
    return F.col("reach") >= F.col("n_shingles")


def _min_indexed_size() -> Column:
    return F.min(F.when(_is_indexed(), F.col("n_shingles")).otherwise(2**62)).alias(
        "smallest_host"
    )


def _sum_weights_by_kind() -> dict[str, Column]:
    conditions = {"hosts": _is_indexed(), "guests": ~_is_indexed()}
    return {
        kind: F.sum(F.col("weight") * condition.cast("int"))
        for kind, condition in conditions.items()
    }


def _assign_cross_block_tiles(
    hub_docs: DataFrame, is_outside_main: Column
) -> DataFrame:
    """Add ``block`` and ``tiles``, with one tile per pair of a hub's blocks that needs joining.

    A pair needs joining if at least one block is outside the main component and at least one is indexed.
    """
    kind_flags = {
        "stray_hosts": 0b11,
        "stray_guests": 0b10,
        "main_hosts": 0b01,
        "main_guests": 0b00,
    }

    def build_block_ids(name: str) -> Column:
        return F.transform(
            F.array_repeat(F.lit(kind_flags[name]), F.col(name).cast("int")),
            lambda flags, i: 4 * i + flags,
        )

    kind = 2 * is_outside_main.cast("int") + _is_indexed().cast("int")
    block = (
        4
        * F.pmod(
            F.xxhash64("doc_id"),
            F.get(F.array(*sorted(kind_flags, key=kind_flags.get)), kind),
        )
        + kind
    )
    blocks_by_kind = (
        F.when(kind.bitwiseOR(flags) == 0b11, build_block_ids(name))
        for name, flags in kind_flags.items()
    )
    candidate_blocks = F.flatten(F.array_compact(F.array(*blocks_by_kind)))
    tiles = F.transform(
        candidate_blocks,
        lambda other: F.xxhash64(
            "hub", F.least(block, other), F.greatest(block, other)
        ),
    )
    return hub_docs.withColumns({"block": block, "tiles": tiles})


def _build_shared_token_matrix(
    doc_indices: np.ndarray, tokens: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return an ``n_docs`` by ``n_docs`` boolean matrix of the document pairs that share a token."""
    distinct_tokens, tokens = np.unique(tokens, return_inverse=True)
    shares_token = np.zeros((n_docs, n_docs), bool)
    chunk_size = min(len(distinct_tokens), _MAX_MATRIX_CELLS // n_docs)
    for start in range(0, len(distinct_tokens), chunk_size):
        in_chunk = (tokens >= start) & (tokens < start + chunk_size)
        incidence = np.zeros((n_docs, chunk_size), np.float32)
        incidence[doc_indices[in_chunk], tokens[in_chunk] - start] = 1
        shares_token |= incidence @ incidence.T > 0
    return shares_token


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _with_link_counts(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links``: the class size minus one, plus the sizes of all matching classes."""
    symmetric_edges = (
        pairs.select("low", "high")
        .union(pairs.select("high", "low"))
        .toDF("own", "class_id")
    )
    neighbors = salted_join(
        symmetric_edges, classes.drop("digest"), "class_id"
    ).groupBy(F.col("own").alias("class_id"))
    class_counts = classes.join(
        neighbors.agg(F.sum("size").alias("partners")), "class_id", "left"
    )
    return class_counts.select(
        "digest",
        "class_id",
        (F.col("size") - 1 + F.zeroifnull("partners")).alias("n_links"),
    )
