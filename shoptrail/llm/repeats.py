"""Exact substring deduplication across documents, using a distributed suffix array (Lee et al., 2022).

A *window* is the first ``min_length`` bytes of a suffix. Equal windows are adjacent in a suffix array,
and only those in the earliest document are kept. The array is sharded so that equal windows always
land in the same shard and text is shuffled as passages instead of once per suffix:

1. Compute each window's *anchor* (its minimizer): the minimum hash of the n-grams inside it. Equal
   windows have equal anchors, and about ten consecutive windows share the same one.
2. Skip windows whose anchor occurs in only one document. Assign every other anchor a *route*, a partition
   key derived from its first occurrence, so that the anchors along a duplicated passage share a route.
3. Group the passages by route and sort their suffixes.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes. Hot anchors would
cause shard skew, so their windows are first sorted and deduplicated map-side. Only each task's earliest
occurrences are shuffled, partitioned by their content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_keys,
    find_in_sorted,
    from_byte_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    runs,
    to_byte_buffers,
    to_lists,
)
from shoptrail.llm.corpus import (
    Corpus,
    broadcast_if_small,
    store,
    text_or_empty,
    split_text_batches,
)
from shoptrail.llm.exchange import (
    Postings,
    RecordLayout,
    hash_to_bucket,
    hot_keys,
    map_sorted_partitions,
    iter_complete_groups,
)
from shoptrail.llm.suffix_sort import sort_suffixes
from shoptrail.storage import temporary_results

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_SUFFIXES_PER_SORT = 2**18
_WINDOWS_PER_PASSAGE = 1024
_WINDOWS_PER_PASS = 2**15
_HOT_KEY_ROUTE = 0

# A span of ``count`` consecutive windows. Spans with hot anchors are shuffled to negative bucket ids.
_ANCHORED_SPAN_LAYOUT = RecordLayout(
    doc_id=np.int64, start=np.int32, count=np.int32, anchor=np.uint32
)
_ROUTED_SPAN_LAYOUT = RecordLayout(
    doc_id=np.int64, start=np.int32, count=np.int32, route=np.int64
)

# Bytes ``first`` to ``end`` of a passage that occurs in a document at each of ``starts``. Null ``text`` marks a removal.
_PASSAGE_SCHEMA = (
    "route long, doc_id long, starts array<long>, first long, end long, text binary"
)


@dataclass(frozen=True)
class DuplicateSubstringRemover:
    """Removes every substring of ``min_length`` bytes that also occurs in a document with a lower id.

    Text is treated as UTF-8, and null as empty. Matches never cross document boundaries and are all
    evaluated against the original input. Repeats within a single document are kept. Only ``doc_id`` and
    ``text`` are used; see ``Corpus`` for how null and duplicate ids are handled. ``hot_windows`` is the
    window count at which an anchor is treated as a hot key, and affects only performance.
    """

    min_length: int = 50
    hot_windows: int = 2**17

    def __post_init__(self) -> None:
        if self.min_length < 8:
            raise ValueError("min_length must be at least 8 bytes")

    def cut_bytes(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

        A span has a ``start`` and an exclusive ``end``, and may begin or end inside a multi-byte character.
        """
        corpus = Corpus.of(documents)
        spans = F.coalesce("spans", F.array())
        return corpus.texts.join(self._spans(corpus), "doc_id", "left").select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            spans.alias("spans"),
            _remove_spans(F.col("text"), spans, whole_characters=False).alias("kept"),
        )

    def cut_text(self, documents: DataFrame) -> DataFrame:
        """Return all documents with duplicate substrings removed from ``text``. Partial characters are dropped."""
        corpus = Corpus.of(documents)
        joined_df = corpus.documents.select("doc_id", F.struct("*").alias("row")).join(
            self._spans(corpus), "doc_id", "left"
        )
        has_duplicates = F.col("spans").isNotNull()
        text = F.when(has_duplicates, text_or_empty("row.text")).otherwise("")
        deduplicated_text = _remove_spans(
            text, F.coalesce("spans", F.array()), whole_characters=True
        ).cast("string")
        row = F.col("row").withField(
            "text",
            F.when(has_duplicates, deduplicated_text).otherwise(F.col("row.text")),
        )
        return joined_df.select(F.inline(F.array(row)))

    def _spans(self, corpus: Corpus) -> DataFrame:
        """Return ``doc_id`` and the ``spans`` to remove for each document that contains duplicates."""
        with temporary_results(corpus.documents.sparkSession) as persistent_scope:
            spans_df = store(
                _merge_removed_spans(self._removed_ranges(corpus)), persistent_scope
            )
        return broadcast_if_small(spans_df, F.size("spans") + 2)

    def _removed_ranges(self, corpus: Corpus) -> DataFrame:
        candidates_df = corpus.texts.join(
            store(self._routed_stretches(corpus)), "doc_id"
        )
        passages_df = candidates_df.mapInArrow(self._cut_passages, _PASSAGE_SCHEMA)
        partition_key = (
            F.when(F.col("text").isNull(), F.xxhash64("doc_id"))
            .when(F.col("route") == _HOT_KEY_ROUTE, F.xxhash64("text"))
            .otherwise(F.col("route"))
        )
        removals_df = map_sorted_partitions(
            passages_df.withColumn("route", partition_key),
            "route",
            self._sort_shards,
            _PASSAGE_SCHEMA,
        )
        exploded_df = removals_df.select(
            "doc_id", "first", "end", F.explode("starts").alias("place")
        )
        start, end = (F.col("place") + F.col(name) for name in ("first", "end"))
        return exploded_df.select("doc_id", start.alias("start"), end.alias("end"))

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor at each position of ``data`` where a full window starts."""
        ngram_size = 8 * max(1, round(self.min_length / 13))
        anchors = np.zeros(len(data), np.uint64)
        for chunk_start in range(0, len(data) - self.min_length + 1, _WINDOWS_PER_PASS):
            words = sliding_uint64_keys(
                data[
                    chunk_start : chunk_start + _WINDOWS_PER_PASS + self.min_length - 1
                ]
            )
            hashes = np.zeros(len(words) - ngram_size + 1, np.uint64)
            for step in range(0, ngram_size, 8):
                hashes ^= words[step : step + len(hashes)]
                hashes ^= hashes >> 32
                hashes *= GOLDEN_GAMMA
            n_covered = 1
            n_ngrams = self.min_length - ngram_size + 1
            while step := min(n_covered, n_ngrams - n_covered):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                n_covered = n_covered + step
            anchors[chunk_start : chunk_start + len(hashes)] = hashes
        return anchors

    def _stretches(self, batch: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
        """Return postings for the spans of windows sharing an anchor, weighted by window count, and their start offsets."""
        data, offsets = to_byte_buffers(batch["text"])
        anchors = self._anchors(data)
        ends = np.maximum(offsets[1:] - self.min_length + 1, offsets[:-1])
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = anchors[1:] != anchors[:-1]
        boundaries[offsets] = boundaries[ends] = True
        boundaries = np.flatnonzero(boundaries)
        first_spans = np.searchsorted(boundaries, offsets[:-1])
        counts = np.searchsorted(boundaries, ends) - first_spans
        span_indices = concat_ranges(first_spans, counts)
        rows = parent_indices(counts)
        starts = boundaries[span_indices]
        postings = Postings(
            anchors[starts],
            batch["doc_id"].to_numpy()[rows],
            boundaries[span_indices + 1] - starts,
        )
        return postings, starts - offsets[rows]

    def _routed_stretches(self, corpus: Corpus) -> DataFrame:
        """Return each document's ``starts``, ``counts`` and ``routes`` for windows that may occur in another document."""
        n_buckets = corpus.shares(_TEXT_BYTES_PER_BUCKET)
        hot_anchors = hot_keys(
            corpus.texts, lambda batch: self._stretches(batch)[0], self.hot_windows
        ).key

        def emit_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                (anchors, ids, counts), starts = self._stretches(batch)
                buckets = hash_to_bucket(anchors, n_buckets)
                is_hot = find_in_sorted(hot_anchors, anchors)[0]
                buckets[is_hot] = ~hash_to_bucket(ids[is_hot], n_buckets)
                yield _ANCHORED_SPAN_LAYOUT.pack(buckets, ids, starts, counts, anchors)

        def route_spans(
            bucket: int,
            ids: np.ndarray,
            starts: np.ndarray,
            counts: np.ndarray,
            anchors: np.ndarray,
        ):
            if bucket < 0:
                return _ROUTED_SPAN_LAYOUT.pack(
                    hash_to_bucket(ids, n_buckets),
                    ids,
                    starts,
                    counts,
                    np.full(len(ids), _HOT_KEY_ROUTE),
                )
            shared, routes = _assign_routes(ids, starts, anchors)
            return _ROUTED_SPAN_LAYOUT.pack(
                hash_to_bucket(ids[shared], n_buckets),
                ids[shared],
                starts[shared],
                counts[shared],
                routes,
            )

        routed_df = _ANCHORED_SPAN_LAYOUT.reduce(
            corpus.texts.mapInArrow(emit_spans, _ANCHORED_SPAN_LAYOUT.schema),
            route_spans,
            _ROUTED_SPAN_LAYOUT.schema,
        )
        schema = (
            "doc_id long, starts array<int>, counts array<long>, routes array<long>"
        )
        return _ROUTED_SPAN_LAYOUT.reduce(routed_df, _merge_adjacent_spans, schema)

    def _cut_passages(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract the routed spans as passages, and deduplicate map-side where no shuffle is needed."""
        for batch in split_text_batches(batches):
            data, offsets = to_byte_buffers(batch["text"])
            starts, counts, routes = (
                batch[name].flatten().to_numpy()
                for name in ("starts", "counts", "routes")
            )
            n_passages = -(-counts // _WINDOWS_PER_PASSAGE)
            span_indices = parent_indices(n_passages)
            window_offsets = concat_ranges(0, n_passages) * _WINDOWS_PER_PASSAGE
            rows = pc.list_parent_indices(batch["starts"]).to_numpy()[span_indices]
            starts = starts[span_indices] + window_offsets
            lengths = (
                np.minimum(counts[span_indices] - window_offsets, _WINDOWS_PER_PASSAGE)
                + self.min_length
                - 1
            )
            texts = _extract_substrings(data, offsets[rows] + starts, lengths)
            distinct, removals = _deduplicate_passages(
                _passages(
                    routes[span_indices], batch["doc_id"].take(rows), starts, texts
                )
            )
            is_hot = distinct["route"].to_numpy() == _HOT_KEY_ROUTE
            yield from (removals, distinct.filter(~is_hot))
            hot_passages = distinct.filter(is_hot)
            for rows in slice_by_budget(
                hot_passages["end"].to_numpy(), _SUFFIXES_PER_SORT
            ):
                shard = _SuffixArrayShard(hot_passages[rows], self.min_length)
                yield from (shard.removed(), shard.earliest_windows())

    def _sort_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered_removals = []

        def iter_distinct_passages() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distinct, removals = _deduplicate_passages(
                    batch.filter(batch["text"].is_valid())
                )
                buffered_removals.extend(
                    [batch.filter(batch["text"].is_null()), removals]
                )
                yield distinct

        for passages in iter_complete_groups(iter_distinct_passages(), "route"):
            route_starts, _ = runs(passages["route"].to_numpy())
            bounds = np.append(route_starts, len(passages))
            for routes in slice_by_budget(
                np.add.reduceat(passages["end"].to_numpy(), route_starts),
                _SUFFIXES_PER_SORT,
            ):
                yield _SuffixArrayShard(
                    passages[bounds[routes.start] : bounds[routes.stop]],
                    self.min_length,
                ).removed()
            yield from buffered_removals
            buffered_removals.clear()


class _SuffixArrayShard:
    """Suffix array over a batch of passages, used to find windows that also occur in an earlier document."""

    def __init__(self, passages: pa.RecordBatch, length: int):
        self._passages, self._length = passages, length
        self._data, self._offsets = to_byte_buffers(passages["text"])
        self._passage_at = parent_indices(np.diff(self._offsets))
        self._windows = concat_ranges(
            self._offsets[:-1], np.diff(self._offsets) - length + 1
        )
        groups = parent_indices(runs(passages["route"].to_numpy())[1])
        suffixes, matches_previous = sort_suffixes(
            self._data, self._windows, groups[self._passage_at[self._windows]], length
        )
        ids = passages["doc_id"].to_numpy()[self._passage_at[suffixes]]
        run_starts = np.flatnonzero(~matches_previous)
        self._is_late = np.zeros(len(self._data), bool)
        self._is_late[suffixes] = ids > np.repeat(
            np.minimum.reduceat(ids, run_starts), np.diff(run_starts, append=len(ids))
        )

    def removed(self) -> pa.RecordBatch:
        """Return the byte ranges covered by runs of consecutive duplicate windows."""
        run_starts, run_ends = (
            np.flatnonzero(np.diff(self._is_late, prepend=False)).reshape(-1, 2).T
        )
        rows = self._passage_at[run_starts]
        passage_offsets = self._offsets[rows]
        return _build_removal_batch(
            self._passages,
            rows,
            run_starts - passage_offsets,
            run_ends - passage_offsets + self._length - 1,
        )

    def earliest_windows(self) -> pa.RecordBatch:
        """Return each window not found in an earlier document as a separate passage."""
        windows = self._windows[~self._is_late[self._windows]]
        rows = self._passage_at[windows]
        starts = self._passages["starts"].take(rows)
        window_indices = pc.list_parent_indices(starts).to_numpy()
        texts = (
            _extract_substrings(
                self._data, windows, np.full(len(windows), self._length)
            )
            .dictionary_encode()
            .take(window_indices)
        )
        starts = (
            starts.flatten().to_numpy()
            + (windows - self._offsets[rows])[window_indices]
        )
        return _passages(
            np.full(len(window_indices), _HOT_KEY_ROUTE),
            self._passages["doc_id"].take(rows[window_indices]),
            starts,
            texts,
        )


def _assign_routes(
    ids: np.ndarray, starts: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and routes of the spans whose anchor occurs in multiple documents.

    A route covers a section of the anchor's first document. More frequent anchors get shorter sections.
    """
    order = np.argsort(anchors)
    run_starts, sizes = runs(anchors[order])
    ids = ids[order]
    anchor_indices = parent_indices(sizes)
    first_id = np.minimum.reduceat(ids, run_starts)
    in_first_doc = ids == first_id[anchor_indices]
    first_start = np.minimum.reduceat(
        np.where(in_first_doc, starts[order], np.iinfo(starts.dtype).max), run_starts
    )
    section_size = np.clip(
        _SUFFIXES_PER_SORT >> 2 * np.ceil(np.log2(sizes) / 2).astype(np.int64),
        1,
        _WINDOWS_PER_PASSAGE,
    )
    routes = (
        mix64(
            mix64(first_id).view(np.int64)
            + (section_size << 32)
            + first_start // section_size
        ).view(np.int64)
        | 1
    )
    routes[np.logical_and.reduceat(in_first_doc, run_starts)] = 0
    span_routes = np.empty(len(order), np.int64)
    span_routes[order] = routes[anchor_indices]
    shared = np.flatnonzero(span_routes)
    return shared, span_routes[shared]


def _merge_adjacent_spans(
    _: int, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, routes: np.ndarray
):
    """Merge adjacent spans that share a route, and return one row per document."""
    order = np.lexsort((starts, ids))
    ids = ids[order]
    starts = starts[order]
    counts = counts[order]
    routes = routes[order]
    run_starts, _ = runs(ids, routes, starts - lengths_to_offsets(counts)[:-1])
    doc_starts, sizes = runs(ids[run_starts])
    merged = {
        "starts": starts[run_starts],
        "counts": np.add.reduceat(counts, run_starts),
        "routes": routes[run_starts],
    }
    columns = {
        name: to_lists(values, lengths_to_offsets(sizes))
        for name, values in merged.items()
    }
    return pa.record_batch({"doc_id": ids[run_starts[doc_starts]], **columns})


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    chunks = [
        data[concat_ranges(starts[rows], lengths[rows])]
        for rows in slice_by_budget(lengths, _SUFFIXES_PER_SORT)
    ]
    return from_byte_buffers(np.concatenate(chunks), lengths_to_offsets(lengths))


def _passages(
    routes: np.ndarray, ids: pa.Array, starts: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    """Build one row per distinct passage and document, collecting the offsets of all its occurrences."""
    encoded = texts.dictionary_encode()
    ids = ids.to_numpy()
    codes = encoded.indices.to_numpy()
    order = np.lexsort((ids, codes))
    run_starts, sizes = runs(codes[order], ids[order])
    distinct_rows = order[run_starts]
    texts = encoded.dictionary.take(codes[distinct_rows])
    return pa.record_batch(
        {
            "route": routes[distinct_rows],
            "doc_id": ids[distinct_rows],
            "starts": to_lists(starts[order], lengths_to_offsets(sizes)),
            "first": np.zeros(len(distinct_rows), np.int64),
            "end": pc.binary_length(texts).cast(pa.int64()),
            "text": texts,
        }
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each passage's rows from its earliest document, and removal records for the duplicates."""
    codes = passages["text"].dictionary_encode().indices.to_numpy()
    ids = passages["doc_id"].to_numpy()
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    is_duplicate = ids > min_ids[codes]
    duplicate_rows = np.flatnonzero(is_duplicate)
    return passages.filter(~is_duplicate), _build_removal_batch(
        passages,
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        passages["end"].to_numpy()[duplicate_rows],
    )


def _build_removal_batch(
    passages: pa.RecordBatch,
    rows: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> pa.RecordBatch:
    location_columns = {
        name: passages[name].take(rows) for name in ("route", "doc_id", "starts")
    }
    return pa.record_batch(
        {
            **location_columns,
            "first": range_starts,
            "end": range_ends,
            "text": pa.nulls(len(rows), pa.binary()),
        }
    )


def _merge_removed_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = ranges_df.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("span", F.count_if("opens").over(doc_window))
    spans_df = numbered_df.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def iter_retained_segments(
        data: bytes, removed_spans: list[dict]
    ) -> Iterator[bytes]:
        position = 0
        for span in [*removed_spans, {"start": len(data), "end": len(data)}]:
            segment = data[position : span["start"]]
            position = span["end"]
            yield (
                segment.decode(errors="ignore").encode()
                if whole_characters
                else segment
            )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(
                b"".join,
                map(
                    iter_retained_segments, texts.to_pylist(), removed_spans.to_pylist()
                ),
            ),
            pa.binary(),
        )

    return remove_spans_udf(text.cast("binary"), spans)
