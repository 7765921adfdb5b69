"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention is confined to each document segment, so a segment of ``n`` tokens costs ``n + attention_cost * n**2``.
Segments are assigned greedily, longest first, to the lowest-cost sequence with enough free capacity. Documents
are hash-partitioned into shards of a few thousand, which are representative samples of the corpus and are packed
independently.
"""

import heapq
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import lengths_to_offsets, to_byte_buffers, to_lists
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.corpus import Corpus, release_memory, split_text_batches

_PACKED_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids array<int>"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs tokenized documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``attention_cost`` is the cost of a token pair relative to the cost of a single token. The default assumes
    causal attention with a hidden size of 1,024. Each shard holds about ``shard_bytes`` of text and needs less
    than one sequence's worth of padding.
    """

    tokenizer_path: str
    end_id: int
    capacity: int = 2048
    attention_cost: float = 1 / (12 * 1024)
    shard_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.attention_cost < 0:
            raise ValueError(
                "the capacity must be positive and the attention cost not negative"
            )

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Return one row per document segment, with its source and target positions, ``cost`` and token ``ids``.

        ``start`` is the segment's token offset in the document and ``offset`` its token offset in the sequence.
        ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. Sequence ids are unique but not
        contiguous. A null or empty text yields only ``end_id``. Ties are broken by lowest id, so the result does
        not depend on partitioning. Other columns are ignored. See ``Corpus`` for null and duplicate id handling.
        """
        tokenizer_json = Path(self.tokenizer_path).read_text(encoding="utf-8")
        ByteBpe.check(tokenizer_json)
        id_type = ByteBpe(tokenizer_json).id_type

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = None
            for batch in split_text_batches(batches):
                tokenizer = tokenizer or ByteBpe(tokenizer_json)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"])}
                )

        def pack(shard: pa.Table) -> pa.Table:
            release_memory()
            shard = shard.sort_by("doc_id")
            data, offsets = to_byte_buffers(shard["ids"])
            offsets //= id_type.itemsize
            token_ids = np.insert(
                data.view(id_type).astype("<i4"), offsets[1:], self.end_id
            )
            return self._pack_shard(
                shard["shard"][0].as_py(),
                shard["doc_id"].to_numpy(),
                token_ids,
                np.diff(offsets) + 1,
            )

        corpus = Corpus.of(documents)
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(corpus.shares(self.shard_bytes)))
        encoded = corpus.texts.mapInArrow(encode, "doc_id long, ids binary")
        return (
            encoded.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(pack, _PACKED_SEGMENT_SCHEMA)
        )

    def sequences(self, segments: DataFrame, pad_id: int) -> DataFrame:
        """Assemble segments into one row per sequence: ``sequence_id``, ``ids``, segment ``lengths`` and total ``cost``.

        A sequence is padded to ``capacity`` unless its length is already a power of two.
        """
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "length", "ids"))
        )
        aggregated = segments.groupBy("sequence_id").agg(
            sorted_segments.alias("pieces"),
            F.sum("length").alias("used"),
            F.sum("cost").alias("cost"),
        )
        pad_length = (
            F.when(F.bit_count("used") == 1, 0)
            .otherwise(self.capacity - F.col("used"))
            .cast("int")
        )
        token_ids = F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        )
        return aggregated.select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
            "cost",
        )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + self.attention_cost * length**2

    def assign(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(doc_index, start, length, sequence, offset)`` per segment, using the minimum number of sequences.

        A document is split only if its remaining tokens fit in no sequence; it then fills the one with most free space.
        """
        n_sequences = -(-sum(lengths) // self.capacity)
        free_space = [self.capacity] * n_sequences
        pending = sorted(
            (-length, doc_index, 0) for doc_index, length in enumerate(lengths)
        )
        cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
        # Max-heap by free space. Sequences are deferred here until the segments are short enough to fit.
        deferred_heap: list[tuple[int, float, int]] = []
        while pending:
            _, doc_index, start = heapq.heappop(pending)
            remaining = lengths[doc_index] - start
            while deferred_heap and (
                -deferred_heap[0][0] >= remaining or not cost_heap
            ):
                heapq.heappush(cost_heap, heapq.heappop(deferred_heap)[1:])
            cost, sequence = heapq.heappop(cost_heap)
            length = min(remaining, free_space[sequence])
            yield doc_index, start, length, sequence, self.capacity - free_space[
                sequence
            ]
            free_space[sequence] -= length
            heapq.heappush(
                deferred_heap,
                (-free_space[sequence], cost + self.cost(length), sequence),
            )
            if length < remaining:
                heapq.heappush(pending, (length - remaining, doc_index, start + length))

    def _pack_shard(
        self,
        shard_id: int,
        doc_ids: np.ndarray,
        token_ids: np.ndarray,
        doc_tokens: np.ndarray,
    ) -> pa.Table:
        doc_indices, starts, lengths, sequences, offsets = np.array(
            list(self.assign(doc_tokens.tolist()))
        ).T
        flat_starts = lengths_to_offsets(doc_tokens)[doc_indices] + starts
        segments = [
            token_ids[start : start + length]
            for start, length in zip(flat_starts.tolist(), lengths.tolist())
        ]
        return pa.table(
            {
                "doc_id": doc_ids[doc_indices],
                "start": starts,
                "length": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, segments), pa.int64()),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (shard_id << 32) + sequences,
                "offset": offsets,
                "cost": self.cost(lengths.astype(float)),
                "ids": to_lists(np.concatenate(segments), lengths_to_offsets(lengths)),
            }
        )
