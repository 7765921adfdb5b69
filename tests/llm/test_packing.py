import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.packing import SequencePacker
from shoptrail.llm.queries import BYTE_TOKENIZER_FILE, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

PATH = tokenizer_path(BYTE_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = ByteBpe(Path(PATH).read_text(encoding="utf-8"))
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003'.1aéß日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    actual = [
        np.frombuffer(ids, ENCODER.id_type).tolist()
        for ids in ENCODER.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        SequencePacker(tokenizer_path("word_bpe_49k.json"), 1).pieces(
            documents(spark, ["text"])
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 150), min_size=1, max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    packer = SequencePacker(PATH, 1, capacity=64, attention_cost=0.25)
    n_sequences = -(-sum(lengths) // 64)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for document, start, length, sequence, offset in packer.assign(lengths):
        assert (remaining[document], start, offset) == (
            max(remaining),
            lengths[document] - remaining[document],
            used[sequence],
        )
        candidate_costs = [
            cost
            for cost, n_tokens in zip(costs, used)
            if n_tokens + remaining[document] <= 64
        ]
        if candidate_costs:
            assert (length, costs[sequence]) == (
                remaining[document],
                min(candidate_costs),
            )
        else:
            assert length == 64 - min(used)
        remaining[document] -= length
        used[sequence] += length
        costs[sequence] += packer.cost(length)
    assert not any(remaining) and max(used) <= 64


def test_pieces_cover_every_token_once_and_fill_sequences(spark):
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randint(1, 120)) for _ in range(300)]
        + ["same"] * 150
        + [generate_text(rng, 50_000)]
    )
    packer = SequencePacker(PATH, end_id=1, capacity=200, shard_bytes=100_000)
    pieces = packer.pieces(add_conflicting_columns(documents(spark, texts))).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece.ids)
        )
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {
        doc_id: REFERENCE_TOKENIZER.encode(text or "").ids + [1]
        for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 200
    assert sum(sequence_lengths.values()) > 0.99 * 200 * len(sequence_lengths)
    assert sorted(
        packer.pieces(documents(spark, texts).repartition(3)).collect()
    ) == sorted(pieces)


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padding):
    packer = SequencePacker(PATH, end_id=1, capacity=16)
    text = " the" * words
    df = create_documents_df(spark, [(1, text), (1, text), (None, "nameless")])
    (sequence,) = packer.sequences(packer.pieces(df), pad_id=0).collect()
    assert (sequence.ids, sequence.lengths) == (
        REFERENCE_TOKENIZER.encode(text).ids + [1] + [0] * padding,
        [words + 1],
    )


def test_handles_empty_input(spark):
    assert SequencePacker(PATH, 1).pieces(documents(spark, [])).collect() == []
