"""Validate queries on the stored tables against reference SQL, brute force, tokenizer libraries and held-out labels."""

import hashlib
import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.__main__ import main
from shoptrail.queries.sql import load_sql
from tests.expected import to_arrow, assert_same_rows, connect_to_logs
from tests.llm.test_repeats import brute_force_repeats
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(stored_logs):
    table = pq.read_table(f"{stored_logs}/documents.parquet").sort_by("doc_id")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.near_duplicate_vectors]
)
def test_query_matches_reference_sql(spark, stored_logs, query):
    assert_same_rows(
        connect_to_logs(stored_logs),
        to_arrow(query(spark, stored_logs)),
        load_sql(query),
    )


def test_repeated_passages_match_brute_force(spark, stored_logs, texts):
    assert collect_sorted_tuples(queries.repeated_passages(spark, stored_logs)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (_, n_bytes, spans, kept_bytes) in zip(
            texts, brute_force_repeats(texts.values())
        )
    ]


def test_token_counts_match_sentencepiece(spark, stored_logs, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    counts = map(len, tokenizer.encode(list(texts.values())))
    actual = collect_sorted_tuples(
        queries.document_token_counts(spark, stored_logs),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == [
        (doc_id, len(text.encode()), n, n > 4096)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]


def test_sampled_segmentations_decode_to_original_text(spark, stored_logs, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    samples = queries.sampled_segmentations(spark, stored_logs).toArrow()
    assert tokenizer.decode(samples["ids"].to_pylist()) == [
        texts[doc_id] for doc_id in samples["doc_id"].to_pylist()
    ]
    assert set(samples["doc_id"].to_pylist()) == texts.keys()


def test_packed_pieces_use_minimum_number_of_sequences(spark, stored_logs, texts):
    encoded = Tokenizer.from_file(
        queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    ).encode_batch(list(texts.values()))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, stored_logs).collect():
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(encoding.ids) + 1 for doc_id, encoding in zip(texts, encoded)
    }
    assert (len(sequence_lengths), max(sequence_lengths.values())) == (
        -(-doc_lengths.total() // 2048),
        2048,
    )


def test_page_texts_cli_extracts_all_body_words(spark, stored_logs, tmp_path):
    main(["page_texts", stored_logs, str(tmp_path / "texts")])
    actual = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "texts")), "page_id", "text"
        )
    )
    for page in pq.read_table(f"{stored_logs}/pages.parquet").to_pylist():
        body = re.sub(
            r"(?s)<head>.*?</head>|<!--.*?-->", "", page["html"] or ""
        ).replace("<li>", " - ")
        assert (
            actual[page["page_id"]].split()
            == html.unescape(re.sub(r"<[^>]*>", " ", body)).split()
        )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, stored_logs):
    data_dir = stored_logs.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_tuples(
            scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
