"""Queries that run the operators with production parameters over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding, label). Tokenizers are loaded from the ``TOKENIZER_DIR`` directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import text_or_empty
from shoptrail.llm.embeddings import EmbeddingJoin
from shoptrail.llm.html_text import with_visible_text
from shoptrail.llm.jaccard import JaccardJoin
from shoptrail.llm.packing import SequencePacker
from shoptrail.llm.repeats import DuplicateSubstringRemover
from shoptrail.llm.segmentation import PieceCodec
from shoptrail.llm.token_counts import TokenCounter
from shoptrail.llm.toxicity import ToxicityModel

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return JaccardJoin().components(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing every 50-byte substring that occurs in an earlier document."""
    deduplicated = DuplicateSubstringRemover().cut_bytes(
        read_table(spark, folder, "documents")
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return SequencePacker(
        tokenizer_path(BYTE_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).pieces(documents)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack(read_table(spark, folder, "documents")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return with_visible_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Match and cluster vectors that have the same label and a cosine similarity of at least 0.98."""
    return EmbeddingJoin().components(read_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how much of it fits within a 4,096-token limit."""
    token_counts = TokenCounter(tokenizer_path(PIECE_MODEL_FILE)).with_counts(
        read_table(spark, folder, "documents")
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return token_counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "fit_chars",
        "fit_tokens",
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct segmentations of each document, with their token ids and scores."""
    samples = PieceCodec(tokenizer_path(PIECE_MODEL_FILE)).sample(
        read_table(spark, folder, "documents")
    )
    return samples.withColumn("n_tokens", F.size("ids").cast("long"))


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return ToxicityModel.fit(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.7."""
    documents = read_table(spark, folder, "documents")
    scored = fit_toxicity_model(
        documents, read_table(spark, folder, "labels")
    ).with_scores(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
