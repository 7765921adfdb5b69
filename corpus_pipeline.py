"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT

Each stage takes the session, the previous stage's output, and the directory containing ``documents.parquet``
and ``labels.parquet``. Null and empty texts pass through every stage; extra columns pass through all but the last.
From the second stage on, ``doc_id`` is unique and non-null.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import store
from shoptrail.llm.jaccard import JaccardJoin
from shoptrail.llm.queries import pack, read_table, fit_toxicity_model
from shoptrail.llm.repeats import DuplicateSubstringRemover
from shoptrail.session import build_session
from shoptrail.storage import temporary_results


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents that score 0.7 or higher."""
    return fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return JaccardJoin().drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and update ``n_chars``."""
    deduped_df = DuplicateSubstringRemover().cut_text(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(
            F.length("text").cast(deduped_df.schema["n_chars"].dataType), "n_chars"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_results(spark) as result_path:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = store(
                stage(spark, docs, sf_dir),
                result_path if stage_number == len(STAGES) else None,
            )
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus_pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
