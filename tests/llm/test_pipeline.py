"""End-to-end tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.queries import BYTE_TOKENIZER_FILE, read_table, tokenizer_path
from shoptrail.storage import materialize
from tests.llm.samples import apply_random_edits, generate_text, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, labels):
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    add_conflicting_columns(
        spark.createDataFrame(document_rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    clean = dict(
        enumerate(
            [
                *(generate_text(rng, 150) for _ in range(200)),
                None,
                "",
                generate_text(rng, 100_000),
            ]
        )
    )
    toxic = {
        1000 + i: f"{generate_text(rng, 30)} idiot {generate_text(rng, 9)} stupid"
        for i in range(40)
    }
    obfuscated = {
        1100: f"{generate_text(rng, 30)} 1d10t {generate_text(rng, 9)} s t u p i d"
    }
    duplicates = {2000: clean[0], 2001: apply_random_edits(rng, clean[1], 1)}
    overlapping = {
        3000: f"{generate_text(rng, 80)}({passage})",
        3001: f"{generate_text(rng, 80)}[{passage}]",
    }
    rows = [
        *(clean | toxic | obfuscated | duplicates | overlapping).items(),
        (5, clean[5]),
        (None, "nameless"),
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic],
    )

    input_df = docs_df = read_table(spark, tmp_path, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in docs_df.collect()
        )
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    overlap_removed = overlapping | {3001: overlapping[3001].replace(passage, "")}
    assert stage_outputs == [
        clean | duplicates | overlapping | {None: "nameless"},
        clean | overlapping,
        clean | overlap_removed,
    ]

    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER_FILE))
    assert ids_by_doc == {
        doc_id: tokenizer.encode(text or "").ids + [1]
        for doc_id, text in stage_outputs[-1].items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    assert [
        piece.ids for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [[1]] * len(rows)
