"""Test that each pipeline stage is applied and clean documents are unchanged. All test data is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pairsignal.sources.parquet import write_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed_without_gaps, tokenizer_file


def write_input_tables(spark, folder, rows, labels, items) -> str:
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    write_table(
        with_conflicting_columns(
            docs.withColumn("n_chars", F.length("text").cast("long"))
        ),
        f"{folder}/documents.parquet",
    )
    write_table(
        spark.createDataFrame(labels, "doc_id long, quality int"),
        f"{folder}/labels.parquet",
    )
    write_table(
        spark.createDataFrame(items, "item_id long, text string"),
        f"{folder}/benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 30)
    pii_text = generate_text(rng, 80) + " Write to ada@post.example today."
    clean = {
        doc_id: generate_text(rng, rng.randrange(60, 400)) for doc_id in range(100)
    } | {None: generate_text(rng, 90)}
    clean[100] = generate_text(rng, 40_000)
    low_quality = {
        doc_id: " | ".join(generate_text(rng, 90).split()) for doc_id in range(200, 240)
    } | {240: None, 241: ""}
    duplicates = {300: clean[0], 301: clean[1].replace(" ", "  ", 3)}
    contaminated = {400: f"{generate_text(rng, 70)} {item}"}
    rows = [
        *(clean | low_quality | duplicates | contaminated | {500: pii_text}).items(),
        (2, clean[2]),
    ]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(20, 101), *range(210, 242)]
    ]
    folder = write_input_tables(spark, tmp_path, rows, labels, [(0, item)])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, expected_ids = docs.schema, {doc_id for doc_id, _ in rows}
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, contaminated, {}]
    ):
        docs, expected_ids = (
            write_table(stage(spark, docs, folder), f"{folder}/{name}"),
            expected_ids - dropped.keys(),
        )
        assert (
            docs.schema == schema
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    assert_conflicting_columns_preserved(docs)
    assert docs.filter("n_chars <> length(text)").isEmpty()

    chunks = corpus_pipeline.run(spark, folder).orderBy("piece").collect()
    assert_packed_without_gaps(chunks, 1024)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = {
        doc_id: b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        for doc_id in expected_ids
    }
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_ids.items()
    }
    assert texts == clean | {500: pii_text.replace("ada@post.example", "[EMAIL]")}


@pytest.mark.parametrize(
    "rows, n_pieces",
    [([], 0), ([(None, None), (1, ""), (1, "")], 1)],
    ids=["empty", "no text"],
)
def test_pipeline_handles_tables_without_text(spark, tmp_path, rows, n_pieces):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, rows, [], [])
        ).count()
        == n_pieces
    )
