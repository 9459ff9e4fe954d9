"""The clean-up of a document collection: what each stage keeps, and odd rows in every stage.

All texts are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import bpe, decontamination, jaccard
from campusflow.sources.tables import read_table

WORDS = "stone river window garden paper winter carpet bridge candle market".split()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_clean_documents_and_their_text(spark, folder):
    documents = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "token_ids", "n_tokens"]
    kept = result.count()
    assert 0 < kept < documents.count()
    assert decontamination.find_contamination(result, read_table(spark, folder, "benchmark")).count() == 0
    # Masking may bring two texts closer, so copies are looked for among the original texts.
    originals = documents.join(result.select("doc_id"), "doc_id", "left_semi")
    groups = jaccard.group_similar(originals).where("n_shingles > 0")
    assert groups.select("component_id").distinct().count() == groups.count()
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_ids(result, vocabulary)
    assert decoded.where(F.decode("decoded", "UTF-8") == F.coalesce("text", F.lit(""))).count() == kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_rows_pass_every_stage(spark, folder, name, stage):
    """Null ids and texts, a repeated row, a long text and columns named like intermediate ones."""
    plain, long = " ".join(WORDS), " ".join(f"{WORDS[i % 10]}{i}" for i in range(40_000))
    rows = [(1, plain, 1), (1, plain, 1), (2, None, 2), (3, "", None), (None, long, 3), (None, None, 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, size int").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.length("text").cast("long")}
    )
    found = stage(spark, documents, folder)
    texts = sorted((r.doc_id or 0, r.text or "", r["size"] or 0) for r in found.select("doc_id", "text", "size").collect())
    expected = sorted((a or 0, b or "", c or 0) for a, b, c in rows)
    if name == "near copies":
        expected.remove((1, plain, 1))
    assert texts == expected
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_unrelated_texts_with_one_id_or_none_all_stay(spark, folder):
    item = read_table(spark, folder, "benchmark").where("length(text) > 40").first().text
    texts = [" ".join(f"{word}{i}" for word in WORDS) for i in range(4)]
    rows = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[3]), (5, item), (None, f"{item} {item}")]
    documents = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, _hash string")
    unlike = corpus_pipeline.drop_near_copies(spark, documents, folder)
    clean = corpus_pipeline.drop_benchmark_copies(spark, unlike, folder)
    assert sorted(tuple(r) for r in clean.select("text", "_hash").collect()) == sorted((text, "kept") for text in texts)
