"""Clean a document collection in stages, each working on what the one before kept.

Toxic documents go, one document of each group of near copies stays, documents that
contain benchmark items go, personal data is masked, and the rest is encoded to tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.bpe import encode_texts, read_vocabulary
from campusflow.llm.decontamination import find_contamination
from campusflow.llm.jaccard import group_similar
from campusflow.llm.pii import learn_spans, mask_personal_data
from campusflow.llm.texts import free_name, stored
from campusflow.llm.toxicity import learn_toxicity, score_toxicity
from campusflow.session import fresh_dir, remove_dir, temporary_tables
from campusflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under 0.5, by a classifier trained on the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    into = free_name(docs, "_toxicity")
    scored = score_toxicity(docs, learn_toxicity(documents, labels), into=into)
    return scored.where(F.col(into) < 0.5).drop(into)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their five-word shingles: the smallest id.

    Texts without words are in no group and all stay.  Equal rows count as copies, but
    different texts with one id, or with none, are judged apart.
    """
    groups = group_similar(docs)
    first = F.struct("doc_id", "text_hash")
    kept = groups.where("n_shingles > 0").groupBy("group").agg(F.min(first).alias("first")).select("first.*")
    mark = free_name(docs, "_hash")
    marked = docs.withColumn(mark, F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(kept["doc_id"]) & (marked[mark] == kept["text_hash"])
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    firsts = marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", mark])
    return firsts.where(~wordless).union(marked.where(wordless)).drop(mark)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.  Other texts with the id of one that does are kept."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id", "text_hash").distinct()
    tainted = stored(found, "tainted")
    same = docs["doc_id"].eqNullSafe(tainted["doc_id"]) & (F.xxhash64(docs["text"]) == tainted["text_hash"])
    return docs.join(tainted, same, "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return mask_personal_data(docs, learn_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, by the multilingual vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(docs, vocabulary)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", mask_private),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored as Parquet.

    A stage's own tables, and the result of the stage before it, are removed once its result
    is stored.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_dir(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
