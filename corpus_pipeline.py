"""Turn a folder of raw documents into token ids ready for training.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER holds the Parquet tables documents, labels and benchmark. Each stage works on what the one
before it kept, written to the cluster's shared folder (`spark.checkpoint.dir`) in between, so that
a lost executor never sends the job back to the start.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import encoded
from tarmac.llm.contamination import contained_items
from tarmac.llm.lines import drop_repeated_lines
from tarmac.llm.near import near_duplicates
from tarmac.llm.quality import GOOD_SCORE, fitted, scored
from tarmac.llm.tables import read, saved

#: A benchmark item of fewer words, such as a single answer, doesn't show that a document was taken from the benchmark.
TELLING_WORDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    model = fitted(docs, read(spark, sf_dir, "labels"))
    return scored(docs, model, score="quality score").where(F.col("quality score") >= GOOD_SCORE).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; `n_chars` follows the text."""
    kept = drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id, and all others.

    Of rows with equal ids one stays. Documents without an id can't be named as copies, so they stay.
    """
    columns, twice = docs.columns, docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if not twice.isEmpty():
        again = docs.join(twice, "doc_id").select(columns).dropDuplicates(["doc_id"])
        docs = saved(docs.join(twice, "doc_id", "left_anti").select(columns).union(again), "once")
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of at least `TELLING_WORDS` words; shorter ones stand in too many."""
    found = contained_items(docs, read(spark, sf_dir, "benchmark")).where(F.col("n_words") >= TELLING_WORDS).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return encoded(docs, tokenizer)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
