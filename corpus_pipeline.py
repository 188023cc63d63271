"""Turn a table of raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept: documents of poor quality
go, one document of each group of near copies stays, repeated passages are cut out, documents
that hold benchmark items go, and the rest is packed. Each stage's result is written as a
table, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, packing, quality_rules, repeated_passages, similarity_join
from ledgerline.llm.tables import keep_layout, numbered, written
from ledgerline.llm.word_encoder import tokenizer_path
from ledgerline.sources.tables import read_table

END_OF_TEXT = 2


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, each judged by itself, also without an id of its own.

    An empty table stays empty; a null text has no words and goes.
    """
    rows, row = numbered(docs)
    rejected = written(quality_rules.judge_documents(rows, doc_id=row).where("not kept").select(F.col("doc_id").alias(row)), "rejected")
    return rows.join(rejected, row, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    Rows are told apart by their place in the stored table, as ids can be null or repeated.
    Null and empty texts are copies of nothing, so all of them stay.
    """
    rows, row = numbered(docs)
    groups = similarity_join.similar_documents(rows, doc_id=row).select(row, "component_id")
    named = rows.select(row, F.col("doc_id").alias("id"))
    groups = written(groups.join(named, row), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", row)).alias("first"))
    copies = written(groups.select(row).join(first.select(f"first.{row}"), row, "left_anti"), "dropped-copies")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every row stays, with a null text as null."""
    keep_layout(spark)
    left = repeated_passages.drop_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that hold an item of the benchmark; others stay, also where they share an id with one that goes."""
    rows, row = numbered(docs)
    leaked = decontamination.leaked_items(rows, read_table(spark, data_dir, "benchmark"), doc_id=row)
    leaked = written(leaked.select(F.col("doc_id").alias(row)), "leaked")
    return rows.join(leaked, row, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences, one row a piece with its token ids; a null text has its end id alone."""
    return packing.pack_documents(docs, Path(tokenizer_path("word_bpe_49k.json")).read_text(), END_OF_TEXT)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
