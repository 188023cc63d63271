"""Each operator applied to a whole table of a data folder, with production parameters.

Where an operator returns texts, spans or token ids, these queries return digests of
them, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe_codec, collocations, decontamination, language_id, packing, quality_rules, repeated_passages,
    similarity_join, token_counts, token_store, vector_codes,
)
from ledgerline.llm.word_encoder import tokenizer_path
from ledgerline.sources.tables import read_table, run_folder

PACKED_END = 2
STORED_END = 1


def _definition(name: str) -> str:
    return Path(tokenizer_path(name)).read_text()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _definition("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed rules and its distance from usual documents let it pass."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages found elsewhere, and a digest of the rest."""
    return repeated_passages.repeated_words(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with some words replaced."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of the near copies that links lead to."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row a piece with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, _definition("word_bpe_49k.json"), PACKED_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token store and read back, with a checksum of each one's ids."""
    path = run_folder(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path, _definition("word_bpe_49k.json"), STORED_END)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _fold(folds: int, chosen: int) -> Column:
    """Whether a document falls into one of several folds by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == chosen


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from what the network learns."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(3, 1))
    return language_id.identify_languages(docs, "held_out")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    coded = vector_codes.error_by_label(vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings")))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    definition = _definition("byte_bpe_50k.json")
    encoded = bpe_codec.encode_texts(read_table(spark, data_dir, "documents"), definition)
    decoded = bpe_codec.decode_texts(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), definition)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))
