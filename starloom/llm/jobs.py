"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (decontamination, filter_audit, lattice_lm, mixing, ngram_join, packed_ids, quality,
                          repeated_spans, token_alignment, token_counts, topk, toxicity)
from starloom.llm.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"  # the vocabulary of byte_bpe_50k.json
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int) -> Column:
    """One part in ``parts`` of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return repeated_spans.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs, labels.where(~held_out(4)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_components(read_table(spark, folder, "documents"), words=4, percent=85)


def score_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    model = lattice_lm.learn_words(docs.where(~held_out(7)), tokenizer_file(PIECE_VOCABULARY))
    return lattice_lm.score_texts(docs, model).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items and their containment."""
    return decontamination.find_contained(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def index_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to packed files and index them from there."""
    return packed_ids.index_token_ids(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document reads like those labelled good, with the figures its rules use."""
    docs = read_table(spark, folder, "documents")
    ratios = quality.learn_ratios(docs, read_table(spark, folder, "labels").where("quality = 1"))
    return quality.judge_quality(docs, ratios)


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS),
                                        tokenizer_file(PIECE_VOCABULARY))
