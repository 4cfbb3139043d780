"""From raw documents to token ids: the stages of the training corpus, each on what the one before kept.

``run`` writes every stage's result as Parquet to the session's shared work folder and reads it
back for the next one, so a failure costs one stage at most. Every stage takes
(spark, docs, folder); the folder holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, mixing, ngram_join, packed_ids, toxicity
from starloom.llm.jobs import TOXIC_SCORE, WORD_TOKENIZER, held_out, tokenizer_file
from starloom.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read as toxic, by a model learned from the labelled ones."""
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out(4)))
    return toxicity.drop_toxic(docs, model, TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return ngram_join.keep_one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token id files of the mix, with the place of each document in them."""
    return packed_ids.index_token_ids(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace('_', '-')}")
    return docs
