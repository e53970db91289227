"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written before the
next one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import packing, quality_model, quality_rules, shingle_join, surrogates
from tidewater.llm.queries import SURROGATE_KEY, read, tokenizer_file
from tidewater.session import configure, work_dir


def reject_odd_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and statistically odd texts."""
    return quality_rules.keep_good(docs)


def reject_poor_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that a model of trusted text finds unlikely for their language."""
    return quality_model.keep_fluent(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.keep_one_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return surrogates.with_surrogates(docs, SURROGATE_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 4,096 tokens with all sources in proportion."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality_rules", reject_odd_texts),
    ("quality_model", reject_poor_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    root = work_dir(configure(spark), "pipeline")
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
