"""The operators applied to whole tables with production parameters.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure, table_path, work_dir

from . import (byte_bpe, embedding_links, importance, language_model, packing, page_text, quality_rules,
               shingle_join, surrogates, token_files, toxicity)

#: Secret key of the surrogates.  Without a setting of its own every process draws a new one, so
#: surrogates then agree within its runs only.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(folder, name))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(coded.drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in token files just written, with a checksum."""
    path = work_dir(configure(spark), "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, sources in proportion."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 % or more."""
    return shingle_join.similar_groups(read(spark, folder, "documents"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links with a cosine of 0.9 or more, and their groups."""
    return embedding_links.linked_vectors(read(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.text_quality(read(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and how many there were."""
    path = work_dir(configure(spark), "surrogates")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    surrogates.with_surrogates(docs, key=SURROGATE_KEY).write.parquet(path)
    replaced = spark.read.parquet(path)
    if clash := surrogates.collisions(replaced).first():
        raise ValueError(f"{clash['n_entities']} entities share a surrogate")
    return replaced.select("doc_id", "text", F.coalesce(F.size("entities"), F.lit(0)).cast("long").alias("n_entities"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned without a fixed quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity.toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out)
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, learned without a fixed tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.likelihoods(read(spark, folder, "documents"), held_out)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents drawn to resemble the benchmark, with their weights and ranks."""
    draw = importance.importance_draw(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return draw.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without the templates of its site."""
    texts = page_text.extract_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_templates")
