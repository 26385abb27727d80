"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables.  It returns documents again, except the
last, which returns the places of their tokens in training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.mixing import mix_sources, repeat_taken, word_count
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.packing import pack_pieces
from marketlens.llm.personal_data import replace_personal_data
from marketlens.llm.quality import learn_quality, score_quality
from marketlens.llm.tokens import token_pieces
from marketlens.operators.checkpoints import TEXT_BYTES, ensure_checkpoint_dir, free_shuffles, materialize
from marketlens.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad rather than good."""
    model = learn_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).where("score >= 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    replaced = replace_personal_data(docs, queries.surrogate_secret(spark))
    length = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", length).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words; documents taken more than once are repeated."""
    mixed = repeat_taken(
        mix_sources(docs.withColumn("size", word_count("text")), queries.SOURCE_WEIGHTS, queries.MOST_REPEATS)
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in as few training sequences as possible."""
    pieces = token_pieces(
        docs, queries.tokenizer_path(), queries.END_ID, queries.SEQUENCE_LENGTH, with_ids=False
    )
    return pack_pieces(materialize(pieces, TEXT_BYTES), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        free_shuffles(spark)
        docs = spark.read.parquet(path)
    return docs
