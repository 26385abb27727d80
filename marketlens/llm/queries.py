"""Corpus jobs over a folder of tables: each applies one operator to all rows of its table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashed_search import nearest_by_codes
from marketlens.llm.mixing import mix_sources, word_count
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.packing import pack_pieces
from marketlens.llm.personal_data import replace_personal_data
from marketlens.llm.pivot_search import highest_products
from marketlens.llm.quality import held_out, learn_quality, score_quality
from marketlens.llm.repeated_text import remove_repeats
from marketlens.llm.sharding import interleave_into_shards
from marketlens.llm.tokens import token_pieces
from marketlens.llm.toxicity import held_out as held_out_toxicity
from marketlens.llm.toxicity import learn_toxicity, score_toxicity
from marketlens.llm.whitening import whiten
from marketlens.operators.checkpoints import TEXT_BYTES, materialize
from marketlens.sources.tables import table_path

SHARDS = 24
SEQUENCE_LENGTH = 4096
#: Closes each document in a sequence.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Session setting with the key that surrogates follow from.
SECRET_SETTING = "spark.marketlens.surrogates.secret"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def surrogate_secret(spark: SparkSession) -> str:
    """The key that the session names, or else a new one, which nobody can try values against."""
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, from 0 to 1, learned from good and unlabelled texts."""
    docs = _table(spark, tables, "documents")
    model = learn_quality(docs, _table(spark, tables, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def mixture_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and place, each shard holding the sources in proportion."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave_into_shards(rows, SHARDS, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(_table(spark, tables, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken from every document for a mix as large as the corpus, sources weighing 5, 2, 1 in turn."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(materialize(docs), SOURCE_WEIGHTS, MOST_REPEATS)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    pieces = token_pieces(
        _table(spark, tables, "documents"), tokenizer_path(), END_ID, SEQUENCE_LENGTH, with_ids=False
    )
    return pack_pieces(materialize(pieces, TEXT_BYTES), SEQUENCE_LENGTH)


def surrogate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with personal data replaced by made-up values of the same form."""
    return replace_personal_data(_table(spark, tables, "documents"), surrogate_secret(spark))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner products that codes find."""
    return nearest_by_codes(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def highest_vector_products(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest products in 64ths, exactly."""
    return highest_products(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, 20, 64)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that earlier ones have."""
    return remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic, from 0 to 1; from 0.3 on it is taken for toxic."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, _table(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out_toxicity().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's place along the 16 widest components, in standard deviations."""
    return whiten(_table(spark, tables, "embeddings"))
