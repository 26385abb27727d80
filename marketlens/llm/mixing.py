"""Mix sources to target weights, to the word.

Each source's share of the mix follows its weight, up to a highest number of
repeats; what a capped source leaves goes to the others by weight.  Inside a
source, documents stand in a seeded random order.  The budget takes the whole
source as often as it fits, then the order's first words up to the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.running import hash_key, hash_slice, with_total_before

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: str):
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(source_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return source_sizes.withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights)))))


def source_targets(weighted: DataFrame, max_repeats: int, share: float = 1.0) -> DataFrame:
    """Add ``target``: the words that the mix takes from each source.

    ``weighted`` has one row per source: source, source_size, weight.  The mix
    takes ``share`` of all words, at most ``max_repeats`` times all of them.
    In order of the level (words per unit of weight) at which sources reach
    their caps, those below the common level get their cap, the others their
    weight's part of what is left.
    """
    if not 0 <= share <= max_repeats:
        raise ValueError("the share must lie between 0 and max_repeats")
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_first())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    capped = (
        weighted.withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_level", F.col("_cap") / F.col("weight"))
        .withColumn(
            "_left",
            F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
        )
        .withColumn(
            "_weights",
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        )
        .withColumn("_offer", F.col("_left") / F.col("_weights"))
        .withColumn("_full", F.col("_level") <= F.col("_offer"))
    )
    # The first source that is not full sees the level that all such sources share;
    # later ones see less, as too much was set aside for those before them.
    level = F.max(F.when(~F.col("_full"), F.col("_offer")))
    return capped.withColumn("_common", level.over(everything)).select(
        "source", "source_size", "weight",
        F.when(F.col("_full"), F.col("_cap"))
        .otherwise(F.least(F.col("_cap"), F.col("_common") * F.col("weight"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int = 29
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with a ``size`` column.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: between the whole repeats of its source and one more.  Null is a
    source of its own.  Empty documents take nothing, and an empty input gives
    an empty result.  ``docs`` is read three times.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, weights), max_repeats).select(
        F.col("source").alias("_of"), "source_size", "target"
    )
    keyed = docs.withColumn("_key", hash_key(seed, "doc_id"))
    ordered = with_total_before(
        keyed, "source", hash_slice(F.col("_key")), ["_key", "doc_id", "size"], F.col("size"), "_before"
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("_budget div source_size")).otherwise(F.lit(0))
    rest = F.col("_budget") - F.col("_whole") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (
        ordered.join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("_budget", budget)
        .withColumn("_whole", whole)
        .select(
            *docs.columns, "source_size", "target",
            (F.col("_whole") * F.col("size") + part).alias("taken"),
        )
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was taken.

    A document that the budget cuts contributes one copy that ends with its
    last taken word.
    """
    copies = F.expr("CASE WHEN size > 0 THEN CAST(ceil(taken / size) AS INT) ELSE 0 END")
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    # Splitting before each stretch of white space keeps the white space with the next word.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(words < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    numbered = mixed.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    return numbered.withColumn("text", F.coalesce(cut, F.col("text"))).drop("_copy")
