"""Readers for the two data domains.

A table called ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder
of part files).  Readers always apply the declared schema from
:mod:`marketlens.sources.schemas`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class ListingTables:
    """The property-listing domain: flats, their listings and two dimensions."""

    flats: DataFrame
    advertisement: DataFrame
    settlements: DataFrame
    settlement_kinds: DataFrame


@dataclass(frozen=True)
class PurchaseTables:
    """The in-game purchase domain: players, races, the purchase log and items."""

    players: DataFrame
    races: DataFrame
    purchases: DataFrame
    game_items: DataFrame


def load_listing_tables(spark: SparkSession, root: str) -> ListingTables:
    return ListingTables(
        flats=read_table(spark, root, "flats"),
        advertisement=read_table(spark, root, "advertisement"),
        settlements=read_table(spark, root, "settlements"),
        settlement_kinds=read_table(spark, root, "settlement_kinds"),
    )


def load_purchase_tables(spark: SparkSession, root: str) -> PurchaseTables:
    return PurchaseTables(
        players=read_table(spark, root, "players"),
        races=read_table(spark, root, "races"),
        purchases=read_table(spark, root, "purchases"),
        game_items=read_table(spark, root, "game_items"),
    )
