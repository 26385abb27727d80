"""Declared schemas of the input tables.

Reading with an explicit schema avoids schema inference over many files and
fails fast when an upstream producer changes a type.  Columns a report never
touches are still declared so that a full load keeps them; Catalyst prunes
them from every scan that does not need them.
"""

from pyspark.sql import types as T

FLATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("type_id", T.IntegerType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("ceiling_height", T.DoubleType()),
        T.StructField("floors_total", T.IntegerType()),
        T.StructField("living_area", T.DoubleType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("is_apartment", T.BooleanType()),
        T.StructField("open_plan", T.BooleanType()),
        T.StructField("kitchen_area", T.DoubleType()),
        T.StructField("balcony", T.IntegerType()),
        T.StructField("airports_nearest", T.DoubleType()),
        T.StructField("parks_around3000", T.IntegerType()),
    ]
)

ADVERTISEMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_day_exposition", T.DateType()),
        T.StructField("days_exposition", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)

SETTLEMENTS = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)

SETTLEMENT_KINDS = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("payer", T.IntegerType()),
        T.StructField("race_id", T.IntegerType()),
        T.StructField("tech_type", T.StringType()),
    ]
)

RACES = T.StructType(
    [
        T.StructField("race_id", T.IntegerType()),
        T.StructField("race", T.StringType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("item_code", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

GAME_ITEMS = T.StructType(
    [
        T.StructField("item_code", T.LongType()),
        T.StructField("game_items", T.StringType()),
    ]
)

PRICE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("old_price", T.DoubleType()),
        T.StructField("new_price", T.DoubleType()),
    ]
)

SCHEMAS = {
    "flats": FLATS,
    "advertisement": ADVERTISEMENT,
    "price_changes": PRICE_CHANGES,
    "settlements": SETTLEMENTS,
    "settlement_kinds": SETTLEMENT_KINDS,
    "players": PLAYERS,
    "races": RACES,
    "purchases": PURCHASES,
    "game_items": GAME_ITEMS,
}
