"""Player and purchase reports.

Two readings of the purchase log appear, and each report states which it uses:

* *as stored*: every row counts, repeats included (the headline player and
  purchase reports);
* *distinct transactions*: rows sharing a ``transaction_id`` are identical
  copies and count once (:func:`distinct_transactions`).

A *payer* has ``payer = 1``; a *buyer* has a purchase with ``amount > 0``.

Plan shape at scale: the purchase log is the only very large input.  Reports
first reduce it per player (or per item, day, month) with map-side partial
aggregation, and only then join the much smaller player table, so no shuffle
carries raw purchases across a join.  Races (9 rows) and items (210 rows) are
fixed-size dimensions and are broadcast.  A hot item or a heavy player only
makes one partial aggregate bigger; the per-key work after the shuffle is one
row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import event_date, event_time, month_start
from marketlens.functions.numeric import (
    count_where,
    ratio,
    round_half_away,
    round_half_even,
    rounded_share,
)
from marketlens.operators.percentiles import join_on_keys, percentile_columns, percentile_table
from marketlens.operators.checkpoints import materialize
from marketlens.operators.positions import equal_tiers
from marketlens.operators.profiles import (
    active_entities,
    anomaly_counts,
    conversion_funnel,
    describe_measures,
    entity_activity,
    flag_rate,
    mean_event_gap,
    share_and_reach,
    tier_summary,
)
from marketlens.operators.sessions import sessions_of
from marketlens.operators.segments import payer_group

REGULAR_MIN_PURCHASES = 25
FREQUENCY_TIERS = ("low", "moderate", "high")
SPEND_TIERS = ("top", "middle", "bottom")


def positive(c: str = "amount") -> Column:
    return F.col(c) > 0


def distinct_transactions(purchases: DataFrame) -> DataFrame:
    """One row per ``transaction_id``; copies of a transaction are identical.

    Select typed columns first where possible: with text columns Spark sorts
    the log on both sides of the shuffle, without them it hashes.
    """
    return purchases.dropDuplicates(["transaction_id"])


# --------------------------------------------------------------------------
# Player share reports
# --------------------------------------------------------------------------


def payer_share(players: DataFrame) -> DataFrame:
    """Players, payers (null when none) and the mean payer flag."""
    return flag_rate(players, [], "payer").select(
        F.col("population").alias("players"), F.when(F.col("flagged") > 0, F.col("flagged")).alias("payers"),
        F.col("share").alias("payer_share"),
    )


def payer_share_by_race(players: DataFrame, races: DataFrame) -> DataFrame:
    """Players, payers and payer share per race name, races without players kept.

    Players are first reduced to one row per race id, so the join with the
    race table carries at most one row per race.
    """
    per_race = flag_rate(players, ["race_id"], "payer").select(
        "race_id", F.col("population").alias("_players"), F.col("flagged").alias("_payers")
    )
    joined = races.join(per_race, "race_id", "left")
    agg = joined.groupBy("race").agg(
        F.coalesce(F.sum("_players"), F.lit(0)).cast("long").alias("players"),
        F.sum("_payers").cast("long").alias("_payers"),
    )
    payers = F.when(F.col("_payers") > 0, F.col("_payers"))
    return agg.select(
        "race",
        "players",
        payers.alias("payers"),
        rounded_share(payers, "players", 3).alias("payer_share"),
    )


def payer_share_by_device(players: DataFrame) -> DataFrame:
    """Players, payers and payer share per device type as stored."""
    return _known_payer_share(players, ["tech_type"])


def _known_payer_share(players: DataFrame, keys: list[str]) -> DataFrame:
    """Players, payers and the payers' share of players whose flag is known."""
    return flag_rate(players, keys, "payer").select(
        *keys, F.col("population").alias("players"), F.col("flagged").alias("payers"),
        rounded_share("flagged", "known", 3).alias("payer_share"),
    )


def payer_share_by_race_and_device(players: DataFrame, races: DataFrame) -> DataFrame:
    """Payer share per (race name, device type); players of unknown race left out."""
    return _known_payer_share(players.join(races, "race_id", "inner"), ["race", "tech_type"])


# --------------------------------------------------------------------------
# Purchase amount reports (as stored)
# --------------------------------------------------------------------------


def purchase_amount_stats(purchases: DataFrame) -> DataFrame:
    """Count, sum, min, max, mean, interpolated median and stddev of the amount."""
    return describe_measures(purchases, ["amount"]).select(
        F.col("rows").alias("events"), "total", "min", "max", "mean",
        round_half_away("median", 2).alias("median"), round_half_away("stddev", 2).alias("stddev"),
    )


def amount_anomaly_counts(purchases: DataFrame) -> DataFrame:
    """Rows with a zero amount and rows with a missing amount, as two labelled rows."""
    checks = {"zero": F.col("amount") == 0, "null": F.col("amount").isNull()}
    return anomaly_counts(purchases, checks).select("check", F.col("rows").alias("events"))


def zero_amount_share(purchases: DataFrame) -> DataFrame:
    """Zero-amount rows over all rows, nulls included in the denominator."""
    return anomaly_counts(purchases, {"zero": F.col("amount") == 0}).select(F.col("share").alias("zero_share"))


# --------------------------------------------------------------------------
# Per-player reductions
# --------------------------------------------------------------------------


def player_positive_activity(purchases: DataFrame) -> DataFrame:
    """Per player id (purchases as stored): positive rows, distinct positive
    transactions and the positive amount sum."""
    return entity_activity(purchases.where(positive()), "id", "transaction_id", "amount").select(
        "id", F.col("rows").alias("pos_rows"), F.col("transactions").alias("pos_txns"), F.col("amount").alias("pos_amount")
    )


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers, purchases per buyer (truncated) and spend per buyer, by stored payer flag.

    A null flag forms its own 'non-payer' row next to flag 0.
    """
    per_player = player_positive_activity(purchases)
    joined = per_player.join(players.select("id", "payer"), "id", "inner")
    agg = joined.groupBy("payer").agg(
        F.count("*").alias("buyers"),
        F.sum("pos_txns").alias("_txns"),
        F.sum("pos_amount").alias("_spend"),
    )
    return agg.select(
        F.when(F.col("payer") == 1, "payer").otherwise("non-payer").alias("payer_group"),
        F.col("buyers").cast("long"),
        F.expr("_txns div buyers").cast("long").alias("purchases_per_buyer"),
        round_half_even(F.col("_spend") / F.col("buyers"), 0).alias("spend_per_buyer"),
    )


def item_popularity(items: DataFrame, purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Sales, sales share, buyers and player reach per item name, most sold first.

    Purchases with a positive or missing amount count as sales; items never
    bought appear with 0; items bought only at zero or negative amounts are
    absent.
    """
    counted = purchases.where(positive() | F.col("amount").isNull())
    sold = counted.join(items, "item_code").groupBy("game_items").agg(
        F.count("*").alias("sales"),
        F.count_distinct("id").alias("buyers"),
    )
    bought_codes = purchases.select("item_code").distinct()
    never = (
        items.join(bought_codes, "item_code", "left_anti")
        .select("game_items", F.lit(0).cast("long").alias("sales"), F.lit(0).cast("long").alias("buyers"))
    )
    per_name = sold.unionByName(never).groupBy("game_items").agg(
        F.sum("sales").alias("sales"), F.sum("buyers").alias("buyers")
    )
    population = players.agg(F.count_distinct("id").alias("_players"))
    return (
        share_and_reach(per_name, "sales", "buyers", population)
        .select(
            F.col("game_items").alias("item"), "sales", F.col("share").alias("sales_share"), "buyers",
            F.col("reach").alias("buyer_share"),
        )
        .orderBy(F.col("sales").desc(), F.col("item"))
    )


def race_activity(players: DataFrame, races: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players, buyers and paying buyers per race with purchase averages.

    Races without a paying buyer are absent.  Sorted by buyers, descending.
    """
    per_player = player_positive_activity(purchases)
    p = players.select("id", "payer", "race_id").join(per_player, "id", "left")
    is_buyer = F.col("pos_rows") > 0
    stages = {"players": F.lit(True), "buyers": is_buyer, "paying": is_buyer & (F.col("payer") == 1)}
    agg = conversion_funnel(
        p, ["race_id"], stages, F.sum("pos_rows").alias("_purchases"), F.sum("pos_amount").alias("_amount")
    )
    out = agg.where(F.col("paying") > 0).join(races, "race_id", "inner")
    return out.select(
        F.col("race_id").cast("int"),
        "race",
        F.col("players").cast("long"),
        F.col("buyers").cast("long"),
        rounded_share("buyers", "players", 3).alias("buyer_share"),
        rounded_share("paying", "buyers", 3).alias("payer_share_of_buyers"),
        round_half_away(F.col("_purchases") / F.col("buyers"), 0).alias("purchases_per_buyer"),
        round_half_even(F.col("_amount") / F.col("_purchases"), 0).alias("amount_per_purchase"),
        round_half_even(F.col("_amount") / F.col("buyers"), 0).alias("spend_per_buyer"),
    ).orderBy(F.col("buyers").desc(), "race_id")


# --------------------------------------------------------------------------
# Purchase frequency
# --------------------------------------------------------------------------


def regular_buyer_gaps(
    players: DataFrame, purchases: DataFrame, min_purchases: int = REGULAR_MIN_PURCHASES
) -> DataFrame:
    """Regular buyers with their rounded mean days between purchases.

    Regular: at least ``min_purchases`` rows with a positive amount (as
    stored).  Gaps run over all of the buyer's rows by date.  Consecutive gaps
    telescope, so their mean is (last date - first date) / (rows - 1): one
    aggregation per player, no per-player sort.
    """
    per_player = mean_event_gap(
        purchases, "id", event_date("date"), count_where(positive()).alias("positive_purchases")
    )
    regular = per_player.where(F.col("positive_purchases") >= min_purchases)
    return regular.join(players.select("id", "payer", "race_id"), "id", "inner").select(
        "id", "payer", "race_id", "positive_purchases", "mean_gap"
    )


def active_buyers(players: DataFrame, purchases: DataFrame, min_purchases: int = REGULAR_MIN_PURCHASES) -> DataFrame:
    """Players with at least ``min_purchases`` positive purchase rows."""
    regular = active_entities(purchases, "id", positive(), min_purchases)
    return regular.join(players.select("id"), "id", "left_semi").select("id", F.col("events").alias("positive_purchases"))


def frequency_tier_assignment(
    players: DataFrame, purchases: DataFrame, min_purchases: int = REGULAR_MIN_PURCHASES
) -> DataFrame:
    """Each regular buyer's rounded mean gap and frequency tier.

    Buyers are ordered by mean gap descending, then id, and cut into three
    consecutive tiers of equal size (larger first): low, moderate, high
    frequency.
    """
    gaps = materialize(regular_buyer_gaps(players, purchases, min_purchases))
    tiers = equal_tiers(gaps, "mean_gap", "id", FREQUENCY_TIERS, ascending=False)
    return tiers.select("id", "payer", "race_id", "mean_gap", "tier")


def purchase_frequency_tiers(
    players: DataFrame, purchases: DataFrame, min_purchases: int = REGULAR_MIN_PURCHASES
) -> DataFrame:
    """Buyers, paying buyers, payer share and mean days between purchases per tier."""
    tiers = frequency_tier_assignment(players, purchases, min_purchases)
    agg = tier_summary(tiers, "tier", "payer", "mean_gap")
    return agg.where(F.col("flagged") > 0).select(
        F.col("tier").alias("frequency"), F.col("members").alias("buyers"), F.col("flagged").alias("paying_buyers"),
        rounded_share("flagged", "members", 3).alias("payer_share"),
        round_half_away("mean", 0).alias("days_between"),
    ).orderBy("days_between", "frequency")


def race_frequency_tiers(
    players: DataFrame, races: DataFrame, purchases: DataFrame,
    min_purchases: int = REGULAR_MIN_PURCHASES,
) -> DataFrame:
    """Regular buyers per frequency tier and race name (null for unknown races)."""
    tiers = frequency_tier_assignment(players, purchases, min_purchases)
    joined = tiers.join(races, "race_id", "left")
    agg = joined.groupBy("tier", "race").agg(
        F.count("*").alias("buyers"),
        count_where(F.col("payer") == 1).alias("paying_buyers"),
        F.avg("mean_gap").alias("mean_gap"),
    )
    return agg.select("tier", "race", F.col("buyers").cast("long"), "paying_buyers", "mean_gap")


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Days since the same player's previous transaction, for every distinct transaction.

    Only a player's first transaction of a day can have a gap other than 0, so
    the previous purchase day is looked up in a table with one row per player
    and day, however many transactions a player has.
    """
    txns = distinct_transactions(purchases.select(
        "transaction_id", "id", event_time("date", "time").alias("event_time")
    )).withColumn("purchase_date", F.to_date("event_time"))
    previous = F.lag("purchase_date").over(Window.partitionBy("id").orderBy("purchase_date"))
    days = txns.select("id", "purchase_date").distinct().withColumn("_gap", F.datediff("purchase_date", previous))
    in_day = Window.partitionBy("id", "purchase_date").orderBy("event_time", "transaction_id")
    gap = F.when(F.row_number().over(in_day) == 1, F.col("_gap")).otherwise(F.lit(0))
    return txns.join(days, ["id", "purchase_date"]).select(
        "transaction_id", "id", "purchase_date", gap.cast("int").alias("gap_days")
    )


def purchase_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Purchase sessions per player over the whole log (distinct transactions).

    A session is a burst of transactions separated by less than
    ``gap_minutes``; the same definition the session stream maintains
    incrementally, computed here in one batch.
    """
    events = distinct_transactions(purchases.select(
        "transaction_id", "id", event_time("date", "time").alias("event_time"), "amount"
    ))
    return sessions_of(materialize(events), gap_minutes).select(
        "id", "session_start", "session_end", F.col("purchases").cast("long"), "spend"
    )


# --------------------------------------------------------------------------
# Distinct-transaction reports
# --------------------------------------------------------------------------


def player_purchase_summary(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """One activity row per player, players without purchases included."""
    txns = distinct_transactions(purchases)
    pos = positive()
    per = txns.groupBy("id").agg(
        F.count("*").alias("purchases"),
        count_where(pos).alias("positive_purchases"),
        F.sum(F.when(pos, F.col("amount"))).alias("_spend"),
        F.count_distinct("item_code").alias("distinct_items"),
        F.min(event_date("date")).alias("first_date"),
        F.max(event_date("date")).alias("last_date"),
    )
    return players.select("id", "payer", "race_id").join(per, "id", "left").select(
        "id",
        "payer",
        "race_id",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("positive_purchases", F.lit(0)).cast("long").alias("positive_purchases"),
        F.coalesce("_spend", F.lit(0.0)).alias("spend"),
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
        "first_date",
        "last_date",
    )


def item_sales_summary(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per item code: purchases by amount kind, buyers and revenue; unsold items kept."""
    txns = distinct_transactions(purchases)
    a = F.col("amount")
    per = txns.groupBy("item_code").agg(
        F.count("*").alias("purchases"),
        count_where(a > 0).alias("positive"),
        count_where(a == 0).alias("zero"),
        count_where(a < 0).alias("negative"),
        count_where(a.isNull()).alias("null_amount"),
        F.count_distinct(F.when(a > 0, F.col("id"))).alias("buyers"),
        F.sum(F.when(a > 0, a)).alias("revenue"),
    )
    zero = F.lit(0).cast("long")
    return items.join(per, "item_code", "left").select(
        "item_code",
        F.col("game_items").alias("item"),
        *[
            F.coalesce(F.col(c).cast("long"), zero).alias(c)
            for c in ["purchases", "positive", "zero", "negative", "null_amount", "buyers"]
        ],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def daily_purchase_activity(purchases: DataFrame) -> DataFrame:
    """Per purchase day: transactions, buyers, revenue and amount anomaly counts."""
    txns = distinct_transactions(purchases)
    a = F.col("amount")
    return txns.groupBy(event_date("date").alias("purchase_date")).agg(
        F.count("*").cast("long").alias("transactions"),
        F.count_distinct(F.when(a > 0, F.col("id"))).cast("long").alias("buyers"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("revenue"),
        count_where(a == 0).alias("zero"),
        count_where(a.isNull()).alias("null_amount"),
        count_where(a < 0).alias("negative"),
    )


def item_amount_stats(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Amount statistics per item code with the exact interpolated median.

    The hot item (a tenth of all rows) is handled by the distributed median:
    only values near the median rank ever meet in one task.
    """
    txns = distinct_transactions(purchases).select("transaction_id", "item_code", "amount")
    stats = txns.groupBy("item_code").agg(
        F.count("*").alias("purchases"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
    )
    med = percentile_columns(txns, ["item_code"], {"median": ("amount", 0.5, "interpolated")})
    out = join_on_keys(stats, med, ["item_code"], "left").join(items, "item_code", "left")
    return out.select(
        "item_code",
        F.col("game_items").alias("item"),
        F.col("purchases").cast("long"),
        "total",
        "min",
        "max",
        "mean",
        "median",
        "stddev",
    )


def _positive_txns_with_players(purchases: DataFrame, players: DataFrame) -> DataFrame:
    txns = distinct_transactions(purchases).where(positive())
    return txns.join(players.select("id", "payer", "race_id"), "id", "inner")


def item_popularity_by_race(
    items: DataFrame, purchases: DataFrame, players: DataFrame, races: DataFrame
) -> DataFrame:
    """Positive purchases and buyers per (race, item), with the item's share of the race."""
    rows = (
        _positive_txns_with_players(purchases, players)
        .join(races, "race_id", "inner")
        .join(items, "item_code", "inner")
    )
    agg = rows.groupBy("race", F.col("game_items").alias("item")).agg(
        F.count("*").alias("sales"), F.count_distinct("id").alias("buyers")
    )
    w = Window.partitionBy("race")
    return agg.select(
        "race",
        "item",
        F.col("sales").cast("long"),
        F.col("buyers").cast("long"),
        (F.col("sales") / F.sum("sales").over(w)).alias("sales_share"),
    )


def top_items_per_race(
    items: DataFrame, purchases: DataFrame, players: DataFrame, races: DataFrame, top: int = 3
) -> DataFrame:
    """The best-selling items of each race, dense-ranked, ties kept."""
    sales = item_popularity_by_race(items, purchases, players, races)
    w = Window.partitionBy("race").orderBy(F.col("sales").desc())
    return (
        sales.select("race", "item", "sales", F.dense_rank().over(w).cast("int").alias("sales_rank"))
        .where(F.col("sales_rank") <= top)
    )


def monthly_revenue_by_payer_group(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Monthly buyers, purchases and revenue per payer group."""
    rows = _positive_txns_with_players(purchases, players)
    agg = rows.groupBy(
        month_start(event_date("date")).alias("month"), payer_group().alias("payer_group")
    ).agg(
        F.count_distinct("id").alias("buyers"),
        F.count("*").alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
    return agg.select(
        "month",
        "payer_group",
        F.col("buyers").cast("long"),
        F.col("purchases").cast("long"),
        "revenue",
        (F.col("revenue") / F.col("buyers")).alias("spend_per_buyer"),
    )


def first_purchase_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Buyers by month of first positive purchase and how many buy in each later month."""
    txns = distinct_transactions(purchases).where(positive())
    active = txns.select("id", month_start(event_date("date")).alias("month")).distinct()
    first = active.groupBy("id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    months_after = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    per = active.join(first, "id").groupBy("cohort", months_after.alias("months_after")).agg(
        F.count("*").alias("buyers")
    )
    return per.join(sizes, "cohort").select(
        "cohort",
        "months_after",
        F.col("buyers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def item_repeat_purchase_rate(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item code: buyers, buyers with two or more positive purchases, and their share."""
    txns = distinct_transactions(purchases).where(positive())
    known = txns.join(items.select("item_code"), "item_code", "inner")
    per_pair = known.groupBy("item_code", "id").agg(F.count("*").alias("_n"))
    agg = per_pair.groupBy("item_code").agg(
        F.count("*").alias("buyers"), count_where(F.col("_n") >= 2).alias("repeat_buyers")
    )
    return agg.select(
        "item_code",
        F.col("buyers").cast("long"),
        "repeat_buyers",
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
    )


def buyer_spend(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per known player with a positive purchase: spend over distinct transactions."""
    txns = distinct_transactions(purchases).where(positive())
    spend = txns.groupBy("id").agg(
        F.sum("amount").alias("spend"), F.count("*").alias("positive_purchases")
    )
    return spend.join(players.select("id", "payer"), "id", "inner")


def spend_percentiles_by_payer(
    purchases: DataFrame,
    players: DataFrame,
    probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
) -> DataFrame:
    """Exact discrete percentiles of buyer spend per payer group."""
    spend = buyer_spend(purchases, players).select(payer_group().alias("payer_group"), "spend")
    table = percentile_table(spend, ["payer_group"], "spend", probs, "discrete", out="spend_at_p")
    return table.select("payer_group", "p", "spend_at_p", F.col("n").alias("buyers"))


def weekday_hour_activity(purchases: DataFrame) -> DataFrame:
    """Positive purchases, buyers and revenue by weekday (1 = Monday) and hour."""
    txns = distinct_transactions(purchases).where(positive())
    ts = event_time("date", "time")
    agg = txns.groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(
        F.count("*").alias("purchases"),
        F.count_distinct("id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    return agg.select(
        "weekday", "hour", F.col("purchases").cast("long"), F.col("buyers").cast("long"), "revenue"
    )


def conversion_funnel_by_device(
    players: DataFrame, purchases: DataFrame, min_purchases: int = REGULAR_MIN_PURCHASES
) -> DataFrame:
    """Players, buyers, paying and regular buyers per device type, with stage ratios."""
    pos = purchases.where(positive()).groupBy("id").agg(F.count("*").alias("_pos"))
    p = players.select("id", "payer", "tech_type").join(pos, "id", "left")
    buyer = F.col("_pos") > 0
    agg = conversion_funnel(p, ["tech_type"], {
        "players": F.lit(True), "buyers": buyer, "paying_buyers": buyer & (F.col("payer") == 1),
        "regular_buyers": F.col("_pos") >= min_purchases,
    })
    return agg.select(
        "tech_type",
        F.col("players").cast("long"),
        "buyers",
        "paying_buyers",
        "regular_buyers",
        ratio("buyers", "players").alias("buyer_share"),
        ratio("paying_buyers", "buyers").alias("paying_share"),
    )


def buyer_spend_tiers(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Buyers cut into three equal tiers by spend (descending, then id)."""
    spend = materialize(buyer_spend(purchases, players))
    tiers = equal_tiers(spend, "spend", "id", SPEND_TIERS, ascending=False)
    return tier_summary(tiers, "tier", "payer", "spend").select(
        "tier", F.col("members").alias("buyers"), F.col("flagged").alias("paying_buyers"),
        F.col("mean").alias("spend_mean"), F.col("least").alias("spend_min"),
    )


# --------------------------------------------------------------------------
# Loads, quarantine and integrity checks
# --------------------------------------------------------------------------


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """The purchase log with one row per transaction and a typed event time."""
    return distinct_transactions(purchases).select(
        "transaction_id",
        "id",
        "item_code",
        "amount",
        event_date("date").alias("event_date"),
        event_time("date", "time").alias("event_time"),
        "received_at",
    )


def purchases_quarantine(purchases: DataFrame, players: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (transaction, failed check)."""
    txns = distinct_transactions(purchases)
    known_players = players.select("id", F.lit(True).alias("_player_ok"))
    known_items = items.select("item_code", F.lit(True).alias("_item_ok"))
    joined = txns.join(known_players, "id", "left").join(known_items, "item_code", "left")
    a = F.col("amount")
    checks = [
        ("null_amount", a.isNull()),
        ("negative_amount", a < 0),
        ("zero_amount", a == 0),
        ("unknown_player", F.col("_player_ok").isNull()),
        ("unknown_item", F.col("_item_ok").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return joined.select(
        "transaction_id", F.explode(reasons).alias("reason"), "id", "item_code", "amount"
    )


def purchase_integrity_checks(
    purchases: DataFrame, players: DataFrame, races: DataFrame, items: DataFrame
) -> DataFrame:
    """Referential and duplication checks across the purchase tables, one row per check."""
    raw = purchases.agg(
        F.count("*").alias("_rows"), F.count_distinct("transaction_id").alias("_txns")
    ).select((F.col("_rows") - F.col("_txns")).alias("repeated_rows"))
    txns = distinct_transactions(purchases)
    known_players = players.select("id", F.lit(True).alias("_player_ok"))
    known_items = items.select("item_code", F.lit(True).alias("_item_ok"))
    t = txns.join(known_players, "id", "left").join(known_items, "item_code", "left")
    late = F.col("received_at") > event_time("date", "time") + F.expr("INTERVAL 1 HOUR")
    per_txn = t.agg(
        count_where(F.col("_player_ok").isNull()).alias("unknown_player"),
        count_where(F.col("_item_ok").isNull()).alias("unknown_item"),
        count_where(late).alias("late_arrival"),
    )
    known_races = races.select("race_id", F.lit(True).alias("_race_ok"))
    per_player = players.join(known_races, "race_id", "left").agg(
        count_where(F.col("_race_ok").isNull()).alias("unknown_race"),
        count_where(F.col("payer").isNull()).alias("null_payer"),
    )
    sold = purchases.select("item_code").distinct()
    per_item = items.join(sold, "item_code", "left_anti").agg(F.count("*").alias("unsold_item"))
    one = raw.crossJoin(per_txn).crossJoin(per_player).crossJoin(per_item)
    names = ["repeated_rows", "unknown_player", "unknown_item", "late_arrival", "unknown_race", "null_payer", "unsold_item"]
    return one.unpivot([], names, "check", "rows").select("check", F.col("rows").cast("long"))


def players_with_race(players: DataFrame, races: DataFrame) -> DataFrame:
    """Players with their race name and a validity flag (known race, payer 0 or 1)."""
    joined = players.join(races, "race_id", "left")
    valid = F.col("race").isNotNull() & F.coalesce(F.col("payer").isin(0, 1), F.lit(False))
    return joined.select("id", "payer", "race_id", "race", "tech_type", valid.alias("valid"))
