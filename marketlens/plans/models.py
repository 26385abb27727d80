"""Statistical models over the listing and purchase data.

* :func:`unit_price_regression` - ordinary least squares solved from
  sufficient statistics: one distributed pass for the means, one for the
  centred cross-products; only a 4x4 system reaches the driver.
* :func:`buyer_spend_clusters` - Lloyd's k-means with a deterministic start;
  every round is one distributed aggregation, and only the four centres
  travel between rounds.
* :func:`payer_propensity_model` and :func:`days_on_market_model` - Spark ML
  pipelines (distributed optimisers), evaluated on a held-out split chosen by
  a hash of the key so that it is stable across runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import event_date
from marketlens.operators.checkpoints import materialize
from marketlens.operators.positions import equal_tiers
from marketlens.plans.listings import METRO
from marketlens.plans.purchases import buyer_spend, distinct_transactions, positive

TERMS = ("intercept", "log_area", "rooms", "metro")


def holdout_split(key: str, test_share_pct: int = 20) -> Column:
    """'test' for a stable ``test_share_pct`` percent of keys (by hash), else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return F.when(bucket < test_share_pct, "test").otherwise("train")


# --------------------------------------------------------------------------
# Least squares
# --------------------------------------------------------------------------


def unit_price_regression(sample: DataFrame, metro: str = METRO) -> DataFrame:
    """OLS of ln(unit price) on ln(area), rooms and the metro flag, closed listings.

    Returns (term, estimate) rows for the intercept and three slopes, plus
    ``r2`` and ``rows``.  Estimates are null when the design is singular.
    """
    spark = sample.sparkSession
    rows = sample.where(F.col("days_exposition").isNotNull() & F.col("rooms").isNotNull()).select(
        F.log(F.col("unit_price")).alias("y"),
        F.log(F.col("total_area")).alias("x1"),
        F.col("rooms").cast("double").alias("x2"),
        F.when(F.col("region") == metro, 1.0).otherwise(0.0).alias("x3"),
    ).where(F.col("y").isNotNull() & F.col("x1").isNotNull())
    names = ["x1", "x2", "x3"]
    m = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in ["y"] + names]).first()
    n = int(m["n"])
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])
    if n == 0:
        data = [(t, None) for t in TERMS] + [("r2", None), ("rows", 0.0)]
        return spark.createDataFrame(data, schema)
    means = {c: m[c] for c in ["y"] + names}
    centred = {c: F.col(c) - F.lit(means[c]) for c in ["y"] + names}
    sums = []
    for i, a in enumerate(names):
        for b in names[i:]:
            sums.append(F.sum(centred[a] * centred[b]).alias(f"{a}_{b}"))
        sums.append(F.sum(centred[a] * centred["y"]).alias(f"{a}_y"))
    sums.append(F.sum(centred["y"] * centred["y"]).alias("y_y"))
    s = rows.agg(*sums).first()
    sxx = np.zeros((3, 3))
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            key = f"{a}_{b}" if i <= j else f"{b}_{a}"
            sxx[i, j] = s[key]
    sxy = np.array([s[f"{a}_y"] for a in names])
    syy = s["y_y"]
    singular = n <= len(names) or np.linalg.matrix_rank(sxx, tol=1e-9 * max(1.0, np.abs(sxx).max())) < len(names)
    if singular:
        data = [(t, None) for t in TERMS] + [("r2", None), ("rows", float(n))]
    else:
        beta = np.linalg.solve(sxx, sxy)
        intercept = means["y"] - float(beta @ np.array([means[c] for c in names]))
        r2 = float(beta @ sxy / syy) if syy > 0 else None
        data = [("intercept", float(intercept))] + [
            (t, float(b)) for t, b in zip(TERMS[1:], beta)
        ] + [("r2", r2), ("rows", float(n))]
    return spark.createDataFrame(data, schema)


# --------------------------------------------------------------------------
# k-means
# --------------------------------------------------------------------------


def buyer_points(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per known buyer: (ln(1 + positive purchases), ln(1 + spend)), distinct transactions."""
    spend = buyer_spend(purchases, players)
    return spend.select(
        "id",
        "payer",
        "spend",
        F.log1p("positive_purchases").alias("px"),
        F.log1p("spend").alias("py"),
    )


def _nearest(centres: dict[int, tuple[float, float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    cands = [
        F.struct(
            ((F.col("px") - F.lit(cx)) ** 2 + (F.col("py") - F.lit(cy)) ** 2).alias("d"),
            F.lit(k).alias("k"),
        )
        for k, (cx, cy) in sorted(centres.items())
    ]
    return F.least(*cands)["k"] if len(cands) > 1 else cands[0]["k"]


def buyer_spend_clusters(
    purchases: DataFrame, players: DataFrame, k: int = 4, max_rounds: int = 100
) -> DataFrame:
    """Four clusters of buyers by purchase count and spend (Lloyd's algorithm).

    Start: buyers ordered by spend then id and cut into ``k`` equal groups;
    the group means are the first centres.  Each round assigns every buyer to
    its nearest centre and moves each centre to its members' mean (an empty
    cluster keeps its centre); it stops when no assignment changes.
    """
    spark = purchases.sparkSession
    pts = materialize(buyer_points(purchases, players))
    start = equal_tiers(pts, "spend", "id", [str(i) for i in range(1, k + 1)], out="_g")
    init = {
        int(r["_g"]): (r["cx"], r["cy"])
        for r in start.groupBy("_g").agg(F.avg("px").alias("cx"), F.avg("py").alias("cy")).collect()
    }
    centres = {i: init.get(i, (0.0, 0.0)) for i in range(1, k + 1)}
    previous = F.col("_g").cast("int")
    base = start
    for _ in range(max_rounds):
        current = _nearest(centres)
        stats = base.select(current.alias("_a"), previous.alias("_p"), "px", "py").groupBy("_a").agg(
            F.count("*").alias("n"),
            F.avg("px").alias("cx"),
            F.avg("py").alias("cy"),
            F.count_if(F.col("_a") != F.col("_p")).alias("moved"),
        ).collect()
        moved = sum(r["moved"] for r in stats)
        new = dict(centres)
        for r in stats:
            new[int(r["_a"])] = (r["cx"], r["cy"])
        previous = current
        centres_before, centres = centres, new
        if moved == 0:
            break
    final = base.select("payer", "px", "py", _nearest(centres_before).alias("cluster"))
    agg = final.groupBy("cluster").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("payer") == 1).alias("payers")
    )
    centre_rows = spark.createDataFrame(
        [(i, float(cx), float(cy)) for i, (cx, cy) in sorted(centres.items())],
        "cluster int, centre_log_purchases double, centre_log_spend double",
    )
    out = centre_rows.join(agg, "cluster", "left").select(
        F.col("cluster").cast("int"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
        "centre_log_purchases",
        "centre_log_spend",
        F.coalesce(F.col("payers"), F.lit(0)).cast("long").alias("payers"),
    )
    return out.orderBy("cluster")


# --------------------------------------------------------------------------
# Spark ML models
# --------------------------------------------------------------------------


def player_features(players: DataFrame, races: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per player: purchase behaviour (distinct transactions), race name and device."""
    txns = distinct_transactions(
        purchases.select("transaction_id", "id", "item_code", "amount", event_date("date").alias("day"))
    )
    a = F.col("amount")
    per = txns.groupBy("id").agg(
        F.count("*").alias("purchases"),
        F.count_if(a > 0).alias("positive_purchases"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("spend"),
        F.count_distinct("item_code").alias("distinct_items"),
        F.count_distinct("day").alias("active_days"),
    )
    p = players.join(races, "race_id", "left").join(per, "id", "left")
    return p.select(
        "id",
        "payer",
        F.coalesce("race", F.lit("unknown")).alias("race"),
        F.lower(F.trim("tech_type")).alias("device"),
        F.log1p(F.coalesce("purchases", F.lit(0))).alias("log_purchases"),
        F.log1p(F.coalesce("positive_purchases", F.lit(0))).alias("log_positive"),
        F.log1p(F.coalesce("spend", F.lit(0.0))).alias("log_spend"),
        F.log1p(F.coalesce("distinct_items", F.lit(0))).alias("log_items"),
        F.log1p(F.coalesce("active_days", F.lit(0))).alias("log_days"),
    )


def payer_propensity_model(players: DataFrame, races: DataFrame, purchases: DataFrame) -> DataFrame:
    """Score each player's probability of being a payer (logistic regression).

    Trained on players with a known 0/1 flag in the 'train' split; every
    player is scored.  Returns id, payer, split and score.
    """
    # Every stage of the pipeline reads the features, so the purchase log is reduced to them once.
    feats = materialize(player_features(players, races, purchases).withColumn("split", holdout_split("id")))
    labelled = feats.where(F.col("payer").isin(0, 1)).withColumn("label", F.col("payer").cast("double"))
    numeric = ["log_purchases", "log_positive", "log_spend", "log_items", "log_days"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["race", "device"], outputCols=["race_ix", "device_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["race_ix", "device_ix"], outputCols=["race_vec", "device_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["race_vec", "device_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(labelled.where(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select(
        "id", "payer", "split", vector_to_array("probability")[1].alias("score")
    )


def days_on_market_model(sample: DataFrame) -> DataFrame:
    """Predict days on market of closed listings (linear model on log days).

    Features: log area, rooms and balconies (with unknown indicators), metro
    flag, log unit price, publication year and month, and the log of the
    days from publication to the latest publication date in the data - a
    listing published shortly before the snapshot can only have closed
    quickly.  Returns id, actual and predicted days, and the split.
    """
    closed = sample.where(F.col("days_exposition").isNotNull())
    latest = sample.agg(F.max("first_day_exposition").alias("_latest"))
    closed = closed.crossJoin(F.broadcast(latest))
    feats = closed.select(
        "id",
        F.col("days_exposition").alias("days"),
        F.log1p("days_exposition").alias("label"),
        F.log("total_area").alias("log_area"),
        F.coalesce(F.col("rooms").cast("double"), F.lit(0.0)).alias("rooms_f"),
        F.col("rooms").isNull().cast("double").alias("rooms_unknown"),
        F.coalesce(F.col("balcony").cast("double"), F.lit(0.0)).alias("balcony_f"),
        F.col("balcony").isNull().cast("double").alias("balcony_unknown"),
        (F.col("region") == METRO).cast("double").alias("metro"),
        F.log("unit_price").alias("log_price"),
        F.year("first_day_exposition").cast("double").alias("year"),
        F.month("first_day_exposition").cast("string").alias("month"),
        F.log1p(F.greatest(F.datediff("_latest", "first_day_exposition"), F.lit(0))).alias("log_horizon"),
        holdout_split("id").alias("split"),
    ).where(F.col("log_area").isNotNull() & F.col("log_price").isNotNull())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="month", outputCol="month_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="month_ix", outputCol="month_vec", handleInvalid="keep"),
            VectorAssembler(
                inputCols=["log_area", "rooms_f", "rooms_unknown", "balcony_f", "balcony_unknown",
                           "metro", "log_price", "year", "month_vec", "log_horizon"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0),
        ]
    )
    model = pipeline.fit(feats.where(F.col("split") == "train"))
    return model.transform(feats).select(
        "id",
        F.col("days").alias("days_exposition"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days"),
        "split",
    )
