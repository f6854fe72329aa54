"""Learned models on Spark ML: trip energy and late-delivery risk.

Both are pipelines of indexers, one-hot encoders and a linear model, fitted on
rows before a cut-off date and applied to later rows. The fitted pipeline is
saved next to a JSON list of its features.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane import params as P


def _encoders(categorical: list[str]):
    """One multi-column indexer and one multi-column one-hot encoder (one fitting pass each)."""
    ix = [c + "_ix" for c in categorical]
    oh = [c + "_oh" for c in categorical]
    stages = [StringIndexer(inputCols=categorical, outputCols=ix, handleInvalid="keep"),
              OneHotEncoder(inputCols=ix, outputCols=oh, handleInvalid="keep")]
    return stages, oh


def save_model(model, features: list[str], path: str) -> None:
    """Save a fitted pipeline and, beside it, the list of features it expects."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps({"features": features}),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/features")


CONSUMPTION_NUMERIC = ["load_ratio", "weather_factor", "inv_km"]


def consumption_features(trips: DataFrame) -> DataFrame:
    """Trip features: load share of payload, departure weather factor, and 1/km (a fixed per-trip overhead)."""
    return trips.select(
        "*",
        (F.col("cargo_kg") / F.greatest(F.coalesce("payload_capacity_kg", F.lit(P.DEFAULT_PAYLOAD_KG)), F.lit(1)))
        .cast("double").alias("load_ratio"),
        F.coalesce("consumption_factor", F.lit(1.0)).alias("weather_factor"),
        (1.0 / F.col("km")).alias("inv_km"),
    ).fillna({"load_ratio": 0.0})


def weighted_least_squares(df: DataFrame, features: list[str], label: str, weight: str) -> list[float]:
    """Intercept and coefficients minimising the weighted squared error.

    The normal equations are sums over rows, computed in one aggregation
    (partially aggregated before its shuffle); only the small system is solved
    on the driver.
    """
    import numpy as np

    xs = [F.lit(1.0)] + [F.col(f) for f in features]
    w, y = F.col(weight), F.col(label)
    k = len(xs)
    aggs = [F.sum(w * xs[i] * xs[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(w * xs[i] * y).alias(f"b{i}") for i in range(k)]
    row = df.agg(*aggs).first()
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"] or 0.0
    b = np.array([row[f"b{i}"] or 0.0 for i in range(k)])
    return [float(v) for v in np.linalg.lstsq(a, b, rcond=None)[0]]


def linear_prediction(coef: list[float], features: list[str]):
    out = F.lit(coef[0])
    for c, f in zip(coef[1:], features):
        out = out + F.lit(c) * F.col(f)
    return out


def fit_consumption(train: DataFrame, iterations: int = 10) -> list[float]:
    """Fit kWh per km minimising mean relative error of trip energy.

    Relative error of energy equals |rate error| / rate, so the fit is a
    weighted L1 regression of the rate, solved by iteratively reweighted least
    squares: each pass weights rows by (1 / rate) / |residual| of the previous
    pass. Returns the intercept and coefficients of ``CONSUMPTION_NUMERIC``.
    """
    rate = F.col("kwh") / F.col("km")
    data = train.where(F.col("kwh") > 0).select(*CONSUMPTION_NUMERIC, rate.alias("_rate")).persist()
    feats = CONSUMPTION_NUMERIC
    coef = weighted_least_squares(data.withColumn("_w", 1.0 / F.col("_rate")), feats, "_rate", "_w")
    for _ in range(iterations):
        resid = F.abs(linear_prediction(coef, feats) - F.col("_rate"))
        weighted = data.withColumn("_w", (1.0 / F.col("_rate")) / F.greatest(resid, F.lit(1e-3)))
        coef = weighted_least_squares(weighted, feats, "_rate", "_w")
    data.unpersist()
    return coef


def save_coefficients(spark: SparkSession, coef: list[float], features: list[str], path: str) -> None:
    """Save a linear model as (term, coefficient) rows and its feature list."""
    rows = [("intercept", coef[0])] + list(zip(features, coef[1:]))
    spark.createDataFrame(rows, "term string, coefficient double").coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    spark.createDataFrame([(json.dumps({"features": features}),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/features")


def predict_consumption(coef: list[float], rows: DataFrame) -> DataFrame:
    """Predicted kWh = km x predicted kWh per km (never below zero)."""
    rate = linear_prediction(coef, CONSUMPTION_NUMERIC)
    return rows.withColumn("predicted_kwh", F.greatest(rate, F.lit(0.0)) * F.col("km"))


LATE_NUMERIC = ["load_ratio", "dispatch_hour", "promise_buffer"]
LATE_CATEGORICAL = ["route_id", "vehicle_type", "weekday", "dispatch_condition"]


def late_features(legs: DataFrame) -> DataFrame:
    return legs.fillna({"route_id": "?", "vehicle_type": "?", "weekday": "?", "dispatch_condition": "?"}) \
               .fillna({"promise_buffer": 1.0, "load_ratio": 0.0})


def fit_late(train: DataFrame, reg: float = 0.5):
    """Regularised logistic regression of lateness; strong shrinkage keeps it near the base rate."""
    stages, vecs = _encoders(LATE_CATEGORICAL)
    assembler = VectorAssembler(inputCols=[*LATE_NUMERIC, *vecs], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="_label", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[*stages, assembler, lr]).fit(train.withColumn("_label", F.col("late").cast("double")))


def predict_late(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("p_late", vector_to_array(F.col("probability")).getItem(1))
