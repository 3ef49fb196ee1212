"""Behavioural segmentation of borrowers using k-means clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log, log1p

from recordflow.functions.dates import duration_days
from recordflow.operators.cleaning import drop_null_keys
from recordflow.workspace import cached, materialize


def borrower_segments(
    loans: DataFrame, today: date, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster borrowers by loan count, overdue rate and recency for checkouts up to ``today``.

    Loan counts and idle days are log-transformed so that an outlier, such as an institutional
    account, does not form its own cluster. All three features are standardised before k-means.
    """
    borrowers = (
        drop_null_keys(loans, "book_customer_fk", "book_checkout_date")
        .filter(col("book_checkout_date") <= today)
        .groupBy("book_customer_fk")
        .agg(
            count("*").alias("loan_count"),
            (count_if("returned_overdue") / count("*")).alias("overdue_share"),
            duration_days(F.max("book_checkout_date"), lit(today)).alias("idle_days"),
        )
    )
    borrowers = materialize(borrowers, "borrowers")
    features = array(log("loan_count"), "overdue_share", log1p("idle_days"))
    (all_identical,) = borrowers.agg(
        F.min(features).eqNullSafe(F.max(features))
    ).first()
    if all_identical:
        return borrowers.withColumn("segment", lit(0).cast("long"))

    unscaled_df = borrowers.withColumn("measures", array_to_vector(features))
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(unscaled_df)
    scaled_df = scaler.transform(unscaled_df)
    with cached(scaled_df.select("features")) as features_df:
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
            features_df
        )
    segment = col("prediction").cast("long").alias("segment")
    return model.transform(scaled_df).select(*borrowers.columns, segment)
