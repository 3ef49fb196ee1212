"""Entry points that run each matching job on a directory of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.matching import clusters, scoring
from recordflow.plans.inputs import read_customers, read_loan_facts


def _read_all_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = read_customers(spark, data_dir, "customer_deliveries")
    return read_customers(spark, data_dir).unionByName(deliveries)


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to the most borrowed spelling among its transitively linked variants.

    Titles of eight or more characters are linked if they differ by a single character insertion,
    deletion or substitution.
    """
    return clusters.title_variant_clusters(read_loan_facts(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by the names they have shared at any time.

    Renames link clusters transitively. Clusters need manual review, since they also include
    different people with the same name.
    """
    return clusters.customer_identity_clusters(_read_all_customer_rows(spark, data_dir))


def customer_match_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per card and similar name, the probability that its holder has a card in that name.

    Matching tolerates word order, accents and a single typo. Rare names and similar borrowing
    behaviour raise the score. The most likely duplicate card is included for manual review.
    """
    customers = _read_all_customer_rows(spark, data_dir)
    loans = read_loan_facts(spark, data_dir)
    return scoring.score_cards(customers, loans)
