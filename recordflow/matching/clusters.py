"""Exact clustering of titles and customer cards using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    min_by,
    monotonically_increasing_id,
    struct,
)

from recordflow.functions.text import fold_text
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.components import with_connected_components
from recordflow.operators.joins import lookup_join
from recordflow.operators.similarity import (
    build_exact_match_edges,
    build_single_edit_edges,
)
from recordflow.workspace import materialize


def title_variant_clusters(loans: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each title to the most borrowed title connected to it by a chain of single edits.

    Titles shorter than ``min_length`` remain singletons, as one edit often gives another real title.
    """
    titles = (
        drop_null_keys(loans, "title")
        .groupBy("title")
        .agg(count("*").alias("loan_count"))
    )
    titles = materialize(
        titles.withColumn("node", monotonically_increasing_id()), "titles"
    )
    edges = build_single_edit_edges(
        titles.filter(length("title") >= min_length), "node", "title"
    )
    members = materialize(
        with_connected_components(titles, "node", edges), "title-clusters"
    )
    clusters = members.groupBy("component").agg(
        min_by("title", struct(-col("loan_count"), "title")).alias("canonical_title"),
        count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, "component").drop("node", "component")


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster the ids of typed customer rows that have shared a name, directly or through renames.

    Case and whitespace are ignored. ``cluster_pk`` is the cluster's smallest id.
    """
    names = customers.select("customer_pk", fold_text("customer_name").alias("name"))
    names = materialize(names, "names")
    edges = build_exact_match_edges(names, "customer_pk", "name")
    ids = names.select("customer_pk").distinct()
    members = materialize(
        with_connected_components(ids, "customer_pk", edges), "card-clusters"
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_pk").alias("cluster_pk"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "component").drop("component")
