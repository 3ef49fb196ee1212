"""Version-based upsert logic for merging delivered records into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from recordflow.functions.columns import first_matching_label, concat_matching_labels
from recordflow.functions.numbers import exact_integer
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import get_latest_per_key
from recordflow.plans.keyed import TYPED_FIELDS, typed_loans
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.schemas import LOAN_KEY, VERSION_ORDER
from recordflow.workspace import materialize


def with_baseline_version(df: DataFrame) -> DataFrame:
    """Add null version columns so full-extract rows rank as older than any delivered row."""
    return df.withColumns(
        {
            "exported_at": lit(None).cast("timestamp_ntz"),
            "row_id": lit(None).cast("long"),
        }
    )


def get_loans_without_key(deliveries: DataFrame) -> DataFrame:
    """Return the delivered rows whose loan ID is missing or unparseable."""
    return deliveries.filter(exact_integer(LOAN_KEY).isNull())


def latest_loans(deliveries: DataFrame) -> DataFrame:
    """Return each loan's latest delivered version, typed, with ``exported_at`` and ``row_id``."""
    return get_latest_per_key(
        typed_loans(deliveries, keep=VERSION_ORDER), ["book_pk"], VERSION_ORDER
    )


def get_newer_versions(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the latest ``incoming`` row per key, unless ``existing`` has an equal or newer version.

    ``existing`` only needs to contain the rows for the incoming keys.
    """
    existing_versions = existing.filter(col("row_id").isNotNull()).select(
        key, *VERSION_ORDER
    )
    all_versions = incoming.withColumn("_stored", lit(False)).unionByName(
        existing_versions.withColumn("_stored", lit(True)), allowMissingColumns=True
    )
    latest = get_latest_per_key(all_versions, [key], [*VERSION_ORDER, "_stored"])
    return latest.filter(~col("_stored")).drop("_stored")


def upsert_latest(
    tables: TableGroup, table: str, incoming: DataFrame, key: str
) -> None:
    """Upsert the rows selected by :func:`get_newer_versions` into ``table``.

    The table stores each row's version, so stale or duplicate rows are ignored and the result
    does not depend on how the input is batched.
    """
    tables.replace_keys(
        table, get_newer_versions(incoming, tables.read(table, incoming), key), key
    )


def loan_change_feed(loans: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each delivered loan as an insert, update or unchanged against the typed ``loans``.

    ``changed_fields`` lists the fields that differ from at least one stored row with the same ID.
    """
    value_fields = TYPED_FIELDS[1:]
    latest = latest_loans(deliveries).select(
        "book_pk", "row_id", struct(*value_fields).alias("new")
    )
    latest = materialize(latest, "latest-loans")
    change_flags = {
        name: bool_or(~col(name).eqNullSafe(col("new")[name])) for name in value_fields
    }
    matched_loans = (
        lookup_join(loans, latest, "book_pk", "inner")
        .groupBy("book_pk")
        .agg(concat_matching_labels(change_flags).alias("changed_fields"))
    )
    changed_fields = col("changed_fields")
    change_kind = first_matching_label(
        {"insert": changed_fields.isNull(), "update": changed_fields != ""},
        otherwise="unchanged",
    )
    return latest.join(matched_loans, "book_pk", "left").select(
        "book_pk",
        "row_id",
        change_kind.alias("change_kind"),
        coalesce(changed_fields, lit("")).alias("changed_fields"),
    )
