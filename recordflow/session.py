"""SparkSession setup for the CLI, and session configuration helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only take effect when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive runs and micro-batches repeat their plans, so they can share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed text takes far more work per byte than the default split size assumes.
    "spark.sql.files.openCostInBytes": "512k",
}

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(
    app_name: str = "recordflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; the library also works on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, DEFAULT_SETTINGS)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, parsing values such as ``10MB``, ``512k`` or ``-1``."""
    value = spark.conf.get(key).strip().lower().removesuffix("b")
    unit = value[-1] if value[-1] in _BYTE_UNITS else ""
    return int(value.removesuffix(unit)) * 1024 ** _BYTE_UNITS.index(unit)
