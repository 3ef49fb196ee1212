"""Catalog of queries from every area, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "jobs",
    "plans",
    "files",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "estimates",
    "matching",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's ``queries`` module in definition order."""
    module = import_module(f"recordflow.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
