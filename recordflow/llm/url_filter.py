"""Allow and block rules for URLs, applied by sort-merge range joins. DataFrame functions only.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``, a prefix of all its
subdomains' keys. The first pass matches each host to the rule hosts that cover it. The second uses
keys built from a rule host and a path to find the longest matching path prefix per rule host.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substring,
    translate,
)

from recordflow.functions.columns import unused_column_name
from recordflow.llm.prefix_sweep import match_all_prefixes, match_longest_prefix
from recordflow.llm.rows import merge_result_columns, null_to_empty
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "struct<length:int,host_length:int,verdict:string,name:string>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for :func:`apply_url_rules`.

    ``rules`` must be a short, non-empty list of ``(verdict, host, path)`` tuples.
    """
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("verdict", "host", "path")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties prefer
    the longer host, then a block. Unmatched URLs get the ``default`` verdict. Rules with a null
    verdict or host are ignored, and rules without a path match every path. The number of rules is
    unlimited, even per host: they are sorted with the URLs, never collected or tested one by one.

    The host follows the first ``://``, with A-Z lower-cased; the path ends at ``?`` or ``#``. Both
    are empty for a null URL or one without ``://``. Every input row is returned once, including
    duplicates. Input columns that share a name with the four output columns are replaced.
    """
    host = _lower_ascii(
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )
    path = regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2)
    rules = materialize(_index_rules(rules), "url-rules")
    levels, max_path_length = rules.agg(
        collect_set("level"), F.max("path_length")
    ).first()

    # URLs that are identical up to the longest rule path share a verdict, so deduplicate them.
    url_key = struct(
        host.alias("host"), substring(path, 1, max_path_length or 0).alias("path")
    )
    url_keys = materialize(
        pages.select(url_key.alias("visitor")).distinct(), "url-places"
    )
    key_col = unused_column_name(pages, "place")
    rule_col = unused_column_name(pages, "winner")
    best_rules = materialize(
        _find_best_matching_rules(url_keys, rules, sorted(levels) or [1]), "url-winners"
    )
    joined = lookup_join(
        pages.withColumn(key_col, url_key), best_rules.toDF(key_col, rule_col), key_col
    )
    results = {
        "host": host,
        "path": path,
        "rule": col(rule_col)["name"],
        "verdict": coalesce(col(rule_col)["verdict"], lit(default)),
    }
    return joined.select(*merge_result_columns(pages, results))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    # "?" is a safe separator because it cannot occur in a URL's host or path.
    return concat(host_key, lit("?"), path)


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return the top rule (``value``), host depth and path length per ``host_key`` and ``key``."""
    host = _lower_ascii(col("host"))
    path = null_to_empty("path")
    name = concat(host, path)
    return (
        rules.dropna(subset=["verdict", "host"])
        .groupBy(
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("key"),
            size(split(host, r"\.")).alias("level"),
            length(path).alias("path_length"),
        )
        .agg(F.max(struct(length(name), length(host), "verdict", name)).alias("value"))
        .withColumn("value", col("value").cast(_RULE_SCHEMA))
    )


def _find_best_matching_rules(
    url_keys: DataFrame, rules: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return the highest-priority rule for each ``visitor`` (host and path) that has a match."""
    url_keys = url_keys.select("visitor", "visitor.host")
    hosts = url_keys.select("host").distinct()
    host_matches = match_all_prefixes(
        hosts.select(_host_key(col("host")).alias("key"), col("host").alias("visitor")),
        rules.select("host_key", "host_key", "level")
        .toDF("key", "value", "level")
        .distinct(),
        levels,
    )
    host_matches = materialize(host_matches.toDF("host", "stack"), "ruled-hosts")
    path_keys = (
        lookup_join(url_keys, host_matches, "host", "inner", spread_by="visitor")
        .select("visitor", explode("stack").alias("host_key"))
        .withColumn("key", _path_key(col("host_key"), col("visitor.path")))
    )
    path_matches = match_longest_prefix(path_keys, rules.select("key", "value"))
    return path_matches.groupBy("visitor").agg(F.max("value").alias("rule"))
