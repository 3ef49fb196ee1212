"""Incremental secret scanning over a history of file versions, using only DataFrame functions.

Each version's text is a blob, addressed by its SHA-256. A ledger records which rule versions each
blob has been scanned with and where they matched, never the secrets themselves. A run scans only
the (blob, rule version) pairs missing from the ledger, but reports on every file version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    element_at,
    flatten,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from recordflow import filesystem
from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.rows import merge_result_columns, null_to_empty
from recordflow.llm.screen import BlockedBloomFilter
from recordflow.operators.joins import lookup_join
from recordflow.workspace import (
    materialize,
    materialize_if_nonempty,
    new_scratch_folder,
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches each end with a secret.

    The secret is capture group ``group`` and must have at least ``min_length`` characters. Texts
    without the literal ``marker`` are skipped. The pattern must not match the empty string.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    marker: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from all fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", marker="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, bearer credentials and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        marker="PRIVATE KEY",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", marker=".eyJ"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1, marker="Bearer "),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1, marker="://"),
)

# Reported assignment spans include the variable name, whereas redaction must leave it readable.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)

_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>,"
    " spans array<struct<start:bigint,end:bigint,rule_version:string>>"
)
_FINDINGS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"


def blob_id(text: str) -> Column:
    """Return the SHA-256 content hash of a text column, treating null as the empty string."""
    return unhex(sha2(null_to_empty(text), 256))


class SecretLedger:
    """A Parquet table of completed scans in ``folder``, or in scratch storage for this run only.

    Each row is self-contained, so an interrupted run keeps what it wrote and needs no recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._folder = folder or new_scratch_folder(spark, "secret-ledger")
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per scan: ``blob_id``, the ``rule_versions`` run and their ``spans``."""
        paths = [self._folder] if filesystem.exists(self._spark, self._folder) else []
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(self, file_versions: DataFrame, text: str = "text") -> DataFrame:
        """Update the ledger and return every row with ``findings`` in place of its text.

        Other columns, such as a path and a revision, are passed through and may contain nulls or
        duplicates. ``blob_id`` is added, and output columns replace same-named input columns. A
        finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are
        sorted by start, then by rule order. Texts are scanned in full; null or empty text has no
        findings, and empty input yields empty output.
        """
        blob_col = unused_column_name(file_versions, "blob")
        findings_col = unused_column_name(file_versions, "findings")
        metadata = materialize(
            file_versions.withColumn(blob_col, blob_id(text)).drop(text), "blob-paths"
        )
        findings = self._findings(
            metadata.select(col(blob_col).alias("blob_id")), file_versions, text
        )
        results = {
            "blob_id": col(blob_col),
            "findings": coalesce(findings_col, array().cast(_FINDINGS_SCHEMA)),
        }
        joined = lookup_join(metadata, findings.toDF(blob_col, findings_col), blob_col)
        return joined.select(*merge_result_columns(metadata.drop(blob_col), results))

    def redact(
        self,
        docs: DataFrame,
        text: str = "text",
        mask: str = "[SECRET]",
        recompute: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return ``docs`` with each secret, or run of overlapping secrets, replaced by ``mask``.

        Rows without findings, including those with null text, are unchanged. In other rows, only the
        text and the columns of ``docs`` that ``recompute`` derives from the masked text are updated.
        """
        findings = self._findings(
            docs.select(blob_id(text).alias("blob_id")), docs, text
        )
        candidates, clean = BlockedBloomFilter(findings, col("blob_id")).split(
            docs, blob_id(text)
        )
        blob_col = unused_column_name(docs, "blob")
        findings_col = unused_column_name(docs, "findings")
        candidates = materialize(
            candidates.withColumn(blob_col, blob_id(text)), "suspect-texts"
        )
        joined = lookup_join(
            candidates, findings.toDF(blob_col, findings_col), blob_col
        )
        for name, value in {
            text: _mask_findings(text, findings_col, mask),
            **(recompute or {}),
        }.items():
            if name in docs.columns:
                value = value.cast(docs.schema[name].dataType)
                value = when(isnull(findings_col), column(name)).otherwise(value)
                joined = joined.withColumn(name, value)
        return clean.union(joined.drop(blob_col, findings_col))

    def _findings(
        self, blob_ids: DataFrame, file_versions: DataFrame, text: str
    ) -> DataFrame:
        """Update the ledger and return ``findings`` for each input blob that has any."""
        blob_counts = materialize(blob_ids.groupBy("blob_id").count(), "blobs")
        self._scan_unseen(blob_counts, file_versions, text)
        kinds = lit([rule.kind for rule in self._rules])

        def to_finding(span: Column) -> Column:
            return struct(element_at(kinds, span["rule"]), span["start"], span["end"])

        rule_number = array_position(self._versions(), col("rule_version"))
        sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))
        findings = (
            lookup_join(
                self.entries().filter(size("spans") > 0),
                blob_counts,
                "blob_id",
                "left_semi",
            )
            .select("blob_id", inline("spans"))
            .withColumn("rule", rule_number.cast("int"))
            .filter("rule > 0")
            .groupBy("blob_id")
            .agg(
                transform(sorted_spans, to_finding)
                .cast(_FINDINGS_SCHEMA)
                .alias("findings")
            )
        )
        return materialize(findings, "secret-findings")

    def _scan_unseen(
        self, blob_counts: DataFrame, file_versions: DataFrame, text: str
    ) -> None:
        """Scan each blob with the rule versions missing from the ledger and append the results."""
        blobs = file_versions.select(
            blob_id(text).alias("blob_id"), null_to_empty(text).alias("text")
        )
        if not filesystem.exists(self._spark, self._folder):
            pending = _deduplicate_blobs(blobs, blob_counts).withColumn(
                "rule_versions", self._versions()
            )
        elif (
            unseen := materialize_if_nonempty(self._unseen(blob_counts), "unseen-blobs")
        ) is not None:
            pending = _with_pending_rules(blobs, blob_counts, unseen)
        else:
            return
        _scan_blobs(pending, self._rules).write.mode("append").parquet(self._folder)

    def _unseen(self, blob_counts: DataFrame) -> DataFrame:
        """Return the blob ids that still need scanning, with their pending ``rule_versions``."""
        seen = lookup_join(self.entries(), blob_counts, "blob_id", "left_semi").groupBy(
            "blob_id"
        )
        seen = seen.agg(flatten(collect_set("rule_versions")).alias("seen"))
        missing = array_except(self._versions(), coalesce("seen", array()))
        return (
            blob_counts.join(seen, "blob_id", "left")
            .select("blob_id", missing.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])


def _deduplicate_blobs(blobs: DataFrame, blob_counts: DataFrame) -> DataFrame:
    """Deduplicate by ``blob_id``, using a Bloom filter to avoid shuffling unique blobs."""
    blob_key = col("blob_id")
    candidates, unique = BlockedBloomFilter(
        blob_counts.filter("count > 1"), blob_key
    ).split(blobs, blob_key)
    return unique.union(candidates.dropDuplicates(["blob_id"]))


def _with_pending_rules(
    blobs: DataFrame, blob_counts: DataFrame, unseen: DataFrame
) -> DataFrame:
    """Return one row per ``unseen`` blob, with its text and pending ``rule_versions``.

    Nearly all blobs have the same pending rules: either none, or a rule that has just changed.
    Only the texts of the remaining blobs need a join.
    """
    blob_key = col("blob_id")
    pending_rules = coalesce("rule_versions", array())
    rules_by_blob = blob_counts.join(unseen, "blob_id", "left").select(
        blob_key, pending_rules.alias("rule_versions")
    )
    rules_by_blob = materialize(rules_by_blob, "due-rules")
    most_common, _ = (
        rules_by_blob.groupBy("rule_versions").count().orderBy(desc("count")).first()
    )
    common_rules = lit(most_common).cast("array<string>")
    outliers, common_blobs = BlockedBloomFilter(
        rules_by_blob.filter(pending_rules != common_rules), blob_key
    ).split(blobs, blob_key)
    pending = outliers.dropDuplicates(["blob_id"]).join(unseen, "blob_id")
    if most_common:
        pending = pending.union(
            _deduplicate_blobs(common_blobs, blob_counts).withColumn(
                "rule_versions", common_rules
            )
        )
    return pending


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its ``rule_versions`` and return the new ledger rows.

    Spark's regex extraction returns no offsets, so a match's end is computed as the cumulative sum
    of match and gap lengths. The lengths are shuffled instead of the text, and only once.
    """
    matches = flatten(array(*map(_extract_matches, rules)))
    cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy("index")
    end = col("end")
    span = struct((end - col("length")).alias("start"), end, "rule_version")
    return (
        blobs.select("blob_id", "rule_versions", inline_outer(matches))
        .repartition("blob_id")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("counts"), span)).alias("spans"))
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match, and its finding's length."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("index"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    should_extract = is_pending & text.contains(rule.marker) & text.rlike(rule.pattern)
    return when(should_extract, transform(parts, to_match_struct)).otherwise(array())


def _mask_findings(text: str, findings_col: str, mask: str) -> Column:
    """Replace each contiguous run of characters covered by findings with ``mask``."""
    starts = sort_array(col(findings_col)["start"])
    ends = sort_array(col(findings_col)["end"])
    # With starts and ends sorted separately, unmasked text lies between an end and the next start.
    gaps = arrays_zip(
        array_prepend(ends, 0).alias("first"),
        array_append(starts, length(column(text))).alias("after"),
    )
    boundary_indices = (lit(0), size(findings_col))
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap["after"] > gap["first"])
        | index.isin(*boundary_indices),
    )

    def build_masked_text(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            offsets = sequence(gap["first"], gap["after"] - 1)
            gap_text = concat_ws(
                "", transform(offsets, lambda offset: characters[offset])
            )
            return when(gap["after"] > gap["first"], gap_text).otherwise("")

        return array_join(transform(gaps, extract_gap_text), mask)

    # Each substring call scans from the start of the text, which is slow with many findings. Split
    # into characters instead, wrapped in a single-element array so the split is evaluated once.
    return transform(array(split(column(text), "")), build_masked_text)[0]
