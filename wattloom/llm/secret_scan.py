"""Incremental secret scanning backed by a ledger of scanned blobs, using only built-in Spark functions.

Each file version is content-addressed by its SHA-256. The ledger stores the findings per (blob, rule version) pair,
so a run scans only the pairs that are missing: new content, or a new or changed rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    inline_outer,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattloom.llm.columns import text_or_empty
from wattloom.llm.spans import SPANS_TYPE, Rule, merge_spans_by_start, empty_spans
from wattloom.operators.joins import salted_join
from wattloom.workspace import ensure_folder, create_scratch_folder, stage

_LEDGER_SCHEMA = f"blob binary, rule_version string, spans {SPANS_TYPE}"
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""


def _assigns_long_value(match: Column) -> Column:
    return length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12


BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, _assigns_long_value),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a well-known format: PEM keys, JSON Web Tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}+:[^\s/@]{6,128}+@"),
)


def scan_versions(
    versions: DataFrame,
    ledger_dir: str | None = None,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
) -> DataFrame:
    """Scan each row's ``text`` for secrets, returning the version's ``keys``, its ``blob`` hash and its ``spans``.

    ``ledger_dir`` is shared across runs; if omitted, the run starts from an empty ledger. Spans are sorted by start,
    then by the order of ``rules``. Null text is treated as empty and has no spans. Rows with null or duplicate keys
    are preserved. Each ledger row is self-contained, so interrupted or repeated runs leave the ledger consistent.
    """
    spark = versions.sparkSession
    ledger_dir = (
        ensure_folder(spark, ledger_dir) if ledger_dir else create_scratch_folder(spark)
    )
    contents = versions.select(
        struct(*keys).alias("path"), xxhash64(*keys).alias("path_key"), "text"
    )
    contents = contents.withColumn("blob", unhex(sha2(text_or_empty(), 256)))
    paths = stage(contents.drop("text"))
    unscanned = stage(
        _find_unscanned_blobs(
            paths, _read_ledger_entries(spark, ledger_dir, rules), len(rules)
        )
    )
    if not unscanned.isEmpty():
        _scan_blobs(contents.join(unscanned, ["blob", "path_key"]), rules).write.mode(
            "append"
        ).parquet(ledger_dir)
    findings = salted_join(
        paths,
        _aggregate_findings(_read_ledger_entries(spark, ledger_dir, rules), rules),
        ["blob"],
        "left",
    )
    return findings.select(
        "path.*", "blob", coalesce("spans", empty_spans()).alias("spans")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob`` with a ``rule_version``, including the detected ``spans``."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _read_ledger_entries(
    spark: SparkSession, ledger_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    return read_ledger(spark, ledger_dir).where(
        col("rule_version").isin([rule.version for rule in rules])
    )


def _find_unscanned_blobs(
    paths: DataFrame, entries: DataFrame, rule_count: int
) -> DataFrame:
    """Return blobs missing a ledger entry, each with one source path and the rule versions already run (``seen``)."""
    scanned_versions = entries.groupBy("blob").agg(
        collect_set("rule_version").alias("seen")
    )
    blobs = (
        paths.groupBy("blob")
        .agg(F.min("path_key").alias("path_key"))
        .join(scanned_versions, "blob", "left")
    )
    return blobs.withColumn("seen", coalesce("seen", array())).where(
        size("seen") < rule_count
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def build_entry(rule: Rule) -> Column:
        entry = struct(
            lit(rule.version).alias("rule_version"),
            rule.spans(text_or_empty()).alias("spans"),
        )
        return when(~array_contains("seen", rule.version), entry)

    return blobs.select(
        "blob", inline_outer(array_compact(array(*map(build_entry, rules))))
    )


def _aggregate_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    spans_per_rule = (
        F.max(when(col("rule_version") == rule.version, col("spans"))) for rule in rules
    )
    spans = merge_spans_by_start(
        [coalesce(rule_spans, empty_spans()) for rule_spans in spans_per_rule]
    )
    return entries.where(size("spans") > 0).groupBy("blob").agg(spans.alias("spans"))
