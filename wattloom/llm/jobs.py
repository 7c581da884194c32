"""Jobs that run each operator with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from wattloom.llm import personal_data, secret_scan
from wattloom.llm.boilerplate import strip_boilerplate
from wattloom.llm.chunk_dedup import find_copies
from wattloom.llm.columns import text_or_empty
from wattloom.llm.decontamination import report_contamination
from wattloom.llm.language import identify_languages, fit_language_filters
from wattloom.llm.mixing import plan_mix
from wattloom.llm.near_duplicates import jaccard_components
from wattloom.llm.quality import score_quality, train_quality
from wattloom.llm.spans import Rule, filter_spans_by_kind, format_spans
from wattloom.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from wattloom.llm.toxicity import score_toxicity, train_toxicity


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using Bloom filters fitted on the training split."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_filters(docs.where(~is_held_out())))
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Runs that share a ``ledger`` are incremental and scan only new content."""
    return _summarize_spans(
        secret_scan.scan_versions(read_documents(spark, data_dir), ledger),
        secret_scan.BASE_RULES,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 between their 3-word shingles."""
    return jaccard_components(read_documents(spark, data_dir), width=3, threshold=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled into a mix whose source weights cycle through 1, 2 and 3."""
    return plan_mix(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept among its exact duplicates."""
    checksum = sha2(text_or_empty(), 256).alias("text_sha256")
    return find_copies(read_documents(spark, data_dir), carried=[checksum]).drop(
        "recipe"
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip lines that appear in over 2% of a source's documents. Duplicate documents keep their body text."""
    return strip_boilerplate(read_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, detected by fixed rules and by contexts learned from their matches."""
    return _summarize_spans(
        personal_data.find_personal_data(read_documents(spark, data_dir)),
        personal_data.BASE_RULES,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a neural network fitted on the training split."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        score_toxicity(
            docs, train_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality using rules fitted on the training split."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        score_quality(
            docs, train_quality(docs, read_training_labels(spark, data_dir, "quality"))
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document copies or paraphrases."""
    return report_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def _with_held_out_flag(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def _summarize_spans(findings: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    """Return each row's span count per base rule, a checksum of those spans, and all spans formatted as a string."""
    kinds = [rule.kind for rule in base_rules]
    return findings.select(
        "doc_id",
        *(
            size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind("spans", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
