"""A quality classifier built from a small set of interpretable rules over text statistics.

The rules are fitted on a bounded sample of labelled documents. Both the statistics and the rules are native Spark
expressions, so scoring a corpus takes a single scan with no Python UDFs and no shuffle.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    endswith,
    inline_outer,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    try_divide,
)

from wattloom.llm.columns import text_or_empty
from wattloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from wattloom.llm.samples import sample_labelled_documents
from wattloom.llm.texts import ensure_min_partitions
from wattloom.workspace import scratch_scope

QUALITY_THRESHOLD = 0.7

_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "marks": r"[.,;:?]",
    "symbols": r"[!#$%&*+/<=>@\[\\\]^_`{|}~•…�]",
}

log = logging.getLogger(__name__)


def compute_text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Compute statistics over each full text, passing through the ``carried`` columns. Null or empty texts yield 0."""
    text = col("text")
    texts = docs.select(*carried, text_or_empty().alias("text"))
    texts = _select_without_inlining(
        texts,
        [*carried, "text"],
        words=regexp_extract_all(text, lit(r"\S+"), 0),
        lines=split(text, "\n"),
    )
    lines = array_remove("lines", "")
    counts = _select_without_inlining(
        texts,
        carried,
        characters=length(text),
        words=size("words"),
        distinct_words=size(array_distinct("words")),
        lines=size(lines),
        distinct_lines=size(array_distinct(lines)),
        ended_lines=size(F.filter(lines, lambda line: endswith(rtrim(line), lit(".")))),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    )
    return _select_without_inlining(
        counts,
        carried,
        words=col("words").cast("double"),
        characters_per_word=_safe_ratio("characters", "words"),
        words_per_line=_safe_ratio("words", "lines"),
        distinct_word_share=_safe_ratio("distinct_words", "words"),
        vocabulary_growth=_safe_ratio(log1p("distinct_words"), log1p("words")),
        distinct_line_share=_safe_ratio("distinct_lines", "lines"),
        ended_line_share=_safe_ratio("ended_lines", "lines"),
        **{
            f"{name}_share": _safe_ratio(name, "characters")
            for name in _CHARACTER_CLASSES
        },
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> RuleEnsemble:
    """Fit rules to the ``label`` of up to ``max_documents`` IDs. The score is constant if either class is missing."""
    with scratch_scope():
        features_df = compute_text_statistics(
            sample_labelled_documents(docs, labels, max_documents), "label", "draw"
        )
        sample = features_df.toArrow().sort_by("draw")
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    ensemble = fit_rule_ensemble(features, sample["label"].to_numpy())
    log.info("Quality rules from %d documents:\n%s", sample.num_rows, ensemble)
    return ensemble


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row. Scores at or above ``threshold`` predict 1."""
    features_df = compute_text_statistics(
        ensure_min_partitions(docs.select("doc_id", "text")), "doc_id"
    )
    scored = features_df.select("doc_id", ensemble.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_without_inlining(
    rows: DataFrame, carried: Sequence[str], **columns: Column
) -> DataFrame:
    """Select through a generator expression so the optimiser doesn't inline expensive expressions at every use."""
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*carried, inline_outer(array(computed)))


def _safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
