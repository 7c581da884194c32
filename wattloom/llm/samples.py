"""Deterministic, size-limited samples of labelled documents for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wattloom.llm.columns import text_or_empty
from wattloom.llm.shingles import minhash_bands, build_shingle_sets
from wattloom.llm.texts import make_text_udf
from wattloom.operators.tasks import repartition_for_compute
from wattloom.workspace import stage

_FAMILY_WORDS = 5


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` ids by hash, returning ``text``, ``label`` and a pseudorandom ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1 takes precedence on conflict.
    Exact and near duplicates that share a MinHash value are deduplicated per label, so they can't dominate the sample.
    """
    valid_labels = labels.where(col("label").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("label").cast("int")).alias("label")
        )
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.where(
        uniform_hash <= 2 * max_documents / max(valid_labels.count(), 1)
    )
    sampled_labels = broadcast(
        candidates.orderBy(uniform_hash, "doc_id").limit(max_documents)
    )
    minhash_udf = make_text_udf(
        lambda texts: [
            minhash_bands(tokens)[0]
            for tokens in build_shingle_sets(texts, _FAMILY_WORDS)
        ],
        "bigint",
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("family", minhash_udf("text"))
    )
    deduplicated = texts.groupBy("family", "label").agg(F.min("text").alias("text"))
    return stage(
        repartition_for_compute(
            deduplicated.select(
                "text", "label", xxhash64("text", "label").alias("draw")
            ),
            "draw",
        )
    )
