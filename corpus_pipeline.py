"""From raw documents to a training mix: drop toxic texts, boilerplate, near duplicates and leaks, then mix the sources.

    spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER

Each stage consumes the previous stage's output and preserves its columns. The result is checkpointed as Parquet in
shared storage and read back, so losing an executor only recomputes part of one stage. Every stage accepts null ids,
texts and sources, passes extra columns through, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattloom.llm.boilerplate import remove_boilerplate
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.tables import read_benchmark, read_documents, read_training_labels
from wattloom.llm.toxicity import drop_toxic, train_toxicity
from wattloom.session import build_session
from wattloom.workspace import create_scratch_folder, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop documents scoring 0.3 or more."""
    model = train_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in over 2% of a source's documents, and drop documents left empty as a result.

    Exact and near duplicates keep their body text, so that the next stage can retain one document per cluster.
    """
    return remove_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a 5-word shingle Jaccard similarity of 0.8 or more."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights of 1, 2 and 3, assigned round-robin."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each stage's intermediate tables once its output is written."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_scope():
            output_df = stage_fn(spark, docs, sf_dir)
            output_df.write.mode("append").parquet(checkpoint_dir)
        docs = spark.read.schema(output_df.schema).parquet(checkpoint_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("result", help="new folder for the mixed documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.result
    )
