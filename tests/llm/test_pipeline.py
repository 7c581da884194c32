"""Test the full pipeline on a corpus seeded with a case for each stage, and the jobs on the sample tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, length

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)
from tests.outputs import list_data_files
from wattloom.cli import main
from wattloom.llm import jobs
from wattloom.llm.__main__ import CORPUS_PROGRAM
from wattloom.llm.tables import read_documents, read_training_labels
from wattloom.workspace import stage

BENCHMARK_ITEM = random_text(7000, 30)
TOXIC = set(range(0, 300, 10))
ONLY_MENU = {301}
COPIES = {302, 303}
LEAKS = {304}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # "zorch" is a made-up word that stands in for toxic language.
    texts = [
        f"{random_text(n, 50)}{' zorch zorch' * (n in TOXIC)} {random_text(n + 500, 50)}"
        for n in range(301)
    ]
    texts += [
        "",
        texts[1],
        replace_random_words(texts[2], 0, 1),
        f"{random_text(304)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (n, f"Home | About\n{text}", "aa", f"site{n % 3}")
        for n, text in enumerate(texts)
    ] + edge_case_rows()
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels = pa.table(
        {"doc_id": range(200), "toxic": [int(n in TOXIC) for n in range(200)]}
    )
    pq.write_table(labels, path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_stages_drop_expected_documents_and_match_full_run(spark, folder):
    docs_df, dropped_ids = read_documents(spark, folder), {}
    for name, stage_fn in corpus_pipeline.STAGES:
        filtered_df = stage(stage_fn(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = {
            row[0]
            for row in set(collect_sorted_rows(docs_df, "doc_id"))
            - set(collect_sorted_rows(filtered_df, "doc_id"))
        }, filtered_df
    assert dropped_ids.pop("source_mixing")
    assert dropped_ids == {
        "toxicity": TOXIC,
        "line_dedup": ONLY_MENU,
        "near_duplicates": COPIES,
        "decontamination": LEAKS,
    }
    assert docs_df.where(
        col("text").contains("Home") | (col("n_chars") != length("text"))
    ).isEmpty()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(docs_df)


def test_all_stages_handle_empty_input(spark, folder):
    docs_df = read_documents(spark, folder).limit(0)
    for _, stage_fn in corpus_pipeline.STAGES:
        docs_df = stage(stage_fn(spark, docs_df, folder))
    assert docs_df.count() == 0


def test_held_out_labels_are_excluded_from_training(spark, sample):
    held_out_df = jobs.quality_scores(spark, sample).where("held_out")
    assert 30 < held_out_df.count() < 70
    assert held_out_df.join(
        read_training_labels(spark, sample, "quality"), "doc_id"
    ).isEmpty()


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample):
    predictions_df = (
        jobs.language_predictions(spark, sample)
        .where("held_out")
        .join(read_documents(spark, sample), "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.9
    )


def test_cli_rerun_with_ledger_skips_scanned_documents(spark, sample, tmp_path):
    args = [
        "secret_findings",
        f"--input={sample}",
        f"--ledger={tmp_path}/ledger",
        f"--result={tmp_path}/found",
    ]
    main(args, spark, CORPUS_PROGRAM)
    ledger_files = list_data_files(tmp_path / "ledger")
    findings = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/found"))
    main(args, spark, CORPUS_PROGRAM)
    assert (
        list_data_files(tmp_path / "ledger") == ledger_files
        and collect_sorted_rows(spark.read.parquet(f"{tmp_path}/found")) == findings
    )
