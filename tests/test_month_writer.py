"""Test that direct writes of month partitions to a mounted disk, which save file-system calls, match Spark's writer."""

from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from tests.tables import timestamp_at
from wattloom.operators.tasks import key_groups
from wattloom.sources import partitioned


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (region, ts)
        for region in ("A", "a/b=%", "\xc9", "", None)
        for ts in (timestamp_at(0), timestamp_at(1), timestamp_at(900), None)
    ]
    df = spark.createDataFrame(records, "region string, ts timestamp_ntz")
    extra_exprs = (
        "date(ts) day",
        "hour(ts) hour",
        "ts IS NULL untimed",
        "double('NaN') load",
        "float(1.5) share",
        "7L id",
    )
    return partitioned.with_year_month(df.selectExpr("*", *extra_exprs), "ts")


def test_direct_write_uses_arrow_and_matches_spark_writer(spark, rows, tmp_path):
    def write_and_read_back(name):
        partitioned.write_by_month(rows, str(tmp_path / name), ["ts"])
        df = partitioned.read_partitioned(spark, str(tmp_path / name))
        files = (tmp_path / name).glob("*/*/*/*")
        partition_dirs = {file.parent.relative_to(tmp_path / name) for file in files}
        return (
            df.schema,
            sorted(map(str, df.collect())),
            partition_dirs,
            (tmp_path / name / "_SUCCESS").exists(),
        )

    direct_result = write_and_read_back("direct")
    assert all(
        b"parquet-cpp-arrow" in file.read_bytes()
        for file in tmp_path.glob("direct/*/*/*/*")
    )
    with patch.object(partitioned, "mounted_path", return_value=None):
        assert (
            direct_result == write_and_read_back("by_spark")
            and len(direct_result[1]) == 20
        )


def test_failed_write_commits_no_partitions_and_retry_cleans_up(spark, rows, tmp_path):
    def failing_key_groups(batches, keys):
        yield from key_groups(batches, keys)
        raise OSError("a failure made up for the test")

    with patch.object(partitioned, "key_groups", failing_key_groups), pytest.raises(
        PythonException, match="made up"
    ):
        partitioned.write_by_month(rows, str(tmp_path), ["ts"])
    assert not list(tmp_path.glob("region=*")) and not (tmp_path / "_SUCCESS").exists()
    assert partitioned.publish_by_month(rows, str(tmp_path), ["ts"]).count() == 20
    assert not list(tmp_path.glob("_pending*"))
