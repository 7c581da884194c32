"""Test that CSV parsing gives the same rows regardless of file count or number of input splits."""

import gzip

import pytest

from tests.tables import to_spark_df, timestamp_at
from wattloom.sources.exports import read_exports_folder, parse_exports_table

LONG_EXPORT = "\ufeff\n\r\ntime,load\r\n" + "".join(
    f'"{timestamp_at(n)}",{n}\r\n' + "\n" * (n % 3) for n in range(1, 601)
)


@pytest.fixture(scope="module")
def small_splits(spark):
    """Return a session that reads files in 1 kB splits and rejects whole-file binary reads above that size."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    return session


def test_line_numbers_are_preserved_across_input_splits(small_splits, tmp_path):
    csv_by_region = {
        "LONG": LONG_EXPORT,
        "Ö 50%": f"a,b,c\nnoon\n{timestamp_at(0)},1\r2\n{timestamp_at(1)},3",
        "BLANK": "\n\r\n",
        "ONE": "a\n1,2",
    }
    for region, content in csv_by_region.items():
        (tmp_path / f"{region}.csv").write_bytes(content.encode())
    files_df = to_spark_df(
        small_splits,
        "load_files",
        [
            (0, region, "", timestamp_at(0), content)
            for region, content in csv_by_region.items()
        ],
    )
    expected = [("LONG", n, timestamp_at(n), n) for n in range(1, 601)]
    expected += [
        ("Ö 50%", 1, None, None),
        ("Ö 50%", 2, timestamp_at(0), None),
        ("Ö 50%", 3, timestamp_at(1), 3),
    ]
    for exports in (
        read_exports_folder(small_splits, str(tmp_path)),
        parse_exports_table(files_df),
    ):
        assert (
            sorted(exports.rows.select("region", "line_no", "ts", "load_mw").collect())
            == expected
        )
        rejection_reasons = dict(exports.rejected.select("region", "reason").collect())
        assert rejection_reasons == {
            "BLANK": "no_lines",
            "ONE": "fewer_than_two_columns",
        }
