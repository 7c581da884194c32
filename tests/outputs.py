"""Helpers for inspecting job output without Spark."""

from pathlib import Path

import pandas as pd


def read_csv_folder(folder: Path) -> pd.DataFrame:
    files = sorted(folder.glob("*.csv"))
    assert files, f"no CSV file in {folder}"
    return pd.concat(
        [pd.read_csv(file, dtype={"region": str}) for file in files], ignore_index=True
    )


def get_single_file(folder: Path, pattern: str) -> Path:
    (file,) = folder.glob(pattern)
    return file


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of a table's Parquet files. Every write generates new file names."""
    return {str(file.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")}


def get_parent_dirs(files: set[str]) -> set[str]:
    return {str(Path(file).parent) for file in files}
