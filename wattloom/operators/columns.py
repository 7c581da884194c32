"""Column selection and type coercion for DataFrames whose schema is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import NumericType

from wattloom.functions.numeric import finite_or_default
from wattloom.functions.text import parse_number

# Candidate names for the forecast target column, in order of preference.
TARGET_COLUMNS = ("load_mw", "load_scaled", "value")


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name may contain dots or other punctuation."""
    return col("`" + name.replace("`", "``") + "`")


def find_first_column(
    columns: Sequence[str], candidates: Sequence[str], description: str
) -> str:
    first_match = next((name for name in candidates if name in columns), None)
    if first_match is None:
        raise ValueError(
            f"Found no {description}; expected one of {', '.join(candidates)}"
        )
    return first_match


def find_target_column(df: DataFrame) -> str:
    return find_first_column(df.columns, TARGET_COLUMNS, "target column")


def get_numeric_features(df: DataFrame, *excluded: str) -> list[str]:
    """Return the numeric column names, except the target and identifiers given in ``excluded``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def cast_to_finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, replacing unparseable strings, NaN and infinities with null."""
    string_cols = get_string_columns(df)
    return df.withColumns(
        {
            name: (
                parse_number(quoted(name))
                if name in string_cols
                else finite_or_default(quoted(name).cast("double"))
            )
            for name in columns
        }
    )


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Profile each string column in one scan: counts of null, numeric and other values, and the numeric range."""
    string_cols = get_string_columns(df)
    parsed_df = df.select(
        *(
            quoted(name).isNull().alias(f"null_{index}")
            for index, name in enumerate(string_cols)
        ),
        *(
            parse_number(quoted(name)).alias(f"number_{index}")
            for index, name in enumerate(string_cols)
        ),
    )

    def build_column_stats(index: int, name: str) -> Column:
        null_count = count_if(f"null_{index}")
        numeric_count = count(f"number_{index}")
        return struct(
            lit(name).alias("column_name"),
            null_count.alias("null_values"),
            numeric_count.alias("numeric_values"),
            (count("*") - null_count - numeric_count).alias("other_values"),
            (numeric_count > 0).alias("is_numeric"),
            F.min(f"number_{index}").alias("min_value"),
            F.max(f"number_{index}").alias("max_value"),
        )

    stats_df = parsed_df.agg(
        array(
            *(build_column_stats(index, name) for index, name in enumerate(string_cols))
        ).alias("findings")
    )
    return stats_df.select(inline("findings"))


def coerce_numeric(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every string column with at least one numeric value to double, except those in ``keep``."""
    candidates = [quoted(name) for name in get_string_columns(df) if name not in keep]
    if not candidates:
        return df
    numeric_cols_df = (
        profile_string_columns(df.select(*candidates))
        .where("is_numeric")
        .select("column_name")
    )
    return cast_to_finite_doubles(
        df, [row.column_name for row in numeric_cols_df.collect()]
    )
