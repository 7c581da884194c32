"""Missing value imputation for series."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, min_by, when

from wattloom.functions.numeric import clip
from wattloom.operators.series import Series


def fill_forward(series: Series, column: str) -> Series:
    return series.with_last_known(column, col(column))


def fill_backward(series: Series, column: str) -> Series:
    return series.with_next_known(column, col(column))


def fill_forward_backward(
    series: Series, column: str = "load_mw", if_empty: str = "zero"
) -> Series:
    """Forward-fill, then backward-fill, and record the fill method in ``filled_by``.

    ``if_empty`` sets how an all-null series is handled: ``zero`` fills it with 0 and ``drop`` removes it. Only leading
    nulls remain after the forward fill, so the backward fill uses the first non-null value and needs no second sort.
    """
    if if_empty not in ("zero", "drop"):
        raise ValueError(f"if_empty must be 'zero' or 'drop', not {if_empty!r}")
    value = col(column)
    first_non_null = min_by(value, when(value.isNotNull(), col("position")))
    with_fill_values = series.with_totals(
        {"first_value": first_non_null}
    ).with_last_known("earlier_value", value)
    if if_empty == "drop":
        with_fill_values = with_fill_values.keep_series(col("first_value").isNotNull())
    fill_method = (
        when(value.isNotNull(), "none")
        .when(col("earlier_value").isNotNull(), "forward")
        .when(col("first_value").isNotNull(), "backward")
        .otherwise("zero")
    )
    filled = with_fill_values.with_columns(
        {
            "filled_by": fill_method,
            column: coalesce(value, "earlier_value", "first_value", lit(0.0)),
        }
    )
    return filled.without("earlier_value", "first_value")


def fill_with_constant(
    series: Series, columns: Sequence[str], value: float = 0.0
) -> Series:
    return series.with_columns({name: coalesce(name, lit(value)) for name in columns})


def fill_with_means(
    series: Series, columns: Sequence[str], fit_on: Column | None = None
) -> Series:
    """Impute nulls with the series mean over the rows matching ``fit_on`` (default: all), or 0 if there is no mean.

    The fitted means are kept as ``<column>_mean``.
    """
    fit_values = {
        name: col(name) if fit_on is None else when(fit_on, col(name))
        for name in columns
    }
    stats = {"mean": avg, "least": F.min, "greatest": F.max}
    fitted = series.with_totals(
        {
            f"{name}_{stat}": agg_fn(fit_values[name])
            for name in columns
            for stat, agg_fn in stats.items()
        }
    )
    # Long sums accumulate floating-point error. Clipping the mean to [min, max] keeps a constant column constant.
    means = {
        f"{name}_mean": coalesce(
            clip(*(col(f"{name}_{stat}") for stat in stats)), lit(0.0)
        )
        for name in columns
    }
    filled = fitted.with_columns(means).with_columns(
        {name: coalesce(name, f"{name}_mean") for name in columns}
    )
    return filled.without(
        *(f"{name}_{stat}" for name in columns for stat in ("least", "greatest"))
    )
