"""Resample irregular readings to an hourly grid.

Grid points are generated per region in chunks of bounded size. This avoids a cross join of regions and hours,
and no array or task grows with the length of the time span.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    from_hour_index,
    from_second_index,
    to_hour_index,
    truncate_to_hour,
    to_second_index,
)
from wattloom.functions.numeric import integer_divide
from wattloom.operators.keyed import KeyedRows
from wattloom.operators.profile import top_n_per_group
from wattloom.operators.series import Series
from wattloom.operators.tasks import repartition_for_compute

_CHUNK_STEPS = 1024
_WORD_BITS = 64


def hourly_loads(readings: DataFrame, *more: Column) -> DataFrame:
    """Return the mean ``load_mw``, ``num_readings`` and any extra aggregates per region and hour (``ts``)."""
    by_hour = readings.groupBy("region", truncate_to_hour(col("ts")).alias("_hour"))
    hourly_df = by_hour.agg(
        avg("load_mw").alias("load_mw"), count("*").alias("num_readings"), *more
    )
    return hourly_df.withColumnRenamed("_hour", "ts")


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    return readings.where(col("ts") == truncate_to_hour(col("ts")))


def settled_loads(readings: DataFrame) -> DataFrame:
    """Keep the most recently received reading for each region and timestamp."""
    latest_df = top_n_per_group(
        readings,
        ["region", "ts"],
        [desc("received_at"), desc("reading_id")],
        1,
        "version",
    )
    return latest_df.select("region", "ts", "load_mw")


def get_min_max(df: DataFrame, value: Column) -> tuple:
    """Return the global minimum and maximum of ``value``, or ``(None, None)`` if it has no non-null values."""
    return tuple(df.agg(F.min(value), F.max(value)).first())


def build_common_spans(
    regions: DataFrame, first_step: int | None, last_step: int | None
) -> DataFrame:
    """Assign the same step range to every distinct region."""
    bounds = {
        "first_step": lit(first_step).cast("bigint"),
        "last_step": lit(last_step).cast("bigint"),
    }
    return regions.select("region").distinct().withColumns(bounds)


def get_region_spans(hourly_df: DataFrame) -> DataFrame:
    """Return the first and last hour index of each region."""
    hour = to_hour_index(col("ts"))
    return hourly_df.groupBy("region").agg(
        F.min(hour).alias("first_step"), F.max(hour).alias("last_step")
    )


def find_missing_steps(df: DataFrame, step: Column, spans: DataFrame) -> DataFrame:
    """Return each ``step`` from a region's ``first_step`` to its ``last_step`` in ``spans`` that has no row."""
    word = col("_word")
    first_step = col("first_step")
    last_step = col("last_step")
    step_index = col("step")
    # Encode the existing steps as a bitmap before the shuffle, one bit per step.
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (step_index % _WORD_BITS).cast("int")
    )
    by_word = df.withColumn("step", step).groupBy(
        "region", integer_divide(step_index, _WORD_BITS).alias("_word")
    )
    all_words = explode(
        sequence(
            integer_divide(first_step, _WORD_BITS),
            integer_divide(last_step, _WORD_BITS),
        )
    )
    words_df = repartition_for_compute(
        spans.withColumn("_word", all_words), "region", "_word"
    )
    bitmaps_df = words_df.join(
        by_word.agg(bit_or(bit_mask).alias("_seen")), ["region", "_word"], "left"
    )
    bitmap = coalesce("_seen", lit(0))
    word_steps = sequence(
        greatest(word * _WORD_BITS, first_step),
        least((word + 1) * _WORD_BITS - 1, last_step),
    )
    candidates_df = bitmaps_df.where(bit_count(bitmap) < _WORD_BITS).withColumn(
        "step", explode(word_steps)
    )
    return candidates_df.where(bitmap.bitwiseAND(bit_mask) == 0).select(
        *spans.columns, "step"
    )


def add_missing_hours(
    hourly_df: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Add a null-valued row for each missing hour within ``spans``, which defaults to each region's own range."""
    missing_steps = find_missing_steps(
        hourly_df,
        to_hour_index(col("ts")),
        get_region_spans(hourly_df) if spans is None else spans,
    )
    missing_rows = missing_steps.withColumn("ts", from_hour_index(col("step"))).drop(
        "step", "first_step", "last_step"
    )
    return hourly_df.unionByName(missing_rows, allowMissingColumns=True)


def align_to_hourly_grid(
    readings: DataFrame, fill_value: float | None = 0.0, on_duplicate: str = "keep"
) -> tuple[DataFrame, int]:
    """Align all regions to a shared hourly grid that starts at the earliest timestamp overall.

    Off-grid readings are dropped, and steps without a load get ``fill_value``. ``on_duplicate`` handles multiple
    readings on one step: ``keep`` retains them all, ``mean`` averages them and ``first`` takes the lowest load.
    Returns the ``region, ts, load_mw`` rows and the number of steps.
    """
    second = to_second_index(col("ts"))
    start, end = get_min_max(readings, second)
    if start is None:
        return (
            readings.select("region", "ts", "load_mw").where(col("ts").isNotNull()),
            0,
        )
    num_steps = (end - start) // SECONDS_PER_HOUR + 1
    on_grid = readings.where((second - start) % SECONDS_PER_HOUR == 0).select(
        "region", "ts", "load_mw"
    )
    missing_steps = find_missing_steps(
        on_grid,
        integer_divide(second - start, SECONDS_PER_HOUR),
        build_common_spans(readings, 0, num_steps - 1),
    )
    if on_duplicate != "keep":
        agg_fn = {"mean": avg, "first": F.min}[on_duplicate]
        on_grid = on_grid.groupBy("region", "ts").agg(
            agg_fn("load_mw").alias("load_mw")
        )
    missing_rows = missing_steps.select(
        "region", from_second_index(col("step") * SECONDS_PER_HOUR + start).alias("ts")
    )
    grid = on_grid.unionByName(missing_rows, allowMissingColumns=True)
    return grid.withColumn("load_mw", coalesce("load_mw", lit(fill_value))), num_steps


def interpolate_hours(readings: KeyedRows) -> DataFrame:
    """Linearly interpolate the load at every full hour within each region's time range."""
    second = to_second_index(col("ts")).alias("at")
    points = readings.map(
        lambda df: df.groupBy("region", second).agg(avg("load_mw").alias("load"))
    )
    series = Series.of(points, ["at"], margin=1)
    lag_cols = {
        "from": lag("at").over(series.window),
        "from_load": lag("load").over(series.window),
    }
    end = col("at")
    start = col("from")
    hour = col("hour")

    first_hour = integer_divide(
        coalesce(start, end - 1) + SECONDS_PER_HOUR, SECONDS_PER_HOUR
    )
    last_hour = integer_divide(end, SECONDS_PER_HOUR)
    segments = series.with_columns(lag_cols).done().where(first_hour <= last_hour)
    chunks = segments.withColumn(
        "piece", explode(sequence(first_hour, last_hour, lit(_CHUNK_STEPS)))
    )
    chunk_end = least(col("piece") + _CHUNK_STEPS - 1, last_hour)
    hourly_df = chunks.withColumn("hour", explode(sequence("piece", chunk_end)))

    is_interpolated = hour * SECONDS_PER_HOUR != end
    interpolated_load = col("from_load") + (col("load") - col("from_load")) * (
        (hour * SECONDS_PER_HOUR - start) / (end - start)
    )
    return hourly_df.select(
        "region",
        from_hour_index(hour).alias("ts"),
        when(is_interpolated, interpolated_load)
        .otherwise(col("load"))
        .alias("load_mw"),
        is_interpolated.alias("interpolated"),
    )
