"""Streaming jobs that incrementally maintain hourly tables and a status summary of the live load feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct, try_divide, xxhash64

from wattloom.functions.clock import SECONDS_PER_HOUR, to_second_index
from wattloom.functions.numeric import integer_divide
from wattloom.operators.enrich import with_hourly_weather, with_region_attributes
from wattloom.operators.grid import (
    get_min_max,
    hourly_loads,
    filter_on_the_hour,
    settled_loads,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.operators.lags import LAG_FEATURES, with_clock_lags
from wattloom.operators.pooling import part_statistics, pool_parts
from wattloom.sources.cells import CellTable, Journal, reading_journal
from wattloom.sources.feeds import is_late, union_weather_feeds, get_valid_observations
from wattloom.sources.sinks import publish
from wattloom.sources.tables import WEATHER, WEATHER_TABLES, empty_table, read_table
from wattloom.streaming.runner import (
    arrived_readings,
    lagged_cells,
    load_stream,
    read_stream,
    run_stream,
    set_aside,
    stream_layout,
)
from wattloom.workspace import (
    list_path_numbers,
    run_once,
    resolve_output_folder,
    stage,
    run_concurrently,
)

MAX_DELAY_HOURS = 48

_TOTALS_SCHEMA = (
    "region string, count bigint, mean double, variance double, least double, greatest double, "
    "last struct<ts: timestamp_ntz, received_at: timestamp_ntz, reading_id: bigint, load_mw: double>"
)


def stream_hourly_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each region's hourly mean, minimum and maximum load in ``hourly``.

    Readings more than 48 hours late are quarantined in ``too_late``, with redeliveries deduplicated.
    """
    folder = resolve_output_folder(spark, output, "stream_hourly_load")
    journal = reading_journal(spark, folder, stream_layout(spark, data_dir, folder))
    schema = (
        _build_hourly_schema("avg_load", "min_load", "max_load")
        + ", num_readings bigint"
    )
    table = CellTable(spark, f"{folder}/hourly", schema, journal.layout, is_hourly=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = journal.read(journal.append(arrived_readings(batch_df), batch_id))
        is_too_late = is_late(MAX_DELAY_HOURS)
        min_max_aggs = F.min("load_mw").alias("min_load"), F.max("load_mw").alias(
            "max_load"
        )
        hourly_df = hourly_loads(
            readings.where(~is_too_late), *min_max_aggs
        ).withColumnRenamed("load_mw", "avg_load")
        late_df = readings.where(is_too_late & (col("batch") == batch_id)).drop("batch")
        run_concurrently(
            spark,
            lambda: table.write(hourly_df),
            lambda: set_aside(late_df, f"{folder}/too_late", batch_id),
        )

    run_stream(load_stream(spark, data_dir), folder, process_batch)
    return table.read()


def stream_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain lag features in ``features``, recomputing the hours that depend on a late or revised reading."""
    folder = resolve_output_folder(spark, output, "stream_lag_features")
    journal = reading_journal(spark, folder, stream_layout(spark, data_dir, folder))
    table = CellTable(
        spark,
        f"{folder}/features",
        _build_hourly_schema("load_mw", *LAG_FEATURES),
        journal.layout,
        is_hourly=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_cells, input_cells = lagged_cells(
            journal.layout,
            journal.append(filter_on_the_hour(arrived_readings(batch_df)), batch_id),
        )
        table.write(
            with_clock_lags(settled_loads(journal.read(input_cells))), affected_cells
        )

    run_stream(load_stream(spark, data_dir), folder, process_batch)
    return table.read()


def stream_weather_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each region's hourly load with its station's weather into ``joined``, regardless of arrival order.

    The four feeds run as one query, so they share a checkpoint and never write to the table concurrently.
    """
    folder = resolve_output_folder(spark, output, "stream_weather_join")
    load_journal = reading_journal(
        spark, folder, stream_layout(spark, data_dir, folder)
    )
    weather_schema = "measure string, station_id bigint, ts timestamp_ntz, value double, batch bigint"
    weather_journal = Journal(
        spark,
        f"{folder}/weather",
        weather_schema,
        load_journal.layout,
        key="station_id",
        repeats_count=True,
    )
    table = CellTable(
        spark,
        f"{folder}/joined",
        _build_hourly_schema("load_mw", *WEATHER),
        load_journal.layout,
        is_hourly=True,
    )
    regions = read_table(spark, data_dir, "grid_regions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_load = col("measure").isNull()
        load_cells, weather_cells = run_concurrently(
            spark,
            lambda: load_journal.append(
                arrived_readings(batch_df.where(is_load)), batch_id
            ),
            lambda: weather_journal.append(
                get_valid_observations(batch_df.where(~is_load)), batch_id
            ),
        )
        updated_station_days = (
            weather_journal.read(weather_cells)
            .where(col("batch") == batch_id)
            .select("station_id", col("ts").cast("date"))
        )
        readings = load_journal.read(
            load_cells
            | load_journal.cells_of(
                updated_station_days.distinct().join(regions, "station_id")
            )
        )
        observations = weather_journal.read(
            weather_journal.cells_of(
                with_region_attributes(readings, regions, "station_id")
            )
        )
        table.write(with_hourly_weather(hourly_loads(readings), observations, regions))

    weather_stream = union_weather_feeds(
        {
            measure: read_stream(spark, data_dir, name)
            for measure, name in WEATHER_TABLES.items()
        }
    )
    run_stream(
        load_stream(spark, data_dir).unionByName(
            weather_stream, allowMissingColumns=True
        ),
        folder,
        process_batch,
    )
    return table.read()


def stream_region_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """After each batch, publish every region's load statistics, latest reading and hours since it last reported.

    Each batch merges its new readings into the previous totals. Output is double-buffered: a batch writes to the
    inactive slot under ``status`` and adds a commit marker last, so ``read_status`` always sees a complete summary.
    """
    folder = resolve_output_folder(spark, output, "stream_region_status")
    journal = reading_journal(spark, folder, stream_layout(spark, data_dir, folder))

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = journal.read(
            journal.append(arrived_readings(batch_df), batch_id)
        ).where(col("batch") == batch_id)
        previous_totals = _read_latest_snapshot(spark, folder, "totals") or empty_table(
            spark, _TOTALS_SCHEMA
        )
        partial_aggs = previous_totals.unionByName(
            _compute_partial_status(new_readings)
        )
        totals = pool_parts(
            partial_aggs, ["region"], F.max("last").alias("last")
        ).select(partial_aggs.columns)
        publish(
            _summarise_totals(
                publish(totals, _get_slot_path(folder, batch_id, "totals"))
            ),
            _get_slot_path(folder, batch_id, "summary"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_once(
            spark,
            f"{_get_slot_path(folder, batch_id, 'summary')}/_batch_{batch_id}",
            lambda: update_status(batch_df, batch_id),
        )

    run_stream(load_stream(spark, data_dir), folder, process_batch)
    return read_status(spark, folder)


def read_status(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed summary from the output folder of ``stream_region_status``."""
    return _read_latest_snapshot(spark, folder, "summary") or _summarise_totals(
        empty_table(spark, _TOTALS_SCHEMA)
    )


def _compute_partial_status(readings: DataFrame) -> DataFrame:
    """Return two partial aggregate rows per region: its load statistics and its ``last`` reading.

    ``max`` over a struct forces a sort-based aggregation, so its input is first filtered to each region's latest time.
    """
    region_stats = stage(
        readings.groupBy("region").agg(
            *part_statistics("load_mw"), F.max("ts").alias("ts")
        )
    )
    join_key = xxhash64("region", "ts").alias("moment")
    latest_readings = readings.select("*", join_key).join(
        broadcast_if_small(region_stats.select(join_key)), "moment", "left_semi"
    )
    last_reading_agg = F.max(
        struct("ts", "received_at", "reading_id", "load_mw")
    ).alias("last")
    return region_stats.drop("ts").unionByName(
        latest_readings.groupBy("region").agg(last_reading_agg),
        allowMissingColumns=True,
    )


def _summarise_totals(totals: DataFrame) -> DataFrame:
    count = col("count")
    _, max_second_index = get_min_max(totals, to_second_index(col("last.ts")))
    return totals.select(
        "region",
        count.alias("num_readings"),
        col("mean").alias("avg_load"),
        col("least").alias("min_load"),
        col("greatest").alias("max_load"),
        sqrt(try_divide(col("variance") * count, count - 1)).alias("std_load"),
        col("last.ts").alias("last_ts"),
        col("last.load_mw").alias("last_load_mw"),
        integer_divide(
            lit(max_second_index) - to_second_index(col("last.ts")), SECONDS_PER_HOUR
        ).alias("silent_hours"),
    )


def _build_hourly_schema(*measures: str) -> str:
    return ", ".join(
        ["region string", "ts timestamp_ntz", *(f"{name} double" for name in measures)]
    )


def _get_slot_path(folder: str, batch_id: int, table: str) -> str:
    return f"{folder}/status/slot_{batch_id % 2}/{table}"


def _read_latest_snapshot(
    spark: SparkSession, folder: str, table: str
) -> DataFrame | None:
    committed_batch_ids = list_path_numbers(
        spark, f"{folder}/status/slot_*/summary/_batch_*"
    )
    return (
        spark.read.parquet(_get_slot_path(folder, max(committed_batch_ids), table))
        if committed_batch_ids
        else None
    )
