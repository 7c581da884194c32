"""Calendar features of wall-clock timestamps and their encodings as model inputs."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofweek,
    get,
    hour,
    lit,
    month,
    sin,
    weekday,
    weekofyear,
    when,
    year,
)

# Meteorological seasons: three months each, starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")


def is_weekend(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(time) >= 5).cast("int")


def weekend_label(flag: Column) -> Column:
    return when(flag == 1, "Weekend").when(flag == 0, "Weekday")


def season(time: Column) -> Column:
    return get(lit(list(SEASONS)), (month(time) % 12 / 3).cast("int"))


def cyclic_angle(value: Column, period: int) -> Column:
    """Convert a periodic value to radians for cyclical encoding, so that the last and first values are adjacent."""
    return 2 * math.pi * value / period


# ``dow`` ranges from 1 (Sunday) to 7 (Saturday), ``dayofweek`` from 0 (Monday) to 6 (Sunday); ``week`` is the ISO week.
_CALENDAR_EXTRACTORS = {
    "day": lambda time: time.cast("date"),
    "hour": hour,
    "dow": dayofweek,
    "dayofweek": weekday,
    "week": weekofyear,
    "month": month,
    "year": year,
    "season": season,
    "is_weekend": is_weekend,
    "hour_sin": lambda time: sin(cyclic_angle(hour(time), 24)),
    "hour_cos": lambda time: cos(cyclic_angle(hour(time), 24)),
    "dayofweek_sin": lambda time: sin(cyclic_angle(weekday(time), 7)),
    "dayofweek_cos": lambda time: cos(cyclic_angle(weekday(time), 7)),
}

CYCLIC_COLUMNS = ("hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos")


def calendar_columns(time: Column, *names: str) -> dict[str, Column]:
    """Return the requested calendar columns (all by default) as a mapping for ``withColumns``."""
    return {
        name: _CALENDAR_EXTRACTORS[name](time) for name in names or _CALENDAR_EXTRACTORS
    }
