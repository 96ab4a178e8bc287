"""Column layouts of the weather pipeline layers.

Every schema is derived from one ordered list of hourly measures, so a
different variable set only needs a different ``MEASURES`` tuple.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Measure:
    """One hourly variable requested from the weather service.

    ``whole`` marks percentages that the service writes as numbers but the
    tables store as integers.
    """

    name: str
    whole: bool = False

    @property
    def dtype(self) -> T.DataType:
        return T.LongType() if self.whole else T.DoubleType()


# Hourly variables requested from the weather service, in request order,
# which is also their column order in Bronze.
MEASURES: tuple[Measure, ...] = (
    Measure("temperature_2m"),
    Measure("relative_humidity_2m", whole=True),
    Measure("apparent_temperature"),
    Measure("precipitation"),
    Measure("wind_speed_10m"),
    Measure("surface_pressure"),
    Measure("cloud_cover", whole=True),
)

# Column order of the measures in the typed Silver table.
SILVER_MEASURE_ORDER: tuple[str, ...] = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "surface_pressure",
    "cloud_cover",
)

LOCATION_COLUMNS: tuple[str, ...] = ("city", "country", "latitude", "longitude")
# Columns that Silver declares NOT NULL besides the key.
REQUIRED_COLUMNS: tuple[str, ...] = ("country", "latitude", "longitude")
SILVER_KEY: tuple[str, ...] = ("city", "time")
GOLD_KEYS: tuple[str, ...] = ("city", "country", "latitude", "longitude", "fecha")


def measure_names(measures: tuple[Measure, ...] = MEASURES) -> list[str]:
    return [m.name for m in measures]


def _measure(name: str, measures: tuple[Measure, ...] = MEASURES) -> Measure:
    for m in measures:
        if m.name == name:
            return m
    raise KeyError(name)


def bronze_schema(measures: tuple[Measure, ...] = MEASURES, with_date: bool = True) -> T.StructType:
    """Raw landed rows: location as configured, hour text, run stamp, measures."""
    fields = [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
    fields += [T.StructField(m.name, m.dtype) for m in measures]
    if with_date:
        fields.append(T.StructField("extracted_date", T.DateType()))
    return T.StructType(fields)


def bronze_columns(measures: tuple[Measure, ...] = MEASURES, with_date: bool = True) -> list[str]:
    return bronze_schema(measures, with_date).fieldNames()


def silver_schema(order: tuple[str, ...] = SILVER_MEASURE_ORDER,
                  measures: tuple[Measure, ...] = MEASURES) -> T.StructType:
    """Typed hourly history keyed by (city, time)."""
    fields = [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
    ]
    fields += [T.StructField(n, _measure(n, measures).dtype) for n in order]
    fields += [
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    return T.StructType(fields)


def silver_columns() -> list[str]:
    return silver_schema().fieldNames()


@dataclass(frozen=True)
class Metric:
    """One rounded Gold metric: ``kind`` is mean, max, min or sum."""

    name: str
    kind: str
    source: str
    decimals: int


# Daily Gold metrics: output name, aggregate, source measure, decimals.
DAILY_METRICS: tuple[Metric, ...] = (
    Metric("temp_promedio", "mean", "temperature_2m", 2),
    Metric("temp_maxima", "max", "temperature_2m", 2),
    Metric("temp_minima", "min", "temperature_2m", 2),
    Metric("sensacion_termica_promedio", "mean", "apparent_temperature", 2),
    Metric("precipitacion_total_mm", "sum", "precipitation", 2),
    Metric("viento_promedio_kmh", "mean", "wind_speed_10m", 2),
    Metric("viento_maximo_kmh", "max", "wind_speed_10m", 2),
    Metric("humedad_promedio_pct", "mean", "relative_humidity_2m", 1),
    Metric("nubosidad_promedio_pct", "mean", "cloud_cover", 1),
)

# Monthly summary metrics, same rules as the daily table.
MONTHLY_METRICS: tuple[Metric, ...] = (
    Metric("temp_promedio", "mean", "temperature_2m", 2),
    Metric("temp_maxima", "max", "temperature_2m", 2),
    Metric("temp_minima", "min", "temperature_2m", 2),
    Metric("precipitacion_total_mm", "sum", "precipitation", 2),
)

COUNT_COLUMN = "horas_registradas"
STAMP_COLUMN = "gold_updated_at"


def gold_columns(metrics: tuple[Metric, ...] = DAILY_METRICS) -> list[str]:
    return [*GOLD_KEYS, *(m.name for m in metrics), COUNT_COLUMN, STAMP_COLUMN]


API_RESPONSE_COLUMNS: tuple[str, ...] = (
    "response_id", "location_id", "city", "country", "latitude", "longitude",
    "requested_at", "past_days", "forecast_days", "attempts", "error", "body",
)
