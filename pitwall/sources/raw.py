"""Raw racing tables: declared schemas, validated reads and typed scans.

The collector stores one row per driver and lap (``laps``), about one weather
sample per minute (``weather``), one result per entered driver
(``session_results``), the driver list (``session_drivers``) and the calendar
(``race_calendar``). Every session table carries ``session_key``, ``series``,
``year``, ``event_slug`` and ``session`` (``r`` race, ``q`` qualifying).
Durations and session clocks are int64 nanoseconds.

Reads check the stored columns against the declared schema from the Parquet
footers before any row is read, so a missing or mistyped column fails at once
with its name instead of deep inside a job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import nan_to_null, ns_to_ms, to_int

TABLES = ("race_calendar", "laps", "weather", "session_results", "session_drivers")

# Identity columns shared by every session table.
SESSION_COLUMNS = {
    "session_key": T.LongType(),
    "series": T.StringType(),
    "year": T.IntegerType(),
    "event_slug": T.StringType(),
    "session": T.StringType(),
}

LAPS_SCHEMA = {
    **SESSION_COLUMNS,
    "Time": T.LongType(),
    "Driver": T.StringType(),
    "DriverNumber": T.StringType(),
    "LapTime": T.LongType(),
    "LapNumber": T.DoubleType(),
    "Stint": T.DoubleType(),
    "PitOutTime": T.LongType(),
    "PitInTime": T.LongType(),
    "Sector1Time": T.LongType(),
    "Sector2Time": T.LongType(),
    "Sector3Time": T.LongType(),
    "Sector1SessionTime": T.LongType(),
    "Sector2SessionTime": T.LongType(),
    "Sector3SessionTime": T.LongType(),
    "SpeedI1": T.DoubleType(),
    "SpeedI2": T.DoubleType(),
    "SpeedFL": T.DoubleType(),
    "SpeedST": T.DoubleType(),
    "IsPersonalBest": T.BooleanType(),
    "Compound": T.StringType(),
    "TyreLife": T.DoubleType(),
    "FreshTyre": T.BooleanType(),
    "Team": T.StringType(),
    "LapStartTime": T.LongType(),
    "LapStartDate": T.TimestampType(),
    "TrackStatus": T.StringType(),
    "Position": T.DoubleType(),
    "Deleted": T.BooleanType(),
    "DeletedReason": T.StringType(),
    "FeedGenerated": T.BooleanType(),
    "IsAccurate": T.BooleanType(),
    "collected_at": T.TimestampType(),
}

WEATHER_SCHEMA = {
    **SESSION_COLUMNS,
    "Time": T.LongType(),
    "AirTemp": T.DoubleType(),
    "Humidity": T.DoubleType(),
    "Pressure": T.DoubleType(),
    "Rainfall": T.BooleanType(),
    "TrackTemp": T.DoubleType(),
    "WindDirection": T.LongType(),
    "WindSpeed": T.DoubleType(),
    "collected_at": T.TimestampType(),
}

RESULTS_SCHEMA = {
    **SESSION_COLUMNS,
    "DriverNumber": T.StringType(),
    "BroadcastName": T.StringType(),
    "Abbreviation": T.StringType(),
    "DriverId": T.StringType(),
    "TeamName": T.StringType(),
    "TeamColor": T.StringType(),
    "TeamId": T.StringType(),
    "FirstName": T.StringType(),
    "LastName": T.StringType(),
    "FullName": T.StringType(),
    "HeadshotUrl": T.StringType(),
    "CountryCode": T.StringType(),
    "Position": T.DoubleType(),
    "ClassifiedPosition": T.StringType(),
    "GridPosition": T.DoubleType(),
    "Q1": T.LongType(),
    "Q2": T.LongType(),
    "Q3": T.LongType(),
    "Time": T.LongType(),
    "Status": T.StringType(),
    "Points": T.DoubleType(),
    "collected_at": T.TimestampType(),
}

DRIVERS_SCHEMA = {
    **SESSION_COLUMNS,
    "driver_number": T.StringType(),
    "driver_code": T.StringType(),
    "first_name": T.StringType(),
    "last_name": T.StringType(),
    "team_name": T.StringType(),
    "collected_at": T.TimestampType(),
}

CALENDAR_SCHEMA = {
    "series": T.StringType(),
    "year": T.IntegerType(),
    "RoundNumber": T.IntegerType(),
    "Country": T.StringType(),
    "Location": T.StringType(),
    "OfficialEventName": T.StringType(),
    "EventName": T.StringType(),
    "EventDate": T.TimestampType(),
    "EventFormat": T.StringType(),
}

SCHEMAS = {
    "race_calendar": CALENDAR_SCHEMA,
    "laps": LAPS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "session_results": RESULTS_SCHEMA,
    "session_drivers": DRIVERS_SCHEMA,
}

# Columns each job cannot run without. Others are optional and read as NULL.
REQUIRED = {
    "race_calendar": ("series", "year", "RoundNumber", "EventName", "EventFormat", "EventDate"),
    "laps": tuple(SESSION_COLUMNS) + ("Time", "Driver", "DriverNumber", "LapTime", "LapNumber",
                                      "Team", "collected_at"),
    "weather": tuple(SESSION_COLUMNS) + ("Time", "collected_at"),
    "session_results": ("session_key", "series", "year", "event_slug", "session",
                        "DriverNumber", "Position", "collected_at"),
    "session_drivers": tuple(DRIVERS_SCHEMA),
}

# Stored types that are read safely as each declared type.
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_COMPATIBLE = {
    T.LongType: _INTEGRAL,
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.FloatType, T.DoubleType) + _INTEGRAL,
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
    # Collectors that keep nanoseconds store moments as whole numbers, counted from 1970 in UTC.
    T.TimestampType: (T.TimestampType, T.TimestampNTZType, T.LongType),
}


def moment(nanos: str | Column) -> Column:
    """The timestamp that a number of nanoseconds since 1970-01-01 00:00 UTC names, whatever the session's time zone.

    Whole-number arithmetic keeps every microsecond; what lies below is cut off, also before 1970.
    """
    nanos = F.col(nanos) if isinstance(nanos, str) else nanos
    return F.timestamp_micros(F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000)))


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with an unusable type."""


def validate_schema(
    stored: T.StructType,
    declared: Mapping[str, T.DataType],
    required: Iterable[str],
    table: str = "table",
) -> None:
    """Raise :class:`SchemaMismatch` naming the first bad column.

    Required columns must be present; every declared column that is present,
    required or not, must be stored with a type readable as the declared one.
    """
    fields = {f.name: f.dataType for f in stored.fields}
    for name in required:
        if name not in fields:
            raise SchemaMismatch(f"{table}: required column {name!r} is missing")
    for name, want in declared.items():
        if name not in fields:
            continue
        got = fields[name]
        if not isinstance(got, _COMPATIBLE[type(want)]):
            raise SchemaMismatch(
                f"{table}: column {name!r} is stored as {got.simpleString()}, "
                f"which cannot be read as {want.simpleString()}"
            )


def conform(df: DataFrame, table: str, required: Iterable[str] | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project it onto it.

    Optional columns that are absent come back as typed NULLs; compatible
    stored types are widened to the declared ones, and moments stored as
    nanoseconds become timestamps. Extra columns are dropped.
    """
    declared = SCHEMAS[table]
    validate_schema(df.schema, declared, REQUIRED[table] if required is None else required, table)
    stored = {f.name: f.dataType for f in df.schema.fields}

    def read(name: str, kind: T.DataType) -> Column:
        if name not in stored:
            return F.lit(None).cast(kind)
        if isinstance(kind, T.TimestampType) and isinstance(stored[name], T.LongType):
            return moment(name)
        return F.col(name).cast(kind)

    return df.select([read(n, t).alias(n) for n, t in declared.items()])


def read_table(spark: SparkSession, path: str, table: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read one stored raw table from Parquet, validated and conformed."""
    return conform(spark.read.parquet(path), table, required)


def snake_case(name: str) -> str:
    """``SpeedI1`` -> ``speed_i1``, ``IsPersonalBest`` -> ``is_personal_best``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


# Lap columns stored as nanosecond durations or session clocks.
LAP_DURATIONS = (
    "Time", "LapTime", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time",
    "Sector3Time", "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "LapStartTime",
)
LAP_COUNTERS = ("LapNumber", "Stint", "TyreLife", "Position")
LAP_RENAMES = {"FeedGenerated": "generated"}


def typed_laps(laps: DataFrame) -> DataFrame:
    """Raw laps as typed snake-case columns.

    Durations and clocks become ``*_ms`` doubles (ns / 1e6), counters become
    ints, NaN becomes NULL in floating columns; strings are left as stored.
    """
    cols = []
    for name, dtype in LAPS_SCHEMA.items():
        c = F.col(name)
        out = LAP_RENAMES.get(name, snake_case(name))
        if name in LAP_DURATIONS:
            c, out = ns_to_ms(c), out + "_ms"
        elif name in LAP_COUNTERS:
            c = to_int(c)
        elif isinstance(dtype, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(out))
    return laps.select(cols)


def typed_weather(weather: DataFrame) -> DataFrame:
    """Raw weather samples as typed snake-case columns; ``Time`` -> ``time_ms``."""
    cols = []
    for name, dtype in WEATHER_SCHEMA.items():
        c = F.col(name)
        out = snake_case(name)
        if name == "Time":
            c, out = ns_to_ms(c), "time_ms"
        elif isinstance(dtype, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(out))
    return weather.select(cols)


def scan_laps_typed(spark: SparkSession, path: str) -> DataFrame:
    """Validated read of a raw laps dataset into typed columns; every stored row kept."""
    return typed_laps(read_table(spark, path, "laps"))


def scan_weather_typed(spark: SparkSession, path: str) -> DataFrame:
    """Validated read of a raw weather dataset into typed columns; every stored row kept."""
    return typed_weather(read_table(spark, path, "weather"))
