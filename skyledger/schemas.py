"""Table layouts shared by the batch and live halves.

Two schemas are declared here instead of inferred:

* the hourly fact table, whose columns come from the unit-bearing headers of
  the per-city CSV exports, and
* the live observation message, a JSON object with a ``location`` and a
  ``current`` part, which is flattened into 33 columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The CSV export headers in their usual order, each with the fact-table column
# it becomes and its type.  ``et0_fao_evapotranspiration`` is read from the
# exports but never stored (see ``DROPPED_MEASURES``).
MEASURE_CATALOGUE: tuple[tuple[str, str, str], ...] = (
    ("temperature_2m (°C)", "temperature_2m_C", "double"),
    ("relative_humidity_2m (%)", "relative_humidity_2m_percent", "int"),
    ("dew_point_2m (°C)", "dew_point_2m_C", "double"),
    ("apparent_temperature (°C)", "apparent_temperature_C", "double"),
    ("cloud_cover (%)", "cloud_cover_percent", "int"),
    ("cloud_cover_low (%)", "cloud_cover_low_percent", "int"),
    ("cloud_cover_mid (%)", "cloud_cover_mid_percent", "int"),
    ("cloud_cover_high (%)", "cloud_cover_high_percent", "int"),
    ("wind_direction_10m (°)", "wind_direction_10m", "int"),
    ("wind_direction_100m (°)", "wind_direction_100m", "int"),
    ("soil_temperature_0_to_7cm (°C)", "soil_temperature_0_to_7cm_C", "double"),
    ("soil_temperature_7_to_28cm (°C)", "soil_temperature_7_to_28cm_C", "double"),
    ("soil_temperature_28_to_100cm (°C)", "soil_temperature_28_to_100cm_C", "double"),
    ("soil_temperature_100_to_255cm (°C)", "soil_temperature_100_to_255cm_C", "double"),
    ("soil_moisture_0_to_7cm (m³/m³)", "soil_moisture_0_to_7cm", "double"),
    ("soil_moisture_7_to_28cm (m³/m³)", "soil_moisture_7_to_28cm", "double"),
    ("soil_moisture_28_to_100cm (m³/m³)", "soil_moisture_28_to_100cm", "double"),
    ("soil_moisture_100_to_255cm (m³/m³)", "soil_moisture_100_to_255cm", "double"),
    ("shortwave_radiation (W/m²)", "shortwave_radiation", "double"),
    ("direct_radiation (W/m²)", "direct_radiation", "double"),
    ("diffuse_radiation (W/m²)", "diffuse_radiation", "double"),
    ("direct_normal_irradiance (W/m²)", "direct_normal_irradiance", "double"),
    ("terrestrial_radiation (W/m²)", "terrestrial_radiation", "double"),
    ("shortwave_radiation_instant (W/m²)", "shortwave_radiation_instant", "double"),
    ("direct_radiation_instant (W/m²)", "direct_radiation_instant", "double"),
    ("diffuse_radiation_instant (W/m²)", "diffuse_radiation_instant", "double"),
    ("direct_normal_irradiance_instant (W/m²)", "direct_normal_irradiance_instant", "double"),
    ("terrestrial_radiation_instant (W/m²)", "terrestrial_radiation_instant", "double"),
    ("precipitation (mm)", "precipitation_mm", "double"),
    ("rain (mm)", "rain_mm", "double"),
    ("snowfall (cm)", "snowfall_cm", "double"),
    ("snow_depth (m)", "snow_depth_m", "double"),
    ("weather_code (wmo code)", "weather_code", "int"),
    ("pressure_msl (hPa)", "pressure_msl_hPa", "double"),
    ("surface_pressure (hPa)", "surface_pressure_hPa", "double"),
    ("et0_fao_evapotranspiration (mm)", "et0_fao_evapotranspiration", "double"),
    ("vapour_pressure_deficit (kPa)", "vapour_pressure_deficit_kPa", "double"),
    ("wind_speed_10m (km/h)", "wind_speed_10m_kmh", "double"),
    ("wind_speed_100m (km/h)", "wind_speed_100m_kmh", "double"),
    ("wind_gusts_10m (km/h)", "wind_gusts_10m_kmh", "double"),
    ("is_day ()", "is_day", "int"),
    ("sunshine_duration (s)", "sunshine_duration_s", "double"),
)

# Measures the exports carry but the fact table does not keep.
DROPPED_MEASURES = ("et0_fao_evapotranspiration",)

TIME_HEADER = "time"

# Header text -> column name, for every header an export is expected to have.
HEADER_TO_COLUMN: dict[str, str] = {TIME_HEADER: "time"} | {
    header: column for header, column, _ in MEASURE_CATALOGUE
}

# Stored measures in fact-table order, with their Spark SQL types.
FACT_MEASURES: tuple[tuple[str, str], ...] = tuple(
    (column, kind) for _, column, kind in MEASURE_CATALOGUE if column not in DROPPED_MEASURES
)

# Column order of the hourly fact table: time, 41 measures, city.
FACT_COLUMNS: tuple[str, ...] = ("time",) + tuple(c for c, _ in FACT_MEASURES) + ("city",)

_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType()}

FACT_SCHEMA = T.StructType(
    [T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(c, _SPARK_TYPES[k]) for c, k in FACT_MEASURES]
    + [T.StructField("city", T.StringType())]
)


# The live observation message as published on the topic.  Every field is
# nullable; a missing or mistyped field decodes to NULL on its own.
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tz_id", T.StringType()),
        T.StructField("localtime_epoch", T.IntegerType()),
        T.StructField("localtime", T.StringType()),
    ]
)

CONDITION_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("last_updated_epoch", T.IntegerType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("temp_f", T.DoubleType()),
        T.StructField("is_day", T.IntegerType()),
        T.StructField("condition", CONDITION_SCHEMA),
        T.StructField("wind_mph", T.DoubleType()),
        T.StructField("wind_kph", T.DoubleType()),
        T.StructField("wind_degree", T.IntegerType()),
        T.StructField("wind_dir", T.StringType()),
        T.StructField("pressure_mb", T.DoubleType()),
        T.StructField("pressure_in", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("precip_in", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("cloud", T.IntegerType()),
        T.StructField("feelslike_c", T.DoubleType()),
        T.StructField("feelslike_f", T.DoubleType()),
        T.StructField("vis_km", T.DoubleType()),
        T.StructField("vis_miles", T.DoubleType()),
        T.StructField("uv", T.DoubleType()),
        T.StructField("gust_mph", T.DoubleType()),
        T.StructField("gust_kph", T.DoubleType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("location", LOCATION_SCHEMA), T.StructField("current", CURRENT_SCHEMA)]
)


def _flat_name(path: tuple[str, ...]) -> str:
    """Flat column name of a message leaf: the leaf name, except for the
    location name and the condition fields, which carry their parent's name."""
    if path == ("location", "name"):
        return "location_name"
    if path[-2] == "condition":
        return "condition_" + path[-1]
    return path[-1]


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()):
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path, field.dataType


# (json path, flat column, type) for the 33 leaves, in flattened order.
OBSERVATION_LEAVES: tuple[tuple[tuple[str, ...], str, T.DataType], ...] = tuple(
    (path, _flat_name(path), dtype) for path, dtype in _leaves(MESSAGE_SCHEMA)
)

OBSERVATION_COLUMNS: tuple[str, ...] = tuple(name for _, name, _ in OBSERVATION_LEAVES)

# Columns the processed observations table leaves out.
CONDITION_DETAIL_COLUMNS = ("condition_icon", "condition_code")

PROCESSED_COLUMNS: tuple[str, ...] = tuple(
    c for c in OBSERVATION_COLUMNS if c not in CONDITION_DETAIL_COLUMNS
)

# A topic record as a message source (a broker, or an archive of one) hands it over.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
