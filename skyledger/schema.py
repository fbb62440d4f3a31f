"""Weather reading schemas, CSV headers, missing-value tokens, valid ranges and wind classes."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "visibility_km",
    "pressure_millibars",
)

# Observed weather columns, which are imputed during cleaning.
CONDITIONS = ("precip_type", *MEASURES)

# Measures averaged in the daily and monthly tables.
DAILY_MEAN_COLUMNS = ("temperature_c", "humidity", "wind_speed_kmh")
MONTHLY_MEAN_COLUMNS = tuple(
    measure for measure in MEASURES if measure != "wind_speed_kmh"
)

# Maps source CSV headers to column names. Unmapped columns keep their original header.
SOURCE_HEADERS = {
    "Formatted Date": "formatted_date",
    "Precip Type": "precip_type",
    "Temperature (C)": "temperature_c",
    "Apparent Temperature (C)": "apparent_temperature_c",
    "Humidity": "humidity",
    "Wind Speed (km/h)": "wind_speed_kmh",
    "Visibility (km)": "visibility_km",
    "Pressure (millibars)": "pressure_millibars",
}

# Strings treated as null when they match an entire field.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Valid ranges, with inclusive bounds.
TEMPERATURE_LIMITS = (-80.0, 80.0)
HUMIDITY_LIMITS = (0.0, 1.0)

# Maps each wind class to its inclusive upper bound in km/h.
WIND_CLASSES = {
    "Calm": 5.4,
    "Light Air": 11.9,
    "Light Breeze": 19.4,
    "Gentle Breeze": 28.4,
    "Moderate Breeze": 38.5,
    "Fresh Breeze": 49.7,
    "Strong Breeze": 61.6,
    "Near Gale": 74.5,
    "Gale": 87.8,
    "Strong Gale": 102.2,
    "Storm": 117.4,
    "Violent Storm": float("inf"),
}

# Schema of the records in a delivered file.
RECORD_SCHEMA = StructType(
    [
        StructField("obs_id", LongType()),
        StructField("station_id", LongType()),
        StructField("formatted_date", StringType()),
        StructField("precip_type", StringType()),
        *[StructField(measure, DoubleType()) for measure in MEASURES],
        StructField("wind_bearing_deg", DoubleType()),
        StructField("remarks", StringType()),
    ]
)

# Schema shared by the live feed and the historical readings.
READING_SCHEMA = StructType(
    [*RECORD_SCHEMA.fields, StructField("received_at", TimestampNTZType())]
)
