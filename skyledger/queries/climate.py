"""Climate tables and models."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import (
    clipping,
    estimates,
    gridding,
    homogenization,
    network,
    patterns,
    storms,
    summaries,
    temperature,
)
from skyledger.queries import CUTOFF
from skyledger.sources.datasets import (
    read_partner_readings,
    read_partner_stations,
    read_readings,
    read_stations,
)
from skyledger.sources.tables import FolderTable
from skyledger.storage import scratch_folder


def station_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plausible, unimputed values by station and month."""
    return summaries.station_months(read_readings(spark, data_dir))


def station_daily_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily first values and means over a continuous date range."""
    return summaries.station_calendar(read_readings(spark, data_dir))


def local_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by station and local date."""
    return summaries.local_daily_temperatures(read_readings(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical conditions and fog by station, month and local hour."""
    return summaries.diurnal_profile(read_readings(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequencies by station, direction and strength."""
    return summaries.wind_frequencies(read_readings(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's pressure change over the preceding three to four hours."""
    return summaries.pressure_changes(read_readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures for each station."""
    return summaries.correlations(read_readings(spark, data_dir))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperatures by area, year and month, with subtotals and a grand total."""
    readings = read_readings(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return summaries.area_temperatures(readings, stations)


def sigma_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature and pressure by station and month after iterative sigma clipping."""
    return clipping.clipped_monthly_means(read_readings(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly temperature with its climate normal and the prior year."""
    return temperature.anomalies(read_readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days and frost days per station and month."""
    return temperature.monthly_degree_days(read_readings(spark, data_dir))


def rolling_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperature with its trailing 7-day and 30-day means."""
    return temperature.rolling_means(read_readings(spark, data_dir))


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest days per station and year."""
    return temperature.hottest_days_per_year(read_readings(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days in a station's top temperature decile."""
    return temperature.hot_spells(read_readings(spark, data_dir))


def snow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days with mostly snow."""
    return temperature.precipitation_spells(read_readings(spark, data_dir), "snow")


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a curve to each station's annual temperature cycle."""
    return temperature.seasonal_curves(read_readings(spark, data_dir))


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into connected components, linking those at most 20 km apart."""
    return network.cluster_stations(read_stations(spark, data_dir))


def station_adjusted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly temperature, adjusted for which stations were active."""
    readings = read_readings(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return network.adjusted_area_months(readings, stations)


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each temperature for later breakpoints in its station's series."""
    return homogenization.homogenize(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakpoint dates and magnitudes for comparison with station maintenance logs."""
    readings = read_readings(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return homogenization.find_breaks(readings, stations)


def partner_station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breakpoints in the partner network, which logs no relocations or sensor changes."""
    readings = read_partner_readings(spark, data_dir)
    return homogenization.find_breaks(readings, read_partner_stations(spark, data_dir))


def gridded_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures to quarter-degree grid points within 50 km of a station."""
    return gridding.interpolate_daily_grid(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storms with Near Gale or stronger wind across stations and over time."""
    return storms.detect_storms(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily mean temperatures per station from the cutoff onward."""
    return patterns.forecast_next_day(
        read_readings(spark, data_dir), first_target=CUTOFF
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station-day to one of six weather regimes."""
    return patterns.classify_days(read_readings(spark, data_dir))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure by month."""
    return estimates.monthly_quantiles(read_readings(spark, data_dir))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-hours per period from stored monthly sketches."""
    table = FolderTable(spark, scratch_folder(spark, "coverage"))
    table.replace(estimates.build_coverage_sketches(read_readings(spark, data_dir)))
    return estimates.coverage_by_period(table.read())


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten readings per station and wind class."""
    return estimates.sample_by_wind_class(read_readings(spark, data_dir))
