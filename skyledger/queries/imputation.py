"""Advanced imputation strategies and a bias report for global median imputation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.imputation import chained, in_time, medians, models, nearest
from skyledger.queries import CUTOFF
from skyledger.sources.datasets import read_readings, read_stations
from skyledger.sources.tables import FolderTable
from skyledger.storage import scratch_folder


def impute_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in current readings with medians by station and calendar month."""
    return medians.fill_by_station_and_season(read_readings(spark, data_dir))


def imputation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias that global median imputation introduces in monthly means."""
    return medians.median_fill_bias(read_readings(spark, data_dir))


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings imputed with approximate medians and return the imputed cells."""
    table = FolderTable(spark, scratch_folder(spark, "filled"))
    table.replace(medians.fill_with_approximate_medians(read_readings(spark, data_dir)))
    return medians.filled_cells(table.read())


def hourly_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature hourly, interpolating gaps of up to six hours."""
    return in_time.interpolate_hourly_temperatures(read_readings(spark, data_dir))


def precip_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's missing precipitation types for up to six hours."""
    return in_time.forward_fill_precip(read_readings(spark, data_dir))


def nearest_station_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range temperatures from the nearest station within 50 km."""
    return nearest.fill_from_nearest(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def precip_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's snow probability with a model trained on pre-cutoff data."""
    return models.predict_precip_type(
        read_readings(spark, data_dir), train_before=CUTOFF
    )


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's apparent temperature with a model trained on pre-cutoff data."""
    return models.predict_apparent_temperature(
        read_readings(spark, data_dir), train_before=CUTOFF
    )


def chained_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in current readings by chained regression on the other columns."""
    return chained.fill_by_chained_regression(read_readings(spark, data_dir))
