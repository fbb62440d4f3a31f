"""Tests that compare approximate aggregates and samples with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.climate.estimates import QUANTILES, sample_by_wind_class
from skyledger.queries import climate, imputation
from skyledger.schema import MEASURES, WIND_CLASSES
from skyledger.sources.datasets import read_readings
from tests.comparing import assert_same_rows, read_shared_table, to_pandas


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_imputes_all_missing_values_with_approximate_median(spark, data_dir):
    imputed = to_pandas(imputation.approx_median_impute(spark, data_dir))
    pdf = read_shared_table("parsed_readings", data_dir)
    for measure in MEASURES:
        cells = imputed[imputed.measure == measure]
        values = pdf[measure].dropna()
        assert sorted(cells.obs_id) == sorted(set(pdf.obs_id[pdf[measure].isna()]))
        (fill_value,) = set(cells.fill_value)
        assert (values <= fill_value).mean() >= 0.499 and (
            values >= fill_value
        ).mean() >= 0.499


def test_monthly_quantile_rank_error_is_within_one_percent(spark, data_dir):
    pdf = read_shared_table("parsed_readings", data_dir).dropna(subset="instant")
    valid_ranges = {
        "temperature_c": (-80, 80),
        "humidity": (0, 1),
        "wind_speed_kmh": (0, np.inf),
        "pressure_millibars": (5e-324, np.inf),
    }
    groups = {
        (month, measure): values
        for month, group in pdf.groupby(pdf.instant.dt.strftime("%Y-%m"))
        for measure in MEASURES
        for low, high in [valid_ranges.get(measure, (-np.inf, np.inf))]
        if len(values := group[measure][group[measure].between(low, high)])
    }
    result = climate.approx_monthly_quantiles(spark, data_dir).collect()
    assert sorted((row.month, row.measure) for row in result) == sorted(groups)
    for row in result:
        values = groups[row.month, row.measure]
        assert row.value_count == len(values)
        for name, quantile in QUANTILES.items():
            assert (values <= row[name]).mean() >= quantile - 0.01
            assert (values < row[name]).mean() <= quantile + 0.01


def test_approximate_coverage_is_within_five_percent(spark, data_dir):
    pdf = read_shared_table("timed_readings", data_dir)
    pdf["hour"] = pdf.instant.dt.floor("h")
    expected = {
        period: (
            len(group),
            pytest.approx(group.station_id.nunique(), rel=0.05),
            pytest.approx(len(group.drop_duplicates(["station_id", "hour"])), rel=0.05),
        )
        for period_format in ("%Y-%m", "%Y", "all")
        for period, group in pdf.groupby(pdf.instant.dt.strftime(period_format))
    }
    result = climate.approx_station_coverage(spark, data_dir).collect()
    assert {row.period: row[1:] for row in result} == expected


def test_sample_covers_all_strata_and_is_unbiased_and_deterministic(spark, data_dir):
    strata_cols = ["station_id", "wind_strength"]
    pdf = read_shared_table("current_readings", data_dir).dropna(
        subset="wind_speed_kmh"
    )
    bin_edges = [-np.inf, *WIND_CLASSES.values()]
    strength = pd.cut(pdf.wind_speed_kmh, bin_edges, labels=list(WIND_CLASSES))
    pdf["wind_strength"] = strength.astype(str)
    pdf["n"] = pdf.groupby(strata_cols).obs_id.transform("size")
    pdf["place"] = (pdf.groupby(strata_cols).instant.rank() - 0.5) / pdf.n

    result = climate.stratified_sample(spark, data_dir)
    sample = to_pandas(result).merge(
        pdf, on=[*strata_cols, "obs_id", "instant"], validate="1:1"
    )
    assert (sample.stratum_rows == sample.n).all()
    assert sample.groupby(strata_cols).draw_no.agg(sorted).to_dict() == {
        key: list(range(1, min(n, 10) + 1))
        for key, n in pdf.groupby(strata_cols).size().items()
    }
    assert abs(sample.place.mean() - 0.5) <= 1.5 / np.sqrt(len(sample))

    shuffled = read_readings(spark, data_dir).orderBy(F.hash("obs_id")).repartition(5)
    assert_same_rows(sample_by_wind_class(shuffled), result)
