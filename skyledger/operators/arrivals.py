"""Splitting historical data by arrival time for backfills and replays."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import instant_literal


def received_before(cutoff: date) -> Column:
    return F.col("received_at") < instant_literal(cutoff)


def arrival_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal intervals of ``received_at``, oldest first."""
    start, end = df.agg(F.min("received_at"), F.max("received_at")).first()
    if start is None:
        return [df] * num_batches
    batches = []
    for index in range(1, num_batches):
        is_before_cutoff = received_before(start + (end - start) * index / num_batches)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
