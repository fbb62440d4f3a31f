"""Predefined queries over a data folder. Each is a function that takes ``(spark, data_dir)``.

They apply the library's operators and jobs to the tables in ``sources.datasets``. Queries that
write use a new folder under ``spark.checkpoint.dir`` and return the data written there.
"""

from datetime import date

# Cutoff date for queries that need a before/after split, such as a train/test split.
CUTOFF = date(2024, 1, 1)
