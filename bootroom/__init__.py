"""Clean, audit and analyse scraped football player statistics with Spark."""

import sys

from pyspark import cloudpickle

from bootroom.functions.profile import PLAYER_PROFILE, with_limits, with_rules
from bootroom.operators.cleaning import (
    clean_column,
    clean_table,
    columns_without_rule,
    select_cleaned,
    select_columns,
)
from bootroom.plans.cleaning.csv_job import clean_csv
from bootroom.plans.cleaning.deliveries import clean_delivered_files
from bootroom.sources.csv_folder import read_csv, write_csv

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "PLAYER_PROFILE",
    "clean_column",
    "clean_csv",
    "clean_delivered_files",
    "clean_table",
    "columns_without_rule",
    "read_csv",
    "select_cleaned",
    "select_columns",
    "with_limits",
    "with_rules",
    "write_csv",
]
