"""Queries over the landed files in ``data_dir``. Side outputs are written under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse
