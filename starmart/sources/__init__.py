"""Readers and writers: stored tables, raw text files, landing zones."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``.

    A ``<name>.parquet`` file or folder is preferred; a bare ``<name>`` folder
    (as the warehouse writers produce) is read otherwise.
    """
    try:
        return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(os.path.join(root, name))


class TableSet:
    """Lazy access to the tables of one folder by name: ``tables['payment']``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
