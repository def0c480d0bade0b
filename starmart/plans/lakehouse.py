"""Trusted zone of the sensor lake: consenting customers and their readings.

The landing tables keep every line as it arrived, including superseded
customer records.  The trusted customer table keeps each customer's latest
record (greatest lastUpdateDate) and only when that record gives a research
consent date; the consent filter runs after the latest-record reduction, so a
withdrawn consent is not revived by an older record.  Trusted readings are
the accelerometer readings of trusted customers taken at or after their
consent date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import latest_per_key
from starmart.sources import read_table
from starmart.sources.lake import CUSTOMER_COLUMNS, lake_accel_landing, lake_customer_read

CUSTOMER_NAMES = [name for name, _, _ in CUSTOMER_COLUMNS]


def customer_trusted(customers: DataFrame) -> DataFrame:
    """One row per email: the latest record, kept only if it consents to research use.

    Of records with the same update time, the one in the later file and line
    counts, where ``customers`` has the columns src_file and line_no.
    """
    rows = customers.where(F.col("email").isNotNull())
    latest = latest_per_key(rows, ["email"], ["lastUpdateFate", *[c for c in ("src_file", "line_no") if c in customers.columns]],
                            [c for c in CUSTOMER_NAMES if c != "email"])
    return latest.where(F.col("shareWithResearchAsOfDate").isNotNull()).select(*CUSTOMER_NAMES)


def accel_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings of trusted customers taken at or after their research consent date.

    A customer with many readings is a hot key of the join, which adaptive
    execution splits.
    """
    consent = trusted.select(F.col("email").alias("user"), "shareWithResearchAsOfDate")
    joined = readings.join(consent, "user")
    return joined.where(F.col("timeStamp") >= F.col("shareWithResearchAsOfDate")) \
        .select("user", "timeStamp", "x", "y", "z")


def run_customer_trusted(spark: SparkSession, root: str) -> DataFrame:
    return customer_trusted(lake_customer_read(read_table(spark, root, "lake_customers"), "PERMISSIVE", place=True))


def run_accel_trusted(spark: SparkSession, root: str) -> DataFrame:
    trusted = run_customer_trusted(spark, root)
    readings = lake_accel_landing(read_table(spark, root, "accel_landing"), "PERMISSIVE")
    return accel_trusted(readings, trusted)
