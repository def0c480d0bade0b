"""The customer dimension with history: one row per customer version and the dates it held.

Each run takes one full extract of the customers.  A changed customer gets a new
version from the load date on, and the version before ends on that date.  The
table is stored in hash buckets of the customer, and a run writes only those
with a change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import day_of_key
from starmart.operators.history import with_version
from starmart.operators.keys import next_key_start, unique_key
from starmart.sources.parts import PartTable, bucket

OPEN_END = _dt.date(9999, 12, 31)
KEY = "customer_id"


def history_columns(extract: DataFrame) -> list[str]:
    return ["customer_key", *extract.columns, "start_date", "end_date"]


def changed_customers(current: DataFrame, extract: DataFrame) -> DataFrame:
    """Customers that are new, missing or different: ``new`` holds their attributes now, or NULL, and ``held`` is whether they had a version.

    All attributes are compared, text exactly, and NULL equals NULL.
    """
    attributes = [c for c in extract.columns if c != KEY]
    now = extract.groupBy(KEY).agg(F.max(F.struct(*attributes)).alias("new"))
    before = current.select(KEY, F.struct(*attributes).alias("old"))
    return now.join(before, KEY, "full").where(~F.col("new").eqNullSafe(F.col("old"))).select(
        KEY, "new", F.col("old").isNotNull().alias("held"))


def load_customer_history(spark: SparkSession, extract: DataFrame, load_date, path: str, buckets: int = 64) -> DataFrame:
    """Take in ``extract``, all customers as of ``load_date``, and return the stored history.

    ``extract`` has customer_id and any attributes.  Rows that repeat a customer
    count once, the one with the greatest attributes.  Extracts arrive in the order
    of their dates; an older one is refused.  Loading the latest extract again
    changes nothing, and another extract of the same date replaces the versions that
    began on it.  Stored versions keep their ``customer_key``.
    """
    day = load_date if isinstance(load_date, _dt.date) else _dt.date.fromisoformat(str(load_date)[:10])
    table = PartTable(spark, path)
    taken = table.commit().taken
    if taken and day.isoformat() < taken[-1]:
        raise ValueError(f"the extract of {day} is older than the one of {taken[-1]} that was loaded")
    stored = table.read()
    if stored is None:
        stored = spark.createDataFrame([], unique_key(extract, "customer_key").withColumns(
            {"start_date": F.lit(day), "end_date": F.lit(day)}).schema)
    changes = changed_customers(stored.where(F.col("end_date") == F.lit(OPEN_END)), extract).withColumn("part", bucket(buckets, KEY)).persist()
    touched = [r["part"] for r in changes.select("part").distinct().collect()]  # one row per bucket at most
    if touched:
        old = (table.read(touched) or stored).join(changes.select(KEY, F.lit(True).alias("changed")), KEY, "left")
        closes = F.col("changed").isNotNull() & (F.col("end_date") == F.lit(OPEN_END))
        kept = (old.where(~closes | (F.col("start_date") < F.lit(day)))
                .withColumn("end_date", F.when(closes, F.lit(day)).otherwise(F.col("end_date"))))
        started = unique_key(changes.where("new is not null").select(KEY, "new.*"), "customer_key", next_key_start(stored, "customer_key"))
        columns = history_columns(extract)
        versions = kept.select(columns).unionByName(
            started.withColumns({"start_date": F.lit(day), "end_date": F.lit(OPEN_END)}).select(columns))
        # Current versions lie together in each file, so that the next comparison skips most of the others.
        table.replace(versions, bucket(buckets, KEY), touched, taken=day.isoformat(), sort_by=["end_date", KEY])
    changes.unpersist()
    return table.read().select(history_columns(extract))


def sales_by_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """The sales fact with the key of the customer version that held on the day of the sale.

    The fact comes with customer ids as ``customer_key``; a sale on a day without a
    version of its customer gets NULL.
    """
    dated = fact.withColumnRenamed("customer_key", KEY).withColumn("day", day_of_key("date_key"))
    return with_version(dated, history, KEY, "day", "customer_key").select(
        [c for c in fact.columns if c != "sales_amount"] + [KEY, "sales_amount"])
