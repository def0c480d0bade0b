"""Star Schema Benchmark style queries and bulk loads, in default and tuned layouts.

Tables: ``lineorder`` (fact: order date, customer, part, supplier, quantity,
price in cents, discount in percent, revenue) and the ``part``, ``supplier``,
``customer`` and ``dwdate`` dimensions.

Layouts.  The default layout stores each table as loaded.  The tuned layout
co-locates ``lineorder`` and ``part`` on the part key (bucketing: equal
buckets on both sides let the join run without an exchange), orders
``lineorder`` by order date inside each bucket (row-group statistics skip
dates a filter excludes).  The planner broadcasts the dimensions that are small.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.layout import default_buckets, ensure_database, save_bucketed, save_clustered
from starmart.sources.files import load_delimited

# Declared column types of the five tables, in file order.
SSB_SCHEMAS = {
    "lineorder": T.StructType([
        T.StructField("lo_orderkey", T.LongType(), False),
        T.StructField("lo_linenumber", T.IntegerType(), False),
        T.StructField("lo_custkey", T.LongType(), False),
        T.StructField("lo_partkey", T.LongType(), False),
        T.StructField("lo_suppkey", T.LongType(), False),
        T.StructField("lo_orderdate", T.DateType(), False),
        T.StructField("lo_quantity", T.DoubleType(), False),
        T.StructField("lo_extendedprice", T.LongType(), False),
        T.StructField("lo_discount", T.IntegerType(), False),
        T.StructField("lo_revenue", T.LongType(), False)]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType(), False),
        T.StructField("p_name", T.StringType(), False),
        T.StructField("p_category", T.StringType(), False),
        T.StructField("p_brand1", T.StringType(), False),
        T.StructField("p_size", T.IntegerType(), False)]),
    "supplier": T.StructType([
        T.StructField("s_suppkey", T.LongType(), False),
        T.StructField("s_name", T.StringType(), False),
        T.StructField("s_city", T.StringType(), False),
        T.StructField("s_nation", T.StringType(), False),
        T.StructField("s_region", T.StringType(), False)]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType(), False),
        T.StructField("c_name", T.StringType(), False),
        T.StructField("c_city", T.StringType(), False),
        T.StructField("c_nation", T.StringType(), False),
        T.StructField("c_region", T.StringType(), False),
        T.StructField("c_mktsegment", T.StringType(), False)]),
    "dwdate": T.StructType([
        T.StructField("d_datekey", T.DateType(), False),
        T.StructField("d_year", T.IntegerType(), False),
        T.StructField("d_yearmonthnum", T.IntegerType(), False),
        T.StructField("d_yearmonth", T.StringType(), False)]),
}

SSB_TABLES = ["lineorder", "part", "supplier", "customer", "dwdate"]


def ssb_one_dim(lineorder: DataFrame, dwdate: DataFrame, year: int = 1997,
                discount=(1, 3), max_quantity: float = 24) -> DataFrame:
    """Sum of price * discount for one year's small-quantity, low-discount lines."""
    d = dwdate.where(F.col("d_year") == year).select("d_datekey")
    # The year's dates also filter the fact itself, so that its scan can skip others.
    lo = lineorder.where(F.col("lo_discount").between(*discount) & (F.col("lo_quantity") < max_quantity)
                         & F.col("lo_orderdate").between(date(year, 1, 1), date(year, 12, 31)))
    j = lo.join(d, lo["lo_orderdate"] == d["d_datekey"])
    return j.agg(F.coalesce(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")), F.lit(0))
                  .cast("long").alias("revenue")).select("revenue")


def ssb_two_dim(lineorder: DataFrame, part: DataFrame, supplier: DataFrame,
                category: str = "PROMO", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region.

    The year is taken from the order date itself, so a line without a date
    still counts (under a NULL year) instead of being lost in a date join.
    """
    p = part.where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    s = supplier.where(F.col("s_region") == region).select("s_suppkey")
    j = (lineorder.join(s, lineorder["lo_suppkey"] == s["s_suppkey"])
         .join(p, lineorder["lo_partkey"] == p["p_partkey"]))
    out = j.groupBy(F.year("lo_orderdate").alias("year"), F.col("p_brand1").alias("brand")) \
        .agg(F.sum("lo_revenue").cast("long").alias("revenue"))
    return out.orderBy("year", "brand")


def ssb_drill(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame, dwdate: DataFrame,
              cities=("CITY_1", "CITY_3"), yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue by customer city, supplier city and year for two cities in one month."""
    c = customer.where(F.col("c_city").isin(list(cities))).select("c_custkey", "c_city")
    s = supplier.where(F.col("s_city").isin(list(cities))).select("s_suppkey", "s_city")
    d = dwdate.where(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year")
    first = datetime.strptime(yearmonth, "%b%Y").date()
    after = (first + timedelta(days=31)).replace(day=1)
    lo = lineorder.where((F.col("lo_orderdate") >= first) & (F.col("lo_orderdate") < after))
    j = (lo.join(d, lo["lo_orderdate"] == d["d_datekey"])
         .join(s, lo["lo_suppkey"] == s["s_suppkey"])
         .join(c, lo["lo_custkey"] == c["c_custkey"]))
    out = j.groupBy(F.col("c_city").alias("customer_city"), F.col("s_city").alias("supplier_city"),
                    F.col("d_year").alias("year")).agg(F.sum("lo_revenue").cast("long").alias("revenue"))
    return out.orderBy(F.asc("year"), F.desc("revenue"), "customer_city", "supplier_city")


def ssb_same_dist(lineorder: DataFrame, part: DataFrame) -> DataFrame:
    """Price * discount per order date over lines joined to their part on the part key.

    With both tables bucketed on the part key (``tuned_layout``) the join
    reads matching buckets side by side and moves no rows.
    """
    j = lineorder.join(part, lineorder["lo_partkey"] == part["p_partkey"])
    out = j.groupBy(F.col("lo_orderdate").alias("order_date")) \
        .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("long").alias("revenue"))
    return out.orderBy("order_date")


def tuned_layout(spark: SparkSession, tables: dict[str, DataFrame], db: str, root: str,
                 buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the tables in the tuned layout inside namespace ``db``.

    lineorder: bucketed on part key, sorted by order date; part: bucketed and
    sorted on its key; the other dimensions: sorted on their key.
    """
    ensure_database(spark, db)
    out = {}
    # Co-location needs the same bucket count on both sides; it follows the fact.
    buckets = buckets or default_buckets(tables["lineorder"])
    specs = {"lineorder": ("lo_partkey", ["lo_orderdate"]), "part": ("p_partkey", ["p_partkey"])}
    for name, df in tables.items():
        table = f"`{db}`.`{name}`"
        path = f"{root}/{db}/{name}"
        if name in specs:
            key, sort = specs[name]
            out[name] = save_bucketed(df, table, path, key, buckets, sort_by=sort)
        else:
            first = df.columns[0]
            (df.repartitionByRange(first).sortWithinPartitions(first)
             .write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table))
            out[name] = spark.table(table)
    return out


def clustered_lineorder(spark: SparkSession, lineorder: DataFrame, path: str) -> DataFrame:
    """The fact stored so that filters on order date, supplier or customer each skip most of it."""
    save_clustered(lineorder, path, ["lo_orderdate", "lo_suppkey", "lo_custkey"])
    return spark.read.parquet(path)


def default_layout(spark: SparkSession, tables: dict[str, DataFrame], db: str, root: str) -> dict[str, DataFrame]:
    """Store the tables as loaded inside namespace ``db``."""
    ensure_database(spark, db)
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").option("path", f"{root}/{db}/{name}") \
            .saveAsTable(f"`{db}`.`{name}`")
        out[name] = spark.table(f"`{db}`.`{name}`")
    return out


def load_ssb_text(spark: SparkSession, text_root: str, sep: str = "|") -> dict[str, DataFrame]:
    """Read the five tables from their delimited gzip parts (``<root>/<table>/...``)."""
    return {name: load_delimited(spark, f"{text_root}/{name}", SSB_SCHEMAS[name], sep=sep)
            for name in SSB_TABLES}


def bulk_load(spark: SparkSession, text_root: str, target: str, buckets: int | None = None,
              sep: str = "|") -> DataFrame:
    """Load the five tables twice, default and tuned layout, in separate namespaces.

    Returns (layout, table_name, rows) for every stored table.
    """
    suffix = uuid.uuid4().hex[:8]
    loaded = load_ssb_text(spark, text_root, sep)
    layouts = {"default": default_layout(spark, loaded, f"ssb_default_{suffix}", target),
               "tuned": tuned_layout(spark, loaded, f"ssb_tuned_{suffix}", target, buckets)}
    frames = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(layout).alias("layout"), F.lit(name).alias("table_name"), "rows")
              for layout, tables in layouts.items() for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
