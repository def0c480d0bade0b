"""OLAP questions over the rental sales star.

Each function joins the fact only to the dimensions it needs.  The date,
movie and store dimensions are bounded catalogues (days, films, stores); the
planner and adaptive execution broadcast them when their measured size is
under the broadcast thresholds.  The customer dimension grows with the
business, so the fact is first summed per customer at the requested grain and
only that pre-aggregate is shuffled into the customer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import olap
from starmart.plans.rental import MONEY, STAR_CTE_SQL, SalesStar
from starmart.sources.parts import PartTable

TOP = 20


def _by_day_rating(star: SalesStar, ratings: list[str] | None = None,
                   days: list[int] | None = None) -> DataFrame:
    """Fact summed per (customer, day of month, rating), optionally restricted."""
    dd = star.dim_date.select("date_key", "day")
    mv = star.dim_movie.select("movie_key", "rating")
    if days is not None:
        dd = dd.where(F.col("day").isin(list(days)))
    if ratings is not None:
        mv = mv.where(F.col("rating").isin(list(ratings)))
    return (star.fact.join(dd, "date_key").join(mv, "movie_key")
            .groupBy("customer_key", "day", "rating")
            .agg(F.sum("sales_amount").alias("sales_amount")))


def _customer_grain(star: SalesStar, attr: str, ratings=None, days=None,
                    members: list[str] | None = None) -> DataFrame:
    base = _by_day_rating(star, ratings, days)
    cust = star.dim_customer.select("customer_key", attr)
    if members is not None:
        cust = cust.where(F.col(attr).isin(list(members)))
    joined = base.join(cust, "customer_key")
    return olap.aggregate(joined, ["day", "rating", attr], "sales_amount", cast=MONEY)


def olap_base(star: SalesStar, k: int = TOP) -> DataFrame:
    """Revenue by day of month, rating and customer city; top ``k``."""
    return olap.top_k(_customer_grain(star, "city"), ["day", "rating", "city"], "revenue", k)


def olap_slice(star: SalesStar, rating: str = "PG-13", k: int = TOP) -> DataFrame:
    """Base view with the rating fixed to one value (kept in the output)."""
    return olap.top_k(_customer_grain(star, "city", ratings=[rating]),
                      ["day", "rating", "city"], "revenue", k)


def olap_dice(star: SalesStar, ratings: list[str], cities: list[str], days: list[int],
              k: int = TOP) -> DataFrame:
    """Base view restricted to lists of ratings, customer cities and days."""
    return olap.top_k(_customer_grain(star, "city", ratings=ratings, days=days, members=cities),
                      ["day", "rating", "city"], "revenue", k)


def olap_roll_up(star: SalesStar, k: int = TOP) -> DataFrame:
    """City rolled up to the customer's country."""
    return olap.top_k(_customer_grain(star, "country"), ["day", "rating", "country"], "revenue", k)


def olap_drill_down(star: SalesStar, k: int = TOP) -> DataFrame:
    """City drilled down to the customer's district."""
    return olap.top_k(_customer_grain(star, "district"), ["day", "rating", "district"], "revenue", k)


def month_country(star: SalesStar) -> DataFrame:
    """Fact rows with month (date dimension) and store country (store dimension)."""
    dd = star.dim_date.select("date_key", "month")
    st = star.dim_store.select("store_key", "country")
    return star.fact.join(dd, "date_key").join(st, "store_key") \
        .select("month", "country", "sales_amount")


def olap_marginals(star: SalesStar) -> DataFrame:
    """Revenue per store country, per month, and per (month, country), stacked."""
    return olap.union_levels(month_country(star), ["month", "country"],
                             [["country"], ["month"], ["month", "country"]], "sales_amount",
                             cast=MONEY, level_col="level",
                             level_names=["country", "month", "month_country"])


def olap_grouping_sets(star: SalesStar) -> DataFrame:
    """Total, month totals, country totals and month-country cells in one pass."""
    return olap.grouping_sets(month_country(star), ["month", "country"],
                              [[], ["month"], ["country"], ["month", "country"]],
                              "sales_amount", cast=MONEY)


def olap_cube(star: SalesStar) -> DataFrame:
    """Every subset of (month, store country)."""
    return olap.cube(month_country(star), ["month", "country"], "sales_amount", cast=MONEY)


def olap_union_levels(star: SalesStar) -> DataFrame:
    """The four cube levels as a union of separate aggregates, month as text."""
    return olap.union_levels(month_country(star), ["month", "country"],
                             [[], ["month"], ["country"], ["month", "country"]],
                             "sales_amount", cast=MONEY, text_dims=("month",))


CUBE_SCHEMA = "month smallint, country string, revenue decimal(18,2), gid int"
CUBE_COLUMNS = ["gid", "month", "country", "revenue"]


def olap_materialize(spark: SparkSession, star: SalesStar, path: str, level=None) -> DataFrame:
    """Store the month-by-country cube partitioned by level, then read it back.

    ``level`` reads one grouping id only; the filter on the partition column
    prunes the scan to that level's folder.
    """
    olap.materialize_levels(olap_cube(star), path)
    return olap.read_level(spark, path, CUBE_SCHEMA, CUBE_COLUMNS, level)


def add_to_cube(spark: SparkSession, new_sales: SalesStar, path: str, delivery: str) -> DataFrame:
    """Add the sales of one ``delivery`` to the stored month-by-country cube, and return the cube.

    Only the new sales are read.  A delivery that was added before changes nothing.
    """
    table = PartTable(spark, path)
    olap.merge_levels(table, olap_cube(new_sales), ["month", "country"], "revenue", delivery)
    stored = table.read()
    return (stored if stored is not None else spark.createDataFrame([], CUBE_SCHEMA)).select(CUBE_COLUMNS)


def customers_cube(star: SalesStar) -> DataFrame:
    """Distinct paying customers on every level of month and store country, from one sketch per cell."""
    dd, st = star.dim_date.select("date_key", "month"), star.dim_store.select("store_key", "country")
    cells = olap.distinct_cells(star.fact.join(dd, "date_key").join(st, "store_key"), ["month", "country"], "customer_key")
    return olap.distinct_cube(cells, ["month", "country"], "customers")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables)
# --------------------------------------------------------------------------

def _top_sql(attr: str, where: str = "") -> str:
    return ("WITH " + STAR_CTE_SQL + f"""
SELECT d.day, m.rating, c.{attr}, CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_movie m ON f.movie_key = m.movie_key
JOIN dim_customer c ON f.customer_key = c.customer_key
{where}
GROUP BY d.day, m.rating, c.{attr}
ORDER BY revenue DESC, d.day, m.rating, c.{attr} NULLS LAST LIMIT 20
""")


OLAP_BASE_SQL = _top_sql("city")
OLAP_SLICE_SQL = _top_sql("city", "WHERE m.rating = 'PG-13'")
OLAP_DICE_SQL = _top_sql("city", """WHERE m.rating IN ('PG-13', 'PG') AND d.day IN (1, 15, 30)
  AND c.city IN (SELECT a.city FROM renter r JOIN address a ON r.address_id = a.address_id
                 WHERE a.city IS NOT NULL ORDER BY r.customer_id LIMIT 3)""")
OLAP_ROLL_UP_SQL = _top_sql("country")
OLAP_DRILL_DOWN_SQL = _top_sql("district")

_MONTH_COUNTRY_SQL = "WITH " + STAR_CTE_SQL + """,
mc AS (SELECT d.month, s.country, f.sales_amount
       FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
       JOIN dim_store s ON f.store_key = s.store_key)
"""

OLAP_CUBE_SQL = _MONTH_COUNTRY_SQL + """
SELECT CAST(grouping(month, country) AS INTEGER) AS gid, month, country,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM mc GROUP BY CUBE (month, country)
"""

OLAP_GROUPING_SETS_SQL = _MONTH_COUNTRY_SQL + """
SELECT CAST(grouping(month, country) AS INTEGER) AS gid, month, country,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM mc GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

OLAP_MARGINALS_SQL = _MONTH_COUNTRY_SQL + """
SELECT 'country' AS level, CAST(NULL AS SMALLINT) AS month, country,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM mc GROUP BY country
UNION ALL
SELECT 'month', month, CAST(NULL AS VARCHAR), CAST(sum(sales_amount) AS DECIMAL(18,2))
FROM mc GROUP BY month
UNION ALL
SELECT 'month_country', month, country, CAST(sum(sales_amount) AS DECIMAL(18,2))
FROM mc GROUP BY month, country
"""

OLAP_UNION_LEVELS_SQL = _MONTH_COUNTRY_SQL + """
SELECT CAST(NULL AS VARCHAR) AS month, CAST(NULL AS VARCHAR) AS country,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM mc HAVING count(*) > 0
UNION ALL
SELECT CAST(month AS VARCHAR), NULL, CAST(sum(sales_amount) AS DECIMAL(18,2)) FROM mc GROUP BY month
UNION ALL
SELECT NULL, country, CAST(sum(sales_amount) AS DECIMAL(18,2)) FROM mc GROUP BY country
UNION ALL
SELECT CAST(month AS VARCHAR), country, CAST(sum(sales_amount) AS DECIMAL(18,2))
FROM mc GROUP BY month, country
"""


# --------------------------------------------------------------------------
# Entry points over the export under ``root``
# --------------------------------------------------------------------------

def _star(spark: SparkSession, root: str) -> SalesStar:
    from starmart.plans.rental import RentalExport, build_star
    return build_star(RentalExport.load(spark, root))


def run_olap_base(spark: SparkSession, root: str) -> DataFrame:
    return olap_base(_star(spark, root))


def run_olap_slice(spark: SparkSession, root: str) -> DataFrame:
    return olap_slice(_star(spark, root))


def run_olap_roll_up(spark: SparkSession, root: str) -> DataFrame:
    return olap_roll_up(_star(spark, root))


def run_olap_drill_down(spark: SparkSession, root: str) -> DataFrame:
    return olap_drill_down(_star(spark, root))


def run_olap_marginals(spark: SparkSession, root: str) -> DataFrame:
    return olap_marginals(_star(spark, root))


def run_olap_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return olap_grouping_sets(_star(spark, root))


def run_olap_cube(spark: SparkSession, root: str) -> DataFrame:
    return olap_cube(_star(spark, root))


def run_olap_union_levels(spark: SparkSession, root: str) -> DataFrame:
    return olap_union_levels(_star(spark, root))


def run_olap_materialize(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    from starmart.session import scratch_path
    return olap_materialize(spark, _star(spark, root), path or scratch_path(spark, "olap_cube"))


def run_customers_cube(spark: SparkSession, root: str) -> DataFrame:
    return customers_cube(_star(spark, root))
