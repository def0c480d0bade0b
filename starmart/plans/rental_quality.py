"""Loads and checks of the rental warehouse: the star build job, its snapshot, and
row-count, NULL, foreign-key, column-limit, schema and reconciliation reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans.rental import RentalExport, SalesStar, build_star, revenue_3nf, revenue_star
from starmart.session import scratch_path
from starmart.sources import TableSet
from starmart.sources.files import export_tables, restore_tables
from starmart.sources.tables import stage_replace

# Input tables checked after a load.
LOADED_TABLES = ["play_log", "song_catalog", "payment", "rental", "inventory", "film",
                 "film_language", "renter", "address", "store", "accel_landing", "lake_customers"]

STAR_ORDER = ["dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales"]


def build_rental_star(spark: SparkSession, source: str, target: str, as_of=None
                      ) -> tuple[SalesStar, DataFrame]:
    """Write the four dimensions, then the fact, replacing earlier contents.

    Returns the stored star and a stored report of fact keys without a dimension row
    (one row per fact column; orphans should be 0).
    """
    star = build_star(RentalExport.load(spark, source), as_of)
    tables = star.tables()
    stored = {}
    for name in STAR_ORDER:
        path = os.path.join(target, name)
        tables[name].write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    out = SalesStar(fact=stored["fact_sales"], dim_date=stored["dim_date"],
                    dim_customer=stored["dim_customer"], dim_movie=stored["dim_movie"],
                    dim_store=stored["dim_store"])
    fact = out.fact
    report = quality.foreign_key_orphans([
        ("fact_sales.date_key", fact, "date_key", out.dim_date, "date_key"),
        ("fact_sales.customer_key", fact, "customer_key", out.dim_customer, "customer_key"),
        ("fact_sales.movie_key", fact, "movie_key", out.dim_movie, "movie_key"),
        ("fact_sales.store_key", fact, "store_key", out.dim_store, "store_key"),
    ])
    return out, stage_replace(report, os.path.join(target, "orphan_report"))


def warehouse_snapshot(spark: SparkSession, star: SalesStar, snapshot: str, restore_to: str) -> DataFrame:
    """Export every star table, restore it into a fresh place, and compare the two."""
    tables = star.tables()
    exported = export_tables(tables, snapshot)
    restored = restore_tables(spark, snapshot, restore_to, list(tables))
    rows = []
    for name, df in tables.items():
        back = restored[name]
        same_schema = [(f.name, f.dataType) for f in df.schema.fields] == \
                      [(f.name, f.dataType) for f in back.schema.fields]
        diff = quality.reconcile(df, back).limit(1).count() if same_schema else 1
        rows.append((name, exported[name], back.count(), bool(same_schema and diff == 0)))
    return spark.createDataFrame(rows, "table_name string, exported bigint, restored bigint, identical boolean")


def rental_foreign_keys(src: RentalExport) -> DataFrame:
    """Orphan and NULL counts for every reference in the rental export."""
    return quality.foreign_key_orphans([
        ("payment.rental_id", src.payment, "rental_id", src.rental, "rental_id"),
        ("payment.customer_id", src.payment, "customer_id", src.renter, "customer_id"),
        ("rental.inventory_id", src.rental, "inventory_id", src.inventory, "inventory_id"),
        ("rental.customer_id", src.rental, "customer_id", src.renter, "customer_id"),
        ("inventory.film_id", src.inventory, "film_id", src.film, "film_id"),
        ("inventory.store_id", src.inventory, "store_id", src.store, "store_id"),
        ("renter.address_id", src.renter, "address_id", src.address, "address_id"),
        ("store.address_id", src.store, "address_id", src.address, "address_id"),
        ("film.language_id", src.film, "language_id", src.film_language, "language_id"),
        ("film.original_language_id", src.film, "original_language_id", src.film_language,
         "language_id"),
    ])


# Declared limits of the warehouse columns: character counts, or the money type.
STAR_LIMITS = {
    "dim_customer": [("first_name", "45"), ("last_name", "45"), ("email", "50"),
                     ("address", "50"), ("address2", "50"), ("district", "20"), ("city", "50"),
                     ("country", "50"), ("postal_code", "10"), ("phone", "20")],
    "dim_movie": [("title", "255"), ("language", "20"), ("original_language", "20"),
                  ("rating", "5")],
    "dim_store": [("address", "50"), ("address2", "50"), ("district", "20"), ("city", "50"),
                  ("country", "50"), ("postal_code", "10"), ("manager_first_name", "45"),
                  ("manager_last_name", "45")],
    "fact_sales": [("sales_amount", "decimal(5,2)")],
}


def column_limits(star: SalesStar) -> DataFrame:
    tables = star.tables()
    return quality.column_limits([(name, tables[name], limits) for name, limits in STAR_LIMITS.items()])


# The declared warehouse schema: (table, column, Spark type name).
STAR_SCHEMA = [
    ("dim_date", "date_key", "int"), ("dim_date", "date", "date"), ("dim_date", "year", "smallint"),
    ("dim_date", "quarter", "smallint"), ("dim_date", "month", "smallint"),
    ("dim_date", "day", "smallint"), ("dim_date", "week", "smallint"),
    ("dim_date", "is_weekend", "boolean"),
    ("dim_customer", "customer_key", "bigint"), ("dim_customer", "customer_id", "bigint"),
    ("dim_customer", "first_name", "string"), ("dim_customer", "last_name", "string"),
    ("dim_customer", "email", "string"), ("dim_customer", "address", "string"),
    ("dim_customer", "address2", "string"), ("dim_customer", "district", "string"),
    ("dim_customer", "city", "string"), ("dim_customer", "country", "string"),
    ("dim_customer", "postal_code", "string"), ("dim_customer", "phone", "string"),
    ("dim_customer", "active", "smallint"), ("dim_customer", "create_date", "timestamp_ntz"),
    ("dim_customer", "start_date", "date"), ("dim_customer", "end_date", "date"),
    ("dim_movie", "movie_key", "bigint"), ("dim_movie", "film_id", "bigint"),
    ("dim_movie", "title", "string"), ("dim_movie", "description", "string"),
    ("dim_movie", "release_year", "int"), ("dim_movie", "language", "string"),
    ("dim_movie", "original_language", "string"), ("dim_movie", "rental_duration", "smallint"),
    ("dim_movie", "length", "smallint"), ("dim_movie", "rating", "string"),
    ("dim_movie", "special_features", "array<string>"),
    ("dim_store", "store_key", "bigint"), ("dim_store", "store_id", "bigint"),
    ("dim_store", "address", "string"), ("dim_store", "address2", "string"),
    ("dim_store", "district", "string"), ("dim_store", "city", "string"),
    ("dim_store", "country", "string"), ("dim_store", "postal_code", "string"),
    ("dim_store", "manager_first_name", "string"), ("dim_store", "manager_last_name", "string"),
    ("dim_store", "start_date", "date"), ("dim_store", "end_date", "date"),
    ("fact_sales", "sales_key", "bigint"), ("fact_sales", "date_key", "int"),
    ("fact_sales", "customer_key", "bigint"), ("fact_sales", "movie_key", "bigint"),
    ("fact_sales", "store_key", "bigint"), ("fact_sales", "sales_amount", "decimal(18,2)"),
]


def schema_check(spark: SparkSession, star: SalesStar, expected=None) -> DataFrame:
    exp = spark.createDataFrame(expected or STAR_SCHEMA, "table_name string, column_name string, type string")
    return quality.schema_check(list(star.tables().items()), exp)


def star_3nf_reconcile(src: RentalExport, star: SalesStar | None = None) -> DataFrame:
    """Rows where the star and the normalized formulations of revenue disagree."""
    s = revenue_star(star or build_star(src))
    n = revenue_3nf(src)
    return quality.reconcile(s, n, "star_only", "normalized_only")


# --------------------------------------------------------------------------
# Entry points over the tables under ``root``
# --------------------------------------------------------------------------

def run_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return quality.row_counts([(n, t[n]) for n in LOADED_TABLES])


def run_null_counts(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return quality.null_counts([(n, t[n]) for n in LOADED_TABLES])


def run_rental_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return rental_foreign_keys(RentalExport.load(spark, root))


def run_column_limits(spark: SparkSession, root: str) -> DataFrame:
    return column_limits(build_star(RentalExport.load(spark, root)))


def run_schema_check(spark: SparkSession, root: str) -> DataFrame:
    star, _ = build_rental_star(spark, root, scratch_path(spark, "rental_star"))
    return schema_check(spark, star)


def run_star_3nf_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return star_3nf_reconcile(RentalExport.load(spark, root))


def run_rental_star_build(spark: SparkSession, root: str) -> DataFrame:
    star, _ = build_rental_star(spark, root, scratch_path(spark, "rental_star"))
    return star.fact


def run_warehouse_snapshot(spark: SparkSession, root: str) -> DataFrame:
    star, _ = build_rental_star(spark, root, scratch_path(spark, "rental_star"))
    return warehouse_snapshot(spark, star, scratch_path(spark, "snapshot"),
                              scratch_path(spark, "restored"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables)
# --------------------------------------------------------------------------

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in LOADED_TABLES)

_FK = [("payment.rental_id", "payment", "rental_id", "rental", "rental_id"),
       ("payment.customer_id", "payment", "customer_id", "renter", "customer_id"),
       ("rental.inventory_id", "rental", "inventory_id", "inventory", "inventory_id"),
       ("rental.customer_id", "rental", "customer_id", "renter", "customer_id"),
       ("inventory.film_id", "inventory", "film_id", "film", "film_id"),
       ("inventory.store_id", "inventory", "store_id", "store", "store_id"),
       ("renter.address_id", "renter", "address_id", "address", "address_id"),
       ("store.address_id", "store", "address_id", "address", "address_id"),
       ("film.language_id", "film", "language_id", "film_language", "language_id"),
       ("film.original_language_id", "film", "original_language_id", "film_language", "language_id")]

RENTAL_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", "
    f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} "
    f"WHERE {key} IS NOT NULL)) AS orphans, count(*) FILTER (WHERE c.{col} IS NULL) AS nulls "
    f"FROM {child} c"
    for name, child, col, parent, key in _FK)

STAR_3NF_RECONCILE_SQL = """
SELECT 'star_only' AS side, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS SMALLINT) AS month,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS DECIMAL(18,2)) AS revenue,
       CAST(NULL AS BIGINT) AS copies
WHERE false
"""

SCHEMA_CHECK_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{c}', '{ty}', '{ty}', true)" for t, c, ty in STAR_SCHEMA) + \
    ") AS s(table_name, column_name, expected_type, actual_type, matches)"

_STAR_SOURCES = {
    "dim_customer": "renter r JOIN address a ON r.address_id = a.address_id",
    "dim_movie": """(SELECT f.title, rtrim(l.name) AS language, rtrim(o.name) AS original_language, f.rating
                    FROM film f JOIN film_language l ON f.language_id = l.language_id
                    LEFT JOIN film_language o ON f.original_language_id = o.language_id)""",
    "dim_store": """(SELECT a.*, s.manager_first_name, s.manager_last_name
                    FROM store s JOIN address a ON s.address_id = a.address_id)""",
    "fact_sales": """(SELECT p.amount AS sales_amount FROM payment p
                     JOIN rental r ON p.rental_id = r.rental_id
                     JOIN inventory i ON r.inventory_id = i.inventory_id)""",
}


def _limit_sql(table: str, column: str, limit: str) -> str:
    if limit.startswith("decimal"):
        bad = f"abs({column}) >= 1000"
    else:
        bad = f"length({column}) > {limit}"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{limit}' AS limit_text, "
            f"count(*) FILTER (WHERE {bad}) AS violations FROM {_STAR_SOURCES[table]}")


COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    _limit_sql(t, c, lim) for t, limits in STAR_LIMITS.items() for c, lim in limits)
