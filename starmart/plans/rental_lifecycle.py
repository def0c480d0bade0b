"""The rental fact that follows each rental from hire to return and payment.

Every rental has one row that shows whether the film is still out, came back
late or is unpaid.  The fact is stored in hash buckets of the rental.  Each run
works it out from the current tables and writes only the buckets in which a
return, a payment or a rental is new, so a run without new data writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.quality import refresh
from starmart.plans.rental import MONEY
from starmart.session import scratch_path
from starmart.sources import read_table
from starmart.sources.parts import PartTable, bucket


def rental_lifecycle(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per rental, with its copy, its dates, what was paid and the days it was late.

    A rental of an unknown copy keeps its row with NULL film and store.
    Payments of no known rental count nowhere.
    """
    paid = payment.where("rental_id is not null").groupBy("rental_id").agg(
        F.min("payment_date").alias("first_payment"), F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    due = F.date_add(F.to_date("rental_date"), F.col("rental_duration").cast("int"))
    late = F.date_diff(F.to_date("return_date"), due)
    return (rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
            .join(film.select("film_id", "rental_duration"), "film_id", "left")
            .join(paid, "rental_id", "left")
            .select("rental_id", F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
                    F.col("store_id").alias("store_key"), date_key("rental_date").cast("int").alias("rental_date_key"),
                    date_key("return_date").cast("int").alias("return_date_key"),
                    date_key("first_payment").cast("int").alias("first_payment_date_key"),
                    F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"),
                    F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("days_late")))


def refresh_lifecycle(fact: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Bring the fact stored under ``path`` up to date with ``fact``, and return it as stored."""
    table = PartTable(fact.sparkSession, path)
    refresh(table, fact, bucket(buckets, "rental_id"))
    stored = table.read()
    return fact.limit(0) if stored is None else stored.select(fact.columns)


def run_rental_lifecycle(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the stored fact up to date and return it."""
    tables = [read_table(spark, root, name) for name in ("rental", "inventory", "film", "payment")]
    return refresh_lifecycle(rental_lifecycle(*tables), target or scratch_path(spark, "rental_lifecycle"))


RENTAL_LIFECYCLE_SQL = """
WITH paid AS (SELECT rental_id, min(payment_date) AS first_payment, count(*) AS payments, sum(amount) AS paid
              FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, r.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS rental_date_key,
       CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER) AS return_date_key,
       CAST(strftime(p.first_payment, '%Y%m%d') AS INTEGER) AS first_payment_date_key,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
       CASE WHEN r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
            THEN CAST(greatest(0, CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) - f.rental_duration) AS INTEGER)
       END AS days_late
FROM rental r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN paid p ON r.rental_id = p.rental_id
"""
