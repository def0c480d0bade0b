"""Film-rental warehouse: 3NF export to a sales star, and the questions asked of it.

The export holds payments, rentals, inventory copies, films, languages,
renters, addresses and stores.  ``build_star`` turns it into a date, customer,
movie and store dimension around a sales fact; the query functions answer
revenue questions either from the star (few joins) or from the normalized
tables directly (more joins), and the OLAP functions slice, dice, roll up,
drill down and cube the star.

Scale notes.  payment and rental grow with the business; inventory, film,
film_language and store are small catalogues.  Joins are left to the planner,
which broadcasts a side whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and to adaptive execution,
which converts a join once a shuffled side measures small; beyond both checks
the join stays a sort-merge join.  Aggregations that end at a coarse grain
first aggregate the fact at the grain of the one large dimension they still
need to join (the customer), so the shuffle join sees one row per customer
and group instead of one per payment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_parts, is_weekend, load_date
from starmart.operators.keys import dense_key, unique_key
from starmart.sources import TableSet

MONEY = "decimal(18,2)"

RENTAL_TABLES = ["payment", "rental", "inventory", "film", "film_language", "renter",
                 "address", "store"]


@dataclass
class RentalExport:
    """The normalized rental tables."""

    payment: DataFrame
    rental: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_language: DataFrame
    renter: DataFrame
    address: DataFrame
    store: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RentalExport":
        tables = TableSet(spark, root)
        return cls(*[tables[name] for name in RENTAL_TABLES])


@dataclass
class SalesStar:
    """Sales fact plus its four dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_movie: DataFrame
    dim_store: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_customer": self.dim_customer,
                "dim_movie": self.dim_movie, "dim_store": self.dim_store,
                "fact_sales": self.fact}


# --------------------------------------------------------------------------
# Dimensions and facts
# --------------------------------------------------------------------------

def dim_date(payment: DataFrame) -> DataFrame:
    """One row per calendar day that has a payment, with its parts and weekend flag."""
    days = payment.select(F.to_date("payment_date").alias("date")).where("date IS NOT NULL").distinct()
    return days.select(date_key("date").alias("date_key"), "date",
                       *date_parts("date", "smallint"), is_weekend("date").alias("is_weekend"))


def dim_customer(renter: DataFrame, address: DataFrame, as_of=None) -> DataFrame:
    """Renters with their flattened address, stamped with the load date (no history)."""
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code", "phone")
    stamp = load_date(as_of)
    return (renter.join(a, "address_id", "inner")
            .select(F.col("customer_id").alias("customer_key"), "customer_id", "first_name",
                    "last_name", "email", "address", "address2", "district", "city", "country",
                    "postal_code", "phone", F.col("active").cast("smallint").alias("active"),
                    "create_date", stamp.alias("start_date"), stamp.alias("end_date")))


def dim_movie(film: DataFrame, film_language: DataFrame) -> DataFrame:
    """Films with their language name and optional original language name."""
    lang = film_language.select("language_id", F.rtrim("name").alias("language"))
    orig = lang.select(F.col("language_id").alias("original_language_id"),
                       F.col("language").alias("original_language"))
    return (film.join(lang, "language_id", "inner")
            .join(orig, "original_language_id", "left")
            .select(F.col("film_id").alias("movie_key"), "film_id", "title", "description",
                    "release_year", "language", "original_language", "rental_duration", "length",
                    "rating", "special_features"))


def dim_store(store: DataFrame, address: DataFrame, as_of=None) -> DataFrame:
    """Stores with manager name and flattened address, stamped with the load date."""
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code")
    stamp = load_date(as_of)
    return (store.join(a, "address_id", "inner")
            .select(F.col("store_id").alias("store_key"), "store_id", "address", "address2",
                    "district", "city", "country", "postal_code", "manager_first_name",
                    "manager_last_name", stamp.alias("start_date"), stamp.alias("end_date")))


def matched_payments(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments matched through their rental to an inventory copy (inner matches)."""
    r = rental.select("rental_id", "inventory_id", F.col("customer_id").alias("renter_id"))
    inv = inventory.select("inventory_id", "film_id", "store_id")
    return (payment.where(F.col("rental_id").isNotNull())
            .join(r, "rental_id", "inner")
            .join(inv, "inventory_id", "inner"))


def _sales_columns(m: DataFrame, customer: str) -> list:
    return [date_key("payment_date").alias("date_key"),
            F.col(customer).alias("customer_key"),
            F.col("film_id").alias("movie_key"),
            F.col("store_id").alias("store_key"),
            F.col("amount").cast(MONEY).alias("sales_amount")]


def fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
               dense: bool = False) -> DataFrame:
    """One row per matched payment with date, payer, movie and store keys.

    ``sales_key`` is unique; with ``dense=True`` it numbers rows 1..N by
    payment date then payment id (costs a range shuffle and a checkpoint).
    """
    m = matched_payments(payment, rental, inventory)
    if dense:
        keyed = dense_key(m, "sales_key", ["payment_date", "payment_id"], start=1)
        return keyed.select("sales_key", *_sales_columns(keyed, "customer_id"))
    return unique_key(m.select(*_sales_columns(m, "customer_id")), "sales_key")


def fact_sales_natural(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales fact keyed by payment id, customer taken from the rental; distinct rows."""
    m = matched_payments(payment, rental, inventory)
    return m.select(F.col("payment_id").alias("sales_key"), *_sales_columns(m, "renter_id")).distinct()


def surrogate_keys(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                   start: int = 1) -> DataFrame:
    """Dense keys ``start..`` for matched payments, by payment date then payment id."""
    m = matched_payments(payment, rental, inventory).select("payment_id", "payment_date")
    return dense_key(m, "sales_key", ["payment_date", "payment_id"], start=start) \
        .select("payment_id", "sales_key")


def build_star(src: RentalExport, as_of=None) -> SalesStar:
    """The sales star, lazily: four dimensions and the fact.

    How each dimension is joined is left to the planner's and adaptive
    execution's size checks.
    """
    return SalesStar(fact=fact_sales(src.payment, src.rental, src.inventory),
                     dim_date=dim_date(src.payment),
                     dim_customer=dim_customer(src.renter, src.address, as_of),
                     dim_movie=dim_movie(src.film, src.film_language),
                     dim_store=dim_store(src.store, src.address, as_of))


# --------------------------------------------------------------------------
# Revenue questions
# --------------------------------------------------------------------------

def _revenue(col: str = "sales_amount"):
    return F.sum(col).cast(MONEY).alias("revenue")


def revenue_star(star: SalesStar) -> DataFrame:
    """Revenue by film title, month and customer city from the star (three joins).

    Date and movie dimensions are small (broadcast by size); the fact is summed per
    (customer, title, month) before the shuffle join with the customer
    dimension, then regrouped by city name.
    """
    dd = star.dim_date.select("date_key", "month")
    mv = star.dim_movie.select("movie_key", "title")
    per_customer = (star.fact.join(dd, "date_key").join(mv, "movie_key")
                    .groupBy("customer_key", "title", "month")
                    .agg(F.sum("sales_amount").alias("sales_amount")))
    cust = star.dim_customer.select("customer_key", "city")
    out = (per_customer.join(cust, "customer_key")
           .groupBy("title", "month", "city").agg(_revenue()))
    return out.orderBy(F.asc("title"), F.asc("month"), F.asc("city"), F.desc("revenue"))


def revenue_3nf(src: RentalExport) -> DataFrame:
    """Revenue by title, month and city straight from the normalized tables (six joins)."""
    film = src.film.join(src.film_language.select("language_id"), "language_id", "left_semi") \
        .select("film_id", "title")
    m = (matched_payments(src.payment, src.rental, src.inventory)
         .join(film, "film_id")
         .groupBy("customer_id", "title", F.month("payment_date").alias("month"))
         .agg(F.sum("amount").alias("amount")))
    renter_city = src.renter.select("customer_id", "address_id") \
        .join(src.address.select("address_id", "city"), "address_id")
    out = (m.join(renter_city, "customer_id")
           .groupBy("title", F.col("month").cast("smallint").alias("month"), "city")
           .agg(_revenue("amount")))
    return out.orderBy(F.asc("title"), F.asc("month"), F.asc("city"), F.desc("revenue"))


def top_titles(src: RentalExport, k: int = 10) -> DataFrame:
    """The ``k`` film titles that earned the most revenue (ties: title ascending)."""
    film = src.film.select("film_id", "title")
    out = (matched_payments(src.payment, src.rental, src.inventory).join(film, "film_id")
           .groupBy("title").agg(_revenue("amount")))
    return out.orderBy(F.desc("revenue"), F.asc("title")).limit(k)


def top_cities(src: RentalExport, k: int = 10) -> DataFrame:
    """The ``k`` customer cities, by name, that brought the most revenue."""
    per_customer = src.payment.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    renter_city = src.renter.select("customer_id", "address_id") \
        .join(src.address.select("address_id", "city"), "address_id")
    out = per_customer.join(renter_city, "customer_id").groupBy("city").agg(_revenue("amount"))
    return out.orderBy(F.desc("revenue"), F.asc("city")).limit(k)


def revenue_by_month(payment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` calendar months (1-12, years merged) with the most revenue."""
    out = payment.groupBy(F.month("payment_date").cast("int").alias("month")).agg(_revenue("amount"))
    return out.orderBy(F.desc("revenue"), F.asc("month")).limit(k)


def payment_time_span(payment: DataFrame) -> DataFrame:
    """First and last payment time."""
    return payment.agg(F.min("payment_date").alias("first_payment"),
                       F.max("payment_date").alias("last_payment"))


def top_districts(address: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most addresses (rows with a city id)."""
    out = address.groupBy("district").agg(F.count("city_id").alias("n"))
    return out.orderBy(F.desc("n"), F.asc_nulls_last("district")).limit(k)


def customer_spend(payment: DataFrame, customer_id=None) -> DataFrame:
    """Total spend per paying customer (optionally one customer's row)."""
    p = payment if customer_id is None else payment.where(F.col("customer_id") == F.lit(customer_id))
    return p.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("total"))


def payment_denormalized(src: RentalExport) -> DataFrame:
    """Payments pre-joined with payer, film and store so revenue questions need no joins."""
    film = src.film.select("film_id", "title")
    payer = src.renter.select("customer_id", "first_name", "last_name", "address_id") \
        .join(src.address.select("address_id", "city"), "address_id")
    return (matched_payments(src.payment, src.rental, src.inventory)
            .join(film, "film_id")
            .join(payer, "customer_id")
            .select("payment_id", "payment_date", "amount", "customer_id", "first_name",
                    "last_name", "city", "film_id", "title", "store_id"))


# --------------------------------------------------------------------------
# Reference SQL for the named questions, runnable on DuckDB over the raw
# tables.  They state the results the functions above must return.
# --------------------------------------------------------------------------

STAR_CTE_SQL = """
fact_sales AS (
  SELECT CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100
              + day(p.payment_date) AS INTEGER) AS date_key,
         p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
         CAST(p.amount AS DECIMAL(18,2)) AS sales_amount
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id),
dim_date AS (
  SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(day(d) AS SMALLINT) AS day, CAST(month(d) AS SMALLINT) AS month
  FROM (SELECT CAST(payment_date AS DATE) AS d FROM payment)),
dim_movie AS (
  SELECT f.film_id AS movie_key, f.title, f.rating
  FROM film f JOIN film_language l ON f.language_id = l.language_id),
dim_customer AS (
  SELECT c.customer_id AS customer_key, a.city, a.country, a.district
  FROM renter c JOIN address a ON c.address_id = a.address_id),
dim_store AS (
  SELECT s.store_id AS store_key, a.country
  FROM store s JOIN address a ON s.address_id = a.address_id)
"""

REVENUE_BY_TITLE_MONTH_CITY_SQL = """
WITH """ + STAR_CTE_SQL + """
SELECT m.title, d.month, c.city, CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_sales f JOIN dim_movie m ON f.movie_key = m.movie_key
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY m.title, d.month, c.city
ORDER BY m.title, d.month, c.city, revenue DESC
"""

TOP_TITLES_SQL = """
SELECT f.title, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, f.title LIMIT 10
"""

TOP_CITIES_SQL = """
SELECT a.city, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN renter c ON p.customer_id = c.customer_id
JOIN address a ON c.address_id = a.address_id
GROUP BY a.city ORDER BY revenue DESC, a.city LIMIT 10
"""

REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM payment GROUP BY 1 ORDER BY revenue DESC, month LIMIT 10
"""

PAYMENT_TIME_SPAN_SQL = """
SELECT min(payment_date) AS first_payment, max(payment_date) AS last_payment FROM payment
"""

TOP_DISTRICTS_SQL = """
SELECT district, count(city_id) AS n FROM address
GROUP BY district ORDER BY n DESC, district ASC NULLS LAST LIMIT 10
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM payment GROUP BY customer_id
"""

PAYMENT_DENORMALIZED_SQL = """
SELECT p.payment_id, p.payment_date, p.amount, p.customer_id, c.first_name, c.last_name,
       a.city, f.film_id, f.title, i.store_id
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN renter c ON p.customer_id = c.customer_id JOIN address a ON c.address_id = a.address_id
"""

DIM_DATE_SQL = """
SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date, CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
       CAST(weekofyear(d) AS SMALLINT) AS week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(payment_date AS DATE) AS d FROM payment WHERE payment_date IS NOT NULL)
"""

DIM_CUSTOMER_SQL = """
SELECT c.customer_id AS customer_key, c.customer_id, c.first_name, c.last_name, c.email,
       a.address, a.address2, a.district, a.city, a.country, a.postal_code, a.phone,
       CAST(c.active AS SMALLINT) AS active, c.create_date,
       current_date AS start_date, current_date AS end_date
FROM renter c JOIN address a ON c.address_id = a.address_id
"""

DIM_MOVIE_SQL = """
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
       rtrim(l.name) AS language, rtrim(o.name) AS original_language, f.rental_duration,
       f.length, f.rating, f.special_features
FROM film f JOIN film_language l ON f.language_id = l.language_id
LEFT JOIN film_language o ON f.original_language_id = o.language_id
"""

DIM_STORE_SQL = """
SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, a.city,
       a.country, a.postal_code, s.manager_first_name, s.manager_last_name,
       current_date AS start_date, current_date AS end_date
FROM store s JOIN address a ON s.address_id = a.address_id
"""

FACT_SALES_NATURAL_SQL = """
SELECT DISTINCT p.payment_id AS sales_key,
       CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100
            + day(p.payment_date) AS INTEGER) AS date_key,
       r.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       CAST(p.amount AS DECIMAL(18,2)) AS sales_amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""

SURROGATE_KEYS_SQL = """
SELECT p.payment_id,
       CAST(row_number() OVER (ORDER BY p.payment_date, p.payment_id) AS BIGINT) AS sales_key
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""


# --------------------------------------------------------------------------
# Entry points: each reads the export under ``root`` and answers one question.
# --------------------------------------------------------------------------

def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(RentalExport.load(spark, root).payment)


def run_dim_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = RentalExport.load(spark, root)
    return dim_customer(src.renter, src.address, as_of)


def run_dim_movie(spark: SparkSession, root: str) -> DataFrame:
    src = RentalExport.load(spark, root)
    return dim_movie(src.film, src.film_language)


def run_dim_store(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = RentalExport.load(spark, root)
    return dim_store(src.store, src.address, as_of)


def run_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    src = RentalExport.load(spark, root)
    return fact_sales(src.payment, src.rental, src.inventory)


def run_fact_sales_natural(spark: SparkSession, root: str) -> DataFrame:
    src = RentalExport.load(spark, root)
    return fact_sales_natural(src.payment, src.rental, src.inventory)


def run_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    src = RentalExport.load(spark, root)
    return surrogate_keys(src.payment, src.rental, src.inventory)


def run_revenue_star(spark: SparkSession, root: str) -> DataFrame:
    return revenue_star(build_star(RentalExport.load(spark, root)))


def run_revenue_3nf(spark: SparkSession, root: str) -> DataFrame:
    return revenue_3nf(RentalExport.load(spark, root))


def run_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return top_titles(RentalExport.load(spark, root))


def run_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(RentalExport.load(spark, root))


def run_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month(RentalExport.load(spark, root).payment)


def run_payment_time_span(spark: SparkSession, root: str) -> DataFrame:
    return payment_time_span(RentalExport.load(spark, root).payment)


def run_top_districts(spark: SparkSession, root: str) -> DataFrame:
    return top_districts(RentalExport.load(spark, root).address)


def run_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend(RentalExport.load(spark, root).payment)


def run_payment_denormalized(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the pre-joined payment table and return it as stored."""
    from starmart.session import scratch_path
    path = path or scratch_path(spark, "payment_denormalized")
    payment_denormalized(RentalExport.load(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
