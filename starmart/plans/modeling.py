"""Relational modelling jobs over the rental export: normal forms and pre-joined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.normalize import recompose, to_1nf, to_2nf, to_3nf
from starmart.session import scratch_path
from starmart.sources import read_table


def film_features_1nf(film: DataFrame) -> DataFrame:
    """One row per special feature listed on a film, with its position."""
    return to_1nf(film, ["film_id", "title"], "special_features", "feature")


def film_features_2nf(film: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parent films with a feature, child features numbered by film then position)."""
    flat = film_features_1nf(film)
    return to_2nf(flat, ["film_id"], ["title"], ["position", "feature"], "feature_row_id",
                  ["film_id", "position"])


def film_features_recompose(parent: DataFrame, child: DataFrame) -> DataFrame:
    """The 2NF tables joined back into the 1NF rows."""
    return recompose(child, parent, ["film_id"], ["film_id", "title", "position", "feature"])


def address_city_3nf(address: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(city lookup keyed 1..K by first address, addresses with city_key)."""
    return to_3nf(address, "address_id", ["city", "country"], "city_key")


def run_film_features_1nf(spark: SparkSession, root: str) -> DataFrame:
    return film_features_1nf(read_table(spark, root, "film"))


def run_film_features_2nf(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the parent and child tables; return the child table as stored."""
    target = target or scratch_path(spark, "film_features_2nf")
    parent, child = film_features_2nf(read_table(spark, root, "film"))
    parent.write.mode("overwrite").parquet(f"{target}/film")
    child.write.mode("overwrite").parquet(f"{target}/film_feature")
    return spark.read.parquet(f"{target}/film_feature")


def run_film_features_recompose(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_path(spark, "film_features_2nf")
    run_film_features_2nf(spark, root, target)
    return film_features_recompose(spark.read.parquet(f"{target}/film"),
                                   spark.read.parquet(f"{target}/film_feature"))


def run_address_city_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Write the lookup and the rewritten addresses; return the lookup as stored."""
    target = scratch_path(spark, "address_city_3nf")
    lookup, _ = address_city_3nf(read_table(spark, root, "address"))
    lookup.write.mode("overwrite").parquet(f"{target}/city")
    stored_lookup = spark.read.parquet(f"{target}/city")
    cond = [F.col("a.city").eqNullSafe(F.col("l.city")), F.col("a.country").eqNullSafe(F.col("l.country"))]
    addr = read_table(spark, root, "address").alias("a")
    (addr.join(stored_lookup.alias("l"), cond)
     .select(*[F.col("a." + c) for c in addr.columns if c not in ("city", "country")],
             F.col("l.city_key")).write.mode("overwrite").parquet(f"{target}/address"))
    return stored_lookup


FILM_FEATURES_1NF_SQL = """
SELECT film_id, title, CAST(pos AS INTEGER) AS position, special_features[pos] AS feature
FROM (SELECT film_id, title, special_features,
             unnest(generate_series(1, len(special_features))) AS pos
      FROM film WHERE special_features IS NOT NULL AND len(special_features) > 0)
"""

FILM_FEATURES_2NF_SQL = """
SELECT CAST(row_number() OVER (ORDER BY film_id, position) AS BIGINT) AS feature_row_id,
       film_id, position, feature
FROM (""" + FILM_FEATURES_1NF_SQL + """)
"""

ADDRESS_CITY_3NF_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_id) AS BIGINT) AS city_key, city, country
FROM (SELECT city, country, min(address_id) AS first_id FROM address GROUP BY city, country)
"""
