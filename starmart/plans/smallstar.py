"""Small customer star: transactions, customers with a rewards flag, stores with a state,
and the items each customer bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def big_spenders(transactions: DataFrame, customers: DataFrame, stores: DataFrame,
                 items: DataFrame, threshold) -> DataFrame:
    """Name, store, state, item and rewards flag for transactions above ``threshold``.

    Items join on the customer, so a transaction yields one row per item its
    customer bought (repeats kept).  Transactions whose customer has no item
    or whose store has no state give no row.
    """
    big = transactions.where(F.col("spent") > F.lit(threshold)).select("customer_id", "store_id")
    st = stores.select("store_id", "state")
    return (big.join(st, "store_id")
            .join(customers.select("customer_id", "name", "rewards"), "customer_id")
            .join(items.select("customer_id", "item_name"), "customer_id")
            .select("name", "store_id", "state", "item_name", "rewards"))


def customer_total(transactions: DataFrame, customer_id) -> DataFrame:
    """One customer's total spend."""
    return transactions.where(F.col("customer_id") == F.lit(customer_id)) \
        .groupBy("customer_id").agg(F.sum("spent").alias("total"))
