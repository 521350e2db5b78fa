"""A shop star: transactions with their customer and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def big_spenders(transactions: DataFrame, customers: DataFrame, items: DataFrame,
                 min_spent: float = 300000.0) -> DataFrame:
    """Customer name, item, reward flag and amount for every item of a
    transaction that spent strictly more than ``min_spent``. A customer that is
    not listed leaves name and rewards NULL.

    Inputs: transactions (transaction_id, customer_id, spent), customers
    (customer_id, name, rewards), items (transaction_id, item_name).
    """
    big = transactions.where(F.col("spent") > F.lit(min_spent))
    bought = big.join(items, "transaction_id")  # only the large transactions' items move on
    return (bought.join(customers, "customer_id", "left")
               .select("name", "item_name", "rewards", "spent"))
