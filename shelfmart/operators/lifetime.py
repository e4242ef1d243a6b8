"""Customer lifetime metrics: first purchase date, purchase count and total spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.reports import money_sum
from shelfmart.star_schema import LIFETIME_COLUMNS


def compute_lifetime_metrics(sales: DataFrame, customer_key: str) -> DataFrame:
    """Aggregate lifetime metrics by ``customer_key``, counting each row as one purchase."""
    return sales.groupBy(customer_key).agg(
        F.min("purchase_date").alias("first_purchase_date"),
        F.count("*").alias("total_purchases"),
        money_sum("total_amount").alias("total_amount_spent"),
    )


def merge_lifetime_metrics(partial_metrics: DataFrame, customer_key: str) -> DataFrame:
    """Merge per-customer metrics computed over disjoint sets of sales, in any order."""
    return partial_metrics.groupBy(customer_key).agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.sum("total_purchases").alias("total_purchases"),
        money_sum("total_amount_spent").alias("total_amount_spent"),
    )


def with_lifetime_metrics(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the customer dimension with recomputed lifetime metrics.

    Customers without sales get a null first purchase date and zero totals.
    """
    metrics_df = compute_lifetime_metrics(facts, "customer_id")
    joined_df = customers.drop(*LIFETIME_COLUMNS).join(
        metrics_df, "customer_id", "left"
    )
    return joined_df.fillna(0, ["total_purchases", "total_amount_spent"])
