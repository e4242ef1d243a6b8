"""Label sales as high or low profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.features import to_flag
from shelfmart.operators.order_statistics import Number
from shelfmart.operators.partitions import with_bounded_partitions

LABEL = "is_high_profit"
RANK_ERROR = 0.0002


def label_high_profit(sales: DataFrame, threshold: Number | None) -> DataFrame:
    """Add ``is_high_profit``: 1 for a profit at or above the threshold, else 0."""
    return sales.withColumn(LABEL, to_flag(F.col("profit") >= F.lit(threshold)))


def class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the row count and proportion of each non-empty profit class, largest first."""
    counts = labelled_df.agg(
        F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("high")
    )
    class_counts = F.array(F.col("rows") - F.col("high"), F.col("high"))
    return (
        counts.select("rows", F.posexplode(class_counts).alias(LABEL, "total_sales"))
        .filter(F.col("total_sales") > 0)
        .select(
            LABEL, "total_sales", (F.col("total_sales") / F.col("rows")).alias("share")
        )
        .sortWithinPartitions(F.desc("total_sales"), F.desc(LABEL))
    )


def approximate_threshold(
    sales: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return one row with the approximate median profit and the count of sales at or above it.

    ``rank_error`` bounds the relative rank error of the median.
    """
    median_expr = F.percentile_approx("profit", 0.5, round(1 / rank_error))
    (approx_median,) = with_bounded_partitions(sales).agg(median_expr).first()
    threshold = F.lit(approx_median).cast(sales.schema["profit"].dataType)
    return sales.agg(
        F.count("*").alias("total_rows"),
        threshold.alias("threshold"),
        F.count_if(F.col("profit") >= threshold).alias("high_rows"),
    )
