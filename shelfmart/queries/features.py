"""Labels, splits and features for the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.features import age_features, book_age, to_flag, tier_features
from shelfmart.functions.presence import positive_or_null
from shelfmart.models import feature_sets
from shelfmart.operators.catalog import enrich_from_catalog
from shelfmart.operators.encoding import LabelEncoder
from shelfmart.operators.imputation import CLEAN_NAMES, impute_volume_values
from shelfmart.operators.labels import (
    LABEL,
    approximate_threshold,
    class_distribution,
    label_high_profit,
)
from shelfmart.operators.order_statistics import median
from shelfmart.operators.sampling import split_rows
from shelfmart.operators.scaling import Scaler
from shelfmart.plans.enrichment import write_processed_dataset
from shelfmart.queries.inputs import recorded_catalog
from shelfmart.queries.sql_parts import CATALOG_SALES, FLAT_SALES, trim
from shelfmart.schemas import (
    DIM_BOOK,
    DIM_CATEGORY,
    DIM_LOCATION,
    FACT_SALES,
    SALE_FIELDS,
    STAGING,
    VOLUME_CACHE,
)
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.tables import read_table

TRAINING_CUTOFF_DATE = dt.date(2022, 1, 1)

_CYCLICAL_MONTH_FEATURES = """round(sin(2 * pi() * month / 12), 9) AS month_sin,
    round(cos(2 * pi() * month / 12), 9) AS month_cos"""

_QUANTITY_FEATURES = """quantity, if(quantity < 0, NULL, ln(1 + abs(quantity))) AS quantity_log,
    (quantity >= 3)::INT AS is_bulk_order"""

_BOOK_AGE = "greatest(0, 2025 - coalesce(api_first_publish_year, 2020)) AS book_age"

_AGE_FEATURES = """book_age, ln(1 + book_age) AS book_age_log, (book_age <= 2)::INT AS is_new_release,
    (book_age <= 5)::INT AS is_recent, (book_age >= 20)::INT AS is_classic"""

_KNOWN_VALUES = """
known AS (
    SELECT title AS key, if(rating > 0 AND NOT isnan(rating), rating, NULL) AS rating,
        if(pages > 0, pages::DOUBLE, NULL) AS pages, ratings_count
    FROM volume_cache)"""

_BOOK_SALES = f"""{_KNOWN_VALUES},
book_sales AS (
    SELECT sale_id, purchase_date, quantity, item_price, total_amount, rating, pages, {_BOOK_AGE},
        ln(1.0 + greatest(ratings_count, 0)) AS popularity,
        (dense_rank() OVER (ORDER BY category_name) - 1)::INT AS code
    FROM fact_sales JOIN dim_book USING (book_id) JOIN dim_category USING (category_id)
    LEFT JOIN known ON key = {trim("title")}
    WHERE quantity > 0)"""


def _code_sql(column: str, null_as: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({column}, '{null_as}')) - 1)::INT"


def _tier_sql(column: str, *thresholds: float) -> str:
    return " + ".join(f"({column} >= {threshold})::INT" for threshold in thresholds)


def _scaled_sql(column: str, fit_condition: str) -> str:
    fit_window = f"FILTER ({fit_condition}) OVER ()"
    stddev = f"coalesce(nullif(stddev_pop({column}) {fit_window}, 0), 1)"
    return (
        f"({column} - avg({column}::DOUBLE) {fit_window}) / {stddev} AS {column}_scaled"
    )


def _book_sales(spark: SparkSession, folder: str) -> DataFrame:
    tables = (FACT_SALES, DIM_BOOK, DIM_CATEGORY, VOLUME_CACHE)
    return feature_sets.book_sales(
        *(read_table(spark, folder, table) for table in tables)
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to the category and location dimensions to build the classifier's input."""
    tables = (FACT_SALES, DIM_CATEGORY, DIM_LOCATION)
    return feature_sets.flatten_sales(
        *(read_table(spark, folder, table) for table in tables)
    )


STAR_JOIN_SQL = f"WITH {FLAT_SALES} SELECT * FROM flat_sales"


def median_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each stored sale as high-profit if its profit is at or above the exact median."""
    profits = read_table(spark, folder, FACT_SALES).select("sale_id", "profit")
    threshold = median(profits, "profit")
    threshold_column = F.lit(threshold).cast("double")
    return label_high_profit(
        profits.withColumn("threshold", threshold_column), threshold
    )


MEDIAN_LABEL_SQL = """
SELECT sale_id, profit, median(profit::DOUBLE) OVER () AS threshold,
    (profit >= threshold)::INT AS is_high_profit
FROM fact_sales"""


def median_threshold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median profit from one sketch, with an exact count of sales at or above it."""
    return approximate_threshold(read_table(spark, folder, FACT_SALES))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of sales in each profit class, in descending order."""
    return class_distribution(median_label(spark, folder))


LABEL_DISTRIBUTION_SQL = f"""
SELECT is_high_profit, count(*) AS total_sales, count(*) / sum(count(*)) OVER () AS share
FROM ({MEDIAN_LABEL_SQL}) GROUP BY 1 ORDER BY 2 DESC, 1 DESC"""


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, exact 80/20 train/test split stratified by profit class."""
    labelled = median_label(spark, folder).select("sale_id", LABEL)
    return split_rows(labelled, "sale_id", stratify_by=LABEL)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode each staged sale's category, city and state, and save the vocabularies."""
    renames = {"ship_city": "city", "ship_state": "state"}
    sales = read_table(spark, folder, STAGING).withColumnsRenamed(renames)
    encoder = LabelEncoder.fit(sales, feature_sets.CLASSIFIER_CATEGORICAL_COLUMNS)
    encoded = encoder.save(new_scratch_path(spark, "encoders")).transform(sales, "id")
    return encoded.select("id", "category_encoded", "city_encoded", "state_encoded")


LABEL_ENCODE_SQL = f"""
SELECT id, {_code_sql("category", "None")} AS category_encoded,
    {_code_sql("ship_city", "None")} AS city_encoded,
    {_code_sql("ship_state", "None")} AS state_encoded
FROM staging_oltp_data"""


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the classifier's nine features and its label."""
    flat_sales = star_join(spark, folder)
    threshold, encoder = feature_sets.fit_threshold_and_encoder(flat_sales)
    features = feature_sets.add_classifier_features(
        label_high_profit(flat_sales, threshold), encoder
    )
    return features.select("sale_id", *feature_sets.CLASSIFIER_FEATURES, LABEL)


FEATURE_MATRIX_SQL = f"""
WITH {FLAT_SALES}
SELECT sale_id, {_code_sql("category", "")} AS category_encoded,
    {_code_sql("city", "")} AS city_encoded, {_code_sql("state", "")} AS state_encoded, quarter,
    {_CYCLICAL_MONTH_FEATURES}, {_QUANTITY_FEATURES}, (profit >= median(profit::DOUBLE) OVER ())::INT AS is_high_profit
FROM flat_sales"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a scaler on pre-2022 sales, then standardise quantity, price and amount."""
    is_train = F.col("purchase_date") < TRAINING_CUTOFF_DATE
    sales = read_table(spark, folder, FACT_SALES).withColumn("is_train", is_train)
    scaler = Scaler.fit(
        sales.filter(is_train), ["quantity", "item_price", "total_amount"]
    )
    scaler.save(spark, f"{new_scratch_path(spark, 'scaler')}.json")
    scaled_columns = [f"{name}_scaled" for name in scaler.moments]
    return scaler.transform(sales).select("sale_id", "is_train", *scaled_columns)


STANDARD_SCALE_SQL = f"""
SELECT sale_id, is_train, {_scaled_sql("quantity", "is_train")},
    {_scaled_sql("item_price", "is_train")}, {_scaled_sql("total_amount", "is_train")}
FROM (SELECT *, purchase_date < DATE '2022-01-01' AS is_train FROM fact_sales)"""


def book_age_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored book's age, age flags and catalog match flag."""
    columns = age_features(book_age(F.col("api_first_publish_year")))
    columns["has_api_data"] = to_flag(F.col("api_found"))
    return (
        read_table(spark, folder, DIM_BOOK)
        .withColumns(columns)
        .select("book_id", *columns)
    )


BOOK_AGE_FEATURES_SQL = f"""
SELECT book_id, {_AGE_FEATURES}, (api_found IS TRUE)::INT AS has_api_data
FROM (SELECT *, {_BOOK_AGE} FROM dim_book)"""


def bucket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each cached book's page count and rating, returning null for missing values."""
    columns = tier_features(
        positive_or_null(F.col("pages")), positive_or_null(F.col("rating"))
    )
    return (
        read_table(spark, folder, VOLUME_CACHE)
        .withColumns(columns)
        .select("title", *columns)
    )


BUCKET_FEATURES_SQL = f"""
WITH {_KNOWN_VALUES}
SELECT key AS title, {_tier_sql("pages", 150, 300, 500)} AS book_length_category,
    {_tier_sql("rating", 3, 4, 4.5)} AS rating_tier, ln(1 + pages) AS page_count_log
FROM known"""


def impute_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing ratings and page counts with their medians across staged sales."""
    sales = read_table(spark, folder, STAGING)
    cache = read_table(spark, folder, VOLUME_CACHE)
    return impute_volume_values(sales, cache).select("id", *CLEAN_NAMES.values())


IMPUTE_SENTINELS_SQL = f"""
WITH {_KNOWN_VALUES}
SELECT id, coalesce(rating, median(rating) OVER ()) AS google_rating_clean,
    coalesce(pages, median(pages) OVER ()) AS google_page_count_clean
FROM staging_oltp_data LEFT JOIN known ON key = {trim("title")}"""


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute category, rating and age interactions and price per page for each stored sale."""
    interaction_columns = [
        "quality_score",
        "category_quality",
        "category_age",
        "category_rating",
    ]
    sales = feature_sets.add_raw_interaction_features(_book_sales(spark, folder))
    return sales.select("sale_id", *interaction_columns, "price_per_page")


INTERACTION_FEATURES_SQL = f"""
WITH {_BOOK_SALES}
SELECT sale_id, coalesce(rating, 0) * popularity AS quality_score,
    code * quality_score AS category_quality, code::DOUBLE * book_age AS category_age,
    code * coalesce(rating, 0) AS category_rating, item_price / pages AS price_per_page
FROM book_sales"""


def regression_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 20 non-price features and the target for the regression models."""
    features = feature_sets.add_regression_features(_book_sales(spark, folder))
    return features.select("sale_id", *feature_sets.PRICE_FREE_FEATURES, "total_amount")


REGRESSION_FEATURES_SQL = f"""
WITH {_BOOK_SALES},
clean AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (), 0) AS rating,
                      coalesce(pages, median(pages) OVER (), 0) AS pages),
        month(purchase_date) AS month
    FROM book_sales)
SELECT sale_id, code AS category_encoded, code * rating * popularity AS category_quality,
    code::DOUBLE * book_age AS category_age, pages AS google_page_count_clean,
    ln(1 + pages) AS page_count_log, {_tier_sql("pages", 150, 300, 500)} AS book_length_category,
    rating AS google_rating_clean, {_tier_sql("rating", 3, 4, 4.5)} AS rating_tier,
    rating * popularity AS quality_score, {_AGE_FEATURES}, {_CYCLICAL_MONTH_FEATURES},
    quarter(purchase_date)::INT AS quarter, {_QUANTITY_FEATURES}, total_amount
FROM clean"""


def processed_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 38-column processed dataset and its profile; return the 13 derived columns."""
    sales = read_table(spark, folder, STAGING).select("id", *SALE_FIELDS)
    enriched = enrich_from_catalog(sales, recorded_catalog(spark, folder))
    processed = write_processed_dataset(enriched, new_scratch_path(spark, "processed"))
    return processed.select("id", *feature_sets.PROCESSED_COLUMNS)


PROCESSED_DATASET_SQL = f"""
WITH {CATALOG_SALES}
SELECT id, book_age, api_found::INT AS has_api_data,
    {", ".join(f"{_code_sql(x, 'nan')} AS {x}_encoded" for x in feature_sets.PROCESSED_CATEGORICAL_COLUMNS)},
    {", ".join(_scaled_sql(x, "true") for x in feature_sets.PROCESSED_NUMERIC_COLUMNS)}
FROM (SELECT *, {_BOOK_AGE} FROM catalog_sales)"""
