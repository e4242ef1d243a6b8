"""Feature engineering and training datasets for the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.functions import features
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.operators.dimensions import CATEGORY, LOCATION
from shelfmart.operators.encoding import LabelEncoder
from shelfmart.operators.facts import with_natural_keys
from shelfmart.operators.imputation import imputed_columns, compute_fill_medians
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.operators.order_statistics import Number, median
from shelfmart.operators.scaling import Scaler
from shelfmart.operators.volumes import join_cache
from shelfmart.scratch import materialize

CLASSIFIER_CATEGORICAL_COLUMNS = ("category", "city", "state")
CLASSIFIER_INPUTS = (*CLASSIFIER_CATEGORICAL_COLUMNS, "month", "quarter", "quantity")
CLASSIFIER_FEATURES = (
    "category_encoded",
    "city_encoded",
    "state_encoded",
    "quarter",
    "month_sin",
    "month_cos",
    "quantity",
    "quantity_log",
    "is_bulk_order",
)

# Features used by the final sale amount model.
CORE_FEATURES = (
    "category_encoded",
    "google_rating_clean",
    "google_page_count_clean",
    "book_age",
    "quantity",
    "quantity_log",
    "is_bulk_order",
    "month_sin",
    "month_cos",
)

# All sale features that do not depend on price.
PRICE_FREE_FEATURES = (
    "category_encoded",
    "category_quality",
    "category_age",
    "google_page_count_clean",
    "page_count_log",
    "book_length_category",
    "google_rating_clean",
    "rating_tier",
    "quality_score",
    "book_age",
    "book_age_log",
    "is_new_release",
    "is_recent",
    "is_classic",
    "month_sin",
    "month_cos",
    "quarter",
    "quantity",
    "quantity_log",
    "is_bulk_order",
)

# Price per page * pages * quantity approximates the sale amount, so this set measures the effect
# of target leakage.
PRICED_FEATURES = (
    "category_encoded",
    "book_age",
    "google_rating_clean",
    "google_page_count_clean",
    "quality_score",
    "month_sin",
    "month_cos",
    "is_new_release",
    "is_classic",
    "category_rating",
    "price_per_page",
    "quantity",
)

QUANTITY_FEATURES = ("category_encoded", "month", "item_price", "total_amount")

PROCESSED_CATEGORICAL_COLUMNS = (
    "category",
    "api_publisher",
    "api_publishers_all",
    "api_language",
    "api_subject",
)
PROCESSED_NUMERIC_COLUMNS = (
    "quantity",
    "total_amount",
    "api_first_publish_year",
    "api_number_of_pages",
    "api_edition_count",
    "book_age",
)
PROCESSED_COLUMNS = (
    "book_age",
    "has_api_data",
    *(f"{name}_encoded" for name in PROCESSED_CATEGORICAL_COLUMNS),
    *(f"{name}_scaled" for name in PROCESSED_NUMERIC_COLUMNS),
)


def flatten_sales(
    facts: DataFrame,
    categories: DataFrame,
    locations: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build classifier input from sales in the calendar range with known category and location."""
    in_range = facts.filter(calendar.contains(F.col("purchase_date")))
    return with_natural_keys(
        in_range, {CATEGORY: categories, LOCATION: locations}
    ).select(
        "sale_id",
        "profit",
        "quantity",
        "total_amount",
        F.col("category_name").alias("category"),
        "city",
        "state",
        F.month("purchase_date").alias("month"),
        F.quarter("purchase_date").alias("quarter"),
    )


def flatten_staged_sales(sales: DataFrame) -> DataFrame:
    """Build classifier input from typed, staged sales, excluding monetary columns."""
    return sales.select(
        "id",
        "quantity",
        "category",
        F.col("ship_city").alias("city"),
        F.col("ship_state").alias("state"),
        F.month("purchase_date").alias("month"),
        F.quarter("purchase_date").alias("quarter"),
    )


def fit_threshold_and_encoder(sales: DataFrame) -> tuple[Number | None, LabelEncoder]:
    """Compute the median profit threshold and fit a label encoder on flattened sales."""
    threshold, encoder = run_actions_concurrently(
        sales.sparkSession,
        [
            lambda: median(sales, "profit"),
            lambda: LabelEncoder.fit(sales, CLASSIFIER_CATEGORICAL_COLUMNS),
        ],
    )
    return threshold, encoder


def add_classifier_features(sales: DataFrame, encoder: LabelEncoder) -> DataFrame:
    """Add the nine unscaled classifier features to flattened sales."""
    derived_columns = {
        **features.month_features(F.col("month")),
        **features.quantity_features(F.col("quantity")),
    }
    return encoder.transform(sales, "sale_id").withColumns(derived_columns)


def book_sales(
    facts: DataFrame, books: DataFrame, categories: DataFrame, cache: DataFrame
) -> DataFrame:
    """Inner join sales with a positive quantity to their category and book attributes.

    Books are joined to the cache first, so the fact join carries a few numeric columns rather than
    titles. The result is materialized because fitting features scans it several times.
    """
    books_with_age = books.select(
        "book_id",
        "title",
        features.book_age(F.col("api_first_publish_year")).alias("book_age"),
    )
    book_stats = cache.select("title", "rating", "ratings_count", "pages")
    book_lookup = materialize(
        join_cache(books_with_age, book_stats, row_id="book_id").drop("title"), "books"
    )
    category_lookup = categories.select(
        "category_id", F.col("category_name").alias("category")
    )
    joined = join_lookups(
        facts.filter(F.col("quantity") > 0),
        Lookup(category_lookup, ["category_id"]),
        Lookup(book_lookup, ["book_id"]),
        how="inner",
        row_id="sale_id",
    )
    sale_columns = [
        "sale_id",
        "purchase_date",
        "quantity",
        "item_price",
        "total_amount",
        "profit",
    ]
    book_columns = ["category", "book_age", "rating", "ratings_count", "pages"]
    return materialize(joined.select(*sale_columns, *book_columns), "book-sales")


def add_raw_interaction_features(sales: DataFrame) -> DataFrame:
    """Add interaction features to :func:`book_sales` output, treating missing ratings as 0."""
    encoded = LabelEncoder.fit(sales, ["category"]).transform(sales, "sale_id")
    interactions = features.interaction_features(
        F.col("category_encoded"),
        features.zero_if_unknown(F.col("rating")),
        F.col("ratings_count"),
        F.col("book_age"),
    )
    price_per_page = features.price_per_page(F.col("item_price"), F.col("pages"))
    return encoded.withColumns({**interactions, "price_per_page": price_per_page})


def add_regression_features(
    sales: DataFrame, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Add all regression features to a DataFrame with the :func:`book_sales` schema.

    Missing ratings and page counts are imputed with ``fill_values``, which default to the medians.
    """
    encoder, imputed = run_actions_concurrently(
        sales.sparkSession,
        [
            lambda: LabelEncoder.fit(sales, ["category"]),
            lambda: imputed_columns(
                fill_values or compute_fill_medians(sales, fallback=0.0)
            ),
        ],
    )
    rating = F.col("google_rating_clean")
    pages = F.col("google_page_count_clean")
    category_code = F.col("category_encoded")
    age = F.col("book_age")
    derived_columns = {
        **features.tier_features(pages, rating),
        **features.age_features(age),
        **features.interaction_features(
            category_code, rating, F.col("ratings_count"), age
        ),
        **features.month_features(F.month("purchase_date")),
        **features.quantity_features(F.col("quantity")),
        "quarter": F.quarter("purchase_date"),
        "price_per_page": F.coalesce(
            features.price_per_page(F.col("item_price"), pages), F.lit(0.0)
        ),
    }
    return (
        encoder.transform(sales, "sale_id")
        .withColumns(imputed)
        .withColumns(derived_columns)
    )


def build_quantity_dataset(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the quantity prediction dataset from sales with a known category."""
    sales = (
        with_natural_keys(facts, {CATEGORY: categories})
        .withColumnRenamed("category_name", "category")
        .withColumn("month", F.month("purchase_date"))
    )
    return LabelEncoder.fit(sales, ["category"]).transform(sales, "sale_id")


def process_enriched_sales(enriched: DataFrame) -> DataFrame:
    """Add ``book_age``, ``has_api_data``, five label-encoded and six standardised columns."""
    with_features = enriched.withColumns(
        {
            "book_age": features.book_age(F.col("api_first_publish_year")),
            "has_api_data": features.to_flag(F.col("api_found")),
        }
    )
    encoder, scaler = run_actions_concurrently(
        enriched.sparkSession,
        [
            lambda: LabelEncoder.fit(
                with_features, PROCESSED_CATEGORICAL_COLUMNS, null_as="nan"
            ),
            lambda: Scaler.fit(with_features, PROCESSED_NUMERIC_COLUMNS),
        ],
    )
    return scaler.transform(encoder.transform(with_features, "id"))
