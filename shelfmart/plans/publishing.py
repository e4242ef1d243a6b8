"""Make the warehouse and its reports available to SQL users through Spark's catalog."""

from __future__ import annotations

import logging
from functools import partial

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.functions.sql_text import literal, quoted
from shelfmart.operators.reports import QUALITY_REPORT, REPORT_VIEWS
from shelfmart.plans.loading import add_fixed_dimensions
from shelfmart.sources.catalog_tables import register
from shelfmart.sources.store import Store
from shelfmart.star_schema import REJECTED_SALES, STAGED_SALES, STAR_TABLES

log = logging.getLogger(__name__)

DATABASE = "shelfmart"
QUALITY_VIEW = "vw_quality_report"
QUALITY_FUNCTION = "get_data_quality_report"
# Tables are published in this order so reports never see a fact before its dimension members.
PUBLISHED_TABLES = (STAGED_SALES, *STAR_TABLES, REJECTED_SALES)


def publish(warehouse: Store, database: str = DATABASE) -> None:
    """Register the tables with their types and comments, the four views and the quality report.

    This only needs to run once: the warehouse stores the registration, and later loads become
    visible as soon as they commit. No data is moved, except that tables inherited from a legacy
    warehouse are copied in. The quality report is exposed as a view and, for in-database use, also
    as a table function.
    """
    spark, schema = warehouse.spark, quoted(database)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "the catalog is in memory, so the views in %s end with this job", database
        )
    location = literal(f"{warehouse.root}/_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION {location}")
    qualified_names = {
        table.name: f"{schema}.{table.name}" for table in PUBLISHED_TABLES
    }
    with warehouse.load() as load:
        rewrites = [
            partial(load.rewrite, table)
            for table in filter(load.history, PUBLISHED_TABLES)
        ]
        run_actions_concurrently(spark, rewrites)
        add_fixed_dimensions(load)
        for table in PUBLISHED_TABLES:
            register(spark, qualified_names[table.name], table, load.home(table))
            load.contents.published[qualified_names[table.name]] = table.name
    for view, query in {**REPORT_VIEWS, QUALITY_VIEW: QUALITY_REPORT}.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{view} AS {query.format(**qualified_names)}"
        )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {schema}.{QUALITY_FUNCTION}() "
        "RETURNS TABLE (metric_name STRING, metric_value STRING) "
        f"RETURN SELECT * FROM {schema}.{QUALITY_VIEW}"
    )
