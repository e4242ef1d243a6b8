"""Validation rules that staged sales must pass to be loaded into the warehouse.

Parquet does not enforce constraints, so the rules are checked before each load. Invalid sales are
quarantined with their rejection reasons instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import require_columns
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar, parse_date_prefix_sql
from shelfmart.operators.conform import cast_sales
from shelfmart.schemas import MONEY_FIELDS, SALE_FIELDS

# Maximum string lengths that the warehouse accepts, in characters.
MAX_LENGTHS = {
    "customer_id": 50,
    "title": 500,
    "category": 100,
    "ship_city": 100,
    "ship_state": 100,
}


def _field_rules(name: str, calendar: Calendar) -> dict[str, str]:
    """Return the ordered SQL conditions that a sale field must satisfy, keyed by violation name."""
    rules = {"null": f"{name} IS NOT NULL"}
    if name == "purchase_date":
        # yyyy-MM-dd strings sort chronologically, so a string comparison is enough.
        first_day = calendar.first_day
        last_day = calendar.last_day
        rules["bad_date"] = f"{parse_date_prefix_sql(name)} IS NOT NULL"
        rules["outside_calendar"] = (
            f"left({name}, 10) BETWEEN '{first_day}' AND '{last_day}'"
        )
    elif name == "quantity":
        rules["not_positive"] = f"{name} > 0"
    elif name in MONEY_FIELDS:
        rules["negative"] = f"{name} >= 0"
    else:
        # Byte length is already known, so checking it first avoids most character counting.
        limit = MAX_LENGTHS[name]
        rules["too_long"] = (
            f"octet_length({name}) <= {limit} OR length({name}) <= {limit}"
        )
    return rules


def is_valid_sale(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Return whether a staged row passes every rule. The result is never null."""
    conditions = [
        cond for name in SALE_FIELDS for cond in _field_rules(name, calendar).values()
    ]
    return F.expr(" AND ".join(f"({cond})" for cond in conditions))


def is_unprocessed() -> Column:
    """Return whether a staged row is still unprocessed. A null flag counts as unprocessed."""
    return F.expr("processed IS NOT TRUE")


def rule_violations(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Return each field's first violation in an array of (``column_name``, ``broken_rule``)."""
    per_field = []
    for name in SALE_FIELDS:
        rules = _field_rules(name, calendar).items()
        cases = " ".join(f"WHEN NOT ({cond}) THEN '{rule}'" for rule, cond in rules)
        per_field.append(
            f"struct('{name}' AS column_name, CASE {cases} END AS broken_rule)"
        )
    return F.expr(
        f"filter(array({', '.join(per_field)}), each -> each.broken_rule IS NOT NULL)"
    )


def filter_valid_sales(
    staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the staged rows that pass every rule, cast to the warehouse types."""
    require_columns(staged, SALE_FIELDS, "sales")
    return cast_sales(staged.filter(is_valid_sale(calendar)))


def rejected_sales(
    staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the staged rows that fail validation, with their original values and ``reasons``."""
    require_columns(staged, SALE_FIELDS, "sales")
    return staged.filter(~is_valid_sale(calendar)).withColumn(
        "reasons", rule_violations(calendar)
    )
