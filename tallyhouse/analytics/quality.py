"""Data quality checks of stored tables against their declared keys and constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.sets import union_all
from tallyhouse.tables import Table


def profile_key_quality(df: DataFrame, table: Table) -> DataFrame:
    """Return a summary row counting null keys, duplicate rows and keys with conflicting rows."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    return (
        df.groupBy(*table.columns)
        .count()
        .groupBy(*table.key)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"coalesce(sum(copies) FILTER (WHERE {has_null_key}), 0) AS null_key_rows",
            "coalesce(sum(copies - variants), 0) AS repeated_rows",
            f"count_if(variants > 1 AND NOT ({has_null_key})) AS conflicting_keys",
        )
    )


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per declared table constraint, with the number of rows that violate it.

    Parquet does not enforce constraints, so tables written outside the load job need this check.
    """
    rules = [
        ("not_null", f.name, f"{f.name} IS NULL") for f in table.fields if f.required
    ]
    rules += [
        ("max_length", f.name, f"length({f.name}) > {f.max_length}")
        for f in table.fields
        if f.max_length
    ]
    table_name_expr = f"'{table.name}' AS table_name"
    checks = []
    if rules:
        stack_args = ", ".join(
            f"'{rule}', '{column}', count_if({condition})"
            for rule, column, condition in rules
        )
        stack_expr = (
            f"stack({len(rules)}, {stack_args}) AS (rule, column_name, violations)"
        )
        checks.append(df.selectExpr(table_name_expr, stack_expr))
    if table.key:
        duplicates_expr = "coalesce(sum(count - 1), 0) AS violations"
        key_names_expr = f"'{', '.join(table.key)}' AS column_name"
        key_counts = df.groupBy(*table.key).count()
        checks.append(
            key_counts.selectExpr(
                table_name_expr, "'unique_key' AS rule", key_names_expr, duplicates_expr
            )
        )
    return union_all(checks)
