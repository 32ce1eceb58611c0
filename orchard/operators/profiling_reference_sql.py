"""Reference SQL (DuckDB dialect) for the table profiles, built per table from its columns."""

from __future__ import annotations

from orchard.sources.tables import declared_columns

NUMERIC = ("bigint", "int", "double", "decimal")


def _columns(table: str):
    return declared_columns(table)


def column_profile_sql(table: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {i + 1} AS column_position, '{t}' AS data_type, "
        f"count({c}) AS non_null_count, count(*) AS row_count FROM {table}"
        for i, (c, t) in enumerate(_columns(table))
    ]
    return "\nUNION ALL ".join(parts)


def distinct_profile_sql(table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c, _ in _columns(table))


def candidate_keys_sql(table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count({c}) AS non_null_count, "
        f"count(DISTINCT {c}) AS distinct_count, count(DISTINCT {c}) = count({c}) AS is_unique, "
        f"count({c}) < count(*) AS has_nulls, "
        f"count(DISTINCT {c}) = count({c}) AND count({c}) = count(*) AS is_candidate_key FROM {table}"
        for c, _ in _columns(table))


def describe_profile_sql(table: str) -> str:
    parts = []
    for c, t in _columns(table):
        if not t.startswith(NUMERIC):
            continue
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
            f"quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT {v} AS v FROM {table})")
    return "\nUNION ALL ".join(parts)


def table_shape_sql(table: str) -> str:
    n = len(_columns(table))
    return (f"SELECT count(*) AS row_count, CAST({n} AS INTEGER) AS column_count, "
            f"count(*) = 0 AS is_empty FROM {table}")


COLUMN_PROFILE_SQL = column_profile_sql("shop_customers")
DISTINCT_PROFILE_SQL = distinct_profile_sql("shop_customers")
CANDIDATE_KEYS_SQL = candidate_keys_sql("shop_customers")
DESCRIBE_PROFILE_SQL = describe_profile_sql("shop_order_items")
TABLE_SHAPE_SQL = table_shape_sql("stock_prices")
