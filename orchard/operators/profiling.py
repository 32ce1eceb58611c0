"""Table profiles: column types and null counts, distinct counts, numeric summaries.

Each profile is one aggregation pass over the table (Spark rewrites the several
distinct counts into a single expanded, partially aggregated job) and then a
one-row `inline` into one row per column, so nothing input-sized reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
)

from orchard.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _rows_per_column(one_row: DataFrame, fields: list[tuple[str, dict]]) -> DataFrame:
    """Turn a one-row aggregate into one row per column via `inline`."""
    structs = []
    for name, values in fields:
        structs.append(F.struct(F.lit(name).alias("column_name"),
                                *[v.alias(k) for k, v in values.items()]))
    return one_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: its 1-based position, DDL type name, non-null count and the row count."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    fields = [
        (f.name, {
            "column_position": F.lit(i + 1),
            "data_type": F.lit(f.dataType.simpleString()),
            "non_null_count": F.col(f"_nn{i}"),
            "row_count": F.col("_rows"),
        })
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_per_column(agg, fields)


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column (text compared exactly)."""
    agg = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}") for i, c in enumerate(df.columns)])
    return _rows_per_column(agg, [(c, {"distinct_count": F.col(f"_d{i}")})
                                  for i, c in enumerate(df.columns)])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative error ≈ rsd)."""
    agg = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"_d{i}")
                   for i, c in enumerate(df.columns)])
    return _rows_per_column(agg, [(c, {"approx_distinct": F.col(f"_d{i}")})
                                  for i, c in enumerate(df.columns)])


def candidate_keys(df: DataFrame) -> DataFrame:
    """Whether each column is unique and never null, with the counts that decide it."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"_nn{i}"),
                 F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}")]
    agg = df.agg(*aggs)
    fields = []
    for i, c in enumerate(df.columns):
        unique = F.col(f"_d{i}") == F.col(f"_nn{i}")
        nulls = F.col(f"_nn{i}") < F.col("_rows")
        fields.append((c, {
            "row_count": F.col("_rows"), "non_null_count": F.col(f"_nn{i}"),
            "distinct_count": F.col(f"_d{i}"), "is_unique": unique, "has_nulls": nulls,
            "is_candidate_key": unique & ~nulls,
        }))
    return _rows_per_column(agg, fields)


def table_shape(df: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count"), F.lit(len(df.columns)).alias("column_count"),
                  (n == 0).alias("is_empty"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _as_double(c: str):
    v = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(v), v)


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = _as_double(c)
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    agg = df.agg(*aggs)
    return _rows_per_column(agg, [
        (c, {"count": F.col(f"_n{i}"), "mean": F.col(f"_m{i}"), "std": F.col(f"_s{i}"),
             "min": F.col(f"_lo{i}"), "max": F.col(f"_hi{i}")})
        for i, c in enumerate(cols)
    ])


DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _nothing_to_describe(df: DataFrame) -> DataFrame:
    types = {"column_name": "string", "count": "bigint"}
    return df.sparkSession.createDataFrame([], ", ".join(f"{c} {types.get(c, 'double')}" for c in DESCRIBE_COLUMNS))


def describe_profile(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column.

    Quartiles come from the distributed exact-quantile operator over a long
    (column_name, value) view, so no column is ever sorted inside a single task.  A table
    without numeric columns gives no rows.
    """
    cols = numeric_columns(df)
    if not cols:
        return _nothing_to_describe(df)
    moments = _moments(df, cols)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_double(c).alias("value")) for c in cols
    ])))
    q = exact_quantiles(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(q, "column_name", "left").select(*DESCRIBE_COLUMNS)


def approx_describe_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """describe_profile with quartiles from `percentile_approx` (rank error ≈ 1/accuracy)."""
    cols = numeric_columns(df)
    if not cols:
        return _nothing_to_describe(df)
    aggs = []
    for i, c in enumerate(cols):
        v = _as_double(c)
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")]
    agg = df.agg(*aggs)
    return _rows_per_column(agg, [
        (c, {"count": F.col(f"_n{i}"), "mean": F.col(f"_m{i}"), "std": F.col(f"_s{i}"),
             "min": F.col(f"_lo{i}"), "q25": F.col(f"_q{i}")[0], "q50": F.col(f"_q{i}")[1],
             "q75": F.col(f"_q{i}")[2], "max": F.col(f"_hi{i}")})
        for i, c in enumerate(cols)
    ])
