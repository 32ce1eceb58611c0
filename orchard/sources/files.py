"""Reading delimited text exports and writing result tables.

Exports are read with a declared schema (never inferred, so a changed file fails
when the plan is built rather than producing silently retyped columns), and
results are written with Spark's file writers, optionally partitioned, into a
folder that must not exist yet so no earlier output is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orchard.sources.tables import SCHEMAS

WRITERS = ("parquet", "csv", "json", "orc")


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             multiline: bool = False, malformed: str | None = None) -> DataFrame:
    """Read CSV files with a declared DDL schema (or the name of a declared table).

    Text keeps its blanks, quotes and backslashes; quotes inside quoted text are doubled.  An
    empty field is NULL and a quoted empty field is empty text.  Malformed records, which have
    too many or too few fields or a field that does not fit its type, keep what does fit.  With
    ``malformed`` set, a column of that name holds their text instead, and all their other
    columns are NULL; save the result before selecting this column alone.  Set ``multiline``
    where quoted text can hold line breaks; such files cannot be split among tasks.
    """
    fields = StructType.fromDDL(SCHEMAS.get(schema, schema))
    bad = "_malformed"
    # the parser gives quoted empty fields this value, which no text can have by accident
    empty = uuid.uuid4().hex
    rows = (spark.read.schema(StructType([*fields, StructField(bad, StringType())]))
            .option("header", header)
            .option("multiLine", multiline)
            .option("lineSep", "\n")
            .option("escape", '"')
            .option("emptyValue", empty)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", bad)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))

    def value(field: StructField):
        c = F.col(f"`{field.name}`")
        if field.dataType == StringType():
            c = F.when(c == empty, "").otherwise(c)
        return (F.when(F.col(bad).isNull(), c) if malformed else c).alias(field.name)

    return rows.select(*[value(f) for f in fields], *([F.col(bad).alias(malformed)] if malformed else []))


def export_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new folder ``path`` as parquet, csv (with header), json or orc.

    CSV files read back by :func:`read_csv` (with ``multiline``) give the same rows: quotes are
    doubled, and NULL is an empty field while empty text is a quoted one.
    """
    if fmt not in WRITERS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {WRITERS}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = (writer.option("header", True)
                  .option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.format(fmt).save(path)
    return path
