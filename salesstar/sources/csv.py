"""Loading star tables from delivered CSV files.

Files are comma separated with one header row; columns bind by position
(the header is skipped, not matched), text may be quoted with doubled
quotes inside (``"The ""Lark"" kettle"``), and lines may end in CRLF.  Every
field is read as text and then checked and converted against the table's
declared schema, so a bad value rejects its row with the failing column
names instead of silently becoming null.  Text stays as delivered, outer
spaces included; an empty field is null, quoted or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.sources.schemas import TABLES
from salesstar.sources.store import write_table
from salesstar.sources.validate import parse_text


MISFIT = "_misfit"
SURPLUS = "surplus fields"


def read_csv_text(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """The file's fields as strings, named by the table's columns in order, and
    ``_misfit``: the whole line if it has more or fewer fields.

    Only with ``line_breaks`` may quoted text hold them; each file is then read by one task.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*(c.name for c in TABLES[table]), MISFIT)])
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MISFIT).option("multiLine", line_breaks)
            .csv(path))


def load_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = False, staging: str | None = None):
    """(valid rows typed as declared, rejected rows with ``bad_columns`` and the raw text).

    With a folder ``staging`` the checked rows are kept there as ``{table}``, so that the text is parsed
    once and not again for the rejected rows.
    Booleans are written ``1`` / ``0`` (or true / false); dates ``yyyy-MM-dd``.
    """
    cols = TABLES[table]
    names = [c.name for c in cols]
    raw = read_csv_text(spark, path, table, line_breaks)
    raw = raw.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in names], MISFIT)
    texts = [F.col(n).alias(f"_text_{n}") for n in names]
    parsed = parse_text(raw.select(*names, MISFIT, *texts), cols, keep=[MISFIT, *(f"_text_{n}" for n in names)],
                        trim_text=False)
    # A missing field is null and already named; only surplus ones are left to tell.
    surplus = F.col(MISFIT).isNotNull() & (F.size("_bad") == 0)
    parsed = parsed.withColumn("_bad", F.when(surplus, F.array(F.lit(SURPLUS))).otherwise(F.col("_bad")))
    if staging:
        # Only rejected rows are reported as text.
        parsed = parsed.select(*names, "_bad", *[F.when(F.size("_bad") > 0, F.col(f"_text_{n}")).alias(f"_text_{n}")
                                                 for n in names])
        parsed = spark.read.schema(parsed.schema).parquet(write_table(parsed, staging, table))
    valid = parsed.where(F.size("_bad") == 0).select(*names)
    rejected = parsed.where(F.size("_bad") > 0).select(
        *[F.col(f"_text_{n}").alias(n) for n in names], F.col("_bad").alias("bad_columns"))
    return valid, rejected
