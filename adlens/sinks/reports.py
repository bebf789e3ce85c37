"""Report sinks: text lines, partitioned JSON, Parquet and JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.funnel import COUNT_MEASURES, MEASURES, MONEY_MEASURES


def one_line(text: Column) -> Column:
    """``text`` with line breaks written as ``\\n`` and ``\\r``, so that it stays one line of a file."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def kpi_text_lines(report: DataFrame, key: str) -> DataFrame:
    """``key,v1,...,v9`` per group; counts as integers, money as shortest decimal text."""
    parts = [one_line(F.col(key))] + [F.col(m).cast("string") for m in MEASURES]
    return report.select(F.concat_ws(",", *parts).alias("value"))


def write_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one-column text lines; fails if ``path`` already exists."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("errorifexists").text(path)


def read_kpi_text(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Parse ``key,v1,...,v9`` lines back into typed columns. The key may itself hold commas:
    the last nine fields are the measures."""
    f = F.split(F.col("value"), ",", -1)
    n = F.size(f)
    cols = [F.array_join(F.slice(f, F.lit(1), n - F.lit(9)), ",").alias(key)]
    for i, m in enumerate(MEASURES):
        v = F.element_at(f, n - F.lit(8 - i))
        cols.append(v.cast("long" if m in COUNT_MEASURES else "double").alias(m))
    return spark.read.text(path).select(*cols)


def write_kpi_text(report: DataFrame, key: str, path: str, single_file: bool = False) -> None:
    write_text(kpi_text_lines(report, key), path, single_file)


def write_partitioned_json(report: DataFrame, keys: Sequence[str], path: str,
                           tasks: int | None = None) -> None:
    """JSON lines in one folder per key combination, one file per folder, replacing ``path``.

    Rows are spread over ``tasks`` writers (the shuffle-partition count by default)
    by a hash of the keys, so each folder still gets one file. Hashing an explicit
    expression keeps the planner from reusing the report's own (coalescible)
    partitioning, which would leave one task writing every folder in turn."""
    n = tasks or int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (report.repartition(n, F.xxhash64(*[F.col(k) for k in keys]))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*keys).json(path))


def read_partitioned_json(spark: SparkSession, path: str, schema: T.StructType,
                          keys: Sequence[str]) -> DataFrame:
    """Read back a partitioned JSON report with its key columns as text.

    The schema is given, so '007' stays text; the folder written for '' reads back
    as null and is turned back into ''."""
    df = spark.read.schema(schema).json(path)
    return df.select(*[F.coalesce(F.col(c.name), F.lit("")).alias(c.name) if c.name in keys
                       else F.col(c.name) for c in schema.fields])


def kpi_schema(keys: Sequence[str]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField(m, T.LongType()) for m in COUNT_MEASURES]
    fields += [T.StructField(m, T.DoubleType()) for m in MONEY_MEASURES]
    return T.StructType(fields)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batchsize: int = 1000) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table; the caller
    supplies the connection URL and driver properties."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Snappy Parquet, unpartitioned."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)
