"""Loading raw comma-separated bid-log lines into the typed 85-column event table.

Fields are unquoted; a line is split on every comma, keeping empty fields. A line
loads when it has at least 85 fields and at least 85 characters; extra fields are
ignored. Numeric fields that are empty or do not parse become 0. Everything runs
in one narrow stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import double_or_null, int_or_null, parse_field
from adlens.schema import LOG_FIELD_COUNT, LOG_FIELDS, NUMERIC_FIELDS


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def loads(line: Column, fields: Column | None = None) -> Column:
    """True for lines the load keeps."""
    f = _fields(line) if fields is None else fields
    return (F.size(f) >= LOG_FIELD_COUNT) & (F.length(line) >= LOG_FIELD_COUNT)


def _split_kept(lines: DataFrame, line_col: str) -> DataFrame:
    split = lines.select(F.col(line_col).alias("__line"), _fields(F.col(line_col)).alias("f"))
    return split.where(loads(F.col("__line"), F.col("f"))).select("f")


def typed_columns(fields: Column) -> list[Column]:
    return [parse_field(fields[i], t).alias(n) for i, (n, t) in enumerate(LOG_FIELDS)]


def ingest_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed bid events from a DataFrame of raw lines."""
    return _split_kept(lines, line_col).select(*typed_columns(F.col("f")))


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as ``(file_name, line)``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def bid_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines the load drops, with their origin and field count."""
    return (lines.where(~loads(F.col("line")))
            .select("file_name", "line_no", "line",
                    F.size(_fields(F.col("line"))).cast("int").alias("field_count")))


def bid_log_field_errors(lines: DataFrame) -> DataFrame:
    """Per numeric column, loaded lines whose field was empty or did not parse.

    One global aggregate over all columns at once, then unpivoted to a row per column."""
    kept = _split_kept(lines, "line")
    position = {n: i for i, (n, _) in enumerate(LOG_FIELDS)}
    aggs = []
    for name, t in NUMERIC_FIELDS:
        v = F.col("f")[position[name]]
        parsed = int_or_null(v) if t == "int" else double_or_null(v)
        aggs.append(F.count_if(v == F.lit("")).alias(f"{name}__empty"))
        aggs.append(F.count_if((v != F.lit("")) & parsed.isNull()).alias(f"{name}__bad"))
    wide = kept.agg(*aggs)
    entries = ", ".join(f"'{n}', `{n}__empty`, `{n}__bad`" for n, _ in NUMERIC_FIELDS)
    return wide.selectExpr(
        f"stack({len(NUMERIC_FIELDS)}, {entries}) AS (column_name, empty_values, bad_values)"
    ).select("column_name", F.col("empty_values").cast("long"), F.col("bad_values").cast("long"))
