"""Raw-table profiling and the batch side of the two feeds (customer actions and
salary lines): validation with quarantine, parsing, and compact export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from vellum.functions.missing import nan_sql
from vellum.operators import profile as pr
from vellum.session import fresh_dir, read_table
from vellum.sources.files import csv_scan, csv_sink_compact, json_scan, json_sink

RAW_TABLES = ["page_samples", "incoming_pages", "screenings", "action_log", "salary_feed", "graph_nodes", "node_links", "node_classes"]

ACTION_SCHEMA = StructType(
    [
        StructField("time", TimestampType(), True),
        StructField("customer", StringType(), True),
        StructField("action", StringType(), True),
        StructField("device", StringType(), True),
    ]
)
ACTION_LOG_SCHEMA = StructType(ACTION_SCHEMA.fields + [StructField("source_file", StringType(), True)])
MAX_CUSTOMER_LENGTH = 64
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return _union([pr.table_shape(read_table(spark, folder, t), t) for t in RAW_TABLES])


def table_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return _union([pr.schema_report(read_table(spark, folder, t), t) for t in RAW_TABLES])


def table_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return _union([pr.profile_report(read_table(spark, folder, t), t) for t in RAW_TABLES])


# ------------------------------------------------------------------ actions


def invalid_action(df: DataFrame) -> Column:
    """A row is invalid without time, customer or action, with a blank customer or
    action, or with a customer id longer than 64 characters."""
    return (
        F.col("time").isNull()
        | F.col("customer").isNull()
        | F.col("action").isNull()
        | (F.trim("customer") == "")
        | (F.trim("action") == "")
        | (F.length("customer") > MAX_CUSTOMER_LENGTH)
    )


def validate_actions(df: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows unchanged and invalid rows to quarantine; return per-file counts."""
    flagged = df.withColumn("_bad", invalid_action(df))
    flagged.where(~F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(valid_path)
    flagged.where(F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(quarantine_path)
    copies = flagged.groupBy(*df.columns, "_bad").agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("_bad"), F.col("n")).otherwise(0)).cast("long").alias("invalid_rows"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_rows"),
    )


def action_log_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or fresh_dir(spark, "action_log_checked")
    df = spark.read.schema(ACTION_LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/action_log.parquet")
    return validate_actions(df, f"{output}/valid", f"{output}/quarantine")


def action_log_json_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the action log as JSON lines and read it back with its fixed schema."""
    path = path or fresh_dir(spark, "action_log_json")
    json_sink(read_table(spark, folder, "action_log").select(*ACTION_LOG_SCHEMA.names), path)
    return json_scan(spark, path, ACTION_LOG_SCHEMA)


# ------------------------------------------------------------------- salary

# A $ would also match before a last line break.
BLANK_LINE = r"^[\x00-\x20]*\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"


def parse_salary_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ';'-separated lines into (name, salary): blank lines skipped, name kept as
    written (empty -> NULL), salary an INT or NULL, fields after the second ignored."""
    parts = F.split(F.col(line_col), ";", -1)
    name = parts[0]
    raw_salary = F.when(F.size(parts) >= 2, parts[1])
    as_long = F.when(raw_salary.rlike(WHOLE_NUMBER), raw_salary.try_cast("long"))
    salary = F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))
    return lines.where(~F.col(line_col).rlike(BLANK_LINE)).select(
        F.when(name != "", name).alias("name"), salary.alias("salary")
    )


SALARY_TOTALS_SQL = "SELECT name, SUM(salary) AS total_salary FROM {view} GROUP BY name"


def salary_totals(spark: SparkSession, parsed: DataFrame, view: str = "salary_lines") -> DataFrame:
    """Total salary per name with a SQL aggregate over a registered view."""
    parsed.createOrReplaceTempView(view)
    return spark.sql(SALARY_TOTALS_SQL.format(view=view))


def quarantine_reason(line: Column) -> Column:
    parts = F.split(line, ";", -1)
    salary_text = parts[1]
    as_long = F.when(salary_text.rlike(WHOLE_NUMBER), salary_text.try_cast("long"))
    good_salary = as_long.isNotNull() & as_long.between(INT_MIN, INT_MAX)
    return (
        F.when(line.rlike(BLANK_LINE), "empty")
        .when(~line.contains(";"), "no_separator")
        .when(F.size(parts) > 2, "extra_field")
        .when(F.trim(parts[0]) == "", "no_name")
        .when(~F.coalesce(good_salary, F.lit(False)), "bad_salary")
    )


def salary_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, "salary_feed")
    return feed.select("file_name", "line", quarantine_reason(F.col("line")).alias("reason")).where(F.col("reason").isNotNull())


def salary_compact_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Salary totals written as one headerless '|'-separated file and read back."""
    output = output or fresh_dir(spark, "salary_totals")
    totals = salary_totals(spark, parse_salary_lines(read_table(spark, folder, "salary_feed")))
    csv_sink_compact(totals, output, "|")
    return csv_scan(spark, output, "name string, total_salary bigint", header=False, sep="|")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what several jobs return.

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS columns FROM {t}"
    for t in RAW_TABLES
)

ACTION_VALIDATION_SQL = """WITH f AS (
  SELECT *, (time IS NULL OR customer IS NULL OR action IS NULL OR trim(customer) = '' OR trim(action) = ''
             OR length(customer) > 64) AS bad FROM action_log),
g AS (SELECT time, customer, action, device, source_file, bad, count(*) AS n FROM f GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS rows, sum(CASE WHEN bad THEN n ELSE 0 END)::BIGINT AS invalid_rows,
  sum(n - 1)::BIGINT AS repeated_rows FROM g GROUP BY source_file"""

_SALARY_PARSED_SQL = """parsed AS (
  SELECT CASE WHEN p[1] <> '' THEN p[1] END AS name,
    CASE WHEN len(p) >= 2 AND regexp_full_match(p[2], '-?[0-9]+')
              AND TRY_CAST(p[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(p[2] AS INTEGER) END AS salary
  FROM (SELECT string_split(line, ';') AS p FROM salary_feed WHERE NOT regexp_full_match(line, '[ \\t\\r\\n]*')))"""

SALARY_TOTALS_REFERENCE_SQL = f"WITH {_SALARY_PARSED_SQL} SELECT name, sum(salary)::BIGINT AS total_salary FROM parsed GROUP BY name"

SALARY_QUARANTINE_SQL = """SELECT file_name, line, reason FROM (
  SELECT file_name, line, string_split(line, ';') AS p,
    CASE WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'empty'
         WHEN NOT contains(line, ';') THEN 'no_separator'
         WHEN len(string_split(line, ';')) > 2 THEN 'extra_field'
         WHEN trim(string_split(line, ';')[1]) = '' THEN 'no_name'
         WHEN NOT coalesce(regexp_full_match(string_split(line, ';')[2], '-?[0-9]+')
                  AND TRY_CAST(string_split(line, ';')[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_salary'
    END AS reason FROM salary_feed) WHERE reason IS NOT NULL"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        nan = f"count(*) FILTER (WHERE {nan_sql(name)})" if kind == "double" else "NULL::BIGINT"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {nan} AS n_nan, count(DISTINCT {name}) AS n_distinct FROM {table}"
        )
    return " UNION ALL ".join(parts)


_PROFILE_COLUMNS = {
    "page_samples": [("sample_id", "bigint")] + [(f"f{i}", "double") for i in range(1, 11)] + [("author", "string")],
    "incoming_pages": [("file_name", "string")] + [(f"f{i}", "double") for i in range(1, 11)] + [("author", "string")],
    "screenings": [("screening_id", "bigint"), ("pregnancies", "int"), ("glucose", "int"), ("blood_pressure", "int"),
                   ("skin_thickness", "int"), ("insulin", "int"), ("bmi", "double"), ("pedigree", "double"), ("age", "int"),
                   ("outcome", "int")],
    "action_log": [("time", "timestamp"), ("customer", "string"), ("action", "string"), ("device", "string"), ("source_file", "string")],
    "salary_feed": [("file_name", "string"), ("line", "string")],
    "graph_nodes": [("node_id", "bigint"), ("x", "double"), ("y", "double")],
    "node_links": [("src", "bigint"), ("dst", "bigint")],
    "node_classes": [("node_id", "bigint"), ("author_num", "double")],
}

PROFILE_REPORT_SQL = " UNION ALL ".join(_profile_sql(t, cols) for t, cols in _PROFILE_COLUMNS.items())

ACTION_LOG_SQL = "SELECT time, customer, action, device, source_file FROM action_log"
