"""SQL statements over the run catalog, and their answers as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from runlake.functions.ordering import numbered

LIST_RUNS_SQL = """
SELECT run_id, timestamp, status, max_temperature, stability_ratio
FROM runs LEFT JOIN metrics USING (run_id)
ORDER BY timestamp DESC NULLS LAST, run_id
"""

AGGREGATE_BY_PARAMETER_SQL = """
SELECT param_name, param_value, count(*) AS run_count, avg(max_temperature) AS avg_max_temp, min(max_temperature) AS min_max_temp,
       max(max_temperature) AS max_max_temp, avg(stability_ratio) AS avg_stability,
       count(CASE WHEN stability_ratio > 0.5 THEN 1 END) AS unstable_runs
FROM metrics JOIN parameters USING (run_id)
WHERE param_name IN ('alpha', 'nx', 'dt')
GROUP BY param_name, param_value
ORDER BY param_name, param_value
"""

TOP_STABLE_VARIANTS_SQL = """
WITH best AS (
  SELECT * FROM metrics WHERE stability_ratio <= 0.5 ORDER BY max_temperature DESC NULLS LAST, run_id LIMIT 10
), named AS (
  SELECT run_id, max(CASE WHEN param_name = 'alpha' THEN param_value END) AS alpha,
         max(CASE WHEN param_name = 'nx' THEN param_value END) AS nx
  FROM parameters WHERE run_id IN (SELECT run_id FROM best) GROUP BY run_id
)
SELECT run_id, max_temperature, stability_ratio, alpha, nx, energy_like_metric
FROM best LEFT JOIN named USING (run_id)
ORDER BY max_temperature DESC NULLS LAST, run_id
"""

STATEMENTS = {"list_runs": LIST_RUNS_SQL, "aggregate_by_parameter": AGGREGATE_BY_PARAMETER_SQL, "top_stable_variants": TOP_STABLE_VARIANTS_SQL}


def _text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType | T.TimestampNTZType):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(kind, T.StructType | T.ArrayType | T.MapType | T.VariantType):
        return F.to_json(value)
    return value.cast("string")


def long_form(result: DataFrame) -> DataFrame:
    """Each value of an ordered result as ``position``, ``column_name`` and its ``text`` or ``number``."""
    fields = result.schema.fields
    rows = numbered(result.toDF(*[f"c{i}" for i in range(len(fields))]))  # a statement may name two columns alike
    values = []
    for i, field in enumerate(fields):
        numeric = isinstance(field.dataType, T.NumericType)
        none = F.lit(None)
        values.append(F.struct(F.lit(field.name).alias("column_name"),
                               (none if numeric else _text(F.col(f"c{i}"), field.dataType)).cast("string").alias("text"),
                               (F.col(f"c{i}") if numeric else none).cast("double").alias("number")))
    return rows.select("position", F.inline(F.array(*values)))


def answers(spark: SparkSession, statements: dict[str, str]) -> DataFrame:
    """The results of named SELECT statements; each is run once, in its own order."""
    found = [long_form(spark.sql(sql)).select(F.lit(name).alias("statement"), "*") for name, sql in statements.items()]
    empty = spark.createDataFrame([], "statement string, position bigint, column_name string, text string, number double")
    return reduce(DataFrame.unionByName, found, empty)
