"""Data-quality reports over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import notifications as NT
from ..operators import quality as Q
from ..sources import tables
from .readings import valid_readings


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_lines(tables.reading_lines(spark, data_dir))


def backup_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.backup_objects(tables.reading_lines(spark, data_dir))


def object_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.object_line_counts(tables.reading_lines(spark, data_dir))


def clock_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.clock_outliers(valid_readings(spark, data_dir))


def unannounced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unannounced_objects(NT.parse_notifications(tables.notices(spark, data_dir)),
                                 tables.reading_lines(spark, data_dir),
                                 tables.object_listing(spark, data_dir))


def unlisted_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unlisted_objects(NT.parse_notifications(tables.notices(spark, data_dir)),
                              tables.reading_lines(spark, data_dir),
                              tables.object_listing(spark, data_dir))


#: DuckDB statement of repeated_lines over a view named ``reading_lines``.
REPEATED_LINES_SQL = """
SELECT object_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM reading_lines GROUP BY object_name, line HAVING count(*) >= 2
"""

#: DuckDB statement of the n_lines column of object_line_counts.
OBJECT_LINE_TOTALS_SQL = """
SELECT object_name, count(*) AS n_lines FROM reading_lines GROUP BY object_name
"""

#: DuckDB statement of backup_objects over a view named ``reading_lines``.
BACKUP_OBJECTS_SQL = r"""
WITH names AS (SELECT DISTINCT object_name FROM reading_lines),
pairs AS (
  SELECT object_name, substr(object_name, 1, strpos(object_name, '.gz') + 2) AS base
  FROM names WHERE regexp_matches(object_name, '\.gz.', 's')
),
flagged AS (
  SELECT p.object_name, p.base, n.object_name IS NOT NULL AS base_exists
  FROM pairs p LEFT JOIN names n ON n.object_name = p.base
),
own AS (
  SELECT l.object_name, l.line_no, l.line FROM reading_lines l JOIN flagged f USING (object_name)
),
theirs AS (
  SELECT f.object_name, l.line_no, l.line
  FROM flagged f JOIN reading_lines l ON l.object_name = f.base
),
diff AS (
  SELECT coalesce(o.object_name, t.object_name) AS object_name,
         count(*) FILTER (WHERE o.line IS DISTINCT FROM t.line) AS n_diff
  FROM own o FULL JOIN theirs t ON o.object_name = t.object_name AND o.line_no = t.line_no
  GROUP BY 1
)
SELECT f.object_name, f.base, f.base_exists,
       f.base_exists AND coalesce(d.n_diff, 0) = 0 AS same_content
FROM flagged f LEFT JOIN diff d USING (object_name)
"""
