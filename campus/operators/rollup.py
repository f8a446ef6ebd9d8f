"""Per student and semester rollup with running totals.

A semester is (year, Spring | Summer | Fall); semesters of a student are
ordered by year, then Spring < Summer < Fall. The rollup holds, per
student-semester, enrollments, posted grades (A to F), their points,
credits earned (A to D), in-progress count, whether every posted grade
was C or better, and running totals. Cumulative GPA is running points
over running posted grades, null until the first posted grade.

The rows arrive partitioned by ``student_id`` from the ingest, so the
group-by and the per-student window run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from campus.functions.grades import (PASS_POINTS, is_earning, is_graded,
                                     is_in_progress)
from campus.functions.terms import semester_index, semester_rank

ROLLUP_SCHEMA = StructType([StructField(name, kind) for name, kind in (
    ("student_id", LongType()), ("year", IntegerType()), ("semester", StringType()),
    ("semester_rank", IntegerType()), ("enrolled", LongType()), ("graded", LongType()),
    ("points", DoubleType()), ("earned_credits", LongType()), ("in_progress", LongType()),
    ("all_passed", BooleanType()), ("cum_points", DoubleType()), ("cum_graded", LongType()),
    ("cum_earned_credits", LongType()), ("cum_gpa", DoubleType()))])
ROLLUP_COLUMNS = tuple(ROLLUP_SCHEMA.fieldNames())


def semester_rollup(rows: DataFrame, keys=()) -> DataFrame:
    """Roll enrollment rows up to one row per (student, year, semester).

    ``rows`` needs student_id, year, semester, grade_id, quality_point and
    credits; ``keys`` are extra per-student columns carried along (for
    example the program). Adds ``semester_index`` (increasing in time) and
    the running totals.
    """
    graded = is_graded(F.col("grade_id"))
    per = rows.groupBy("student_id", *keys, "year", "semester").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(graded).alias("graded"),
        F.coalesce(F.sum(F.when(graded, F.col("quality_point"))), F.lit(0.0)).alias("points"),
        F.coalesce(F.sum(F.when(is_earning(F.col("grade_id")), F.col("credits"))),
                   F.lit(0).cast("bigint")).alias("earned_credits"),
        F.count_if(is_in_progress(F.col("grade_id"))).alias("in_progress"),
        F.bool_and(F.when(graded, F.col("quality_point") >= PASS_POINTS)).alias("_all_passed"),
    )
    per = (per.withColumn("semester_rank", semester_rank(F.col("semester")))
              .withColumn("semester_index", semester_index(F.col("year"), F.col("semester")))
              .withColumn("all_passed", F.when(F.col("graded") > 0, F.col("_all_passed")))
              .drop("_all_passed"))
    w = (Window.partitionBy("student_id").orderBy("semester_index")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per = (per.withColumn("cum_points", F.sum("points").over(w))
              .withColumn("cum_graded", F.sum("graded").over(w))
              .withColumn("cum_earned_credits", F.sum("earned_credits").over(w)))
    return per.withColumn("cum_gpa", F.try_divide(F.col("cum_points"), F.col("cum_graded")))


def with_neighbours(rollup: DataFrame, columns) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` from the student's previous and next
    enrolled semester (null at either end)."""
    w = Window.partitionBy("student_id").orderBy("semester_index")
    for c in columns:
        rollup = (rollup.withColumn(f"prev_{c}", F.lag(c).over(w))
                        .withColumn(f"next_{c}", F.lead(c).over(w)))
    return rollup
