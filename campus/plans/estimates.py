"""Fast estimates for dashboards: sketches and samples instead of exact
distinct counts, percentiles and full scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus.functions.grades import is_graded, is_pass
from campus.plans.common import current, program_students, with_grades, with_terms
from campus.sources.tables import tables_of


def approx_distinct_students_by_term(spark, source, relative_error=0.01) -> DataFrame:
    """Estimated distinct students per semester and course department.

    HyperLogLog++ sketches are merged map-side, so a group of any size costs
    one small sketch per partition; at 1% relative standard deviation the
    estimate is well within 3% of the truth.
    """
    tables = tables_of(spark, source)
    rows = with_terms(current(tables), tables, columns=("year", "semester"))
    rows = (rows.join(tables.courses.select("course_id", "subject_id"), "course_id", "left")
            .join(tables.small("subjects").select("subject_id", "department_id"), "subject_id", "left"))
    return rows.groupBy("year", "semester", "department_id").agg(
        F.approx_count_distinct("student_id", relative_error).cast("double").alias("students_estimate"))


def approx_gpa_percentiles(spark, source, accuracy=10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of students' GPA per program.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/``accuracy`` of the group.
    """
    tables = tables_of(spark, source)
    rows = with_grades(current(tables, students=program_students(tables)), tables)
    per = (rows.filter(is_graded(F.col("grade_id")))
           .groupBy("program_id", "student_id").agg(F.avg("quality_point").alias("gpa")))
    q = F.percentile_approx("gpa", [0.1, 0.5, 0.9], accuracy)
    out = per.groupBy("program_id").agg(F.count(F.lit(1)).alias("students"), q.alias("q"))
    return out.select("program_id", "students", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_popular_courses(spark, source, k=20) -> DataFrame:
    """Per year, the ``k`` most enrolled courses with their counts.

    Counts per (year, course) come from one pass with map-side partial
    aggregation, so they are exact; only the ranked survivors (``k`` per
    year) reach the final window.
    """
    tables = tables_of(spark, source)
    rows = with_terms(current(tables), tables, columns=("year",))
    counts = rows.groupBy("year", "course_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("course_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("year", "course_id", F.col("n").cast("double").alias("enrollments_estimate"), "rank"))


def sample_mask(seed: int, fraction: float, *keys) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a seeded hash of
    its key: the same seed keeps the same rows however the data is
    partitioned or ordered."""
    h = F.xxhash64(F.lit(seed), *keys)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < fraction


def sampled_pass_rate(spark, source, fraction=0.05, seed=42) -> DataFrame:
    """Per course department, pass rate estimated from a repeatable random
    sample of posted grades."""
    tables = tables_of(spark, source)
    subjects = tables.small("subjects").filter(F.col("department_id").isNotNull())
    offerings = (tables.offerings.select("offering_id", "course_id")
                 .join(tables.courses.select("course_id", "subject_id"), "course_id")
                 .join(subjects.select("subject_id", "department_id"), "subject_id")
                 .select("offering_id", "department_id"))
    rows = with_grades(current(tables, offerings=offerings), tables)
    rows = rows.filter(is_graded(F.col("grade_id")))
    sampled = rows.filter(sample_mask(seed, fraction, F.col("student_id"), F.col("offering_id")))
    out = sampled.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(is_pass(F.col("quality_point"))).alias("_passed"))
    return out.select("department_id", "sampled",
                      (F.col("_passed") / F.col("sampled")).alias("pass_rate_estimate"))
