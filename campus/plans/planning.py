"""Course planning checks: sequencing of course levels, balance of
sections, and grading spread between instructors of one course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus.functions.grades import is_graded
from campus.functions.terms import semester_index, semester_of_index
from campus.plans.common import current, with_grades, with_terms
from campus.sources.tables import tables_of


def course_level(course_number) -> F.Column:
    """Numeric part of a course number ('210L' and ' 210' are 210)."""
    digits = F.regexp_extract(F.trim(course_number), r"^(\d+)", 1)
    return F.when(digits != "", digits.cast("int"))


def course_prerequisite_gaps(spark, source, upper_level=300) -> DataFrame:
    """Students who took a course numbered ``upper_level`` or above in a
    subject before any lower-numbered course of that subject (or never took
    one), with the semesters of their first upper and first lower course."""
    tables = tables_of(spark, source)
    rows = with_terms(current(tables), tables, columns=("year", "semester"))
    courses = tables.courses.select("course_id", "subject_id", course_level(F.col("course_number")).alias("level"))
    rows = rows.join(courses.filter(F.col("subject_id").isNotNull() & F.col("level").isNotNull()), "course_id")
    idx = semester_index(F.col("year"), F.col("semester"))
    per = rows.groupBy("student_id", "subject_id").agg(
        F.min(F.when(F.col("level") >= upper_level, idx)).alias("upper"),
        F.min(F.when(F.col("level") < upper_level, idx)).alias("lower"))
    gaps = per.filter(F.col("upper").isNotNull() & (F.col("lower").isNull() | (F.col("upper") < F.col("lower"))))
    uy, us = semester_of_index(F.col("upper"))
    ly, ls = semester_of_index(F.col("lower"))
    return gaps.select("student_id", "subject_id", uy.alias("first_upper_year"), us.alias("first_upper_semester"),
                       ly.alias("first_lower_year"), ls.alias("first_lower_semester"))


def section_balance(spark, source) -> DataFrame:
    """Per course and term with two or more sections: sections, and the
    fewest, most and mean students per section (empty sections count 0)."""
    tables = tables_of(spark, source)
    per_offering = (current(tables, with_offering=False).groupBy("offering_id")
                    .agg(F.count(F.lit(1)).alias("students")))
    offerings = tables.offerings.select("offering_id", "course_id", "term_id")
    sections = (offerings.join(per_offering, "offering_id", "left")
                .withColumn("students", F.coalesce("students", F.lit(0).cast("bigint"))))
    out = sections.groupBy("course_id", "term_id").agg(
        F.count(F.lit(1)).alias("sections"), F.min("students").alias("fewest"),
        F.max("students").alias("most"), F.avg("students").alias("mean_students"))
    return out.filter(F.col("sections") >= 2)


def instructor_grade_spread(spark, source, min_graded=1) -> DataFrame:
    """For courses graded by two or more instructors: each instructor's mean
    quality points against the course's, over all offerings."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables).filter(
        is_graded(F.col("grade_id")) & F.col("employee_id").isNotNull())
    per = rows.groupBy("course_id", "employee_id").agg(
        F.count(F.lit(1)).alias("graded"), F.sum("quality_point").alias("_points"))
    per = per.filter(F.col("graded") >= min_graded)
    course = Window.partitionBy("course_id")
    out = (per.withColumn("instructors", F.count(F.lit(1)).over(course))
              .withColumn("course_mean", F.sum("_points").over(course) / F.sum("graded").over(course))
              .withColumn("mean_points", F.col("_points") / F.col("graded")))
    return (out.filter(F.col("instructors") >= 2)
            .select("course_id", "employee_id", "graded", "mean_points", "course_mean",
                    (F.col("mean_points") - F.col("course_mean")).alias("difference")))
