"""Enrollment activity reports: headcounts, loads, pass rates and grade
mixes per offering, instructor, course, department, program and semester.

Counts of distinct students per group are taken in two steps: first per
(group, student), which runs on the student partitioning the current
enrollments already have, then per group over that much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus.functions.grades import is_earning, is_graded, is_in_progress, is_pass
from campus.plans.common import (current, program_students, with_grades, with_terms)
from campus.plans.progress import _attempt_order, semester_rows
from campus.sources.tables import tables_of

def zero():
    return F.lit(0).cast("bigint")


def term_gpa(spark, source) -> DataFrame:
    """Every student's GPA in every term with a posted grade."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables).filter(is_graded(F.col("grade_id")))
    rows = with_terms(rows, tables, columns=("year", "semester"))
    return rows.groupBy("student_id", "term_id", "year", "semester").agg(
        F.count(F.lit(1)).alias("graded"), F.avg("quality_point").alias("gpa"),
        F.coalesce(F.sum("credits"), zero()).alias("credits")
    ).select("student_id", "term_id", "year", "semester", "graded", "gpa", "credits")


def offering_headcount(spark, source) -> DataFrame:
    """Per offering: students, posted grades, passes, in progress, unposted.

    One current enrollment is one (student, offering) pair, so row counts
    are distinct-student counts, and partial aggregation before the
    shuffle by offering keeps the hot open course cheap.
    """
    tables = tables_of(spark, source)
    rows = with_grades(current(tables, with_offering=False), tables, how="left")
    counts = rows.groupBy("offering_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(is_graded(F.col("grade_id"))).alias("graded"),
        F.count_if(is_pass(F.col("quality_point"))).alias("passed"),
        F.count_if(is_in_progress(F.col("grade_id"))).alias("in_progress"),
        F.count_if(F.col("grade_id").isNull()).alias("ungraded"))
    out = tables.offerings.select("offering_id", "course_id", "term_id").join(counts, "offering_id", "left")
    return out.select("offering_id", "course_id", "term_id",
                      *[F.coalesce(c, zero()).alias(c)
                        for c in ("students", "graded", "passed", "in_progress", "ungraded")])


def instructor_load(spark, source) -> DataFrame:
    """Per instructor and semester: offerings, distinct courses, students."""
    tables = tables_of(spark, source)
    per_offering = (current(tables, with_offering=False)
                    .groupBy("offering_id").agg(F.count(F.lit(1)).alias("students")))
    offerings = (tables.offerings.filter(F.col("employee_id").isNotNull())
                 .join(tables.employees.select("employee_id", "first_name", "last_name"), "employee_id")
                 .join(tables.small("terms").select("term_id", "year", "semester"), "term_id"))
    rows = offerings.join(per_offering, "offering_id", "left")
    return rows.groupBy("employee_id", "first_name", "last_name", "year", "semester").agg(
        F.count(F.lit(1)).alias("offerings"),
        F.count_distinct("course_id").alias("courses"),
        F.coalesce(F.sum("students"), zero()).alias("students"))


def instructor_pass_rates(spark, source, min_graded=30) -> DataFrame:
    """Per instructor with at least ``min_graded`` posted grades: pass rate
    (C or better) and mean quality points."""
    tables = tables_of(spark, source)
    offerings = tables.offerings.select("offering_id", "employee_id").join(
        tables.employees.select("employee_id"), "employee_id")
    rows = with_grades(current(tables, offerings=offerings), tables).filter(is_graded(F.col("grade_id")))
    out = rows.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("graded"),
        F.count_if(is_pass(F.col("quality_point"))).alias("passed"),
        F.avg("quality_point").alias("mean_points"))
    return (out.filter(F.col("graded") >= min_graded)
            .select("employee_id", "graded", "passed",
                    (F.col("passed") / F.col("graded")).alias("pass_rate"), "mean_points"))


def course_grade_distribution(spark, source) -> DataFrame:
    """Per course and grade text: enrollments and share of the course's."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables)
    per = rows.groupBy("course_id", "grade").agg(F.count(F.lit(1)).alias("enrollments"))
    total = F.sum("enrollments").over(Window.partitionBy("course_id"))
    return per.select("course_id", "grade", "enrollments", (F.col("enrollments") / total).alias("share"))


def department_enrollment_by_term(spark, source) -> DataFrame:
    """Per course department and semester: enrollments, distinct students and
    credits attempted."""
    tables = tables_of(spark, source)
    depts = tables.small("departments").select("department_id", "department_description")
    subjects = tables.small("subjects").select("subject_id", "department_id").join(depts, "department_id")
    offerings = (tables.offerings.select("offering_id", "course_id", "term_id")
                 .join(tables.courses.select("course_id", "subject_id"), "course_id")
                 .join(subjects, "subject_id")
                 .select("offering_id", "term_id", "department_id", "department_description"))
    rows = with_terms(current(tables, offerings=offerings), tables, columns=("year", "semester"))
    per_student = rows.groupBy("department_id", "department_description", "year", "semester",
                               "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("credits").alias("c"))
    return per_student.groupBy("department_id", "department_description", "year", "semester").agg(
        F.sum("n").alias("enrollments"), F.count(F.lit(1)).alias("students"),
        F.coalesce(F.sum("c"), zero()).alias("credits_attempted"))


def program_headcount_by_semester(spark, source) -> DataFrame:
    """Per program (null for students without one) and semester: distinct
    students and enrollments."""
    tables = tables_of(spark, source)
    students = tables.students.select("student_id", "program_id")
    rows = with_terms(current(tables, students=students), tables, columns=("year", "semester"))
    per_student = rows.groupBy("program_id", "year", "semester", "student_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("program_id", "year", "semester").agg(
        F.count(F.lit(1)).alias("students"), F.sum("n").alias("enrollments"))


def student_level_mix(spark, source) -> DataFrame:
    """Per semester and student level (null when unknown): distinct students."""
    tables = tables_of(spark, source)
    students = tables.students.select("student_id", "student_level_id").join(
        tables.small("student_levels"), "student_level_id", "left").select("student_id", "student_level")
    rows = with_terms(current(tables, students=students), tables, columns=("year", "semester"))
    per_student = rows.select("year", "semester", "student_level", "student_id").distinct()
    return per_student.groupBy("year", "semester", "student_level").agg(
        F.count(F.lit(1)).alias("students"))


def credits_attempted_vs_earned(spark, source) -> DataFrame:
    """Per student: credits attempted, earned, failed and in progress."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables, with_offering=False), tables)
    g = F.col("grade_id")
    out = rows.groupBy("student_id").agg(
        F.coalesce(F.sum("credits"), zero()).alias("attempted"),
        F.coalesce(F.sum(F.when(is_earning(g), F.col("credits"))), zero()).alias("earned"),
        F.coalesce(F.sum(F.when(is_graded(g) & ~is_earning(g), F.col("credits"))), zero()).alias("failed"),
        F.coalesce(F.sum(F.when(is_in_progress(g), F.col("credits"))), zero()).alias("in_progress"))
    return out.withColumn("completion_rate", F.try_divide(
        F.col("earned").cast("double"), (F.col("earned") + F.col("failed")).cast("double")))


def repeat_rate_by_course(spark, source) -> DataFrame:
    """Per course: students, repeaters, repeat rate, and repeaters whose last
    posted attempt scored higher than their first."""
    tables = tables_of(spark, source)
    rows = semester_rows(tables)
    graded_points = F.when(is_graded(F.col("grade_id")), F.col("quality_point"))
    per = rows.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(graded_points, _attempt_order()).alias("first_points"),
        F.max_by(graded_points, _attempt_order()).alias("last_points"))
    repeater = F.col("attempts") >= 2
    out = per.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(repeater).alias("repeaters"),
        F.count_if(repeater & F.coalesce(F.col("last_points") > F.col("first_points"), F.lit(False)))
         .alias("improved"))
    return out.select("course_id", "students", "repeaters",
                      (F.col("repeaters") / F.col("students")).alias("repeat_rate"), "improved")


def grade_inflation_trend(spark, source) -> DataFrame:
    """Per course department and year: posted grades, mean points, share of A."""
    tables = tables_of(spark, source)
    from campus.plans.common import with_course_department
    rows = with_grades(current(tables), tables).filter(is_graded(F.col("grade_id")))
    rows = with_terms(rows, tables, columns=("year",))
    rows = with_course_department(rows, tables, None, course_columns=())
    out = rows.groupBy("department_id", "year").agg(
        F.count(F.lit(1)).alias("graded"), F.avg("quality_point").alias("mean_points"),
        F.count_if(F.col("grade") == "A").alias("_a"))
    return out.select("department_id", "year", "graded", "mean_points",
                      (F.col("_a") / F.col("graded")).alias("a_share"))


def subject_pass_rates(spark, source) -> DataFrame:
    """Per subject code (trimmed) and semester: posted grades and pass rate."""
    tables = tables_of(spark, source)
    from campus.plans.common import with_course_subject
    rows = with_grades(current(tables), tables).filter(is_graded(F.col("grade_id")))
    rows = with_terms(rows, tables, columns=("year", "semester"))
    rows = with_course_subject(rows, tables, course_columns=(), subject_columns=("subject",))
    out = rows.groupBy(F.trim("subject").alias("subject"), "year", "semester").agg(
        F.count(F.lit(1)).alias("graded"),
        F.count_if(is_pass(F.col("quality_point"))).alias("passed"))
    return out.withColumn("pass_rate", F.col("passed") / F.col("graded"))


def in_progress_by_offering(spark, source, as_of="2026-10-15") -> DataFrame:
    """Offerings of ended terms that still hold in-progress or unposted grades."""
    import datetime as dt
    tables = tables_of(spark, source)
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    ended = tables.small("terms").filter(F.col("end_date") < F.lit(day)).select("term_id")
    offerings = tables.offerings.select("offering_id", "term_id", "employee_id").join(ended, "term_id")
    rows = current(tables, offerings=offerings)
    open_rows = rows.filter(is_in_progress(F.col("grade_id")) | F.col("grade_id").isNull())
    return open_rows.groupBy("offering_id", "term_id", "employee_id").agg(
        F.count_if(is_in_progress(F.col("grade_id"))).alias("in_progress"),
        F.count_if(F.col("grade_id").isNull()).alias("unposted"))


def program_course_demand(spark, source) -> DataFrame:
    """Per program, course and year: distinct students and enrollments."""
    tables = tables_of(spark, source)
    rows = with_terms(current(tables, students=program_students(tables)), tables, columns=("year",))
    per_student = rows.groupBy("program_id", "course_id", "year", "student_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("program_id", "course_id", "year").agg(
        F.count(F.lit(1)).alias("students"), F.sum("n").alias("enrollments"))


def top_students_by_program(spark, source, k=10, min_graded=12) -> DataFrame:
    """Top ``k`` students of each program by GPA, with competition ranking.

    A student's rank is one more than the number of students with a higher GPA.
    So the ranking needs only each program's distinct GPAs with their counts,
    however many students a program has or share one GPA.
    """
    tables = tables_of(spark, source)
    rows = with_grades(current(tables, students=program_students(tables)), tables)
    per = (rows.filter(is_graded(F.col("grade_id")))
           .groupBy("program_id", "student_id").agg(
               F.avg("quality_point").alias("gpa"), F.count(F.lit(1)).alias("graded"))
           .filter(F.col("graded") >= min_graded))
    higher = (Window.partitionBy("program_id").orderBy(F.col("gpa").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (per.groupBy("program_id", "gpa").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("rank", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int"))
             .filter(F.col("rank") <= k).drop("n"))
    return per.join(ranks, ["program_id", "gpa"]).select("program_id", "student_id", "gpa", "graded", "rank")


def course_conflict_pairs(spark, source, min_students=25) -> DataFrame:
    """Course pairs most often taken together in one semester.

    Pairs are formed within one student's semester, a group bounded by the
    courses one student takes at once; the self-join is on
    (student, semester) and runs on the student partitioning.
    """
    tables = tables_of(spark, source)
    rows = with_terms(current(tables), tables, columns=("year", "semester"))
    taken = rows.select("student_id", "year", "semester", "course_id").distinct()
    a = taken.withColumnRenamed("course_id", "course_a")
    b = taken.withColumnRenamed("course_id", "course_b")
    pairs = a.join(b, ["student_id", "year", "semester"]).filter(F.col("course_a") < F.col("course_b"))
    per_semester = pairs.groupBy("course_a", "course_b", "year", "semester").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_semester.groupBy("course_a", "course_b").agg(
        F.sum("n").alias("students"), F.count(F.lit(1)).alias("semesters"))
    return out.filter(F.col("students") >= min_students)


def current_term_roster(spark, source, year=2026, semester="Fall") -> DataFrame:
    """Rosters of the semester in progress: each offering's students."""
    tables = tables_of(spark, source)
    terms = tables.small("terms").filter((F.col("year") == year) & (F.col("semester") == semester))
    offerings = tables.offerings.join(terms.select("term_id"), "term_id")
    students = tables.students.select("student_id", "first_name", "last_name")
    rows = current(tables, students=students, offerings=offerings, prefilter="offerings")
    rows = with_grades(rows, tables, how="left")
    rows = rows.join(tables.courses.select("course_id", "course_number", "course_title"), "course_id")
    return rows.select("offering_id", "term_id", "section", "course_number", "course_title",
                       "student_id", "first_name", "last_name", "grade", "credits")
