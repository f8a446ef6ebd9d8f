"""The registrar's ten standing reports, computed as the original report
queries compute them.

Several of these reports compute something other than what their title
suggests (a class band of summed quality points rather than of credits,
GPA per term rather than per semester, a "next" term in id order). They are
kept as they are so figures match the existing reports; the reports in
:mod:`campus.plans.progress` compute the intended measures.

Each function takes ``(spark, source, **parameters)``, where ``source``
is a folder of Parquet tables or a :class:`~campus.sources.tables.Tables`
bundle, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus.functions.bands import classify, gpa_band_counts_closed
from campus.functions.grades import (GRADUATION_CREDITS, IN_PROGRESS_GRADE_ID,
                                     PASS_POINTS, PASSING_GRADES, PROBATION_THRESHOLD)
from campus.functions.names import name_in
from campus.plans.common import (current, department_offerings, department_students,
                                 program_students, with_course_subject, with_grades,
                                 with_programs, with_students, with_terms)
from campus.sources.tables import tables_of

DEFAULT_DEPARTMENTS = ["Mathematics & Computing Sciences"]
DEFAULT_PROGRAMS = ["Computer Science", "Data Science", "Applied Mathematics"]
DEFAULT_PROBATION_DEPARTMENTS = ["Humanities & Social Sciences", "Mathematics & Computing Sciences"]

TRANSCRIPT_COLUMNS = (
    "student_id", "first_name", "middle_name", "last_name", "semester", "year", "program",
    "subject", "course_number", "student_level", "course_title", "grade", "quality_point",
    "start_date", "end_date", "instructor_first_name", "instructor_last_name", "credits",
)


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def transcript_rows(tables, student_ids=None) -> DataFrame:
    """Transcript rows (unsorted) of the chosen students, or of everyone.

    Every enrollment is joined to its grade, student, level, program,
    offering, term, course, subject and instructor; a row missing any of
    them drops. In-progress rows stay.
    """
    raw = tables.whole_log()
    if student_ids is not None:
        raw = raw.filter(F.col("student_id").isin(*[int(s) for s in student_ids]))
    rows = current(tables, raw=raw)
    rows = with_grades(rows, tables)
    rows = with_students(rows, tables, ("first_name", "middle_name", "last_name",
                                        "program_id", "student_level_id"))
    rows = rows.join(tables.small("student_levels"), "student_level_id")
    rows = with_programs(rows, tables)
    rows = with_terms(rows, tables)
    rows = with_course_subject(rows, tables, course_columns=("course_number", "course_title"),
                               subject_columns=("subject",))
    employees = tables.employees.select(
        "employee_id", F.col("first_name").alias("instructor_first_name"),
        F.col("last_name").alias("instructor_last_name"))
    rows = rows.join(employees, "employee_id")
    return rows.select(*TRANSCRIPT_COLUMNS).distinct()


def transcript(spark, source, student_ids=tuple(range(100000000000, 100000000020))) -> DataFrame:
    """Registrar transcript of the chosen students, ordered by term dates."""
    tables = tables_of(spark, source)
    return transcript_rows(tables, student_ids).orderBy("start_date", "end_date")


def _graded_subset(tables, programs, *, in_progress: bool, offerings=None):
    """Current enrollments with a known grade of students in ``programs``,
    optionally only in the given ``offerings``; restricted before the
    versions are compared."""
    rows = current(tables, students=program_students(tables, programs), offerings=offerings,
                   prefilter=True)
    rows = with_grades(rows, tables)
    if not in_progress:
        rows = rows.filter(F.col("grade_id") != IN_PROGRESS_GRADE_ID)
    return rows


def classification_count(spark, source, programs=("Computer Science",),
                         classes=("Senior",)) -> DataFrame:
    """Students of the programs whose summed quality points fall in the classes.

    One row holding the count, or no row when it is zero.
    """
    tables = tables_of(spark, source)
    rows = with_grades(current(tables, students=program_students(tables, programs), prefilter=True), tables)
    per_student = rows.groupBy("student_id", "program_id").agg(
        F.sum("quality_point").alias("points"))
    labelled = classify(per_student, "points", tables.small("class_bands"))
    counted = (labelled.filter(name_in(F.col("classification"), classes))
               .agg(F.count(F.lit(1)).alias("classification")))
    return counted.filter(F.col("classification") > 0)


def passing_students_by_term(spark, source,
                             programs=("Computer Science", "Data Science")) -> DataFrame:
    """Per term dates, distinct students with a grade of C or better, and the
    class band of the whole group's summed quality points."""
    tables = tables_of(spark, source)
    rows = _graded_subset(tables, programs, in_progress=True)
    rows = with_terms(rows.filter(F.col("grade").isin(*PASSING_GRADES)), tables)
    keys = ["semester", "year", "start_date", "end_date"]
    per_term = rows.groupBy(*keys).agg(
        F.sum("quality_point").alias("points"),
        F.count_distinct("student_id").alias("number_of_students"))
    out = classify(per_term, "points", tables.small("class_bands"))
    return (out.select(*keys, "classification", "number_of_students")
               .orderBy("start_date", "end_date"))


def course_pass_fail(spark, source, departments=tuple(DEFAULT_DEPARTMENTS),
                     programs=tuple(DEFAULT_PROGRAMS)) -> DataFrame:
    """Per course and term dates, pass/fail counts and percentages.

    Graded rows of students in ``programs``, in courses of ``departments``;
    sections of one course in one term are pooled.
    """
    tables = tables_of(spark, source)
    offerings = department_offerings(tables, departments, course_columns=("course_title",),
                                     subject_columns=("subject_name",))
    rows = _graded_subset(tables, programs, in_progress=False, offerings=offerings)
    rows = with_terms(rows, tables)
    passed = F.col("quality_point") >= PASS_POINTS
    failed = F.col("quality_point") < PASS_POINTS
    grouped = rows.groupBy("course_id", "course_title", "subject_name", "year", "semester",
                           "start_date", "end_date").agg(
        F.count_if(passed).alias("pass"),
        F.count_if(failed).alias("fail"),
        F.count(F.lit(1)).alias("_rows"))
    out = grouped.select(
        "course_title", "subject_name", "year", "semester", "start_date", "end_date",
        "pass", "fail",
        F.try_divide(F.col("pass") * 100.0, F.col("_rows")).cast("double").alias("pass_percent"),
        F.try_divide(F.col("fail") * 100.0, F.col("_rows")).cast("double").alias("fail_percent"))
    return out.distinct().orderBy("start_date", "end_date")


def low_enrollment_courses(spark, source, departments=tuple(DEFAULT_DEPARTMENTS),
                           programs=tuple(DEFAULT_PROGRAMS), minimum=10) -> DataFrame:
    """Course terms with fewer than ``minimum`` enrollments of the programs'
    students; a course term with none of them does not appear."""
    tables = tables_of(spark, source)
    offerings = department_offerings(tables, departments, course_columns=("course_title",))
    rows = _graded_subset(tables, programs, in_progress=True, offerings=offerings)
    rows = with_terms(rows, tables)
    grouped = rows.groupBy("course_id", "course_title", "year", "semester",
                           "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("student_count"))
    return (grouped.filter(F.col("student_count") < minimum)
            .select("course_title", "student_count", "year", "semester",
                    "start_date", "end_date")
            .distinct().orderBy("start_date", "end_date"))


def gpa_distribution(spark, source, semester="Spring", year=2021,
                     programs=("Computer Science", "Data Science")) -> DataFrame:
    """For one semester, student-terms in each of eight closed GPA bands."""
    tables = tables_of(spark, source)
    terms = (tables.small("terms").filter((F.col("semester") == semester) & (F.col("year") == year))
             .select("term_id", "year", "semester"))
    offerings = department_offerings(tables, None, terms=terms)
    rows = _graded_subset(tables, programs, in_progress=True, offerings=offerings)
    rows = rows.join(terms, "term_id")
    per_term = rows.groupBy("student_id", "term_id", "year", "semester").agg(
        F.avg("quality_point").alias("gpa"))
    return per_term.groupBy("year", "semester").agg(*gpa_band_counts_closed(F.col("gpa")))


def _term_gpa_below(tables, departments):
    students = department_students(tables, departments, ("first_name", "middle_name", "last_name"))
    rows = with_grades(current(tables, students=students, prefilter=True), tables)
    rows = with_terms(rows.filter(F.col("grade_id") != IN_PROGRESS_GRADE_ID), tables)
    return rows.groupBy("student_id", "term_id", "first_name", "middle_name", "last_name",
                        "year", "semester", "start_date", "end_date").agg(
        F.avg("quality_point").alias("gpa"))


def probation_students(spark, source, departments=tuple(DEFAULT_PROBATION_DEPARTMENTS),
                       threshold=PROBATION_THRESHOLD) -> DataFrame:
    """Student-terms with a term GPA in [0, threshold)."""
    tables = tables_of(spark, source)
    per_term = _term_gpa_below(tables, departments)
    return (per_term.filter((F.col("gpa") >= 0) & (F.col("gpa") < threshold))
            .select("term_id", "student_id", "gpa", "year", "semester",
                    "first_name", "last_name"))


def probation_exits(spark, source, departments=tuple(DEFAULT_PROBATION_DEPARTMENTS),
                    threshold=PROBATION_THRESHOLD) -> DataFrame:
    """A term below the threshold whose next term in term-id order is at or
    above it. The window is per student, on the student partitioning."""
    tables = tables_of(spark, source)
    per_term = _term_gpa_below(tables, departments)
    w = Window.partitionBy("student_id").orderBy("term_id")
    nxt = {c: F.lead(c).over(w) for c in ("gpa", "year", "semester", "start_date", "end_date")}
    paired = per_term.select(
        "first_name", "middle_name", "last_name", "gpa",
        F.col("year").alias("probation_year"), F.col("semester").alias("probation_semester"),
        nxt["year"].alias("exit_year"), nxt["semester"].alias("exit_semester"),
        nxt["gpa"].alias("exit_gpa"), nxt["start_date"].alias("_exit_start"),
        nxt["end_date"].alias("_exit_end"))
    return (paired.filter((F.col("gpa") < threshold) & (F.col("exit_gpa") >= threshold))
            .orderBy("last_name", "first_name", "_exit_start", "_exit_end")
            .select("first_name", "middle_name", "last_name", "probation_year",
                    "probation_semester", "exit_year", "exit_semester", "exit_gpa"))


def program_scorecard(spark, source, excluded_programs=("Psychological Science",),
                      graduation_credits=GRADUATION_CREDITS) -> DataFrame:
    """Per program and semester: headcount, mean peak running GPA, probation
    count and students at or past the graduation credits.

    Running GPA and credits are taken over each student's graded rows in
    (start_date, offering_id) order; each student-semester keeps the maximum
    of each. Excluded programs are dropped before the window, which is per
    student and so unaffected.
    """
    tables = tables_of(spark, source)
    students = program_students(tables, exclude=excluded_programs, program_columns=("program",))
    rows = with_grades(current(tables, students=students), tables)
    rows = with_terms(rows.filter(F.col("grade_id") != IN_PROGRESS_GRADE_ID), tables)
    w = (Window.partitionBy("student_id").orderBy(F.col("start_date").asc_nulls_first(), "offering_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = rows.select("program", "student_id", "year", "semester",
                          F.avg("quality_point").over(w).alias("running_gpa"),
                          F.sum("credits").over(w).alias("running_credits"))
    per_semester = running.groupBy("program", "student_id", "year", "semester").agg(
        F.max("running_gpa").alias("gpa"), F.max("running_credits").alias("credits"))
    out = per_semester.groupBy("program", "semester", "year").agg(
        F.count(F.lit(1)).alias("student_count"),
        F.avg("gpa").alias("program_gpa"),
        F.count_if(F.col("gpa") < PROBATION_THRESHOLD).alias("probation"),
        F.count_if(F.col("credits") >= graduation_credits).alias("graduates"))
    return (out.select("program", "student_count", "program_gpa", "probation", "graduates",
                       "semester", "year")
               .orderBy("semester", "year"))


def repeated_courses(spark, source, current_end_date="2026-12-18") -> DataFrame:
    """Student and course-title pairs taken more than once, with separate
    minimum and maximum semester, end date and grade text."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables)
    rows = with_students(rows, tables, ("first_name", "last_name"))
    rows = with_terms(rows, tables, columns=("semester", "end_date"))
    rows = rows.join(tables.courses.select("course_id", "course_title"), "course_id")
    posted = F.when(F.col("grade_id") != IN_PROGRESS_GRADE_ID, F.col("grade"))
    grouped = rows.groupBy("student_id", "first_name", "last_name", "course_title").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("semester").alias("initial_semester"),
        F.min("end_date").alias("initial_end_date"),
        F.max(posted).alias("initial_grade"),
        F.max("semester").alias("final_semester"),
        F.max("end_date").alias("final_end_date"),
        F.min(posted).alias("_final_grade"))
    final_grade = (F.when(F.col("final_end_date") == F.lit(_date(current_end_date)), F.lit("In Progress"))
                   .otherwise(F.col("_final_grade")))
    return (grouped.filter(F.col("_n") > 1)
            .select("student_id", "first_name", "last_name", "initial_semester",
                    "initial_end_date", "initial_grade", "final_semester", "final_end_date",
                    final_grade.alias("final_grade"), "course_title")
            .orderBy("first_name", "course_title"))
