"""Joins shared by the report plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus.functions.names import name_in
from campus.operators.ingest import current_enrollments
from campus.sources.tables import Tables

GRADE_COLUMNS = ("grade", "quality_point")
TERM_COLUMNS = ("semester", "year", "term_type", "start_date", "end_date")


def with_grades(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Attach grade text and quality points (broadcast, 9 rows)."""
    return df.join(tables.small("grades").select("grade_id", *GRADE_COLUMNS), "grade_id", how)


def with_terms(df: DataFrame, tables: Tables, how: str = "inner",
               columns=TERM_COLUMNS) -> DataFrame:
    return df.join(tables.small("terms").select("term_id", *columns), "term_id", how)


def with_students(df: DataFrame, tables: Tables, columns=("program_id",),
                  how: str = "inner") -> DataFrame:
    """Attach student columns; joins on ``student_id``, the key the
    current enrollments are already partitioned by."""
    return df.join(tables.students.select("student_id", *columns), "student_id", how)


def with_programs(df: DataFrame, tables: Tables, programs=None,
                  columns=("program",)) -> DataFrame:
    """Inner join to programs, keeping those whose name matches ``programs``."""
    p = tables.small("programs")
    p = p.filter(name_in(F.col("program"), programs))
    cols = ["program_id", *[c for c in columns if c != "program_id"]]
    return df.join(p.select(*cols), "program_id")


def with_course_subject(df: DataFrame, tables: Tables, course_columns=("course_title",),
                        subject_columns=()) -> DataFrame:
    """Course and its subject (inner joins; a course without subject drops)."""
    subj = tables.small("subjects").select("subject_id", *subject_columns)
    courses = tables.courses.select("course_id", "subject_id", *course_columns)
    return df.join(courses, "course_id").join(subj, "subject_id")


def with_course_department(df: DataFrame, tables: Tables, departments=None,
                           course_columns=("course_title",),
                           subject_columns=(), department_columns=()) -> DataFrame:
    """Course, its subject and the subject's department (all inner joins).

    ``departments`` filters on the department description, matched
    ignoring case and trailing blanks.
    """
    dept = tables.small("departments").filter(name_in(F.col("department_description"), departments))
    subj = (tables.small("subjects").select("subject_id", "department_id", *subject_columns)
            .join(dept.select("department_id", *department_columns), "department_id"))
    courses = tables.courses.select("course_id", "subject_id", *course_columns)
    return df.join(courses, "course_id").join(subj, "subject_id")


def student_department_filter(df: DataFrame, tables: Tables, departments) -> DataFrame:
    """Keep students whose program's department matches ``departments``."""
    dept = tables.small("departments").filter(name_in(F.col("department_description"), departments))
    progs = tables.small("programs").select("program_id", "department_id").join(
        dept.select("department_id"), "department_id")
    return df.join(progs.select("program_id"), "program_id")


def current(tables: Tables, **kw) -> DataFrame:
    """Current enrollments with their offering columns."""
    kw.setdefault("with_offering", True)
    return current_enrollments(tables, **kw)


def program_students(tables: Tables, programs=None, columns=(), exclude=None,
                     program_columns=()) -> DataFrame:
    """Students of the matching programs (``exclude`` drops matches instead),
    with ``program_id`` and the requested student and program columns."""
    p = tables.small("programs")
    if programs is not None:
        p = p.filter(name_in(F.col("program"), programs))
    if exclude is not None:
        p = p.filter(~name_in(F.col("program"), exclude))
    s = tables.students.select("student_id", "program_id", *columns)
    return s.join(p.select("program_id", *program_columns), "program_id")


def department_students(tables: Tables, departments, columns=()) -> DataFrame:
    """Students whose program belongs to a matching department."""
    dept = tables.small("departments").filter(name_in(F.col("department_description"), departments))
    progs = tables.small("programs").select("program_id", "department_id").join(
        dept.select("department_id"), "department_id")
    return (tables.students.select("student_id", "program_id", *columns)
            .join(progs.select("program_id"), "program_id"))


def department_offerings(tables: Tables, departments=None, course_columns=(),
                         subject_columns=(), terms: DataFrame | None = None) -> DataFrame:
    """Offerings of courses whose subject belongs to a matching department
    (``None``: any department, but the subject must have one)."""
    off = tables.offerings
    if terms is not None:
        off = off.join(terms.select("term_id"), "term_id")
    courses = with_course_department(
        tables.courses.select("course_id"), tables, departments,
        course_columns=course_columns, subject_columns=subject_columns)
    return off.join(courses.drop("subject_id", "department_id"), "course_id")
