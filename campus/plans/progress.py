"""Student progress reports on the per student-semester rollup.

These compute what the registrar's standing reports set out to measure:
class bands by credits earned (not by points), GPA per semester (not per
term), chronological order of semesters (not term-id order), cumulative
GPA for probation, and one graduation per student.

Every plan reads the current enrollments, rolls them up per student and
semester on the student partitioning, and then aggregates the small
rollup.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus.functions.bands import classify, gpa_band_counts_half_open
from campus.functions.grades import (GRADUATION_CREDITS, IN_PROGRESS_GRADE_ID,
                                     PROBATION_THRESHOLD, is_earning, is_graded)
from campus.functions.terms import semester_index, semester_of_index, semester_rank
from campus.operators.rollup import ROLLUP_COLUMNS, ROLLUP_SCHEMA, semester_rollup, with_neighbours
from campus.operators.store import VersionedTable
from campus.plans.common import (current, department_offerings, department_students,
                                 program_students, with_grades, with_terms)
from campus.plans.reports import DEFAULT_DEPARTMENTS, DEFAULT_PROBATION_DEPARTMENTS
from campus.session import ensure_checkpoint_dir
from campus.sources.tables import tables_of

TWO_PROGRAMS = ("Computer Science", "Data Science")


def semester_rows(tables, students=None, grades_how="left", offerings=None,
                  prefilter=False) -> DataFrame:
    """Current enrollments with grade, points, year and semester.

    ``grades_how='left'`` keeps enrollments whose grade is not posted;
    ``prefilter`` restricts the raw rows to selective ``students`` or
    ``offerings`` before deduplication.
    """
    rows = current(tables, students=students, offerings=offerings, prefilter=prefilter)
    rows = with_grades(rows, tables, how=grades_how)
    return with_terms(rows, tables, columns=("semester", "year", "start_date", "end_date"))


def rollup_of(tables, students=None, keys=(), grades_how="left", prefilter=False) -> DataFrame:
    return semester_rollup(semester_rows(tables, students, grades_how, prefilter=prefilter), keys=keys)


def student_term_rollup(spark, source) -> DataFrame:
    """The per student-semester rollup table other reports read."""
    tables = tables_of(spark, source)
    return rollup_of(tables, grades_how="inner").select(*ROLLUP_COLUMNS)


def write_student_term_rollup(spark, source, path: str) -> None:
    """Write the whole rollup, in one part for each year."""
    rollup = student_term_rollup(spark, source)
    store = VersionedTable(spark, path, ROLLUP_SCHEMA)
    store.merge(rollup.withColumn("part", F.col("year").cast("string")), lambda old, new: new, [],
                also=set(store.state()["parts"]))


def refresh_student_term_rollup(spark, source, path: str, changed: DataFrame) -> None:
    """Bring the stored rollup up to date after ``changed`` records arrived.

    Only the students of these records are computed again, and only years in
    which they have or had rows are rewritten. A year whose last row a
    correction removes is removed too.
    """
    tables = tables_of(spark, source)
    affected = changed.select("student_id").distinct()
    students = tables.students.select("student_id").join(affected, "student_id", "left_semi")
    rollup = rollup_of(tables, students, grades_how="inner", prefilter="students").select(*ROLLUP_COLUMNS)
    store = VersionedTable(spark, path, ROLLUP_SCHEMA)
    before = store.read().join(affected, "student_id", "left_semi").select("year").distinct().collect()
    store.merge(rollup.withColumn("part", F.col("year").cast("string")),
                lambda old, new: old.join(affected, "student_id", "left_anti").unionByName(new), [],
                also={str(r["year"]) for r in before})


def read_student_term_rollup(spark, path: str) -> DataFrame:
    """The stored rollup that other reports read."""
    return VersionedTable(spark, path, ROLLUP_SCHEMA).read()


def student_term_rollup_table(spark, source, path: str | None = None) -> DataFrame:
    """Write the rollup and return the stored table; by default below the checkpoint folder."""
    path = path or f"{ensure_checkpoint_dir(spark)}/student-term-rollup-{uuid.uuid4().hex}"
    write_student_term_rollup(spark, source, path)
    return read_student_term_rollup(spark, path)


def classification_headcount(spark, source, programs=None) -> DataFrame:
    """Students enrolled each year by program and class band, classed by
    credits earned (A to D) in earlier years."""
    tables = tables_of(spark, source)
    students = program_students(tables, programs, program_columns=("program",))
    rows = semester_rows(tables, students)
    per_year = rows.groupBy("student_id", "program", "year").agg(
        F.coalesce(F.sum(F.when(is_earning(F.col("grade_id")), F.col("credits"))),
                   F.lit(0).cast("bigint")).alias("earned"))
    w = (Window.partitionBy("student_id").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, -1))
    per_year = per_year.withColumn("before", F.coalesce(F.sum("earned").over(w), F.lit(0).cast("bigint")))
    labelled = classify(per_year, "before", tables.small("class_bands"))
    return labelled.groupBy("year", "program", "classification").agg(
        F.count(F.lit(1)).alias("students"))


def all_passed_by_classification(spark, source, programs=TWO_PROGRAMS) -> DataFrame:
    """Per semester and class band, students who passed every posted grade
    that semester with C or better; class by credits earned before it."""
    tables = tables_of(spark, source)
    roll = rollup_of(tables, program_students(tables, programs), prefilter=True)
    roll = roll.withColumn("before", F.col("cum_earned_credits") - F.col("earned_credits"))
    passed = roll.filter((F.col("graded") > 0) & F.col("all_passed"))
    labelled = classify(passed, "before", tables.small("class_bands"))
    return labelled.groupBy("year", "semester", "classification").agg(
        F.count(F.lit(1)).alias("students"))


def under_enrolled_offerings(spark, source, departments=tuple(DEFAULT_DEPARTMENTS),
                             minimum=10) -> DataFrame:
    """Offerings of the departments' courses with fewer than ``minimum``
    students, empty offerings included.

    Each current enrollment is one (student, offering) pair, so a row count
    per offering is its distinct-student count; map-side partial counts keep
    the hot open course from landing in one task.
    """
    tables = tables_of(spark, source)
    offerings = department_offerings(tables, departments, course_columns=("course_title",))
    counts = (current(tables, offerings=offerings.select("offering_id"), prefilter=True)
              .groupBy("offering_id").agg(F.count(F.lit(1)).alias("students")))
    out = (offerings.join(counts, "offering_id", "left")
           .join(tables.small("terms").select("term_id", "year", "semester"), "term_id", "left")
           .withColumn("students", F.coalesce("students", F.lit(0).cast("bigint"))))
    return (out.filter(F.col("students") < minimum)
            .select("offering_id", "course_id", "course_title", "term_id", "year", "semester",
                    "section", "students"))


def gpa_distribution_by_semester(spark, source, programs=TWO_PROGRAMS) -> DataFrame:
    """Every semester: students counted once by their semester GPA in eight
    half-open bands."""
    tables = tables_of(spark, source)
    roll = rollup_of(tables, program_students(tables, programs), prefilter=True).filter(F.col("graded") > 0)
    gpa = F.col("points") / F.col("graded")
    return roll.groupBy("year", "semester").agg(*gpa_band_counts_half_open(gpa))


def _standing_changes(tables, departments, threshold, entering: bool) -> DataFrame:
    students = department_students(tables, departments, ("first_name", "last_name"))
    roll = rollup_of(tables, students, keys=("first_name", "last_name"), prefilter=True)
    roll = with_neighbours(roll, ("cum_gpa", "year", "semester"))
    gpa, prev = F.col("cum_gpa"), F.col("prev_cum_gpa")
    if entering:
        crossed = (gpa < threshold) & (prev.isNull() | (prev >= threshold))
    else:
        crossed = (gpa >= threshold) & (prev < threshold)
    return (roll.filter(crossed & F.col("next_year").isNotNull())
            .select("student_id", "first_name", "last_name",
                    F.col("next_year").alias("year"), F.col("next_semester").alias("semester"),
                    F.col("cum_gpa").alias("gpa")))


def probation_entries(spark, source, departments=tuple(DEFAULT_PROBATION_DEPARTMENTS),
                      threshold=PROBATION_THRESHOLD) -> DataFrame:
    """Cumulative GPA newly below the threshold, reported in the student's
    next enrolled semester."""
    return _standing_changes(tables_of(spark, source), departments, threshold, True)


def probation_recoveries(spark, source, departments=tuple(DEFAULT_PROBATION_DEPARTMENTS),
                         threshold=PROBATION_THRESHOLD) -> DataFrame:
    """Cumulative GPA back at or above the threshold, reported in the
    student's next enrolled semester."""
    return _standing_changes(tables_of(spark, source), departments, threshold, False)


def program_trend(spark, source, graduation_credits=GRADUATION_CREDITS) -> DataFrame:
    """Per program and semester: students enrolled, mean closing cumulative
    GPA, students on probation, and first-time graduates."""
    tables = tables_of(spark, source)
    students = program_students(tables, program_columns=("program",))
    roll = rollup_of(tables, students, keys=("program",))
    before = F.col("cum_earned_credits") - F.col("earned_credits")
    graduating = (F.col("cum_earned_credits") >= graduation_credits) & (before < graduation_credits)
    return roll.groupBy("program", "year", "semester").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("cum_gpa").alias("program_gpa"),
        F.count_if(F.col("cum_gpa") < PROBATION_THRESHOLD).alias("probation"),
        F.count_if(graduating).alias("graduates"))


def _attempt_order():
    return F.struct(F.col("year"), semester_rank(F.col("semester")),
                    F.col("start_date"), F.col("offering_id"))


def course_retakes(spark, source) -> DataFrame:
    """Students who took one course more than once, with first and last
    attempt, each with its own semester and grade.

    Attempts are ordered by (year, semester, start date with nulls first,
    offering id); ``min_by``/``max_by`` pick whole attempts, so the first
    attempt's semester and grade come from one row.
    """
    tables = tables_of(spark, source)
    rows = semester_rows(tables)
    rows = rows.join(tables.courses.select("course_id", "course_title"), "course_id")
    grade = F.when(F.col("grade_id") == IN_PROGRESS_GRADE_ID, F.lit("In Progress")).otherwise(F.col("grade"))
    attempt = F.struct(F.col("year"), F.col("semester"), grade.alias("grade"))
    grouped = rows.groupBy("student_id", "course_id", "course_title").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(attempt, _attempt_order()).alias("first"),
        F.max_by(attempt, _attempt_order()).alias("last"))
    return (grouped.filter(F.col("attempts") >= 2)
            .select("student_id", "course_id", "course_title", "attempts",
                    F.col("first.year").alias("first_year"),
                    F.col("first.semester").alias("first_semester"),
                    F.col("first.grade").alias("first_grade"),
                    F.col("last.year").alias("last_year"),
                    F.col("last.semester").alias("last_semester"),
                    F.col("last.grade").alias("last_grade")))


def cumulative_standing(spark, source) -> DataFrame:
    """Each student's standing now: cumulative GPA, earned credits, class
    band, probation flag and latest enrolled semester."""
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables, how="left")
    rows = rows.join(tables.small("terms").select("term_id", "year", "semester"), "term_id", "left")
    graded = is_graded(F.col("grade_id"))
    per = rows.groupBy("student_id").agg(
        F.count_if(graded).alias("graded"),
        F.avg(F.when(graded, F.col("quality_point"))).alias("gpa"),
        F.sum(F.when(is_earning(F.col("grade_id")), F.col("credits"))).alias("earned"),
        F.max(semester_index(F.col("year"), F.col("semester"))).alias("last_index"))
    last_year, last_semester = semester_of_index(F.col("last_index"))
    out = (tables.students.select("student_id").join(per, "student_id", "left")
           .select("student_id",
                   F.coalesce("graded", F.lit(0).cast("bigint")).alias("graded"), "gpa",
                   F.coalesce("earned", F.lit(0).cast("bigint")).alias("earned_credits"),
                   F.when(F.col("gpa").isNotNull(), F.col("gpa") < PROBATION_THRESHOLD).alias("on_probation"),
                   last_year.alias("last_year"), last_semester.alias("last_semester")))
    out = classify(out, "earned_credits", tables.small("class_bands"))
    return out.select("student_id", "graded", "gpa", "earned_credits", "classification",
                      "on_probation", "last_year", "last_semester")


def credit_classification(spark, source) -> DataFrame:
    """Every student's class band by credits of posted grades (F included)."""
    tables = tables_of(spark, source)
    rows = current(tables, with_offering=False)
    per = (rows.filter(is_graded(F.col("grade_id")))
           .groupBy("student_id").agg(F.sum("credits").alias("credits")))
    out = (tables.students.select("student_id").join(per, "student_id", "left")
           .withColumn("credits", F.coalesce("credits", F.lit(0).cast("bigint"))))
    return classify(out, "credits", tables.small("class_bands"))


def _graduations(roll: DataFrame, graduation_credits) -> DataFrame:
    before = F.col("cum_earned_credits") - F.col("earned_credits")
    return roll.filter((F.col("cum_earned_credits") >= graduation_credits)
                       & (before < graduation_credits))


def graduation_candidates(spark, source, graduation_credits=GRADUATION_CREDITS) -> DataFrame:
    """Students whose earned credits reached the requirement, with the
    semester they first reached it, final earned credits and GPA."""
    tables = tables_of(spark, source)
    roll = rollup_of(tables)
    totals = roll.groupBy("student_id").agg(
        F.sum("earned_credits").alias("earned_credits"),
        F.try_divide(F.sum("points"), F.sum("graded")).alias("gpa"))
    grads = _graduations(roll, graduation_credits).select("student_id", "year", "semester")
    return (grads.join(totals, "student_id")
            .select("student_id", "year", "semester", "earned_credits", "gpa"))


def time_to_degree(spark, source, graduation_credits=GRADUATION_CREDITS) -> DataFrame:
    """Per program and entry year: graduates and the enrolled semesters they
    needed (entry through graduation, both counted)."""
    tables = tables_of(spark, source)
    students = program_students(tables, program_columns=("program",))
    roll = rollup_of(tables, students, keys=("program",))
    w = Window.partitionBy("student_id").orderBy("semester_index")
    roll = (roll.withColumn("nth", F.row_number().over(w))
                .withColumn("entry_year", F.first("year").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    grads = _graduations(roll, graduation_credits)
    return grads.groupBy("program", "entry_year").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.avg("nth").alias("mean_semesters"),
        F.min("nth").cast("int").alias("min_semesters"),
        F.max("nth").cast("int").alias("max_semesters"))


def semester_retention(spark, source) -> DataFrame:
    """Per program and regular semester (Spring, Fall): share of enrolled
    students who enroll in the following regular semester."""
    tables = tables_of(spark, source)
    rows = semester_rows(tables, program_students(tables))
    regular = rows.filter(F.col("semester").isin("Spring", "Fall"))
    per = (regular.select("student_id", "program_id", "year", "semester").distinct()
           .withColumn("reg", F.col("year") * 2 + F.when(F.col("semester") == "Fall", 1).otherwise(0)))
    w = Window.partitionBy("student_id").orderBy("reg")
    per = per.withColumn("retained", F.coalesce(F.lead("reg").over(w) == F.col("reg") + 1, F.lit(False)))
    latest = per.agg(F.max("reg").alias("latest_reg"))
    per = per.join(F.broadcast(latest), F.col("reg") < F.col("latest_reg"))
    out = per.groupBy("program_id", "year", "semester").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count_if("retained").alias("retained"))
    return out.withColumn("rate", F.col("retained") / F.col("enrolled"))


def first_term_cohorts(spark, source) -> DataFrame:
    """Entry cohorts by first enrolled semester: size, mean first-semester
    GPA, and members enrolled in the same semester a year later."""
    tables = tables_of(spark, source)
    roll = rollup_of(tables)
    w = Window.partitionBy("student_id")
    roll = (roll.withColumn("first_index", F.min("semester_index").over(w))
                .withColumn("returned", F.max(F.when(F.col("semester_index") == F.col("first_index") + 3, True))
                            .over(w)))
    first = roll.filter(F.col("semester_index") == F.col("first_index"))
    return first.groupBy("year", "semester").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg(F.when(F.col("graded") > 0, F.col("points") / F.col("graded"))).alias("first_gpa"),
        F.count_if(F.coalesce("returned", F.lit(False))).alias("returned_next_year"))


def classification_transitions(spark, source) -> DataFrame:
    """Per semester, students whose class band by earned credits changed from
    before it to after it."""
    tables = tables_of(spark, source)
    roll = rollup_of(tables)
    roll = roll.withColumn("before", F.col("cum_earned_credits") - F.col("earned_credits"))
    bands = tables.small("class_bands")
    labelled = classify(roll, "before", bands, label="from_class")
    labelled = classify(labelled, "cum_earned_credits", bands, label="to_class", check=False)
    moved = labelled.filter(~F.col("from_class").eqNullSafe(F.col("to_class")))
    return moved.groupBy("year", "semester", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("students"))
