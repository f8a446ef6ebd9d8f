"""Next semester: who has not planned it yet, and a timetable without clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus.plans.common import current
from campus.plans.progress import cumulative_standing
from campus.session import stored_step
from campus.sources.tables import tables_of


def next_regular_semester(year: int, semester: str) -> tuple[int, str]:
    """The first Spring or Fall after a semester."""
    return (year + 1, "Spring") if semester == "Fall" else (year, "Fall")


def plans_for(tables, year: int, semester: str) -> DataFrame:
    """Enrollment plans for a semester that were not withdrawn."""
    return tables["planned_enrollments"].filter(
        (F.col("year") == year) & (F.col("semester") == semester) & F.col("cancelled_at").isNull())


def advisor_caseload(spark, source, year=2026, semester="Fall") -> DataFrame:
    """Per program and class band, the students enrolled in a semester, and
    those of them without a plan for the next regular one."""
    tables = tables_of(spark, source)
    terms = tables.small("terms").filter((F.col("year") == year) & (F.col("semester") == semester))
    offerings = tables.offerings.join(terms.select("term_id"), "term_id").select("offering_id")
    enrolled = current(tables, offerings=offerings).select("student_id").distinct()
    planned = (plans_for(tables, *next_regular_semester(year, semester)).select("student_id").distinct()
               .withColumn("planned", F.lit(True)))
    standing = cumulative_standing(spark, tables).select("student_id", "classification")
    return (enrolled.join(tables.students.select("student_id", "program_id"), "student_id")
            .join(standing, "student_id").join(planned, "student_id", "left")
            .groupBy("program_id", "classification")
            .agg(F.count(F.lit(1)).alias("enrolled"), F.count_if(F.col("planned").isNull()).alias("unplanned")))


def conflict_free_timetable(spark, source, year=2027, semester="Spring") -> DataFrame:
    """Timetable slots for the planned courses so that no student's clash.

    Courses wanted together by a student are neighbours. In each round, every
    course without a slot that comes before all its open neighbours takes the
    lowest slot that no neighbour has. So each course has a neighbour in every
    lower slot, and could not move down alone. Courses come in random order by
    hash, which keeps the chains of courses that wait for each other short.
    """
    wanted = (plans_for(tables_of(spark, source), year, semester).filter(F.col("course_id").isNotNull())
              .select("student_id", "course_id").distinct())
    courses = wanted.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    # A student's pairs are bounded by the courses they plan for one semester.
    pairs = stored_step(wanted.join(wanted.withColumnRenamed("course_id", "other"), "student_id")
                        .filter(F.col("course_id") != F.col("other")).select("course_id", "other").distinct(), "clashes")
    placed = stored_step(courses.withColumns({"turn": F.struct(F.xxhash64("course_id"), "course_id"),
                                              "slot": F.lit(None).cast("int")}), "timetable")
    while placed.filter(F.col("slot").isNull()).limit(1).count():
        others = placed.select(F.col("course_id").alias("other"), F.col("turn").alias("other_turn"),
                               F.col("slot").alias("other_slot"))
        around = (pairs.join(placed.filter(F.col("slot").isNull()).select("course_id", "turn"), "course_id")
                  .join(others, "other").groupBy("course_id")
                  .agg(F.bool_or(F.col("other_slot").isNull() & (F.col("other_turn") > F.col("turn"))).alias("waits"),
                       F.collect_set("other_slot").alias("taken")))
        free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("taken") + 1), F.col("taken")))
        placed = stored_step(
            placed.join(around, "course_id", "left")
            .withColumn("slot", F.when(F.col("slot").isNotNull(), F.col("slot"))
                        .when(F.col("taken").isNull(), F.lit(1)).when(~F.col("waits"), free))
            .drop("waits", "taken"), "timetable")
    return placed.select("course_id", "slot", "students")
