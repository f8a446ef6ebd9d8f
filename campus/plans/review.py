"""Findings for a person to review: unusual grading, and records of one student under several ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from campus.functions.grades import PASS_POINTS, is_graded
from campus.functions.names import normalised_name
from campus.operators.graph import connected_components
from campus.plans.common import current, with_grades
from campus.session import stored_step
from campus.sources.tables import tables_of


def chance_of_failures(graded: int, failed: int, all_graded: int, all_failed: int) -> float:
    """Twice the smaller chance that a section gets at most, or at least, ``failed`` failures.

    The course's failures fall on its graded enrollments at random. The chances of
    all possible numbers follow from the ratio between neighbours.
    """
    low, high = max(0, graded + all_failed - all_graded), min(graded, all_failed)
    j = np.arange(low, high, dtype=np.float64)
    ratios = (all_failed - j) * (graded - j) / ((j + 1) * (all_graded - all_failed - graded + j + 1))
    logs = np.append(0.0, np.cumsum(np.log(ratios)))
    weights = np.exp(logs - logs.max())
    at = failed - low
    return float(min(1.0, 2 * min(weights[:at + 1].sum(), weights[at:].sum()) / weights.sum()))


@F.pandas_udf(DoubleType())
def failure_p_value(graded: pd.Series, failed: pd.Series, all_graded: pd.Series, all_failed: pd.Series) -> pd.Series:
    return pd.Series(list(map(chance_of_failures, graded, failed, all_graded, all_failed)), dtype="float64")


def unusual_section_grading(spark, source, rate=0.05) -> DataFrame:
    """Sections that failed far more or fewer students than chance explains.

    Compares each section with the other sections of its course. Flags are set so
    that, on average, at most the share ``rate`` of them is due to chance.
    """
    tables = tables_of(spark, source)
    rows = with_grades(current(tables), tables).filter(is_graded(F.col("grade_id")))
    sections = rows.groupBy("offering_id", "course_id").agg(
        F.count(F.lit(1)).alias("graded"), F.count_if(F.col("quality_point") < PASS_POINTS).alias("failed"))
    course = Window.partitionBy("course_id")
    compared = sections.select("*", F.count(F.lit(1)).over(course).alias("sections"),
                               F.sum("graded").over(course).alias("all_graded"),
                               F.sum("failed").over(course).alias("all_failed")).filter("sections > 1")
    tested = stored_step(compared.withColumn(
        "p_value", failure_p_value("graded", "failed", "all_graded", "all_failed")), "section-grading")
    # The limit falls from ``rate`` until as many sections lie below it as it allows for.
    sections, below = tested.count(), None
    found = sections
    while found != below:
        below = found
        found = tested.filter(F.col("p_value") <= rate * below / max(1, sections)).count()
    return tested.select("offering_id", "course_id", "graded", "failed", "p_value",
                         (F.col("p_value") <= F.lit(rate * below / max(1, sections))).alias("flagged"))


def without_one_character(text):
    """``text`` and every text that results from leaving out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                          lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def student_identities(students: DataFrame, id_edits: int = 1, name_edits: int = 2) -> DataFrame:
    """One id for all records of a person, despite misspelt names and campus ids.

    ``students`` has student_id, first_name, last_name and campus_id. Two records match
    if their campus ids are at most one edit apart and their full names at most
    ``name_edits``; matches are followed from record to record. Ids that are one edit
    apart agree after leaving out a character, so only such records are compared.
    Records without a campus id or a name match none. Returns student_id, person_id
    (the smallest student_id of the person) and records (their number).
    """
    if id_edits not in (0, 1):
        raise ValueError("campus ids can be compared with at most one edit")
    name = F.concat_ws(" ", normalised_name("first_name"), normalised_name("last_name"))
    known = students.filter("campus_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL").select(
        "student_id", normalised_name("campus_id").alias("campus"), name.alias("name"))
    # Records that agree in both need no comparison.
    same = Window.partitionBy("campus", "name")
    known = stored_step(known.withColumn("first", F.min("student_id").over(same)), "student-names")
    keys = known.filter("student_id = first").select(
        "first", "campus", "name", F.explode(without_one_character(F.col("campus")) if id_edits else F.array("campus")).alias("key"))
    other = keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("first", "campus", "name")))
    links = (keys.join(other, "key").filter(F.col("first") < F.col("other_first"))
             .filter((F.levenshtein("campus", "other_campus") <= id_edits) & (F.levenshtein("name", "other_name") <= name_edits))
             .select(F.col("first").alias("src"), F.col("other_first").alias("dst")).distinct())
    persons = connected_components(known.select(F.col("first").alias("id")).distinct(), links)
    found = known.join(persons, F.col("first") == F.col("id")).select("student_id", "component")
    out = (students.select("student_id").join(found, "student_id", "left")
           .select("student_id", F.coalesce("component", "student_id").alias("person_id")))
    return out.join(out.groupBy("person_id").agg(F.count(F.lit(1)).alias("records")), "person_id").select(
        "student_id", "person_id", "records")
