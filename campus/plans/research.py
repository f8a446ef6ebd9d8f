"""Extracts for researchers outside the registrar's office."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus.plans.common import current, with_terms
from campus.sources.tables import tables_of

SECRET_SETTING = "campus.pseudonym.secret"


def pseudonym(student_id, secret: str) -> F.Column:
    """A keyed hash of the id; without the secret it can't be traced back by trying all ids."""
    inner = F.sha2(F.concat(F.lit(f"inner:{secret}:"), student_id.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"outer:{secret}:"), inner), 256)


def deidentified_extract(spark, source, k=10, secret: str | None = None) -> DataFrame:
    """Current enrollments under pseudonyms, without students of rare profiles.

    Students with equal program, level and entry year form a group; groups of
    fewer than ``k`` students are left out. The secret comes from the argument or
    the session setting ``campus.pseudonym.secret``. Without either, a new one is
    drawn, and pseudonyms of different runs can't be linked.
    """
    tables = tables_of(spark, source)
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    students = tables.students.select("student_id", "program_id", "student_level_id")
    rows = with_terms(current(tables, students=students), tables, columns=("year", "semester"))
    profile = ["program_id", "student_level_id", "entry_year"]
    per_student = rows.groupBy("student_id", *profile[:2]).agg(F.min("year").alias("entry_year"))
    common = (per_student.groupBy(*profile).agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") >= k)
              .select(*[F.col(c).alias(f"common_{c}") for c in profile]))
    kept = per_student.join(common, [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in profile], "left_semi")
    return (rows.join(kept.select("student_id", "entry_year"), "student_id")
            .select(pseudonym(F.col("student_id"), secret).alias("person"), *profile,
                    "course_id", "year", "semester", "grade_id", "credits"))
