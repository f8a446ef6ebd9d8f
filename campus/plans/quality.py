"""Data-quality checks on the registrar's tables and record log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus.functions.bands import band_overlaps
from campus.functions.grades import is_graded
from campus.functions.names import name_in, normalised_name
from campus.sources.tables import tables_of

# Each foreign key checked by the orphan report: referring table and
# column, and the table whose id column (of the same name) it points at.
FOREIGN_KEYS = (
    ("enrollments", "student_id", "students"),
    ("enrollments", "offering_id", "offerings"),
    ("enrollments", "grade_id", "grades"),
    ("offerings", "course_id", "courses"),
    ("offerings", "term_id", "terms"),
    ("offerings", "employee_id", "employees"),
    ("courses", "subject_id", "subjects"),
    ("students", "program_id", "programs"),
    ("students", "student_level_id", "student_levels"),
    ("subjects", "department_id", "departments"),
    ("programs", "department_id", "departments"),
)


def orphan_enrollments(spark, source) -> DataFrame:
    """Per foreign key: rows whose value matches nothing, and null values.

    Each referring table is scanned once: it is left-joined to the key sets
    of all its targets (ids are unique there, so rows never multiply) and
    counted in a single aggregate; the eleven rows are then unpivoted.
    """
    tables = tables_of(spark, source)
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in FOREIGN_KEYS:
        by_table.setdefault(table, []).append((column, target))
    parts = []
    for table, refs in by_table.items():
        df = (tables.whole_log() if table == "enrollments" else tables[table]).select(*[c for c, _ in refs])
        aggs = []
        for i, (column, target) in enumerate(refs):
            flag = f"_hit{i}"
            keys = tables[target].select(F.col(column), F.lit(True).alias(flag))
            df = df.join(keys, column, "left")
            aggs += [F.count_if(F.col(column).isNotNull() & F.col(flag).isNull()).alias(f"d{i}"),
                     F.count_if(F.col(column).isNull()).alias(f"n{i}")]
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{table}.{c}', d{i}, n{i}" for i, (c, _) in enumerate(refs))
        parts.append(counts.selectExpr(f"stack({len(refs)}, {stack}) AS (relation, dangling, nulls)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def term_calendar_check(spark, source) -> DataFrame:
    """Terms lacking dates, ending before they start, or lying outside their
    semester's full term (first failing issue only)."""
    tables = tables_of(spark, source)
    terms = tables.terms
    full = (terms.filter(F.col("term_type").contains("Full Term")
                         & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .select("year", "semester", F.col("start_date").alias("f_start"),
                    F.col("end_date").alias("f_end")))
    outside = (terms.filter(~F.col("term_type").contains("Full Term")
                            & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
               .join(F.broadcast(full), ["year", "semester"])
               .filter((F.col("start_date") < F.col("f_start")) | (F.col("end_date") > F.col("f_end")))
               .select("term_id").distinct().withColumn("_outside", F.lit(True)))
    checked = terms.join(outside, "term_id", "left")
    issue = (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_dates"))
              .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
              .when(F.col("_outside"), F.lit("outside_full_term")))
    return (checked.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("term_id", "semester", "year", "term_type", "issue"))


def band_overlap_check(spark, source) -> DataFrame:
    """Overlapping pairs of class bands, and bands with an empty range."""
    return band_overlaps(tables_of(spark, source).class_bands)


def duplicate_student_names(spark, source) -> DataFrame:
    """Normalised (first, last) names held by two or more students.

    Names are folded with NFKC and full case folding, trimmed, and inner
    white space collapsed, so spelling variants of one name group together.
    """
    tables = tables_of(spark, source)
    s = (tables.students.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
         .select("student_id", normalised_name("first_name").alias("first_name_norm"),
                 normalised_name("last_name").alias("last_name_norm")))
    out = s.groupBy("first_name_norm", "last_name_norm").agg(
        F.count(F.lit(1)).alias("students"), F.min("student_id").alias("min_student_id"))
    return out.filter(F.col("students") >= 2)


def program_lookup(spark, source, names=(" computer science", "DATA SCIENCE  ", "political science")) -> DataFrame:
    """Programs matching names typed by a user, ignoring case and trailing
    white space (leading blanks count)."""
    tables = tables_of(spark, source)
    progs = tables.programs.filter(name_in(F.col("program"), names))
    return (progs.join(tables.departments.select("department_id", "department_description"),
                       "department_id", "left")
            .select("program_id", "program", "department_id", "department_description"))


def grade_change_audit(spark, source) -> DataFrame:
    """(student, offering) pairs whose posted grade changed between record
    versions, with the first and last posted grade and when each came."""
    tables = tables_of(spark, source)
    posted = tables.whole_log().filter(is_graded(F.col("grade_id"))).select(
        "student_id", "offering_id", "grade_id", "recorded_at")
    out = posted.groupBy("student_id", "offering_id").agg(
        F.count_distinct("grade_id").alias("_grades"),
        F.min_by("grade_id", F.struct(F.col("recorded_at"), -F.col("grade_id"))).alias("first_grade_id"),
        F.max_by("grade_id", F.struct(F.col("recorded_at"), F.col("grade_id"))).alias("last_grade_id"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"))
    return (out.filter(F.col("_grades") >= 2)
            .select("student_id", "offering_id", "first_grade_id", "last_grade_id",
                    (F.col("_grades") - 1).alias("changes"), "first_recorded_at", "last_recorded_at"))


def grade_posting_latency(spark, source) -> DataFrame:
    """Per term: how many days after the term's end final grades were first
    posted (lower median, maximum, and count above 14 days)."""
    tables = tables_of(spark, source)
    first = (tables.whole_log().filter(is_graded(F.col("grade_id")))
             .groupBy("student_id", "offering_id").agg(F.min("recorded_at").alias("posted_at")))
    terms = tables.small("terms").filter(F.col("end_date").isNotNull()).select("term_id", "end_date")
    rows = (first.join(tables.offerings.select("offering_id", "term_id"), "offering_id")
            .join(terms, "term_id")
            .withColumn("days", F.date_diff(F.to_date("posted_at"), F.col("end_date"))))
    return rows.groupBy("term_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
        F.count_if(F.col("days") > 14).alias("over_14"))



def room_directory(spark, source) -> DataFrame:
    """Each room with its building: rooms joined to the (small) buildings
    table on building_id; a room whose building is unknown keeps a null
    building. Reads ``rooms`` (room_id, building_id, room) and
    ``buildings`` (building_id, building)."""
    tables = tables_of(spark, source)
    buildings = tables.small("buildings").select("building_id", "building")
    return (tables["rooms"].join(buildings, "building_id", "left")
            .select("room_id", "room", "building_id", "building"))
