"""From the raw enrollment record log to the current enrollment table.

The registrar's log holds several versions of each (student, offering)
record: a registration with grade In Progress, the posted grade, and late
corrections; reloaded batches repeat rows exactly, and a few rows name an
offering, student or grade code that does not exist.

Ingest validates every row, sets bad rows aside with the first failing
reason, and keeps for each pair the version that wins under
:func:`version_order`: latest ``recorded_at``, then highest ``grade_id``,
then highest ``credits`` (null lowest in both), then smallest ``source``.

Plan shape: the version window is partitioned by the (student, offering)
pair, so Spark keeps only each pair's first version within every map task
before the shuffle (a partial group limit): reloaded copies and superseded
versions collapse where they are read, and no key can put more than its
pair's distinct versions into one task. The offering and student checks
then join the deduplicated rows (broadcast while those tables are small,
otherwise sort-merge joins whose hot keys adaptive execution splits), and
reports aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus.session import ensure_checkpoint_dir
from campus.sources.tables import Tables

ENROLLMENT_COLUMNS = ("student_id", "offering_id", "grade_id", "credits",
                      "recorded_at", "source")
OFFERING_COLUMNS = ("course_id", "term_id", "employee_id", "section")

# Quarantine reasons, in the order they are tested.
REASONS = ("unknown_offering", "unknown_student", "unknown_grade")


def version_order() -> tuple[Column, ...]:
    """Order of versions of one (student_id, offering_id): the first row wins."""
    return (
        F.col("recorded_at").desc(),
        F.col("grade_id").desc_nulls_last(),
        F.col("credits").desc_nulls_last(),
        F.col("source").asc_nulls_last(),
    )


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def flag_records(tables: Tables, raw: DataFrame | None = None,
                 students: DataFrame | None = None,
                 offerings: DataFrame | None = None) -> DataFrame:
    """Raw rows with their offering's columns and a ``reason`` (null if good).

    Offering, student and grade ids are unique in their tables, so the
    left joins never multiply rows. ``students`` and ``offerings`` may be
    restricted (and widened with extra columns) by a report that only
    needs some of them: rows of other students or offerings then count as
    unknown and drop before deduplication, and the extra columns ride along.
    """
    raw = tables.whole_log() if raw is None else raw
    offerings = tables.offerings if offerings is None else offerings
    students = tables.students.select("student_id") if students is None else students
    off_cols = [c for c in offerings.columns if c != "offering_id"]
    stu_cols = [c for c in students.columns if c != "student_id"]
    offerings = offerings.withColumn("_known_offering", F.lit(True))
    students = students.withColumn("_known_student", F.lit(True))
    grades = tables.small("grades").select("grade_id", F.lit(True).alias("_known_grade"))
    flagged = (raw.join(offerings, "offering_id", "left")
                  .join(students, "student_id", "left")
                  .join(grades, "grade_id", "left"))
    reason = (F.when(F.col("_known_offering").isNull(), F.lit(REASONS[0]))
               .when(F.col("_known_student").isNull(), F.lit(REASONS[1]))
               .when(F.col("grade_id").isNotNull() & F.col("_known_grade").isNull(),
                     F.lit(REASONS[2])))
    return flagged.select(*ENROLLMENT_COLUMNS, *off_cols, *stu_cols, reason.alias("reason"))


def quarantine(tables: Tables, raw: DataFrame | None = None) -> DataFrame:
    """Every bad raw row, repeats included, with the first reason it fails."""
    offerings = tables.offerings.select("offering_id")
    return (flag_records(tables, raw, offerings=offerings).filter(F.col("reason").isNotNull())
            .select(*ENROLLMENT_COLUMNS, "reason"))


def latest_versions(rows: DataFrame, *part: str) -> DataFrame:
    """Keep the winning version of each (student_id, offering_id).

    Exact repeats collapse with the rest of the pair's versions. The window
    is partitioned by the pair and filtered to its first row, which lets
    Spark keep only the first row per pair within each map task before the
    shuffle (a partial group limit), so copies and superseded versions
    collapse where they are read. Rows already partitioned by a column that
    follows from the pair stay where they are if it is given as ``part``.
    """
    w = Window.partitionBy(*part, "student_id", "offering_id").orderBy(*version_order())
    return (rows.withColumn("_version", F.row_number().over(w))
                .filter(F.col("_version") == 1)
                .drop("_version"))


# Largest restricted key set used as a broadcast filter before deduplication.
PREFILTER_KEY_LIMIT = 1_000_000


def _keep_keys(raw: DataFrame, restricted: DataFrame, key: str) -> DataFrame:
    keys = restricted.select(key).distinct()
    if keys.count() > PREFILTER_KEY_LIMIT:
        return raw
    return raw.join(F.broadcast(keys), key, "left_semi")


def current_enrollments(tables: Tables, as_of=None, with_offering: bool = False,
                        raw: DataFrame | None = None, students: DataFrame | None = None,
                        offerings: DataFrame | None = None, prefilter: bool | str = False) -> DataFrame:
    """The current enrollment table: validated, deduplicated, latest versions.

    Whether an offering or student exists is a property of the whole
    (student, offering) pair, and only the grade check differs between a
    pair's versions. So rows with an unknown grade code are dropped first
    (a broadcast lookup of the grade table), versions are compared per pair,
    and the winners are then joined to offerings and students, which drops
    pairs naming either unknown: the same rows as validating every version
    first, with the joins run on the smaller, deduplicated table.

    ``as_of`` rebuilds the table as it stood at that moment (only rows
    recorded at or before it count; the filter reaches the Parquet scan).
    ``with_offering`` keeps the offering's course, term, instructor and
    section, plus any extra columns of restricted ``students`` or
    ``offerings`` frames. Restricting either is exact for the same reason,
    so a report on some programs or departments keeps only their pairs.
    With ``prefilter`` (for selective restrictions; ``"students"`` or
    ``"offerings"`` for one side only), the raw rows are first semi-joined to
    the restricted keys, so only those pairs are deduplicated. The key set is
    counted first and used only as a broadcast filter of at most
    PREFILTER_KEY_LIMIT keys; a larger set is skipped (the joins after
    deduplication still apply it exactly), so the filter never shuffles the
    log by a possibly hot key.
    """
    raw = tables.whole_log() if raw is None else raw
    if as_of is not None:
        raw = raw.filter(F.col("recorded_at") <= _as_timestamp(as_of))
    if prefilter in (True, "students") and students is not None:
        raw = _keep_keys(raw, students, "student_id")
    if prefilter in (True, "offerings") and offerings is not None:
        raw = _keep_keys(raw, offerings, "offering_id")
    grades = tables.small("grades").select("grade_id", F.lit(True).alias("_known_grade"))
    graded_ok = (raw.select(*ENROLLMENT_COLUMNS).join(grades, "grade_id", "left")
                 .filter(F.col("grade_id").isNull() | F.col("_known_grade").isNotNull())
                 .select(*ENROLLMENT_COLUMNS))
    latest = latest_versions(graded_ok)
    offerings = tables.offerings if offerings is None else offerings
    students = tables.students.select("student_id") if students is None else students
    current = latest.join(offerings, "offering_id").join(students, "student_id")
    if with_offering:
        off_cols = [c for c in offerings.columns if c != "offering_id"]
        stu_cols = [c for c in students.columns if c != "student_id"]
        return current.select(*ENROLLMENT_COLUMNS, *off_cols, *stu_cols)
    return current.select(*ENROLLMENT_COLUMNS)


def enrollment_ingest(spark, source) -> DataFrame:
    """Current enrollments: one row per (student_id, offering_id)."""
    from campus.sources.tables import tables_of
    return current_enrollments(tables_of(spark, source))


def enrollment_quarantine(spark, source) -> DataFrame:
    """Raw enrollment rows that fail validation, with the first reason."""
    from campus.sources.tables import tables_of
    return quarantine(tables_of(spark, source))


def enrollment_snapshot_as_of(spark, source, as_of="2024-01-01 00:00:00") -> DataFrame:
    """The current enrollment table as it stood at ``as_of``."""
    from campus.sources.tables import tables_of
    return current_enrollments(tables_of(spark, source), as_of=as_of)


def write_ingest(spark, source, out_root: str) -> dict[str, str]:
    """Run the ingest job: write the quarantine and the current table.

    Both outputs come from one flagged pass over the log; it is written once
    to ``<out_root>/flagged`` so the log is read and shuffled a single time,
    and the two tables are then split from that written copy.
    """
    from campus.sources.tables import tables_of
    tables = tables_of(spark, source)
    flagged_path = f"{out_root}/flagged"
    flag_records(tables).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    paths = {"quarantine": f"{out_root}/quarantine", "current": f"{out_root}/current"}
    (flagged.filter(F.col("reason").isNotNull()).select(*ENROLLMENT_COLUMNS, "reason")
        .write.mode("overwrite").parquet(paths["quarantine"]))
    (latest_versions(flagged.filter(F.col("reason").isNull()).drop("reason"))
        .select(*ENROLLMENT_COLUMNS)
        .write.mode("overwrite").parquet(paths["current"]))
    return paths


def enrollment_ingest_table(spark, source, out_root: str | None = None) -> DataFrame:
    """Run the ingest job and return the current enrollment table it wrote.

    Without ``out_root``, both tables go to a new folder below the session's
    checkpoint folder.
    """
    out_root = out_root or f"{ensure_checkpoint_dir(spark)}/ingest-{uuid.uuid4().hex}"
    return spark.read.parquet(write_ingest(spark, source, out_root)["current"])
