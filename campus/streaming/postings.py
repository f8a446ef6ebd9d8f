"""Streaming views of grade postings and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, DateType)

from campus.functions.grades import IN_PROGRESS_GRADE_ID, is_graded
from campus.operators.store import VersionedTable
from campus.sources.files import path_exists
from campus.sources.tables import Tables
from campus.streaming.current import record_stream



def refuse_new_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Raise if ``output`` exists but ``checkpoint`` has no stream yet.

    Totals and sink logs continue from the checkpoint they began with. Under a
    new one, totals would start from zero and the sink would take new batches
    for old ones.
    """
    if path_exists(spark, output) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{output} was written under another checkpoint than {checkpoint}; "
                         "restart from that one or write to a new folder")


LATE_COLUMNS = ("student_id", "offering_id", "grade_id", "recorded_at", "term_id", "days_late")


def start_late_postings(spark: SparkSession, tables: Tables, input_dir: str, out_dir: str,
                        checkpoint: str, grace_days: int = 30) -> StreamingQuery:
    """Flag posted grades recorded more than ``grace_days`` after their term.

    A stream-static join adds the term's end date; late rows are
    deduplicated on (student, offering, grade, recorded_at) in the state
    store, which holds only the late rows, and appended to a Parquet sink
    whose log makes each row land exactly once across restarts.
    """
    refuse_new_checkpoint(spark, checkpoint, f"{out_dir}/_spark_metadata")
    terms = tables.small("terms").filter(F.col("end_date").isNotNull()).select("term_id", "end_date")
    offerings = tables.offerings.select("offering_id", "term_id").join(terms, "term_id")
    late = (record_stream(spark, input_dir)
            .filter(is_graded(F.col("grade_id")))
            .join(offerings, "offering_id")
            .filter(F.col("recorded_at") > F.timestamp_add("DAY", F.lit(grace_days),
                                                            F.col("end_date").cast("timestamp_ntz")))
            .withColumn("days_late", F.date_diff(F.to_date("recorded_at"), F.col("end_date")))
            .dropDuplicates(["student_id", "offering_id", "grade_id", "recorded_at"])
            .select(*LATE_COLUMNS))
    return (late.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


DAILY_SCHEMA = StructType([StructField("day", DateType()), StructField("source", StringType()),
                           StructField("records", LongType()), StructField("graded", LongType()),
                           StructField("registrations", LongType())])


def start_daily_postings(spark: SparkSession, input_dir: str, store_root: str,
                         checkpoint: str) -> StreamingQuery:
    """Tumbling one-day windows of record arrivals per channel.

    There is no watermark, because rows arrive up to a year late and all
    must count; the aggregation state is one row per (day, channel), a
    few thousand rows per decade. Each trigger emits the updated windows,
    which replace their rows in the stored table. A batch that is replayed
    after a failure replaces them by the same totals.
    """
    refuse_new_checkpoint(spark, checkpoint, f"{store_root}/daily")
    counts = (record_stream(spark, input_dir)
              .groupBy(F.window("recorded_at", "1 day"), "source")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(is_graded(F.col("grade_id"))).alias("graded"),
                   F.count_if(F.col("grade_id") == IN_PROGRESS_GRADE_ID).alias("registrations"))
              .select(F.to_date(F.col("window.start")).alias("day"), "source", "records",
                      "graded", "registrations"))
    store = VersionedTable(spark, f"{store_root}/daily", DAILY_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch.withColumn("part", F.year("day").cast("string")),
                    lambda old, new: old.join(new, ["day", "source"], "left_anti").unionByName(new),
                    [f"stream-{batch_id}"])

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_postings(spark: SparkSession, store_root: str) -> DataFrame:
    return VersionedTable(spark, f"{store_root}/daily", DAILY_SCHEMA).read()


FIRST_SCHEMA = StructType([StructField("student_id", LongType()), StructField("offering_id", LongType()),
                           StructField("term_id", IntegerType()),
                           StructField("recorded_at", TimestampNTZType())])


def start_registrations(spark: SparkSession, tables: Tables, input_dir: str, store_root: str,
                        checkpoint: str) -> StreamingQuery:
    """Keep each (student, offering) pair's first record, in recorded_at
    order across the whole stream; rows of unknown offerings are ignored.

    Each micro-batch's earliest row per pair is merged into the stored table
    by keeping the earlier of the two, so late rows with older times win and
    replays change nothing.
    """
    offerings = tables.offerings.select("offering_id", "term_id")
    stream = record_stream(spark, input_dir).join(offerings, "offering_id")
    store = VersionedTable(spark, f"{store_root}/registrations", FIRST_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("student_id", "offering_id", "term_id").agg(
            F.min("recorded_at").alias("recorded_at"))
        store.merge(firsts.withColumn("part", F.col("term_id").cast("string")),
                    lambda old, new: old.unionByName(new).groupBy("student_id", "offering_id", "term_id", "part")
                    .agg(F.min("recorded_at").alias("recorded_at")), [f"stream-{batch_id}"])

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def registrations_by_term(spark: SparkSession, store_root: str) -> DataFrame:
    """Per term: registrations, distinct students, first and last times."""
    firsts = VersionedTable(spark, f"{store_root}/registrations", FIRST_SCHEMA).read()
    per_student = firsts.groupBy("term_id", "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("recorded_at").alias("a"), F.max("recorded_at").alias("b"))
    return per_student.groupBy("term_id").agg(
        F.sum("n").alias("registrations"), F.count(F.lit(1)).alias("students"),
        F.min("a").alias("first_at"), F.max("b").alias("last_at"))
