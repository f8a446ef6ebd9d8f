"""Merging batches of enrollment records into a stored current table.

A batch is validated like the full ingest (bad rows go to a quarantine
folder of that batch), and its good rows are merged: a (student, offering)
pair is inserted if new and replaced only if the incoming version wins
under the ingest's order. Because that order is total, merging is
associative, commutative and idempotent; re-applying a batch changes
nothing, and several pending batches may be merged in one job with the
same result as one at a time. Applied batch ids are logged with each
version, so a restarted run skips what is done and resumes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.operators.ingest import ENROLLMENT_COLUMNS, flag_records, latest_versions
from campus.operators.store import VersionedTable
from campus.sources.schemas import SCHEMAS
from campus.sources.tables import Tables


TERM_BUCKETS = 4


def current_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/current", SCHEMAS["enrollments"])


def merge_rows(spark: SparkSession, tables: Tables, store_root: str, rows: DataFrame,
               batch_ids: Sequence[str]) -> None:
    """Merge raw ``rows`` (the union of ``batch_ids``) into the current table.

    Merging rows that are already in the table changes nothing, so a batch
    whose fate is unknown is simply merged again.
    """
    store = current_store(spark, store_root)
    flagged = flag_records(tables, rows.select(*ENROLLMENT_COLUMNS),
                           offerings=tables.offerings.select("offering_id", "term_id"))
    tag = "-".join(batch_ids[:1] + batch_ids[-1:])
    # Records of one day concern few terms. A term is cut further, so that a popular one is no single part.
    part = F.concat_ws("-", F.coalesce("term_id", F.lit(0)), F.pmod(F.xxhash64("student_id"), F.lit(TERM_BUCKETS)))
    # The quarantine, the list of parts and the merge all read the checked records.
    flagged = flagged.withColumn("part", part).persist()
    try:
        # The few bad rows of a day are gathered first; otherwise every task would write a file for every day.
        (flagged.filter(F.col("reason").isNotNull()).select(*ENROLLMENT_COLUMNS, "reason")
            .withColumn("day", F.to_date("recorded_at"))
            .repartition(spark.sparkContext.defaultParallelism, "day")
            .write.mode("overwrite").partitionBy("day").parquet(f"{store_root}/quarantine/batch={tag}"))
        # Each part is merged in one task, which writes one file; otherwise every task would write to every part.
        store.merge(flagged.filter(F.col("reason").isNull()),
                    lambda old, new: latest_versions(old.unionByName(new).repartition("part"), "part"), list(batch_ids))
    finally:
        flagged.unpersist()


def apply_batches(spark: SparkSession, tables: Tables, store_root: str,
                  batch_ids: Iterable[str], read_batches: Callable[[list[str]], DataFrame],
                  group_size: int = 512, stop_after_groups: int | None = None) -> int:
    """Apply batches in the given order, skipping those already applied.

    ``read_batches(ids)`` returns the raw rows of those batches (for example
    one scan of a folder partitioned by batch, pruned to ``ids``). Pending
    batches are merged ``group_size`` at a time. ``stop_after_groups`` ends
    the run early, as a stop between batches would; calling again resumes.
    Returns the number of merge jobs run.
    """
    done = current_store(spark, store_root).committed_batches()
    pending = []
    for batch_id in batch_ids:
        if batch_id not in done and batch_id not in pending:
            pending.append(batch_id)
    jobs = 0
    for start in range(0, len(pending), group_size):
        if stop_after_groups is not None and jobs >= stop_after_groups:
            break
        group = pending[start:start + group_size]
        merge_rows(spark, tables, store_root, read_batches(group), group)
        jobs += 1
    return jobs
