"""Written intermediate tables and running totals over a global order."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from campus.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` once, by default to a new shared folder, and read it back.

    Later steps start from the files, so a lost executor never sends the job
    back further than this table.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_unique_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column in which no row equals another or is null.

    That is doc_id if it can serve. Otherwise ``docs`` is written anew with a number
    for each row, so that rows with the same id, or none, can be told apart.
    """
    unclear = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if unclear.limit(1).count() == 0:
        return docs, "doc_id"
    name = "row_number_"
    while name in docs.columns:
        name += "_"
    return write_table(docs.withColumn(name, F.monotonically_increasing_id()), "numbered", compression="zstd"), name


def small_or_shuffled(keys: DataFrame) -> DataFrame:
    """Write ``keys`` and mark them for broadcast if their count allows it; else Spark shuffles them."""
    keys = write_table(keys, "keys")
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def spread_by_range(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Partition ``df`` into ranges of a numeric column, like ``repartitionByRange``.

    The limits come from ``keys``, a cheap table with the same values, so rows of
    ``df`` that are costly to make are made only once.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = keys.agg(F.percentile_approx(column, [i / n for i in range(1, n)] or [0.5], F.lit(100 * n))).first()[0]
    earlier = F.filter(F.array(*map(F.lit, sorted(set(limits or [])))), lambda limit: limit < F.col(column))
    return df.repartitionById(n, F.coalesce(F.greatest(F.size(earlier), F.lit(0)), F.lit(0)))


def write_in_order(df: DataFrame, order: list, value: str, total: str, path: str | None = None,
                   keys: DataFrame | None = None) -> DataFrame:
    """Write ``df`` in the given order, with running totals inside each range.

    Rows are range-partitioned and sorted, so no single task sees the whole
    order. ``total`` holds the sum of ``value`` (a long without nulls) over the
    earlier rows of the same range, ``range_number_`` the range's place in the
    order. ``add_range_starts`` turns these into totals over all rows. With
    ``keys``, the first column of ``order`` is spread by ``spread_by_range``.
    """
    schema = StructType(df.schema.fields
                        + [StructField("range_number_", LongType()), StructField(total, LongType())])

    def add_within(batches):
        number, carried = TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(value).cast(pa.int64())
            sums = pc.add(pc.cumulative_sum(values), carried)
            carried = sums[-1].as_py()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.repeat(pa.scalar(number, pa.int64()), batch.num_rows),
                 pc.subtract(sums, values)],
                names=[*batch.schema.names, "range_number_", total])

    ranges = df.repartitionByRange(*order) if keys is None else spread_by_range(df, keys, order[0])
    return write_table(ranges.sortWithinPartitions(*order).mapInArrow(add_within, schema), "ordered", path)


def add_range_starts(ordered: DataFrame, value: str, total: str) -> DataFrame:
    """Make ``total`` of ``write_in_order`` count the rows of all earlier ranges too."""
    earlier = Window.orderBy("range_number_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("range_number_").agg(F.sum(value).alias("range_sum_"))
              .select("range_number_",
                      F.coalesce(F.sum("range_sum_").over(earlier), F.lit(0)).alias("range_start_")))
    # One row for each shuffle partition, so always small enough to broadcast.
    return (ordered.join(F.broadcast(starts), "range_number_")
            .withColumn(total, F.col(total) + F.col("range_start_"))
            .drop("range_number_", "range_start_"))


def with_running_total(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows earlier in ``order``.

    Among rows equal in ``order``, which one comes first is open, so ``order``
    should tell different rows apart.
    """
    return add_range_starts(write_in_order(df, order, value, total), value, total)
