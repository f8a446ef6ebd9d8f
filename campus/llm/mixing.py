"""Mixing document sources to target weights.

Documents get hash-random keys and are range-sorted by source and key.
Running totals of their word counts then say where each source's budget ends:
documents before that point are taken, the one at the cut gives only the words
that still fit, and a budget above the source's size starts another epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.llm.tables import with_running_total, with_unique_key, write_table

WORD = r"[^\x20\x09-\x0D]+"
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text) -> F.Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among ``sources`` (source_size, weight) as ``target``.

    Shares follow the weights. A source is never asked for more than
    ``max_epochs`` times its size; what it can't take goes to the others by
    weight. The common level rises until no source exceeds its limit; each
    round reads two sums from the distributed table.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = None
    while True:
        full = F.lit(False) if level is None else limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if weight == 0:
            return sources.withColumn("target", limit)
        risen = max(0.0, total - taken) / weight
        if level is not None and risen <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = risen


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = MIX_WEIGHTS, share: float = MIX_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source. Sources in code-point order, null
    last, take ``weights`` in turn and share ``share`` times all words. Returns
    doc_id, source, size, source_size, target and taken, one row for each row
    of ``docs``; ``taken`` counts repeats. The words taken from a source add up
    to its target, rounded. Null and empty texts have size 0 and give nothing;
    null is a source of its own. The same rows always give the same mix.
    """
    sized = write_table(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("random_key")), "sized")
    placed = with_running_total(
        sized, [F.col("source").asc_nulls_last(), "random_key", "doc_id", "size"], "size", "words_before")
    by_source = (placed.groupBy("source")
                 .agg(F.sum("size").alias("source_size"), F.min("words_before").alias("source_start"))
                 .withColumn("one", F.lit(1).cast("long")))
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                           (F.col("position") % len(weights) + 1).cast("int"))
    by_source = write_table(
        with_running_total(by_source, [F.col("source").asc_nulls_last()], "one", "position")
        .withColumn("weight", in_turn), "sources")
    words = by_source.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = fill_targets(by_source, share * words, max_epochs).select(
        F.col("source").alias("target_source"), "source_size", "source_start", "target")

    budget = F.round("target").cast("long")
    whole_epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last_epoch = budget - whole_epochs * F.col("source_size")
    in_last = F.least(F.col("size"), F.greatest(
        F.lit(0), last_epoch - (F.col("words_before") - F.col("source_start"))))
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (whole_epochs * F.col("size") + in_last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeat or leave out documents as ``mix`` says, keeping all columns.

    Documents stay whole: each appears ``taken / size`` times, rounded, so the
    one at a source's cut is kept if at least half of it lies inside the budget.
    Documents without words are left out. ``key`` names the unique column of
    ``docs`` that ``mix`` has as doc_id.
    """
    copies = (mix.filter("size > 0")
              .select(F.col("doc_id").alias("mixed_id_"),
                      F.round(F.col("taken") / F.col("size")).cast("int").alias("copies_"))
              .filter("copies_ > 0"))
    columns = [docs[c] for c in docs.columns]
    joined = docs.join(copies, docs[key].eqNullSafe(copies["mixed_id_"]))
    return (joined.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("copies_"))).alias("copy_"))
            .drop("copy_"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` mixed by source with the ``options`` of ``mix_sources``, all columns unchanged.

    Each row is a document of its own, also if its id is null or repeated.
    """
    keyed, key = with_unique_key(docs)
    mix = mix_sources(keyed.select(F.col(key).alias("doc_id"), "text", "source"), **options)
    return mixed_documents(keyed, mix, key).select(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents at the default weights."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
