"""Dropping lines that recur across documents, by a log-template tree.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their first three words. Words with a digit are variable fields from the start,
and upper and lower case count as the same. A leaf can hold several templates.
In each line, the words that other lines of the leaf have in the same place are
fixed, unless they are far rarer there than the line's most common word; the rest
are variable fields. Lines with the same fixed words share a template. A template
(or a line without one) recurs if another document has it, and stays in the first
document only. Short lines recur by chance too, so they need more documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from campus.llm.shingles import BASE, mix, text_slices, word_hashes
from campus.llm.tables import small_or_shuffled, with_unique_key, write_table

FIELD = "<*>"
SPACE = r"\x20\x09-\x0D"
WITH_DIGIT = rf"[^{SPACE}]*[0-9][^{SPACE}]*"
LEADING_WORDS = 3
# Shorter lines recur by chance ...
LEAST_WORDS = 5
# ... unless so many documents have them.
SHORT_LINE_DOCUMENTS = 5
# A word is fixed if at least two lines of the leaf have it in this place, and this
# share of the lines that have the line's most common word beyond the leading ones.
FIXED = 0.2
# A template needs this share of fixed words.
AGREEING = 0.7


def hash_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    """row, line, n_words, leaf and content (hashes) of each line that can recur."""
    masked = pc.replace_substring_regex(lines.column("text"), WITH_DIGIT, FIELD)
    words, starts = word_hashes(masked)
    n_words, begins = np.diff(starts), starts[:-1]
    places = np.arange(len(words)) - np.repeat(begins, n_words)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + places.astype(np.uint64) * BASE), dtype=np.uint64)])
    content = mix(sums[starts[1:]] - sums[begins])
    leaf, padded = n_words.astype(np.uint64), np.concatenate([words, np.zeros(LEADING_WORDS, dtype=np.uint64)])
    for i in range(LEADING_WORDS):
        leaf = mix(leaf * BASE + np.where(n_words > i, padded[begins + i], np.uint64(0)))
    has_letter = pc.match_substring_regex(masked, r"\p{L}").to_numpy(zero_copy_only=False)
    kept = np.flatnonzero((n_words >= LEAST_WORDS) | ((n_words > 0) & has_letter))
    return pa.RecordBatch.from_arrays(
        [lines.column("row").take(pa.array(kept)), lines.column("line").take(pa.array(kept)),
         pa.array(n_words[kept].astype(np.int64)), pa.array(leaf[kept].view(np.int64)),
         pa.array(content[kept].view(np.int64))], names=["row", "line", "n_words", "leaf", "content"])


def parse_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (row, text) as ``hash_lines`` returns them."""
    def parse(batches):
        for batch in batches:
            for texts in text_slices(batch):
                lines = pc.split_pattern(texts.column("text"), "\n")
                parents = pc.list_parent_indices(lines)
                counts = pc.list_value_length(lines).fill_null(0).to_numpy(zero_copy_only=False)
                line = np.arange(len(parents)) - np.repeat(np.cumsum(counts) - counts, counts)
                rows = pa.RecordBatch.from_arrays(
                    [texts.column("row").take(parents), pa.array(line.astype(np.int64)), pc.list_flatten(lines)],
                    names=["row", "line", "text"])
                yield from map(hash_lines, text_slices(rows))

    return docs.mapInArrow(parse, "row long, line long, n_words long, leaf long, content long")


def words_to_compare(lines: DataFrame) -> DataFrame:
    """content, needed and word of each word in ``lines`` (leaf, content, text) that may be fixed or not.

    All lines of a leaf have the same leading words, so these are fixed and left out;
    ``needed`` says how many others have to be. ``word`` stands for the word in this
    place of this leaf.
    """
    masked = F.regexp_replace(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                              WITH_DIGIT, FIELD)
    leading = F.size(F.filter(F.slice("words", 1, LEADING_WORDS), lambda word: word != FIELD))
    return (lines.select("leaf", "content", F.regexp_extract_all(masked, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"))
            .select("leaf", "content", (F.ceil(AGREEING * F.size("words")) - leading).alias("needed"),
                    F.posexplode("words").alias("place", "word"))
            .filter((F.col("place") >= LEADING_WORDS) & (F.col("word") != FIELD))
            .select("content", "needed", F.xxhash64("leaf", "place", "word").alias("word")))


def find_templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The template of each line content that has one: content and template."""
    mixed = (lines.groupBy("leaf").agg(F.min("content").alias("least"), F.max("content").alias("most"))
             .filter("least < most").select("leaf"))
    # Repeats of a line say nothing about which of its words are fixed, so one of them is read.
    examples = (lines.join(small_or_shuffled(mixed), "leaf").groupBy("leaf", "content")
                .agg(F.min(F.struct("row", "line")).alias("at")).select("at.row", "at.line", "leaf", "content"))
    words = write_table(words_to_compare(docs.select("row", F.posexplode(F.split("text", "\n")).alias("line", "text"))
                                         .join(small_or_shuffled(examples), ["row", "line"])), "leaf-words")
    shared = words.groupBy("word").agg(F.count("*").alias("n")).filter("n >= 2")
    fixed = F.filter("shared", lambda word: word["n"] >= FIXED * F.col("most"))
    return (words.join(small_or_shuffled(shared), "word").groupBy("content", "needed")
            .agg(F.max("n").alias("most"), F.array_sort(F.collect_list(F.struct("word", "n"))).alias("shared"))
            .withColumn("fixed", fixed).filter(F.size("fixed") >= F.col("needed"))
            .select("content", F.xxhash64("fixed.word").alias("template")))


def after_first_document(lines: DataFrame, documents: int = 2) -> DataFrame:
    """row and line of the lines whose template an earlier row has, if at least ``documents`` rows have it."""
    seen = lines if documents == 2 else lines.select("template", "row").distinct()
    recurring = (seen.groupBy("template")
                 .agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"), F.count("*").alias("n"))
                 .filter((F.col("first_row") < F.col("last_row")) & (F.col("n") >= documents))
                 .select("template", "first_row"))
    return (lines.join(small_or_shuffled(recurring), "template").filter(F.col("row") > F.col("first_row"))
            .select("row", "line"))


def without_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and text of ``docs`` (doc_id, text, dropped), the dropped lines left out."""
    def cut(batches):
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                n_lines.append(0 if text is None else text.count("\n") + 1)
                n_dropped.append(len(dropped or ()))
                if dropped:
                    gone = set(dropped)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    return docs.select("doc_id", "text", "dropped").mapInArrow(cut, StructType([
        docs.schema["doc_id"], StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
        StructField("text", StringType())]))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Texts without the lines that earlier documents have too.

    ``docs`` has doc_id and text. Each row is a document of its own; the first one
    is that with the smallest doc_id, or the first in the table if ids repeat or
    are missing. Returns doc_id, n_lines, n_dropped and text, one row for each row
    of ``docs``. Null stays null, with no lines. Lines of fewer than five words go
    only if five documents have them, and stay if they have no letter.
    """
    docs, key = with_unique_key(docs.select("doc_id", "text"))
    docs = docs.select(F.col(key).cast("long").alias("row"), "doc_id", "text")
    lines = write_table(parse_lines(docs.select("row", "text")), "lines")
    long_lines, short_lines = (lines.filter(F.col("n_words") >= LEAST_WORDS),
                               lines.filter(F.col("n_words") < LEAST_WORDS))
    templates = small_or_shuffled(find_templates(docs, long_lines))
    long_lines = (long_lines.join(templates, "content", "left")
                  .select("row", "line", F.coalesce("template", "content").alias("template")))
    short_lines = short_lines.select("row", "line", F.col("content").alias("template"))
    dropped = (after_first_document(long_lines)
               .unionByName(after_first_document(short_lines, SHORT_LINE_DOCUMENTS))
               .groupBy("row").agg(F.collect_list("line").alias("dropped")))
    return without_lines(docs.join(dropped, "row", "left"))


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
