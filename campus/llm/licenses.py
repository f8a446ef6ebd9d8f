"""License scans by diagonal voting.

Every pair of neighbouring words is hashed and joined to the pairs of the
license phrases below. A match votes for the diagonal (place in the document
minus place in the phrase): words that follow a phrase in order all vote for
one diagonal. Neighbouring diagonals are merged, so a notice with an added or
missing word is still one span. A span with enough votes counts if its words are
those of the phrase with at most one word changed, missing or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# ASCII letters and digits and all characters beyond ASCII, after lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that count only where their words stand next to each other.
EXACT_PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
# Longer notices, found with one word changed, missing or added too. The words in
# the third column name the license, so they have to be there.
NOTICES = (
    ("released under the mit license", "mit-notice", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit-text", ""),
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2"),
    ("gnu general public license version 2", "gpl-2.0", "gnu general 2"),
    ("gnu general public license version 3", "gpl-3.0", "gnu general 3"),
    ("gnu lesser general public license", "lgpl", "lesser"),
    ("gnu affero general public license", "agpl", "affero"),
    ("redistribution and use in source and binary forms", "bsd", ""),
    ("mozilla public license version 2 0", "mpl-2.0", "mozilla 2"),
    ("licensed under cc by", "cc-by", "cc by"),
    ("licensed under cc by nc", "cc-by-nc", "cc by nc"),
    ("licensed under cc by sa", "cc-by-sa", "cc by sa"),
    ("creative commons attribution", "cc-by", "creative commons attribution"),
)
# Added to the name of a license, these words make it another one.
OTHER_LICENSE = ("lesser", "library", "affero")
# One changed or missing word breaks the two pairs it belongs to.
BROKEN_PAIRS = 2
SLACK = 2
MARKER = 0


def phrase_pairs(spark: SparkSession, exact: tuple, notices: tuple) -> DataFrame:
    """One row for each word pair of each phrase, with its place in the phrase."""
    rows = [(text.split(), label, True, []) for text, label in exact]
    rows += [(text.split(), label, False, names.split()) for text, label, names in notices]
    pairs = [(number, label, is_exact, len(words) - 1, words, names, place, words[place:place + 2])
             for number, (words, label, is_exact, names) in enumerate(rows) for place in range(len(words) - 1)]
    table = spark.createDataFrame(
        pairs, "phrase int, label string, is_exact boolean, pairs int, phrase_words array<string>, "
               "names array<string>, phrase_place int, pair_words array<string>")
    hashed = (table.withColumn("pair", F.xxhash64(F.col("pair_words")[0], F.col("pair_words")[1]))
              .withColumn("phrase_code", word_code("phrase_words")).withColumn("names", word_code("names")))
    marker = spark.createDataFrame([(MARKER,)], "pair long")
    return hashed.unionByName(marker, allowMissingColumns=True)


def word_code(words):
    """A letter for each word, by its place in the phrase.

    Words that the phrase doesn't have become @, or ! if they name another license.
    """
    def letter(word):
        place = F.coalesce(F.array_position("phrase_words", word), F.lit(0))
        return F.when((place == 0) & word.isin(*OTHER_LICENSE), "!").otherwise(F.char(F.lit(64) + place))

    return F.array_join(F.transform(words, letter), "")


def within_one_word(code, phrase_code, names):
    """Whether a part of ``code`` that starts at most one word off is the phrase, give or take a word.

    ``code`` starts one word before the place where the phrase is expected.
    """
    length = F.length(phrase_code)
    return F.exists(F.sequence(F.lit(1), F.lit(3)), lambda start: F.exists(
        F.sequence(length - 1, length + 1), lambda size: (
            (F.levenshtein(F.substr(code, start, size), phrase_code) <= 1)
            & ~F.substr(code, start, size).contains("!")
            & (F.call_function("translate", names, F.substr(code, start, size), F.lit("")) == ""))))


def scan_licenses(docs: DataFrame, exact: tuple = EXACT_PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """License phrases in each document; one row for each row of ``docs``.

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (the first and last of these places, words counted from 0; null if
    there are none), base_labels, labels (both distinct, sorted and joined by
    commas) and score, the largest share of a phrase that a counted span covers.
    Null and empty texts have no words and score 0.
    """
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    # The marker joins once for each document, so that those without a match stay.
    places = (docs.select("doc_id", words.alias("words")).withColumn("row", F.monotonically_increasing_id())
              .withColumn("hashes", F.concat(pairs, F.array(F.lit(MARKER).cast("long"))))
              .select("row", "doc_id", "words", F.posexplode("hashes").alias("place", "pair")))
    # The phrases are a short fixed list, so they are broadcast.
    start = F.col("place") - F.col("phrase_place")
    around = F.transform(F.sequence(start - 1, start + F.col("pairs") + 2), lambda i: F.get("words", i))
    votes = (places.join(F.broadcast(phrase_pairs(docs.sparkSession, exact, notices)), "pair")
             .filter(F.col("phrase").isNull() | (F.slice("words", F.col("place") + 1, 2) == F.col("pair_words")))
             .select("row", "doc_id", F.size("words").alias("n_words"), "phrase", "label", "is_exact", "pairs",
                     "phrase_code", "names", start.alias("diagonal"),
                     F.when(~F.col("is_exact"), word_code(around)).alias("code")))
    phrase = ["row", "doc_id", "n_words", "phrase", "label", "is_exact", "pairs", "phrase_code", "names"]
    # All votes for a diagonal see the same words around it.
    diagonals = votes.groupBy(*phrase, "diagonal").agg(F.count("*").alias("votes"), F.first("code").alias("code"))
    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("is_exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.coalesce(F.sum("apart").over(along), F.lit(0)))
             .groupBy(*phrase, "span")
             .agg(F.least(F.lit(1.0), F.sum("votes") / F.col("pairs")).alias("covered"),
                  F.sum("votes").alias("votes"), F.min("diagonal").alias("start"),
                  F.collect_set("code").alias("codes")))
    found = F.when(F.col("is_exact"), F.col("covered") == 1).otherwise(
        (F.col("votes") >= F.col("pairs") - BROKEN_PAIRS)
        & F.exists("codes", lambda code: within_one_word(code, F.col("phrase_code"), F.col("names"))))
    base = F.col("found") & F.col("is_exact")

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.withColumn("found", found).groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(base).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("found"), F.col("covered"))), F.lit(0.0)).alias("score"))
            .withColumn("n_words", F.col("n_words").cast("long")).drop("row"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases in all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
