"""Language identification that allows for texts in several languages.

A text is seen as a mixture: each letter trigram comes from one of the
languages, with the text's own proportions. Expectation-maximisation estimates
these proportions. A further language is accepted only if it raises the
likelihood by more than a penalty, so stray names and quotes don't count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# Trigrams are counted in this many hash buckets, which bounds the model's size.
BUCKETS = 1 << 15
SMOOTHING = 0.5
ROUNDS = 20
PENALTY = 10.0

# Upper-case ASCII letters as lower-case ones, everything else in ASCII as 0.
LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[ord("A"):ord("Z") + 1] += 32
LETTERS[:ord("A")] = LETTERS[ord("Z") + 1:ord("a")] = LETTERS[ord("z") + 1:128] = 0


def trigram_counts(text: str) -> np.ndarray:
    """How often each trigram bucket occurs; trigrams without a letter don't count."""
    codes = LETTERS[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)]
    grams = codes[:-2] * 65599 + codes[1:-1] * 257 + codes[2:]
    grams = ((grams * np.uint32(2654435761)) >> np.uint32(17))[(codes[:-2] | codes[1:-1] | codes[2:]) > 0]
    return np.bincount(grams, minlength=BUCKETS)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (text, lang) and each one's trigram probabilities.

    Counts cover every row with a text and a language. The driver gets one
    number for each language and bucket.
    """
    def count(batches):
        totals = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                lang = lang.as_py()
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, dtype=np.int64)
                totals[lang] += trigram_counts(text.as_py())
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(buckets)), pa.array(buckets), pa.array(counts[buckets])],
                names=["lang", "bucket", "n"])

    counts = (labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    rows = np.searchsorted(np.array(langs, dtype=object), counts.column("lang").to_numpy())
    np.add.at(table, (rows, counts.column("bucket").to_numpy()), counts.column("n").to_numpy())
    return langs, table / table.sum(axis=1, keepdims=True)


def fit_mixture(counts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages in ``chances`` and the log-likelihood."""
    shares = np.full(len(chances), 1 / len(chances))
    for _ in range(ROUNDS if len(chances) > 1 else 0):
        shares = shares * (chances @ (counts / (shares @ chances))) / counts.sum()
    return shares, float(counts @ np.log(shares @ chances))


def infer_languages(text: str, probabilities: np.ndarray) -> dict[int, float]:
    """The languages of a text with their proportions.

    Starts from all languages. The least one goes as long as the likelihood
    falls by no more than the penalty.
    """
    counts = trigram_counts(text)
    found = np.flatnonzero(counts)
    counts, chances = counts[found].astype(float), probabilities[:, found]
    chosen = np.arange(len(probabilities))
    shares, likelihood = fit_mixture(counts, chances)
    # If the best single language is as good as all together, no other set can be better.
    single = np.log(chances) @ counts
    if single.max() >= likelihood - PENALTY * (len(chosen) - 1):
        return {int(single.argmax()): 1.0}
    while len(chosen) > 1:
        fewer = np.delete(chosen, shares.argmin())
        fewer_shares, fewer_likelihood = fit_mixture(counts, chances[fewer])
        if fewer_likelihood < likelihood - PENALTY:
            break
        chosen, shares, likelihood = fewer, fewer_shares, fewer_likelihood
    return dict(zip(chosen.tolist(), shares.tolist()))


def fits_no_language(text: str, shares: dict[int, float], probabilities: np.ndarray) -> bool:
    """Whether equal chances for all trigrams explain a text better than its languages do.

    They must do so by more than the penalty, so a short text of rare words isn't refused.
    """
    counts = trigram_counts(text)
    found = np.flatnonzero(counts)
    chances = np.array(list(shares.values())) @ probabilities[np.ix_(list(shares), found)]
    return bool(counts[found] @ np.log(chances * BUCKETS) < -PENALTY)


def with_language(docs: DataFrame, langs: list[str], probabilities: np.ndarray, kept: list[str],
                  lang: str = "lang_pred", score: str = "score", refuse: bool = False) -> DataFrame:
    """Columns ``kept`` of ``docs``, each text's main language and its proportion.

    Whole texts are read. Null texts and texts without a letter get ``und`` and
    0, as do all texts if no language was learnt and, with ``refuse``, those that
    none of the learnt languages fits.
    """
    model = docs.sparkSession.sparkContext.broadcast(probabilities)

    def predict(batches):
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if text is None or not langs or not LETTER.search(text):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                shares = infer_languages(text, model.value)
                if refuse and fits_no_language(text, shares, model.value):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = max(shares, key=shares.get)
                found.append(langs[best])
                scores.append(min(1.0, shares[best]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, lang, score])

    schema = StructType([*(docs.schema[c] for c in kept),
                         StructField(lang, StringType()), StructField(score, DoubleType())])
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(predict, schema)


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no known language, columns unchanged.

    Random letters and languages that no row names go.
    The languages are learnt from the rows that name one. A missing ``lang`` is
    filled with the language found; given ones stay. If no row names one, all
    texts with a letter stay.
    """
    model = learn_languages(docs)
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs, *model, kept=docs.columns, lang="found_lang_", score="found_score_",
                          refuse=True)
    return (found.filter(F.col("found_lang_") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "found_lang_")).select(*docs.columns))


def held_out():
    """A quarter of the documents, by checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of every document, learnt from those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.filter(~held_out()))
    return with_language(docs, *model, kept=["doc_id"]).select("doc_id", held_out().alias("held_out"),
                                                               "lang_pred", "score")
