import os
import random

import pytest

from tests.llm.corpus import frame, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(13)
    item = prose(rng, 30)
    texts = {lang: [prose(rng, 60, lang) for _ in range(30)] for lang in ("en", "de")}
    rows = [(i, text, lang if i % 3 else None, lang) for lang in texts for i, text in enumerate(texts[lang])]
    rows += [(500, f"{prose(rng, 40)} {item} {prose(rng, 40)}", "en", "en"), (501, None, "en", "en"), (502, "12 34 !", None, "en")]
    rows += [(None, texts["en"][0], "en", "en"), (7, texts["de"][1] + " new", "de", "de")] * 3
    frame(spark, rows, extra=True).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns[:4] == ["doc_id", "text", "lang", "source"], name
        kept.append(sorted(r.text for r in docs.select("text").collect()))
    known, single, clean, mixed = kept
    assert len(known) == len(rows) - 2
    assert len(single) == 61 and len({t.removesuffix(" new") for t in single}) == 61
    assert clean == [t for t in single if item not in t] and len(clean) == 60
    # Both sources have the same size; together they are to give 1.5 times their words, at most twice each.
    assert set(mixed) <= set(clean) and abs(len(mixed) - 90) <= 2
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(out) == len(mixed)
    assert sum(r.n_tokens for r in out) == max(r.start + r.n_tokens for r in out)
