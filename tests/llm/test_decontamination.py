import random

from campus.llm.decontamination import find_benchmark_items, without_benchmark_items
from tests.llm.corpus import frame, prose


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.choice([6, 15, 30, 70, 150]))) for i in range(40)] + [(40, None), (41, ""), (42, "two words")]
    rows = []
    for i in range(120):
        text = prose(rng, rng.choice([3, 50, 400, 6000]))
        if i % 3 == 0:
            item = rng.choice(items[:40])[1].split()
            # Some hold only a part of the item, above or below the threshold.
            item = item[:rng.choice([len(item), len(item), len(item) * 9 // 10, len(item) // 2])]
            at = rng.randrange(len(text))
            text = f"{text[:at]} {' '.join(item).upper()} {text[at:]}"
        rows.append((i, text))
    rows += [(500, None), (501, ""), (502, "Two  words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, rows, extra=True)
    want = {(d, i): len(runs(item) & runs(text)) / len(runs(item)) for d, text in rows for i, item in items if runs(item)}
    want = {pair: share for pair, share in want.items() if share >= 0.8}
    got = {(r.doc_id, r.item_id): r.contained for r in find_benchmark_items(docs, benchmark).collect()}
    assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-9 for p in got)
    clean = without_benchmark_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in want}


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a b c d e f")])
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 1
    assert find_benchmark_items(docs.limit(0), items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert without_benchmark_items(docs, items.limit(0)).count() == 1
