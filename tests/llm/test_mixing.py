import re

from campus.llm.mixing import mix_documents, mix_sources, mixed_documents
from campus.llm.tables import with_running_total
from tests.llm.corpus import frame


def test_targets_and_cuts_are_exact(spark):
    rows = [(i, "w " * (i % 7 + 1), None, "abc"[i % 3] if i % 5 else None) for i in range(200)]
    rows += [(200, None, None, "a"), (201, "", None, "a"), (202, " \t\n", None, "zz"), (203, "word " * 3000, None, "b")]
    got = mix_sources(frame(spark, rows, extra=True)).collect()
    assert len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^ \t\n\v\f\r]+", r[1] or "")) for r in rows}
    assert all(r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in got)
    # Weights 3, 1, 2, 3, 1 for a, b, c, zz and null; zz has no words, the rest stops at twice its size.
    sizes = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in ("a", "b", "c", "zz", None)}
    weights, total = dict(zip(sizes, (3, 1, 2, 3, 1))), 1.5 * sum(sizes.values())
    low, high = 0.0, total
    for _ in range(200):
        level = (low + high) / 2
        filled = sum(min(2 * sizes[s], weights[s] * level) for s in sizes)
        low, high = (level, high) if filled < total else (low, level)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - min(2 * sizes[source], weights[source] * low)) < 1e-3
        assert sum(r.taken for r in own) == round(own[0].target)


def test_the_mix_is_repeatable_and_handles_no_rows(spark):
    docs = frame(spark, [(i, "a b c " * (i % 4), None, "xy"[i % 2]) for i in range(60)])
    first = sorted(map(tuple, mix_sources(docs).collect()))
    assert first == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_repeat_whole_documents(spark):
    docs = frame(spark, [(1, "a b", "en", "s"), (2, "a b c d", "en", "s"), (3, "", "en", "s"), (4, "a", "en", "s")],
                 extra=True)
    mix = spark.createDataFrame([(1, 2, 4), (2, 4, 3), (3, 0, 0), (4, 1, 0)], "doc_id long, size long, taken long")
    got = mixed_documents(docs, mix)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "a b"), (1, "a b"), (2, "a b c d")]


def test_rows_with_one_id_are_mixed_one_by_one(spark):
    docs = frame(spark, [(1, f"a b c d e {i}", "en", "s") for i in range(20)] + [(None, "x y z", "en", None)] * 4)
    got = mix_documents(docs, share=1.0, max_epochs=1.0).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, docs.collect()), key=str)
    half = mix_documents(docs.filter("doc_id = 1"), share=0.5).collect()
    assert len(half) == len({r.text for r in half}) == 10


def test_running_totals_follow_the_order(spark):
    rows = [(i * 37 % 101, i % 4) for i in range(300)]
    got = with_running_total(spark.createDataFrame(rows, "k long, v long"), ["k", "v"], "v", "before").collect()
    total = 0
    for r in sorted(got, key=lambda r: (r.k, r.v, r.before)):
        assert r.before == total
        total += r.v
