import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from campus.llm import filter_audit
from campus.llm.filter_audit import TEXT_FILTERS, audit_filters, failed_filters, failing_lists, word_counts
from tests.llm.corpus import frame, prose

LABELS = "doc_id long, quality int, toxic int"


def fails(rows):
    """The filters that each row fails, by their definitions."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = text.encode().split()
        yield {name for name, failed in zip(TEXT_FILTERS, (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text),
            doc_id is not None and doc_id > first[text])) if failed}


def audit(rows, labels):
    """The audit by applying every order to every row."""
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    failed = list(fails(rows))
    result = defaultdict(Counter)
    total = Counter()
    parts = {r[3] or "" for r in rows}
    for part in parts:
        for order in permutations(TEXT_FILTERS):
            left = [i for i, r in enumerate(rows) if (r[3] or "") == part]
            gone = []
            for step, name in enumerate(order, 1):
                here = [i for i in left if name in failed[i]]
                result[part, "".join(order), step].update(
                    removed=len(here), kept=len(left) - len(here), redundant=sum(name in failed[i] for i in gone),
                    unique_fails=sum(failed[i] == {name} for i in left + gone),
                    good_lost=sum(rows[i][0] in good for i in here), toxic_lost=sum(rows[i][0] in toxic for i in here))
                total[part, name] += len(here)
                gone += here
                left = [i for i in left if name not in failed[i]]
    return {key: {c: counts[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
            | {"shapley": total[key[0], key[1][key[2] - 1]]} for key, counts in result.items()}


def corpus():
    rng = random.Random(6)
    texts = [" ".join(f"{w}{rng.randrange(rng.choice([3, 900]))}" for w in prose(rng, rng.choice([20, 49, 50, 70])).split())
             for _ in range(60)]
    texts = [t.upper() if rng.random() < .2 else t + " 5%" if rng.random() < .3 else t for t in texts]
    texts += rng.choices(texts, k=50) + [None, "", " \n ", "É" * 30, "x" * 20 + "A"]
    rng.shuffle(texts)
    rows = [(2 * i, t, "en", rng.choice(["web", "books", "", None])) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, rows[5][1], None, "web"), (None, None, None, None)]
    labels = [(2 * i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 110, 2)] + [(4, 1, 0), (4, 0, None)]
    return rows, labels


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_ROWS": 0, "COMMON_COPIES": 2, "RANGE": 7}])
def test_every_order_equals_filtering_row_by_row(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(filter_audit, name, value)
    rows, labels = corpus()
    failed = failed_filters(frame(spark, rows, extra=True), spark.createDataFrame(labels, LABELS))
    got = audit_filters(failing_lists(failed, TEXT_FILTERS), TEXT_FILTERS).collect()
    want = audit(rows, labels)
    assert len(got) == len(want) == 600 * len({r[3] or "" for r in rows})
    for r in map(lambda r: r.asDict(), got):
        assert want[r.pop("part"), r.pop("filter_order"), r.pop("step")] == r


def test_no_documents(spark):
    empty = failed_filters(frame(spark, []), spark.createDataFrame([], LABELS))
    assert audit_filters(failing_lists(empty, TEXT_FILTERS), TEXT_FILTERS).count() == 0


def test_long_texts_are_counted_in_blocks(monkeypatch):
    rng = random.Random(7)
    text = " ".join("w" * rng.randint(1, 40) for _ in range(500)).encode() + b"\n "
    expected = len(text.split()), len(set(text.split()))
    for size in (1, 10, 333, 1 << 20):
        monkeypatch.setattr(filter_audit, "BLOCK_BYTES", size)
        assert word_counts(text) == expected
