import itertools
import random

from campus.llm.near_duplicates import connecting_links, group_near_duplicates, one_of_each_group, without_near_duplicates
from tests.llm.corpus import frame, prose


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups(rows):
    """Smallest reachable id of each document, from all pairs."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    bases = [prose(rng, n) for n in (5, 12, 40, 120, 300)]
    texts = [edited(rng, rng.choice(bases), rng.randint(0, 4)) for _ in range(150)]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += [None, "", "  \n", None, "one two", "One  TWO", "one two three", "É a b c", "é a b c", "x y"]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    got = group_near_duplicates(frame(spark, rows, extra=True)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups(rows)


def test_a_large_group_of_copies_and_a_chain_of_versions(spark):
    rng = random.Random(5)
    rows = [(i, prose(random.Random(1), 50)) for i in range(400)]
    text = prose(rng, 200)
    for i in range(1000, 1030):
        rows.append((i, text))
        text = edited(rng, text, 3)
    got = {r.doc_id: r.component_id for r in group_near_duplicates(frame(spark, rows)).collect()}
    assert set(got[i] for i in range(400)) == {0}
    assert set(got[i] for i in range(1000, 1030)) == {1000}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = frame(spark, [(3, "a b c d e"), (2, "a b c d e"), (9, "other words are here now"), (5, None)], extra=True)
    kept = one_of_each_group(docs, group_near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]
    assert group_near_duplicates(docs.limit(0)).count() == 0
    assert [r.kept for r in group_near_duplicates(frame(spark, [(None, "a b"), (None, "a b")])).collect()] == [True, True]


def test_small_families_that_share_a_passage_are_all_found(spark):
    rng = random.Random(8)
    passage = prose(rng, 140)
    families = [f"{passage} {prose(rng, 10)}" for _ in range(300)]
    texts = [edited(rng, family, 2) for family in families for _ in range(2)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = group_near_duplicates(frame(spark, rows)).collect()
    expected = groups(rows)
    assert len({component for _, component, _ in expected.values()}) > 100
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_rows_with_the_same_id_or_none_are_compared_like_others(spark):
    rng = random.Random(12)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, b), (1, a), (None, a), (None, c), (None, c), (2, b), (2, None)]
    kept = [r.text for r in without_near_duplicates(frame(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([a, b, c, None], key=str)


def test_a_large_group_keeps_about_one_link_for_each_document(spark):
    links = [(i, 1 + i % 7) for i in range(10, 500)] + [(i, 8 + i % 2) for i in range(10, 500)] + [(900, 901), (902, 901)]
    got = connecting_links(spark.createDataFrame(links, "a long, b long")).collect()
    label = {i: i for link in links for i in link}
    for _ in range(20):
        for a, b in got:
            label[a] = label[b] = min(label[a], label[b])
    assert set(label.values()) == {1, 900}
    assert len(got) <= len(label) + 14
