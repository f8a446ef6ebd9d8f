"""Reports that point out unusual records, against brute force on rows made up for the tests."""

import itertools
import random
from fractions import Fraction
from math import comb

import pytest

from campus.functions.names import normalise_name
from campus.plans.review import chance_of_failures, student_identities, unusual_section_grading


def exact_chance(n, x, total, failures):
    chance = [Fraction(comb(failures, j) * comb(total - failures, n - j), comb(total, n)) for j in range(n + 1)]
    return float(min(1, 2 * min(sum(chance[:x + 1]), sum(chance[x:]))))


def test_chances_are_exact():
    for total, n in ((9, 4), (30, 11), (200, 60)):
        for failures in {0, 1, total // 3, total - 1, total}:
            for x in range(max(0, n + failures - total), min(n, failures) + 1):
                assert chance_of_failures(n, x, total, failures) == pytest.approx(exact_chance(n, x, total, failures), rel=1e-11)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_persons_equal_those_of_all_pairs(spark):
    rng = random.Random(15)
    rows = []
    for i in range(120):
        first, last, campus = rng.choice(["Ana", "Anna", "José", "Li"]), rng.choice(["Byron", "Biron", "O", "Straße"]), None
        if rng.random() < .9:
            campus = "X" + "".join(rng.choices("12", k=rng.choice([3, 4])))
        rows.append((i, first.upper() if i % 3 else f" {first} ", last, campus))
    rows += [(500, None, "Byron", "X111"), (501, "Ana", None, "X111"), (502, "Ana", "Byron", ""), (503, "Ana", "Byron", "9")]
    label = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if None not in a + b
             and edits(*(normalise_name(r[3]) for r in (a, b))) <= 1
             and edits(*(f"{normalise_name(r[1])} {normalise_name(r[2])}" for r in (a, b))) <= 2]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    people = spark.createDataFrame(rows, "student_id long, first_name string, last_name string, campus_id string")
    got = {r.student_id: (r.person_id, r.records) for r in student_identities(people).collect()}
    assert got == {i: (p, list(label.values()).count(p)) for i, p in label.items()}
    assert 5 < len(set(label.values())) < len(rows)
