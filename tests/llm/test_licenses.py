import random
import re

from campus.llm.licenses import EXACT_PHRASES, NOTICES, WORD, scan_licenses
from tests.llm.corpus import frame


def test_places_equal_a_word_by_word_search(spark):
    rng = random.Random(10)
    parts = "MIT mit license License, apache general public the KÉ a-b . 2.0".split() + ["general public license"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)] + [(900, None), (901, "")]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, rows, extra=True)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in EXACT_PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, row = [i for i, _ in places], got[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert 0 <= row.score <= 1 and set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}


def one_word_off(words, names):
    """All forms of a notice with one word changed, missing or added, its license still named."""
    for i, word in enumerate(words):
        yield words[:i] + ["extra"] + words[i:]
        if word not in names:
            yield words[:i] + ["other"] + words[i + 1:]
            yield words[:i] + words[i + 1:]


def test_every_notice_is_found_with_one_word_changed_missing_or_added(spark):
    cases = [(form, label) for text, label, names in NOTICES for form in one_word_off(text.split(), names.split())]
    rows = [(i, " ".join(["before", "it", *form, "after", "it"] if i % 2 else form)) for i, (form, _) in enumerate(cases)]
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(frame(spark, rows)).collect()}
    assert [rows[i] for i, (_, label) in enumerate(cases) if label not in got[i]] == []


def test_other_texts_get_no_notice(spark):
    rows = [(1, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
            (2, "permission is granted to any person"), (3, "Licensed under CC BY-NC 4.0."),
            (4, "GNU General Public License, either version 3"), (5, "The GNU Lesser General Public License"),
            (6, "by cc under licensed, public general gnu, forms binary and source"),
            (7, "permission is hereby granted to any person obtaining a copy"),
            (8, "the source and binary forms of the word license version 2 0 were released under the bridge"),
            (9, "GNU Lesser General Public License version 3")]
    docs = frame(spark, rows)
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert got == {1: "mit-text", 2: "", 3: "cc-by,cc-by-nc", 4: "gpl,gpl-3.0", 5: "gpl,lgpl", 6: "", 7: "", 8: "",
                   9: "gpl,lgpl"}
    assert scan_licenses(docs.union(docs)).count() == 18 and scan_licenses(docs.limit(0)).count() == 0
