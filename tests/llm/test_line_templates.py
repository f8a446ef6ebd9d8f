import random
import re
from collections import Counter, defaultdict

from campus.llm.line_templates import drop_recurring_lines, words_to_compare
from tests.llm.corpus import frame

NOTICE = "Posted by the editors on 12 May"


def test_recurring_lines_stay_in_the_first_document_only(spark):
    rows = [(1, f"{NOTICE}\nA line that only this one has"), (2, f"{NOTICE}\nshort line\nshort line"),
            (3, f"Something else entirely stands here\n{NOTICE.replace('12', '7')}"), (4, None), (5, ""), (6, NOTICE),
            (None, NOTICE)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_recurring_lines(frame(spark, rows, True)).collect()}
    assert got == {1: (2, 0, rows[0][1]), 2: (3, 1, "short line\nshort line"),
                   3: (2, 1, "Something else entirely stands here"), 4: (0, 0, None), 5: (1, 0, ""), 6: (1, 1, ""),
                   None: (1, 1, "")}


def test_words_that_differ_in_one_place_are_a_variable_field(spark):
    names = "ann bob cleo dan eve finn gus hal ida jon kim lea".split()
    rows = [(i, f"This page was last edited by {name} yesterday evening") for i, name in enumerate(names)]
    rows += [(100 + i, f"This page was {a} {b} {a} {b} {a} {b}") for i, (a, b) in enumerate(zip(names, names[1:]))]
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(frame(spark, rows[:12])).collect()}
    assert got == {0: 0} | dict.fromkeys(range(1, 12), 1)
    # Lines with nothing but their first words in common are no template.
    assert sum(r.n_dropped for r in drop_recurring_lines(frame(spark, rows[12:])).collect()) == 0
    assert drop_recurring_lines(frame(spark, []).limit(0)).count() == 0


def test_short_lines_go_if_many_documents_have_them(spark):
    rows = [(i, f"All rights reserved.\nPage {i}\n}}\n\n{i}") for i in range(6)]
    rows += [(10 + i, "Yes, of course.\nYes, of course.") for i in range(4)]
    got = {r.doc_id: (r.n_dropped, r.text) for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {0: (0, rows[0][1])} | {i: (2, f"}}\n\n{i}") for i in range(1, 6)} | {i: (0, t) for i, t in rows[6:]}


def test_a_leaf_can_hold_several_templates(spark):
    rows = [(1, "This page was last edited by Ann yesterday evening"),
            (2, "This page was last edited by Bob yesterday evening"),
            (3, "This page was first published in Rome last year"),
            (4, "This page was first published in Oslo last year"),
            (5, "This page was never meant to be read aloud")]
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0}


def test_rows_with_the_same_id_are_told_apart(spark):
    line = "Nobody else has written this line before"
    rows = [(1, NOTICE), (7, f"{NOTICE}\n{line}"), (7, f"{line} today\n{NOTICE}"), (None, "x"), (None, None)]
    got = [(r.doc_id, r.text) for r in drop_recurring_lines(frame(spark, rows)).collect()]
    expected = [(1, NOTICE), (7, line), (7, f"{line} today"), (None, "x"), (None, None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def recurring_lines(texts):
    """The lines to drop, found line by line: a set of (document, line)."""
    lines = {(doc, i): [re.sub(r".*[0-9].*", "<*>", word) for word in line.lower().split()]
             for doc, text in texts for i, line in enumerate(text.split("\n"))}
    leaves, places = defaultdict(set), defaultdict(list)
    for words in lines.values():
        leaves[len(words), *words[:3]].add(tuple(words))
    for at, words in lines.items():
        alike = leaves[len(words), *words[:3]]
        n = [Counter(other[i] for other in alike)[word] if word != "<*>" else 0 for i, word in enumerate(words)]
        fixed = [(i, word) for i, word in enumerate(words)
                 if n[i] >= 2 and (i < 3 or n[i] >= 0.2 * max(n[3:]))]
        is_template = len(words) >= 5 and len(fixed) >= 0.7 * len(words)
        places[len(words), *words[:3], *(fixed if is_template else words)].append(at)
    dropped = set()
    for (n_words, *_), found in places.items():
        if len({doc for doc, _ in found}) >= (2 if n_words >= 5 else 5):
            dropped |= {at for at in found if at[0] > min(found)[0]}
    return dropped


def test_dropped_lines_equal_a_search_line_by_line(spark):
    rng = random.Random(6)
    forms = ["posted by {} on {} may in the news", "posted by {} and {} for all our readers here",
             "posted by the {} team of this site", "see also {}", "{} {} {} {} {} {}", "all rights reserved"]
    names = [f"{a}{b}" for a in "kmrst" for b in ("an", "el", "io", "7")]
    rows = [(i, "\n".join(re.sub("{}", lambda _: rng.choice(names), rng.choice(forms))
                          for _ in range(rng.randint(1, 5)))) for i in range(150)]
    expected = recurring_lines(rows)
    got = {r.doc_id: r.text for r in drop_recurring_lines(frame(spark, rows, extra=True)).collect()}
    assert len(expected) > 100
    assert got == {doc: "\n".join(line for i, line in enumerate(text.split("\n")) if (doc, i) not in expected)
                   for doc, text in rows}


def test_only_words_behind_the_leading_ones_are_compared(spark):
    lines = spark.createDataFrame([(5, 1, "On 12 May the editors wrote this notice"), (5, 2, "On 7 May the editors left")],
                                  "leaf long, content long, text string")
    got = words_to_compare(lines).collect()
    assert Counter((r.content, r.needed) for r in got) == {(1, 4): 5, (2, 3): 3}
    assert len({r.word for r in got}) == 6
