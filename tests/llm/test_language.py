import random

from campus.llm.language import in_known_language, infer_languages, learn_languages, with_language
from tests.llm.corpus import frame, prose


def corpus(spark):
    rng = random.Random(7)
    return frame(spark, [(i, prose(rng, 30, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(80)])


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    model = learn_languages(corpus(spark))
    rows = [(i, prose(rng, 12, "en" if i % 2 else "de"), "de") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "12 + 34 !"), (103, "### das haus 99 steht ###")]
    got = {r.doc_id: r for r in with_language(frame(spark, rows, extra=True), *model, kept=["doc_id"]).collect()}
    assert sum(got[i].lang_pred == ("en" if i % 2 else "de") for i in range(60)) >= 59
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (100, 101, 102))
    assert got[103].lang_pred == "de" and all(0 <= r.score <= 1 for r in got.values())


def test_a_bilingual_text_has_both_languages(spark):
    rng = random.Random(9)
    langs, probabilities = learn_languages(corpus(spark))
    shares = infer_languages(prose(rng, 60, "en") + " " + prose(rng, 30, "de"), probabilities)
    assert len(shares) == 2 and 0.5 < shares[langs.index("en")] < 0.85
    assert infer_languages(prose(rng, 60, "en"), probabilities) == {langs.index("en"): 1.0}


def test_only_texts_in_no_language_are_rejected(spark):
    docs = corpus(spark).union(frame(spark, [(200, "people walk near the river"), (201, "123"), (202, None, "en")]))
    got = {r.doc_id: r.lang for r in in_known_language(docs).collect()}
    assert set(got) == {*range(80), 200} and got[200] == "en"
    # Nothing to learn from: no language is known.
    assert in_known_language(frame(spark, [(1, "some words")])).count() == 1
    assert in_known_language(docs.limit(0)).count() == 0


def test_texts_stay_if_no_language_is_known(spark):
    docs = frame(spark, [(1, "some words"), (2, "12 3"), (3, None), (4, "слово")])
    assert sorted(r.doc_id for r in in_known_language(docs).collect()) == [1, 4]


def test_random_letters_are_rejected(spark):
    rng = random.Random(12)
    # Random letters, made up for this test, against texts in the learnt languages that name none.
    noise = [(300 + i, "".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=2000))) for i in range(5)]
    clean = [(400 + i, prose(rng, 1 + 10 * i, "en" if i % 2 else "de")) for i in range(20)]
    got = {r.doc_id for r in in_known_language(corpus(spark).union(frame(spark, noise + clean))).collect()}
    assert got == {*range(80), *range(400, 420)}
