"""Small made-up corpora for the tests, with odd rows among ordinary ones."""

import random

WORDS = {
    "en": "the house stands near a river and people walk there with their children when it rains".split(),
    "de": "das haus steht nahe einem fluss und die leute gehen dort mit ihren kindern wenn es regnet".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string"
# Names that operators use themselves; a caller's columns must not disturb them.
CLASHING = "size long, kept string, band int, words string, component_id string, score string, start string"


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    """Words with endings of their own, so that two texts share few shingles."""
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def frame(spark, rows, extra: bool = False):
    rows = [(*r, *[None] * (4 - len(r))) for r in rows]
    if not extra:
        return spark.createDataFrame(rows, SCHEMA)
    return spark.createDataFrame([(*r, 7, "x", 1, "y", "z", "s", "t") for r in rows], f"{SCHEMA}, {CLASHING}")
