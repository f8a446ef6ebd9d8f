import hashlib
import random
import re

import pytest

from campus.llm import fill_in_middle as module
from campus.llm.fill_in_middle import check_restoration, fill_in_middle, output_texts, restored_parts
from tests.llm.corpus import frame, prose


def rearranged(doc_id, text):
    """The result for one document, by the definition and over code points."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sizes", [(1 << 16, 1 << 20), (5, 7)])
def test_outputs_and_restored_texts(spark, monkeypatch, sizes):
    monkeypatch.setattr(module, "PIECE_BYTES", sizes[0])
    monkeypatch.setattr(module, "BLOCK_BYTES", sizes[1])
    rng = random.Random(9)
    signs = ["a", "Bc", " ", "<", ">", "P", "S", "M", "é", "漢", "\U0001f600", "\n", "1"]
    texts = [prose(rng, rng.randint(1, 40)) for _ in range(60)]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(200)]
    texts += [None, "", "a <P> b", "<S>", "x", "long words " * (20000 if sizes[0] > 5 else 50)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, "another text under the same id")]
    pieces = fill_in_middle(frame(spark, rows, extra=True))
    want = [(i, *rearranged(i, text), text or "") for i, text in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = sorted(map(tuple, check_restoration(pieces).collect()), key=repr)
    assert got == sorted(((*w[:5], sha(w[5]), sha(w[6])) for w in want), key=repr)
    assert sorted(map(tuple, output_texts(pieces).collect())) == sorted((w[0], w[2], w[5]) for w in want)


def test_markers_across_pieces():
    output = "<P>ab<<S>cd<S<M>e".encode()
    for size in range(1, len(output)):
        pieces = [output[i:i + size] for i in range(0, len(output), size)]
        found = [b"", b"", b""]
        for part, piece in restored_parts(pieces, "psm"):
            found[part] += piece
        assert found == [b"ab<", b"e", b"cd<S"]


def test_no_rows_and_null_ids(spark):
    assert check_restoration(fill_in_middle(frame(spark, []))).count() == 0
    rows = check_restoration(fill_in_middle(frame(spark, [(None, "some text")] * 3))).collect()
    assert len(rows) == 3 and {r.restored_sha256 for r in rows} == {sha("some text")}
