import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from campus.llm import tokens
from campus.llm.tokens import PieceEncoder, pack_ranks, tokenized_documents, unpack_ranks
from tests.llm.corpus import frame, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ranks_survive_packing():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype("<u4")
        control, data = pack_ranks(ranks)
        assert len(control) == -(-n // 4) and len(data) <= 4 * n
        assert unpack_ranks(control, data, n).tolist() == ranks.tolist()


def test_pieces_give_the_ids_of_the_whole_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\r", "'s", "'", "1", "é", " ", "　", "\x1c", "\x85", "!",
             "<|endoftext|>", "​", "\x00", "漢", "\U0001f600", " the", " word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["x" * 5000]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)


def test_early_pieces_stay_when_too_many_are_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 60)
    monkeypatch.setattr(tokens, "KEPT_PIECES", 20, raising=False)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    encoder.encode([" the of and"])
    for i in range(50):
        text = " the" + "".join(f" word{chr(97 + i % 26)}{chr(97 + j)}" for j in range(26))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want
        assert len(encoder) <= 60 and {" the", " of", " and"} <= set(encoder)


def test_files_hold_every_document_in_order(spark):
    rng = random.Random(3)
    rows = [(i * 7 % 50, prose(rng, rng.randint(1, 60))) for i in range(50)]
    rows += [(50, None), (51, ""), (52, " \n\n  tail "), (-5, "long " * 20000)]
    got = sorted(map(tuple, tokenized_documents(frame(spark, rows, extra=True), TOKENIZER).collect()))
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_repeated_rows_and_no_rows(spark):
    docs = frame(spark, [(1, "one two"), (1, "one two"), (None, "one")])
    got = sorted(r.start for r in tokenized_documents(docs, TOKENIZER).collect())
    assert len(got) == 3 and got[0] == 0
    assert tokenized_documents(docs.limit(0), TOKENIZER).count() == 0
