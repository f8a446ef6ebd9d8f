import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from campus.llm.packing import best_fit, pack_sequences, packed_pieces, whole_groups
from tests.llm.corpus import frame, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, limits, weights):
    """Vector best-fit, piece by piece: what each sequence holds."""
    bins = []
    for length in sorted(lengths, reverse=True):
        size = (length, 1, length ** 2)
        fitting = [b for b in bins if all(r >= s for r, s in zip(b[0], size))]
        if fitting:
            chosen = min(fitting, key=lambda b: sum(w * ((r - s) / x) ** 2 for w, r, s, x in
                                                    zip(weights, b[0], size, limits)))
        else:
            chosen = [list(limits), []]
            bins.append(chosen)
        chosen[0] = [r - s for r, s in zip(chosen[0], size)]
        chosen[1].append(length)
    return Counter(tuple(b[1]) for b in bins)


@pytest.mark.parametrize("documents,attention", [(None, None), (3, None), (None, 1500), (4, 2000)])
def test_plan_equals_packing_piece_by_piece(documents, attention):
    rng = random.Random(10)
    weights = (1.0, 0.013, 0.017)
    for _ in range(20):
        lengths = [rng.randint(1, rng.choice([5, 38])) for _ in range(rng.randint(1, 300))]
        plan = best_fit(Counter(lengths), 50, documents, attention, weights)
        held, numbers = defaultdict(list), Counter()
        for length in lengths:
            sequence, offset = plan.place(np.array([length]), np.array([numbers[length]]))
            numbers[length] += 1
            held[int(sequence[0])].append((int(offset[0]), length))
        for pieces in held.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        got = Counter(tuple(n for _, n in pieces) for pieces in held.values())
        assert got == one_by_one(lengths, (50, documents or 50, attention or 2500), weights)


def test_a_piece_that_fits_nowhere():
    with pytest.raises(ValueError):
        best_fit({10: 1}, 50, attention=99)


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 4]
    for size in range(1, 9):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + size]}) for i in range(0, 8, size)]
        found = [b.column("k").to_pylist() for b in whole_groups(batches, "k")]
        assert sum(found, []) == keys and sum(len(set(f)) for f in found) == 4


def test_every_text_is_packed_whole(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.choice([1, 5, 20, 60, 200]))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "x"), (7, rows[7][1]), (None, "some words"), (153, "long text " * 3000)]
    sequences = pack_sequences(frame(spark, rows, extra=True), TOKENIZER, tokens=100, documents=12).cache()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)]
        want += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    pieces = packed_pieces(sequences).collect()
    assert sorted((tuple(r)[:5] for r in pieces), key=repr) == sorted(want, key=repr)
    held = sequences.collect()
    assert all(len(s.ids) <= 400 and len(s.pieces) <= 12 for s in held)
    assert all(4 * sum(p.length for p in s.pieces) == len(s.ids) for s in held)
    assert len({s.sequence_id for s in held}) == len(held) <= 1.05 * sum(w[3] for w in want) / 100 + 1


def test_no_rows(spark):
    assert packed_pieces(pack_sequences(frame(spark, []), TOKENIZER)).count() == 0
