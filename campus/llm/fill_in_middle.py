"""Fill-in-the-middle training texts: a text's middle moves behind its end.

Each text is cut into prefix, middle and suffix at random units (runs of ASCII
letters and single other characters) and written in another order, with a marker
before each part. Long texts never travel whole: every text becomes pieces, keyed
by document and place in the output. Spark partitions them by document and sorts
them by place, so one pass over each partition sees every output in order. The
same pieces, sorted back, restore the texts.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.llm.shingles import text_slices

PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")
# The order of the marked parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

PIECE_BYTES = 1 << 16
BLOCK_BYTES = 1 << 20
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Bytes that continue a character in UTF-8.
CONTINUES = np.zeros(256, dtype=bool)
CONTINUES[0x80:0xC0] = True

DOCUMENT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{DOCUMENT}, position int, piece binary"


def unit_starts(data: np.ndarray, start: int) -> np.ndarray:
    """Places in the block of UTF-8 bytes from ``start`` on where a unit begins."""
    block = data[start:start + BLOCK_BYTES]
    letter = IS_LETTER[block]
    begins = ~CONTINUES[block]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    if start and letter[0] and IS_LETTER[data[start - 1]]:
        begins[0] = False
    return np.flatnonzero(begins) + start


class Units:
    """The units of a text, counted block by block."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, dtype=np.uint8)
        self.first = unit_starts(self.data, 0) if len(text) else np.zeros(0, dtype=np.int64)
        later = [len(unit_starts(self.data, start)) for start in range(BLOCK_BYTES, len(text), BLOCK_BYTES)]
        self.before = np.cumsum([0, len(self.first), *later])

    def __len__(self) -> int:
        return int(self.before[-1])

    def offset(self, n: int) -> int:
        """The number of bytes that the first ``n`` units take."""
        if n == len(self):
            return len(self.data)
        block = int(np.searchsorted(self.before, n, side="right")) - 1
        starts = unit_starts(self.data, block * BLOCK_BYTES) if block else self.first
        return int(starts[n - self.before[block]])


def characters(text: bytes) -> int:
    return int(np.count_nonzero(~CONTINUES[np.frombuffer(text, dtype=np.uint8)]))


def rearrange(text: bytes, doc_id: int | None, seed: int) -> tuple[tuple, list[bytes]]:
    """n, form, prefix_chars and middle_chars of a text, and its output's parts in order."""
    units = Units(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    cut_1, cut_2, plain, suffix_first = struct.unpack(">4I", digest[:16])
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(marker in text for marker in MARKERS):
        return (len(units), PLAIN, None, None), [text]
    cuts = sorted(cut % (len(units) + 1) for cut in (cut_1, cut_2))
    start, end = map(units.offset, cuts)
    parts = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return ((len(units), form, characters(parts[PREFIX]), characters(parts[MIDDLE])),
            [marker + parts[marker] for marker in FORMS[form]])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rearranged texts of ``docs`` (doc_id, text) as pieces in output order.

    Each row of ``docs`` is a document of its own, numbered by ``row``, so repeated
    and null ids do no harm. Returns that number, doc_id, n (units), form (plain,
    psm or spm), prefix_chars and middle_chars (null if plain), position and piece.
    Pieces are partitioned by document and sorted by position. Texts that are
    empty or hold a marker stay plain; null counts as empty. The same doc_id and
    text always give the same output.
    """
    def cut(batches):
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                    about, parts = rearrange(text or b"", doc_id, seed)
                    pieces = (x[i:i + PIECE_BYTES] for x in parts for i in range(0, max(1, len(x)), PIECE_BYTES))
                    rows += [(row, doc_id, *about, position, piece) for position, piece in enumerate(pieces)]
                yield batch_of(rows, PIECES)

    pieces = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)
    return pieces.repartition("row").sortWithinPartitions("row", "position")


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """A record batch of ``rows``; ``schema`` names columns and types as Spark does."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def documents_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Each document's own columns and its pieces, from batches in output order.

    Pieces are read as they come, so a document may be longer than a batch.
    """
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    for about, group in groupby(rows(), key=lambda row: row[:6]):
        yield about, (row[-1] for row in group)


def restored_parts(pieces: Iterable[bytes], form: str) -> Iterator[tuple[int, bytes]]:
    """Pieces of the original text with the place of their part in it.

    Reads only the output and its form. A marker may lie across two pieces.
    """
    if form == PLAIN:
        yield from ((0, piece) for piece in pieces)
        return
    place = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    ahead, part, held = list(FORMS[form]), 0, b""
    for piece in pieces:
        held += piece
        while ahead and (at := held.find(ahead[0])) >= 0:
            yield part, held[:at]
            held = held[at + len(ahead[0]):]
            part = place[ahead.pop(0)]
        # The end may be the start of a marker.
        sure = max(0, len(held) - 2) if ahead else len(held)
        yield part, held[:sure]
        held = held[sure:]
    yield part, held


def output_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and the whole rearranged text of each document."""
    def join(batches):
        for (_, doc_id, _, form, *_), parts in documents_of(batches):
            yield batch_of([(doc_id, form, b"".join(parts))], "doc_id long, form string, text binary")

    return (pieces.mapInArrow(join, "doc_id long, form string, text binary")
            .withColumn("text", F.col("text").cast("string")))


def check_restoration(pieces: DataFrame) -> DataFrame:
    """SHA-256 digests of each output and of the text restored from it.

    ``pieces`` comes from ``fill_in_middle``. One pass reads the outputs and cuts them
    into the parts of the original. These are sorted back inside their partition,
    and a second pass reads the restored texts. No text is ever held whole.
    """
    restored = f"{DOCUMENT}, part int, position int, piece binary, output_sha256 string"

    def read_outputs(batches):
        rows, size = [], 0
        for about, parts in documents_of(batches):
            digest = hashlib.sha256()

            def seen():
                for piece in parts:
                    digest.update(piece)
                    yield piece

            for position, (part, piece) in enumerate(restored_parts(seen(), about[3])):
                if piece:
                    rows.append((*about, part, position, piece, None))
                    size += len(piece)
                if size >= BLOCK_BYTES:
                    yield batch_of(rows, restored)
                    rows, size = [], 0
            # The last row of each document carries the output's digest.
            rows.append((*about, 3, 0, b"", digest.hexdigest()))
            size += 100
        yield batch_of(rows, restored)

    result = f"{DOCUMENT}, output_sha256 string, restored_sha256 string"

    def read_restored(batches):
        digest = hashlib.sha256()
        for batch in batches:
            rows = []
            for *about, part, _, piece, output_sha256 in zip(*(column.to_pylist() for column in batch.columns)):
                digest.update(piece)
                if part == 3:
                    rows.append((*about, output_sha256, digest.hexdigest()))
                    digest = hashlib.sha256()
            yield batch_of(rows, result)

    return (pieces.mapInArrow(read_outputs, restored).sortWithinPartitions("row", "part", "position")
            .mapInArrow(read_restored, result).drop("row"))


def middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the outputs and of the restored texts."""
    return check_restoration(fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet")))
