"""Token files: frequency-ranked token ids in a byte-aligned variable-length code.

The most frequent token of the corpus gets rank 0, so most ranks fit in one
byte. A rank takes one to four data bytes. Its length goes into separate
control bytes, two bits for each rank, so a reader finds all lengths by table
lookup and never scans the data bytes.

A token folder holds two Parquet tables. ``documents`` has one row for each
document, in ascending ``doc_id`` order across its files: doc_id, n_tokens and
the binary columns ``control`` and ``data``. ``ranks`` lists the token id of
each rank.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.llm.tables import add_range_starts, new_folder, write_in_order, write_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# Token boundaries always fall between a character that is not white space and
# a following blank or line feed, and between a letter and a following ASCII
# character that is none. So texts can be cut there and each piece encoded once.
# A cut is only made after a character that no Unicode version counts as white
# space, and after letters that all versions count as such.
ANY_SPACE = r"\s\x1c-\x1f\x85\xa0\u180e\u200b\u2060\ufeff"
LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PIECE = re.compile(rf"[ \n]?[{LETTERS}]+(?![^\x00-@\[-`{{-\x7f])"
                   rf"|[ \n]?[^ \n]*(?:(?<=[{ANY_SPACE}])[ \n][^ \n]*)*")
# Pieces that recur are mostly met early, so the first ones stay when there are too many.
REMEMBERED_PIECES = 300_000
KEPT_PIECES = 100_000
REMEMBERED_LENGTH = 48

# Row s marks the first s + 1 of four little-endian bytes.
KEPT_BYTES = np.tril(np.ones((4, 4), dtype=bool))
# The four two-bit sizes of every control byte.
SIZES = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8)) & 3


class PieceEncoder(dict):
    """Token ids of text pieces as bytes, remembered for pieces that recur."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a blank as U+0120.
        self.starts_with_blank = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_with_blank[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.unknown: set[str] = set()

    def __missing__(self, piece: str) -> None:
        self.unknown.add(piece)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Those with one blank, at the start, go through the
        tokenizer as one text, which is cut again where a token starts with it."""
        words = [p for p in pieces if p.rfind(" ") == 0]
        ids = np.array(self.tokenizer.encode("".join(words), add_special_tokens=False).ids, dtype="<u4")
        cuts = np.flatnonzero(self.starts_with_blank[ids]) * 4
        if len(cuts) == len(words):
            coded, cuts = ids.tobytes(), [*cuts.tolist(), None]
            self.update(zip(words, map(coded.__getitem__, map(slice, cuts, cuts[1:]))))
            pieces = [p for p in pieces if p.rfind(" ") != 0]
        self.update(zip(pieces, (np.array(x.ids, dtype="<u4").tobytes() for x in
                                 self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [PIECE.findall(text) for text in texts]
        coded = [list(map(self.__getitem__, p)) for p in pieces]
        new = list(self.unknown)
        self.unknown.clear()
        if new:
            self.learn(new)
            for found, p in zip(coded, pieces):
                at = -1
                for _ in range(found.count(None)):
                    at = found.index(None, at + 1)
                    found[at] = self[p[at]]
        result = [b"".join(x) for x in coded]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self[piece]
        if len(self) > REMEMBERED_PIECES:
            for piece in list(islice(self, KEPT_PIECES, None)):
                del self[piece]
        return result


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return PieceEncoder(tokenizer_json)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    sizes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        sizes[:len(ranks)] += ranks > limit
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[KEPT_BYTES[sizes[:len(ranks)]]]
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` coded."""
    sizes = SIZES[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    wide = np.zeros((n, 4), dtype=np.uint8)
    wide[KEPT_BYTES[sizes]] = np.frombuffer(data, dtype=np.uint8)
    return wide.view("<u4").reshape(-1)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and the token ids of each whole text, ``end_id`` appended."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        # Spark runs one Python worker on each core; the tokenizer's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = piece_encoder(tokenizer_json.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([x + end for x in ids], pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each token id occurs in all documents."""
    def count(batches):
        totals = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write a token folder.

    A null text is encoded like an empty one: only ``end_id``. Rows with the
    same ``doc_id`` each get a row of their own; null ids come first.
    """
    tokens = write_table(tokenize(docs, tokenizer_path, end_id), "token-ids", compression="zstd")
    # At most one row for each id of the vocabulary.
    by_rank = [r["id"] for r in count_ids(tokens).orderBy(F.desc("n"), "id").collect()]
    docs.sparkSession.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(
        f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, dtype="<u4")
    rank_of[by_rank] = np.arange(len(by_rank), dtype="<u4")

    def code(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in rows.column("ids")]
                packed = [pack_ranks(rank_of[x]) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x[0] for x in packed], pa.binary()), pa.array([x[1] for x in packed], pa.binary())],
                    names=["doc_id", "n_tokens", "control", "data"])

    coded = tokens.mapInArrow(code, "doc_id long, n_tokens long, control binary, data binary")
    write_in_order(coded, ["doc_id"], "n_tokens", "start", f"{path}/documents", keys=tokens)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [by_rank[unpack_ranks(c.as_buffer(), d.as_buffer(), n.as_py())].tobytes() for c, d, n in
                       zip(rows.column("control"), rows.column("data"), rows.column("n_tokens"))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    placed = add_range_starts(spark.read.parquet(f"{path}/documents"), "n_tokens", "start")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and report what a reader finds in them."""
    path = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents through the token files: positions, lengths and checksums."""
    return tokenized_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
