"""Packing documents into training sequences of a fixed length.

Pieces are placed by vector best-fit, longest first. Each open sequence has room
left in three respects: tokens, documents and attention cost (squared lengths).
A piece goes where all three suffice and the least weighted room remains.

Only a piece's length matters for this, so the plan is made from the counts of
all lengths, and sequences filled alike are planned together. Then each piece is
numbered among those of its length, and the plan says where this number goes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus.llm.shingles import text_slices
from campus.llm.tables import small_or_shuffled, write_table
from campus.llm.tokens import TOKENIZER_FILE, piece_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
# How much room left in tokens, documents and attention cost weighs.
WEIGHTS = (1.0, 0.01, 0.01)

PIECE = "doc_id long, piece int, start long, length int, ids binary"
SEQUENCE = "sequence_id long, ids binary, pieces array<struct<doc_id long, piece int, start long, length int, offset int>>"


class Plan(NamedTuple):
    """Where pieces go, as parallel arrays sorted by length and first number.

    Pieces of ``length`` numbered from ``first`` on fill ``sequences`` sequences from
    ``sequence`` on, with ``each`` of them side by side from ``offset`` on.
    """
    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its place there."""
        key = (self.length << 40) + self.first
        at = np.searchsorted(key, (length << 40) + number, side="right") - 1
        beyond = number - self.first[at]
        return self.sequence[at] + beyond // self.each[at], self.offset[at] + beyond % self.each[at] * length


def best_fit(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
             attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS) -> Plan:
    """Plan sequences for ``counts`` pieces of each length.

    A sequence holds at most ``tokens`` tokens and ``documents`` pieces, whose squared
    lengths add up to at most ``attention``. The last two have no limit by default.
    A piece that fits into no empty sequence raises an error.
    """
    full = np.array([tokens, documents or tokens, attention or tokens ** 2], dtype=np.int64)
    scale = np.sqrt(weights) / full
    room, copies = full[None, :], np.array([np.iinfo(np.int64).max])
    # Row 0 stands for the sequences not begun. The others' contents are (length, number of pieces).
    contents: list[tuple[tuple[int, int], ...]] = [()]
    for length in sorted(counts, reverse=True):
        size = np.array([length, 1, length ** 2], dtype=np.int64)
        if (size > full).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        left = counts[length]
        while left:
            after = room - size
            fits = (after >= 0).all(axis=1) & (copies > 0)
            best = int(np.where(fits, ((after * scale) ** 2).sum(axis=1), np.inf).argmin())
            # One more piece of the same length leaves still less room, so it goes to the same sequence.
            each = min(left, int((room[best] // size).min()))
            filled = min(int(copies[best]), left // each)
            left -= filled * each
            copies[best] -= filled * (best > 0)
            room = np.vstack([room, room[best] - each * size])
            copies = np.append(copies, filled)
            contents.append((*contents[best], (length, each)))
    slots, numbered, sequence = [], dict.fromkeys(counts, 0), 0
    for alike, held in zip(copies[1:].tolist(), contents[1:]):
        offset = 0
        for length, each in held if alike else ():
            slots.append((length, numbered[length], each, sequence, offset))
            numbered[length] += alike * each
            offset += each * length
        sequence += alike
    return Plan(*np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T)


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Two bytes if they hold every id of the vocabulary, else four."""
    from tokenizers import Tokenizer
    ids = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values()
    return 2 if max(end_id, *ids) < 1 << 16 else 4


def cut_pieces(docs: DataFrame, tokenizer_path: str, tokens: int, end_id: int, width: int) -> DataFrame:
    """The token ids of each text, ``end_id`` appended, in pieces of at most ``tokens``.

    Only the first piece of a text may be shorter. ``nth`` counts the earlier
    pieces of the same length in the same ``block`` of rows. An id takes as many
    bytes as ``width`` says, so that less is written and shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = piece_encoder(tokenizer_json.value)
        seen = np.zeros(tokens + 1, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                rows = []
                for doc_id, found in zip(part.column("doc_id").to_pylist(), ids):
                    found = np.append(np.frombuffer(found, dtype="<u4"), np.uint32(end_id)).astype(f"<u{width}")
                    limits = [0, *range((len(found) - 1) % tokens + 1, len(found) + 1, tokens)]
                    rows += [(doc_id, i, a, b - a, found[a:b].tobytes()) for i, (a, b) in enumerate(zip(limits, limits[1:]))]
                columns = list(zip(*rows))
                nth, seen = number_by_length(np.array(columns[3]), seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                     pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.binary()), pa.array(nth),
                     pa.repeat(pa.scalar(TaskContext.get().partitionId(), pa.int64()), len(rows))],
                    names=["doc_id", "piece", "start", "length", "ids", "nth", "block"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, f"{PIECE}, nth long, block long")


def number_by_length(lengths: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal ``lengths`` in order, from ``seen`` of each length on; also the new counts."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    starts = np.cumsum(counts) - counts
    nth = np.empty(len(lengths), dtype=np.int64)
    nth[order] = np.arange(len(lengths)) - starts[lengths[order]] + seen[lengths[order]]
    return nth, seen + counts


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that rows with the same ``key`` stay together."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        last = pc.index(batch.column(key), batch.column(key)[-1]).as_py()
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held


def pack_sequences(docs: DataFrame, tokenizer_path: str | None = None, tokens: int = SEQUENCE_TOKENS,
                   documents: int | None = None, attention: int | None = None,
                   weights: tuple[float, float, float] = WEIGHTS, end_id: int = END_ID) -> DataFrame:
    """Write all texts of ``docs`` (doc_id, text) as sequences of token ids.

    Returns one row for each sequence: sequence_id, ids (little-endian unsigned
    32-bit integers) and pieces, which say what stands at which offset. Texts longer
    than ``tokens`` are cut, all others stay whole. A null text counts as empty and
    is only ``end_id``. Repeated rows and null ids are packed like any other row.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    width = id_width(tokenizer_path, end_id)
    pieces = write_table(cut_pieces(docs, tokenizer_path, tokens, end_id, width), "pieces", compression="zstd")
    blocks = write_table(pieces.groupBy("length", "block").agg(F.count("*").alias("pieces")), "piece-counts")
    # At most one count for each length up to that of a sequence.
    counts = {r["length"]: r["pieces"] for r in blocks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(best_fit(counts, tokens, documents, attention, weights))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = small_or_shuffled(blocks.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))
                                             .alias("earlier")))

    def place(batches):
        for batch in batches:
            sequence, offset = plan.value.place(batch.column("length").to_numpy().astype(np.int64),
                                                batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset.astype(np.int32))],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    placed = (pieces.join(starts, ["length", "block"])
              .select("doc_id", "piece", "start", "length", "ids", (F.col("nth") + F.col("earlier")).alias("number"))
              .mapInArrow(place, f"{PIECE}, sequence_id long, offset int"))

    def join(batches):
        for batch in whole_groups(batches, "sequence_id"):
            sequence = batch.column("sequence_id").to_numpy()
            limits = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence))
            about = ["doc_id", "piece", "start", "length", "offset"]
            inside = pa.StructArray.from_arrays([batch.column(c) for c in about], about)
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=f"<u{width}").astype("<u4").tobytes()
            ends = np.append(0, np.cumsum(batch.column("length").to_numpy(), dtype=np.int64) * 4)[limits]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sequence[limits[:-1]]), pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(limits, pa.int32()), inside)], names=["sequence_id", "ids", "pieces"])

    return write_table(placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
                       .mapInArrow(join, SEQUENCE), "sequences", compression="zstd")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids there."""
    return (sequences.select("sequence_id", "ids", F.inline("pieces"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                    F.crc32(F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))).alias("ids_crc32"),
                    "sequence_id", F.col("offset").cast("long").alias("offset")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_pieces(pack_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet")))
