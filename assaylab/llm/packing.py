"""Pack tokenised documents into training sequences of fixed length.

What matters for packing is how many pieces there are of each length, and that table is no
longer than a sequence, whatever the corpus holds. The plan is therefore made on counts:
for each length the gap it leaves is looked up among single lengths, sums of two and sums of
three, and the combination that fills it exactly is used as often as all its members last.
Everything else goes best-fit into the smallest gap that takes it. Spark then
numbers the pieces of each length and reads their places off the plan.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .tables import read, saved

SEQUENCE_TOKENS = 1024
#: Put behind every document.
END_ID = 2
#: A text with this string has this id in its place.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: How the vocabulary's byte-level BPE splits a text before it merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_HELD_WORDS = 300_000


class _Encoder(dict):
    """Token ids (packed uint32) of `` word``, remembered for the words met lately."""

    def __init__(self, ranks: str):
        import tiktoken

        super().__init__()
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _HELD_WORDS:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed."""
        return np.array([END_OF_TEXT_ID], "<u4").tobytes().join(map(self._plain, text.split(END_OF_TEXT)))

    def _plain(self, text: str) -> bytes:
        """A text may be cut before a space that a word follows: no token spans that border."""
        first, *rest = text.split(" ")
        if all(rest) and not any(map(str.isspace, (w[0] for w in rest))):
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        return self._ids(text)


def _pieces(ranks: str, size: int, end_id: int):
    """Token ids of each text in pieces, numbered by length within the task."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, task = _Encoder(ranks), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc.as_py(), k, a, b - a, ids[4 * a : 4 * b], task, seen[b - a]))
                    seen[b - a] += 1
                held += n
                if held > 1_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)
    return run


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])


def _batch(rows) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_PIECE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)


#: Shares of the exact complements that are tried, from all of them down.
HELD_BACK_STEPS = 32

Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """``(lengths, times)``: fill sequences of ``size`` with ``counts[length]`` pieces of each length.

    Exact complements are found from the longest length down, and those of few and long pieces are used first.
    The last of them would use up short pieces that fill what best fit leaves open. So many are
    held back as give the fewest sequences in all; among equal plans, the one with more exact complements counts.
    """
    have = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    exact = sorted(_exact_complements(have.copy(), size), key=lambda found: (len(found[0]), -min(found[0])))
    sequences = lambda plan: sum(times for _, times in plan)
    best: Plan | None = None
    for upto in sorted({len(exact) * k // HELD_BACK_STEPS for k in range(1, HELD_BACK_STEPS + 1)}, reverse=True):
        left = have.copy()
        for lengths, times in exact[:upto]:
            np.subtract.at(left, list(lengths), times)
        plan = exact[:upto] + _best_fit(left, size)
        if best is None or sequences(plan) < sequences(best):
            best = plan
    return best or []


def _exact_complements(have: np.ndarray, size: int) -> Plan:
    """Sequences that one to four pieces fill to the last token; takes them out of ``have``."""
    plan: Plan = []

    def pair(total: int, taken: tuple[int, ...]) -> tuple[int, ...] | None:
        """Two lengths with this sum that are there besides those taken; the longest first."""
        a = np.arange(total - 1, (total - 1) // 2, -1)
        left = have[: total + 1].copy()
        for x in taken:
            if x <= total:
                left[x] -= 1
        fits = np.flatnonzero((left[a] > 0) & (left[total - a] > (a == total - a)))
        return (int(a[fits[0]]), int(total - a[fits[0]])) if len(fits) else None

    def complement(length: int) -> tuple[int, ...] | None:
        gap = size - length
        if gap == 0:
            return ()
        if have[gap] > (gap == length):
            return (gap,)
        if found := pair(gap, (length,)):
            return found
        for a in np.flatnonzero(have[:gap])[::-1].tolist():
            if a * 3 < gap:
                break
            if have[a] > (a == length) and (rest := pair(gap - a, (length, a))):
                return (a, *rest)
        return None

    for length in range(size, 0, -1):
        while have[length] and (rest := complement(length)) is not None:
            lengths = (length, *rest)
            times = min(int(have[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                have[x] -= times
            plan.append((lengths, times))
    return plan


def _best_fit(have: np.ndarray, size: int) -> Plan:
    """From the longest piece down, put each into the smallest gap that takes it."""
    gaps: dict[int, list[tuple]] = defaultdict(list)  # room left: sequences begun, as (lengths, times)
    for length in range(size, 0, -1):
        left = int(have[length])
        while left:
            room = next((g for g in range(length, size) if gaps[g]), None)
            if room is None:
                fit = size // length
                full, odd = divmod(left, fit)
                for n, times in ((fit, full), (odd, 1)):
                    if n and times:
                        gaps[size - n * length].append(((length,) * n, times))
                break
            lengths, times = gaps[room].pop()
            used = min(times, left)
            if times > used:
                gaps[room].append((lengths, times - used))
            gaps[room - length].append(((*lengths, length), used))
            left -= used
    return [found for room in gaps.values() for found in room]


def _places(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """``(length, from, to, sequence, offset)``: where pieces number ``from`` to ``to`` of a length go."""
    rows, seen, sequence = [], defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, seen[length], seen[length] + times - 1, sequence, offset))
            seen[length] += times
            offset += length
        sequence += times
    return rows


def pack(docs: DataFrame, ranks: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of all documents, packed into as few sequences of ``size`` tokens as it can.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is the path of a
    byte-level BPE vocabulary in tiktoken's format, readable on every executor. A document that
    fits stays whole; a longer one is cut into pieces of ``size``, of which the first may be
    shorter. Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(docs.mapInArrow(
        _pieces(ranks, size, end_id),
        "doc_id long, piece int, start long, length long, ids binary, task int, nth long"), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = bounded_broadcast(saved(
        by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-offsets"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(_places(plan_sequences(counts, size)),
                                   "length long, low long, high long, first long, offset long")
    placed = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    return placed.join(F.broadcast(places), "length").where("rank between low and high").select(
        "doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids."""
    packed = pack(read(spark, root, "documents"), default_ranks())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
