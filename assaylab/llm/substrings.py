"""Remove passages that another document already holds, by recompression.

Each text is parsed bottom-up in rounds: runs of one word get a common name, then in every
round certain neighbouring names are joined under a new one. A name is a hash of what it
stands for, so all tasks agree on it without asking each other, and whether two neighbours
are joined depends on these two alone. Equal passages therefore get equal names inside,
whatever stands around them.

High-level names that occur in one document only rule out every window that contains them,
so most of the corpus is settled by one small exchange of names. The windows that are left
are compared by their own hashes, and each goes to the smallest ``doc_id`` that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import BLANK_SEPARATED, Words, mix, slices, split_words, window_hashes

WINDOW = 50
ROUNDS = 7

#: Bytes of text whose names one task compares. A larger table gets more tasks, not larger ones.
BLOCK_TEXT = 32 << 20

_FAR = np.int64(1) << 40
_ENTRY = np.dtype([("name", "<u8"), ("doc", "<i8")])


def parse(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level names of all texts with the words ``[low, high)`` that decide each.

    Any text that has these words in a row gets the same name there. Where the parse looked
    at a border of the text, the stretch is endless, since no other text need repeat that.
    """
    name = words.hash
    text = np.repeat(np.arange(len(words)), words.counts())
    new = np.ones(len(name) + 1, bool)
    new[1:-1] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    cut = np.flatnonzero(new)
    if len(name) == 0:
        return name, np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = cut[:-1] - 1, cut[1:] + 1
    name = mix(name[cut[:-1]] + np.diff(cut).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    text = text[cut[:-1]]
    for k in range(rounds + 1):
        edge = text[1:] != text[:-1]
        opens, closes = np.concatenate(([True], edge)), np.concatenate((edge, [True]))
        if k == 0:  # a run at a border may go on in another text
            low, high = np.where(opens, -_FAR, low), np.where(closes, _FAR, high)
            continue
        left = (mix(name + np.uint64(k)) & np.uint64(1)).astype(bool)
        joins = np.concatenate((left[:-1] & ~left[1:] & ~edge, [False]))
        joined = np.concatenate(([False], joins[:-1]))
        after = np.concatenate((np.arange(1, len(name)), [0]))
        before = np.arange(-1, len(name) - 1)
        near = np.where(left, after, before)  # the neighbour that decided what became of this one
        alone = np.where(left, closes, opens)
        low, high = (np.where(alone, -_FAR, np.minimum(low, low[near])), np.where(alone, _FAR, np.maximum(high, high[near])))
        name = np.where(joins, mix(name * np.uint64(0x9E3779B97F4A7C15) + name[after]), name)
        keep = ~joined
        name, low, high, text = name[keep], low[keep], high[keep], text[keep]
    return name, low, high


def _cells(name: np.ndarray, doc: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Pack ``(name, doc)`` by block of names.

    Of each name the two smallest documents are sent, which is all that others need to know.
    The rest have met a smaller one here; they travel as settled, in cells below zero.
    """
    entry = np.unique(np.rec.fromarrays([name, doc], _ENTRY)) if len(name) else np.zeros(0, _ENTRY)
    first = np.concatenate(([True], entry["name"][1:] != entry["name"][:-1]))[: len(entry)]
    start = np.maximum.accumulate(np.where(first, np.arange(len(entry)), 0))
    block = (entry["name"] % np.uint64(n_blocks)).astype(np.int64)
    block = np.where(np.arange(len(entry)) - start < 2, block, -1 - block)
    order = np.argsort(block, kind="stable")
    used, cut = np.unique(block[order], return_index=True)
    entry, cut = entry[order], np.append(cut, len(entry))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([entry[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
        ["block", "cells"])


def _met(with_first: bool):
    """The names of a block that several documents have, gathered for each of these.

    The smallest document is among them only if ``with_first``.
    """
    def run(table: pa.Table) -> pa.Table:
        entry = np.concatenate([np.frombuffer(c.as_py(), _ENTRY) for c in table["cells"]])
        if table["block"][0].as_py() >= 0:
            entry = np.unique(entry)
            first = np.concatenate(([True], entry["name"][1:] != entry["name"][:-1]))
            single = first & np.concatenate((first[1:], [True]))
            entry = entry[~single if with_first else ~first]
        entry = entry[np.argsort(entry["doc"], kind="stable")]
        docs, cut = np.unique(entry["doc"], return_index=True)
        cut = np.append(cut, len(entry))
        return pa.table([pa.array(docs, pa.int64()), pa.array([entry["name"][a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                        names=["owner", "names"])
    return run


def _by_document(cells: DataFrame, with_first: bool) -> DataFrame:
    met = cells.groupBy("block").applyInArrow(_met(with_first), "owner long, names binary")
    return met.groupBy("owner").agg(F.collect_list("names").alias("names"))


def _valid(part: pa.RecordBatch) -> np.ndarray:
    return part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)


def _send_names(rounds: int, window: int, n_blocks: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), BLANK_SEPARATED)
                name, low, high = parse(words, rounds)
                inside = high - low <= window
                text = np.searchsorted(words.first, low[inside], "right") - 1
                ids = part.column("doc_id").fill_null(0).to_numpy()
                known = _valid(part)[text]
                yield _cells(name[inside][known], ids[text][known], n_blocks)
    return run


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that stay within one text."""
    hashes = window_hashes(words.hash, window)
    last = np.repeat(words.first[1:], words.counts())[: len(hashes)] - window
    start = np.flatnonzero(np.arange(len(hashes)) <= last)
    return start, hashes[start]


def _listed(values: pa.Array, row: int) -> np.ndarray:
    cells = values[row].as_py()
    return np.frombuffer(b"".join(cells), np.uint64) if cells else np.zeros(0, np.uint64)


def _send_windows(rounds: int, window: int, n_blocks: int):
    """Hashes of the windows in which every high-level name also occurs in another document."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), BLANK_SEPARATED)
                name, low, high = parse(words, rounds)
                inside = high - low <= window
                name, low, high = name[inside], low[inside], high[inside]
                single = np.ones(len(name), bool)
                edge = np.searchsorted(low, words.first)
                for d in range(part.num_rows):
                    if edge[d] < edge[d + 1]:
                        own = slice(edge[d], edge[d + 1])
                        single[own] = ~np.isin(name[own], _listed(part.column("names"), d))
                ruled_out = np.zeros(len(words.hash) + 2, np.int64)
                np.add.at(ruled_out, np.maximum(high[single] - window, 0), 1)
                np.add.at(ruled_out, low[single] + 1, -1)
                start, hashes = _windows(words, window)
                text = np.searchsorted(words.first, start, "right") - 1
                left = (np.cumsum(ruled_out)[start] == 0) & _valid(part)[text]
                ids = part.column("doc_id").fill_null(0).to_numpy()
                yield _cells(hashes[left], ids[text[left]], n_blocks)
    return run


def _cut(window: int):
    """Each text without the words that its listed windows cover."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), BLANK_SEPARATED)
                start, hashes = _windows(words, window)
                edge = np.searchsorted(start, words.first)
                gone = np.zeros(len(words.hash) + 1, np.int64)
                for d in np.flatnonzero(part.column("names").is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(edge[d], edge[d + 1])
                    hit = start[own][np.isin(hashes[own], _listed(part.column("names"), d))]
                    gone[hit] += 1
                    gone[hit + window] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                yield _without(part, words, gone)
    return run


def _without(part: pa.RecordBatch, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    """A removed word goes with the blanks behind it."""
    text = part.column("text")
    lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in text.cast(pa.large_binary())], np.int64)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    ends = np.repeat(bounds[1:], words.counts())
    upto = np.minimum(np.append(words.start[1:], len(words.buffer))[: len(gone)], ends)
    change = np.zeros(len(words.buffer) + 1, np.int64)
    np.add.at(change, words.start[gone], 1)
    np.add.at(change, upto[gone], -1)
    keep = np.cumsum(change)[:-1] == 0
    kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
    data = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(words.buffer[keep].tobytes()))
    n_gone = np.concatenate(([0], np.cumsum(gone)))[words.first]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), data.cast(pa.string()), pa.array(words.counts(), pa.int64()), pa.array(np.diff(n_gone), pa.int64())],
        ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Cut out each word that lies in ``window`` words in a row that an earlier document has too.

    Earlier means a smaller ``doc_id``. All documents are judged as they come, not on what is
    left of others. ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    split at blanks and compared unchanged. Returns ``doc_id``, ``text`` (what is left),
    ``n_words`` and ``n_removed``, one row per input row.

    A null text gives an empty one without words. Rows with the same ``doc_id`` do not
    shorten each other. A null ``doc_id`` is neither earlier nor later than any, so its text stays
    whole. Windows are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_TEXT))
    cells = "block int, cells binary"

    def with_names(names: DataFrame) -> DataFrame:
        return docs.join(names, docs.doc_id == names.owner, "left").select("doc_id", "text", "names")

    shared = _by_document(docs.mapInArrow(_send_names(rounds, window, n_blocks), cells), with_first=True)
    later = _by_document(with_names(shared).mapInArrow(_send_windows(rounds, window, n_blocks), cells), with_first=False)
    return with_names(later).mapInArrow(_cut(window), "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as a digest: the kept words joined by one space."""
    left = remove_repeated_passages(read(spark, root, "documents"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
