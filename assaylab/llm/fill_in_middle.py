"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two unit borders and its parts are written in another order, each behind a
mark. A unit is a word with the blanks before it; blanks at the end of a text are one more.

Where the k-th unit ends is looked up in a learned rank index: straight segments, fitted to all
borders of the text within a fixed error, predict the place, and a stored residual of one byte
corrects it exactly. Long texts thus need little more memory than a byte for each unit.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import BLANK_SEPARATED, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Share of the texts that are rearranged, and of these the share that begin with the suffix.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
#: Bytes by which a segment may miss a border; residuals fit in one byte.
MAX_ERROR = 127


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Byte offsets of all borders of a UTF-8 text: 0, then the end of every unit."""
    inside = BLANK_SEPARATED[text]
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return np.concatenate(([0], ends, [len(text)])) if len(text) else np.zeros(1, np.int64)


class RankIndex:
    """Border offsets as straight segments and residuals; ``index[k]`` is the k-th offset, exactly."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        last = len(offsets) - 1
        knots = [0]
        residuals = [np.zeros(1, np.int8)]
        while knots[-1] < last:
            end, missed = self._longest(offsets, knots[-1], last, max_error)
            knots.append(end)
            residuals.append(missed[1:].astype(np.int8))
        self.ranks = np.array(knots)
        self.offsets = offsets[self.ranks]
        self.residuals = np.concatenate(residuals)

    @staticmethod
    def _longest(offsets: np.ndarray, start: int, last: int, max_error: int):
        """The far end of a segment from ``start``, found by doubling, then halving, its length."""
        good, missed = start + 1, np.zeros(2, np.int64)
        bad, step = last + 1, 256
        while bad - good > 1:
            end = min(start + step, last) if bad > last else (good + bad) // 2
            ranks = np.arange(end - start + 1)
            miss = offsets[start : end + 1] - offsets[start] - (offsets[end] - offsets[start]) * ranks // (end - start)
            if max(miss.max(), -miss.min()) <= max_error:
                good, missed, step = end, miss, step * 2
            else:
                bad = end
        return good, missed

    def __getitem__(self, k: int) -> int:
        s = int(np.searchsorted(self.ranks, k, "right")) - 1
        if self.ranks[s] == k:
            return int(self.offsets[s])
        run, rise = self.ranks[s + 1] - self.ranks[s], self.offsets[s + 1] - self.offsets[s]
        return int(self.offsets[s] + rise * (k - self.ranks[s]) // run + self.residuals[k])


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _rearranged(text: bytes, doc_id: int | None, seed: int, percent: int, suffix_first: int):
    """``(units, form, characters of the prefix, of the middle, output)`` of one text."""
    data = np.frombuffer(text, np.uint8)
    ends = unit_ends(data)
    n = len(ends) - 1
    one, two, form, order = _draws(seed, doc_id)
    if not text or form % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = RankIndex(ends)
    a, b = sorted((index[one % (n + 1)], index[two % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    sizes = _characters(data[:a]), _characters(data[a:b])
    if order % 100 < suffix_first:
        return n, "spm", *sizes, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", *sizes, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.string())])


def fill_in_middle(docs: DataFrame, seed: int = SEED, percent: int = REARRANGED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange ``percent`` of the texts into prefix, suffix and middle, cut at random units.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it was,
    without part sizes. Seed and ``doc_id`` alone decide the form and the cuts.

    A null text counts as empty, and an empty one stays plain, as does a text that holds one of the marks.
    Rows with equal ``doc_id`` draw the same numbers, those without any share theirs. An empty table gives no rows.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary())
                rows = [(doc, *_rearranged(text.as_py() or b"", doc, seed, percent, suffix_first))
                        for doc, text in zip(part.column("doc_id").to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of an output, by its marks; a rearranged text holds each mark once."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of every document, with digests of the output and of the text rebuilt from it."""
    done = fill_in_middle(read(spark, root, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
