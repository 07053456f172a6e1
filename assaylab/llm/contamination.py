"""Find benchmark passages in training text with suffix arrays.

Every slice of the training text is a shard with its own suffix array over words. All
suffixes of the benchmark are searched in it by bisection, which finds every place where a
window of an item occurs; windows in a row make up the longest verbatim match. A word that no
item has cannot be part of a match, so only suffixes that begin with enough known words are
sorted. The training text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read
from .words import ALPHANUMERIC, slices, split_words

WINDOW = 10
#: Benchmark words that are sent to every task at once (8 bytes each); a longer benchmark goes in turns.
BLOCK_WORDS = 1_000_000

MATCH = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("doc_word", T.LongType()),
                      T.StructField("item_word", T.LongType()), T.StructField("n_words", T.LongType())])


@dataclass
class _Items:
    """A block of the benchmark as search keys, grouped by window length."""

    ids: pa.Array
    vocabulary: np.ndarray  # sorted word hashes
    shortest: int  # words in the shortest window
    windows: dict  # length: (word numbers, row in ids, first word) of its windows


def _keys(ids: np.ndarray, width: int) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * width}").ravel()


def _items(texts: list[np.ndarray], item_ids: pa.Array, window: int) -> _Items:
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *texts]))
    found: dict[int, list] = {}
    for item, words in enumerate(texts):
        n = min(window, len(words))
        ids = np.searchsorted(vocabulary, words) + 1
        rows = np.lib.stride_tricks.sliding_window_view(ids, n)
        found.setdefault(n, []).append((rows, np.full(len(rows), item), np.arange(len(rows))))
    windows = {n: (np.concatenate([r for r, _, _ in g]), np.concatenate([i for _, i, _ in g]), np.concatenate([k for _, _, k in g]))
               for n, g in found.items()}
    return _Items(item_ids, vocabulary, min(windows, default=window), windows)


def _matches(words, items: _Items, window: int) -> np.ndarray:
    """``(word of the shard, item, word of the item, length)`` of all longest matches."""
    slot = np.minimum(np.searchsorted(items.vocabulary, words.hash), len(items.vocabulary) - 1)
    ids = np.where(items.vocabulary[slot] == words.hash, slot + 1, 0)
    stop = np.zeros(len(ids) + 1, bool)
    stop[words.first] = True
    breaks = np.flatnonzero(stop | np.append(ids == 0, True))
    run = breaks[np.searchsorted(breaks, np.arange(len(ids)), "right")] - np.arange(len(ids))
    run = np.where(ids == 0, 0, run)
    start = np.flatnonzero(run >= items.shortest)
    if not len(start):
        return np.zeros((0, 4), np.int64)
    padded = np.append(ids, np.zeros(window, ids.dtype))
    suffix = padded[start[:, None] + np.arange(window)]
    suffix[np.arange(window) >= run[start, None]] = 0
    keys = _keys(suffix, window)
    order = np.argsort(keys, kind="stable")
    array, start = keys[order], start[order]
    hits = [np.zeros((0, 4), np.int64)]
    for length, (rows, item, word) in items.windows.items():
        low = np.zeros((len(rows), window), np.int64)
        low[:, :length] = rows
        high = low.copy()
        high[:, length:] = 0xFFFFFFFF
        a, b = np.searchsorted(array, _keys(low, window)), np.searchsorted(array, _keys(high, window), "right")
        n = b - a
        at = np.repeat(a - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
        hits.append(np.stack([start[at], np.repeat(item, n), np.repeat(word, n), np.full(len(at), length)], axis=1))
    hits = np.concatenate(hits)
    shift = hits[:, 0] - hits[:, 2]
    hits = hits[np.lexsort((hits[:, 0], shift, hits[:, 1]))]
    if not len(hits):
        return hits
    shift = hits[:, 0] - hits[:, 2]
    text = np.searchsorted(words.first, hits[:, 0], "right")
    goes_on = ((np.diff(hits[:, 0]) == 1) & (np.diff(shift) == 0) & (np.diff(hits[:, 1]) == 0) & (np.diff(text) == 0))
    first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
    last = np.append(first[1:], len(hits)) - 1
    out = hits[first]
    out[:, 3] += hits[last, 0] - hits[first, 0]
    return out


def _search(block, window: int, counted: str, found: str):
    """Set the two columns: words of each text, and its matches with one block of items."""
    def run(batches):
        items = block.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
                hit = _matches(words, items, window)
                row = np.searchsorted(words.first, hit[:, 0], "right") - 1
                order = np.lexsort((hit[:, 1], hit[:, 0], row))
                hit, row = hit[order], row[order]
                values = pa.StructArray.from_arrays(
                    [items.ids.take(pa.array(hit[:, 1])), pa.array(hit[:, 0] - words.first[row]), pa.array(hit[:, 2]), pa.array(hit[:, 3])],
                    names=MATCH.names)
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1))
                columns = {n: part.column(n) for n in part.schema.names}
                columns[counted] = pa.array(words.counts(), pa.int64())
                columns[found] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def _blocks(benchmark: DataFrame, window: int):
    """The benchmark's word hashes in blocks of bounded size, one at a time on the driver."""
    def words(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                split = split_words(part.column("text"), ALPHANUMERIC, lower=True)
                cells = [split.hash[a:b].tobytes() for a, b in zip(split.first, split.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(cells, pa.binary()), pa.array(split.counts(), pa.int64())], ["item_id", "words", "n"])

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        words, "item_id long, words binary, n long").where("n > 0")
    total = items.agg(F.sum("n")).first()[0] or 0
    n_blocks = max(1, -(-total // BLOCK_WORDS))
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == k).select("item_id", "words").toArrow()
        ids = rows["item_id"].combine_chunks()
        yield _items([np.frombuffer(w.as_py(), np.uint64) for w in rows["words"]], ids, window)


def _unused(df: DataFrame, name: str) -> str:
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, str, str]:
    """``docs`` with two more columns: its number of words, and its matches with ``benchmark``.

    A match is a stretch of at least ``window`` words that an item has too, or a whole item of
    fewer words. Words are runs of letters and digits, lower-cased (A-Z). ``docs`` has ``text``,
    ``benchmark`` has ``item_id`` and ``text``. Returns the DataFrame and the names of the new
    columns, which are ``n_words`` and ``matches`` unless ``docs`` has such columns.

    A null text has no words and no matches, and an item without words matches nothing. Repeated rows are searched each; an item that is listed twice gives its matches twice.
    """
    counted, found = _unused(docs, "n_words"), _unused(docs, "matches")
    earlier = _unused(docs, "earlier_matches")
    out = docs.withColumn(counted, F.lit(0).cast("long")).withColumn(found, F.lit(None).cast(T.ArrayType(MATCH)))
    for items in _blocks(benchmark, window):
        block = docs.sparkSession.sparkContext.broadcast(items)
        before = out.withColumn(earlier, F.coalesce(found, F.array().cast(T.ArrayType(MATCH))))
        out = before.mapInArrow(_search(block, window, counted, found), before.schema).withColumn(
            found, F.concat(earlier, found)).drop(earlier)
    return out, counted, found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, unchanged."""
    searched, counted, found = longest_matches(docs, benchmark, window)
    return searched.where(F.size(found) == 0).drop(counted, found)


def _covered(matches: str):
    """Words that lie in at least one match."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("low"), (m["doc_word"] + m["n_words"]).alias("high"))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, none, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["high"] - F.greatest(s["low"], done["upto"]), F.lit(0))).alias("n"),
        F.greatest(s["high"], done["upto"]).alias("upto")), lambda done: done["n"])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    searched, _, _ = longest_matches(docs, read(spark, root, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    return searched.select(
        "doc_id", "n_words", _covered("matches").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))
