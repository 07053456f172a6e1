"""Near-duplicate documents: an exact Jaccard join on word n-grams.

The join is the product of the document by n-gram incidence matrix with its transpose, kept
sparse and cut into blocks. It runs in two products:

1. **Rare columns.** Each document sends only its rarest n-grams. If two sets are similar
   enough, a minimum of these must be shared (the bound follows from the sizes), so overlap
   counts below it discard the pair. Columns are dealt into blocks; a column with many
   documents ties them to one hub in place of making pairs.
2. **Whole rows.** What hangs together after the first product is a family. The rows of a
   family are multiplied in full, block by block, and only links that join two groups not
   yet joined are returned, so a family of thousands of copies costs thousands of rows.

Documents with equal n-gram sets are one row of the matrix throughout.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .components import components
from .tables import read, saved
from .words import BLANK_SEPARATED, slices, split_words, window_hashes

N_GRAM = 5
PERCENT = 80
#: Counters, as a power of two, that estimate how frequent n-grams are: the fewest, and the most that a
#: task holds, a byte each. The estimate only orders columns: clashes cost time, never a link.
COUNTER_BITS, MOST_COUNTER_BITS = 23, 28
#: Bytes of text for one counter, some fifteen n-grams. With many more, frequent n-grams drown in the noise
#: of clashes, and the hubs of their columns tie most of the corpus into one family.
TEXT_PER_COUNTER = 100
#: Counters, as a power of two, that are stored and summed together.
PART_BITS = 19
#: Documents of one column up to which all its pairs are counted, if the counters are that sharp;
#: beyond it a hub ties them.
PAIR_COLUMN = 24
#: Entries of the incidence matrix that a block holds.
BLOCK_ENTRIES = 1_500_000

#: A packed matrix entry. ``many`` says that a task met the column in many documents.
_ENTRY = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("size", "<u4"), ("many", "u1")])


def _sets(batch: pa.RecordBatch, n_gram: int):
    """For each text its set of n-gram hashes, sorted, and a 64-bit key of that set."""
    for part in slices(batch, "text"):
        words = split_words(part.column("text"), BLANK_SEPARATED, lower=True)
        for d in range(part.num_rows):
            h = words.hash[words.first[d] : words.first[d + 1]]
            grams = np.unique(window_hashes(h, min(n_gram, len(h)))) if len(h) else h
            key = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield part, d, grams, key


def _counter_bits(text_bytes: int) -> int:
    """Counters for a corpus of this size, as a power of two."""
    return min(MOST_COUNTER_BITS, max(COUNTER_BITS, (text_bytes // TEXT_PER_COUNTER).bit_length()))


def _counter(grams: np.ndarray, bits: int) -> np.ndarray:
    """The counter of each n-gram."""
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def _keys(n_gram: int, bits: int):
    """Per document its set's size and key; at the end, the task's counters of n-grams, in parts."""
    def run(batches):
        counters = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            ids, sizes, keys, seen = [], [], [], set()
            for part, d, grams, key in _sets(batch, n_gram):
                ids.append(part.column("doc_id")[d].as_py())
                sizes.append(len(grams))
                keys.append(key)
                if key not in seen:
                    seen.add(key)
                    at = _counter(grams, bits)
                    now = counters[at]
                    counters[at] = now + (now < 255)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], _KEY_COLUMNS)
        cells = [zlib.compress(part, 1) for part in counters.reshape(-1, 1 << min(bits, PART_BITS))]
        none = pa.nulls(len(cells), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.binary())], _KEY_COLUMNS)
    return run


_KEY_COLUMNS = ["doc_id", "n_shingles", "key", "part", "counters"]


def _frequent(table: pa.Table) -> pa.Table:
    """Which n-grams of one part of the counters stand out from the noise of clashes, and by how much they must."""
    counts = np.int64(0)
    for cell in table["counters"]:
        counts = counts + np.frombuffer(zlib.decompress(cell.as_py()), np.uint8)
    usual = np.median(counts)
    least = int(4 * np.sqrt(usual) + 4)
    marks = np.packbits(counts > usual + least)
    return pa.table([table["part"][:1], pa.array([marks.tobytes()], pa.binary()), pa.array([least])], names=["part", "marks", "least"])


def _rare_entries(n_gram: int, percent: int, hot, bits: int, n_blocks: int, pairs_upto: int):
    """The rarest n-grams of each set, packed by column block."""
    def run(batches):
        frequent = hot.value
        for batch in batches:
            found: list[np.ndarray] = []
            seen: set[int] = set()
            held = 0
            for _, _, grams, key in _sets(batch, n_gram):
                if len(grams) == 0 or key in seen:
                    continue
                seen.add(key)
                n = len(grams)
                at = _counter(grams, bits)
                often = frequent[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
                take = n - -(-percent * n // 100) + _least_shared(n)
                rows = np.empty(min(take, n), _ENTRY)
                rows["gram"] = grams[np.argsort(often, kind="stable")[:take]]
                rows["doc"], rows["size"], rows["many"] = key, n, 0
                found.append(rows)
                held += len(rows)
                if held > BLOCK_ENTRIES:
                    yield _packed(_thinned(np.concatenate(found), pairs_upto), n_blocks)
                    found, held = [], 0
            if found:
                yield _packed(_thinned(np.concatenate(found), pairs_upto), n_blocks)
    return run


def _least_shared(n):
    """Rare n-grams that a similar pair shares at least, if its smaller set has ``n``."""
    return 1 + n // 20


def _thinned(rows: np.ndarray, pairs_upto: int) -> np.ndarray:
    """Sort by column. Where a column already has many documents here, say so on each entry."""
    rows = rows[np.argsort(rows["gram"], kind="stable")]
    first = np.flatnonzero(np.concatenate(([True], rows["gram"][1:] != rows["gram"][:-1])))
    count = np.diff(np.append(first, len(rows)))
    rows["many"] = np.repeat(count > pairs_upto, count)
    return rows


def _packed(rows: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """One binary cell per column block.

    A column that is already known to have many documents sends its hub alone, and the ties
    to the hub travel as finished links in cells of their own, numbered below zero.
    """
    first = np.concatenate(([True], rows["gram"][1:] != rows["gram"][:-1]))
    hub = rows["doc"][np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))]
    tied = (rows["many"] == 1) & ~first
    ties = np.unique(np.stack([rows["doc"][tied], hub[tied]], axis=1), axis=0)
    rows = rows[~tied]
    block = (rows["gram"] % np.uint64(n_blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    rows, block = rows[order], block[order]
    cut = np.searchsorted(block, np.arange(n_blocks + 1))
    used = np.flatnonzero(np.diff(cut))
    cells = [rows[cut[b] : cut[b + 1]].tobytes() for b in used]
    names = list(used)
    if len(ties):
        names.append(-1 - int(ties[0, 0]) % n_blocks)
        cells.append(ties.astype("<i8").tobytes())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(cells, pa.binary())], ["block", "cells"])


def _column_product(percent: int, pairs_upto: int):
    """Overlap counts of one column block, as ``(a, b, shared, least)``; ties to a hub have least 0."""
    names = ["a", "b", "shared", "least"]

    def run(table: pa.Table) -> pa.Table:
        if table["block"][0].as_py() < 0:
            ties = np.concatenate([np.frombuffer(c.as_py(), "<i8") for c in table["cells"]]).reshape(-1, 2)
            ties = np.unique(ties, axis=0)
            none = np.zeros(len(ties), np.int64)
            return pa.table([ties[:, 0], ties[:, 1], none, none], names=names)
        rows = np.concatenate([np.frombuffer(c.as_py(), _ENTRY) for c in table["cells"]])
        rows = rows[np.lexsort((1 - rows["many"], rows["doc"], rows["gram"]))]
        same = (rows["gram"][1:] == rows["gram"][:-1]) & (rows["doc"][1:] == rows["doc"][:-1])
        rows = rows[np.concatenate(([True], ~same))]  # a set met in several tasks counts once
        first = np.flatnonzero(np.concatenate(([True], rows["gram"][1:] != rows["gram"][:-1])))
        count = np.diff(np.append(first, len(rows)))
        hot = np.maximum.reduceat(rows["many"], first) == 1
        crowded = np.repeat((count > pairs_upto) | hot, count)
        hub = np.repeat(rows["doc"][first], count)
        left, right, least = [rows["doc"][crowded]], [hub[crowded]], [np.zeros(int(crowded.sum()), np.int64)]
        rest = rows[~crowded & np.repeat(count > 1, count)]
        for step in range(1, pairs_upto):
            a, b = rest[:-step], rest[step:]
            small, big = np.minimum(a["size"], b["size"]).astype(np.int64), np.maximum(a["size"], b["size"])
            ok = (a["gram"] == b["gram"]) & (100 * small >= percent * big.astype(np.int64))
            left.append(a["doc"][ok])
            right.append(b["doc"][ok])
            least.append(_least_shared(small[ok]))
        pairs = np.stack([np.concatenate(x) for x in (left, right, least)], axis=1)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        pairs, shared = np.unique(pairs, axis=0, return_counts=True) if len(pairs) else (pairs, np.zeros(0, np.int64))
        return pa.table([pairs[:, 0], pairs[:, 1], shared, pairs[:, 2]], names=names)
    return run


def _rows_of_family(n_gram: int):
    """The whole incidence row of each text beside the tasks that take part in its product."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                cells, keys = [], []
                for _, _, grams, key in _sets(part, n_gram):
                    cells.append(grams.tobytes())
                    keys.append(key)
                yield pa.RecordBatch.from_arrays(
                    [part.column("family"), part.column("n_blocks"), pa.array(keys, pa.int64()), pa.array(cells, pa.binary())],
                    ["family", "n_blocks", "key", "grams"])
    return run


def _row_product(percent: int):
    """Links of one block of rows that join groups not joined before: a spanning forest.

    Each row that is reached is multiplied with the rows not yet reached. These are packed
    anew whenever half of them are gone, so a dense group costs little more than its size.
    """
    def run(table: pa.Table) -> pa.Table:
        sets = {k.as_py(): np.frombuffer(g.as_py(), np.uint64) for k, g in zip(table["key"], table["grams"])}
        keys = np.array(list(sets), np.int64)
        rows = list(sets.values())
        size = np.array([len(r) for r in rows], np.int64)
        columns, column = np.unique(np.concatenate(rows), return_inverse=True)
        begin = np.concatenate(([0], np.cumsum(size)))
        row_of = np.repeat(np.arange(len(rows)), size)
        by_column = np.argsort(column, kind="stable")
        open_ = np.ones(len(rows), bool)
        links: list[tuple[int, np.ndarray]] = []

        def pack():
            keep = by_column[open_[row_of[by_column]]]
            edge = np.concatenate(([0], np.cumsum(np.bincount(column[keep], minlength=len(columns)))))
            return row_of[keep], edge

        held, edge = pack()
        packed = left = len(rows)
        for seed in range(len(rows)):
            if not open_[seed]:
                continue
            open_[seed] = False
            left -= 1
            queue = [seed]
            while queue and left:
                if left * 2 < packed:
                    held, edge = pack()
                    packed = left
                r = queue.pop()
                c = column[begin[r] : begin[r + 1]]
                lo, n = edge[c], edge[c + 1] - edge[c]
                at = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
                shared = np.bincount(held[at], minlength=len(rows))
                near = np.flatnonzero(open_ & (shared > 0) & (100 * shared >= percent * (size[r] + size - shared)))
                open_[near] = False
                left -= len(near)
                queue.extend(near.tolist())
                links.append((r, near))
        a = np.concatenate([np.full(len(n), keys[r]) for r, n in links]) if links else np.zeros(0, np.int64)
        b = np.concatenate([keys[n] for _, n in links]) if links else np.zeros(0, np.int64)
        return pa.table([a, b], names=["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, n_gram: int = N_GRAM, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are lower-cased
    (A-Z) and split at blanks. A text with fewer than ``n_gram`` words has its whole sequence
    as one n-gram. Returns one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest ``doc_id`` that can be reached by links.

    A null or empty text has no n-grams and stands alone under its own ``doc_id``. Repeated
    rows are linked like any equal texts. A null ``doc_id`` is kept and takes part in links, but
    never names a group unless all its members have none. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spark = docs.sparkSession
    bits = _counter_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    both = saved(docs.mapInArrow(_keys(n_gram, bits), "doc_id long, n_shingles long, key long, part int, counters binary"), "shingle-keys")
    keys = both.where("part is null").select("doc_id", "n_shingles", "key")
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    marks = both.where("part is not null").groupBy("part").applyInArrow(_frequent, "part int, marks binary, least long").orderBy("part").collect()
    frequent = np.frombuffer(b"".join(r.marks for r in marks), np.uint8)
    hot = spark.sparkContext.broadcast(frequent)
    pairs_upto = max([PAIR_COLUMN, *(r.least for r in marks)])

    n_blocks = max(1, total // (4 * BLOCK_ENTRIES))
    cells = docs.mapInArrow(_rare_entries(n_gram, percent, hot, bits, n_blocks, pairs_upto), "block int, cells binary")
    counted = cells.groupBy("block").applyInArrow(_column_product(percent, pairs_upto), "a long, b long, shared long, least long")
    likely = counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"))
    families = components(likely.where("shared >= least"))

    one_each = keys.where("n_shingles > 0").groupBy("key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    members = saved(one_each.join(families, one_each.key == families.node).select(
        "doc_id", F.col("root").alias("family"), "n_shingles"), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_ENTRIES).cast("int").alias("n_blocks"))
    n_bags = max(1, (members.agg(F.sum("n_shingles")).first()[0] or 0) * 2 // BLOCK_ENTRIES)
    chosen = bounded_broadcast(members.join(blocks, "family").select(F.col("doc_id").alias("member"), "family", "n_blocks"))
    rows = docs.join(chosen, docs.doc_id.eqNullSafe(chosen.member)).select("text", "family", "n_blocks").mapInArrow(
        _rows_of_family(n_gram), "family long, n_blocks int, key long, grams binary")
    links = rows.select("key", "grams", F.explode(_tasks(n_bags)).alias("task")).groupBy("task").applyInArrow(
        _row_product(percent), "a long, b long")
    groups = components(links)

    placed = keys.join(groups, keys.key == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "key").alias("group"))
    lowest = placed.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    linked = placed.where("n_shingles > 0").join(lowest, "group").select("doc_id", "n_shingles", F.col("lowest").alias("component_id"))
    alone = placed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def _tasks(n_bags: int):
    """Products a row takes part in.

    Small families share a bag. The rows of a large one fall into blocks by their key, and
    each pair of blocks is a task of its own.
    """
    bag = F.struct(F.lit(None).cast("long").alias("family"), F.pmod(F.xxhash64("family"), F.lit(n_bags)).alias("i"), F.lit(0).cast("long").alias("j"))
    own = F.pmod(F.xxhash64("key"), F.col("n_blocks")).cast("long")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - F.lit(1).cast("long")), lambda k: k != own)
    pairs = F.transform(others, lambda k: F.struct(
        F.col("family").alias("family"), F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    return F.when(F.col("n_blocks") <= 1, F.array(bag)).otherwise(pairs)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read(spark, root, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Texts without words stand alone and are kept. Rows with the same ``doc_id`` and text are one
    document, of which one row stays. Returns the columns of ``docs``.
    """
    groups = near_duplicate_groups(docs)
    # Most documents stay and are met once: only the ids of the others travel, not the texts.
    ids = groups.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("_first"), F.count("*").alias("_rows"))
    others = saved(ids.where("not _first or _rows > 1").select("_id", "_first"), "dropped-or-repeated")
    sent = bounded_broadcast(others)
    once = docs.join(sent, docs.doc_id.eqNullSafe(sent["_id"]), "left_anti")
    if others.where("_first").isEmpty():
        return once
    repeated = bounded_broadcast(others.where("_first"))
    again = docs.join(repeated, docs.doc_id.eqNullSafe(repeated["_id"]), "left_semi")
    return once.union(again.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text"))
