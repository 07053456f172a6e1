"""Near-duplicate documents by bottom-k sketches of their word shingles.

A single hash function orders all shingles, and the ``k`` smallest of a document are its sketch.

1. **Inverted lists** of the retained values show which sketches overlap. Short lists make pairs,
   whose overlaps are counted. A long list ties its documents to one of them, if long lists make up
   much of their sketches; no pairs are made there. What hangs together is a family.
2. **Union sketches** estimate the similarity inside a family: of the ``k`` smallest values of
   two sketches together, the share that both have.
3. **Full sets** confirm each link. Only links that join two groups are looked for, so a family of
   thousands of copies costs little more than its size.

Documents with equal sets are one throughout. A similar pair whose sketches share less than half
their values would be missed; at 64 values and a similarity of 0.85 that is one pair in 10**10.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .components import components
from .tables import read, saved
from .words import BLANK_SEPARATED, mix, slices, split_words, window_hashes

N_GRAM = 5
PERCENT = 85
SKETCH = 64
#: Documents of an inverted list up to which all its pairs are counted.
SHORT_LIST = 8
#: Points by which an estimate may fall short of the similarity that is asked for.
SLACK = 35
#: Shingles of the sets that one task compares.
TASK_SHINGLES = 2_000_000


def _sets(part: pa.RecordBatch, n_gram: int):
    """The sorted shingle hashes of each text."""
    words = split_words(part.column("text"), BLANK_SEPARATED, lower=True)
    for a, b in zip(words.first, words.first[1:]):
        yield np.unique(window_hashes(words.hash[a:b], min(n_gram, b - a))) if b > a else words.hash[:0]


def _key(shingles: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sketches(n_gram: int, k: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_sets(part, n_gram))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_key, sets), pa.int64()),
                     pa.array([s[:k].view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "sketch"])
    return run


def _likely(sketches: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: sets whose sketches may overlap by half, tied directly or through others."""
    entries = sketches.select("key", "n_shingles", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = saved(entries.join(lists, "value"), "shared-values")

    held = F.sort_array(F.collect_list(F.struct("key", "n_shingles", "k")))
    short = shared.where(F.col("holders") <= SHORT_LIST).groupBy("value").agg(held.alias("held"))
    left = short.select("held", F.posexplode("held").alias("at", "a"))
    pairs = left.select("a", F.explode(F.slice("held", F.col("at") + 2, F.lit(SHORT_LIST))).alias("b")).where(
        100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
    counted = pairs.groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b"), F.greatest("a.k", "b.k").alias("k")).count()

    long = shared.where(F.col("holders") > SHORT_LIST)
    mostly = long.groupBy("key", "k").agg(F.collect_list("value").alias("values")).where(8 * F.size("values") >= 3 * F.col("k"))
    ties = mostly.select("key", F.explode("values").alias("value"))
    hubs = ties.groupBy("value").agg(F.min("key").alias("hub"))
    return counted.where("8 * count >= k").select("a", "b").union(ties.join(hubs, "value").select("key", "hub").where("key != hub").distinct())


def _full_sets(n_gram: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_sets(part, n_gram))
                yield pa.RecordBatch.from_arrays(
                    [part.column("family"), part.column("n_tasks"), pa.array(map(_key, sets), pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["family", "n_tasks", "key", "shingles"])
    return run


def _estimates(one: np.ndarray, others: list[np.ndarray], k: int) -> np.ndarray:
    """Similarity of one sketch with each of the others, in percent, from their union sketches."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    both = np.full((len(others), 2 * k), none)
    both[:, : len(one)] = one
    for row, other in zip(both, others):
        row[k : k + len(other)] = other
    both.sort(axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)
    place = np.cumsum(~again & (both != none), axis=1)
    return 100 * (again & (place <= k)).sum(axis=1) // np.minimum(place[:, -1], k)


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets are similar enough to the first, by all their shingles."""
    if not others:
        return np.zeros(0, bool)
    size = np.array([len(o) for o in others])
    every = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(size) - size)
    return 100 * shared >= percent * (len(one) + size - shared)


def _links(percent: int, k: int):
    """Links between the sets of one task that join groups not joined before."""
    def run(table: pa.Table) -> pa.Table:
        sets = {key.as_py(): np.frombuffer(s.as_py(), np.uint64) for key, s in zip(table["key"], table["shingles"])}
        keys, sets = np.array(list(sets), np.int64), list(sets.values())
        size = np.array([len(s) for s in sets])
        held = np.array([min(k, n) for n in size])
        values, value = np.unique(np.concatenate([s[:k] for s in sets]), return_inverse=True)
        first = np.cumsum(held) - held
        order = np.argsort(value, kind="stable")
        holder, edge = np.repeat(np.arange(len(sets)), held)[order], np.searchsorted(value[order], np.arange(len(values) + 1))
        open_ = np.ones(len(sets), bool)
        links = []
        for seed in range(len(sets)):
            if not open_[seed]:
                continue
            open_[seed] = False
            queue = [seed]
            while queue and open_.any():
                r = queue.pop()
                lists = value[first[r] : first[r] + held[r]]
                overlap = np.bincount(np.concatenate([holder[edge[v] : edge[v + 1]] for v in lists]), minlength=len(sets))
                near = np.flatnonzero(open_ & (2 * overlap >= held[r]) & (
                    100 * np.minimum(size, size[r]) >= percent * np.maximum(size, size[r])))
                near = near[_estimates(sets[r][:k], [sets[x][:k] for x in near], k) >= percent - SLACK]
                near = near[_similar(sets[r], [sets[x] for x in near], percent)]
                open_[near] = False
                queue.extend(near.tolist())
                links.append(np.stack([np.full(len(near), keys[r]), keys[near]]))
        a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
        return pa.table([a, b], names=["a", "b"])
    return run


def _near_hub(percent: int):
    """Whether each set is similar to its family's hub."""
    def run(batches):
        for batch in batches:
            near = [bool(_similar(np.frombuffer(hub.as_py(), np.uint64), [np.frombuffer(s.as_py(), np.uint64)], percent)[0])
                    for hub, s in zip(batch.column("hub_shingles"), batch.column("shingles"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("family", "n_tasks", "key", "shingles")), pa.array(near, pa.bool_())],
                                             ["family", "n_tasks", "key", "shingles", "near"])
    return run


def _confirmed(sets: DataFrame, percent: int, k: int) -> DataFrame:
    """Links ``(a, b)`` that join all similar sets of each family, confirmed on the full sets.

    Small families share tasks. The sets of a large one are first compared with its hub. Those near it
    are one group and need not be compared with each other, only with the rest: the rest is cut
    into blocks, and so is the family, and each pair of these blocks is a task.
    """
    n_bags = max(1, (sets.where("n_tasks = 1").agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) // (8 * TASK_SHINGLES))
    none = F.lit(None).cast("long")
    small = sets.where("n_tasks = 1").select(
        none.alias("family"), "key", "shingles", F.pmod(F.xxhash64("family"), F.lit(n_bags)).alias("i"), none.alias("j"))

    hubs = sets.where("n_tasks > 1 and key = family").groupBy("family").agg(F.first("shingles").alias("hub_shingles"))
    large = saved(sets.where("n_tasks > 1").join(bounded_broadcast(hubs), "family").mapInArrow(
        _near_hub(percent), "family long, n_tasks int, key long, shingles binary, near boolean"), "large-families")
    rest = large.where("not near").groupBy("family").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * TASK_SHINGLES)).alias("n_rest"))
    apart = large.join(bounded_broadcast(rest), "family")
    block = lambda salt, n: F.pmod(F.xxhash64("key", F.lit(salt)), F.col(n)).cast("long")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1)
    asked = apart.select("family", "key", "shingles", F.explode(upto("n_rest")).alias("i"), block(1, "n_tasks").alias("j"))
    asking = apart.where("not near").select("family", "key", "shingles", block(2, "n_rest").alias("i"), F.explode(upto("n_tasks")).alias("j"))
    found = small.union(asked).union(asking).groupBy("family", "i", "j").applyInArrow(_links(percent, k), "a long, b long")
    return found.union(large.where("near").select("key", "family"))


def near_duplicate_groups(docs: DataFrame, n_gram: int = N_GRAM, percent: int = PERCENT, k: int = SKETCH) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are lower-cased (A-Z) and split
    at blanks; a text of fewer than ``n_gram`` words is one shingle. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach) and ``kept``, true
    for the document that names its group.

    Texts without words, null ones included, are linked with nothing and kept. Rows with equal texts are
    linked, so all rows that repeat a kept document's ``doc_id`` and text are kept. A row without ``doc_id``
    takes part in links and names a group only if no member has an id. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = saved(docs.mapInArrow(_sketches(n_gram, k), "doc_id long, n_shingles long, key long, sketch array<long>"), "sketches")
    one_each = saved(sketched.where("n_shingles > 0").groupBy("key", "n_shingles", "sketch").agg(F.min("doc_id").alias("doc_id")), "distinct-sketches")
    families = components(_likely(one_each, percent))

    members = saved(one_each.join(families, one_each.key == families.node).select(
        "doc_id", "n_shingles", F.col("root").alias("family")), "families")
    tasks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("n_tasks"))
    chosen = bounded_broadcast(members.join(tasks, "family").select(F.col("doc_id").alias("member"), "family", "n_tasks"))
    sets = saved(docs.join(chosen, docs.doc_id.eqNullSafe(chosen.member)).select("text", "family", "n_tasks").mapInArrow(
        _full_sets(n_gram), "family long, n_tasks int, key long, shingles binary"), "family-sets")
    groups = components(_confirmed(sets, percent, k))

    placed = one_each.join(groups, one_each.key == groups.node, "left").select("key", "doc_id", F.coalesce("root", "key").alias("group"))
    lowest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(lowest, "group").select("key", "component_id")
    linked = sketched.where("n_shingles > 0").join(named, "key").select("doc_id", "n_shingles", "component_id")
    alone = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))


def sketched_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table and the document that stays of each."""
    return near_duplicate_groups(read(spark, root, "documents"))
