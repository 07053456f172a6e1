"""Rule-based quality filter, compiled from a threshold table into one Spark projection.

Every measure is taken with built-in functions over the arrays of words and lines of a text,
so a text is read once and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words per window when looking for repeated stretches.
REPEAT_WINDOW = 8

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for it with as on be at by this are from or an have "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als "
    "de la le et les des en un une du que est pour dans qui par au sur pas avec "
    "el los las y se no con una su del al lo como más pero sus"
).split()

#: measure, of what, least, most. A text is kept if every ratio lies within its bounds.
THRESHOLDS = (
    ("word_chars", "n_words", 3.0, 12.0),  # length: mean characters of a word
    ("n_symbols", "n_words", 0.0, 0.1),
    ("n_stop_words", "n_words", 0.08, 1.0),
    ("n_dup_lines", "n_lines", 0.0, 0.5),
)


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Words in windows that are found twice or more in the text."""
    n = REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n)))

    def covered(sorted_windows: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(sorted_windows, i)["hash"] == x["hash"], F.lit(False))
        repeated = F.filter(sorted_windows, lambda x, i: same(i + 1, x) | ((i > 0) & same(F.greatest(i - 1, F.lit(0)), x)))
        places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
        return _bind(places, lambda at: F.aggregate(F.transform(
            at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(n)), F.lit(n))), F.lit(0), lambda a, b: a + b))

    def count(hashes: Column) -> Column:
        listed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bind(listed, covered))

    return F.when(F.size(words) < n, 0).otherwise(_bind(windows, count))


def measures(text: Column) -> Column:
    """All measures of a text and the two verdicts, as one struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = lambda w: F.rtrim(w, F.lit(".,;:"))

    def of_lines(ls: Column) -> Column:
        return F.struct(F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines"))

    def of_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).alias("n_words"),
            F.aggregate(ws, F.lit(0), lambda a, w: a + F.length(w)).alias("word_chars"),
            F.size(F.filter(ws, lambda w: plain(w).isin(STOP_WORDS))).alias("n_stop_words"),
            _repeat_words(ws).alias("n_repeat_words"))

    def judged(m: Column) -> Column:
        value = {name: m["words"][name] for name in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")}
        value |= {name: m["lines"][name] for name in ("n_lines", "n_dup_lines")} | {"n_symbols": m["n_symbols"]}
        failed = (value["n_words"] < 20) | (100 * value["n_repeat_words"] > 30 * value["n_words"])
        within = [(value[a] >= low * value[b]) & (value[a] <= high * value[b]) for a, b, low, high in THRESHOLDS]
        return F.struct(*(v.cast("long").alias(k) for k, v in value.items()), failed.alias("base_failed"),
                        (~failed & reduce(lambda a, b: a & b, within)).alias("kept"))

    return _bind(F.struct(_bind(words, of_words).alias("words"), _bind(lines, of_lines).alias("lines"),
                          F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols")), judged)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes every rule, unchanged.

    A null or empty text has no words and is dropped. Repeated rows are judged each.
    """
    return docs.where(measures(F.col("text"))["kept"])


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document; a null text has zeros and fails."""
    docs = read(spark, root, "documents").select("doc_id", measures(F.col("text")).alias("m"))
    return docs.select("doc_id", *(f"m.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")))
