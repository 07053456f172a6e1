"""Rebuild conversations from their event log and format them for training.

A log holds whole messages, streamed deltas, edits and regenerations. Events are gathered by
conversation and message, sorted by sequence number and folded into the final text, which is
then rendered with a template. Texts may contain anything, the template's own marks included:
these are escaped, and reading the output back gives the same turns.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each turn is BEGIN role NEWLINE text END NEWLINE.
BEGIN, END = "<|start|>", "<|end|>"
#: The role whose texts a model learns from.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``seq`` (of the first event), ``message``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message`` (names a message within its conversation), ``seq``, ``kind``,
    ``role`` and ``text``. A ``delta`` adds its text to the message. ``message`` and ``edit`` set the text,
    and ``regenerate`` starts it again; all three drop what came before. An unknown or null
    kind counts as ``message``. A null text is empty, and the first role that is not null counts.
    Null ids group like values; a null ``seq`` comes first, and equal ones sort by kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = F.sort_array(F.collect_list(event))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    begins = F.transform("log", lambda e, i: F.when(F.coalesce(e["kind"] == "delta", F.lit(False)), 0).otherwise(i))
    last = folded.withColumn("begin", F.array_max(begins))
    text = F.array_join(F.transform(F.slice("log", F.col("begin") + 1, F.size("log")), lambda e: e["text"]), "")
    role = F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"]
    return last.select("conv_id", F.col("log")[0]["seq"].alias("seq"), "message", F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One formatted piece per message; a conversation is its pieces in the order of ``place``.

    Returns ``conv_id``, ``place`` (a struct that sorts), ``formatted``, and ``loss_start`` and ``loss_end``:
    the code points of the piece that a model learns from, equal if there are none.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(BEGIN), role, F.lit("\n")), escape(F.col("text"))
    start = F.length(head)
    return messages.select(
        "conv_id", F.struct("seq", "role", "text", "message").alias("place"), F.concat(head, body, F.lit(f"{END}\n")).alias("formatted"),
        start.alias("loss_start"), (start + F.when(F.col("role") == LEARNED, F.length(body)).otherwise(0)).alias("loss_end"))


def read_back(piece: str) -> tuple[str, str]:
    """Role and text of a formatted piece."""
    role, _, rest = piece.removeprefix(BEGIN).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(rest.removesuffix(f"{END}\n"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each formatted conversation back and sum it up in one row.

    Pieces stream through a task in order, so a conversation of any length takes no more memory
    than one of its pieces.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]))

    def run(batches):
        now, turns, loss, counts, rows = (), None, None, None, []

        def close():
            if now:
                rows.append((now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        for batch in batches:
            for conv, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if now != (conv,):
                    close()
                    now, turns, loss, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text = read_back(piece)
                learned = unescape(piece[start:end])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts[:] = counts[0] + 1, counts[1] + len(learned), counts[2] + len(piece)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
            rows.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), formatted and read back.

    Every row is a message of its own, also where rows repeat a turn; these sort by role and text.
    """
    events = turns.select(F.col("conv_id").cast("long"), F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"),
                          F.lit("message").alias("kind"), "role", "text")
    return conversation_digests(render(fold_events(events)))
