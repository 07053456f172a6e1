"""Find credentials in text, also where they are encoded, and cut them out.

A worklist holds layers of text. Each layer is scanned, then searched for what can be
unwrapped: percent and Unicode escapes, base64, and compressed data. What comes out is a new
layer, until nothing new appears; a layer that was seen before at the same place is not taken
again. Layers are taken depth first, one at a time, so memory holds only those around the present one. Every layer knows which characters of the one above it stands for, so a finding at any
depth is reported where it lies in the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterator
from unicodedata import category
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read

KINDS = ("assign", "access", "hex")
#: What replaces a secret.
MASK = "[SECRET]"
SECRET = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                       T.StructField("end", T.LongType()), T.StructField("layer", T.StringType())])

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]++(?![_-])|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,})={0,2}")
#: What may stand between encoded text and a path, a name or a key before it; base64 has the same characters.
_SEPARATOR = re.compile(r"[+/_-]+")
_NO_TEXT = re.compile(r"[\x01-\x08\x0e-\x1f\x7f\udc80-\udcff]")
#: Decompressed bytes that are scanned at a time, and what two parts share where no line ends.
PART_BYTES = 1 << 20
OVERLAP_BYTES = 4096
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_PACKED = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), ((b"x\x01", b"x^", b"x\x9c", b"x\xda"), zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor),
           (b"\xfd7zXZ", lzma.LZMADecompressor))
_BROKEN = (zlib.error, OSError, lzma.LZMAError, EOFError)


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Plain findings, leftmost and without overlaps for each kind."""
    for m in _ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 6:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class _Layer:
    """Text with the stretches ``(at, low, high, decoded)`` of the original that it came from."""

    def __init__(self, text: str, stretches: list[tuple[int, int, int, bool]], name: str):
        self.text, self.stretches, self.name = text, stretches, name
        self._at = [s[0] for s in stretches]

    def key(self) -> tuple:
        """Equal for layers with the same text from the same places."""
        return len(self.text), hash(self.text), tuple(self.stretches)

    def place(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where ``[start, end)`` lies in the original, and whether any of it was decoded."""
        i, j = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        at, low, _, decoded = self.stretches[i]
        begin = low if decoded else low + start - at
        at, low, high, decoded = self.stretches[j]
        finish = high if decoded else low + end - at
        return begin, finish, any(s[3] for s in self.stretches[i : j + 1])

    def replaced(self, parts: list[tuple[int, int, str]], name: str) -> _Layer:
        """The layer with ``parts`` decoded; the rest keeps its places."""
        text, stretches, size, done = [], [], 0, 0

        def keep(a: int, b: int):
            nonlocal size
            first = bisect_right(self._at, a) - 1
            for k in range(first, len(self.stretches)):
                at, low, high, decoded = self.stretches[k]
                upto = self._at[k + 1] if k + 1 < len(self._at) else len(self.text)
                x, y = max(a, at), min(b, upto)
                if x >= b:
                    break
                stretches.append((size, low, high, True) if decoded else (size, low + x - at, low + y - at, False))
                size += y - x
            text.append(self.text[a:b])

        for a, b, new in parts:
            if a > done:
                keep(done, a)
            begin, finish, _ = self.place(a, b)
            if new:
                stretches.append((size, begin, finish, True))
                text.append(new)
                size += len(new)
            done = b
        if done < len(self.text):
            keep(done, len(self.text))
        return _Layer("".join(text), stretches, f"{self.name}>{name}" if self.name else name)

    def inner(self) -> Iterator[_Layer]:
        """Layers that can be unwrapped from this one."""
        for name, pattern, decode in (("percent", _PERCENT, _percent), ("unicode", _UNICODE, _escapes)):
            if parts := [(m.start(), m.end(), decode(m[0])) for m in pattern.finditer(self.text)]:
                yield self.replaced(parts, name)
        for m in _BASE64.finditer(self.text):
            whole = [(0, len(m[0]))]
            for a, b in _blobs(m[0]) if "\n" in m[0] else whole + [(a, len(m[0])) for a in _later_starts(m[0])]:
                for name, text in _unpacked(m[0][a:b]):
                    begin, finish, _ = self.place(m.start() + a, m.start() + b)
                    yield _Layer(text, [(0, begin, finish, True)], f"{self.name}>{name}" if self.name else name)


def _percent(run: str) -> str:
    return unquote_to_bytes(run).decode("utf-8", "replace")


def _escapes(run: str) -> str:
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _blobs(run: str) -> Iterator[tuple[int, int]]:
    """Where the base64 texts lie in a run of lines: each takes the lines that decode together."""
    lines = [(m.start(), m.end()) for m in re.finditer(r"[^\r\n]+", run)]
    first = 0
    while first < len(lines):
        upto = max(_packed_upto(run, lines, first), _text_upto(run, lines, first))
        yield lines[first][0], lines[upto - 1][1]
        first = upto


def _later_starts(run: str) -> Iterator[int]:
    """Where in a run encoded text or data may begin after a path, a name or a key.

    It begins behind a separator. Starts that are a multiple of four apart decode alike, so the run
    is decoded four times at most. Of alike starts, that one counts from which on all is text, and each
    at which compressed data or UTF-16 begin.
    """
    starts: dict[int, list[int]] = {}
    for m in _SEPARATOR.finditer(run):
        for i in range(m.start() + 1, m.end() + 1):
            if len(run) - i >= 16:
                starts.setdefault(i % 4, []).append(i)
    for shift, places in starts.items():
        data = _decoded(run[shift:])
        text = data.decode("utf-8", "surrogateescape")
        last = max((m.end() for m in _NO_TEXT.finditer(text)), default=0)
        clean = len(text[:last].encode("utf-8", "surrogateescape"))
        if not clean and not shift:
            continue  # the whole run is text
        at = lambda i: (i - shift) // 4 * 3
        first = next((i for i in places if at(i) >= clean), None)
        wide = next((i for i in places if 0 in data[at(i) : at(i) + 2] or data[at(i) : at(i) + 2] in (b"\xff\xfe", b"\xfe\xff")), None)
        yield from sorted({i for i in places if _unpacker(data[at(i) : at(i) + 6])} | {i for i in (first, wide) if i is not None})


def _groups(run: str, lines: list[tuple[int, int]], first: int) -> Iterator[bytes]:
    """What each line from ``first`` on adds to the decoded bytes."""
    held = ""
    for k in range(first, len(lines) - 1):
        held += run[slice(*lines[k])]
        whole = len(held) - len(held) % 4
        yield _decoded(held[:whole])
        held = held[whole:]
    yield _decoded(held + run[slice(*lines[-1])])


def _packed_upto(run: str, lines: list[tuple[int, int]], first: int) -> int:
    """The line behind the compressed data that begin in line ``first``; 0 if none do."""
    unpack, size = None, 0
    for k, data in enumerate(_groups(run, lines, first), first):
        if not unpack:
            if not (start := _unpacker(data)):
                return 0
            unpack = start()
        size += len(data)
        try:
            while not unpack.eof and unpack.decompress(data, 1 << 20):
                data = getattr(unpack, "unconsumed_tail", b"")
        except _BROKEN:
            return k if k > first else 0
        if unpack.eof:
            left = -(-(size - len(unpack.unused_data)) * 4 // 3)
            for k in range(first, len(lines)):
                left -= lines[k][1] - lines[k][0]
                if left <= 0:
                    return k + 1
    return len(lines)


def _text_upto(run: str, lines: list[tuple[int, int]], first: int) -> int:
    """The line behind the text that begins in line ``first``, which is a line long at least."""
    upto = _decodes_upto("utf-8", run, lines, first)
    if upto == first or b"\0" in _decoded(run[slice(*lines[first])]):
        upto = max(upto, *(_decodes_upto(e, run, lines, first) for e in ("utf-16-le", "utf-16-be")))
    if upto < len(lines):
        return max(upto, first + 1)
    last = len(lines) - 1
    above = "".join(run[a:b] for a, b in lines[first:last])
    word = run[slice(*lines[last])]
    # A short word can decode to text by chance, but seldom as an encoder would have written it.
    if above and _WORD.fullmatch(word) and (not _is_whole(above + word) or len(above) % 4 and _is_whole(above)):
        return last
    return len(lines)


def _decodes_upto(encoding: str, run: str, lines: list[tuple[int, int]], first: int) -> int:
    """The first line from ``first`` on that does not continue a text in ``encoding``.

    Most bytes can be read as UTF-16; what gives characters that do not exist is not taken for text.
    """
    decoder = getincrementaldecoder(encoding)()
    for k, data in enumerate(_groups(run, lines, first), first):
        try:
            text = decoder.decode(data, k == len(lines) - 1)
        except UnicodeDecodeError:
            return k
        if encoding != "utf-8" and any(category(c) in ("Cn", "Co") for c in text):
            return k
    return len(lines)


def _is_whole(plain: str) -> bool:
    """Whether base64 without padding can end here: the bits that its last byte leaves over are 0."""
    over = len(plain) % 4
    return over == 0 or over == 2 and plain[-1] in "AQgw" or over == 3 and plain[-1] in "AEIMQUYcgkosw048"


def _decoded(run: str) -> bytes:
    """Bytes of a base64 text, whatever its alphabet, line ends and padding."""
    plain = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(plain[: len(plain) - (len(plain) % 4 == 1)] + "=" * (-len(plain) % 4 % 3))


def _unpacker(data: bytes):
    """What makes a decompressor for ``data``; None if they do not begin like compressed data. Text may."""
    return next((new for magic, new in _PACKED if data.startswith(magic)), None)


def _unpacked(run: str) -> Iterator[tuple[str, str]]:
    """Texts in a base64 run; none if it holds neither text nor compressed data."""
    data = _decoded(run)
    if start := _unpacker(data):
        for part in _inflated(start(), data):
            for text in _readings(part, "replace"):
                yield "base64>compressed", text
    for text in _readings(data):
        yield "base64", text


def _readings(data: bytes, errors: str = "strict") -> Iterator[str]:
    """``data`` as UTF-8 and as UTF-16, where it can be that; a character cut off at the end is left out.

    Secrets are ASCII, so in UTF-16 they come with zero bytes.
    """
    for encoding in ("utf-8", "utf-16-le", "utf-16-be") if b"\0" in data else ("utf-8",):
        try:
            yield getincrementaldecoder(encoding)(errors).decode(data)
        except UnicodeDecodeError:
            pass


def _inflated(unpack, data: bytes, step: int = PART_BYTES) -> Iterator[bytes]:
    """Decompressed data in parts that end at a line break, which no secret spans.

    Without line breaks a part ends anywhere, and the next repeats its end: some dozen characters show a secret.
    """
    held = b""
    try:
        while not unpack.eof:
            part = unpack.decompress(data, step)
            if not part:
                break
            data = unpack.unconsumed_tail if hasattr(unpack, "unconsumed_tail") else b""
            held += part
            if (cut := held.rfind(b"\n")) >= step:
                yield held[:cut]
                held = held[cut:]
            elif len(held) >= 4 * step:
                yield held
                held = held[-OVERLAP_BYTES:]
    except _BROKEN:
        pass
    if held:
        yield held


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, layer)`` of all findings in order; layer is empty for plain ones.

    Ends are exclusive and count code points of ``text``.
    """
    found = {(kind, a, b): "" for kind, a, b in scan(text)}
    top = _Layer(text, [(0, 0, len(text), False)], "")
    work = [top.inner()] if text else []
    seen = {top.key()}
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and layer.key() not in seen:
            seen.add(layer.key())
            work.append(layer.inner())
            for kind, a, b in scan(layer.text):
                begin, finish, decoded = layer.place(a, b)
                if decoded:
                    found.setdefault((kind, begin, finish), layer.name)
    order = sorted(found.items(), key=lambda f: (f[0][1], KINDS.index(f[0][0]), f[0][2]))
    return [(*where, layer) for where, layer in order]


def secrets_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: an array of kind, start, end and layer.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has none.
    Repeated rows are scanned each.
    """
    def run(batches):
        for batch in batches:
            found = [[dict(zip(SECRET.names, s)) for s in find_secrets(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.string())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("secrets", T.ArrayType(SECRET))]))


def masked(text: str) -> str:
    """``text`` with every secret, at whatever depth it was found, replaced by :data:`MASK`."""
    parts, done = [], 0
    for _, start, end, _ in find_secrets(text):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], MASK]
        done = end
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` masked.

    ``n_chars``, where there is such a column, is set to the new length. A null text stays null.
    """
    def run(batches):
        for batch in batches:
            texts = [None if t is None else masked(t) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of plain findings by kind and the places of all secrets in every document."""
    found = secrets_in(read(spark, root, "documents"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    plain = F.filter("secrets", lambda s: s["layer"] == "")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("plain", plain).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
