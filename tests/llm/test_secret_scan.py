"""Secret scans on texts with credentials that are made up for the test."""

import base64
import bz2
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote

from assaylab.llm import secret_scan as s

KEY = "AKIA" + "TESTONLY" * 2  # made up
PLAIN = f"password=hunter2hunter2 and {KEY}"  # made up


def base(text):
    """Plain findings as the patterns read, word for word."""
    found = []
    for k, (kind, pattern, least) in enumerate((
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 0),
            ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]+", 24))):
        for m in re.finditer(pattern, text or ""):
            if len(m[0]) >= least and (kind != "assign" or len(m[2]) >= 6):
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [f for _, _, f in sorted(found)]


ODD = [None, "", "secret=api_key:abcdefgh", "token=token=abcdefg", "ToKen=abcdefg", "AKIAAKIA" + "A" * 11, "AKIA" * 5, "é" * 50 + PLAIN,
       "0123456789abcdef01234567", "g0123456789abcdef0123456", "passwd : 'abc-def' secret\"= \"x.y.z=/+", PLAIN * 3, "ordinary words only"]


def test_plain_findings(spark, tmp_path):
    spark.createDataFrame(enumerate(ODD), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in s.document_secrets(spark, str(tmp_path)).collect():
        want = base(ODD[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",")) or not want
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex"))


def test_every_layer_maps_to_its_place():
    b64 = lambda b: base64.b64encode(b).decode()
    data = PLAIN.encode()
    wrapped = ["".join(f"%{b:02X}" for b in data), quote(quote(PLAIN, safe="")), "".join(f"\\u{ord(c):04x}" for c in PLAIN),
               "".join(f"\\x{b:02x}" for b in data), b64(data), b64(b64(data).encode()), b64(gzip.compress(data)), b64(zlib.compress(data)),
               b64(bz2.compress(data)), b64(quote(PLAIN, safe="").encode()), base64.urlsafe_b64encode(gzip.compress(b"\n" * 3000000 + data)).decode(),
               b64(gzip.compress(b64(data).encode())), base64.encodebytes(data * 4).decode().strip()]
    for code in wrapped:
        text = f"é before {code} after"
        found = s.find_secrets(text)
        assert {k for k, *_ in found} >= {"assign", "access"}, code[:60]
        assert all(9 <= a < b <= 9 + len(code) for _, a, b, _ in found)
        assert s.masked(text).startswith("é before ") and s.masked(text).endswith(" after")
        assert s.MASK in s.masked(text) and not s.find_secrets(s.masked(text))


def test_only_the_encoded_part_is_new():
    text = "token = abc%64ef%67 then token=plain1234"  # made up
    assert s.find_secrets(text) == [("assign", 0, 19, "percent"), ("assign", 25, 40, "")]


def test_equal_secrets_are_found_at_every_place():
    code = base64.b64encode(PLAIN.encode()).decode()
    twice = base64.b64encode(f"{code} {code}".encode()).decode()
    for text in (f"{code} and {code}", f"{twice} and {twice}", f"%41 {code} and {code}"):
        places = {(m.start(), m.end()) for m in re.finditer(r"[\w+/]{20,}=*", text)}
        assert len(places) == 2
        assert {(kind, a, b) for kind, a, b, _ in s.find_secrets(text)} == {(kind, *p) for kind in ("assign", "access") for p in places}
        assert s.masked(text).endswith("[SECRET] and [SECRET]")


def test_lines_of_base64_end_where_the_text_does():
    b64 = lambda b: base64.b64encode(b).decode().rstrip("=")
    one = [b64(f"{PLAIN}{'.' * n}".encode()) for n in range(4)]
    assert [len(c) for c in one] == [64, 66, 67, 68]
    wrapped = base64.encodebytes((PLAIN + " ").encode() * 57).decode().strip()
    packed = base64.encodebytes(gzip.compress(bytes(range(90)) + PLAIN.encode())).decode().strip().rstrip("=")
    assert len(wrapped.split()[-1]) == 76
    for code in (*one, wrapped, packed):
        for after in ("hello there", "and so on", "The end", "2024 was", "a", "well-known words", "end", "Then\nmore"):
            for end in ("\n", "\r\n"):
                assert {f[1:3] for f in s.find_secrets(f"see {code}{end}{after}")} == {(4, 4 + len(code))}, (code, after)
    other = b64(b"\xff" * 48)
    assert s.masked(f"{other}\n{wrapped}\nnext") == f"{other}\n[SECRET]\nnext"
    safe = base64.urlsafe_b64encode(b"~~~???" + PLAIN.encode()).decode()
    assert s.masked(f"{other}\n{safe} next") == f"{other}\n[SECRET] next"


def test_text_that_begins_like_compressed_data():
    for start in ("x-auth-", "x^2 ", "BZh9 "):
        for data in (f"{start}{PLAIN}", f"{start}{'and so on ' * 20}{PLAIN}"):
            code = base64.encodebytes(data.encode()).decode().strip()
            assert s.masked(f"see {code} there") == "see [SECRET] there", data
            assert s.masked(f"see {code.replace(chr(10), '')} there") == "see [SECRET] there", data


def test_encoded_text_of_any_kind():
    for beside in ("mot de passe\u00a0: ", "\u3000パスワード ", "zero\u200bwidth ", "form\ffeed ", "nul\0", "パスワード" * 30):
        for encoding in ("utf-8", "utf-16", "utf-16-le", "utf-16-be"):
            data = f"{beside}{PLAIN} {beside}".encode(encoding)
            for raw in (data, gzip.compress(data)):
                for code in (base64.b64encode(raw).decode(), base64.encodebytes(raw).decode().strip()):
                    assert s.masked(f"see {code} there") == "see [SECRET] there", (beside, encoding)
    words = "Internationalization/of/ordinary/words and Donaudampfschifffahrtsgesellschaft"
    assert s.find_secrets(words) == []


def test_encoded_secrets_behind_a_path_or_name():
    for data in (PLAIN.encode(), gzip.compress(PLAIN.encode()), f"パスワード {PLAIN}".encode(), PLAIN.encode("utf-16"), PLAIN.encode("utf-16-be")):
        for encode in (base64.b64encode, base64.urlsafe_b64encode):
            code = encode(data).decode()
            for before in ("https://example.com/reset/", "/v1/", "key_", "auth-", "a/b-c_d/", "one/path/of/some/length/", "x--", "/" * 5):
                text = f"see {before}{code} there"
                found = s.find_secrets(text)
                assert {k for k, *_ in found} >= {"assign", "access"}, (text, found)
                kept = "" if b"\0" in data else before[:-4]  # UTF-16 can also be read from an earlier start
                assert s.masked(text).startswith(f"see {kept}") and s.masked(text).endswith("[SECRET] there"), (text, s.masked(text))


def test_data_that_grow_when_unpacked_are_scanned_in_parts(monkeypatch):
    large = gzip.compress(b"0" * 60_000_000 + b" " + PLAIN.encode() + b" " + b"1" * 5_000_000)
    monkeypatch.setattr(s, "scan", lambda text, scan=s.scan: sizes.append(len(text)) or scan(text))
    sizes = []
    assert s.masked(f"a {base64.b64encode(large).decode()} b") == "a [SECRET] b"
    assert max(sizes) < 6 * s.PART_BYTES and len(sizes) < 20  # equal parts are scanned once


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"a {PLAIN} b", 9, "x"), (2, None, None, "y"), (3, "clean", 5, "z")], "doc_id long, text string, n_chars long, secrets string")
    got = s.without_secrets(docs)
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect())) == [(1, "a [SECRET] and [SECRET] b", 25, "x"), (2, None, None, "y"), (3, "clean", 5, "z")]
    assert s.secrets_in(docs.limit(0)).collect() == []
