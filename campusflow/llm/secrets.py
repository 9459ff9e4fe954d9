"""Find credentials in whole texts.

An Aho-Corasick automaton looks for the fixed words with which credentials begin; an
anchored pattern runs only where such a word stands.  Tokens that carry their own
checksum are reported only when it holds, so look-alikes are left out.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import with_text_column
from campusflow.sources.tables import read_table

SPANS = "array<struct<kind:string,start:int,end:int>>"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Fixed words that open a credential, by the kind of credential.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
    "private_key": ["-----begin"],
}
KINDS = ["assign", "access", "hex", "checked", "private_key"]
_HEX_CLASS = bytes(104 if chr(c) in "0123456789abcdef" else 46 for c in range(256))


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` as six base-62 digits."""
    value = 0
    for digit in check:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(body.encode())


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return kind != "checked" or checksum_holds(match[1], match[2])


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in ``text``, by start and then by kind.

    Per kind, matches are leftmost and do not overlap; a match that fails its length or
    checksum test still uses up its characters.  Positions count code points.
    """
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED, "private_key": PRIVATE_KEY}
    raw = text.encode()
    lowered = raw.lower().decode()
    free = dict.fromkeys(patterns, 0)
    found = []
    for last, (kind, size) in _automaton().iter(lowered):
        start = last + 1 - size
        if start >= free[kind] and (match := patterns[kind].match(text, start)):
            free[kind] = match.end()
            if _valid(kind, match):
                found.append((kind, start, match.end()))
    if b"h" * 16 in raw.translate(_HEX_CLASS):
        found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _spans_column(texts: list[str]) -> pa.Array:
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with the credentials of each text as an array of (kind, start, end) in ``into``.

    Null and empty texts have an empty array; repeated rows are each scanned; a column
    already called ``into`` is replaced.
    """
    return with_text_column(df, into, _spans_column, SPANS, text)


def listed(spans) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts of the basic kinds, a digest of them, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
