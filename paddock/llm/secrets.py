"""Secret scans: keyword hits first, patterns only where a keyword was hit, checksums last.

An Aho-Corasick automaton finds every keyword of a text in one pass.  The
pattern that belongs to a keyword is then matched only at that keyword's own
position.  Token formats that carry a checksum are kept only if it is right.
Runs of hexadecimal digits contain no keyword, so one linear pattern finds them.
"""

from __future__ import annotations

import functools
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents

# Span kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "forge", "package")

# Keywords (lower case) and the kind of secret that may start at each.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "forge", "gho_": "forge", "ghu_": "forge", "ghs_": "forge", "ghr_": "forge",
    "npm_": "package",
}

# What must follow at a keyword's position.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "forge": re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "package": re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS_KEY = 6, 20

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
CHECKSUM_DIGITS = 6
ASCII_LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, kind in KEYWORDS.items():
        automaton.add_word(keyword, (len(keyword), kind))
    automaton.make_automaton()
    return automaton


def checksum_holds(token: str) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of its body."""
    body = token.partition("_")[2]
    value = zlib.crc32(body[:-CHECKSUM_DIGITS].encode())
    digits = ""
    while value:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(CHECKSUM_DIGITS, "0") == body[-CHECKSUM_DIGITS:]


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= MIN_VALUE
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS_KEY
    return checksum_holds(match[0])


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of one text, by start and then kind; offsets count code points.

    Matches of a kind do not overlap: a match that is then turned down (value
    too short, wrong checksum) still uses up its characters.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters change length; offsets must not move
        lowered = text.translate(ASCII_LOWER)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in _keywords().iter(lowered))
    spans, used = [], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= used[kind] and (match := PATTERNS[kind].match(text, start)):
            used[kind] = match.end()
            if _accepted(kind, match):
                spans.append((start, match.end(), kind))
    spans += [(*match.span(), "hex") for match in HEX_RUN.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _secret_spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array(
            [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t.as_py())] for t in batch], SPANS
        )


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for each secret in a text; empty for null or empty text."""
    return F.arrow_udf(_secret_spans, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every whole document: counts per base kind, a digest of the base spans, all spans.

    Each row of the table gives one row, repeated and null ids included.
    """
    spans = read_documents(spark, tables_dir, "doc_id", "text").select("doc_id", secret_spans("text").alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return spans.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
