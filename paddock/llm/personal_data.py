"""Personal data: well-formed mail addresses, IP addresses, card and phone numbers by pattern, other notations by a trained tagger.

Patterns find what is written by the rules.  A character-level tagger
(``sequence_labels``) adds what people write otherwise: a card number with a wrong
digit, a phone number without country code, "name (at) host".  It learns from
windows of the documents themselves, in which the patterns and inserted examples
label the spans.  It reads overlapping windows around digits and at signs, since
none of these kinds can do without; the spans of all windows of a text are then
reconciled as a whole, and those that touch a pattern's span give way.

Texts of any length are searched whole, in time proportional to their length.  Null
and empty texts have no spans.  Every row gives one row, repeated and null ids
included.
"""

from __future__ import annotations

import pickle
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents
from paddock.llm.sequence_labels import Tagger, best_labels, encode, train

KINDS = ("email", "ip", "card", "phone")
LIKELY = tuple(f"likely_{kind}" for kind in KINDS)  # what the tagger adds

MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts with a whole run of digits; saying so keeps long runs from being read again and again.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
WINDOW, STEP = 128, 64  # a span of up to 64 characters lies whole in one window at least
TAGGED_TOGETHER = 512
MIN_CONFIDENCE = 0.9

SAMPLED_DOCUMENTS, SAMPLED_WINDOWS, TRAINING_STEPS = 20_000, 3000, 300
# How examples are written: # is a digit, n a number up to 255, w a word, h a hexadecimal digit.  The last list holds no personal data.
NOTATIONS = {
    "email": ["w.##@w#.w.com", "w@w.org", "w.w@w-w.net", "w @ w.com", "w.w (at) w.org", "w##[at]w.com", "w (at) w (dot) com"],
    "ip": ["n.n.n.n", "n.n.n.n", "n[.]n[.]n[.]n", "n.n.n[.]n"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####"],
    "phone": ["+# (###) ###-####", "+## ## #######", "+## ### ### ###", "(###) ###-####", "###-###-####", "00## ## #######"],
    "": ["####-##-##", "##:##", "##:##:##", "#,###.##", "##.##.####", "v#.##.#", "####", "#######", "##%", "@w", "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", "w-####"],
}


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    confidence: float = 1.0


# ---------------------------------------------------------------- patterns


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        used = host.end() if host else at + 1
        at = text.find("@", used)


def well_formed(text: str, checked: bool = True) -> list[Span]:
    """Spans that follow the rules of their kind, by kind and start; unchecked, cards may have a wrong check digit."""
    digits = lambda match: NO_DIGIT.sub("", match[0])
    found = [Span(*span, "email") for span in _mail_addresses(text)]
    found += [Span(*m.span(), "ip") for m in IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    cards = (m for m in DIGIT_GROUPS.finditer(text) if 13 <= len(digits(m)) <= 19)
    found += [Span(*m.span(), "card") for m in cards if not checked or passes_luhn(digits(m))]
    return found + [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


# ------------------------------------------------------------------ tagger


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    starts: list[int] = []
    at = SIGN.search(text)
    while at:
        block = at.start() // STEP
        starts += [start for start in ((block - 1) * STEP, block * STEP) if start >= 0 and (not starts or start > starts[-1])]
        at = SIGN.search(text, (block + 1) * STEP)
    return starts


def _written(draw: random.Random, notation: str) -> str:
    digits = draw.choices("0123456789", k=draw.randint(2, 12))  # some numbers repeat a few digits
    signs = {
        "#": lambda: draw.choice(digits),
        "n": lambda: str(draw.randrange(256)),
        "w": lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))),
        "h": lambda: draw.choice("0123456789abcdef"),
    }
    plain = re.split(r"(\(at\)|\[at\]|\(dot\)|com|org|net)", notation)  # words that stand for themselves
    return "".join(part if i % 2 else "".join(signs[c]() if c in signs else c for c in part) for i, part in enumerate(plain))


def training_rows(windows: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels of windows, into most of which an example was written."""
    draw, symbols, labels = random.Random(seed), [], []
    for window in windows:
        spans = well_formed(window, checked=False)
        kind = draw.choice([*KINDS, "", None])
        if kind is not None:
            gaps = [m.end() for m in re.finditer(r"\s", window[: WINDOW // 2]) if not any(s.start < m.end() < s.end for s in spans)]
            at, example = draw.choice(gaps or [0]), _written(draw, draw.choice(NOTATIONS[kind]))
            after = draw.choice([" ", " ", ", ", ". ", "\n"])
            window = window[:at] + example + after + window[at:]
            moved = len(example) + len(after)
            spans = [s if s.end <= at else s._replace(start=s.start + moved, end=s.end + moved) for s in spans if not s.start < at < s.end]
            spans += [Span(at, at + len(example), kind)] if kind else []
        row = np.zeros(WINDOW, np.int64)
        for span in spans:
            row[span.start : span.end] = 2 * KINDS.index(span.kind) + 2
            row[span.start : span.start + 1] -= 1
        symbols.append(encode(window, WINDOW))
        labels.append(row)
    return np.array(symbols), np.array(labels)


def _sample_windows(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a sign, and one at the start of each text."""
    for batch in texts:
        cut = [text[start : start + WINDOW] for text in batch.column("text").to_pylist() if text for start in {0, *window_starts(text)}]
        yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string())], ["cut"])


def train_tagger(documents: DataFrame, windows: int = SAMPLED_WINDOWS, steps: int = TRAINING_STEPS) -> Tagger | None:
    """Fit the tagger on a bounded sample of windows, in one task; without any text there is none."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if cut := [window for batch in batches for window in batch.column("cut").to_pylist()]:
            weights = pickle.dumps(tuple(train(*training_rows(cut), len(KINDS), steps)))
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], ["weights"])

    count = documents.count()
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count))) < SAMPLED_DOCUMENTS).select("text")
    drawn = some.mapInArrow(_sample_windows, "cut string").distinct().orderBy(F.xxhash64("cut"), "cut").limit(windows)
    fitted = drawn.coalesce(1).mapInArrow(fit, "weights binary").first()
    return Tagger(*pickle.loads(fitted.weights)) if fitted else None


def _window_spans(labels: np.ndarray, sure: np.ndarray, start: int, length: int, text_length: int) -> Iterator[Span]:
    """Spans of one decoded window in the text's own places; those cut by the window's edge are left to its neighbour."""
    begins = np.flatnonzero(labels[:length] % 2 == 1)
    for first in begins.tolist():
        rest = np.flatnonzero(labels[first + 1 : length] != labels[first] + 1)
        last = first + 1 + int(rest[0]) if len(rest) else length
        cut = (first == 0 and start > 0) or (last == length and start + length < text_length)
        if not cut:
            yield Span(start + first, start + last, LIKELY[(labels[first] - 1) // 2], float(sure[first:last].mean()))


def reconciled(spans: list[Span]) -> list[Span]:
    """The spans of overlapping windows that agree best: no two overlap, and their confidence times length is greatest."""
    spans = sorted(set(spans), key=lambda s: (s.end, s.start, s.kind, s.confidence))
    ends = [span.end for span in spans]
    best: list[tuple[float, int | None, int]] = [(0.0, None, 0)]  # total, last span taken, place of the rest
    for i, span in enumerate(spans):
        rest = bisect_right(ends, span.start, 0, i)
        total = best[rest][0] + span.confidence * (span.end - span.start)
        best.append((total, i, rest) if total > best[i][0] else (best[i][0], None, i))
    taken, place = [], len(spans)
    while place:
        _, span, place = best[place]
        taken += [] if span is None else [spans[span]]
    return taken[::-1]


def tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text with enough confidence."""
    found: list[list[Span]] = [[] for _ in texts]
    windows = ((i, start) for i, text in enumerate(texts) for start in window_starts(text))
    while group := [window for window, _ in zip(windows, range(TAGGED_TOGETHER))]:
        labels, sure = best_labels(tagger, np.array([encode(texts[i][start : start + WINDOW], WINDOW) for i, start in group]))
        for (i, start), row, certain in zip(group, labels, sure, strict=True):
            length = min(WINDOW, len(texts[i]) - start)
            found[i] += [span for span in _window_spans(row, certain, start, length, len(texts[i])) if span.confidence >= MIN_CONFIDENCE]
    return [reconciled(spans) for spans in found]


def find_personal_data(texts: list[str | None], tagger: Tagger | None) -> list[list[Span]]:
    """All spans of each text, by kind and start: those of the patterns, then what the tagger adds beside them."""
    whole = [text or "" for text in texts]
    results = []
    for text, more in zip(whole, tagged(whole, tagger) if tagger else [[]] * len(whole), strict=True):
        sure = well_formed(text)
        taken = sorted((span.start, span.end) for span in sure)
        reach = np.maximum.accumulate([end for _, end in taken]) if taken else []
        free = lambda s: not (before := bisect_right(taken, (s.end - 1, len(text) + 1))) or reach[before - 1] <= s.start
        results.append(sure + sorted((s for s in more if free(s)), key=lambda s: (LIKELY.index(s.kind), s.start)))
    return results


# ---------------------------------------------------------------- on Spark


def personal_spans(text: Column, tagger: Tagger | None) -> Column:
    """Array of (kind, start, end) for each piece of personal data in a text; offsets count code points."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = find_personal_data(batch.to_pylist(), tagger)
            yield pa.array([[{"kind": s.kind, "start": s.start, "end": s.end} for s in row] for row in found], spans)

    return F.arrow_udf(find, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every whole document: well-formed spans counted by kind and as a digest, then all spans."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    found = documents.select("doc_id", personal_spans(F.col("text"), train_tagger(documents)).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
