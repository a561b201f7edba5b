"""Language identification that labels the spans of mixed-language text.

Each letter gets a score per language from itself and its two neighbours; a
word's score is the sum over its letters.  The word's script decides which
languages compete for it.  Viterbi decoding then finds the best labelling of
all words, at a fixed price for each change of language.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import bounded_sample, fold_of, read_documents

UNDETERMINED = "und"
BUCKETS = 1 << 16  # of letter triples

# First code points of the ranges in which letters of one script lie.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0F00: "tibetan", 0x1000: "burmese",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1780: "khmer", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
}
_STARTS = np.array(list(SCRIPT_STARTS), np.uint32)
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SCRIPT_OF_RANGE = np.array([SCRIPTS.index(script) for script in SCRIPT_STARTS.values()])

RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"
_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", _SPANS)])


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def read_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of letters) of a text: triple bucket of each letter, first letter of each word, its script."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(letter, codes, 0)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA6B) ^ padded[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = letter & (padded[:-2] == 0)
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, codes[first], "right") - 1]
    return (mixed >> np.uint32(16))[letter], np.flatnonzero(first[letter]), scripts


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples per language, and the scripts each language is written in."""

    languages: list[str]
    triples: np.ndarray  # BUCKETS by languages
    written_in: np.ndarray  # scripts by languages
    switch_penalty: float = 12.0

    def word_scores(self, text: str | None) -> np.ndarray:
        """Words-by-languages table; a language not written in a word's script scores far lower."""
        buckets, first, scripts = read_words(text)
        if not len(first) or not self.languages:
            return np.empty((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.triples[buckets], first, axis=0) / 2  # neighbouring triples overlap
        return np.where(self.written_in[scripts], scores, scores.min(1, keepdims=True) - 2 * self.switch_penalty)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            buckets, _, scripts = read_words(text)
            mine = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
            mine += np.bincount(np.concatenate([buckets, scripts + BUCKETS]), minlength=len(mine))
        for lang, mine in counts.items():
            seen = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(mine[seen])], ["lang", "item", "n"]
            )


def learn_languages(labelled: DataFrame, documents_per_language: int = 4000) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows.

    At most documents_per_language rows of each language are read, taken in the
    order of a hash of their ids.  Letter triples share a fixed number of
    buckets, so the model's size depends only on the number of languages.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = F.broadcast(bounded_sample(usable, "lang", documents_per_language))  # ids, that many per language
    counts = (
        usable.join(chosen, "doc_id", "left_semi").select("lang", "text")
        .mapInArrow(_count_triples, "lang string, item bigint, n bigint")
        .groupBy("lang", "item").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    table[counts["item"].to_numpy(), [place[lang] for lang in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    triples, words = table[:BUCKETS] + 0.1, table[BUCKETS:]
    written_in = words >= 0.01 * words.sum(0)
    written_in[~written_in.any(1)] = True  # a script that no language uses excludes none
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), written_in)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of a words-by-languages score table, paying penalty for each change of label."""
    single = int(scores.sum(0).argmax())
    others = np.delete(scores, single, axis=1)
    if not others.size:
        return np.full(len(scores), single)
    # No stretch of words gains more than one change costs, so one label is optimal.
    gain = np.concatenate([[0.0], np.cumsum(others.max(1) - scores[:, single])])
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(len(scores), single)
    best, came_from = scores[0].copy(), np.empty(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(best.argmax())
        came_from[t] = np.where(best >= best[top] - penalty, stay, top)
        best = np.maximum(best, best[top] - penalty) + scores[t]
    labels = np.empty(len(scores), np.int32)
    labels[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = came_from[t, labels[t]]
    return labels


def _label(text: str | None, model: LanguageModel) -> dict:
    scores = model.word_scores(text)
    if not scores.size:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    labels = best_labels(scores, model.switch_penalty)
    share = np.bincount(labels, minlength=len(model.languages)) / len(labels)
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return {
        "lang": model.languages[share.argmax()],
        "score": float(share.max()),
        "spans": [{"lang": model.languages[labels[a]], "start": a, "end": b} for a, b in zip(cuts, cuts[1:])],
    }


def label_languages(text: Column, model: LanguageModel) -> Column:
    """Main language of a text, the share of words it holds, and all spans (word numbers, end exclusive).

    Null text and text without letters give 'und', score 0 and no spans; so does every
    text if the model has learned no language.  Very long texts are labelled whole.
    """

    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_label(t.as_py(), model) for t in batch], _RESULT)

    return F.arrow_udf(label, RESULT)(text)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 0; one row per row."""
    documents = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    model = learn_languages(documents.where(fold_of(F.col("doc_id")) != 0))
    return documents.select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), label_languages(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
