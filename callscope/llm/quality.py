"""Quality verdicts from how far a text's statistics are from its language's.

Every document's histogram of character classes, and of common words, is
compared with the histograms of each language in the corpus. A text that is
far from all of them by Jensen-Shannon distance is rejected. Texts too short
for a histogram to mean anything are not judged by it.

The references are counted over all documents that have a language. Basic
rules (too few words, too much repetition) are applied besides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.textblocks import BLANK, mixed, per_text, slices, utf8, windows, words

SYMBOLS = b"#*$%&|<>"
# HELD_WORDS: distinct words that a task holds at most before it sends their counts.
# Character classes: small and capital letters, digits, blanks, sentence
# punctuation, other ASCII characters, characters beyond ASCII.
CLASSES = 7
HELD_WORDS = 1 << 20
_CLASS = np.full(256, 5, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[BLANK] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[0xC0:] = 6
_CLASS[0x80:0xC0] = CLASSES  # inside a character that is counted already

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True

_MEASURES = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,class_distance:double,word_distance:double>"


@dataclass
class References:
    """Histograms of each language; ``common`` holds sorted word hashes.

    ``common_shares`` has one column more than there are common words, for
    all other words.
    """

    class_shares: np.ndarray
    common: np.ndarray
    common_shares: np.ndarray


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes (kind 0), all words (1) and each word (2) of each language.

    Words are added up until there are ``HELD_WORDS`` of them, so that few rows leave a task.
    """
    held: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, kind), parts in held.items():
            keys, counts = _merged(parts)
            columns = [pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int64))), pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "key", "n"])
        held.clear()

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for part in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                data, bounds = utf8(part)
                held[lang, 0].append((np.arange(CLASSES), np.bincount(_CLASS[data], minlength=CLASSES)[:CLASSES]))
                hashes, counts = np.unique(words(data, bounds).hashes.view(np.int64), return_counts=True)
                held[lang, 1].append((np.zeros(1, np.int64), counts.sum(keepdims=True)))
                own = held[lang, 2]
                own.append((hashes, counts))
                while len(own) > 1 and len(own[-2][0]) < 2 * len(own[-1][0]):
                    own[-2:] = [_merged(own[-2:])]
        if sum(len(keys) for parts in held.values() for keys, _ in parts) > HELD_WORDS:
            yield from rows()
    yield from rows()


def language_references(docs: DataFrame, word_share: float = 0.002) -> References:
    """Character-class and common-word histograms of each language in ``docs``.

    A common word makes up at least ``word_share`` of a language's words, so
    there are at most ``1 / word_share`` of them in a language.
    """
    counted = docs.select("lang", "text").where("lang is not null and text is not null").mapInArrow(_count_language, "lang string, kind int, key long, n long")
    summed = counted.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    # The conditions need the sums, so Spark applies them to one set of sums instead of counting for each.
    totals = summed.where("if(kind = 1, n, 0) > 0").select("lang", F.col("n").alias("total"))
    common = F.expr("if(kind = 2, n, 0)") >= F.greatest(F.lit(1), word_share * F.col("total"))
    kept = summed.join(totals, "lang").where(F.expr("if(kind = 0, n, 0) > 0") | common)
    rows = kept.orderBy("lang", "kind", "key").collect()
    langs = sorted({r.lang for r in rows})
    common = np.unique(np.array([r.key for r in rows if r.kind == 2], np.int64).view(np.uint64))
    classes, shares = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), len(common) + 1))
    for r in rows:
        at = langs.index(r.lang)
        if r.kind == 0:
            classes[at, r.key] = r.n
        else:
            shares[at, np.searchsorted(common, np.int64(r.key).view(np.uint64))] = r.n / r.total
    shares[:, -1] = 1 - shares.sum(axis=1)
    return References(classes / classes.sum(axis=1, keepdims=True).clip(1), common, shares)


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row from one histogram."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt((entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2).clip(0, 1))


def measured(texts: pa.Array, references: References) -> dict[str, np.ndarray]:
    """The result columns for a slice of texts."""
    data, bounds = utf8(texts)
    found = words(data, bounds)
    n = len(texts)
    out = {"n_words": found.counts}
    out["word_chars"] = per_text(~BLANK[data] & ((data & 0xC0) != 0x80), bounds)
    out["n_symbols"] = per_text(_IS_SYMBOL[data], bounds)
    out["n_dup_lines"] = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64)

    text_of = np.repeat(np.arange(n), found.counts)
    runs, first = windows(found, 8)
    keys = runs ^ mixed(text_of[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.r_[False, keys[order][1:] == keys[order][:-1], False]
    again = first[order[same[1:] | same[:-1]]] if len(keys) else first
    cover = np.zeros(len(text_of) + 8, np.int64)
    cover[again] += 1
    cover[again + 8] -= 1
    out["n_repeat_words"] = per_text(np.cumsum(cover)[: len(text_of)] > 0, found.bounds)

    kinds = _CLASS[data]
    classes = np.array([np.bincount(kinds[a:b], minlength=CLASSES + 1)[:CLASSES] for a, b in zip(bounds, bounds[1:])]).reshape(n, CLASSES)
    k = len(references.common)
    at = np.searchsorted(references.common, found.hashes).clip(0, max(k - 1, 0))
    at = np.where(references.common[at] == found.hashes, at, k) if k else np.zeros(len(found.hashes), np.int64)
    commons = np.bincount(text_of * (k + 1) + at, minlength=n * (k + 1)).reshape(n, k + 1)
    classes, commons = (x / x.sum(axis=1, keepdims=True).clip(1) for x in (classes, commons))
    pairs = [(js_distance(classes, a), js_distance(commons, b)) for a, b in zip(references.class_shares, references.common_shares)]
    both = np.array(pairs).reshape(-1, 2, n) if pairs else np.zeros((1, 2, n))
    best = both.sum(axis=1).argmin(axis=0)
    out["class_distance"], out["word_distance"] = both[best, 0, np.arange(n)], both[best, 1, np.arange(n)]
    return out


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def quality_verdicts(
    docs: DataFrame, least_words: int = 20, most_repeated: int = 30, class_limit: float = 0.25, word_limit: float = 0.28, judged_chars: int = 100, judged_words: int = 40
) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in runs of eight words that occur twice
    in the text. ``kept`` is false for those, and for texts whose nearest
    language is further away than ``class_limit`` (character classes, from
    ``judged_chars`` characters on) or ``word_limit`` plus one over the root of the
    number of words (common words, from ``judged_words`` words on; the addition
    is what chance alone puts between a short text and its language). A null text counts as empty and fails. Where no
    document has a language, only the basic rules apply. Repeated rows each come back.
    """
    references = language_references(docs)

    @F.arrow_udf(_MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [measured(part, references) for part in slices(texts)] or [measured(texts, references)]
        return pa.StructArray.from_arrays([np.concatenate([p[c] for p in parts]) for c in parts[0]], names=list(parts[0]))

    scored = docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = ((F.col("word_chars") >= judged_chars) & (F.col("class_distance") > class_limit)) | ((F.col("n_words") >= judged_words) & (F.col("word_distance") > word_limit + 1 / F.sqrt("n_words")))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
