"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds one bit per language. Looking an n-gram up takes
the bits that all its slots have in common: the set of languages that contain
the n-gram. A text's n-grams are counted per language that way, the counts are
corrected for the filter's false positives, and the largest one decides.

N-grams are four UTF-8 bytes of the text in lower case, with everything that
isn't a letter read as a blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed
from callscope.llm.textblocks import mixed, slices, utf8

UNKNOWN = "und"
GRAM = 4
PROBES = 3
WORD_BITS = 64

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_PLAIN[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_PLAIN[128:] = np.arange(128, 256)
_LETTER = re.compile(r"[^\W\d_]")


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as integers, and each text's first one."""
    edged = pc.binary_join_element_wise("  ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", "")
    data, bounds = utf8(edged)
    plain = _PLAIN[data].astype(np.uint32)
    found = np.zeros(max(len(plain) - GRAM + 1, 0), np.uint32)
    for k in range(GRAM):
        found |= plain[k : k + len(found)] << np.uint32(8 * k)
    starts = bounds[:-1]
    inside = np.ones(len(found), bool)
    for k in range(1, GRAM):  # runs that reach into the next text
        inside[(bounds[1:-1] - k)] = False
    inside &= found != np.uint32(0x20202020)
    first = np.r_[0, np.cumsum(inside)]
    return found[inside], np.r_[first[starts], first[-1]]


@dataclass
class LanguageFilter:
    """``slots``: one row per group of 64 languages, one column per slot."""

    langs: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, grams_of: dict[str, np.ndarray], slots_per_gram: int = 16) -> LanguageFilter:
        langs = sorted(grams_of)
        largest = max([1, *map(len, grams_of.values())])
        size = 1 << int(np.ceil(np.log2(largest * slots_per_gram)))
        slots = np.zeros((max(1, -(-len(langs) // WORD_BITS)), size), np.uint64)
        for k, lang in enumerate(langs):
            for at in cls._probes(grams_of[lang], size):
                slots[k // WORD_BITS, at] |= np.uint64(1 << k % WORD_BITS)
        return cls(langs, slots)

    @staticmethod
    def _probes(found: np.ndarray, size: int) -> list[np.ndarray]:
        spread = mixed(found.astype(np.uint64) + np.uint64(1))
        return [((spread >> np.uint64(20 * k)) & np.uint64(size - 1)).astype(np.int64) for k in range(PROBES)]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Each text's n-grams per language, less the false positives expected."""
        found, bounds = grams(texts)
        probes, columns = self._probes(found, self.slots.shape[1]), []
        for group, row in enumerate(self.slots):
            members = row[probes[0]] & row[probes[1]] & row[probes[2]]
            for k in range(min(WORD_BITS, len(self.langs) - group * WORD_BITS)):
                bit = np.uint64(1 << k)
                false = ((row & bit) != 0).mean() ** PROBES
                hits = np.diff(np.r_[0, np.cumsum((members & bit) != 0)][bounds])
                columns.append((hits - false * np.diff(bounds)).clip(0) / (1 - false + 1e-9))
        return np.array(columns).reshape(len(self.langs), len(texts)).T

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of all counts.

        A text without a letter, or a filter without languages, gives ``und``
        and 0. Equal counts go to the first language in alphabetical order.
        """
        lettered = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
        if not self.langs or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts = self.counts(texts)
        best = counts.argmax(axis=1)
        share = counts.max(axis=1) / counts.sum(axis=1).clip(1e-9)
        return [self.langs[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, share.clip(0, 1), 0.0)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of its language each n-gram occurs; the number of texts itself has gram -1."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for piece in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                found, bounds = grams(piece)
                text_of = np.repeat(np.arange(len(piece), dtype=np.uint64), np.diff(bounds))
                once = np.unique(text_of << np.uint64(32) | found)
                kinds, texts = np.unique((once & np.uint64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
                kinds, texts = np.r_[-1, kinds], np.r_[len(piece), texts]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(kinds), pa.string()), pa.array(kinds), pa.array(texts)], ["lang", "gram", "texts"])


def fit_language_filter(labelled: DataFrame, sample_rows: int = 5_000, text_share: float = 0.02) -> LanguageFilter:
    """Learn the filter from rows (doc_id, text, lang).

    It takes about ``sample_rows`` rows of each language at most, chosen by a hash of
    doc_id, so a rare language is learned from all it has. The n-grams that occur in
    ``text_share`` of a language's texts are kept. Rows without text or language are
    left out.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    large = known.groupBy("lang").count().where(F.col("count") > sample_rows).collect()
    shares = F.create_map(*(F.lit(x) for r in large for x in (r.lang, sample_rows / r["count"]))) if large else F.lit(None).cast("map<string,double>")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.coalesce(F.try_element_at(shares, F.col("lang")), F.lit(1.0))
    counts = known.where(drawn).select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, texts long")
    summed = checkpointed(counts.groupBy("lang", "gram").agg(F.sum("texts").alias("texts")))
    totals = summed.where("gram = -1").select("lang", F.col("texts").alias("all_texts"))
    kept = summed.join(totals, "lang").where((F.col("gram") >= 0) & (F.col("texts") >= F.greatest(F.lit(1), text_share * F.col("all_texts"))))
    found = totals.select("lang").join(kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")), "lang", "left").collect()
    return LanguageFilter.of({r.lang: np.array(r.grams or [], np.uint32) for r in found})


def language_of(text: Column | str, languages: LanguageFilter) -> Column:
    """A struct column (lang, score) for a text column."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def decide(texts: pa.Array) -> pa.Array:
        parts = [languages.decide(part) for part in slices(texts)]
        langs = [x for part in parts for x in part[0]]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), np.concatenate([np.zeros(0), *(p[1] for p in parts)])], names=["lang", "score"])

    return decide(text)


def predict_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Each document's language: doc_id, lang_pred, score (0 to 1).

    The filter is learned from the rows where ``learn_from`` holds and lang
    isn't null; predictions use the text alone. Null texts and texts without a
    letter give ``und`` and 0.
    """
    languages = fit_language_filter(docs.where(learn_from))
    return docs.select("doc_id", language_of("text", languages).alias("p")).select("doc_id", F.col("p.lang").alias("lang_pred"), "p.score")
