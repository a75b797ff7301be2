"""Scoring texts with an n-gram model as a weighted automaton.

The model's states are words: being in one means having just read it. A state
has an arc for every word seen after it in training, weighted with the
log-probability of that word there. For any other word, a failure arc leads to the
root, which has an arc for every word there is. Reading a text from left to right
and adding up the weights gives its log-probability.

What a state gives to its failure arc follows from the counts: a state read c times
passes on m / (c + m) of its probability, so frequent words rely on what they have
seen, and rare ones fall back on what is common anywhere. The strength m is the one at
which all states together pass on as much as the pairs seen once make up of all
pairs, which estimates how often a pair is new (Good and Turing). The probabilities
of all next words add up to one in every state.

The whole automaton would outgrow any task, so documents are dealt into blocks
of bounded size, and each block gets the part of the automaton that its texts
can reach. Counts cover all training documents: each block sends the counts of
its own n-grams, totals are made per range of n-gram hashes, and each block gets
back the totals of its n-grams in the order it sent them.

Tokens are words in lower case (A to Z only) and one end after each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.textblocks import mixed, slices, utf8, words

BLOCK_BYTES = 4_000_000
READ_SIZES = 48  # powers of two up to any word's count
END = np.uint64(0x1234567)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Pairs are told apart by the upper 48 bits of their hash, words by all 64.
_PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text's tokens start (with a last end)."""
    data, bounds = utf8(texts)
    found = words(_LOWER[data], bounds)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(texts) + 1)


def pairs(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one (an end before a text's first) and the hash of both."""
    before = np.r_[END, token[:-1]][: len(token)]
    return before, mixed(before * _PAIR + token) & _PAIR_BITS


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.uint32)


def _looked_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.searchsorted(keys, wanted).clip(0, len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(float)


def backoff_strength(reads: np.ndarray, new_pairs: float) -> float:
    """The m at which the states' failure arcs take the share ``new_pairs`` of all words read.

    ``reads``: how many words were read in states of each size, where size k has
    between 2**k and 2**(k+1) words.
    """
    sizes = 1.5 * 2.0 ** np.arange(len(reads))
    low, high = -20.0, 60.0  # powers of two
    for _ in range(60):
        middle = (low + high) / 2
        share = (reads * 2.0**middle / (sizes + 2.0**middle)).sum() / max(reads.sum(), 1)
        low, high = (middle, high) if share < new_pairs else (low, middle)
    return float(2.0**low)


@dataclass
class Automaton:
    """The arcs that some texts can reach, with counts over all training texts.

    ``strength`` is what a state's own counts are weighed against. At the root half a
    count is taken from each known word, for as many unknown words as there are known
    ones.
    """

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    all_tokens: int
    strength: float

    def read(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token, and the weight of the arcs taken for it."""
        state, pair = pairs(token)
        count = _looked_up(self.words, self.word_counts, token)
        root = np.maximum(count - 0.5, 0.5) / max(self.all_tokens, 1)
        left = _looked_up(self.words, self.word_counts, state)
        seen = _looked_up(self.pairs, self.pair_counts, pair)
        failure = self.strength / (left + self.strength)
        arc = seen / (left + self.strength) + failure * root
        return count, np.where(seen > 0, np.log10(arc), np.log10(failure) + np.log10(root))


def _ngrams(table: pa.Table) -> list[np.ndarray]:
    """The words and pairs of one block, sorted, each with counts in its training texts."""
    kinds: list[list[np.ndarray]] = [[], [], [], []]
    done = 0
    learn = np.asarray(table["learn"].combine_chunks().cast(pa.int8()))
    for part in slices(table["text"].combine_chunks()):
        token, bounds = tokens(part)
        counts = np.repeat(learn[done : done + len(part)], np.diff(bounds))
        done += len(part)
        for at, keys in ((0, token), (2, pairs(token)[1])):
            found = _summed(keys, counts)
            kinds[at].append(found[0])
            kinds[at + 1].append(found[1])
    return [x for at in (0, 2) for x in _summed(np.concatenate(kinds[at]), np.concatenate(kinds[at + 1]))]


def _count_block(table: pa.Table, ranges: int) -> pa.Table:
    """A block's n-grams and counts, cut into ranges of hashes."""
    words_, word_counts, pairs_, pair_counts = _ngrams(table)
    edges = np.array([(1 << 64) * k // ranges for k in range(1, ranges)], np.uint64)
    word_cuts, pair_cuts = (np.r_[0, np.searchsorted(x, edges), len(x)] for x in (words_, pairs_))
    pair_bytes = pairs_.view(np.uint8).reshape(-1, 8)[:, 2:]

    def cut(x: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())

    return pa.table({
        "range": pa.array(range(ranges), pa.int64()), "block": pa.array([table["block"][0].as_py()] * ranges, pa.int64()),
        "words": cut(words_, word_cuts), "word_counts": cut(word_counts, word_cuts), "pairs": cut(pair_bytes, pair_cuts), "pair_counts": cut(pair_counts, pair_cuts),
    })


def _total_range(table: pa.Table) -> pa.Table:
    """Totals for each block's n-grams in one range, in the order they came, and facts on all of them."""
    out = {"range": table["range"], "block": table["block"]}
    for name in ("word", "pair"):
        keys = [np.frombuffer(x.as_buffer(), np.uint8) for x in table[name + "s"]]
        if name == "pair":
            keys = [np.pad(k.reshape(-1, 6), ((0, 0), (2, 0))).ravel() for k in keys]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[name + "_counts"]])
        found, at = np.unique(np.concatenate(keys).view(np.uint64), return_inverse=True)
        totals = np.bincount(at, counts, len(found)).astype(np.uint32)
        if name == "word":
            known = totals[totals > 0].astype(float)
            reads = np.bincount(np.log2(known).astype(int), known, READ_SIZES).astype(np.int64)
            facts = [int(known.sum()), len(known)]
        else:
            facts.append(int((totals == 1).sum()))
        ends = np.cumsum([len(k) // 8 for k in keys])
        out[name + "_totals"] = pa.array([x.tobytes() for x in np.split(totals[at], ends[:-1])], pa.binary())
    rest = [0] * (len(table) - 1)
    out |= {name: pa.array([fact, *rest], pa.int64()) for name, fact in zip(("tokens", "types", "new_pairs"), facts)}
    return pa.table({**out, "reads": pa.array([reads.tolist(), *([0] * READ_SIZES for _ in rest)], pa.list_(pa.int64()))})


def _score_block(docs: pa.Table, counts: pa.Table) -> pa.Table:
    if not len(docs):
        return pa.table({c: pa.array([], t) for c, t in _SCORED.items()})
    counts = counts.sort_by("range")
    word_totals, pair_totals = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in counts[c]]) for c in ("word_totals", "pair_totals"))
    words_, _, pairs_, _ = _ngrams(docs)
    total, types = counts["all_tokens"][0].as_py(), counts["all_types"][0].as_py()
    # As many pairs are read as there are tokens.
    strength = backoff_strength(np.array(counts["all_reads"][0].as_py(), float), counts["all_new_pairs"][0].as_py() / max(total, 1))
    automaton = Automaton(words_, word_totals, pairs_, pair_totals, total, strength)
    rows: list[list[np.ndarray]] = [[], [], [], []]
    for part in slices(docs["text"].combine_chunks()):
        token, bounds = tokens(part)
        count, weight = automaton.read(token)
        base = np.log10((count + 0.1) / (total + 0.1 * (types + 1)))
        for row, x in zip(rows, (np.ones(len(token), np.int64), (count > 0).astype(np.int64), base, weight)):
            row.append(np.add.reduceat(x, bounds[:-1]))
    n_tokens, n_known, base_score, score = map(np.concatenate, rows)
    columns = [docs["doc_id"], n_tokens, n_known, pa.array([total] * len(docs), pa.int64()), base_score, score]
    return pa.table(dict(zip(_SCORED, columns)))


_SCORED = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Each document's log10 probability under a model of those where ``learn_from`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, score, and base_score from word counts alone with a tenth added
    to each. Null texts count as empty: one end token. A null ``learn_from``
    counts as false. Repeated rows are learned from, and come back, each time.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    ranges = 1 + blocks // 4
    dealt = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )
    ngrams = "range long, block long, words binary, word_counts binary, pairs binary, pair_counts binary"
    counted = dealt.groupBy("block").applyInArrow(lambda t: _count_block(t, ranges), ngrams)
    totals = counted.groupBy("range").applyInArrow(_total_range, "range long, block long, word_totals binary, pair_totals binary, tokens long, types long, new_pairs long, reads array<long>")
    sums = {f"all_{c}": F.sum(c) for c in ("tokens", "types", "new_pairs")}
    sums["all_reads"] = F.array(*(F.sum(F.get("reads", F.lit(k))) for k in range(READ_SIZES)))
    everything = totals.agg(*(column.alias(c) for c, column in sums.items()))
    known = totals.drop("tokens", "types", "new_pairs", "reads").withColumns({c: everything.select(c).scalar() for c in sums})
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
