"""Toxicity scores from a weighted grammar of clauses.

Words are read as symbols: insult, target, negation, report, threat or plain word; a
punctuation mark ends the clause. Small transducers rewrite them. One turns an insult
shortly after a negation into a negated one, one turns insults after "she said" into
reported ones, one marks the end of a clause that addresses somebody, and one the end
of such a clause with a threat. They are composed into a single machine, which reads a
text once from left to right.

What scores is the matched clause: an aimed, loose (to nobody in particular), negated or
reported insult, or an aimed threat. How much each kind matters is learned from labelled
documents, as are the insults themselves, as weights of whole words and of word
beginnings; the longest known beginning of a word counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.textblocks import slices

# Words that address somebody, negate, report speech or threaten, in English,
# French, German and Spanish.
TARGETS = frozenset("you your you're yourself u tu toi te vous votre du dich dir euch ihr tú usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never isn't aren't don't ne pas jamais nicht kein keine nie nunca jamás".split())
REPORTS = frozenset("said says told wrote quoted called dit disait écrit sagte sagt schrieb dijo dice escribió".split())
THREATS = frozenset("kill hurt beat stab shoot destroy tuer frapper töten schlagen matar golpear".split())

CLAUSE_END = ".,;:!?"
NEGATION_REACH = 3
SYMBOLS = ("word", "insult", "target", "negation", "report", "threat", "end")
SHORTEST, LONGEST = 4, 8
FEATURES = 8
_PARTS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, new symbol), starting in state 0.

    Where there is no arc, the state stays and the symbol passes as it is.
    """

    arcs: dict[tuple, tuple]

    def step(self, state: object, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """Both in a row: ``other`` reads what this one writes."""
        start, arcs = (0, 0), {}
        names, left = {start: 0}, [start]
        while left:
            own, others = state = left.pop()
            for symbol in SYMBOLS:
                own_next, written = self.step(own, symbol)
                others_next, out = other.step(others, written)
                reached = own_next, others_next
                if reached not in names:
                    names[reached] = len(names)
                    left.append(reached)
                arcs[names[state], symbol] = names[reached], out
        return Transducer(arcs)


def _switch(on: str, rewritten: dict[str, str]) -> Transducer:
    """Rewrites symbols from the symbol ``on`` up to the end of the clause."""
    arcs = {(0, on): (1, on)} | {(1, a): (1, b) for a, b in rewritten.items()}
    return Transducer(arcs | {(1, end): (0, rewritten.get(end, end)) for end in ("end", "aimed end")})


def clause_grammar() -> Transducer:
    """The composed machine; it writes insult, negated, reported, end, aimed end and threat end."""
    fading = {(k, symbol): (k - 1, symbol) for k in range(1, NEGATION_REACH + 1) for symbol in SYMBOLS}
    fading |= {(k, "insult"): (k - 1, "negated") for k in range(1, NEGATION_REACH + 1)}
    fading |= {(k, "negation"): (NEGATION_REACH, "negation") for k in range(NEGATION_REACH + 1)}
    negation = Transducer(fading | {(k, "end"): (0, "end") for k in range(NEGATION_REACH + 1)})
    report = _switch("report", {"insult": "reported", "negated": "reported"})
    target = _switch("target", {"end": "aimed end"})
    threat = _switch("threat", {"aimed end": "threat end"})
    return negation.then(report).then(target).then(threat)


GRAMMAR = clause_grammar()
_STATES = 1 + max(state for state, _ in GRAMMAR.arcs)
_STEPS = [{symbol: GRAMMAR.step(state, symbol) for symbol in SYMBOLS} for state in range(_STATES)]
# The state after so many plain words; more than the reach of a negation change nothing.
_AFTER_WORDS = [list(range(_STATES))]
for _ in range(NEGATION_REACH):
    _AFTER_WORDS.append([_STEPS[state]["word"][0] for state in _AFTER_WORDS[-1]])


def beginnings(word: str) -> list[str]:
    """The whole word (marked by a full stop) and its beginnings, longest first."""
    return [word + ".", *(word[:k] for k in range(min(LONGEST, len(word)), SHORTEST - 1, -1))]


@dataclass
class Grammar:
    """Weights of word beginnings, and of the features of a document."""

    weights: dict[str, float]
    factors: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    def symbols(self, chunk: str) -> list[tuple[str, float]]:
        """The symbols of a chunk of text between blanks, with the weights of insults."""
        found = []
        for part in _PARTS.findall(chunk):
            weight = next((self.weights[b] for b in beginnings(part) if b in self.weights), 0.0)
            kinds = (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS))
            symbol = "insult" if weight else next((kind for kind, words in kinds if part in words), "word")
            if symbol != "word":
                found.append((symbol, weight))
        return (found or [("word", 0.0)]) + [("end", 0.0)] * (chunk[-1] in CLAUSE_END)

    def reader(self) -> dict:
        """The symbols of each chunk, worked out when it is first met; None for a plain word."""
        symbols = self.symbols

        class Readings(dict):
            def __missing__(self, chunk: str) -> list | None:
                found = symbols(chunk)
                reading = None if found == [("word", 0.0)] else found
                if len(self) < 400_000:
                    self[chunk] = reading
                return reading

        return Readings()

    @staticmethod
    def features(text: str, reader: dict) -> list[float]:
        """Sums over the clauses of a text: loose, aimed, negated and reported insults, aimed threats, and all insults."""
        sums = dict.fromkeys(("loose", "aimed", "negated", "reported", "threats"), 0.0)
        chunks = text.lower().split()
        state, read, insults, most = 0, 0, 0.0, 0.0
        for at, reading in enumerate([*map(reader.__getitem__, chunks), [("end", 0.0)]]):
            if reading is None:
                continue
            state, read = _AFTER_WORDS[min(at - read, NEGATION_REACH)][state], at + 1
            for symbol, weight in reading:
                state, written = _STEPS[state][symbol]
                if written == "insult":
                    insults += weight
                elif weight:
                    sums[written] += weight
                elif written.endswith("end"):
                    sums["loose" if written == "end" else "aimed"] += insults
                    sums["threats"] += written == "threat end"
                    insults = 0.0
                most = max(most, weight)
        every = sum(sums.values()) - sums["threats"]
        return [*np.log1p([*sums.values(), every]).tolist(), most, float(np.log1p(len(chunks)))]

    def scores(self, texts: pa.Array, reader: dict) -> np.ndarray:
        rows = np.array([self.features(t or "", reader) for t in texts.to_pylist()]).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-(rows @ self.factors[1:] + self.factors[0]).clip(-30, 30)))


def _learn_weights(labelled: DataFrame, least_documents: int = 3, least_evidence: float = 12.0) -> dict[str, float]:
    """Log odds of the word beginnings that labelled texts tie to toxicity."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_pylist()
            done = 0
            for part in slices(batch["text"]):
                toxic, clean = Counter([""]), Counter([""])
                toxic[""] = clean[""] = 0
                for text, label in zip(part.to_pylist(), labels[done : done + len(part)]):
                    found = {b for w in set(_PARTS.findall(text.lower())) for b in beginnings(w)} | {""}
                    (toxic if label else clean).update(found)
                done += len(part)
                keys = list(toxic | clean) or [""]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array([toxic[k] for k in keys], pa.int64()), pa.array([clean[k] for k in keys], pa.int64())], ["part", "toxic", "clean"]
                )

    counts = labelled.select("text", "toxic").mapInArrow(count, "part string, toxic long, clean long").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = {r.part: (r.toxic, r.clean) for r in counts.where((F.col("toxic") >= least_documents) & (F.col("toxic") * 4 > F.col("clean")) | (F.col("part") == "")).collect()}
    all_toxic, all_clean = rows.pop("", (0, 0))
    weights = {}
    for part, (toxic, clean) in rows.items():
        odds = np.log((toxic / (all_toxic + 1)) / ((clean + 0.5) / (all_clean + 1)))
        if toxic * odds >= least_evidence and odds > 1:
            weights[part] = float(min(odds, 8.0))
    return weights


def _fit_factors(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x = np.c_[np.ones(len(rows)), rows]
    factors, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[ridge] * rows.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ factors).clip(-30, 30)))
        slope = x.T @ (labels - p) - penalty @ factors
        factors += np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, slope)
    return factors


def learn_grammar(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 20_000) -> Grammar:
    """Learn the grammar from the documents labelled toxic 0 or 1.

    ``learn_from`` is a condition on doc_id. About ``sample_rows`` labelled rows
    at most are used, chosen by a hash of doc_id; two thirds of them teach the
    words, the others the weight of each kind of clause. Rows without text or
    label are left out. With no toxic or no clean row everything scores 0.
    """
    usable = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").where(learn_from)
    share = min(1.0, sample_rows / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(3_000_000))
    texts = docs.select("doc_id", "text").where("text is not null").where(learn_from).where(drawn < 3_000_000 * share)
    sample = texts.join(usable.where(drawn < 3_000_000 * share), "doc_id")
    grammar = Grammar(_learn_weights(sample.where(F.col("doc_id") % 3 != 0)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = grammar.reader()
        for batch in batches:
            rows = [grammar.features(t, reader) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int64()), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    held = sample.where(F.col("doc_id") % 3 == 0).select("text", "toxic").mapInArrow(measure, "toxic long, features array<double>").collect()
    found = np.array([r.toxic for r in held])
    if len(set(found)) == 2:
        order = np.lexsort([*np.array([r.features for r in held]).T, found])  # sums don't depend on the order of arrival
        grammar.factors = _fit_factors(np.array([r.features for r in held])[order], found[order])
    else:
        grammar.factors[0] = -30.0
    return grammar


def toxicity_of(text: Column | str, grammar: Grammar) -> Column:
    """The toxicity (0 to 1) of a text column, row by row; null and empty texts get the score of a text without words."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = grammar.reader()
        for texts in parts:
            yield pa.array(np.concatenate([np.zeros(0), *(grammar.scores(part, reader) for part in slices(texts))]))

    return score(text)


def drop_toxic(docs: DataFrame, grammar: Grammar, limit: float = 0.3) -> DataFrame:
    """The documents that score below ``limit``, with all their columns; repeated rows all stay or all go."""
    return docs.where(toxicity_of("text", grammar) < limit)
