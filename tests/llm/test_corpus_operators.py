"""Corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.llm import exact_dedup, language_id, language_model, line_dedup, mixing, near_dedup, packing, quality, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, block long"
WORD = re.compile(r"[^ \t-\r]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def rows() -> list[tuple]:
    """Copies, near copies, nulls, empty and one-word texts, odd blanks, one long text."""
    texts: list[str | None] = [None, None, "", " ", "one", "one", "two words", "\n\n", "a\tb\vc  d\n", "Ünï   cöde é", "it's 'tis ..!? x.\x1cy"]
    base = prose(1, 120)
    texts += [" ".join(base)] * 3
    for k in (5, 60):
        texts.append(" ".join([*base[:k], "changed", *base[k + 1 :]]))
    passage = " ".join(prose(2, 55))
    texts += [" ".join(prose(k, 30)) + ".\n" + passage + "\n" + " ".join(prose(k + 50, 9)) for k in range(3, 7)]
    half = "\n".join([" ".join(prose(90, 30)), "", " ".join(prose(91, 30))])
    texts += [half + "\nend", "start\n" + half, " ".join(prose(99, 20_000))]
    texts += [" ".join(prose(k, 40 + k)) for k in range(100, 130)]
    out = [(k, t, ["en", "fr", None][k % 3], [None, "", "b", "é", "Z"][k % 5], None, "x", "y", 1) for k, t in enumerate(texts)]
    return [*out, (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


def shingles(text: str) -> Counter:
    found = WORD.findall(text)
    return Counter(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4)))


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[text or ""].append(doc_id)
    want = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.copy_groups(docs).collect()} == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_near_copies(docs):
    given = [(i, shingles(t or "")) for i, t, *_ in rows()]
    parent = {i: i for i, _ in given}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, x in given:
        for b, y in given:
            if sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                parent[root(a)] = root(b)
    found = near_dedup.near_groups(docs).collect()
    assert len(found) == len(given)
    by_root, by_group = defaultdict(set), defaultdict(set)
    for r in found:
        by_root[root(r.doc_id)].add(r.doc_id)
        by_group[r.group_id].add(r.doc_id)
    assert sorted(map(str, by_root.values())) == sorted(map(str, by_group.values()))
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)
    assert near_dedup.drop_near_copies(docs).count() == len(by_group)


@pytest.mark.parametrize("block_texts", [near_dedup.BLOCK_TEXTS, 16])
def test_edited_copies_of_one_page_are_one_group(spark, monkeypatch, block_texts):
    # A made-up page; its copies are like it (0.87), but hardly ever like each other (0.76).
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    page, rng = prose(7, 300), random.Random(8)
    texts = [list(page) for _ in range(201)]
    for k, copy in enumerate(texts[1:]):
        for part, at in enumerate(rng.sample(range(5, 70), 4)):
            copy[75 * part + at] = f"edit{k}"
    pages = [*texts, prose(9, 300)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(pages)], "doc_id long, text string")
    assert Counter(r.group_id for r in near_dedup.near_groups(docs).collect()) == {0: 201, 201: 1}


def test_near_copies_go_by_their_own_text(spark):
    # Made-up texts, without ids or with one id for several.
    page, other, third, fourth = (prose(k, 100) for k in (20, 21, 22, 23))
    edited, edited_third = [*page[:-1], "changed"], [*third[:-1], "changed"]
    given = [(1, page), (None, edited), (None, other), (None, third), (None, edited_third), (None, other), (2, fourth), (2, [*page[:-1], "again"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in given], "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in near_dedup.drop_near_copies(docs).collect())
    thirds = [(None, " ".join(t)) for t in (third, edited_third)]
    assert sum(kept[t] for t in thirds) == 1
    assert kept - Counter(thirds) == Counter([(1, " ".join(page)), (None, " ".join(other)), (2, " ".join(fourth))])


def test_near_copies_among_columns_of_any_name(spark):
    page = " ".join(prose(30, 60))
    docs = spark.createDataFrame([(1, page, "a"), (2, page + " more", "b"), (3, "other", "c")], "doc_id long, text string, marked string")
    for names in (("marked", "kept"), ("node", "root"), ("copies", "text_key")):
        given = docs.withColumnsRenamed({"marked": names[0]}).withColumn(names[1], F.lit(1))
        found = near_dedup.drop_near_copies(given)
        assert found.columns == given.columns and {r.doc_id for r in found.collect()} == {1, 3}


def test_common_kmers_are_counted_for_all_pairs(monkeypatch):
    monkeypatch.setattr(near_dedup, "COLUMNS", 7)
    rng = np.random.default_rng(1)
    texts = [rng.choice(60, size, replace=False).astype(np.uint64) for size in (1, 20, 30, 40, 50)]
    bounds = np.cumsum([0, *map(len, texts)])
    found = near_dedup.common_kmers(np.concatenate(texts), bounds, np.array([0, 1, 4]), np.array([2, 3]))
    assert found.tolist() == [[len(np.intersect1d(texts[i], texts[j])) for j in (2, 3)] for i in (0, 1, 4)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r.node: r.root for r in near_dedup.connected_groups(chain).collect()}
    assert found == dict.fromkeys(range(1, 61), 0)


def test_alignment_needs_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_dedup.aligned_share(a, a) == 1
    assert near_dedup.aligned_share(a, np.r_[a[50:], a[:50]]) < 0.8
    assert near_dedup.aligned_share(a, a[:90]) == pytest.approx(0.9)


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    padded = 0
    for own in by_sequence.values():
        ends = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= own[0].tier
        padded += ends != own[0].tier
    assert padded <= docs.rdd.getNumPartitions()


def test_mixture_meets_its_targets(docs):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else level * weight[s]
            left -= target[s]
        free -= over or free
    found = mixing.taken_words(docs, block_words=4)
    source_of = {r[0]: r[3] for r in rows()}
    taken = defaultdict(int)
    for r in found.collect():
        assert r.target == pytest.approx(target[source_of[r.doc_id]])
        assert r.source_size == sizes[source_of[r.doc_id]] and r.taken <= 3 * r.size
        taken[source_of[r.doc_id]] += r.taken
    for s in order:
        assert taken[s] == pytest.approx(target[s], rel=0.05, abs=16)
    texts = mixing.mixed_documents(docs, block_words=4)
    assert texts.schema == docs.schema
    given = {i: " ".join(WORD.findall(t or "")) for i, t, *_ in rows()}
    mixed = texts.collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values())
    assert all(" ".join(WORD.findall(r.text)) in given[r.doc_id] for r in mixed)


def test_each_repeated_row_is_mixed(spark):
    rows = [(k % 3, "one two three four five six", "ab"[k % 3 == 2]) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.taken_words(docs, block_words=4).collect()
    assert len(found) == 30 and {r.source_size for r in found if r.doc_id < 2} == {120}
    assert abs(sum(r.taken for r in found) - 180) <= 8 and all(r.taken <= 18 for r in found)


def test_draws_run_through_all_blocks(spark):
    def drawn(first, blocks, count):
        rows = spark.range(first, first + count).select(mixing.drawn_block(F.col("id"), F.lit(blocks), F.lit(blocks // 2)).alias("b"))
        return [r.b for r in rows.collect()]

    assert sorted(drawn(0, 1000, 1000)) == sorted(drawn(1000, 1000, 1000)) == list(range(1000))
    blocks = 10_000_000_000
    far = drawn(blocks - 1000, blocks, 2000)
    assert len(set(far)) == 2000 and 0 <= min(far) and max(far) < blocks


def test_repeated_runs_of_lines(docs):
    seen, gone = set(), set()
    for doc_id, text, *_ in sorted((r for r in rows() if r[1] is not None), key=lambda r: (r[0] is not None, r[0])):
        lines = [x.rstrip(" \t\n\v\f\r") for x in re.split(line_dedup.LINE_ENDS, text)]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(WORD.findall(x)) for x in lines[a:b]) >= 50:
                    if tuple(lines[a:b]) in seen:
                        gone |= {(doc_id, k) for k in range(a, b)}
                    seen.add(tuple(lines[a:b]))
                    break
    assert {(r.doc.doc_id, r.at) for r in line_dedup.repeated_lines(docs).collect()} == gone and gone
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(found) == len(rows())
    for doc_id, text, *_ in rows():
        if not any(i == doc_id for i, _ in gone):
            assert found[doc_id].text == text and found[doc_id].n_removed == 0


def test_language_model_scores(docs):
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    found = {r.doc_id: r for r in language_model.score_texts(docs, learn).collect()}
    texts = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for i, t, *_ in rows()}
    taught = [t for i, t in texts.items() if i is not None and zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in taught for w in t)
    pairs = Counter(p for t in taught for p in zip(["", *t], t))
    total, types = sum(counts.values()), len(counts)
    reads = np.zeros(language_model.READ_SIZES)
    for n in counts.values():
        reads[n.bit_length() - 1] += n
    m = language_model.backoff_strength(reads, sum(n == 1 for n in pairs.values()) / total)

    def chance(state, word):
        root = max(counts[word] - 0.5, 0.5) / total
        return (pairs[state, word] + m * root) / (counts[state] + m)

    for state in ("", texts[12][0], texts[30][5], "never seen"):
        unknown = types * chance(state, "not a word")
        assert sum(chance(state, w) for w in counts) + unknown == pytest.approx(1)
    for doc_id, words in texts.items():
        r = found[doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["", *words], words)))


def test_failure_arcs_take_the_share_of_new_pairs():
    reads = np.array([100, 0, 50, 0, 0, 200.0])
    for share in (0.1, 0.5, 0.9):
        m = language_model.backoff_strength(reads, share)
        assert sum(n * m / (1.5 * 2**k + m) for k, n in enumerate(reads)) / 350 == pytest.approx(share)


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for doc_id, text, *_ in rows():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_common_words_are_counted_exactly(spark, monkeypatch):
    # "rare" is just common enough over all texts, though hardly in any one of them.
    monkeypatch.setattr(quality, "HELD_WORDS", 10)
    texts = [" ".join(["rare"] * (k % 5 == 0) + prose(k, 99 + (k % 5 > 0))) for k in range(50)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(7)
    found = quality.language_references(docs, 0.002)
    counts = Counter(w for t in texts for w in t.split())
    common = sorted((n / 5000 for n in counts.values() if n >= 10), reverse=True)
    assert counts["rare"] == 10 and sorted(found.common_shares[0][:-1], reverse=True) == pytest.approx(common)


def test_rare_languages_are_learned(spark):
    texts = [(k, " ".join(prose(k, 30, "abcdefg" if k % 100 else "mnopqrst")), "aa" if k % 100 else "bb") for k in range(600)]
    languages = language_id.fit_language_filter(spark.createDataFrame(texts, "doc_id long, text string, lang string"), sample_rows=20)
    assert languages.langs == ["aa", "bb"]
    assert languages.decide(pa.array([" ".join(prose(700, 30, "mnopqrst")), " ".join(prose(701, 30))]))[0] == ["bb", "aa"]


def test_lines_that_any_other_may_follow(spark):
    # One made-up line stands in every text; each text is there twice.
    texts = ["\n".join(["menu " * 30, f"line {k} " + " ".join(prose(k, 40)), "menu " * 30]) for k in range(40)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert all(found[k].text == texts[k] for k in range(40)) and all(found[k].text == "" and found[k].n_removed == 3 for k in range(40, 80))


def test_languages_and_toxicity_on_held_out_texts(spark):
    # Invented words; the toxic texts hold one of three made-up insults.
    given, labels = [], []
    for k in range(400):
        lang, toxic = ("aa", "bb")[k % 2], int(k % 5 == 0)
        words = prose(k, 40, "abcdefg" if lang == "aa" else "mnopqrst")
        words[7:7] = [("zugwump", "zugwumper", "vixnard")[k % 3]] * toxic
        given.append((k, " ".join(words), lang))
        labels.append((k, toxic))
    docs, held = spark.createDataFrame(given, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2
    found = language_id.predict_languages(docs, ~held).where(held).collect()
    assert np.mean([r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found]) > 0.98
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame(labels, "doc_id long, toxic long"), ~held)
    scored = docs.where(held).select("doc_id", toxicity.toxicity_of("text", grammar).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored]) > 0.95


def test_clauses_are_scored_as_the_grammar_says():
    # "zugwump" is a made-up insult.
    grammar = toxicity.Grammar({"zugwump.": 2.0})
    texts = {
        "loose": "what a zugwump.", "aimed": "you zugwump!", "negated": "you are not a zugwump", "reported": "she said you never were a zugwump.",
        "threats": "he will kill you", "loose too": "never in all my life, zugwump", "nothing": "kill the lights, you know",
    }
    kinds = ["loose", "aimed", "negated", "reported", "threats"]
    for kind, text in texts.items():
        found = toxicity.Grammar.features(text, grammar.reader())[:5]
        assert [k for k, x in zip(kinds, found) if x] == [k for k in kinds if k == kind.removesuffix(" too")], text


def test_composed_grammar_matches_clause_by_clause():
    # Made-up clauses of the words that matter and a few that don't.
    grammar, rng = toxicity.Grammar({"zugwump.": 2.0, "vixn": 1.5}), random.Random(2)
    weights = {"zugwump": 2.0, "vixnard": 1.5}
    for _ in range(2000):
        words = rng.choices(["zugwump", "vixnard", "you", "not", "said", "kill", "a", "tree", "of"], k=rng.randrange(25))
        text = " ".join(w + rng.choice(["", "", "", ",", "!"]) for w in words)
        want = Counter()
        for clause in re.split("[,!]", text):
            clause = clause.split()
            aimed = "you" in clause
            want["threats"] += aimed and "kill" in clause
            for at, word in enumerate(clause):
                if word in weights:
                    kind = "reported" if "said" in clause[:at] else "negated" if "not" in clause[max(at - 3, 0) : at] else "aimed" if aimed else "loose"
                    want[kind] += weights[word]
        found = np.expm1(toxicity.Grammar.features(text, grammar.reader())[:5])
        assert found == pytest.approx([want[k] for k in ("loose", "aimed", "negated", "reported", "threats")]), text


def test_odd_texts_have_a_language_and_a_score(spark, docs):
    found = {r.doc_id: r for r in language_id.predict_languages(docs, F.lit(True)).collect()}
    assert (found[0].lang_pred, found[2].lang_pred, found[3].lang_pred) == ("und",) * 3 and found[4].lang_pred in ("en", "fr")
    none = toxicity.learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic long"), F.lit(True))
    assert toxicity.drop_toxic(docs, none).count() == len(rows())


def test_token_counts_over_small_blocks(spark, tmp_path):
    rng, want = random.Random(1), []
    for k, size in enumerate((0, 1, 7, 50, 200)):
        ids = [rng.choice([9, 9, 1, 2, 3, 4]) for _ in range(size)]
        np.array(ids, "<u4").tofile(tmp_path / f"{k}")
        start = 0
        for at, token in enumerate(ids):
            if token == 9:
                want.append((k, start, at - start, True))
                start = at + 1
        if start < size:
            want.append((k, start, size - start, False))
    found = token_files.token_counts(spark, str(tmp_path), end_id=9, id_bytes=4, block_bytes=12).orderBy("file", "number").collect()
    assert [(int(r.file[-1]), r.start, r.tokens, r.ended) for r in found] == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    grammar = toxicity.learn_grammar(empty, spark.createDataFrame([], "doc_id long, toxic long"), F.lit(True))
    for result in (
        exact_dedup.copy_groups(empty), exact_dedup.drop_copies(empty), near_dedup.near_groups(empty), near_dedup.drop_near_copies(empty), mixing.taken_words(empty),
        mixing.mixed_documents(empty), packing.pack_documents(empty, TOKENIZER), line_dedup.drop_repeated_lines(empty), quality.quality_verdicts(empty),
        language_id.predict_languages(empty, F.lit(True)), language_model.score_texts(empty, F.lit(True)), toxicity.drop_toxic(empty, grammar),
    ):
        assert result.count() == 0
