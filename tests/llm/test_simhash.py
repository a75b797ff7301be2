"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm import simhash

WORD = re.compile(r"[^ \t-\r]+")


def slow_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """The smallest id reachable over links of three bits at most."""
    root = {i: i for i in prints}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in prints}


def test_any_three_bits_leave_a_common_key():
    rng = random.Random(3)
    flips = [sum(1 << bit for bit in bits) for n in range(4) for bits in itertools.combinations(range(64), n)]
    one = rng.getrandbits(64)
    keys, of = simhash.search_keys(np.array([one ^ f for f in flips], np.uint64))
    own = set(keys[of == 0].tolist())
    found = np.zeros(len(flips), bool)
    found[of[np.isin(keys, list(own))]] = True
    assert found.all() and len(own) <= 24


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    page = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "É é", "a\tb  c\x0bd", " ".join(page), " ".join(page).upper()]
    for k in range(40):
        copy = list(page)
        for _ in range(k % 6):
            copy[rng.randrange(400)] = "changed"
        texts.append("  ".join(copy))
    return texts + [" ".join(rng.sample(page, 30)) for _ in range(40)]


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 7])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "TEXT_BYTES", 100)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, print string, key int")
    prints = {k: slow_fingerprint(t) for k, t in enumerate(texts)}
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == list(prints.values())
    monkeypatch.setattr(simhash.fingerprint_links, "__defaults__", (bucket,))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_groups(docs).collect()}
    want = groups(prints)
    assert found == {k: (f"{prints[k]:016x}", want[k]) for k in prints} and len(set(want.values())) < len(texts) - 15


def test_buckets_of_any_size_are_connected():
    rng = random.Random(6)
    center = rng.getrandbits(63)
    near = sorted({center ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))) for _ in range(300)})
    for own in (near, near[:20]):
        a, b = simhash.bucket_links(np.zeros(len(own), np.int64), np.array(own))
        root = {p: p for p in own}

        def top(p):
            return p if root[p] == p else top(root[p])

        for x, y in zip(a.tolist(), b.tolist()):
            assert (x ^ y).bit_count() <= 3
            low, high = sorted((top(x), top(y)))
            root[high] = low
        assert {p: top(p) for p in own} == {p: groups({q: q for q in own})[p] for p in own}


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (None, "other words here")], "doc_id long, text string")
    found = sorted(simhash.fingerprint_groups(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash.fingerprint_groups(docs.where(F.lit(False))).count() == 0
