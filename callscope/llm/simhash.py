"""Near duplicates by SimHash fingerprints, found through Golay codewords.

A fingerprint has 64 bits, and texts are linked when theirs differ in three bits
at most. Comparing all fingerprints is out of the question, so each one gets
keys that any fingerprint within three bits shares at least one of:

* The 64 bits are four segments of 16. Three differing bits leave one segment at
  least untouched, whichever it is; that segment is one half of a key.
* The other half comes from the 23 bits after it. The binary Golay code assigns
  every 23-bit value to one of 4096 codewords. The codewords of a value and of all
  values one bit away are at most six, and two values that differ in up to two
  bits always have one of them in common.
* Should all three bits lie in those 23, another untouched segment has them
  elsewhere. So four segments with up to six codewords each are enough.

Fingerprints that share a key are verified. Equal fingerprints are one throughout,
and a bucket gives the links that join its fingerprints to groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from callscope.llm.checkpoints import checkpointed
from callscope.llm.near_dedup import connected_groups

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
SEGMENT = 16
TEXT_BYTES = 1 << 20
BUCKET = 1 << 15
SMALL_BUCKET = 32

# The binary Golay code of 23 bits: multiples of x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CODE_BITS = 23
CHECK_BITS = 11


def _remainder(value: int) -> int:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= GENERATOR << bit - CHECK_BITS
    return value


def _nearest_errors() -> np.ndarray:
    """By remainder, the up to three bits that separate a value from its codeword."""
    bits = [0, *(1 << k for k in range(CODE_BITS))]
    errors = np.zeros(1 << CHECK_BITS, np.uint32)
    for a in range(CODE_BITS + 1):
        for b in range(a, CODE_BITS + 1):
            for c in range(b, CODE_BITS + 1):
                error = bits[a] | bits[b] | bits[c]
                errors[_remainder(error)] = error
    return errors


_ERRORS = _nearest_errors()
_LOW = np.array([_remainder(v) for v in range(1 << 12)], np.uint16)
_HIGH = np.array([_remainder(v << 12) for v in range(1 << 11)], np.uint16)
_FLIPS = np.array([0, *(1 << k for k in range(CODE_BITS))], np.uint32)
_FLIP_REMAINDERS = np.array([_remainder(int(v)) for v in _FLIPS], np.uint16)


def near_codewords(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (12 bits) of the codewords of 23-bit values and their one-bit neighbours.

    Returns each codeword with the index of its value, without repeats.
    """
    values = values.astype(np.uint32)
    rest = _LOW[values & np.uint32(0xFFF)] ^ _HIGH[values >> np.uint32(12)]
    words = (values[:, None] ^ _FLIPS ^ _ERRORS[rest[:, None] ^ _FLIP_REMAINDERS]) >> np.uint32(CHECK_BITS)
    words.sort(axis=1)
    fresh = np.ones(words.shape, bool)
    fresh[:, 1:] = words[:, 1:] != words[:, :-1]
    return words[fresh], np.nonzero(fresh)[0]


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints (30 bits each), with the index of each one's fingerprint."""
    keys, of = [], []
    for k in range(4):
        turned = prints >> np.uint64(k * SEGMENT) | prints << np.uint64((64 - k * SEGMENT) % 64)
        words, at = near_codewords(turned >> np.uint64(SEGMENT) & np.uint64((1 << CODE_BITS) - 1))
        untouched = (turned & np.uint64(0xFFFF))[at]
        keys.append((np.uint64(k << 28) | untouched << np.uint64(12) | words).astype(np.int64))
        of.append(at)
    return np.concatenate(keys), np.concatenate(of)


def _shingle_hashes(data: bytes) -> Iterator[np.ndarray]:
    """Hashes of all runs of three words, about a megabyte of text at a time.

    Fewer words give one hash, of all of them; none gives no hash.
    """
    words: list[bytes] = []
    rest, fresh = b"", True
    for at in range(0, len(data), TEXT_BYTES):
        piece = rest + data[at : at + TEXT_BYTES]
        found = piece.split()
        unfinished = at + TEXT_BYTES < len(data) and found and piece.endswith(found[-1])
        rest = found.pop() if unfinished else b""
        words += found
        runs = zip(words, words[1:], words[2:])
        if len(words) >= SHINGLE_WORDS:
            yield np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
            words, fresh = words[-SHINGLE_WORDS + 1 :], False
    if fresh and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The bits that more than half of the text's hashes have; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode().lower()):  # bytes.lower changes A to Z only
        total += len(hashes)
        for first in range(0, len(hashes), 1 << 16):
            octets = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


@F.arrow_udf(ArrayType(LongType()))
def _keys(prints: pa.Array) -> pa.Array:
    keys, of = search_keys(prints.to_numpy(zero_copy_only=False).view(np.uint64))
    order = np.argsort(of, kind="stable")
    return pa.ListArray.from_arrays(np.searchsorted(of[order], np.arange(len(prints) + 1)).astype(np.int32), keys[order])


def _close(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def _forest(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links from one fingerprint to others that connect whatever is connected here."""
    while len(prints):
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            at = reached.pop()
            near = _close(prints, at)
            if near.any():
                yield at, prints[near]
                reached += prints[near].tolist()
                prints = prints[~near]


def bucket_links(buckets: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets, given in order of their number."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][: len(buckets)])
    sizes = np.diff(np.r_[starts, len(buckets)])
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    own, few = buckets[small], prints[small]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for apart in range(1, SMALL_BUCKET):
        near = np.flatnonzero(own[apart:] == own[:-apart])
        if not len(near):
            break
        near = near[_close(few[near], few[near + apart])]
        left.append(few[near])
        right.append(few[near + apart])
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        for at, others in _forest(prints[starts[k] : starts[k] + sizes[k]]):
            left.append(np.full(len(others), at, np.int64))
            right.append(others)
    return np.concatenate(left), np.concatenate(right)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of rows (bucket, print) sorted by bucket; holds one bucket at a time."""
    buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        buckets, prints = np.r_[buckets, batch["bucket"].to_numpy()], np.r_[prints, batch["print"].to_numpy()]
        done = np.searchsorted(buckets, buckets[-1])
        yield pa.RecordBatch.from_arrays([*map(pa.array, bucket_links(buckets[:done], prints[:done]))], ["a", "b"])
        buckets, prints = buckets[done:], prints[done:]
    yield pa.RecordBatch.from_arrays([*map(pa.array, bucket_links(buckets, prints))], ["a", "b"])


def fingerprint_links(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) within three bits.

    A key with more than ``bucket`` fingerprints is dealt into parts, and each two
    parts meet in a bucket of their own, so no task holds more than two parts of it.
    """
    keyed = prints.select("print", F.explode(_keys("print")).alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.count("*") / bucket).alias("parts")).where("parts > 1")
    placed = keyed.join(parts, "key", "left").withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: k != F.col("part"))
    met = placed.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0).cast("long")))))
    pair = F.shiftleft(F.least("part", "other"), 16) + F.greatest("part", "other")
    dealt = met.select((F.shiftleft("key", 32) + F.when(F.col("parts").isNull(), 0).otherwise(pair)).alias("bucket"), "print")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked, "a long, b long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (16 hex digits), component_id.

    Fingerprints cover runs of three words in lower case (A to Z only), repeats
    included. ``component_id`` is the smallest doc_id that links lead to, over any
    number of texts between. Null texts count as empty; texts without words have
    fingerprint zero and are linked like any other. Repeated rows each come back; a
    group without any doc_id has no component_id.
    """
    printed = checkpointed(docs.select("doc_id", _fingerprints("text").alias("print")))
    roots = connected_groups(fingerprint_links(printed.select("print").distinct()))
    rooted = printed.join(roots.withColumnRenamed("node", "print"), "print", "left").select("doc_id", "print", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
