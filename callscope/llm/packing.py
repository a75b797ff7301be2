"""Packing documents into training sequences of several lengths.

Documents are cut and routed to tiers by length: 256, 512, 1024 or 2048 tokens.
Each tier's windows start with a document of that tier, and what is left of a
window is filled with whole documents of shorter tiers, then with the start of
one that is cut. So windows are full and need no padding, but for the last few
of a task. Windows of equal length are dealt into step groups with the same
number of tokens each.

Every task packs the documents it has read. Nothing is shuffled, and a task
that is run again gives the same rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16 * TIERS[-1]
END_OF_DOCUMENT = 1
WAITING = 2000
ID_BYTES = 4
# A word of Latin letters with marks around it, but none that could belong to a special token or a contraction.
_MARKS = r"""[!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~]*"""
_WORD = re.compile(f"({_MARKS})([A-Za-zÀ-ÖØ-öø-ÿ]+)({_MARKS})")
_CHUNKS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier int, step_group long"


class ChunkTokenizer:
    """Token ids of texts, remembering those of each chunk between blanks.

    That is exact for tokenizers that never join characters across white space
    and drop it, as word-level BPE does.
    """

    known: dict[str, "ChunkTokenizer"] = {}

    def __init__(self, path: str, most_chunks: int = 1_500_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.most_chunks = most_chunks
        self.ids: dict[str, bytes] = {}
        # How the model sees letters beyond ASCII, byte by byte.
        bytewise = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): bytewise.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
        # Whether words go to the model by themselves, in lower case.
        self.direct = self._whole(["(Wörd.%"])[0] == self._whole(["("])[0] + self._modelled("wörd") + self._whole([".%"])[0]

    def _whole(self, chunks: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [b"".join([i.to_bytes(ID_BYTES, "little") for i in encoding.ids]) for encoding in found]

    def _modelled(self, word: str) -> bytes:
        seen = word if word.isascii() else word.translate(self.letters)
        return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self.tokenizer.model.tokenize(seen)])

    def _learn(self, chunks: set[str]) -> None:
        """Remember new chunks; a word and the marks around it are learned by themselves."""
        ids, whole = self.ids, []
        ids[""] = b""
        for chunk in chunks:
            match = _WORD.fullmatch(chunk) if self.direct else None
            if match is None:
                whole.append(chunk)
                continue
            before, word, after = match.groups()
            word = word.lower()
            if word not in ids:
                ids[word] = self._modelled(word)
            for marks in (before, after):
                if marks not in ids:
                    ids[marks] = self._whole([marks])[0]
            ids[chunk] = ids[before] + ids[word] + ids[after]
        ids.update(zip(whole, self._whole(whole)))

    @classmethod
    def at(cls, path: str) -> ChunkTokenizer:
        """One for each path and Python worker, so later tasks know the chunks of earlier ones."""
        if path not in cls.known:
            cls.known[path] = cls(path)
        return cls.known[path]

    def encode(self, text: str) -> bytes:
        """The ids as unsigned little-endian 32-bit integers."""
        # str.split also splits at these four control characters, tokenizers don't.
        chunks = _CHUNKS.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        ids = self.ids
        try:
            return b"".join([ids[c] for c in chunks])
        except KeyError:
            pass
        if len(ids) > self.most_chunks:
            ids.clear()
        self._learn({c for c in chunks if c not in ids})
        return b"".join([ids[c] for c in chunks])


class _Packer:
    """Fills windows from the pieces that wait, longest first."""

    def __init__(self, first_id: int):
        self.waiting: list[tuple] = []  # (length, arrival, doc_id, start, ids, doc_tokens), in order
        self.arrivals = 0
        self.next_id = first_id
        self.first_id = first_id
        self.windows = dict.fromkeys(TIERS, 0)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        self.arrivals += 1
        insort(self.waiting, (len(ids) // ID_BYTES, self.arrivals, doc_id, start, ids, doc_tokens), key=lambda p: p[:2])

    def add_document(self, doc_id: int | None, ids: bytes) -> None:
        """Cut full windows off a long document at once; the rest waits."""
        size, start = len(ids) // ID_BYTES, 0
        while size - start >= TIERS[-1]:
            end = start + TIERS[-1]
            self.emit(TIERS[-1], [(TIERS[-1], 0, doc_id, start, ids[start * ID_BYTES : end * ID_BYTES], size)])
            start = end
        if start < size:
            self.add(doc_id, start, ids[start * ID_BYTES :], size)

    def emit(self, tier: int, pieces: list[tuple]) -> None:
        offset, group = 0, self.windows[tier] * tier // STEP_TOKENS
        self.windows[tier] += 1
        for length, _, doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, length, ids, doc_tokens, self.next_id, offset, tier, self.first_id + group * len(TIERS) + TIERS.index(tier)))
            offset += length
        self.next_id += 1

    def pack(self, leave: int) -> None:
        """Fill windows until at most ``leave`` pieces wait."""
        while len(self.waiting) > leave:
            longest = self.waiting.pop()
            left = sum(p[0] for p in self.waiting) if len(self.waiting) < len(TIERS) * 8 else TIERS[-1]
            tier = TIERS[bisect_left(TIERS, longest[0])]
            while tier > TIERS[0] and longest[0] + left < tier:  # the last windows: a shorter one can still be full
                tier = TIERS[TIERS.index(tier) - 1]
            pieces, room = [], tier
            while longest is not None:
                if longest[0] > room:
                    longest, rest = self.cut(longest, room)
                    self.add(*rest)
                pieces.append(longest)
                room -= longest[0]
                longest = None
                if room and self.waiting:
                    fitting = bisect_right(self.waiting, room, key=lambda p: p[0])
                    longest = self.waiting.pop(max(fitting - 1, 0))
            self.emit(tier, pieces)

    @staticmethod
    def cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
        _, arrival, doc_id, start, ids, doc_tokens = piece
        at = length * ID_BYTES
        return (length, arrival, doc_id, start, ids[:at], doc_tokens), (doc_id, start + length, ids[at:], doc_tokens)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents, and their places in sequences.

    Each row is a piece: doc_id, start (tokens of its document before it),
    length, ids (unsigned little-endian 32-bit integers), doc_tokens,
    sequence_id, offset (in the sequence), tier (the window's length), and
    step_group, which holds sequences of one tier and ``STEP_TOKENS`` tokens,
    less in a task's last group. A document's tokens end with id 1, so a null or
    empty text has just that one. A sequence shorter than its tier is padded.
    Repeated rows are packed each time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = ChunkTokenizer.at(tokenizer_path), _Packer(TaskContext.get().partitionId() << 36)
        end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tier", pa.int32()), ("step_group", pa.int64())])

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add_document(doc_id.as_py(), tokenizer.encode(text.as_py() or "") + end)
                if len(packer.waiting) >= 2 * WAITING:
                    packer.pack(WAITING)
                if len(packer.rows) >= 2 * WAITING:
                    yield packed()
        packer.pack(0)
        if packer.rows:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
