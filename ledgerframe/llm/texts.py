"""Helpers shared by the text operators: Arrow columns as bytes, word hashes, cached token ids."""

from __future__ import annotations

import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

ASCII_SPACE = b" \t\n\x0b\x0c\r"
_ODD_BASE = 0x9E3779B97F4A7C15 | 1


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of every text in a batch; a null counts as an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def most_frequent(counted: DataFrame, limit: int) -> list[Row]:
    """The rows with the highest counts ``n``, at most ``limit`` of them.

    Counts are compared by classes a sixteenth of a power of two wide, and a
    class that doesn't fit stays out whole, so no task sends rows in vain.
    """
    size = F.floor(16 * F.log2("n"))
    least, found = None, 0
    for row in sorted(counted.groupBy(size.alias("size")).count().collect(), reverse=True):
        found += row["count"]
        if found > limit:
            break
        least = row["size"]
    return counted.where(size >= least).collect() if least is not None else []


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    up = np.full(n, _ODD_BASE, np.uint64)
    down = np.full(n, pow(_ODD_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_SPACE_RUN = re.compile(rb"[\t-\r ]")
_PIECE = 1 << 20


def word_hashes(text: bytes, with_gap: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a text, with the byte offsets at which they start and end.

    Words are maximal runs without ASCII white space.  The hash is a
    polynomial over the bytes, computed for all words of a text at once; texts
    over 1 MiB go through in pieces that end between words.  ``with_gap`` takes
    the white space before each word as part of it.
    """
    found, at = [], 0
    while True:
        cut = _SPACE_RUN.search(text, at + _PIECE) if len(text) > at + _PIECE else None
        piece = text[at : cut.start()] if cut else text[at:] if at else text
        hashes, starts, ends = _piece_hashes(piece, with_gap)
        found.append((hashes, starts + at, ends + at))
        if not cut:
            break
        at = cut.start()
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))


def _piece_hashes(text: bytes, with_gap: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    solid = np.zeros(len(data) + 2, np.bool_)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    if with_gap:
        starts = np.append(0, ends[:-1])
    up, down = _powers(1 << max(16, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts]), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter; none for no words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i : len(words) - size + 1 + i]
    return mix64(total)


@cache
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, loaded once in each Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one printable character: itself, or the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


class CachedIds(dict):
    """Token ids of text runs as little-endian 32-bit integers, encoded when first met.

    The tokenizer must lower-case, drop white space and never join characters
    across it: then the ids of a text are those of its runs between white
    space, one after the other.  Words of plain Latin letters go straight to
    the vocabulary model; all other runs take the tokenizer's whole path.  The
    cache is emptied when it holds ``limit`` runs, which bounds its memory.
    """

    LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
    MARKS = b"!\"#$%&()*+,-./:;=?@[]^_`{}~"

    def __init__(self, path: str, limit: int = 800_000):
        super().__init__()
        self.tokenizer, self.limit = load_tokenizer(path), limit
        self.model = self.tokenizer.model

    def __missing__(self, run: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = run.rstrip(self.MARKS)
        if self.LETTERS.fullmatch(stem):
            if len(stem) < len(run):
                return self.setdefault(run, self[stem] + self[run[len(stem) :]])
            ids = [t.id for t in self.model.tokenize(stem.decode("latin-1").translate(BYTE_CHARACTERS))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            ids = self.tokenizer.encode(run.decode(), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[run] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        # Special tokens are matched before lower-casing, so such texts keep their case.
        runs = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, runs))


@cache
def cached_ids(path: str) -> CachedIds:
    """One cache for each Python worker, shared by its tasks."""
    return CachedIds(path)
