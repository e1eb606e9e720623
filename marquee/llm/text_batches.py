"""Texts of Arrow batches as flat byte arrays, and their words as hashes.

Everything here works on a whole batch at once with numpy, so the cost per
word is a few array passes. Batches are first cut to a bounded amount of text,
which bounds the memory of a task whatever the length of the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII except letters and digits; bytes of other characters belong to words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

#: Lower-cases A-Z and leaves all other bytes alone.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)

#: First and last characters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))

_BASE = 0x9E3779B97F4A7C15

#: Bytes of text whose words are hashed at a time: eight-byte copies of the text stay this small.
_PART = 1 << 19


def limit_batches(spark) -> None:
    """Have the session hand texts to Python in batches of 8 MB, rather than by their number of rows alone.

    The setting holds from now on, because jobs read it when they run.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def bounded(batches, column: str, limit: int = 2 << 20):
    """Slices of the batches holding at most ``limit`` bytes of text each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2^64."""
    forward, back = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    forward[0] = back[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(back)


def content_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``symbols[start:stop]`` for each pair, in one pass over the symbols."""
    forward, back = _powers(1 << max(20, len(symbols).bit_length()))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * forward[: len(symbols)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * back[starts])


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) in UTF-8 bytes of the characters whose script puts no spaces between words."""
    at = np.flatnonzero(data >= 0xE0)
    size = 3 + (data[at] >= 0xF0)
    code = np.where(size == 3, data[at] & 15, data[at] & 7).astype(np.int64)
    for i in (1, 2, 3):
        code = np.where(i < size, code << 6 | data[np.minimum(at + i, len(data) - 1)] & 63, code)
    chosen = np.zeros(len(at), bool)
    for low, high in _UNSPACED:
        chosen |= (code >= low) & (code <= high)
    return at[chosen], (at + size)[chosen]


class Words:
    """The words of a batch of texts: ``starts`` and ``ends`` in the flat bytes.

    ``first[i]:first[i + 1]`` are the words of text i. ``separators`` says which
    bytes part words. With ``characters``, each character of a script without
    spaces is a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, characters: bool = False):
        inside = ~separators[data]
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        if characters:
            begin, stop = unspaced_characters(data)
            start[begin] = end[stop - 1] = True
            begin, stop = begin[begin > 0], stop[stop < len(data)]
            end[begin - 1], start[stop] = inside[begin - 1], inside[stop]
        filled = offsets[:-1][np.diff(offsets) > 0]
        start[filled] = inside[filled]
        last = offsets[1:][np.diff(offsets) > 0] - 1
        end[last] = inside[last]
        self.data = data
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, after mapping them through ``fold``."""
        found, at = np.empty(len(self.starts), np.uint64), 0
        while at < len(found):
            low = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, low + _PART, side="right")))
            part = self.data[low : self.ends[stop - 1]]
            part = (part if fold is None else fold[part]).astype(np.uint64) + np.uint64(1)
            found[at:stop] = content_hashes(part, self.starts[at:stop] - low, self.ends[at:stop] - low)
            at = stop
        return found


class Pieces:
    """Numbered byte strings, spelled out for whole arrays of numbers at once."""

    def __init__(self, pieces: list[bytes]):
        self.size = np.array([len(p) for p in pieces], np.int32)
        self.start = np.cumsum(self.size, dtype=np.int32) - self.size
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the strings one after another, where each of them ends)."""
        size = self.size[numbers]
        ends = np.cumsum(size, dtype=np.int32)
        at = np.repeat(self.start[numbers] - ends + size, size)
        at += np.arange(len(at), dtype=np.int32)
        return self.flat[at], ends
