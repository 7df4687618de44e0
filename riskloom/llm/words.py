"""Words and word runs of many texts at once, as 64-bit hashes in numpy arrays.

A text column of an Arrow batch is one long byte array, so splitting it into
words and hashing them costs a few array passes per batch instead of one Python
object per word.  Two equal words always get equal hashes; different words share
one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once, so that the arrays of a slice stay in the processor cache.
SLICE_BYTES = 1 << 17

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN_FACTOR = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_FACTOR)
_POWERS = np.cumprod(np.full(4096, _WORD_FACTOR, dtype=np.uint64), dtype=np.uint64)

#: Text is split at ASCII white space: space and the control characters 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Only digits, letters and everything beyond ASCII make words; capitals count as letters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, row offsets) slices of about ``most`` bytes.

    A null text counts as empty.  A text longer than ``most`` has a slice of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; the ranges are in order, not empty and don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    done = 0
    while done < len(out):
        stop = max(done + 1, int(np.searchsorted(end, start[done] + SLICE_BYTES)))
        own, over = start[done:stop], end[done:stop]
        place = np.arange(own[0], over[-1]) - np.repeat(own, np.diff(own, append=over[-1]))
        codes = _BYTE_CODES[data[own[0]:over[-1]]]
        codes *= _POWERS[place & 4095] + (place >> 12).astype(np.uint64)
        # Bytes between two ranges must not count for the first of them.
        bounds = np.stack([own, over], axis=1).ravel()
        out[done:stop] = np.add.reduceat(np.append(codes, np.uint64(0)), bounds - own[0])[::2]
        done = stop
    return mix(out)


class Words:
    """The words of a slice: byte ranges, hashes, and how many each row has.

    ``first[r]:first[r + 1]`` are the words of row r.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = is_word[data]
        step = inside[1:] != inside[:-1]
        cuts = np.zeros(len(data) + 1, dtype=bool)  # a word never runs on into the next text
        cuts[offsets] = True
        both = cuts & inside[1:] & inside[:-1]
        self.start = np.flatnonzero((step & inside[1:]) | both)
        self.end = np.flatnonzero((step & inside[:-1]) | both)
        self.first = np.searchsorted(self.start, offsets)
        self.hash = range_hashes(_LOWER[data] if lower else data, self.start, self.end)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """For every word, the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.start))


def join_runs(left: np.ndarray, right: np.ndarray, right_words: int) -> np.ndarray:
    """Hashes of the runs made by a left run followed by a right one of ``right_words`` words."""
    return left * np.uint64(pow(_RUN_FACTOR, right_words, 1 << 64)) + right


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position, by doubling; the last positions have no run.

    Runs may cross from one text into the next: keep those where ``Words.room() >= length``.
    """
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    made, have, part, size = None, 0, words, 1
    while True:
        if length & size:
            made = part if made is None else join_runs(made[:len(part) - have] if have else made, part[have:], size)
            have += size
        if have == length:
            return made[:len(words) - length + 1]
        part = join_runs(part[:-size], part[size:], size)
        size *= 2


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:])


class Windows:
    """The windows of one length in a slice of texts, seen through shorter runs of words in them.

    Winnowing keeps the smallest run of every window, so two texts that share a window share
    a kept run.  Runs have half the length of a window unless ``run`` says otherwise.
    """

    def __init__(self, words: Words, length: int, run: int | None = None):
        self.run = run or (length + 1) // 2
        self.shift = length - self.run
        self.runs = run_hashes(words.hash, self.run)
        self.valid = words.room()[:max(0, len(words.hash) - length + 1)] >= length

    def kept(self, starts: np.ndarray | None = None) -> np.ndarray:
        """Positions of runs that are the smallest of some window, or of one of those at ``starts``."""
        count = len(self.valid)
        if not count:
            return np.empty(0, dtype=np.int64)
        wanted = self.valid
        if starts is not None:
            wanted = np.zeros(count, dtype=bool)
            wanted[starts] = True
        low = _sliding(np.minimum, self.runs[:count + self.shift], self.shift + 1)
        padded = np.zeros(count + 2 * self.shift, dtype=np.uint64)
        padded[self.shift:self.shift + count][wanted] = low[wanted]
        high = _sliding(np.maximum, padded, self.shift + 1)
        return np.flatnonzero((high == self.runs[:count + self.shift]) & (high > 0))

    def around(self, runs: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold one of the given runs."""
        starts = np.unique(runs[:, None] - np.arange(self.shift + 1))
        starts = starts[(starts >= 0) & (starts < len(self.valid))]
        return starts[self.valid[starts]]

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of whole windows."""
        return join_runs(self.runs[starts], self.runs[starts + self.shift], self.run)
