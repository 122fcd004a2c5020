"""Word and shingle fingerprints of whole Arrow text columns, computed with numpy.

Words are runs of characters other than ASCII white space, with A-Z lowered.
All separators are single bytes in UTF-8, so a text is cut as bytes and never
decoded. Texts are handled in slices of about one megabyte, which bounds the
memory of a task whatever the size of its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SIGNATURE_WORDS = 8
SIGNATURE = [f"s{i}" for i in range(SIGNATURE_WORDS)]
SIGNATURE_SCHEMA = ", ".join(f"{s} bigint" for s in SIGNATURE)
_BASE = np.uint64(6364136223846793003)
_INVERSE = np.uint64(pow(6364136223846793003, -1, 1 << 64))
_LENGTHS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _tables or len(_tables[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[name] = np.multiply.accumulate(steps)
    return _tables[name]


def _bytes_table() -> np.ndarray:
    """A random odd number for each byte; white space is 0 and A-Z equal a-z."""
    if "bytes" not in _tables:
        t = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        t[65:91] = t[97:123]
        t[[9, 10, 11, 12, 13, 32]] = 0
        _tables["bytes"] = t
    return _tables["bytes"]


def text_slices(column: pa.Array, target: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, text offsets) of consecutive rows; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offs, data = column.buffers()
    offsets = np.frombuffer(offs, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        end = min(end, n)
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of ``values`` between two starts, wherever it stands; zeros at its end don't count."""
    up, down = _powers("up", _BASE, len(values) + 1), _powers("down", _INVERSE, len(values) + 1)
    return mix(np.add.reduceat(values * up[: len(values)], starts) * down[starts])


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and the number of words of each text."""
    values = _bytes_table()[raw]
    word = values != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    at_start = offsets[:-1][np.diff(offsets) > 0]
    begins[at_start] = word[at_start]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    return run_hashes(values, starts), counts


def window_sums(words: np.ndarray, n: int) -> np.ndarray:
    """A sum for the n words from each word on that depends on their order; the last n - 1 sums lack words."""
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        sums[: len(words) - k] += words[k:] * _LENGTHS[k]
    return sums


def shingle_sets(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of each text's n-word shingles, and the size of each set.

    A text with fewer than n words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    ends = np.cumsum(counts)
    begin = ends - counts
    sizes = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    keep = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    out = window_sums(words, n)[keep]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[begin[i] : ends[i]]
        out[bounds[i]] = (own * _LENGTHS[: len(own)]).sum(dtype=np.uint64) ^ _LENGTHS[32 + len(own) % 32]
    out = mix(out)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return out[new], np.add.reduceat(np.append(new, False), bounds[:-1]) * (sizes > 0) if len(sizes) else sizes


def set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint for each whole set (0 for an empty one); equal sets have equal ids."""
    bounds = np.cumsum(sizes) - sizes
    salted = mix(shingles + np.uint64(0x9E3779B97F4A7C15))
    full = sizes > 0
    ids = np.zeros(len(sizes), np.uint64)
    if full.any():
        ids[full] = mix(np.add.reduceat(salted, bounds[full]) + sizes[full].astype(np.uint64))
    return ids.view(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of ``SIGNATURE_WORDS`` 64-bit words for each set, with a bit set for every place its shingles fall on.

    Two sets differ in at least as many shingles as their signatures do in bits.
    """
    out = np.zeros(len(sizes) * SIGNATURE_WORDS, np.uint64)
    if len(shingles):
        # The places follow the order of the shingles, which are sorted within their set.
        place = shingles // np.uint64((1 << 64) // (64 * SIGNATURE_WORDS))
        word = np.repeat(np.arange(len(sizes)), sizes) * SIGNATURE_WORDS + (place // np.uint64(64)).astype(np.int64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[starts]] = np.bitwise_or.reduceat(np.uint64(1) << (place % np.uint64(64)), starts)
    return out.view(np.int64).reshape(len(sizes), SIGNATURE_WORDS)


def signature_arrays(shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[pa.Array]:
    """The signatures by column, given for the first of equal sets only."""
    repeated = np.ones(len(ids), bool)
    repeated[np.unique(ids, return_index=True)[1]] = False
    return [pa.array(column, mask=repeated) for column in signatures(shingles, sizes).T]
