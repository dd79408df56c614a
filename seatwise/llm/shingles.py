"""Sets of word shingles of many texts, as sorted hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seatwise.llm.texts import WHITE_SPACE, Texts, mix, window_starts, windows

#: Bits of a shingle's hash.
HASH_BITS = 50


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's begin."""
    texts = Texts(column, lower=True)
    starts, ends, first = texts.runs(WHITE_SPACE)
    words = texts.hashes(starts, ends)
    at, owner = window_starts(first, n)
    shingles = windows(words, n)[at] if len(at) else np.zeros(0, np.uint64)
    n_words = np.diff(first)
    for i in np.flatnonzero((n_words > 0) & (n_words < n)):
        own = words[first[i]:first[i + 1]]
        shingles, owner = np.append(shingles, windows(own, len(own))[0] ^ np.uint64(len(own))), np.append(owner, i)
    # one sort by text and shingle: rows of a chunk number fewer than 2**14
    keys = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def parities(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A bit map for each set: is the number of its shingles that fall on a bit odd?

    Two maps differ in no more bits than there are shingles that only one of the sets has.  A map
    has a power of two of bits, at least one for each shingle; `folded` halves it.
    """
    sizes = np.diff(bounds)
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    place = (shingles.astype(np.int64) & np.repeat(bits - 1, sizes)) + np.repeat(ends - bits, sizes)
    data = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(bool)).tobytes()
    return [data[a:b] for a, b in zip(((ends - bits) // 8).tolist(), (ends // 8).tolist(), strict=True)]


def folded(parity: np.ndarray) -> np.ndarray:
    """The map of the same set with half as many bits."""
    return parity[:len(parity) // 2] ^ parity[len(parity) // 2:]


def packed(shingles: np.ndarray) -> bytes:
    """Sorted shingles byte by byte, which compresses well."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 7, 8), np.uint8)
    wide[:, :7] = np.frombuffer(data, np.uint8).reshape(7, -1).T
    return wide.view("<u8").reshape(-1)
