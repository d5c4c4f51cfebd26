"""Text scores computed with NumPy where the text is, a block of texts at a time.

A post has a hundred or more letter pairs and grams. Scoring them in place keeps one row a
post: nothing is exploded, joined or aggregated, so memory follows the block, not the posts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def by_blocks(score: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """``score`` of all texts, taken in blocks of about a megabyte, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    parts, row = [], 0
    while row < len(texts) or not parts:
        done = ends[row - 1] if row else 0
        stop = max(int(np.searchsorted(ends, done + BLOCK_BYTES, "right")), row + 1)
        parts.append(score(texts.slice(row, stop - row)))
        row = stop
    return pa.concat_arrays(parts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each text's begin, and the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = padded[at]
    points = np.where(lead < 0xC0, lead, np.where(lead < 0xE0, lead & 0x1F, np.where(lead < 0xF0, lead & 0x0F, lead & 0x07)))
    for k, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        longer = np.flatnonzero(lead >= least)
        points[longer] = points[longer] << 6 | padded[at[longer] + k] & 0x3F
    return points, np.concatenate([[0], np.cumsum(begins)])[offsets - offsets[0]]


def bigram_counts(texts: pa.Array, num_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, count) of the hashed two-character windows of each text, by row and bucket.

    The bucket of a window a, b is (31*a + b) mod ``num_features``, of one-character text a mod it."""
    points, first = code_points(texts)
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(texts)), sizes)
    bucket = np.append(31 * points[:-1] + points[1:], 0)[: len(points)]
    single = first[:-1][sizes == 1]
    bucket[single] = points[single]
    window = np.ones(len(points), bool)
    window[first[1:][sizes > 1] - 1] = False
    found, n = np.unique(row[window] * num_features + bucket[window] % num_features, return_counts=True)
    return found // num_features, found % num_features, n


def squared_distances(row: np.ndarray, bucket: np.ndarray, x: np.ndarray, rows: int, centers: np.ndarray) -> np.ndarray:
    """By row and center: ||x||^2 - 2 x.c + ||c||^2 of the sparse vectors, rounded to 1e-6.

    Rounded, equal vectors tie whatever the order of their sums. Buckets that the centers lack do not count."""
    known = bucket < centers.shape[1]
    if not known.all():
        row, bucket, x = row[known], bucket[known], x[known]
    dots = np.stack([np.bincount(row, x * center[bucket], rows) for center in centers], axis=1)
    whole = np.bincount(row, x * x, rows)[:, None] + (centers * centers).sum(axis=1)
    return np.round(np.maximum(whole - 2.0 * dots, 0.0), 6)


def unit_scaled(row: np.ndarray, x: np.ndarray, rows: int) -> np.ndarray:
    """The entries of sparse vectors, each vector scaled to length 1."""
    return x / np.sqrt(np.bincount(row, x * x, rows))[row]


def gram_keys(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, key) of the 1 to 3 character grams that start at each place and stay in one padded letter run.

    Letter runs stand between single spaces; a text begins and ends with one. A key holds a gram's code points."""
    a, b, c = (np.append(points[k:], np.full(min(k, len(points)), 32)) for k in range(3))
    letter, inside = a != 32, b != 32
    pair = a << 21 | b
    found = [(np.flatnonzero(letter), a), (np.flatnonzero(letter | inside), pair), (np.flatnonzero(inside), pair << 21 | c)]
    return np.concatenate([at for at, _ in found]), np.concatenate([key[at] for at, key in found])


def gram_key(gram: str) -> int:
    """The key of one gram; 0 for those that no text holds."""
    if not 1 <= len(gram) <= 3:
        return 0
    key = 0
    for c in gram:
        key = key << 21 | ord(c)
    return key
