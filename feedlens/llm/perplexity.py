"""Modified Kneser-Ney model of character trigrams, kept in sorted hash arrays.

Spark counts the trigrams of the reference texts; the model is a handful of arrays, one
pair (sorted 64-bit hashes of n-grams, probabilities) and one pair (sorted hashes of
contexts, back-off weights) per order. The characters are the bytes of UTF-8, each told
apart from all others but for white space. Few of their triples can stand in UTF-8 text, so
a model never holds more than some 6 million trigrams, whatever the corpus and its scripts:
it is safe to ship to every task. Models of spelling fold the bytes further, to 7 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.words import SPACES, mixed, slices, text_column

ORDER = 3
BITS = 7               # of a folded byte
HELD_COUNTS = 1 << 20  # counts of blocks that a task holds before it adds them up


class Alphabet(NamedTuple):
    """The symbol of each byte; white space is symbol 0."""
    symbols: np.ndarray
    bits: int


# Every byte is a symbol of its own; the byte 0 takes the place that the space leaves.
BYTES = Alphabet(np.arange(256, dtype=np.uint32), 8)
BYTES.symbols[SPACES], BYTES.symbols[0] = 0, 32

# Bytes over 0x7F share the codes of unused control characters.
FOLDED = Alphabet(np.arange(256, dtype=np.uint32), BITS)
FOLDED.symbols[128:192] = 1 + FOLDED.symbols[128:192] % 8
FOLDED.symbols[192:] = 14 + FOLDED.symbols[192:] % 16
FOLDED.symbols[SPACES] = 0


def trigram_codes(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = FOLDED) -> np.ndarray:
    """The code of each byte with the two before it in its text."""
    symbols, bits = alphabet.symbols[data], alphabet.bits
    codes = symbols.copy()
    codes[1:] |= symbols[:-1] << bits
    codes[2:] |= symbols[:-2] << (2 * bits)
    full = offsets[:-1][np.diff(offsets) > 0]
    codes[full] = symbols[full]
    second = full[np.isin(full + 1, full, invert=True) & (full + 1 < len(data))] + 1
    codes[second] &= (1 << (2 * bits)) - 1
    return codes


def _narrow(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes with their contexts numbered, so that tables by code stay small; the contexts by number."""
    own = codes >> bits
    contexts = np.flatnonzero(np.bincount(own))
    number = np.zeros(1 << ((ORDER - 1) * bits), np.uint32)
    number[contexts] = np.arange(len(contexts))
    return number[own] << bits | codes & ((1 << bits) - 1), contexts


def _widen(narrow: np.ndarray, contexts: np.ndarray, bits: int) -> np.ndarray:
    """The codes that narrow ones stand for."""
    return contexts[narrow >> bits] << bits | narrow & ((1 << bits) - 1)


def count_trigrams(docs: DataFrame, column: str = "text",
                   read: Callable[[pa.RecordBatch, str], tuple[np.ndarray, np.ndarray]] = text_column,
                   alphabet: Alphabet = FOLDED) -> DataFrame:
    """(code, n): how often each trigram code occurs in all texts, or in what ``read`` takes from them."""

    def added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
        return [distinct], [np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for rows in slices(batches, column):
            narrow, contexts = _narrow(trigram_codes(*read(rows, column), alphabet), alphabet.bits)
            n = np.bincount(narrow)
            seen = np.flatnonzero(n)
            codes.append(_widen(seen, contexts, alphabet.bits))
            counts.append(n[seen])
            held += len(seen)
            if held > HELD_COUNTS:
                (codes, counts), held = added(codes, counts), 0
        (codes,), (counts,) = added(codes, counts)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    counts = docs.select(column).mapInArrow(count, "code long, n long")
    return counts.groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of n-grams seen once, twice, and three times or more."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0] + [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    return mixed(codes.astype(np.uint64) | np.uint64(order << 40))


def sorted_table(codes: np.ndarray, order: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of n-grams or contexts, and their values in that order."""
    keys = _hashes(codes, order)
    at = np.argsort(keys)
    return keys[at], values[at]


class TrigramModel:
    """Interpolated modified Kneser-Ney probabilities of trigram codes."""

    alphabet = BYTES

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes`` and ``counts``: the trigrams of the reference texts; may be empty."""
        self.levels: dict[int, tuple[np.ndarray, ...]] = {}
        bits = self.alphabet.bits
        grams = {ORDER: (np.asarray(codes, np.int64), np.asarray(counts, np.int64))}
        for order in range(ORDER - 1, 0, -1):  # lower orders count distinct left neighbours
            grams[order] = np.unique(grams[order + 1][0] & ((1 << (order * bits)) - 1), return_counts=True)
        for order in range(1, ORDER + 1):
            own, n = grams[order]
            discount = _discounts(n)[np.minimum(n, 3)]
            contexts, at = np.unique(own >> bits, return_inverse=True)
            totals = np.bincount(at, n, len(contexts))
            weights = np.bincount(at, discount, len(contexts)) / np.maximum(totals, 1)
            lower = self.probabilities(own & ((1 << ((order - 1) * bits)) - 1), order - 1)
            p = (n - discount) / totals[at] + weights[at] * lower
            self.levels[order] = *sorted_table(own, order, p), *sorted_table(contexts, order, weights)

    def probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each code's last symbol after the symbols before it."""
        bits = self.alphabet.bits
        if not order:
            return np.full(len(codes), 1 / (1 << bits))
        keys, p, contexts, weights = self.levels[order]
        found, at = _find(keys, _hashes(codes, order))
        out = np.empty(len(codes))
        out[found] = p[at[found]]
        rest = codes[~found]
        if len(rest):
            known, at = _find(contexts, _hashes(rest >> bits, order))
            scale = np.ones(len(rest))
            scale[known] = weights[at[known]]
            out[~found] = scale * self.probabilities(rest & ((1 << ((order - 1) * bits)) - 1), order - 1)
        return out

    def mean_log10(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Minus the mean log10 probability of a text's symbols: log10 of its perplexity; empty texts: 0."""
        codes, contexts = _narrow(trigram_codes(data, offsets, self.alphabet), self.alphabet.bits)
        seen = np.flatnonzero(np.bincount(codes, minlength=1))  # each code is looked up once a block
        table = np.zeros(seen[-1] + 1 if len(seen) else 1)
        table[seen] = -np.log10(self.probabilities(_widen(seen, contexts, self.alphabet.bits)))
        sums = np.concatenate([[0.0], np.cumsum(table[codes])])
        return np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def fit_trigrams(reference: DataFrame, column: str = "text") -> TrigramModel:
    """Count the trigrams of every reference text in Spark; one row for each distinct one comes back."""
    counts = count_trigrams(reference, column, alphabet=TrigramModel.alphabet).toPandas()
    return TrigramModel(counts["code"].to_numpy(), counts["n"].to_numpy())
