"""Hierarchical Pitman-Yor model of the characters of words, sampled by Gibbs.

A restaurant stands for a context of up to two characters, a dish for the character that
follows. Restaurants whose contexts end alike share a parent: each table of a restaurant is
a customer of its parent, down to a uniform choice. Every sweep draws the number of tables
of every dish anew, given all its customers and the parent's probabilities, from the longest
contexts down. Predictive probabilities are averaged over the later sweeps.

Given a gamma variable for each restaurant, the table counts of its dishes are independent:
t tables of c customers have a weight of S(c, t) * weight**t, where S are generalized
Stirling numbers. They are exact up to ``EXACT`` customers; beyond, the draw follows the mean
and variance of a saddle point, so its cost does not depend on the number of customers.

Characters are folded to 7-bit symbols, so there are at most 2**21 dishes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from feedlens.llm.perplexity import BITS, FOLDED, ORDER, TrigramModel, sorted_table

DISCOUNT = 0.7
STRENGTH = 1.0
SWEEPS = 40
KEPT_SWEEPS = 20
EXACT = 160


@lru_cache(maxsize=8)
def _log_partitions(discount: float) -> np.ndarray:
    """[c, t]: log of the generalized Stirling numbers up to ``EXACT`` customers."""
    table = np.zeros((EXACT + 1, EXACT + 1))
    table[1, 1], t = 1, np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        table[c + 1, 1:] = table[c, :-1] + np.maximum(c - t * discount, 0) * table[c, 1:]
    with np.errstate(divide="ignore"):
        return np.log(table)


def normal(uniform: np.ndarray) -> np.ndarray:
    """Standard normal values from two rows of uniform ones."""
    return np.sqrt(-2 * np.log1p(-uniform[0])) * np.cos(2 * np.pi * uniform[1])


def _draw_many(customers: np.ndarray, weight: np.ndarray, discount: float, uniform: np.ndarray) -> np.ndarray:
    """Table counts of dishes with many customers: one table, and a binomial number of others."""
    y = np.log(customers / (1 + weight))
    for _ in range(30):  # Newton steps for the odds of the saddle point, on logarithms
        odds = np.exp(y)
        pull = weight * (1 + odds) ** -discount
        total = pull + 1 - discount
        slope = 1 - discount * pull * odds / (1 + odds) / total
        y -= (y + np.log(total) - np.log(customers - 1)) / slope
    odds = np.exp(y)
    pull = weight * (1 + odds) ** -discount
    mean = weight * -np.expm1(-discount * np.log1p(odds)) / discount
    spread = odds * (1 + odds) * (pull * (1 - discount * odds / (1 + odds)) + 1 - discount)
    variance = np.clip(mean - (pull * odds) ** 2 / spread, 1e-9 * mean, mean * (1 - 1e-9))
    others = np.round(mean + np.sqrt(variance) * normal(uniform))
    few = np.flatnonzero(mean < 30)
    chance = 1 - variance[few] / mean[few]
    trials = np.maximum(np.round(mean[few] / chance), np.ceil(mean[few] + 1e-9))
    chance = np.minimum(mean[few] / trials, 1 - 1e-9)
    p = np.exp(trials * np.log1p(-chance))
    below, count = p.copy(), np.zeros(len(few))
    for k in range(100):
        above = uniform[0, few] > below
        if not above.any():
            break
        count += above
        p = p * np.maximum(trials - k, 0) / (k + 1) * chance / (1 - chance)
        below += p
    others[few] = count
    return 1 + np.clip(others, 0, customers - 1).astype(np.int64)


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, uniform: np.ndarray) -> np.ndarray:
    """The number of tables of each dish, drawn given its customers; ``uniform``: two rows."""
    tables = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    edges = np.searchsorted(customers[order], np.arange(2, EXACT + 2))
    for c, (a, b) in enumerate(zip(edges, edges[1:]), 2):
        for at in np.split(order[a:b], range(1 << 16, b - a, 1 << 16)) if b > a else ():
            logs = _log_partitions(discount)[c, 1 : c + 1] + np.log(weight[at])[:, None] * np.arange(1, c + 1)
            sums = np.cumsum(np.exp(logs - logs.max(1, keepdims=True)), axis=1)
            tables[at] = 1 + (sums[:, :-1] < uniform[0, at, None] * sums[:, -1:]).sum(1)
    many = order[edges[-1] :]
    if len(many):
        tables[many] = _draw_many(customers[many], weight[many], discount, uniform[:, many])
    return tables


class Level:
    """The restaurants of one context length: the customers and tables of their dishes."""

    def __init__(self, codes: np.ndarray, customers: np.ndarray):
        self.codes, self.customers = codes, customers
        self.contexts, self.room = np.unique(codes >> BITS, return_inverse=True)
        self.tables = np.minimum(customers, 1)

    def redraw(self, parent: np.ndarray, random: np.random.Generator) -> None:
        """Draw all table counts anew. ``parent``: the probability of each dish there."""
        rate = random.gamma(STRENGTH / DISCOUNT + np.bincount(self.room, self.tables))
        self.tables = draw_tables(self.customers, DISCOUNT * rate[self.room] * parent, DISCOUNT,
                                  random.random((2, len(self.codes))))

    def predictive(self, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each dish, and the weight that each context gives its parent."""
        total = STRENGTH + np.bincount(self.room, self.customers)
        weights = (STRENGTH + DISCOUNT * np.bincount(self.room, self.tables)) / total
        return (self.customers - DISCOUNT * self.tables) / total[self.room] + weights[self.room] * parent, weights


class RestaurantModel(TrigramModel):
    """Averaged predictive probabilities of a sampled hierarchy, looked up like other trigram models."""

    alphabet = FOLDED

    def __init__(self, codes: np.ndarray, counts: np.ndarray, seed: int = 1):
        random, levels = np.random.default_rng(seed), {}
        dishes, n = np.asarray(codes, np.int64), np.asarray(counts, np.int64)
        for order in range(ORDER, 0, -1):
            levels[order] = Level(dishes, n)
            if order > 1:
                below = dishes & ((1 << ((order - 1) * BITS)) - 1)
                dishes, at = np.unique(below, return_inverse=True)
                n = np.bincount(at, levels[order].tables).astype(np.int64)
                levels[order].below = at  # the parent's dish of each dish
        sums = {order: [0.0, 0.0] for order in levels}
        for sweep in range(SWEEPS if len(codes) else 0):
            parent = self._sweep(levels, random)
            if sweep >= SWEEPS - KEPT_SWEEPS:
                for order in levels:
                    p, weights = levels[order].predictive(parent[order])
                    sums[order] = [sums[order][0] + p, sums[order][1] + weights]
        self.levels = {
            order: (*sorted_table(level.codes, order, np.broadcast_to(sums[order][0] / KEPT_SWEEPS, len(level.codes))),
                    *sorted_table(level.contexts, order, np.broadcast_to(sums[order][1] / KEPT_SWEEPS, len(level.contexts))))
            for order, level in levels.items()}

    @staticmethod
    def _parents(levels: dict[int, Level]) -> dict[int, np.ndarray]:
        """By order: the probability that the parent gives each dish."""
        parent = {1: np.full(len(levels[1].codes), 1 / (1 << BITS))}
        for order in range(2, ORDER + 1):
            parent[order] = levels[order - 1].predictive(parent[order - 1])[0][levels[order].below]
        return parent

    def _sweep(self, levels: dict[int, Level], random: np.random.Generator) -> dict[int, np.ndarray]:
        """Draw the tables of every dish anew, from the longest contexts down."""
        parent = self._parents(levels)
        for order in range(ORDER, 0, -1):
            level = levels[order]
            level.redraw(parent[order], random)
            if order > 1:  # tables are customers of the parent
                below = levels[order - 1]
                below.customers = np.bincount(level.below, level.tables, len(below.codes)).astype(np.int64)
        return self._parents(levels)
