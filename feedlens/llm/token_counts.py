"""Count the tokens of texts under a SentencePiece byte-pair model, without making the tokens.

A unit of text starts as one symbol a character, held in a linked list. A heap gives the
adjacent pair whose joined piece ranks first (the leftmost of equals); the pair is merged, and
its new neighbours are offered, until no pair forms a piece. The count is the number of symbols
at the start minus the merges; a character that stays alone and has no piece of its own counts
once for each of its UTF-8 bytes. Equal units are counted once.

The counts equal those of the SentencePiece library, without begin and end tokens. Null and
empty texts have none; repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.units import UNIT_TEXT_BLOCK, Units
from feedlens.llm.words import slices

SPACE = "▁"
TOKEN_LIMIT = 4096
SHORT_UNIT = 32        # bytes; counts of shorter units are remembered from block to block
REMEMBERED = 1 << 18
_PLACE = (1 << 40) - 1


class MergeCounter:
    """Counts the tokens of units by merging pairs in the order of their ranks."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_byte, model.is_control, model.is_unknown)
        scores = {model.id_to_piece(k): -model.get_score(k) for k in range(model.vocab_size())
                  if not any(kind(k) for kind in special)}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        # ASCII characters that stand side by side in no piece never share a token.
        self.apart = np.zeros((256, 256), bool)
        self.apart[:128, :128] = True
        for piece in self.ranks:
            raw = piece.replace(SPACE, " ").encode()
            self.apart[list(raw[:-1]), list(raw[1:])] = False
        self.remembered = lru_cache(maxsize=REMEMBERED)(self.count)

    def count(self, unit: bytes) -> int:
        symbols = list(unit.decode().replace(" ", SPACE))
        left = self._merged(symbols, self.ranks.get)
        if unit.isascii():
            return left
        return left + sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in self.ranks)

    @staticmethod
    def _merged(symbols: list[str], rank_of: Callable[[str], int | None]) -> int:
        """Merge ``symbols`` in place; the number that is left. An entry of the heap is rank and place in one number."""
        size = len(symbols)
        heap = [rank << 40 | left for left, rank in enumerate(map(rank_of, map(add, symbols, symbols[1:])))
                if rank is not None]
        heapify(heap)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = 0
        while heap:
            entry = heappop(heap)
            left = entry & _PLACE
            right = after[left]
            if right >= size or not symbols[left]:
                continue
            joined = symbols[left] + symbols[right]
            if rank_of(joined) != entry >> 40:  # one of the two has grown since
                continue
            merges += 1
            symbols[left], symbols[right] = joined, ""
            after[left] = next_ = after[right]
            if next_ < size:
                before[next_] = left
                rank = rank_of(joined + symbols[next_])
                if rank is not None:
                    heappush(heap, rank << 40 | left)
            previous = before[left]
            if previous >= 0:
                rank = rank_of(symbols[previous] + joined)
                if rank is not None:
                    heappush(heap, rank << 40 | previous)
        return size - merges

    def counts(self, units: list[bytes]) -> np.ndarray:
        return np.array([self.remembered(u) if len(u) <= SHORT_UNIT else self.count(u) for u in units], np.int64)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> MergeCounter:
    return MergeCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of each row."""
    texts = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", UNIT_TEXT_BLOCK):
            counter = _counter(model_file)
            units = Units(rows, "text", counter.apart)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(units.sums(counter.counts(units.distinct)))],
                [key, "n_bytes", "n_tokens"])

    return texts.mapInArrow(count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the model in the folder ``TOKENIZER_DIR``, and whether they pass the limit."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
