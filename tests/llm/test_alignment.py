"""Aligned tokens and token counts against the tokenizers' own output, document by document."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm import alignment, token_counts
from tests.llm.texts import documents, odd_texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def mixed_texts() -> list[str | None]:
    """Odd texts, and made-up ones that mix scripts, spaces and strings that look like special tokens."""
    r = random.Random(7)
    parts = ["a", "b", " ", "x", "é", "日", "本", "\n", "　", " ", "🙂", "th", "e ", "<|endoftext|>", "<s>", "\t", "'s", " .", "1", "▁"]
    return odd_texts() + [" ", "▁", "a ▁ b"] + ["".join(r.choices(parts, [5] * 19 + [1], k=r.randint(0, 30))) for _ in range(400)]


def plain_alignment(texts):
    """By text: its groups of ids, and its links; None if the tokens don't spell the text."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    spelled = {f"<0x{k:02X}>": bytes([k]) for k in range(256)}
    letters = alignment._byte_letters()
    for t in texts:
        whole = (" " + t).encode() if t else b""
        ids = [a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)] if t else [[], []]
        tokens = [[bytes(letters[c] for c in a.id_to_token(k)) for k in ids[0]],
                  [spelled.get(p, p.replace("▁", " ").encode()) for p in map(b.id_to_piece, ids[1])]]
        if not t or any(b"".join(side) != whole for side in tokens):
            yield None
            continue
        owner = [[k for k, token in enumerate(side) for _ in token] for side in tokens]
        links = sorted(set(zip(*owner)))
        ends = [{end: k for k, end in enumerate(accumulate(map(len, side)))} for side in tokens]
        groups, before = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            after = ends[0][end] + 1, ends[1][end] + 1
            groups.append((ids[0][before[0] : after[0]], ids[1][before[1] : after[1]]))
            before = after
        yield ids, groups, [(ids[0][x], ids[1][y]) for x, y in links]


def test_alignment_equals_a_plain_one(spark):
    texts = mixed_texts()
    got = {r["id"]: r for r in alignment.alignment_report(documents(spark, texts), *FILES).collect()}
    expected = list(plain_alignment(texts))
    counts = Counter(pair for found in expected if found for pair in set(found[2]))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for k, found in enumerate(expected):
        if found is None:
            assert tuple(got[k])[1:] == (0, 0, 0, 0, 0, 0, "", 0)
            continue
        ids, groups, links = found
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(got[k])[1:] == (
            len(ids[0]), len(ids[1]), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
            sum(counts[p] for p in links), sha256(written.encode()).hexdigest(), sum(len(x) * len(y) for x, y in groups))
    assert sum(found is None for found in expected) > 5


def test_sparse_product_equals_a_dense_one():
    import numpy as np
    r = np.random.default_rng(4)
    one, other = (r.integers(0, 3, shape) * (r.random(shape) < 0.3) for shape in ((7, 9), (9, 5)))

    def sparse(m):
        rows, columns = np.nonzero(m)
        return alignment.SparseRows(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    product = sparse(one) @ sparse(other).transposed().transposed()
    dense = np.zeros((7, 5), int)
    dense[product.rows(), product.columns] = product.values
    assert (dense == one @ other).all()


def test_token_counts_equal_the_library(spark):
    texts = mixed_texts()
    library = SentencePieceProcessor(model_file=FILES[1])
    for r in token_counts.count_tokens(documents(spark, texts), FILES[1]).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text)))


@pytest.mark.parametrize("job", [lambda d: alignment.alignment_report(d, *FILES), lambda d: token_counts.count_tokens(d, FILES[1])])
def test_no_documents(spark, job):
    assert job(documents(spark, [])).count() == 0


def test_blocks_are_read_one_at_a_time(spark):
    """A task that reads a file of many blocks holds one of them, however many there are."""
    from urllib.parse import urlparse

    import pyarrow.parquet as pq
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")  # each text is a block
    try:
        blocks, _ = alignment.align_texts(documents(spark, ["a word", "two words", "more", "and more"]).coalesce(1), *FILES)
    finally:
        spark.conf.set(key, before)
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in blocks.inputFiles()]
    assert sum(f.num_rows for f in files) == 4
    assert all(f.row_group(k).num_rows == 1 for f in files for k in range(f.num_row_groups))
