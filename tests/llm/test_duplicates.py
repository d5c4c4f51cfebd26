"""Near-duplicates, repeated passages and leaked items against brute force."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.llm import decontamination, repeated_passages, simhash
from feedlens.llm.components import connected_components
from tests.llm.texts import documents, odd_texts, sentence


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, near):
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(len(values)):
                if near(values[a], values[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
    return root


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    got = {r["id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    roots = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [got[k]["fingerprint"] & (2**64 - 1) for k in range(len(texts))] == prints
    assert [got[k]["component"] for k in range(len(texts))] == roots


def test_every_pair_within_three_bits_shares_a_posting_list():
    for gone in range(8):
        for other in range(8):
            for third in range(8):
                rest = set(range(8)) - {gone, other, third}
                assert any(set(s) <= rest for s in simhash.POSITION_SETS)


def test_blocks_of_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 4)
    random = np.random.default_rng(3)
    base = int(random.integers(1, 2**62))
    values = sorted({base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in random.integers(0, 62, (40, 2))})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = connected_components(spark, simhash.link_fingerprints(frame)).collect()
    roots = groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {r["node"]: r["root"] for r in found} == {v: values[r] for v, r in zip(values, roots)}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", None, sentence(7, 90)])
    repeated = docs.union(docs.where("doc_id = 3"))
    kept = simhash.keep_one_of_each(repeated)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_different_texts_under_one_id_all_stay(spark):
    docs = documents(spark, [sentence(7, 90), sentence(8, 90)]).withColumn("doc_id", F.lit(5).cast("long"))
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert sorted(r["text"] for r in kept.collect()) == sorted([sentence(7, 90), sentence(8, 90)])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    assert {(r["node"], r["root"]) for r in connected_components(spark, links).collect()} == {(k, 0) for k in range(60)}


@pytest.mark.parametrize("hot", [5000, 1])
def test_repeated_passages_equal_brute_force(spark, hot):
    texts = odd_texts()
    got = {r["id"]: r for r in repeated_passages.without_repeated_passages(documents(spark, texts), hot=hot).collect()}
    seen, words = set(), [(t or "").encode().split() for t in texts]
    for k, own in enumerate(words):
        windows = [tuple(own[a : a + 13]) for a in range(len(own) - 12)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + 13)}
        seen.update(windows)
        kept = b" ".join(w for a, w in enumerate(own) if a not in gone)
        assert (got[k]["n_words"], got[k]["n_removed"], got[k]["kept_sha256"]) == (
            len(own), len(gone), hashlib.sha256(kept).hexdigest())


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    item, short, other = sentence(1, 40), "write TO", sentence(99, 30)
    benchmark = spark.createDataFrame([(0, item), (1, short), (2, other), (3, None), (0, item)], "item_id long, text string")
    docs = documents(spark)
    found = {(r["doc_id"], r["item_id"], r["n_words"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(9, 0, 40), (10, 0, 40), (11, 0, 40), (14, 1, 2)}
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.select("doc_id").collect()} == set(range(len(odd_texts()))) - {9, 10, 11, 14}


def test_leaks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "COMPARED", 50)  # many blocks of windows
    items = [sentence(s, n) for s, n in ((1, 40), (3, 12), (10, 25), (12, 7), (21, 3), (5, 2))] + ["the stone of", "same same"]
    texts = odd_texts() + [" ".join(sentence(10, 25).split()[:-1] + ["changed", "end"])]
    shingles = lambda words: Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1)))
    expected = set()
    for d, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        for i, item in enumerate(items):
            own = item.encode().lower().split()
            counts, size = shingles(own), min(len(own), len(words)) if len(own) > 4 else len(own)
            for k in range(len(words) - size + 1 if words else 0):
                window = shingles(words[k : k + size])
                if (window & counts).total() >= 0.8 * (window | counts).total():
                    expected.add((d, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) > 8


def test_a_document_shorter_than_the_item_can_leak_it(spark):
    words = sentence(1, 59).split()
    benchmark = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    docs = documents(spark, [" ".join(words[:-1]), " ".join(words[2:]), " ".join(words[:40])])
    found = {(r["doc_id"], r["first_word"], r["n_words"], round(r["similarity"], 3))
             for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 58, round(54 / 55, 3)), (1, 0, 57, round(53 / 55, 3))}
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()] == [2]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_of_each(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(documents(spark), items).count() == 0
    assert decontamination.drop_leaks(documents(spark), items).count() == len(odd_texts())
