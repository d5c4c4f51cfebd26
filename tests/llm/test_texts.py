"""Statistics, personal data, tokens, licenses and URLs against plain versions."""

import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from feedlens.llm import licenses, personal_data, sentencepiece, url_filter
from feedlens.llm.words import word_blocks
from tests.llm.texts import documents, odd_texts, sentence


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_trigrams_are_counted_across_texts(spark):
    from feedlens.llm import perplexity
    texts = [text or "" for text in odd_texts()]
    plain = Counter()
    for text in texts:
        symbols = [0, 0, *perplexity.BYTES.symbols[list(text.encode())].tolist()]
        plain.update(a << 16 | b << 8 | c for a, b, c in zip(symbols, symbols[1:], symbols[2:]))
    counts = perplexity.count_trigrams(documents(spark, texts), alphabet=perplexity.BYTES)
    assert {r["code"]: r["n"] for r in counts.collect()} == plain


def test_memory_of_encoding_follows_the_text_closely():
    import tracemalloc

    import pyarrow as pa
    table, text = sentencepiece.PieceTable(sentencepiece.default_model()), sentence(3, 200_000)
    rows = pa.record_batch([pa.array([text] * 3)], ["text"])
    sentencepiece.encode_texts(rows, "text", table)  # tables that stay are built once
    tracemalloc.start()
    sentencepiece.encode_texts(rows, "text", table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 17 * 3 * len(text)


def test_patterns_equal_their_plain_form():
    import random
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    r = random.Random(5)
    for _ in range(5000):
        text = "".join(r.choice("ab.@_%-1 @.") for _ in range(r.randint(0, 20)))
        found = [(a, b) for kind, a, b in personal_data.pattern_spans(text) if kind == "email"]
        assert found == [m.span() for m in plain.finditer(text)]


def test_random_field_adds_what_patterns_miss(spark):
    field = personal_data.fit_field()
    # Made-up numbers: one in national notation, two card numbers side by side, and harmless figures.
    text = "ring (305) 555-0133 or pay by 4111111111111111 4111111111111111, version 2.0 of 1999"
    (base, spans), = personal_data.all_spans([text], field)
    assert base == []
    assert [(k, text[a:b]) for k, a, b in spans] == [("card", "4111111111111111")] * 2 + [("phone", "(305) 555-0133")]
    docs = documents(spark)
    clean = personal_data.redact(docs, field)
    assert clean.columns == docs.columns
    by_id = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert by_id[0] is None and by_id[14] == "Write to <EMAIL> or <PHONE>."
    assert all(by_id[k] == t for k, t in enumerate(odd_texts()) if k != 14)


def test_one_long_chain_among_short_ones_takes_little_room():
    import tracemalloc
    field = personal_data.fit_field()
    # Made-up numbers: a text of 100,000 of them among short ones, one of which is a phone number.
    texts = ["7 " * 100_000] + ["call 212-555-0147 or 12"] * 2000
    tracemalloc.start()
    found = personal_data.field_spans(texts, field)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == [] and all(spans == [("phone", 5, 17)] for spans in found[1:])
    assert peak < 500e6


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    model_file, texts = sentencepiece.default_model(), odd_texts() + ["  two  spaces ", "tab\tand\nline", "🙂 ok"]
    library = SentencePieceProcessor(model_file=model_file)
    tokens = sentencepiece.with_text(sentencepiece.with_ids(documents(spark, texts), model_file), model_file)
    for r in tokens.collect():
        text = texts[r["doc_id"]]
        assert r["token_ids"] == (None if text is None else library.encode(text))
        assert r["decoded"] == (None if text is None else text.replace("▁", " "))


def test_licenses(spark):
    texts = [None, "", "Licensed under the Apache License, Version 2.0.", "GNU  general-public license; the MIT License",
             "SPDX-License-Identifier: BSD-3-Clause", "summit license", "cc by cc BY", "the Mozilla Public License 2.0"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts + texts[2:3])).collect()}
    assert [got[k]["labels"] for k in range(len(texts))] == [
        "", "", "apache,apache-2.0", "gpl,mit", "bsd-3-clause", "", "cc-by", "mpl-2.0"]
    assert [got[k]["n_base"] for k in range(len(texts))] == [0, 0, 1, 2, 0, 0, 2, 0]
    assert (got[3]["first_word"], got[3]["last_word"], got[3]["n_words"]) == (0, 5, 7)
    assert got[0]["first_word"] is None and got[0]["n_words"] == 0 and got[0]["score"] == 0


def test_licenses_wrapped_over_lines(spark):
    texts = ["GNU General\nPublic License, version 3", "Creative\nCommons  Attribution", "in the public\r\n  domain"]
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: "gpl,gpl-3.0", 1: "cc-by", 2: "public-domain"}


def test_short_license_names_and_sentences(spark):
    labels = {"licensed under Apache 2.0": "apache-2.0", "released under MIT": "mit", "LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0",
              "MPL 2.0": "mpl-2.0", "studied at MIT, licensed by MIT": "", "Apache 2.0 was slow": "", "under BSD, we limit": "",
              "This is free and unencumbered software\nreleased into the public domain.": "unlicense",
              "Altered source versions must be plainly marked as such": "zlib", "LGPL-2.1": "lgpl-2.1",
              "The Software shall be used for Good, not Evil.": "json", "a BSD-2-Clause file": "bsd-2-clause"}
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(spark, list(labels))).collect()}
    assert [got[k] for k in range(len(labels))] == list(labels.values())


def test_license_versions_without_the_word_version(spark):
    labels = {"the Apache License 2.0": "apache,apache-2.0", "Apache License, version 2": "apache,apache-2.0", "Eclipse Public License 2.0": "epl-2.0",
              "GPL version 3": "gpl-3.0", "GPL v2": "gpl-2.0", "LGPL version 2.1": "lgpl-2.1", "Mozilla Public License 1.1": "mpl-1.1",
              "Mozilla Public License 20 years on": "mpl", "the GNU General Public License 3": "gpl,gpl-3.0", "MPL version 2.0": "mpl-2.0",
              "Apache License 1.1": "apache,apache-1.1", "licensed under GPL version 3": "gpl-3.0"}
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(spark, list(labels))).collect()}
    assert {text: got[k] for k, text in enumerate(labels)} == labels


def test_urls(spark):
    urls = [None, "", "no scheme", "https://WWW.Example.NET/en/a?x#y", "http://a.net/b", "http://net", "http://xnet/a",
            "https://best-casino.test/win/jackpot/", "https://library.test/en/books/7"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.filter_urls(pages, url_filter.fit_url_model(spark)).orderBy("page_id").collect()]
    assert got[0][:3] == got[1][:3] == got[2][:3] == ("", "", None)
    assert got[3] == ("www.example.net", "/en/a", "example.net/en/", "allow")
    assert got[4] == ("a.net", "/b", "net/", "block")
    assert got[5][:3] == ("net", "", None) and got[6][2] is None
    assert got[7][3] == "block" and got[8][3] == "allow"


def test_words_of_blocks_equal_split_texts():
    import pyarrow as pa
    texts = odd_texts()
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    words = [w for block in word_blocks([batch]) for w in block.texts()]
    assert words == [w for t in texts for w in (t or "").encode().split()]
