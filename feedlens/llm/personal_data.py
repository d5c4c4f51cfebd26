"""Personal data in texts: plain patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers. The random field reads the shapes of words (digits, letters, punctuation) with
those of their neighbours and adds, for example, phone numbers in national notation. It is
trained from a small labelled table built below. Words without a digit or ``@`` are always
outside, which splits a text into short chains that are decoded in batches.

Null and empty texts hold no personal data; repeated rows are read each. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm.crf import ChainField
from feedlens.llm.words import slices, with_texts

KINDS = ["email", "ip", "card", "phone"]

# Possessive and guarded forms of the plain patterns: same matches, linear time on any text.
_LOCAL = "[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_ADDRESS)
_EMAIL = re.compile(f"(?<!{_LOCAL}){_ADDRESS}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

Span = tuple[str, int, int]

CHAIN_BLOCK = 1 << 15  # words, with padding, that are decoded together; a longer chain is alone
SHORT_WORD = 64        # characters; shapes of shorter words are remembered

# The labelled table: made-up sentences around made-up values. A slot takes every value in turn.
SENTENCES = ["call {} today", "my number is {} .", "write to {} or wait", "{}", "contact : {} , thanks",
             "paid with {} in may", "the host {} is down", "see {} and 12 others", "since 1998 {} again"]
PERSONAL = {
    "email": ["j.doe@example.com", "root@localhost", "info@mail.example.org", "a_b99@example.net"],
    "ip": ["10.0.0.17", "192.168.1.254", "172.16.40.3"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "4111.1111.1111.1111"],
    "phone": ["(212) 555-0143", "212-555-0147", "+44 20 7946 0958", "+1 (736) 555-2678", "020 7946 0018",
              "0171 555 0199", "(030) 5550 1234", "212.555.0188"],
}
IMPERSONAL = ["2.0", "4.0.", "1999", "12", "3.14159", "2024-05-17", "10:30", "12,500", "978-3-16-148410-0", "50%",
              "1998-2004", "3 4 5", "no. 12345", "v1.2.3", "100 200 300", "@home", "a1b2", "17/05/2024", "#42",
              "1234567", "20240517", "5551234567890123456789", "12 34 56 78 90"]


def _spans_of(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    m = _EMAIL.search(text)
    while m:
        yield m.span()
        m = _EMAIL_HERE.match(text, m.end()) or _EMAIL.search(text, m.end())


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def pattern_spans(text: str) -> list[Span]:
    """What the plain patterns find, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", a, b) for a, b in _spans_of(_IP, text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text[a:b].split("."))]
    found += [("card", a, b) for a, b in _spans_of(_CARD, text)
              if b - a >= 16 and 16 <= len(d := _digits(text[a:b])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [("phone", a, b) for a, b in _spans_of(_PHONE, text) if 8 <= len(_digits(text[a:b])) <= 15]
    return found


# --- the random field ---

_MARKED = re.compile(r"[^\s]*[0-9@][^\s]*")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")
_EDGE = ".,;:!?\"'<>[]{}"


def word_shape(word: str) -> str:
    """``(736)`` becomes ``(3)``: letters as ``a``, digits as the length of their run."""
    return _RUN.sub(lambda m: str(min(len(m[0]), 9)) if m[0][0].isdigit() else "a", word.strip(_EDGE))


_remembered_shape = lru_cache(maxsize=50_000)(word_shape)


def _features(chain: list[str]) -> list[list[str]]:
    shapes = ["", *(_remembered_shape(w) if len(w) <= SHORT_WORD else word_shape(w) for w in chain), ""]
    out = []
    for before, own, after, word in zip(shapes, shapes[1:], shapes[2:], chain):
        out.append(["=" + own, "<" + before, ">" + after, f"n{min(len(_digits(word)), 17)}",
                    "all", "@" if "@" in word else "-"])
    return out


def labelled_table() -> list[tuple[list[str], list[int]]]:
    """Chains of words with digits or ``@`` and their labels: 0 outside, then two a kind (first word, further words)."""
    values = [(k, v) for k, kind in enumerate(KINDS) for v in PERSONAL[kind]] + [(None, v) for v in IMPERSONAL]
    rows = []
    for sentence, (kind, value) in product(SENTENCES, values):
        before, after = (part.split() for part in sentence.split("{}"))
        own = value.split()
        labels = [0] * len(own) if kind is None else [1 + 2 * kind] + [2 + 2 * kind] * (len(own) - 1)
        chain, named = [], []
        for word, label in zip(before + own + after, [0] * len(before) + labels + [0] * len(after)):
            if _MARKED.fullmatch(word):
                chain.append(word)
                named.append(label)
            elif chain:
                rows.append((chain, named))
                chain, named = [], []
        if chain:
            rows.append((chain, named))
    return rows


def fit_field() -> ChainField:
    chains, labels = zip(*labelled_table())
    return ChainField(1 + 2 * len(KINDS)).fit([_features(c) for c in chains], list(labels))


def _plausible(kind: str, value: str) -> bool:
    """A last exact check of what the field proposes."""
    digits = _digits(value)
    return {"email": value.count("@") == 1 and not value.startswith("@") and not value.endswith("@"),
            "ip": False,  # complete addresses are all found by the pattern
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15 and not re.search("[A-Za-z@/:,]", value)}[kind]


def _blocks(lengths: list[int]) -> Iterator[list[int]]:
    """Chains by length, in blocks that hold few words even when all are padded to the longest."""
    block: list[int] = []
    for k in sorted(range(len(lengths)), key=lengths.__getitem__):
        if block and (len(block) + 1) * lengths[k] > CHAIN_BLOCK:
            yield block
            block = []
        block.append(k)
    if block:
        yield block


def field_spans(texts: list[str], field: ChainField) -> list[list[Span]]:
    """What the random field finds in each text."""
    chains, owners = [], []
    for row, text in enumerate(texts):
        if not ("@" in text or _DIGIT.search(text)):
            continue
        words: list[tuple[int, int]] = []
        for a, b in _spans_of(_MARKED, text):
            if words and not text[words[-1][1] : a].isspace():
                chains.append(words)
                owners.append(row)
                words = []
            words.append((a, b))
        if words:
            chains.append(words)
            owners.append(row)
    found: list[list[Span]] = [[] for _ in texts]
    for part in _blocks([len(c) for c in chains]):
        scores = [field.scores(_features([texts[owners[k]][a:b] for a, b in chains[k]])) for k in part]
        for k, labels in zip(part, field.decode(scores)):
            starts = [t for t, x in enumerate(labels) if x and (x % 2 or not t or labels[t - 1] not in (x, x - 1))]
            for t in starts:
                end = t + 1
                while end < len(labels) and labels[end] == 2 * ((labels[t] + 1) // 2):
                    end += 1
                kind, text = KINDS[(labels[t] - 1) // 2], texts[owners[k]]
                a, b = chains[k][t][0], chains[k][end - 1][1]
                a, b = a + len(text[a:b]) - len(text[a:b].lstrip(_EDGE)), b - len(text[a:b]) + len(text[a:b].rstrip(_EDGE))
                if a < b and _plausible(kind, text[a:b]):
                    found[owners[k]].append((kind, a, b))
    return found


def all_spans(texts: list[str], field: ChainField) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, those with the field's added) of each text, by kind, then start.

    Spans of the field that touch one of the patterns are left out."""
    out = []
    for base, more in zip(map(pattern_spans, texts), field_spans(texts, field)):
        more = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in base)]
        out.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; overlaps count as one."""
    parts, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            parts += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_data(docs: DataFrame, field: ChainField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans) of each document: spans as kind:start:end, those of the patterns and all."""
    texts = docs.select(F.col(key), F.col(text).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = all_spans([t or "" for t in rows.column(1).to_pylist()], field)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array([joined(x[k]) for x in found], pa.string()) for k in (0, 1))],
                [key, "base", "spans"])

    return texts.mapInArrow(find, f"`{key}` {docs.schema[key].dataType.simpleString()}, base string, spans string")


def redact(docs: DataFrame, field: ChainField, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; null texts stay null."""
    marked = docs.select(F.struct("*").alias("row"))
    schema = marked.withColumn("text", F.lit(None).cast("string")).schema

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(with_texts(batches, text), "text"):
            texts = rows.column(1).to_pylist()
            found = all_spans([t or "" for t in texts], field)
            fresh = [t if t is None else redacted(t, spans) for t, (_, spans) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(fresh, pa.string())], ["row", "text"])

    columns = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return marked.mapInArrow(clean, schema).select(columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_field())
    count = lambda kind: F.size(F.filter(F.split("base", ","), lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2("base", 256).alias("base_sha256"), "spans")
