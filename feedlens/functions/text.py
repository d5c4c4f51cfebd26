"""Column expressions for post text: sentences, tokens, letter runs, grams and labels.

Everything here is a built-in Spark expression except Unicode NFC, which Spark
SQL lacks; ``with_nfc`` sends only the rows that can change under NFC through an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A sentence: a run that starts and ends on a character other than end punctuation or
# white space, followed by optional white space and a run of end punctuation.
SENTENCE_PATTERN = r"[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?"

# A word token: a maximal run of letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# A letter run, the unit that language n-grams are cut from.
LETTER_RUN_PATTERN = r"\p{L}+"

# Code points that NFC can change or join with the one before: marks (but for variation
# selectors), Hangul letters, and the blocks that hold decomposing characters.
NFC_CANDIDATE_PATTERN = (
    r"[\p{M}\x{0374}\x{037E}\x{0387}\x{0900}-\x{0FFF}\x{1100}-\x{11FF}\x{1F00}-\x{1FFF}"
    r"\x{2000}\x{2001}\x{2126}\x{212A}\x{212B}\x{2329}\x{232A}\x{2ADC}\x{F900}-\x{FAFF}"
    r"\x{FB1D}-\x{FB4E}\x{1D15E}-\x{1D1C0}\x{2F800}-\x{2FA1F}&&[^\x{FE00}-\x{FE0F}]]")

# The five sentiment classes, numbered 0 to 4.
SENTIMENT_LABELS = ["STRONG_NEGATIVE", "WEAK_NEGATIVE", "NEUTRAL", "WEAK_POSITIVE",
                    "STRONG_POSITIVE"]


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def with_nfc(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = NFC form of ``source``.

    Only texts that can change cross to Python; the others cross as NULL and keep
    their value, so the input is read once and stays in one branch.
    """
    src = F.col(source)
    changed = _nfc(F.when(src.rlike(NFC_CANDIDATE_PATTERN), src))
    return df.withColumn(target, F.coalesce(changed, src))


def sentiment_label(rating: Column) -> Column:
    """Label of a sentiment class 0..4; NULL for NULL or out-of-range values."""
    labels = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return F.when(rating.between(0, 4), F.element_at(labels, rating.cast("int") + 1))


def sentences(text: Column, pattern: str = SENTENCE_PATTERN) -> Column:
    """Array of the sentences of ``text``: successive greedy matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokens(text_nfc: Column) -> Column:
    """Lower-case word tokens of text already in NFC form."""
    return F.regexp_extract_all(F.lower(text_nfc), F.lit(TOKEN_PATTERN), 0)


def letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LETTER_RUN_PATTERN), 0)


def code_points(text: Column) -> Column:
    """The characters of ``text`` as an array of one-code-point strings ([] for '')."""
    return F.when(F.length(text) > 0, F.split(text, "")).when(
        text.isNotNull(), F.array().cast("array<string>"))


def bigram_pairs(chars: Column) -> Column:
    """Array of (a, b) structs for the overlapping two-character windows of ``chars``.

    One-character text gives (a, NULL); empty text gives no pair. Built with
    ``arrays_zip`` rather than lambdas, so the explode and the expressions on the
    pairs stay inside whole-stage code generation.
    """
    n = F.size(chars)
    span = F.greatest(n - 1, F.lit(1))
    pairs = F.arrays_zip(F.slice(chars, 1, span).alias("a"), F.slice(chars, 2, span).alias("b"))
    single = F.arrays_zip(chars.alias("a"),
                          F.array(F.lit(None).cast("string")).alias("b"))
    return F.when(n >= 2, pairs).when(n == 1, single)


def pair_gram(pair: Column) -> Column:
    """The text of a window: both characters, or the lone one."""
    return F.concat(pair["a"], F.coalesce(pair["b"], F.lit("")))


def pair_bucket(pair: Column, num_features: int) -> Column:
    """Hash bucket of a window: (31*a + b) mod width, or a mod width for one character."""
    width = F.lit(num_features)
    a, b = F.ascii(pair["a"]), F.ascii(pair["b"])
    return F.when(pair["b"].isNull(), F.pmod(a, width)).otherwise(F.pmod(a * 31 + b, width))


def padded_word_grams(word: Column, max_n: int = 3) -> Column:
    """All 1..max_n code-point substrings of `` word `` except the lone space."""
    chars = F.split(F.concat(F.lit(" "), word, F.lit(" ")), "")
    n = F.size(chars)
    parts = [F.slice(chars, 2, F.greatest(n - 2, F.lit(1)))]
    for k in range(2, max_n + 1):
        length = F.greatest(n - k + 1, F.lit(1))
        shifted = [F.slice(chars, i + 1, length) for i in range(k)]
        grams = shifted[0]
        for nxt in shifted[1:]:
            grams = F.zip_with(grams, nxt, lambda a, b: F.concat(a, b))
        parts.append(F.when(n >= k, grams).otherwise(F.array().cast("array<string>")))
    return F.flatten(F.array(*parts))


def spaced_letters(text: Column) -> Column:
    """The letter runs of ``text`` with one space before, between and after them."""
    return F.concat(F.lit(" "), F.array_join(letter_runs(text), " "), F.lit(" "))


def letter_windows(text: Column) -> Column:
    """Array of (a, b, c): each character of the spaced letter runs with the two after it.

    Past the end, b and c are NULL.
    """
    chars = F.split(spaced_letters(text), "")
    size = F.size(chars)
    return F.arrays_zip(chars.alias("a"), F.slice(chars, 2, size).alias("b"), F.slice(chars, 3, size).alias("c"))


def window_grams(at: Column) -> Column:
    """The 1 to 3 character grams that start at a letter window and stay in one padded run; else NULL."""
    a, b, c = at["a"], at["b"], at["c"]
    inside = b != " "
    return F.array(F.when(a != " ", a), F.when(inside | (a != " "), F.concat(a, b)), F.when(inside, F.concat(a, b, c)))
