"""Small document tables for the tests; all texts and personal data in them are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, words string, row string, kept string"
WORDS = "the of and river stone paper garden letter winter morning quiet yellow market window travel music".split()


def sentence(seed: int, size: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", "."]) for _ in range(size))


def odd_texts() -> list[str | None]:
    """Null, empty, blank and very long texts, repeats, copies and scripts without spaces."""
    passage = sentence(1, 40)
    near = sentence(2, 120)
    return [None, "", "  \n\t ", "word", "a" * 3000, sentence(3, 4000), near, near, near + " end", passage,
            f"{sentence(4, 60)} {passage} {sentence(5, 60)}", f"{sentence(6, 30)}\n{passage}", "日本語のテキスト" * 20,
            "one\none\n\none two\none", "Write to j.doe@example.com or +1 (736) 555-2678.", "x\x00y ▁ é z",
            "same " * 70, *[sentence(s, 80) for s in range(10, 22)]]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """Rows with columns whose names the operators use themselves, all null but id and text."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(k, t, None, None, None, None, None) for k, t in enumerate(texts)], SCHEMA)
