"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " \n\t ", "one", "A B", "a\x0bb\x0cc\r\nd", "naïve Straße 東京 　 x\xa0y", "'s don't we'll 'RE  'll", "x" * 3_000,
             "tab\tand   blanks   \n\n\n  end  ", "<|endoftext|> inside <|endoftext|>", "12345 67,890.5 !!! ??", "word " * 300, "\U0001f600‍\U0001f600 é"]


#: Two long words of a and b that many polynomial hashes cannot tell apart.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in (0, 1)]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ab cd efg hij klmn opq rst uvw xyz lorem ipsum dolor sit amet magna".split()) + str(rng.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, texts, first_id: int = 1) -> DataFrame:
    """Documents with columns whose names also occur inside the operators."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or ""), -1, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "component_id long, digest string, score double")
