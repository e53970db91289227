import random

import pytest

def invented(words: int, seed: int, lexicon: int = 3000) -> str:
    """Made-up prose for the tests."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(lexicon):x}" for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: odd rows first, then prose with near and exact copies."""
    long = invented(30_000, 1)
    rows = ["", None, "a", " \n\t ", "don't we'll 'tis ''s I'M x's\n's", "日本 語 é ́ ½ 12三4", "word " * 80, "x" * 3000, long,
            "<|endoftext|> plain \x01 text", "The quick brown fox"]
    rows += [invented(80 + 3 * n, n) for n in range(40)]
    rows += [rows[20], rows[20], rows[21] + " one more word", rows[22].upper(), rows[23].replace(" ", "  ")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a repeated and a null doc_id, a null source and a clashing column."""
    rows = [(n, t, "en" if n % 3 else "fr", f"s{n % 4}" if n % 5 else None, "clash") for n, t in enumerate(texts)]
    rows += [(3, "another text with the same number", "en", "s1", "x"), (None, "no number", None, "s1", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string")
