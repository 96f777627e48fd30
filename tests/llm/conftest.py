"""Small corpora for the operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import sys

import pytest

# Python workers find the library the same way as the tests do.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

WORDS = "the quick brown fox jumps over a lazy dog while seven green birds watch from old trees near our house".split()
LONG = " ".join(WORDS[i * 7 % 20] + str(i % 97) for i in range(30_000))

#: id, text, lang, source: NULLs in every column, an empty, a very long, a repeated row, and ties.
ODD = [
    (1, " ".join(WORDS), "en", "a"), (2, "  ".join(WORDS) + "\n", "en", "a"), (3, " ".join(WORDS), None, "b"),
    (4, None, "en", None), (5, "", "fr", "b"), (6, " \n\t ", "fr", "b"), (7, LONG, "en", "a"), (8, "...!? 42", None, "a"),
    (None, "le chat dort sur la table et la souris danse", "fr", "b"), (9, "one two", "en", "a"), (9, "one two", "en", "a"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows with columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("own") for name in ("_source", "digest", "rank", "language", "_id", "gram")})


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
