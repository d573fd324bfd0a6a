"""Small document tables with odd rows, and text helpers the brute-force versions share."""

import re

import pytest

SPACE = re.compile("[\x20\x09-\x0d]+")
WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text):
    return WORD.findall(text or "")


BASE = "the river runs past the old mill and down to the sea where ships wait for the tide and men sing " * 4

# Made up for the tests: copies, near copies, odd white space, null and empty texts, repeated rows.
ROWS = [
    (1, BASE, "en", "a"),
    (2, BASE.replace(" ", "\n\t"), "en", "b"),
    (3, BASE + "again", "en", None),
    (4, None, None, "a"),
    (5, "", "en", "b"),
    (5, "", "en", "b"),
    (6, " \n ", "fr", "b"),
    (7, "Zwei Wörter", "de", "c"),
    (8, "zwei Wörter", "de", "c"),
    (9, "zwei wörter", None, "c"),
    (10, "x" * 30_000 + " end <|endoftext|>", "en", "a"),
    (None, "no id here at all", "en", "a"),
    (11, "quite another text | with % signs", "en", "a"),
    (11, "the same id with another text", "en", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows, with further columns whose names the operators use themselves."""
    clash = "size int, recipe string, hash string, _at int, ref int, label string, shingles string, score string"
    rows = [(i, t, lang, s, 0, "r", "h", 0, 0, "l", "s", "x") for i, t, lang, s in ROWS]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, {clash}").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
