"""Small corpora with odd rows: nulls, empty and very long texts, repeats, and columns with clashing names."""

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, "
          "copy int, position double, seen_id long, plan_copy int, recipe string, fingerprint string, sample_text string")
WORDS = {
    "en": "the of and that with from this which there would their about other into could time people".split(),
    "de": "der die und nicht eine mit auch werden aus sich sind über nach durch zwischen schon".split(),
    "es": "el la los que una para con por como más pero sus este entre cuando también sobre".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up sentences, the same for a seed."""
    drawn = random.Random(seed)
    said = [drawn.choice(WORDS[lang]) + drawn.choice(["", "", "", ".", ",\n"]) for _ in range(words)]
    return " ".join(said)


def documents(spark, rows):
    """A documents table of (doc_id, text, lang, source); all other columns are null."""
    return spark.createDataFrame([tuple(r) + (None,) * 10 for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    long = prose(1, 120_000)
    return [
        (1, prose(2, 50), "en", "a"), (2, prose(2, 50), "en", "b"), (3, prose(2, 50) + "!", None, "a"),
        (4, None, "en", "a"), (5, "", "de", None), (6, "", None, "b"), (7, " \n\t ", "en", "a"),
        (8, long, "en", "a"), (9, long, "de", "c"), (10, long[:-1], "en", "c"),
        (11, "word", "en", "b"), (12, "Straße 漢字 🙂 \x00 é é", "de", "b"), (12, "Straße 漢字 🙂 \x00 é é", "de", "b"),
        (13, prose(3, 30), "de", "a"), (13, prose(4, 30), "de", "a"), (None, prose(5, 20), "es", "a"), (-3, "word", None, None),
        (1 << 40, "The END of it | THE end", "en", "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
