import random

import pytest

EXTRA = ("shard", "slot", "score", "text_hash", "start", "ids", "fingerprint", "key", "row", "label")


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, numbered from 0, with extra columns whose names operators use themselves."""

    def build(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, text, "en", f"s{n % 5}", len(text or ""), *["own"] * len(EXTRA)) for n, (i, text) in enumerate(zip(ids, texts))]
        columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
        return spark.createDataFrame(rows, columns)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, repeated, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "word", "word", "Été où ça? \U0001f600 naïve", prose(1, 60), prose(1, 60), "a " * 3000, "x" * 40_000, prose(2, 5000)]
