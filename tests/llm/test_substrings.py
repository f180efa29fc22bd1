from collections import Counter

import numpy as np

from tests.llm.conftest import prose
from viewlens.llm.substrings import repeated_anchors, without_repeats


def brute_force(texts, width):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[s : s + width]) for w in split for s in range(len(w) - width + 1))
    for own in split:
        gone = set()
        for s in range(len(own) - width + 1):
            if seen[tuple(own[s : s + width])] > 1:
                gone |= set(range(s, s + width))
        yield len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()


def test_same_removals_as_brute_force(documents, odd_texts):
    shared = prose(9, 36)
    exact = " ".join(prose(8, 35).split())
    texts = odd_texts + [
        prose(20, 50) + "\n" + shared + " " + prose(21, 50),
        shared + " " + prose(22, 10),
        exact,
        "start " + exact.replace(" ", "  ") + " end",
        " ".join(exact.split()[:34]),
        prose(23, 20) + " " + exact + " " + exact,
        "b c " * 40,
    ]
    got = [(r.n_words, r.n_removed, r.text) for r in without_repeats(documents(texts)).orderBy("doc_id").collect()]
    assert got == list(brute_force(texts, 35))


def test_repeated_rows_null_ids_and_empty_tables(documents):
    rows = without_repeats(documents([prose(1, 40)] * 2 + [prose(2, 40), None], [None, None, None, 3])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 40, 40]
    assert without_repeats(documents([])).count() == 0


def test_marks_of_repeated_anchors_spread_over_the_whole_table(documents):
    table = repeated_anchors(documents([prose(i, 60) for i in range(200)] * 2), "text", 35)
    lower, upper = (int(np.bitwise_count(half).sum()) for half in np.split(table, 2))
    assert lower + upper > 200 and 0.4 < lower / (lower + upper) < 0.6
