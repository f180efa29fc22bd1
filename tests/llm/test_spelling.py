import re
from collections import Counter

import numpy as np
import pytest

from viewlens.llm import spelling

# Made up, with clusters of near words: repeated letters, accents, ties and chains of ever more frequent forms.
WORDS = {
    "letter": 500, "lettre": 5, "leter": 9, "letterr": 40, "lettér": 7, "better": 500, "setter": 90, "bettera": 18, "betterab": 5,
    "château": 60, "chateau": 300, "chàteau": 12, "aaaaaa": 30, "aaaaaaa": 6, "aaaaaaaa": 31, "alone words": 0, "solitary": 8, "÷÷÷÷÷÷": 6, "÷÷÷÷÷×": 30, "x" * 3000: 5, "x" * 3001: 25,
}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_forms(counts, ratio=5):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and (len(v) < 50 and edit_distance(v, w) == 1 or len(v) >= 50)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 32])
def test_forms_match_brute_force(spark, filter_bytes):
    rng = np.random.default_rng(5)
    counts = {w: n for w, n in WORDS.items() if n} | {"".join(rng.choice(list("abcé"), 6)): int(n) for n in rng.geometric(0.02, 300) + 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.forms(words, max_filter_bytes=filter_bytes).collect()} == plain_forms(counts)


def test_vocabulary_matches_a_plain_count(documents, odd_texts):
    texts = odd_texts + ["ÀÉ×ÿabcde Żabcdefg ABCDEFG’abcdefg"] * 3 + ["abcdefg" * 2000] * 5
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in folded for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 6)
    for held in (1 << 20, 3):
        rows = spelling.vocabulary(documents(texts), held=held).collect()
        assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if n >= 5} and len(rows) > 1


def test_empty_vocabularies_have_no_forms(spark, documents):
    assert spelling.forms(spelling.vocabulary(documents([]))).count() == 0
    one = spark.createDataFrame([("single", 7)], "word string, n long")
    assert [tuple(r) for r in spelling.forms(one).collect()] == [("single", None, "single", 7, 0, None)]
