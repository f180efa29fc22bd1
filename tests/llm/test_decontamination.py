import re

from tests.llm.conftest import prose
from viewlens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(texts, items, width=13):
    windows = {}
    for item, text in items:
        own = words(text)
        for s in range(max(1, len(own) - width + 1) if own and item is not None else 0):
            windows.setdefault(tuple(own[s : s + width]), set()).add(str(item))
    for text in texts:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for s in range(len(own) - len(window) + 1):
                if tuple(own[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    found |= names
        yield len(own), len(hit), sorted(found)


def test_same_hits_as_brute_force(spark, documents, odd_texts):
    passage, other = prose(50, 30), prose(51, 14)
    items = [(1, passage), (2, passage), (10, other.upper()), (3, "short one"), (4, ""), (5, None), (None, other), (6, "the " * 20)]
    texts = odd_texts + [
        prose(60, 40) + " " + passage + " " + prose(61, 9),
        passage.replace(" ", ", ") + " " + passage,
        " ".join(passage.split()[:12]),
        "A Short -- ONE, short one",
        "the " * 25,
        "x " + other + " É",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (500_000, 0):
        got = [(r.n_words, r.n_hit, r["items"]) for r in contamination(documents(texts), benchmark, max_broadcast=limit).orderBy("doc_id").collect()]
        assert got == list(brute_force(texts, items))


def test_null_ids_repeated_rows_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    rows = contamination(documents(["one two three"] * 3 + ["one"], [None, None, 7, None]), benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in rows) == [(0, 0), (0, 3), (0, 3), (7, 3)]
    assert contamination(documents([]), benchmark).count() == 0
    assert contamination(documents(["one two three"]), benchmark.limit(0)).first().n_hit == 0
