import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from viewlens.llm import toxicity

# Made-up stand-ins for insults.
INSULTS = ("zork", "blarg", "fnord")


def insulting(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(INSULTS) if rng.random() < 0.1 else w for w in prose(seed, 80).split())


def test_held_out_texts_are_told_apart(spark, documents, odd_texts):
    texts = [insulting(n) if n % 3 == 0 else prose(n, 80) for n in range(600)] + odd_texts
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(400)] + [(401, None), (None, 1), (5, 0)], "doc_id long, toxic int")
    docs = documents(texts)
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[n] >= 0.5) == (n % 3 == 0) for n in range(400, 600))
    assert right >= 190
    assert scores[600] == scores[601] == scores[602] == 0


def test_texts_of_few_or_only_toxic_words_count(spark, documents):
    texts = [insulting(n) if n % 3 == 0 else prose(n, 80) for n in range(400)]
    model = toxicity.fit(documents(texts), spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(400)], "doc_id long, toxic int"))
    judged = documents(["zork", "Zork blarg fnord", "zork fnord some", prose(1000, 1), prose(1001, 3)])
    assert [r.s >= 0.5 for r in judged.orderBy("doc_id").select(model.score(F.col("text")).alias("s")).collect()] == [True, True, True, False, False]


def test_backoff_counts_every_preceding_word(documents):
    texts = [f"w{n} the v{n % 7} the" for n in range(300)] + [None, "", "the"]
    words = np.unique(toxicity.words_of("the v3 absent"))
    counts, total = toxicity.backoff_counts(documents(texts).repartition(3), "text", words)
    found = dict(zip(words.tolist(), counts.tolist()))
    assert [found[toxicity.words_of(w)[0]] for w in ("the", "v3", "absent")] == [307, 1, 0]
    assert total == 307 + 7


def test_large_backoff_counts_are_close(documents):
    texts = [" ".join(f"w{n * 100 + i} the x{n * 100 + i} v{i}" for i in range(100)) for n in range(300)]
    words = np.unique(toxicity.words_of("the v3 w5"))
    counts, total = toxicity.backoff_counts(documents(texts).repartition(4), "text", words)
    found = dict(zip(words.tolist(), counts.tolist()))
    the, v3, w5 = (found[toxicity.words_of(w)[0]] for w in ("the", "v3", "w5"))
    assert abs(the / 30_000 - 1) < 0.2 and v3 == 300 and w5 == 1
    assert abs(total / (30_000 * 4 - 300) - 1) < 0.1


def test_backoff_counts_of_frequent_words_are_exact(documents, monkeypatch):
    monkeypatch.setattr(toxicity, "HASHED_PAIRS", 500)
    monkeypatch.setattr(toxicity, "GATHERED_PAIRS", 1000)
    monkeypatch.setattr(toxicity, "HELD_PAIRS", 2000)
    texts = [" ".join(f"w{n * 50 + i} the x{i}" for i in range(100)) for n in range(200)]
    words = np.unique(toxicity.words_of("the x7"))
    counts, total = toxicity.backoff_counts(documents(texts).repartition(3), "text", words)
    pairs = {pair for text in texts for pair in zip(text.split(), text.split()[1:])}
    assert dict(zip(words.tolist(), counts.tolist())) == {toxicity.words_of(w)[0]: sum(b == w for _, b in pairs) for w in ("the", "x7")}
    assert total == len(pairs)


def test_ordinary_words_can_form_a_toxic_expression(spark, documents):
    def text(n):
        words = prose(n, 60).split()
        words[10:10], words[40:40] = (["mild", "pond"], []) if n % 16 == 0 else (["mild"], ["pond"])
        return " ".join(words)

    labels = spark.createDataFrame([(n, int(n % 16 == 0)) for n in range(320)], "doc_id long, toxic int")
    docs = documents([text(n) for n in range(480)])
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert min(scores[n] for n in range(320, 480, 16)) > max(scores[n] for n in range(320, 480) if n % 16)


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(["some text", None])
    scores = [r[0] for r in docs.select(toxicity.fit(docs, labels).score(F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    none = documents([])
    assert none.select(toxicity.fit(none, labels).score(F.col("text"))).count() == 0
