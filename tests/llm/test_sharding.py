from collections import Counter

from tests.llm.conftest import prose
from viewlens.llm.sharding import shuffled


def placed(df):
    return {(r.doc_id, r.text): (r.shard, r.slot) for r in df.collect()}


def test_counts_differ_by_one_and_slots_have_no_gaps(documents, odd_texts):
    texts = odd_texts + [prose(n, 20) for n in range(100)]
    rows = shuffled(documents(texts), 7, bucket_bytes=20_000).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_order_depends_on_the_seed_alone(documents):
    docs = documents([prose(n, 10) for n in range(60)])
    first = placed(shuffled(docs, 4, bucket_bytes=1000))
    assert first == placed(shuffled(docs.repartition(5, "text"), 4, bucket_bytes=1000))
    assert first != placed(shuffled(docs, 4, bucket_bytes=1000, seed=2))


def test_null_ids_repeated_rows_and_empty_tables(documents):
    assert shuffled(documents(["a", "a", None, None], [None, None, 1, 1]), 3).count() == 4
    assert shuffled(documents([]), 3).count() == 0
