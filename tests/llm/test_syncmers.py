from tests.llm.conftest import prose
from viewlens.llm import syncmers


def test_anchors_do_not_depend_on_their_surroundings():
    core = prose(3, 60)
    inner = set(syncmers.anchors(core)[1].tolist())
    assert inner <= set(syncmers.anchors("some start " + core + " some end")[1].tolist())
    assert len(inner) > len(core) / 16


def test_likeness_follows_the_shared_part():
    text, other = prose(4, 500), prose(5, 500)
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    near = lambda a, b: syncmers.likeness(syncmers.sketch(a), syncmers.sketch(b))
    assert near(text, text) == 1 and near("", None) == 1 and near("", text) == 0
    assert near(text, other) < 0.05 < 0.35 < near(text, edited) < 0.9


def test_likeness_changes_smoothly_with_length():
    for seed in range(5):
        text = prose(seed, 80)
        near = lambda a, b: syncmers.likeness(syncmers.sketch(a), syncmers.sketch(b))
        for n in range(2, 300):
            assert near(text[:n], text[:n]) == 1
            assert near(text[:n], text[: n - 1]) >= min(0.5, 1 - 1 / n), n
            assert near(text[:n], text[: n - n // 4]) >= 0.25, n


def test_a_short_shared_passage_has_common_anchors(documents):
    passage = prose(9, 12)
    texts = [prose(1, 3000) + " " + passage + prose(2, 2000), prose(3, 4000) + " " + passage + prose(4, 100), prose(5, 3000), None, "", "short"]
    rows = syncmers.all_anchors(documents(texts))
    pairs = rows.join(rows.toDF("other", "there", "anchor"), "anchor").where("doc_id < other").selectExpr("doc_id", "other", "there - position AS shift").distinct().collect()
    assert [tuple(r) for r in pairs] == [(0, 1, texts[1].index(passage) - texts[0].index(passage))]


def test_every_row_meets_its_successor(documents, odd_texts):
    texts = odd_texts + [prose(n, 40) for n in range(40)]
    ids = [n * n for n in range(len(texts))]
    for partitions in (1, 4, 200):
        rows = syncmers.followed(documents(texts, ids), partitions=partitions)
        got = syncmers.compared(rows, lambda text, following: following).orderBy("doc_id").collect()
        assert [r.doc_id for r in got] == ids
        assert [r.fingerprint for r in got[1:]] + [got[0].fingerprint] == [r.edited_fingerprint for r in got]


def test_ids_that_doubles_cannot_hold(documents):
    ids = [2**63 - 1 - 1001 * n for n in reversed(range(60))]
    rows = syncmers.followed(documents([prose(n, 20) for n in range(60)], ids), partitions=8)
    assert sorted(r.doc_id for r in syncmers.compared(rows, max).collect()) == ids


def test_null_ids_and_empty_tables(documents):
    assert syncmers.compared(syncmers.followed(documents(["a", "b", None], [None, 1, 1])), max).count() == 3
    assert syncmers.compared(syncmers.followed(documents(["a", "b", None], [None] * 3)), max).count() == 3
    assert syncmers.compared(syncmers.followed(documents([])), max).count() == 0
