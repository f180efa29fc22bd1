"""Records of raw deliveries that don't fit their schema are set aside."""

from tests.builders import views
from viewlens.sources import deliveries, store


def test_broken_records_are_set_aside(spark, scratch_dir):
    # Made up: one good and several broken records of each kind.
    lines = {
        "subscriptions": ["1; T2 ", "2;a;b", "3;", "no package", ""],
        "metadata": ['{"_id": "m", "title": "\\u00e5\\nx", "genre": ""}', '{"title": "no id"}', '{"_id": "cut', "[]"],
        "guide": ['{"_id": "g", "startTime": "2026-03-01T10:00:00.000001Z", "category": [{"value": "a"}, {}]}', '{"_id": "g", "startTime": "soon"}', '{"_id": "g", "category": "a"}'],
    }
    for source, texts in lines.items():
        spark.createDataFrame([(t,) for t in texts], "value string").write.text(f"{scratch_dir}/in/{source}")
    views(spark, [{"userID": "u", "firstEvent": "2026-03-01 10:00:00"}] * 2).write.parquet(f"{scratch_dir}/in/views/2026-03")
    found = {tuple(r) for r in deliveries.load(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()}
    assert found == {("subscriptions", "all", 3, 3), ("metadata", "all", 1, 1), ("guide", "all", 1, 1), ("views", "2026-03", 2, 1)}
    read = lambda name: store.read_report(spark, f"{scratch_dir}/out/{name}").collect()
    assert {tuple(r) for r in read("subscriptions")} == {("1", " T2 "), ("2", "a;b"), ("3", "")}
    assert [tuple(r) for r in read("content_metadata")] == [("m", "å\nx", "", None)]
    assert [(r.startTime.microsecond, [c.value for c in r.category]) for r in read("epg_programs")] == [(1, ["a", None])]
    assert {(r.source, r.line) for r in read("rejected")} == {(s, t) for s, n in (("subscriptions", 3), ("metadata", 1), ("guide", 1)) for t in lines[s][n:]}
