import hashlib
import re

from pyspark.sql import functions as F

from viewlens.llm import secrets

# Made-up credentials for the tests.
KEY = "0123456789abcdef" * 2
OTHER = "fedcba9876543210" * 2


def test_candidates_are_leftmost_and_long_enough():
    text = f"é password = 'short' Api_Key:\"abcdefgh1\" AKIA{'Q' * 12} AKIASHORT {KEY}"
    found = [(kind, text[a:b], text[c:d]) for kind, a, b, c, d, _ in secrets.find(text)]
    assert found == [
        ("assign", 'Api_Key:"abcdefgh1', "abcdefgh1"),
        ("access", f"AKIA{'Q' * 12}", f"AKIA{'Q' * 12}"),
        ("hex", KEY, KEY),
    ]
    assert [kind for kind, *_ in secrets.find("token=secret: abcdefghij")] == []
    assert secrets.find(f"token={KEY}")[0][-1] == hashlib.sha256(KEY.encode()).hexdigest()[:32]


def test_widely_copied_values_are_not_live(documents):
    texts = [f"token={KEY} here {n}" for n in range(5)] + [f"token={OTHER}"] * 2 + [None, "", "nothing"]
    docs = documents(texts, list(range(8)) + [None, None])
    rows = secrets.scan(docs).collect()
    assert len(rows) == len(texts)
    assert [len(r.live) for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id))] == [0] * 5 + [2, 2] + [0] * 3
    assert secrets.scan(documents([])).count() == 0


def test_redaction_replaces_values_once(documents):
    docs = documents([f"é token={KEY}, then {OTHER}!", "clean", None]).withColumn("found", secrets.spans_of("text"))
    texts = [r[0] for r in docs.orderBy("doc_id").select(secrets.redacted(F.col("text"), "found")).collect()]
    assert texts == ["é token=<SECRET>, then <SECRET>!", "clean", None]


def test_live_values_are_found_where_they_stand_alone(documents):
    # Made-up credentials: one that a single source holds, one that all five do, and one that is a plain word.
    texts = ["token=abc12345xyz, password: sunshine", "see (abc12345xyz). sunshine abc99999xyz", "pw=abc12345xyz token=abc12345xyz."]
    texts += [f"secret=copied123 {n}" for n in range(5)] + ["copied123"]
    docs = documents(texts).withColumn("source", F.when(F.col("doc_id") < 3, "one").otherwise(F.col("source")))
    rows = {r.doc_id: r for r in secrets.scan(docs).collect()}
    stretches = lambda n, spans: [(s.kind, texts[n][s.start : s.end]) for s in spans]
    assert stretches(1, rows[1].spans) == stretches(1, rows[1].live) == [("bare", "abc12345xyz")]
    assert stretches(2, rows[2].spans) == [("bare", "abc12345xyz"), ("assign", "token=abc12345xyz.")]
    assert stretches(0, rows[0].spans) == [("assign", "token=abc12345xyz"), ("assign", "password: sunshine")]
    assert rows[8].spans == rows[8].live == [] and all(len(rows[n].spans) == 1 for n in range(3, 8))


def test_odd_texts_keep_their_rows(documents, odd_texts):
    texts = [*odd_texts, "a1" * 30_000, f"{'word ' * 20_000}token={KEY}"]
    rows = secrets.scan(documents(texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows] == [[]] * (len(odd_texts)) + [["hex"], ["assign", "hex"]]
    assert rows[-1].spans[0].start == 100_000


def test_query_columns_match_a_plain_count(spark, documents, tmp_path):
    from viewlens.llm import jobs

    texts = [f"é Token : '{KEY}' AKIA{'7' * 16}", f"api_key=short {OTHER}{OTHER}", None, "", f"{KEY.upper()} {KEY}g"]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {
        "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    for row in jobs.secret_ownership(spark, str(tmp_path)).collect():
        found = [(m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, texts[row.doc_id] or "") if len(m[1]) >= least[kind]]
        written = ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(found))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(kind == k for _, kind, _ in found) for k in patterns]
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))
