"""Viewing patterns against plain searches of small logs."""

from collections import Counter, defaultdict

import pytest

from tests.builders import views
from tests.oracle import duckdb_rows
from viewlens.operators import paths
from viewlens.plans import patterns

LOG = """
SELECT userID, title, epoch_us(firstEvent) AS s, greatest(coalesce(duration, 0), 0) * 1000000 AS d
FROM interactions WHERE userID IS NOT NULL AND firstEvent > TIMESTAMP '2026-02-01' AND firstEvent < TIMESTAMP '2026-08-01'
"""


def plain_paths(log, pause, least):
    """Follow every path through every sitting, title by title."""
    followers = defaultdict(set)

    def follow(user, rows, path, after):
        for start, title in rows:
            if start > after and title is not None and title not in path:
                longer = (*path, title)
                followers[longer].add(user)
                follow(user, rows, longer, start)

    by_user = defaultdict(set)
    for user, title, start, length in log:
        by_user[user].add((start, title, start + length))
    for user, rows in by_user.items():
        sitting, until = [], None
        for start, title, end in sorted(rows, key=lambda r: r[0]):
            if until is not None and start > until + pause:
                follow(user, sitting, (), -1)
                sitting, until = [], None
            sitting.append((start, title))
            until = end if until is None else max(until, end)
        follow(user, sitting, (), -1)
    return {path: len(users) for path, users in followers.items() if len(path) > 1 and len(users) >= least}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_paths_match_a_plain_search(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    log = duckdb_rows(root, LOG)[1]
    wanted = plain_paths(log, 3 * 3600 * 10**6, max(2, 0.0002 * len({r[0] for r in log})))
    rows = patterns.viewing_paths(spark, root).collect()
    assert {tuple(r.path): r.viewers for r in rows} == wanted and len(rows) == len(wanted) > 0


def test_long_and_interrupted_paths(spark, scratch_dir):
    day = lambda user, titles, date="2026-03-01", minutes=30: [
        {"userID": user, "title": t, "firstEvent": f"{date} {10 + i * minutes // 60}:{i * minutes % 60:02}:00", "duration": 60} for i, t in enumerate(titles)
    ]
    rows = [*day("1", "abcde"), *day("2", "axbycde"), *day("3", "edcba"), *day("3", "cde", "2026-03-02")]
    # The same evening in the last case: two views at one moment, and a pause over midnight that a long view bridges.
    rows += [{"userID": u, "title": t, "firstEvent": "2026-04-01 12:00:00"} for u in "12" for t in "pq"]
    rows += [{"userID": u, "title": "m", "firstEvent": "2026-05-01 20:00:00", "duration": 20_000} for u in "12"]
    rows += [{"userID": u, "title": "n", "firstEvent": f"2026-05-02 0{h}:00:00"} for u, h in (("1", 4), ("2", 4), ("3", 5))]
    views(spark, rows).write.parquet(f"{scratch_dir}/interactions.parquet")
    found = {"".join(r.path): r.viewers for r in patterns.viewing_paths(spark, scratch_dir).collect()}
    assert found["abcde"] == 2 and found["cde"] == 3 and found["ae"] == 2 and found["mn"] == 2
    assert "pq" not in found and "qp" not in found and "ba" not in found and len(found) == 2**5 - 6 + 1


def test_sittings_of_one_title_are_left_out_early(spark):
    hour = 3600 * 10**6
    rows = [("1", "a", 0), ("1", "a", hour), ("1", "a", 10 * hour), ("1", "b", 11 * hour), ("2", None, 0), ("2", "c", 23 * hour), ("2", "d", 25 * hour)]
    spans = spark.createDataFrame([(*r, r[2] + 1) for r in rows], "userID string, title string, start long, end long")
    kept = paths.shared_sittings(spans, 3 * hour).collect()
    assert sorted((r.userID, r.title, r.start // hour) for r in kept) == [("1", "a", 10), ("1", "b", 11), ("2", "c", 23), ("2", "d", 25)]
    assert len({(r.userID, r.sitting) for r in kept}) == 2


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_match(title, catalogue, percent):
    own = title.strip(" ").lower()
    near = [(edit_distance(own, t.strip(" ").lower()), t, i) for i, t in catalogue]
    near = [n for n in near if 100 * n[0] <= percent * max(len(own), len(n[1].strip(" ")))]
    distance, match, item = min(near, default=(None, None, None))
    return match, item, distance


@pytest.mark.parametrize("dataset, bound", [("sf0.001", 20), ("odd", 20), ("sf0.001", 55)])
def test_title_matches_equal_a_search_of_all_titles(spark, data_dir, dataset, bound):
    root = f"{data_dir}/{dataset}"
    catalogue = duckdb_rows(root, "SELECT inventoryID, title FROM titles")[1]
    watched = Counter(r[0] for r in duckdb_rows(root, "SELECT title FROM interactions WHERE title IS NOT NULL")[1])
    wanted = {(t, n, *plain_match(t, catalogue, bound)) for t, n in watched.items() if t not in {t for _, t in catalogue}}
    assert {tuple(r) for r in patterns.catalogue_title_matches(spark, root, bound / 100).collect()} == wanted


def test_short_and_edited_titles(spark, scratch_dir):
    titles = [("1", "abcde"), ("2", "ÅÄÖ på väg"), ("3", "x"), ("4", "  "), ("5", "abcdf"), ("6", "a rather long title, the second season")]
    spark.createDataFrame(titles, "inventoryID string, title string").write.parquet(f"{scratch_dir}/titles.parquet")
    watched = ["abcdx", " ABCDE ", "åäö på VÄG!", "X", "", "y", "abde", "rather long titles, the 2nd season", "abcde"]
    views(spark, [{"title": t} for t in watched]).write.parquet(f"{scratch_dir}/interactions.parquet")
    rows = patterns.catalogue_title_matches(spark, scratch_dir).collect()
    assert {tuple(r) for r in rows} == {(t, 1, *plain_match(t, titles, 20)) for t in watched if t != "abcde"}
    assert {r.title: r.match_title for r in rows}["abcdx"] == "abcde"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("rounds", [2, 50])
def test_communities_match_plain_label_propagation(spark, data_dir, dataset, rounds):
    root = f"{data_dir}/{dataset}"
    titles = {r[0] for r in duckdb_rows(root, "SELECT title FROM titles")[1]}
    fans = defaultdict(set)
    for user, title, _, _ in duckdb_rows(root, LOG)[1]:
        if title in titles:
            fans[title].add(user)
    n = len(set().union(*fans.values()))

    def likeness(a, b):
        a, b = fans[a], fans[b]
        spread = (len(a) * (n - len(a)) * len(b) * (n - len(b))) ** 0.5
        return round((len(a & b) * n - len(a) * len(b)) / spread, 6) if spread else 0

    best = {a: sorted([(-likeness(a, b), b) for b in titles if b != a and likeness(a, b) > 0])[:5] for a in titles}
    chosen = {a: {b for _, b in near} for a, near in best.items()}
    names = {t: t for t in titles}
    for _ in range(rounds):
        votes = {a: Counter(names[b] for b in [a, *(b for b in chosen[a] if a in chosen[b])]) for a in titles}
        names = {a: min(found, key=lambda name: (-found[name], name)) for a, found in votes.items()}
    sizes = Counter(names.values())
    rows = patterns.title_communities(spark, root, rounds=rounds).collect()
    assert {tuple(r) for r in rows} == {(t, name, sizes[name]) for t, name in names.items()} and max(sizes.values()) > 1
