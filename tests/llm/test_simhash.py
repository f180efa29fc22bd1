import random

import numpy as np
import xxhash

from tests.llm.conftest import prose
from viewlens.llm import simhash
from viewlens.llm.components import components


def plain_fingerprint(text):
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64(b" ".join(own[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(own) - 2) if own else 0)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(documents, odd_texts):
    base = prose(5, 400)
    texts = odd_texts + [base, base + " more", base.replace(" ", "  ").upper(), "É " + base] + [prose(n, 30) for n in range(30)]
    rows = simhash.near_groups(documents(texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint & (1 << 64) - 1 for r in rows] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(prints) if (mine ^ other).bit_count() <= 2) for mine in prints]
    assert [r.component_id for r in rows] == group


def test_tree_search_finds_every_close_pair():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 1500).astype(np.uint64)
    values = np.unique(np.concatenate([seeds, seeds[:400] ^ np.uint64(5), seeds[:400] ^ np.uint64(1 << 40)]))
    points, radii = simhash.plant(rng.permutation(values)[:300], 3)
    own, leaf, home = simhash.leaves(values, points, radii, 2)
    assert home.sum() == len(values)
    found = set()
    for at in np.unique(leaf):
        for a, b in simhash.close_pairs(own[leaf == at], home[leaf == at], 2, brute=64):
            found |= {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    a, b = np.nonzero(np.triu(simhash.distance(values[:, None], values[None, :]) <= 2, 1))
    assert found == {frozenset(p) for p in zip(values[a].tolist(), values[b].tolist())}


def test_null_ids_and_empty_tables(documents):
    rows = simhash.near_groups(documents(["same text here"] * 3 + ["other"], [None, 4, 2, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("2", "2"), ("4", "2"), ("None", "2"), ("None", "None")]
    assert simhash.near_groups(documents([])).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    order = list(range(200))
    random.Random(4).shuffle(order)
    edges = list(zip(order, order[1:])) + [(500, n) for n in range(501, 560)] + [(900, 901), (901, 902), (902, 900), (7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{n: 0 for n in range(1, 200)}, **{n: 500 for n in range(501, 560)}, 901: 900, 902: 900}
