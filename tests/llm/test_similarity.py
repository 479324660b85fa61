"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.llm import components, similarity


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}


def brute(docs, size=5):
    sets = [shingles(t, size) for _, t in docs]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        shared = defaultdict(int)
        for x in s:
            for j in holders[x]:
                if j < i:
                    shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(root(i), d)) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=repr)


def result(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    return sorted((tuple(r) for r in similarity.similar_groups(frame).collect()), key=repr)


def test_document_table(spark, dataset):
    root, _ = dataset
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    got = sorted((tuple(r) for r in similarity.document_groups(spark, root).collect()), key=repr)
    assert got == brute([(d["doc_id"], d["text"]) for d in docs])


def edited_copies(seed):
    """Invented texts: copies with some words replaced, and a passage many texts share."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(500)}"
    passage = " ".join(word() for _ in range(60))
    docs = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + 1)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((rng.randrange(10_000), " ".join(copy) + (" " + passage if group % 3 == 0 else "")))
    docs += [(1, None), (2, ""), (2, ""), (3, "one"), (4, "ONE"), (None, "one"), (5, "one two three four"), (6, " \n"), (None, "alone here")]
    return docs


def test_edited_copies_near_the_limit(spark):
    docs = edited_copies(5)
    assert result(spark, docs) == brute(docs)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_one_text_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(40)]
    copy, other = " ".join(base), " ".join(base[:-1] + ["x"])
    docs = [(7, copy), (7, other), (7, copy), (None, copy), (None, "alone here"), (None, "Alone  here"), (8, ""), (9, None), (9, None), (3, "on its own")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("doc_id", "text", "doc_id as key", "1 as n")
    kept = [(r.doc_id, r.text) for r in similarity.one_per_group(frame).collect()]
    assert len([t for i, t in kept if i == 7 and t in (copy, other)]) == 1
    assert len([t for i, t in kept if i is None]) == 1
    assert sorted((i, t or "") for i, t in kept if i not in (7, None)) == [(3, "on its own"), (8, ""), (9, "")]


def test_large_and_small_cells_find_the_same_pairs():
    rng = np.random.default_rng(4)
    size, label = 150, np.arange(150) % 40
    points = rng.integers(3, 6, (size, similarity.GROUPS))
    sizes = points.sum(1)
    cells = (rng.permutation(size).astype(np.int64), label, sizes, sizes - rng.integers(0, 30, size), points)
    starts = np.array([0, 2, 4, 5, 8, 24, 100, 150])
    wanted = set()
    for a, b in zip(starts[:-1], starts[1:]):
        for i in range(a, b):
            for j in range(i + 1, b):
                least = similarity.enough(sizes[i], sizes[j])
                if label[i] != label[j] and min(cells[3][i], cells[3][j]) >= least <= np.minimum(points[i], points[j]).sum():
                    wanted.add((min(cells[0][i], cells[0][j]), max(cells[0][i], cells[0][j])))
    got = similarity._cell_pairs(starts, cells)
    assert len(got) == len(wanted) > 50 and {tuple(p[:2]) for p in got.tolist()} == wanted


def test_tree_never_misses_a_partner():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 6, (400, similarity.GROUPS))
    points[200:] = np.maximum(points[:200] + rng.integers(-1, 2, (200, similarity.GROUPS)) * (rng.random((200, similarity.GROUPS)) < 0.2), 0)
    sizes = points.sum(1)
    tree = similarity.CountTree(points, sizes)
    for i in range(400):
        wanted = np.nonzero(np.minimum(points, points[i]).sum(1) >= similarity.enough(sizes[i], sizes))[0]
        assert sorted(tree.partners(points[i], int(sizes[i]))) == wanted.tolist()


def described(docs):
    batch = pa.RecordBatch.from_pydict({"key": list(range(len(docs))), "text": docs})
    found = pa.Table.from_batches(list(similarity._describe(iter([batch]))))
    return np.array(found["point"].to_pylist()), found["size"].to_numpy()


def test_counts_tell_much_alike_texts_from_similar_ones():
    # Invented texts: copies of one text with six words replaced in each, so that two of them share two thirds of their shingles.
    rng = random.Random(6)
    docs = []
    for i in range(40):
        copy = [f"w{j}" for j in range(300)]
        for place in rng.sample(range(5, 295, 6), 6):
            copy[place] = f"x{i}"
        docs.append(" ".join(copy))
    points, sizes = described(docs)
    tree = similarity.CountTree(points, sizes)
    assert sum(len(tree.partners(points[i], int(sizes[i]))) - 1 for i in range(40)) < 40


def test_counts_of_very_long_texts_never_rule_out_a_link():
    # Invented texts: more shingles in a group than its count can hold.
    words = [f"w{j}" for j in range(60_000)]
    points, sizes = described([" ".join(words), " ".join(words[:-6000] + [f"x{j}" for j in range(6000)])])
    assert 1 in similarity.CountTree(points, sizes).partners(points[0], int(sizes[0]))


def test_texts_that_share_many_cells_are_paired_once():
    cells, nodes = np.repeat([11, 12, 13, 14], 2), [1, 2] * 4
    columns = {
        "cell": pa.array(cells), "node": pa.array(nodes), "label": pa.array(nodes), "size": pa.array([20] * 8), "left": pa.array([20] * 8),
        "point": pa.array([[1] * 20 + [0] * (similarity.GROUPS - 20)] * 8, pa.list_(pa.int8())),
        "first": pa.array([([7] if n == 1 else []) + [13, 11, 14, 12] + [0] * (similarity.FIRST - 4 - (n == 1)) for n in nodes], pa.list_(pa.int64())),
    }
    found = pa.Table.from_batches(list(similarity._search(iter([pa.RecordBatch.from_pydict(columns)]))))
    assert found.select(["a", "b"]).to_pylist() == [{"a": 1, "b": 2}]


def test_a_large_cell_gives_fewer_pairs_than_it_has_texts():
    # Invented texts in one cell: two families of near copies, and between them texts much like both but similar to neither.
    rng = random.Random(8)
    docs = []
    for i in range(90):
        family = [f"w{j}" for j in range(160)]
        family[30 * (i % 3): 30 * (i % 3) + 60 : 5] = [f"{'abc'[i % 3]}{j}" for j in range(12)]
        family[150 + rng.randrange(10)] = f"x{i}"
        docs.append((i, " ".join(family)))
    points, sizes = described([t for _, t in docs])
    n = len(docs)
    sets = pa.Table.from_batches(list(similarity._sets(iter([pa.RecordBatch.from_pydict({"node": list(range(n)), "text": [t for _, t in docs]})]))))
    cell = pa.Table.from_pydict({
        "cell": [5] * n, "node": list(range(n)), "label": list(range(n)), "size": sizes, "left": sizes, "set": sets["set"],
        "point": pa.array(points.astype(np.int8).tolist(), pa.list_(pa.int8())), "first": pa.array([[5] + [0] * (similarity.FIRST - 1)] * n),
    })
    possible = similarity._cell_pairs(np.array([0, n]), (np.arange(n), np.arange(n), sizes, sizes, points))
    assert len(possible) > 10 * n
    found = [pa.Table.from_batches(list(step(iter(cell.to_batches(max_chunksize=25))))) for step in (similarity._search, similarity._link)]
    assert all(len(f) < n for f in found)
    assert {*found[0]["a"].to_pylist(), *found[0]["b"].to_pylist()} == set(possible[:, :2].ravel().tolist())
    group = list(range(n))
    for a, b in zip(found[1]["a"].to_pylist(), found[1]["b"].to_pylist()):
        group = [group[a] if g == group[b] else g for g in group]
    assert [(i, group.index(g)) for i, g in enumerate(group)] == [(i, least) for i, _, least in sorted(brute(docs))]


def test_components_take_few_jobs_and_go_on_from_earlier_ones(spark):
    chains = spark.createDataFrame([(i, i + 1) for i in range(60) if i % 20], "a bigint, b bigint")
    spark.sparkContext.setJobGroup("components", "components")
    groups = components.components(chains)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 30
    joined = components.joined_components(groups, spark.createDataFrame([(20, 45), (100, 101)], "a bigint, b bigint"))
    got = {r.node: r.component for r in joined.collect()}
    assert got == {**{i: 1 for i in range(1, 21)}, **{i: 21 for i in range(21, 41)}, **{i: 1 for i in range(41, 61)}, 100: 100, 101: 100}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
