"""Merkle proofs equal those of trees that plain Python builds."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, received_text string, leaf string, tree int, path string"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    return joined(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """The root over ``nodes`` and for each the digests before and after it on every level."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            run = nodes[start : start + 3]
            for k in range(len(run)):
                for leaf in members[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        members = [sum(members[start : start + 3], []) for start in runs]
        nodes = [joined(*nodes[start : start + 3]) for start in runs]
    return nodes[0], paths


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(*row[:5]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda r: r[:3])]) for s in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (_, _, leaf, row), path in zip(sorted(sources[name], key=lambda r: r[:3]), paths):
            node = plain_leaf(*row[:4], row[5])
            for before, after in path + top:
                node = joined(before, node, after)
            out.append((row[0], leaf, subroot, root, path + top, node, node == root))
    return sorted(out, key=str)


def rows_of(sizes):
    rows = [(k * 7 % 101, s, "en", k, f"text {k}\n", f"text {k}\n" if k % 3 else f"text {k}") for s, n in sizes.items() for k in range(n)]
    return [(*row, "x", 1, "y") for row in rows]


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 3}, {"a": 10, "b": 1}, {None: 4, "": 2, "a": 28, "é": 27, "z": 9}, {f"s{k}": 1 + k % 2 for k in range(12)}], ids=lambda s: "-".join(map(str, s.values()))
)
def test_proofs_match_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    got = manifest.manifest(spark.createDataFrame(rows, DOCS).repartition(3), "received_text").collect()
    assert sorted(((*r[:4], [tuple(s) for s in r.path], *r[5:]) for r in got), key=str) == plain_manifest(rows)


def test_odd_rows(spark):
    """Nulls in every column, an empty text, repeated rows and a repeated id."""
    end = ("x", 1, "y")
    rows = [(1, "a", "en", 3, "abc", "abc", *end)] * 2 + [(1, "a", None, None, "", "", *end), (None, None, None, None, None, None, *end), (2, "a", "en", 10**5, "é\n" * 10**5, "é" * 10**5, *end)]
    docs = spark.createDataFrame(rows, DOCS)
    got = manifest.manifest(docs, "received_text").collect()
    assert [r.verified for r in sorted(got, key=lambda r: r.doc_id or 0)] == [True, True, True, True, False]
    assert sorted(((*r[:4], [tuple(s) for s in r.path], *r[5:]) for r in got), key=str) == plain_manifest(rows)
    assert manifest.manifest(docs.where(F.lit(False))).count() == 0
