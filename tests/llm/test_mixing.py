"""Targets of the source mix equal those of sharing step by step, also if sources tie."""

import random

import pytest

from sluice.llm import mixing


def shared(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; cut what is above a source's limit and share that among the others, until none is above."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sizes)}
    target = dict.fromkeys(sizes, 0.0)
    left, going = float(sum(sizes.values())), {s for s, n in sizes.items() if n}
    while going and left > 1e-6:
        total = sum(weight[s] for s in going)
        for s in going:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in going)
        full = {s for s in going if target[s] >= most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full}
        going -= full
    return target


CASES = [[500, 200, 100], [1000] * 4, [1000, 50, 1000, 1000], [0, 0, 7], [5, 2, 1, 5, 2, 1], [40, 16, 8, 100_000]]
CASES += [[random.Random(k).choice([0, 1, 5, 10, 20, 25, 50, 100]) for _ in range(2 + k)] for k in range(12)]


@pytest.mark.parametrize("sizes", CASES, ids=str)
def test_targets_match_sharing_step_by_step(spark, sizes):
    named = {f"s{k:02}": n for k, n in enumerate(sizes)}
    got = mixing.source_targets(spark.createDataFrame(list(named.items()), "source string, source_size bigint"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(shared(named))


def test_mix_of_tied_sources_is_not_empty(spark):
    """Sizes by weight are equal, as are those of the second and third source."""
    rows = [(k, "w " * n, s) for k, (s, n) in enumerate([("a", 500), ("b", 200), ("c", 100)])]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.source: r.target for r in got} == {"a": 500, "b": 200, "c": 100} and sum(r.taken for r in got) == 800
