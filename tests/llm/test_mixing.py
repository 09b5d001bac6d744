"""Mixing: targets follow the weights up to the limit, and each source's copies come near its target."""

import pytest

from tidemark.llm.mixing import mix_sources, source_targets


def level_by_bisection(sizes, weights, total):
    """Targets from the level at which limited shares add up to the total, found by halving."""
    low, high = 0.0, total * 10.0
    for _ in range(200):
        middle = (low + high) / 2
        if sum(min(2 * s, w * middle) for s, w in zip(sizes, weights, strict=True)) < total:
            low = middle
        else:
            high = middle
    return [min(2 * s, w * high) for s, w in zip(sizes, weights, strict=True)]


@pytest.mark.parametrize("sizes", [[100], [10, 1000, 10], [5, 5, 5, 5, 5000], [7, 0, 9, 300, 20, 41], [1, 2, 3, 4, 5, 6, 7]])
def test_targets_share_the_excess_by_weight(spark, sizes):
    rows = [(f"s{i}", size) for i, size in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size bigint"), (3, 1, 2), 1.5, 2.0)
    wanted = level_by_bisection(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes))
    assert [x.target for x in got.orderBy("source").collect()] == pytest.approx(wanted)


def test_copies_come_near_the_target_and_a_rerun_agrees(spark):
    rows = [(i, "w " * (i * i % 97), "big" if i % 3 else f"s{i % 5}", "clash") for i in range(900)]
    rows += [(None, None, None, None), (7, "a b c", None, None), (7, "a b c", None, None), (8, "", "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mix = mix_sources(docs, keep=("source",)).toPandas()
    assert len(mix) == len(rows)
    assert mix["copies"].between(0, 2).all()
    assert sorted(mix.loc[mix["doc_id"] == 7, "size"]) == [2, 2, 49]
    for _, source in mix.fillna({"source": "none"}).groupby("source"):
        assert source["source_size"].iloc[0] == source["size"].sum()
        assert abs((source["copies"] * source["size"]).sum() - source["target"].iloc[0]) <= source["size"].max() * 1.1
    in_order = lambda mix: mix[["doc_id", "size", "copies"]].fillna(-1).sort_values(["doc_id", "size", "copies"]).values.tolist()
    assert in_order(mix_sources(docs.repartition(7), keep=("source",)).toPandas()) == in_order(mix)
    assert mix_sources(docs.limit(0)).count() == 0
