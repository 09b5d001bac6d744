"""N-gram join: components equal those of a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import ngram_join
from tidemark.llm.components import connected_components
from tidemark.llm.ngram_join import link_region, ngram_components, split_regions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(sets, linked):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and linked(len(sets[i] & sets[j]), len(sets[i] | sets[j])):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(sets))]


def near_copies(draw, groups, copies, words, edits):
    for _ in range(groups):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(3, words))]
        for _ in range(draw.randrange(1, copies)):
            text = list(base)
            for _ in range(draw.randrange(edits)):
                text[draw.randrange(len(text))] = f"e{draw.randrange(9)}"
            yield " ".join(text)


@pytest.mark.parametrize("seed", range(6))
def test_regions_find_the_links_of_all_pairs(seed):
    draw = random.Random(seed)
    sets = [set(draw.sample(range(30 + 40 * seed), draw.randrange(5, 30))) for _ in range(60)]
    sets += [x | {1000 + i} for i, x in enumerate(sets[:30])] + [x - {min(x)} for x in sets[:20]]
    got = link_region([np.array(sorted(x), dtype=np.uint64) for x in sets], 80)
    assert got.tolist() == all_pairs(sets, lambda shared, union: 100 * shared >= 80 * union)


def test_a_common_passage_does_not_make_all_sets_be_compared(monkeypatch):
    passage = np.arange(10, dtype=np.uint64)
    sets = [np.concatenate([passage, np.arange(100 * i, 100 * i + 30, dtype=np.uint64)]) for i in range(1, 400)]
    sets += [x[:-1] for x in sets[:20]]
    compared = []
    count = ngram_join.shared_with
    monkeypatch.setattr(ngram_join, "shared_with", lambda pivot, flat, sizes: compared.append(len(sizes)) or count(pivot, flat, sizes))
    assert link_region(sets, 80).tolist() == [*range(399), *range(20)]
    assert sum(compared) < 100


@pytest.mark.parametrize("few", [2, 20])
def test_sets_that_meet_keep_their_links_in_smaller_regions(monkeypatch, few):
    draw = random.Random(few)
    sets = [set(draw.sample(range(40), draw.randrange(5, 30))) for _ in range(80)]
    sets += [x - {min(x)} for x in sets[:40]]
    regions = ngram_join.first_regions
    monkeypatch.setattr(ngram_join, "first_regions", lambda sets, percent: regions(sets, percent, few))
    got = link_region([np.array(sorted(x), dtype=np.uint64) for x in sets], 80)
    assert got.tolist() == all_pairs(sets, lambda shared, union: 100 * shared >= 80 * union)


def test_a_common_passage_does_not_fill_a_large_region(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} " + " ".join(f"w{i % 100}x{k}" for k in range(40)) + f" e{i}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(ngram_join, "split_regions", None)  # no region is still too large
    got = {x.doc_id: x.component_id for x in ngram_components(docs, most_shingles=1000).collect()}
    assert got == {i: i % 100 for i in range(120)}


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{t} {passage}" if draw.random() < 0.3 else t for t in near_copies(draw, 40, 12, 80, 4)]
    texts += [None, "", " \n", "one two", "One\ttwo", "two one", texts[0], texts[0], "a a a a a a a", "a a a a a"]
    rows = [(i * 7 % 1009, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "one two", None)], "doc_id bigint, text string, node string")
    got = ngram_components(docs.repartition(5)).collect()
    assert len(got) == len(rows) + 2
    ids = [i for i, _, _ in rows]
    roots = all_pairs([shingles(text) for text in texts], lambda shared, union: 100 * shared >= 80 * union)
    smallest = {root: min(i for i, r in zip(ids, roots, strict=True) if r == root) for root in roots}
    wanted = {i: (len(shingles(text)), smallest[root]) for (i, text, _), root in zip(rows, roots, strict=True)}
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got if x.doc_id is not None} == wanted
    assert [x.component_id for x in got if x.doc_id is None] == [None]
    assert ngram_components(docs.limit(0)).count() == 0


def test_large_regions_are_cut_and_keep_all_links(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        text = list(base)
        for _ in range(draw.randrange(7)):
            text[draw.randrange(60)] = f"e{draw.randrange(99)}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {x.doc_id: x.component_id for x in ngram_components(docs, most_shingles=1500).collect()}
    assert got == dict(enumerate(all_pairs([shingles(x) for x in texts], lambda shared, union: 100 * shared >= 80 * union)))

    members = docs.selectExpr("0L AS component", "doc_id AS node", "text", "6L AS slices")
    sizes = [x["count"] for x in split_regions(members, 80)[1].groupBy("component", "one", "other").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 75


def test_long_paths_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (5, 5)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {x.node: x.component for x in got} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
    assert len(got) == 44
