"""Repeated lines and near duplicates against plain Python over all documents."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerframe.llm.repeated_lines import drop_repeated_lines, repeated_line_report
from ledgerframe.llm.simhash import VantageTree, drop_near_duplicates, link_shard, near_duplicates
from tests.llm.odd_texts import ODD_TEXTS, odd_documents

SPACE = " \t\n\x0b\x0c\r"


def expected_lines(texts):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    kept = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        kept[doc_id] = (len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
    return kept


def expected_groups(texts):
    prints = {}
    for doc_id, text in texts.items():
        words = [w for w in (text or "").encode().lower().split()]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in texts}
    for a, b in combinations(sorted(texts), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (f"{prints[d]:016x}", group[d]) for d in texts}


LINES = [
    "Read our Terms here\nown text one\n  READ OUR TERMS HERE\t", "own text two\nread our terms here\r\nshort\n", "short\nshort",
    None, "", "\n", "read our terms here", "Ärger im Verzug\nx", "ärger im verzug\nÄrger im Verzug", "own text one", "own text one\n",
]


def test_lines_match_plain_python(spark, small_documents):
    texts = dict(enumerate(LINES + ODD_TEXTS))
    made = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, position int")
    assert {r[0]: tuple(r)[1:] for r in repeated_line_report(made).collect()} == expected_lines(texts)
    kept = {r.doc_id: r for r in drop_repeated_lines(made).collect()}
    assert kept[0].text == LINES[0] and kept[3].text is None and kept[6].text == "" and kept[1].position == 1
    docs = spark.read.parquet(small_documents)
    stored = {r.doc_id: r.text for r in docs.collect()}
    assert {r[0]: tuple(r)[1:] for r in repeated_line_report(docs).collect()} == expected_lines(stored)


def test_lines_of_rows_without_or_with_equal_ids(spark):
    line = "a line that repeats"
    rows = [(None, line), (5, line), (5, f"x\n{line}"), (7, line), (7, f"x\n{line}")]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, line), (5, line), (5, f"x\n{line}"), (7, ""), (7, "x")], key=str)


def test_a_text_of_very_many_lines(spark):
    lines = [f"line {i}, found once" for i in range(200_000)]
    rows = [(1, "the line that two texts hold"), (2, "\n".join([*lines, "The line that two texts hold"]))]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 2").first()
    assert kept.text.split("\n") == lines


def test_near_duplicates_match_all_pairs(spark, small_documents):
    for docs in (odd_documents(spark), spark.read.parquet(small_documents)):
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        expected = expected_groups(texts)
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == expected
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {g for _, g in expected.values()}
    assert near_duplicates(odd_documents(spark).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("reach", [0, 2, 4])
def test_partners_meet_in_a_shard_and_are_linked(reach):
    random = np.random.default_rng(reach)
    far = random.integers(0, 1 << 64, 1500, np.uint64)
    near = np.concatenate([far[:200] ^ np.uint64(1 << int(b)) for b in random.integers(0, 63, 6)])
    dense = np.uint64(77) ^ random.integers(0, 1 << 9, 300, np.uint64)
    prints = np.unique(np.concatenate([far, near, near ^ np.uint64(5), dense]))
    tree = VantageTree.over(prints[::3], 0.02, reach)
    assert tree.shards > 10
    rows, shards = tree.place(prints)
    met = defaultdict(set)
    for row, shard in zip(rows.tolist(), shards.tolist(), strict=True):
        met[row].add(shard)
    close = np.bitwise_count(prints[:, None] ^ prints) <= reach
    a, b = np.nonzero(np.triu(close, 1))
    assert all(met[x] & met[y] for x, y in zip(a.tolist(), b.tolist(), strict=True))
    root = np.arange(len(prints))
    for _ in range(len(prints)):
        new = np.where(close, root, len(prints)).min(axis=1)
        if (new == root).all():
            break
        root = new
    assert (link_shard(prints, reach) == root).all()
