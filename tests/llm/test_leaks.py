"""Benchmark leaks against comparing every window of every document."""

import random
from collections import Counter

import numpy as np

from ledgerframe.llm.benchmark_leaks import Items
from ledgerframe.llm.simhash import SAMPLE_SIZE, SHARD_SIZE, VantageTree


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_leaks_match_all_windows():
    random.seed(6)
    items = [[f"w{random.randrange(400)}" for _ in range(random.randint(20, 60))] for _ in range(25)]
    finder = Items([" ".join(i).encode() for i in items])
    expected, found = set(), set()
    for number in range(150):
        words = [f"w{random.randrange(400)}" for _ in range(40)]
        copied = list(items[number % 25])
        for _ in range(random.randrange(4)):
            copied[random.randrange(len(copied))] = "changed"
        words[13:13] = copied
        for at, item in enumerate(items):
            wanted = shingles(item)
            windows = (shingles(words[i : i + len(item)]) for i in range(len(words) - len(item) + 1))
            if any((w & wanted).total() >= 0.8 * (w | wanted).total() for w in windows):
                expected.add((number, at))
        found |= {(number, leak[0]) for leak in finder.leaks(" ".join(words).encode())}
    assert found == expected and 60 < len(found) < 150


def test_a_text_of_one_repeated_word():
    finder = Items([b"word " * 30, b"other words than the one that is said again and again here"])
    assert [leak[0] for leak in finder.leaks(b"word " * 80_000)] == [0]


def test_ten_million_fingerprints_are_copied_less_than_four_times():
    numbers = np.random.default_rng(0)
    tree = VantageTree.over(numbers.integers(0, 1 << 64, SAMPLE_SIZE, np.uint64), SHARD_SIZE / 10_000_000, 2)
    rows, _ = tree.place(numbers.integers(0, 1 << 64, 200_000, np.uint64))
    assert len(rows) < 4 * 200_000
