"""Near copies, source divergence and vector codes against plain computations.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from campusflow.llm import codes, divergence, minhash

WORDS = [a + b for a in "ka lo mi nu pe ri so tu".split() for b in "bar den fol gim hus jor".split()]


def prose(seed: int, words: int) -> str:
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) for _ in range(words))


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_copies() -> list[tuple]:
    """Copies that differ more and more, odd texts, and rows that repeat."""
    edits, copy = random.Random(9), prose(1, 60)
    texts = [None, "", " \n\t", "one", "One", copy, copy, copy.upper(), copy + " tail", prose(3, 30_000), "Éa éa b"]
    for base in range(5):
        words = prose(100 + base, 90).split()
        for changes in range(14):
            changed = list(words)
            for _ in range(changes // 2):
                changed[edits.randrange(90)] = edits.choice(WORDS)
            texts.append(" ".join(changed))
    return [(i, text, 1.5) for i, text in enumerate(texts)] + [(5, copy, 1.5), (None, copy, None)]


@pytest.mark.parametrize("words, percent, block", [(5, 80, 512), (4, 80, 3)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, words, percent, block):
    """Whatever the size of the blocks in which a bucket is compared."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = edited_copies()
    sets = [shingles(text, words) for _, text, _ in rows]
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    groups = defaultdict(list)
    for i, (key, _, _) in enumerate(rows):
        if key is not None:
            groups[top(i)].append(key)
    expected = []
    for i, (key, _, _) in enumerate(rows):
        first = min(groups[top(i)]) if sets[i] else key
        expected.append((key if key is not None else -1, len(sets[i]), first, key == first))
    table = spark.createDataFrame(rows, "doc_id long, text string, size double")
    found = minhash.group_near_copies(table, words, percent).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(expected)
    assert len({e[2] for e in expected}) > 12  # some edited copies are too different to link


def test_a_frequent_text_with_a_null_key_only(spark):
    table = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "x")], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.group_near_copies(table).collect()}
    assert found == {(None, 1, None, False), (2, 1, 2, True)}
    assert minhash.group_near_copies(table.limit(0)).count() == 0


def test_first_and_last_values_agree_as_often_as_sets_are_alike():
    hashes = np.random.default_rng(4).integers(0, 1 << 63, 1200, dtype=np.uint64)
    both = np.concatenate([hashes[:1000], hashes[200:]])  # 800 of 1200 in common
    values = minhash.min_max_values(both, np.array([0, 1000]), 2000)
    assert abs((values[0] == values[1]).mean() - 800 / 1200) < 0.03


def plain_audit(rows: list[tuple], threshold: int, top: int) -> list[tuple]:
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        occurrences[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, counts in documents.items():
        kept = [term for term, n in counts.items() if n >= threshold]

        def shares(counter):
            total = sum(counter[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counter[term] + 1) // total for term in kept}

        sources = {source: counter for (of, source), counter in occurrences.items() if of == lang}
        p = {source: shares(counter) for source, counter in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for source, counter in sources.items():
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != source]
            found += [(lang, source, "pair", o, -v, rank) for rank, (v, o) in enumerate(sorted(pairs), 1)]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t) for t in kept if counter[t] and p[source][t] > q[t]]
            found += [(lang, source, "term", t, -v, rank) for rank, (v, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("levels", [(4, 8), (1, 2, 12), ()])
def test_divergence_equals_a_plain_computation(spark, levels):
    """Terms that share prefixes, long terms, nulls, repeated rows, and sources without any term."""
    picked = random.Random(2)
    stems = ["", "w", "Wor", "wortlang", "ÄÖ", "語彙", "z" * 40]
    rows = [
        (picked.choice(["aa", "bb", None]), picked.choice(["s1", "s2", "s3", None]), " ".join(picked.choice(stems) + picked.choice(WORDS) for _ in range(25)))
        for _ in range(60)
    ]
    rows += [rows[0], ("aa", "none", "12 34"), ("aa", "s1", None), ("cc", "s1", "once"), ("cc", "s2", ""), ("aa", "s2", "far " * 20_000)]
    table = spark.createDataFrame([(*row, 7) for row in rows], "lang string, source string, text string, value int")
    found = divergence.audit_sources(table, 3, 20, levels)
    assert sorted(tuple(row) for row in found.collect()) == plain_audit(rows, 3, 20)
    if not levels:
        assert divergence.audit_sources(table.limit(0)).count() == 0


def test_codes_equal_full_comparisons(spark):
    """Vectors with equal distances to several entries, repeated rows, and unusable or short vectors."""
    picked = np.random.default_rng(8)
    vectors = (picked.integers(-6, 7, (400, 32)) / 512).tolist()
    rows = [(int(i), vector, int(i) % 3, "x") for i, vector in zip(picked.permutation(400), vectors)]
    rows += [rows[7], (500, [0.1] * 30, None, "x"), (501, [], 1, "x")]
    bad = [(1000, None, 1, "x"), (1001, [None] * 32, 1, "x"), (1002, [math.inf] * 32, 1, "x"), (-5, [math.nan] * 32, 1, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int, code string")
    coded, books = codes.compress_vectors(table, parts=4, entries=10)

    rows.sort(key=lambda row: (row[0], row[1]))
    values = np.array([[math.floor(256 * x) for x in vector + [0] * (32 - len(vector))] for _, vector, _, _ in rows]).reshape(-1, 4, 8)
    entries = values[:10].transpose(1, 0, 2).copy()
    for turn in range(3):
        distances = ((values[:, :, None] - entries) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part in range(4 if turn < 2 else 0):
            for entry in set(nearest[:, part]):
                members = values[nearest[:, part] == entry, part]
                entries[part, entry] = members.sum(axis=0) // len(members)
    expected = [(row[0], "".join(f"{c:02x}" for c in code), int(error), row[2]) for row, code, error in zip(rows, nearest, distances.min(axis=2).sum(axis=1))]
    found = [(r.vec_id, r.code, r.error, r.label) for r in coded.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert books.digest() == hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()
    assert codes.compress_vectors(table.limit(0))[0].collect() == []
    assert codes.compress_vectors(table.where("vec_id < 3 and vec_id >= 0"))[0].where("error > 0").count() == 0
