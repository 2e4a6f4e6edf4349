import random
import re
from itertools import combinations

import numpy as np
import xxhash

from skyledger.llm import components, near_duplicates


def plain_simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, radius):
    """Smallest reachable id, comparing every two fingerprints."""
    root = {i: i for i in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(values)
    for i in ids:
        for j in ids:
            if i < j and (values[i] ^ values[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_groups_equal_comparing_every_pair(spark):
    pick = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \n", "One", "two WORDS", "One"]
    for _ in range(40):
        base = pick.choices(words, k=pick.choice([3, 40, 400]))
        for _ in range(pick.randint(1, 6)):
            copy = list(base)
            for _ in range(pick.randint(0, 2)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(pick.choice([" ", "  ", "\t"]).join(copy))
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS fingerprint", "2 AS node")
    ).collect()
    values = {i: plain_simhash(t) for i, t in docs}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == values
    groups = plain_groups(values, 3)
    assert len(set(groups.values())) < len({*values.values()})
    assert {r.doc_id: r.component_id for r in got} == groups


def test_large_shards_are_split_without_losing_links(spark):
    # Random walks of few bits from one value: most share their bit blocks.
    pick = random.Random(4)
    values = {0}
    while len(values) < 400:
        value = pick.choice(sorted(values)[:20])
        for _ in range(pick.randint(1, 5)):
            value ^= 1 << pick.randrange(64)
        values.add(value)
    nodes = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame(
        [(int(np.uint64(v).astype(np.int64)), i) for i, v in nodes.items()], "fingerprint bigint, node bigint"
    )
    links = near_duplicates.fingerprint_links(frame, tree_fingerprints=40)
    got = {r.vertex: r.component for r in components.connected_components(links).collect()}
    assert {i: got.get(i, i) for i in nodes} == plain_groups(nodes, 3)


def test_tree_finds_exactly_the_neighbours():
    values = np.random.default_rng(1).integers(0, 1 << 12, 300).astype(np.uint64)
    tree = near_duplicates.BKTree(values)
    found = {(p, int(q)) for p, queries in tree.neighbours(values[:50], 2) for q in queries}
    assert found == {
        (p, q) for p in range(300) for q in range(50) if (int(values[p]) ^ int(values[q])).bit_count() <= 2
    }


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3), (900, 900)]
    rows = components.connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r.vertex: r.component for r in rows} == {**{i: 0 for i in range(1, 61)}, **{i: 500 for i in range(501, 700)}}
    assert len(rows) == 60 + 199


def test_rows_without_an_id_are_linked(spark):
    text = "one and the same text of some words in a row"
    rows = [(None, text), (7, text), (7, text), (None, "quite another text that stands here alone today"), (None, None)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 7), (7, 7), (7, 7)]
    # Texts that differ in their last word only, all without an id.
    base = " ".join(str(i * i) for i in range(99))
    hashes = {word: near_duplicates.simhash(f"{base} {word}".encode(), 3) for word in map(str, range(60))}
    pair = next(p for p in combinations(hashes, 2) if 0 < (hashes[p[0]] ^ hashes[p[1]]).bit_count() <= 3)
    only = spark.createDataFrame([(None, f"{base} {word}") for word in pair], "doc_id bigint, text string")
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(only).collect()] == [None, None]
