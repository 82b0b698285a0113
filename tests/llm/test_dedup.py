"""Exact and near duplicates against brute force, and connected components."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from runlake.llm.components import connected_components
from runlake.llm.exact_dedup import exact_duplicates
from runlake.llm.simhash import fingerprint_links, near_duplicates, text_fingerprint


def test_exact_groups_equal_brute_force(spark, odd_docs, no_docs):
    same_start = "s" * 300
    more = spark.createDataFrame([(100, same_start + "a"), (101, same_start + "b"), (102, same_start + "a")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    plain = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()}
    groups: dict[str, list[int]] = {}
    for i, text in sorted(plain.items()):
        groups.setdefault(text, []).append(i)
    found = {r.doc_id: r for r in exact_duplicates(docs, digest_all=True).collect()}
    assert found.keys() == plain.keys()
    for i, text in plain.items():
        own = groups[text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (own[0], len(own), own[0] == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    lazy = exact_duplicates(docs).collect()
    assert {r.doc_id: r.keep_id for r in lazy} == {i: r.keep_id for i, r in found.items()}
    assert any(r.text_sha256 is None for r in lazy), "lone documents need no full hash"
    assert exact_duplicates(no_docs).collect() == []


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c")], "doc_id bigint, text string").repartition(3)
    kept = [(r.doc_id, r.group_size) for r in exact_duplicates(docs).filter("kept").collect()]
    assert sorted(kept) == [(1, 3), (2, 1), (3, 2)]


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(1)
    base = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(900)]
    edited = []
    for i in range(40):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "new"
        edited.append((200 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id bigint, text string"))
    marks = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (marks[i], group[i]) for i in marks}
    assert near_duplicates(no_docs).collect() == []
    assert text_fingerprint(None) == 0


def test_links_join_all_close_fingerprints_across_blocks(spark):
    rng = np.random.default_rng(3)
    values = {int(rng.integers(0, 2**62)) for _ in range(300)}
    for value in list(values)[:100]:  # neighbours at distance 1 to 4, and a crowd around one value
        bits = rng.choice(64, int(rng.integers(1, 5)), replace=False)
        values.add(value ^ sum(1 << int(b) for b in bits))
    hub = next(iter(values))
    values |= {hub ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20) if a != b}
    marks = np.array(sorted(values), dtype=np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in marks.view(np.int64)], "fingerprint bigint")
    group = {r.node: r.component for r in connected_components(fingerprint_links(rows, 3, block_rows=64)).collect()}
    close = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    reach = close
    for _ in range(9):
        reach = reach @ reach
    ids = marks.view(np.int64).tolist()
    for i, row in enumerate(reach):
        assert group.get(ids[i], ids[i]) == min(ids[j] for j in np.flatnonzero(row))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 600)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 600)}
