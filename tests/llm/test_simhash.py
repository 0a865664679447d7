"""SimHash near-duplicates against comparing every pair."""

import random

import numpy as np
import xxhash

from tripmart.llm import simhash
from tripmart.llm.components import components


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def classes(nodes, near):
    """Smallest member of each node's class, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def near_prints(seed, n):
    """Fingerprints in clusters a few bits wide."""
    draw = random.Random(seed)
    centres = [draw.getrandbits(64) for _ in range(4)]
    found = set()
    while len(found) < n:
        value = draw.choice(centres)
        for _ in range(draw.randint(0, 6)):
            value ^= 1 << draw.randrange(64)
        found.add(value)
    return sorted(found)


def check_links(spark, prints):
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = components(simhash.links_at_anchors(simhash.anchors(frame, 3), 3)).collect()
    got = {r.node: r.component for r in found}
    expected = classes(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {p: got.get(p, p) for p in signed} == expected


def test_links_equal_those_of_all_pairs(spark):
    check_links(spark, near_prints(1, 150))


def test_crowded_anchors_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TOGETHER", 5)
    check_links(spark, near_prints(2, 120))


def test_documents_without_words_and_repeated_rows(spark):
    text = "One two three four five six"
    rows = [(5, text), (3, text.upper()), (9, None), (8, " \n"), (7, "one two"), (7, "one two"), (None, "alone here now")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7, None: None}
    prints = {r.doc_id: r.fingerprint % 2**64 for r in found}
    assert prints[5] == plain_fingerprint(text) and prints[7] == plain_fingerprint("one two") and prints[9] == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in components(links).collect()} == {0}
