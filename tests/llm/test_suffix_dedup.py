"""Repeated byte strings against comparing every string with every other."""

import random
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripmart.llm.suffix_dedup import remove_repeats, suffix_array


@given(st.binary(max_size=60) | st.text("ab", max_size=80).map(str.encode))
def test_suffix_array(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def plain(docs, length):
    count = Counter()
    data = {i: (t or "").encode() for i, t in docs}
    for d in data.values():
        count.update(d[k : k + length] for k in range(len(d) - length + 1))
    result = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return result


@pytest.mark.parametrize("length", [400, 20])
def test_same_bytes_go_as_with_every_comparison(spark, length):
    draw = random.Random(length)
    passages = ["".join(draw.choices("abcdé fgh", k=draw.randint(length // 2, 3 * length))) for _ in range(10)]
    docs = [(k, "-".join(draw.choices(passages, k=draw.randint(1, 3))) + str(k)) for k in range(25)]
    docs += [(100, None), (101, ""), (102, "x" * (length + 5)), (103, passages[0]), (104, passages[0])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, anchor int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(frame, length).collect()}
    assert found == plain(docs, length)
    assert remove_repeats(frame.limit(0), length).count() == 0


def test_memory_grows_with_the_text_and_not_its_square():
    text = b"a" * 20_000 + b"b"
    tracemalloc.start()
    order = suffix_array(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert order == [*range(20_001)] and peak < 10_000_000
