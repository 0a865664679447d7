"""Repeated passages against comparing every window with every earlier document."""

import random

import pytest

from tripmart.llm.repeated_passages import anchors, remove_repeats


def plain(docs, window):
    """Kept words of each document, judged on the input."""
    seen, result = {}, {}
    for i, text in docs:
        own = (text or "").encode().split()
        for k in range(len(own) - window + 1):
            run = tuple(own[k : k + window])
            seen[run] = min(seen.get(run, i), i)
    for i, text in docs:
        own = (text or "").encode().split()
        gone = {
            j
            for k in range(len(own) - window + 1)
            if seen[tuple(own[k : k + window])] < i
            for j in range(k, k + window)
        }
        result[i] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode())
    return result


@pytest.mark.parametrize("window", [13, 4])
def test_same_words_go_as_with_every_comparison(spark, window):
    draw = random.Random(window)
    passages = [" ".join(draw.choices("abcdefgh", k=draw.randint(5, 40))) for _ in range(12)]
    docs = [(k, "\n ".join(draw.choices(passages, k=draw.randint(1, 5)))) for k in draw.sample(range(1000), 60)]
    docs += [(2000, None), (2001, ""), (2002, passages[0] * 200), (2003, "É" + passages[1])]
    longest = max(passages, key=len).split()
    docs += [(3000 + n, " ".join(longest[:n])) for n in range(3, 15)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, anchors string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(frame, window).collect()}
    assert found == plain(docs, window)


def test_missing_ids_and_no_rows(spark):
    text = " ".join("abcdefghijklmnopq")
    rows = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in remove_repeats(rows).collect()}
    assert found == {None: 0, 1: 0, 2: 17}
    assert remove_repeats(rows.limit(0)).count() == 0


def test_a_document_has_far_fewer_anchors_than_words(spark):
    docs = [(k, " ".join(f"w{k}x{n}" for n in range(2000))) for k in range(5)]
    assert anchors(spark.createDataFrame(docs, "doc_id long, text string"), 13).count() < 5 * 2000 / 3
