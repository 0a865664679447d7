"""Token counts and packing against the tokenizers library."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripmart.llm import packing, subwords, token_counts

PATH = subwords.default_tokenizer()
LIBRARY = Tokenizer.from_file(PATH)
DEFINITION = subwords.read_definition(PATH)

# Made-up texts with odd white space, special strings and characters of several scripts.
ODD = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a \n b\n\n c",
    "\t x  y",
    "<|endoftext|> is a <|endoftext|>special string",
    "it's we'll I'D 12345 !!! ... 日本語 \U0001f600",
    "word " * 3000,
    "x" * 5000,
    "word",
]


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab'sl1.!é \n\t  \x1c\x85") | st.characters(codec="utf-8"), max_size=30))
def test_parts_encode_like_whole_texts(text):
    encoded = subwords.TextEncoder(DEFINITION).encode(text)
    assert np.frombuffer(encoded, "<u4").tolist() == ids(text)
    pieces = subwords.part_encoder(DEFINITION)
    assert sum(len(pieces(unit)) for unit in token_counts.pre_tokens(text)) == len(ids(text))


def test_counts_match_the_library(spark):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(frame(spark, ODD), DEFINITION).collect()}
    assert found == {i: (len((t or "").encode()), len(ids(t))) for i, t in enumerate(ODD)}


def test_rare_units_count_the_same_as_frequent_ones(spark, monkeypatch):
    from tripmart.llm import lexicon

    expected = {i: len(ids(t)) for i, t in enumerate(ODD)}
    for bound in (1, 20):  # none, then only the commonest units are summed in place
        monkeypatch.setattr(lexicon, "FREQUENT", bound)
        found = token_counts.token_counts(frame(spark, ODD), DEFINITION).collect()
        assert {r.doc_id: r.n_tokens for r in found} == expected


def test_rows_of_one_id_add_up_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, DEFINITION).collect()}
    assert found == {1: 4, None: 1}
    assert token_counts.token_counts(frame(spark, []), DEFINITION).count() == 0


def test_packed_pieces_restore_every_text(spark):
    rows = packing.packed_documents(frame(spark, [*ODD, "word", None]), DEFINITION, capacity=64, end_id=2).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate([*ODD, "word", None]):
        whole = [*ids(text), 2]
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 64 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r.start == at
            assert r.ids_crc32 == zlib.crc32(np.array(whole[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(whole)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def fewest(sizes, capacity):
    """Fewest sequences, from the best filling order of every subset of the pieces."""
    best = [(0, capacity)] + [(len(sizes) + 1, 0)] * ((1 << len(sizes)) - 1)  # sequences, length of the last one
    for chosen in range(1, len(best)):
        for k, size in enumerate(sizes):
            if chosen >> k & 1:
                used, last = best[chosen ^ 1 << k]
                best[chosen] = min(best[chosen], (used, last + size) if last + size <= capacity else (used + 1, size))
    return best[-1][0]


def sequences(sizes, capacity):
    plan = packing.complete_bins(Counter(sizes), capacity)
    placed = Counter()
    for filling, times in plan:
        assert sum(size * n for size, n in filling) <= capacity
        placed.update({size: n * times for size, n in filling})
    assert placed == Counter(sizes)
    return sum(times for _, times in plan)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(3, 20), min_size=1, max_size=13))
def test_search_needs_as_few_sequences_as_trying_everything(sizes):
    assert sequences(sizes, 30) == fewest(sizes, 30)


def test_search_finds_optima_that_need_a_filling_only_once():
    pieces = [37] * 4 + [46, 17] + [26] * 4 + [59] * 3 + [31] * 3
    assert fewest(pieces, 100) == sequences(pieces, 100) == 6
    pieces = [5] * 4 + [9] * 4 + [11] + [16] * 2 + [19] * 4
    assert fewest(pieces, 30) == sequences(pieces, 30) == 6


def test_search_copes_with_very_many_short_pieces():
    assert sequences([1] * 50_000 + [600] * 7 + [500, 450, 80, 80], 1024) == 55


def test_pack_ranks_a_crowded_length_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    sizes = spark.createDataFrame([(5,)] * 100 + [(3,)] * 7 + [(None,), (0,), (11,)], "length int")
    rows = packing.pack(sizes, "length", 10).collect()
    placed = [(r.sequence_id, r.offset) for r in rows if r.sequence_id is not None]
    assert len(set(placed)) == len(placed) == 107
    assert sorted(str(r.length) for r in rows if r.sequence_id is None) == ["0", "11", "None"]
    assert len({s for s, _ in placed}) == 53
