"""Phrase collocations mined with stripes.

Every prefix of a phrase keys a stripe: the words that follow it, each with its count.
Tasks count stripes of their texts, and stripes of one prefix are merged word by word.
A merged stripe gives the extensions of its prefix and the largest count among them. A
single word's stripe also counts all that is no use further on, so its sum is the
word's own count; that of a longer prefix stands in the stripe of the prefix before it.

A phrase can only be frequent if all of its parts are, so three readings suffice: single
words (the stripe of the empty prefix), followers of frequent words, and followers of
frequent word pairs. What is frequent reaches the tasks as a bitmap of hashes of fixed
size. A collision in it costs some work but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.documents import UPPER
from tripmart.session import workspace

# Characters that end a piece of text; no phrase crosses them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Stands for any of them. No UTF-8 text has this byte.
BREAK = b"\xff"
NORMAL = bytes.maketrans(UPPER.encode() + BREAKS + b"\t", UPPER.lower().encode() + BREAK * len(BREAKS) + b" ")

SEED = 42
# Bits of a bitmap of frequent phrases: 16 MB.
BITS = 2**27
# A stripe is dealt over so many parts if its prefix holds a word that makes up over a thousandth of all words.
PARTS = 64
HOT = 1000
# Words of one language that a task counts at once.
TOGETHER = 2_000_000
# Bytes of a text split into words at once.
SLICE = 2**20

STRIPES = "lang string, prefix string, part int, words array<string>, counts array<long>"


class Words(dict):
    """Numbers of one language's words in the order in which a task meets them; 0 is the break."""

    def __init__(self, lang: str):
        super().__init__({BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), SEED)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self) -> np.ndarray:
        """Each word's hash, equal to ``xxhash64(lang, word)`` in Spark."""
        return np.fromiter((xxhash.xxh64_intdigest(word, self.seed) for word in self), np.uint64, len(self))

    def texts(self) -> pa.Array:
        """The words as an Arrow column; the break is null."""
        return pa.array([None, *list(self)[1:]], pa.binary()).cast(pa.string())


def word_numbers(text: bytes, words: Words) -> Iterator[np.ndarray]:
    """The words of a text as numbers, a break before each piece."""
    text = BREAK + text.translate(NORMAL)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        found = text[start:end].replace(BREAK, b" \xff ").split()
        yield np.fromiter(map(words.__getitem__, found), np.int64, len(found))
        start = end


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(21) | first >> np.uint64(43)) ^ second


def stripe_batch(lang: str, prefixes: pa.Array, hot: np.ndarray, key: np.ndarray, word: np.ndarray, words: Words, hashes: np.ndarray) -> pa.RecordBatch:
    """Stripes of the occurrences ``key, word``: a position in ``prefixes`` and the number of the word that follows."""
    pairs, counts = np.unique(key << 32 | word, return_counts=True)
    key, word = pairs >> 32, pairs & 0xFFFFFFFF
    part = np.where(hot[key], (hashes[word] >> np.uint64(32)) % np.uint64(PARTS), 0).astype(np.int32)
    order = np.lexsort((part, key))
    key, word, part, counts = key[order], word[order], part[order], counts[order]
    begins = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])]) if len(key) else np.zeros(0, int)
    offsets = pa.array(np.append(begins, len(key)), pa.int32())
    columns = [
        pa.array([lang] * len(begins), pa.string()),
        prefixes.take(pa.array(key[begins])),
        pa.array(part[begins]),
        pa.ListArray.from_arrays(offsets, words.texts().take(pa.array(word))),
        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
    ]
    return pa.record_batch(columns, names=["lang", "prefix", "part", "words", "counts"])


def pair_stripes(lang: str, numbers: np.ndarray, words: Words, frequent: np.ndarray, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of frequent words."""
    hashes = words.hashes()
    known = is_set(frequent, hashes)
    known[0] = False
    first, second = numbers[:-1], numbers[1:]
    at = known[first]
    yield stripe_batch(lang, words.texts(), np.isin(hashes, hot), first[at], np.where(known[second], second, 0)[at], words, hashes)


def longer_stripes(lang: str, numbers: np.ndarray, words: Words, frequent: np.ndarray, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of frequent word pairs, and of triples that consist of such pairs."""
    hashes, texts = words.hashes(), words.texts()
    is_hot = np.isin(hashes, hot)
    numbers = np.append(numbers, [0, 0])
    first, second, third, fourth = numbers[:-3], numbers[1:-2], numbers[2:-1], numbers[3:]
    known = is_set(frequent, pair_hash(hashes[numbers[:-1]], hashes[numbers[1:]])) & (numbers[:-1] > 0) & (numbers[1:] > 0)
    at = np.flatnonzero(known[:-2])
    pairs, pair = np.unique(first[at] << 32 | second[at], return_inverse=True)
    heads, tails = pairs >> 32, pairs & 0xFFFFFFFF
    pair_texts = pc.binary_join_element_wise(texts.take(pa.array(heads)), texts.take(pa.array(tails)), " ")
    pair_hot = is_hot[heads] | is_hot[tails]
    on = known[at + 1]
    at, pair = at[on], pair[on]
    yield stripe_batch(lang, pair_texts, pair_hot, pair, third[at], words, hashes)

    triples, triple = np.unique(pair << 32 | third[at], return_inverse=True)
    heads, tails = triples >> 32, triples & 0xFFFFFFFF
    triple_texts = pc.binary_join_element_wise(pair_texts.take(pa.array(heads)), texts.take(pa.array(tails)), " ")
    on = np.append(known, False)[at + 2]
    yield stripe_batch(lang, triple_texts, pair_hot[heads] | is_hot[tails], triple[on], fourth[at][on], words, hashes)


def word_stripes(lang: str, numbers: np.ndarray, words: Words, *_) -> Iterator[pa.RecordBatch]:
    """The stripe of the empty prefix: every word with its count."""
    used = numbers[numbers > 0]
    yield stripe_batch(lang, pa.array([""]), np.array([True]), np.zeros_like(used), used, words, words.hashes())


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes % np.uint64(BITS)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7) & 1).astype(bool)


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``BITS`` bits with those set that the column ``hash`` names; built in parts by Spark."""
    place = F.col("hash").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    whole = np.zeros((BITS // 2**15, 2**12), dtype=np.uint8)
    for row in parts.collect():  # at most 4096 parts of 4 KB
        whole[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return whole.ravel()


def counted(texts: DataFrame, stripes, frequent: np.ndarray | None, hot: np.ndarray, least: int) -> DataFrame:
    """Merged stripes: ``lang, prefix, total, followers``, the last with a count of ``least`` or more each.

    A hot prefix has several rows, with different followers in each.
    """
    spark = texts.sparkSession
    held = spark.sparkContext.broadcast((frequent, hot))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Words] = {}
        waiting: dict[str, list] = {}
        size: dict[str, int] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            numbers = np.concatenate([*waiting.pop(lang), [0]])
            yield from stripes(lang, numbers, words.pop(lang), *held.value)
            size[lang] = 0

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                known = words.get(lang) or words.setdefault(lang, Words(lang))
                for numbers in word_numbers(text.as_py(), known):
                    waiting.setdefault(lang, []).append(numbers)
                    size[lang] = size.get(lang, 0) + len(numbers)
                if size[lang] >= TOGETHER:
                    yield from flush(lang)
        for lang in list(waiting):
            yield from flush(lang)

    found = texts.mapInArrow(run, STRIPES).repartition("lang", "prefix", "part")
    entries = found.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("count"))))
    merged = entries.groupBy("lang", "prefix", "part", "word").agg(F.sum("count").alias("count"))
    extends = F.col("word").isNotNull() & (F.col("count") >= least)
    path = workspace(spark, "stripes")
    merged.groupBy("lang", "prefix", "part").agg(
        F.sum("count").alias("total"), F.collect_list(F.when(extends, F.struct("word", "count"))).alias("followers")
    ).drop("part").write.parquet(path)
    return spark.read.parquet(path)


def extensions(stripes: DataFrame) -> DataFrame:
    """``lang, prefix, word, count`` of every frequent follower."""
    return stripes.select("lang", "prefix", F.inline("followers"))


def part_of(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, text_col: str, lang_col: str, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words in every language.

    A to Z are lower-cased; words are separated by spaces and tabs, and no phrase goes
    over a punctuation mark or line end. A null text is empty, a null language ``und``. A phrase of
    ``least`` or more occurrences scores by its weakest cut into two parts of ``l`` and ``r``
    occurrences: ``2,000,000 * a / (l + r)``, rounded down; ties take the earliest cut.
    Phrases that lie in a longer one with ``covered`` per cent of their occurrences or more
    are left out. Returns the ``most`` best of each language: ``lang, rank, phrase, a, l, r, n,
    score``, where ``n`` counts all words of the language. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    singles = counted(texts, word_stripes, None, np.zeros(0, np.uint64), least)
    sizes = singles.groupBy("lang").agg(F.sum("total").alias("n"))
    word_hash = F.xxhash64("lang", "word")
    words = extensions(singles).withColumn("hash", word_hash)
    all_words = sizes.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("count") * HOT > all_words).select("hash").collect()  # fewer than HOT
    hot = np.array([r["hash"] for r in common], dtype=np.int64).view(np.uint64)
    seconds = counted(texts, pair_stripes, bitmap_of(words), hot, least)
    first_hash = F.xxhash64("lang", "prefix")
    turned = F.shiftleft(first_hash, 21).bitwiseOR(F.shiftrightunsigned(first_hash, 43))
    pairs = extensions(seconds).select(turned.bitwiseXOR(word_hash).alias("hash"))
    longer = counted(texts, longer_stripes, bitmap_of(pairs), hot, least)

    stripes = seconds.unionByName(longer)
    found = extensions(stripes).select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.col("count").alias("a"))
    parts = F.split("phrase", " ")
    length = F.size(parts)
    totals = seconds.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("total").alias("count"))
    counts = totals.unionByName(found.where(length < 4).withColumnRenamed("a", "count"))

    # The longer phrase that covers most of a phrase adds one word, behind it (its own stripe) or before it.
    before = found.where(length > 2).groupBy("lang", part_of(parts, 2, length - 1).alias("phrase")).agg(F.max("a").alias("within"))
    behind = longer.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.max(F.array_max("followers.count")).alias("within"))
    within = before.unionByName(behind).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    free = found.join(within, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (F.col("within").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered)
    )

    cuts = F.transform(
        F.sequence(F.lit(1), length - 1),
        lambda k: F.struct(k.alias("k"), part_of(parts, 1, k).alias("first"), part_of(parts, k + 1, length).alias("rest")),
    )
    cut = free.select("lang", "phrase", "a", F.inline(cuts))
    for name, side in (("l", "first"), ("r", "rest")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(19,0)) * 2000000 DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ranked in parts first, so no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
