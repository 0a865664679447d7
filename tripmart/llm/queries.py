"""Corpus jobs with production settings, each from an input folder to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import collocations, exact_dedup, language_id, nearest, packing, repeated_passages, simhash, suffix_dedup, token_counts, toxicity, whitening
from tripmart.llm.documents import id_and_text, read_documents
from tripmart.llm.subwords import default_tokenizer, read_definition
from tripmart.llm.vectors import fixed_point, is_finite
from tripmart.session import workspace


def held_out(parts: int, part: int) -> Column:
    """Marks the documents kept from training: one in ``parts``, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token limit."""
    counts = token_counts.token_counts(read_documents(spark, folder), read_definition(default_tokenizer()))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences of 1024 tokens."""
    docs = read_documents(spark, folder)
    return packing.packed_documents(docs, read_definition(default_tokenizer()), capacity=1024, end_id=2)


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents of equal text and keeps the one with the largest id."""
    index = exact_dedup.DigestIndex(spark, workspace(spark, "digest-index"))
    found = exact_dedup.deduplicate(index, read_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups that fingerprints within three bits form."""
    found = simhash.near_duplicates(read_documents(spark, folder), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled two thirds that are not held out."""
    docs = id_and_text(read_documents(spark, folder))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out(3, 1))))
    return scores.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the three quarters that are not held out."""
    docs = read_documents(spark, folder)
    labels = docs.select("doc_id", F.col("lang").alias("label")).where(~held_out(4, 2))
    found = language_id.predict(docs, language_id.train(id_and_text(docs), labels))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes passages of 13 or more words that a document with a smaller id already holds."""
    found = repeated_passages.remove_repeats(read_documents(spark, folder), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Removes every string of 400 or more bytes that occurs more than once in the corpus."""
    found = suffix_dedup.remove_repeats(read_documents(spark, folder), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def read_vectors(spark: SparkSession, folder: str, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id, vector`` of the stored embeddings in fixed point; vectors with gaps are left out."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_finite(F.col("embedding")))
    return stored.select("vec_id", fixed_point(F.col("embedding"), scale, shift).alias("vector"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the 16 strongest directions, each with variance 1."""
    found = whitening.whiten(read_vectors(spark, folder, 64, 1_000_000), most=16, id_col="vec_id", vector_col="vector")
    # From some ten million vectors on, a deviation may need more than 64 bits; it is null then.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = read_vectors(spark, folder, 256)
    return nearest.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read_documents(spark, folder), "text", "lang", least=30, covered=80, most=2000)
