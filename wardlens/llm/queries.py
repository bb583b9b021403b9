"""Packaged corpus jobs: each takes a session and a folder and covers its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.byte_bpe import encode_and_decode
from wardlens.llm.exact_duplicates import exact_duplicates
from wardlens.llm.fill_in_middle import fill_in_middle_digests
from wardlens.llm.line_cleaning import clean_lines
from wardlens.llm.mixing import mix_chances
from wardlens.llm.near_duplicates import near_duplicates
from wardlens.llm.quality import score_quality
from wardlens.llm.repeated_spans import remove_repeated_spans
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.llm.vector_search import nearest_neighbours
from wardlens.llm.vocabulary import vocabulary_path
from wardlens.llm.widespread_lines import remove_widespread_lines

#: Tokens that fit into one training sequence.
CONTEXT = 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage of 20 words, and a digest of the rest."""
    cut = remove_repeated_spans(documents(spark, folder), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size in bytes and tokens and whether it exceeds one training sequence."""
    counted = count_tokens(documents(spark, folder), vocabulary_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near duplicates (85 % of 5-word shingles) and whether it stays."""
    return near_duplicates(documents(spark, folder), percent=85)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    return encode_and_decode(documents(spark, folder), vocabulary_path("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of texts that are equal without white space, and the row that stays."""
    return exact_duplicates(documents(spark, folder))


def _learnable(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Labels outside the held-out third of documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring classifiers, so its labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the quality of its lines as one score."""
    return _judged(score_quality(documents(spark, folder), _learnable(spark, folder, "quality")), 0.5)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, nearest=5)


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic."""
    docs = documents(spark, folder)
    return _judged(score_toxicity(docs, fit_toxicity(docs, _learnable(spark, folder, "toxic"))), 0.7)


def mixture_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its topic, tokens and chance in a mixture that lifts small sources, languages and topics."""
    return mix_chances(documents(spark, folder))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_widespread_lines(documents(spark, folder))


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its counts of words, symbols and repetitions, and whether it survives line cleaning."""
    return clean_lines(documents(spark, folder)).drop("text")


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its fill-in-middle form and of the text restored from it."""
    return fill_in_middle_digests(documents(spark, folder))
