"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, about: int) -> DataFrame:
    """The texts and labels of about ``about`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``; rows without either are left out.
    The chosen labels are few by construction, so they are broadcast and the
    texts stay where they are.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label is not null")
    share = about / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select("text", "label")
