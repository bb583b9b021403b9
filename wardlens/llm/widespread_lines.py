"""Boilerplate lines: the same line on many different sites.

The distinct sites of each line are first estimated by HyperLogLog sketches,
which merge while they are aggregated, so one very common line costs no more
than a rare one.  Only lines whose estimate lies near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.near_duplicates import near_duplicates
from wardlens.sources.storage import cut_lineage

#: 2**10 registers: a standard error of about 3 %.  Estimates within five of these are counted exactly.
SKETCH_BITS = 10
NEAR = 0.16

#: White space around a line doesn't count.
WHITE_SPACE = " \t\r\v\f"


def _line_key(line: Column) -> Column:
    """A hash for a line, null for a blank one."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _line_key)


def widespread_lines(docs: DataFrame, site: str = "source", least_sites: int = 8) -> DataFrame:
    """The hashes of lines that occur on at least ``least_sites`` distinct sites, as ``line``.

    Rows without a text or site don't count.
    """
    rows = docs.select(F.col(site).cast("string").alias("site"), F.array_distinct(_line_keys(F.col("text").cast("string"))).alias("lines"))
    seen = rows.where("site is not null").select("site", F.explode("lines").alias("line")).where("line is not null")
    spread = seen.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread = spread.where(F.col("sites") >= least_sites * (1 - NEAR))
    near = spread.where(F.col("sites") <= least_sites * (1 + NEAR)).select("line")
    exact = seen.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
    return spread.where(F.col("sites") > least_sites * (1 + NEAR)).select("line").union(exact.where(F.col("sites") >= least_sites).select("line"))


def _copies(texts: DataFrame) -> DataFrame:
    """The ids of documents that have a near duplicate among ``texts``, as ``_copied_id``."""
    dropped = near_duplicates(texts).where("not kept")
    return dropped.select(F.explode(F.array("doc_id", "component_id")).alias("_copied_id")).distinct()


def remove_widespread_lines(docs: DataFrame, site: str = "source", least_sites: int = 8, most_removed: float = 0.5) -> DataFrame:
    """Remove boilerplate lines from ``text``; all rows and other columns stay as they are.

    A text of which more than ``most_removed`` would go (by characters) is left
    whole for duplicate removal if it is a near duplicate of another text that
    would lose more than half that share: then the document was copied, not its
    boilerplate.  Null and empty texts, rows without a ``doc_id`` and blank
    lines are left alone.  Rows that repeat a ``doc_id`` are each cut by the
    lines that any of them has.
    """
    names, spare = docs.columns, "_" * (1 + max(len(name) for name in docs.columns))
    # Helper columns are longer than every given name, so none can clash.
    doc, lines_of, rest, copied = (spare + part for part in ("doc", "lines", "rest", "copied"))
    lines = docs.select(F.col("doc_id").alias("doc"), F.explode(F.array_distinct(_line_keys(F.col("text").cast("string")))).alias("line"))
    found = lines.join(widespread_lines(docs, site, least_sites), "line").groupBy("doc").agg(F.collect_set("line").alias("lines"))
    found = cut_lineage(found.toDF(doc, lines_of))
    joined = docs.join(found, F.col("doc_id") == F.col(doc), "left")
    keep = lambda line: F.coalesce(~F.array_contains(lines_of, _line_key(line)), F.lit(True))
    shorter = F.when(F.col(lines_of).isNotNull(), F.array_join(F.filter(F.split("text", "\n"), keep), "\n")).otherwise(F.col("text"))
    joined = joined.withColumn(rest, shorter)
    losing = lambda share: F.col(lines_of).isNotNull() & (F.length(rest) < (1 - share) * F.length("text"))
    copies = _copies(joined.where(losing(most_removed / 2)).select("doc_id", "text")).toDF(copied)
    cut = F.when(losing(most_removed) & F.col(copied).isNotNull(), F.col("text")).otherwise(F.col(rest))
    return joined.join(copies, F.col("doc_id") == F.col(copied), "left").withColumn("text", cut).select(*[F.col(f"`{name}`") for name in names])
