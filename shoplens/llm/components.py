"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stored import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether every id has either one link to a smaller id or only links from larger ones."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of an id with
    itself do not matter. Returns ``id`` and ``component``; without links the result is
    empty. Nulls are ignored.

    Large-star and small-star steps alternate: each links an id's neighbours to the smallest
    one, until every component is a star around its smallest id. The neighbours of one id are
    only reduced to their minimum and joined back, never gathered, so a hub with millions of
    links is spread over tasks. Every round is written to the shared scratch folder.
    """
    stars = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(stars)
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        stars = stored(small.select("link.a", "link.b").where("a != b").distinct())
    centres = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
