"""Remove boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch per line estimates the number of sites. Sketches merge in
the aggregation, so a line on every page moves one sketch per task. Lines
whose estimate does not settle the matter get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.columns import named, unused
from keyspan.llm.near_duplicates import near_duplicates
from keyspan.llm.storage import settle

#: Relative standard deviation of the sketches, and how many of it an estimate may be too high before it is trusted.
DEVIATION, MARGIN = 0.1, 4


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    """The hash of a line without the white space around it; null for a blank line."""
    bare = F.trim(F.regexp_replace(line, r"[\t\r]", " "))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10) -> DataFrame:
    """``line_hash`` of each line that stands on at least ``min_sites`` different sites.

    Blank lines and null texts have no lines to count; a null site counts as no site.
    """
    lines = (docs.select(named(site).alias("site"), F.explode(_lines(named(text).cast("string"))).alias("line"))
             .select("site", _line_hash(F.col("line")).alias("line_hash"))
             .filter(F.col("line_hash").isNotNull() & F.col("site").isNotNull()))
    spread = lines.groupBy("line_hash").agg(F.approx_count_distinct("site", DEVIATION).alias("sites"))
    # Sites may share registers: of ten, an estimate under 8 comes once in 400 lines, and under 5 once in 100 million.
    low, high = min_sites / 2, min_sites / (1 - MARGIN * DEVIATION)
    likely = spread.filter(F.col("sites") >= low)
    sure = likely.filter(F.col("sites") > high).select("line_hash")
    unsure = likely.filter(F.col("sites") <= high).select("line_hash")
    exact = (lines.join(unsure, "line_hash").distinct().groupBy("line_hash").count()
             .filter(F.col("count") >= min_sites).select("line_hash"))
    return sure.unionAll(exact)


def _without_found(text: Column, found: str = "_found") -> Column:
    """The lines of a text but for those whose hashes are in the column ``found``."""
    return F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains(found, _line_hash(line)), F.lit(False)))


def _copied_texts(docs: DataFrame, held: DataFrame, key: str, text: str, most: float) -> DataFrame:
    """``_copied_key, _copied``: digests of the texts that are boilerplate for over ``most`` and have a near copy.

    Only such texts are compared, by SimHash. Rows that share key and text are one document.
    """
    body = F.col("_text")
    mostly = (docs.select(named(key).alias("_id"), named(text).cast("string").alias("_text"))
              .join(held, F.col("_id").eqNullSafe(F.col("_key")))
              .filter(F.length(F.array_join(_without_found(body), "\n")) < (1 - most) * F.length(body))
              .select(F.struct("_key", F.xxhash64(body).alias("digest")).alias("_row"), "_text"))
    linked = near_duplicates(mostly, "_row", "_text").filter(F.col("_row") != F.col("component_id"))
    return (linked.select(F.explode(F.array("_row", "component_id")).alias("_row"))
            .groupBy(F.col("_row._key").alias("_copied_key")).agg(F.collect_set("_row.digest").alias("_copied")))


def remove_widespread_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                            min_sites: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` with their boilerplate lines removed, and with ``n_lines`` and ``n_removed``.

    The lines of a text that was copied to many sites are widespread too, and
    removing them would leave no copy of it. So a document stays as it is, for
    a step that compares documents, if boilerplate is more than the share
    ``most`` of its characters and another such document is a near copy of it.
    Every row stays, a null text stays null with no lines, and the order of
    lines is kept.
    """
    boilerplate = widespread_lines(docs, text, site, min_sites)
    held = settle(docs.select(named(key).alias("_key"), F.explode(F.array_distinct(F.transform(
        _lines(named(text).cast("string")), _line_hash))).alias("line_hash"))
        .join(boilerplate, "line_hash").groupBy("_key").agg(F.collect_set("line_hash").alias("_found")))
    copied = _copied_texts(docs, held, key, text, most)
    row_key, found, copies, kept = unused(docs, "_key", "_found", "_copied", "_kept")
    held = (held.join(copied, F.col("_key").eqNullSafe(F.col("_copied_key")), "left")
            .select(F.col("_key").alias(row_key), F.col("_found").alias(found), F.col("_copied").alias(copies)))

    # Keys may repeat: a row may meet the lines of another row of its key, which are boilerplate all the same.
    body = named(text).cast("string")
    whole = F.coalesce(F.array_contains(copies, F.xxhash64(body)), F.lit(False))
    joined = (docs.join(held, named(key).eqNullSafe(F.col(row_key)), "left")
              .withColumn(kept, F.when(F.col(found).isNotNull() & ~whole, _without_found(body, found))))
    trimmed = F.col(kept).isNotNull()
    columns = [F.when(trimmed, F.array_join(kept, "\n")).otherwise(named(text)).alias(c) if c == text else named(c)
               for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    total = F.coalesce(F.size(_lines(body)), F.lit(0)).cast("long")
    return joined.select(*columns, F.when(named(text).isNull(), 0).otherwise(total).cast("long").alias("n_lines"),
                         F.when(trimmed, total - F.size(kept)).otherwise(0).cast("long").alias("n_removed"))
