"""Remove lines that a large part of a site's pages repeat, and all but one copy of long passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketlens.llm.storage import stored


def _line_key(line: Column, passage_chars: int) -> Column:
    """A hash of the line without the blanks around it; odd for passages, even for other lines."""
    line = F.trim(line)
    return F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR((F.length(line) > passage_chars).cast("long"))


def without_site_boilerplate(pages: DataFrame, site: str = "source", ratio: float = 0.05, least_pages: int = 5,
                             passage_chars: int = 100) -> DataFrame:
    """Drop each line that more than ``ratio`` of its site's pages hold, and repeated passages.

    Takes ``text`` and the column named by ``site``; returns all columns and rows, with the
    shortened ``text`` and the number of ``dropped_lines``, which replaces a column of that
    name.  A line counts once per page and blanks around it don't matter.  A line on fewer
    than ``least_pages`` pages is never taken for the site's, and blank lines always stay.
    Pages without a site are one site of their own.  A null text stays null, and a text of
    nothing but such lines becomes empty.  Repeated rows count as pages of their own.

    A line of more than ``passage_chars`` characters is a passage.  Two pages hardly have one
    in common by chance, so however large the sites are, it stays on a single page of all and
    goes from the others.  Pages whose site has it as a common line don't count for this.

    A site has at most its mean number of lines per page, divided by ``ratio``, of common
    lines, so the list that each page is held against is short.
    """
    key = lambda line: _line_key(line, passage_chars)
    is_passage = lambda line: line.bitwiseAND(F.lit(1)) == 1
    # stored, so that a page has the same number in every step
    keyed = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col(site).alias("site"), F.struct("*").alias("page")), "pages")
    keys = F.array_distinct(F.transform(F.split("page.text", "\n"), key))
    counts = (keyed.select("site", "row", F.explode(keys).alias("line")).groupBy("site", "line")
              .agg(F.count("*").alias("n"), F.min("row").alias("first"))
              .where((F.col("n") >= least_pages) & (F.col("line") != key(F.lit(""))) | is_passage(F.col("line"))))
    totals = keyed.groupBy("site").agg(F.count("*").alias("pages"))
    is_common = (F.col("n") >= least_pages) & (F.col("n") > ratio * F.col("pages"))
    counts = stored(counts.alias("c").join(totals.alias("t"), F.expr("c.site <=> t.site"))
                    .select("c.*", is_common.alias("common")).where(F.col("common") | is_passage(F.col("line"))), "line-counts")
    common = stored(counts.where("common").groupBy("site").agg(F.collect_list("line").alias("lines")), "common-lines").alias("c")

    passages = (counts.where(~F.col("common") & is_passage(F.col("line"))).groupBy("line")
                .agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1").select("line", "first"))
    copies = (keyed.select("row", F.explode(F.filter(keys, is_passage)).alias("line")).join(passages, "line").where("row <> first")
              .groupBy("row").agg(F.collect_list("line").alias("copies")))
    copies = stored(copies, "repeated-passages")

    lines = F.split("page.text", "\n")
    among = lambda listed, line: F.coalesce(F.array_contains(listed, key(line)), F.lit(False))
    kept = F.filter(lines, lambda line: ~(among("lines", line) | among("copies", line)))
    joined = (keyed.alias("k").join(common, F.expr("k.site <=> c.site"), "left").select("row", "page", "lines")
              .join(copies, "row", "left"))
    whole = F.col("lines").isNull() & F.col("copies").isNull()
    text = F.when(whole, F.col("page.text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(whole | F.col("page.text").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    done = joined.select("page", F.struct(text.alias("text"), dropped.cast("long").alias("dropped")).alias("result"))
    others = [F.col("page")[name].alias(name) for name in pages.columns if name not in ("text", "dropped_lines")]
    return done.select(*others, F.col("result.text").alias("text"), F.col("result.dropped").alias("dropped_lines"))
