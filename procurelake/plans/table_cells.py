"""Repairs of tables extracted page by page from documents, as cell-level jobs.

Cells are rows ``(doc_id, page, row, col, text, span_id, continues)``.  A cell cut
by page breaks is joined with its continuations on the next pages (longest
suffix-prefix overlap removed), a merged cell's text is copied to every cell
it spans, and the pages are appended into one table without repeated headers,
continuation rows or empty rows.  Every window is partitioned by document and
page (or span), so no step sees more than one page or span at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_SCHEMA = "doc_id string, page int, row int, col int, text string, span_id string, continues boolean"


def overlap_join(a: Column, b: Column) -> Column:
    """``a`` followed by ``b`` without the longest suffix of ``a`` that starts ``b``."""
    a = F.coalesce(a, F.lit(""))
    b = F.coalesce(b, F.lit(""))
    n = F.least(F.length(a), F.length(b))
    best = F.aggregate(F.sequence(F.lit(0), n), F.lit(0),
                       lambda acc, i: F.when(F.right(a, i) == F.left(b, i), i).otherwise(acc))
    return F.concat(a, F.substr(b, best + 1, F.length(b)))


def page_headers(cells: DataFrame) -> DataFrame:
    """``(doc_id, page, has_header)``: row 0 is the header of the document's first page or repeats it."""
    firsts = cells.groupBy("doc_id").agg(F.min("page").alias("_first"))
    first_rows = cells.filter(F.col("row") == 0).select("doc_id", "page", "col", "text")
    header = first_rows.join(firsts, "doc_id").filter(F.col("page") == F.col("_first")).select(
        "doc_id", "col", F.col("text").alias("_h"))
    cmp = first_rows.join(header, ["doc_id", "col"], "left").groupBy("doc_id", "page").agg(
        F.bool_and(F.coalesce(F.col("text") == F.col("_h"), F.col("text").isNull() & F.col("_h").isNull()))
        .alias("_same"))
    pages = cells.select("doc_id", "page").distinct()
    return pages.join(cmp, ["doc_id", "page"], "left").join(firsts, "doc_id").select(
        "doc_id", "page", ((F.col("page") == F.col("_first")) | F.coalesce("_same", F.lit(False))).alias("has_header"))


def stitch_split_cells(cells: DataFrame) -> DataFrame:
    """Joins each continued cell with the first data cell of its column on the next page, over any number of pages.

    All parts of a cell get the joined text.  Adds ``continuation`` (the cell
    continues one of the previous page).
    """
    place = ["doc_id", "page", "row", "col"]
    continues = F.coalesce(F.col("continues"), F.lit(False))
    first_data_row = page_headers(cells).select("doc_id", "page", F.col("has_header").cast("int").alias("row"))
    continued = cells.filter(continues).select("doc_id", (F.col("page") + 1).alias("page"), "col").distinct() \
        .join(first_data_row, ["doc_id", "page"]).withColumn("continuation", F.lit(True))
    marked = cells.join(continued, place, "left").withColumn("continuation", F.coalesce("continuation", F.lit(False)))
    by_column = Window.partitionBy("doc_id", "col").orderBy("page", "row")
    parts = marked.filter(continues | F.col("continuation")).withColumn(
        "_cell", F.sum((~F.col("continuation")).cast("int")).over(by_column))
    texts = parts.groupBy("doc_id", "col", "_cell").agg(
        F.sort_array(F.collect_list(F.struct("page", "row", "text"))).alias("_parts"))
    joined = texts.select("doc_id", "col", F.aggregate("_parts", F.lit(""), lambda text, part: overlap_join(text, part["text"]))
                          .alias("_joined"), F.explode("_parts").alias("_part")) \
        .select("doc_id", "_part.page", "_part.row", "col", "_joined")
    return marked.join(joined, place, "left").select(
        *place, F.coalesce("_joined", "text").alias("text"), "span_id", "continues", "continuation")


def fill_merged_cells(cells: DataFrame) -> DataFrame:
    """Copies a merged cell's text to every cell of its span (first non-null in reading order)."""
    w = Window.partitionBy("doc_id", "span_id").orderBy("page", "row", "col") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.when(F.col("span_id").isNotNull(), F.first("text", ignorenulls=True).over(w)).otherwise(F.col("text"))
    return cells.withColumn("text", filled)


def concat_page_tables(cells: DataFrame) -> DataFrame:
    """One table per document: ``(doc_id, table_row, cells, header)`` in page and row order.

    The first page's row 0 is the header; it and its repeats on later pages are
    dropped from the rows, as are rows that continue a split row and rows whose
    cells are all empty.
    """
    headers = page_headers(cells)
    if "continuation" not in cells.columns:
        cells = cells.withColumn("continuation", F.lit(False))
    rows = cells.groupBy("doc_id", "page", "row").agg(
        F.sort_array(F.collect_list(F.struct("col", "text"))).alias("_cells"),
        F.bool_or("continuation").alias("_cont"),
        F.bool_or(F.coalesce(F.trim("text"), F.lit("")) != "").alias("_any"))
    firsts = headers.groupBy("doc_id").agg(F.min("page").alias("_first"))
    header = rows.join(firsts, "doc_id").filter((F.col("page") == F.col("_first")) & (F.col("row") == 0)) \
        .select("doc_id", F.transform("_cells", lambda c: c["text"]).alias("header"))
    kept = rows.join(headers, ["doc_id", "page"]).filter(
        F.col("_any") & ~F.coalesce("_cont", F.lit(False)) & ~((F.col("row") == 0) & F.col("has_header")))
    w = Window.partitionBy("doc_id").orderBy("page", "row")
    return kept.join(header, "doc_id", "left").select(
        "doc_id", F.row_number().over(w).cast("bigint").alias("table_row"),
        F.transform("_cells", lambda c: c["text"]).alias("cells"), "header")
