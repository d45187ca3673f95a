"""XML notice files: reading, namespace stripping and element extraction.

Notices arrive as one XML document per file.  Element prefixes are stripped
first, so plain XPath and ``from_xml`` schemas apply whatever prefixes a
publisher uses.  Repeated elements (lots, tenders,
parties) are cut out as fragments wherever they sit in the tree and parsed
with their own schema, which keeps the search depth-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_xml_notices(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, xml)``: one row per file, the file path as id."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("doc_id"), F.col("value").alias("xml"))


def strip_namespaces(xml: Column) -> Column:
    """XML text with element prefixes removed (``<cbc:Name>`` becomes ``<Name>``).

    Declarations and prefixed attributes may stay: Spark's XML reader does not
    resolve namespaces, and the jobs read no prefixed attribute.
    """
    return F.regexp_replace(xml, r"<(/?)[A-Za-z0-9_.-]+:", "<$1")


def text_at(xml: Column, path: str) -> Column:
    """First text found at an XPath (null when absent or empty)."""
    return F.nullif(F.trim(F.xpath_string(xml, F.lit(path))), F.lit(""))


def texts_at(xml: Column, path: str) -> Column:
    """All texts found at an XPath, in document order."""
    return F.xpath(xml, F.lit(path))


def fragments(xml: Column, tag: str) -> Column:
    """Every ``<tag>...</tag>`` element at any depth, as XML text (the tag must not nest)."""
    return F.regexp_extract_all(xml, F.lit(rf"(?s)<{tag}(?:\s[^>]*)?>.*?</{tag}>"), 0)


def parse_fragments(xml: Column, tag: str, schema: str) -> Column:
    """The ``tag`` elements anywhere in the document, each parsed with ``schema``."""
    return F.transform(fragments(xml, tag), lambda f: F.from_xml(f, schema))
