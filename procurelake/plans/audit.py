"""Checks of child rows, in the store and in notice documents, by one rule set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.checks import Rule, document_failures, mark_failures
from procurelake.operators.sinks import append_missing
from procurelake.sources.store import read_table

AWARDS = "lot_details.award_details"
CHILD_RULES = [
    Rule("buyer_name", "customer_details", "org_name", "filled"),
    Rule("buyer_country", "customer_details", "org_country", "matches", "(?!UK)[A-Z]{2}"),
    Rule("cpv_code", "cpvs", "cpv_code", "matches", "[0-9]{8}"),
    Rule("attachment", "attachments", "external_url", "filled"),
    Rule("attachment", "attachments", "file_description", "filled"),
    Rule("lot_title", "lot_details", "lot_title", "filled"),
    Rule("lot_id", "lot_details", "lot_id", "filled"),
    Rule("lot_id", "lot_details", "lot_id", "unique"),
    Rule("winner", AWARDS, "bidder_name", "filled"),
    Rule("award_lot", AWARDS, "lot_id", "refers", "lot_details"),
]
#: Store table of the rows at each path.
CHILD_TABLES = {"customer_details": "customer_details", "cpvs": "notice_cpv_mapping", "attachments": "attachments",
                "lot_details": "lot_details", AWARDS: "award_details"}


def read_children(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {path: read_table(spark, root, name) for path, name in CHILD_TABLES.items()}


def audit_child_rows(tender: DataFrame, children: dict[str, DataFrame], rules: list[Rule] = CHILD_RULES) -> DataFrame:
    """Rows checked and failed for each rule and source, with the first failing notice.

    Children are summed per notice before they meet the notices, which are joined once for all tables.  Rows without
    a notice count under a null source.
    """
    def per_notice(path: str) -> DataFrame:
        codes = list(dict.fromkeys(r.code for r in rules if r.path == path))
        counts = mark_failures(children, path, rules).groupBy("posting_id").agg(
            F.count("*").alias("n_rows"), *(F.count_if(F.array_contains("failed", code)).alias(f"_{k}") for k, code in enumerate(codes)))
        each = F.array(*(F.struct(F.lit(code).alias("rule"), F.col(f"_{k}").alias("n_failed")) for k, code in enumerate(codes)))
        return counts.select("posting_id", "n_rows", F.inline(each))

    counts = reduce(DataFrame.unionByName, map(per_notice, dict.fromkeys(r.path for r in rules if r.path)))
    return (counts.join(tender.select("posting_id", "script_name"), "posting_id", "left").groupBy("script_name", "rule")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_failed").alias("n_failed"),
                 F.min(F.when(F.col("n_failed") > 0, F.col("posting_id"))).alias("first_failed")))


def failing_rows(children: dict[str, DataFrame], rules: list[Rule] = CHILD_RULES) -> DataFrame:
    """``(table, rule, posting_id, row)`` of every failure; ``row`` is the whole child row as JSON."""
    def of(path: str) -> DataFrame:
        return mark_failures(children, path, rules).filter(F.size("failed") > 0).select(
            F.lit(CHILD_TABLES[path]).alias("table"), F.explode("failed").alias("rule"), "posting_id",
            F.to_json(F.struct(*children[path].columns)).alias("row"))

    return reduce(DataFrame.unionByName, map(of, dict.fromkeys(r.path for r in rules if r.path)))


def write_failing_rows(failures: DataFrame, folder: str) -> None:
    """Adds the failures that ``folder`` does not hold yet; rows that repeat are kept as often as they occur."""
    append_missing(failures, folder, ["table", "rule", "posting_id", "row"])


def check_documents(documents: DataFrame, rules: list[Rule], column: str = "document", key: str = "posting_id") -> DataFrame:
    """``(key, rule, place)`` of every rule that a notice document fails; the place names the failing child row.

    A text that is no JSON fails with rule ``unreadable``.
    """
    parsed = documents.select(key, F.try_parse_json(column).alias("_document"))
    unreadable = F.array(F.struct(F.lit("unreadable").alias("rule"), F.lit("").alias("place")))
    found = F.when(F.col("_document").isNull(), unreadable).otherwise(document_failures(F.col("_document"), rules))
    return parsed.select(key, F.inline(found))


def audit_child_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_child_rows(read_table(spark, root, "tender"), read_children(spark, root))


AUDIT_CHILD_ROWS_SQL = r"""
WITH lots AS (SELECT posting_id, lot_id, count(*) AS n FROM lot_details GROUP BY 1, 2),
checked AS (
  SELECT posting_id, 'buyer_name' AS rule, regexp_matches(org_name, '[^\s\pZ]') AS good FROM customer_details
  UNION ALL SELECT posting_id, 'buyer_country', regexp_full_match(org_country, '[A-Z]{2}') AND org_country <> 'UK' FROM customer_details
  UNION ALL SELECT posting_id, 'cpv_code', regexp_full_match(cpv_code, '[0-9]{8}') FROM notice_cpv_mapping
  UNION ALL SELECT posting_id, 'attachment', regexp_matches(external_url, '[^\s\pZ]') AND regexp_matches(file_description, '[^\s\pZ]') FROM attachments
  UNION ALL SELECT posting_id, 'lot_title', regexp_matches(lot_title, '[^\s\pZ]') FROM lot_details
  UNION ALL SELECT l.posting_id, 'lot_id', regexp_matches(l.lot_id, '[^\s\pZ]') AND n = 1 FROM lot_details l LEFT JOIN lots USING (posting_id, lot_id)
  UNION ALL SELECT posting_id, 'winner', regexp_matches(bidder_name, '[^\s\pZ]') FROM award_details
  UNION ALL SELECT a.posting_id, 'award_lot', n IS NOT NULL FROM award_details a LEFT JOIN lots USING (posting_id, lot_id))
SELECT script_name, rule, count(*) AS n_rows, count(*) FILTER (NOT coalesce(good, false)) AS n_failed,
       min(posting_id) FILTER (NOT coalesce(good, false)) AS first_failed
FROM checked LEFT JOIN tender USING (posting_id) GROUP BY 1, 2
"""
