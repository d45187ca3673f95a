"""A national portal's bulk opportunity CSV dump to notices, buyers and default award lots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns of the opportunity dump used by the job.
BULK_COLUMNS = [
    "Type", "Title", "Description", "Sol#", "PostedDate", "ResponseDeadLine", "Link", "AdditionalInfoLink",
    "Department/Ind.Agency", "Office", "CountryCode", "PopCountry", "PopState", "PopCity", "PopZip",
    "PrimaryContactFullname", "PrimaryContactEmail", "PrimaryContactPhone", "PrimaryContactFax",
    "SecondaryContactFullname", "SecondaryContactEmail", "SecondaryContactPhone", "SecondaryContactFax",
    "AwardNumber", "AwardDate", "Awardee", "Award$",
]

# Opportunity types and the notice type they give, tested in this order (substring match).
TYPE_RULES = [
    ("Sources Sought", 4), ("Combined Synopsis/Solicitation", 4), ("Special Notice", 4), ("Solicitation", 4),
    ("Presolicitation", 4), ("Sale of Surplus Property", 4), ("Award Notice", 7), ("Justification", 16),
    ("Fair Opportunity / Limited Sources Justification", 16), ("Justification and Approval (J&A)", 16),
    ("Modification/Amendment/Cancel", 16),
]
SUFFIXES = {4: "_spn", 7: "_ca", 16: "_amd"}


def read_bulk_csv(spark: SparkSession, path: str, encoding: str = "windows-1252", skip_lines: int = 0
                  ) -> DataFrame:
    """The dump as string columns.  Files with ``skip_lines`` preamble lines are read as
    lines and parsed with ``from_csv`` (quoted fields must then stay on one line)."""
    if skip_lines == 0:
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("encoding", encoding).csv(path))
    lines = spark.read.option("encoding", encoding).text(path).select(
        F.col("_metadata.file_path").alias("_f"), "value", F.monotonically_increasing_id().alias("_n"))
    numbered = lines.withColumn("_line", F.row_number().over(
        Window.partitionBy("_f").orderBy("_n")))
    body = numbered.filter(F.col("_line") > skip_lines + 1)
    schema = ", ".join(f"`{c}` string" for c in BULK_COLUMNS)
    return body.select(F.from_csv("value", schema).alias("r")).select("r.*")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _blank_to_null(c: Column) -> Column:
    return F.nullif(F.trim(c), F.lit(""))


def notice_type_of(type_text: Column) -> Column:
    out = None
    for word, code in TYPE_RULES:
        cond = type_text.contains(word)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(4)).cast("bigint")


def unpivot_contacts(rows: DataFrame, key_cols=("Sol#", "AwardNumber", "Link")) -> DataFrame:
    """Primary and secondary contacts as buyer rows; the secondary only when it has a name."""
    def contact(prefix: str, rank: int) -> Column:
        return F.struct(F.lit(rank).alias("contact_rank"),
                        _blank_to_null(_c(f"{prefix}ContactFullname")).alias("contact_person"),
                        _blank_to_null(_c(f"{prefix}ContactEmail")).alias("org_email"),
                        _blank_to_null(_c(f"{prefix}ContactPhone")).alias("org_phone"),
                        _blank_to_null(_c(f"{prefix}ContactFax")).alias("org_fax"))
    both = rows.select(*[_c(k).alias(k) for k in key_cols],
                       _blank_to_null(_c("Department/Ind.Agency")).alias("org_name"),
                       _blank_to_null(_c("Office")).alias("org_address"),
                       _blank_to_null(_c("CountryCode")).alias("org_country"),
                       _blank_to_null(_c("PopCity")).alias("org_city"),
                       _blank_to_null(_c("PopState")).alias("org_state"),
                       _blank_to_null(_c("PopZip")).alias("postal_code"),
                       F.inline(F.array(contact("Primary", 1), contact("Secondary", 2))))
    return both.filter((F.col("contact_rank") == 1) | F.col("contact_person").isNotNull())


def ingest_bulk_csv(rows: DataFrame, source: str = "us_sam", default_country: str = "US") -> DataFrame:
    """One notice per dump row: typed fields, buyer count and the default lot of an award."""
    t = notice_type_of(F.coalesce(_c("Type"), F.lit("")))
    posted = F.try_to_timestamp(F.regexp_extract(_c("PostedDate"), r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2})", 1),
                                F.lit("y-M-d H:m:s"))
    dl_full = F.regexp_extract(_c("ResponseDeadLine"), r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2})", 1)
    dl_day = F.regexp_extract(_c("ResponseDeadLine"), r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1)
    deadline = F.coalesce(F.try_to_timestamp(F.nullif(dl_full, F.lit("")), F.lit("y-M-d'T'H:m:s")),
                          F.try_to_timestamp(F.nullif(dl_day, F.lit("")), F.lit("y-M-d")))
    from_link = F.nullif(F.regexp_extract(_c("Link"), r"opp/([^/]+)/view", 1), F.lit(""))
    is_award = t == 7
    notice_no = F.when(is_award, F.coalesce(_blank_to_null(_c("AwardNumber")), from_link)) \
        .otherwise(F.coalesce(_blank_to_null(_c("Sol#")), from_link))
    suffix = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in SUFFIXES.items()
                                                        for x in (F.lit(k), F.lit(v))]), t), F.lit("_spn"))
    award_value = F.regexp_replace(_c("Award$"), r"[^0-9.\-]", "").try_cast("double")
    has_award = is_award & _blank_to_null(_c("Awardee")).isNotNull()
    named_secondary = _blank_to_null(_c("SecondaryContactFullname")).isNotNull()
    script = F.concat(F.lit(source), suffix)
    out = rows.select(
        script.alias("script_name"), t.alias("notice_type"), _c("Type").alias("document_type_description"),
        notice_no.alias("notice_no"), F.when(is_award, _blank_to_null(_c("Sol#"))).alias("related_tender_id"),
        posted.cast("timestamp_ntz").alias("publish_date"), deadline.cast("timestamp_ntz").alias("notice_deadline"),
        _c("Title").alias("local_title"), _c("Description").alias("local_description"),
        _blank_to_null(_c("Link")).alias("notice_url"), _blank_to_null(_c("AdditionalInfoLink")).alias("additional_tender_url"),
        F.coalesce(_blank_to_null(_c("PopCountry")), F.lit(default_country)).alias("performance_country"),
        F.lit("USD").alias("currency"),
        (F.lit(1) + F.when(named_secondary, 1).otherwise(0)).cast("bigint").alias("n_buyers"),
        has_award.alias("is_lot_default"),
        F.when(has_award, F.trim(_c("Awardee"))).alias("bidder_name"),
        F.when(has_award, F.try_to_timestamp(F.regexp_extract(_c("AwardDate"), r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1),
                                             F.lit("y-M-d")).cast("timestamp_ntz")).alias("award_date"),
        F.when(has_award, award_value).alias("grossawardvaluelc"))
    ident = F.sha2(F.to_json(F.struct("script_name", "notice_no", "notice_type", "notice_url"),
                             {"ignoreNullFields": "false"}), 256)
    return out.withColumn("identifier", ident)
