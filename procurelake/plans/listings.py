"""Raw scraped listing rows to typed notice fields, driven by per-source rule tables.

One job stands for the many site scrapers: each field rule is a column
expression.  Per-source settings (date format, decimal convention) are joined
on script_name from small tables; keyword, unit, month and label tables are
compiled into expressions (see ``procurelake.functions.rules``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions.parsing import first_number, quantity_unit
from procurelake.functions.rules import (alternation, any_keyword, collect_rules, first_keyword,
                                         value_of)
from procurelake.functions.text import clean_body
from procurelake.operators.numbering import number_within_groups, running_counts, top_n_within_groups
from procurelake.sources.crosswalks import cached_crosswalks, lookup, rules
from procurelake.sources.store import read_table

ROW_KEY = ["script_name", "crawled_at", "position"]
DEFAULT_THRESHOLD = "2024-03-01"

# Numeric date formats: (regex with day, month, year groups in text order, group order).
NUMERIC_DATE_FORMATS = {
    "d/M/y": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", ("d", "m", "y")),
    "d.M.y": (r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", ("d", "m", "y")),
    "d-M-y": (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", ("d", "m", "y")),
    "y-M-d": (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", ("y", "m", "d")),
    "M/d/y": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", ("m", "d", "y")),
}
TIME_SUFFIX = r"(?:\s+([0-9]{1,2}):([0-9]{2})(?:\s*([AaPp][Mm]))?)?"


def _cw(spark, root):
    return cached_crosswalks(spark, root)


def _per_source(listing: DataFrame, table: DataFrame, file_name: str, alias: str) -> DataFrame:
    setting = lookup(table, file_name).select(F.col("key").alias("_src"), F.col("value").alias(alias))
    return listing.join(setting, listing["script_name"] == setting["_src"], "left").drop("_src")


def _assemble(y: Column, m: Column, d: Column, hh: Column, mi: Column, ampm: Column) -> Column:
    hour = hh.try_cast("int")
    upper = F.upper(ampm)
    hour = (F.when(upper.isNull() | (upper == ""), hour)
            .when((upper == "AM") & (hour == 12), F.lit(0))
            .when((upper == "PM") & (hour < 12), hour + 12)
            .otherwise(hour))
    text = F.concat_ws("-", y, m, d)
    stamp = F.concat(text, F.lit(" "), F.coalesce(hour.cast("string"), F.lit("0")), F.lit(":"),
                     F.coalesce(F.nullif(mi, F.lit("")), F.lit("0")))
    valid_hour = F.coalesce(hour.between(0, 23) | hh.isNull() | (hh == ""), F.lit(True))
    return F.when(valid_hour, F.try_to_timestamp(stamp, F.lit("y-M-d H:m")))


def _date_pattern(fmt: Column, months: dict) -> Column:
    """The regular expression of the source's format; groups 1-3 hold the date parts."""
    local = (r"(?iu)(?<![0-9])([0-9]{1,2})(?:er)?\.?\s+(?:de\s+)?(" + alternation(months.keys())
             + r")\s+(?:de\s+)?([0-9]{4})(?![0-9])" + TIME_SUFFIX)
    pattern = F.when(fmt.startswith("local:"), F.lit(local))
    for name, (regex, _) in NUMERIC_DATE_FORMATS.items():
        pattern = pattern.when(fmt == name, F.lit(r"(?<![0-9])" + regex + r"(?![0-9])" + TIME_SUFFIX))
    return pattern


def with_parsed_date(df: DataFrame, text_col: str, out: str, reason: str, months: dict) -> DataFrame:
    """Adds ``out`` (first date of ``text_col`` in the source's format) and ``reason``.

    Needs ``_fmt`` and ``_date_pattern``; the regex groups are materialised as
    columns first so the generated code stays small.
    """
    text = F.col(text_col)
    pattern = F.col("_date_pattern")
    staged = df
    for i in range(1, 7):
        staged = staged.withColumn(f"_g{i}", F.call_function("regexp_extract", text, pattern, F.lit(i)))
    staged = staged.withColumn("_hit", F.coalesce(F.regexp_like(text, pattern), F.lit(False))
                               & pattern.isNotNull())
    fmt = F.col("_fmt")
    g = [F.col(f"_g{i}") for i in range(1, 7)]
    year_first = fmt == "y-M-d"
    month_first = fmt == "M/d/y"
    y = F.when(year_first, g[0]).otherwise(g[2])
    m = F.when(fmt.startswith("local:"), value_of(g[1], months)).when(month_first, g[0]).otherwise(g[1])
    d = F.when(year_first, g[2]).when(month_first, g[1]).otherwise(g[0])
    staged = staged.withColumn("_y", y).withColumn("_m", m).withColumn("_d", d)
    value = _assemble(F.col("_y"), F.col("_m"), F.col("_d"), F.nullif(g[3], F.lit("")), g[4], g[5])
    staged = staged.withColumn(out, F.when(F.col("_hit"), value).cast("timestamp_ntz"))
    staged = staged.withColumn(reason, F.when(text.isNull(), "missing").when(~F.col("_hit"), "no_date")
                               .when(F.col(out).isNull(), "invalid_date"))
    return staged.drop(*[f"_g{i}" for i in range(1, 7)], "_hit", "_y", "_m", "_d")


def month_table(crosswalk_table: DataFrame) -> dict:
    return {r["key"].lower(): r["value"] for r in collect_rules(rules(crosswalk_table, "month_names.csv"))}


def parse_dates(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """Publish and deadline dates by each source's declared format, with reject reasons."""
    months = month_table(crosswalk_table)
    with_fmt = _per_source(listing, crosswalk_table, "date_formats.csv", "_fmt")
    with_fmt = with_fmt.withColumn("_date_pattern", _date_pattern(F.col("_fmt"), months))
    out = with_parsed_date(with_fmt, "publish_text", "publish_date", "publish_reason", months)
    out = with_parsed_date(out, "deadline_text", "deadline", "deadline_reason", months)
    return out.drop("_fmt", "_date_pattern")


def impute_dates(parsed: DataFrame, as_of=None) -> DataFrame:
    """Run date for a missing publish date; publish date plus N for an 'N days' deadline."""
    run_day = F.to_date("crawled_at") if as_of is None else F.lit(str(as_of)).cast("date")
    publish = F.coalesce(F.col("publish_date"), run_day.cast("timestamp_ntz"))
    days = F.regexp_extract(F.col("deadline_text"), r"(?i)^\s*([0-9]+)\s*days?\s*$", 1)
    relative = F.col("deadline_text").rlike(r"(?i)^\s*[0-9]+\s*days?\s*$")
    relative = F.coalesce(relative, F.lit(False))
    deadline = F.when(relative, F.timestamp_add("DAY", days.try_cast("int"), publish)) \
        .otherwise(F.col("deadline"))
    return parsed.withColumn("is_publish_assumed", F.col("publish_date").isNull()) \
        .withColumn("publish_date", publish) \
        .withColumn("notice_deadline", deadline.cast("timestamp_ntz")) \
        .withColumn("is_deadline_assumed", relative)


NUMBER_RUN = r"[0-9][0-9.,]*"


def parse_amounts(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """First number of amount_text under the source's decimal convention."""
    with_loc = _per_source(listing, crosswalk_table, "amount_locales.csv", "_locale")
    raw = F.regexp_extract(F.col("amount_text"), NUMBER_RUN, 0)
    comma = F.col("_locale") == "comma"
    comma = F.coalesce(comma, F.lit(False))
    normal = F.when(comma, F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))\
        .otherwise(F.replace(raw, F.lit(","), F.lit("")))
    amount = F.nullif(normal, F.lit("")).try_cast("double")
    reason = F.when(F.col("amount_text").isNull(), "missing").when(raw == "", "no_number")
    return with_loc.withColumn("amount", amount).withColumn("amount_reason", reason).drop("_locale")


def unit_table(crosswalk_table: DataFrame) -> dict:
    return {r["key"].lower(): float(r["value"]) for r in collect_rules(rules(crosswalk_table, "amount_units.csv"))}


def scale_amounts(parsed: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """Multiplier of the unit word right after the number, and the scaled amount."""
    units = unit_table(crosswalk_table)
    pattern = r"(?iu)" + NUMBER_RUN + r"\s*(" + alternation(units.keys()) + ")?"
    unit = F.lower(F.regexp_extract(F.col("amount_text"), pattern, 1))
    mult = F.coalesce(value_of(unit, {k: str(v) for k, v in units.items()}).cast("double"), F.lit(1.0))
    return parsed.withColumn("multiplier", mult).withColumn("est_amount", F.col("amount") * mult)


def assign_budgets(scaled: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """Net or gross local budgets, currency from the text, euro copies for EUR."""
    symbols = {r["key"]: r["value"] for r in collect_rules(rules(crosswalk_table, "currency.csv"))}
    code = F.regexp_extract(F.col("amount_text"), r"^\s*([A-Z]{3})(?![A-Za-z])", 1)
    by_symbol = None
    for sym in sorted(symbols, key=lambda s: (-len(s), s)):
        cond = F.col("amount_text").contains(sym)
        by_symbol = F.when(cond, F.lit(symbols[sym])) if by_symbol is None else \
            by_symbol.when(cond, F.lit(symbols[sym]))
    currency = F.coalesce(F.nullif(code, F.lit("")), by_symbol if by_symbol is not None else F.lit(None))
    is_net = F.coalesce(F.lower("amount_text").contains("excl"), F.lit(False))
    eur = F.coalesce(F.col("currency") == "EUR", F.lit(False))
    return (scaled.withColumn("is_net", is_net).withColumn("currency", currency)
            .withColumn("netbudgetlc", F.when(F.col("is_net"), F.col("est_amount")))
            .withColumn("grossbudgetlc", F.when(~F.col("is_net"), F.col("est_amount")))
            .withColumn("netbudgeteuro", F.when(eur, F.col("netbudgetlc")))
            .withColumn("grossbudgeteuro", F.when(eur, F.col("grossbudgetlc"))))


def parse_quantities(listing: DataFrame) -> DataFrame:
    rows = listing.filter(F.col("quantity_text").isNotNull())
    return rows.select(*ROW_KEY, first_number(F.col("quantity_text")).alias("quantity"),
                       quantity_unit(F.col("quantity_text")).alias("uom"))


# Notice type implied by the source-name suffix when no keyword rule matches.
SUFFIX_TYPES = [("_ca", 7), ("_pp", 3), ("_amd", 16), ("_rei", 5)]
DEFAULT_SUFFIX_TYPE = 4


def classify_notices(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """Notice type from the first matching title keyword, else from the source suffix."""
    value, keyword = first_keyword(F.col("title_text"), collect_rules(rules(crosswalk_table, "notice_type_keywords.csv")))
    by_suffix = None
    for suffix, code in SUFFIX_TYPES:
        cond = F.col("script_name").endswith(suffix)
        by_suffix = F.when(cond, F.lit(code)) if by_suffix is None else by_suffix.when(cond, F.lit(code))
    by_suffix = by_suffix.otherwise(F.lit(DEFAULT_SUFFIX_TYPE))
    return listing.withColumn("matched_keyword", keyword).withColumn(
        "notice_type", F.coalesce(value.try_cast("bigint"), by_suffix.cast("bigint")))


def classify_by_rules(df: DataFrame, text_col: str, crosswalk_table: DataFrame, file_name: str,
                      out_col: str) -> DataFrame:
    """``out_col`` is the value of the first rule of ``file_name`` whose keyword occurs in
    ``text_col`` (ignoring case), else null.  Used for contract type, procurement method or
    funding agency, each with its own rule file."""
    value, _ = first_keyword(F.col(text_col), collect_rules(rules(crosswalk_table, file_name)))
    return df.withColumn(out_col, value)


def classify_terms(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    return classify_by_rules(listing, "title_text", crosswalk_table, "contract_type_keywords.csv", "contract_type")


def flag_cancellations(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    words = [r["key"] for r in collect_rules(rules(crosswalk_table, "cancel_words.csv"))]
    cancelled = any_keyword(F.col("status_text"), words, accent_blind=True)
    return listing.withColumn("cancelled", cancelled).withColumn(
        "cancel_type", F.when(cancelled, F.lit(16).cast("bigint")))


def extract_cpv_codes(listing: DataFrame) -> DataFrame:
    codes = F.regexp_extract_all(F.col("cpv_text"), F.lit(r"(?<![0-9])([0-9]{8})(?![0-9])"), 1)
    return listing.select(*ROW_KEY, F.posexplode(codes).alias("_i", "cpv_code")).select(
        *ROW_KEY, (F.col("_i") + 1).cast("int").alias("code_no"), "cpv_code")


def cpv_code_array(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?<![0-9])([0-9]{8})(?![0-9])"), 1)


CRITERION = r"^(.*):\s*([0-9]+)$"


def criteria_items(text: Column) -> Column:
    """``(title, weight)`` of each criterion: the parts that read 'title: number', else the whole text without a weight."""
    parts = F.transform(F.split(text, ";"), lambda p: F.trim(p))
    pairs = F.filter(parts, lambda p: p.rlike(CRITERION))
    return F.when(F.size(pairs) > 0, F.transform(pairs, lambda p: F.struct(
        F.trim(F.regexp_extract(p, CRITERION, 1)).alias("title"),
        F.regexp_extract(p, CRITERION, 2).try_cast("bigint").alias("weight")))).otherwise(
        F.array(F.struct(F.trim(text).alias("title"), F.lit(None).cast("bigint").alias("weight"))))


def is_price(title: Column) -> Column:
    """Whether a criterion is about the price."""
    return F.lower(title).contains("price") | F.lower(title).contains("cost")


def extract_criteria(listing: DataFrame) -> DataFrame:
    rows = listing.filter(F.col("criteria_text").isNotNull())
    out = rows.select(*ROW_KEY, F.posexplode(criteria_items(F.col("criteria_text"))).alias("_i", "c")).select(
        *ROW_KEY, (F.col("_i") + 1).cast("int").alias("crit_no"), F.col("c.title").alias("title"),
        F.col("c.weight").alias("weight"))
    return out.withColumn("is_price", is_price(F.col("title")))


LOT_MARKER = r"(?i)lot\s*([0-9]+)\s*:"


def split_lots(listing: DataFrame) -> DataFrame:
    rows = listing.filter(F.col("lot_text").isNotNull())
    numbers = F.regexp_extract_all(F.col("lot_text"), F.lit(LOT_MARKER), 1)
    pieces = F.split(F.col("lot_text"), LOT_MARKER)
    lots = F.transform(numbers, lambda n, i: F.struct(
        n.try_cast("bigint").alias("lot_number"),
        F.regexp_replace(F.trim(F.element_at(pieces, i + 2)), r"\.$", "").alias("lot_title")))
    return rows.select(*ROW_KEY, F.inline(lots))


def extract_labelled_fields(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    labels = collect_rules(rules(crosswalk_table, "field_labels.csv"))
    rows = listing.filter(F.col("detail_text").isNotNull())
    found = F.array(*[F.struct(F.lit(r["value"]).alias("field"), F.trim(F.regexp_extract(
        F.col("detail_text"), "(?im)^" + re.escape(r["key"]) + r":([^\r\n]*)", 1)).alias("value"),
        F.col("detail_text").rlike("(?im)^" + re.escape(r["key"]) + ":").alias("hit")) for r in labels])
    out = rows.select(*ROW_KEY, F.inline(found))
    return out.filter(F.col("hit") & (F.col("value") != "") & (F.col("value") != "NA")).drop("hit")


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"\+?(?:[0-9][ -]*){7,}"
POSTAL = r"(?i)\b(?:postal code|pin)\b.*?(?<![0-9])([0-9]{4,6})(?![0-9])"


def extract_contacts(listing: DataFrame) -> DataFrame:
    rows = listing.filter(F.col("contact_text").isNotNull())
    t = F.col("contact_text")
    return rows.select(
        *ROW_KEY,
        F.nullif(F.trim(F.regexp_extract(t, r"Contact:([^,]*)", 1)), F.lit("")).alias("person"),
        F.lower(F.nullif(F.regexp_extract(t, EMAIL, 0), F.lit(""))).alias("email"),
        F.nullif(F.trim(F.regexp_extract(t, PHONE, 0)), F.lit("")).alias("phone"),
        F.nullif(F.regexp_extract(t, POSTAL, 1), F.lit("")).alias("postal_code"))


def derive_links(listing: DataFrame) -> DataFrame:
    url_id = F.try_parse_url(F.col("detail_url"), F.lit("QUERY"), F.lit("id"))
    number = F.when(F.col("notice_no").isNotNull() & (F.trim("notice_no") != ""), F.col("notice_no")) \
        .otherwise(url_id)
    return listing.select(*ROW_KEY, F.coalesce("detail_url", "listing_url").alias("notice_url"),
                          number.alias("notice_no"), url_id.alias("url_id"))


def identifier(notice_type: Column) -> Column:
    """SHA-256 of the compact JSON of (script_name, notice_no, notice_type, url), nulls kept."""
    doc = F.to_json(F.struct(F.col("script_name"), F.col("notice_no"), notice_type.alias("notice_type"),
                             F.col("detail_url").alias("url")), {"ignoreNullFields": "false"})
    return F.sha2(doc, 256)


def build_identifiers(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    typed = classify_notices(listing, crosswalk_table)
    return typed.select(*ROW_KEY, identifier(F.col("notice_type")).alias("identifier"))


def run_key() -> list:
    return [F.col("script_name"), F.to_date("crawled_at").alias("_run_day")]


def cap_per_source(listing: DataFrame, n: int = 2000) -> DataFrame:
    """The first ``n`` rows of each run (source and crawl day) by position, then crawl time."""
    runs = listing.withColumn("_run_day", F.to_date("crawled_at"))
    top = top_n_within_groups(runs, ["script_name", "_run_day"], ["position", "crawled_at"], n,
                              salt_cols=ROW_KEY)
    return top.drop("_run_day")


def mark_known(listing: DataFrame, tender: DataFrame) -> DataFrame:
    keys = tender.filter(F.col("notice_no").isNotNull()).select(
        F.col("script_name").alias("_ks"), F.col("notice_no").alias("_kn")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = listing.join(keys, (listing["script_name"] == keys["_ks"]) & (listing["notice_no"] == keys["_kn"]),
                          "left")
    return joined.withColumn("known", F.col("_known").isNotNull()).drop("_ks", "_kn", "_known")


def cut_listing(listing: DataFrame, tender: DataFrame, crosswalk_table: DataFrame,
                threshold=DEFAULT_THRESHOLD, max_seen: int = 4) -> DataFrame:
    """Rows above each run's first stale row or its ``max_seen``-th known row.

    Both conditions are monotone in run order, so one pass of two inclusive
    running counts decides every row: kept while no stale row and fewer than
    ``max_seen`` known rows have been seen, itself included.
    """
    dated = parse_dates(listing, crosswalk_table)
    marked = mark_known(dated, tender).withColumn("_run_day", F.to_date("crawled_at")).select(
        *ROW_KEY, "_run_day", "known",
        F.coalesce(F.col("publish_date") < F.lit(f"{threshold} 00:00:00").cast("timestamp_ntz"),
                   F.lit(False)).alias("_stale"))
    counted = running_counts(marked, ["script_name", "_run_day"], ["position", "crawled_at"],
                             {"_known_upto": F.col("known"), "_stale_upto": F.col("_stale")})
    kept = counted.filter((F.col("_stale_upto") == 0) & (F.col("_known_upto") < max_seen))
    return kept.select(*ROW_KEY, (F.col("_known_upto") - F.col("known").cast("bigint")).alias("n_known_before"))


def drop_seen_notices(listing: DataFrame, tender: DataFrame) -> DataFrame:
    """Unseen rows, one per (source, number) by earliest crawl; rows without number all kept."""
    marked = mark_known(listing, tender).filter(~F.col("known"))
    numbered = marked.filter(F.col("notice_no").isNotNull())
    firsts = numbered.groupBy("script_name", "notice_no").agg(
        F.min(F.struct("crawled_at", "position")).alias("_f")).select(
        "script_name", F.col("_f.crawled_at").alias("crawled_at"), F.col("_f.position").alias("position"),
        "notice_no")
    no_number = marked.filter(F.col("notice_no").isNull()).select(*ROW_KEY, "notice_no")
    return firsts.unionByName(no_number)


def map_categories(listing: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    cats = crosswalk_table.filter(F.col("file_name") == "category_cpv.csv")
    first_line = cats.groupBy(F.lower("key").alias("_k")).agg(F.min("line_no").alias("_line"))
    chosen = cats.join(first_line, (F.lower(cats["key"]) == first_line["_k"]) & (cats["line_no"] == first_line["_line"])) \
        .select("_k", "part_no", F.col("value").alias("cpv_code"))
    rows = listing.filter(F.col("category_text").isNotNull())
    return rows.join(chosen, F.lower(F.trim(rows["category_text"])) == chosen["_k"]).select(
        *ROW_KEY, "part_no", "cpv_code")


def mark_unseen(listing: DataFrame, tender: DataFrame) -> DataFrame:
    """Every listing row with ``unseen``: whether ``drop_seen_notices`` keeps it.

    Rows are marked where they are, not joined back by a key, so repeated rows stay as many
    as they were; of equal firsts with a number, one is unseen.
    """
    marked = mark_known(listing, tender)
    firsts = (marked.filter(~F.col("known") & F.col("notice_no").isNotNull())
              .groupBy(F.col("script_name").alias("_s"), F.col("notice_no").alias("_n"))
              .agg(F.min(F.struct("crawled_at", "position")).alias("_first")))
    joined = marked.join(firsts, (marked["script_name"] == firsts["_s"]) & (marked["notice_no"] == firsts["_n"]), "left")
    copy = F.row_number().over(Window.partitionBy(*ROW_KEY, "notice_no").orderBy(F.xxhash64(*listing.columns)))
    first = (F.struct("crawled_at", "position") == F.col("_first")) & (F.col("_copy") == 1)
    return (joined.withColumn("_copy", copy)
            .withColumn("unseen", ~F.col("known") & (F.col("notice_no").isNull() | F.coalesce(first, F.lit(False))))
            .drop("_s", "_n", "_first", "_copy", "known"))


def ingest_listings(listing: DataFrame, tender: DataFrame, crosswalk_table: DataFrame,
                    threshold=DEFAULT_THRESHOLD, cap: int = 2000):
    """Typed new notices from listing rows, and the rejected rows with their reason.

    Returns ``(kept, rejects)``.
    """
    rows = mark_unseen(listing, tender)
    dated = impute_dates(parse_dates(rows, crosswalk_table).withColumnRenamed("publish_date", "_parsed_publish")
                         .withColumn("publish_date", F.col("_parsed_publish")), as_of=threshold)
    title = clean_body(F.col("title_text"))
    t = F.lit(f"{threshold} 00:00:00").cast("timestamp_ntz")
    reason = (F.when(~F.col("unseen"), "seen")
              .when(F.col("_parsed_publish") < t, "stale")
              .when(F.coalesce(F.length(title), F.lit(0)) < 5, "short_title"))
    flagged = dated.withColumn("reject_reason", reason).withColumn("notice_title", title)
    candidates = flagged.filter(F.col("reject_reason").isNull())
    # Every candidate is ranked once, so kept and rejected rows are all rows, repeated ones included.
    ranked = number_within_groups(
        candidates.withColumn("_run_day", F.to_date("crawled_at")), ["script_name", "_run_day"],
        ["position", "crawled_at", F.xxhash64(*listing.columns)], "rank", bucket_col=F.floor(F.col("position") / 4096)).drop("_run_day")
    capped = ranked.filter(F.col("rank") <= cap)
    over_cap = ranked.filter(F.col("rank") > cap).withColumn("reject_reason", F.lit("over_cap"))
    typed = flag_cancellations(classify_notices(capped, crosswalk_table), crosswalk_table)
    amounts = scale_amounts(parse_amounts(typed, crosswalk_table), crosswalk_table)
    kept = amounts.select(
        *ROW_KEY, "notice_no", "notice_title", "publish_date", "notice_deadline", "est_amount",
        F.when(F.col("cancelled"), F.lit(16).cast("bigint")).otherwise(F.col("notice_type")).alias("notice_type"),
        cpv_code_array(F.col("cpv_text")).alias("cpv_codes"),
        identifier(F.col("notice_type")).alias("identifier"))
    rejects = flagged.filter(F.col("reject_reason").isNotNull()).select(*ROW_KEY, "reject_reason") \
        .unionByName(over_cap.select(*ROW_KEY, "reject_reason"))
    return kept, rejects


def _listing(spark, root):
    return read_table(spark, root, "listing_rows")


def parse_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_dates(_listing(spark, root), _cw(spark, root)).select(
        *ROW_KEY, "publish_date", "publish_reason", "deadline", "deadline_reason")


def impute_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return impute_dates(parse_dates(_listing(spark, root), _cw(spark, root))).select(
        *ROW_KEY, "publish_date", "is_publish_assumed", "notice_deadline", "is_deadline_assumed")


def parse_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_amounts(_listing(spark, root), _cw(spark, root)).select(
        *ROW_KEY, "amount", F.col("amount_reason").alias("reason"))


def scale_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    cw = _cw(spark, root)
    return scale_amounts(parse_amounts(_listing(spark, root), cw), cw).select(*ROW_KEY, "multiplier", "est_amount")


def assign_budgets_job(spark: SparkSession, root: str) -> DataFrame:
    cw = _cw(spark, root)
    return assign_budgets(scale_amounts(parse_amounts(_listing(spark, root), cw), cw), cw).select(
        *ROW_KEY, "is_net", "currency", "netbudgetlc", "grossbudgetlc", "netbudgeteuro", "grossbudgeteuro")


def parse_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_quantities(_listing(spark, root))


def classify_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_notices(_listing(spark, root), _cw(spark, root)).select(*ROW_KEY, "notice_type", "matched_keyword")


def classify_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_terms(_listing(spark, root), _cw(spark, root)).select(*ROW_KEY, "contract_type")


def flag_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_cancellations(_listing(spark, root), _cw(spark, root)).select(
        *ROW_KEY, "cancelled", F.col("cancel_type").alias("notice_type"))


def extract_cpv_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_cpv_codes(_listing(spark, root))


def extract_criteria_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_criteria(_listing(spark, root))


def split_lots_job(spark: SparkSession, root: str) -> DataFrame:
    return split_lots(_listing(spark, root))


def extract_labelled_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_labelled_fields(_listing(spark, root), _cw(spark, root))


def extract_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_contacts(_listing(spark, root))


def derive_links_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_links(_listing(spark, root))


def build_identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    return build_identifiers(_listing(spark, root), _cw(spark, root))


def cap_per_source_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_per_source(_listing(spark, root)).select(*ROW_KEY, "rank")


def cut_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return cut_listing(_listing(spark, root), read_table(spark, root, "tender"), _cw(spark, root))


def drop_seen_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_seen_notices(_listing(spark, root), read_table(spark, root, "tender"))


def map_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return map_categories(_listing(spark, root), _cw(spark, root))


def ingest_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_listings(_listing(spark, root), read_table(spark, root, "tender"), _cw(spark, root))[0]


DERIVE_LINKS_SQL = """
SELECT script_name, crawled_at, position, coalesce(detail_url, listing_url) AS notice_url,
  CASE WHEN notice_no IS NOT NULL AND trim(notice_no) <> '' THEN notice_no
       ELSE nullif(regexp_extract(detail_url, '[?&]id=([^&#]*)', 1), '') END AS notice_no,
  nullif(regexp_extract(detail_url, '[?&]id=([^&#]*)', 1), '') AS url_id
FROM listing_rows
"""

EXTRACT_CPV_CODES_SQL = """
WITH m AS (SELECT script_name, crawled_at, position,
             regexp_extract_all(regexp_replace(cpv_text, '[0-9]{9,}', ' ', 'g'), '[0-9]{8}') AS codes
           FROM listing_rows WHERE cpv_text IS NOT NULL)
SELECT script_name, crawled_at, position, CAST(generate_subscripts(codes, 1) AS INTEGER) AS code_no,
       unnest(codes) AS cpv_code FROM m
"""

CAP_PER_SOURCE_SQL = """
SELECT * FROM (
  SELECT script_name, crawled_at, position,
         row_number() OVER (PARTITION BY script_name, CAST(crawled_at AS DATE) ORDER BY position, crawled_at) AS rank
  FROM listing_rows) WHERE rank <= 2000
"""

DROP_SEEN_NOTICES_SQL = """
WITH unseen AS (SELECT * FROM listing_rows l WHERE l.notice_no IS NULL OR NOT EXISTS (
                  SELECT 1 FROM tender t WHERE t.script_name = l.script_name AND t.notice_no = l.notice_no))
SELECT script_name, crawled_at, position, notice_no FROM (
  SELECT *, row_number() OVER (PARTITION BY script_name, notice_no ORDER BY crawled_at, position) AS rn
  FROM unseen WHERE notice_no IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT script_name, crawled_at, position, notice_no FROM unseen WHERE notice_no IS NULL
"""

MAP_CATEGORIES_SQL = """
WITH c AS (SELECT DISTINCT file_name, line_no, trim(key) AS key, trim(value) AS value FROM crosswalks
           WHERE file_name = 'category_cpv.csv' AND NOT (line_no = 1 AND trim(key) = 'category')),
f AS (SELECT lower(key) AS k, min(line_no) AS line_no FROM c GROUP BY 1),
parts AS (SELECT f.k, unnest(string_split(c.value, '#')) AS code,
                 generate_subscripts(string_split(c.value, '#'), 1) AS idx
          FROM c JOIN f ON lower(c.key) = f.k AND c.line_no = f.line_no),
numbered AS (SELECT k, trim(code) AS cpv_code,
               CAST(row_number() OVER (PARTITION BY k ORDER BY idx) AS INTEGER) AS part_no
             FROM parts WHERE trim(code) <> '')
SELECT l.script_name, l.crawled_at, l.position, n.part_no, n.cpv_code
FROM listing_rows l JOIN numbered n ON lower(trim(l.category_text)) = n.k
"""

PARSE_QUANTITIES_SQL = """
WITH q AS (SELECT script_name, crawled_at, position, quantity_text AS t,
             regexp_extract(quantity_text, '[0-9][0-9,]*(\\.[0-9]+)?', 0) AS num
           FROM listing_rows WHERE quantity_text IS NOT NULL)
SELECT script_name, crawled_at, position, try_cast(nullif(replace(num, ',', ''), '') AS DOUBLE) AS quantity,
  CASE WHEN num <> '' THEN nullif(trim(substr(t, strpos(t, num) + length(num))), '') END AS uom
FROM q
"""

CLASSIFY_NOTICES_SQL = """
WITH r AS (SELECT trim(key) AS kw, trim(value) AS v, line_no,
             row_number() OVER (PARTITION BY trim(key) ORDER BY line_no) AS rn
           FROM (SELECT DISTINCT * FROM crosswalks) WHERE file_name = 'notice_type_keywords.csv'
             AND NOT (line_no = 1 AND trim(key) = 'keyword') AND trim(key) <> ''),
m AS (SELECT l.script_name, l.crawled_at, l.position, arg_min(r.v, r.line_no) AS v, arg_min(r.kw, r.line_no) AS kw
      FROM listing_rows l JOIN r ON r.rn = 1 AND contains(lower(l.title_text), lower(r.kw))
      GROUP BY ALL)
SELECT l.script_name, l.crawled_at, l.position,
  coalesce(try_cast(m.v AS BIGINT), CASE WHEN ends_with(l.script_name, '_ca') THEN 7 WHEN ends_with(l.script_name, '_pp') THEN 3
           WHEN ends_with(l.script_name, '_amd') THEN 16 WHEN ends_with(l.script_name, '_rei') THEN 5 ELSE 4 END) AS notice_type,
  m.kw AS matched_keyword
FROM listing_rows l LEFT JOIN m USING (script_name, crawled_at, position)
"""
