"""XML notices (eForms and the older dialect) to the notice model.

Each document is one row, parsed once with ``from_xml`` against the standard
element paths; its repeated parts (lots, criteria, tenders, tendering parties,
companies) are exploded into rows, so the work spreads over documents and
nothing is collected across them.
Winners are resolved by equi-joins on (document, id) - lot to tender to
tendering party to company - never by substring matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.sources.xml_notices import strip_namespaces

# eForms notice subtype codes grouped as in the feed: amendments, awards and planning
# notices; every other subtype is a call for tenders.
EFORMS_AMENDMENT_SUBTYPES = ["38", "39", "40"]
EFORMS_AWARD_SUBTYPES = ["25", "26", "27", "28", "29", "30", "31", "32", "33", "34", "35", "36", "37", "T02"]
EFORMS_PLANNING_SUBTYPES = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "T01"]

# Older-dialect document type labels and the notice type each one stands for.
LEGACY_DOCUMENT_TYPES = {
    "Additional information": 16, "Corrigendum": 16, "Corrigenda": 16,
    "Modification of a contract/concession during its term": 16, "Buyer profile": 0,
    "Call for expressions of interest": 5, "Concession award notice": 7, "Contract award notice": 7,
    "Contract notice": 4, "Design contest": 5, "Dynamic purchasing system": 4, "European company": 0,
    "European economic interest grouping (eeig)": 4, "General information": 4, "Not applicable": 4,
    "Other": 0, "Periodic indicative notice with call for competition": 3,
    "Periodic indicative notice without call for competition": 3, "Prequalification notices": 5,
    "Prior information notice with call for competition": 3,
    "Prior information notice without call for competition": 3,
    "Qualification system with call for competition": 5, "Qualification system without call for competition": 5,
    "Request for proposals": 4, "Results of design contests": 7, "Services concession": 4,
    "Subcontract notice": 4, "Voluntary ex ante transparency notice": 7, "Works concession": 4,
    "Works contracts awarded by the concessionnaire": 4,
}

# Source-name suffix of each notice type; other types are calls for tenders.
TYPE_SUFFIXES = {16: "_amd", 7: "_ca", 3: "_pp"}
DEFAULT_SUFFIX = "_spn"
# Contract-nature words and the contract type they give, tested in this order.
CONTRACT_WORDS = [("service", "Service"), ("suppl", "Supply"), ("works", "Works")]
PRICE_WORDS = ["price", "cost"]


def source_name(prefix: str, notice_type: Column) -> Column:
    out = F.concat(F.lit(prefix), F.lit(DEFAULT_SUFFIX))
    for t, suffix in TYPE_SUFFIXES.items():
        out = F.when(notice_type == t, F.concat(F.lit(prefix), F.lit(suffix))).otherwise(out)
    return out


def contract_type(text: Column) -> Column:
    lowered = F.lower(text)
    out = None
    for word, label in CONTRACT_WORDS:
        cond = lowered.contains(word)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def first_date(text: Column) -> Column:
    """Date of 'YYYY-MM-DD' or 'YYYYMMDD' text (zone suffixes ignored)."""
    dashed = F.regexp_extract(text, r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1)
    compact = F.regexp_extract(text, r"^([0-9]{8})", 1)
    return F.coalesce(F.try_to_timestamp(F.nullif(dashed, F.lit("")), F.lit("y-M-d")),
                      F.try_to_timestamp(F.nullif(compact, F.lit("")), F.lit("yyyyMMdd"))).cast("timestamp_ntz")


def _weight(text: Column) -> Column:
    """Integer part of a weight such as '60', '60.0' or '60 %'."""
    return F.regexp_extract(text, r"([0-9]+)", 1).try_cast("bigint")


def _is_price(title: Column) -> Column:
    cond = F.lit(False)
    for w in PRICE_WORDS:
        cond = cond | F.coalesce(F.lower(title).contains(w), F.lit(False))
    return cond


def _well_formed(xml: Column) -> Column:
    parsed = F.from_xml(xml, "_corrupt_record string", {"mode": "PERMISSIVE"})
    return xml.isNotNull() & parsed["_corrupt_record"].isNull()


def prepare(xml_docs: DataFrame, id_col: str = "doc_id", xml_col: str = "xml") -> DataFrame:
    """Well-formed documents only, namespaces stripped (XPath would fail on the others)."""
    docs = xml_docs.select(F.col(id_col).alias("doc_id"), strip_namespaces(F.col(xml_col)).alias("xml"))
    return docs.filter(_well_formed(F.col("xml")))


def malformed(xml_docs: DataFrame, id_col: str = "doc_id", xml_col: str = "xml") -> DataFrame:
    """Documents set aside because they are not well-formed XML."""
    return xml_docs.filter(~_well_formed(F.col(xml_col))).select(F.col(id_col).alias("doc_id"),
                                                                 F.col(xml_col).alias("xml"))


# eForms parts read by the jobs, at their standard paths (prefixes stripped).
ID = "struct<_VALUE:string,_schemeName:string>"
CODE = "struct<_VALUE:string,_listName:string>"
CLASSIFICATION = f"array<struct<ItemClassificationCode:{CODE}>>"
PERIOD = "struct<DurationMeasure:struct<_VALUE:string,_unitCode:string>>"
CRITERION = ("array<struct<AwardingCriterionTypeCode:" + CODE + ", UBLExtensions:struct<UBLExtension:struct<"
             "ExtensionContent:struct<EformsExtension:struct<AwardCriterionParameter:array<struct<"
             "ParameterNumeric:string>>>>>>>>")
EFORMS_SCHEMA = (
    "NoticeLanguageCode string, "
    "UBLExtensions struct<UBLExtension:struct<ExtensionContent:struct<EformsExtension:struct<"
    "NoticeSubType:struct<SubTypeCode:" + CODE + ">, "
    "Publication:struct<NoticePublicationID:" + ID + ", GazetteID:" + ID + ", PublicationDate:string>, "
    "NoticeResult:struct<LotTender:array<struct<ID:" + ID + ", TenderingParty:struct<ID:" + ID + ">, "
    "TenderLot:struct<ID:" + ID + ">>>, TenderingParty:array<struct<ID:" + ID + ", Tenderer:array<struct<ID:" + ID + ">>>>>, "
    "Organizations:struct<Organization:array<struct<Company:struct<PartyIdentification:struct<ID:" + ID + ">, "
    "PartyName:struct<Name:string>>>>>>>>>, "
    "ContractingParty struct<Party:struct<PartyName:struct<Name:string>, PostalAddress:struct<Country:struct<"
    "IdentificationCode:" + CODE + ">>, Contact:struct<Name:string, ElectronicMail:string>>>, "
    "TenderingProcess struct<ProcedureCode:" + CODE + ", TenderSubmissionDeadlinePeriod:struct<EndDate:string, EndTime:string>>, "
    "ProcurementProject struct<Name:string, Description:string, ProcurementTypeCode:" + CODE + ", "
    "MainCommodityClassification:" + CLASSIFICATION + ", PlannedPeriod:" + PERIOD + ">, "
    "ProcurementProjectLot array<struct<ID:" + ID + ", TenderingTerms:struct<AwardingTerms:struct<AwardingCriterion:"
    "struct<SubordinateAwardingCriterion:" + CRITERION + ">>>, ProcurementProject:struct<Name:string, "
    "Description:string, MainCommodityClassification:" + CLASSIFICATION + ", PlannedPeriod:" + PERIOD + ">>>")


def _v(c: Column) -> Column:
    """Text of an element read as struct<_VALUE, attributes...>."""
    return F.nullif(F.trim(c["_VALUE"]), F.lit(""))


def _t(c: Column) -> Column:
    return F.nullif(F.trim(c), F.lit(""))


def _codes(arr: Column) -> Column:
    return F.transform(F.filter(F.coalesce(arr, F.array()), lambda x: _v(x["ItemClassificationCode"]).isNotNull()),
                       lambda x: _v(x["ItemClassificationCode"]))


def _duration(period: Column) -> Column:
    m = period["DurationMeasure"]
    return F.nullif(F.concat_ws(" ", _t(m["_VALUE"]), _t(m["_unitCode"])), F.lit(""))


def parse_eforms(xml_docs: DataFrame, source: str = "eu_ted") -> dict:
    """eForms documents to notice, lot, criterion and winner rows (one XML parse per document)."""
    docs = prepare(xml_docs).select("doc_id", F.from_xml("xml", EFORMS_SCHEMA).alias("p"))
    ext = F.col("p.UBLExtensions.UBLExtension.ExtensionContent.EformsExtension")
    pp = F.col("p.ProcurementProject")
    party = F.col("p.ContractingParty.Party")
    subtype = _v(ext["NoticeSubType"]["SubTypeCode"])
    notice_type = (F.when(subtype.isin(EFORMS_AMENDMENT_SUBTYPES), 16)
                   .when(subtype.isin(EFORMS_AWARD_SUBTYPES), 7)
                   .when(subtype.isin(EFORMS_PLANNING_SUBTYPES), 3)
                   .otherwise(4)).cast("bigint")
    period = F.col("p.TenderingProcess.TenderSubmissionDeadlinePeriod")
    end_time = F.regexp_extract(period["EndTime"], r"([0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    deadline = F.try_to_timestamp(
        F.concat_ws(" ", F.regexp_extract(period["EndDate"], r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1),
                    F.coalesce(F.nullif(end_time, F.lit("")), F.lit("00:00:00"))),
        F.lit("y-M-d HH:mm:ss")).cast("timestamp_ntz")
    cpvs = _codes(pp["MainCommodityClassification"])
    title = _t(pp["Name"])
    notices = docs.select(
        "doc_id", notice_type.alias("notice_type"), subtype.alias("subtype"),
        _v(ext["Publication"]["NoticePublicationID"]).alias("notice_no"),
        first_date(ext["Publication"]["PublicationDate"]).alias("publish_date"),
        _v(ext["Publication"]["GazetteID"]).alias("related_tender_id"),
        title.alias("local_title"), title.alias("notice_title"),
        _t(pp["Description"]).alias("notice_summary_english"),
        _v(pp["ProcurementTypeCode"]).alias("contract_type_actual"),
        _t(F.col("p.NoticeLanguageCode")).alias("main_language"),
        _v(F.col("p.TenderingProcess.ProcedureCode")).alias("type_of_procedure_actual"),
        _duration(pp["PlannedPeriod"]).alias("contract_duration"), deadline.alias("notice_deadline"),
        _t(party["PartyName"]["Name"]).alias("org_name"),
        _v(party["PostalAddress"]["Country"]["IdentificationCode"]).alias("org_country"),
        _t(party["Contact"]["Name"]).alias("contact_person"),
        _t(party["Contact"]["ElectronicMail"]).alias("org_email"),
        cpvs.alias("cpv_codes"), F.array_join(cpvs, ",").alias("cpv_at_source"),
        _winner_count(ext).alias("n_winners"),
        F.coalesce(F.size("p.ProcurementProjectLot"), F.lit(0)).alias("n_lots"),
        F.aggregate(F.coalesce(F.col("p.ProcurementProjectLot"), F.array()), F.lit(0),
                    lambda acc, lot: acc + F.coalesce(F.size(
                        lot["TenderingTerms"]["AwardingTerms"]["AwardingCriterion"]["SubordinateAwardingCriterion"]),
                        F.lit(0))).alias("n_criteria"))
    notices = notices.withColumn("script_name", source_name(source, F.col("notice_type"))) \
        .withColumn("notice_contract_type", contract_type(F.col("contract_type_actual"))) \
        .withColumn("procurement_method", F.lit(2).cast("bigint"))

    lot_rows = docs.select("doc_id", F.posexplode("p.ProcurementProjectLot").alias("_i", "lot"))
    lp = F.col("lot.ProcurementProject")
    lot_cpvs = _codes(lp["MainCommodityClassification"])
    lots = lot_rows.select(
        "doc_id", (F.col("_i") + 1).cast("bigint").alias("lot_number"), _v(F.col("lot.ID")).alias("lot_actual_number"),
        _t(lp["Name"]).alias("lot_title"), _t(lp["Description"]).alias("lot_description"),
        _duration(lp["PlannedPeriod"]).alias("contract_duration"), lot_cpvs.alias("lot_cpvs"),
        F.array_join(lot_cpvs, ",").alias("lot_cpv_at_source"),
        F.col("lot.TenderingTerms.AwardingTerms.AwardingCriterion.SubordinateAwardingCriterion").alias("_crit"))
    crit = lots.select("doc_id", "lot_actual_number", F.posexplode("_crit").alias("_c", "c"))
    params = F.col("c.UBLExtensions.UBLExtension.ExtensionContent.EformsExtension.AwardCriterionParameter")
    criteria = crit.select(
        "doc_id", "lot_actual_number", (F.col("_c") + 1).cast("int").alias("crit_no"),
        _v(F.col("c.AwardingCriterionTypeCode")).alias("lot_criteria_title"),
        _weight(params[0]["ParameterNumeric"]).alias("lot_criteria_weight")) \
        .withColumn("lot_is_price_related", _is_price(F.col("lot_criteria_title")))
    return {"notices": notices, "lots": lots.drop("_crit"), "lot_criteria": criteria,
            "awards": _winners(docs)}


def _winner_count(ext: Column) -> Column:
    """Number of (lot tender, company) matches inside one document, by equal ids.

    The same chain as ``resolve_winners`` evaluated on the document's own
    arrays (repeated parties and companies count once), so counting needs no
    join across documents.  The ids are read once for each document: what a
    lambda computes itself is computed again for every element.
    """
    parties = F.array_distinct(F.coalesce(ext["NoticeResult"]["TenderingParty"], F.array()))
    orgs = F.array_distinct(F.coalesce(ext["Organizations"]["Organization"], F.array()))
    tenders = F.coalesce(ext["NoticeResult"]["LotTender"], F.array())
    members = F.flatten(F.transform(parties, lambda tp: F.transform(
        F.coalesce(tp["Tenderer"], F.array()), lambda tr: F.struct(_v(tp["ID"]).alias("party"), _v(tr["ID"]).alias("org")))))
    ids = F.struct(F.transform(tenders, lambda t: _v(t["TenderingParty"]["ID"])).alias("parties"), members.alias("members"),
                   F.transform(orgs, lambda o: _v(o["Company"]["PartyIdentification"]["ID"])).alias("orgs"))

    def matches(found, wanted):
        return F.size(F.filter(found, lambda x: x == wanted))

    return F.transform(F.array(ids), lambda d: F.aggregate(
        d["members"], F.lit(0), lambda n, m: n + matches(d["parties"], m["party"]) * matches(d["orgs"], m["org"])))[0]


def _winners(docs: DataFrame) -> DataFrame:
    """Winners per lot: LotTender -> TenderingParty -> Tenderer -> Company, matched by equal ids."""
    ext = F.col("p.UBLExtensions.UBLExtension.ExtensionContent.EformsExtension")
    tenders = docs.select("doc_id", F.explode(ext["NoticeResult"]["LotTender"]).alias("t")).select(
        "doc_id", _v(F.col("t.ID")).alias("tender_id"), _v(F.col("t.TenderingParty.ID")).alias("party_id"),
        _v(F.col("t.TenderLot.ID")).alias("lot_id"))
    parties = docs.select("doc_id", F.explode(ext["NoticeResult"]["TenderingParty"]).alias("tp")).select(
        "doc_id", _v(F.col("tp.ID")).alias("party_id"), F.explode("tp.Tenderer").alias("tr")).select(
        "doc_id", "party_id", _v(F.col("tr.ID")).alias("org_id")).distinct()
    companies = docs.select("doc_id", F.explode(ext["Organizations"]["Organization"]).alias("o")).select(
        "doc_id", _v(F.col("o.Company.PartyIdentification.ID")).alias("org_id"),
        _t(F.col("o.Company.PartyName.Name")).alias("bidder_name")).distinct()
    return (tenders.join(parties, ["doc_id", "party_id"]).join(companies, ["doc_id", "org_id"])
            .select("doc_id", "lot_id", "tender_id", "party_id", "org_id", "bidder_name"))


def resolve_winners(xml_docs: DataFrame) -> DataFrame:
    """Each lot's winners named through the tender, tendering party and company references."""
    return _winners(prepare(xml_docs).select("doc_id", F.from_xml("xml", EFORMS_SCHEMA).alias("p")))


def ingest_eforms(xml_docs: DataFrame, source: str = "eu_ted") -> DataFrame:
    """One notice row per eForms document with its lot, criterion, CPV and winner counts."""
    out = parse_eforms(xml_docs, source)["notices"]
    return out.select(
        "doc_id", "script_name", "notice_no", "notice_type", "publish_date", "notice_deadline", "local_title",
        "notice_contract_type", "org_name", "org_country", "cpv_at_source", "contract_duration",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_lots", "n_criteria", "n_winners")])


# Older-dialect parts read by the jobs; the form element (F02_2014, F03_2014, ...) is read as FORM.
# Element text is read as ``_text`` because the dialect has attributes named VALUE.
PARAGRAPHS = "struct<P:array<string>>"
CPV_CODES = "array<struct<CPV_CODE:array<struct<_CODE:string>>>>"
LEGACY_SCHEMA = (
    "TECHNICAL_SECTION struct<RECEPTION_ID:string>, "
    "CODED_DATA_SECTION struct<REF_OJS:struct<DATE_PUB:string>, NOTICE_DATA:struct<NO_DOC_OJS:string, "
    "LG_ORIG:string, ISO_COUNTRY:struct<_VALUE:string>>, CODIF_DATA:struct<"
    "TD_DOCUMENT_TYPE:struct<_text:string,_CODE:string>, NC_CONTRACT_NATURE:struct<_text:string,_CODE:string>, "
    "PR_PROC:struct<_text:string,_CODE:string>>>, "
    "FORM_SECTION struct<FORM:struct<CONTRACTING_BODY:struct<ADDRESS_CONTRACTING_BODY:struct<OFFICIALNAME:string, "
    "E_MAIL:string>>, OBJECT_CONTRACT:struct<TITLE:" + PARAGRAPHS + ", SHORT_DESCR:" + PARAGRAPHS + ", "
    "CPV_MAIN:" + CPV_CODES + ", OBJECT_DESCR:array<struct<LOT_NO:string, TITLE:" + PARAGRAPHS + ", "
    "SHORT_DESCR:" + PARAGRAPHS + ", CPV_ADDITIONAL:" + CPV_CODES + ", DURATION:struct<_text:string,_TYPE:string>, "
    "AC:struct<AC_QUALITY:array<struct<AC_CRITERION:string, AC_WEIGHTING:string>>, "
    "AC_PRICE:struct<AC_WEIGHTING:string>>>>>, "
    "AWARD_CONTRACT:array<struct<LOT_NO:string, AWARDED_CONTRACT:struct<CONTRACTORS:struct<CONTRACTOR:array<"
    "struct<ADDRESS_CONTRACTOR:struct<OFFICIALNAME:string>>>>, VALUES:struct<VAL_TOTAL:struct<_text:string,"
    "_CURRENCY:string>>>>>>>")


def _x(c: Column) -> Column:
    """Text of an older-dialect element read as struct<_text, attributes...>."""
    return F.nullif(F.trim(c["_text"]), F.lit(""))


def _paragraphs(c: Column) -> Column:
    return F.nullif(F.trim(F.array_join(F.coalesce(c["P"], F.array()), " ")), F.lit(""))


def _cpv_list(c: Column) -> Column:
    codes = F.flatten(F.transform(F.coalesce(c, F.array()), lambda g: F.coalesce(g["CPV_CODE"], F.array())))
    return F.filter(F.transform(codes, lambda x: _t(x["_CODE"])), lambda x: x.isNotNull())


def parse_legacy(xml_docs: DataFrame, source: str = "eu_ted") -> dict:
    """Older-dialect documents to notice, lot, criterion and award rows (one XML parse each); UK becomes GB."""
    prepared = prepare(xml_docs)
    renamed = F.regexp_replace(F.col("xml"), r"<(/?)F[0-9]{2}_[0-9]{4}\b", "<$1FORM")
    docs = prepared.select("doc_id", F.from_xml(renamed, LEGACY_SCHEMA, {"valueTag": "_text"}).alias("p"),
                           F.col("xml").rlike(r"<LOT_DIVISION[\s/>]").alias("_divided"))
    codif = F.col("p.CODED_DATA_SECTION.CODIF_DATA")
    data = F.col("p.CODED_DATA_SECTION.NOTICE_DATA")
    form = F.col("p.FORM_SECTION.FORM")
    oc = form["OBJECT_CONTRACT"]
    doc_type = _x(codif["TD_DOCUMENT_TYPE"])
    type_map = F.create_map(*[v for k, t in LEGACY_DOCUMENT_TYPES.items() for v in (F.lit(k), F.lit(t))])
    notice_type = F.coalesce(F.try_element_at(type_map, doc_type), F.lit(4)).cast("bigint")
    country = F.upper(_t(data["ISO_COUNTRY"]["_VALUE"]))
    country = F.when(country.contains("UK"), F.lit("GB")).otherwise(country)
    nature = _x(codif["NC_CONTRACT_NATURE"])
    cpvs = _cpv_list(oc["CPV_MAIN"])
    notices = docs.select(
        "doc_id", notice_type.alias("notice_type"), doc_type.alias("document_type_description"),
        _t(F.col("p.TECHNICAL_SECTION.RECEPTION_ID")).alias("notice_no"),
        first_date(F.col("p.CODED_DATA_SECTION.REF_OJS.DATE_PUB")).alias("publish_date"),
        _t(data["NO_DOC_OJS"]).alias("related_tender_id"), _x(codif["PR_PROC"]).alias("type_of_procedure_actual"),
        _t(data["LG_ORIG"]).alias("main_language"), country.alias("performance_country"),
        _t(form["CONTRACTING_BODY"]["ADDRESS_CONTRACTING_BODY"]["OFFICIALNAME"]).alias("org_name"),
        _t(form["CONTRACTING_BODY"]["ADDRESS_CONTRACTING_BODY"]["E_MAIL"]).alias("org_email"),
        _paragraphs(oc["TITLE"]).alias("local_title"), _paragraphs(oc["SHORT_DESCR"]).alias("notice_summary_english"),
        nature.alias("category"), contract_type(nature).alias("notice_contract_type"),
        cpvs.alias("cpv_codes"), "_divided", oc["OBJECT_DESCR"].alias("_lots"), form["AWARD_CONTRACT"].alias("_awards"))
    lot_list = F.coalesce(F.col("_lots"), F.array())

    def criteria_of(lot):
        return F.coalesce(F.size(lot["AC"]["AC_QUALITY"]), F.lit(0)) + \
            F.when(lot["AC"]["AC_PRICE"].isNotNull(), 1).otherwise(0)

    notices = notices.withColumn("n_lots", F.when(F.col("_divided"), F.size(lot_list)).otherwise(F.lit(1))) \
        .withColumn("n_criteria", F.when(F.col("_divided"), F.aggregate(lot_list, F.lit(0), lambda a, l: a + criteria_of(l)))
                    .otherwise(F.when(F.size(lot_list) > 0, criteria_of(lot_list[0])).otherwise(F.lit(0)))) \
        .withColumn("n_awards", F.aggregate(F.coalesce(F.col("_awards"), F.array()), F.lit(0), lambda a, c: a + F.coalesce(
            F.size(c["AWARDED_CONTRACT"]["CONTRACTORS"]["CONTRACTOR"]), F.lit(0))))
    notices = notices.withColumn("script_name", source_name(source, F.col("notice_type"))) \
        .withColumn("org_country", F.col("performance_country")).withColumn("notice_title", F.col("local_title"))

    described = notices.select("doc_id", "_divided", "local_title", "notice_summary_english", "cpv_codes",
                               F.posexplode_outer("_lots").alias("_i", "lot"))
    real = described.filter("_divided AND lot IS NOT NULL")
    real_lots = real.select(
        "doc_id", (F.col("_i") + 1).cast("bigint").alias("lot_number"), _t(F.col("lot.LOT_NO")).alias("lot_actual_number"),
        _paragraphs(F.col("lot.TITLE")).alias("lot_title"), _paragraphs(F.col("lot.SHORT_DESCR")).alias("lot_description"),
        F.array_join(_cpv_list(F.col("lot.CPV_ADDITIONAL")), ",").alias("lot_cpv_codes"),
        F.lit(False).alias("is_lot_default"), F.col("lot.AC").alias("_ac"))
    # Without lot division the notice gets one default lot; its award criteria come from the first description.
    first_desc = described.filter("NOT _divided AND (_i = 0 OR _i IS NULL)")
    default_lots = first_desc.select(
        "doc_id", F.lit(1).cast("bigint").alias("lot_number"), F.lit(None).cast("string").alias("lot_actual_number"),
        F.col("local_title").alias("lot_title"), F.col("notice_summary_english").alias("lot_description"),
        F.array_join("cpv_codes", ",").alias("lot_cpv_codes"), F.lit(True).alias("is_lot_default"),
        F.col("lot.AC").alias("_ac"))
    lots = real_lots.unionByName(default_lots)
    quality = lots.select("doc_id", "lot_number", F.posexplode("_ac.AC_QUALITY").alias("_c", "q")).select(
        "doc_id", "lot_number", (F.col("_c") + 1).cast("int").alias("crit_no"),
        _t(F.col("q.AC_CRITERION")).alias("lot_criteria_title"),
        _weight(F.col("q.AC_WEIGHTING")).alias("lot_criteria_weight"), F.lit(False).alias("lot_is_price_related"))
    price = lots.filter(F.col("_ac.AC_PRICE").isNotNull()).select(
        "doc_id", "lot_number", F.lit(0).alias("crit_no"), F.lit("Price").alias("lot_criteria_title"),
        _weight(F.col("_ac.AC_PRICE.AC_WEIGHTING")).alias("lot_criteria_weight"),
        F.lit(True).alias("lot_is_price_related"))
    contracts = notices.select("doc_id", F.explode("_awards").alias("a"))
    awards = contracts.select(
        "doc_id", _t(F.col("a.LOT_NO")).alias("lot_actual_number"),
        F.explode("a.AWARDED_CONTRACT.CONTRACTORS.CONTRACTOR").alias("c"),
        _x(F.col("a.AWARDED_CONTRACT.VALUES.VAL_TOTAL")).try_cast("double").alias("grossawardvaluelc")).select(
        "doc_id", "lot_actual_number", _t(F.col("c.ADDRESS_CONTRACTOR.OFFICIALNAME")).alias("bidder_name"),
        "grossawardvaluelc")
    return {"notices": notices.drop("_lots", "_awards"), "lots": lots.drop("_ac"),
            "lot_criteria": quality.unionByName(price), "awards": awards}


def ingest_legacy_xml(xml_docs: DataFrame, source: str = "eu_ted") -> DataFrame:
    """One notice row per older-dialect document with its lot, criterion and award counts."""
    out = parse_legacy(xml_docs, source)["notices"].withColumn("is_lot_default", ~F.col("_divided"))
    return out.select(
        "doc_id", "script_name", "notice_no", "notice_type", "publish_date", "local_title", "performance_country",
        "notice_contract_type", "org_name", F.array_join("cpv_codes", ",").alias("cpv_at_source"),
        "is_lot_default", *[F.col(c).cast("bigint").alias(c) for c in ("n_lots", "n_criteria", "n_awards")])
