"""Column expressions for the notice code domains and composed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML feed labels of notice_type codes 0..16; any other value is "others".
XML_TYPE_LABELS = ["others", "pn", "gpn", "pp", "spn", "rei", "ppn", "ca", "rfc",
                   "anc", "prj", "vc", "grn", "acq", "mrg", "rpt", "amd"]

# Procurement method codes 0..2; any other value has no label.
METHOD_LABELS = ["national", "international", "other"]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_type_label(notice_type) -> Column:
    """notice_type code to its XML label; null and out-of-domain codes give 'others'."""
    t = _as_col(notice_type)
    labels = F.array(*[F.lit(x) for x in XML_TYPE_LABELS])
    return F.coalesce(
        F.when(t.between(0, len(XML_TYPE_LABELS) - 1),
               F.element_at(labels, (t + 1).cast("int"))),
        F.lit("others"))


def feed_document_type(notice_type) -> Column:
    """Client-feed documentType: planning 1, calls 2, awards 3, amendments 4, else 0."""
    t = _as_col(notice_type)
    return (F.when(t.isin(2, 3), 1)
            .when(t.isin(4, 5, 6, 8), 2)
            .when(t == 7, 3)
            .when(t == 16, 4)
            .otherwise(0)).cast("int")


def health_bucket(notice_type) -> Column:
    """Bucket used by the daily health counts: spn, rei, ca, pp, prj or other."""
    t = _as_col(notice_type)
    return (F.when(t.isin(4, 9), "spn")
            .when(t.isin(5, 6, 8), "rei")
            .when(t == 7, "ca")
            .when(t.isin(2, 3), "pp")
            .when(t == 10, "prj")
            .otherwise("other"))


def method_label(procurement_method) -> Column:
    m = _as_col(procurement_method)
    return (F.when(m == 0, METHOD_LABELS[0])
            .when(m == 1, METHOD_LABELS[1])
            .when(m == 2, METHOD_LABELS[2]))


def tender_id(script_name="script_name", notice_no="notice_no", posting_id="posting_id") -> Column:
    """``source_number_postingid``; an empty or null number and a null source are left out."""
    no = _as_col(notice_no)
    return F.concat_ws("_", _as_col(script_name),
                       F.when(no != "", no),
                       _as_col(posting_id).cast("string"))


def not_deleted(completed_steps="completed_steps") -> Column:
    """True unless completed_steps says deleted, in any case; null counts as not deleted."""
    s = _as_col(completed_steps)
    return s.isNull() | (F.lower(s) != "deleted")


def cpv_code(code) -> Column:
    """The eight digits of a CPV code as stored, without its check digit and with a lost leading zero; null for other texts."""
    digits = F.regexp_extract(F.trim(_as_col(code)), r"^([0-9]{7,8})(?:-[0-9])?$", 1)
    return F.when(digits != "", F.lpad(digits, 8, "0"))
