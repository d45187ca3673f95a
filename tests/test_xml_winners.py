"""Winners of eForms notices, counted within the document and listed by joins."""

import time

from procurelake.plans import xml_ingest


def test_a_notice_of_many_winners_is_counted_in_time(spark):
    # A made-up notice of 1,500 lots; every third company is listed twice, and a tender may share its party with others.
    n = 1500
    tenders = "".join(f"<LotTender><ID>TEN-{i}</ID><TenderingParty><ID>TPA-{i // 2}</ID></TenderingParty><TenderLot><ID>LOT-{i}</ID></TenderLot></LotTender>"
                      for i in range(n))
    parties = "".join(f"<TenderingParty><ID>TPA-{i}</ID><Tenderer><ID>ORG-{i}</ID></Tenderer><Tenderer><ID>ORG-{i + 1}</ID></Tenderer></TenderingParty>"
                      for i in range(n))
    companies = "".join(f"<Organization><Company><PartyIdentification><ID>ORG-{i}</ID></PartyIdentification><PartyName><Name>Maker {i}</Name></PartyName>"
                        "</Company></Organization>" * (2 if i % 3 == 0 else 1) for i in range(n))
    xml = ("<ContractNotice><UBLExtensions><UBLExtension><ExtensionContent><EformsExtension>"
           f"<NoticeResult>{tenders}{parties}</NoticeResult><Organizations>{companies}</Organizations>"
           "</EformsExtension></ExtensionContent></UBLExtension></UBLExtensions></ContractNotice>")
    docs = spark.createDataFrame([("made-up", xml)], "doc_id string, xml string")
    start = time.monotonic()
    found = xml_ingest.ingest_eforms(docs).first().n_winners
    assert time.monotonic() - start < 60
    assert found == xml_ingest.resolve_winners(docs).count() == 2 * n
