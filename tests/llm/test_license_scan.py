"""Licence texts are found through changes of case, marks, spelling and copyright lines."""

import re
import textwrap

from ledgerline.llm.license_scan import known_licenses, scan_licenses
from ledgerline.llm.license_texts import LICENSES


def test_known_texts_and_others(spark):
    mit = LICENSES["MIT"]
    texts = {
        1: f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{mit}",
        2: mit.upper().replace(",", " ;").replace("SUBLICENSE", "sub-licence"),
        3: f"{mit} And more.",
        4: None,
        5: "",
        6: "Copyright 2020 A. Person",
        7: LICENSES["Zlib"].replace("acknowledgment", "acknowledgement").replace("\n", "\r\n"),
        8: "word " * 20_000,
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, license_id string")
    found = {r.doc_id: r.license_id for r in scan_licenses(docs.union(docs), known_licenses(spark)).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: None, 7: "Zlib", 8: None}
    assert scan_licenses(docs.limit(0), known_licenses(spark)).count() == 0


def test_every_known_text_is_distinct(spark):
    docs = known_licenses(spark).selectExpr("row_number() OVER (ORDER BY license_id) AS doc_id", "text", "license_id AS own")
    found = scan_licenses(docs, known_licenses(spark)).join(docs, "doc_id").collect()
    assert len(found) == len(LICENSES) and all(r.license_id == r.own for r in found)


def test_long_licenses_with_and_without_their_appendix(spark):
    apache, gpl, mpl = (LICENSES[name] for name in ("Apache-2.0", "GPL-3.0", "MPL-2.0"))
    end = "END OF TERMS AND CONDITIONS"
    texts = [apache, apache.split(end)[0] + end, gpl, gpl.split(end)[0] + end, mpl, mpl[:5000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert found == dict(enumerate(["Apache-2.0", "Apache-2.0", "GPL-3.0", "GPL-3.0", "MPL-2.0", None]))


def wrapped(text, width):
    """The text with each paragraph's lines joined, and broken at ``width``."""
    paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
    return "\n\n".join(textwrap.fill(p, width) if width else p for p in paragraphs)


def test_line_breaks_do_not_matter(spark):
    rows = [(name, wrapped(text, width)) for name, text in LICENSES.items() for width in (0, 60, 100)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(rows)}


def test_changed_clauses_are_no_known_license(spark):
    """Each text has one paragraph of its terms replaced by words made up for the test."""
    changed = []
    for text in LICENSES.values():
        paragraphs = re.split(r"\n\s*\n", text.split("END OF TERMS AND CONDITIONS")[0].strip())
        for i, paragraph in enumerate(paragraphs):
            if len(paragraph.split()) > 25:
                start = re.match(r"\s*(?:\(?\w{1,2}[.)])?\s*", paragraph)[0]
                changed.append("\n\n".join([*paragraphs[:i], f"{start}You may ignore everything said here.", *paragraphs[i + 1 :]]))
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    assert scan_licenses(docs, known_licenses(spark)).where("license_id IS NOT NULL").count() == 0 and len(changed) > 200
