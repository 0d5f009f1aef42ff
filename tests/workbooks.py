"""Helpers for building minimal XLSX workbooks from raw XML."""

import zipfile
from pathlib import Path

OOXML_NAMESPACE_BASE = "http://schemas.openxmlformats.org"


def write_workbook(
    path: Path, rows_xml: str, shared_strings: str = "", properties: str = ""
) -> None:
    """Write a workbook whose first sheet is stored as sheet2.xml, with an invalid sheet1.xml that readers must ignore."""
    main_xmlns = f'xmlns="{OOXML_NAMESPACE_BASE}/spreadsheetml/2006/main"'
    relationships_ns = f"{OOXML_NAMESPACE_BASE}/officeDocument/2006/relationships"
    part_types = {
        "worksheets/sheet1.xml": "worksheet",
        "/xl/worksheets/sheet2.xml": "worksheet",
        "s.xml": "sharedStrings",
    }
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Type="{relationships_ns}/{part_types[part]}" Target="{part}"/>'
        for i, part in enumerate(part_types)
    )
    sheets_xml = '<sheets><sheet name="data" sheetId="2" r:id="r1"/><sheet name="other" sheetId="1" r:id="r0"/></sheets>'
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{properties}{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr("xl/s.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
        archive.writestr("xl/worksheets/sheet1.xml", "not even XML")
        archive.writestr(
            "xl/worksheets/sheet2.xml",
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        )


def make_text_row(*values: str) -> str:
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
        + "</row>"
    )
