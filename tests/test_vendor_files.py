import csv
import io
import zipfile

from pyspark.sql import functions as F

from pvfleet.functions.parsing import parse_timestamp
from pvfleet.plans.parse import plan_entries, plan_overview
from pvfleet.plans.resolve import resolve_entries
from pvfleet.sources.excel import date_text, scan_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PARTS = {
    "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                  '<Relationship Id="r1" Type="t" Target="worksheets/sheet1.xml"/></Relationships>',
    "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>Date</t></si><si><r><t>k</t></r><r><t>Wh</t></r></si></sst>",
    "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/>'
                     '<numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/></numFmts>'
                     '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="14"/><xf numFmtId="171"/></cellXfs></styleSheet>',
    "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                                '<row><c r="A2" s="1"><v>45352.5</v></c><c r="C2" s="3"><v>1.5</v></c></row>'
                                '<row><c r="A3" s="2"><v>45352</v></c><c r="B3" t="b"><v>1</v></c></row></sheetData></worksheet>',
}


def test_workbook_cells_come_out_as_shown(spark, tmp_path):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, text in PARTS.items():
            z.writestr(name, text)
    (tmp_path / "a b.xlsx").write_bytes(data.getvalue())
    rows = scan_workbooks(spark, str(tmp_path)).orderBy("line_no")
    assert [(r.file_name, r.headers, r.cells) for r in rows.collect()] == [
        ("a b.xlsx", ["Date", "kWh"], ["2024-03-01 12:00:00", None, "1.5"]), ("a b.xlsx", ["Date", "kWh"], ["2024-03-01 00:00:00", "True"])]
    assert [r.t.hour for r in rows.select(parse_timestamp(F.col("cells")[0]).alias("t")).collect()] == [12, 0]


def test_date_numbers():
    assert date_text(1) == "1900-01-01 00:00:00" and date_text(61) == "1900-03-01 00:00:00"
    assert date_text(0.75) == "18:00:00" and date_text(0, from_1904=True) == "1904-01-01 00:00:00"


def test_a_faulty_plan_affects_only_its_own_row(spark):
    texts = ['{"files": [{"filename": "a", "ignored_columns": "Parameter", "column_mapping": {"x": "energy", "y": "timestamp", "x": "humidity"}}],'
             ' "warnings": "none"}', '{"files": [{"filename": "b"}]} trailing {x}', '{"files": [{"filename": "c"}]}', "no plan", '{"files": ']
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "reply_id long, text string, file_ids array<long>")
    rows = {r.reply_id: r for r in plan_entries(docs).collect()}
    assert [rows[i].error is None for i in range(5)] == [True, False, True, False, False]
    assert (rows[0].filename, rows[0].ignored_columns, rows[0].column_mapping) == ("a", [], {"x": "humidity", "y": "timestamp"})
    assert resolve_entries(plan_entries(docs)).count() == 2
    assert [r.parsed for r in plan_overview(docs).orderBy("reply_id").collect()] == [True, False, True, False, False]
