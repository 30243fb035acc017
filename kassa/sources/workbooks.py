"""XLSX workbooks: the first sheet of each file as rows, its first row the header.

Spark has no workbook source, so the files are listed with the
``binaryFile`` source and each file is parsed in its own task by
``mapInPandas``, streaming the sheet XML.  A sheet holds at most 1,048,576
rows, so one task's work is bounded by the format; many workbooks spread over
many tasks.  Every cell comes out as text and is cast to the requested
schema in Spark; numeric cells in date or timestamp columns are read as
spreadsheet serial days.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL = re.compile(r"([A-Z]+)(\d+)")
_NUMERIC = r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"
# Day zero of spreadsheet serial dates.
_EPOCH = "1899-12-30 00:00:00"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_NS}t")) for si in root.iter(f"{_NS}si")]


def sheet_rows(data: bytes):
    """Rows of the first sheet as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet(z)) as fh:
            for _, el in ET.iterparse(fh, events=("end",)):
                if el.tag != f"{_NS}row":
                    continue
                cells = {}
                for c in el.iter(f"{_NS}c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                    else:
                        v = c.find(f"{_NS}v")
                        value = None if v is None else v.text
                        if value is not None and kind == "s":
                            value = strings[int(value)]
                        elif value is not None and kind == "b":
                            value = "true" if value == "1" else "false"
                    ref = _CELL.match(c.get("r", ""))
                    idx = _column_index(ref.group(1)) if ref else len(cells)
                    cells[idx] = value
                el.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def _parse_files(names: list[str]):
    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, None)
                if header is None:
                    continue
                where = {h.strip() if isinstance(h, str) else h: i for i, h in enumerate(header)}
                missing = [n for n in names if n not in where]
                if missing:
                    raise ValueError(f"{path}: header lacks {missing}")
                idx = [where[n] for n in names]
                out = [[(r[i] if i < len(r) else None) for i in idx] for r in rows]
                frame = pd.DataFrame(out, columns=names, dtype="object")
                frame["source_path"] = path
                yield frame

    return parse


def _cast(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        serial = F.lit(_EPOCH).cast("timestamp_ntz") + F.make_interval(
            secs=F.when(text.rlike(_NUMERIC), F.round(text.cast("double") * 86400, 6))
        )
        value = F.when(text.rlike(_NUMERIC), serial).otherwise(text.try_cast("timestamp_ntz"))
        return value.cast(dtype)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # Spreadsheets store whole numbers as numbers, which may come as "5.0".
        return F.coalesce(text.try_cast(dtype), text.try_cast("decimal(38,10)").try_cast(dtype))
    return text.try_cast(dtype)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every matching workbook under ``path`` as one table of ``schema`` (header names)."""
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("source_path", T.StringType())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    parsed = files.select("path", "content").mapInPandas(_parse_files(names), text_schema)
    return parsed.select(*[_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def _letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(header: list[str], rows) -> bytes:
    """A one-sheet workbook: ``header`` as the first row, then ``rows`` (numbers as numbers, the rest as text)."""
    letters = [_letters(i) for i in range(len(header))]
    body = io.StringIO()
    body.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>')
    body.write(f'<worksheet xmlns="{_NS[1:-1]}"><sheetData>')
    for r, values in enumerate([header, *rows], start=1):
        body.write(f'<row r="{r}">')
        body.write("".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values)))
        body.write("</row>")
    body.write("</sheetData></worksheet>")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_NS[1:-1]}" xmlns:r="{_REL_NS[1:-1]}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", body.getvalue())
    return out.getvalue()
