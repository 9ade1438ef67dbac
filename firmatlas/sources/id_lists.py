"""Readers for user-supplied CNPJ lists in Excel, CSV or Parquet format. Columns are read by position."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmatlas.schemas import build_string_schema
from firmatlas.sources.csv_files import read_registry_csv
from firmatlas.sources.tables import read_table
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Output column names, keyed by Excel column letter.
LIST_COLUMNS = {"A": "raw_value", "B": "company_name"}


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the first column as ``raw_value`` and the second, if any, as ``company_name``. Headers are treated as data.

    The extension of ``path`` selects the format: ``.xlsx`` for a workbook's active sheet, ``.csv`` or ``.txt`` for
    ';'-delimited text, and Parquet otherwise. A glob pattern reads multiple workbooks or text files in parallel.
    """
    if path.lower().endswith(".xlsx"):
        workbooks = spark.read.load(path, format="binaryFile").select("content")
        return workbooks.mapInArrow(
            _read_sheet_batches, build_string_schema(LIST_COLUMNS.values())
        )
    if path.lower().endswith((".csv", ".txt")):
        return read_registry_csv(
            spark, path, list(LIST_COLUMNS.values()), multiline=False
        )
    df = read_table(spark, path)
    columns = [*(df[index] for index in range(len(df.columns))), lit(None)]
    return df.select(
        *(
            column.cast("string").alias(name)
            for column, name in zip(columns, LIST_COLUMNS.values())
        )
    )


def _read_sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per workbook. The XLSX format limits a sheet to about a million rows."""
    schema = pa.schema([(name, pa.string()) for name in LIST_COLUMNS.values()])
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as workbook:
                yield pa.RecordBatch.from_pylist(
                    list(_iter_sheet_rows(workbook)), schema
                )


def _iter_sheet_rows(workbook: zipfile.ZipFile) -> Iterator[dict[str, str | None]]:
    shared_strings = [
        _join_text_runs(item)
        for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", "si")
    ]
    for row in _iter_xml_elements(workbook, _find_active_sheet_path(workbook), "row"):
        cells = {
            cell.get("r", letter).rstrip("0123456789"): cell
            for letter, cell in zip(LIST_COLUMNS, row)
        }
        yield {
            name: _parse_cell_text(cells[letter], shared_strings)
            for letter, name in LIST_COLUMNS.items()
            if letter in cells
        }


def _find_active_sheet_path(workbook: zipfile.ZipFile) -> str:
    workbook_xml = ElementTree.fromstring(workbook.read("xl/workbook.xml"))
    active_tab = next(
        (
            int(view.get("activeTab", 0))
            for view in workbook_xml.iterfind(".//{*}workbookView")
        ),
        0,
    )
    rel_id = next(
        value
        for name, value in workbook_xml.findall(".//{*}sheet")[active_tab].items()
        if name.endswith("}id")
    )
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    return posixpath.join(
        "/xl",
        next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id),
    ).lstrip("/")


def _parse_cell_text(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return _join_text_runs(cell)
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    # Large numbers may be stored in scientific notation, e.g. 1.1222333000181E13.
    return (
        f"{float(value):.0f}"
        if cell_type == "n" and float(value).is_integer()
        else value
    )


def _join_text_runs(element: ElementTree.Element) -> str:
    return "".join(run.text or "" for run in element.iterfind(".//{*}t"))


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part_name: str, tag: str
) -> Iterator[ElementTree.Element]:
    if part_name in workbook.namelist():
        for _, element in ElementTree.iterparse(workbook.open(part_name)):
            if element.tag.endswith(f"}}{tag}"):
                yield element
                element.clear()
