"""Tests for the zip, CSV, point file and ID list readers. All test data, valid or corrupt, is synthetic."""

import io
import random
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.sources.csv_files import (
    field_count,
    read_municipality_file,
    read_registry_csv,
    parse_record_fields,
)
from firmatlas.sources.id_lists import read_id_list
from firmatlas.sources.point_files import read_point_files
from firmatlas.sources.tables import Tables
from firmatlas.sources.zip_files import (
    QuoteTracker,
    read_archive_records,
    check_archives,
    split_records,
)
from tests.brute_force import parse_csv_records, pad_or_truncate
from tests.comparison import assert_same_rows
from tests.tables import make_df, make_zip

EDGE_CASE_CSV = (
    '"01";"SÃO";""\n"02";"a;b";"x";"extra"\r\n"03";"short"\n\n"04";"say ""hi""";"z"\n"05";"end\\";"z"\n'
    '"06";"two\nlines";"nel\x85"\n07; padded ;\n#08;12" pipe;\\\n"09";"";"last"'
)
EDGE_CASE_FILES = (
    EDGE_CASE_CSV,
    "a;b;c\r\nd;e;f\ng;h;i\n",
    "a;b;c\nd;e;f\r\n\r\ng;h;i\r\n",
    'a;"kept\r\nas it is";c\r\n',
    '1;TUBO 12" LTDA;"two\nlines";x\n2;b;c\n',
)

quoted_fields = st.text('a;"\r\n\x85ç\\ ').map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
csv_fields = (
    quoted_fields | st.text("aç\x85 \\", min_size=1) | st.text('a"').map("1{}".format)
)


@given(
    records=st.lists(
        st.lists(csv_fields, min_size=1, max_size=4).map(";".join), max_size=6
    ),
    line_endings=st.lists(
        st.sampled_from(["\n", "\r\n", "\n\r\n"]), min_size=6, max_size=6
    ),
    last_record=st.sampled_from(
        ["", '"closed"', 'a;""', 'a;"open\nb;c', '"', 'a";"""']
    ),
    block_bytes=st.integers(1, 40),
)
def test_record_splitting_is_independent_of_block_boundaries(
    records, line_endings, last_record, block_bytes
):
    content = ("".join(map(str.__add__, records, line_endings)) + last_record).encode(
        "latin-1"
    )
    blocks = split_records(io.BytesIO(content), block_bytes)
    assert [record for block in blocks for record in block] == records + [
        last_record
    ] * bool(last_record)
    tracker = QuoteTracker()
    for start in range(0, len(content), block_bytes):
        tracker.read(content[start : start + block_bytes])
    assert tracker.ends_inside() == (last_record not in ("", '"closed"', 'a;""'))


def test_zip_record_parsing_matches_python_csv_reader(spark):
    rng = random.Random(3)

    def make_random_field():
        quoted_text = "".join(
            rng.choices('a;"\r\n\x85ç\\ \t#\x00\x1aÿ', k=rng.randint(0, 5))
        )
        return rng.choice(
            [
                '"' + quoted_text.replace('"', '""') + '"',
                "".join(rng.choices("aç\\ #\x00", k=rng.randint(0, 3))),
            ]
        )

    random_csv = "".join(
        ";".join(make_random_field() for _ in range(rng.randint(1, 5)))
        + rng.choice(["\n", "\r\n"])
        for _ in range(3000)
    )
    members = (*EDGE_CASE_FILES, "", random_csv, ";".join(["x"] * 30_000))
    archives_df = make_df(
        spark, "href string, zip_bytes binary", [("a.zip", make_zip(*members))]
    )
    actual_df = read_archive_records(archives_df).select(
        parse_record_fields("record", "abc"), field_count("record")
    )
    expected = [
        (*pad_or_truncate(record, 3), len(record))
        for text in members
        for record in parse_csv_records(text)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    archives_df = make_df(
        spark, "href string, zip_bytes binary", [("a.zip", make_zip("a\rb;c\r\n"))]
    )
    assert read_archive_records(archives_df).select(
        parse_record_fields("record", "ab")
    ).collect() == [("a\rb", "c")]


def test_check_archives_detects_corruption(spark):
    valid_zip = make_zip(
        "first;member\n", "second;member\n", compression=zipfile.ZIP_STORED
    )
    contents = {
        "sound": valid_zip,
        "no members": make_zip(),
        "cut": valid_zip[:-30],
        "empty": b"",
        "flipped": valid_zip.replace(b"second", b"secomd"),
    }
    checked_df = check_archives(
        make_df(spark, "href string, zip_bytes binary", list(contents.items()))
    )
    actual = {
        row.href: (row.members, row.unpacked_bytes, bool(row.error))
        for row in checked_df.collect()
    }
    assert actual == dict.fromkeys(contents, (None, None, True)) | {
        "sound": (2, 27, False),
        "no members": (0, 0, False),
    }


def test_check_archives_does_not_raise_on_any_corrupt_byte(spark):
    valid_zip = make_zip("some;fields\n" * 20, "more\n")
    corrupt_zips = [
        valid_zip[:i] + bytes([valid_zip[i] ^ mask]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for mask in (1, 8, 255)
    ]
    archives_df = make_df(
        spark,
        "href string, zip_bytes binary",
        [(str(i), content) for i, content in enumerate(corrupt_zips)],
    )
    assert len(check_archives(archives_df).collect()) == len(corrupt_zips)


def test_retries_transient_storage_errors_and_reports_persistent_ones(
    spark, tmp_path, monkeypatch
):
    late_path = tmp_path / "late.zip"
    content = make_zip("a;b\n")
    # The file is missing on the first attempt and is created during the retry delay.
    monkeypatch.setattr(
        "firmatlas.sources.zip_files.time",
        SimpleNamespace(sleep=lambda _: late_path.write_bytes(content)),
    )
    paths_df = make_df(
        spark, "href string", [(str(late_path),), (str(tmp_path / "gone.zip"),)]
    ).coalesce(1)
    recovered_row, failed_row = check_archives(paths_df).collect()
    assert (recovered_row.members, recovered_row.error) == (1, None)
    assert failed_row.error.startswith("FileNotFoundError")


def test_extracted_csv_parsing_matches_python_csv_reader(spark, tmp_path):
    for i, text in enumerate(EDGE_CASE_FILES):
        (tmp_path / f"part {i}.csv").write_bytes(text.encode("latin-1"))
    actual_df = read_registry_csv(spark, str(tmp_path), "abc")
    assert_same_rows(
        actual_df.collect(),
        [
            pad_or_truncate(record, 3)
            for text in EDGE_CASE_FILES
            for record in parse_csv_records(text)
        ],
    )


def test_reads_municipality_columns_by_position(spark, tmp_path, caplog):
    path = tmp_path / "codes.csv"
    path.write_bytes(
        'ibge;siafi;Nome;Estado\n0900;5000001;"SÃO JOÃO; SUL";MS\n9X;5000002;ERRADA;MS\n'.encode(
            "latin-1"
        )
    )
    assert read_municipality_file(spark, str(path)).collect() == [
        (900, 5000001, "SÃO JOÃO; SUL", "MS")
    ]
    assert "9X" in caplog.text


def test_unions_point_files_with_different_schemas(spark, tmp_path):
    numeric_columns = {
        "COD_MUNICIPIO": ["51"],
        "CEP": [79002000.0],
        "NUM_ENDERECO": [7],
        "LATITUDE": [-20.5],
        "LONGITUDE": [-54.5],
        "X": [1],
    }
    string_columns = {
        "cod_municipio": [35],
        "cep": ["01001-000"],
        "num_endereco": ["SN"],
        "latitude": ["-23,5"],
        "longitude": ["-46"],
    }
    pq.write_table(pa.table(numeric_columns), tmp_path / "coord_MS.parquet")
    pq.write_table(
        pa.table(string_columns | {"logradouro": ["DA SÉ"]}),
        tmp_path / "coord_SP.parquet",
    )

    expected = [
        ("MS", 51, "79002000", "7", -20.5, -54.5, None),
        ("SP", 35, "01001-000", "SN", None, -46.0, "DA SÉ"),
    ]
    assert_same_rows(read_point_files(spark, str(tmp_path)).collect(), expected)
    assert (
        read_point_files(spark, str(tmp_path), ["ms", "MS"]).collect() == expected[:1]
    )


def test_missing_point_file_or_column_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"cod_municipio": [1], "cep": ["1"], "latitude": [1.0]}),
        tmp_path / "coord_MS.parquet",
    )
    with pytest.raises(FileNotFoundError, match="coord_AC"):
        read_point_files(spark, str(tmp_path), ["ac"])
    with pytest.raises(ValueError, match="num_endereco, longitude"):
        read_point_files(spark, str(tmp_path), ["MS"])


def test_table_without_data_files_raises(spark, tmp_path):
    (tmp_path / "establishments.parquet").mkdir()
    (tmp_path / "establishments.parquet" / "_SUCCESS").touch()
    for table_name in ("establishments", "companies"):
        with pytest.raises(FileNotFoundError, match=table_name):
            getattr(Tables(spark, str(tmp_path)), table_name)


def test_reads_id_list_from_active_xlsx_sheet(spark, tmp_path):
    parts = {
        "xl/workbook.xml": '<workbook xmlns="m" xmlns:r="r"><bookViews><workbookView activeTab="1"/></bookViews>'
        '<sheets><sheet r:id="a"/><sheet r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/one.xml"/>'
        '<Relationship Id="b" Target="worksheets/two.xml"/></Relationships>',
        "xl/sharedStrings.xml": '<sst xmlns="m"><si><t>CNPJ</t></si>'
        "<si><r><t>Aço </t></r><r><t>Forte</t></r></si></sst>",
        "xl/worksheets/one.xml": '<worksheet xmlns="m"><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/two.xml": '<worksheet xmlns="m"><sheetData><row><c r="A1" t="s"><v>0</v></c></row>'
        '<row><c r="A2"><v>1.1222333000181E13</v></c><c r="C2"><v>5</v></c></row>'
        '<row><c r="B3" t="s"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t>00.000.001/0001-00</t></is></c></row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(tmp_path / "ids.xlsx", "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(name, content)
    expected = [
        ("CNPJ", None),
        ("11222333000181", None),
        (None, "Aço Forte"),
        ("00.000.001/0001-00", None),
    ]
    assert read_id_list(spark, str(tmp_path / "*.xlsx")).collect() == expected


def test_reads_id_list_from_csv_and_parquet(spark, tmp_path):
    (tmp_path / "ids.csv").write_bytes("00000001000100;Aço\n2\n".encode("latin-1"))
    pq.write_table(pa.table({"tax id": [11222333000181]}), tmp_path / "ids.parquet")
    assert read_id_list(spark, str(tmp_path / "ids.csv")).collect() == [
        ("00000001000100", "Aço"),
        ("2", None),
    ]
    assert read_id_list(spark, str(tmp_path / "ids.parquet")).collect() == [
        ("11222333000181", None)
    ]
