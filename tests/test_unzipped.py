"""Test that unzipped version folders, read from a block table or from disk, import the same data as their archives."""

import io
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fieldaudit.jobs import importing
from fieldaudit.queries import exports as queries
from fieldaudit.sources.archives import ZippedExports
from fieldaudit.sources.exports import ALL_EXPORTS
from fieldaudit.sources.prepared import PreparedStore
from fieldaudit.sources.unzipped import blocks_to_line_chunks, create_unzipped_source
from fieldaudit.sources.workbooks import read_options
from tests import made_up
from tests.support import assert_same_rows, configured, get_dirty_data_folder, to_pandas


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a synthetic XLSX workbook whose first sheet is not stored in sheet1.xml."""
    relationships_xml = '<Relationship Id="a" Type="x/worksheet" Target="/xl/b.xml"/>'
    relationships_xml += '<Relationship Id="s" Type="x/sharedStrings" Target="s.xml"/>'
    return made_up.make_zip(
        {
            "xl/worksheets/sheet1.xml": "<worksheet/>",
            "xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet r:id="a"/><sheet r:id="z"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
            "xl/b.xml": f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>',
            "xl/s.xml": f"<sst>{shared_strings_xml}</sst>",
        }
    )


HEADER_ROW_XML = '<row><c r="B1" t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c><c t="s"><v>1</v></c></row>'
SHARED_STRINGS_XML = (
    "<si><t>text</t></si><si><r><t>i</t></r><r><t>d</t></r><rPh><t>sound</t></rPh></si>"
)


@pytest.fixture(scope="module")
def folders() -> dict[tuple[str, str], dict[str, bytes]]:
    files_by_version = defaultdict(lambda: defaultdict(bytes))
    for block in (
        pq.read_table(f"{get_dirty_data_folder()}/unzipped_files.parquet")
        .sort_by("byte_offset")
        .to_pylist()
    ):
        survey, *path_parts = block["file_path"].split("/", 2)
        if len(path_parts) == 2:
            files_by_version[survey, path_parts[0]][path_parts[1]] += block[
                "block_bytes"
            ]
    return files_by_version


def test_read_options_keeps_only_rows_with_integer_ids():
    cells = [
        ("<v>2.50</v>", "><v>7.0</v>"),
        ("", ' t="inlineStr"><is><t>-07</t></is>'),
        ("<v>1e3</v>", "><v>7</v>"),
    ]
    cells += [("", f"><v>{code}</v>") for code in (1.5, 2**31)] + [
        ("", ' t="str"><v>+1</v>'),
        ("<v>1</v>", ">"),
    ]
    rows_xml = "".join(
        f'<row><c r="B2">{title}</c><c r="AA2"{code}</c></row>' for title, code in cells
    )
    assert read_options(
        make_workbook(HEADER_ROW_XML + rows_xml, SHARED_STRINGS_XML)
    ) == [["7", "2.5"], ["-07", None], ["7", "1000"]]
    with pytest.raises(ValueError, match="id"):
        read_options(make_workbook(rows_xml))


def test_lines_are_reassembled_across_block_boundaries(spark, any_size):
    lines = ["é\t😀", "", "x" * 50, "last"]
    content = "\r\n".join(["a\tb", *lines]).encode("utf-8-sig")
    files = {
        f"{block_size}{ending}": (content + ending, block_size)
        for block_size in (1, 3, 7, 999)
        for ending in (b"", b"\n")
    }
    blocks = [
        (name, offset, data[offset : offset + n])
        for name, (data, n) in files.items()
        for offset in range(0, len(data), n)
    ]
    chunks = to_pandas(
        blocks_to_line_chunks(
            spark.createDataFrame(
                blocks, "file_path string, byte_offset long, block_bytes binary"
            )
        )
    )
    assert set(map(tuple, chunks.header)) == {("a", "b")} and set(
        chunks.file_path
    ) == set(files)
    for _, file_chunks in chunks.dropna().groupby("file_path"):
        numbered_lines = [
            entry
            for row in file_chunks.itertuples()
            for entry in enumerate(row.text.split("\n"), row.first_row)
        ]
        assert sorted(numbered_lines) == list(enumerate(lines, 1))


def test_block_import_matches_archive_import(spark, folders, tmp_path):
    export_rows = []
    for (survey, version), files in folders.items():
        is_unpacked = "Questionnaire/content/document.json" in files
        excluded_prefix = (
            "Questionnaire/content.zip" if is_unpacked else "Questionnaire/content/"
        )
        archive = made_up.make_zip(
            {
                name: data
                for name, data in files.items()
                if not name.startswith(excluded_prefix)
            }
        )
        for export_type in ("Paradata", "Tabular"):
            export_rows.append(
                made_up.make_export_file_row(
                    f"{survey}/{version}_{export_type}_All.zip", archive
                )
            )
    store = PreparedStore(spark, tmp_path)
    source = ZippedExports(made_up.make_raw_df(spark, "export_files", export_rows))
    expected_df = importing.with_control_totals(
        importing.import_exports(source, None, store, ALL_EXPORTS), store
    )
    result = to_pandas(queries.unzipped_import(spark, get_dirty_data_folder()))
    assert_same_rows(result, expected_df.select(*result.columns))
    assert (
        set(result.status) == {"loaded", "unreadable", "unsupported"}
        and result.rejected_lines.sum() > 0
    )


def test_category_workbooks_loads_valid_files_and_rejects_invalid_ones(
    spark, folders, tmp_path
):
    expected, invalid_count = [], 0
    for version, files in folders.items():
        content = {
            name.partition("Questionnaire/content/")[2]: data
            for name, data in files.items()
        }
        try:
            if "document.json" not in content:
                archive = zipfile.ZipFile(
                    io.BytesIO(
                        files.get("Questionnaire/content.zip", made_up.make_zip({}))
                    )
                )
                content = {name: archive.read(name) for name in archive.namelist()}
        except zipfile.BadZipFile:
            content, invalid_count = {}, invalid_count + 1
        for name in (
            name
            for name in content
            if name.startswith("Categories/") and name.endswith(".xlsx")
        ):
            try:
                options = enumerate(read_options(content[name]), 1)
                expected += [
                    (*version, name[11:-5], position, int(code), title)
                    for position, (code, title) in options
                ]
            except (zipfile.BadZipFile, ValueError):
                invalid_count += 1
    result = queries.category_workbooks(
        spark, get_dirty_data_folder(), str(tmp_path / "rejects")
    ).collect()
    assert (
        sorted(result) == sorted(expected)
        and len(pq.read_table(tmp_path / "rejects")) == invalid_count > 0
    )


def test_imports_single_survey_folder_from_disk_with_its_option_lists(spark, tmp_path):
    version_dir = tmp_path / "pilot é" / "hh_1"
    for archive in (
        made_up.make_event_archive("i1", "i2"),
        made_up.make_answer_archive("i1", "i2"),
    ):
        zipfile.ZipFile(io.BytesIO(archive)).extractall(version_dir)
    document = made_up.QUESTIONNAIRE_JSON.replace(
        '"VariableName": "water"', '"VariableName": "water", "CategoriesId": "w"'
    )
    workbook = make_workbook(
        HEADER_ROW_XML + '<row><c r="AA2"><v>9</v></c></row>', SHARED_STRINGS_XML
    )
    content = {"document.json": document.encode(), "Categories/w.xlsx": workbook}
    made_up.write_files(version_dir / "Questionnaire/content", content)
    store = PreparedStore(spark, tmp_path / "store")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.sources.binaryFile.maxLength": 1000,
        },
    ):
        (row,) = importing.import_exports(
            create_unzipped_source(spark, str(version_dir.parent)), None, store
        ).collect()
    assert (row.survey_name, row.survey_version, row.event_rows) == (
        "pilot é",
        "hh_1",
        30,
    )
    assert store.tables().nodes.where(
        "variable_name = 'water'"
    ).first().answer_sequence == [9]
