"""Tests for reading and importing archives, using pure-Python reference parsers and synthetic round trips."""

import hashlib
import io
import os
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fieldaudit.jobs import importing
from fieldaudit.queries import exports as queries
from fieldaudit.sources import archives, exports, pieces
from fieldaudit.sources.archives import ZippedExports
from fieldaudit.sources.microdata import SYSTEM_COLUMNS, prepare_answers
from fieldaudit.sources.paradata import prepare_events
from fieldaudit.sources.prepared import VERSIONS, PreparedStore
from fieldaudit.sources.stata import read_stata_chunks
from fieldaudit.sources.unzipped import create_unzipped_source
from tests import made_up
from tests.made_up import make_answer_archive, make_event_archive, make_export_file_row
from tests.support import (
    assert_same_rows,
    configured,
    run_reference_query,
    get_dirty_data_folder,
)

# Dummy password used only by these tests.
PASSWORD = "sésame-7"


def unzipped(content: bytes, password: str | None) -> dict[str, bytes]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {
                name: archive.read(name, password and password.encode())
                for name in archive.namelist()
            }
    except (zipfile.BadZipFile, RuntimeError):
        return {}
    nested_members = unzipped(members.pop("Questionnaire/content.zip", b""), None)
    return members | {
        f"Questionnaire/content/{name}": data for name, data in nested_members.items()
    }


def tab_rows(content: bytes) -> list[tuple[int, dict[str, str]]]:
    header, *lines = (
        line.removesuffix("\r").split("\t")
        for line in content.decode("utf-8-sig").split("\n")
    )
    return [
        (row_number, dict(zip(header, line)))
        for row_number, line in enumerate(lines, 1)
        if len(line) == len(header)
    ]


def stata_rows(content: bytes) -> list[tuple[int, dict]]:
    pdf = pd.read_stata(
        io.BytesIO(content), convert_categoricals=False, convert_missing=True
    )
    missing_type = pd.io.stata.StataMissingValue
    pdf = pdf.map(
        lambda c: (
            c
            if not isinstance(c, missing_type)
            else -999999999 if str(c) == ".a" else ""
        )
    )
    return list(enumerate(pdf.to_dict("records"), 1))


@pytest.fixture(scope="module")
def contents() -> dict[str, dict[str, bytes]]:
    export_files = pq.read_table(
        f"{get_dirty_data_folder()}/export_files.parquet"
    ).to_pylist()
    return {
        file["file_path"]: unzipped(file["file_bytes"], file["zip_password"])
        for file in export_files
    }


@pytest.fixture(scope="module")
def versions() -> list:
    return list(
        run_reference_query("export_versions", get_dirty_data_folder()).itertuples(
            index=False
        )
    )


def test_archive_members_match_zipfile_output(spark, contents):
    expected = []
    for path in (
        run_reference_query("export_catalog", get_dirty_data_folder())
        .query("reject_reason.isna()")
        .file_path
    ):
        member_rows = [
            (path, name, True, len(data), hashlib.sha256(data).hexdigest())
            for name, data in contents[path].items()
        ]
        expected += member_rows or [(path, "", False, None, None)]
    result = queries.archive_members(spark, get_dirty_data_folder())
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_event_lines_match_reference_parser(spark, contents, versions):
    expected = []
    for version in versions:
        for _, row in tab_rows(
            contents.get(version.paradata_path, {}).get("paradata.tab", b"")
        ):
            cells = {name: cell or None for name, cell in row.items()}
            try:
                cells |= {
                    "order": int(row["order"]),
                    "timestamp_utc": datetime.fromisoformat(row["timestamp_utc"]),
                }
            except ValueError:
                continue
            if cells["interview__id"] and cells["event"]:
                expected.append(
                    (
                        *version[:2],
                        *(
                            cells | {"role": cells["role"] and int(row["role"])}
                        ).values(),
                    )
                )
    result = queries.archive_paradata(spark, get_dirty_data_folder())
    expected = pd.DataFrame(expected, columns=result.columns)
    assert_same_rows(result, expected)

    summaries = {
        row[:2]: row
        for row in queries.import_exports(spark, get_dirty_data_folder()).collect()
    }
    assert {row.status for row in summaries.values()} == {
        "loaded",
        "incomplete",
        "unreadable",
        "unsupported",
    }
    for version, rows in expected.drop_duplicates().groupby(
        ["survey_name", "survey_version"]
    ):
        assert summaries[version].event_rows == (
            len(rows) if summaries[version].status == "loaded" else None
        )


@pytest.mark.parametrize(
    ("query", "extension", "read"),
    [
        (queries.archive_tab_cells, ".tab", tab_rows),
        (queries.archive_stata_cells, ".dta", stata_rows),
    ],
)
def test_answer_cells_match_reference_parser(
    spark, contents, versions, query, extension, read
):
    def unpivot_row(row):
        data_cells = {
            name: cell
            for name, cell in row.items()
            if name not in (*SYSTEM_COLUMNS, "interview__id")
        }
        roster = ",".join(
            str(cell) for name, cell in data_cells.items() if name.endswith("__id")
        )
        for name, cell in data_cells.items():
            if cell != "" and not name.endswith("__id"):
                yield name, row["interview__id"], roster, *(
                    (cell, None) if isinstance(cell, str) else (None, cell)
                )

    result = query(spark, get_dirty_data_folder())
    expected = [
        (*version[:2], name, row_number, *cell)[: len(result.columns)]
        for version in versions
        for name, content in contents.get(version.tabular_path, {}).items()
        if name.endswith(extension) and "__" not in name
        for row_number, row in read(content)
        for cell in unpivot_row(row)
    ]
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=0
    )


def files(spark, *rows):
    return made_up.make_raw_df(spark, "export_files", rows)


def make_export_pair(path_prefix: str, *interview_ids: str, day: int = 1) -> list[dict]:
    return [
        make_export_file_row(
            f"{path_prefix}_Paradata_All.zip", make_event_archive(*interview_ids), day
        ),
        make_export_file_row(
            f"{path_prefix}_Tabular_All.zip", make_answer_archive(*interview_ids), day
        ),
    ]


def test_file_name_validation_reports_first_failed_check(spark):
    expected_reasons = {
        "s/a_b_007_SPSS_Approved.zip": None,
        "s/hh_1_Tabular_All.ZIP": "extension",
        "s_1_x/hh_Tabular_All.zip": "pieces",
        "s/hh_1234567890_tabular_All.zip": "version",
        "s/hh_1_tabular_all.zip": "format",
        "s/hh_1_Tabular_All (1).zip": "status",
    }
    rows = exports.catalog(
        files(spark, *(make_export_file_row(path, b"") for path in expected_reasons))
    ).collect()
    assert {row.file_path: row.reject_reason for row in rows} == expected_reasons
    assert {(row.survey_version, row.file_format) for row in rows} == {
        ("a_b_7", "Tabular"),
        (None, None),
    }


@pytest.mark.parametrize("stata", [False, True])
def test_imported_tables_match_tables_prepared_from_raw_rows(spark, tmp_path, stata):
    rows = made_up.events("i1") + made_up.events("i2")
    export_files = files(
        spark,
        make_export_file_row(
            "pilot/hh_1_Paradata_All.zip",
            made_up.make_encrypted_zip(
                "paradata.tab", made_up.make_event_log(rows * 2), PASSWORD
            ),
        ),
        make_export_file_row(
            "pilot/hh_1_Tabular_All.zip",
            make_answer_archive("i1", "i2", "i2", stata=stata),
        ),
    )
    store = PreparedStore(spark, tmp_path / "store")
    importing.import_exports(ZippedExports(export_files, PASSWORD), None, store)
    raw = made_up.write_raw_tables(
        spark, tmp_path / "raw", [row | {"received_at": None} for row in rows]
    )
    expected_tables = (
        raw.nodes(),
        prepare_events(raw.paradata, raw.questions()),
        prepare_answers(raw.wide, raw.questions()),
    )
    for actual, expected in zip(store.tables(), expected_tables):
        assert_same_rows(actual, expected.select(*actual.columns))


def test_unzipped_exports_read_in_splits_match_zipped_exports(spark, tmp_path):
    log = made_up.make_event_log(
        made_up.events("i1") + made_up.events("i2"), ["torn on purpose"]
    )
    export_files = {
        "a+b é/hh_1_Paradata_All": made_up.make_zip({"paradata.tab": log}),
        "a+b é/hh_1_Tabular_All": make_answer_archive("i1", "i2"),
        "c/hh_1_Paradata_All": make_event_archive("i3"),
        "c/hh_1_STATA_All": make_answer_archive("i3", stata=True),
    }
    for name, content in export_files.items():
        zipfile.ZipFile(io.BytesIO(content)).extractall(tmp_path / "exports" / name)
    zipped_df = files(
        spark,
        *(
            make_export_file_row(f"{name}.zip", content)
            for name, content in export_files.items()
        ),
    )
    zipped_store, unzipped_store = (
        PreparedStore(spark, tmp_path / name) for name in ("first", "second")
    )
    importing.import_exports(ZippedExports(zipped_df), None, zipped_store)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        importing.import_exports(
            create_unzipped_source(spark, str(tmp_path / "exports")),
            None,
            unzipped_store,
        )
    for actual, expected in zip(unzipped_store.tables(), zipped_store.tables()):
        assert_same_rows(actual, expected)
    assert [row.line_no for row in unzipped_store.rejects().collect()] == [32]


def test_rejects_account_for_every_dropped_event_line(spark, contents, versions):
    latest_paths = [
        version.paradata_path
        for version in versions
        if isinstance(version.paradata_path, str)
    ]
    rejects = queries.export_rejects(spark, get_dirty_data_folder())
    rejects = rejects.where(rejects.file_path.isin(latest_paths))
    logs = [
        contents.get(version.paradata_path, {}).get("paradata.tab")
        for version in versions
    ]
    line_count = sum(len(log.splitlines()) - 1 for log in logs if log)
    valid_count = queries.archive_paradata(spark, get_dirty_data_folder()).count()
    assert (
        rejects.where("member_path = 'paradata.tab'").count()
        == line_count - valid_count
        > 0
    )


def test_rejects_include_superseded_archives(spark, tmp_path):
    superseded_file = make_export_file_row(
        "s/hh_1_Paradata_Approved.zip", b"damaged on purpose"
    )
    export_files = made_up.table(
        "export_files", [superseded_file, *make_export_pair("s/hh_1", "i1", day=2)]
    )
    pq.write_table(export_files, tmp_path / "export_files.parquet")
    rejects = queries.export_rejects(spark, str(tmp_path)).collect()
    assert [(row.file_path, row.reason) for row in rejects] == [
        (superseded_file["file_path"], "unreadable")
    ]


def test_stata_numbers_use_shortest_decimal_string_for_their_dtype():
    columns = {
        "narrow": np.float32([0.29, 1e-7, np.nan]),
        "wide": [0.1 + 0.2, 1e22, -2.0],
    }
    columns |= {"code": np.int8([1, 2, 3]), "text": ["a", "", "é"]}
    stream = io.BytesIO()
    pd.DataFrame(columns).to_stata(stream, write_index=False, version=118)
    (chunk,) = read_stata_chunks(io.BytesIO(stream.getvalue()))
    assert chunk["rows"].to_pylist() == [
        ["0.29", "0.30000000000000004", "1", "a"],
        ["0.0000001", "1" + "0" * 22, "2", ""],
        ["", "-2", "3", "é"],
    ]


def test_archives_over_binary_file_limit_are_streamed_or_skipped(spark, tmp_path):
    large_zip = made_up.make_zip(
        {
            "paradata.tab": made_up.make_event_log(made_up.events()),
            "photo.jpg": os.urandom(9000),
        }
    )
    export_files = {
        "a+b é'/hh_1_Paradata_All.zip": large_zip,
        "a+b é'/hh_1_Binary_All.zip": bytes(9000),
    }
    export_files |= {"cut/hh_1_Paradata_All.zip": large_zip[:-30]}
    export_files |= {
        f"{survey}/hh_1_Tabular_All.zip": make_answer_archive("i1")
        for survey in ("a+b é'", "cut")
    }
    made_up.write_files(tmp_path / "exports", export_files)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": 5000}):
        source = ZippedExports.in_folder(spark, str(tmp_path / "exports"))
        summaries = importing.import_exports(
            source, None, PreparedStore(spark, tmp_path / "store")
        ).collect()
    assert {row.survey_name: row.event_rows or row.status for row in summaries} == {
        "a+b é'": 15,
        "cut": "unreadable",
    }


def test_invalid_files_and_lines_are_recorded_as_rejects(spark, tmp_path):
    # These lines and archives are corrupted on purpose.
    malformed_lines = [
        "i1\t98\tAnswerSet",
        "i1\t?\tPaused\t\t\t2024-03-01T08:00:00\t\t",
        "i1\t99\tPaused\t\t\t2024-02-30T08:00:00\t\t",
    ]
    event_archives = {
        "torn": made_up.make_zip(
            {"paradata.tab": made_up.make_event_log(made_up.events(), malformed_lines)}
        ),
        "renamed": made_up.make_zip({"paradata.tab": "id\tevent\ni1\tPaused"}),
        "locked": made_up.make_encrypted_zip("paradata.tab", b"", PASSWORD),
        "cut": make_event_archive("i1")[:-30],
        "empty": made_up.make_zip({"readme.txt": ""}),
    }
    export_files = [
        make_export_file_row("lonely/hh_1_Tabular_All.zip", b""),
        make_export_file_row("lonely/notes.txt", b""),
    ]
    for survey, archive in event_archives.items():
        export_files += [
            make_export_file_row(f"{survey}/hh_1_Paradata_All.zip", archive),
            make_export_pair(f"{survey}/hh_1", "i1")[1],
        ]
    store = PreparedStore(spark, tmp_path)
    summaries = importing.import_exports(
        ZippedExports(files(spark, *export_files)), None, store
    ).collect()
    assert {
        row.survey_name: (row.status, row.event_rows, row.unanswered_rows)
        for row in summaries
    } == {
        "torn": ("loaded", 15, 2),
        "renamed": ("loaded", 0, 2),
        "locked": ("unreadable", None, None),
        "cut": ("unreadable", None, None),
        "empty": ("unsupported", None, None),
        "lonely": ("incomplete", None, None),
    }
    assert {
        (row.file_path.split("/")[0], row.line_no, row.reason)
        for row in store.rejects().collect()
    } == {
        ("torn", 17, "cells"),
        ("torn", 18, "event_order"),
        ("torn", 19, "timestamp_utc"),
        ("renamed", 2, "header"),
        ("locked", None, "unreadable"),
        ("cut", None, "unreadable"),
        ("lonely", None, "extension"),
        ("locked", None, "unreadable version"),
        ("cut", None, "unreadable version"),
        ("empty", None, "unsupported version"),
        ("lonely", None, "incomplete version"),
    }


def test_large_log_is_chunked_at_line_boundaries(spark):
    rows = [
        made_up.events(event_order=order, parameters="é" * 900)[1]
        for order in range(1, 10_001)
    ]
    archive = made_up.make_zip(
        {"paradata.tab": made_up.make_event_log(rows, ["torn on purpose"])}
    )
    chunks = archives.unpack(
        exports.catalog(
            files(spark, make_export_file_row("s/hh_1_Paradata_All.zip", archive))
        )
    )
    assert chunks.count() == 3
    parsed_df = pieces.parse_events(chunks)
    assert pieces.filter_valid_rows(parsed_df).where(
        "length(parameters) = 900"
    ).distinct().count() == len(rows)
    assert [row.line_no for row in pieces.invalid(parsed_df).collect()] == [
        len(rows) + 2
    ]


def test_multiple_versions_require_explicit_selection(spark):
    catalog_df = exports.catalog(
        files(
            spark,
            *make_export_pair("a/hh_1"),
            *make_export_pair("a/hh_2"),
            *make_export_pair("b/hh_1"),
        )
    )
    with pytest.raises(exports.VersionChoiceError, match="of: a$"):
        exports.select_versions(catalog_df, exports.Selection())
    for selection, expected in [
        (exports.Selection(surveys=["b"]), {("b", "hh_1")}),
        (exports.Selection(versions=["hh_2"]), {("a", "hh_2")}),
    ]:
        assert {
            row[:2] for row in exports.select_versions(catalog_df, selection).collect()
        } == expected


def test_ambiguous_version_error_reports_count_of_unlisted_surveys(spark):
    versions_df = spark.range(26).selectExpr(
        "string(id div 2) AS survey_name", "string(id) AS survey_version"
    )
    with pytest.raises(exports.VersionChoiceError, match="and 3 more$"):
        exports.Selection().of(versions_df)


def test_versions_are_reused_or_replaced_atomically(spark, tmp_path, monkeypatch):
    store = PreparedStore(spark, tmp_path)

    def get_stored_interviews() -> list[set]:
        _, events, answers = store.tables()
        return [
            {(row.survey_name, row.interview__id) for row in df.collect()}
            for df in (events, answers)
        ]

    def fail_on_versions_write(table, load_id, df, **options):
        if table is VERSIONS:
            raise InterruptedError
        PreparedStore.write(store, table, load_id, df, **options)

    special_name = "007 marché=%41*"
    importing.import_exports(
        ZippedExports(files(spark, *make_export_pair(f"{special_name}/hh_1", "old"))),
        None,
        store,
    )
    newer_exports = ZippedExports(
        files(
            spark,
            *make_export_pair(f"{special_name}/hh_1", "new", day=2),
            *make_export_pair("b/hh_1", "other"),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write", fail_on_versions_write)
        importing.import_exports(newer_exports, None, store, reload=True)
    assert get_stored_interviews() == [{(special_name, "old")}] * 2
    importing.import_exports(newer_exports, None, store)
    assert get_stored_interviews() == [{(special_name, "old"), ("b", "other")}] * 2
    importing.import_exports(
        newer_exports, None, store, reload=True, versions_per_load=1
    )
    assert get_stored_interviews() == [{(special_name, "new"), ("b", "other")}] * 2
