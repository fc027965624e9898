"""Test helpers that build a small synthetic survey as raw tables and export archives."""

import io
import json
import struct
import zipfile
import zlib
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldaudit.sources.pieces import EVENT_HEADER
from fieldaudit.sources.tables import SCHEMAS, RawTables


def _make_question(
    question_type: str, name: str, codes: Sequence[int] = (), **properties
) -> dict:
    answers = [{"AnswerValue": str(code)} for code in codes]
    return {
        "$type": f"{question_type}Question",
        "VariableName": name,
        "QuestionScope": 0,
        "Answers": answers,
        **properties,
    }


QUESTIONNAIRE_JSON = json.dumps(
    {
        "Children": [
            {
                "$type": "Group",
                "Title": "Home",
                "Children": [
                    _make_question(
                        "Single", "consent", [1, 2], IsFilteredCombobox=False
                    ),
                    _make_question("Numeric", "income", IsInteger=False),
                    _make_question(
                        "MultyOptions", "assets", [1, 2, 3, -4], YesNoView=False
                    ),
                    _make_question(
                        "Single", "water", [1, 2, 3], IsFilteredCombobox=False
                    ),
                    _make_question("Text", "note"),
                    {
                        "Title": "People",
                        "Children": [_make_question("Numeric", "age", IsInteger=True)],
                    },
                    _make_question("TextList", "names"),
                    _make_question(
                        "MultyOptions",
                        "heads",
                        LinkedToRosterId="people",
                        YesNoView=False,
                    ),
                    _make_question("GpsCoordinate", "spot"),
                ],
            }
        ]
    }
)

# Events for one interview as (event, role, time, parameters). The clock is set back before the eleventh event.
_SAMPLE_EVENTS = [
    ("InterviewCreated", 1, "08:00:00", None),
    ("AnswerSet", 1, "08:00:10", "consent||1||"),
    ("AnswerSet", 1, "08:00:40", "income||1200.5||"),
    ("AnswerSet", 1, "08:01:00", "income||1250.29||"),
    ("AnswerSet", 1, "08:01:20", "assets||1, 2||"),
    ("AnswerSet", 1, "08:01:25", "assets||1, -4||"),
    ("Paused", 1, "08:02:00", None),
    ("Resumed", 1, "08:49:25", None),
    ("AnswerSet", 1, "08:50:00", "age||34||1"),
    ("CommentSet", 1, "08:50:20", 'age||"près"||1'),
    ("AnswerSet", 1, "08:40:20", "water||3||"),
    ("AnswerRemoved", 1, "08:40:30", "water||"),
    ("AnswerSet", 1, "08:40:45", "water||2||"),
    ("OpenedBySupervisor", 2, "10:00:00", None),
    ("AnswerSet", 1, "11:00:00", "note||late||"),
]


def events(
    interview_id: str = "i1", survey: str = "pilot", version: str = "hh_1", **overrides
) -> list[dict]:
    """Return the event rows for one interview, each received one day after its event time."""
    rows = []
    for order, (event, role, time, parameters) in enumerate(_SAMPLE_EVENTS, 1):
        event_time = datetime.fromisoformat(f"2024-03-01T{time}")
        values = (
            interview_id,
            order,
            event,
            "ana",
            role,
            event_time,
            "02:00",
            parameters,
        )
        row = dict(
            zip((name.replace("order", "event_order") for name in EVENT_HEADER), values)
        )
        metadata = {
            "survey_name": survey,
            "survey_version": version,
            "received_at": event_time + timedelta(1),
        }
        rows.append(row | metadata | overrides)
    return rows


def answers(*interviews: str) -> dict[str, pd.DataFrame]:
    """Return the final answers for the given sample interviews, keyed by table name."""
    home = {
        "consent": "1",
        "income": "1250.29",
        "water": "2",
        "note": "late",
        "sssys_irnd": "0.5",
    }
    home |= {"assets__1": "1", "assets__2": "0", "assets__3": "", "assets__n4": "2"}
    home |= {
        "names__0": " Zoë ",
        "names__1": "##N/A##",
        "names__2": "Bo",
        "heads__0": "-999999999",
    }
    home |= {"names__note": "no entry, since its suffix is no number"}
    gps_fields = {
        "Latitude": "-999999999",
        "Longitude": "9.5",
        "Accuracy": "",
        "Altitude": "12",
        "Timestamp": "soon",
    }
    home |= {f"spot__{field}": value for field, value in gps_fields.items()}
    people = [
        {"people__id": "1", "names": "Zoë", "age": "34"},
        {"people__id": "2", "names": "Bo", "age": "-999999999"},
    ]
    return {
        "home": pd.DataFrame(
            {"interview__id": interview_id} | home for interview_id in interviews
        ),
        "people": pd.DataFrame(
            {"interview__id": interview_id} | row
            for interview_id in interviews
            for row in people
        ),
    }


def table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named raw table."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_raw_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a Spark DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def write_raw_tables(
    spark: SparkSession, folder: Path, paradata: Sequence[Mapping], **options
) -> RawTables:
    """Write the events to a folder as Parquet, with a questionnaire per version and answers per interview."""
    interviews_pdf = pd.DataFrame(paradata)[
        ["interview__id", "survey_name", "survey_version"]
    ].drop_duplicates()
    versions_pdf = (
        interviews_pdf.drop(columns="interview__id")
        .drop_duplicates()
        .assign(document_json=QUESTIONNAIRE_JSON)
    )
    rows_by_table = {
        "paradata": paradata,
        "questionnaires": versions_pdf.to_dict("records"),
        "answer_categories": [],
    }
    folder.mkdir(exist_ok=True)
    for name in rows_by_table:
        pq.write_table(table(name, rows_by_table[name]), folder / f"{name}.parquet")
    answer_tables = answers(*interviews_pdf.interview__id)
    for name, answers_pdf in answer_tables.items():
        answers_pdf.merge(interviews_pdf).to_parquet(
            folder / f"{name}.parquet", index=False
        )
    return RawTables(spark, str(folder), list(answer_tables), **options)


def make_zip(members: Mapping[str, bytes | str]) -> bytes:
    """Build a deflate-compressed ZIP archive in memory."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_encrypted_zip(name: str, content: bytes, password: str) -> bytes:
    """Build a single-member ZIP archive with traditional PKWARE encryption (ZipCrypto)."""
    keys = [0x12345678, 0x23456789, 0x34567890]

    def encrypt_byte(byte: int) -> int:
        keystream_byte = ((keys[2] | 2) * ((keys[2] | 2) ^ 1)) >> 8 & 0xFF
        keys[0] = ~zlib.crc32(bytes([byte]), ~keys[0]) & 0xFFFFFFFF
        keys[1] = ((keys[1] + (keys[0] & 0xFF)) * 134775813 + 1) & 0xFFFFFFFF
        keys[2] = ~zlib.crc32(bytes([keys[1] >> 24]), ~keys[2]) & 0xFFFFFFFF
        return byte ^ keystream_byte

    checksum = zlib.crc32(content)
    password_bytes = password.encode()
    ciphertext = bytes(
        map(
            encrypt_byte, password_bytes + bytes(11) + bytes([checksum >> 24]) + content
        )
    )[len(password_bytes) :]
    header_fields = struct.pack(
        "<5H3L2H",
        20,
        1,
        0,
        0,
        33,
        checksum,
        len(ciphertext),
        len(content),
        len(name),
        0,
    )
    member = b"PK\3\4" + header_fields + name.encode() + ciphertext
    central_directory = b"PK\1\2\24\0" + header_fields + bytes(14) + name.encode()
    return (
        member
        + central_directory
        + b"PK\5\6"
        + struct.pack("<4H2LH", 0, 0, 1, 1, len(central_directory), len(member), 0)
    )


def make_event_log(rows: Sequence[Mapping], extra_lines: Sequence[str] = ()) -> bytes:
    """Serialize events in the export's tab-separated format, with a byte order mark and CRLF line endings."""

    def format_value(value) -> str:
        return value.isoformat() if isinstance(value, datetime) else str(value or "")

    lines = [
        "\t".join(map(format_value, list(row.values())[: len(EVENT_HEADER)]))
        for row in rows
    ]
    return "\r\n".join(["\t".join(EVENT_HEADER), *lines, *extra_lines, ""]).encode(
        "utf-8-sig"
    )


def make_event_archive(*interviews: str) -> bytes:
    """Build the event export archive for the given interviews."""
    return make_zip(
        {
            "paradata.tab": make_event_log(
                [row for interview_id in interviews for row in events(interview_id)]
            )
        }
    )


def make_answer_archive(*interviews: str, stata: bool = False) -> bytes:
    """Build the answer export archive for the given interviews, with tab-separated or Stata files."""
    members = {
        "Questionnaire/content.zip": make_zip({"document.json": QUESTIONNAIRE_JSON}),
        "Questionnaire/": "",
    }
    members["interview__actions.tab"] = "interview__id\taction\ni1\t3\n"
    for name, answers_pdf in answers(*interviews).items():
        if stata:
            members[f"{name}.dta"] = _make_stata_file(answers_pdf)
        else:
            members[f"{name}.tab"] = answers_pdf.to_csv(sep="\t", index=False)
    return make_zip(members)


def _make_stata_file(answers_pdf: pd.DataFrame) -> bytes:
    numeric_pdf = answers_pdf.apply(pd.to_numeric, errors="coerce").astype(float)
    numeric_columns = [
        name
        for name in answers_pdf
        if (numeric_pdf[name].notna() | (answers_pdf[name] == "")).all()
    ]
    buffer = io.BytesIO()
    answers_pdf.assign(**numeric_pdf[numeric_columns]).to_stata(
        buffer, write_index=False, version=118
    )
    missing_a = bytes.fromhex("000000000001e07f")
    return buffer.getvalue().replace(struct.pack("<d", -999999999), missing_a)


def make_export_file_row(
    path: str, content: bytes, day: int = 1, password: str | None = None
) -> dict:
    """Build one row of the ``export_files`` table."""
    return {
        "file_path": path,
        "modified_at": datetime(2024, 5, day),
        "zip_password": password,
        "file_bytes": content,
    }


def write_files(folder: Path, files: Mapping[str, bytes]) -> None:
    """Write each file to its relative path under ``folder``, creating parent directories as needed."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
