"""Compare manifest and request payload parsing with Python's csv and json parsers, using synthetic malformed input."""

import csv
import json
import math
import random
import re

import pytest

from coppice.jobs.features import REFUSED_FILES, REJECTS, ingest
from coppice.operators.features import INPUT_NAMES
from coppice.operators.serving import validate_payloads
from coppice.sources.manifests import (
    select_valid_records,
    ingest_csv,
    parse_lines,
    read_manifest_files,
)
from coppice.sources.tables import PASSENGER_TYPES
from tests import awkward_tables
from tests.helpers import assert_same_rows, make_table_df


def read_line(text):
    """Parse a manifest line, returning (rejection reason, None) if invalid or (None, values) if valid."""
    *fields, sentinel = next(csv.reader([text + ",end"]))
    if sentinel != "end" or len(fields) != len(PASSENGER_TYPES):
        return "bad_shape", None
    values = []
    for field, dtype in zip(fields, PASSENGER_TYPES.values()):
        if field in ("", "NA", "N/A", "NaN", "NULL"):
            values.append(None)
        elif dtype == "string":
            values.append(field)
        else:
            match = re.fullmatch(
                r"(-?[0-9]+)(\.[0-9]+)?" if dtype == "double" else r"(-?[0-9]+)", field
            )
            if not match or not -(2**63) <= int(match[1]) < 2**63:
                return "bad_number", None
            values.append(float(field) if dtype == "double" else int(field))
    return ("missing_id", None) if values[0] is None else (None, values)


def read_payload(text):
    """Parse a payload, returning (error code, invalid input names) if invalid or (None, input values) if valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "not_an_object", None
    invalid = [
        name
        for name in INPUT_NAMES
        if not (isinstance(payload.get(name), float) and math.isfinite(payload[name]))
    ]
    return (
        ("bad_inputs", ",".join(invalid))
        if invalid
        else (None, [payload[name] for name in INPUT_NAMES])
    )


def make_lines_df(spark, texts):
    return make_table_df(
        spark, "manifest_lines", [{"line_no": 2, "line_text": text} for text in texts]
    )


def test_line_parsing_matches_python_csv(spark):
    rng = random.Random(3)
    rows = parse_lines(
        make_lines_df(
            spark, [awkward_tables.random_manifest_line(rng) for _ in range(4000)]
        )
    ).collect()
    assert {row.reason for row in rows} == {
        None,
        "bad_shape",
        "bad_number",
        "missing_id",
    }
    for row in rows:
        values = None if row.reason else [row[name] for name in PASSENGER_TYPES]
        assert (row.reason, values) == read_line(row.line_text), row.line_text


def test_long_fields_are_not_truncated(spark):
    name = 'a "b", ' * 50_000
    line = '1,0,3,"' + name.replace('"', '""') + '",male,1,0,0,t,1,,S'
    complete, truncated = parse_lines(
        make_lines_df(spark, [line, line[:300_000]])
    ).collect()
    assert (complete.reason, complete.full_name, truncated.reason) == (
        None,
        name,
        "bad_shape",
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    rng = random.Random(4)
    sizes = {"large.csv": 900, "small file.csv": 3, "bare.csv": 0}
    files = {
        name: [awkward_tables.random_manifest_line(rng) for _ in range(size)] + [""]
        for name, size in sizes.items()
    }
    for name, texts in files.items():
        (tmp_path / name).write_text(
            "\n".join([awkward_tables.HEADER, *texts, ""]),
            encoding="utf-8",
            newline="\r\n",
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")

    lines = read_manifest_files(session, str(tmp_path)).collect()
    assert len({line.line_id for line in lines}) == len(lines)
    for name, texts in files.items():
        actual = sorted(
            (line.line_no, line.line_text) for line in lines if line.file_name == name
        )
        assert actual == list(enumerate([awkward_tables.HEADER, *texts], start=1))
    expected = select_valid_records(
        parse_lines(
            make_lines_df(spark, [text for texts in files.values() for text in texts])
        )
    )
    assert_same_rows(ingest_csv(session, str(tmp_path)), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_payload_parsing_matches_python_json(spark, ansi):
    rng = random.Random(5)
    valid = json.dumps(dict.fromkeys(INPUT_NAMES, 1))
    edge_cases = [
        valid + ',{"_seal":0}]',
        valid.replace("1", "1e999", 1),
        "\ufeff" + valid,
        valid + " // note",
        *(
            valid[:-1] + extra
            for extra in (',"age":7}', ',"age":null}', ',"_seal":"x"}', ',"a":"\t"}')
        ),
        valid[:-1] + ',"note":"' + "x" * 200_000 + '"}',
    ]
    texts = (
        [awkward_tables.payload(rng) for _ in range(2000)]
        + edge_cases
        + [valid[:end] for end in range(0, 300, 7)]
    )
    texts += [
        valid[:-1] + extra
        for extra in (
            ',"a":[1,]}',
            ",}",
            ',"a":[{}, []]}',
            ',"a":01}',
            ',"a":{"b"}}',
            "}}",
        )
    ]
    texts += [
        text.replace("{", '{"huge":' + "9" * 1200 + ",", 1) for text in texts if text
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    for row in validate_payloads(
        make_table_df(
            session, "scoring_requests", [{"payload": text} for text in texts]
        )
    ).collect():
        actual = row.bad_inputs if row.problem else [row[name] for name in INPUT_NAMES]
        assert (row.problem, actual) == read_payload(row.payload), row.payload


def test_payloads_have_no_size_limits(spark):
    extras = [
        f'"n":{"1" * 1200}',
        f'"{"n" * 60_000}":1',
        f'"n":{"[" * 50_000}{"]" * 50_000}',
        f'"age":1.{"0" * 1200}',
    ]
    texts = [
        json.dumps(dict.fromkeys(INPUT_NAMES, 1))[:-1] + f",{extra}}}"
        for extra in extras
    ]
    rows = validate_payloads(
        make_table_df(spark, "scoring_requests", [{"payload": text} for text in texts])
    ).collect()
    assert [(row.problem, row.age) for row in rows] == [(None, 1.0)] * 4


def test_ingest_maps_columns_by_name_and_rejects_files_with_invalid_headers(
    spark, warehouse, tmp_path
):
    header = awkward_tables.HEADER.split(",")
    values = ["1", "0", "3", '"Roe, Mr. A"', "male", "2", "0", "1", "t", "7", "", "S"]
    files = {
        "plain.csv": [header, values],
        "later/turned.csv": [
            ["Note", *(f'"{name}"' for name in header[::-1])],
            ["x", *values[::-1]],
            values,
        ],
        "bare.csv": [values, values],
        "twice.csv": [[*header, "Age"]],
        "miscased.csv": [[name.lower() for name in header]],
    }
    (tmp_path / "later").mkdir()
    for name, rows in files.items():
        (tmp_path / name).write_text("".join(",".join(row) + "\n" for row in rows))

    raw_df = ingest(
        warehouse, read_manifest_files(spark, str(tmp_path)), keep=["file_name"]
    )
    record = (1, 0, 3, "Roe, Mr. A", "male", 2.0, 0, 1, "t", 7.0, None, "S")
    assert sorted(raw_df.collect()) == [
        ("later/turned.csv", *record),
        ("plain.csv", *record),
    ]
    rejected_headers = {
        name: ",".join(files[name][0])
        for name in ("bare.csv", "twice.csv", "miscased.csv")
    }
    assert dict(warehouse.load_table(REFUSED_FILES).collect()) == rejected_headers
    assert dict(warehouse.load_table(REJECTS).groupBy("reason").count().collect()) == {
        "bad_header": 4,
        "bad_shape": 1,
    }


def test_duplicate_json_key_uses_last_numeric_value(spark):
    text = json.dumps(dict.fromkeys(INPUT_NAMES, 1))[:-1] + ',"age":7,"age":"x"}'
    row = validate_payloads(
        make_table_df(spark, "scoring_requests", [{"payload": text}])
    ).first()
    assert (row.problem, row.age) == (None, 7.0)


def test_ingest_csv_accepts_custom_schema(spark, tmp_path):
    (tmp_path / "ports.csv").write_text('Code,Fee\nC,1.5\n"Q, north",NA\nS,free\n,2\n')
    rows = ingest_csv(
        spark,
        str(tmp_path),
        {"code": "string", "harbour fee": "double"},
        ["Code", "Fee"],
    ).collect()
    assert sorted(rows) == [("C", 1.5), ("Q, north", None)]


def test_single_regex_splits_fields_and_detects_unclosed_quotes(spark, capsys):
    suffixes = [
        '"',
        '""',
        '"""',
        '""""',
        '"S,',
        '"S,"',
        '"S"",',
        '"S"x',
        '"S"x"',
        'S"',
        '"S\nQ',
        '"NA"',
        '"\U0001f6a2"',
    ]
    parsed_df = parse_lines(
        make_lines_df(
            spark, [f"1,0,3,name,male,1,0,0,t,1,,{suffix}" for suffix in suffixes]
        ).localCheckpoint()
    )
    parsed_df.explain()
    assert capsys.readouterr().out.count("[^,]") == 1
    for row in parsed_df.collect():
        values = None if row.reason else [row[name] for name in PASSENGER_TYPES]
        assert (row.reason, values) == read_line(row.line_text), row.line_text
