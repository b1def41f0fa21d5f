"""Tests for strict JSON parsing and for reading and compacting a Bronze directory on disk.

Python's JSON parser is the reference. All documents are synthetic, and many are deliberately
corrupted.
"""

import json
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from filingpulse.operators import bronze
from filingpulse.plans import rebuild, upkeep
from filingpulse.queries import medallion_sql
from filingpulse.sources import bronze_folder
from filingpulse.sources.lake import Lake
from tests.support import (
    START,
    TAXONOMY,
    make_df,
    read_rows,
    record,
    run_sql,
    stopped_at,
    values,
)

JSON_TYPES = {
    str: "STRING",
    bool: "BOOLEAN",
    type(None): "NULL",
    list: "ARRAY",
    dict: "OBJECT",
}


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def expected_reason(text):
    try:
        document = strict_loads(text)
    except ValueError:
        return "INVALID_JSON"
    if not isinstance(document, dict):
        return "NOT_AN_OBJECT"
    filed_date = document.get("filed_date", "")
    if (
        not isinstance(filed_date, str)
        or len(filed_date) >= 10
        and not re.match(r"\d+-\d+(-|\Z)", filed_date[:10])
    ):
        return "BAD_FILED_DATE"
    return (
        "BAD_EVENT_TYPE"
        if isinstance(document.get("event_type"), (list, dict))
        else None
    )


@pytest.fixture(scope="module")
def damaged():
    """Return valid JSON documents, edge cases and thousands of randomly mutated copies."""
    valid_docs = [
        '{"filed_date": "2026-05-17", "event_type": "OTHER", "cik": "0\\"7\\u00e9\\\\"}',
        '{\n "filed_date": 17,\n "event_type": [1, {"a": null}],\n "filed_date": "17"\n}',
        '{"event_type": "[x]", "x": {"filed_date": null, "y": 1.5e3, "y": true}, "cik": "-1"}',
        '{"event_type": {"a": 1, "a": 2}, "_seal": 1, "_corrupt": 2, "values": []}',
        '{"filed_date": 1e999}',
        '[{"cik": "1"}, "a", -0.5]',
        '"just text"',
        "null",
    ]
    edge_cases = ['{"cik": NaN}', '{}], "values": [{}, {}', '{}, {"_seal": 0}]}']
    edge_cases += ["\ufeff{}", '""', "[]"]
    fragments = [*"\"\\,:{}[] \n\t'-1e.", "", "", "null", "/**/"]
    rng = random.Random(3)

    def mutate(text):
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(3) :]
            )
        return text

    return sorted(
        {
            *valid_docs,
            *edge_cases,
            *(mutate(rng.choice(valid_docs)) for _ in range(6000)),
        }
        - {""}
    )


def documents(spark, contents):
    files = [
        {"file_path": f"day/{n}.json", "modified_at": START, "content": content}
        for n, content in enumerate(contents)
    ]
    return make_df(spark, "bronze_files", files)


def test_reject_reasons_and_values_match_strict_parser(spark, damaged):
    parsed_rows = bronze.parse_documents(documents(spark, damaged)).collect()
    assert len({row.reason for row in parsed_rows}) == 5
    for row in parsed_rows:
        assert row.reason == expected_reason(row.content), row.content
        if row.reason is None:
            for key, value in strict_loads(row.content).items():
                if key in ("cik", "filed_date", "event_type") and isinstance(
                    value, str
                ):
                    assert row.fields[key] == value


def test_schema_drift_types_match_strict_parser(spark, damaged):
    objects = [
        t
        for t in damaged
        if expected_reason(t) not in ("INVALID_JSON", "NOT_AN_OBJECT")
    ]
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "NUMBER"))
        for text in objects
        for key, value in strict_loads(text).items()
    )
    actual = bronze.profile_schema_drift(documents(spark, damaged)).collect()
    assert {(row.json_key, row.json_type): row.file_count for row in actual} == expected


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "12345678.5",
        "1e999",
        "1.10",
        "-0",
        "2E+3",
        '[1.50,{"a":-1e-7,"b":"1.0"}]',
    ]
    texts = [
        f'{{"x": "1.5, \\"", "cik": {number}, "company_name": "2.50"}}'
        for number in numbers
    ]
    records_df = bronze.accepted_records(
        bronze.parse_documents(documents(spark, texts))
    )
    assert values(records_df, "cik", "company_name") == [
        (n, "2.50") for n in sorted(numbers)
    ]


def save(lake, files):
    for name, content in files.items():
        path = Path(lake.bronze.path) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, newline="")


def test_reads_individual_files_and_landed_json_lines(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake + 100% é"))
    ignored_paths = [
        "top.json",
        "day/deep/x.json",
        "day/_x.json",
        "day/.x.json",
        "day/x.json.tmp",
    ]
    save(lake, dict.fromkeys(ignored_paths, '{"cik": "not read"}'))
    save(
        lake,
        {
            "day/a.json": '{\n "cik": "1"\n}',
            "day/empty.json": "",
            "day 2/b+c.json": "{} {}",
        },
    )
    landed_df = make_df(
        spark, "filings", [record(n, cik=str(n), filed_date=None) for n in (2, 3)]
    )
    lake.bronze.append(landed_df.selectExpr("*", "date(arrived_at) AS ingest_date"))

    outcome = rebuild.rebuild_silver(lake, TAXONOMY)

    assert outcome.figures == {"read": 4, "parsed": 3, "rejected": 1, "written": 3}
    assert values(lake.silver.read(), "cik") == ["1", "2", "3"]
    rejects = values(rebuild.rejected_files(lake).read())
    assert rejects == [("day 2/b+c.json", "INVALID_JSON", "{} {}")]


def test_silver_from_files_on_disk_matches_reference_sql(lake, awkward_dir):
    save(
        lake,
        {
            row["file_path"]: row["content"]
            for row in read_rows(awkward_dir, "bronze_files")
        },
    )
    rebuild.rebuild_silver(lake, TAXONOMY)
    expected_silver, _ = run_sql(awkward_dir, medallion_sql.SILVER_FROM_FILES)
    expected_rejects, _ = run_sql(awkward_dir, medallion_sql.BRONZE_REJECTS)
    assert values(lake.silver.read()) == sorted(expected_silver)
    assert values(rebuild.rejected_files(lake).read()) == sorted(expected_rejects)


def test_reads_hidden_directories_and_paths_with_special_characters(lake):
    paths = [
        "_backfill/b.json",
        ".old/c.json",
        "day/2026-07-17T09:30:00.json",
        "[a]{b}*/d.json",
    ]
    save(lake, {path: json.dumps({"cik": path}) for path in [*paths, "09:30/e.json"]})
    rebuild.rebuild_silver(lake, TAXONOMY)
    assert values(lake.silver.read(), "cik") == sorted([*paths, "09:30/e.json"])


def test_read_skips_compacted_directories_and_avoids_shuffle(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lake = Lake(session, str(tmp_path))
    save(
        lake,
        {"done/a.json": '{"v":1}', "busy/b.json": '{"v":2}', "busy/c.json": '{"v":3}'},
    )
    upkeep.compact_bronze(lake)
    save(lake, {"busy/c.json": '{"v":4}', "busy/d.json": '{"v":5}'})

    documents_df = bronze_folder.read_documents(lake)
    assert [json.loads(text)["v"] for text in values(documents_df, "content")] == [
        1,
        2,
        4,
        5,
    ]
    assert not any("/done/" in path for path in documents_df.inputFiles())
    documents_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_rejects_binary_file_without_failing_job(lake):
    save(lake, {"day/good.json": "{}"})
    Path(lake.bronze.path, "day/binary.json").write_bytes(bytes(range(255, -1, -1)))
    outcome = rebuild.rebuild_silver(lake, TAXONOMY)
    assert outcome.figures == {"read": 2, "parsed": 1, "rejected": 1, "written": 1}


def test_reads_landed_files_line_by_line(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    lake = Lake(session, str(tmp_path))
    save(lake, {"day/a.json": "{}", "ingest_date=2026-03-02/part-0.json": "{}\n" * 50})
    assert rebuild.rebuild_silver(lake, TAXONOMY).figures["written"] == 51


def test_missing_bronze_directory_raises_and_preserves_silver(spark, lake):
    rebuild.rebuild_silver_from_records(
        lake, TAXONOMY, make_df(spark, "filings", [record(1)])
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        rebuild.rebuild_silver(lake, TAXONOMY)
    assert lake.silver.read().count() == 1


def test_compaction_preserves_all_keys_and_is_idempotent(lake):
    initial_files = {
        'day/"a".json': '\r\n{"cik": "1",\r\n "cik": "two\\nlines", "new": [1.50, {}]}\n',
        "day/b.json": '{"cik": "é\u2028"}',
    }
    new_files = {"later/c.json": "{}"}
    save(lake, initial_files | {"day/cut.json": '{"cik": \n'})
    with stopped_at(bronze_folder, "mark_packed"):
        upkeep.compact_bronze(lake)
    save(lake, new_files)
    outcome = upkeep.compact_bronze(lake)

    assert outcome.figures == {"read": 4, "packed": 3, "set_aside": 1}
    assert upkeep.compact_bronze(lake).figures["read"] == 0
    lines = values(bronze_folder.compacted_table(lake).read(), "value")
    envelopes = [
        dict(json.loads(line, object_pairs_hook=list, parse_float=str))
        for line in lines
    ]
    assert [
        (envelope["source_path"], envelope["record"]) for envelope in envelopes
    ] == [
        (path, json.loads(content, object_pairs_hook=list, parse_float=str))
        for path, content in (initial_files | new_files).items()
    ]
    assert values(upkeep.unpackable_files(lake).read(), "content") == ['{"cik": \n']
    rebuild.rebuild_silver(lake, TAXONOMY)
    assert values(lake.silver.read(), "cik") == ["", "two\nlines", "é\u2028"]


def test_compacted_lines_round_trip_with_envelope_keys_in_path_and_content(spark):
    file = {
        "file_path": 'a/","record":.json',
        "content": '{"a":1,"record":{"source_path":"x"}}',
    }
    original_df = make_df(
        spark, "bronze_files", [file | {"modified_at": START.replace(microsecond=7)}]
    )
    lines_df = bronze_folder.to_compacted_lines(original_df)
    assert values(bronze_folder.parse_compacted_lines(lines_df)) == values(original_df)


def test_rebuilds_silver_from_compacted_data_only(spark, lake):
    upkeep.compact_bronze(lake, documents(spark, ['{"cik": "1"}', '{"cik": "1"}']))
    rebuild.rebuild_silver(lake, TAXONOMY)
    assert values(lake.silver.read(), "cik") == ["1", "1"]
