"""Tests for feed parsing against a reference XML parser, idempotent ingestion and crash recovery."""

import hashlib
import random
import re
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from filingpulse.operators import feed
from filingpulse.plans import ingest
from filingpulse.queries import ingestion, streams
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.table import Table
from tests import feed_by_hand
from tests.support import (
    ITEM_CODES,
    START,
    assert_same_rows,
    make_df,
    read_rows,
    record,
    run_concurrently,
    stopped_at,
    values,
)

REFERENCE_IMPLEMENTATIONS = {
    ingestion.feed_entries: feed_by_hand.listings,
    ingestion.ingest_feed_to_bronze: feed_by_hand.unseen_filings,
    ingestion.understated_filings: feed_by_hand.understated,
    ingestion.feed_poll_health: feed_by_hand.health,
    streams.live_feed_to_signals: feed_by_hand.signals,
}


def make_polls(spark, *pages, form="8-K"):
    """Build one synthetic poll per page. Each character in a page is an accession number."""
    entry = "<entry><title>{} - Acme (1) (Filer)</title><id>accession-number={}</id></entry>"
    documents = [
        f"<feed>{''.join(entry.format(form, n) for n in page)}</feed>" for page in pages
    ]
    rows = [
        dict(poll_id=n, feed_id=1, polled_at=START, xml=xml)
        for n, xml in enumerate(documents)
    ]
    return make_df(spark, "feed_polls", rows)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_feed_queries_match_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def check_query(query, session):
        result_df = query(session, data_dir)
        expected = [
            [row[name] for name in result_df.columns]
            for row in REFERENCE_IMPLEMENTATIONS[query](data_dir)
        ]
        assert expected or tables == "empty_dir"
        assert_same_rows(result_df.collect(), expected)

    for future in run_concurrently(
        spark,
        {query: partial(check_query, query) for query in REFERENCE_IMPLEMENTATIONS},
    ).values():
        future.result()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_feed_to_record_stream_emits_new_filings_with_unique_ids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    new_records_df = streams.feed_to_record_stream(spark, data_dir)
    payload_df = new_records_df.drop("record_id")
    record_ids = values(new_records_df, "record_id")
    expected = [
        [row[name] for name in payload_df.columns]
        for row in feed_by_hand.relayed_filings(data_dir)
    ]
    assert_same_rows(payload_df.collect(), expected)
    assert len(
        set(record_ids) - {row["record_id"] for row in read_rows(data_dir, "filings")}
    ) == len(record_ids)


def test_parses_well_formed_prologs_and_namespace_prefixes(spark, tmp_path):
    # Synthetic documents. The last one tries to read a local file via an external entity (XXE).
    (tmp_path / "secret").write_text("secret")
    entry = "<entry><title>8-K - A (1) (Filer (agent))</title><id>accession-number=1</id></entry>"
    base_xml = f"<feed>{entry}</feed>"
    entity_xml = f"<feed>{entry.replace('- A', '- &co;')}</feed>"
    prefixed_xml = re.sub("<(/?)", r"<\1a:", base_xml).replace(
        "<a:feed", '<a:feed xmlns:a="urn:a"'
    )
    documents = [
        f'<?xml version="1.0"?><!-- a > b --><?style x?>\n<!DOCTYPE feed>{base_xml}',
        f"<!DOCTYPE feed [<!ELEMENT feed ANY><!-- it's ] --><!ENTITY odd ']>'>]>{base_xml}",
        f'<!DOCTYPE feed [<!ENTITY co "A">]>{entity_xml}',
        prefixed_xml,
        f'<!DOCTYPE feed [<!ENTITY co SYSTEM "{(tmp_path / "secret").as_uri()}">]>{entity_xml}',
    ]
    polls_df = make_df(
        spark, "feed_polls", [dict(poll_id=n, xml=x) for n, x in enumerate(documents)]
    )
    entries_df = feed.feed_entries(feed.parse_polls(polls_df))
    assert values(entries_df, "poll_id", "company_name", "cik") == [
        (n, "A", "1") for n in range(4)
    ]


def test_unchanged_tracker_is_imported_only_once(spark, lake, awkward_dir):
    seen_filings = Inputs(spark, awkward_dir).seen_filings
    ingest.import_tracker_if_changed(lake, seen_filings)
    with patch.object(ingest, "adopt_tracker", side_effect=AssertionError):
        ingest.import_tracker_if_changed(lake, seen_filings)
    assert lake.tracker.read().count() == seen_filings.read().count()


def test_fuzzed_xml_parsing_matches_reference_parser(spark):
    # Fuzz a synthetic document with thousands of small mutations. The XML declaration is left
    # intact and titles with nested markup are not compared, because parsers differ on both.
    valid_xml = (
        '<?xml version="1.0"?>\n<feed xmlns="urn:feed"><title>News</title><!-- note -->'
        '<entry><title> A &amp; <![CDATA[B & C]]>&#233; </title><link href="u"/><x a="1"><y/></x>'
        "</entry>\n<entry><id>7</id><title>Second</title></entry></feed>\n"
    )
    fragments = [
        *"<>/&;\"'=! \x01",
        "",
        "",
        "]]>",
        "--",
        "<entry/>",
        "</entry>",
        "</feed>",
        ' a="2"',
    ]
    rng, fuzzed_docs = random.Random(4), {valid_xml}
    for _ in range(4000):
        offset = rng.randrange(valid_xml.index("\n"), len(valid_xml) + 1)
        fuzzed_docs.add(
            valid_xml[:offset]
            + rng.choice(fragments)
            + valid_xml[offset + rng.choice([0, 1, 2, 9, 999]) :]
        )

    parsed_df = feed.parse_polls(
        make_df(spark, "feed_polls", [{"xml": xml} for xml in fuzzed_docs])
    )
    for row in parsed_df.collect():
        expected = feed_by_hand.parse_feed_entries(row.xml)
        assert (row.status == "OK") == (expected is not None), row.xml
        for entry, element in zip(row.entries or [], expected or [], strict=True):
            if element.find("{*}title/*") is None:
                assert (entry.title or "") == feed_by_hand.get_entry_text(
                    element, "title"
                ), row.xml


def test_form_type_filter_is_configurable(spark, lake):
    polls_df = make_polls(spark, "ab").union(
        make_polls(spark, "", "c", form="8-K/A").where("poll_id = 1")
    )
    entries_df, _ = ingest.flatten_feed(lake, polls_df, form="8-K/A")
    assert values(entries_df, "accession_number") == ["c"]


def test_ingest_feed_is_idempotent(spark, lake, awkward_dir):
    polls_df = Inputs(spark, awkward_dir).feed_polls.read()
    unreadable_poll_ids = [
        row["poll_id"]
        for row in feed_by_hand.health(awkward_dir)
        if row["status"] != "OK"
    ]
    filing_ids = sorted(
        row["filing_id"] for row in feed_by_hand.deduplicate_listings(awkward_dir)
    )

    first_metrics, second_metrics = (
        ingest.ingest_feed(lake, polls_df, ITEM_CODES).figures for _ in range(2)
    )

    assert first_metrics == {
        "unreadable_polls": len(unreadable_poll_ids),
        "landed": len(filing_ids),
    }
    assert second_metrics == {"unreadable_polls": len(unreadable_poll_ids), "landed": 0}
    assert values(ingest.unreadable_polls(lake).read(), "poll_id") == sorted(
        unreadable_poll_ids
    )
    assert values(lake.bronze.read(), "filing_id") == filing_ids
    assert values(lake.tracker.read(), "filing_id") == filing_ids
    assert list(Path(lake.bronze.path).glob("ingest_date=2026-03-08/*.json"))


@pytest.mark.parametrize(
    ("table", "after"), [("bronze", False), ("bronze", True), ("tracker", True)]
)
def test_ingest_feed_recovers_from_crash_without_loss_or_duplicates(
    spark, lake, table, after
):
    with stopped_at(
        Table, "append", lambda target, _: target == getattr(lake, table), after
    ):
        ingest.ingest_feed(lake, make_polls(spark, "ab", "bc"), ITEM_CODES)
    ingest.ingest_feed(lake, make_polls(spark, "ab", "bc", "cd"), ITEM_CODES)

    assert values(lake.bronze.read(), "accession_number") == list("abcd")
    assert values(lake.tracker.read(), "filing_id") == values(
        lake.bronze.read(), "filing_id"
    )


def test_admit_records_updates_tracker_and_deduplicates(spark, lake):
    ingest.adopt_tracker(lake, make_df(spark, "seen_filings", [{"filing_id": "old"}]))
    rows = [
        record(1, "old"),
        record(2, "new", ingested_at=""),
        record(3, "new", ingested_at="2026-03-03"),
        record(4, "new", ingested_at="2026-03-02"),
        *[record(5, None)] * 2,
        record(6, ""),
    ]
    admitted_df, result = ingest.admit_records(lake, make_df(spark, "filings", rows))
    rerun_df, _ = ingest.admit_records(lake, make_df(spark, "filings", rows))

    assert values(admitted_df, "record_id") == [4]
    assert result.figures == {"without_id": 2, "admitted": 1}
    assert rerun_df.isEmpty()
    assert values(lake.tracker.read(), "filing_id") == ["new", "old"]
    assert values(ingest.records_without_id(lake).read(), "record_id") == [5, 6]


def test_admit_records_retry_includes_records_from_crashed_run(spark, lake):
    records_df = make_df(spark, "filings", [record(1, "a"), record(2, "b")])
    with stopped_at(Table, "append", lambda target, _: target == lake.tracker):
        ingest.admit_records(lake, records_df.where("record_id = 1"))
    admitted_df, _ = ingest.admit_records(lake, records_df)
    assert values(admitted_df, "filing_id") == ["a", "b"]


def test_fingerprint_fields_are_configurable(spark, lake):
    accession_numbers = [" é ", "é", " ", None]
    rows = [
        record(n, cik=str(n), accession_number=number)
        for n, number in enumerate(accession_numbers)
    ]
    fingerprinted_df, result = ingest.fingerprint_records(
        lake, make_df(spark, "filings", rows), fields=["accession_number"]
    )
    digest = hashlib.md5("é".encode()).hexdigest()
    assert values(fingerprinted_df) == [(0, digest, True), (1, digest, False)]
    assert result.figures == {"blank_key": 2}
    assert values(ingest.records_with_blank_key(lake).read(), "record_id") == [2, 3]
