"""Streams give the same result however they are cut into deliveries, stopped and restarted."""

import os
import time
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from hashlib import md5
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from filingpulse.operators.batch_scoring import Pacing
from filingpulse.plans import ingest, merge, publish, rebuild, sentiment
from filingpulse.queries import streams_sql
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake
from filingpulse.sources.table import Table
from filingpulse.streaming import (
    alerts,
    bursts,
    dedup,
    intake,
    late_replies,
    medallion,
    relay,
    replies,
    scoring,
    signals,
)
from filingpulse.streaming.runner import AVAILABLE_NOW
from tests import feed_by_hand
from tests.support import (
    ITEM_CODES,
    LEXICON,
    START,
    TAXONOMY,
    Stopped,
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_rows,
    record,
    make_reply,
    run_concurrently,
    run_sql,
    stopped_at,
    values,
)


class StreamingHarness:
    """A lake, and input folders to which a test delivers files."""

    def __init__(self, spark, folder):
        self.folder = Path(folder)
        self.lake = Lake(spark, str(self.folder / "lake"))
        self.inputs = Inputs(spark, str(self.folder))

    def deliver(self, days_old=0, **tables):
        for name, rows in tables.items():
            target = self.folder / f"{name}.parquet"
            target.mkdir(parents=True, exist_ok=True)
            file = target / f"{time.time_ns()}.parquet"
            pq.write_table(make_arrow_table(name, rows), file)
            os.utime(file, (time.time() - days_old * 86_400,) * 2)

    def catch_up(self, job, **options):
        """Start ``job`` anew from its checkpoint and wait until it has handled all deliveries."""
        available = {
            "taxonomy": lambda: TAXONOMY,
            "reply_stream": self.inputs.sentiment_replies.stream,
        }
        arguments = {name: available[name]() for name in JOBS[job].needs} | options
        records = self.inputs.filings.stream()
        job(self.lake, records, trigger=AVAILABLE_NOW, **arguments).awaitTermination()
        return JOBS[job].result(self.lake)


class JobSpec(NamedTuple):
    result: Callable
    sql: str
    needs: tuple[str, ...] = ()


def stored(table):
    return lambda lake: table(lake).read()


JOBS = {
    medallion.land_records: JobSpec(
        stored(lambda lake: lake.bronze), streams_sql.LANDED_RECORDS
    ),
    medallion.keep_gold_current: JobSpec(
        stored(lambda lake: lake.gold),
        streams_sql.FIRST_GOLD_PER_FILING,
        ("reply_stream", "taxonomy"),
    ),
    dedup.deduplicate: JobSpec(
        stored(dedup.unique_filings), streams_sql.FIRST_RECORD_PER_FILING
    ),
    dedup.deduplicate_within: JobSpec(
        stored(dedup.emitted_filings), streams_sql.ONE_RECORD_PER_HORIZON
    ),
    signals.count_signal_windows: JobSpec(
        stored(signals.signal_windows), streams_sql.SIGNAL_WINDOWS, ("reply_stream",)
    ),
    signals.summarise_signals: JobSpec(
        stored(signals.signal_summary),
        streams_sql.LIVE_SIGNAL_SUMMARY,
        ("reply_stream", "taxonomy"),
    ),
    alerts.raise_watchlist_alerts: JobSpec(
        stored(alerts.watchlist_alerts),
        streams_sql.WATCHLIST_ALERTS,
        ("reply_stream", "taxonomy"),
    ),
    signals.track_company_states: JobSpec(
        stored(signals.company_states), streams_sql.COMPANY_STATES, ("reply_stream",)
    ),
    replies.join_replies: JobSpec(
        replies.joined_records,
        streams_sql.RECORDS_WITH_TIMELY_REPLIES,
        ("reply_stream",),
    ),
    bursts.detect_bursts: JobSpec(
        bursts.filing_bursts, streams_sql.FILING_BURSTS, ("taxonomy",)
    ),
    intake.count_intake: JobSpec(
        stored(intake.intake_rates), streams_sql.INTAKE_RATES, ("taxonomy",)
    ),
}


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture(scope="module", params=["replies overtake", "replies come last"])
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """Each job's result after three deliveries, of which the second is stored but not committed.

    The cuts fall between two copies of a record, and the last delivery is dated a year back. Either
    the replies first lag and then run ahead, or each follows all records and the last come alone.
    """
    records = sorted(
        read_rows(awkward_dir, "filings"),
        key=lambda row: (row["arrived_at"], row["record_id"]),
    )
    answers = sorted(
        read_rows(awkward_dir, "sentiment_replies"), key=lambda row: row["replied_at"]
    )
    copies = [n for n in range(1, len(records)) if records[n] == records[n - 1]]
    first_cut = copies[len(copies) // 3]
    second_cut = copies[2 * len(copies) // 3]
    folder = tmp_path_factory.mktemp("streams")
    to_stop = set()
    if request.param == "replies overtake":
        record_cuts, reply_cuts = (0, first_cut, second_cut, None), (
            0,
            10,
            len(answers),
            None,
        )
    else:
        record_cuts, reply_cuts = (0, len(records), len(records), None), (
            0,
            0,
            60,
            None,
        )
    first, second, third = (
        {
            "filings": records[slice(*filed)],
            "sentiment_replies": answers[slice(*replied)],
        }
        for filed, replied in zip(pairwise(record_cuts), pairwise(reply_cuts))
    )
    foreach_batch = DataStreamWriter.foreachBatch

    def stop_once(writer, store):
        def store_then_stop(rows, number):
            store(rows, number)
            if writer._spark in to_stop:
                to_stop.remove(writer._spark)
                raise Stopped("stopped by the test")

        return foreach_batch(writer, store_then_stop)

    def run(job, session):
        landing = StreamingHarness(session, folder / job.__name__)
        landing.deliver(**first)
        landing.catch_up(job)
        landing.deliver(**second)
        to_stop.add(session)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            landing.catch_up(job)
        landing.deliver(
            days_old=365, **{name: rows for name, rows in third.items() if rows}
        )
        return landing.catch_up(job).collect()

    with patch.object(DataStreamWriter, "foreachBatch", stop_once):
        return run_concurrently(spark, {job: partial(run, job) for job in JOBS})


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_deliveries_stops_and_restarts_do_not_change_the_result(
    job, interrupted_runs, awkward_dir
):
    expected, columns = run_sql(awkward_dir, JOBS[job].sql)
    found = [
        [row[name] for name, _ in columns] for row in interrupted_runs[job].result()
    ]
    assert_same_rows(found, expected)


def test_a_stop_between_silver_and_gold_is_made_good(landing):
    lake = landing.lake
    rows = [
        record(1, "a", filed_date="2026/03/02"),
        record(2, "a"),
        record(3, ""),
        record(4, "b"),
    ]
    landing.deliver(filings=rows, sentiment_replies=[])
    with stopped_at(Table, "append", lambda table, _: table == lake.gold):
        landing.catch_up(medallion.keep_gold_current)
    landing.catch_up(medallion.keep_gold_current)
    publish.publish_views(lake)
    landing.deliver(filings=[record(5, "b"), record(6, "c")])
    landing.deliver(sentiment_replies=[make_reply("c", "MIXED")])
    landing.catch_up(medallion.keep_gold_current)

    assert values(lake.silver.read(), "filing_id") == ["a", "b", "c"]
    feed = lake.spark.table("vw_filing_intelligence")
    assert values(feed, "trading_signal") == ["NEUTRAL", "NEUTRAL", "WATCH"]
    rejected = values(medallion.rejected_records(lake).read(), "record_id", "reason")
    assert rejected == [(1, "BAD_FILED_DATE"), (3, "NO_FILING_ID")]


def test_only_rejected_records_and_their_answers_are_shuffled_to_be_paired(landing):
    rows = [
        record(0, "1", filed_date="2026/03/02"),
        *(record(n, str(n)) for n in range(1, 9)),
    ]
    answers = [make_reply(str(n), "MIXED", n / 10) for n in range(1, 9)]
    landing.deliver(filings=rows, sentiment_replies=answers)
    spread_join, joined = late_replies.spread_join, []

    def watched_join(records, lookup, *keys):
        joined.append((values(records, "record_id"), values(lookup, "filing_id")))
        return spread_join(records, lookup, *keys)

    with patch.object(late_replies, "spread_join", watched_join):
        gold = landing.catch_up(medallion.keep_gold_current)

    assert joined == [([0], ["1"])]
    expected = [(str(n), n / 10) for n in range(1, 9)]
    assert values(gold, "filing_id", "sentiment_confidence") == expected
    assert values(medallion.rejected_records(landing.lake).read(), "record_id") == [0]
    assert not list(landing.folder.glob("lake/state/unanswered/*/day=*"))


def test_whole_records_and_scores_are_read_by_one_scan_each(landing, capsys):
    landing.deliver(
        filings=[record(1, "a")], sentiment_replies=[make_reply("a", "MIXED")]
    )
    streams = landing.inputs.filings.stream(), landing.inputs.sentiment_replies.stream()
    job = medallion.keep_gold_current(landing.lake, *streams, TAXONOMY, AVAILABLE_NOW)
    job.awaitTermination()
    job.explain()

    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    for column in ("filing_url", "scores"):
        assert sum(f"{column}#" in scan for scan in scans) == 1


def test_silver_and_gold_get_one_file_per_month_without_a_shuffle_each(landing):
    rows = [
        record(n, str(n), filed_date=f"2026-0{n % 2 + 1}-{n:02}") for n in range(1, 25)
    ]
    landing.deliver(filings=rows[:12], sentiment_replies=[])
    landing.deliver(filings=rows[12:])
    with patch.object(
        Table, "_sized", autospec=True, side_effect=Table._sized
    ) as sized:
        landing.catch_up(medallion.keep_gold_current)

    for table in (landing.lake.silver, landing.lake.gold):
        assert table not in [call.args[0] for call in sized.call_args_list]
        assert (table.read().count(), len(table.read().inputFiles())) == (24, 2)


def test_odd_and_repeated_records_reach_gold_or_the_quarantine_once(landing):
    rows = [
        record(1, None),
        record(2, ""),
        record(3, "a", filed_date=None, company_name=None),
    ]
    rows += [
        record(4, "b", filed_date="soon"),
        record(4, "b", hours=9, company_name="Later"),
    ]
    answers = [
        make_reply(None, "MIXED"),
        make_reply("a", None),
        make_reply("b", "POSITIVE"),
    ]
    landing.deliver(filings=rows * 2, sentiment_replies=answers * 2)
    landing.catch_up(medallion.keep_gold_current)
    late = [make_reply("a", "NEGATIVE"), make_reply("b", "NEGATIVE", hours=1)]
    landing.deliver(filings=rows, sentiment_replies=late * 2)
    gold = landing.catch_up(medallion.keep_gold_current)

    found = values(gold, "filing_id", "company_name", "filing_month", "trading_signal")
    assert found == [("a", "", 1, "BEARISH"), ("b", "Acme", 7, "BULLISH")]
    assert values(medallion.rejected_records(landing.lake).read(), "record_id") == [
        1,
        2,
    ]


@pytest.mark.parametrize("resends, hot", [(3, []), (1100, ["resent"])])
def test_company_records_meet_their_answers_in_one_join(landing, resends, hot):
    rows = [record(n, "resent", hours=0, cik=str(n)) for n in range(resends)]
    rows += [record(-1, "once", cik="single"), record(-2, "open", cik="unanswered")]
    answers = [make_reply("resent", "NEGATIVE"), make_reply("once", "MIXED")]
    landing.deliver(filings=rows, sentiment_replies=answers)
    spread_join, joins = late_replies.spread_join, []

    def watched_join(*arguments):
        joined = spread_join(*arguments)
        plan = joined._jdf.queryExecution().analyzed().toString()
        joins.append((plan.count("Join "), arguments[-1]))
        return joined

    with patch.object(late_replies, "spread_join", watched_join):
        states = landing.catch_up(signals.track_company_states)

    expected = {str(n): "BEARISH" for n in range(resends)}
    expected |= {"single": "WATCH", "unanswered": "NEUTRAL"}
    assert dict(values(states, "cik", "trading_signal")) == expected
    assert joins == [(1, hot)]


def test_odd_and_repeated_records_do_not_disturb_a_company(landing):
    rows = [
        record(1, "a", company_name=None),
        record(2, None),
        record(3, "b", cik=None),
    ]
    rows += [record(None, "c", hours=0, cik="unnumbered")]
    landing.deliver(filings=rows * 2, sentiment_replies=[make_reply("c", "MIXED")])
    landing.catch_up(signals.track_company_states)
    reused_id = record(1, "a", filed_date="2026-04-01", company_name="Changed")
    landing.deliver(
        filings=[*rows, reused_id], sentiment_replies=[make_reply("a", "NEGATIVE")]
    )
    states = landing.catch_up(signals.track_company_states)

    found = values(states, "cik", "company_name", "trading_signal")
    assert found == [("0000000001", "", "BEARISH"), ("unnumbered", "Acme", "WATCH")]


def test_a_stopped_rewrite_cannot_erase_what_a_stream_appends_later(spark, landing):
    lake = landing.lake
    loads = [make_df(spark, "filings", [record(n, str(n))]) for n in range(2)]
    merge.refresh_months(lake, loads[0], TAXONOMY, "monday")
    with stopped_at(Table, "replace_partitions"):
        merge.refresh_months(lake, loads[1], TAXONOMY, "tuesday")
    landing.deliver(filings=[record(2, "streamed")], sentiment_replies=[])
    landing.catch_up(medallion.keep_gold_current)
    merge.refresh_months(lake, loads[1], TAXONOMY, "tuesday")
    assert values(lake.silver.read(), "filing_id") == ["0", "1", "streamed"]


def test_the_feed_stream_survives_a_stop_and_ignores_replayed_polls(
    landing, awkward_dir
):
    lake = landing.lake
    polls = feed_by_hand.read_sorted_polls(awkward_dir)

    def catch_up():
        stream = landing.inputs.feed_polls.stream()
        labels = sentiment.from_lexicon(TAXONOMY, LEXICON)
        job = medallion.follow_feed(
            lake, stream, ITEM_CODES, TAXONOMY, labels, AVAILABLE_NOW
        )
        job.awaitTermination()

    landing.deliver(feed_polls=polls[:30])
    with stopped_at(Table, "append", lambda table, _: table == lake.gold):
        catch_up()
    landing.deliver(feed_polls=polls)
    catch_up()

    filings = feed_by_hand.deduplicate_listings(awkward_dir)
    dated = list(filter(feed_by_hand.has_period, filings))
    undated = [row for row in filings if row not in dated]
    tables = lake.bronze, lake.silver, lake.gold, medallion.rejected_records(lake)
    for table, rows in zip(tables, (filings, dated, dated, undated)):
        expected = sorted((row["filing_id"], row["cik"]) for row in rows)
        assert values(table.read(), "filing_id", "cik") == expected != []
    broken = [
        row["poll_id"]
        for row in feed_by_hand.health(awkward_dir)
        if row["status"] != "OK"
    ]
    assert values(ingest.unreadable_polls(lake).read(), "poll_id") == sorted(broken)


def test_a_filing_is_forgotten_after_its_horizon(landing):
    horizon = timedelta(hours=10)
    landing.deliver(filings=[record(0, "a"), record(1, "b"), record(10, "a")])
    landing.catch_up(dedup.deduplicate_within, horizon=horizon)
    landing.deliver(filings=[record(11, "a"), record(21, "a")])
    emitted = landing.catch_up(dedup.deduplicate_within, horizon=horizon)

    assert values(emitted, "record_id") == [0, 1, 11]
    assert values(dedup.remembered_filings(landing.lake).read(), "record_id") == [11]


def test_a_filing_counts_as_neutral_until_its_reply_moves_it(landing):
    columns = (
        "trading_signal",
        "recommended_action",
        "filing_count",
        "avg_confidence_pct",
    )
    landing.deliver(
        filings=[record(1, "a", event_type="BANKRUPTCY")], sentiment_replies=[]
    )
    summary = landing.catch_up(signals.summarise_signals)
    assert values(summary, *columns) == [("NEUTRAL", "ROUTINE", 1, 50)]

    landing.deliver(
        sentiment_replies=[
            make_reply("a", "NEGATIVE", 0.8),
            make_reply("unfiled", "POSITIVE"),
        ]
    )
    summary = landing.catch_up(signals.summarise_signals)
    assert values(summary, *columns) == [("BEARISH", "IMMEDIATE_REVIEW", 1, 80)]


def test_a_replayed_file_repeats_no_record_however_old_it_is(landing):
    old = [record(1, "a"), record(2, "a"), record(400, "b")]
    for delivery in (old, old + [record(401, "a")]):
        landing.deliver(filings=delivery)
        emitted = landing.catch_up(dedup.deduplicate_within)
    assert values(emitted, "record_id") == [1, 400, 401]


def test_a_reply_sixty_days_late_raises_its_alert_without_reading_history(landing):
    severe = [(0, "old"), (24 * 30, "between"), (24 * 60, "new"), (24 * 60 + 1, "fine")]
    records = [record(*row, event_type="BANKRUPTCY") for row in severe]
    landing.deliver(
        filings=records, sentiment_replies=[make_reply("ahead", "NEGATIVE")]
    )
    assert landing.catch_up(alerts.raise_watchlist_alerts).isEmpty()

    # Corrupted on purpose: neither earlier replies nor the other days' records may be read again.
    history = ["sentiment_replies.parquet", "lake/state/unanswered/*/day=2026-04-01"]
    for folder in history:
        [file] = landing.folder.glob(f"{folder}/*.parquet")
        file.write_text("unreadable")
    answers = [
        make_reply("old", "NEGATIVE"),
        make_reply("new", "NEGATIVE"),
        make_reply("fine", "NEUTRAL"),
    ]
    landing.deliver(sentiment_replies=answers)
    assert values(landing.catch_up(alerts.raise_watchlist_alerts), "filing_id") == [
        "new",
        "old",
    ]

    landing.deliver(
        filings=[record(2000, "ahead", event_type="BANKRUPTCY"), *records[:1]]
    )
    landing.deliver(sentiment_replies=answers)
    raised = landing.catch_up(alerts.raise_watchlist_alerts)
    assert values(raised, "filing_id") == ["ahead", "new", "old"]


def test_the_stream_adds_no_filing_that_a_rebuild_put_into_gold(spark, landing):
    lake = landing.lake
    rows = [record(n, name) for n, name in enumerate("abcd")]
    for known in (1, 3):
        rebuild.rebuild_silver_from_records(
            lake, TAXONOMY, make_df(spark, "filings", rows[:known])
        )
        rebuild.rebuild_gold(lake, sentiment.from_lexicon(TAXONOMY, LEXICON))
        landing.deliver(filings=rows[: known + 1], sentiment_replies=[])
        gold = landing.catch_up(medallion.keep_gold_current)
        assert values(gold, "filing_id") == list("abcd"[: known + 1])
    assert lake.silver.read().count() == 4


def test_a_bankruptcy_in_the_feed_raises_one_alert_across_stops(landing):
    lake, inputs = landing.lake, landing.inputs
    entry = (
        "<entry><title>8-K - Acme (7) (Filer)</title><summary>Item 1.03</summary>"
        "<id>accession-number={}</id></entry>"
    )

    def catch_up():
        polls = inputs.feed_polls.stream()
        others = inputs.filings.stream()
        relay.relay_feed(
            lake, polls, others, ITEM_CODES, AVAILABLE_NOW
        ).awaitTermination()
        streams = lake.feed_records.stream(), lake.model_replies.stream()
        scorer = LEXICON.scorer(), Pacing(pause_seconds=0)
        scoring.score_filings(
            lake, *streams, TAXONOMY, *scorer, AVAILABLE_NOW
        ).awaitTermination()
        alerts.raise_watchlist_alerts(
            lake, *streams, TAXONOMY, AVAILABLE_NOW
        ).awaitTermination()

    def poll(poll_id, numbers):
        xml = f"<feed>{''.join(map(entry.format, numbers))}</feed>"
        return dict(poll_id=poll_id, feed_id=1, polled_at=START, xml=xml)

    landing.deliver(feed_polls=[poll(1, "a")], filings=[record(-1, "other")])
    for stop in (lake.tracker, lake.model_replies):
        with stopped_at(
            Table, "append", lambda table, _: table == stop, stop != lake.tracker
        ):
            catch_up()
    landing.deliver(feed_polls=[poll(1, "a"), poll(2, "ab")])
    catch_up()

    filings = values(lake.feed_records.read(), "filing_id")
    assert (
        len(filings)
        == len(set(values(lake.feed_records.read(), "record_id")) - {-1})
        == 2
    )
    for table in (lake.bronze, lake.model_replies, alerts.watchlist_alerts(lake)):
        assert values(table.read(), "filing_id") == filings


def relay_poll(landing, poll_id, numbers, others):
    """Relay a made-up poll that lists these accession ``numbers``; returns the finished job."""
    entry = "<entry><title>8-K - Acme (7) (Filer)</title><id>accession-number={}</id></entry>"
    xml = f"<feed>{''.join(map(entry.format, numbers))}</feed>"
    poll = dict(poll_id=poll_id, feed_id=1, polled_at=START, xml=xml)
    landing.deliver(feed_polls=[poll, poll], filings=others)
    streams = landing.inputs.feed_polls.stream(), landing.inputs.filings.stream()
    job = relay.relay_feed(landing.lake, *streams, ITEM_CODES, AVAILABLE_NOW)
    job.awaitTermination()
    return job


def test_the_relay_reads_the_records_of_other_producers_once(landing):
    others = [record(n, str(n)) for n in range(200)]
    job = relay_poll(landing, 1, "a", others)
    assert (
        len(others)
        <= sum(batch.numInputRows for batch in job.recentProgress)
        < 2 * len(others)
    )
    assert values(landing.lake.feed_records.read(), "record_id") == [-1]


def test_the_relay_skips_known_filings_and_stays_below_every_id(landing):
    a, b = (md5(number).hexdigest() for number in (b"a", b"b"))
    others = [record(1, a), record(None, b, hours=0), record(-5, None), record(2, "")]
    relay_poll(landing, 1, "ac", others * 2)
    relay_poll(landing, 2, "abcd", [record(-20, a)])
    added = values(landing.lake.feed_records.read(), "accession_number", "record_id")
    assert added == [("c", -6), ("d", -21)]


def test_a_failed_call_stores_failed_replies_and_no_filing_is_sent_twice(
    landing, tmp_path
):
    lake = landing.lake
    inputs = landing.inputs
    sent = tmp_path / "sent"

    def scorer(texts):
        name = texts[0].split()[-1].rstrip(".")
        with sent.open("a") as log:
            print(name, file=log)
        return {"short": [], "fine": [("MIXED", {"mixed": 0.7})]}[name]

    rows = [
        record(n, x, company_name=x)
        for n, x in enumerate(["fine", "short", "down", "known"])
    ]
    rows = [row | {"event_type": "UNLISTED"} for row in rows]
    landing.deliver(
        sentiment_replies=[make_reply("known", "POSITIVE"), make_reply("fine", None)]
    )
    for _ in range(2):
        landing.deliver(filings=rows)
        streams = (inputs.filings.stream(), inputs.sentiment_replies.stream())
        pacing = Pacing(1, 0)
        job = scoring.score_filings(
            lake, *streams, TAXONOMY, scorer, pacing, AVAILABLE_NOW
        )
        job.awaitTermination()

    assert sorted(sent.read_text().split()) == ["down", "fine", "short"]
    store = scoring.reply_store(lake, inputs.sentiment_replies.read())
    assert values(store, "filing_id", "label", "error_code", "newly_scored") == [
        ("down", None, "KeyError", True),
        ("fine", "MIXED", None, True),
        ("known", "POSITIVE", None, False),
        ("short", None, "SHORT", True),
    ]


def test_only_rows_that_can_still_match_are_held(landing):
    landing.deliver(
        filings=[record(0, "old"), record(5, "unanswered"), record(10, "new")],
        sentiment_replies=[
            make_reply("old", "MIXED", hours=1),
            make_reply("early", "MIXED", hours=9.5),
        ],
    )
    joined = landing.catch_up(replies.join_replies)
    assert values(joined, "record_id", "fell_back") == [
        (0, False),
        (5, True),
        (10, True),
    ]
    assert values(replies.pending_rows(landing.lake).read(), "filing_id") == [
        "early",
        "new",
    ]

    landing.deliver(
        filings=[record(11, "early", hours=10.5)],
        sentiment_replies=[make_reply("new", "MIXED", hours=11)],
    )
    joined = landing.catch_up(replies.join_replies)
    assert values(joined.where("NOT fell_back"), "record_id") == [0, 10, 11]


def test_a_burst_spans_a_restart_and_a_closed_one_is_let_go(landing):
    landing.deliver(
        filings=[record(0, "a"), record(72, "b"), record(1, "x", cik="quiet")]
    )
    assert landing.catch_up(bursts.detect_bursts).isEmpty()
    landing.deliver(
        filings=[record(144, "a"), record(145, "c", event_type="BANKRUPTCY")]
    )
    found = landing.catch_up(bursts.detect_bursts)

    assert values(found) == [("0000000001", START, START + timedelta(hours=145), 3, 5)]
    assert values(bursts.open_bursts(landing.lake).read(), "cik") == ["0000000001"]
    assert values(bursts.closed_bursts(landing.lake).read(), "cik") == ["quiet"]


def test_a_running_stream_picks_up_new_deliveries(spark, landing):
    landing.deliver(filings=[record(1, "a")])
    records = landing.inputs.filings.stream(max_files_per_trigger=1)
    running = dedup.deduplicate(
        landing.lake, records, {"processingTime": "100 milliseconds"}
    )
    try:
        running.processAllAvailable()
        landing.deliver(filings=[record(2, "a"), record(3, "b")])
        running.processAllAvailable()
    finally:
        running.stop()
    assert values(dedup.unique_filings(landing.lake).read(), "record_id") == [1, 3]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
