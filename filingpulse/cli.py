"""Run a batch job, a stream, a model or a query from the command line."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingpulse import queries
from filingpulse.functions.scorers import PerTask, Scorer
from filingpulse.learning import distress, labels
from filingpulse.operators.batch_scoring import Pacing
from filingpulse.operators.history import signals_as_of
from filingpulse.plans import (
    dashboard,
    ingest,
    merge,
    publish,
    rebuild,
    sentiment,
    upkeep,
)
from filingpulse.plans.report import JobReport
from filingpulse.session import build_session
from filingpulse.sources import files
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake
from filingpulse.sources.table import Table
from filingpulse.streaming import (
    alerts,
    bursts,
    dedup,
    intake,
    medallion,
    relay,
    replies,
    scoring,
    signals,
)
from filingpulse.streaming.runner import EVERY_TEN_MINUTES, AVAILABLE_NOW, Trigger

Options = dict[str, dict[str, Any]]


def _sentiment_source(text: str) -> str:
    if text not in ("lexicon", "replies") and ":" not in text:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not 'lexicon', 'replies' or MODULE:NAME"
        )
    return text


_ROOT_OPTIONS: Options = {
    "--root": {
        "required": True,
        "help": "storage root of Bronze, Silver, Gold and job state",
    },
    "--inputs": {"help": "folder of the input tables (default: ROOT/inputs)"},
    "--database": {
        "help": "catalog database in which Gold and its views are published"
    },
}
_SCORER_OPTIONS: Options = {
    "--per-task": {
        "action": "store_true",
        "help": "MODULE:NAME makes the scorer, once per task",
    },
    "--batch-size": {
        "type": int,
        "default": Pacing.batch_size,
        "help": "texts per scorer call",
    },
    "--pause": {
        "type": float,
        "default": Pacing.pause_seconds,
        "help": "seconds after each call",
    },
    "--parallel-calls": {
        "type": int,
        "help": "tasks that call the scorer (default: one per core)",
    },
}
_SENTIMENT_OPTIONS: Options = {
    "--sentiment": {
        "type": _sentiment_source,
        "default": "lexicon",
        "help": "'lexicon' (default), 'replies', or MODULE:NAME of a scorer to call in batches",
    },
    "--share-texts": {
        "action": "store_true",
        "help": "send a text that filings share only once",
    },
    **_SCORER_OPTIONS,
}
_STREAM_OPTIONS: Options = {
    "--until-caught-up": {
        "action": "store_true",
        "help": "stop once the files delivered so far are done (default: run every ten minutes)",
    },
    "--max-files": {"type": int, "help": "the most input files per micro-batch"},
}
_CUTOFF_OPTIONS: Options = {
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "learn only from what was known before this day (yyyy-MM-dd)",
    }
}
_TRAINING_PERIOD_OPTIONS: Options = {
    "--training-periods": {
        "type": int,
        "default": distress.DEFAULT_TRAINING_PERIODS,
        "help": "how many periods of ninety days before the cutoff give labelled examples",
    }
}
_OUTPUT_OPTIONS: Options = {
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print its head)"
    }
}


@dataclass(frozen=True)
class Run:
    """The SparkSession, the parsed CLI arguments and the resources configured from them."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.root, self.args.database)

    @cached_property
    def inputs(self) -> Inputs:
        # Fail on a mistyped path instead of silently using the default configuration.
        if self.args.inputs and not files.exists(self.spark, self.args.inputs):
            raise SystemExit(
                f"filingpulse: there is no input folder {self.args.inputs}"
            )
        return Inputs(self.spark, self.args.inputs or self.lake.path("inputs"))

    @property
    def trigger(self) -> Trigger:
        return AVAILABLE_NOW if self.args.until_caught_up else EVERY_TEN_MINUTES

    def stream(self, *tables: Table) -> DataFrame:
        """Union the tables into one stream, defaulting to the raw records and the feed records."""
        tables = tables or (self.inputs.filings, self.lake.feed_records)
        return reduce(
            DataFrame.union, (table.stream(self.args.max_files) for table in tables)
        )

    def reply_stream(self) -> DataFrame:
        """Stream the external classifier's replies and those fetched by ``stream-scores``."""
        return self.stream(self.inputs.sentiment_replies, self.lake.model_replies)

    def model(self, name: str) -> tuple[Scorer | PerTask, Pacing]:
        """Resolve the ``MODULE:NAME`` scorer and return it with its rate limit."""
        args = self.args
        scorer_or_factory = pkgutil.resolve_name(name)
        rate_limit = Pacing(args.batch_size, args.pause, args.parallel_calls)
        return (
            PerTask(scorer_or_factory) if args.per_task else scorer_or_factory
        ), rate_limit

    def sentiment(self) -> sentiment.Sentiment:
        """Build the sentiment source selected by ``--sentiment``."""
        args, inputs = self.args, self.inputs
        if args.sentiment == "lexicon":
            return sentiment.from_lexicon(inputs.taxonomy, inputs.lexicon)
        if args.sentiment == "replies":
            replies_df = inputs.sentiment_replies.read()
            if self.lake.model_replies.exists():
                replies_df = scoring.reply_store(self.lake, replies_df)
            return sentiment.from_replies(replies_df)
        scorer, rate_limit = self.model(args.sentiment)
        return sentiment.from_model(
            self.lake, inputs.taxonomy, scorer, rate_limit, args.share_texts
        )

    def tracking_lake(self) -> Lake:
        """Return the lake after importing any ``seen_filings`` input into its tracker."""
        if self.inputs.seen_filings.exists():
            ingest.import_tracker_if_changed(self.lake, self.inputs.seen_filings)
        return self.lake


Command = Callable[[Run], JobReport | StreamingQuery | DataFrame]
_COMMANDS: list[tuple[Command, Options]] = []


def _register_command(options: Options) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(function: Command) -> Command:
        _COMMANDS.append((function, options))
        return function

    return register


@_register_command(
    _ROOT_OPTIONS | {"--form": {"default": "8-K", "help": "the form to keep"}}
)
def ingest_feed(ctx: Run) -> JobReport:
    """Ingest new filings from the feed polls into Bronze."""
    polls = ctx.inputs.feed_polls.read()
    item_codes = ctx.inputs.item_codes
    return ingest.ingest_feed(ctx.tracking_lake(), polls, item_codes, ctx.args.form)


@_register_command(_ROOT_OPTIONS)
def admit_records(ctx: Run) -> JobReport:
    """Store one raw record for each filing that has not been seen yet."""
    return ingest.admit_records(ctx.tracking_lake(), ctx.inputs.filings.read())[1]


@_register_command(_ROOT_OPTIONS)
def rebuild_silver(ctx: Run) -> JobReport:
    """Rebuild Silver from the Bronze directory."""
    return rebuild.rebuild_silver(ctx.lake, ctx.inputs.taxonomy)


@_register_command(_ROOT_OPTIONS | _SENTIMENT_OPTIONS)
def rebuild_gold(ctx: Run) -> JobReport:
    """Rebuild Gold from the Silver table."""
    return rebuild.rebuild_gold(ctx.lake, ctx.sentiment())


@_register_command(_ROOT_OPTIONS | _SENTIMENT_OPTIONS)
def full_refresh(ctx: Run) -> JobReport:
    """Rebuild Silver and Gold from the Bronze directory and publish the views."""
    return rebuild.full_refresh(ctx.lake, ctx.inputs.taxonomy, ctx.sentiment())


@_register_command(_ROOT_OPTIONS | _OUTPUT_OPTIONS)
def publish_views(ctx: Run) -> DataFrame:
    """Publish Gold and its four views, and show their sizes."""
    publish.publish_views(ctx.lake)
    return publish.get_view_sizes(ctx.lake)


@_register_command(_ROOT_OPTIONS)
def refresh_dashboard(ctx: Run) -> JobReport:
    """Refresh the tables backing the four dashboard pages."""
    return dashboard.refresh_dashboard(ctx.lake)


@_register_command(_ROOT_OPTIONS | _SENTIMENT_OPTIONS)
def upsert_gold(ctx: Run) -> JobReport:
    """Upsert the raw records into the Gold table that has one row per filing."""
    records = ctx.inputs.filings.read()
    taxonomy = ctx.inputs.taxonomy
    return merge.upsert_gold(ctx.lake, records, taxonomy, ctx.sentiment())


@_register_command(
    _ROOT_OPTIONS
    | {"--load-id": {"required": True, "help": "name of the load; reuse it to retry"}}
)
def refresh_months(ctx: Run) -> JobReport:
    """Load the raw records into Silver, rewriting only the affected month partitions."""
    records = ctx.inputs.filings.read()
    taxonomy = ctx.inputs.taxonomy
    return merge.refresh_months(ctx.lake, records, taxonomy, ctx.args.load_id)


@_register_command(_ROOT_OPTIONS)
def merge_answers(ctx: Run) -> JobReport:
    """Merge the classifier's replies and a rescoring run into the stored sentiment results."""
    merge.merge_replies(ctx.lake, ctx.inputs.sentiment_replies.read())
    return merge.merge_rescoring_run(ctx.lake, ctx.inputs.scoring_calls.read_or_empty())


@_register_command(_ROOT_OPTIONS)
def relabel_gold(ctx: Run) -> JobReport:
    """Apply the stored sentiment results to Gold, rewriting only the changed month partitions."""
    return merge.relabel_gold(ctx.lake)


@_register_command(_ROOT_OPTIONS)
def compact_bronze(ctx: Run) -> JobReport:
    """Compact the individual Bronze files into JSON Lines by month."""
    return upkeep.compact_bronze(ctx.lake)


@_register_command(_ROOT_OPTIONS)
def compact_periods(ctx: Run) -> JobReport:
    """Compact the Silver and Gold month partitions that contain many small files."""
    return upkeep.compact_periods(ctx.lake)


@_register_command(_ROOT_OPTIONS)
def validate_records(ctx: Run) -> JobReport:
    """Split the raw records into a clean and a flagged table."""
    return upkeep.validate_records(
        ctx.lake, ctx.inputs.filings.read(), ctx.inputs.taxonomy
    )


@_register_command(_ROOT_OPTIONS)
def rebuild_company_names(ctx: Run) -> JobReport:
    """Rebuild the company name history."""
    return upkeep.rebuild_company_names(ctx.lake, ctx.inputs.filings.read())


@_register_command(_ROOT_OPTIONS)
def rebuild_signal_history(ctx: Run) -> JobReport:
    """Rebuild the point-in-time signal history of each filing."""
    inputs = ctx.inputs
    replies_df = inputs.sentiment_replies.read_or_empty().union(
        ctx.lake.model_replies.read_or_empty()
    )
    records = inputs.filings.read().union(ctx.lake.feed_records.read_or_empty())
    calls = inputs.scoring_calls.read_or_empty()
    return upkeep.rebuild_signal_history(
        ctx.lake, records, replies_df, calls, inputs.taxonomy
    )


@_register_command(
    {"instant": {"type": datetime.fromisoformat, "help": "a time in UTC"}}
    | _ROOT_OPTIONS
    | _OUTPUT_OPTIONS
)
def signals_at(ctx: Run) -> DataFrame:
    """Query the stored history for every filing's signal as of a timestamp."""
    return signals_as_of(upkeep.signal_history(ctx.lake).read(), ctx.args.instant)


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_relay(ctx: Run) -> StreamingQuery:
    """Write new filings from the feed to Bronze and to the record stream for downstream jobs."""
    polls = ctx.stream(ctx.inputs.feed_polls)
    raw_records = ctx.stream(ctx.inputs.filings)
    return relay.relay_feed(
        ctx.tracking_lake(), polls, raw_records, ctx.inputs.item_codes, ctx.trigger
    )


@_register_command(
    _ROOT_OPTIONS
    | _STREAM_OPTIONS
    | {"--scorer": {"help": "MODULE:NAME (default: the lexicon)"}}
    | _SCORER_OPTIONS
)
def stream_scores(ctx: Run) -> StreamingQuery:
    """Score unlabelled filings and publish the replies for downstream streams."""
    scorer_name, inputs = ctx.args.scorer, ctx.inputs
    scorer_args = (
        ctx.model(scorer_name)
        if scorer_name
        else (inputs.lexicon.scorer(), Pacing(pause_seconds=0))
    )
    return scoring.score_filings(
        ctx.lake,
        ctx.stream(),
        ctx.reply_stream(),
        inputs.taxonomy,
        *scorer_args,
        ctx.trigger,
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS | _SENTIMENT_OPTIONS)
def stream_feed(ctx: Run) -> StreamingQuery:
    """Stream new filings from the feed polls through Bronze, Silver and Gold."""
    inputs = ctx.inputs
    polls = ctx.stream(ctx.inputs.feed_polls)
    return medallion.follow_feed(
        ctx.tracking_lake(),
        polls,
        inputs.item_codes,
        inputs.taxonomy,
        ctx.sentiment(),
        ctx.trigger,
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_bronze(ctx: Run) -> StreamingQuery:
    """Land each raw record in Bronze once."""
    return medallion.land_records(ctx.lake, ctx.stream(), ctx.trigger)


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_gold(ctx: Run) -> StreamingQuery:
    """Append each filing in the record stream to Silver and Gold once."""
    replies_df = ctx.reply_stream()
    taxonomy = ctx.inputs.taxonomy
    return medallion.keep_gold_current(
        ctx.lake, ctx.stream(), replies_df, taxonomy, ctx.trigger
    )


@_register_command(
    _ROOT_OPTIONS
    | _STREAM_OPTIONS
    | {"--horizon-hours": {"type": float, "help": "how long to remember"}}
)
def stream_dedup(ctx: Run) -> StreamingQuery:
    """Deduplicate the filing stream, either globally or within a time horizon."""
    if ctx.args.horizon_hours is None:
        return dedup.deduplicate(ctx.lake, ctx.stream(), ctx.trigger)
    horizon = timedelta(hours=ctx.args.horizon_hours)
    return dedup.deduplicate_within(ctx.lake, ctx.stream(), horizon, ctx.trigger)


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_windows(ctx: Run) -> StreamingQuery:
    """Count signals in ten-minute windows of filing time."""
    replies_df = ctx.reply_stream()
    return signals.count_signal_windows(
        ctx.lake, ctx.stream(), replies_df, trigger=ctx.trigger
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_summary(ctx: Run) -> StreamingQuery:
    """Maintain the signal summary from the record and reply streams."""
    replies_df = ctx.reply_stream()
    taxonomy = ctx.inputs.taxonomy
    return signals.summarise_signals(
        ctx.lake, ctx.stream(), replies_df, taxonomy, ctx.trigger
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_alerts(ctx: Run) -> StreamingQuery:
    """Raise an alert per company and bearish high-severity filing."""
    replies_df = ctx.reply_stream()
    taxonomy = ctx.inputs.taxonomy
    return alerts.raise_watchlist_alerts(
        ctx.lake, ctx.stream(), replies_df, taxonomy, ctx.trigger
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_companies(ctx: Run) -> StreamingQuery:
    """Track each company's current signal."""
    replies_df = ctx.reply_stream()
    return signals.track_company_states(ctx.lake, ctx.stream(), replies_df, ctx.trigger)


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_replies(ctx: Run) -> StreamingQuery:
    """Join each record to the reply that arrives within an hour of it."""
    replies_df = ctx.stream(ctx.inputs.sentiment_replies)
    return replies.join_replies(ctx.lake, ctx.stream(), replies_df, trigger=ctx.trigger)


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_bursts(ctx: Run) -> StreamingQuery:
    """Group each company's records into bursts."""
    return bursts.detect_bursts(
        ctx.lake, ctx.stream(), ctx.inputs.taxonomy, trigger=ctx.trigger
    )


@_register_command(_ROOT_OPTIONS | _STREAM_OPTIONS)
def stream_intake(ctx: Run) -> StreamingQuery:
    """Count total and invalid records per arrival hour."""
    return intake.count_intake(
        ctx.lake, ctx.stream(), ctx.inputs.taxonomy, trigger=ctx.trigger
    )


@_register_command(_ROOT_OPTIONS | _CUTOFF_OPTIONS)
def learn_sentiment(ctx: Run) -> JobReport:
    """Train a sentiment classifier on analyst labels and score the newer texts."""
    return labels.train_sentiment_classifier(
        ctx.lake, ctx.inputs.filing_texts.read(), ctx.args.cutoff
    )[1]


@_register_command(_ROOT_OPTIONS | _CUTOFF_OPTIONS)
def learn_fallback(ctx: Run) -> JobReport:
    """Train a fallback model on metadata and classifier labels, and label the remaining filings."""
    records = ctx.inputs.filings.read()
    replies_df = ctx.inputs.sentiment_replies.read()
    taxonomy = ctx.inputs.taxonomy
    return labels.train_fallback_classifier(
        ctx.lake, records, replies_df, taxonomy, ctx.args.cutoff
    )[1]


@_register_command(_ROOT_OPTIONS | _CUTOFF_OPTIONS)
def learn_events(ctx: Run) -> JobReport:
    """Train an event type classifier on filing texts and classify the remaining texts."""
    texts = ctx.inputs.filing_texts.read()
    records = ctx.inputs.filings.read()
    item_codes = ctx.inputs.item_codes
    return labels.train_event_type_classifier(
        ctx.lake, texts, records, item_codes, ctx.args.cutoff
    )[1]


@_register_command(_ROOT_OPTIONS | _CUTOFF_OPTIONS | _TRAINING_PERIOD_OPTIONS)
def learn_distress(ctx: Run) -> JobReport:
    """Predict each company's probability of a critical filing in the 90 days from the cutoff."""
    records = ctx.inputs.filings.read()
    taxonomy = ctx.inputs.taxonomy
    return distress.train_distress_model(
        ctx.lake,
        records,
        taxonomy,
        ctx.args.cutoff,
        training_periods=ctx.args.training_periods,
    )[1]


@_register_command(
    {"statement": {"help": "SQL over gold_signals and the vw_* views"}}
    | _ROOT_OPTIONS
    | _OUTPUT_OPTIONS
)
def sql(ctx: Run) -> DataFrame:
    """Run a SQL statement against the Gold table and its views."""
    publish.publish_views(ctx.lake)
    return ctx.spark.sql(ctx.args.statement)


_QUERIES = queries.get_queries_by_name()


@_register_command(
    {
        "name": {
            "choices": _QUERIES,
            "metavar": "NAME",
            "help": "one of those listed below",
        },
        "--inputs": {"required": True, "help": "folder of the input tables"},
    }
    | _OUTPUT_OPTIONS
)
def query(ctx: Run) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return _QUERIES[ctx.args.name](ctx.spark, ctx.args.inputs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filingpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS:
        name, summary = function.__name__.replace("_", "-"), function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in _QUERIES.items()
    )
    return parser


@contextmanager
def _print_job_reports() -> Iterator[None]:
    """Print job and step reports to stdout as they are logged."""
    logger = logging.getLogger("filingpulse")
    handler = logging.StreamHandler(sys.stdout)
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, defaulting to the active SparkSession or a new one."""
    args = _build_parser().parse_args(argv)
    spark = spark or SparkSession.getActiveSession()
    spark = spark or build_session(f"filingpulse {args.command.__name__}")
    with _print_job_reports():
        result = args.command(Run(spark, args))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    if isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(50, truncate=60)
