"""Command-line interface with one subcommand per job, each taking input and output locations."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from apothecast.models.ridge import fit_ridge
from apothecast.operators import quality
from apothecast.operators.cleaning import normalize_date_formats
from apothecast.operators.features import TRAIN_FILTER, feature_matrix
from apothecast.operators.joins import Lookup
from apothecast.operators.phrases import english_stop_words
from apothecast.plans import etl, merges
from apothecast.plans.notebook import run_notebook
from apothecast.plans.refresh import refresh_facts
from apothecast.plans.replenishment import run_backtest
from apothecast.plans.scoring import FittedState, score_records
from apothecast.plans.stages import count_output_rows, run_stages
from apothecast.plans.text_report import run_text_report
from apothecast.plans.training import RECOMMENDATIONS_TABLE, run_training
from apothecast.schemas import to_ddl
from apothecast.session import create_session
from apothecast.settings import (
    NOTEBOOK_SETTINGS,
    STANDARD_SETTINGS,
    InventoryPolicy,
    Settings,
)
from apothecast.sources.inputs import (
    read_input,
    collect_stop_words,
    stream_input,
    stream_parquet,
)
from apothecast.sources.scratch import scratch_scope
from apothecast.sources.store import Store
from apothecast.sources.workbooks import has_workbooks, read_folder
from apothecast.streaming import demand, forecasts, news, training, workbooks
from apothecast.streaming.sinks import Sink

Job = Callable[[Store, Namespace], None]

_OPTIONS = {
    "records": {
        "required": True,
        "help": "Parquet file or folder of raw demand records",
    },
    "source": {
        "required": True,
        "help": "Parquet file or folder of raw demand records, or a folder of xlsx files",
    },
    "build-from": {
        "help": "raw records or a folder of xlsx files to build the fact table from if there is none"
    },
    "output": {"help": "location for the results; by default the store"},
    "folder": {"required": True, "help": "folder of xlsx files"},
    "uploads": {
        "required": True,
        "help": "Parquet file or folder of uploaded workbooks",
    },
    "corrections": {
        "required": True,
        "help": "Parquet file or folder with one load of corrections",
    },
    "forecasts": {
        "required": True,
        "help": "Parquet file or folder of supplied forecasts",
    },
    "news": {"required": True, "help": "Parquet file or folder of news items"},
    "features": {
        "required": True,
        "help": "Parquet file or folder of prepared feature rows",
    },
    "stop-words": {
        "help": "Parquet file with a column word; by default a built-in English list"
    },
    "table": {"required": True, "help": "name of a stored table"},
    "date-pattern": {
        "action": "append",
        "help": "a further date format to accept, such as dd/MM/yyyy",
    },
    "restart": {
        "action": "store_true",
        "help": "run all stages again, as after a change of the input",
    },
    "every": {
        "help": "keep running with a batch this often, such as '1 minute'; by default catch up and end"
    },
    "cutoff": {
        "type": date.fromisoformat,
        "default": STANDARD_SETTINGS.cutoff,
        "help": "first day of the test period",
    },
    "trees": {
        "type": int,
        "default": STANDARD_SETTINGS.forest.trees,
        "help": "trees in the forest and in the boosted model",
    },
    "max-bins": {
        "type": int,
        "default": STANDARD_SETTINGS.forest.max_bins,
        "help": "ranges that trees cut a feature into",
    },
    "service-z": {
        "type": float,
        "default": InventoryPolicy.service_z,
        "help": "safety factor; 1.65 is a 95%% service level",
    },
    "lead-days": {
        "type": int,
        "default": InventoryPolicy.lead_days,
        "help": "days from order to delivery",
    },
    "cover-days": {
        "type": int,
        "default": InventoryPolicy.cover_days,
        "help": "days of demand that one order covers",
    },
}
_FIT_OPTIONS = ("date-pattern", "cutoff", "trees", "max-bins")
_POLICY_OPTIONS = ("service-z", "lead-days", "cover-days")
_MODEL_OPTIONS = (*_FIT_OPTIONS, *_POLICY_OPTIONS)
_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="apothecast", description="Pharmacy demand forecasts and stock advice."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    defaults = {
        option.replace("-", "_"): spec.get("default")
        for option, spec in _OPTIONS.items()
    }
    for name, (job, options) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, **defaults)
        command.add_argument(
            "--store", required=True, help="location of the stored tables"
        )
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("apothecast").setLevel(logging.INFO)
    spark = create_session()
    with scratch_scope(spark):
        args.job(Store(spark, args.store), args)


def _command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _read_records(store: Store, path: str) -> DataFrame:
    return read_input(store.spark, path, "demand_records")


def _read_source(store: Store, path: str) -> DataFrame:
    return (
        read_folder(store.spark, path)
        if has_workbooks(store.spark, path)
        else _read_records(store, path)
    )


def _read_stop_words(store: Store, args: Namespace) -> list[str]:
    if args.stop_words is None:
        return english_stop_words()
    return collect_stop_words(read_input(store.spark, args.stop_words, "stop_words"))


def _build_settings(args: Namespace, preset: Settings = STANDARD_SETTINGS) -> Settings:
    return replace(
        preset,
        date_formats=tuple(args.date_pattern or ()),
        cutoff=args.cutoff,
        forest=replace(preset.forest, trees=args.trees, max_bins=args.max_bins),
        boosting=replace(preset.boosting, trees=args.trees, max_bins=args.max_bins),
        policy=InventoryPolicy(args.service_z, args.lead_days, args.cover_days),
    )


def _open_facts(store: Store, args: Namespace) -> DataFrame:
    return etl.get_or_build_facts(
        store,
        args.build_from and partial(_read_source, store, args.build_from),
        _build_settings(args),
    )


def _read_record_stream(store: Store, args: Namespace) -> DataFrame:
    return normalize_date_formats(
        stream_input(store.spark, args.records, "demand_records"), args.date_pattern
    )


def _prepare_stream_inputs(
    store: Store, args: Namespace
) -> tuple[DataFrame, Lookup, Sink]:
    records = normalize_date_formats(
        _read_records(store, args.records), args.date_pattern
    )
    bounds = demand.load_or_fit_clip_bounds(
        records, args.cutoff, store[demand.CLIP_BOUNDS]
    )
    return _read_record_stream(store, args), bounds, Sink(store, args.every)


@_command("load", "records", "date-pattern")
def _load(store: Store, args: Namespace) -> None:
    """Clean raw records and overwrite the fact table and monthly summary."""
    etl.run_etl(_read_records(store, args.records), store, _build_settings(args))


@_command("load-workbooks", "folder", "date-pattern")
def _load_workbooks(store: Store, args: Namespace) -> None:
    """Rebuild the fact table and monthly summary from a folder of xlsx files."""
    etl.run_workbook_etl(
        read_folder(store.spark, args.folder), store, _build_settings(args)
    )


@_command("load-uploads", "uploads", "date-pattern")
def _load_uploads(store: Store, args: Namespace) -> None:
    """Rebuild the fact table and monthly summary from a table of uploaded workbooks."""
    etl.run_workbook_etl(
        read_input(store.spark, args.uploads, "demand_workbooks"),
        store,
        _build_settings(args),
    )


@_command("check", "records", "date-pattern")
def _check_quality(store: Store, args: Namespace) -> None:
    """Count data quality issues in raw records and quarantine records without a valid date."""
    records = normalize_date_formats(
        _read_records(store, args.records), args.date_pattern
    )
    etl.quarantine_invalid_dates(records, store)
    store["data_quality_report"].replace(quality.quality_report(records))


@_command("refresh", "records", "date-pattern")
def _refresh(store: Store, args: Namespace) -> None:
    """Merge new and late-arriving records into the fact table and monthly summary."""
    store["refresh_changes"].replace(
        refresh_facts(_read_records(store, args.records), store, _build_settings(args))
    )


@_command("correct", "records", "corrections")
def _merge_corrections(store: Store, args: Namespace) -> None:
    """Merge a batch of corrections into the raw records table, initializing it first if necessary."""
    if not store[merges.RECORDS_TABLE].exists():
        merges.initialize_records_table(_read_records(store, args.records), store)
    merges.merge_corrections(
        read_input(store.spark, args.corrections, "demand_corrections"), store
    )


@_command("load-corrected", "date-pattern")
def _load_corrected(store: Store, args: Namespace) -> None:
    """Rebuild the fact table and monthly summary from the stored, corrected records."""
    etl.run_etl(merges.read_corrected_records(store), store, _build_settings(args))


@_command("merge-forecasts", "forecasts")
def _merge_forecasts(store: Store, args: Namespace) -> None:
    """Merge a batch of supplied forecasts into the current forecasts table."""
    merges.merge_forecasts(
        read_input(store.spark, args.forecasts, "forecast_log"), store
    )


@_command("train", "build-from", "output", *_MODEL_OPTIONS)
def _train(store: Store, args: Namespace) -> None:
    """Train and compare the models on the fact table and write inventory recommendations."""
    run_training(
        _open_facts(store, args),
        Store(store.spark, args.output or args.store),
        _build_settings(args),
    )


@_command("backtest", "cutoff", "lead-days")
def _backtest(store: Store, args: Namespace) -> None:
    """Backtest the stored recommendations over the test period and write the orders and results."""
    run_backtest(
        store[RECOMMENDATIONS_TABLE].read(),
        _open_facts(store, args),
        store,
        _build_settings(args),
    )


@_command("save-models", "build-from", *_FIT_OPTIONS)
def _save_models(store: Store, args: Namespace) -> None:
    """Fit and save cleaning statistics, label encodings, imputation medians and the three models for scoring."""
    _open_facts(store, args)
    FittedState.fit(store, _build_settings(args)).save(store)


@_command("score", "records", "date-pattern")
def _score(store: Store, args: Namespace) -> None:
    """Preprocess and score new raw records using the artifacts from save-models."""
    store["scored_records"].replace(
        score_records(_read_records(store, args.records), store, _build_settings(args))
    )


@_command("save-ridge", "cutoff")
def _save_ridge(store: Store, args: Namespace) -> None:
    """Fit the ridge model on the fact table and save it for stream-scoring."""
    model = fit_ridge(
        feature_matrix(etl.get_or_build_facts(store), args.cutoff).filter(TRAIN_FILTER)
    )
    if model is None:
        raise SystemExit(f"no records before {args.cutoff} to train on")
    model.save(store[demand.RIDGE_MODEL])


@_command("report", "stop-words", "output")
def _report(store: Store, args: Namespace) -> None:
    """Analyze the text columns of the fact table."""
    run_text_report(
        etl.get_or_build_facts(store),
        _read_stop_words(store, args),
        Store(store.spark, args.output or args.store),
    )


@_command("run", "source", "stop-words", "restart", *_MODEL_OPTIONS)
def _run(store: Store, args: Namespace) -> None:
    """Run the load, train and report stages, skipping any that are already complete."""
    read_source = partial(_read_source, store, args.source)
    run_stages(
        read_source,
        _read_stop_words(store, args),
        store,
        _build_settings(args),
        resume=not args.restart,
    )
    count_output_rows(store).show(truncate=False)


@_command("notebook", "source", "stop-words", *_MODEL_OPTIONS)
def _notebook(store: Store, args: Namespace) -> None:
    """Run the full pipeline with the notebook preset and print its summary."""
    summary = run_notebook(
        _read_source(store, args.source),
        _read_stop_words(store, args),
        store,
        _build_settings(args, NOTEBOOK_SETTINGS),
    )
    summary.show(truncate=False, vertical=True)


@_command("show", "table")
def _show(store: Store, args: Namespace) -> None:
    """Print the current and superseded folders of a stored table, and its first rows."""
    table = store[args.table]
    print("current:", *table.folders(), sep="\n  ")
    print("superseded:", *table.superseded(), sep="\n  ")
    table.read().show()


@_command("stream-uploads", "uploads", "every")
def _stream_uploads(store: Store, args: Namespace) -> None:
    """Maintain the raw rows from the latest upload of each workbook."""
    uploads = stream_input(store.spark, args.uploads, "demand_workbooks")
    workbooks.start_workbook_ingest(uploads, Sink(store, args.every)).wait()


@_command("stream-news", "news", "every")
def _stream_news(store: Store, args: Namespace) -> None:
    """Score each item in the news stream."""
    news.start_news_signals(
        stream_input(store.spark, args.news, "news_feed"), Sink(store, args.every)
    ).wait()


@_command("stream-sentiment", "news", "every")
def _stream_sentiment(store: Store, args: Namespace) -> None:
    """Maintain daily news sentiment for each drug."""
    news.start_daily_sentiment(
        stream_input(store.spark, args.news, "news_feed"), Sink(store, args.every)
    ).wait()


@_command("stream-monthly", "records", "date-pattern", "cutoff", "every")
def _stream_monthly(store: Store, args: Namespace) -> None:
    """Maintain the monthly demand statistics."""
    demand.start_monthly_summary(*_prepare_stream_inputs(store, args)).wait()


@_command("stream-history", "records", "date-pattern", "cutoff", "every")
def _stream_history(store: Store, args: Namespace) -> None:
    """Maintain the latest lags and rolling means for each drug."""
    demand.start_latest_history(*_prepare_stream_inputs(store, args)).wait()


@_command("stream-scoring", "features", "every")
def _stream_scoring(store: Store, args: Namespace) -> None:
    """Score prepared feature rows with the saved ridge model."""
    features = stream_parquet(store.spark, args.features, to_ddl(demand.FEATURE_SCHEMA))
    demand.start_model_scoring(
        features, store[demand.RIDGE_MODEL], Sink(store, args.every)
    ).wait()


@_command("stream-training", "features", "every")
def _stream_training(store: Store, args: Namespace) -> None:
    """Maintain a ridge model for each twelve-month window of labelled feature rows."""
    labelled_features = stream_parquet(
        store.spark, args.features, to_ddl(training.LABELLED_SCHEMA)
    )
    training.start_model_training(labelled_features, Sink(store, args.every)).wait()


@_command("stream-policy", "forecasts", *_POLICY_OPTIONS, "every")
def _stream_policy(store: Store, args: Namespace) -> None:
    """Maintain inventory recommendations from supplied forecasts."""
    forecast_log = stream_input(store.spark, args.forecasts, "forecast_log")
    forecasts.start_inventory_policy(
        forecast_log, Sink(store, args.every), _build_settings(args).policy
    ).wait()


@_command("stream-errors", "forecasts", "records", "date-pattern", "every")
def _stream_errors(store: Store, args: Namespace) -> None:
    """Log the error of every supplied forecast."""
    forecast_log = stream_input(store.spark, args.forecasts, "forecast_log")
    forecasts.start_forecast_errors(
        forecast_log, _read_record_stream(store, args), Sink(store, args.every)
    ).wait()
