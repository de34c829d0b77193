"""Run loading, training and text analysis as three resumable stages that share a store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.phrases import english_stop_words
from apothecast.plans.etl import FACTS_TABLE, MONTHLY_TABLE, load
from apothecast.plans.text_report import TEXT_REPORT_TABLE, run_text_report
from apothecast.plans.training import METRICS_TABLE, RECOMMENDATIONS_TABLE, run_training
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.store import Store

STAGE_OUTPUTS = {
    "load": (FACTS_TABLE, MONTHLY_TABLE),
    "train": (RECOMMENDATIONS_TABLE, METRICS_TABLE),
    "report": (TEXT_REPORT_TABLE,),
}

_log = logging.getLogger(__name__)


def run_stages(
    read_input: Callable[[], DataFrame],
    stop_words: Sequence[str] | None,
    store: Store,
    settings: Settings = STANDARD_SETTINGS,
    stages: Sequence[str] = tuple(STAGE_OUTPUTS),
    resume: bool = True,
) -> list[str]:
    """Run ``stages`` in order, skipping completed ones if ``resume`` is set, and return the names of those that ran.

    The input is raw records or workbook uploads. If ``stop_words`` is None, the built-in English list is used.

    Each stage ends by writing a completion marker with a hash of its settings and its input and output table versions.
    It is complete only while the marker matches the current state, so changed settings, partially written outputs or
    a changed fact table trigger a rerun.
    """
    stop_words = english_stop_words() if stop_words is None else stop_words
    stage_jobs = {
        "load": lambda: load(read_input(), store, settings),
        "train": lambda: run_training(store[FACTS_TABLE].read(), store, settings),
        "report": lambda: run_text_report(store[FACTS_TABLE].read(), stop_words, store),
    }
    stage_settings = {
        "load": (
            settings.date_formats,
            settings.fill_categories,
            settings.sentiment,
            settings.monthly_prescriptions,
        ),
        "train": settings,
        "report": sorted(stop_words),
    }

    def get_fingerprint(stage: str) -> tuple[list[str], str]:
        return (
            _get_stage_versions(store, stage),
            sha256(repr(stage_settings[stage]).encode()).hexdigest(),
        )

    executed_stages = []
    for stage in stages:
        marker = store[f"receipt_{stage}"]
        if (
            resume
            and marker.exists()
            and tuple(marker.read().first()) == get_fingerprint(stage)
        ):
            _log.info("stage %s is finished already", stage)
            continue
        stage_jobs[stage]()
        marker.replace(
            create_local_dataframe(
                store.spark,
                [get_fingerprint(stage)],
                "versions array<string>, settings string",
            ),
            "json",
        )
        executed_stages.append(stage)
    return executed_stages


def _get_stage_versions(store: Store, stage: str) -> list[str]:
    """Return the versions of a stage's input and output tables.

    An incremental refresh of the fact table invalidates downstream stages, but not the load stage.
    """
    input_paths = [] if stage == "load" else store[FACTS_TABLE].folders()
    output_paths = [
        path for name in STAGE_OUTPUTS[stage] for path in store[name].folders()[:1]
    ]
    return [path.removeprefix(store.location) for path in input_paths + output_paths]


def count_output_rows(store: Store) -> DataFrame:
    """Return row counts for each stage's main output tables."""
    counts = (
        store[name]
        .read()
        .agg(*alias_columns(output_name=F.lit(name), row_count="count(*)"))
        for outputs in STAGE_OUTPUTS.values()
        for name in outputs
    )
    return reduce(DataFrame.unionByName, counts)
