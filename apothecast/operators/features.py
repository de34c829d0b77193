"""Feature engineering on the fact table: time-based split, label encoding, median imputation, scaling and drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import CALENDAR_PARTS, start_of_day
from apothecast.functions.numbers import round_half_even
from apothecast.operators.history import HISTORY_COLUMNS
from apothecast.operators.joins import Lookup, row_size_sql
from apothecast.operators.quantiles import Histogram
from apothecast.operators.series import add_running_totals
from apothecast.operators.summaries import summarize_coverage_by
from apothecast.schemas import require_columns, row_key
from apothecast.session import run_concurrently
from apothecast.settings import CUTOFF
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import materialize_with_metrics, staged

CATEGORICAL_FEATURES = (
    "drug",
    "region",
    "season",
    "drug_type",
    "overall_sentiment",
    "category",
)
CODE_COLUMNS = tuple(f"{name}_code" for name in CATEGORICAL_FEATURES)
NUMERIC_FEATURES = (
    *CALENDAR_PARTS,
    "weekday_num",
    "promotion",
    "age",
    "prescription_volume",
    *HISTORY_COLUMNS,
)
FEATURES = (*CODE_COLUMNS, *NUMERIC_FEATURES)
TARGET = "target"

TRAIN_FILTER = "split_name = 'train'"
TEST_FILTER = "split_name = 'test'"


def add_split(facts_df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Add ``split_name``: ``train`` before the cutoff date, ``test`` on or after it."""
    return facts_df.withColumn(
        "split_name",
        F.when(F.col("demand_date") < start_of_day(cutoff), "train").otherwise("test"),
    )


def split_summary(split_df: DataFrame) -> DataFrame:
    """Summarize each split's size, date range, drug count, null demand count and median demand."""
    medians_df = Histogram.of(split_df, ["split_name"], "demand").quantiles(
        {"median_demand": 0.5}
    )
    coverage_df = summarize_coverage_by(
        split_df, "split_name", null_demand_rows="count_if(demand IS NULL)"
    )
    return coverage_df.join(
        medians_df.select("split_name", "median_demand"), "split_name"
    ).selectExpr(
        "split_name",
        "row_count",
        "row_count / sum(row_count) OVER () AS row_share",
        "first_date",
        "last_date",
        "drug_count",
        "null_demand_rows",
        "median_demand",
    )


def category_codes(
    split_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each category's row count per split and its zero-based label codes, ordered by name with nulls last.

    ``code`` is fitted on the training split, and unseen categories share the next index. ``refit_code`` is fitted on
    the test split.
    """
    by_category = split_df.unpivot(
        "split_name", list(features), "feature", "member"
    ).groupBy("feature", "member")
    counts_df = by_category.agg(
        *alias_columns(
            train_rows=f"count_if({TRAIN_FILTER})", test_rows=f"count_if({TEST_FILTER})"
        )
    )
    flag_exprs = alias_columns(
        unnamed="member IS NULL", train="int(train_rows > 0)", test="int(test_rows > 0)"
    )
    ranked_df = add_running_totals(
        counts_df.select("*", *flag_exprs),
        ["feature"],
        ["unnamed", "member"],
        ["train", "test"],
    )
    code_exprs = alias_columns(
        code="int(if(train = 1, running_train - 1, total_train))",
        refit_code="int(if(test = 1, running_test - 1, NULL))",
    )
    return ranked_df.select(*counts_df.columns, *code_exprs)


def encode_categories(
    split_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    refit: bool = False,
) -> DataFrame:
    """Label-encode each feature as ``<feature>_code``. With ``refit``, test rows use codes fitted on the test split."""
    mapping_df = category_codes(split_df, features).withColumn(
        "uses", F.expr("train_rows + test_rows")
    )
    size_exprs = {
        name: f"sum(if(feature = '{name}', {row_size_sql(mapping_df)}, 0))"
        for name in features
    }
    codes_df, metrics = materialize_with_metrics(
        mapping_df, uses=f"sum(uses) DIV {len(features)}", **size_exprs
    )
    code_expr = F.expr(f"if({TEST_FILTER}, refit_code, code)" if refit else "code")
    for name in features:
        lookup_df = codes_df.filter(f"feature = '{name}'").selectExpr(
            f"member AS {name}", "code", "refit_code", "uses"
        )
        joined_df = Lookup(
            lookup_df, (name,), metrics[name] or 0, "uses", metrics["uses"] or 0
        ).attach(split_df)
        split_df = joined_df.withColumn(f"{name}_code", code_expr).drop(
            "code", "refit_code", "uses"
        )
    return split_df


def apply_category_codes(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add ``<feature>_code`` using the ``category_codes`` of training rows. Unseen categories share the next index."""
    size_exprs = {
        f"{name}_bytes": f"sum(if(feature = '{name}', {row_size_sql(codes_df)}, 0))"
        for name in features
    }
    codes_df, metrics = materialize_with_metrics(
        codes_df,
        **size_exprs,
        **{name: f"count_if(feature = '{name}')" for name in features},
    )
    for name in features:
        lookup_df = codes_df.filter(f"feature = '{name}'").selectExpr(
            f"member AS {name}", f"code AS {name}_code"
        )
        df = (
            Lookup(lookup_df, (name,), metrics[f"{name}_bytes"] or 0)
            .attach(df)
            .fillna(metrics[name], f"{name}_code")
        )
    return df


def split_medians(
    split_df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], float]:
    """Return exact medians keyed by split and column, defaulting to 0 where there is none."""
    unpivoted_df = split_df.unpivot("split_name", list(columns), "feature", "value")
    medians_df = Histogram.of(
        unpivoted_df, ["split_name", "feature"], "value"
    ).quantiles({"median": 0.5})
    return defaultdict(
        float,
        {
            (row.split_name, row.feature): row.median or 0.0
            for row in medians_df.collect()
        },
    )


def median_imputed_columns(
    split_df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Return an expression per column that imputes nulls with the median of the row's split."""
    medians = split_medians(split_df, columns) if columns else {}
    return {
        name: F.expr(
            f"coalesce({name}, if({TEST_FILTER}, {medians['test', name]!r}D, {medians['train', name]!r}D))"
        )
        for name in columns
    }


def _prepare_model_inputs(
    facts_df: DataFrame, passthrough_columns: Sequence[str], cutoff: date
) -> tuple[DataFrame, list[str]]:
    """Materialize the row key, split, passthrough columns, numeric features and target.

    Return the DataFrame and the names of the numeric columns that contain nulls.
    """
    require_columns(
        facts_df,
        [
            *row_key(facts_df),
            "demand_date",
            "demand",
            *NUMERIC_FEATURES,
            *passthrough_columns,
        ],
        "fact table",
    )
    numeric_exprs = [
        *(f"double({name}) AS {name}" for name in NUMERIC_FEATURES),
        f"double(demand) AS {TARGET}",
    ]
    split_df = add_split(facts_df, cutoff).selectExpr(
        *row_key(facts_df), "split_name", *passthrough_columns, *numeric_exprs
    )
    split_df, null_counts = materialize_with_metrics(
        split_df,
        staged,
        **{name: f"count_if({name} IS NULL)" for name in (*NUMERIC_FEATURES, TARGET)},
    )
    return split_df, [name for name in (*NUMERIC_FEATURES, TARGET) if null_counts[name]]


def numeric_features(facts_df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Build the feature matrix without label-encoded features, which avoids reading the string columns."""
    split_df, columns_with_nulls = _prepare_model_inputs(facts_df, [], cutoff)
    return split_df.withColumns(median_imputed_columns(split_df, columns_with_nulls))


def feature_matrix(
    facts_df: DataFrame, cutoff: date = CUTOFF, refit: bool = False
) -> DataFrame:
    """Build the 21 features and the target, all non-null, plus each row's key, split, drug, region, date and demand.

    Null targets are imputed too; filter ``facts_df`` on ``demand`` first to exclude those rows instead. Clip bounds
    and history features are computed before the split, so test rows include information from earlier test actuals.
    Predictions made from this table are therefore a one-step-ahead backtest.
    """
    split_df, columns_with_nulls = _prepare_model_inputs(
        facts_df, ["demand_date", "demand", *CATEGORICAL_FEATURES], cutoff
    )
    jobs = [
        lambda: encode_categories(split_df, refit=refit),
        lambda: median_imputed_columns(split_df, columns_with_nulls),
    ]
    encoded_df, imputed_columns = run_concurrently(facts_df.sparkSession, jobs)
    metadata_columns = [
        *row_key(facts_df),
        "split_name",
        "drug",
        "region",
        "demand_date",
        "demand",
    ]
    return encoded_df.withColumns(imputed_columns).select(
        *metadata_columns, *FEATURES, TARGET
    )


def standardize(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Standardize features using the training mean and population standard deviation.

    Return an empty DataFrame if there are no training rows.
    """
    unpivoted_df = features_df.filter(TRAIN_FILTER).unpivot(
        [], list(features), "feature", "value"
    )
    scaling_exprs = alias_columns(
        mean="avg(value)", scale="if(min(value) < max(value), stddev_pop(value), 1D)"
    )
    scaling_params = unpivoted_df.groupBy("feature").agg(*scaling_exprs).collect()
    if not scaling_params:
        return features_df.withColumns(
            {name: F.expr(f"double({name})") for name in features}
        ).limit(0)
    return features_df.withColumns(
        {
            name: F.expr(f"({name} - {mean!r}D) / {scale!r}D")
            for name, mean, scale in scaling_params
        }
    )


def compute_feature_drift(
    features_df: DataFrame,
    columns: Sequence[str] = (*NUMERIC_FEATURES, TARGET),
    decimals: int = 6,
) -> DataFrame:
    """Compute each column's mean per split and the exact Kolmogorov-Smirnov distance between the splits."""
    unpivoted_df = features_df.unpivot("split_name", list(columns), "feature", "value")
    histogram_df = unpivoted_df.groupBy(
        "feature", round_half_even("value", decimals).alias("step")
    ).agg(
        *alias_columns(
            train=f"count_if({TRAIN_FILTER})",
            test=f"count_if({TEST_FILTER})",
            train_sum=f"sum(value) FILTER (WHERE {TRAIN_FILTER})",
            test_sum=f"sum(value) FILTER (WHERE {TEST_FILTER})",
        )
    )
    cumulative_df = add_running_totals(
        histogram_df, ["feature"], ["step"], ["train", "test"]
    )
    drift_df = cumulative_df.groupBy("feature").agg(
        *alias_columns(
            train_mean="try_divide(sum(train_sum), sum(train))",
            test_mean="try_divide(sum(test_sum), sum(test))",
            ks_distance="max(abs(try_divide(running_train, total_train) - try_divide(running_test, total_test)))",
        )
    )
    return create_local_dataframe(
        features_df.sparkSession, zip(columns), "feature string"
    ).join(drift_df, "feature", "left")
