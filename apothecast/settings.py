"""Business parameters and model hyperparameters, with the standard and notebook presets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from apothecast.functions import lexicons
from apothecast.functions.lexicons import Lexicon
from apothecast.schemas import TEXT_COLUMNS

CUTOFF = date(2024, 6, 1)


@dataclass(frozen=True)
class Signal:
    """Configuration for deriving label and score columns from text using a lexicon.

    Each text column produces ``<text>_<suffix>`` and, if ``scored``, ``<text>_score``. ``vote`` names the column for
    the majority label across the text columns, and ``mean_score``, if set, names the column for their mean score.
    """

    lexicon: Lexicon
    suffix: str
    vote: str
    texts: tuple[str, ...] = tuple(TEXT_COLUMNS)
    scored: bool = False
    mean_score: str | None = None


LOADING_SENTIMENT = Signal(lexicons.LOADING_SENTIMENT, "sentiment", "overall_sentiment")
FULL_SENTIMENT = Signal(
    lexicons.FULL_SENTIMENT,
    "sentiment",
    "final_sentiment",
    scored=True,
    mean_score="avg_sentiment_score",
)
DEMAND_DRIVERS = Signal(lexicons.DEMAND_DRIVERS, "driver", "demand_driver")
NOTEBOOK_SENTIMENT = Signal(
    lexicons.NOTEBOOK_SENTIMENT, "sentiment", "overall_sentiment", scored=True
)
NOTEBOOK_DRIVERS = Signal(
    lexicons.NOTEBOOK_DRIVERS, "driver", "demand_driver", texts=("event_text",)
)


@dataclass(frozen=True)
class InventoryPolicy:
    """Inventory parameters: service level z-score (1.65 is 95%), lead time and days of cover per order."""

    service_z: float = 1.65
    lead_days: int = 7
    cover_days: int = 14


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each feature has at most ``max_bins - 1`` split thresholds."""

    trees: int = 200
    max_depth: int = 12
    min_leaf_rows: int = 5
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. ``subsample`` is the fraction of rows sampled for each tree."""

    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    max_bins: int = 32
    seed: int = 42


RIDGE_PENALTY = 10.0


@dataclass(frozen=True)
class Settings:
    """Run configuration for the ETL, training and reporting jobs.

    ``date_formats`` lists Spark datetime patterns, such as ``dd/MM/yyyy``, to accept in addition to ISO dates.
    """

    date_formats: tuple[str, ...] = ()
    fill_categories: bool = True
    sentiment: Signal = LOADING_SENTIMENT
    monthly_prescriptions: bool = True
    seasons: tuple[str, ...] = ("Spring", "Summer", "Fall", "Autumn", "Winter")
    charted_drugs: int = 3
    cutoff: date = CUTOFF
    refit_codes: bool = False
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    ridge_penalty: float = RIDGE_PENALTY
    policy: InventoryPolicy = InventoryPolicy()


STANDARD_SETTINGS = Settings()
NOTEBOOK_SETTINGS = Settings(
    fill_categories=False,
    sentiment=NOTEBOOK_SENTIMENT,
    monthly_prescriptions=False,
    seasons=("Winter", "Spring", "Summer", "Fall"),
    charted_drugs=1,
)
