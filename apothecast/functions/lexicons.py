"""Built-in sentiment and demand driver lexicons."""

from __future__ import annotations

from dataclasses import dataclass

NEUTRAL = "Neutral"


@dataclass(frozen=True)
class Lexicon:
    """Two lowercase keyword lists of opposite polarity, matched as substrings. A keyword listed twice counts twice."""

    up: tuple[str, ...]
    down: tuple[str, ...]
    up_label: str = "Positive"
    down_label: str = "Negative"


# Sentiment keywords used to label records at load time.
LOADING_SENTIMENT = Lexicon(
    up=(
        "approve",
        "launch",
        "success",
        "breakthrough",
        "growth",
        "surge",
        "effective",
        "new",
        "available",
        "innovative",
    ),
    down=(
        "shortage",
        "recall",
        "ban",
        "decline",
        "risk",
        "concern",
        "failure",
        "adverse",
        "delay",
        "supply chain",
    ),
)

# Sentiment keywords used for scoring in the text analysis.
FULL_SENTIMENT = Lexicon(
    up=(
        "approve",
        "launch",
        "success",
        "breakthrough",
        "growth",
        "surge",
        "effective",
        "new",
        "available",
        "innovative",
        "recommend",
        "relief",
        "treatment",
        "therapy",
        "clinical",
        "trial",
    ),
    down=(
        "shortage",
        "recall",
        "ban",
        "decline",
        "risk",
        "concern",
        "failure",
        "adverse",
        "delay",
        "warning",
        "safety",
        "discontinue",
        "expire",
    ),
)

# Keywords that signal rising or falling demand. "approve" is listed twice to double its weight.
DEMAND_DRIVERS = Lexicon(
    up=(
        "surge",
        "increase",
        "approve",
        "launch",
        "success",
        "breakthrough",
        "new drug",
        "high demand",
        "growing",
        "effective",
        "available",
        "recommend",
        "prescribe",
        "outbreak",
        "epidemic",
        "pandemic",
        "infection",
        "approve",
    ),
    down=(
        "recall",
        "shortage",
        "ban",
        "decline",
        "risk",
        "concern",
        "failure",
        "adverse",
        "delay",
        "supply chain",
        "safety",
        "warning",
        "discontinue",
        "alternative",
        "generic",
        "cheap",
    ),
    up_label="Boost",
    down_label="Reduce",
)

# Shorter sentiment lexicon for the notebook preset.
NOTEBOOK_SENTIMENT = Lexicon(
    up=(
        "approve",
        "launch",
        "success",
        "breakthrough",
        "growth",
        "surge",
        "effective",
        "new",
        "available",
        "recommend",
        "relief",
    ),
    down=(
        "shortage",
        "recall",
        "ban",
        "decline",
        "risk",
        "failure",
        "adverse",
        "delay",
        "warning",
        "discontinue",
    ),
)

# Shorter demand driver lexicon for the notebook preset.
NOTEBOOK_DRIVERS = Lexicon(
    up=(
        "surge",
        "increase",
        "approve",
        "launch",
        "outbreak",
        "epidemic",
        "new drug",
        "growing",
    ),
    down=(
        "recall",
        "shortage",
        "ban",
        "decline",
        "failure",
        "adverse",
        "supply chain",
        "discontinue",
    ),
    up_label="Boost",
    down_label="Reduce",
)
