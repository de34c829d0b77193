"""URL filtering: allow or block pages by explicit rules, falling back to a classifier on host and path tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.columns import (
    ascii_lower,
    null_to_empty,
    prefix_input_columns,
    with_results,
)
from apothecast.llm.host_words import letter_runs, segment_hosts
from apothecast.operators.joins import Lookup
from apothecast.sources.scratch import materialize_with_metrics, staged

# Hostname keywords that indicate gambling, adult, pharmacy spam, advertising and piracy sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
_ADDRESS = ("host", "path")


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_url(url: Column | str) -> dict[str, Column]:
    """Extract a URL's ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (F.regexp_extract(null_to_empty(url), _URL, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def tokenise_urls(
    pages: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with its ``host_words`` and ``tokens`` (host and path words).

    Tokens are deduplicated per URL so that a crawler trap cannot dominate the counts.
    """
    urls = staged(pages.select(*alias_columns(**parse_url("url"))).distinct())
    host_lookup = Lookup.of(segment_hosts(urls, word_counts, known_words), ["host"])
    with_host_words = host_lookup.attach(urls, salt_by=["path"])
    return staged(
        with_host_words.withColumn(
            "tokens", F.array_distinct(F.concat("host_words", letter_runs("path")))
        )
    )


def label_by_words(
    tokenised: DataFrame, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: a URL is ``blocked`` if any host word is in ``suspect_words``.

    A model fitted on these labels also learns the tokens that co-occur with those words.
    """
    return tokenised.withColumn(
        "blocked", F.exists("host_words", lambda word: word.isin(*suspect_words))
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial classifier of blocked and allowed URLs: ``prior`` log odds plus per-token log-likelihood ratios."""

    evidence: Lookup
    prior: float

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
        """Fit the model by counting ``tokens`` per ``blocked`` class, ignoring null labels.

        Each token gets ``smoothing`` pseudocounts, split in proportion to class size so that rare tokens are not biased
        towards the minority class. If only one class is present, every URL is assigned to it.
        """
        token_count_expr = "greatest(array_size(tokens), 0)"
        examples, counts = materialize_with_metrics(
            examples.select("blocked", "tokens").filter("blocked IS NOT NULL"),
            staged,
            blocked="count_if(blocked)",
            allowed="count_if(NOT blocked)",
            in_blocked=f"sum(if(blocked, {token_count_expr}, 0))",
            in_allowed=f"sum(if(blocked, 0, {token_count_expr}))",
        )
        blocked_tokens = counts["in_blocked"] or 1
        allowed_tokens = counts["in_allowed"] or 1
        epsilon = smoothing / (blocked_tokens + allowed_tokens)
        ratio = (F.count_if("blocked") / blocked_tokens + epsilon) / (
            F.count_if(~F.col("blocked")) / allowed_tokens + epsilon
        )
        occurrences = examples.select("blocked", F.explode("tokens").alias("token"))
        log_ratios = Lookup.of(
            occurrences.groupBy("token").agg(F.ln(ratio).alias("evidence")), ["token"]
        )
        if counts["blocked"] and counts["allowed"]:
            return cls(log_ratios, math.log(counts["blocked"] / counts["allowed"]))
        return cls(log_ratios, math.inf if counts["blocked"] else -math.inf)

    def score(self, tokenised: DataFrame) -> DataFrame:
        """Return each ``host`` and ``path`` with its ``block_score`` probability. Unknown tokens are ignored."""
        # Use a digest as the join key to avoid copying a potentially long URL for each of its tokens.
        keyed = tokenised.withColumn(
            "digest", F.unhex(F.sha2(F.concat(*_ADDRESS), 256))
        )
        tokens = keyed.select("digest", F.explode_outer("tokens").alias("token"))
        # Sum as decimals so that the result does not depend on row order.
        total = F.expr(
            "double(coalesce(sum(CAST(evidence AS decimal(18, 12))), 0))"
        ) + F.lit(self.prior)
        log_odds = (
            self.evidence.attach(tokens, salt_by=["digest"])
            .groupBy("digest")
            .agg(total.alias("log_odds"))
        )
        return keyed.join(log_odds, "digest").selectExpr(
            *_ADDRESS, "1 / (1 + exp(-log_odds)) AS block_score"
        )


def classify_urls(
    pages: DataFrame, scores: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the ``block_score`` from ``scores`` to each page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its score is
    above 0.5. A page without a valid URL has no tokens and is scored by the prior. Duplicate rows get the same verdict.
    """
    parsed = prefix_input_columns(pages, **parse_url("url"), page_id="page_id")
    scored = Lookup.of(scores, _ADDRESS).attach(parsed, salt_by=["page_id"])
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                *alias_columns(
                    name=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
                )
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    with_rule = scored.withColumn(
        "rule",
        F.coalesce(
            *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
        ),
    )
    verdict = "coalesce(rule.verdict, if(block_score > 0.5, 'block', 'allow'))"
    return with_results(
        with_rule,
        host=host,
        path=path,
        rule="rule.name",
        verdict=verdict,
        block_score="block_score",
    )
