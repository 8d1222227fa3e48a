"""Classify URLs by rules, falling back to a model trained on the rule-labelled URLs.

Two character-level language models are trained, one on allowed and one on blocked URLs. Each is a
variable-order Markov model: it uses the longest context the data supports and interpolates shorter
ones with Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio, which is
calibrated to a probability on held-out URLs.

All row-level processing uses built-in DataFrame functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    right,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.columns import (
    attach,
    hint_shuffle_hash,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from tillwatch.llm.urls import ascii_lower, url_host, url_path
from tillwatch.sources.scratch import Workspace, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
# Uniform base probability, used for unseen characters.
_UNSEEN_PROBABILITY = 1 / 256
_SCORE_DIGITS, _CALIBRATION_DIGITS = 9, 3


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlSettings:
    """Settings for training and applying the URL model.

    Contexts have up to ``max_order`` characters, and one in ``folds`` labelled URLs is held out.
    The models keep every n-gram seen at least ``min_count`` times, with no cap on their number; the
    mass of rarer n-grams backs off to shorter contexts. A URL is blocked if its block probability exceeds
    ``block_above``. At most ``broadcast_grams`` n-grams are broadcast; this limit does not affect scores.
    """

    max_order: int = 4
    min_count: int = 2
    folds: int = 5
    block_above: float = 0.5
    broadcast_grams: int = 200_000


class UrlModel(NamedTuple):
    """Materialized weight tables with one column per verdict, plus score calibration parameters.

    A character's probability is the weight of its n-gram in ``grams``, plus the context's backoff
    weight in ``escapes`` times the character's probability under the next shorter context.
    """

    grams: DataFrame
    escapes: DataFrame
    settings: UrlSettings
    slope: float = 1.0
    intercept: float = 0.0

    def scores(self, urls: DataFrame) -> DataFrame:
        """Return the mean per-character log-likelihood ratio for each ``url_key``, a hash of ``url``.

        Positive scores favour blocking. Each distinct n-gram is scored once. Fewer than k n-grams can each
        account for over 1/k of all occurrences. Broadcasting those leaves no hot keys in the join with the rest.
        """
        ngrams = _highest_order_ngrams(urls.select("url"), self.settings.max_order)
        broadcast_limit = self.settings.broadcast_grams
        with Workspace() as workspace:
            ngram_counts = workspace.store(
                ngrams.groupBy("top_gram").agg(count("*").alias("uses"))
            )
            ratios = workspace.store(self._log_ratios(ngram_counts, workspace))
            n_distinct, n_occurrences = ngram_counts.agg(
                count("*"), F.sum("uses")
            ).first()
            is_frequent = col("uses") > (
                n_occurrences / broadcast_limit if n_distinct > broadcast_limit else 0
            )
            frequent_ratios = broadcast(ratios.filter(is_frequent))
            scored = ngrams.join(frequent_ratios, "top_gram")
            if n_distinct > broadcast_limit:
                rare_ngrams = ngrams.join(frequent_ratios, "top_gram", "left_anti")
                scored = scored.unionByName(
                    rare_ngrams.join(
                        hint_shuffle_hash(ratios.filter(~is_frequent)), "top_gram"
                    )
                )
            return materialize(
                scored.groupBy("url_key").agg(
                    F.round(avg("ratio"), _SCORE_DIGITS).alias("score")
                )
            )

    def block_probability(self, score: Column) -> Column:
        """Return the calibrated probability that the rules would block a URL with this score."""
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))

    def _log_ratios(self, ngram_counts: DataFrame, workspace: Workspace) -> DataFrame:
        """Add each ``top_gram``'s block-to-allow log-likelihood ratio as ``ratio``.

        Contexts grow by one character per join, so the rows per join key are bounded by the alphabet size.
        """
        suffixes = _suffix_sums(ngram_counts, self.settings.max_order, ["uses"])
        escapes = self.escapes.withColumnsRenamed(
            {verdict: f"{verdict}_escape" for verdict in VERDICTS}
        )
        weights = workspace.store(
            suffixes.join(self.grams, "gram", "left").join(escapes, "context", "left")
        )
        lower_order_cols = [f"{verdict}_shorter" for verdict in VERDICTS]
        interpolated = {
            verdict: coalesce(verdict, lit(0.0))
            + coalesce(f"{verdict}_escape", lit(1.0)) * col(name)
            for verdict, name in zip(VERDICTS, lower_order_cols)
        }
        probabilities = weights.filter(length("gram") == 1).withColumns(
            dict.fromkeys(lower_order_cols, lit(_UNSEEN_PROBABILITY))
        )
        for order in range(1, self.settings.max_order + 1):
            lower_order_df = (
                probabilities.withColumns(interpolated)
                .select("gram", *VERDICTS)
                .toDF("suffix", *lower_order_cols)
            )
            higher_order_df = weights.filter(length("gram") == order + 1).withColumn(
                "suffix", right("gram", lit(order))
            )
            probabilities = higher_order_df.join(lower_order_df, "suffix")
        ratio = log(interpolated[BLOCK] / interpolated[ALLOW]).alias("ratio")
        return probabilities.select(col("gram").alias("top_gram"), "uses", ratio)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], settings: UrlSettings = UrlSettings()
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability``.

    The longest matching rule determines the verdict, and ``block`` wins ties. If no rule matches,
    ``rule`` is null and the models decide. Null URLs are treated as empty strings. URLs are deduplicated
    for training, and duplicates get the same verdict. If no URL matches a rule, all are allowed. Every
    row is preserved, empty input returns no rows, and URLs are never truncated for scoring. Other columns
    pass through unless they share a name with an output column.
    """
    pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    pages = with_struct_fields(pages, _longest_matching_rule(rules))
    with Workspace() as workspace:
        # Each URL explodes to one row per character, so use more partitions than the input size suggests.
        urls = workspace.store(
            pages.select("url", "verdict")
            .distinct()
            .repartition(get_shuffle_partitions(pages), "url")
        )
        model, scores = train_url_model(urls, settings)

    score_col = unique_column_name(pages, "url_score")
    probability = model.block_probability(col(score_col))
    verdict = coalesce(
        "verdict", when(probability > settings.block_above, BLOCK).otherwise(ALLOW)
    )
    output_cols = {
        "verdict": verdict,
        "score": col(score_col),
        "block_probability": probability,
    }
    return (
        attach(pages, xxhash64("url"), scores, score_col)
        .withColumns(output_cols)
        .drop(score_col)
    )


def train_url_model(
    urls: DataFrame, settings: UrlSettings = UrlSettings()
) -> tuple[UrlModel, DataFrame]:
    """Fit and calibrate a model on URLs with a non-null ``verdict``; return it with materialized scores for all URLs."""
    labelled = urls.select("url", "verdict").filter(isnotnull("verdict"))
    is_held_out = pmod(xxhash64("url"), settings.folds) == 0
    model = _fit_ngram_model(labelled.filter(~is_held_out), settings)
    scores = model.scores(urls)

    holdout_scores = labelled.filter(is_held_out).join(
        scores, xxhash64("url") == col("url_key")
    )
    # Safe to collect: scores lie within a few dozen of zero, so rounding leaves few distinct values.
    bins = (
        holdout_scores.groupBy(F.round("score", _CALIBRATION_DIGITS))
        .agg(*_aggregate_per_verdict(count_if))
        .collect()
    )
    slope, intercept = fit_sigmoid(sorted(bins))
    return model._replace(slope=slope, intercept=intercept), scores


def fit_sigmoid(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of blocking to (score, n_allowed, n_blocked) bins.

    Uses Platt scaling with damped Newton steps. If either class is missing, the raw score is the log-odds.
    """
    total_allowed, total_blocked = (sum(counts[i] for counts in bins) for i in (1, 2))
    if not total_allowed or not total_blocked:
        return 1.0, 0.0
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are separable.
    allow_target = 1 / (total_allowed + 2)
    block_target = (total_blocked + 1) / (total_blocked + 2)
    slope, intercept = 0.0, 0.0
    for _ in range(60):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = 1e-6
        for score, n_allowed, n_blocked in bins:
            probability = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            residual = n_allowed * (allow_target - probability) + n_blocked * (
                block_target - probability
            )
            weight = (n_allowed + n_blocked) * probability * (1 - probability)
            grad_slope = grad_slope + residual * score
            grad_intercept = grad_intercept + residual
            hess_slope = hess_slope + weight * score**2
            hess_intercept = hess_intercept + weight
            hess_cross += weight * score
        step_scale = 0.5 / (hess_slope * hess_intercept * (1 + 1e-9) - hess_cross**2)
        slope += step_scale * (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        )
        intercept += step_scale * (
            hess_slope * grad_intercept - hess_cross * grad_slope
        )
    return slope, intercept


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the name and verdict of the longest rule matching ``host`` and ``path``."""
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict must be one of {VERDICTS}, not {verdict!r}"
            )
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        case_expr = case_expr.when(
            is_match,
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
    return case_expr


def _aggregate_per_verdict(agg_func) -> list[Column]:
    return [agg_func(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS]


def _highest_order_ngrams(urls: DataFrame, max_order: int) -> DataFrame:
    """Explode each ``url`` into one n-gram per character and end marker, with ``max_order`` characters of context."""
    padded = concat(
        lit(_START * max_order), ascii_lower(coalesce("url", lit(""))), lit(_END)
    )
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    return (
        urls.withColumn("url_key", xxhash64("url"))
        .withColumn("top_gram", explode(ngrams))
        .drop("url")
    )


def _suffix_sums(
    counts: DataFrame, max_order: int, count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` for each suffix ``gram`` of the ``top_gram`` values, and add its ``context``."""
    suffixes = array(
        *(right("top_gram", lit(order + 1)) for order in range(max_order + 1))
    )
    sums = (
        counts.withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    return sums.withColumn("context", left("gram", length("gram") - 1))


def _fit_ngram_model(labelled: DataFrame, settings: UrlSettings) -> UrlModel:
    counts = (
        _highest_order_ngrams(labelled, settings.max_order)
        .groupBy("top_gram")
        .agg(*_aggregate_per_verdict(count_if))
    )
    # Witten-Bell denominator: the context's count plus the number of distinct characters that follow it.
    denominators = {
        v: F.sum(col(v) + (col(v) > 0).cast("long")).over(Window.partitionBy("context"))
        for v in VERDICTS
    }
    weights = [
        coalesce(try_divide(v, denominators[v]), lit(0.0)).alias(v) for v in VERDICTS
    ]
    total_count = (col(ALLOW) + col(BLOCK)).alias("seen")
    ngrams = _suffix_sums(counts, settings.max_order, VERDICTS).select(
        "context", "gram", total_count, *weights
    )
    ngrams = materialize(ngrams.filter(col("seen") >= settings.min_count).drop("seen"))
    escapes = materialize(
        ngrams.groupBy("context").agg(*((1 - F.sum(v)).alias(v) for v in VERDICTS))
    )
    return UrlModel(ngrams.drop("context"), escapes, settings)
