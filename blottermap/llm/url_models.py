"""Telling rejected from accepted URLs by two character language models, in built-in functions only."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import string_or_empty, materialize_with_row_ids
from blottermap.operators.relational import join_around_hot_keys
from blottermap.storage.scratch import write_scratch_table

MAX_CONTEXT_LENGTH = 4

# The ratios of up to this many distinct windows are broadcast, and more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 500_000

# One URL in this many is kept out of the models to calibrate them.
CALIBRATION_FOLDS = 5

# Marks for the two ends of a URL, and the probability of a character that a model has never seen.
START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256

CLASSES = {"rejected": "is_rejected", "accepted": "not is_rejected"}


@dataclass(frozen=True)
class UrlModel:
    """A variable-order Markov model for each class, with Witten-Bell smoothing, and the calibration of their ratio.

    A character's probability after a context is its own share in ``grams``, plus the context's share in ``contexts``
    times its probability after the next shorter context. Both tables are stored, and grow with the corpus.
    """

    grams: DataFrame
    contexts: DataFrame
    longest_context: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """For rows with a ``url`` and a unique ``row_no``: the ``log_ratio`` and the ``reject_probability``.

        The ratio is the log-likelihood under the rejected model less that under the accepted one, per character.
        """
        steps = urls.select("row_no", _explode_windows(self.longest_context))
        by_window = write_scratch_table(
            self._window_ratios(steps.select("window").distinct()), "url-windows"
        )
        if by_window.count() <= MAX_BROADCAST_WINDOWS:
            steps = steps.join(F.broadcast(by_window), "window")
        else:
            steps = join_around_hot_keys(steps, by_window, ["window"])
        ratios = steps.groupBy("row_no").agg(F.avg("log_ratio").alias("log_ratio"))
        log_odds = self.slope * F.col("log_ratio") + self.intercept
        return ratios.withColumn("reject_probability", 1 / (1 + F.exp(-log_odds)))

    def _window_ratios(self, windows: DataFrame) -> DataFrame:
        """The ``log_ratio`` of the last character of each distinct window.

        Each distinct run builds on the run one character shorter, so no key has more rows than there are characters.
        """
        runs = (
            windows.select(_explode_suffixes(self.longest_context))
            .distinct()
            .withColumn("context", _context())
        )
        # These tables compress so well that their files say too little about the size of a broadcast.
        grams = self.grams.hint("merge")
        contexts = self.contexts.hint("merge")
        joined = runs.join(grams, "gram", "left").join(contexts, "context", "left")
        shares = write_scratch_table(joined.drop("context"), "url-shares")

        mixed = [
            f"coalesce(own_{name}, 0) + coalesce(rest_{name}, 1) * {name} as {name}"
            for name in CLASSES
        ]
        unseen = {name: F.lit(UNSEEN_PROBABILITY) for name in CLASSES}
        known = (
            shares.filter("length(gram) = 1")
            .withColumns(unseen)
            .selectExpr("gram as ending", *mixed)
        )
        for length in range(2, self.longest_context + 2):
            longer = shares.filter(F.length("gram") == length).withColumn(
                "ending", F.expr("substring(gram, 2)")
            )
            known = longer.join(known, "ending", "left").selectExpr(
                "gram as ending", *mixed
            )
        return known.selectExpr(
            "ending as window", "ln(rejected) - ln(accepted) as log_ratio"
        )


def fit_url_model(
    labelled: DataFrame,
    longest_context: int = MAX_CONTEXT_LENGTH,
    max_grams: int | None = None,
) -> UrlModel:
    """Fit on all distinct rows ``(url, is_rejected)`` with a label. Without any, every probability is one half.

    Every run of characters is modelled, however rare. A caller who would rather have a small model than one that knows
    rare hosts can give ``max_grams``, which keeps only the runs that make up ``1 / max_grams`` of all runs.
    """
    distinct = (
        labelled.filter("is_rejected is not null")
        .select(string_or_empty("url").alias("url"), "is_rejected")
        .distinct()
    )
    examples = materialize_with_row_ids(distinct, "row_no", "labelled-urls")
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    model = _fit_ngram_models(examples.filter(~is_held_out), longest_context, max_grams)

    held_out = examples.filter(is_held_out)
    # A mean log ratio stays within a few hundred, so the rounded ones make a small histogram.
    histogram = (
        model.score(held_out)
        .join(held_out, "row_no")
        .groupBy(F.round("log_ratio", 2), "is_rejected")
        .count()
    )
    slope, intercept = fit_platt_scaling(sorted(histogram.collect()))
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(histogram: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """Slope and intercept of the log odds, given counts by score and label. A weak prior holds them near 1 and 0."""
    scores, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    inputs = np.column_stack([scores, np.ones_like(scores)])
    prior = np.array([1.0, 0.0])
    prior_weight = 0.01
    positives = counts @ labels
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (counts.sum() - positives + 2)
    )
    fitted = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(inputs @ fitted / 2)) / 2
        gradient = inputs.T @ (counts * (predicted - targets)) + prior_weight * (
            fitted - prior
        )
        curvature = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + prior_weight * np.eye(2)
        fitted -= np.linalg.solve(curvature, gradient)
    return float(fitted[0]), float(fitted[1])


def _explode_windows(longest_context: int) -> Column:
    """One row for each character of the URL and for its end, with the characters before it."""
    padded = F.concat(
        F.lit(START * longest_context), string_or_empty("url"), F.lit(END)
    )
    overlapping = F.lit(f"(?s)(?=(.{{{longest_context + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, overlapping)).alias("window")


def _explode_suffixes(longest_context: int) -> Column:
    """One row for each run of characters that ends the ``window``."""
    endings = (
        F.substring("window", -length, length)
        for length in range(1, longest_context + 2)
    )
    return F.explode(F.array(*endings)).alias("gram")


def _context() -> Column:
    return F.expr("left(gram, length(gram) - 1)")


def _fit_ngram_models(
    examples: DataFrame, longest_context: int, max_grams: int | None
) -> UrlModel:
    """Windows are counted first, so that the shorter runs are taken from distinct windows only."""
    by_class = (
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in CLASSES.items()
    )
    windows = (
        examples.select("is_rejected", _explode_windows(longest_context))
        .groupBy("window")
        .agg(*by_class)
    )
    runs = windows.select(*CLASSES, _explode_suffixes(longest_context))
    summed = runs.groupBy("gram").agg(*(F.sum(c).alias(c) for c in CLASSES))
    counts = write_scratch_table(summed.withColumn("context", _context()), "url-counts")

    is_modelled = F.lit(True)
    if max_grams is not None:
        occurrences = F.col("rejected") + F.col("accepted")
        is_modelled = (
            occurrences >= (counts.agg(F.sum(occurrences)).first()[0] or 0) / max_grams
        )
    # Each distinct character after a context counts once more, for the characters that have not yet been seen there.
    mass = (F.sum(F.col(name) + F.sign(name)).alias(f"mass_{name}") for name in CLASSES)
    kept = F.collect_list(F.when(is_modelled, F.struct("gram", *CLASSES))).alias("kept")
    contexts = write_scratch_table(
        counts.groupBy("context").agg(*mass, kept).filter("size(kept) > 0"), "url-model"
    )

    own = (f"try_divide(run.{name}, mass_{name}) as own_{name}" for name in CLASSES)
    rest = (
        f"1 - try_divide(aggregate(kept.{c}, 0L, (a, b) -> a + b), mass_{c}) as rest_{c}"
        for c in CLASSES
    )
    grams = contexts.withColumn("run", F.explode("kept")).selectExpr("run.gram", *own)
    return UrlModel(
        write_scratch_table(grams, "url-grams"),
        contexts.selectExpr("context", *rest),
        longest_context,
    )
