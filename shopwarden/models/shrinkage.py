"""Empirical Bayes shrinkage of defective rates, which reduces small-sample noise for low-volume sellers."""

from __future__ import annotations

import math
from datetime import date
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import record
from shopwarden.functions.dates import report_monday
from shopwarden.operators.snapshots import compute_flags_for_date
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import materialize
from shopwarden.sources.schemas import HISTORY
from shopwarden.sources.tables import read_table

MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 100_000.0

# Each grid search pass evaluates this many strengths, then narrows the range to the best value's neighbours.
_GRID_SIZE = 65
_SEARCH_PASSES = 3


def log_gamma(x: Column) -> Column:
    """Compute ln Γ(x) for positive x using Stirling's series at x + 8, where it is accurate to about 1e-11."""
    z = x + 8
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    log_gamma_z = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series
    return log_gamma_z - F.log(reduce(mul, [x + offset for offset in range(8)]))


def estimate_prior_strength(counts: DataFrame, mean: float) -> float:
    """Find the prior strength s that maximises the beta-binomial likelihood of `defective` and `delivered`.

    The log-likelihood is a signed sum of terms ln Γ(s·share + n) - ln Γ(s·share), one each for a seller's
    defective, non-defective and delivered counts. It can therefore be evaluated on a histogram of the counts
    instead of per seller.
    """
    term_specs = [
        ("defective", mean, 1),
        ("sound", 1 - mean, 1),
        ("delivered", 1.0, -1),
    ]
    term_structs = [
        record(n=count_col, share=F.lit(share), sign=F.lit(sign))
        for count_col, share, sign in term_specs
    ]
    terms = materialize(
        counts.withColumn("sound", F.col("delivered") - F.col("defective"))
        .select(F.inline(F.array(*term_structs)))
        .groupBy("n", "share")
        .agg(F.sum("sign").alias("weight"))
    )
    weighted_term = F.col("weight") * (
        log_gamma(F.col("shape") + F.col("n")) - log_gamma(F.col("shape"))
    )
    low = MIN_PRIOR_STRENGTH
    high = MAX_PRIOR_STRENGTH
    for _ in range(_SEARCH_PASSES):
        grid_results = (
            terms.withColumn(
                "strength", F.explode(F.lit(np.geomspace(low, high, _GRID_SIZE)))
            )
            .withColumn("shape", F.col("strength") * F.col("share"))
            .groupBy("strength")
            .agg(F.sum(weighted_term))
        )
        strengths, log_likelihoods = np.array(sorted(grid_results.collect())).T
        best_index = int(log_likelihoods.argmax())
        low = strengths[max(best_index - 1, 0)]
        high = strengths[min(best_index + 1, len(strengths) - 1)]
    return float(strengths[best_index])


def shrunk_defective_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Shrink each seller's defective rate towards the market mean, more strongly for low-volume sellers.

    Sellers are excluded unless `delivered` is positive and `defective` is between 0 and `delivered`.
    """
    counts = materialize(
        compute_flags_for_date(
            read_table(spark, data_dir, HISTORY), report_monday(run_date), policy
        )
        .filter(
            (F.col("delivered") > 0) & F.col("defective").between(0, F.col("delivered"))
        )
        .select(*policy.seller_key, "defective", "delivered")
    )
    mean, max_delivered = counts.agg(
        F.sum("defective") / F.sum("delivered"), F.max("delivered")
    ).first()
    # If the mean is 0 or 1, or no seller has more than one line, the likelihood is the same for every strength.
    is_identifiable = mean is not None and 0 < mean < 1 and max_delivered > 1
    strength = (
        estimate_prior_strength(counts, mean) if is_identifiable else MAX_PRIOR_STRENGTH
    )
    prior_mean = F.lit(mean).cast("double")
    return counts.withColumns(
        {
            "prior_mean": prior_mean,
            "prior_strength": F.lit(strength),
            "shrunk_rate": (F.col("defective") + strength * prior_mean)
            / (F.col("delivered") + strength),
        }
    )
