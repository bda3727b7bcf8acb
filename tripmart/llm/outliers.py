"""Reject documents whose statistics are outliers for their language and source.

Each group's mean and covariance are minimum covariance determinant (MCD) estimates, fitted to its
most concentrated 75% of rows so that outliers cannot inflate the rejection threshold. They are
computed with concentration steps (C-steps), each of which refits to the rows nearest the previous
fit and never increases the determinant. C-steps can converge on a cluster of outliers, so they run
from two initializations and the fit with the smaller determinant is selected.

Each step is one aggregation over narrow rows for all groups at once. Rows are summed by group and
distance bin, so no group is sorted or collected, and the fits stay in a DataFrame regardless of the
number of groups. Only native Spark expressions are used.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(Technometrics 1999).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.llm.text_statistics import text_statistics
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Distance bins (rings) per factor of e in squared distance. The boundary bin is partially weighted.
_RINGS_PER_LOG = 16
# The conservative initialization first fits this fraction of a group and doubles it at each step.
_INITIAL_SUPPORT = 0.2
# The variance floor is doubled for a group of this size, and raised further for smaller groups.
_SMALL_GROUP_SIZE = 50


def reject_outliers(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    keep: Sequence[str] = ("doc_id",),
    support: float = 0.75,
    tail_prob: float = 1e-5,
) -> DataFrame:
    """Return the `keep` columns, the `text_statistics` counts and these columns for each document:

    - `base_failed`: it has under 20 words, or over 30% of its words are in repeated windows;
    - `distance`: the robust Mahalanobis distance from its group; null if `base_failed`;
    - `kept`: it passed the base rules and is within the chi-square threshold for `tail_prob`.

    Documents that fail the base rules, including null and empty ones, are excluded from the fit.
    Null is a valid group key, duplicate rows each count, and the only document in a group has
    distance 0.
    """
    prepared = documents.select(
        F.struct(*map(quoted, keep)).alias("carried"),
        F.to_json(
            F.array(*(F.col(quoted(c)).cast("string") for c in group_cols))
        ).alias("group"),
        "text",
    )
    stats = materialize(text_statistics(prepared, ["carried", "group"]))
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    # Log sizes and square-root rates are roughly normal. Each is paired with a minimum standard
    # deviation: most texts have no symbols or repeats, and one must not give an infinite distance.
    features = [
        (F.log(words), 0.5),
        (F.log(chars / words), 0.06),
        (F.sqrt(F.col("n_symbols") / words), 0.06),
        (F.sqrt(F.col("n_capitals") / chars), 0.06),
        (F.sqrt(F.col("n_dup_lines") / words), 0.06),
        (F.sqrt(F.col("n_repeat_words") / words), 0.15),
    ]
    vectors = stats.withColumns(
        {
            "base_failed": failed,
            "vector": F.when(~failed, F.array(*(f for f, _ in features))),
        }
    )
    scored = robust_distances(
        vectors, [min_stddev for _, min_stddev in features], support
    )
    threshold = math.sqrt(_chi_square_quantile(1 - tail_prob, len(features)))
    result_cols = [*stats.columns[2:], "base_failed", "distance", "kept"]
    keep_cols = (
        F.col("carried")[c].alias(c) for c in keep if c.lower() not in result_cols
    )
    return scored.withColumns(
        {
            "distance": F.round("distance", 6),
            "kept": ~failed & (F.col("distance") <= threshold),
        }
    ).select(*keep_cols, *result_cols)


def robust_distances(
    df: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Add each row's Mahalanobis `distance` from an MCD fit to a `support` fraction of its `group`.

    `vector` is an array of finite doubles; a null vector gives a null distance. `min_stddevs` holds
    one positive value per coordinate, whose square is added to the covariance diagonal to keep it
    invertible. Iteration stops when every group's log determinant changes by less than `tolerance`.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    mcd = _RobustCovarianceEstimator(min_stddevs, support)
    with Scratch() as scratch:
        points = scratch.store(
            df.filter("vector IS NOT NULL").select("group", *mcd.coordinates)
        )
        fits = scratch.store(mcd.start(points))
        not_converged = F.abs(F.col("log_det") - F.col("last_log_det")) >= tolerance
        for _ in range(max_steps):
            fits = scratch.replace(fits, mcd.concentrate(points, fits))
            if fits.filter(not_converged | (F.col("share") < support)).isEmpty():
                break
        window = Window.partitionBy("group").orderBy(
            F.desc("share"), F.round("log_det", 9), "start"
        )
        fits = materialize(
            fits.withColumn("rank", F.row_number().over(window)).filter("rank = 1")
        )
    packed = df.select(F.struct("*").alias("row"), "group", *mcd.coordinates)
    scored = mcd.with_squared_distance(packed, fits, "left")
    row = F.col("row").withField("distance", F.sqrt("squared"))
    return scored.select(row.alias("row")).select("row.*")


class _RobustCovarianceEstimator:
    """Per-group MCD estimator.

    Column prefixes: `x` for coordinates, `m` for means, `c` for covariance and `l` for its Cholesky
    factor.
    """

    def __init__(self, min_stddevs: Sequence[float], support: float) -> None:
        self.least_spreads = min_stddevs
        self.support = support
        self.axes = range(len(min_stddevs))
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.coordinates = [F.col("vector")[i].alias(f"x{i}") for i in self.axes]
        # The consistency factor corrects for the variance lost by truncating a normal distribution.
        cutoff = _chi_square_quantile(support, len(self.axes))
        self.consistency = support / _chi_square_cdf(cutoff, len(self.axes) + 2)

    def start(self, points: DataFrame) -> DataFrame:
        """Build initial fits from medians and interquartile ranges, one per group and `start`."""
        percentiles = [0.25, 0.5, 0.75]
        quartiles = points.groupBy("group").agg(
            *(
                F.percentile_approx(f"x{i}", percentiles, 1000).alias(f"q{i}")
                for i in self.axes
            )
        )
        variances = [
            f"pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {min_stddev**2!r}D"
            for i, min_stddev in enumerate(self.least_spreads)
        ]
        return quartiles.selectExpr(
            "group",
            f"posexplode(array({self.support}D, {_INITIAL_SUPPORT / 2}D)) AS (start, share)",
            "double('inf') AS log_det",
            *(f"q{i}[1] AS m{i}" for i in self.axes),
            *(
                f"sqrt({variances[i] if i == j else 0}) AS l{i}_{j}"
                for i, j in self.pairs
            ),
        )

    def with_squared_distance(
        self, points: DataFrame, fits: DataFrame, how: str
    ) -> DataFrame:
        """Add the squared Mahalanobis distance, by forward substitution on the Cholesky factor."""
        df = points.join(broadcast_if_small(fits), "group", how)
        for i in self.axes:
            solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr("*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
        return df.selectExpr(
            "*", " + ".join(f"z{i} * z{i}" for i in self.axes) + " AS squared"
        )

    def concentrate(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Run one C-step: refit each group to the rows nearest its current fit."""
        terms = {f"m{i}": f"x{i}" for i in self.axes}
        terms |= {f"p{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}
        fit_keys = ["group", "start", "share", "log_det"]
        sums = (F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
        bins = (
            self.with_squared_distance(points, fits, "inner")
            .groupBy(
                *fit_keys, F.floor(F.log1p("squared") * _RINGS_PER_LOG).alias("ring")
            )
            .agg(F.count("*").alias("n"), *sums)
            .withColumn("share", F.least(2 * F.col("share"), F.lit(self.support)))
        )
        fit_window = Window.partitionBy("group", "start")
        size = F.sum("n").over(fit_window)
        n_closer = F.sum("n").over(fit_window.orderBy("ring")) - F.col("n")
        n_included = F.least(
            "n", F.greatest(F.ceil(F.col("share") * size) - n_closer, F.lit(0))
        )
        moments = (
            bins.withColumns({"size": size, "counted": n_included})
            .groupBy(*fit_keys, "size")
            .agg(
                *(
                    F.expr(f"sum({name} * counted / n) / sum(counted) AS {name}")
                    for name in terms
                )
            )
            .withColumnRenamed("log_det", "last_log_det")
        )
        return self._factored(moments)

    def _factored(self, moments: DataFrame) -> DataFrame:
        def cov_sql(i: int, j: int) -> str:
            min_variance = self.least_spreads[i] ** 2 if i == j else 0.0
            regularization = f"{min_variance!r}D * (1 + {_SMALL_GROUP_SIZE} / size)"
            return (
                f"{self.consistency!r}D * (p{i}_{j} - m{i} * m{j}) + {regularization}"
            )

        def residual_sql(i: int, j: int) -> str:
            return f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

        fits = moments.selectExpr(
            "*", *(f"{cov_sql(i, j)} AS c{i}_{j}" for i, j in self.pairs)
        )
        for j in self.axes:
            fits = fits.selectExpr(
                "*", f"sqrt({residual_sql(j, j)}) AS l{j}_{j}"
            ).selectExpr(
                "*",
                *(
                    f"({residual_sql(i, j)}) / l{j}_{j} AS l{i}_{j}"
                    for i in self.axes[j + 1 :]
                ),
            )
        return fits.selectExpr(
            *("group", "start", "share", "last_log_det"),
            " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes) + " AS log_det",
            *(f"m{i}" for i in self.axes),
            *(f"l{i}_{j}" for i, j in self.pairs),
        )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-square / `dof`)."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_distribution(dof).cdf(math.cbrt(value / dof))
