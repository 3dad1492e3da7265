"""Exact wait time statistics, computed from frequency tables.

Every function takes *weighted rows*: a `wait_time` and a column `n` with the number of
measurements the row represents. Waits are whole minutes, so a group of any size pre-aggregates to
a few hundred (wait, count) rows before the shuffle. Quantiles, whiskers, moments and densities are
exact on those rows, and no window or array ever holds more than a group's distinct waits.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.clock import WEEKDAYS
from queuelens.functions.ratios import safe_percent
from queuelens.session import materialize

WEEKDAY_COLUMNS = tuple(name.lower() for name in WEEKDAYS)

QUANTILES = {
    "p25": 0.25,
    "q1": 0.25,
    "p50": 0.5,
    "median_wait": 0.5,
    "p75": 0.75,
    "q3": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}

IQR_MULTIPLIER = 1.5
MIN_DENSITY = 1e-12
_ALL_DAYS = -1


def weighted_count(condition: Column | None = None) -> Column:
    """Aggregate: the number of measurements, optionally filtered by `condition`."""
    weight = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(weight), F.lit(0))


def wait_sum() -> Column:
    """Aggregate: the weighted sum of wait times."""
    return F.sum(F.col("wait_time").cast("long") * F.col("n"))


def mean_wait() -> Column:
    """Aggregate: the weighted mean wait time."""
    return wait_sum() / F.sum("n")


def build_frequency_table(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate weighted rows to one row per `keys` and wait time."""
    return df.groupBy(*keys, "wait_time").agg(F.sum("n").alias("n"))


def build_frequency_tables(df: DataFrame, *grains: Sequence[str]) -> list[DataFrame]:
    """Aggregate weighted rows to several grains in one pass and materialize the results.

    The output is not partitioned by grain. Writing a directory per grain would make each task sort
    all its groups while it still holds them in a hash table.
    """
    columns = list(dict.fromkeys(column for grain in grains for column in grain))
    grouped = df.groupingSets(grains, *columns)
    counts_df = materialize(
        grouped.agg(F.sum("n").alias("n"), F.grouping_id().alias("set"))
    )

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    return [
        counts_df.filter(F.col("set") == grouping_id(grain)).select(*grain, "n")
        for grain in grains
    ]


def with_total_group(df: DataFrame, column: str, label: object) -> DataFrame:
    """Add a total group by duplicating every row with `column` set to `label`."""
    return df.withColumn(column, F.explode(F.array(F.col(column), F.lit(label))))


def with_share_pct(df: DataFrame) -> DataFrame:
    """Add `share_pct`, each group's percentage of total `n_rows`. For few groups, such as tiers."""
    total = F.sum("n_rows").over(Window.partitionBy())
    return df.withColumn("share_pct", safe_percent(F.col("n_rows"), total))


def with_cumulative_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's frequency table with the running and total counts `quantile` needs."""
    window = Window.partitionBy(*keys).orderBy("wait_time")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return build_frequency_table(df, *keys).withColumns(
        {
            "_so_far": F.sum("n").over(running_window),
            "_size": F.sum("n").over(full_window),
        }
    )


def quantile(name: str) -> Column:
    """Aggregate over `with_cumulative_counts` rows: the named quantile, linearly interpolated."""
    position = (F.col("_size") - 1) * QUANTILES[name]
    lower = F.min(
        F.when(F.col("_so_far") > F.floor(position), F.col("wait_time"))
    ).cast("double")
    upper = F.min(F.when(F.col("_so_far") > F.ceil(position), F.col("wait_time")))
    return (lower + (upper - lower) * F.max(position % 1)).alias(name)


def nearest_rank(name: str) -> Column:
    """Aggregate over `with_cumulative_counts` rows: the named quantile by nearest rank."""
    reaches_rank = F.col("_so_far") >= F.col("_size") * QUANTILES[name]
    return F.min(F.when(reaches_rank, F.col("wait_time"))).alias(name)


def frequencies() -> Column:
    """Aggregate over a frequency table: a group's (wait_time, n) pairs in ascending order."""
    return F.sort_array(F.collect_list(F.struct("wait_time", "n"))).alias("frequencies")


def describe_waits(
    df: DataFrame, keys: Sequence[str], *quantiles: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute `n_rows`, `mean_wait`, `min_wait`, `max_wait` and the named quantiles per group."""
    return (
        with_cumulative_counts(df, keys)
        .groupBy(*keys)
        .agg(
            weighted_count().alias("n_rows"),
            mean_wait().alias("mean_wait"),
            F.min("wait_time").alias("min_wait"),
            F.max("wait_time").alias("max_wait"),
            *map(quantile, quantiles),
            *extra,
        )
    )


def value_where(condition: Column, column: str) -> Column:
    """Aggregate: `column` from the group's single row matching `condition`, or null if none."""
    return F.max(F.when(condition, F.col(column)))


def pivot_by_weekday(column: str) -> list[Column]:
    """Return aggregates that pivot `column` on `dayofweek` into `monday` to `sunday`."""
    return [
        value_where(F.col("dayofweek") == day, column).alias(name)
        for day, name in enumerate(WEEKDAY_COLUMNS)
    ]


def weekday_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `n_rows` and mean wait per `dayofweek`, one column per day."""
    means_df = df.groupBy(*keys, "dayofweek").agg(
        weighted_count().alias("n"), mean_wait().alias("mean_wait")
    )
    return means_df.groupBy(*keys).agg(
        weighted_count().alias("n_rows"), *pivot_by_weekday("mean_wait")
    )


def weekday_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `n_rows` and median wait, per `dayofweek` and overall (`all_days`)."""
    medians_df = describe_waits(
        with_total_group(df, "dayofweek", _ALL_DAYS),
        [*keys, "dayofweek"],
        "median_wait",
    )
    is_total = F.col("dayofweek") == _ALL_DAYS
    return medians_df.groupBy(*keys).agg(
        value_where(is_total, "n_rows").alias("n_rows"),
        *pivot_by_weekday("median_wait"),
        value_where(is_total, "median_wait").alias("all_days"),
    )


def argmax_by_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Find the value of `column` with the highest median wait in each group.

    Ties go to the lowest value. The value is returned as `name` and its median as `<name>_median`.
    """
    medians_df = describe_waits(df, [*keys, column], "median_wait")
    return medians_df.groupBy(*keys).agg(
        F.min_by(column, F.struct(-F.col("median_wait"), column)).alias(name),
        F.max("median_wait").alias(f"{name}_median"),
    )


def _weighted_sum(pairs: Column | str, term: Callable[[Column], Column]) -> Column:
    """Sum `term(wait)` over a `frequencies` array, weighting each wait by its count."""
    return F.aggregate(
        pairs, F.lit(0.0), lambda acc, pair: acc + pair.n * term(pair.wait_time)
    )


def _size(pairs: Column) -> Column:
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, pair: acc + pair.n)


def _central_moment(power: int) -> Column:
    deviation_sum = _weighted_sum(
        "frequencies", lambda wait: F.pow(wait - F.col("mean_wait"), power)
    )
    return deviation_sum / F.col("n_rows")


def compute_boxplot_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme waits within 1.5 IQR) and outlier counts."""
    quartiles_df = describe_waits(
        df, keys, "q1", "median_wait", "q3", extra=[frequencies()]
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    inliers = F.filter(
        "frequencies",
        lambda pair: pair.wait_time.between(F.col("q1") - margin, F.col("q3") + margin),
    )
    return quartiles_df.withColumn("fenced", inliers).select(
        *keys,
        "n_rows",
        "q1",
        "median_wait",
        "q3",
        F.array_min("fenced.wait_time").alias("whisker_low"),
        F.array_max("fenced.wait_time").alias("whisker_high"),
        (F.col("n_rows") - _size(F.col("fenced"))).alias("outliers"),
    )


def describe_shape(df: DataFrame, keys: Sequence[str], *quantiles: str) -> DataFrame:
    """Extend `describe_waits` with sample `std_wait` and bias-corrected `skewness` and `kurtosis`.

    These require at least two, three and four measurements respectively. A group with zero
    variance has skewness and kurtosis 0.
    """
    stats_df = describe_waits(df, keys, *quantiles, extra=[frequencies()])
    moments_df = stats_df.withColumns(
        {f"m{power}": _central_moment(power) for power in (2, 3, 4)}
    )
    n = F.col("n_rows").cast("double")
    m2 = F.col("m2")
    is_constant = F.col("min_wait") == F.col("max_wait")
    skewness = F.col("m3") / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = (
        ((n + 1) * (F.col("m4") / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return moments_df.withColumns(
        {
            "std_wait": F.when(n >= 2, F.sqrt(m2 * n / (n - 1))),
            "skewness": F.when(n >= 3, F.when(is_constant, 0.0).otherwise(skewness)),
            "kurtosis": F.when(n >= 4, F.when(is_constant, 0.0).otherwise(kurtosis)),
        }
    ).drop("m2", "m3", "m4")


def density(df: DataFrame, keys: Sequence[str], num_points: int = 100) -> DataFrame:
    """Estimate a Gaussian kernel density per group, using Scott's rule for the bandwidth.

    Groups with zero variance are skipped. The evaluation grid extends two bandwidths beyond the
    minimum and maximum wait.
    """
    bandwidth = F.col("bandwidth")
    point = F.col("wait_point")
    low = F.col("min_wait") - 2 * bandwidth
    high = F.col("max_wait") + 2 * bandwidth
    kernel_sum = _weighted_sum(
        "frequencies", lambda wait: F.exp(-0.5 * F.pow((point - wait) / bandwidth, 2))
    )
    estimate = F.col("density")
    return (
        describe_shape(df, keys)
        .filter(F.col("min_wait") < F.col("max_wait"))
        .withColumn("bandwidth", F.col("std_wait") * F.pow("n_rows", -0.2))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn(
            "wait_point", low + (high - low) * F.col("point_no") / (num_points - 1)
        )
        .withColumn(
            "density", kernel_sum / (F.col("n_rows") * bandwidth * math.sqrt(math.tau))
        )
        .withColumn("density", F.when(estimate < MIN_DENSITY, 0.0).otherwise(estimate))
        .select(*keys, "point_no", "bandwidth", "wait_point", "density")
    )


def compute_histogram(df: DataFrame, bins: int, *quantiles: str) -> DataFrame:
    """Compute an equal-width histogram over the wait range, with the overall mean and quantiles.

    Bins are assigned with integer arithmetic, so a wait on a bin edge is never misplaced.
    If all waits are equal, the range is one minute centered on that value.
    """
    min_wait = F.col("min_wait").cast("long")
    span = F.col("max_wait") - min_wait

    def bin_index(wait: Column) -> Column:
        index = F.least(
            F.call_function("div", (wait - min_wait) * bins, span), F.lit(bins - 1)
        )
        return F.when(span > 0, index).otherwise(bins // 2)

    def bin_edge(index: Column) -> Column:
        start = F.when(span > 0, min_wait).otherwise(min_wait - 0.5)
        return start + F.greatest(span, F.lit(1)) * index / bins

    bin_no = F.col("bin_no")
    bin_frequencies = F.filter(
        "frequencies", lambda pair: bin_index(pair.wait_time) == bin_no
    )
    return (
        describe_waits(df, [], *quantiles, extra=[frequencies()])
        .filter(F.col("n_rows") > 0)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            bin_no,
            bin_edge(bin_no).alias("bin_low"),
            bin_edge(bin_no + 1).alias("bin_high"),
            _size(bin_frequencies).alias("n_rows"),
            "mean_wait",
            *quantiles,
        )
    )
