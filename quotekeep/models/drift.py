"""Monitor model inputs for drift from the training distribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    log,
    struct,
    when,
)

from quotekeep.analytics.series import month_start
from quotekeep.analytics.sketches import filter_quotes_with_change_rate

# Bin edges for the daily change, in percent. A value on an edge falls in the upper bin.
CHANGE_BIN_EDGES = (-5, -2, -1, 0, 1, 2, 5)


def compute_change_drift(
    quotes: DataFrame,
    trained_before: date,
    bin_edges: tuple[float, ...] = CHANGE_BIN_EDGES,
    psi_threshold: float = 0.1,
) -> DataFrame:
    """Compute the population stability index (PSI) of each later month against the market's training period.

    Bin counts use add-one smoothing, so an empty bin cannot make the index infinite.
    """
    bins = range(len(bin_edges) + 1)
    bin_index = sum((col("fltrt") >= edge).cast("int") for edge in bin_edges)
    period = when(col("basdt") >= trained_before, month_start()).alias("month_start")
    histogram = struct(
        count("*").alias("rows"),
        array(*(count_if(col("bin") == index) for index in bins)).alias("counts"),
    )
    period_histograms = (
        filter_quotes_with_change_rate(quotes)
        .withColumn("bin", bin_index)
        .groupBy("mrktctg", period)
        .agg(histogram.alias("month"))
    )
    baseline = F.max(when(isnull("month_start"), col("month"))).over(
        Window.partitionBy("mrktctg")
    )

    def compute_bin_psi(index: int) -> Column:
        actual, expected = (
            (col(name).counts[index] + 1) / (col(name).rows + len(bins))
            for name in ("month", "baseline")
        )
        return (actual - expected) * log(actual / expected)

    return (
        period_histograms.withColumn("baseline", baseline)
        .filter(isnotnull("month_start") & isnotnull("baseline"))
        .select(
            "mrktctg",
            "month_start",
            col("baseline.rows").alias("baseline_rows"),
            col("month.rows").alias("month_rows"),
            sum(map(compute_bin_psi, bins)).alias("psi"),
        )
        .withColumn("drifted", col("psi") > psi_threshold)
    )
