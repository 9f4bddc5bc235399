"""Summary tables that describe a panel, or a subset of it, before and after modelling."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import create_local_df
from tillcast.functions.predicates import DEMOGRAPHIC, PLAIN, cohort, all_not_null
from tillcast.operators.profile import with_share
from tillcast.operators.split import TEST, TRAIN, Split
from tillcast.schema import DEMOGRAPHICS, HOUSEHOLD, LABEL, LAGS


def crosstab(rows: DataFrame, *columns: str) -> DataFrame:
    """Count rows per observed combination of ``columns``, excluding combinations with a null."""
    return (
        rows.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
    )


def class_balance(panel: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the count and share of labelled rows in each class."""
    return with_share(crosstab(panel, label), "n_rows", "share")


def compute_transition_rates(
    panel: DataFrame, lags: Sequence[str] = LAGS, label: str = LABEL
) -> DataFrame:
    """Compute the label distribution given each value of each lag, keeping zero-count cells."""
    pairs = list(product((0, 1), repeat=2))
    counts_df = (
        panel.select(label, F.posexplode(F.array(*lags)).alias("position", "lag"))
        .groupBy((F.col("position") + 1).alias("lag_no"))
        .agg(
            *(
                F.expr(f"count_if(lag = {x} AND {label} = {y}) AS n{x}{y}")
                for x, y in pairs
            )
        )
    )
    cell_structs = [
        F.expr(f"({x}, {y}, n{x}{y} AS n, n{x}0 + n{x}1, n0{y} + n1{y})")
        for x, y in pairs
    ]
    output_cols = ("lag_value", "label_value", "n_rows")
    return (
        counts_df.select(
            "lag_no",
            F.inline(F.array(*cell_structs)).alias(*output_cols, "of_lag", "of_label"),
        )
        .filter("of_lag > 0 AND of_label > 0")
        .select(
            "lag_no", *output_cols, (F.col("n_rows") / F.col("of_lag")).alias("rate")
        )
    )


def missingness(rows: DataFrame, columns: Sequence[str] = DEMOGRAPHICS) -> DataFrame:
    """Return the null count and null rate of each column."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    return (
        rows.agg(F.count("*").alias("_n_rows"), *null_counts)
        .unpivot("_n_rows", list(columns), "column_name", "n_missing")
        .withColumn("proportion_missing", F.try_divide("n_missing", "_n_rows"))
        .drop("_n_rows")
    )


def cohort_sizes(panel: DataFrame, split: Split) -> DataFrame:
    """Count rows, households and positives for train and test, with and without demographics."""
    households_df = panel.groupBy(HOUSEHOLD, cohort().alias("cohort")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_positive")
    )
    all_groups_df = create_local_df(
        panel.sparkSession,
        product((TRAIN, TEST), (DEMOGRAPHIC, PLAIN)),
        "side string, cohort string",
    )
    return (
        households_df.withColumn("side", split.side())
        .unionByName(all_groups_df, allowMissingColumns=True)
        .groupBy("side", "cohort")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.count(HOUSEHOLD).alias("n_households"),
            F.zeroifnull(F.sum("n_positive")).alias("n_positive"),
        )
    )


def compute_histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count rows in equal-width bins between each column's minimum and maximum.

    Bins are numbered from 1 and empty bins are kept. A constant column has one bin, and an all-null
    column has none.
    """
    values = {name: F.col(name).cast("double") for name in columns}
    bounds = rows.agg(*(F.array(F.min(x), F.max(x)) for x in values.values())).first()
    bin_rows, bin_structs = [], []
    for (name, value), (low, high) in zip(values.items(), bounds):
        if low is None:
            continue
        n_bins = bins if high > low else 1
        edges = [low + i * (high - low) / n_bins for i in range(n_bins)] + [high]
        bin_rows += [(name, i + 1, *edges[i : i + 2]) for i in range(n_bins)]
        bin_index = F.floor(n_bins * (value - low) / (high - low or 1.0))
        bin_number = F.when(value.isNotNull(), F.least(bin_index + 1, F.lit(n_bins)))
        bin_structs.append(F.struct(F.lit(name), bin_number))
    exploded_bins = F.inline(
        F.array(*bin_structs).cast("array<struct<feature: string, bin: int>>")
    )
    counts_df = (
        rows.select(exploded_bins)
        .groupBy("feature", "bin")
        .agg(F.count("*").alias("n_rows"))
    )
    schema = "feature string, bin int, bin_low double, bin_high double"
    all_bins_df = create_local_df(rows.sparkSession, bin_rows, schema)
    return all_bins_df.join(counts_df, ["feature", "bin"], "left").fillna({"n_rows": 0})
