"""Exact and approximate quantiles per group.

``distribution_summary`` computes exact, linearly interpolated quantiles
without holding a group's rows in one buffer: it first counts each distinct
value per group (a map-side combined aggregate, so repeated rows and hot keys
collapse before the shuffle), then walks each group's distinct values in
order with a running sum to find the ranks a quantile needs.  The sorted walk
spills to disk, so a group holding a large share of all rows still fits.
Count, sum, min, max and any additive column come out of the same pass.

Interpolation follows the common definition: for probability q over n
values, position h = (n - 1) q; the result lies between the values at ranks
floor(h) and ceil(h), a fraction h - floor(h) of the way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.session import cut_lineage

#: Finer slices spread a large group over more tasks.
SLICES_PER_DOUBLING = 64


def _lerp(lo: Column, hi: Column, frac: Column) -> Column:
    # Same rounding as the usual two-sided formula: exact at both ends.
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (1 - frac)).otherwise(lo + diff * frac)


def _covers(rank: Column) -> Column:
    """True on the distinct value whose rows hold the 0-based ``rank``."""
    return (F.col("_start") <= rank) & (rank < F.col("_end"))


def _ranks_in_group(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running counts with one window per group: a group's distinct values sort in one task."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    return counted.select(
        "*",
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_end"),
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )


def _slice_of(value: str) -> Column:
    """A whole number that never falls as the value rises: 64 slices for each doubling of its size.

    It depends on the value alone, so every evaluation of a plan deals the
    values alike.
    """
    v = F.col(value)
    return F.floor(F.signum(v) * F.floor(F.log2(1 + F.abs(v)) * SLICES_PER_DOUBLING))


def _select_ranks(counted: DataFrame, keys: list[str], value: str, quantiles: Mapping[str, float], sums: Sequence[str], prefix: str) -> DataFrame:
    """Quantiles by rank selection: only the slices that hold a wanted rank are sorted.

    Values are dealt into slices of neighbouring values, and the slices' counts
    tell which of them hold the ranks.  No group is sorted as a whole, and the
    slices are small tables beside the values.
    """
    sliced = cut_lineage(counted.withColumn("_slice", _slice_of(value)))
    c, v = F.col("_c"), F.col(value)
    slices = sliced.groupBy(*keys, "_slice").agg(
        F.sum(c).alias("_slice_n"), F.sum(v * c).alias("_sum"), F.min(v).alias("_min"), F.max(v).alias("_max"), *[F.sum(name).alias(name) for name in sums])
    group = Window.partitionBy(*keys)
    before = F.sum("_slice_n").over(group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_slice_n")
    slices = cut_lineage(slices.withColumn("_n", F.sum("_slice_n").over(group)).withColumn("_before", before))

    position = {name: (F.col("_n") - 1) * F.lit(float(q)) for name, q in quantiles.items()}
    ranks = F.array(*[rank for pos in position.values() for rank in (F.floor(pos), F.ceil(pos))])
    holds = F.exists(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_slice_n")))
    wanted = slices.where(holds).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_slice").alias("_wanted"), "_n", "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_slice") == F.col("_wanted")]
    running = F.sum("_c").over(Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = sliced.join(wanted, same).withColumn("_end", F.col("_before") + running).withColumn("_start", F.col("_end") - c)
    picked = [F.max(F.when(_covers(rank), v)).alias(f"_{side}_{name}") for name, pos in position.items() for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos)))]
    picked = ranked.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(*picked)

    totals = slices.groupBy(*keys).agg(
        F.max("_n").alias("_n"), F.sum("_sum").alias(f"{prefix}sum"), F.min("_min").alias(f"{prefix}min"), F.max("_max").alias(f"{prefix}max"), *[F.sum(name).alias(name) for name in sums])
    values = [_lerp(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), pos - F.floor(pos)).alias(name) for name, pos in position.items()]
    columns = [*keys, F.col("_n").alias(f"{prefix}n"), f"{prefix}sum", f"{prefix}min", f"{prefix}max", *sums, *values]
    return totals.join(picked, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).select(*columns)


def distribution_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    prefix: str = "",
    split: bool = False,
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``sum``, ``min``, ``max``, the named quantiles
    of ``value`` (NULLs ignored), and ``sums`` (additive aggregates such as
    ``F.sum("above_who")``) under their names.

    With ``split`` only the parts of a group that hold a quantile are sorted, in
    many tasks, after its distinct values are stored once (for very large
    groups); otherwise each group's distinct
    values are ranked in one task, which is quicker for many smaller groups.
    Groups whose values are all NULL are absent.
    """
    keys = list(keys)
    sums = dict(sums or {})
    v = F.col(value)
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"), *[agg.alias(name) for name, agg in sums.items()])
    )
    if split:
        return _select_ranks(counted, keys, value, quantiles, list(sums), prefix)
    ranked = _ranks_in_group(counted, keys, value)
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))

    aggs = [
        F.max("_n").alias(f"{prefix}n"),
        F.sum(v * F.col("_c")).alias(f"{prefix}sum"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
        *[F.sum(name).alias(name) for name in sums],
    ]
    post = []
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(_covers(lo_rank), v)).alias(f"_lo_{name}"),
            F.max(F.when(_covers(hi_rank), v)).alias(f"_hi_{name}"),
            F.max(pos - lo_rank).alias(f"_f_{name}"),
        ]
        post.append(_lerp(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")).alias(name))
    out = ranked.groupBy(*keys).agg(*aggs)
    keep = [c for c in out.columns if not c.startswith(("_lo_", "_hi_", "_f_"))]
    return out.select(*keep, *post)


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact quantiles with Spark's ``percentile`` aggregate.

    Its buffer maps each distinct value to a count, so it suits groups whose
    distinct values are bounded, such as one sensor's days in a fixed window.
    """
    probs = list(quantiles.values())
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.percentile(value, probs).alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float], accuracy: int = 10000
) -> DataFrame:
    """Quantiles within a rank error of about n / accuracy, from mergeable sketches."""
    probs = list(quantiles.values())
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
