"""Ordered scans over tick series that stay parallel when one series is hot.

A series (one symbol on one exchange on one date) is an ordered run of ticks.
Partitioning a window by the series alone would put a hot symbol's whole day
into one task, and Spark's sliding range frame re-aggregates its buffer for
every row. Both scans here instead cut each series into fixed time slices:

* the window runs per (series, slice), so a task holds at most one slice;
* a small per-slice summary (one row per series and slice, aggregated
  map-side) carries state across slice boundaries: a running prefix for sums,
  the last value for fills;
* the summary is joined back on (series, slice), the key the rows are already
  partitioned by, so the tick rows are shuffled once per scan.

A sliding sum over less than a slice needs no summary: what still counts when a
slice begins leaves before it ends.

Sliding sums use entry and exit events: a value enters at its time and leaves
just after the window length, so a running sum up to time ``t`` is exactly the
sum over ``[t - length, t]``. This is linear, exact for decimals, and needs no
range frame over the moving bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import plus_minutes, time_slice

# Width of the time slices a series is cut into. Smaller slices spread a hot
# series over more tasks; the per-slice summary grows accordingly, and in slices
# of a few minutes most series have so few ticks that it is as long as the rows.
DEFAULT_SLICE_MINUTES = 60

_SLICE = "_slice"


def _carry_in(summary: DataFrame, by: Sequence[str], cols: Sequence[str], how: str) -> DataFrame:
    """For each slice, state from all earlier slices of the series: ``sum`` or ``last``."""
    earlier = Window.partitionBy(*by).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    if how == "sum":
        carried = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_in_{c}") for c in cols]
    else:
        carried = [F.last(c, ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in cols]
    return summary.select(*by, _SLICE, *carried)


def moving_average(
    ticks: DataFrame,
    by: Sequence[str],
    value: str,
    out: str,
    minutes: int = 30,
    time_col: str = "event_tm",
    slice_minutes: int = DEFAULT_SLICE_MINUTES,
) -> DataFrame:
    """Add ``out``: the mean of ``value`` over rows of the same ``by`` group whose
    ``time_col`` lies in ``[t - minutes, t]``, both ends included, as are all
    rows at the same instant. The mean is ``CAST(sum AS DOUBLE) / count`` of the
    non-null values, with the sum exact in decimal; null when there are none.
    """
    by = list(by)
    entry = F.col("_entry")
    # Each tick is read once and counted twice: as it enters the window and as it leaves.
    moves = ticks.withColumn("_entry", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = moves.select(
        *[c for c in ticks.columns if c not in (time_col, value)],
        "_entry",
        F.when(entry, F.col(time_col)).otherwise(plus_minutes(F.col(time_col), minutes, micros=1)).alias("_at"),
        F.when(entry, F.col(value)).otherwise(-F.col(value)).alias("_amt"),
        F.when(F.col(value).isNull(), 0).when(entry, 1).otherwise(-1).alias("_n"),
        time_slice(F.col(time_col), slice_minutes).alias("_entered"),
    ).withColumn(_SLICE, time_slice(F.col("_at"), slice_minutes))
    # Running totals inside each slice: all rows at the same instant are peers.
    local = Window.partitionBy(*by, _SLICE).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    sums = {f"_local{c}": F.sum(c).over(local) for c in ("_amt", "_n")}
    if slice_minutes > minutes:
        # What counts when a slice begins leaves before it ends, so the rows of the slice tell it.
        whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        earlier = ~entry & (F.col("_entered") < F.col(_SLICE))
        sums |= {f"_in_{c}": F.sum(F.when(earlier, -F.col(c))).over(whole) for c in ("_amt", "_n")}
        joined = rows.withColumns(sums).where(entry)
    else:
        totals = rows.groupBy(*by, _SLICE).agg(F.sum("_amt").alias("_amt"), F.sum("_n").alias("_n"))
        prefix = _carry_in(totals, by, ["_amt", "_n"], "sum")
        joined = rows.withColumns(sums).where(entry).join(prefix, [*by, _SLICE], "left")
    # A sum over only null values is null: count it as zero.
    total_amt = F.coalesce(F.col("_local_amt"), F.lit(0)) + F.coalesce(F.col("_in__amt"), F.lit(0))
    total_n = F.coalesce(F.col("_local_n"), F.lit(0)) + F.coalesce(F.col("_in__n"), F.lit(0))
    mean = F.when(total_n > 0, total_amt.cast("double") / total_n)
    own = {time_col: F.col("_at").alias(time_col), value: F.col("_amt").alias(value)}
    return joined.select(*[own.get(c, F.col(c)) for c in ticks.columns], mean.alias(out))


def asof_fill(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    right_cols: Sequence[str],
    time_col: str = "event_tm",
    seq_col: str = "event_seq_nb",
    slice_minutes: int = DEFAULT_SLICE_MINUTES,
) -> DataFrame:
    """Backward as-of join: each ``left`` row gets the latest ``right`` row of its
    ``by`` group at or before it.

    Order is ``time_col``, then right rows before left rows at the same
    instant (a right row at the same instant always counts), then ``seq_col``;
    so among right rows at one instant the highest sequence wins. No age limit
    within the group; a left row with no match gets nulls. Every left row is
    kept exactly once. ``right_cols`` are returned under their own names.
    """
    by = list(by)
    payload = F.struct(*[F.col(c) for c in right_cols])
    rows = (
        right.select(*by, time_col, seq_col, F.lit(0).alias("_side"), payload.alias("_r"))
        .unionByName(left.select("*", F.lit(1).alias("_side")), allowMissingColumns=True)
        .withColumn(_SLICE, time_slice(F.col(time_col), slice_minutes))
    )
    # Last right row of each slice, taken from the rows before the window
    # (max_by skips the left rows, whose ordering is null).
    is_right = F.col("_side") == 0
    ends = rows.groupBy(*by, _SLICE).agg(
        F.max_by("_r", F.when(is_right, F.struct(time_col, seq_col))).alias("_fill")
    )
    carry = _carry_in(ends, by, ["_fill"], "last")
    order = Window.partitionBy(*by, _SLICE).orderBy(time_col, "_side", seq_col)
    windowed = rows.withColumn(
        "_fill", F.last("_r", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    filled = windowed.where(F.col("_side") == 1).join(carry, [*by, _SLICE], "left")
    match = F.coalesce(F.col("_fill"), F.col("_in__fill"))
    return filled.select(*left.columns, *[match[c].alias(c) for c in right_cols])


def forward_fill(
    rows: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    cols: Sequence[str],
    out_cols: Sequence[str],
    time_col: str = "event_tm",
    slice_minutes: int = DEFAULT_SLICE_MINUTES,
) -> DataFrame:
    """Carry the last non-null value of each of ``cols`` forward, as ``out_cols``.

    Rows are ordered by ``order_cols`` within ``by`` (``time_col`` must come
    first); a row sees its own values. Cut into time slices as the other scans.
    """
    by = list(by)
    rows = rows.withColumn(_SLICE, time_slice(F.col(time_col), slice_minutes))
    tmp = [f"_f{i}" for i in range(len(cols))]
    # Last non-null value of each column per slice, from the rows themselves.
    ends = rows.groupBy(*by, _SLICE).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order_cols))).alias(t) for c, t in zip(cols, tmp)]
    )
    carry = _carry_in(ends, by, tmp, "last")
    order = Window.partitionBy(*by, _SLICE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    windowed = rows.select("*", *[F.last(c, ignorenulls=True).over(order).alias(t) for c, t in zip(cols, tmp)])
    filled = windowed.join(carry, [*by, _SLICE], "left")
    keep = [c for c in rows.columns if c != _SLICE]
    return filled.select(
        *keep, *[F.coalesce(F.col(t), F.col(f"_in_{t}")).alias(o) for t, o in zip(tmp, out_cols)]
    )


def previous_values(
    rows: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    cols: Sequence[str],
    out_cols: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the values that the row just before has in each of ``cols``, as ``out_cols``.

    Rows are ordered by ``order_cols`` within ``by``; the first row of a group
    gets nulls. ``slice_by`` cuts a group into runs that one task sorts; it must
    not fall along the order. Without it, the first of ``order_cols`` is a time
    and is cut as in the other scans.
    """
    by, keep = list(by), rows.columns
    rows = rows.withColumn(_SLICE, slice_by if slice_by is not None else time_slice(F.col(order_cols[0]), DEFAULT_SLICE_MINUTES))
    values = F.struct(*cols)
    ends = rows.groupBy(*by, _SLICE).agg(F.max_by(values, F.struct(*order_cols)).alias("_row"))
    carry = _carry_in(ends, by, ["_row"], "last")
    order = Window.partitionBy(*by, _SLICE).orderBy(*order_cols)
    joined = rows.withColumn("_row", F.lag(values).over(order)).join(carry, [*by, _SLICE], "left")
    before = F.coalesce("_row", "_in__row")
    return joined.select(*keep, *[before[c].alias(out) for c, out in zip(cols, out_cols)])


def moving_avg(trades: DataFrame, by: Sequence[str], minutes: int = 30, out: str = "mov_avg_pr") -> DataFrame:
    """Trades with the mean ``trade_price`` of their ``by`` group over the last ``minutes``."""
    return moving_average(trades, by, "trade_price", out, minutes=minutes)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Backward, left-outer as-of join on ``event_tm`` with no age limit (see ``asof_fill``)."""
    return asof_fill(left, right, by, values)
