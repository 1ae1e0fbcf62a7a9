"""Operators over dated rows.

Each first reduces its input to one row per key and day, so the window that follows holds no more
rows than the calendar has days, even for a key that owns a third of the input.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecard.operators.keyed import skew_join, union_all


def count_daily_active_spans(
    rows: DataFrame,
    keys: Sequence[str],
    period: tuple[date, date] | None = None,
    **spans: tuple[Column, Column],
) -> DataFrame:
    """How many spans cover a `day`, for each key.

    Every keyword gives a count column and the (start, end) of the span that a row adds to it. A span
    covers its start but not its end, never ends if the end is null, and covers nothing if it is empty.
    The days are those on which a span starts or ends, or else all days of `period`, both ends included.
    """
    steps = []
    for name, (start, end) in spans.items():
        weight = (end.isNull() | (end > start)).cast("int")
        for day, step in ((start, weight), (end, -weight)):
            changes = (
                (step if other == name else F.lit(0)).alias(other) for other in spans
            )
            steps.append(F.struct(day.alias("day"), *changes))
    per_day = (
        rows.select(*keys, F.inline(F.array(*steps)))
        .filter("day IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(*(F.sum(name).alias(name) for name in spans))
    )
    levels = per_day.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy(*keys).orderBy("day"))
            for name in spans
        }
    )
    return _forward_fill_days(levels, keys, list(spans), *period) if period else levels


def _forward_fill_days(
    levels: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Repeat each level until the next one, and put zeros before the first."""
    in_order = Window.partitionBy(*keys).orderBy("day")
    bounded = levels.withColumns(
        {
            "until": F.lead("day").over(in_order) - 1,
            "is_first": F.row_number().over(in_order) == 1,
        }
    )
    zeros = ", ".join("0L" for _ in names)
    stretches = bounded.selectExpr(
        *keys,
        f"""stack(2, greatest(day, DATE'{first}'), least(until, DATE'{last}'), {", ".join(names)},
                     if(is_first, DATE'{first}', NULL), least(day - 1, DATE'{last}'), {zeros})
            AS (since, until, {", ".join(names)})""",
    )
    return stretches.filter("since <= until").selectExpr(
        *keys, "explode(sequence(since, until)) AS day", *names
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    event_day: str,
    event_id: str,
    forward: bool = False,
) -> DataFrame:
    """Add the `event_day` and `event_id` of the last event with the same keys on or before each row's `day`.

    With `forward`, take the first event on or after it. Events of one day are in the order of their ids.
    Both columns are null where there is no such event.
    """
    asked = rows.select(*keys, day, F.lit(True).alias("_asked"))
    # Events that no row can match are dropped as they stream past, and never sorted or aggregated.
    # As in `join_summary`, `greatest` lets a hot key be split. The hint only holds if it comes after that.
    wanted = (
        rows.select(*keys)
        .distinct()
        .select(*(F.greatest(key, key).alias(key) for key in keys))
    )
    happened = events.join(wanted.hint("shuffle_hash"), list(keys), "left_semi")
    happened = happened.select(*keys, F.col(event_day).alias(day), event_id)
    pick = F.min if forward else F.max
    days = union_all([asked, happened]).groupBy(*keys, day)
    days = days.agg(pick(event_id).alias(event_id), F.max("_asked").alias("_asked"))

    order = F.desc(day) if forward else F.asc(day)
    reach = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nearest = days.withColumns(
        {
            event_day: F.last(
                F.when(F.col(event_id).isNotNull(), F.col(day)), ignorenulls=True
            ).over(reach),
            event_id: F.last(event_id, ignorenulls=True).over(reach),
        }
    )
    return skew_join(rows, nearest.filter("_asked").drop("_asked"), [*keys, day])
