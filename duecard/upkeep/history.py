"""Maintains an SCD Type 2 history of each copy's status, since the library stores only the current value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.functions.lending import was_out_overnight
from duecard.operators.keyed import union_all
from duecard.policy import AVAILABLE, ON_LOAN
from duecard.schema import STORED_KEYS
from duecard.sources.library import Library
from duecard.sources.rewrites import FileRewrite
from duecard.sources.scratch import scratch_scope
from duecard.sources.warehouse import JobTable, Snapshot, Warehouse

# One row per copy and maximal interval with the same status, from `valid_from` (inclusive) to `valid_to` (exclusive).
STATUS_HISTORY = JobTable(
    "copy_status_history",
    "copy_id bigint, version int, status string, valid_from date, valid_to date, loan_count bigint",
)


def update_status_history(library: Library, warehouse: Warehouse) -> Snapshot:
    """Recompute the history of copies affected by loans and returns added since the last run.

    New rows are detected with a high watermark on their ascending ids, so late-arriving rows correct past
    intervals and a return may arrive before its loan. Only the key ranges of affected copies are rewritten.
    The watermarks are committed with the history, so reruns are idempotent.
    """
    snapshot = warehouse.latest()
    watermarks = snapshot.progress.get(STATUS_HISTORY.name, {})
    new_rows = {
        name: library.table(name).filter(
            F.col(STORED_KEYS[name]) > watermarks[name]
            if name in watermarks
            else "true"
        )
        for name in ("loans", "loan_returns")
    }
    max_ids = {
        name: df.agg(F.max(STORED_KEYS[name])).first()[0]
        for name, df in new_rows.items()
    }
    history_df = STATUS_HISTORY.read(snapshot)
    affected_dfs = [
        new_rows["loans"],
        library.loans.join(new_rows["loan_returns"], "loan_id", "left_semi"),
        library.copies.join(history_df.filter("version = 1"), "copy_id", "left_anti"),
    ]
    with scratch_scope(warehouse.spark):
        affected_ids_df = union_all(
            df.select("copy_id") for df in affected_dfs
        ).distinct()
        rewrite = FileRewrite(
            history_df,
            affected_ids_df.join(library.copies, "copy_id", "left_semi"),
            ["copy_id"],
        )
        change = rewrite.replacing(
            lambda df: df.filter("change IS NULL"),
            _build_status_intervals(library, rewrite.changes),
        )
        progress = watermarks | {
            name: max_id for name, max_id in max_ids.items() if max_id is not None
        }
        return snapshot.commit(
            {STATUS_HISTORY.name: change}, {STATUS_HISTORY.name: progress}
        )


def _build_status_intervals(library: Library, copies_df: DataFrame) -> DataFrame:
    """Build the status intervals for the given copies.

    Loans are pre-aggregated by copy and day, which limits each window partition to one row per calendar day.
    """
    loans_df = library.loans.join(copies_df, "copy_id", "left_semi")
    returns_df = library.loan_returns.join(loans_df, "loan_id", "left_semi")
    first_returns_df = returns_df.groupBy("loan_id").agg(
        F.min("return_date").alias("return_date")
    )
    deltas_df = (
        loans_df.join(first_returns_df, "loan_id", "left")
        .filter(was_out_overnight())
        .selectExpr("copy_id", "stack(2, loan_date, 1, return_date, -1) AS (day, step)")
    )
    # Seed each copy's initial interval with a zero delta on a NULL date.
    daily_df = (
        deltas_df.dropna()
        .union(copies_df.selectExpr("copy_id", "date(NULL)", "0"))
        .groupBy("copy_id", "day")
    )
    daily_df = daily_df.agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("lent")
    )

    copy_window = Window.partitionBy("copy_id").orderBy("day")
    running_totals_df = daily_df.withColumns(
        {
            "held": F.sum("change").over(copy_window),
            "lent_since": F.sum("lent").over(
                Window.partitionBy("copy_id").orderBy(F.desc("day"))
            ),
        }
    )
    return running_totals_df.filter(
        "day IS NULL OR (held > 0) != (held - change > 0)"
    ).select(
        "copy_id",
        F.row_number().over(copy_window).alias("version"),
        F.when(F.col("held") > 0, ON_LOAN).otherwise(AVAILABLE).alias("status"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(copy_window).alias("valid_to"),
        (F.col("lent_since") - F.lead("lent_since", default=0).over(copy_window)).alias(
            "loan_count"
        ),
    )
