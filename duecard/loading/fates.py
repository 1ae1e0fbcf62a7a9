"""Decides which staged statements load.

The statements of all tables bid in turn for their keys and unique values, and require those of their parents.
Built-in functions first give each statement one of three fates:

* *doomed*: it has a fault, a key twice, or a parent that no statement, or only a doomed one, brings.
* *contested*: it shares a key or value with another statement, or has a parent whose fate hangs on that.
* *safe*: it loads whatever becomes of the others.

Only the contested ones go on to `contests`, and only with the claims that can still fail.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.loading.keys import key_sql, with_keys
from duecard.operators.admission import refused_contestants
from duecard.operators.keyed import skew_join, union_all
from duecard.schema import DEPENDENCY_DEPTHS, TABLES
from duecard.sources.scratch import materialize

# A statement as one value, which also gives its place in the order of loading.
_STATEMENT_ORDER_EXPR = "struct(table_no, statement_id) AS turn"

# What statements contend for. The last stands for all keys and values that only one statement has.
_KEY, _UNIQUE_VALUE, _STATEMENT = range(3)

# A statement has the worst fate that any of its claims gives it.
_SAFE, _CONTESTED, _DOOMED = range(3)

# Whose claim it is, and the only statement that can bring its resource, or else again the claimant.
_CLAIMANT_KEY_EXPRS = ("turn.table_no AS table_no", "turn.statement_id AS statement_id")
_PROVIDER_KEY_EXPRS = (
    f"if(resource.sort = {_STATEMENT}, resource.table_no, turn.table_no) AS table_no",
    f"if(resource.sort = {_STATEMENT}, resource.id, turn.statement_id) AS statement_id",
)
_STATEMENT_KEY = ["table_no", "statement_id"]


def validate_statements(lines: DataFrame) -> DataFrame:
    """(table_name, statement_id, line_count, loaded) for each statement of the parsed `lines`."""
    claims = materialize(_build_resource_claims(lines))
    statements = materialize(_resolve_statement_outcomes(lines, claims))
    contested = statements.filter(f"fate = {_CONTESTED}").select(_STATEMENT_KEY)
    for party in (_CLAIMANT_KEY_EXPRS, _PROVIDER_KEY_EXPRS):
        claims = (
            claims.selectExpr("*", *party)
            .join(contested, _STATEMENT_KEY, "left_semi")
            .drop(*_STATEMENT_KEY)
        )
    refused = refused_contestants(claims.drop("fate")).selectExpr(
        "turn.*", "true AS refused"
    )
    judged = statements.join(refused, _STATEMENT_KEY, "left")
    loaded = f"fate != {_DOOMED} AND refused IS NULL AS loaded"
    return judged.selectExpr("table_name", "statement_id", "line_count", loaded)


def _build_resource_claims(lines: DataFrame) -> DataFrame:
    """One row per statement and resource, with the `fate` that this claim alone gives the statement."""

    def resource(table_no: str, sort: int, value: str) -> str:
        return f"struct({table_no} AS table_no, {sort} AS sort, {value}.id, {value}.second_id, {value}.text)"

    sound = with_keys(lines.filter("fault IS NULL"))
    own = f"{resource('table_no', _KEY, 'row_key')}, {resource('table_no', _UNIQUE_VALUE, 'unique_value')}"
    taken = sound.selectExpr(
        _STATEMENT_ORDER_EXPR,
        f"explode(slice(array({own}), 1, if(unique_value IS NULL, 1, 2))) AS resource",
        "1 AS places",
    )
    required = sound.selectExpr(_STATEMENT_ORDER_EXPR, "inline(links)").selectExpr(
        "turn", f"{resource('parent_no', _KEY, key_sql('parent_id'))} AS resource"
    )
    takers = taken.groupBy("resource").agg(
        F.min("turn.statement_id").alias("first"), F.count("*").alias("takers")
    )
    only_taker = resource("resource.table_no", _STATEMENT, key_sql("first"))
    claims = skew_join(union_all([taken, required]), takers, "resource").selectExpr(
        "turn",
        f"if(takers = 1, {only_taker}, resource) AS resource",
        "places",
        "takers",
    )
    faulty = lines.filter("fault IS NOT NULL AND table_no >= 0").selectExpr(
        _STATEMENT_ORDER_EXPR,
        f"{resource('table_no', _STATEMENT, key_sql('statement_id'))} AS resource",
        "0 AS places",
    )
    fate = f"""
        CASE WHEN min(places) = 0 THEN {_DOOMED}
             WHEN resource.sort = {_STATEMENT} THEN {_SAFE}
             WHEN count(places) > 1 OR count(takers) = 0 THEN {_DOOMED}
             ELSE {_CONTESTED} END AS fate"""
    return (
        union_all([claims, faulty])
        .groupBy("turn", "resource")
        .agg(F.min("places").alias("places"), F.expr(fate))
    )


def _resolve_statement_outcomes(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Each statement with its `line_count` and `fate`. One semi-join per generation hands fates down to children."""
    marks = claims.filter(f"fate != {_SAFE}").selectExpr(*_CLAIMANT_KEY_EXPRS, "fate")
    # A link passes on either fate of the parent. A claim with a fate of its own finds its own mark again.
    passed_on = f"explode(if(fate = {_SAFE}, array({_CONTESTED}, {_DOOMED}), array(fate))) AS fate"
    heirs = claims.filter(f"fate != {_SAFE} OR places IS NULL").selectExpr(
        "turn", *_PROVIDER_KEY_EXPRS, passed_on
    )
    for _ in range(max(DEPENDENCY_DEPTHS.values())):
        marks = heirs.join(marks, marks.columns, "left_semi").selectExpr(
            *_CLAIMANT_KEY_EXPRS, "fate"
        )
    named = marks.withColumn("table_name", F.lit(list(TABLES))[F.col("table_no")])
    counted = lines.selectExpr(
        "table_name",
        *_STATEMENT_KEY,
        f"if(fault IS NULL, {_SAFE}, {_DOOMED}) AS fate",
        "true AS is_line",
    )
    by_statement = union_all([counted, named]).groupBy("table_name", *_STATEMENT_KEY)
    return by_statement.agg(
        F.count("is_line").alias("line_count"), F.max("fate").alias("fate")
    )
