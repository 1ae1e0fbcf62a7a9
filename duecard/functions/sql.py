"""Expose library tables and account metrics as Spark SQL views and functions."""

from pyspark.sql import SparkSession

from duecard.schema import CATALOG_KINDS, MONEY_TOTAL, STORED_SCHEMAS, TABLES
from duecard.sources.library import Library
from duecard.sources.spanish import SPANISH_NAMES

_SQL_FUNCTIONS = {
    "member_loan_count": """
        (member BIGINT) RETURNS BIGINT
        COMMENT 'The loans that a member has ever made; 0 for a null or unknown member.'
        RETURN (SELECT count(*) FROM loans WHERE member_id = member)""",
    "total_fines": f"""
        () RETURNS {MONEY_TOTAL}
        COMMENT 'The sum of all fines, paid or not.'
        RETURN (SELECT zeroifnull(sum(amount)) FROM fines)""",
    "has_unpaid_fines": """
        (member BIGINT) RETURNS BOOLEAN
        COMMENT 'Whether a member has a fine that is known to be unpaid; never null.'
        RETURN EXISTS (SELECT 1 FROM debtors WHERE member_id = member)""",
}

# Function aliases for SQL written against the Spanish schema.
_SPANISH_FUNCTION_NAMES = {
    "member_loan_count": "obtener_prestamos_socio",
    "total_fines": "total_multas",
    "has_unpaid_fines": "tiene_multas_pendientes",
}

_DEBTORS_SQL = """
    SELECT DISTINCT member_id
    FROM fines JOIN loan_returns USING (return_id) JOIN loans USING (loan_id)
    WHERE NOT paid
"""


def register_sql(spark: SparkSession, library: Library) -> None:
    """Register a temporary view for each table, the `debtors` view, and three SQL functions.

    `member_loan_count(id)`, `has_unpaid_fines(id)` and `total_fines()` work with literals or columns. Spark
    inlines their bodies, so calling one on every row of a table costs a join, not a query per row.
    """
    for name in (*STORED_SCHEMAS, *CATALOG_KINDS):
        library.table(name).createOrReplaceTempView(name)
    spark.sql(_DEBTORS_SQL).createOrReplaceTempView("debtors")
    for name, definition in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")


def register_spanish_sql(spark: SparkSession, library: Library) -> None:
    """Run `register_sql`, then register Spanish aliases for the tables, columns and functions."""
    register_sql(spark, library)
    for name, (spanish_table, spanish_columns) in SPANISH_NAMES.items():
        library.table(name).select(TABLES[name].columns).toDF(
            *spanish_columns
        ).createOrReplaceTempView(spanish_table)
    for name, spanish_name in _SPANISH_FUNCTION_NAMES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {spanish_name} {_SQL_FUNCTIONS[name]}"
        )
