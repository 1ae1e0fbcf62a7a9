"""Import a library from a relational database with Spanish table and column names."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.schema import TABLES
from duecard.sources.warehouse import Snapshot, Warehouse

# Maps each declared table to its Spanish table name and column names, in schema order.
SPANISH_NAMES = {
    "categories": ("categoria", ["id_categoria", "nombre"]),
    "publishers": ("editorial", ["id_editorial", "nombre"]),
    "authors": ("autor", ["id_autor", "nombre"]),
    "employees": ("empleado", ["id_empleado", "nombre", "cargo"]),
    "members": ("socio", ["id_socio", "nombre", "telefono", "correo"]),
    "books": (
        "libro",
        ["id_libro", "titulo", "anio_publicacion", "id_categoria", "id_editorial"],
    ),
    "book_authors": ("libro_autor", ["id_libro", "id_autor"]),
    "copies": (
        "ejemplar",
        ["id_ejemplar", "numero_ejemplar", "estado", "ubicacion", "id_libro"],
    ),
    "loans": (
        "prestamo",
        [
            "id_prestamo",
            "fecha_prestamo",
            "fecha_limite",
            "id_socio",
            "id_ejemplar",
            "id_empleado",
        ],
    ),
    "loan_returns": (
        "devolucion",
        ["id_devolucion", "fecha_devolucion", "id_prestamo"],
    ),
    "fines": ("multa", ["id_multa", "monto", "pagada", "id_devolucion"]),
    "reservations": (
        "reserva",
        ["id_reserva", "fecha_reserva", "id_socio", "id_ejemplar"],
    ),
}


def import_database(
    warehouse: Warehouse, read_source: Callable[[str], DataFrame]
) -> Snapshot:
    """Read the twelve tables by their Spanish names, map them to the declared schemas and publish them.

    `read_source` may use any source, such as `spark.read.jdbc` or `read_csv_export`. Ids are preserved. The
    source database is assumed to have enforced its constraints; use `constraint_violations` to verify this.
    """
    tables = {}
    for name, (spanish_table, spanish_columns) in SPANISH_NAMES.items():
        column_mapping = zip(spanish_columns, TABLES[name].fields, strict=True)
        columns = (
            F.col(column).cast(field.type).alias(field.name)
            for column, field in column_mapping
        )
        tables[name] = read_source(spanish_table).select(*columns)
    return warehouse.replace_library(tables)


def read_csv_export(spark: SparkSession, folder: str, spanish_table: str) -> DataFrame:
    """Read `folder/NAME.csv`, a file or a directory of files, as written by `COPY ... TO ... CSV HEADER`.

    Values may span lines, so files are not splittable. Export large tables as multiple files for parallel reads.
    """
    name, columns = next(
        (name, columns)
        for name, (table, columns) in SPANISH_NAMES.items()
        if table == spanish_table
    )
    reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
    reader = reader.options(
        header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST"
    )
    # Spark reads empty strings as null, but none of the string columns is nullable.
    string_columns = [
        column
        for column, field in zip(columns, TABLES[name].fields)
        if field.type == "string"
    ]
    df = reader.csv(f"{folder}/{spanish_table}.csv")
    return df.fillna("", string_columns) if string_columns else df
