"""Scans of the stored collection and of the crawl inputs.

``scan_films`` reads the nested collection in any format Spark can load
(Parquet and JSON here; a MongoDB collection is the same call once its
connector is on the classpath).  ``scan_schema_override`` infers a schema,
replaces the types at given dotted paths and reads again with the result:
an overflowing value must be read as the wider type up front, because a
later cast cannot bring back a value the parser already turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from filmlytics.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the catalogue's Parquet tables, read with its explicit schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def scan_films(
    spark: SparkSession,
    format: str = "parquet",
    path: str | None = None,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read the film collection; the schema is inferred when none is given."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def override_types(schema: StructType, overrides: dict[str, DataType]) -> StructType:
    """Replace the types at dotted paths; fields that the schema lacks are added.

    A field that was null wherever it was seen counts as lacking.

    A path walks through structs and through arrays of structs, so
    ``persons.personId`` names the field inside the array's elements.
    """

    def replace(dtype: DataType, parts: list[str], full: str, leaf: DataType) -> DataType:
        if isinstance(dtype, ArrayType):
            return ArrayType(replace(dtype.elementType, parts, full, leaf), dtype.containsNull)
        if isinstance(dtype, NullType):
            dtype = StructType()
        if not isinstance(dtype, StructType):
            raise KeyError(f"schema path {full!r} goes through a {dtype.simpleString()}")
        head, rest = parts[0], parts[1:]
        fields = []
        for f in dtype.fields:
            if f.name == head:
                new_type = leaf if not rest else replace(f.dataType, rest, full, leaf)
                fields.append(StructField(f.name, new_type, f.nullable, f.metadata))
            else:
                fields.append(f)
        if head not in dtype.names:
            fields.append(StructField(head, replace(StructType(), rest, full, leaf) if rest else leaf))
        return StructType(fields)

    result = schema
    for path, leaf in overrides.items():
        result = replace(result, path.split("."), path, leaf)
    return result


def scan_schema_override(
    spark: SparkSession,
    format: str,
    path: str,
    overrides: dict[str, DataType],
    **options: str,
) -> DataFrame:
    """Infer the schema, widen or change the types at dotted paths, read again."""
    inferred = spark.read.format(format).options(**options).load(path).schema
    return scan_films(spark, format, path, override_types(inferred, overrides), **options)
