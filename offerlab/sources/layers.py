"""Parquet layers, provenance manifests and the semicolon-separated contact export."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlab.session import write_text

WEIGHTS = T.MapType(T.StringType(), T.DoubleType())


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet (an empty frame still writes its schema) and reload it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def comparable(df: DataFrame) -> DataFrame:
    """Map columns as sorted entry arrays, so rows can be compared as a multiset."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.array_sort(F.map_entries(c)).alias(f.name) if isinstance(f.dataType, T.MapType) else c)
    return df.select(*cols)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal column names and types, and equal rows counted with multiplicity.

    Rows are told apart by the MD5 of their JSON text, so 16 bytes of each are shuffled, however wide it is.
    """
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    def counted(df: DataFrame) -> DataFrame:
        c = comparable(df)
        key = F.to_json(F.struct(*[F.col(f"`{n}`") for n in c.columns]))
        return c.groupBy(F.unhex(F.md5(key)).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    ca, cb = counted(a), counted(b)
    diff = (ca.withColumnRenamed("n", "na").join(cb.withColumnRenamed("n", "nb"), "row", "full_outer")
            .where(~F.col("na").eqNullSafe(F.col("nb"))))
    return diff.isEmpty()


def parse_catalog_weights(catalog: DataFrame) -> DataFrame:
    """Catalog with ``context_weights`` parsed from JSON text into a feature-to-weight map."""
    return catalog.withColumn("context_weights", F.from_json("context_weights", WEIGHTS))


def provenance(spark: SparkSession, source: str, df: DataFrame, files: list[tuple[str, int]]) -> dict:
    """Manifest of a loaded table: source, files with row counts, rows, columns, load date, column types."""
    return {
        "source": source,
        "files": [{"file": f, "rows": n} for f, n in files],
        "rows": sum(n for _, n in files),
        "columns": len(df.columns),
        "loaded_on": dt.date.today().isoformat(),
        "column_types": {f.name: f.dataType.simpleString() for f in df.schema.fields},
    }


def file_row_counts(spark: SparkSession, path: str, schema: T.StructType) -> list[tuple[str, int]]:
    """Rows per file of a Parquet source, from the scan's file metadata."""
    rows = (spark.read.schema(schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("f"))
            .count().orderBy("f").collect())
    return [(r["f"], int(r["count"])) for r in rows]


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    write_text(spark, path, json.dumps(manifest, indent=2, sort_keys=True))


def normalise_header(name: str) -> str:
    """Header name as a column name: trimmed, quotes removed, '.' replaced by '_'."""
    return name.strip().replace('"', "").strip().replace(".", "_")


def read_contacts_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                      multiline: bool = False) -> DataFrame:
    """Read ';'-separated contact text under a declared schema.

    Header names are normalised and matched to the schema by name; every field is
    read as text (quotes removed, white space kept, empty fields null) and then
    cast to its declared type. Types are never inferred. A record is one line, ended
    by a line feed, so large files are read in splits; a carriage return belongs to
    its value. An export whose quoted values hold line feeds fails to load unless
    ``multiline`` is set, which makes one task parse each file.
    """
    header = spark.read.text(path).limit(1).first()[0]
    names = [normalise_header(h) for h in header.split(sep)]
    wanted = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in wanted if n not in names]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read if multiline else spark.read.option("lineSep", "\n")
    raw = (reader.schema(as_text).option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multiline).option("mode", "FAILFAST").csv(path))
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
