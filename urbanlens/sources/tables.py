"""Declared schemas of the raw feeds and readers for them.

Every feed is read with its declared schema: text cells stay text and are
parsed by the analyses, so a dirty cell never makes the read fail. Parquet
files are read as they are; CSV exports are read as text and cast to the
declared types. Feeds can be read whole or as streams of arriving files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AGENT_RECORDS = _schema(
    ("salesperson_name", S), ("transaction_date", S), ("salesperson_reg_num", S),
    ("property_type", S), ("transaction_type", S), ("represented", S),
    ("town", S), ("district", S), ("general_location", S),
)

RESALE_FLATS = _schema(
    ("month", S), ("town", S), ("flat_type", S), ("block", S), ("street_name", S),
    ("storey_range", S), ("floor_area_sqm", D), ("flat_model", S),
    ("lease_commence_date", L), ("remaining_lease", S), ("resale_price", D),
)

AUCTION_RESULTS = _schema(
    ("month", S), ("bidding_no", L), ("vehicle_class", S), ("quota", S),
    ("bids_success", S), ("bids_received", S), ("premium", S),
)

HOUSING_PROJECTS = _schema(
    ("project_name", S), ("town", S), ("planning_area", S), ("subzone", S),
    ("estimated_completion_year", S), ("total_units", S), ("launch_month", S),
)

HOUSING_OUTCOMES = _schema(
    ("project_name", S), ("actual_completion_month", S), ("delivered_units", S),
)

POPULATION_LABELS = ["planning_area", "subzone", "age", "sex"]

SCHEMAS: dict[str, T.StructType] = {
    "agent_records": AGENT_RECORDS,
    "resale_flats": RESALE_FLATS,
    "auction_results": AUCTION_RESULTS,
    "housing_projects": HOUSING_PROJECTS,
    "housing_outcomes": HOUSING_OUTCOMES,
}

# The population extracts and the indicator table are wide: their year
# columns depend on the extract, so they are read with the file's own header
# and every year column is taken as text.
WIDE_TABLES = ("residents_2000", "residents_2001_2010", "residents_2011_2019",
               "residents_2020", "fertility_indicators")
POPULATION_EXTRACTS = WIDE_TABLES[:4]


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist or holds no files yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a named table under a folder of feeds, in any store that Spark reads: Parquet, else CSV."""
    parquet, csv = (f"{root.rstrip('/')}/{name}{ext}" for ext in (".parquet", ".csv"))
    found = read_if_present(lambda: spark.read.format("binaryFile").load(parquet))
    if found is None and read_if_present(lambda: spark.read.format("binaryFile").load(csv)) is not None:
        return csv
    return parquet


def csv_options(line_breaks: bool = True) -> dict[str, str | bool]:
    """How the headed CSV files of the feeds are read: quotes inside a cell are doubled.

    With ``line_breaks``, quoted cells may hold line breaks, and a file is then read by one
    task. Without, large files are split among tasks. Files with another header than the
    first end the read with an error, instead of putting their cells under the wrong names.
    """
    return {"header": True, "escape": '"', "multiLine": line_breaks, "enforceSchema": False}


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headed CSV files as text columns, named by the header; for ``line_breaks`` see ``csv_options``."""
    return spark.read.options(**csv_options(line_breaks)).csv(path)


def declared(text: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from text columns, found by name; a cell that isn't of its column's type is null."""
    return text.select(*[text[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType | None, line_breaks: bool = True) -> DataFrame:
    """Read one feed file or folder with a declared schema.

    CSV columns are found by their header names and cast to the declared types
    with ``try_cast``; parquet is read with the schema.
    """
    if path.endswith(".csv"):
        df = read_csv_text(spark, path, line_breaks)
        return df if schema is None else declared(df, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_source(path: str) -> str:
    """A path a file-stream source accepts: local folders as they are; anything
    else, such as a single file, as a glob that matches exactly that path."""
    return path if os.path.isdir(path) else f"{path[:-1]}[{path[-1]}]"


def stream_feed(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                line_breaks: bool = True, max_bytes: int | None = None) -> DataFrame:
    """Read a feed as a stream of the files that arrive at ``path``, ``max_files`` or about ``max_bytes`` a batch at most.

    A path ending in ``.csv`` holds headed CSV files, whose columns are found by name. Their order is taken
    from a file that is there at the start, or else is the declared one.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if not path.endswith(".csv"):
        return reader.schema(schema).parquet(stream_source(path))
    there = read_if_present(lambda: read_csv_text(spark, path, line_breaks))
    names = there.columns if there is not None and there.columns else schema.fieldNames()
    text = reader.schema(_schema(*[(n, S) for n in names])).options(**csv_options(line_breaks)).csv(stream_source(path))
    return declared(text, schema)


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named feed with every declared column as text, for jobs that keep unreadable cells as they were given."""
    path, names = table_path(spark, root, name), SCHEMAS[name].fieldNames()
    df = read_csv_text(spark, path) if path.endswith(".csv") else read_feed(spark, path, SCHEMAS[name])
    return df.select(*[df[c].cast("string").alias(c) for c in names])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named feed from a folder holding the feeds."""
    df = read_feed(spark, table_path(spark, root, name), SCHEMAS.get(name))
    if name in WIDE_TABLES:
        df = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    return df
