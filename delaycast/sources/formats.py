"""File readers and writers configured for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

FORMATS = ("parquet", "orc", "json", "csv")

_TEXT_OPTIONS = {
    "compression": "gzip",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}
# By default CSV trims whitespace and conflates null with the empty string. Null is written as \N
# instead, and strings that look like that marker are escaped with an extra backslash.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": r"\N",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TEXT_OPTIONS,
    "csv": _TEXT_OPTIONS | _CSV_OPTIONS,
}

# Gzip files are not splittable, so cap their size to bound the work of each read task.
_ROWS_PER_TEXT_FILE = 2_000_000


def write_files(
    df: DataFrame, path: str, file_format: str, mode: str = "error"
) -> None:
    """Write a DataFrame with the given save mode: ``error``, ``overwrite`` or ``append``."""
    if file_format == "csv":
        df = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    writer = df.write.format(file_format).options(**_OPTIONS[file_format]).mode(mode)
    if _OPTIONS[file_format]:
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_TEXT_FILE)
    writer.save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_files` using an explicit schema."""
    df = (
        spark.read.format(file_format)
        .options(**_OPTIONS[file_format])
        .schema(schema)
        .load(path)
    )
    return (
        _replace_in_string_columns(df, r"\A\\(\\+N)\z", "$1")
        if file_format == "csv"
        else df
    )


def read_csv_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read external CSV files, selecting the schema columns found in the header, in any order.

    Header case and underscores are ignored, so ``FlightDate`` matches ``flight_date``. Values that
    cannot be cast become null.
    """
    raw_df = spark.read.csv(path, header=True, escape='"')
    fields = {
        field.name.replace("_", ""): field for field in StructType.fromDDL(schema)
    }
    columns = [
        raw_df[header_name].try_cast(field.dataType).alias(field.name)
        for header_name in raw_df.columns
        if (field := fields.get(header_name.replace("_", "").lower()))
    ]
    return raw_df.select(*columns)


def read_with_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """Read Parquet files with different schemas into one DataFrame.

    Columns are matched by name and are null for files that lack them. Partition directories of the
    form ``name=value`` also become columns.
    """
    return spark.read.option("mergeSchema", True).parquet(root)


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )
