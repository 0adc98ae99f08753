"""Read and write semicolon-delimited UTF-8 text with a header, the exchange format for bulk loads.

Fields containing a delimiter, quote or line break are quoted, and embedded quotes are doubled.
Spark's CSV defaults would trim values, treat backslashes as escapes and conflate nulls with empty
strings.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat, isnull, lit, replace, transform
from pyspark.sql.types import StructType

from stemhouse.operators.shape import quoted
from stemhouse.storage.locations import Location

SEPARATOR = ";"
DIALECT = {
    "sep": SEPARATOR,
    "encoding": "UTF-8",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable on read, so limit their size.
RECORDS_PER_FILE = 1_000_000
OUTPUT_MARKERS = ("_SUCCESS", "_temporary")


def require_export_folder(
    spark: SparkSession, folder: str, prefix: str = "part-"
) -> None:
    """Raise if the folder contains anything but a previous export, since Spark would delete it."""
    names = Location(spark, folder).names()
    if unexpected := [
        name
        for name in names
        if not name.lstrip(".").startswith((prefix, *OUTPUT_MARKERS))
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is no part of an export"
        )


def write_delimited(df: DataFrame, folder: str) -> None:
    """Export `df`, overwriting any previous export. Nulls are empty fields, empty strings `""`."""
    require_export_folder(df.sparkSession, folder)
    if len(df.columns) == 1 and not df.filter(isnull(quoted(df.columns[0]))).isEmpty():
        raise ValueError(
            "a null in a single-column export is an empty line, which readers skip"
        )
    df.write.options(**DIALECT, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        folder, mode="overwrite"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read an export losslessly. If no schema is given, infer it with an extra pass over the data.

    `options` override the dialect, for example `lineSep` for files with CRLF line endings.
    """
    # Spark reads an unquoted empty field as `nullValue`. Using a sentinel that cannot occur in the
    # data preserves `""` and the literal NULL as strings.
    reader = spark.read.options(**DIALECT | {"nullValue": uuid4().hex} | options)
    if schema is None:
        schema = ", ".join(
            f"{quoted(name)} {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
            for name, dtype in reader.csv(path, inferSchema=True).dtypes
        )
    return reader.schema(schema).csv(path)


def delimited_line(fields: Column) -> Column:
    """Format a string array as a delimited record, for output whose column count varies by file."""
    quote = lit('"')
    values = transform(
        fields, lambda f: concat(quote, replace(f, quote, lit('""')), quote)
    )
    return array_join(values, SEPARATOR, null_replacement="")
