"""CSV datasets exchanged with other tools: a header row, doubled quotes and no trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.functions.sql_text import quoted
from shelfmart.schemas import Columns, ddl
from shelfmart.sources import files

# Multiline CSV files are not splittable, so each file is kept small enough for a single task
# to read.
RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A null token that never occurs in the data lets Spark distinguish quoted empty strings from nulls.
_NO_NULL_TOKEN = "\0null\0"


def write_csv(rows: DataFrame, location: str, compression: str | None = None) -> None:
    """Overwrite the dataset, writing nulls as empty fields and empty strings as ``""``.

    Only an existing CSV dataset is replaced, so a mistyped location cannot delete unrelated files.
    ``compression`` is a codec such as ``gzip``, which readers infer from the file extension.
    """
    if _has_unrelated_files(rows.sparkSession, location):
        raise InputError(
            f"{location} exists and is not a CSV data set; choose another output"
        )
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.mode("overwrite").csv(location, compression=compression)


def resolve_input_path(spark: SparkSession, inputs: Sequence[str], output: str) -> str:
    """Return the first existing input path, raising if writing to ``output`` would overwrite it."""
    source = files.first_existing(spark, inputs)
    if f"{files.qualify_path(spark, source)}/".startswith(
        f"{files.qualify_path(spark, output)}/"
    ):
        raise InputError(f"writing to {output} would overwrite the input")
    return source


def read_csv_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the dataset's header."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(location).columns


def read_csv(
    spark: SparkSession, location: str, columns: Columns, empty_as_null: bool = False
) -> DataFrame:
    """Read the dataset with an explicit schema, failing on a mismatched header or value."""
    reader = spark.read.schema(ddl(columns)).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_NO_NULL_TOKEN,
    )
    rows = reader.csv(location)
    if not empty_as_null:
        return rows
    string_cols = [name for name, data_type in columns.items() if data_type == "string"]
    return rows.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in string_cols}
    )


def _has_unrelated_files(spark: SparkSession, location: str) -> bool:
    total_count = files.count_matching(spark, f"{location}/*")
    dataset_file_count = files.count_matching(
        spark, f"{location}/{{part-*.csv*,_SUCCESS,_temporary}}"
    )
    return total_count > dataset_file_count or files.is_file(spark, location)
