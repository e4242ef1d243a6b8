"""Label-encode string columns as integers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.operators.numbering import number_rows
from shelfmart.schemas import ddl
from shelfmart.sources import files
from shelfmart.sources.tables import write_table

UNSEEN_CODE = -1

_CODE_COLUMNS = {"column_name": "string", "value": "string", "code": "int"}


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each value as its zero-based index in the column's vocabulary, in code point order.

    Vocabularies are stored in a DataFrame and joined, so they can be any size. MLlib's
    ``StringIndexer`` would collect them to the driver and sort by UTF-16 code units.
    """

    columns: Sequence[str]
    null_as: str
    codes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], null_as: str = "None"
    ) -> LabelEncoder:
        """Fit all vocabularies in one pass, treating nulls as the string ``null_as``."""
        entries = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(name, F.lit(null_as)).alias("value"),
            )
            for name in columns
        ]
        values = df.select(F.inline(F.array(*entries))).distinct()
        codes = number_rows(
            values, ["value"], "code", start=0, within="column_name"
        ).rows
        return cls(
            tuple(columns), null_as, codes.withColumn("code", F.col("code").cast("int"))
        )

    def transform(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<column>_encoded`` for each column. Values not seen during fitting get -1."""
        keys = {
            f"_{name}_key": F.coalesce(name, F.lit(self.null_as))
            for name in self.columns
        }
        encoded_cols = [f"{name}_encoded" for name in self.columns]
        lookups = []
        for name, key, encoded_col in zip(self.columns, keys, encoded_cols):
            vocabulary = self.codes.filter(F.col("column_name") == name).select(
                "value", "code"
            )
            lookups.append(Lookup(vocabulary.toDF(key, encoded_col), [key]))
        joined = join_lookups(df.withColumns(keys), *lookups, row_id=row_id)
        return joined.drop(*keys).fillna(UNSEEN_CODE, encoded_cols)

    def save(self, path: str) -> LabelEncoder:
        """Write the encoder to a new directory and return a copy backed by the saved files."""
        codes = write_table(self.codes, f"{path}/vocabularies")
        settings = {"columns": list(self.columns), "null_as": self.null_as}
        files.write_json(codes.sparkSession, f"{path}/encoder.json", settings)
        return replace(self, codes=codes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        """Load a saved encoder."""
        settings = files.read_json(spark, f"{path}/encoder.json")
        codes = spark.read.schema(ddl(_CODE_COLUMNS)).parquet(f"{path}/vocabularies")
        return cls(tuple(settings["columns"]), settings["null_as"], codes)
