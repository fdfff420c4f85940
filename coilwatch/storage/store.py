"""Read and write tables and documents in a job's output folder."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import InputError, MissingInputError
from coilwatch.functions.literals import identifier
from coilwatch.storage import filesystem
from coilwatch.storage.scratch import scratch_path

# Override the session config: always overwrite the whole table and write a _SUCCESS marker on completion.
_TABLE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class Store:
    """Named tables and JSON documents under one folder, or under a scratch folder if none is given.

    Writing to the same name overwrites the entry, so reruns are idempotent. Paths not written by a store are never
    overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def child(self, name: str) -> "Store":
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def claim(self, name: str) -> str:
        """Return the path to write an entry to, recording ownership with a hidden marker file next to it."""
        marker = f".{name}.coilwatch"
        if not self.has(marker):
            if self.has(name):
                raise InputError(
                    f"{self.path(name)} exists and was not written by coilwatch; choose another folder"
                )
            filesystem.write_text(self.spark, self.path(marker), "")
        return self.path(name)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the DataFrame as Parquet and return the stored table, so downstream steps do not recompute it."""
        writer = df.write.options(**_TABLE_OPTIONS)
        writer.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by)
        )
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            stored_df.selectExpr(*map(identifier, df.columns))
            if partition_by
            else stored_df
        )

    def read_table(self, name: str) -> DataFrame:
        if not self.has(f"{name}/_SUCCESS"):
            raise MissingInputError(
                f"{self.path(name)} does not exist or was not written to the end"
            )
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header, escaping quotes by doubling them and preserving surrounding whitespace."""
        df.write.csv(
            self.claim(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        df.write.json(self.claim(name), mode="overwrite", ignoreNullFields=False)

    def write_document(self, name: str, document: Any) -> None:
        """Write settings, fitted statistics or a report as `<name>.json`."""
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        filesystem.write_text(self.spark, self.claim(f"{name}.json"), text + "\n")

    def write_summary(self, name: str, summary: DataFrame) -> dict:
        """Write a single-row aggregate as a JSON document and return it as a dict."""
        [row] = summary.collect()
        self.write_document(name, row.asDict())
        return row.asDict()

    def read_document(self, name: str) -> Any:
        if not self.has(f"{name}.json"):
            raise MissingInputError(f"{self.path(name)}.json does not exist")
        return json.loads(filesystem.read_text(self.spark, self.path(f"{name}.json")))
