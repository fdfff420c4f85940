"""Extension point for new dataset types."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coilwatch.operators import custom
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.sources.custom import parse_tables
from coilwatch.storage.scratch import materialize


@dataclass(frozen=True)
class Processed:
    """The validated `files`, with the `features` and `targets` of those that passed validation."""

    files: DataFrame
    features: DataFrame
    targets: DataFrame


class DatasetProcessor:
    """Load and validate files, then extract features and create targets. Override any step except validation.

    The default implementation follows the dataset descriptors. Each step transforms a DataFrame covering all files.
    """

    def load(self, files_df: DataFrame) -> DataFrame:
        """Parse (file_path, dataset, content) rows into the schema returned by `parse_tables`."""
        return parse_tables(files_df)

    def extract_features(self, tables_df: DataFrame) -> DataFrame:
        return custom.compute_statistical_features(tables_df)

    def create_targets(self, tables_df: DataFrame) -> DataFrame:
        return custom.extract_targets(tables_df)

    def process(self, files_df: DataFrame, specs_df: DataFrame) -> Processed:
        validated_df = materialize(
            custom.validate(self.load(files_df), specs_df), "custom-tables"
        )
        tables_df = custom.accepted(validated_df)
        return Processed(
            validated_df,
            self.extract_features(tables_df),
            self.create_targets(tables_df),
        )


class DriftProcessor(DatasetProcessor):
    """Trend-monitoring plugin that computes each declared feature's drift rate and each target's latest value.

    Also accepts the TSV exports that some field instruments write.
    """

    def load(self, files_df: DataFrame) -> DataFrame:
        is_tsv = "endswith(lower(file_path), '.tsv')"
        quoted_content = r"""regexp_replace(replace(content, '"', '""'), '[^\t\r\n\uFEFF]*[^ \t\r\n\uFEFF] *', '"$0"')"""
        csv_df = with_columns(
            files_df,
            original_path="file_path",
            file_path=f"IF({is_tsv}, concat(file_path, '.csv'), file_path)",
            content=rf"IF({is_tsv}, replace({quoted_content}, '\t', ','), content)",
        )
        return with_columns(parse_tables(csv_df), file_path="original_path").drop(
            "original_path"
        )

    def extract_features(self, tables_df: DataFrame) -> DataFrame:
        """Compute the least-squares slope of each declared feature column against the row number."""
        cells_df = custom.select_column_cells(
            tables_df, "transform(array_distinct(feature_columns), c -> struct(c, c))"
        )
        return aggregate(
            cells_df, ["file_path", "name"], number_value="regr_slope(number, row_no)"
        )

    def create_targets(self, tables_df: DataFrame) -> DataFrame:
        """Return the last non-null value of each declared target."""
        non_null_df = (
            super()
            .create_targets(tables_df)
            .where("number_value IS NOT NULL OR text_value IS NOT NULL")
        )
        latest_exprs = {
            column: f"max_by({column}, row_no)"
            for column in ("number_value", "text_value")
        }
        return aggregate(non_null_df, ["file_path", "target AS name"], **latest_exprs)
