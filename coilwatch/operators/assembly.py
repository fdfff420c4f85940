"""Combine each user dataset's export files into a single validated, scaled and persisted table."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from coilwatch.functions import text
from coilwatch.functions.literals import array, alias_expressions, string
from coilwatch.operators import custom
from coilwatch.operators.described import Descriptor
from coilwatch.operators.frames import (
    with_columns,
    create_local_df,
    union_by_name,
    vector,
)
from coilwatch.operators.joins import semi_join_keys
from coilwatch.operators.ordered import with_row_number
from coilwatch.operators.scaling import Scaler
from coilwatch.session import run_concurrently
from coilwatch.sources.exports import (
    Exports,
    cell,
    deduplicate_names,
    typed_column_exprs,
)
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store


def assemble_datasets(
    exports: Exports, descriptors: Mapping[str, Descriptor], store: Store
) -> DataFrame:
    """Validate every file against its dataset's descriptor, and return the rows of the files that pass.

    Each row has `dataset`, `file_path`, `row_no`, `taken_at`, and four arrays in descriptor order: `features` (null for
    missing or non-numeric values), `scaled` (features scaled across the dataset), `target_numbers` and `target_texts`.

    Writes each file's status and invalid columns to `files`, and the rejected subset to `left_out`. Each dataset's
    directory (see `get_dataset_store`) receives its `table`, its medians and `scales`, and its declared `statistics`.
    """
    spec_rows = [
        (name, list(descriptor.feature_columns))
        for name, descriptor in descriptors.items()
    ]
    specs = create_local_df(
        store.spark, spec_rows, "dataset STRING, feature_columns ARRAY<STRING>"
    )
    validated = custom.with_validation_status(
        exports.files.join(specs, "dataset", "left")
    )
    details = (
        f"IF(examined, {name}, NULL) AS {name}"
        for name in ("row_count", "absent_columns", "sparse_columns")
    )
    report = store.write_table(
        "files", validated.selectExpr("file_path", "dataset", "status", *details)
    )

    valid_paths = custom.accepted(report).select("file_path")
    records = with_row_number(
        semi_join_keys(exports.records, valid_paths),
        ["file_path"],
        ["piece", "position"],
    )
    # Sort by dataset so that a scan of one dataset can skip the row groups and pages of the others.
    records = records.selectExpr(
        "dataset", "file_path", "place AS row_no", "record"
    ).sortWithinPartitions("dataset")
    records, columns, _ = run_concurrently(
        store.spark,
        lambda: materialize(records, "accepted-rows"),
        lambda: materialize(
            semi_join_keys(exports.columns, valid_paths), "accepted-columns"
        ),
        lambda: store.write_table("left_out", report.where("status != 'ok'")),
    )

    def assemble(name: str) -> DataFrame:
        predicate = f"dataset = {string(name)}"
        return _assemble_dataset(
            records.where(predicate),
            columns.where(predicate),
            descriptors[name],
            get_dataset_store(store, name),
        )

    datasets = run_concurrently(
        store.spark, *(partial(assemble, name) for name in descriptors)
    )
    return union_by_name(datasets or [_to_array_columns(records, Descriptor([]), [])])


def get_dataset_store(store: Store, name: str) -> Store:
    return store.child(f"dataset-{quote(name, safe='')}")


def _assemble_dataset(
    records: DataFrame, columns: DataFrame, descriptor: Descriptor, store: Store
) -> DataFrame:
    inputs = {
        f"scaled_{index}": f"{cell(name)}.number"
        for index, name in enumerate(descriptor.feature_columns)
    }
    records = with_columns(records, **inputs)
    scaler = Scaler.fit(records, list(inputs))
    typed_exprs = typed_column_exprs(columns)
    store.write_document(
        "scales",
        Scaler(
            dict(zip(descriptor.feature_columns, scaler.columns.values()))
        ).to_document(),
    )

    scaled_df = scaler.transform(records)
    table = store.write_table(
        "table", _to_wide_table(scaled_df, typed_exprs, descriptor, list(inputs))
    )
    if descriptor.statistical or descriptor.custom:
        store.write_summary("statistics", descriptor.summary_features(table))
    return _to_array_columns(scaled_df, descriptor, list(inputs))


def _to_wide_table(
    df: DataFrame, exprs: dict[str, str], descriptor: Descriptor, scaled_cols: list[str]
) -> DataFrame:
    """Select the declared columns, all other source columns, `<feature>_scaled`, row lineage and temporal features.

    Features and the source columns of statistics are numeric. Other column types are inferred from all their values.
    """
    numeric_cols = [*descriptor.feature_columns, *descriptor.statistical.values()]
    base = (
        {descriptor.timestamp_column: _timestamp_expr(descriptor)}
        if descriptor.timestamp_column in exprs
        else {}
    )
    base |= {name: f"{cell(name)}.number" for name in numeric_cols if name is not None}
    base |= {
        name: exprs[name]
        for name in (*descriptor.target_columns, *exprs)
        if name in exprs.keys() - base.keys()
    }
    derived = {
        f"{name}_scaled": column
        for name, column in zip(descriptor.feature_columns, scaled_cols)
    }
    derived |= {"file_path": "file_path", "row_no": "row_no"}
    derived |= descriptor.time_parts(base.get(descriptor.timestamp_column))
    return df.selectExpr(
        *alias_expressions(
            dict(
                zip(
                    deduplicate_names([*base, *derived]),
                    [*base.values(), *derived.values()],
                )
            )
        )
    )


def _to_array_columns(
    df: DataFrame, descriptor: Descriptor, scaled_cols: list[str]
) -> DataFrame:
    features = list(map(cell, descriptor.feature_columns))
    targets = list(map(cell, descriptor.target_columns))
    text_exprs = (
        f"IF({target}.number IS NULL, {target}.text, NULL)" for target in targets
    )
    return df.selectExpr(
        "dataset",
        "file_path",
        "row_no",
        f"{_timestamp_expr(descriptor)} AS taken_at",
        f"CAST({array(f'{feature}.number' for feature in features)} AS ARRAY<DOUBLE>) AS features",
        f"{vector(scaled_cols)} AS scaled",
        f"CAST({array(f'{target}.number' for target in targets)} AS ARRAY<DOUBLE>) AS target_numbers",
        f"CAST({array(text_exprs)} AS ARRAY<STRING>) AS target_texts",
    )


def _timestamp_expr(descriptor: Descriptor) -> str:
    return text.timestamp(f"{cell(descriptor.timestamp_column)}.text", allow_date=True)
