"""Derive capture file labels from the folder layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions import text
from coilwatch.functions.literals import string
from coilwatch.operators.frames import aggregate, with_columns, create_local_df
from coilwatch.sources.tables import SCHEMAS, has_table, read_table

INTERNAL = "internal_fault"
TRANSIENT = "transient_disturbance"
TRANSFORMER_TYPES = ("ispar_exciting", "ispar_series", "power_transformer")
LABELS = ("transformer_type", "fault_category", "fault_class", "fault_subclass")

# Default mapping from class folder to class name, used when the data folder has no `class_folders` table.
STANDARD_CLASSES = {
    INTERNAL: {
        "Class1": "Phase_A_to_Ground",
        "Class2": "Phase_B_to_Ground",
        "Class3": "Phase_C_to_Ground",
        "Class4": "Phase_AB_to_Ground",
        "Class5": "Phase_AC_to_Ground",
        "Class6": "Phase_BC_to_Ground",
        "Class7": "Phase_ABC_to_Ground",
        "Class8": "Phase_AB",
        "Class9": "Phase_AC",
        "Class10": "Phase_BC",
        "Class11": "Phase_ABC",
        "tt": "Turn_to_Turn_Fault",
        "ww": "Winding_to_Winding_Fault",
    },
    TRANSIENT: {
        "capacitor switching": "Capacitor_Switching",
        "external fault with CT saturation": "External_Fault_CT_Saturation",
        "ferroresonance": "Ferroresonance",
        "magnetising inrush": "Magnetizing_Inrush",
        "non-linear load switching": "Nonlinear_Load_Switching",
        "sympathetic inrush": "Sympathetic_Inrush",
    },
}

# Expected folder layout. Group 1 is the transformer unit of an internal fault, and group 2 is the class folder.
_LAYOUT = string(
    r"\A(?:internal faults/(ispar exciting|ispar series|power) transformer internal faults|transient disturbances)"
    r"/([^/]+)/[^/]*\.txt\z"
)
IS_REGISTERED = f"file_path RLIKE {_LAYOUT}"


def read_class_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "class_folders"):
        return read_table(spark, data_dir, "class_folders")
    rows = [
        (folder, category, name)
        for category, names in STANDARD_CLASSES.items()
        for folder, name in names.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["class_folders"])


def with_labels(df: DataFrame, class_folders: DataFrame) -> DataFrame:
    """Filter to rows whose `file_path` matches the layout, and add the four label columns after it.

    An unmapped class folder uses its own name as the class name, title-cased for transient disturbances.
    """
    class_lookup = class_folders.selectExpr(
        "folder AS fault_subclass", "fault_category", "fault_class"
    )
    title_case_expr = text.title_case("replace(fault_subclass, ' ', '_')")
    labelled = with_columns(
        _parse_layout_paths(df).join(
            class_lookup, ["fault_subclass", "fault_category"], "left"
        ),
        fault_class=f"coalesce(fault_class, IF(fault_category = '{INTERNAL}', fault_subclass, {title_case_expr}))",
    )
    return labelled.selectExpr(
        "file_path", *LABELS, f"* EXCEPT (file_path, {', '.join(LABELS)})"
    )


def file_registry(files: DataFrame, class_folders: DataFrame) -> DataFrame:
    """Return the labels and size in bytes of every file in the layout, valid or not. Raw files are not opened."""
    size_expr = (
        "file_size"
        if "file_size" in files.columns
        else "bigint(octet_length(content)) AS file_size"
    )
    return with_labels(files.selectExpr("file_path", size_expr), class_folders)


def select_files(
    registry: DataFrame, limit: int | None = None, **labels: str | None
) -> DataFrame:
    """Filter to files matching all non-None labels. A positive `limit` keeps the first files in path order."""
    for name, value in labels.items():
        if value is not None:
            registry = registry.where(F.col(name) == value)
    return registry.orderBy("file_path").limit(limit) if limit else registry


def registry_counts(files: DataFrame) -> DataFrame:
    """Return one row counting the files in the layout in total, by category and by transformer type."""
    return aggregate(
        _parse_layout_paths(files),
        [],
        total_files="count(1)",
        internal_faults=f"count_if(fault_category = '{INTERNAL}')",
        transient_disturbances=f"count_if(fault_category = '{TRANSIENT}')",
        **{
            name: f"count_if(transformer_type = '{name}')" for name in TRANSFORMER_TYPES
        },
    )


def infer_labels_from_path(files: DataFrame) -> DataFrame:
    """Infer transformer type and category from keywords anywhere in the path, even for files outside the layout."""
    return files.selectExpr(
        "file_path",
        """CASE WHEN contains(lower(file_path), 'ispar exciting') THEN 'ispar_exciting'
                WHEN contains(lower(file_path), 'ispar series') THEN 'ispar_series'
                ELSE 'power_transformer' END AS transformer_type""",
        f"IF(contains(lower(file_path), 'internal faults'), '{INTERNAL}', '{TRANSIENT}') AS fault_category",
    )


def _parse_layout_paths(df: DataFrame) -> DataFrame:
    unit_expr = f"regexp_extract(file_path, {_LAYOUT}, 1)"
    return with_columns(
        df.where(IS_REGISTERED),
        transformer_type=f"IF({unit_expr} IN ('', 'power'), 'power_transformer', replace({unit_expr}, ' ', '_'))",
        fault_category=f"IF({unit_expr} = '', '{TRANSIENT}', '{INTERNAL}')",
        fault_subclass=f"regexp_extract(file_path, {_LAYOUT}, 2)",
    )
