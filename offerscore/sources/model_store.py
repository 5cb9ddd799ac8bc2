"""Store models as three Parquet tables in one folder: ``model_versions``, ``model_splits`` and ``model_leaves``."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerscore.model import PRODUCTION_VERSION, Leaf, Split, TreeModel, build_trees
from offerscore.schema import TABLE_SCHEMAS
from offerscore.sources.files import exists
from offerscore.sources.tables import local_table, table_path

# Models become part of the query plan, so their size is checked when they are loaded.
MAX_MODEL_ROWS = 200_000

_TABLES = ("model_versions", "model_splits", "model_leaves")


def load_models(
    spark: SparkSession, folder: str, versions: Sequence[str] | None = None
) -> dict[str, TreeModel]:
    """Load the given versions (all by default), keyed by version. Raise on incomplete trees or unknown features."""
    df = _read(spark, folder, *_TABLES)
    if versions is not None:
        df = df.where(col("model_version").isin(list(versions)))
    records = df.coalesce(1).limit(MAX_MODEL_ROWS + 1).toArrow().to_pylist()
    if len(records) > MAX_MODEL_ROWS:
        raise ValueError(
            f"The models in {folder} have over {MAX_MODEL_ROWS} nodes; load fewer versions at once"
        )

    metadata, nodes = {}, defaultdict(list)
    for record in records:
        if record["tree_no"] is None:
            metadata[record["model_version"]] = record
        else:
            nodes[record["model_version"]].append(record)
    missing_versions = [
        version for version in versions or () if version not in metadata
    ]
    if missing_versions:
        raise ValueError(
            f"{folder} holds no model version {', '.join(missing_versions)}"
        )
    return {
        version: TreeModel(
            version,
            row["model_name"],
            row["model_type"],
            row["base_score"],
            build_trees(nodes[version]),
        )
        for version, row in sorted(metadata.items())
    }


def load_model(
    spark: SparkSession, folder: str, version: str = PRODUCTION_VERSION
) -> TreeModel:
    """Load a single model, defaulting to the production version."""
    return load_models(spark, folder, [version])[version]


def save_model(spark: SparkSession, folder: str, model: TreeModel) -> None:
    """Append a new version to the model tables. Raise if any of them already contains it.

    The version row is written last, so readers never see a partially written model.
    """
    nodes = list(model.nodes())
    tables = {
        "model_splits": [
            (
                model.version,
                tree_no,
                node.node_no,
                node.feature,
                node.threshold,
                node.left.node_no,
                node.right.node_no,
            )
            for tree_no, node in nodes
            if isinstance(node, Split)
        ],
        "model_leaves": [
            (model.version, tree_no, node.node_no, node.value)
            for tree_no, node in nodes
            if isinstance(node, Leaf)
        ],
        "model_versions": [
            (model.version, model.name, model.model_type, model.base_score)
        ],
    }
    version_filter = col("model_version") == model.version
    for name in tables:
        if (
            exists(spark, table_path(folder, name))
            and not _read(spark, folder, name).where(version_filter).isEmpty()
        ):
            raise ValueError(
                f"{name} in {folder} already holds model version {model.version}"
            )
    for name, rows in tables.items():
        local_table(spark, rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode(
            "append"
        ).parquet(table_path(folder, name))


def _read(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the named tables in a single scan, filling columns missing from a table with nulls."""
    columns = dict.fromkeys(
        column for name in names for column in TABLE_SCHEMAS[name].split(", ")
    )
    return spark.read.schema(", ".join(columns)).parquet(
        *(table_path(folder, name) for name in names)
    )
