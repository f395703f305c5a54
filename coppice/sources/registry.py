"""Model registry backed by a model version table and a tree table.

Both tables grow with the number of training runs, not with data volume. Versions are looked up in memory, and only the
trees a job needs are collected to the driver, always with a size check.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import Hyperparameters
from coppice.forest import MAX_NODES, Forest
from coppice.operators.features import DEFAULT_FILL_VALUES
from coppice.runtime import (
    collect_small,
    run_concurrently,
    fetch_small,
    create_local_df,
)
from coppice.sources.tables import SCHEMAS, read_table
from coppice.sources.warehouse import Warehouse

CHAMPION = "Champion"
VERSIONS = "model_versions"
TREES = "forest_trees"
INPUT_EXAMPLES = "input_examples"
EXAMPLE_ROWS = 5
OUTPUT_TYPE = "struct<prediction:int,probability:double>"
# Columns that `ModelStore.register` writes in addition to the base version table schema.
_MODEL_METADATA_COLUMNS = "signature array<struct<name string, position int, type string>>, output_type string, fills map<string, double>"


class ModelVersion(NamedTuple):
    """A registered model version. Empty `input_types` accepts any numeric type; empty `fills` uses the defaults."""

    version_id: int
    model_name: str
    model_version: str
    is_champion: bool
    input_names: tuple[str, ...]
    input_types: tuple[str, ...] = ()
    fills: tuple[tuple[str, float], ...] = ()


class VersionSelection(NamedTuple):
    """The version to serve and the reason it was selected: 'pinned', 'champion' or 'latest'."""

    version: ModelVersion
    chosen_by: str


class Registry:
    """Read-only access to registered models."""

    def __init__(self, versions: DataFrame, trees: DataFrame):
        self.versions = versions
        self.trees = trees

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Registry:
        return cls(
            read_table(spark, data_dir, VERSIONS), read_table(spark, data_dir, TREES)
        )

    @cached_property
    def entries(self) -> list[ModelVersion]:
        """All versions, sorted numerically so that '10' comes after '9'."""
        versions = (
            ModelVersion(
                *(row[name] for name in ModelVersion._fields[:3]),
                is_champion=CHAMPION in (row["aliases"] or ()),
                input_names=tuple(row["input_names"]),
                input_types=tuple(
                    field["type"] for field in row.get("signature") or ()
                ),
                fills=tuple(row.get("fills") or ()),
            )
            for row in fetch_small(self.versions.drop("created_at")).to_pylist()
        )
        return sorted(
            versions,
            key=lambda version: (int(version.model_version), version.version_id),
        )

    def names(self) -> DataFrame:
        """Return a broadcast lookup table of `version_id`, `model_name`, `model_version` and `is_champion`."""
        schema = "version_id bigint, model_name string, model_version string, is_champion boolean"
        return F.broadcast(
            create_local_df(
                self.versions.sparkSession,
                (version[:4] for version in self.entries),
                schema,
            )
        )

    def newest_first(self, model_name: str) -> list[ModelVersion]:
        return [
            version
            for version in reversed(self.entries)
            if version.model_name == model_name
        ]

    def find(self, model_name: str, model_version: str) -> ModelVersion | None:
        return {
            version.model_version: version for version in self.newest_first(model_name)
        }.get(model_version)

    def latest(self, model_name: str) -> ModelVersion | None:
        return next(iter(self.newest_first(model_name)), None)

    def champion(self, model_name: str) -> ModelVersion | None:
        return next(
            (
                version
                for version in self.newest_first(model_name)
                if version.is_champion
            ),
            None,
        )

    def choose(
        self, model_name: str, pinned_version: str | None = None
    ) -> VersionSelection | None:
        """Select the pinned version, else the Champion, else the latest. Return None if the pin is not registered."""
        if pinned_version is not None:
            candidates = {"pinned": self.find(model_name, pinned_version)}
        else:
            candidates = {
                "champion": self.champion(model_name),
                "latest": self.latest(model_name),
            }
        return next(
            (
                VersionSelection(version, reason)
                for reason, version in candidates.items()
                if version
            ),
            None,
        )

    def forests(self, versions: Iterable[ModelVersion | None]) -> dict[int, Forest]:
        """Load the forests for `versions`, keyed by `version_id`. Versions with no stored trees are skipped."""
        return load_forests(
            self.trees,
            {
                version.version_id: version.input_names
                for version in versions
                if version
            },
        )

    def forests_in_groups(self) -> Iterator[dict[int, Forest]]:
        """Yield all saved forests in groups that fit the broadcast limit. Always yields at least one group."""
        node_counts = dict(
            collect_small(self.trees.groupBy("version_id").agg(F.sum(F.size("nodes"))))
        )
        group, group_node_count = [], 0
        for version in (
            version for version in self.entries if version.version_id in node_counts
        ):
            if group and group_node_count + node_counts[version.version_id] > MAX_NODES:
                yield self.forests(group)
                group, group_node_count = [], 0
            group.append(version)
            group_node_count += node_counts[version.version_id]
        yield self.forests(group)


class ModelStore:
    """A writable registry in a job's own schema, used to register versions and reassign aliases."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def copy_from(self, registry: Registry) -> ModelStore:
        """Initialize the store with another registry's models."""
        run_concurrently(
            self.warehouse.spark,
            [
                lambda: self.warehouse.save_table(TREES, registry.trees),
                lambda: self.warehouse.save_table(VERSIONS, registry.versions),
            ],
        )
        return self

    def registry(self) -> Registry:
        """Return a read-only snapshot of the store."""
        return Registry(self._table(VERSIONS), self._table(TREES))

    def register(
        self,
        model_name: str,
        forest: Forest,
        hyperparameters: Hyperparameters,
        run_id: str,
        train: DataFrame | None = None,
        fills: Mapping[str, float] = DEFAULT_FILL_VALUES,
    ) -> ModelVersion:
        """Register a forest as the model's next version, with its hyperparameters and feature fill values.

        If `train` is given, the signature is inferred from it and five of its rows are saved as an input example.
        Registration is idempotent: a second call with the same `run_id` returns the existing version. The version row
        is written last, so an interrupted call registers nothing.
        """
        spark = self.warehouse.spark
        registry = self.registry()
        version_id = stable_id(model_name, run_id)
        if existing := next(
            (
                version
                for version in registry.entries
                if version.version_id == version_id
            ),
            None,
        ):
            return existing
        latest = registry.latest(model_name)
        next_version = str(int(latest.model_version) + 1 if latest else 1)

        signature = []
        version_key = {"version_id": version_id}
        if train is not None:
            inputs = train.select(*forest.input_names)
            signature = [
                (name, position, dtype)
                for position, (name, dtype) in enumerate(inputs.dtypes)
            ]
            example = inputs.limit(EXAMPLE_ROWS).select(
                F.to_json(F.struct("*")).alias("payload")
            )
            self.warehouse.append_once(INPUT_EXAMPLES, example, version_key)
        self.warehouse.append_once(
            TREES, forest_to_df(spark, forest, version_id), version_key
        )
        row = (
            version_id,
            model_name,
            next_version,
            [],
            forest.input_names,
            *hyperparameters,
            None,
            signature,
            OUTPUT_TYPE,
            fills,
        )
        version_df = create_local_df(
            spark, [row], f"{SCHEMAS[VERSIONS]}, {_MODEL_METADATA_COLUMNS}"
        )
        self.warehouse.append(
            VERSIONS, version_df.withColumn("created_at", F.current_timestamp())
        )
        return self.registry().find(model_name, next_version)

    def promote(self, versions: Iterable[ModelVersion]) -> None:
        """Make each version the only Champion of its model, leaving other aliases unchanged."""
        versions = list(versions)
        if not versions:
            return
        without_champion = F.array_remove("aliases", CHAMPION)
        with_champion = F.array_append(
            F.coalesce(without_champion, F.array()), CHAMPION
        )
        aliases = (
            F.when(
                F.col("version_id").isin([version.version_id for version in versions]),
                with_champion,
            )
            .when(
                F.col("model_name").isin([version.model_name for version in versions]),
                without_champion,
            )
            .otherwise(F.col("aliases"))
        )
        self.warehouse.save_table(
            VERSIONS, self._table(VERSIONS).withColumn("aliases", aliases)
        )

    def _table(self, table: str) -> DataFrame:
        return self.warehouse.load_or_empty(table, SCHEMAS[table])


def stable_id(*names: str | int) -> int:
    """Hash `names` into a deterministic, non-negative 64-bit ID."""
    return int.from_bytes(hashlib.sha256(repr(names).encode()).digest()[:8], "big") >> 1


def forest_to_df(spark: SparkSession, forest: Forest, version_id: int = 0) -> DataFrame:
    """Convert a forest to a DataFrame with the tree table's schema."""
    trees = pa.table(
        {
            "tree_no": pa.array(range(1, forest.tree_count + 1), pa.int32()),
            "nodes": forest.to_nodes(),
        }
    )
    version_col = F.lit(version_id).cast("bigint")
    return spark.createDataFrame(trees).select(
        F.xxhash64(version_col, "tree_no").alias("tree_id"),
        version_col.alias("version_id"),
        "tree_no",
        "nodes",
    )


def load_forests(
    trees: DataFrame, signatures: Mapping[int, Sequence[str]]
) -> dict[int, Forest]:
    """Load forests from a tree table. `signatures` maps each requested `version_id` to its input names."""
    selected_trees = trees.filter(F.col("version_id").isin(list(signatures)))
    nodes = selected_trees.selectExpr(
        "version_id", "tree_no", "tree_id", "posexplode(nodes) AS (position, node)"
    )
    return collect_forests(nodes.selectExpr("* EXCEPT (node)", "node.*"), signatures)


def collect_forests(
    nodes: DataFrame, signatures: Mapping[int, Sequence[str]]
) -> dict[int, Forest]:
    """Collect node rows into forests keyed by `version_id`. Fails if the node count exceeds the broadcast limit."""
    sort_keys = [
        (column, "ascending")
        for column in ("version_id", "tree_no", "tree_id", "position")
    ]
    node_table = fetch_small(nodes, MAX_NODES).sort_by(sort_keys)
    version_ids = node_table["version_id"]
    return {
        version_id: Forest.from_nodes(
            node_table.filter(pc.equal(version_ids, version_id)), signatures[version_id]
        )
        for version_id in version_ids.unique().to_pylist()
    }
