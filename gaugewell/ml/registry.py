"""The model registry: numbered versions, their aliases and their trees.

Versions trained by this package are saved as Spark ML pipelines, which plain Spark can load from
the version's `model_path`. Their trees are also stored as node rows, the only format available for
imported versions.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    equal_null,
    lit,
    max_by,
    struct,
    when,
)

from gaugewell.functions.numbers import finite
from gaugewell.functions.times import timestamp_or_now
from gaugewell.ml.forest import Forest, Scorer
from gaugewell.ml.learning import FittedForest
from gaugewell.operators.frames import literal_rows
from gaugewell.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    MODEL_VERSION,
    STRING,
    TREE_NODE,
    build_schema,
)
from gaugewell.sources import files
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.versioned import VersionedTable

CHAMPION = "champion"

MODEL_INPUT_SCHEMA = build_schema(**dict.fromkeys(FEATURES, DOUBLE))
MODEL_OUTPUT_SCHEMA = build_schema(is_anomaly=INT, anomaly_score=DOUBLE)
_MODEL_ARTIFACT_COLUMNS = ("model_path", "input_schema", "output_schema")
_REGISTERED_VERSION_SCHEMA = build_schema(
    MODEL_VERSION, **dict.fromkeys(_MODEL_ARTIFACT_COLUMNS, STRING)
)


class Promotion(StrEnum):
    """How to select the champion: the newest version, or the one with the best test ROC AUC."""

    NEWEST = "newest"
    BEST_AUC = "best_auc"


def version_number() -> Column:
    """Cast the version to a number. It is stored as a string, where 999 would sort after 1000."""
    return col("model_version").cast("long")


def has_alias(alias: str) -> Column:
    """Return whether a version has this exact alias."""
    return array_contains("aliases", alias).eqNullSafe(True)


def resolve_alias(versions: DataFrame, model_name: str, alias: str = CHAMPION) -> Row:
    """Return the model version with the given alias; raises `LookupError` if there is none."""
    version = versions.filter(
        (col("model_name") == model_name) & has_alias(alias)
    ).first()
    if version is None:
        raise LookupError(f"no version of model {model_name!r} has the alias {alias!r}")
    return version


def load_forest(
    versions: DataFrame, nodes: DataFrame, model_name: str, alias: str = CHAMPION
) -> Forest:
    """Load the forest for an alias from the `versions` and `nodes` tables."""
    version_id = resolve_alias(versions, model_name, alias).version_id
    return Forest.load(nodes.filter(col("version_id") == version_id))


def plan_promotions(
    versions: DataFrame, rule: Promotion = Promotion.NEWEST
) -> DataFrame:
    """Return the version selected by `rule` and the current champion for each model.

    A missing or non-finite AUC ranks last, and ties go to the newer version.
    """
    version_no = version_number()
    rank = (
        version_no
        if rule == Promotion.NEWEST
        else struct(finite("test_auc"), version_no)
    )
    models = versions.groupBy("model_name").agg(
        count("*").alias("versions"),
        max_by(version_no, rank).alias("champion_version"),
        max_by("version_id", rank).alias("champion_version_id"),
        F.max(when(has_alias(CHAMPION), version_no)).alias("previous_version"),
    )
    return models.withColumn(
        "moved", ~equal_null("previous_version", "champion_version")
    )


@dataclass(frozen=True)
class ModelRegistry:
    """A directory-backed model registry. Supports only one writer at a time."""

    spark: SparkSession
    path: str

    @property
    def versions(self) -> VersionedTable:
        """The versions table, with one row per model version."""
        path = f"{self.path}/model_versions"
        return VersionedTable(
            self.spark, path, _REGISTERED_VERSION_SCHEMA, ("version_id",)
        )

    def adopt(self, versions: DataFrame, nodes: DataFrame | None = None) -> None:
        """Import another registry's versions, and optionally their trees, into a new registry."""
        if nodes is not None:
            nodes.write.partitionBy("version_id").parquet(f"{self.path}/model_nodes")
        null_artifact_cols = dict.fromkeys(
            _MODEL_ARTIFACT_COLUMNS, lit(None).cast("string")
        )
        self.versions.merge(versions.withColumns(null_artifact_cols))

    def register(
        self,
        model_name: str,
        forest: FittedForest,
        env: str,
        test_auc: float | None,
        now: datetime | None = None,
    ) -> int:
        """Save `forest` as the model's next version, without an alias, and return its number.

        Raises `ValueError` if a tree had no training samples, which can happen with tiny datasets.
        """
        latest_no = None
        if self.versions.exists():
            (latest_no,) = (
                self._versions_of(model_name).select(F.max(version_number())).first()
            )
        version_no = (latest_no or 0) + 1
        version_id = uuid.uuid4().int % 2**63
        # Save the model first so that a version is never listed without its artifacts.
        model_path = f"{self.path}/models/{version_id}"
        nodes = forest.save(self.spark, model_path)
        if not nodes.filter(col("weight_0") + col("weight_1") <= 0).isEmpty():
            raise ValueError(
                "the forest has a node without training weight, which has no score"
            )
        self._trees(version_id).append(nodes)
        row = {
            "version_id": version_id,
            "model_name": model_name,
            "model_version": str(version_no),
            "aliases": [],
            "env": env,
            **forest.size._asdict(),
            "test_auc": test_auc,
            "created_at": timestamp_or_now(now),
            "model_path": model_path,
            "input_schema": MODEL_INPUT_SCHEMA.json(),
            "output_schema": MODEL_OUTPUT_SCHEMA.json(),
        }
        self.versions.append(
            literal_rows(self.spark, [row], _REGISTERED_VERSION_SCHEMA)
        )
        return version_no

    def promote(
        self, model_name: str | None = None, rule: Promotion = Promotion.NEWEST
    ) -> DataFrame:
        """Set the champion of one or all models by `rule`; returns the `plan_promotions` result.

        Other aliases are unchanged. Raises `LookupError` if the named model has no versions.
        """
        candidates = (
            self.versions.read()
            if model_name is None
            else self._versions_of(model_name)
        )
        promotions = plan_promotions(candidates, rule)
        model_count, change_count = promotions.select(
            count("*"), count_if("moved")
        ).first()
        if model_name is not None and not model_count:
            raise LookupError(f"model {model_name!r} has no version to promote")
        if change_count:
            self._move_champions(
                promotions.filter("moved").select("model_name", "champion_version")
            )
        return promotions

    def crown(self, model_name: str, version_no: int) -> None:
        """Promote the given version to champion; raises `LookupError` if it doesn't exist."""
        target_df = self._versions_of(model_name).filter(version_number() == version_no)
        if target_df.isEmpty():
            raise LookupError(f"model {model_name!r} has no version {version_no}")
        self._move_champions(target_df.select("model_name", version_number()))

    def resolve(self, model_name: str, alias: str = CHAMPION) -> Row:
        """Return the model version with the given alias; raises `LookupError` if there is none."""
        return resolve_alias(self.versions.read(), model_name, alias)

    def predecessor(self, version: Row) -> Row:
        """Return the latest earlier version with saved trees; raises `LookupError` if none."""
        is_earlier = version_number() < int(version.model_version)
        earlier_versions = self._versions_of(version.model_name).filter(is_earlier)
        for candidate in earlier_versions.orderBy(
            version_number().desc()
        ).toLocalIterator():
            if files.exists(self.spark, self._trees(candidate.version_id).path):
                return candidate
        raise LookupError(
            f"model {version.model_name!r} has no earlier version with trees"
        )

    def load(self, model_name: str, alias: str = CHAMPION) -> Scorer:
        """The forest behind an alias; raises `LookupError` if the alias or trees are missing."""
        return self.load_version(self.resolve(model_name, alias))

    def load_version(self, version: Row) -> Scorer:
        """The forest of a row of `versions`; raises `LookupError` if its trees are missing."""
        if version.model_path is not None:
            return FittedForest.load(self.spark, version.model_path)
        nodes_table = self._trees(version.version_id)
        if not files.exists(self.spark, nodes_table.path):
            raise LookupError(
                f"the trees of version {version.model_version} are missing"
            )
        return Forest.load(nodes_table.read())

    def _move_champions(self, targets: DataFrame) -> None:
        """Reassign the champion alias in one write, given (model name, version number) rows."""
        is_target = version_number() == col("chosen")
        other_aliases = array_remove("aliases", CHAMPION)
        aliases = when(is_target, array_append(other_aliases, CHAMPION)).when(
            ~is_target, other_aliases
        )
        same_model = equal_null("model_name", "promoted")
        joined_df = self.versions.read().join(
            targets.toDF("promoted", "chosen"), same_model, "left"
        )
        self.versions.replace(
            joined_df.withColumn("aliases", aliases.otherwise(col("aliases")))
        )

    def _versions_of(self, model_name: str) -> DataFrame:
        return self.versions.read().filter(col("model_name") == model_name)

    def _trees(self, version_id: int) -> FolderTable:
        path = f"{self.path}/model_nodes/version_id={version_id}"
        return FolderTable(self.spark, path, TREE_NODE)
