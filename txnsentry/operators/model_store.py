"""Stored forests: choose, load, save and check models kept as tables.

A model location is a folder with three Parquet tables:

* ``settings``: one row per model (id, training time, tree count, sample
  size, contamination, threshold, training rows, seed);
* ``features``: ``(model_id, position, feature)``, the ordered manifest;
* ``nodes``: ``(model_id, tree_id, node_id, feature, split, size)``.

Loading fails, naming the part, when any of the three is missing for the
model, so a job never scores with a partial model.  New versions are appended
with a fresh ``model_id`` and a later ``trained_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.operators.forest import ForestError, ForestModel, collect_nodes, node_bound

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("random_seed", T.IntegerType()),
    ]
)
MODEL_SCHEMA = T.StructType(
    SETTINGS_SCHEMA.fields[:6]
    + [T.StructField("features", T.ArrayType(T.StringType()))]
    + SETTINGS_SCHEMA.fields[6:]
)
PARTS = ("settings", "features", "nodes")


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model location lacks a part, or lacks the model."""


def choose_model_id(models: DataFrame, model_id: int | None = None, rank: int = 1) -> int:
    """``model_id`` if given, else the ``rank``-th newest by ``trained_at``."""
    if model_id is not None:
        return int(model_id)
    rows = models.orderBy(F.col("trained_at").desc(), F.col("model_id").desc()).limit(rank).collect()
    if len(rows) < rank:
        raise ModelNotFoundError(f"need at least {rank} stored models, found {len(rows)}")
    return int(rows[rank - 1].model_id)


def model_from_tables(models: DataFrame, nodes: DataFrame, model_id: int | None = None,
                      rank: int = 1) -> ForestModel:
    """Load one model from a models table and a nodes table (newest by default).

    The models table has one row per stored version, so it is read whole in
    one pass; the chosen model's nodes are fetched under their size bound.
    """
    versions = sorted((r.asDict() for r in models.collect()),
                      key=lambda r: (r["trained_at"], r["model_id"]), reverse=True)
    if model_id is None:
        if len(versions) < rank:
            raise ModelNotFoundError(f"need at least {rank} stored models, found {len(versions)}")
        meta = versions[rank - 1]
    else:
        found = [r for r in versions if r["model_id"] == int(model_id)]
        if not found:
            raise ModelNotFoundError(f"model {model_id} is not in the models table")
        meta = found[0]
    mid = int(meta["model_id"])
    n_trees, sample_size = int(meta["n_trees"]), int(meta["sample_size"])
    frame = collect_nodes(nodes.where(F.col("model_id") == mid), n_trees, sample_size)
    if frame.empty:
        raise ModelNotFoundError(f"model {mid} has no nodes")
    return ForestModel(
        features=list(meta["features"] or []), n_trees=n_trees, sample_size=sample_size,
        threshold=meta["threshold"], nodes=frame, model_id=mid,
        contamination=meta["contamination"], training_rows=meta["training_rows"],
        random_seed=meta["random_seed"], trained_at=meta["trained_at"],
    )


def models_from_tables(models: DataFrame, nodes: DataFrame) -> dict[int, ForestModel]:
    """Every stored model, from one pass over the models and one over the nodes.

    The nodes fetched are bounded by the sum of the models' own size bounds.
    """
    metas = [r.asDict() for r in models.collect()]
    bound = sum(node_bound(m["n_trees"], m["sample_size"]) for m in metas)
    ids = [int(m["model_id"]) for m in metas]
    frame = collect_nodes(nodes.where(F.col("model_id").isin(ids)).withColumnRenamed("model_id", "tree_model"),
                          0, 0, extra=("tree_model",), bound=bound)
    out = {}
    for meta in metas:
        mid = int(meta["model_id"])
        mine = frame[frame["tree_model"] == mid].drop(columns=["tree_model"]).reset_index(drop=True)
        if mine.empty:
            raise ModelNotFoundError(f"model {mid} has no nodes")
        out[mid] = ForestModel(
            features=list(meta["features"] or []), n_trees=int(meta["n_trees"]),
            sample_size=int(meta["sample_size"]), threshold=meta["threshold"], nodes=mine, model_id=mid,
            contamination=meta["contamination"], training_rows=meta["training_rows"],
            random_seed=meta["random_seed"], trained_at=meta["trained_at"],
        )
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class ModelStore:
    """Versioned forests kept as three Parquet tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def part(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _read(self, name: str) -> DataFrame:
        path = self.part(name)
        if not _exists(self.spark, path):
            raise ModelNotFoundError(f"model location {self.location} lacks its {name} table ({path})")
        return self.spark.read.parquet(path)

    def save_tables(self, models: DataFrame, nodes: DataFrame) -> None:
        """Append models (with their feature lists) and their nodes."""
        settings = models.select(*[F.col(f.name).cast(f.dataType) for f in SETTINGS_SCHEMA.fields])
        features = models.select(
            F.col("model_id").cast("long"),
            F.posexplode("features").alias("position", "feature"),
        ).select("model_id", (F.col("position") + 1).cast("int").alias("position"), "feature")
        node_rows = nodes.select(
            F.col("model_id").cast("long"), F.col("tree_id").cast("int"), F.col("node_id").cast("long"),
            F.col("feature").cast("string"), F.col("split").cast("double"), F.col("size").cast("long"),
        )
        # Nodes first and settings last: a model is visible only once complete.
        node_rows.write.mode("append").parquet(self.part("nodes"))
        features.write.mode("append").parquet(self.part("features"))
        settings.write.mode("append").parquet(self.part("settings"))

    def next_model_id(self) -> int:
        if not _exists(self.spark, self.part("settings")):
            return 1
        top = self._read("settings").agg(F.max("model_id")).first()[0]
        return 1 if top is None else int(top) + 1

    def latest_trained_at(self):
        if not _exists(self.spark, self.part("settings")):
            return None
        return self._read("settings").agg(F.max("trained_at")).first()[0]

    def save(self, model: ForestModel, trained_at: dt.datetime | None = None) -> ForestModel:
        """Save a model as a new version and return it with its id and time."""
        mid = self.next_model_id()
        when = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        latest = self.latest_trained_at()
        if latest is not None and when <= latest:
            when = latest + dt.timedelta(seconds=1)
        model = ForestModel(**{**model.__dict__, "model_id": mid, "trained_at": when, "_scorer": None})
        row = model.settings_row()
        models = self.spark.createDataFrame([row], MODEL_SCHEMA)
        nodes = self.spark.createDataFrame(model.nodes.assign(model_id=mid)[
            ["model_id", "tree_id", "node_id", "feature", "split", "size"]],
            "model_id long, tree_id int, node_id long, feature string, split double, size long")
        self.save_tables(models, nodes)
        return model

    def models(self) -> DataFrame:
        """The stored models in the ``forest_models`` shape."""
        settings = self._read("settings")
        features = self._read("features")
        lists = features.groupBy("model_id").agg(
            F.sort_array(F.collect_list(F.struct("position", "feature"))).alias("_f")
        ).select("model_id", F.col("_f.feature").alias("features"))
        return settings.join(lists, "model_id", "left").select(*[f.name for f in MODEL_SCHEMA.fields])

    def nodes(self) -> DataFrame:
        return self._read("nodes")

    def load(self, model_id: int | None = None, rank: int = 1) -> ForestModel:
        """Load one model; every part must be present and hold the model."""
        settings = self._read("settings")
        features = self._read("features")
        nodes = self._read("nodes")
        mid = choose_model_id(settings, model_id, rank)
        if features.where(F.col("model_id") == mid).limit(1).count() == 0:
            meta = settings.where(F.col("model_id") == mid).select("model_id").collect()
            if not meta:
                raise ModelNotFoundError(f"model {mid} is not stored in {self.location}")
            raise ModelNotFoundError(f"model {mid} has no feature order in {self.part('features')}")
        if nodes.where(F.col("model_id") == mid).limit(1).count() == 0:
            raise ModelNotFoundError(f"model {mid} has no nodes in {self.part('nodes')}")
        wanted = settings.where(F.col("model_id") == mid).select("n_trees").first()[0]
        stored = nodes.where(F.col("model_id") == mid).select("tree_id").distinct().count()
        if stored != wanted:
            raise ModelNotFoundError(f"model {mid} has {stored} of its {wanted} trees in {self.part('nodes')}")
        model = model_from_tables(self.models(), nodes, mid)
        try:
            model.node_arrays()
        except ForestError as broken:
            raise ModelNotFoundError(f"model {mid} in {self.part('nodes')} can't be used: {broken}") from broken
        return model
