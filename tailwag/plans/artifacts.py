"""Where a data set's models, priors and metrics live, and how they are reloaded.

Artifacts are written below the session's shared job folder, one folder
per input data set.  Within a session, prepared tables and fitted models
are kept so that each model is fitted once per data set.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tailwag.plans.inputs import path_exists
from tailwag.session import dataset_folder
from tailwag.sources.sinks import read_json_record, write_json_record
from tailwag.sources.tables import FORMAT_SETTING, table_path

FORMAT = "v1"

_session_cache: dict = {}

PRIOR_SCOPE_SETTING = "tailwag.priorScope"
PRIOR_SCOPES = ("all", "train")


def prior_scope(spark: SparkSession) -> str:
    """Which rows the hour x weekday priors of the models are computed from.

    ``all`` (the default) uses every row before the split, which reproduces
    the published model figures but lets test labels into the features;
    ``train`` uses only each fit's training rows.
    """
    scope = (spark.conf.get(PRIOR_SCOPE_SETTING, "all") or "all").strip().lower()
    if scope not in PRIOR_SCOPES:
        raise ValueError(f"{PRIOR_SCOPE_SETTING} must be one of {PRIOR_SCOPES}, not {scope!r}")
    return scope


def model_folder(spark: SparkSession, model: str) -> str:
    """Folder of a model's artifacts; models fitted with training-only priors are kept apart."""
    return model if prior_scope(spark) == "all" else f"{model}_train_prior"


def path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return dataset_folder(spark, tables_dir, FORMAT, *parts)


def input_files(spark: SparkSession, tables_dir: str, name: str = "bookings") -> list[list]:
    """[path, size, modification time] of each file of an exported table, which change when the table does."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        table_path(tables_dir, name, spark.conf.get(FORMAT_SETTING, "parquet")))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [root] if fs.exists(root) else []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            elif not status.getPath().getName().startswith(("_", ".")):
                found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(found)


def input_version(spark: SparkSession, tables_dir: str) -> str:
    return hashlib.sha1(json.dumps(input_files(spark, tables_dir)).encode()).hexdigest()


def _key(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    return id(spark._jsparkSession), tables_dir.rstrip("/"), prior_scope(spark), name


def cached(spark: SparkSession, tables_dir: str, name: str, build):
    """Build once per (session, data set, prior scope, name) and keep the result while the bookings stay the same.

    A result that is replaced frees the tables it holds in memory, if it has
    a ``release`` method.
    """
    key, version = _key(spark, tables_dir, name), input_version(spark, tables_dir)
    held = _session_cache.get(key)
    if held is None or held[0] != version:
        if held is not None and hasattr(held[1], "release"):
            held[1].release()
        _session_cache[key] = held = (version, build())
    return held[1]


def has(spark: SparkSession, tables_dir: str, name: str) -> bool:
    held = _session_cache.get(_key(spark, tables_dir, name))
    return held is not None and held[0] == input_version(spark, tables_dir)


def forget(spark: SparkSession, tables_dir: str, name: str) -> None:
    _session_cache.pop(_key(spark, tables_dir, name), None)


def mark_version(spark: SparkSession, tables_dir: str, model: str) -> None:
    """Record which bookings a saved model was fitted on."""
    write_json_record(spark, {"bookings": input_version(spark, tables_dir)},
                      path(spark, tables_dir, model_folder(spark, model), "fitted_on"))


def saved_model(spark: SparkSession, tables_dir: str, model: str, current: bool = False) -> PipelineModel | None:
    """The saved model, or None if there is none; with ``current``, also None if the bookings have changed since.

    A model that exists but can't be read raises the error.
    """
    folder = path(spark, tables_dir, model_folder(spark, model))
    if not path_exists(spark, f"{folder}/fitted_on/_SUCCESS"):  # written last
        return None
    if current and read_json_record(spark, f"{folder}/fitted_on") != {"bookings": input_version(spark, tables_dir)}:
        return None
    return PipelineModel.load(f"{folder}/model")
