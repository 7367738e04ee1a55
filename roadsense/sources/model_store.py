"""Saved closure models, keyed by the data they were trained on.

A model lives in ``<root>/<fingerprint>/model-<id>``, where the fingerprint
covers the input files (path, size, modification time) and the training
settings.  An empty ``_committed-<id>`` marker is written only after the
model is complete, so a reader never loads a half-written model.  Nothing is
deleted or renamed.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def input_fingerprint(spark: SparkSession, paths: list[str], settings) -> str:
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        for st in fs.listStatus(p):
            parts.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    raw = json.dumps([sorted(parts), repr(settings)], sort_keys=True).encode()
    return hashlib.sha1(raw).hexdigest()[:20]


def find_committed(spark: SparkSession, folder: str) -> str | None:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    ids = sorted(st.getPath().getName()[len("_committed-"):] for st in fs.listStatus(p)
                 if st.getPath().getName().startswith("_committed-"))
    return f"{folder}/model-{ids[0]}" if ids else None


def save_committed(spark: SparkSession, folder: str, model: PipelineModel, meta: dict) -> str:
    mid = uuid.uuid4().hex
    path = f"{folder}/model-{mid}"
    model.write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")
    fs, _ = _fs(spark, folder)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_committed-{mid}"), False).close()
    return path


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """A saved pipeline and what was noted with it, its own folder (``path``) included."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0]) | {"path": path}
    return PipelineModel.load(f"{path}/pipeline"), meta


def promote(spark: SparkSession, registry: str, model: PipelineModel, meta: dict) -> str:
    """Save a model as the one that :func:`load_promoted` gives from now on; earlier ones stay."""
    return save_committed(spark, f"{registry}/{time.time_ns():020d}", model, meta)


def load_promoted(spark: SparkSession, registry: str) -> tuple[PipelineModel, dict]:
    fs, p = _fs(spark, registry)
    turns = sorted((st.getPath().getName() for st in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    for turn in turns:
        if path := find_committed(spark, f"{registry}/{turn}"):
            return load(spark, path)
    raise FileNotFoundError(f"no model is promoted under {registry}")
