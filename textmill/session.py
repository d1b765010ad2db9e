"""Session helpers: a local session for development and the shared work folder.

Jobs that write intermediate tables or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without such a
setting gets a private folder of its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "textmill") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a fresh folder, which is also registered as its checkpoint
    folder; a cluster session without it is an error, because a machine-local
    folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="textmill-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run's intermediate table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """The fixed output folder of a named job under the shared folder; reruns replace it."""
    base = spark.conf.get("textmill.output.dir", None) or f"{shared_dir(spark)}/outputs"
    return f"{base.rstrip('/')}/{name}"
