"""Spark session configuration, shared scratch storage and checkpointing."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya.sources.files import OwnFolder

MAX_CONCURRENT_ACTIONS = 8

# Defaults applied only when the user has not set a value.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The ICU case mappings take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("atalaya").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, used for all day and month boundaries, and apply defaults to unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(32, parallelism(spark))
        )
    }
    for key, value in (PREFERRED_SETTINGS | discovery_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, normally the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="atalaya-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialise `df` as Parquet so Spark has accurate size statistics. Files are deleted on application exit."""
    spark = df.sparkSession
    staging_dir = OwnFolder(spark, get_shared_folder(spark), "staged")
    df.write.parquet(staging_dir.path)
    staging_dir.remove_at_exit()
    return spark.read.schema(schema or df.schema).parquet(staging_dir.path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before costly per-row work. Large scans are unchanged."""
    n_cores = parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as model coefficients. NaN is converted to null."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema, rows = to_arrow_schema(schema), list(rows)
    arrays = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), schema)
