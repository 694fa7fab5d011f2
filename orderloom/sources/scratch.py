"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local_mode
from orderloom.sources.files import TemporaryFolder, join_path

# Order lines are about 25% smaller with this codec than with Spark's default.
PARQUET_CODEC = "zstd"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a local temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so iterative ML algorithms can truncate lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared folder."""
    return (
        str(out_dir)
        if out_dir
        else join_path(get_shared_folder(spark), "orderloom", f"output-{uuid4().hex}")
    )


@contextmanager
def working_space() -> Iterator[None]:
    """On exit, delete the working folders created in the block. Results must be persisted elsewhere by then."""
    with ExitStack() as stack:
        stack.callback(_cleanups.reset, _cleanups.set(stack))
        yield


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder scoped to the enclosing ``working_space``, or to the application if there is none."""
    folder = TemporaryFolder(
        spark, join_path(get_shared_folder(spark), "orderloom"), label
    )
    if (stack := _cleanups.get()) is not None:
        stack.callback(folder.remove)
    return folder.path


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, using ``spark`` if given.

    This truncates the lineage, and the result survives executor loss. Downstream steps benefit from column
    pruning, and Spark plans their joins using the table's actual size.
    """
    spark = spark or df.sparkSession
    path = join_path(create_working_folder(spark, label), "rows")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
