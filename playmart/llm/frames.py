"""DataFrame helpers shared by the corpus operators."""

import gc
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from threading import Lock

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.relational import broadcast_if_small
from playmart.scratch import ScratchScope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of open ``written_steps`` contexts and the original config value to restore.
_active_steps: dict[SparkSession, tuple[int, str]] = {}
_active_steps_lock = Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark can access."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope that deletes each step's shuffle files as soon as its result is materialized.

    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    with _active_steps_lock:
        ref_count, original_value = _active_steps.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_steps[spark] = (ref_count + 1, original_value)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchScope() as scope:
            yield scope
    finally:
        with _active_steps_lock:
            ref_count, _ = _active_steps.pop(spark)
            if ref_count > 1:
                _active_steps[spark] = (ref_count - 1, original_value)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def release_finished_jobs(spark: SparkSession) -> None:
    """Free unreferenced plans, broadcasts and shuffles, which Spark only cleans up after garbage collection."""
    gc.collect()
    spark._jvm.System.gc()
    # Best effort: not every JVM supports this command, and correctness does not depend on it.
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release the JVM's freed native memory to the OS and return the diagnostic command's output."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementing class, so call the method through its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def nested_literal(value: object, data_type: str) -> Column:
    """Return a large nested value as a single literal, avoiding an expression tree with a node per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def as_scalar_subquery(spark: SparkSession, value: object, data_type: str) -> Column:
    """Wrap a multi-megabyte value in a scalar subquery, which Spark sends to tasks like a literal.

    A literal would be inlined in every plan description, and the application retains those after the job ends.
    Project the result into its own column before using it in a higher-order function.
    """
    json_df = spark.createDataFrame(
        pa.table({"value": [json.dumps(value, separators=(",", ":"))]})
    )
    return json_df.select(F.from_json("value", data_type)).scalar()


def null_safe_join_key(column: str) -> Column:
    """Encode the column as a collision-free string join key: empty for null, otherwise ``=<value>``."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized table ``rejected`` on ``doc_id``, preserving all columns."""
    rejected_ids = broadcast_if_small(
        rejected.select("doc_id"), rejected.count()
    ).alias("rejected")
    return docs.alias("offered").join(
        rejected_ids, F.col("offered.doc_id") == F.col("rejected.doc_id"), "left_anti"
    )
