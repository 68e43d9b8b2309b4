"""Driver memory cleanup for long-running applications."""

import gc
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_memory(spark: SparkSession) -> None:
    """Release memory left over from completed steps. Call between steps, not after every job.

    Spark cleans up a step's plans, broadcasts and shuffles only after both Python and the JVM
    have run garbage collection, and allocators retain freed memory until told to release it.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    spark._jvm.System.gc()
    # This diagnostic command is only available in recent Java versions on Linux.
    with suppress(Py4JError):
        _run_java_command(spark, "systemTrimNativeHeap")


def _run_java_command(spark: SparkSession, command: str) -> str:
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The MBean server's implementation class is private, so invoke it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    args = new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = command
    return next(m for m in methods if m.getName() == "invoke").invoke(
        mbean_server, args
    )
