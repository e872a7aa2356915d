"""Limit the driver JVM's memory usage over a long sequence of Spark jobs.

Planning and compiling a job allocates native memory that the C allocator retains after it is freed, and Spark cleans
up a job's broadcasts and shuffle files only after their handles are garbage collected. Both accumulate across jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import materialize

DIAGNOSTICS = "com.sun.management:type=DiagnosticCommand"
TRIM_NATIVE_HEAP = "systemTrimNativeHeap"


def materialize_and_release_memory(df: DataFrame) -> DataFrame:
    """Materialize ``df``, then release the driver memory used to compute it."""
    materialized_df = materialize(df)
    release_session_memory(df.sparkSession)
    return materialized_df


def release_session_memory(spark: SparkSession) -> bool:
    """Run JVM garbage collection and trim the native heap. Return whether trimming is supported (e.g. Java 17 on Linux)."""
    jvm = spark._jvm
    jvm.System.gc()
    mbean_name = jvm.javax.management.ObjectName(DIAGNOSTICS)
    if not _invoke_mbean_server(
        spark, "isRegistered", mbean_name
    ) or TRIM_NATIVE_HEAP not in str(
        _invoke_mbean_server(spark, "getMBeanInfo", mbean_name)
    ):
        return False
    _invoke_mbean_server(spark, "invoke", mbean_name, TRIM_NATIVE_HEAP, None, None)
    return True


def _invoke_mbean_server(
    spark: SparkSession, method: str, *arguments: object
) -> object:
    """Call a method on the platform MBean server. Uses reflection because the implementing class is private."""
    jvm = spark._jvm
    java_args = spark.sparkContext._gateway.new_array(jvm.Object, len(arguments))
    java_args[:] = arguments
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    java_method = next(
        candidate for candidate in methods if candidate.getName() == method
    )
    return java_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), java_args
    )
