"""Spark writer options for efficiently writing many partitions to a mounted file system.

PySpark ships without Hadoop's native library, so Hadoop spawns a `chmod` process for every
directory, file and checksum. `MountedFileSystem.java` sets the same permissions in-process. It is
built with Spark's bundled Janino compiler, and applies only to writes that opt in.
"""

from __future__ import annotations

import tempfile
from functools import lru_cache
from importlib.resources import files
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_FILE_SYSTEM_CLASS = "opsight.MountedFileSystem"
_BUILD_LOCK = Lock()


def writer_options(spark: SparkSession) -> dict[str, str]:
    """Ship the file system JAR to the executors and return the writer options that enable it."""
    with _BUILD_LOCK:
        spark.sql(f'ADD JAR "{_get_jar_url(spark.sparkContext)}"')
    return {"fs.file.impl": _FILE_SYSTEM_CLASS, "fs.file.impl.disable.cache": "true"}


@lru_cache(maxsize=1)
def _get_jar_url(context: SparkContext) -> str:
    """Build the JAR in a directory that lives as long as the application, and return its URL."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("MountedFileSystem.java").read_text())
    jar_dir = Path(
        tempfile.mkdtemp(prefix="opsight-", dir=SparkFiles.getRootDirectory())
    )
    jar_path = jar_dir / f"{jar_dir.name}.jar"
    with ZipFile(jar_path, "w") as jar:
        jar.writestr(
            f"{_FILE_SYSTEM_CLASS.replace('.', '/')}.class",
            compiler.getBytecodes()[_FILE_SYSTEM_CLASS],
        )

    # Writes are set up and committed on the driver, where Hadoop does not see added JARs.
    java_net = context._jvm.java.net
    hadoop_conf = context._jsc.hadoopConfiguration()
    urls = context._gateway.new_array(java_net.URL, 1)
    urls[0] = java_net.URI(jar_path.as_uri()).toURL()
    hadoop_conf.setClassLoader(
        java_net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )
    return jar_path.as_uri()
