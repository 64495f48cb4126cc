"""Make a small Java class callable from Spark SQL, to use Hadoop APIs that Python tasks cannot access.

The class is compiled by Janino, which ships with Spark, so the library needs no build step or JDK.
"""

import io
import zipfile
from functools import cache
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from railweave.storage.folders import resolve_hadoop_path, qualify_path, write_bytes
from railweave.storage.workspace import new_scratch_path


def add_java_class(spark: SparkSession, source: Traversable) -> None:
    """Compile a Java source file and add its classes to the classpath of the calling thread and all executors."""
    spark.sql(f'ADD JAR "{_compile_jar(spark, source.read_text(encoding="utf-8"))}"')


@cache
def _compile_jar(spark: SparkSession, source: str) -> str:
    """Compile a JAR and return its URI. It is written to shared storage so executors that start later can fetch it."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    path = qualify_path(spark, f"{new_scratch_path(spark, 'classes')}.jar")
    write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toUri().toString()
