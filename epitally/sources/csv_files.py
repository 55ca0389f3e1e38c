"""CSV files that do not all have the same header line."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession


def _header_line(spark: SparkSession, file) -> str | None:
    """The first line of a file in any store that Spark reads, decompressed; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def read_csv_by_header(spark: SparkSession, path: str, multi_line: bool = False) -> list[DataFrame]:
    """The CSV files under a path as text columns, one table per distinct header line.

    Spark names the columns of a folder after one file and reads the others by position, so files
    with another column order must be read apart.  Only the first line of each file is read here.
    """
    jvm, files = spark.sparkContext._jvm, defaultdict(list)
    for uri in sorted(spark.read.text(path).inputFiles()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        files[_header_line(spark, file)].append(file.toString())
    files.pop(None, None)
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    return [reader.csv(same) for same in files.values()]
