"""Corpus shards in their native form: SequenceFiles of <LongWritable, Text>.

Writing goes through Hadoop's ``SequenceFileAsBinaryOutputFormat``: Hadoop
writes the file header, record framing and sync markers, and each task only
serialises its keys and values the way ``LongWritable`` and ``Text`` do.  (The
plain Python-to-Writable conversion would turn small Python ints into
``IntWritable``, which a ``LongWritable`` file rejects.)

Each delivery becomes one file named ``<file_id>.seq``; a partition per
delivery keeps every file written by a single task in ``row_key`` order.
Reading uses ``SparkContext.sequenceFile``; a SequenceFile has no columnar
layout, so ingesting it once into Parquet is the intended first step.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigram.session import list_dir, rename, ship_by_value
from lexigram.sources.stored import write_table

ship_by_value(__name__)

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
BINARY_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"

SEQUENCE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("line", T.StringType()),
])


def hadoop_vint(value: int) -> bytes:
    """Hadoop's variable-length integer encoding (WritableUtils.writeVLong)."""
    if -112 <= value <= 127:
        return struct.pack(">b", value)
    length = -112
    if value < 0:
        value = ~value
        length = -120
    tmp = value
    while tmp != 0:
        tmp >>= 8
        length -= 1
    out = bytearray(struct.pack(">b", length))
    size = -(length + 120) if length < -120 else -(length + 112)
    for idx in range(size, 0, -1):
        shift = (idx - 1) * 8
        out.append((value >> shift) & 0xFF)
    return bytes(out)


def long_writable_bytes(value: int) -> bytearray:
    return bytearray(struct.pack(">q", value))


def text_bytes(value: str) -> bytearray:
    data = value.encode("utf-8", "surrogatepass")
    return bytearray(hadoop_vint(len(data)) + data)


def write_deliveries(lines: DataFrame, path: str) -> list[int]:
    """Write each delivery's distinct lines as ``<path>/<file_id>.seq``.

    ``lines`` holds (file_id, row_key, line) with one row per (file_id,
    row_key).  Returns the file ids written.
    """
    spark = lines.sparkSession
    # The ids and the files come from the same stored rows, so the lines are worked out once.
    lines = write_table(lines.select("file_id", "row_key", "line"), "lines")
    file_ids = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    slots = spark.createDataFrame(list(enumerate(file_ids)), "slot int, file_id bigint")
    pairs = (
        lines.join(F.broadcast(slots), "file_id")
        .repartitionById(max(len(file_ids), 1), "slot")
        .sortWithinPartitions("row_key")
        .select("row_key", "line").rdd
        .map(lambda r: (long_writable_bytes(r[0]), text_bytes(r[1])))
    )
    conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": LONG_WRITABLE,
        "mapreduce.output.seqbinaryoutputformat.value.class": TEXT,
    }
    staging = path.rstrip("/") + "/_parts"
    pairs.saveAsNewAPIHadoopFile(staging, BINARY_OUTPUT, BYTES_WRITABLE, BYTES_WRITABLE, conf=conf)
    for name in list_dir(spark, staging):
        if name.startswith("part-"):
            index = int(name.rsplit("-", 1)[1])
            rename(spark, f"{staging}/{name}", f"{path.rstrip('/')}/{file_ids[index]}.seq")
    return file_ids


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<file_id>.seq`` files back as (file_id, row_key, line)."""
    if not any(name.endswith(".seq") for name in list_dir(spark, path)):
        return spark.createDataFrame([], SEQUENCE_SCHEMA)
    file_id = F.regexp_extract(F.input_file_name(), r"(-?[0-9]+)\.seq$", 1).cast("bigint")
    return read_sequencefile(spark, f"{path.rstrip('/')}/*.seq").select(file_id.alias("file_id"), "row_key", "line")


def read_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Any <LongWritable, Text> SequenceFile(s) (a file, folder or glob) as
    (row_key, line); the corpus record is the value, the key its position."""
    rdd = spark.sparkContext.sequenceFile(path, LONG_WRITABLE, TEXT)
    # The file format fixes both types, so rows need no check.
    return spark.createDataFrame(rdd, "row_key bigint, line string", verifySchema=False)
