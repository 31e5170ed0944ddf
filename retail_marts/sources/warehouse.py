"""Typed warehouse tables stored as Parquet folders below one root.

The root is shared storage (see `session.checkpoint_root`). Every write
binds columns by name and casts them to the declared type, so a caller can
never shift a column by position.

* `replace` is a static overwrite: the whole table is rewritten, and an empty
  input empties the table (a dynamic overwrite would leave old partitions).
* `append_snapshot` adds one run's rows under a run partition; rerunning the
  same run replaces only that partition.
* `write_clustered` partitions by a derived key (an order month, say) and
  sorts rows inside each file, so month filters prune folders and sort-key
  filters skip row groups through Parquet statistics.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .schemas import ALL_TABLES


# Tables that keep one partition per run, with the date that each run looked at.
SNAPSHOT_TABLES = ("dwh_customer_360",)
SNAPSHOT_FIELDS = [StructField("as_of", DateType()), StructField("run_id", StringType())]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """Comma-joined names of the row's null columns, in column order ('' if none)."""
    cols = list(columns or df.columns)
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def create_tables(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> list[str]:
    """Create each missing table as an empty typed Parquet folder; existing ones are kept."""
    made = []
    for name in names or ALL_TABLES:
        schema = ALL_TABLES[name]
        spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(root, name))
        made.append(name)
    return made


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan a stored table with its declared schema; snapshot tables add the columns as_of and run_id."""
    declared = schema or ALL_TABLES[name]
    if name in SNAPSHOT_TABLES:
        declared = StructType([*declared.fields, *SNAPSHOT_FIELDS])
    return spark.read.schema(declared).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the partition folders of a stored table."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    names = [status.getPath().getName() for status in listed if status.isDirectory()]
    return sorted(n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}="))


def append(df: DataFrame, root: str, name: str, schema: StructType | None = None) -> None:
    """Bulk-append rows, bound by name and cast to the table's types."""
    conform(df, schema or ALL_TABLES[name]).write.mode("append").parquet(table_path(root, name))


def replace(df: DataFrame, root: str, name: str, schema: StructType | None = None) -> None:
    """Full refresh: the table afterwards holds exactly these rows (static overwrite)."""
    (conform(df, schema or ALL_TABLES[name]).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(table_path(root, name)))


def append_snapshot(df: DataFrame, root: str, name: str, run_id: str, as_of: dt.date,
                    schema: StructType | None = None) -> None:
    """Add one run's rows under `run_id=<run_id>`; a rerun replaces only that run."""
    rows = conform(df, schema or ALL_TABLES[name]).withColumn("as_of", F.lit(as_of))
    write_partition(rows, table_path(root, name), "run_id", run_id)


def write_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace one partition whole. Without rows it is emptied, which a dynamic overwrite would not do."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(os.path.join(path, f"{column}={value}")))


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_keys: Sequence[str],
                    replace_partitions: bool = True) -> None:
    """Partition by `partition_col`, sort rows within each partition by `sort_keys`.

    Rows are range-partitioned on (partition, *sort_keys) so each task writes
    a contiguous sorted slice: a hot month is split across many tasks instead
    of landing in one. Only the partitions present in `df` are replaced.
    """
    ordered = df.repartitionByRange(partition_col, *sort_keys).sortWithinPartitions(partition_col, *sort_keys)
    mode = "dynamic" if replace_partitions else "static"
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(partition_col).parquet(path))
