"""CSV exports as single files, for programs that load one file by its name."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import freeze, scratch_dir


def csv_field(name: str, kind: str) -> Column:
    """A column as the text of a CSV field: NULL is empty, True and False are spelled out, quotes only where needed."""
    value = F.initcap(F.col(name).cast("string")) if kind == "boolean" else F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(value, F.lit("")))


def csv_records(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """``place, record``: the header (place 0) and one record per row, with the columns that ``headers`` renames."""
    kinds = dict(df.dtypes)
    rows = df.select(F.lit(1).alias("place"), F.concat_ws(",", *(csv_field(c, kinds[c]) for c in headers)).alias("record"))
    header = df.sparkSession.createDataFrame([(0, ",".join(headers.values()))], rows.schema)
    return header.unionByName(rows)


def _copier(target: str) -> Callable[[Iterator[tuple[str, int]]], None]:
    """A task that copies files to their places in ``target``; repeated, it writes the same bytes again."""

    def copy(places: Iterator[tuple[str, int]]) -> None:
        for source, start in places:
            with open(source, "rb") as part, open(target, "r+b") as whole:
                whole.seek(start)
                shutil.copyfileobj(part, whole)

    return copy


def write_single_csv(df: DataFrame, headers: Mapping[str, str], folder: str, name: str) -> DataFrame:
    """Write ``df`` as the UTF-8 file ``name`` in ``folder``; return its records with the file's name.

    In a mounted folder many tasks write the file together, each a stretch of its
    own.  Other storage takes a file from one writer only, so there one task
    streams all records into it.  The file appears under its name once it is complete.
    """
    spark = df.sparkSession
    records = freeze(csv_records(df, headers))
    parts = scratch_dir(spark, "csv-parts")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(os.path.join(folder, name))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def written() -> list:
        return [f for f in files.listStatus(hadoop.Path(parts)) if f.getPath().getName().startswith("part-")]

    if hadoop.Path(parts).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file":
        records.where("place > 0").select("record").write.text(parts)
        whole = hadoop.Path(parts, "whole")
        path = whole.toUri().getPath()
        with open(path, "wb") as file:
            end = file.write((",".join(headers.values()) + "\n").encode())
        places = []
        for part in written():
            places.append((part.getPath().toUri().getPath(), end))
            end += part.getLen()
        if places:
            spark.sparkContext.parallelize(places, len(places)).foreachPartition(_copier(path))
    else:
        records.coalesce(1).sortWithinPartitions("place").select("record").write.text(parts)
        whole = written()[0].getPath()
    files.mkdirs(target.getParent())
    if not files.rename(whole, target):
        raise FileExistsError(f"{target.toString()} could not be created")
    return records.select(F.lit(name).alias("file"), "record")
