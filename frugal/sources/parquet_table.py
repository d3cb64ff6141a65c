"""A staged Parquet table: full overwrites, partition-level replaces and appends without deletes.

Plain Parquet has no transactions and rejects ``MERGE``; overwriting a path that is being read deletes
the input before it is consumed.  This store never rewrites or deletes a data file.  Every write goes to
a fresh folder ``<path>/frugal_run=<id>/[<partition>=<value>/]``; only after the write has committed is
a new manifest version published that lists the folders making up the table.  So:

* a failed or interrupted write leaves the previous version readable (the write is staged);
* a partition-level merge rewrites only the partitions it touches, the others keep their files;
* dropping a partition removes it from the manifest; its files stay for retention jobs to collect.

Manifests are tiny JSON documents written through the Hadoop FileSystem API with an exclusive create,
so the store works on any file system Spark can write to without running a Spark job per publish.
Readers of a path use the newest manifest version.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "frugal_run"
FEW_PARTITIONS = 8  # up to so many are written as their rows lie, without gathering each in few files
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _unescape(segment: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), segment)


class ParquetTable:
    """A Parquet table at ``path`` published through versioned manifests.

    ``partition_col`` names the column the data folders are split by (None for an unpartitioned table).
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self._manifest: dict | None = None
        self._loaded = False

    # ------------------------------------------------------------------ manifest
    def _manifest_dir(self) -> str:
        return f"{self.path}/_manifests"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._manifest_dir())
        return jvm, path.getFileSystem(conf), path

    def manifest(self) -> dict | None:
        if not self._loaded:
            jvm, fs, mdir = self._fs()
            doc = None
            if fs.exists(mdir):
                names = sorted(st.getPath().getName() for st in fs.listStatus(mdir)
                               if st.getPath().getName().endswith(".json"))
                if names:
                    stream = fs.open(jvm.org.apache.hadoop.fs.Path(mdir, names[-1]))
                    try:
                        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                        doc = json.loads(reader.readLine())
                    finally:
                        stream.close()
            self._manifest = doc
            if doc and doc.get("partition_col"):
                self.partition_col = doc["partition_col"]
            self._loaded = True
        return self._manifest

    def _publish(self, schema: T.StructType, dirs: list[dict], props: dict | None = None) -> None:
        current = self.manifest()
        version = (current["version"] + 1) if current else 1
        merged_props = dict((current or {}).get("props") or {})
        merged_props.update(props or {})
        doc = {"version": version, "schema": schema.json(), "partition_col": self.partition_col, "dirs": dirs,
               "props": merged_props}
        jvm, fs, mdir = self._fs()
        # create(overwrite=False) is atomic: two writers racing for one version cannot both publish it.
        stream = fs.create(jvm.org.apache.hadoop.fs.Path(mdir, f"{version:012d}.json"), False)
        try:
            stream.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            stream.close()
        self._manifest = doc
        self._loaded = True

    # ------------------------------------------------------------------ reading
    def exists(self) -> bool:
        return self.manifest() is not None

    @property
    def version(self) -> int:
        m = self.manifest()
        return m["version"] if m else 0

    def schema(self) -> T.StructType | None:
        m = self.manifest()
        return T.StructType.fromJson(json.loads(m["schema"])) if m else None

    def data_dirs(self) -> list[str]:
        m = self.manifest()
        return [d["dir"] for d in m["dirs"]] if m else []

    def props(self) -> dict:
        """Properties recorded with the current version (for example the last completed run)."""
        m = self.manifest()
        return dict((m or {}).get("props") or {})

    def partition_values(self) -> list[str | None]:
        m = self.manifest()
        return [d["value"] for d in m["dirs"]] if m else []

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """The current version, columns in stored order.  Raises if the table was never written.

        With ``partitions``, only those of the given values are read.  Unlike with a filter, Spark then knows how small they
        are before it plans a join.
        """
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        dirs = [d["dir"] for d in self.manifest()["dirs"] if partitions is None or d["value"] in partitions]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        data_fields = [f for f in schema.fields if f.name != self.partition_col]
        read_fields = data_fields + [T.StructField(RUN_COLUMN, T.StringType())]
        if self.partition_col:
            read_fields.append(schema[self.partition_col])
        df = (self.spark.read.schema(T.StructType(read_fields)).option("basePath", self.path)
              .parquet(*dirs))
        return df.select(*[F.col(f.name) for f in schema.fields])

    # ------------------------------------------------------------------ writing
    def _write(self, df: DataFrame, gather: bool = True) -> list[dict]:
        base = f"{self.path}/{RUN_COLUMN}={uuid.uuid4().hex}"
        if not self.partition_col:
            df.write.mode("errorifexists").parquet(base)
            return [{"dir": base, "value": None}]
        # Each partition is gathered in few files, and a large one is split over several tasks.
        laid_out = df.hint("rebalance", self.partition_col) if gather else df
        laid_out.write.mode("errorifexists").partitionBy(self.partition_col).parquet(base)
        jvm, fs, _ = self._fs()
        prefix = f"{self.partition_col}="
        names = [st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(base))]
        values = {n: _unescape(n[len(prefix):]) for n in names if n.startswith(prefix)}
        return [{"dir": f"{base}/{n}", "value": None if v == _NULL_PARTITION else v} for n, v in values.items()]

    def stored_sizes(self) -> dict[str, tuple[int, int]]:
        """Number and bytes of the data files in each folder of the current version."""
        jvm, fs, _ = self._fs()
        out = {}
        for folder in self.data_dirs():
            files = [st.getLen() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))
                     if st.getPath().getName().endswith(".parquet")]
            out[folder] = (len(files), sum(files))
        return out

    def _check_schema(self, df: DataFrame) -> None:
        stored = self.schema()
        if stored is not None and [(f.name, f.dataType) for f in stored.fields] != [
                (f.name, f.dataType) for f in df.schema.fields]:
            raise ValueError(f"schema of {self.path} is {stored.simpleString()}, got {df.schema.simpleString()}")

    def overwrite(self, df: DataFrame, props: dict | None = None) -> None:
        """Replace the whole table (columns included) by ``df``, staged."""
        dirs = self._write(df)
        self._publish(df.schema, dirs, props)

    def set_props(self, props: dict) -> None:
        """Publish a new version with the same data and updated properties."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no table at {self.path}")
        self._publish(self.schema(), list(m["dirs"]), props)

    def replace_partitions(self, df: DataFrame, dropped: set | frozenset = frozenset(),
                           props: dict | None = None, replaced_if_empty: set | frozenset = frozenset(),
                           appended: set | frozenset = frozenset(), gather: bool = True) -> list:
        """Rewrite only the partitions present in ``df``; also drop partitions in ``dropped``.

        ``replaced_if_empty`` lists partitions that ``df`` replaces in full: those it holds no row for
        are dropped too, without counting rows beforehand.  Rows for partitions in ``appended`` are
        added next to the existing folders instead of replacing them.  Everything is published as one
        version.  Returns the partition values whose data changed.  Untouched partitions keep their folders.
        Without ``gather`` each task writes a file for each partition it has rows of, which spares a shuffle and
        suits up to ``FEW_PARTITIONS``.
        """
        if not self.partition_col:
            raise ValueError("replace_partitions needs a partitioned table")
        self._check_schema(df)
        written = self._write(df, gather)
        replaced = ({d["value"] for d in written} | set(dropped) | set(replaced_if_empty)) - set(appended)
        kept = [d for d in (self.manifest() or {"dirs": []})["dirs"] if d["value"] not in replaced]
        self._publish(df.schema, kept + written, props)
        return sorted(replaced, key=lambda v: (v is None, v))

    def append(self, df: DataFrame, props: dict | None = None) -> None:
        """Add the rows of ``df`` as new folders, leaving existing folders as they are."""
        self._check_schema(df)
        written = self._write(df)
        current = self.manifest()
        self._publish(df.schema, (current["dirs"] if current else []) + written, props)
