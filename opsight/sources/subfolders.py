"""Write partitioned text files with the same directory names as `DataFrameWriter.partitionBy`.

On a mounted file system, Hadoop without its native library spawns a process for every directory,
file and checksum, then commits the files from a single thread. With one partition per log in a
fleet, that overhead far exceeds the time spent writing data. Tasks therefore write directly with
Arrow on mounted file systems; other file systems get the same layout from Spark's writer.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from opsight.sources.files import Files

# Placeholder for null and empty values in partition directory names.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_FILE_EXTENSIONS = {"none": "txt", "gzip": "txt.gz"}

Batches = Iterable[pa.RecordBatch]


def write_partitioned(
    df: DataFrame, output_dir: str, partition_cols: Sequence[str], compression: str
) -> None:
    """Append one part file per task and partition directory.

    Within a task, the lines for each partition value must be contiguous and in order. Each file is
    written atomically, and a retried task overwrites its own files. A failed job may leave partial
    output.
    """
    root = Files(df.sparkSession).mounted(output_dir)
    extension = _FILE_EXTENSIONS.get(compression)
    if not (root and extension):
        sorted_df = df.sortWithinPartitions(*partition_cols, "line_no").select(
            *partition_cols, "line"
        )
        writer = sorted_df.write.mode("append").partitionBy(*partition_cols)
        writer.text(output_dir, compression=compression, lineSep="\n")
        return
    line = concat_ws("", "line", lit("\n")).cast("binary").alias("line")
    write_file = _make_text_writer(compression)
    Path(root).mkdir(parents=True, exist_ok=True)
    write_task = _make_write_task(
        root, partition_cols, f"{uuid.uuid4().hex[:12]}.{extension}", write_file
    )
    output_df = df.select(*(col(name).cast("string") for name in partition_cols), line)
    output_df.mapInArrow(write_task, "nothing int").write.save(
        format="noop", mode="append"
    )


# Task functions are nested so they are pickled by value and executors need not import this library.
def _make_text_writer(compression: str) -> Callable[[Path, Batches], None]:
    def write_file(path: Path, batches: Batches) -> None:
        with (
            gzip.open(path, "wb", 6) if compression == "gzip" else open(path, "wb")
        ) as file:
            for batch in batches:
                lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
                file.write(
                    pc.binary_join(lines, pa.scalar(b"", batch["line"].type))[
                        0
                    ].as_buffer()
                )

    return write_file


def _make_write_task(
    root: str,
    partition_cols: Sequence[str],
    suffix: str,
    write_file: Callable[[Path, Batches], None],
) -> Callable[[Batches], Batches]:
    def format_partition_dir(name: str, value: str | None) -> str:
        return f"{name}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or DEFAULT_PARTITION_NAME)}"

    def split_by_partition(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends.to_pylist()
                for name in partition_cols
            )
            boundaries = sorted(set(chain(*run_ends)))
            data = batch.drop_columns(list(partition_cols))
            for start, end in zip([0, *boundaries], boundaries):
                subdir = "/".join(
                    format_partition_dir(name, batch[name][start].as_py())
                    for name in partition_cols
                )
                yield subdir, data.slice(start, end - start)

    def write_task(batches: Batches) -> Batches:
        context = TaskContext.get()
        for file_index, (subdir, group) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            path = Path(
                root, subdir, f"part-{context.partitionId():05d}-{file_index}-{suffix}"
            )
            temp_path = path.with_name(f".{path.name}.{context.taskAttemptId()}")
            path.parent.mkdir(parents=True, exist_ok=True)
            write_file(temp_path, map(itemgetter(1), group))
            temp_path.replace(path)
        return iter(())

    return write_task
