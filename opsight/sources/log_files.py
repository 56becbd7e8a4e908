"""Read and write directories of text logs as DataFrames of numbered lines.

A log is stored at `<folder>/<instance id>/<file name>`, with an optional `.gz` or `.bz2` suffix.
Logs written by Spark are stored at `<folder>/instance_id=<id>/file_name=<encoded name>/part-*`,
ordered by part number. Two suffixes on the encoded name allow any table of lines to be written:

- `@<n>` marks a log segment that starts at line n.
- `@listed<n>` marks a segment that plain text cannot represent, because its line numbers have gaps
  or a line contains a newline. Each line is stored as its number, a tab and an SQL string literal.

Names too long for a directory are shortened with a hash, and stored in full in `<folder>/_names`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from opsight.functions.literals import decode, encode
from opsight.functions.numbers import floor_div
from opsight.functions.text import (
    ColumnOrName,
    concat,
    extract,
    extract_number,
    is_among,
)
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY
from opsight.session import (
    configure_bulk_listing,
    packed_by_size,
    get_shuffle_partitions,
    spool,
    use_utc,
)
from opsight.sources.files import Files
from opsight.sources.subfolders import DEFAULT_PARTITION_NAME, write_partitioned

# Longer logs are split into segments of this many lines, each written by its own task.
LINES_PER_STRETCH = 250_000

# Columns that uniquely identify a part file of a log.
PART_KEY = [*FILE_KEY, "stretch", "part_no"]

_PART_PATH_PATTERN = r"\Afile_name=([^/@]*)(?:@([^/]*))?/part-([0-9]+)[^/]*\z"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2)\z"
_LISTED = "listed"
_NAMES_TABLE_PATH = "_names/table"
_LONGEST_NAME, _SHORTENED = 200, "~~"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def load_log_lines(
    spark: SparkSession,
    logs: DataFrame | str,
    files: DataFrame | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Return numbered log lines from a DataFrame, or from a directory via `read_log_folder`."""
    use_utc(spark)
    if isinstance(logs, str):
        return read_log_folder(spark, logs, files, needed)
    return logs if files is None else logs.join(files, FILE_KEY, "left_semi")


def read_log_folder(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Read all log lines in the directory, numbered from 1 within each log.

    If `files` is given, only those logs are opened. Lines that fail the `needed` predicate are
    returned as empty strings, which avoids materializing their text.
    """
    use_utc(spark)
    configure_bulk_listing(spark)
    text_df = _read_text_splits(spark.read, folder)
    if files is not None:
        text_df = text_df.filter(_build_path_filter(folder, files))
    if needed is not None:
        text_df = text_df.withColumn("line", when(needed, col("line")).otherwise(""))
    with packed_by_size(spark):
        lines_df, splits_df = _read_splits(text_df, folder)
    offsets_df = with_offsets(_sum_part_sizes(splits_df)).drop("size")
    positioned_df = _with_line_positions(
        lines_df, spool(splits_df.join(offsets_df.hint("merge"), PART_KEY))
    )
    return positioned_df.select(*FILE_KEY, _compute_line_no(), "line")


def stream_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw text of logs arriving in the directory, as input for `read_parts`."""
    use_utc(spark)
    configure_bulk_listing(spark)
    return _read_text_splits(spark.readStream, folder)


def read_parts(text: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return lines with their position (`place`) per `PART_KEY`, and parts with their `size`.

    `text` must come directly from the reader. Spark divides large files into input splits and
    assigns consecutive IDs within each split. The text is read once and materialized with these
    IDs; a line's position is its ID plus a per-split shift. Positions are therefore independent of
    split boundaries, and no log has to be sorted or held by a single task. Files outside an
    instance directory are ignored, as are compressed duplicates of uncompressed files.
    """
    lines_df, splits_df = _read_splits(text, folder)
    return _with_line_positions(lines_df, splits_df).select(
        *PART_KEY, "place", "listed_no", "line"
    ), _sum_part_sizes(splits_df)


def with_offsets(parts: DataFrame) -> DataFrame:
    """Add each part's `offset`: the line number preceding its first line."""
    running_size = F.sum("size").over(
        Window.partitionBy(*FILE_KEY, "stretch").orderBy("part_no")
    )
    first_line_no = coalesce(col("stretch").try_cast("bigint"), lit(1))
    return parts.withColumn("offset", first_line_no + (running_size - col("size") - 1))


def number_lines(lines_df: DataFrame, parts: DataFrame) -> DataFrame:
    """Add `line_no` to the lines from `read_parts`, using the parts from `with_offsets`."""
    return lines_df.join(parts, PART_KEY).select(*lines_df.columns, _compute_line_no())


def locate(
    spark: SparkSession, folder: str, file_url: ColumnOrName
) -> tuple[Column, Column]:
    """Parse a file URL under `folder` into its instance ID and instance-relative path."""
    root_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{Files(spark).depth(folder)}}}"
    pattern = rf"{root_pattern}/(?:instance_id=)?(-?[0-9]+)/(.+)"
    # A plus sign is literal in a URL path, unlike in form encoding.
    path = url_decode(replace(extract(file_url, pattern, 2), lit("+"), lit("%2B")))
    return extract_number(file_url, pattern), path


def encode_file_name() -> Column:
    """Encode `file_name` as a directory name that is valid on any file system.

    Uses URL encoding with tildes instead of percent signs, which Spark would escape again.
    """
    encoded = translate(url_encode("file_name"), "%", "~")
    shortened = concat(substring(encoded, 1, 60), _SHORTENED, sha2("file_name", 256))
    return when(length(encoded) <= _LONGEST_NAME, encoded).otherwise(shortened)


def shortened_names(lines_df: DataFrame) -> DataFrame:
    """Return `short_name` and `full_name` for each log name that `encode_file_name` shortens."""
    # Cheap prefilter, as Spark evaluates it per line: encoding at most triples a name's length.
    candidates_df = lines_df.filter(octet_length("file_name") > _LONGEST_NAME // 3)
    names_df = (
        candidates_df.select("file_name")
        .distinct()
        .select(encode_file_name(), "file_name")
    )
    return names_df.toDF("short_name", "full_name").filter(
        col("short_name").contains(_SHORTENED)
    )


def write_log_folder(
    lines_df: DataFrame, folder: str, compression: str = "none"
) -> None:
    """Append each log to the directory as UTF-8 text, deduplicated and sorted by line number."""
    line = col("line")
    line_no = col("line_no")
    window = Window.partitionBy(*FILE_KEY, "block")
    first_line_no = F.min(line_no).over(window)
    last_line_no = F.max(line_no).over(window)
    is_plain = (
        count_if(~line.contains("\n")).over(window) == last_line_no - first_line_no + 1
    )
    start = first_line_no.cast("string")
    suffix = when(~is_plain, concat(_LISTED, start)).when(first_line_no != 1, start)
    # Readers strip one byte order mark from the start of a file.
    has_bom = (line_no == first_line_no) & line.startswith(_BYTE_ORDER_MARK)
    text = when(~is_plain, concat_ws("\t", line_no, encode(line)))
    text = text.when(has_bom, concat(_BYTE_ORDER_MARK, line)).otherwise(line)
    # Deduplication and output order share one sort. The name is encoded only once per segment.
    current = struct(line_no, line)
    previous = col("previous")
    encoded_name = F.max(when(previous.isNull(), encode_file_name())).over(window)
    segments_df = (
        lines_df.select(
            *LINE_KEY, "line", floor_div(line_no - 1, LINES_PER_STRETCH).alias("block")
        )
        .repartition(get_shuffle_partitions(lines_df.sparkSession), *FILE_KEY, "block")
        .withColumn("previous", lag(current).over(window.orderBy(line_no, line)))
        .filter(~previous.eqNullSafe(current))
        .withColumns({"name": concat_ws("@", encoded_name, suffix), "text": text})
        .sortWithinPartitions(*FILE_KEY, "block", line_no)
        .select("instance_id", "name", line_no, "text")
        .toDF(*LINE_KEY, "line")
    )
    if not (names_df := shortened_names(lines_df)).isEmpty():
        names_df.write.mode("append").parquet(f"{folder}/{_NAMES_TABLE_PATH}")
    write_partitioned(segments_df, folder, FILE_KEY, compression)


def _read_text_splits(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    url = col("_metadata.file_path")
    value = col("value")
    has_line_no = url.contains(_LISTED) & url.rlike(
        rf"/file_name=[^/]*@{_LISTED}[^/]*/part-[^/]*\z"
    )
    line_no, literal = (substring_index(value, "\t", index) for index in (1, -1))
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        url.alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        when(has_line_no, line_no.cast("bigint")).alias("listed_no"),
        when(has_line_no, decode(literal)).otherwise(value).alias("line"),
    )


def _read_splits(text: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their IDs, and the input splits with their `PART_KEY` and ID range."""
    spark = text.sparkSession
    split_key = ["path", "split_start"]
    # Without coalescing, Spark would launch a task and spool a file for every few small logs.
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    id_cols = {
        "line_id": monotonically_increasing_id(),
        "split_hash": xxhash64(*split_key),
    }
    lines_df = spool(text.withColumns(id_cols).coalesce(num_partitions))
    instance_id, path = locate(spark, folder, "path")
    part_key_exprs = [
        instance_id,
        _extract_log_name(path),
        regexp_extract(path, _PART_PATH_PATTERN, 2),
        coalesce(extract_number(path, _PART_PATH_PATTERN, 3), lit(0)),
    ]
    running_size = F.sum("size").over(Window.partitionBy(*PART_KEY).orderBy(*split_key))
    dedup_window = Window.partitionBy(
        regexp_replace("path", _COMPRESSED_SUFFIX_PATTERN, "")
    )
    splits_df = spool(
        lines_df.groupBy(*split_key, "split_hash")
        .agg(count("*").alias("size"), F.max("line_id").alias("last_id"))
        .withColumns(
            dict(
                zip(PART_KEY, part_key_exprs),
                first_twin=F.min("path").over(dedup_window),
            )
        )
        .filter("instance_id IS NOT NULL AND path = first_twin")
        .transform(_resolve_full_file_names, folder)
        .withColumn("shift", running_size - col("last_id"))
        .select(*PART_KEY, "split_hash", "size", "last_id", "shift")
    )
    return lines_df.drop(*split_key), splits_df


def _with_line_positions(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join each line to its split and add its position (`place`).

    The join key is a hash rather than the long path; the ID range check resolves collisions.
    """
    line_id = col("line_id")
    last_id = col("last_id")
    return (
        lines_df.join(splits_df, "split_hash")
        .filter(line_id.between(last_id - col("size") + 1, last_id))
        .withColumn("place", line_id + col("shift"))
    )


def _sum_part_sizes(splits_df: DataFrame) -> DataFrame:
    return splits_df.groupBy(*PART_KEY).agg(F.sum("size").alias("size"))


def _compute_line_no() -> Column:
    return coalesce("listed_no", col("offset") + col("place")).alias("line_no")


def _extract_log_name(path: Column) -> Column:
    """Extract the log name, which may be shortened, from an instance-relative path."""
    encoded = replace(
        regexp_extract(path, _PART_PATH_PATTERN, 1),
        lit(DEFAULT_PARTITION_NAME),
        lit(""),
    )
    return (
        when(
            ~path.rlike(_PART_PATH_PATTERN),
            regexp_replace(path, _COMPRESSED_SUFFIX_PATTERN, ""),
        )
        .when(encoded.contains(_SHORTENED), encoded)
        .otherwise(url_decode(translate(encoded, "~", "%")))
    )


def _build_path_filter(folder: str, files: DataFrame) -> Column:
    """Build a predicate on `path` that prunes Spark's existing file index.

    Spark re-evaluates the predicate on every line, so names are decoded up front, once per file.
    The predicate lists either the included or the excluded files, whichever are fewer.
    """
    spark = files.sparkSession
    name_variants = explode(array_distinct(array("file_name", encode_file_name())))
    requested_df = files.select("instance_id", name_variants, lit(True)).toDF(
        *FILE_KEY, "is_wanted"
    )
    instance_id, path = locate(spark, folder, "path")
    listing_df = spool(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        .select(col("_metadata.file_path").alias("path"))
        .coalesce(get_shuffle_partitions(spark))
        .withColumns({"instance_id": instance_id, "file_name": _extract_log_name(path)})
        .join(requested_df.distinct().hint("merge"), FILE_KEY, "left")
    )
    included_df = listing_df.filter("is_wanted")
    excluded_df = listing_df.filter("is_wanted IS NULL")
    smaller_df = min(included_df, excluded_df, key=lambda df: df.count())
    is_listed = is_among(
        "path", smaller_df.select("path").toArrow()["path"].to_pylist()
    )
    return is_listed if smaller_df is included_df else ~is_listed


def _resolve_full_file_names(parts: DataFrame, folder: str) -> DataFrame:
    spark = parts.sparkSession
    if not Files(spark).exists(f"{folder}/{_NAMES_TABLE_PATH}"):
        return parts
    names_df = spark.read.parquet(f"{folder}/{_NAMES_TABLE_PATH}").distinct()
    joined_df = parts.join(names_df, col("file_name") == col("short_name"), "left")
    return joined_df.withColumn("file_name", coalesce("full_name", "file_name")).drop(
        *names_df.columns
    )
