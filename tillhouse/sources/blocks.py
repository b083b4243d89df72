"""Read large CSV files with multiline fields or stray quotes, using the small-file parsing rules.

Each file's lines are distributed across tasks in blocks. To be parsed independently, a block only
needs to know whether it starts and ends inside a properly closed quoted field. That is derived from
three flags per block, so only the flags, never a file's full text, are shuffled to a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    translate,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize
from tillhouse.sources import deliveries, landing
from tillhouse.sources.feeds import Feed

LINES_PER_BLOCK = 100

_OPEN_QUOTE = r'"(?:[^"]++|"")*+\z'
_ENDS_OPEN = rf'\A(?:(?!{_OPEN_QUOTE}){landing.FIELD_PATTERN}(?:,|\r?\n))*+"'
_CLOSES_PROPERLY = rf"\A{landing.QUOTED_FIELD_PATTERN}(?:,|\r?\n)"

_FILE = ("file", "drop_id", "dropped_at")


def _concat_parts(parts: DataFrame, key: str, order_by: str) -> DataFrame:
    """Concatenate ``text`` per file and ``key``, sorted by ``order_by``."""
    sorted_parts = sort_array(collect_list(struct(order_by, "text")))
    return parts.groupBy(*_FILE, key).agg(
        array_join(sorted_parts["text"], "").alias("text")
    )


def _blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Group consecutive lines into blocks and compute each block's quote flags.

    ``closes`` is whether a quoted field from an earlier block closes properly in this one, or null
    if it does not close here at all. ``opens`` and ``reopens`` are whether the block ends inside a
    quoted field, assuming it starts outside or inside one, respectively.
    """
    lines = spark.read.text(paths, lineSep="\n")
    # A file without line feeds uses CR line endings. Allow for the BOM, which the reader strips.
    size_without_bom = col("_metadata.file_size") - len(
        landing.BYTE_ORDER_MARK.encode()
    )
    line = when(
        octet_length("value") >= size_without_bom, translate("value", "\r", "\n")
    )
    lines = lines.select(
        col("_metadata.file_path").alias("file"),
        deliveries.drop_id(),
        deliveries.dropped_at(),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        concat(line.otherwise(col("value")), lit("\n")).alias("text"),
    )
    block_id = struct("split", expr(f"line div {LINES_PER_BLOCK}").alias("number"))
    text = col("text")
    quote_prefixed = concat(lit('"'), "text")
    is_stray_quote = col("closes").eqNullSafe(False)
    return (
        _concat_parts(lines.withColumn("block", block_id), "block", "line")
        .withColumn("opens", text.contains('"') & text.rlike(_ENDS_OPEN))
        .withColumn(
            "closes",
            when(
                ~quote_prefixed.rlike(rf"\A{_OPEN_QUOTE}"),
                quote_prefixed.rlike(_CLOSES_PROPERLY),
            ),
        )
        .withColumn(
            "reopens",
            when(is_stray_quote, col("opens")).otherwise(
                quote_prefixed.rlike(_ENDS_OPEN)
            ),
        )
    )


def _get_block_quote_states(blocks: DataFrame) -> DataFrame:
    """Determine whether each block ``starts_inside`` and ``ends_inside`` a quoted field."""
    asc_window = Window.partitionBy("file").orderBy("block")
    desc_window = Window.partitionBy("file").orderBy(desc("block"))
    following_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block whose end state is independent of its start state begins a new run. Other blocks
    # preserve or toggle the state.
    run_id = count_if(col("opens") == col("reopens")).over(asc_window)
    is_open = (
        count_if("opens").over(Window.partitionBy("file", "run").orderBy("block")) % 2
        == 1
    )
    will_close = (
        last("closes", ignorenulls=True).over(following_blocks).eqNullSafe(True)
    )
    return (
        blocks.withColumn("run", run_id)
        .select("file", "block", (is_open & will_close).alias("ends_inside"))
        .withColumn("starts_inside", lag("ends_inside", default=False).over(asc_window))
    )


def _records(blocks: DataFrame) -> DataFrame:
    """Return each file's records as ``text``, numbered by ``line_no`` (0 for the header)."""
    # Temporarily quote fields at block boundaries so that each block can be split on its own.
    padded_text = concat(
        when(col("starts_inside"), '"').otherwise("\n"),
        "text",
        when(col("ends_inside"), '"').otherwise(""),
    )
    split_df = lookup_join(blocks, _get_block_quote_states(blocks), "file", "block")
    split_df = split_df.withColumn(
        "pieces", regexp_extract_all(padded_text, lit(landing.RECORD_PATTERN), 0)
    )
    split_df = materialize(
        split_df.withColumn("size", F.size("pieces")).drop("text"), "csv-pieces"
    )

    size, position = col("size"), col("position")
    running_count = F.sum(size - col("starts_inside").cast("int"))
    running_count = running_count.over(
        Window.partitionBy("file").orderBy("block")
    ).alias("begun")
    left_pad = (col("starts_inside") & (position == 0)).cast("int")
    right_pad = (col("ends_inside") & (position == size - 1)).cast("int")
    text = substring("piece", left_pad + 1, length("piece") - left_pad - right_pad)
    fragments = (
        lookup_join(
            split_df, split_df.select("file", "block", running_count), "file", "block"
        )
        .select("*", posexplode("pieces").alias("position", "piece"))
        .withColumns({"line_no": col("begun") - size + position, "text": text})
    )
    return _concat_parts(fragments, "line_no", "block")


def read_files(spark: SparkSession, paths: list[str], feed: Feed) -> DataFrame:
    """Read files of any size, with the same output as :func:`tillhouse.sources.landing.read_files`."""
    # Materialize the blocks because their boundaries depend on the scan's input splits.
    records = _records(materialize(_blocks(spark, paths), "csv-blocks"))
    headers = (
        records.where(col("line_no") == 0)
        .select("file", landing.parse_header_names(col("text")).alias("header"))
        .withColumns(landing.layout(feed))
    )
    records = records.where(col("line_no") > 0).withColumnRenamed("text", "record")
    return landing.parse_records(lookup_join(records, headers, "file"), feed)
