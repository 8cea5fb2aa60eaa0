"""Distributed reader for a large history CSV export, without loading it into a single task.

A task that starts mid-file cannot know whether it is inside a quoted field. Each line, and then
each file split, is therefore summarized for both cases: ``opens`` means it ends inside quotes when
it starts outside, and ``stays_open`` means it ends inside quotes when it starts inside. A prefix
scan over one row per split then resolves the actual starting state of each split.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelake.functions import csv_text
from hirelake.operators.frames import conform_to_schema
from hirelake.operators.joins import lookup_join
from hirelake.schema import POSTING_COLUMNS
from hirelake.session import runs_on_executors
from hirelake.sources.history_csv import (
    ACCEPTED,
    BAD_HEADER,
    EMPTY,
    file_status,
    parse_ids_and_dates,
)
from hirelake.storage import files
from hirelake.storage.scratch import materialize, pin_file_splits

_POSTING_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in POSTING_COLUMNS]
)
_FILE = ["file_path"]
_SPLIT = ["file_path", "file_block_start"]
_FRAGMENT_COLUMNS = [
    *_FILE,
    "place",
    "value",
    "has_header",
    "starts_inside",
    "ends_inside",
]
_SAMPLE_BYTES = 1 << 16
_LINES_PER_RUN = 1 << 14


class InvalidExportError(ValueError):
    """Raised when an export fails validation. ``status`` uses the same values as for deliveries."""

    def __init__(self, path: str, status: str):
        super().__init__(f"the export {path} is refused: {status}")
        self.status = status


def read_export(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read an export into bronze rows. All of its files must have the same header.

    Each file is fully validated first; an empty file, a bad header or a truncated file raises
    ``InvalidExportError``. Files are read in parallel splits, and multiline fields are reassembled
    by the task that reads their lines. A record with the wrong number of fields fails the read in
    ``strict`` mode, and is otherwise padded or truncated.
    """
    paths = spark.read.text(path).inputFiles()
    line_end = _detect_line_separator(
        files.read_first_bytes(spark, min(paths), _SAMPLE_BYTES) if paths else b""
    )
    lines = _read_lines(spark, path, line_end)
    splits = _summarize_splits(lines)
    error_status = F.min(F.nullif("status", F.lit(ACCEPTED)))
    summary = _validate_files(splits).agg(
        F.count("*"),
        error_status,
        F.max("broken"),
        F.max("crossed"),
        F.min("header"),
        F.max("header"),
    )
    n_files, status, is_multiline, spans_splits, header, other_header = summary.first()
    if status or n_files < max(1, len(paths)):
        raise InvalidExportError(path, status or EMPTY)
    if header != other_header:
        raise InvalidExportError(path, BAD_HEADER)

    if is_multiline:
        raw_df = _parse_fields(
            _assemble_records(lines, splits, line_end, spans_splits), header, strict
        )
    else:
        mode = "FAILFAST" if strict else "PERMISSIVE"
        raw_df = spark.read.csv(
            path, header=True, enforceSchema=False, mode=mode, **csv_text.QUOTE_OPTIONS
        )
    filled_columns = {
        name: csv_text.replace_missing(F.col(name), "") for name in raw_df.columns
    }
    return parse_ids_and_dates(
        conform_to_schema(raw_df, _POSTING_STRING_SCHEMA).withColumns(filled_columns),
        date_formats,
    )


def _detect_line_separator(sample: bytes) -> str:
    """Detect the line separator. The choice affects line length, but not the parsed records."""
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    line = F.col("value")
    quote_prefixed = F.concat(F.lit('"'), line)
    line_id = F.monotonically_increasing_id().alias("line")
    return spark.read.text(path, lineSep=line_end).select(
        *(f"_metadata.{key}" for key in _SPLIT),
        F.struct("_metadata.file_block_start", line_id).alias("place"),
        line,
        line.rlike(r"[^\r\n]").alias("has_text"),
        csv_text.has_unclosed_quote(line).alias("opens"),
        (~line.contains('"') | csv_text.has_unclosed_quote(quote_prefixed)).alias(
            "stays_open"
        ),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's quote states, ``first`` non-empty line, and whether it has the header."""
    runs = _summarize_line_runs(lines).withColumn(
        "has_header", _is_first_match(F.isnotnull("first"), _FILE)
    )
    return materialize(
        _with_quote_states(runs, _FILE, F.lit(False))
        .groupBy(*_SPLIT)
        .agg(
            F.min_by("starts_inside", "place").alias("starts_inside"),
            F.max_by("ends_inside", "place").alias("ends_inside"),
            F.min("first").alias("first"),
            F.max("has_header").alias("has_header"),
            F.max("broken").alias("broken"),
        )
    )


def _summarize_line_runs(lines: DataFrame) -> DataFrame:
    """Reduce each run of consecutive lines in a split to a single quote state transition.

    A line preserves the state, toggles it, or resets it to a fixed value. A run therefore ends in
    the state set by its last reset, inverted once per subsequent toggle. Grouping into runs bounds
    the list of toggles even for a compressed file, which is a single split of arbitrary length.
    """
    line_id = F.col("place.line")
    runs = lines.groupBy(*_SPLIT, F.floor(line_id / _LINES_PER_RUN).alias("run")).agg(
        F.min(F.when(F.col("has_text"), F.struct("place", "value"))).alias("first"),
        F.max(F.when(_resets_quote_state(), F.struct(line_id, "opens"))).alias(
            "settled"
        ),
        F.collect_list(F.when(_toggles_quote_state(), line_id)).alias("flips"),
        F.max("opens").alias("broken"),
    )
    toggles_since_reset = F.filter(
        "flips", lambda x: F.isnull("settled") | (x > F.col("settled.line"))
    )
    toggled = F.size(toggles_since_reset) % 2 == 1
    reset_state = F.col("settled.opens")
    return runs.select(
        *_SPLIT,
        F.struct("file_block_start", "run").alias("place"),
        (toggled != F.coalesce(reset_state, F.lit(False))).alias("opens"),
        (toggled != F.coalesce(reset_state, F.lit(True))).alias("stays_open"),
        "first",
        "broken",
    )


def _validate_files(splits: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``status``, and whether it has multiline fields (``broken``).

    ``crossed`` is true if a multiline field spans a split boundary.
    """
    file_summaries = splits.groupBy(*_FILE).agg(
        csv_text.header(F.min("first")["value"]).alias("header"),
        F.max_by("ends_inside", "file_block_start").alias("cut_off"),
        F.max("broken").alias("broken"),
        F.max("starts_inside").alias("crossed"),
    )
    return file_summaries.withColumn(
        "status", file_status(F.col("header"), F.col("cut_off"))
    )


def _assemble_records(
    lines: DataFrame, splits: DataFrame, line_end: str, spans_splits: bool
) -> DataFrame:
    """Assemble lines into one row per ``record``, excluding headers.

    Only records that span splits are shuffled by file. Selecting them takes a second pass, so the
    fragments are materialized only if ``spans_splits`` is true.
    """

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(
            _slice_batches_by_split(batches),
            lambda batch: [batch[k][0] for k in _SPLIT],
        ):
            yield from filter(len, _merge_lines_in_batches(split_batches, line_end))

    # Broadcast the split states (one row per split) to preserve the read order of the lines.
    split_states = F.broadcast(
        splits.select(*_SPLIT, "has_header", "starts_inside", "ends_inside")
    )
    lines = lookup_join(lines, split_states, _SPLIT)
    fragments = lines.mapInArrow(merge_lines, lines.select(*_FRAGMENT_COLUMNS).schema)
    if spans_splits:
        fragments = materialize(fragments)
        is_partial = F.col("starts_inside") | F.col("ends_inside")
        complete_df = fragments.filter(~is_partial).union(
            _merge_fragments(fragments.filter(is_partial), _FILE, line_end)
        )
    else:
        complete_df = pin_file_splits(fragments.select("has_header", "value"))
    records = csv_text.records(F.concat(F.lit(line_end), "value"))
    exploded_df = complete_df.select(
        "has_header", F.posexplode_outer(records).alias("number", "record")
    )
    return exploded_df.filter(
        F.col("number") >= F.col("has_header").cast("int")
    ).select("record")


@runs_on_executors
def _merge_lines_in_batches(
    batches: Iterator[pa.RecordBatch], line_end: str
) -> Iterator[pa.RecordBatch]:
    """Merge the lines of one split into record fragments, each with its own quote states.

    Input lines carry the states of their split. If a batch ends mid-record, the lines of that
    record are prepended to the next batch.
    """
    pending_lines = None
    for lines in batches:
        if pending_lines is None:
            in_quotes, expect_header = (
                lines[key][0].as_py() for key in ("starts_inside", "has_header")
            )
        elif len(pending_lines):
            (lines,) = (
                pa.Table.from_batches([pending_lines, lines])
                .combine_chunks()
                .to_batches()
            )
        opens, stays_open, has_text = (
            np.asarray(lines[key]) for key in ("opens", "stays_open", "has_text")
        )
        states = _compute_quote_states(in_quotes, opens, stays_open)
        offsets = np.r_[0, np.flatnonzero(~states[1:-1]) + 1, len(lines)]
        starts, ends = offsets[:-1], offsets[1:]
        non_empty = np.logical_or.reduceat(has_text, starts)
        has_header = expect_header & non_empty & (np.cumsum(non_empty) == 1)

        grouped = pa.ListArray.from_arrays(offsets, lines["value"])
        value = pc.binary_join(grouped, pa.scalar(line_end, lines["value"].type))
        position_columns = (lines[key].take(starts) for key in (*_FILE, "place"))
        fragments = pa.record_batch(
            [*position_columns, value, has_header, states[starts], states[ends]],
            _FRAGMENT_COLUMNS,
        )
        n_complete = len(fragments) - int(states[-1])
        yield fragments[:n_complete]
        pending_lines = lines[offsets[n_complete] :]
        in_quotes = states[offsets[n_complete]]
        expect_header = expect_header and not non_empty[:n_complete].any()
    yield fragments[n_complete:]


@runs_on_executors
def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT)
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            yield batch.slice(start, end - start)


@runs_on_executors
def _compute_quote_states(
    initial: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line."""
    opens = np.r_[initial, opens]
    stays_open = np.r_[initial, stays_open]
    toggled = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    return (opens != toggled)[last_reset] != toggled


def _parse_fields(records: DataFrame, header: Sequence[str], strict: bool) -> DataFrame:
    parsed_df = records.withColumn("fields", csv_text.fields(F.col("record")))
    if strict:
        error_message = F.concat(F.lit("a record does not fit the header: "), "record")
        parsed_df = parsed_df.filter(
            F.assert_true(F.size("fields") == len(header), error_message).isNull()
        )
    values = (csv_text.unquote(F.get("fields", i)) for i in range(len(header)))
    return parsed_df.select(*values).toDF(*header)


def _with_quote_states(
    df: DataFrame, keys: Sequence[str], initial: Column
) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` quote states, scanning each key in order."""
    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    toggled = F.col("flipped")
    base_state = F.last(
        F.when(_resets_quote_state(), F.col("opens") != toggled), ignorenulls=True
    ).over(preceding)
    ends_inside = F.when(F.col("starts_inside"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    return (
        df.withColumn(
            "flipped", F.count_if(_toggles_quote_state()).over(preceding) % 2 == 1
        )
        .withColumn("starts_inside", F.coalesce(base_state, initial) != toggled)
        .withColumn("ends_inside", ends_inside)
    )


def _merge_fragments(
    fragments: DataFrame, keys: Sequence[str], line_end: str
) -> DataFrame:
    """Append each fragment that starts inside quotes to the previous one with the same key."""
    record_number = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy(*keys).orderBy("place")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "value")))
    agg_exprs = {
        "place": F.min("place"),
        "value": F.array_join(sorted_fragments["value"], line_end),
        "has_header": F.max("has_header"),
        "starts_inside": F.min("starts_inside"),
        "ends_inside": F.min("ends_inside"),
    }
    records = fragments.withColumn("number", record_number).groupBy(*keys, "number")
    return records.agg(*(agg_exprs[name].alias(name) for name in agg_exprs)).select(
        *_FILE, *agg_exprs
    )


def _is_first_match(condition: Column, keys: Sequence[str]) -> Column:
    return condition & (
        F.count_if(condition).over(Window.partitionBy(*keys).orderBy("place")) == 1
    )


def _resets_quote_state() -> Column:
    return F.col("opens") == F.col("stays_open")


def _toggles_quote_state() -> Column:
    return F.col("opens") & ~F.col("stays_open")
