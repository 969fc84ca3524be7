"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

Spark's built-in reader assigns a multiline CSV file to a single task. This reader scans each file as blocks of lines,
and each task assembles its own lines into records. A task cannot tell whether its block starts inside quotes, so
files that Spark may split get a first pass: each block emits the partial records at its boundaries for both possible
start states, and only those are shuffled.

The task that assembles a batch of records also splits them into fields, using the rules in ``functions.csv_fields``.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, substring_index

from hearthline.functions.csv_fields import NULL_TOKENS
from hearthline.scaling.checkpoints import checkpoint
from hearthline.settings import get_max_record_bytes
from hearthline.sources.csv_headers import CsvPart

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEYS = ["url", "block"]
_QUOTE, _COMMA = b'",'
_ENCLOSING_QUOTES = r'^"((?:[^"]|"")*)"'
_POSITION_SCHEMA = "part string, block long, line long"
_BLOCK_BOUNDARY_SCHEMA = "url string, block long, if_inside boolean, head binary, tail binary, tail_line long, too_long boolean"


def read_records(
    spark: SparkSession, parts: Sequence[CsvPart], names: Sequence[str] | None = None
) -> DataFrame:
    """Read the data records of ``parts``, which must share a line terminator.

    Returns ``part``, ``block``, ``line`` and ``fields``. ``block`` is the byte offset of the block where a record
    starts, and ``line`` is its line index in that block. Empty fields and null tokens become null. Reading fails if a
    quote is never closed, or is not closed within :func:`get_max_record_bytes`.

    If ``names`` is given, ``fields`` is replaced by one column per name, resolved against each part's own header.
    """
    headers = {
        "/".join(part.path.split("/")[-2:]): (
            part.name,
            part.lines_before_header,
            part.header,
        )
        for part in parts
    }
    scan = _Scan(
        headers, names, parts[0].line_end.encode(), get_max_record_bytes(spark)
    )
    min_split_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), spark._jconf.filesOpenCostInBytes()
    )
    record_dfs = []
    if small_parts := [part for part in parts if part.status.size <= min_split_bytes]:
        record_dfs.append(
            _read_lines(spark, small_parts).mapInArrow(
                scan.records_within_blocks, scan.schema
            )
        )
    if splittable_parts := [
        part for part in parts if part.status.size > min_split_bytes
    ]:
        record_dfs.append(
            _parse_split_files(
                _pin_partitions(_read_lines(spark, splittable_parts)), scan
            )
        )
    return reduce(DataFrame.union, record_dfs)


def _parse_split_files(lines_df: DataFrame, scan: "_Scan") -> DataFrame:
    boundaries_df = checkpoint(
        lines_df.mapInArrow(scan.loose_ends, _BLOCK_BOUNDARY_SCHEMA)
    )
    transitions_df = boundaries_df.select(
        *_BLOCK_KEYS, "if_inside", col("tail").isNotNull().alias("ends_inside")
    )
    start_states_df = transitions_df.groupBy("url").applyInArrow(
        _block_start_states, "url string, block long, if_inside boolean"
    )
    # Safe to broadcast and collect: there is one row per block, and Spark's file scan already lists every block.
    resolved_df = boundaries_df.join(
        broadcast(start_states_df), [*_BLOCK_KEYS, "if_inside"]
    ).repartition("url")
    scan = replace(
        scan,
        starting_inside=frozenset(
            map(
                tuple,
                start_states_df.filter("if_inside").select(*_BLOCK_KEYS).collect(),
            )
        ),
    )
    cross_block_df = resolved_df.sortWithinPartitions(*_BLOCK_KEYS).mapInArrow(
        scan.records_across_blocks, scan.schema
    )
    return lines_df.mapInArrow(scan.records_within_blocks, scan.schema).union(
        cross_block_df
    )


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the file splits of ``df``. Spark otherwise recomputes them for each job based on the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def _read_lines(spark: SparkSession, parts: Sequence[CsvPart]) -> DataFrame:
    """Read ``parts`` as lines, each tagged with its file and block offset."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", part.path) for part in parts]
    return spark.read.text(escaped_paths, lineSep=parts[0].line_end).select(
        substring_index("_metadata.file_path", "/", -2).alias("url"),
        col("_metadata.file_block_start").alias("block"),
        expr("_metadata.file_block_length >= _metadata.file_size").alias(
            "is_whole_file"
        ),
        col("value").cast("binary").alias("text"),
    )


def _scan_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return the quote state after each transition. A transition preserves, toggles or overwrites the state."""
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_overwrite = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), -1)
    )
    return (
        np.append(from_outside ^ toggle_parity, starts_inside)[last_overwrite]
        ^ toggle_parity
    )


def _ends_inside_quotes(segments: pa.BinaryArray, starts_inside: bool) -> np.ndarray:
    """Return whether each segment ends inside quotes, for text split on line terminators or commas.

    Only an odd-length run of quotes can change the state. It closes an open quoted field, or else opens one if it is
    at the start of a field.
    """
    _, offsets_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, segments.offset + len(segments) + 1
    )[segments.offset :]
    data = np.frombuffer(data_buffer, np.uint8)
    quote_positions = offsets[0] + np.flatnonzero(
        data[offsets[0] : offsets[-1]] == _QUOTE
    )
    segment_indices = (
        np.searchsorted(offsets, quote_positions.astype(offsets.dtype), "right") - 1
    )
    previous_bytes = np.where(
        quote_positions == offsets[segment_indices], _COMMA, data[quote_positions - 1]
    )
    run_starts = np.flatnonzero(previous_bytes != _QUOTE)
    odd_runs = run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    in_quotes = _scan_quote_states(
        previous_bytes[odd_runs] == _COMMA, np.zeros(len(odd_runs), bool), starts_inside
    )
    return np.repeat(
        np.append(starts_inside, in_quotes),
        np.diff(segment_indices[odd_runs], prepend=0, append=len(segments)),
    )


def _split_records(records: pa.BinaryArray) -> pa.ListArray:
    """Split complete ``records`` into fields, removing CSV quoting and converting null tokens to null."""
    segments = pc.split_pattern(_as_utf8(records), b",")
    is_field_start = np.append(
        True, ~_ends_inside_quotes(segments.values, starts_inside=False)
    )
    fields = pc.binary_join(
        pa.ListArray.from_arrays(np.flatnonzero(is_field_start), segments.values), b","
    )
    is_quoted = pc.starts_with(fields, b'"')
    unquoted = pc.replace_substring_regex(
        fields.filter(is_quoted), _ENCLOSING_QUOTES, r"\1"
    )
    fields = pc.replace_with_mask(
        fields, is_quoted, pc.replace_substring(unquoted, b'""', b'"')
    ).view(pa.string())
    values = pc.if_else(pc.is_in(fields, pa.array(NULL_TOKENS)), None, fields)
    return pa.ListArray.from_arrays(
        np.cumsum(is_field_start, dtype=np.int32)[segments.offsets.to_numpy()] - 1,
        values,
    )


def _extract_columns(
    fields: pa.ListArray, header: Sequence[str], names: Sequence[str]
) -> Iterator[pa.Array]:
    """Yield one column per name, with nulls where ``header`` lacks the name or a record has too few fields."""
    offsets = fields.offsets.to_numpy()
    positions = {name: position for position, name in enumerate(header)}
    for name in names:
        indices = offsets[:-1] + positions[name] if name in positions else offsets[1:]
        yield fields.values.take(pa.array(indices, mask=indices >= offsets[1:]))


def _as_utf8(values: pa.BinaryArray) -> pa.BinaryArray:
    """Replace invalid UTF-8 sequences in ``values`` with the Unicode replacement character."""
    try:
        return values.cast(pa.string()).view(pa.binary())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.binary(),
        )


def _block_start_states(transitions: pa.Table) -> pa.Table:
    """Determine whether each block of a file starts inside quotes, given its end state for both start states."""
    transitions = transitions.sort_by(
        [("block", "ascending"), ("if_inside", "ascending")]
    )
    end_states = _scan_quote_states(
        *np.asarray(transitions["ends_inside"]).reshape(-1, 2).T, starts_inside=False
    )
    return (
        transitions[::2]
        .select(_BLOCK_KEYS)
        .append_column("if_inside", pa.array([False, *end_states[:-1]]))
    )


class _RecordAssembler:
    """Assembles the lines of one block into records.

    ``head`` is the remainder of a record started in an earlier block, and ``tail`` is the record still incomplete.
    """

    def __init__(
        self, starts_inside: bool, line_end: bytes, max_record_bytes: int
    ) -> None:
        self._line_end = line_end
        self._limit = max_record_bytes
        self._lines_read = 0
        self.head = None
        self.tail = b"" if starts_inside else None
        self.tail_line = -1
        self.too_long = False

    def feed(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Return the starting line and text of each record that starts in this block and ends in ``batch``."""
        lines = batch["text"].cast(pa.binary())
        in_quotes = _ends_inside_quotes(lines, starts_inside=self.tail is not None)
        record_offsets = np.flatnonzero(
            np.concatenate([[True], ~in_quotes[:-1], [True]])
        )
        records = pc.binary_join(
            pa.ListArray.from_arrays(record_offsets, lines), self._line_end
        )
        line_numbers = self._lines_read + record_offsets[:-1]
        is_multiline = in_quotes[record_offsets[:-1]]
        if self.tail is not None:
            records = pa.concat_arrays(
                [
                    pa.array([self.tail + self._line_end + records[0].as_py()]),
                    records[1:],
                ]
            )
            line_numbers[0], is_multiline[0] = self.tail_line, True
        self.too_long |= bool(
            (pc.binary_length(records).to_numpy()[is_multiline] > self._limit).any()
        )
        self._lines_read, self.tail = self._lines_read + len(batch), None
        if in_quotes[-1]:
            self.tail, self.tail_line = (
                b"" if self.too_long else records[-1].as_py()
            ), int(line_numbers[-1])
            line_numbers = line_numbers[:-1]
            records = records[:-1]
        if len(line_numbers) and line_numbers[0] < 0:
            self.head, line_numbers, records = (
                records[0].as_py(),
                line_numbers[1:],
                records[1:],
            )
        return line_numbers, records


@dataclass(frozen=True)
class _Scan:
    """Executor-side scan logic. ``headers`` maps a part's path suffix to its name, header line index and columns."""

    headers: dict[str, tuple[str, int, tuple[str, ...]]]
    names: Sequence[str] | None
    line_end: bytes
    limit: int
    starting_inside: frozenset[tuple[str, int]] = frozenset()

    @property
    def schema(self) -> str:
        if self.names is None:
            return f"{_POSITION_SCHEMA}, fields array<string>"
        return ", ".join(
            [
                _POSITION_SCHEMA,
                *(f"field_{index} string" for index in range(len(self.names))),
            ]
        )

    def loose_ends(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (url, block), block_batches in groupby(
            _split_batches_by_block(batches),
            key=lambda batch: _first(batch, *_BLOCK_KEYS),
        ):
            assemblers = [
                _RecordAssembler(starts_inside, self.line_end, self.limit)
                for starts_inside in (False, True)
            ]
            for batch in block_batches:
                for assembler in assemblers:
                    assembler.feed(batch)
            fragments = {
                attr: pa.array(
                    [getattr(assembler, attr) for assembler in assemblers], pa.binary()
                )
                for attr in ("head", "tail")
            }
            metadata = {
                attr: [getattr(assembler, attr) for assembler in assemblers]
                for attr in ("tail_line", "too_long")
            }
            yield pa.record_batch(
                {"url": [url] * 2, "block": [block] * 2, "if_inside": [False, True]}
                | fragments
                | metadata
            )

    def records_within_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            _split_batches_by_block(batches),
            key=lambda batch: _first(batch, *_BLOCK_KEYS, "is_whole_file"),
        )
        for (url, block, is_whole_file), block_batches in blocks:
            assembler = _RecordAssembler(
                (url, block) in self.starting_inside, self.line_end, self.limit
            )
            for batch in block_batches:
                line_numbers, records = assembler.feed(batch)
                if assembler.too_long:
                    break
                yield self._records(url, block, line_numbers, records)
            # For multi-block files, records_across_blocks raises instead: only it knows where the record started.
            if is_whole_file and (assembler.too_long or assembler.tail is not None):
                raise self._unclosed(
                    url, block, None if assembler.too_long else assembler.tail_line
                )

    def records_across_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for url, boundaries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["url"],
        ):
            block, line_number, buffer = 0, 0, b""
            for boundary in boundaries:
                if boundary["head"] is not None:
                    buffer += boundary["head"]
                    if len(buffer) > self.limit:
                        break
                    yield self._records(
                        url, block, np.array([line_number]), pa.array([buffer])
                    )
                    buffer = b""
                if boundary["tail"] is not None and boundary["tail_line"] >= 0:
                    block = boundary["block"]
                    line_number = boundary["tail_line"]
                buffer += boundary["tail"] or b""
                if boundary["too_long"] or len(buffer) > self.limit:
                    raise self._unclosed(url, block if buffer else boundary["block"])
            if buffer:
                raise self._unclosed(url, block, line_number)

    def _records(
        self, url: str, block: int, line_numbers: np.ndarray, records: pa.Array
    ) -> pa.RecordBatch:
        part_name, header_line, header = self.headers[unquote(url)]
        if (ends_with_cr := pc.ends_with(records, b"\r")).true_count:
            records = pc.if_else(ends_with_cr, pc.binary_slice(records, 0, -1), records)
        is_data_record = (pc.binary_length(records).to_numpy() > 0) & (
            line_numbers > (-1 if block else header_line)
        )
        line_numbers = line_numbers[is_data_record]
        fields = _split_records(records.filter(is_data_record))
        position_columns = {
            "part": pa.repeat(part_name, len(line_numbers)),
            "block": np.full(len(line_numbers), block),
            "line": line_numbers,
        }
        if self.names is None:
            return pa.record_batch(position_columns | {"fields": fields})
        columns = _extract_columns(fields, header, self.names)
        return pa.record_batch(
            position_columns
            | {f"field_{index}": column for index, column in enumerate(columns)}
        )

    def _unclosed(
        self, url: str, block: int, line_number: int | None = None
    ) -> ValueError:
        location = (
            f"after byte {block}"
            if line_number is None
            else f"in line {line_number + 1} after byte {block}"
        )
        return ValueError(
            f"{self.headers[unquote(url)][0]}: a quote {location} is not closed within {self.limit} bytes"
        )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at block boundaries so that each output batch belongs to a single block."""
    for batch in batches:
        key_changed = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _BLOCK_KEYS)
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            )
        )


def _first(batch: pa.RecordBatch, *names: str) -> tuple:
    return tuple(batch[name][0].as_py() for name in names)
