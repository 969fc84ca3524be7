"""CSV metadata needed before a scan: column names, line terminator and file size."""

import csv
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from hearthline.errors import MissingInputError
from hearthline.sources import filesystem

_HEADER_SEARCH_BYTES = (1 << 12, 1 << 16, 1 << 22)
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"(?P<blank_lines>(?:\r?\n)*+)(?P<names>{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?P<end>\r?\n|\r(?=.))?"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


@dataclass(frozen=True)
class CsvPart:
    """A single UTF-8 CSV file with a header. For a part file in a CSV directory, ``name`` includes the directory name.

    ``line_end`` is the line terminator: LF (which also covers CRLF) or a bare CR.
    """

    path: str
    name: str
    header: tuple[str, ...]
    as_written: tuple[str, ...]
    line_end: str
    lines_before_header: int
    status: filesystem.FileStatus


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or a directory of part files that each have their own header."""

    parts: tuple[CsvPart, ...]

    @property
    def header(self) -> tuple[str, ...]:
        """The column names across all parts, in order of first appearance."""
        return tuple(dict.fromkeys(name for part in self.parts for name in part.header))


def read_csv_metadata(
    spark: SparkSession, path: str, snake_case: bool = False
) -> CsvFile:
    """Read only the headers at ``path``. With ``snake_case``, ``ClosePrice`` becomes ``close_price``."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No CSV file at {path}")
    name_depth = 2 if filesystem.status(spark, path).is_folder else 1
    parts = []
    for part_path, status in filesystem.list_entries(spark, path).items():
        if not status.is_folder and not part_path.rpartition("/")[2].startswith(
            ("_", ".")
        ):
            match = _find_header(spark, part_path)
            headers = parse_header(match["names"], snake_case), parse_header(
                match["names"]
            )
            name = "/".join(part_path.split("/")[-name_depth:])
            line_end = "\r" if match["end"] == "\r" else "\n"
            parts.append(
                CsvPart(
                    part_path,
                    name,
                    *headers,
                    line_end,
                    match["blank_lines"].count("\n"),
                    status,
                )
            )
    if not parts:
        raise MissingInputError(
            f"No CSV at {path} that Spark reads; it skips names that start with _ or a dot"
        )
    return CsvFile(tuple(parts))


def parse_header(line: str, snake_case: bool = False) -> tuple[str, ...]:
    """Parse a header line into column names. A duplicate ``a`` becomes ``a.1``, and an empty name ``unnamed``."""
    columns: list[str] = []
    for name in next(csv.reader([line])):
        name = _CAMEL_CASE_BOUNDARY.sub("_", name).lower() if snake_case else name
        columns.append(
            next(
                candidate
                for candidate in _candidate_names(name or "unnamed")
                if candidate not in columns
            )
        )
    return tuple(columns)


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Rename distinct ``names`` that collide with each other or with ``reserved``, ignoring case as Spark does.

    A colliding name gets a numeric suffix. Lowercase names take priority, since all known columns are lowercase.
    """
    used, renames = set(reserved), {}
    for name in sorted(names, key=lambda column: column != column.lower()):
        renames[name] = next(
            candidate
            for candidate in _candidate_names(name)
            if candidate.lower() not in used
        )
        used.add(renames[name].lower())
    return [renames[name] for name in names]


def _candidate_names(name: str) -> Iterator[str]:
    return (f"{name}.{suffix}" if suffix else name for suffix in count())


def _find_header(spark: SparkSession, path: str) -> re.Match:
    for size in _HEADER_SEARCH_BYTES:
        prefix = filesystem.read_first_bytes(spark, path, size)
        match = _HEADER_PATTERN.match(prefix.decode("utf-8-sig", errors="replace"))
        if match["end"] or len(prefix) < size:
            return match
    raise ValueError(f"{path} does not start with a CSV header line")
