"""Load keyword lists from Excel workbooks.

Spark has no .xlsx data source. Each workbook is read as one row of binary content, and a task stream-parses
its XML one sheet row at a time. Cells and shared strings are emitted as rows and joined in Spark, so task
memory does not grow with sheet size. Formulas, styles and dates are not interpreted.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formsift.operators.ordering import add_row_numbers
from formsift.questionnaire import DICTIONARY_SHEETS
from formsift.sources.outputs import Output, materialize

# Size limits for an uncompressed workbook part and for the XML of a single row or string.
MAX_PART_BYTES = 2 << 30
MAX_ELEMENT_BYTES = 8 << 20

_READ_BYTES = 1 << 16
_BATCH_ROWS = 1024

# Cell rows set ``dictionary``, ``place`` (position in the column) and either ``text`` or ``string`` (shared string
# index). Shared string rows set ``string`` and ``text``. Error rows set ``reason`` and invalidate the whole workbook,
# including any rows already emitted for it.
_PARSED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "dictionary": pa.string(),
        "place": pa.int64(),
        "string": pa.int64(),
        "text": pa.string(),
        "reason": pa.string(),
    }
)

# Exceptions the standard library raises for a corrupt, encrypted or incomplete archive.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    RuntimeError,
    ValueError,
)


class _InvalidWorkbookError(Exception):
    """Raised when a workbook is missing the keyword lists or exceeds a size limit."""


def _unescape(text: str) -> str:
    """Decode the UTF-16 escapes for characters XML cannot represent, such as ``_x000D_`` for a carriage return."""
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _plain_text(string: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string element, excluding phonetic guides."""
    return "".join(
        _unescape(node.text or "")
        for node in (*string.iterfind("{*}t"), *string.iterfind("{*}r/{*}t"))
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_value(cell: ElementTree.Element) -> str | int:
    """Return a cell's text, or the index of the shared string it references."""
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_plain_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return range(MAX_PART_BYTES).index(int(value))
    if value and cell_type == "n" and not value.isdigit():
        return str(int(float(value)) if float(value).is_integer() else float(value))
    return _unescape(value)


def _cells_by_column(row: ElementTree.Element) -> dict[int, ElementTree.Element]:
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cells[column] = cell
    return cells


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))

    def _elements(self, target: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield a part's elements with the given tag in document order, removing processed elements from the tree."""
        entry = self._archive.getinfo(
            posixpath.normpath(posixpath.join("/xl", target))[1:]
        )
        if entry.file_size > MAX_PART_BYTES:
            raise _InvalidWorkbookError(
                f"{entry.filename} unpacks to more than {MAX_PART_BYTES:,} bytes"
            )
        parser = ElementTree.XMLPullParser(("start", "end"))
        parents = []
        matched = None
        buffered_bytes = 0
        with self._archive.open(entry) as part:
            for chunk in chain(iter(partial(part.read, _READ_BYTES), b""), [b""]):
                if (buffered_bytes := buffered_bytes + len(chunk)) > MAX_ELEMENT_BYTES:
                    raise _InvalidWorkbookError(
                        f"{entry.filename} has an element of more than {MAX_ELEMENT_BYTES:,} bytes"
                    )
                if chunk:
                    parser.feed(chunk)
                else:
                    parser.close()
                for event, element in parser.read_events():
                    if matched is None and event == "start":
                        parents.append(element)
                        matched = (
                            element if element.tag.rpartition("}")[2] == tag else None
                        )
                    elif matched is None or element is matched:
                        if matched is not None:
                            yield matched
                        parents.pop()
                        matched, buffered_bytes = None, 0
                        if parents:
                            del parents[-1][0]

    def _targets(self, predicate: Callable[[Mapping[str, str]], bool]) -> Iterator[str]:
        relationships = self._elements("_rels/workbook.xml.rels", "Relationship")
        return (rel.attrib["Target"] for rel in relationships if predicate(rel.attrib))

    def strings(self) -> Iterator[tuple[int, ElementTree.Element]]:
        """Iterate over the shared strings as (index, element) pairs."""
        parts = self._targets(lambda rel: rel["Type"].endswith("/sharedStrings"))
        return enumerate(
            chain.from_iterable(self._elements(part, "si") for part in parts)
        )

    def rows(self, sheet_name: str) -> Iterator[ElementTree.Element]:
        """Iterate over the rows stored in a sheet."""
        for sheet in self._elements("workbook.xml", "sheet"):
            if sheet.get("name") == sheet_name:
                rel_ids = [
                    value
                    for attribute, value in sheet.items()
                    if attribute.endswith("}id")
                ]
                (part,) = self._targets(lambda rel: rel["Id"] in rel_ids)
                return self._elements(part, "row")
        raise _InvalidWorkbookError(f"no sheet '{sheet_name}'")


def _parse_workbook(
    content: bytes | None, sheets: Mapping[str, tuple[str, str]]
) -> Iterator[dict]:
    """Yield the cells under each dictionary's leftmost matching header, followed by the shared strings."""
    if content is None:
        raise _InvalidWorkbookError("no content")
    workbook = _Workbook(content)
    rows = {
        dictionary: workbook.rows(sheet) for dictionary, (sheet, _) in sheets.items()
    }
    headers = {dictionary: {} for dictionary in sheets}
    for dictionary in sheets:
        # Empty rows are not stored, so the first stored row may not be row 1.
        if (first_row := next(rows[dictionary], None)) is not None and first_row.get(
            "r", "1"
        ) == "1":
            headers[dictionary] = {
                column: _cell_value(cell)
                for column, cell in _cells_by_column(first_row).items()
            }
    header_indices = {
        value
        for row in headers.values()
        for value in row.values()
        if isinstance(value, int)
    }
    leading_strings = islice(workbook.strings(), max(header_indices, default=-1) + 1)
    header_texts = {
        i: _plain_text(string) for i, string in leading_strings if i in header_indices
    }
    n_unresolved = 0

    for dictionary, (sheet, header) in sheets.items():
        columns = [
            column
            for column, value in headers[dictionary].items()
            if header_texts.get(value, value) == header
        ]
        if not columns:
            raise _InvalidWorkbookError(f"no column '{header}' on sheet '{sheet}'")
        cells = (_cells_by_column(row).get(min(columns)) for row in rows[dictionary])
        for position, value in enumerate(
            _cell_value(cell) for cell in cells if cell is not None
        ):
            if isinstance(value, int):
                n_unresolved = max(n_unresolved, value + 1)
            yield {
                "dictionary": dictionary,
                "place": position,
                "string" if isinstance(value, int) else "text": value,
            }
    for i, string in workbook.strings():
        n_unresolved -= 1
        yield {"string": i, "text": _plain_text(string)}
    if n_unresolved > 0:
        raise LookupError("a cell refers to a string that is missing")


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read an .xlsx file or a directory of them, numbering ``workbook_id`` from 0 by modification time, then path."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(path)
    )
    ids = add_row_numbers(
        files.select("modificationTime", "path"),
        ["modificationTime", "path"],
        "workbook_id",
    ).table
    file_name = F.substring_index("path", "/", -1)
    return files.join(ids, "path").select(
        "workbook_id", file_name.alias("file_name"), "content"
    )


def parse_workbooks(
    workbooks: DataFrame, sheets: Mapping[str, tuple[str, str]] = DICTIONARY_SHEETS
) -> DataFrame:
    """Parse workbooks into one DataFrame of keyword cells, shared strings and error rows with a ``reason``."""

    def parse_upload(upload: dict) -> Iterator[dict]:
        try:
            yield from (
                row | {"workbook_id": upload["workbook_id"]}
                for row in _parse_workbook(upload["content"], sheets)
            )
        except _InvalidWorkbookError as error:
            yield upload | {"reason": str(error), "content": None}
        except _CORRUPTION_ERRORS as error:
            yield upload | {"reason": f"unreadable: {error}", "content": None}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed_rows = (
            row
            for batch in batches
            for upload in batch.to_pylist()
            for row in parse_upload(upload)
        )
        while rows := list(islice(parsed_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)

    return workbooks.select("workbook_id", "file_name", "content").mapInArrow(
        parse_batches, from_arrow_schema(_PARSED_SCHEMA)
    )


def load_workbooks(workbooks: DataFrame, output: Output) -> DataFrame:
    """Parse workbooks, write the ``keywords`` and ``quarantine`` tables, and return ``keywords``."""
    parsed = materialize(parse_workbooks(workbooks))
    invalid_workbooks = parsed.where(F.col("reason").isNotNull()).select(
        "workbook_id", "file_name", "reason"
    )
    shared_strings = parsed.where(F.col("dictionary").isNull()).select(
        "workbook_id", "string", "text"
    )
    cells = parsed.where(F.col("dictionary").isNotNull()).join(
        invalid_workbooks, "workbook_id", "left_anti"
    )
    non_empty = cells.unionByName(
        cells.drop("text").join(shared_strings, ["workbook_id", "string"])
    ).where(F.col("text") != "")
    # A sheet has at most about a million rows, so each window partition fits in a single task.
    pos = (
        F.row_number()
        .over(Window.partitionBy("workbook_id", "dictionary").orderBy("place"))
        .cast("bigint")
        - 1
    )
    keywords = non_empty.select(
        "workbook_id", "dictionary", pos.alias("pos"), F.col("text").alias("keyword")
    )
    with output.new_version() as version:
        version.write("quarantine", invalid_workbooks)
        return version.write("keywords", keywords)


def get_latest_keyword_lists(keywords: DataFrame) -> DataFrame:
    """Return the keyword lists from the latest workbook that contains keywords."""
    latest_id = keywords.agg(F.max("workbook_id")).first()[0]
    if latest_id is None:
        raise ValueError(
            "no workbook is usable: each is unreadable, lacks a keyword column or lists no keywords"
        )
    return keywords.where(F.col("workbook_id") == latest_id).drop("workbook_id")
