"""Read and write page histories as XML dumps that can be imported back into a wiki.

Spark renders and sorts the elements, and tasks stream them to and from the files. A page element
cannot be split, so one task writes all of its revisions, without loading them all into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
)

from wikilake.operators.keyed import union_by_name
from wikilake.schemas import arrow_schema
from wikilake.session import collect_small, write_table
from wikilake.sources.files import HadoopFolder, resolve_arrow_filesystem

DEFAULT_FILE_BYTES = 256 * 2**20

# Mappings from XML tag to column name for pages and revisions.
_PAGE_ELEMENTS = {"title": "title", "ns": "namespace", "id": "page_id"}
_REVISION_ELEMENTS = {
    "id": "rev_id",
    "parentid": "parent_id",
    "timestamp": "rev_timestamp",
    "model": "content_model",
    "format": "content_format",
    "text": "text",
}
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# Escape carriage returns too, since XML parsers normalize them to line feeds.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

_MANIFEST = "file STRING, bytes BIGINT"
_MANIFEST_FOLDER = "_manifest"
_DUMP_READ_SCHEMA = """
    file STRING, page_id BIGINT, rev_id BIGINT, position BIGINT, namespace INT, title STRING,
    parent_id BIGINT, rev_timestamp STRING, content_model STRING, content_format STRING, text STRING
"""
_BATCH_CHARS = 2**23
_ROW_OVERHEAD_CHARS = 500


def write_dumps(
    pages: DataFrame,
    revisions: DataFrame,
    namespaces: DataFrame,
    folder: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write ``pages`` with their ``revisions`` in ascending id order and return the manifest.

    Each file is a standalone document that starts with the ``namespaces`` and is visible only once
    complete. The manifest is committed last. Null values are omitted, and characters that are
    invalid in XML are replaced with U+FFFD.
    """
    output_dir = HadoopFolder(pages.sparkSession, folder)
    output_dir.make_new()
    namespace_xml = format_string(
        '<namespace key="%d">%s</namespace>\n', "namespace", _escape_xml("prefix")
    )
    namespace_rows = sorted(
        collect_small(namespaces.select("namespace", namespace_xml), "namespaces")
    )
    header = (
        '<?xml version="1.0" encoding="UTF-8"?>\n<mediawiki>\n<siteinfo><namespaces>\n'
    )
    header += (
        "".join(element for _, element in namespace_rows) + "</namespaces></siteinfo>\n"
    )

    def render_part(df: DataFrame, order: int, *xml: Column) -> DataFrame:
        xml_df = df.withColumns(
            {"part": lit(order), "xml": concat(*xml).cast("binary")}
        )
        return xml_df.select("page_id", "part", "xml", *{"rev_id"} & set(df.columns))

    open_tag = lit("<revision>\n")
    close_tag = lit("</revision>\n")
    part_dfs = [
        render_part(pages, 0, lit("<page>\n"), _build_xml_elements(_PAGE_ELEMENTS)),
        render_part(
            revisions, 1, open_tag, _build_xml_elements(_REVISION_ELEMENTS), close_tag
        ),
        render_part(pages, 2, lit("</page>\n")),
    ]
    sorted_df = (
        union_by_name(part_dfs)
        .repartition("page_id")
        .sortWithinPartitions("page_id", "part", "rev_id")
    )
    write_partition = partial(
        _write_files, output_dir.uri(), header.encode(), file_bytes
    )
    manifest_df = sorted_df.select("page_id", "part", "xml").mapInArrow(
        write_partition, _MANIFEST
    )
    return write_table(manifest_df, f"{folder}/{_MANIFEST_FOLDER}")


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per revision, with its source ``file`` and its ``position`` within the page."""
    files_df = (
        spark.read.schema(_MANIFEST)
        .parquet(f"{folder}/{_MANIFEST_FOLDER}")
        .select("file")
    )
    read_partition = partial(
        _read_files, HadoopFolder(spark, folder).uri(), arrow_schema(_DUMP_READ_SCHEMA)
    )
    # Each file is a tiny row that is expensive to process, so set the partition count explicitly.
    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, _DUMP_READ_SCHEMA
    )


def _escape_xml(column: str) -> Column:
    text = col(column).cast("string")
    text = regexp_replace(text, _INVALID_XML_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}")
    for character, escaped in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def _build_xml_elements(columns_by_tag: dict[str, str]) -> Column:
    elements = (
        concat(lit(f"<{tag}>"), _escape_xml(column), lit(f"</{tag}>\n"))
        for tag, column in columns_by_tag.items()
    )
    return concat_ws("", *elements)


def _assign_file_names(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple]:
    file_name, current_bytes = None, file_bytes
    for batch in batches:
        for page_id, part, xml in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if part == 0 and current_bytes >= file_bytes:
                file_name = f"history_{page_id:012d}.xml"
                current_bytes = 0
            current_bytes += len(xml)
            yield file_name, xml


def _write_files(
    folder: str, head: bytes, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_filesystem(folder)
    for file_name, parts in groupby(
        _assign_file_names(batches, file_bytes), lambda pair: pair[0]
    ):
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
            stream.write(head)
            stream.writelines(xml for _, xml in parts)
            stream.write(b"</mediawiki>\n")
            size = stream.tell()
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name], "bytes": [size]})


def _parse_revisions(stream: pa.NativeFile) -> Iterator[dict]:
    """Yield a document's revisions, removing each from the tree once parsed to limit memory use."""
    events = ElementTree.iterparse(stream, ("start", "end"))
    _, root = next(events)
    for event, element in events:
        if (event, element.tag) == ("start", "page"):
            page, position = element, 0
        elif (event, element.tag) == ("end", "page"):
            root.remove(page)
        elif (event, element.tag) == ("end", "revision"):
            position += 1
            row = {column: page.findtext(tag) for tag, column in _PAGE_ELEMENTS.items()}
            row |= {
                column: element.findtext(tag)
                for tag, column in _REVISION_ELEMENTS.items()
            }
            page.remove(element)
            yield row | {"position": position}


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch(
            {n: [row[n] for row in rows] for n in schema.names}
        ).cast(schema)

    fs, path = resolve_arrow_filesystem(folder)
    rows, buffered_chars = [], 0
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with fs.open_input_stream(f"{path}/{file_name}", buffer_size=2**20) as stream:
            for revision in _parse_revisions(stream):
                rows.append(revision | {"file": file_name})
                buffered_chars += len(revision["text"] or "") + _ROW_OVERHEAD_CHARS
                if buffered_chars >= _BATCH_CHARS:
                    yield to_record_batch(rows)
                    rows, buffered_chars = [], 0
    yield to_record_batch(rows)
