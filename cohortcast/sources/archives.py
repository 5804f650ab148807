"""Read text from ZIP archives, which Spark's built-in readers do not support.

Tasks decompress archives in memory, one block at a time; nothing is extracted to disk. Python handles
only decompression and validation. Blocks are split into lines in the JVM.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

DATA_MEMBER_SUFFIXES = (".dat", ".DAT")
BLOCK_CHARS = 1 << 16
BATCH_CHARS = 1 << 23

_BLOCK_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "file_path": pa.string(),
        "member_name": pa.string(),
        "first_line_no": pa.int64(),
        "block": pa.string(),
        "reason": pa.string(),
    }
)
# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MemberOpener = Callable[[bytes], tuple[str, Iterable[str]]]


def _decompress_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, block_chars: int
) -> Iterator[str]:
    """Yield a member's text in blocks of complete lines, with line endings normalized to LF."""
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8", newline=None
    ) as reader:
        while block := reader.read(block_chars) + reader.readline():
            yield block


def _open_member(
    content: bytes, suffixes: tuple[str, ...], block_chars: int, with_text: bool
) -> tuple[str, Iterable[str]]:
    """Validate the entire data member, then return its name and text blocks."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    member = next(
        (entry for entry in archive.infolist() if entry.filename.endswith(suffixes)),
        None,
    )
    if member is None:
        raise zipfile.BadZipFile("the archive has no data member")
    if with_text and member.file_size <= 256 * block_chars:
        return member.filename, list(_decompress_member(archive, member, block_chars))
    # The text is not needed or is too large to buffer: decompress once to validate, and again if it was requested.
    for _ in _decompress_member(archive, member, block_chars):
        pass
    return member.filename, (
        _decompress_member(archive, member, block_chars) if with_text else ()
    )


def _iter_archive_rows(content: bytes, open_member: _MemberOpener) -> Iterator[dict]:
    try:
        member_name, blocks = open_member(content)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": f"{type(error).__name__}: {error}"}
        return
    line_no = 1
    for block in blocks:
        yield {
            "member_name": member_name,
            "first_line_no": line_no,
            "block": block.removesuffix("\n"),
        }
        line_no += block.count("\n")
    yield {"member_name": member_name}


def _unzip_batches(
    batches: Iterator[pa.RecordBatch], open_member: _MemberOpener
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_chars = [], 0
        for dataset, file_path, content in zip(*batch.columns, strict=True):
            source = {"dataset": dataset.as_py(), "file_path": file_path.as_py()}
            for row in _iter_archive_rows(content.as_py(), open_member):
                rows.append(source | row)
                buffered_chars += len(row.get("block", ""))
                if buffered_chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def read_blocks(
    archives: DataFrame,
    suffixes: Sequence[str] = DATA_MEMBER_SUFFIXES,
    block_chars: int = BLOCK_CHARS,
    with_text: bool = True,
) -> DataFrame:
    """Read the first data member of each archive as blocks of complete lines.

    Each archive also produces exactly one status row, with a null ``block``. Its ``reason`` is null for
    a valid archive and holds the error for an unreadable one. Unreadable archives produce no blocks.
    If ``with_text`` is false, archives are still fully validated, but only status rows are emitted.
    """
    open_member = partial(
        _open_member,
        suffixes=tuple(suffixes),
        block_chars=block_chars,
        with_text=with_text,
    )
    unzip = partial(_unzip_batches, open_member=open_member)
    return archives.select("dataset", "file_path", "file_bytes").mapInArrow(
        unzip, from_arrow_schema(_BLOCK_SCHEMA)
    )


def get_archive_statuses(blocks: DataFrame) -> DataFrame:
    """Return one row per archive: ``dataset``, ``file_path`` and the failure ``reason`` (null if readable)."""
    return blocks.where("first_line_no IS NULL").select(
        "dataset", "file_path", "reason"
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per line: ``dataset``, ``file_path``, 1-based ``line_no``, ``member_name`` and ``line_text``."""
    lines = blocks.selectExpr(
        "*", r"posexplode(split(block, '\n')) AS (position, line_text)"
    )
    return lines.selectExpr(
        "dataset",
        "file_path",
        "first_line_no + position AS line_no",
        "member_name",
        "line_text",
    )
