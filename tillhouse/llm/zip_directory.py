"""List the members of a ZIP or ZIP64 archive using range reads, following the public ZIP specification."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# The signature and layout of each ZIP structure. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT = 0xFFFF


@dataclass(frozen=True)
class Member:
    """A ZIP archive member and the byte range of its data."""

    name: str
    method: int
    offset: int
    stored_size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raise ``ValueError`` if the archive is corrupt or encrypted."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    while pos < directory_size:
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_CENTRAL_HEADER, directory, pos)
        )
        name_start = pos + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the ZIP member {name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset], extra
        )
        # The data follows the local header, whose extra field may differ in length from the central header's.
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER[1].size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER[1].size + sum(local_lengths),
            stored_size,
        )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the archive comment, but only the real EOCD record ends at EOF.
    pos = max(0, tail_size - eocd_size + len(_EOCD[0]))
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        size, offset, comment_size = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_size != tail_size:
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            return size, offset
        (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack(
            _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
        )
    raise ValueError("not a ZIP file, or one that was cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_ID:
            if min(length, len(extra) - 4) < 8 * values.count(_ZIP64_SENTINEL):
                raise ValueError("a ZIP64 extra field is cut short")
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _unpack(
    structure: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = structure
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(f"the ZIP structure {signature!r} is damaged")
    return layout.unpack_from(data, offset)[1:]
