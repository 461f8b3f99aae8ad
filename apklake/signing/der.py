"""Minimal ASN.1 parser for signature blocks. Malformed input raises ``ValueError``."""

from typing import NamedTuple


class Element(NamedTuple):
    tag: int
    value: bytes
    encoded: bytes

    def children(self) -> list["Element"]:
        elements, offset = [], 0
        while offset < len(self.value):
            elements.append(read(self.value, offset))
            offset += len(elements[-1].encoded)
        return elements

    def integer(self) -> int:
        return int.from_bytes(self.value)

    def object_id(self) -> str:
        arcs, arc = [], 0
        for byte in self.value:
            arc = arc << 7 | byte & 0x7F
            if byte < 0x80:
                arcs.append(arc)
                arc = 0
        first, *rest = arcs
        return ".".join(map(str, [*divmod(first, 40), *rest]))


def read(data: bytes, offset: int = 0) -> Element:
    """Parse the element that starts at ``offset``."""
    tag, length = data[offset : offset + 2]
    start = offset + 2
    if length == 0x80:
        # Streaming signers use BER indefinite-length encoding, terminated by two zero bytes.
        end = start
        while data[end : end + 2] != b"\0\0":
            end += len(read(data, end).encoded)
        return Element(tag, data[start:end], data[offset : end + 2])
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[offset + 2 : start])
    if start + length > len(data):
        raise ValueError("an element runs past the end of its data")
    return Element(tag, data[start : start + length], data[offset : start + length])
