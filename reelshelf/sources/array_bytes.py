"""Executor-side scanning of one block of a JSON array file for quotes, brackets and commas.

A delimiter is the array's opening bracket, a top-level comma or the closing bracket. An element is
the content between two delimiters, and belongs to the block containing its leading delimiter.
"""

import codecs
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = b" \t\r\n"
_IS_STRUCTURAL_CHAR = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
# Chunk size for reads past either end of a block.
_PEEK_BYTES = 1 << 16


def summarize_block(file: pa.NativeFile, low: int, high: int) -> dict:
    """Summarize a block for both possible entry states: `outside` and `inside` a string.

    Each state has the net depth change (`rise`), the minimum relative depth of any comma (`floor`)
    and the number of `commas` at that depth. Only those commas can be top-level delimiters.
    """
    _, tokens, is_quoted = _find_structural_chars(
        file, low, file.read_at(high - low, low)
    )
    summary = {"quotes": int((tokens == ord('"')).sum())}
    for entry_state, is_structural in (("outside", ~is_quoted), ("inside", is_quoted)):
        deltas = _DEPTH_DELTA[tokens] * is_structural
        comma_depths = np.cumsum(deltas)[is_structural & (tokens == ord(","))]
        min_depth = int(comma_depths.min()) if len(comma_depths) else 0
        num_commas = int((comma_depths == min_depth).sum())
        summary[entry_state] = {
            "rise": int(deltas.sum()),
            "floor": min_depth,
            "commas": num_commas,
        }
    return summary


def elements(
    file: pa.NativeFile, low: int, high: int, in_string: bool, depth: int
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield (offset, bytes, is_complete) for each element of a block, given its entry state."""
    segments = _iter_segments(file, low, high, in_string, depth)
    _, prefix, _, delim = next(segments)
    if not low and (
        prefix.removeprefix(codecs.BOM_UTF8).strip(_WHITESPACE) or delim not in b"["
    ):
        raise ValueError("it doesn't begin with an array")
    for offset, segment, is_balanced, next_delim in segments:
        element = segment.lstrip(_WHITESPACE)
        if delim not in b"[," and (element or next_delim or delim != b"]"):
            raise ValueError(f"its array is broken at byte {offset - 1}")
        offset += len(segment) - len(element)
        # A number that ends at EOF may be truncated.
        if (
            next_delim
            or element
            and is_balanced
            and element[-1] in b'}]"' + _WHITESPACE
        ):
            if element or delim + next_delim != b"[]":
                yield offset, element.rstrip(_WHITESPACE), True
        elif element:
            yield offset, element, False
        delim = next_delim


def _iter_segments(
    file: pa.NativeFile, low: int, high: int, in_string: bool, depth: int
) -> Iterator[tuple[int, bytes, bool, bytes]]:
    """Split the bytes from `low` on delimiters, stopping at the first one at or after `high`.

    Yields (offset, bytes, is_balanced, trailing delimiter), with an empty delimiter if none was
    found. The first segment is partial unless the block is at the start of the file.
    """
    start, offset, chunks = low, low, []
    while offset < high or start > low or low == 0:
        data = file.read_at(max(high - offset, 0) or _PEEK_BYTES, offset)
        if not data:
            break
        indices, tokens, is_quoted = _find_structural_chars(file, offset, data)
        is_structural = is_quoted == in_string
        deltas = _DEPTH_DELTA[tokens] * is_structural
        depths = depth + np.cumsum(deltas)
        is_comma = is_structural & (tokens == ord(",")) & (depths == 1)
        is_bracket = (deltas != 0) & (np.minimum(depths, depths - deltas) <= 0)
        consumed = 0
        for end in indices[is_comma | is_bracket].tolist():
            yield start, b"".join([*chunks, data[consumed:end]]), True, data[
                end : end + 1
            ]
            start = offset + end + 1
            consumed = end + 1
            chunks = []
            if start > high:
                return
        chunks.append(data[consumed:])
        offset = offset + len(data)
        depth = depth + int(deltas.sum())
        in_string ^= bool(is_quoted[-1:].any())
    yield start, b"".join(chunks), depth == 1 and not in_string, b""


def _find_structural_chars(
    file: pa.NativeFile, low: int, data: bytes
) -> tuple[np.ndarray, ...]:
    """Return indices, byte values and running quote parity of structural characters in `data`."""
    if _is_escaped(file, low):
        data = b"." + data[1:]
    masked = data.replace(b"\\\\", b"..").replace(b'\\"', b"..")
    indices = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_CHAR), bool))
    tokens = np.frombuffer(masked, np.uint8)[indices]
    return indices, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _is_escaped(file: pa.NativeFile, place: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes byte offset `place`."""
    low = place
    while low:
        low, high = max(low - _PEEK_BYTES, 0), low
        if stripped := file.read_at(high - low, low).rstrip(b"\\"):
            return (place - low - len(stripped)) % 2 == 1
    return place % 2 == 1
