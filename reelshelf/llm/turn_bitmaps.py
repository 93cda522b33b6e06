"""Build the prefix trie for one bounded shard of conversations using vertical bitmaps.

Each (position, turn) maps to an integer bitmap of the conversations with that turn at that
position. A child's members are its parent's bitmap intersected with one of these (Ayres et al.,
2002). Bits are ordered by conversation ID.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# A turn is encoded as its digest followed by its text size. A path concatenates its turns.
DIGEST_BYTES = 16
SIZE_BYTES = 4
SHARD_NODES_SCHEMA = """
    conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, turn_bytes long, ends array<long>,
    prefix binary, parent_prefix binary, borders array<long>
"""

_TURN_BYTES = DIGEST_BYTES + SIZE_BYTES
_END = b""


class Path(NamedTuple):
    conv_id: int
    # Row ID, unique across the table.
    row: int
    turns: bytes

    def turn_at(self, position: int) -> bytes:
        return self.turns[position * _TURN_BYTES : (position + 1) * _TURN_BYTES]


@dataclass(slots=True)
class _Node:
    parent: "_Node | None"
    depth: int
    turn: bytes
    members: int
    prefix: bytes | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


def build_shard_nodes(shard: list[Path]) -> Iterator[tuple]:
    """Yield `SHARD_NODES_SCHEMA` rows for a contiguous range of the globally sorted paths.

    Only boundary nodes, those on the shard's first or last path (`borders`), can have members in
    other shards. They are identified by their `prefix` digest and excluded from every node's
    child, leaf and saved token counts. All other nodes are final.
    """
    paths = sorted(shard)
    postings = defaultdict(int)
    for bit, path in enumerate(paths):
        for position in range(len(path.turns) // _TURN_BYTES + 1):
            postings[position, path.turn_at(position)] |= 1 << bit
    boundary_mask = 1 << paths.index(shard[0]) | 1 << paths.index(shard[-1])

    sentinel = _Node(None, -1, _END, 0)
    visited = []
    stack = [_Node(sentinel, 0, _END, (1 << len(paths)) - 1)]
    while stack:
        visited.append(node := stack.pop())
        if node.members & boundary_mask:
            node.prefix = hashlib.sha256(
                (node.parent.prefix or b"") + node.turn
            ).digest()
        unassigned = node.members & ~postings[node.depth, _END]
        while unassigned:
            turn = paths[_lowest_set_bit(unassigned)].turn_at(node.depth)
            members = node.members & postings[node.depth, turn]
            stack.append(_Node(node, node.depth + 1, turn, members))
            unassigned ^= members

    for node in reversed(visited):
        parent = node.parent
        n_convs = node.members.bit_count()
        turn_size = int.from_bytes(node.turn[DIGEST_BYTES:], "big")
        if not node.prefix:
            node.n_leaves += not node.n_children
            node.saved += (n_convs - 1) * turn_size
            parent.n_children += 1
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved
        yield (
            paths[_lowest_set_bit(node.members)].conv_id,
            node.depth,
            paths[_lowest_set_bit(parent.members)].conv_id if node.depth else None,
            n_convs,
            node.n_children,
            node.n_leaves,
            node.saved,
            turn_size,
            [
                paths[bit].conv_id
                for bit in _iter_set_bits(node.members & postings[node.depth, _END])
            ],
            node.prefix,
            parent.prefix,
            [paths[bit].row for bit in _iter_set_bits(node.members & boundary_mask)],
        )


def _lowest_set_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield _lowest_set_bit(bitmap)
        bitmap &= bitmap - 1
