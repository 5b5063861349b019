"""Brute-force reference implementation of the prefix trie."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return each node's statistics and a digest of the ids of the conversations ending there."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(subnode for child in children[node] for subnode in get_subtree(child)),
        ]

    def summarize_node(node: tuple) -> tuple:
        terminal_ids = ",".join(
            str(member)
            for member in members[node]
            if len(conversations[member]) == len(node)
        )
        non_root_nodes = [subnode for subnode in get_subtree(node) if subnode]
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[subnode] for subnode in get_subtree(node)),
            sum(
                (len(members[subnode]) - 1) * len(subnode[-1][1].encode())
                for subnode in non_root_nodes
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return list(map(summarize_node, members))
