"""Recover BPE merges from a `tiktoken` rank file, which lists only tokens and their ranks.

`tiktoken` merges any adjacent pair whose concatenation is a token. However, as long as no merge crosses a token's
boundaries, its bytes merge exactly as they do in isolation. So only one pair can produce it: the last of those merges.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from itertools import pairwise

from claimtrail.llm.merges import MergeTable, byte_level_alphabet


def _find_final_merge(token: str, ranks: Mapping[str, int]) -> list[str]:
    parts = list(token)
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank > ranks[token]:
            raise ValueError(
                f"the token of rank {ranks[token]} is not made of two earlier ones"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def parse_rank_file(contents: str) -> MergeTable:
    """Parse a rank file into a merge table. Each line holds a Base64-encoded token followed by its rank."""
    alphabet, ranks = byte_level_alphabet(), {}
    for token, rank in (line.split() for line in contents.splitlines() if line):
        ranks["".join(alphabet[byte] for byte in base64.b64decode(token))] = int(rank)
    return MergeTable(
        ranks,
        [
            _find_final_merge(token, ranks)
            for token in sorted(ranks, key=ranks.get)
            if len(token) > 1
        ],
    )
