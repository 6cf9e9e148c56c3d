"""Linear-time counting of a word's subword pieces under greedy longest-match tokenization.

Implements LinMaxMatch (Song et al., 2021), counting pieces instead of emitting them. Each node of
the vocabulary trie stores a failure link and the number of pieces completed by following it.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# Prefix that marks word-initial pieces. It is also prepended to every word before matching.
WORD_START = b" "

_ROOT, _STUCK = 0, -1
# The automaton is sent to every task, so its size is capped. This allows about a million pieces.
_MAX_NODES = 1 << 21


class PieceAutomaton:
    """A vocabulary trie with a failure link and a failure pop count for each node."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
            if len(children) > _MAX_NODES:
                raise ValueError(f"the vocabulary needs more than {_MAX_NODES} nodes")

        # Pack each edge's source node and byte into a single integer key.
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_STUCK] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _ROOT, 1
                    continue
                link = self._links[parent]
                pops = self._pops[parent]
                while link != _STUCK and byte not in children[link]:
                    link, pops = self._links[link], pops + self._pops[link]
                if link != _STUCK:
                    self._links[node], self._pops[node] = children[link][byte], pops

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, piece_count = _ROOT, 0
        for byte in WORD_START + word:
            while (next_node := edges.get(node << 8 | byte)) is None:
                node, piece_count = links[node], piece_count + pops[node]
                if node == _STUCK:
                    return 0
            node = next_node
        while node > _ROOT:
            node, piece_count = links[node], piece_count + pops[node]
        return piece_count if node == _ROOT else 0


def read_vocabulary(path: str) -> list[bytes]:
    """Read pieces from a SentencePiece `.model`, `.tiktoken` ranks or WordPiece `.txt` file."""
    file = Path(path)
    if file.suffix == ".model":
        return _sentencepiece_pieces(SentencePieceProcessor(model_file=path))
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
        ]
    if file.suffix == ".txt":
        lines = file.read_bytes().split()
        return [
            line[2:] if line.startswith(b"##") else WORD_START + line for line in lines
        ]
    raise ValueError(f"{path} is not a .model, .tiktoken or .txt vocabulary")


def _sentencepiece_pieces(model: SentencePieceProcessor) -> list[bytes]:
    """Return the model's pieces, skipping special tokens and decoding byte pieces like `<0x0A>`."""
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(
            map(model.id_to_piece, range(model.vocab_size()))
        )
        if not (model.is_control(piece_id) or model.is_unknown(piece_id))
    ]
