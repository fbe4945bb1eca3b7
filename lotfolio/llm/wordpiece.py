"""Count greedy WordPiece tokens in linear time, without materialising them.

Based on Song et al., "Fast WordPiece tokenization". When a node of the vocabulary trie has no edge for the
next byte, its failure link points to the node for the suffix that remains after the longest matching pieces
have been popped. Only the number of popped pieces is stored with the link.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lotfolio.llm.arrays import from_binary_array, segment_sums
from lotfolio.llm.frames import TextMetricsFn, with_text_metrics
from lotfolio.llm.texts import Texts

CONTINUATION_PREFIX = "##"
_WORD_START = "▁"
_START_ROOT, _INNER_ROOT, _NOWHERE = 0, 1, -1
_END_OF_WORD, _SYMBOLS = 256, 257
_SCALAR_FALLBACK_WORDS = 32


class Automaton(NamedTuple):
    """Per-node arrays: the incoming edge as ``parent * 257 + byte``, the failure link, and its pop count."""

    edges: np.ndarray
    failures: np.ndarray
    pops: np.ndarray


def read_pieces(path: str) -> list[str]:
    """Read a vocabulary with one piece per line, or convert a SentencePiece ``.model`` to WordPiece notation."""
    if not path.endswith(".model"):
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    )
    pieces = (model.id_to_piece(n) for n in regular_ids)
    word_pieces = (
        piece[1:] if piece.startswith(_WORD_START) else CONTINUATION_PREFIX + piece
        for piece in pieces
    )
    return [piece for piece in word_pieces if piece and _WORD_START not in piece]


def count_word_pieces(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` using longest-match-first tokenization.

    Continuation pieces start with ``##``. Each ASCII punctuation mark is a separate word, and case
    is preserved. There is no word length limit; a word that the vocabulary cannot cover counts as
    one unknown token. Null or empty texts get zero counts. No shuffle is needed.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(pieces))
    )

    def make_metrics_fn() -> TextMetricsFn:
        matcher = _Matcher(Automaton(*broadcast_automaton.value))

        def compute_metrics(texts: Texts) -> dict:
            words = texts.words(split_punctuation=True)
            distinct_words, word_indices = words.distinct()
            counts = matcher.piece_counts(*from_binary_array(distinct_words))[
                word_indices
            ]
            return {
                "n_words": np.diff(words.offsets),
                "n_tokens": segment_sums(np.maximum(counts, 1), words.offsets),
                "n_unknown": segment_sums(counts == 0, words.offsets),
            }

        return compute_metrics

    return with_text_metrics(
        docs, make_metrics_fn, "n_words long, n_tokens long, n_unknown long"
    )


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build a byte trie with roots for word-initial and continuation pieces, then add failure links breadth first."""
    children: list[dict[int, int]] = [{}, {}]
    edges, terminal_nodes = [-1, -2], set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node, piece_text = (
            (_INNER_ROOT, piece.removeprefix(CONTINUATION_PREFIX))
            if is_continuation
            else (_START_ROOT, piece)
        )
        for byte in piece_text.encode():
            if byte not in children[node]:
                children[node][byte] = len(edges)
                edges.append(node * _SYMBOLS + byte)
                children.append({})
            node = children[node][byte]
        terminal_nodes.add(node)
    failures = [_NOWHERE] * len(edges)
    pops = [0] * len(edges)
    queue = deque([_START_ROOT, _INNER_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failures[node], pops[node] = _INNER_ROOT, 1
                continue
            fallback = failures[parent]
            pop_count = pops[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, pop_count = failures[fallback], pop_count + pops[fallback]
            if fallback != _NOWHERE:
                failures[node], pops[node] = children[fallback][byte], pop_count
    return Automaton(np.array(edges), np.array(failures), np.array(pops))


class _Matcher:
    """Runs the automaton vectorised across words, with a scalar fallback for the last few long ones."""

    def __init__(self, automaton: Automaton):
        self._automaton = automaton
        self._edge_index = pd.Index(automaton.edges)
        self._targets = {
            edge: node for node, edge in enumerate(automaton.edges.tolist())
        }

    def piece_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each word, or 0 for an unknown word.

        The end-of-word symbol has no edge, so it follows failure links until all bytes are accounted for.
        """
        _, failures, pops = self._automaton
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        word_ids = np.arange(len(offsets) - 1)
        positions = offsets[:-1] + word_ids
        nodes = np.full(len(word_ids), _START_ROOT)
        pop_counts = np.zeros(len(word_ids), np.int64)
        counts = np.zeros(len(word_ids), np.int64)
        while len(word_ids) > _SCALAR_FALLBACK_WORDS:
            current_symbols = symbols[positions]
            is_complete = (current_symbols == _END_OF_WORD) & (nodes == _INNER_ROOT)
            counts[word_ids[is_complete]] = pop_counts[is_complete]
            targets = self._edge_index.get_indexer(nodes * _SYMBOLS + current_symbols)
            has_edge = targets != _NOWHERE
            positions = positions + has_edge
            pop_counts = pop_counts + pops[nodes] * ~has_edge
            nodes = np.where(has_edge, targets, failures[nodes])
            active = np.flatnonzero(nodes != _NOWHERE)
            word_ids = word_ids[active]
            positions = positions[active]
            pop_counts = pop_counts[active]
            nodes = nodes[active]
        for word_id, position, node, pop_count in zip(
            word_ids, positions, nodes.tolist(), pop_counts
        ):
            counts[word_id] = self._finish(
                symbols[position : offsets[word_id + 1] + word_id + 1].tolist(),
                node,
                pop_count,
            )
        return counts

    def _finish(self, symbols: list[int], node: int, pop_count: int) -> int:
        _, failures, pops = self._automaton
        for symbol in symbols:
            while node * _SYMBOLS + symbol not in self._targets:
                if failures[node] == _NOWHERE:
                    return (
                        pop_count
                        if (node, symbol) == (_INNER_ROOT, _END_OF_WORD)
                        else 0
                    )
                node, pop_count = int(failures[node]), pop_count + pops[node]
            node = self._targets[node * _SYMBOLS + symbol]
        raise ValueError("A word must end in the end symbol")
