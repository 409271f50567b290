"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie.  A node's failure link leads to where matching goes on
once the longest pieces of its string are taken off, and the node holds how many
those are.  So a word's count is a sum of stored numbers: nothing is matched twice
and no pieces are built.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import read_table

from .pieces import MARK, read_model, tokenizer_folder
from .tasks import map_rows

#: Distinct words whose counts a task keeps; when full, it starts anew.
KEPT = 500_000


class PieceCounter:
    """Counts the pieces of a word; the first may be one that starts with the marker."""

    def __init__(self, vocabulary: Sequence[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in vocabulary:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends.add(node)
        self.link: list[int | None] = [None] * len(self.next)
        self.taken = [0] * len(self.next)
        queue = [0]
        for node in queue:
            for c, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.link[child], self.taken[child] = 0, 1
                    continue
                back, taken = self.link[node], self.taken[node]
                while back is not None and c not in self.next[back]:
                    taken += self.taken[back]
                    back = self.link[back]
                if back is not None:
                    self.link[child], self.taken[child] = self.next[back][c], taken

    def count(self, word: str) -> int | None:
        """Number of pieces; None if some part of the word has none."""
        node, total = 0, 0
        for c in word:
            while c not in self.next[node]:
                if self.link[node] is None:
                    return None
                total += self.taken[node]
                node = self.link[node]
            node = self.next[node][c]
        while node:
            if self.link[node] is None:
                return None
            total += self.taken[node]
            node = self.link[node]
        return total


def count_tokens(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` of every document.

    Words are split at white space.  A word that the vocabulary cannot spell
    counts as one unknown token.  Null and empty texts have no words; every row
    gives a row, repeated ones and null ids included.
    """

    def start() -> Callable:
        counter, known = PieceCounter(vocabulary), {}

        def each(key, text):
            words = (text or "").split()
            total = unknown = 0
            for word in words:
                if word not in known:
                    if len(known) >= KEPT:
                        known.clear()
                    known[word] = counter.count(MARK + word)
                n = known[word]
                total += n or 1
                unknown += n is None
            return [(key, len(words), total, unknown)]

        return each

    return map_rows(docs.select("doc_id", "text"), start, "doc_id long, n_words long, n_tokens long, n_unknown long")


def read_vocabulary(model: bytes) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [m.id_to_piece(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


def token_counts_query(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(read_model(tokenizers or tokenizer_folder())))
