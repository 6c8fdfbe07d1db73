"""Count word pieces without building them.

Greedy word-piece splitting takes the longest piece of the vocabulary that the rest of a
word starts with, again and again. A trie of the vocabulary with failure links does this in
one pass over the word: each node knows how many pieces are complete when the trie cannot
go on, and the node that stands for what is left after them. Adding up those numbers gives
the length of the split.

Texts are lower-cased and cut into runs of letters, single digits and runs of other signs;
white space is dropped. The vocabulary is a tokenizer file whose pieces mark the end of a
word. Where the split of a word ends in a piece without that mark, the mark alone is left over
and adds nothing. A word with bytes that no piece covers counts as one (unknown) piece.

Defined results: null, empty and blank texts have no words and no tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents

END = 256  # the symbol after a word's last byte
#: Distinct words whose counts a task remembers.
REMEMBERED = 500_000
WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class PieceCounter:
    """The automaton. Pieces are sequences of byte values, with ``END`` last if they end a word."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    final.append(False)
                node = self.next[node][symbol]
            final[node] = node > 0
        self.fail, self.popped = [-1] * len(final), [0] * len(final)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if final[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and symbol not in self.next[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][symbol], count

    def count(self, word: str) -> int:
        """Pieces in the greedy longest-match split of one word."""
        node = total = 0
        for symbol in (*word.encode("utf-8", "replace"), END):
            while symbol not in self.next[node]:
                if symbol == END and not node:
                    return total  # the last piece ends the word without saying so
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node:
            total += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return total


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file whose vocabulary writes bytes as printable characters and word ends as ``</w>``."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    value = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    out = []
    for piece in vocabulary:
        body, end = (piece[:-4], (END,)) if piece.endswith("</w>") else (piece, ())
        if all(c in value for c in body):
            out.append((*(value[c] for c in body), *end))
    return out


class _Remembered(dict):
    """Word to count, filled on demand and emptied when full."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.counter.count(word)
        return found


def count_tokens(docs: DataFrame, pieces: list[tuple[int, ...]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Remembered(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                found = WORD.findall(text.lower()) if text else []
                rows.append((len(found), sum(map(known.__getitem__, found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_tokens")]
    out = docs.select(*kept, count(F.col(text_col).cast("string")).alias("_count"))
    return out.select(*kept, "_count.n_words", "_count.n_tokens")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, under the vocabulary file (by default the one in ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents(spark, tables_dir).select("doc_id", "text"), read_pieces(path)).drop("text")
