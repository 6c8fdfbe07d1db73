"""Pack tokenised documents into training sequences of one length, with next to no padding.

Each task packs its documents as they arrive. What a document has beyond whole sequences goes
into an open window: the one for which the sum of squared counts of partially filled windows,
by fill level, grows least. That keeps windows of many different levels open, so that most
documents find one that they fill exactly, and few are cut. An array holds the count of every level.

Windows that never fill would pile up, so once too many are open, and at the end, their contents are
poured together and cut into full windows. The very last rest is cut at powers of two, which need no padding.

Defined results: a null text is an empty one, which has only its end token. Rows that repeat are packed
as often as they occur. An empty table gives no pieces. Texts are encoded whole, in parts that end where a
word ends, which gives the same tokens as encoding them at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.llm.common import documents

LENGTH = 1024
#: Token put after each document.
END_TOKEN = 0
#: Open windows of a task before they are poured together; bounds its memory.
MOST_OPEN = 4096
#: Characters encoded at once, and tokens returned at once, at least.
PART, BATCH = 1 << 18, 1 << 20
WORD_END = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level vocabularies of this kind split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEncoder:
    """Token ids under a byte-level vocabulary file, whose ids must be in the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        value = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(value[c] for c in piece): k for piece, k in content["model"]["vocab"].items() if piece not in special}
        self.path = path
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.slow = None

    def _part(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed what its pattern engine can track
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_file(self.path)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        parts, at = [np.zeros(0, np.uint32)], 0
        while at < len(text):
            found = WORD_END.search(text, at + PART) if at + PART < len(text) else None
            end = found.start() if found else len(text)
            parts.append(self._part(text[at:end]))
            at = end
        return np.concatenate(parts)


class Packer:
    """Windows of one task. A piece is ``(document, start, ids, tokens of the document)``."""

    def __init__(self, length: int = LENGTH, most_open: int = MOST_OPEN):
        self.length, self.most_open = length, most_open
        self.windows: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.open = 0
        # How the sum of squares changes when a window leaves a level, or comes to it. No window waits at level 0 or when full.
        self.leave = np.full(length + 1, np.inf)
        self.leave[0] = 0
        self.reach = np.ones(length + 1)
        self.reach[length] = 0

    def _count(self, level: int) -> None:
        n = len(self.windows[level])
        self.leave[level] = 1 - 2 * n if n else np.inf
        self.reach[level] = 1 + 2 * n

    def add(self, document, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that are full now."""
        whole = len(ids) - len(ids) % self.length
        for at in range(0, whole, self.length):
            yield [(document, at, ids[at : at + self.length], len(ids))]
        if whole == len(ids):
            return
        size = len(ids) - whole
        change = self.leave[: self.length - size + 1] + self.reach[size:]
        level = len(change) - 1 - int(change[::-1].argmin())  # of equals, the fullest
        window = []
        if level:
            window = self.windows[level].pop()
            self.open -= 1
            self._count(level)
        window.append((document, whole, ids[whole:].copy(), len(ids)))
        yield from self._keep(window, level + size)
        if self.open > self.most_open:
            *full, rest = self._poured(self.length)
            yield from full
            yield from self._keep(rest, sum(len(p[2]) for p in rest))

    def _keep(self, window: list[tuple], level: int) -> Iterator[list[tuple]]:
        if level == self.length:
            yield window
        elif level:
            self.windows[level].append(window)
            self.open += 1
            self._count(level)

    def _poured(self, length: int) -> Iterator[list[tuple]]:
        """Empty all open windows into full ones and a last one, which may be empty."""
        out, room = [], length
        for level in range(1, self.length):
            for document, start, ids, total in (p for window in self.windows[level] for p in window):
                while len(ids):
                    out.append((document, start, ids[:room], total))
                    taken = len(out[-1][2])
                    ids, start, room = ids[taken:], start + taken, room - taken
                    if not room:
                        yield out
                        out, room = [], length
            self.windows[level] = []
            self._count(level)
        self.open = 0
        yield out

    def finish(self) -> Iterator[list[tuple]]:
        """The windows left at the end. Those filled to a power of two stay as they are."""
        for level in (1 << k for k in range(self.length.bit_length()) if 1 << k < self.length):
            yield from self.windows[level]
            self.open -= len(self.windows[level])
            self.windows[level] = []
            self._count(level)
        *full, rest = self._poured(self.length)
        yield from full
        while rest:
            left = sum(len(p[2]) for p in rest)
            size, window = 1 << (left.bit_length() - 1), []
            while size:
                document, start, ids, total = rest.pop(0)
                window.append((document, start, ids[:size], total))
                if len(ids) > size:
                    rest.insert(0, (document, start + size, ids[size:], total))
                size -= len(window[-1][2])
            yield window


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = LENGTH, end_token: int = END_TOKEN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row per piece of a document: where it starts and its ``ids`` (little-endian 32-bit numbers), and its sequence and place there.

    ``doc_tokens`` counts the document's tokens with its end token. Sequences are numbered apart in every task,
    in the order in which they fill.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc_id", kind)]).add("start", "long").add("length", "long").add("ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TokenEncoder(vocabulary), Packer(length)
        sequence = TaskContext.get().partitionId() << 40
        arrow = None

        def full() -> Iterator[list[tuple]]:
            nonlocal arrow
            for batch in batches:
                arrow = batch.schema.field(0).type
                for document, text in zip(*batch.columns):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_token))
                    yield from packer.add(document.as_py(), ids)
            yield from packer.finish()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            names = schema.fieldNames()
            return pa.RecordBatch.from_arrays([pa.array(c, arrow if k == 0 else None) for k, c in enumerate(zip(*rows))], names)

        rows, held = [], 0
        for window in full():
            offset = 0
            for document, start, ids, total in window:
                rows.append((document, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence, held = sequence + 1, held + offset
            if held >= BATCH:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every token of every document goes, under the vocabulary file (by default the one in ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(documents(spark, tables_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
