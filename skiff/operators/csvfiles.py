"""Records of CSV files whose bytes are at hand.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a quotation mark runs to its closing one and
may hold commas, line ends and doubled marks; elsewhere the mark is plain text, and so is a lone CR. Empty lines are
no records. Values keep their white space. A file is parsed whole by one task, since only its beginning tells what a
later quotation mark means; files spread over tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_QUOTED = r'"([^"]*(?:""[^"]*)*)"'
_FIELD = re.compile(rf'(?:{_QUOTED}|(?!")((?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)')
#: Records that a task hands on at once.
BATCH = 10_000

SCHEMA = "file_id string, record bigint, fields array<string>, ragged boolean, reason string"


class Unreadable(ValueError):
    """The file is no CSV; the message says why."""


def records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, the header first."""
    at, fields = 0, []
    while at < len(text) or fields:
        found = _FIELD.match(text, at)
        if found is None:
            raise Unreadable("text after a closing quote" if re.compile(_QUOTED).match(text, at) else "unclosed quote")
        quoted, plain, end = found.groups()
        at = found.end()
        if not fields and plain == "" and end != ",":
            continue  # an empty line
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            yield fields
            fields = []


def _parsed(content: bytes) -> list[list[str]]:
    try:
        return list(records(content.decode("utf-8-sig")))
    except UnicodeDecodeError as error:
        raise Unreadable("invalid UTF-8") from error


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "record", "fields", "ragged", "reason"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"], strict=True):
            try:
                header, *later = _parsed(bytes(content)) or [[]]
            except Unreadable as error:
                yield pd.DataFrame([(file_id, None, None, None, str(error))], columns=columns)
                continue
            for k in range(0, len(later), BATCH):
                rows = [(file_id, k + n, fields, len(fields) != len(header), None) for n, fields in enumerate(later[k : k + BATCH], 1)]
                yield pd.DataFrame(rows, columns=columns)


def csv_records(files: DataFrame) -> DataFrame:
    """One row per record after the header of each file (``file_id``, ``content``).

    ``record`` counts from 1, and ``ragged`` marks records with more or fewer fields than the header. A file that can't be read
    gives one row with the ``reason`` and no record. An empty file, and one with a header only, gives none.
    """
    return files.select("file_id", "content").mapInPandas(_rows, SCHEMA)
