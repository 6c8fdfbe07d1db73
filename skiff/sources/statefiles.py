"""JSON state files of single machines, read into ledger entries and written from them.

A state file is one JSON object whose member ``files`` maps file ids to what was copied. The files are
parsed on executors and their entries leave in batches, so only one file's text is held at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.sources.paths import open_filesystem, qualified

ENTRIES_PER_BATCH = 10_000
PARSED_SCHEMA = (
    "state_path string, job_id string, saved_at timestamp, reason string, "
    "file_id string, modified_time string, size bigint, target_key string, etag string"
)


def _text(value: object) -> str | None:
    """Text as UTF-8 can hold it: half of a surrogate pair becomes a replacement character."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _whole(value: object) -> int | None:
    whole = isinstance(value, int) and not isinstance(value, bool) or isinstance(value, float) and value.is_integer()
    return int(value) if whole and -(2**63) <= value < 2**63 else None


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def state_entries(content: str | None) -> tuple[str | None, list[tuple]]:
    """Why a state file cannot be used (or None), and its entries (file_id, modified_time, size, target_key, etag)."""
    try:
        state = json.loads(content or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        return "not_json", []
    if not isinstance(state, dict):
        return "not_an_object", []
    files = state.get("files", {})
    if not isinstance(files, dict):
        return "files_not_an_object", []
    return None, [
        (_text(i), _text(e.get("modified_time")), _whole(e.get("size")), _text(e.get("s3_key")), _text(e.get("etag")))
        for i, e in files.items()
        if isinstance(e, dict)
    ]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["file_id", "modified_time", "size", "target_key", "etag"]
    for batch in batches:
        for path, job, saved, content in batch[["state_path", "job_id", "saved_at", "content"]].itertuples(index=False):
            reason, entries = state_entries(content)
            if reason:
                entries = [(None,) * len(names)]
            for start in range(0, len(entries), ENTRIES_PER_BATCH):
                out = pd.DataFrame(entries[start : start + ENTRIES_PER_BATCH], columns=names, dtype=object)
                out["size"] = out["size"].astype("Int64")
                yield out.assign(state_path=path, job_id=job, saved_at=saved, reason=reason)


def parse_state_files(files: DataFrame) -> DataFrame:
    """One row per entry of each state file, and one row with a ``reason`` per file that cannot be read."""
    return files.select("state_path", "job_id", "saved_at", "content").mapInPandas(_parse, PARSED_SCHEMA)


def newest_entries(parsed: DataFrame) -> DataFrame:
    """One ledger entry per job and file, whole, from the state file saved last (then the greatest path)."""
    entry = F.struct("modified_time", "size", "target_key", "etag")
    return (
        parsed.where("reason IS NULL")
        .groupBy("job_id", "file_id")
        .agg(F.max_by(entry, F.struct("saved_at", "state_path")).alias("e"))
        .select("file_id", "job_id", "e.*")
    )


def write_state_files(documents: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``state_json`` as a file of ``folder`` named after its ``job_id``; gives ``job_id, state_path``.

    Signs that file names cannot hold are percent-encoded. Tasks write under a temporary name and then rename,
    so a reader finds the old file or the new one, never a part.
    """
    root = qualified(documents.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_filesystem(root)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            names = [f"{quote(job, safe=' ')}.json" for job in batch["job_id"]]
            for name, text in zip(names, batch["state_json"]):
                part = f"{base}/{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(part) as out:
                    out.write(text.encode("ascii"))
                fs.move(part, f"{base}/{name}")
            yield pd.DataFrame({"job_id": batch["job_id"], "state_path": [f"{root}/{n}" for n in names]})

    return documents.select("job_id", "state_json").mapInPandas(write, "job_id string, state_path string")
