"""Reference SQL (DuckDB dialect) stating what some reports return.

Each entry reads the input tables as views named after them and returns the
same rows as the report of the same name.  Tests compare the two.  The shared
pieces below (typed listing, current catalog, run results) are spelt once and
prefixed to the statements that need them.
"""

from __future__ import annotations

FOLDER = "'application/vnd.google-apps.folder'"

# An RFC 3339 date-time, as the reports accept it.
RFC3339 = (
    r"'[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])[Tt]"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])'"
)
SIZE_OK = r"'[\t\n\f\r\x0B ]*[+-]?[0-9]+[\t\n\f\r\x0B ]*'"


def ts(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {RFC3339}) THEN try_cast(upper({text}) AS TIMESTAMPTZ) END"


TYPED = f"""
typed AS (
  SELECT DISTINCT file_id, name, mime_type, modified_time,
         {ts('modified_time')} AS modified_ts,
         CAST(trim(size, chr(9) || chr(10) || chr(12) || chr(13) || chr(11) || ' ') AS BIGINT) AS size,
         coalesce(parents, []::VARCHAR[]) AS parents, trashed, md5_checksum, root_id, listed_at
  FROM source_items
  WHERE (size IS NULL OR regexp_full_match(size, {SIZE_OK}))
    AND (modified_time IS NULL OR {ts('modified_time')} IS NOT NULL)
)"""

CURRENT = TYPED + """,
cur AS (
  SELECT * EXCLUDE (modified_ts) FROM typed
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) = 1
)"""

LIVE = CURRENT + f""",
live AS (SELECT * FROM cur WHERE NOT trashed AND mime_type IS DISTINCT FROM {FOLDER})"""

LOG = f"""
log AS (SELECT DISTINCT *, {ts('log_time')} AS log_ts FROM run_log),
res AS (
  SELECT run_id, file_id, job_id,
         CASE WHEN event = 'file_failed' THEN 'failed' ELSE status END AS status,
         target_key, etag, error, log_ts
  FROM log
  WHERE event IN ('file_result', 'file_failed') AND file_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY run_id, file_id
    ORDER BY log_ts DESC, (event = 'file_failed') DESC, status DESC NULLS LAST) = 1
)"""

RUN_FACTS = LOG + """,
facts AS (
  SELECT run_id, min(job_id) AS job_id,
         max(CASE WHEN event = 'discovered_files' THEN discovered END) AS discovered,
         bool_or(event = 'run_complete') AS complete,
         min(log_ts) AS started_at, max(log_ts) AS last_at,
         max(CASE WHEN event = 'run_complete' THEN log_ts END) AS ended_at,
         max(CASE WHEN event = 'run_complete' THEN discovered END) AS logged_discovered,
         max(CASE WHEN event = 'run_complete' THEN failures END) AS logged_failures
  FROM log GROUP BY run_id
),
counts AS (
  SELECT run_id, count(*) AS processed, count(*) FILTER (status = 'failed') AS failures,
         count(*) FILTER (status = 'uploaded') AS uploaded,
         count(*) FILTER (status = 'skipped_unchanged') AS skipped_unchanged,
         count(*) FILTER (status = 'skipped_exists') AS skipped_exists,
         count(*) FILTER (status = 'dry_run') AS dry_run
  FROM res GROUP BY run_id
)"""

LEDGER = """
led AS (SELECT DISTINCT ON (job_id, file_id) * FROM sync_ledger)"""

EXT = """CASE WHEN strpos(reverse(name), '.') > 1 AND strpos(reverse(name), '.') < length(name)
          THEN lower(right(name, strpos(reverse(name), '.') - 1)) ELSE '' END"""

NORMALIZE_PREFIX_SQL = """
SELECT DISTINCT target_prefix,
  CASE WHEN trim(coalesce(target_prefix, ''), '/') = '' THEN ''
       ELSE trim(target_prefix, '/') || '/' END AS prefix
FROM sync_jobs"""

CONFIG_VALIDATE_SQL = """
WITH c AS (SELECT job_id, count(*) AS n FROM sync_jobs GROUP BY job_id),
j AS (
  SELECT DISTINCT ON (s.job_id) s.*, c.n,
    list_sort(list_filter([
      CASE WHEN r.root_id IS NULL THEN 'unknown_root' END,
      CASE WHEN s.concurrency IS NULL OR s.concurrency NOT BETWEEN 1 AND 32 THEN 'bad_concurrency' END,
      CASE WHEN s.page_size IS NULL OR s.page_size NOT BETWEEN 1 AND 1000 THEN 'bad_page_size' END,
      CASE WHEN s.max_files < 0 THEN 'bad_max_files' END,
      CASE WHEN s.recursive IS NULL OR s.preserve_path IS NULL OR s.keep_existing IS NULL
             OR s.skip_if_unchanged IS NULL OR s.dry_run IS NULL THEN 'missing_option' END
    ], lambda x: x IS NOT NULL)) AS rs
  FROM sync_jobs s JOIN c USING (job_id) LEFT JOIN source_roots r ON s.root_id = r.root_id
)
SELECT job_id,
  CASE WHEN n > 1 THEN false ELSE len(rs) = 0 END AS valid,
  CASE WHEN n > 1 THEN ['duplicate_job'] ELSE rs END AS reasons,
  CASE WHEN n > 1 THEN NULL WHEN trim(coalesce(target_prefix, ''), '/') = '' THEN ''
       ELSE trim(target_prefix, '/') || '/' END AS prefix,
  CASE WHEN n > 1 THEN NULL ELSE coalesce(include_globs, ['*']) END AS include,
  CASE WHEN n > 1 THEN NULL ELSE coalesce(exclude_globs, []::VARCHAR[]) END AS exclude,
  CASE WHEN n > 1 OR max_files = 0 THEN NULL ELSE max_files END AS "limit"
FROM j"""

CATALOG_SNAPSHOT_SQL = "WITH " + CURRENT + " SELECT * FROM cur"

CATALOG_AS_OF_SQL = "WITH " + TYPED + """
SELECT * EXCLUDE (modified_ts) FROM typed WHERE listed_at <= TIMESTAMPTZ '2026-08-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) = 1"""

LOOKUP_METADATA_SQL = "WITH " + CURRENT + """
SELECT l.file_id, c.file_id IS NOT NULL AS found, c.name, c.mime_type, c.modified_time, c.size, c.md5_checksum
FROM (SELECT DISTINCT file_id FROM sync_ledger) l LEFT JOIN cur c USING (file_id)"""

ROOT_USAGE_SQL = "WITH " + CURRENT + f""",
agg AS (
  SELECT root_id,
    count(*) FILTER (NOT trashed AND mime_type IS NOT DISTINCT FROM {FOLDER}) AS folders,
    count(*) FILTER (NOT trashed AND mime_type IS DISTINCT FROM {FOLDER}) AS files,
    sum(coalesce(size, 0)) FILTER (NOT trashed AND mime_type IS DISTINCT FROM {FOLDER}) AS bytes,
    count(*) FILTER (trashed AND mime_type IS DISTINCT FROM {FOLDER}) AS trashed_files,
    sum(coalesce(size, 0)) FILTER (trashed AND mime_type IS DISTINCT FROM {FOLDER}) AS trashed_bytes
  FROM cur GROUP BY root_id)
SELECT r.root_id, r.name, coalesce(folders, 0)::BIGINT AS folders, coalesce(files, 0)::BIGINT AS files,
  coalesce(bytes, 0)::BIGINT AS bytes, coalesce(trashed_files, 0)::BIGINT AS trashed_files,
  coalesce(trashed_bytes, 0)::BIGINT AS trashed_bytes
FROM source_roots r LEFT JOIN agg USING (root_id)"""

MIME_BREAKDOWN_SQL = "WITH " + LIVE + """
SELECT mime_type, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
  count(*) FILTER (size IS NULL) AS unsized
FROM live GROUP BY mime_type"""

EXTENSION_BREAKDOWN_SQL = "WITH " + LIVE + f"""
SELECT {EXT} AS extension, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes
FROM live GROUP BY 1"""

LARGEST_FILES_SQL = "WITH " + LIVE + """
SELECT row_number() OVER (ORDER BY size DESC, file_id)::INT AS rank, file_id, name, size
FROM live WHERE size IS NOT NULL ORDER BY size DESC, file_id LIMIT 100"""

TOP_FANOUT_SQL = "WITH " + CURRENT + f""",
kids AS (
  SELECT p AS node_id, count(*) AS children
  FROM (SELECT DISTINCT file_id, unnest(parents) AS p FROM cur WHERE NOT trashed) GROUP BY p),
nodes AS (
  SELECT root_id AS node_id, name FROM source_roots
  UNION ALL SELECT file_id, name FROM cur WHERE NOT trashed AND mime_type = {FOLDER}),
ranked AS (
  SELECT n.node_id, n.name, coalesce(k.children, 0)::BIGINT AS children FROM nodes n LEFT JOIN kids k USING (node_id))
SELECT row_number() OVER (ORDER BY children DESC, node_id)::INT AS rank, node_id, name, children
FROM ranked ORDER BY children DESC, node_id LIMIT 100"""

DUPLICATE_CONTENT_SQL = "WITH " + LIVE + """
SELECT lower(md5_checksum) AS md5_checksum, count(DISTINCT file_id) AS files,
  coalesce(sum(size), 0)::BIGINT AS total_bytes,
  (coalesce(sum(size), 0) - max(coalesce(size, 0)))::BIGINT AS wasted_bytes,
  list_sort(list(DISTINCT file_id)) AS file_ids
FROM live WHERE md5_checksum IS NOT NULL GROUP BY 1 HAVING count(DISTINCT file_id) >= 2"""

SIBLING_NAME_CLASHES_SQL = "WITH " + CURRENT + """
SELECT parent_id, name, count(DISTINCT file_id) AS items, list_sort(list(DISTINCT file_id)) AS file_ids
FROM (SELECT DISTINCT file_id, name, unnest(parents) AS parent_id FROM cur WHERE NOT trashed)
GROUP BY parent_id, name HAVING count(DISTINCT file_id) >= 2"""

MULTI_PARENT_ITEMS_SQL = "WITH " + CURRENT + """
SELECT file_id, name, len(list_distinct(parents))::INT AS parent_count, list_sort(list_distinct(parents)) AS parents
FROM cur WHERE len(list_distinct(parents)) >= 2"""

ORPHAN_ITEMS_SQL = "WITH " + CURRENT + f""",
known AS (SELECT root_id AS id FROM source_roots UNION SELECT file_id FROM cur WHERE mime_type = {FOLDER})
SELECT file_id, name,
  CASE WHEN len(parents) = 0 THEN 'no_parents' ELSE 'unknown_parent' END AS reason
FROM cur
WHERE len(parents) = 0 OR NOT EXISTS (SELECT 1 FROM known WHERE list_contains(cur.parents, known.id))"""

MODIFIED_DAILY_SQL = "WITH " + LIVE + f"""
SELECT CAST(timezone('UTC', {ts('modified_time')}) AS DATE) AS day, count(*) AS files,
  coalesce(sum(size), 0)::BIGINT AS bytes
FROM live WHERE {ts('modified_time')} IS NOT NULL GROUP BY 1"""

STALE_FILES_SQL = "WITH " + LIVE + f""",
t AS (SELECT max(listed_at) AS t FROM source_items),
f AS (SELECT file_id, name, {ts('modified_time')} AS modified_ts FROM live)
SELECT file_id, name, modified_ts,
  floor((epoch_us(t.t) - epoch_us(modified_ts)) / 86400000000)::INT AS age_days
FROM f, t WHERE modified_ts IS NOT NULL AND epoch_us(t.t) - epoch_us(modified_ts) > 365 * 86400000000"""

DELETED_SOURCES_SQL = "WITH " + CURRENT + "," + LEDGER + """
SELECT l.job_id, l.file_id, l.target_key,
  CASE WHEN c.file_id IS NULL THEN 'not_listed' ELSE 'trashed' END AS reason
FROM led l LEFT JOIN cur c USING (file_id) WHERE c.file_id IS NULL OR c.trashed"""

ORPHAN_OBJECTS_SQL = "WITH " + CURRENT + """
SELECT o.object_key, o.size, o.last_modified, o.meta.file_id AS meta_file_id,
  EXISTS (SELECT 1 FROM cur c WHERE c.file_id = o.meta.file_id AND NOT c.trashed) AS source_listed
FROM target_objects o
WHERE NOT EXISTS (SELECT 1 FROM sync_ledger l WHERE l.target_key = o.object_key)"""

MISSING_OBJECTS_SQL = "WITH " + LEDGER + """
SELECT job_id, file_id, target_key FROM led l
WHERE NOT EXISTS (SELECT 1 FROM target_objects o WHERE o.object_key = l.target_key)"""

ETAG_DRIFT_SQL = "WITH " + LEDGER + """
SELECT l.job_id, l.file_id, l.target_key, l.etag AS ledger_etag, o.etag AS object_etag
FROM led l JOIN target_objects o ON o.object_key = l.target_key
WHERE l.etag IS NULL OR l.etag <> o.etag"""

TARGET_RECONCILE_SQL = "WITH " + LEDGER + """,
k AS (SELECT target_key FROM led UNION SELECT object_key FROM target_objects),
a AS (SELECT k.target_key, (SELECT count(*) FROM led WHERE led.target_key = k.target_key) AS ledger_files,
        o.object_key IS NOT NULL AS object_present,
        EXISTS (SELECT 1 FROM led WHERE led.target_key = k.target_key AND led.etag = o.etag) AS agree
      FROM k LEFT JOIN target_objects o ON o.object_key = k.target_key)
SELECT target_key, ledger_files, object_present,
  CASE WHEN ledger_files > 0 AND NOT object_present THEN 'missing_object'
       WHEN ledger_files = 0 AND object_present THEN 'orphan_object'
       WHEN NOT agree THEN 'etag_mismatch' ELSE 'ok' END AS state
FROM a"""

PAYLOAD_INTEGRITY_SQL = "WITH " + CURRENT + """,
p AS (SELECT DISTINCT file_id, content FROM item_payloads)
SELECT p.file_id, sha256(p.content) AS sha256, octet_length(p.content)::BIGINT AS bytes,
  c.file_id IS NOT NULL AS listed,
  coalesce(c.file_id IS NOT NULL AND c.size = octet_length(p.content), false) AS size_ok,
  coalesce(c.file_id IS NOT NULL AND lower(c.md5_checksum) = md5(p.content), false) AS md5_ok
FROM p LEFT JOIN cur c USING (file_id)"""

CONTENT_DIGEST_SQL = """
SELECT DISTINCT file_id, sha256(content) AS sha256, octet_length(content)::BIGINT AS bytes FROM item_payloads"""

PROVENANCE_CHECK_SQL = """
SELECT o.object_key, o.meta.file_id AS meta_file_id,
  EXISTS (SELECT 1 FROM sync_ledger l WHERE l.target_key = o.object_key AND l.file_id = o.meta.file_id) AS ledger_match,
  EXISTS (SELECT 1 FROM sync_ledger l WHERE l.target_key = o.object_key AND l.file_id = o.meta.file_id
          AND l.modified_time IS NOT DISTINCT FROM o.meta.modified_time
          AND CAST(l.size AS VARCHAR) IS NOT DISTINCT FROM o.meta.size) AS fingerprint_match
FROM target_objects o WHERE o.meta IS NOT NULL"""

UNSAFE_KEYS_SQL = """
WITH k AS (SELECT target_key AS key FROM sync_ledger UNION SELECT object_key FROM target_objects),
f AS (
  SELECT key, octet_length(encode(key))::INT AS utf8_bytes,
    list_bool_or(list_transform(string_split(key, '/'), lambda s: s = '..' OR s = '.')) AS dot_segment,
    contains(key, '//') OR starts_with(key, '/') AS empty_segment,
    octet_length(encode(key)) > 1024 AS too_long,
    regexp_matches(key, '[\\x00-\\x1F\\x7F]') AS control_char,
    list_bool_or(list_transform(string_split(key, '/'), lambda s: starts_with(s, ' ') OR ends_with(s, ' '))) AS edge_space
  FROM k)
SELECT * FROM f WHERE dot_segment OR empty_segment OR too_long OR control_char OR edge_space"""

KEY_COLLISIONS_SQL = """
SELECT target_key, count(*) AS files, list_sort(list(DISTINCT file_id)) AS file_ids
FROM (SELECT DISTINCT target_key, job_id, file_id FROM sync_ledger)
GROUP BY target_key HAVING count(*) >= 2"""

RESPELLED_FINGERPRINTS_SQL = "WITH " + CURRENT + "," + LEDGER + f"""
SELECT l.job_id, l.file_id, l.modified_time AS ledger_time, c.modified_time AS listed_time
FROM led l JOIN cur c USING (file_id)
WHERE l.size IS NOT DISTINCT FROM c.size AND l.modified_time <> c.modified_time
  AND {ts('l.modified_time')} = {ts('c.modified_time')}"""

RUN_RESULTS_SQL = "WITH " + LOG + """
SELECT run_id, file_id, job_id, status, target_key, etag, error FROM res"""

RUN_SUMMARY_SQL = "WITH " + RUN_FACTS + """
SELECT f.run_id, f.job_id, f.discovered, coalesce(c.failures, 0) AS failures,
  coalesce(c.uploaded, 0) AS uploaded, coalesce(c.skipped_unchanged, 0) AS skipped_unchanged,
  coalesce(c.skipped_exists, 0) AS skipped_exists, coalesce(c.dry_run, 0) AS dry_run, f.complete
FROM facts f LEFT JOIN counts c USING (run_id)"""

ERROR_CLASSES_SQL = "WITH " + LOG + """
SELECT CASE WHEN error IS NULL THEN NULL ELSE trim(regexp_extract(error, '^[^\\r\\n]*'), ' \t\n\r' || chr(11) || chr(12)) END AS class,
  count(*) AS failures, count(DISTINCT file_id) AS files, count(DISTINCT run_id) AS runs
FROM log WHERE event = 'file_failed' GROUP BY 1"""

RETRY_CANDIDATES_SQL = "WITH " + LOG + """,
ranked AS (
  SELECT *, count(*) FILTER (status = 'failed') OVER (PARTITION BY job_id, file_id) AS attempts,
    row_number() OVER (PARTITION BY job_id, file_id ORDER BY log_ts DESC, (status = 'failed') DESC) AS rn
  FROM res)
SELECT job_id, file_id, attempts, log_ts AS last_failed_at,
  trim(regexp_extract(error, '^[^\\r\\n]*'), ' \t\n\r' || chr(11) || chr(12)) AS last_error
FROM ranked WHERE rn = 1 AND status = 'failed'"""

INTERRUPTED_RUNS_SQL = "WITH " + RUN_FACTS + """
SELECT f.run_id, f.job_id, f.started_at, f.last_at, f.discovered, coalesce(c.processed, 0) AS processed,
  f.discovered - coalesce(c.processed, 0) AS remaining
FROM facts f LEFT JOIN counts c USING (run_id) WHERE NOT f.complete"""

RUN_DURATIONS_SQL = "WITH " + RUN_FACTS + """
SELECT f.run_id, f.started_at, f.ended_at,
  (epoch_us(f.ended_at) - epoch_us(f.started_at)) / 1e6 AS seconds,
  coalesce(c.processed, 0) AS files,
  CASE WHEN epoch_us(f.ended_at) = epoch_us(f.started_at) THEN NULL
       ELSE coalesce(c.processed, 0) / ((epoch_us(f.ended_at) - epoch_us(f.started_at)) / 1e6) END AS files_per_second
FROM facts f LEFT JOIN counts c USING (run_id) WHERE f.complete"""

JOB_DAILY_OUTCOMES_SQL = "WITH " + LOG + """
SELECT job_id, CAST(timezone('UTC', log_ts) AS DATE) AS day, status, count(*) AS files FROM res GROUP BY ALL"""

UPLOADS_WITHOUT_LEDGER_SQL = "WITH " + LOG + """
SELECT run_id, job_id, file_id, target_key FROM res r
WHERE status = 'uploaded'
  AND NOT EXISTS (SELECT 1 FROM sync_ledger l WHERE l.job_id = r.job_id AND l.file_id = r.file_id)"""

FAILURE_BY_TYPE_SQL = "WITH " + CURRENT + "," + LOG + """
SELECT c.mime_type, count(*) AS attempts, count(*) FILTER (r.status = 'failed') AS failures,
  count(*) FILTER (r.status = 'failed') / count(*) AS rate
FROM res r LEFT JOIN cur c USING (file_id) GROUP BY c.mime_type"""

RUN_CONSISTENCY_SQL = "WITH " + RUN_FACTS + """
SELECT f.run_id, f.logged_discovered, coalesce(c.processed, 0) AS counted_results,
  f.logged_failures, coalesce(c.failures, 0) AS counted_failures
FROM facts f LEFT JOIN counts c USING (run_id)
WHERE f.complete AND (f.logged_discovered IS DISTINCT FROM coalesce(c.processed, 0)
                      OR f.logged_failures IS DISTINCT FROM coalesce(c.failures, 0))"""

LISTING_CHANGES_SQL = "WITH " + TYPED + """,
p AS (
  SELECT *, lag(listed_at) OVER w AS p_at,
    lag(modified_time) OVER w AS p_mt, lag(size) OVER w AS p_size, lag(md5_checksum) OVER w AS p_md5,
    lag(name) OVER w AS p_name, lag(mime_type) OVER w AS p_mime, lag(parents) OVER w AS p_parents,
    lag(trashed) OVER w AS p_trashed, lag(root_id) OVER w AS p_root
  FROM typed WINDOW w AS (PARTITION BY file_id ORDER BY listed_at))
SELECT file_id, listed_at,
  CASE WHEN p_at IS NULL THEN 'new'
       WHEN modified_time IS DISTINCT FROM p_mt OR size IS DISTINCT FROM p_size
            OR md5_checksum IS DISTINCT FROM p_md5 THEN 'content'
       WHEN name IS DISTINCT FROM p_name OR mime_type IS DISTINCT FROM p_mime OR parents IS DISTINCT FROM p_parents
            OR trashed IS DISTINCT FROM p_trashed OR root_id IS DISTINCT FROM p_root THEN 'metadata'
       ELSE 'same' END AS change
FROM p"""

LISTING_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM source_items"

RUN_LOG_MONITOR_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM run_log WHERE event IN ('file_result', 'file_failed'))
SELECT job_id, time_bucket(INTERVAL 1 HOUR, {ts('log_time')}) AS hour,
  count(*) FILTER (event = 'file_result' AND status = 'uploaded') AS uploads,
  count(*) FILTER (event = 'file_result' AND status IS DISTINCT FROM 'uploaded') AS skips,
  count(*) FILTER (event = 'file_failed') AS failures
FROM l GROUP BY ALL"""

LISTING_ACTIVITY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM source_items)
SELECT root_id, time_bucket(INTERVAL 1 HOUR, listed_at) AS window_start,
  count(*) AS rows, count(DISTINCT file_id) AS items
FROM d GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "normalize_prefix": NORMALIZE_PREFIX_SQL,
    "config_validate": CONFIG_VALIDATE_SQL,
    "catalog_snapshot": CATALOG_SNAPSHOT_SQL,
    "catalog_as_of": CATALOG_AS_OF_SQL,
    "lookup_metadata": LOOKUP_METADATA_SQL,
    "root_usage": ROOT_USAGE_SQL,
    "mime_breakdown": MIME_BREAKDOWN_SQL,
    "extension_breakdown": EXTENSION_BREAKDOWN_SQL,
    "largest_files": LARGEST_FILES_SQL,
    "top_fanout": TOP_FANOUT_SQL,
    "duplicate_content": DUPLICATE_CONTENT_SQL,
    "sibling_name_clashes": SIBLING_NAME_CLASHES_SQL,
    "multi_parent_items": MULTI_PARENT_ITEMS_SQL,
    "orphan_items": ORPHAN_ITEMS_SQL,
    "modified_daily": MODIFIED_DAILY_SQL,
    "stale_files": STALE_FILES_SQL,
    "content_digest": CONTENT_DIGEST_SQL,
    "run_results": RUN_RESULTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "error_classes": ERROR_CLASSES_SQL,
    "retry_candidates": RETRY_CANDIDATES_SQL,
    "interrupted_runs": INTERRUPTED_RUNS_SQL,
    "run_durations": RUN_DURATIONS_SQL,
    "job_daily_outcomes": JOB_DAILY_OUTCOMES_SQL,
    "uploads_without_ledger": UPLOADS_WITHOUT_LEDGER_SQL,
    "failure_by_type": FAILURE_BY_TYPE_SQL,
    "run_consistency": RUN_CONSISTENCY_SQL,
    "listing_changes": LISTING_CHANGES_SQL,
    "listing_dedup_stream": LISTING_DEDUP_STREAM_SQL,
    "run_log_monitor": RUN_LOG_MONITOR_SQL,
    "listing_activity_stream": LISTING_ACTIVITY_STREAM_SQL,
}


# Shared pieces for tree and job reports: the default job (first valid id), its
# options, and a recursive walk carrying the route (for cycles) and path cuts.
JOB = CURRENT + """,
valid_jobs AS (""" + CONFIG_VALIDATE_SQL + """),
job AS (
  SELECT s.*, v.prefix, v.include, v.exclude, v."limit"
  FROM sync_jobs s JOIN valid_jobs v USING (job_id)
  WHERE v.valid AND s.job_id = (SELECT min(job_id) FROM valid_jobs WHERE valid)
),
links AS (
  SELECT DISTINCT unnest(list_distinct(parents)) AS parent_id, file_id, name, mime_type, size, modified_time
  FROM cur WHERE NOT trashed
)"""


def walk_from(starts_sql: str) -> str:
    """A recursive walk from the ids returned by ``starts_sql`` (one column ``start_id``)."""
    return f""",
starts AS ({starts_sql}),
walk AS (
  SELECT s.start_id, l.file_id, l.name AS path, 1 AS depth, l.name, l.mime_type, l.size, l.modified_time,
         [s.start_id, l.file_id] AS route, []::INT[] AS cuts
  FROM starts s JOIN links l ON l.parent_id = s.start_id
  WHERE l.file_id <> s.start_id
  UNION ALL
  SELECT w.start_id, l.file_id, w.path || '/' || l.name, w.depth + 1, l.name, l.mime_type, l.size, l.modified_time,
         list_append(w.route, l.file_id), list_append(w.cuts, length(w.path)::INT)
  FROM walk w JOIN links l ON l.parent_id = w.file_id
  WHERE w.mime_type = {FOLDER} AND NOT list_contains(w.route, l.file_id)
),
walk_rows AS (
  SELECT start_id, file_id, path, min(depth) AS depth, any_value(name) AS name, any_value(mime_type) AS mime_type,
         any_value(size) AS size, any_value(modified_time) AS modified_time
  FROM walk GROUP BY start_id, file_id, path
)"""


JOB_WALK = JOB + walk_from("SELECT root_id AS start_id FROM job") + """,
selected AS (
  SELECT w.* FROM walk_rows w, job
  WHERE (job.recursive OR w.depth = 1)
    AND w.mime_type IS DISTINCT FROM """ + FOLDER + """
    AND (len(job.include) = 0 OR list_bool_or(list_transform(job.include, lambda p: w.name GLOB p)))
    AND NOT coalesce(list_bool_or(list_transform(job.exclude, lambda p: w.name GLOB p)), false)
),
limited AS (
  SELECT * FROM selected
  QUALIFY (SELECT "limit" FROM job) IS NULL
       OR row_number() OVER (ORDER BY depth, path, file_id) <= (SELECT "limit" FROM job)
),
keyed AS (
  SELECT l.*, job.prefix || ltrim(l.path, '/') AS key_preserve,
         job.prefix || regexp_extract(l.path, '[^/]*$') AS key_flat,
         CASE WHEN job.preserve_path THEN job.prefix || ltrim(l.path, '/')
              ELSE job.prefix || regexp_extract(l.path, '[^/]*$') END AS target_key
  FROM limited l, job
),
jled AS (SELECT DISTINCT ON (file_id) * FROM sync_ledger WHERE job_id = (SELECT job_id FROM job)),
checked AS (
  SELECT k.*, jl.file_id IS NOT NULL AS in_ledger,
    jl.file_id IS NOT NULL AND jl.modified_time IS NOT DISTINCT FROM k.modified_time
      AND jl.size IS NOT DISTINCT FROM k.size AS unchanged,
    EXISTS (SELECT 1 FROM target_objects o WHERE o.object_key = k.target_key) AS exists_
  FROM keyed k LEFT JOIN jled jl USING (file_id)
),
ruled AS (
  SELECT c.*, job.skip_if_unchanged AND c.unchanged AS r1,
         NOT (job.skip_if_unchanged AND c.unchanged) AND job.keep_existing AND c.exists_ AS r2,
         job.keep_existing AS keep, job.dry_run AS dry
  FROM checked c, job
),
planned AS (
  SELECT r.*,
    CASE WHEN r1 THEN 'skipped_unchanged' WHEN r2 THEN 'skipped_exists' WHEN dry THEN 'dry_run'
         WHEN keep AND row_number() OVER (PARTITION BY target_key, (NOT r1 AND NOT r2)
                                          ORDER BY depth, path, file_id) > 1 THEN 'skipped_exists'
         ELSE 'upload' END AS action,
    CASE WHEN r1 THEN 'skipped_unchanged' WHEN r2 THEN 'skipped_exists' ELSE 'dry_run' END AS preview_action
  FROM ruled r
)"""

WALK_TREE_SQL = "WITH RECURSIVE " + JOB + walk_from("SELECT root_id AS start_id FROM job") + """
SELECT file_id, path, depth::INT AS depth, name, mime_type, size FROM walk_rows"""

LIST_CHILDREN_SQL = "WITH " + JOB + """
SELECT c.file_id, c.name, c.mime_type, c.size FROM cur c, job
WHERE NOT c.trashed AND list_contains(c.parents, job.root_id)"""

DEPTH_PROFILE_SQL = "WITH RECURSIVE " + JOB + walk_from("SELECT root_id AS start_id FROM source_roots") + f"""
SELECT start_id AS root_id, depth::INT AS depth,
  count(*) FILTER (mime_type IS NOT DISTINCT FROM {FOLDER}) AS folders,
  count(*) FILTER (mime_type IS DISTINCT FROM {FOLDER}) AS files
FROM walk_rows GROUP BY ALL"""

FOLDER_ROLLUP_SQL = "WITH RECURSIVE " + JOB + walk_from("SELECT root_id AS start_id FROM source_roots") + f""",
anc AS (
  SELECT DISTINCT w.start_id, w.route[i + 1] AS folder_id, left(w.path, w.cuts[i]) AS folder_path,
         w.file_id, w.path, w.size
  FROM walk w, range(1, len(w.route) - 1) AS r(i)
  WHERE w.mime_type IS DISTINCT FROM {FOLDER}
),
agg AS (
  SELECT start_id, folder_id, folder_path, count(*) AS files, sum(coalesce(size, 0)) AS bytes
  FROM anc GROUP BY ALL
)
SELECT f.start_id AS root_id, f.file_id AS folder_id, f.path, coalesce(a.files, 0)::BIGINT AS files,
       coalesce(a.bytes, 0)::BIGINT AS bytes
FROM walk_rows f LEFT JOIN agg a ON a.start_id = f.start_id AND a.folder_id = f.file_id AND a.folder_path = f.path
WHERE f.mime_type = {FOLDER}"""

SELECT_FILES_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT file_id, path, depth::INT AS depth, name, size FROM selected"""

LIMIT_FILES_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT file_id, path, depth::INT AS depth FROM limited"""

TARGET_KEYS_SQL = "WITH RECURSIVE " + JOB_WALK + """,
all_keys AS (
  SELECT s.file_id, s.path, job.prefix || ltrim(s.path, '/') AS key_preserve,
         job.prefix || regexp_extract(s.path, '[^/]*$') AS key_flat, job.preserve_path
  FROM selected s, job)
SELECT file_id, path, key_preserve, key_flat, CASE WHEN preserve_path THEN key_preserve ELSE key_flat END AS key
FROM all_keys"""

DETECT_CHANGES_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT file_id, path, in_ledger, unchanged FROM checked"""

CHECK_EXISTING_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT file_id, path, target_key AS key, exists_ AS exists FROM checked"""

SYNC_PLAN_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT file_id, path, depth::INT AS depth, name, size, target_key, action FROM planned"""

SYNC_PREVIEW_SQL = "WITH RECURSIVE " + JOB_WALK + """
SELECT preview_action AS action, count(*) AS files, count(DISTINCT target_key) AS distinct_keys,
  coalesce(sum(size), 0)::BIGINT AS bytes
FROM planned GROUP BY 1"""

OBJECT_METADATA_SQL = "WITH RECURSIVE " + JOB_WALK + """,
up AS (SELECT p.*, job.metadata_prefix AS m FROM planned p, job WHERE action = 'upload')
SELECT file_id, path, coalesce(m, '') || 'file_id' AS meta_key, file_id AS meta_value FROM up
UNION ALL
SELECT file_id, path, coalesce(m, '') || 'modified_time', modified_time FROM up WHERE modified_time <> ''
UNION ALL
SELECT file_id, path, coalesce(m, '') || 'size', CAST(size AS VARCHAR) FROM up WHERE size IS NOT NULL"""

TARGET_SCAN_SQL = "WITH " + JOB + """
SELECT object_key, size, etag FROM target_objects, job WHERE starts_with(object_key, job.prefix)"""

RESOLVE_COLLISIONS_SQL = "WITH RECURSIVE " + JOB_WALK + """,
pending AS (SELECT * FROM ruled WHERE NOT r1 AND NOT r2),
ranked AS (
  SELECT target_key AS key, file_id, path, keep,
    row_number() OVER (PARTITION BY target_key ORDER BY depth, path, file_id)::INT AS rank,
    count(*) OVER (PARTITION BY target_key) AS n
  FROM pending)
SELECT key, file_id, path, rank, CASE WHEN keep THEN rank = 1 ELSE rank = n END AS wins
FROM ranked WHERE n > 1"""

HIDDEN_BY_TRASH_SQL = CURRENT.join(["WITH RECURSIVE ", ""]) + f""",
all_links AS (SELECT DISTINCT unnest(list_distinct(parents)) AS parent_id, file_id, mime_type, trashed FROM cur),
everything AS (
  SELECT l.file_id, l.mime_type FROM all_links l JOIN source_roots r ON l.parent_id = r.root_id
  UNION
  SELECT l.file_id, l.mime_type FROM everything e JOIN all_links l ON l.parent_id = e.file_id
  WHERE e.mime_type = {FOLDER}
),
normal AS (
  SELECT l.file_id, l.mime_type FROM all_links l JOIN source_roots r ON l.parent_id = r.root_id WHERE NOT l.trashed
  UNION
  SELECT l.file_id, l.mime_type FROM normal n JOIN all_links l ON l.parent_id = n.file_id
  WHERE n.mime_type = {FOLDER} AND NOT l.trashed
)
SELECT c.file_id, c.name, c.mime_type FROM cur c
WHERE NOT c.trashed AND c.file_id IN (SELECT file_id FROM everything)
  AND c.file_id NOT IN (SELECT file_id FROM normal)"""

ITEM_HISTORY_SQL = "WITH " + TYPED + """,
p AS (
  SELECT *, lag(struct_pack(name, mime_type, modified_time, size, parents, trashed, md5_checksum, root_id))
              OVER (PARTITION BY file_id ORDER BY listed_at) AS prev,
         struct_pack(name, mime_type, modified_time, size, parents, trashed, md5_checksum, root_id) AS curr,
         row_number() OVER (PARTITION BY file_id ORDER BY listed_at) AS rn
  FROM typed),
s AS (SELECT * FROM p WHERE rn = 1 OR prev IS DISTINCT FROM curr)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY listed_at)::INT AS version,
  listed_at AS valid_from, lead(listed_at) OVER (PARTITION BY file_id ORDER BY listed_at) AS valid_to,
  name, mime_type, modified_time, size, parents, trashed, md5_checksum, root_id
FROM s"""

RENAMED_ITEMS_SQL = "WITH h AS (" + ITEM_HISTORY_SQL + """)
SELECT file_id, valid_from AS renamed_at, old_name, name AS new_name FROM (
  SELECT *, lag(name) OVER (PARTITION BY file_id ORDER BY version) AS old_name FROM h)
WHERE version > 1 AND old_name IS DISTINCT FROM name"""

CATALOG_DIFF_SQL = "WITH " + TYPED + """,
a AS (SELECT * FROM typed WHERE listed_at <= TIMESTAMPTZ '2026-08-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) = 1),
b AS (SELECT * FROM typed WHERE listed_at <= TIMESTAMPTZ '2026-09-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) = 1),
f AS (
  SELECT b.file_id, a.file_id IS NULL AS added,
    coalesce(a.file_id IS NOT NULL AND (a.modified_time IS DISTINCT FROM b.modified_time
      OR a.size IS DISTINCT FROM b.size OR a.md5_checksum IS DISTINCT FROM b.md5_checksum), false) AS content_changed,
    coalesce(a.file_id IS NOT NULL AND a.name IS DISTINCT FROM b.name, false) AS renamed,
    coalesce(a.file_id IS NOT NULL AND list_sort(list_distinct(a.parents)) IS DISTINCT FROM list_sort(list_distinct(b.parents)), false) AS moved,
    coalesce(a.file_id IS NOT NULL AND NOT a.trashed AND b.trashed, false) AS trashed
  FROM b LEFT JOIN a USING (file_id))
SELECT * FROM f WHERE added OR content_changed OR renamed OR moved OR trashed"""

ORACLE_SQL.update(
    {
        "walk_tree": WALK_TREE_SQL,
        "list_children": LIST_CHILDREN_SQL,
        "depth_profile": DEPTH_PROFILE_SQL,
        "folder_rollup": FOLDER_ROLLUP_SQL,
        "select_files": SELECT_FILES_SQL,
        "limit_files": LIMIT_FILES_SQL,
        "target_keys": TARGET_KEYS_SQL,
        "detect_changes": DETECT_CHANGES_SQL,
        "check_existing": CHECK_EXISTING_SQL,
        "sync_plan": SYNC_PLAN_SQL,
        "sync_preview": SYNC_PREVIEW_SQL,
        "object_metadata": OBJECT_METADATA_SQL,
        "target_scan": TARGET_SCAN_SQL,
        "resolve_collisions": RESOLVE_COLLISIONS_SQL,
        "hidden_by_trash": HIDDEN_BY_TRASH_SQL,
        "item_history": ITEM_HISTORY_SQL,
        "renamed_items": RENAMED_ITEMS_SQL,
        "catalog_diff": CATALOG_DIFF_SQL,
    }
)


LISTING_INGEST_SQL = "WITH " + TYPED + " SELECT * FROM typed"

FETCH_CONTENT_SQL = "WITH RECURSIVE " + JOB_WALK + """,
p AS (SELECT DISTINCT file_id, content FROM item_payloads)
SELECT s.file_id, s.path, p.content, sha256(p.content) AS content_sha256, p.content IS NOT NULL AS readable
FROM selected s LEFT JOIN p USING (file_id)"""

RUN_OUTCOMES = JOB_WALK + """,
pay AS (SELECT file_id, count(DISTINCT content) AS contents, any_value(content) AS content
        FROM item_payloads GROUP BY file_id),
outcome AS (
  SELECT p.*, y.contents, CASE WHEN y.contents = 1 THEN y.content END AS content,
    CASE WHEN p.action <> 'upload' THEN NULL
         WHEN y.contents IS NULL THEN 'no readable content for this file'
         WHEN y.contents > 1 THEN 'file has ' || y.contents || ' distinct payloads' END AS error
  FROM planned p LEFT JOIN pay y USING (file_id)
),
results AS (
  SELECT file_id, path, depth::INT AS depth, target_key,
    CASE WHEN action <> 'upload' THEN action WHEN error IS NOT NULL THEN 'failed' ELSE 'uploaded' END AS status,
    modified_time, size,
    CASE WHEN action = 'upload' AND error IS NULL THEN '"' || md5(content) || '"' END AS etag, error,
    content
  FROM outcome
)"""

SYNC_RUN_SQL = "WITH RECURSIVE " + RUN_OUTCOMES + """
SELECT file_id, path, depth, target_key, status, modified_time, size, etag, error FROM results"""

WRITE_OBJECTS_SQL = "WITH RECURSIVE " + RUN_OUTCOMES + """,
winners AS (
  SELECT * FROM results WHERE status = 'uploaded'
  QUALIFY row_number() OVER (PARTITION BY target_key ORDER BY depth DESC, path DESC, file_id DESC) = 1)
SELECT target_key AS key, octet_length(content)::BIGINT AS bytes, md5(content) AS content_md5,
  file_id AS meta_file_id
FROM winners, job WHERE NOT job.dry_run"""

LEDGER_UPSERT_SQL = "WITH RECURSIVE " + RUN_OUTCOMES + """,
up AS (
  SELECT file_id, (SELECT job_id FROM job) AS job_id, modified_time, size, target_key, etag FROM results
  WHERE status = 'uploaded'
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY depth DESC, path DESC, file_id DESC) = 1)
SELECT file_id, job_id, modified_time, size, target_key, etag FROM jled
WHERE file_id NOT IN (SELECT file_id FROM up)
UNION ALL SELECT * FROM up"""

LEDGER_RECOVER_SQL = f"""
WITH log AS (SELECT DISTINCT *, {ts('log_time')} AS log_ts FROM run_log),
up AS (
  SELECT job_id, file_id, target_key, etag, log_ts FROM log
  WHERE event = 'file_result' AND status = 'uploaded' AND file_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id, file_id ORDER BY log_ts DESC, target_key DESC) = 1),
fp AS (
  SELECT u.job_id, u.file_id,
    CASE WHEN s.modified_time IS NULL OR {ts('s.modified_time')} IS NOT NULL THEN s.modified_time END AS modified_time,
    CASE WHEN regexp_full_match(s.size, {SIZE_OK})
         THEN CAST(trim(s.size, chr(9) || chr(10) || chr(12) || chr(13) || chr(11) || ' ') AS BIGINT) END AS size
  FROM up u JOIN source_items s ON s.file_id = u.file_id AND s.listed_at <= u.log_ts
  QUALIFY row_number() OVER (PARTITION BY u.job_id, u.file_id ORDER BY s.listed_at DESC) = 1),
entries AS (
  SELECT u.file_id, u.job_id, fp.modified_time, fp.size, u.target_key, u.etag
  FROM up u LEFT JOIN fp USING (job_id, file_id)),
led AS (SELECT DISTINCT ON (job_id, file_id) file_id, job_id, modified_time, size, target_key, etag FROM sync_ledger)
SELECT * FROM led WHERE (job_id, file_id) NOT IN (SELECT (job_id, file_id) FROM entries)
UNION ALL SELECT * FROM entries"""

SYNC_STREAM_SQL = "WITH " + JOB + f""",
rows AS (
  SELECT s.file_id, s.name, s.modified_time,
    CAST(trim(s.size, chr(9) || chr(10) || chr(12) || chr(13) || chr(11) || ' ') AS BIGINT) AS size, s.listed_at
  FROM source_items s, job
  WHERE s.root_id = job.root_id AND s.mime_type IS DISTINCT FROM {FOLDER} AND NOT s.trashed
    AND (s.size IS NULL OR regexp_full_match(s.size, {SIZE_OK}))
    AND (len(job.include) = 0 OR list_bool_or(list_transform(job.include, lambda p: s.name GLOB p)))
    AND NOT coalesce(list_bool_or(list_transform(job.exclude, lambda p: s.name GLOB p)), false)
  QUALIFY row_number() OVER (PARTITION BY s.file_id ORDER BY s.listed_at DESC) = 1),
single AS (SELECT file_id FROM item_payloads GROUP BY file_id HAVING count(DISTINCT content) = 1)
SELECT r.file_id, r.modified_time, r.size, r.listed_at, job.prefix || regexp_extract(r.name, '[^/]*$') AS target_key
FROM rows r, job WHERE r.file_id IN (SELECT file_id FROM single)"""

FOLDER_CYCLES_SQL = "WITH RECURSIVE " + CURRENT + f""",
folders AS (SELECT file_id, name, parents FROM cur WHERE mime_type = {FOLDER}),
fe AS (SELECT DISTINCT f.file_id AS src, p AS dst FROM folders f, unnest(f.parents) AS t(p)
       WHERE p IN (SELECT file_id FROM folders)),
reach AS (
  SELECT src, dst FROM fe
  UNION
  SELECT r.src, e.dst FROM reach r JOIN fe e ON e.src = r.dst
)
SELECT f.file_id, f.name,
  (SELECT min(r1.dst) FROM reach r1 WHERE r1.src = f.file_id
     AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.src = r1.dst AND r2.dst = f.file_id)) AS cycle_min
FROM folders f WHERE EXISTS (SELECT 1 FROM reach r WHERE r.src = f.file_id AND r.dst = f.file_id)"""

JOB_COVERAGE_SQL = "WITH RECURSIVE " + JOB + walk_from(
    "SELECT DISTINCT s.root_id AS start_id FROM sync_jobs s JOIN valid_jobs v USING (job_id) WHERE v.valid"
) + f""",
vj AS (SELECT s.*, v.include, v.exclude FROM sync_jobs s JOIN valid_jobs v USING (job_id) WHERE v.valid),
picked AS (
  SELECT DISTINCT w.file_id, vj.job_id FROM walk_rows w JOIN vj ON vj.root_id = w.start_id
  WHERE (vj.recursive OR w.depth = 1) AND w.mime_type IS DISTINCT FROM {FOLDER}
    AND (len(vj.include) = 0 OR list_bool_or(list_transform(vj.include, lambda p: w.name GLOB p)))
    AND NOT coalesce(list_bool_or(list_transform(vj.exclude, lambda p: w.name GLOB p)), false)),
agg AS (SELECT file_id, list_sort(list(job_id)) AS job_ids FROM picked GROUP BY file_id)
SELECT l.file_id, len(coalesce(a.job_ids, []::VARCHAR[]))::INT AS jobs, coalesce(a.job_ids, []::VARCHAR[]) AS job_ids
FROM cur l LEFT JOIN agg a USING (file_id)
WHERE NOT l.trashed AND l.mime_type IS DISTINCT FROM {FOLDER}"""

ORACLE_SQL.update(
    {
        "listing_ingest": LISTING_INGEST_SQL,
        "fetch_content": FETCH_CONTENT_SQL,
        "sync_run": SYNC_RUN_SQL,
        "write_objects": WRITE_OBJECTS_SQL,
        "ledger_upsert": LEDGER_UPSERT_SQL,
        "sync_stream": SYNC_STREAM_SQL,
        "folder_cycles": FOLDER_CYCLES_SQL,
        "job_coverage": JOB_COVERAGE_SQL,
    }
)


NAME_VARIANTS_SQL = "WITH " + LIVE + r""",
b AS (
  SELECT file_id, name, p AS parent_id,
    lower(regexp_replace(
      regexp_replace(regexp_replace(name, '^(Copy of )+', ''), '(?s)^(.*) \([0-9]+\)((?:\.[^.]*)?)\z', '\1\2'),
      '^\s+|\s+\z', '', 'g')) AS base
  FROM live, unnest(list_distinct(parents)) AS t(p))
SELECT parent_id, base, count(DISTINCT name) AS variants, list_sort(list(DISTINCT file_id)) AS file_ids
FROM b GROUP BY parent_id, base HAVING count(DISTINCT name) >= 2"""

SIZE_OUTLIERS_SQL = "WITH " + LIVE + """,
x AS (SELECT file_id, mime_type, size, CASE WHEN size < 0 THEN '-infinity'::DOUBLE ELSE ln(size + 1) END AS x FROM live WHERE size IS NOT NULL AND mime_type IS NOT NULL),
m AS (SELECT mime_type, quantile_disc(x, 0.5) AS m FROM x GROUP BY mime_type),
dev AS (SELECT x.*, CASE WHEN x.x = m.m THEN 0 ELSE abs(x.x - m.m) END AS dev FROM x JOIN m USING (mime_type)),
d AS (SELECT mime_type, quantile_disc(dev, 0.5) AS d FROM dev GROUP BY mime_type)
SELECT file_id, mime_type, size, dev / d AS score FROM dev JOIN d USING (mime_type)
WHERE d > 0 AND dev / d > 6"""

ORACLE_SQL.update({"name_variants": NAME_VARIANTS_SQL, "size_outliers": SIZE_OUTLIERS_SQL})
