"""Estimates within their stated bounds; sample and risk model by their purpose."""

import math
import os

from skiff.queries import runs, sketches
from skiff.queries.oracles import CATALOG_SNAPSHOT_SQL, RUN_RESULTS_SQL

from .compare import duck


def test_approx_distinct_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = sketches.approx_distinct(spark, base).collect()[0]
    _, exact = duck(base, """SELECT count(DISTINCT name), count(DISTINCT md5_checksum),
        (SELECT count(DISTINCT target_key) FROM sync_ledger) FROM source_items""")
    for est, true in zip(got, exact[0]):
        assert est == true if true < 1000 else abs(est - true) <= 0.02 * true


def test_quantiles_rank_within_one_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.mime_type: r for r in sketches.approx_size_quantiles(spark, base).collect()}
    cols, cat = duck(base, CATALOG_SNAPSHOT_SQL)
    groups = {}
    for r in cat:
        d = dict(zip(cols, r))
        if not d["trashed"] and d["mime_type"] != "application/vnd.google-apps.folder" and d["size"] is not None:
            groups.setdefault(d["mime_type"], []).append(d["size"])
    assert set(got) == set(groups)
    for mime, sizes in groups.items():
        sizes.sort()
        n = len(sizes)
        assert got[mime].n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[mime].p50), (0.9, got[mime].p90), (0.99, got[mime].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_top_extensions_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.extension: r["count"] for r in sketches.approx_top_extensions(spark, base).collect()}
    _, rows = duck(base, "SELECT name FROM source_items")
    from collections import Counter

    def ext(name):
        i = name.rfind(".")
        return name[i + 1:].lower() if 0 < i < len(name) - 1 else ""

    exact = Counter(ext(r[0]) for r in rows)
    n = len(rows)
    for e, c in exact.items():
        if c >= 0.01 * n:
            assert e in got and abs(got[e] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert e not in got


def test_sample_counts_and_determinism(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    a = sketches.sample_files(spark, base, seed=3)
    b = sketches.sample_files(spark, base, seed=3)
    assert sorted(r.file_id for r in a.collect()) == sorted(r.file_id for r in b.collect())
    per = {r.mime_type: r["count"] for r in a.groupBy("mime_type").count().collect()}
    cols, cat = duck(base, CATALOG_SNAPSHOT_SQL)
    sizes = {}
    for r in cat:
        d = dict(zip(cols, r))
        if not d["trashed"] and d["mime_type"] != "application/vnd.google-apps.folder":
            sizes[d["mime_type"]] = sizes.get(d["mime_type"], 0) + 1
    assert per == {m: min(50, n) for m, n in sizes.items()}
    assert a.select("file_id").distinct().count() == a.count()


def test_failure_risk_auc_on_later_runs(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    risk = {r.file_id: r.risk for r in runs.failure_risk(spark, base).collect()}
    assert all(0.0 <= v <= 1.0 for v in risk.values())
    _, res = duck(base, "WITH " + RUN_RESULTS_SQL.split("WITH ", 1)[1].rsplit("SELECT run_id, file_id, job_id", 1)[0]
                  + """, starts AS (SELECT run_id, min(log_ts) AS s FROM log GROUP BY run_id)
                  SELECT r.file_id, r.status = 'failed' FROM res r JOIN starts USING (run_id)
                  WHERE s >= TIMESTAMPTZ '2026-09-01 00:00:00+00'""")
    pairs = [(risk[f], y) for f, y in res if f in risk]
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85


def test_forecast_weeks_follow_the_latest_listing_and_empty_weeks_count(spark):
    import datetime as dt

    from skiff.operators.forecast import growth_forecast

    monday = dt.datetime(2026, 1, 5)
    at = lambda week: monday + dt.timedelta(weeks=week)
    rows = [("quiet", at(0), 300, "new"), ("busy", at(0), 10, "new"), ("busy", at(1), 20, "new"), ("busy", at(2), 30, "content"),
            ("busy", at(2), 99, "same")]
    changes = spark.createDataFrame(rows, "root_id string, listed_at timestamp, size bigint, change string")
    roots = spark.createDataFrame([("quiet", "Q"), ("busy", "B")], "root_id string, name string")
    got = growth_forecast(changes, roots, weeks_ahead=2).where("kind = 'forecast'").collect()
    # quiet: 300, 0, 0 has the trend 250 - 150 * week, below 0 from the third week on
    assert sorted((r.root_id, r.week_start, r.forecast_bytes) for r in got) == [
        ("busy", at(3), 40), ("busy", at(4), 50), ("quiet", at(3), 0), ("quiet", at(4), 0)]
