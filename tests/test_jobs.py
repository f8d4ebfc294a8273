"""Jobs without a SQL statement: approximate counts, graphs, orderings, writes and reloads."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from scholarlake.operators.records import valid_records
from scholarlake.operators.tables import category_dim, contributor_table
from scholarlake.plans import events as ev
from scholarlake.plans import harvest as hv
from scholarlake.plans import normalize as nz
from scholarlake.plans import parsing as ps
from scholarlake.plans import records as rc
from scholarlake.schemas import TABLE_NAMES
from scholarlake.sources.files import file_batch_limit
from scholarlake.sources.tables import read_table

from .compare import duck


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_activity_approx_bounds(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {(r.category_code, r.month): r.n_papers for r in rc.category_activity_job(spark, d).collect()}
    est = {(r.category_code, r.month): r.n_papers_est for r in rc.category_activity_approx_job(spark, d).collect()}
    assert set(exact) == set(est)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_institution_ranking_approx_bounds(spark, sf_mid):
    con = duck(sf_mid)
    exact = dict(con.sql("WITH " + rc.VALID_RECORDS_SQL + """,
        p AS (SELECT DISTINCT a.affiliation AS aff, regexp_replace(id, 'v\\d+$', '') AS w
              FROM (SELECT id, unnest(authorships) AS a FROM valid)
              WHERE a.affiliation IS NOT NULL AND a.affiliation <> '')
        SELECT aff, count(*) FROM p GROUP BY 1""").fetchall())
    rows = rc.institution_ranking_approx_job(spark, sf_mid).collect()
    assert sum(r.in_top for r in rows) == min(10, len(rows))
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for r in rows:
        if r.affiliation in exact:
            assert _within(r.n_works_est, exact[r.affiliation]) or exact[r.affiliation] == 0
            if exact[r.affiliation] > 1.1 * tenth:
                assert r.in_top


def test_distinct_contributors_approx_bounds(spark, sf_mid):
    exact = {}
    kept = rc._kept(spark, sf_mid)
    from scholarlake.functions.time import parse_instant, utc_month

    for r in (
        kept.select(utc_month(parse_instant(F.col("published"))).alias("m"), F.explode("authors").alias("a"))
        .where("m IS NOT NULL AND a IS NOT NULL")
        .groupBy("m")
        .agg(F.count_distinct("a").alias("n"))
        .collect()
    ):
        exact[r.m] = r.n
    est = {r.month: r.contributors_est for r in rc.distinct_contributors_approx_job(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_rank_error(spark, sf_mid):
    rows = ev.stage_duration_quantiles_job(spark, sf_mid).collect()
    con = duck(sf_mid)
    values = {}
    for stage, day, d in con.sql("""
        SELECT lower(regexp_replace(stage, '^\\s+|\\s+$', '', 'g')), CAST(ts AS DATE), CAST(duration_s AS DOUBLE)
        FROM stage_events WHERE duration_s IS NOT NULL""").fetchall():
        values.setdefault((stage, day), []).append(d)
    for r in rows:
        xs = sorted(values[(r.stage, r.day)])
        n = len(xs)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for paper, node in pairs:
        parent.setdefault(node, node)
    by_paper = {}
    for paper, node in pairs:
        by_paper.setdefault(paper, []).append(node)
    for nodes in by_paper.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (min(m for m in comp if comp[m] == c), sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coauthor_components_brute_force(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pc = rc.paper_contributor_job(spark, d).select("paper_id", "contributor_id").collect()
    want = _components_by_union_find([(r.paper_id, r.contributor_id) for r in pc])
    got = {r.contributor_id: (r.component_id, r.component_size) for r in rc.coauthor_components_job(spark, d).collect()}
    assert got == want


def test_author_disambiguation_groups_folded_variants(spark, sf_mid):
    rows = rc.author_disambiguation_job(spark, sf_mid).collect()
    person = {r.name: r.person_id for r in rows}
    assert len(person) == rc.contributor_dim_job(spark, sf_mid).count()
    for variant in rc.name_variant_report_job(spark, sf_mid).collect():
        assert len({person[n] for n in variant.names}) == 1


def test_recommendations_shape(spark, sf_small):
    recs = rc.paper_recommendations_job(spark, sf_small).collect()
    assert recs
    seen = {}
    for r in recs:
        assert r.work_id != r.related_work_id
        assert -1.0 <= r.similarity <= 1.0
        seen.setdefault(r.work_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in seen.values())


def test_file_batches_stable_after_removing_finished(spark, sf_mid):
    files = read_table(spark, sf_mid, "staged_files")
    first = {r.path: r.batch for r in file_batch_limit(files).collect()}
    paths = sorted(first, key=lambda p: p.encode("utf-8"))
    assert [first[p] for p in paths] == [i // 5 for i in range(len(paths))]
    done = spark.createDataFrame([(p,) for p in paths[:5]], "path string")
    rest = {r.path: r.batch for r in file_batch_limit(files, done).collect()}
    assert rest == {p: first[p] - 1 for p in paths[5:]}


def test_late_event_report_brute_force(spark, sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(sf_mid, "stage_events.parquet")
    want = con.sql(f"""
        WITH e AS (SELECT *, file_row_number AS pos FROM read_parquet('{path}', file_row_number = true)),
        m AS (SELECT *, max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms FROM e)
        SELECT pos FROM m WHERE ts < ms - INTERVAL 10 MINUTES ORDER BY pos""").fetchall()
    got = sorted(r.arrival_pos for r in ev.late_event_report_job(spark, sf_mid).collect())
    assert got == [w[0] for w in want]


def test_normalize_counts_and_reload(spark, sf_mid):
    counts = {r.table_name: r.n_rows for r in nz.normalize_records_job(spark, sf_mid).collect()}
    assert set(counts) == set(TABLE_NAMES)
    assert counts["paper"] == rc.paper_table_job(spark, sf_mid).count()
    assert counts["contributor"] == rc.contributor_dim_job(spark, sf_mid).count()
    sink = {r.table_name: (r.n_rows, r.same) for r in nz.parquet_tables_sink_job(spark, sf_mid).collect()}
    assert all(same for _, same in sink.values())
    assert {k: v[0] for k, v in sink.items()} == counts


def test_incremental_loader_equals_single_pass(spark, odd_dir, tmp_path):
    every = read_table(spark, odd_dir, "feed_records")
    # Four dates that share ids, so later loads replace earlier papers.
    shared = (
        every.groupBy("id").agg(F.count_distinct("run_date").alias("n")).where("n >= 2").select("id")
    )
    dates = [
        r.run_date
        for r in every.join(shared, "id", "left_semi").select("run_date").distinct().orderBy("run_date").limit(4).collect()
    ]
    records = every.where(F.col("run_date").isin(dates))
    single = nz.incremental_paper_table(records).drop("source_run_date")
    valid = valid_records(records)
    for load in (dates, dates[-1:]):  # the last date once more
        loaded = nz.load_dates(records, str(tmp_path), load)
        assert sorted(loaded["paper"].collect()) == sorted(single.collect())
        assert same_rows(loaded["contributor"], contributor_table(valid))
        assert same_rows(loaded["category"], category_dim(valid))


def test_jsonl_round_trip_equals_parse(spark, sf_small):
    a = ps.jsonl_round_trip_job(spark, sf_small)
    b = ps.parse_staged_files_job(spark, sf_small)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_harvest_run_publishes_latest_success(spark, sf_mid):
    runs = hv.harvest_run_job(spark, sf_mid).collect()
    by_date = {}
    for r in runs:
        if r.status == "SUCCESS":
            by_date[r.run_date] = max(by_date.get(r.run_date, 0), r.run_id)
    for r in runs:
        assert r.published == (r.status == "SUCCESS" and by_date.get(r.run_date) == r.run_id)
        assert r.expected_chunks == r.successful_chunks + r.failed_chunks
        assert (r.status == "SUCCESS") == (r.failed_chunks == 0)


def test_feed_to_tables_counts(spark, sf_small):
    counts = {r.table_name: r.n_rows for r in __import__(
        "scholarlake.plans.pipeline", fromlist=["x"]).feed_to_tables_job(spark, sf_small).collect()}
    assert set(counts) == set(TABLE_NAMES)
    assert counts["paper"] > 0
