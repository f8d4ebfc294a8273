"""Jobs over parsed feed records (the ``feed_records`` table of a data folder).

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame; nothing runs until the caller acts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import analytics, quality, tables
from scholarlake.operators.history import paper_history
from scholarlake.operators.records import kept_records, paper_dedup, valid_records
from scholarlake.operators.search import write_search_index
from scholarlake.session import new_work_dir
from scholarlake.sources.tables import read_table, store


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_records(_records(spark, data_dir))


def stored_bridge(bridge: DataFrame, parent: DataFrame, key: str, folder: str) -> DataFrame:
    """Store a bridge table; fails if one of its keys is missing in the parent table."""
    stored = store(bridge, folder)
    if not stored.join(parent.select(key), key, "left_anti").isEmpty():
        raise ValueError(f"{key} values without a row in the parent table")
    return stored


def paper_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paper_dedup(_records(spark, data_dir))


def paper_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paper_history(_records(spark, data_dir))


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = tables.paper_table(_kept(spark, data_dir))
    return write_search_index(papers, new_work_dir(spark, "search_index"))


def paper_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.paper_project(_kept(spark, data_dir))


def paper_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(tables.paper_table(_kept(spark, data_dir)), new_work_dir(spark, "paper_table"))


def contributor_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.contributor_dim(_records(spark, data_dir))


def contributor_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(tables.contributor_table(_records(spark, data_dir)), new_work_dir(spark, "contributor_table"))


def category_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(tables.category_dim(_records(spark, data_dir)), new_work_dir(spark, "category_dim"))


def author_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.author_positions(_kept(spark, data_dir))


def contributor_role_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.contributor_role(_kept(spark, data_dir))


def paper_contributor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bridge, parent = tables.paper_contributor(_kept(spark, data_dir)), tables.contributor_dim(_records(spark, data_dir))
    return stored_bridge(bridge, parent, "contributor_id", new_work_dir(spark, "paper_contributor"))


def paper_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bridge, parent = tables.paper_category(_kept(spark, data_dir)), tables.category_dim(_records(spark, data_dir))
    return stored_bridge(bridge, parent, "category_id", new_work_dir(spark, "paper_category"))


def paper_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(tables.paper_submission(_kept(spark, data_dir)), new_work_dir(spark, "paper_submission"))


def version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.version_history(tables.paper_submission(_kept(spark, data_dir)))


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.surrogate_key_report(_records(spark, data_dir))


def category_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_activity(_kept(spark, data_dir))


def category_activity_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_activity_approx(_kept(spark, data_dir))


def institution_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.institution_ranking(valid_records(_records(spark, data_dir)))


def institution_ranking_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.institution_ranking_approx(valid_records(_records(spark, data_dir)))


def distinct_contributors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_contributors_approx(_kept(spark, data_dir))


def coauthor_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coauthor_pairs(_kept(spark, data_dir))


def category_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_cooccurrence(_kept(spark, data_dir))


def contributor_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.contributor_productivity(_kept(spark, data_dir))


def category_top_contributors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_top_contributors(_kept(spark, data_dir))


def revision_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    submissions = tables.paper_submission(_kept(spark, data_dir))
    return analytics.revision_lag(submissions, tables.version_history(submissions))


def monthly_new_works_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_new_works(tables.paper_submission(_kept(spark, data_dir)))


def primary_category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.primary_category_share(tables.paper_table(_kept(spark, data_dir)))


def team_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.team_size_distribution(_kept(spark, data_dir))


def duplicate_id_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_id_report(_records(spark, data_dir))


def field_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_coverage(_records(spark, data_dir))


def name_variant_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_variant_report(tables.contributor_dim(_records(spark, data_dir)))


def primary_category_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.primary_category_check(_kept(spark, data_dir))


def snapshot_overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest run_date laid over the rows of earlier dates, by id."""
    from scholarlake.operators.runs import snapshot_overlay

    records = _records(spark, data_dir).select("id", "updated", "run_date", "chunk", "title")
    latest = records.select(F.max("run_date")).scalar()
    base = records.where(F.col("run_date") < latest)
    incoming = records.where(F.col("run_date") == latest)
    return snapshot_overlay(base, incoming, ["id"]).select(
        "id", "updated", "run_date", "chunk", "title", "origin"
    )


def coauthor_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from scholarlake.operators.graph import coauthor_components

    return coauthor_components(_kept(spark, data_dir))


def author_disambiguation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from scholarlake.operators.graph import author_disambiguation

    records = _records(spark, data_dir)
    return author_disambiguation(valid_records(records), kept_records(records))


def paper_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from scholarlake.operators.similarity import paper_recommendations

    return paper_recommendations(_kept(spark, data_dir))


# SQL over the raw tables (DuckDB dialect) stating what the jobs above return;
# the tests run each one and compare it with the job's result.

# Records passing the validity test: a non-empty id, and published and updated
# each '' or a real instant written yyyy-MM-ddTHH:mm:ssZ.
VALID_RECORDS_SQL = """
valid AS (
  SELECT *,
    CASE WHEN regexp_full_match(published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN try_strptime(published, '%Y-%m-%dT%H:%M:%SZ') END AS pub_ts,
    CASE WHEN regexp_full_match(updated, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN try_strptime(updated, '%Y-%m-%dT%H:%M:%SZ') END AS upd_ts
  FROM feed_records
  WHERE id <> ''
    AND (published = '' OR (regexp_full_match(published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                            AND try_strptime(published, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))
    AND (updated = '' OR (regexp_full_match(updated, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                          AND try_strptime(updated, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))
)"""

# The kept record of each id: newest updated ('' oldest), then greatest title and summary.
KEPT_RECORDS_SQL = VALID_RECORDS_SQL + """,
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY upd_ts DESC NULLS LAST, title DESC, summary DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

PAPER_DEDUP_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT id, title, summary, published, updated, authors, categories FROM kept"""

PAPER_TABLE_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT id AS paper_id, title, summary AS abstract, pub_ts AS journal_publication_date,
       upd_ts AS updated_date, nullif(journal_ref, '') AS journal_ref, nullif(comment, '') AS comment,
       nullif(doi, '') AS doi, nullif(primary_category, '') AS primary_category
FROM kept"""

# A day's state of each id, and the periods in which states differ from the one before.
PAPER_HISTORY_SQL = "WITH " + VALID_RECORDS_SQL + """,
daily AS (
  SELECT id AS paper_id, run_date AS valid_from,
    {'abstract': summary, 'comment': nullif(comment, ''), 'doi': nullif(doi, ''),
     'journal_publication_date': pub_ts, 'journal_ref': nullif(journal_ref, ''),
     'primary_category': nullif(primary_category, ''), 'title': title, 'updated_date': upd_ts} AS state
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY id, run_date
    ORDER BY upd_ts DESC NULLS LAST, title DESC, summary DESC) = 1
),
steps AS (SELECT *, lag(state) OVER (PARTITION BY paper_id ORDER BY valid_from) AS before FROM daily),
periods AS (SELECT * FROM steps WHERE before IS NULL OR state IS DISTINCT FROM before)
SELECT paper_id, valid_from, lead(valid_from) OVER (PARTITION BY paper_id ORDER BY valid_from) AS valid_to,
  unnest(state),
  CASE WHEN before IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN state.abstract IS DISTINCT FROM before.abstract THEN 'abstract' END,
    CASE WHEN state.comment IS DISTINCT FROM before.comment THEN 'comment' END,
    CASE WHEN state.doi IS DISTINCT FROM before.doi THEN 'doi' END,
    CASE WHEN state.journal_publication_date IS DISTINCT FROM before.journal_publication_date
         THEN 'journal_publication_date' END,
    CASE WHEN state.journal_ref IS DISTINCT FROM before.journal_ref THEN 'journal_ref' END,
    CASE WHEN state.primary_category IS DISTINCT FROM before.primary_category THEN 'primary_category' END,
    CASE WHEN state.title IS DISTINCT FROM before.title THEN 'title' END,
    CASE WHEN state.updated_date IS DISTINCT FROM before.updated_date THEN 'updated_date' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM periods"""

SEARCH_INDEX_SQL = "WITH " + KEPT_RECORDS_SQL + """,
texts AS (SELECT id, true AS in_title, title AS text FROM kept UNION ALL SELECT id, false, summary FROM kept),
words AS (SELECT id, in_title,
  unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{L}\\p{M}\\p{N}]+')) AS term FROM texts)
SELECT term, id AS paper_id, count(*) FILTER (WHERE in_title) AS title_count,
  count(*) FILTER (WHERE NOT in_title) AS abstract_count, count(*) OVER (PARTITION BY term) AS n_papers
FROM words GROUP BY term, id"""

PAPER_PROJECT_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT id AS paper_id, title, summary AS abstract, published AS journal_publication_date,
       updated AS updated_date FROM kept"""

CONTRIBUTOR_DIM_SQL = "WITH " + VALID_RECORDS_SQL + """
SELECT DISTINCT ('0x' || substr(md5(name), 1, 15))::BIGINT AS contributor_id, name
FROM (SELECT unnest(authors) AS name FROM valid) WHERE name IS NOT NULL"""

CATEGORY_DIM_SQL = "WITH " + VALID_RECORDS_SQL + """
SELECT DISTINCT ('0x' || substr(md5(code), 1, 15))::BIGINT AS category_id, code AS category_code
FROM (SELECT unnest(categories) AS code FROM valid) WHERE code IS NOT NULL AND code <> ''"""

AUTHOR_POSITIONS_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT paper_id, author_order, name FROM (
  SELECT id AS paper_id, unnest(range(1, len(authors) + 1))::INTEGER AS author_order,
         unnest(authors) AS name FROM kept) WHERE name IS NOT NULL"""

CONTRIBUTOR_ROLE_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT paper_id, author_order, name,
       CASE WHEN submitter IS NOT NULL AND submitter = name THEN 'submitter' ELSE 'author' END AS role
FROM (SELECT id AS paper_id, submitter, unnest(range(1, len(authors) + 1))::INTEGER AS author_order,
             unnest(authors) AS name FROM kept) WHERE name IS NOT NULL"""

PAPER_CONTRIBUTOR_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT paper_id, ('0x' || substr(md5(name), 1, 15))::BIGINT AS contributor_id, author_order,
       CASE WHEN submitter IS NOT NULL AND submitter = name THEN 'submitter' ELSE 'author' END AS role
FROM (SELECT id AS paper_id, submitter, unnest(range(1, len(authors) + 1))::INTEGER AS author_order,
             unnest(authors) AS name FROM kept) WHERE name IS NOT NULL"""

PAPER_CATEGORY_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT DISTINCT id AS paper_id, ('0x' || substr(md5(code), 1, 15))::BIGINT AS category_id
FROM (SELECT id, unnest(categories) AS code FROM kept) WHERE code IS NOT NULL AND code <> ''"""

PAPER_SUBMISSION_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT id AS paper_id, pub_ts AS submission_date,
  CASE WHEN regexp_full_match(version, '\\s*\\d+\\s*') THEN TRY_CAST(trim(version) AS INTEGER)
       WHEN regexp_matches(id, 'v\\d+$') THEN TRY_CAST(regexp_extract(id, 'v(\\d+)$', 1) AS INTEGER)
  END AS version,
  upd_ts AS updated, nullif(submitter, '') AS submitter
FROM kept"""

TEAM_SIZE_DISTRIBUTION_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT primary_category, len(list_filter(authors, lambda a: a IS NOT NULL))::INTEGER AS n_authors,
       count(*) AS n_papers
FROM kept GROUP BY 1, 2"""

CATEGORY_ACTIVITY_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT code AS category_code, CAST(date_trunc('month', pub_ts) AS DATE) AS month,
       count(DISTINCT id) AS n_papers
FROM (SELECT id, pub_ts, unnest(categories) AS code FROM kept)
WHERE code IS NOT NULL AND code <> '' AND pub_ts IS NOT NULL
GROUP BY 1, 2"""

PRIMARY_CATEGORY_SHARE_SQL = "WITH " + KEPT_RECORDS_SQL + """,
c AS (SELECT primary_category, count(*) AS n_papers FROM kept
      WHERE primary_category <> '' GROUP BY 1)
SELECT primary_category, n_papers, n_papers / sum(n_papers) OVER () AS share,
       (rank() OVER (ORDER BY n_papers DESC))::INTEGER AS rank
FROM c"""

COAUTHOR_PAIRS_SQL = "WITH " + KEPT_RECORDS_SQL + """,
l AS (SELECT DISTINCT id, ('0x' || substr(md5(name), 1, 15))::BIGINT AS cid
      FROM (SELECT id, unnest(authors) AS name FROM kept) WHERE name IS NOT NULL)
SELECT a.cid AS contributor_a, b.cid AS contributor_b, count(DISTINCT a.id) AS n_papers
FROM l a JOIN l b ON a.id = b.id AND a.cid < b.cid GROUP BY 1, 2"""

CATEGORY_COOCCURRENCE_SQL = "WITH " + KEPT_RECORDS_SQL + """,
l AS (SELECT DISTINCT id, code FROM (SELECT id, unnest(categories) AS code FROM kept)
      WHERE code IS NOT NULL AND code <> '')
SELECT a.code AS code_a, b.code AS code_b, count(DISTINCT a.id) AS n_papers
FROM l a JOIN l b ON a.id = b.id AND a.code < b.code GROUP BY 1, 2"""

CONTRIBUTOR_PRODUCTIVITY_SQL = "WITH " + KEPT_RECORDS_SQL + """,
l AS (SELECT id, pub_ts, name, pos FROM (
        SELECT id, pub_ts, unnest(authors) AS name, unnest(range(1, len(authors) + 1)) AS pos FROM kept)
      WHERE name IS NOT NULL)
SELECT ('0x' || substr(md5(name), 1, 15))::BIGINT AS contributor_id, name,
       count(DISTINCT id) AS n_papers,
       count(DISTINCT regexp_replace(id, 'v\\d+$', '')) AS n_works,
       count(DISTINCT CASE WHEN pos = 1 THEN id END) AS n_first,
       min(pub_ts) AS first_published, max(pub_ts) AS last_published
FROM l GROUP BY name"""

INSTITUTION_RANKING_SQL = "WITH " + VALID_RECORDS_SQL + """,
p AS (SELECT DISTINCT a.affiliation AS affiliation, regexp_replace(id, 'v\\d+$', '') AS work
      FROM (SELECT id, unnest(authorships) AS a FROM valid)
      WHERE a.affiliation IS NOT NULL AND a.affiliation <> ''),
c AS (SELECT affiliation, count(*) AS n_works FROM p GROUP BY 1),
r AS (SELECT affiliation, n_works, (rank() OVER (ORDER BY n_works DESC))::INTEGER AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

VERSION_HISTORY_SQL = "WITH s AS (" + PAPER_SUBMISSION_SQL + """),
w AS (SELECT *, regexp_replace(paper_id, 'v\\d+$', '') AS work_id FROM s)
SELECT paper_id, work_id, version, count(*) OVER (PARTITION BY work_id) AS n_versions,
       row_number() OVER (PARTITION BY work_id
         ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, paper_id DESC) = 1 AS is_latest
FROM w"""

MONTHLY_NEW_WORKS_SQL = "WITH s AS (" + PAPER_SUBMISSION_SQL + """),
d AS (SELECT regexp_replace(paper_id, 'v\\d+$', '') AS work_id, submission_date, version,
             CAST(date_trunc('month', submission_date) AS DATE) AS month
      FROM s WHERE submission_date IS NOT NULL),
f AS (SELECT CAST(date_trunc('month', min(submission_date)) AS DATE) AS month FROM d GROUP BY work_id),
n AS (SELECT month, count(*) AS new_works FROM f GROUP BY 1),
m AS (SELECT month, count(*) AS versions, count(*) FILTER (WHERE version > 1) AS revised FROM d GROUP BY 1)
SELECT m.month, coalesce(n.new_works, 0) AS new_works, versions, revised
FROM m LEFT JOIN n USING (month)"""

FIELD_COVERAGE_SQL = """
SELECT run_date, count(*) AS records,
  count(*) FILTER (WHERE doi <> '') AS with_doi,
  count(*) FILTER (WHERE journal_ref <> '') AS with_journal_ref,
  count(*) FILTER (WHERE comment <> '') AS with_comment,
  count(*) FILTER (WHERE primary_category <> '') AS with_primary_category,
  count(*) FILTER (WHERE len(authors) = 0) AS no_authors,
  count(*) FILTER (WHERE len(categories) = 0) AS no_categories,
  count(*) FILTER (WHERE NOT (
    id <> ''
    AND (published = '' OR (regexp_full_match(published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                            AND try_strptime(published, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))
    AND (updated = '' OR (regexp_full_match(updated, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                          AND try_strptime(updated, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)))) AS invalid
FROM feed_records GROUP BY run_date"""

DUPLICATE_ID_REPORT_SQL = """
WITH c AS (SELECT id, count(*) AS n_rows, count(DISTINCT updated) AS n_updated,
                  min(run_date) AS first_run_date, max(run_date) AS last_run_date
           FROM feed_records GROUP BY id HAVING count(*) > 1),
x AS (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM feed_records) GROUP BY id)
SELECT id, n_rows, n_distinct, n_updated, first_run_date, last_run_date FROM c JOIN x USING (id)"""

PRIMARY_CATEGORY_CHECK_SQL = "WITH " + KEPT_RECORDS_SQL + """
SELECT id, primary_category, len(categories)::INTEGER AS n_categories,
       CASE WHEN primary_category = '' THEN 'missing' ELSE 'not_listed' END AS problem
FROM kept WHERE primary_category = '' OR NOT list_contains(categories, primary_category)"""

CATEGORY_TOP_CONTRIBUTORS_SQL = "WITH " + KEPT_RECORDS_SQL + """,
a AS (SELECT DISTINCT id, name FROM (SELECT id, unnest(authors) AS name FROM kept) WHERE name IS NOT NULL),
c AS (SELECT DISTINCT id, code FROM (SELECT id, unnest(categories) AS code FROM kept)
      WHERE code IS NOT NULL AND code <> ''),
n AS (SELECT code AS category_code, ('0x' || substr(md5(name), 1, 15))::BIGINT AS contributor_id, name,
             count(*) AS n_papers FROM a JOIN c USING (id) GROUP BY code, name)
SELECT category_code, (row_number() OVER (PARTITION BY category_code
         ORDER BY n_papers DESC, name, contributor_id))::INTEGER AS pos, contributor_id, name, n_papers
FROM n QUALIFY pos <= 5"""

REVISION_LAG_SQL = "WITH s AS (" + PAPER_SUBMISSION_SQL + "), v AS (" + VERSION_HISTORY_SQL + """)
SELECT v.work_id, count(*) AS n_versions, min(s.submission_date) AS first_submitted,
       max(s.updated) FILTER (WHERE v.is_latest) AS latest_updated,
       epoch(max(s.updated) FILTER (WHERE v.is_latest) - min(s.submission_date)) / 86400 AS lag_days
FROM v JOIN s USING (paper_id) GROUP BY v.work_id HAVING count(*) > 1"""

CONTRIBUTOR_TABLE_SQL = "WITH " + VALID_RECORDS_SQL + """,
n AS (SELECT DISTINCT name FROM (SELECT unnest(authors) AS name FROM valid) WHERE name IS NOT NULL),
f AS (SELECT a.name AS name, a.affiliation AS affiliation FROM (SELECT upd_ts, unnest(authorships) AS a FROM valid)
      WHERE a.affiliation <> ''
      QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY upd_ts DESC NULLS LAST, a.affiliation DESC) = 1)
SELECT ('0x' || substr(md5(name), 1, 15))::BIGINT AS contributor_id, name, affiliation
FROM n LEFT JOIN f USING (name)"""

SURROGATE_KEY_SQL = "WITH c AS (" + CONTRIBUTOR_DIM_SQL + "), g AS (" + CATEGORY_DIM_SQL + """),
k AS (SELECT 'contributor' AS kind, name AS natural_key, contributor_id AS key_id FROM c
      UNION ALL SELECT 'category', category_code, category_id FROM g)
SELECT *, count(*) OVER (PARTITION BY kind, key_id) > 1 AS collides FROM k"""

SNAPSHOT_OVERLAY_SQL = """
WITH latest AS (SELECT * FROM feed_records WHERE run_date = (SELECT max(run_date) FROM feed_records))
SELECT id, updated, run_date, chunk, title, 'incoming' AS origin FROM latest
UNION ALL
SELECT id, updated, run_date, chunk, title, 'base' FROM feed_records
WHERE run_date < (SELECT max(run_date) FROM feed_records) AND id NOT IN (SELECT id FROM latest)"""
