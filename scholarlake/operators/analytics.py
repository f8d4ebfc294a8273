"""Consumer queries over the normalized tables: dashboards and rankings.

Each function takes kept records (one per paper) or valid records and computes
what the joined tables would give. Because dimension keys are hashes of the
natural key, a category code or contributor name stands for its key one-to-one,
so most queries aggregate straight from the records and skip the joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.keys import surrogate_key
from scholarlake.functions.text import work_id
from scholarlake.functions.time import parse_instant, utc_month
from scholarlake.operators.ranking import competition_rank_desc, top_ranks

# Sketch size for approximate distinct counts: 2^14 registers keeps the
# relative standard error near 0.8%, well inside a 5% bound, at 16 KiB per group.
HLL_LG_K = 14


def _distinct_codes(categories: Column) -> Column:
    return F.array_distinct(F.filter(categories, lambda c: c.isNotNull() & (c != "")))


def _distinct_author_keys(authors: Column) -> Column:
    return F.array_sort(
        F.array_distinct(
            F.transform(F.filter(authors, lambda a: a.isNotNull()), lambda a: surrogate_key(a))
        )
    )


def paper_category_months(kept: DataFrame) -> DataFrame:
    """(paper_id, category_code, month) for kept papers with a publication instant."""
    return (
        kept.select(
            F.col("id").alias("paper_id"),
            utc_month(parse_instant(F.col("published"))).alias("month"),
            F.explode(_distinct_codes(F.col("categories"))).alias("category_code"),
        )
        .where(F.col("month").isNotNull())
    )


def category_activity(kept: DataFrame) -> DataFrame:
    """(category_code, month, n_papers): distinct papers per category and month.

    A paper appears once per code after ``array_distinct``, and ids are unique
    among kept records, so a plain count is the distinct count.
    """
    return paper_category_months(kept).groupBy("category_code", "month").agg(
        F.count(F.lit(1)).alias("n_papers")
    )


def category_activity_approx(kept: DataFrame) -> DataFrame:
    """(category_code, month, n_papers_est) from a fixed-size HLL sketch per group."""
    return paper_category_months(kept).groupBy("category_code", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("paper_id", HLL_LG_K)).alias("n_papers_est")
    )


def affiliation_works(valid: DataFrame) -> DataFrame:
    """Distinct (affiliation, work) pairs from authorships of valid records."""
    return (
        valid.select(
            work_id(F.col("id")).alias("work"),
            F.explode(
                F.array_distinct(F.transform("authorships", lambda a: a["affiliation"]))
            ).alias("affiliation"),
        )
        .where(F.col("affiliation").isNotNull() & (F.col("affiliation") != ""))
        .distinct()
    )


def institution_ranking(valid: DataFrame, k: int = 10) -> DataFrame:
    """(affiliation, n_works, rank) for every affiliation ranked k or better."""
    counts = affiliation_works(valid).groupBy("affiliation").agg(F.count(F.lit(1)).alias("n_works"))
    return top_ranks(counts, "n_works", k).select("affiliation", "n_works", "rank")


def institution_ranking_approx(valid: DataFrame, k: int = 10) -> DataFrame:
    """(affiliation, n_works_est, in_top): sketched distinct works; top k estimates flagged."""
    pairs = valid.select(
        work_id(F.col("id")).alias("work"),
        F.explode(F.array_distinct(F.transform("authorships", lambda a: a["affiliation"]))).alias(
            "affiliation"
        ),
    ).where(F.col("affiliation").isNotNull() & (F.col("affiliation") != ""))
    est = pairs.groupBy("affiliation").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("work", HLL_LG_K)).alias("n_works_est")
    )
    top = (
        est.orderBy(F.col("n_works_est").desc(), F.col("affiliation").asc())
        .limit(k)
        .select("affiliation", F.lit(True).alias("in_top"))
    )
    # ``top`` has at most k rows, so broadcasting it is safe.
    return est.join(F.broadcast(top), "affiliation", "left").select(
        "affiliation", "n_works_est", F.coalesce(F.col("in_top"), F.lit(False)).alias("in_top")
    )


def _pairs_of_sorted(kept: DataFrame, arr: Column) -> DataFrame:
    """Every (a, b) with a before b in each record's sorted, distinct array.

    The array is a column before it is taken apart, so that it is built once for a record
    and not again for each of its elements.
    """
    first = kept.select(arr.alias("all")).select("all", F.posexplode_outer("all").alias("at", "a"))
    return first.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))


def coauthor_pairs(kept: DataFrame) -> DataFrame:
    """(contributor_a, contributor_b, n_papers) for every pair sharing a paper.

    Pairs come from each paper's own author list (bounded by that paper's
    size), and one shuffle with map-side combining counts them.
    """
    pairs = _pairs_of_sorted(kept, _distinct_author_keys(F.col("authors")))
    return pairs.groupBy(
        F.col("a").alias("contributor_a"), F.col("b").alias("contributor_b")
    ).agg(F.count(F.lit(1)).alias("n_papers"))


def category_cooccurrence(kept: DataFrame) -> DataFrame:
    """(code_a, code_b, n_papers) for category pairs listed on one paper."""
    codes = F.array_sort(_distinct_codes(F.col("categories")))
    pairs = _pairs_of_sorted(kept, codes)
    return pairs.groupBy(F.col("a").alias("code_a"), F.col("b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


def contributor_productivity(kept: DataFrame) -> DataFrame:
    """Per linked contributor: papers, works, first-author papers and active span."""
    links = kept.select(
        F.col("id").alias("paper_id"),
        parse_instant(F.col("published")).alias("published_ts"),
        F.posexplode("authors").alias("_pos", "name"),
    ).where(F.col("name").isNotNull())
    # One row per (contributor, paper) first; a name repeated in one paper counts once.
    per_paper = links.groupBy(surrogate_key(F.col("name")).alias("contributor_id"), "paper_id").agg(
        F.first("name").alias("name"),
        F.min("_pos").alias("first_pos"),
        F.first("published_ts").alias("published_ts"),
    )
    return per_paper.groupBy("contributor_id").agg(
        F.first("name").alias("name"),
        F.count(F.lit(1)).alias("n_papers"),
        F.count_distinct(work_id(F.col("paper_id"))).alias("n_works"),
        F.count_if(F.col("first_pos") == 0).alias("n_first"),
        F.min("published_ts").alias("first_published"),
        F.max("published_ts").alias("last_published"),
    )


def category_top_contributors(kept: DataFrame, k: int = 5) -> DataFrame:
    """(category_code, pos, contributor_id, name, n_papers): the k most prolific per category.

    ``row_number() <= k`` gets a partial per-task limit before the shuffle, so a
    category with very many contributors never sends them all to one task.
    """
    links = kept.select(
        F.explode(_distinct_codes(F.col("categories"))).alias("category_code"),
        F.array_distinct(F.filter("authors", lambda a: a.isNotNull())).alias("names"),
    ).select("category_code", F.explode("names").alias("name"))
    counts = links.groupBy("category_code", "name").agg(F.count(F.lit(1)).alias("n_papers"))
    counts = counts.withColumn("contributor_id", surrogate_key(F.col("name")))
    w = Window.partitionBy("category_code").orderBy(
        F.col("n_papers").desc(), F.col("name").asc(), F.col("contributor_id").asc()
    )
    return (
        counts.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("category_code", F.col("pos").cast("int"), "contributor_id", "name", "n_papers")
    )


def revision_lag(submissions: DataFrame, history: DataFrame) -> DataFrame:
    """Per work with two or more versions: first submission, latest update and the lag in days."""
    joined = history.join(submissions.select("paper_id", "submission_date", "updated"), "paper_id")
    per_work = joined.where(F.col("n_versions") >= 2).groupBy("work_id").agg(
        F.first("n_versions").alias("n_versions"),
        F.min("submission_date").alias("first_submitted"),
        F.max(F.when(F.col("is_latest"), F.struct(F.col("updated").alias("u"))))["u"].alias(
            "latest_updated"
        ),
    )
    lag = (F.unix_micros("latest_updated") - F.unix_micros("first_submitted")) / F.lit(86_400e6)
    return per_work.select(
        "work_id", "n_versions", "first_submitted", "latest_updated", lag.cast("double").alias("lag_days")
    )


def monthly_new_works(submissions: DataFrame) -> DataFrame:
    """(month, new_works, versions, revised) by UTC month of submission."""
    dated = submissions.where(F.col("submission_date").isNotNull()).select(
        work_id(F.col("paper_id")).alias("work_id"),
        utc_month(F.col("submission_date")).alias("month"),
        "submission_date",
        "version",
    )
    monthly = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("version") > 1).alias("revised"),
    )
    first = dated.groupBy("work_id").agg(utc_month(F.min("submission_date")).alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_works"))
    return monthly.join(new, "month", "left").select(
        "month", F.coalesce("new_works", F.lit(0)).alias("new_works"), "versions", "revised"
    )


def primary_category_share(paper: DataFrame) -> DataFrame:
    """(primary_category, n_papers, share, rank) over papers with a primary category."""
    counts = (
        paper.where(F.col("primary_category").isNotNull())
        .groupBy("primary_category")
        .agg(F.count(F.lit(1)).alias("n_papers"))
    )
    total = counts.select(F.sum("n_papers")).scalar()
    shared = counts.select(
        "primary_category", "n_papers", (F.col("n_papers") / total).cast("double").alias("share")
    )
    return competition_rank_desc(shared, "n_papers").select(
        "primary_category", "n_papers", "share", "rank"
    )


def team_size_distribution(kept: DataFrame) -> DataFrame:
    """(primary_category, n_authors, n_papers)."""
    sized = kept.select(
        "primary_category",
        F.size(F.filter("authors", lambda a: a.isNotNull())).cast("int").alias("n_authors"),
    )
    return sized.groupBy("primary_category", "n_authors").agg(F.count(F.lit(1)).alias("n_papers"))


def distinct_contributors_approx(kept: DataFrame) -> DataFrame:
    """(month, contributors_est): sketched distinct linked contributors per publication month."""
    links = kept.select(
        utc_month(parse_instant(F.col("published"))).alias("month"),
        F.explode(_distinct_author_keys(F.col("authors"))).alias("contributor_id"),
    ).where(F.col("month").isNotNull())
    return links.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contributor_id", HLL_LG_K)).alias("contributors_est")
    )
