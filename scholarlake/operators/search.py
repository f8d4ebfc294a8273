"""Inverted index of paper titles and abstracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.unicode import lowered_text
from scholarlake.sources.tables import store

# Letters, marks and numbers form terms; everything else separates them.
SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def terms(text: Column) -> Column:
    """The terms of a text in order, repeats kept."""
    return F.filter(F.split(lowered_text(text), SEPARATOR), lambda t: t != "")


def postings(papers: DataFrame) -> DataFrame:
    """(term, paper_id, title_count, abstract_count) of a paper table."""
    words = [
        papers.select(
            "paper_id", F.explode(terms(F.col(field))).alias("term"), F.lit(field == "title").alias("in_title")
        )
        for field in ("title", "abstract")
    ]
    return words[0].unionByName(words[1]).groupBy("term", "paper_id").agg(
        F.count_if("in_title").alias("title_count"), F.count_if(~F.col("in_title")).alias("abstract_count")
    )


def write_search_index(papers: DataFrame, root: str) -> DataFrame:
    """Write the index to ``root/index`` and read it back, with ``n_papers`` per term.

    Files hold ranges of (term, paper_id) in order, so a lookup of one term reads only the
    files and row groups whose bounds include it, and a term that most papers hold is
    spread over several files. The postings are stored once in ``root/postings``, as both
    the counts per term and the index read them.
    """
    found = store(postings(papers), f"{root}/postings")
    per_term = found.groupBy("term").agg(F.count(F.lit(1)).alias("n_papers"))
    ordered = found.join(per_term, "term").repartitionByRange("term", "paper_id")
    return store(ordered.sortWithinPartitions("term", "paper_id"), f"{root}/index")
