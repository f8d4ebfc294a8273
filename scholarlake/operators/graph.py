"""Connected components over papers and their authors, and author disambiguation.

The co-authorship graph is never expanded into author pairs: a paper is a hyperedge over
its authors, and joins each of them to the smallest. The links are as many as the
authorships, whatever the size of a collaboration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.text import fold_name
from scholarlake.operators.components import connected_components
from scholarlake.session import checkpoint_root, new_work_dir
from scholarlake.sources.tables import store

SMALL_TEAM = 20  # authors of a paper whose co-authors are looked at first


def hyperedge_components(members: DataFrame, node: str = "node", edge: str = "edge") -> DataFrame:
    """(node, component_id, component_size) of the graph whose hyperedges join their members.

    ``members`` holds one row per (node, edge) membership; nodes are longs.
    component_id is the smallest node of the component. A node that shares no hyperedge
    with another is a component of one.
    """
    checkpoint_root(members.sparkSession)
    links = members.select(F.col(node).alias("node"), F.col(edge).alias("edge")).distinct().checkpoint()
    least = links.groupBy("edge").agg(F.min("node").alias("b"))
    joined = connected_components(links.join(least, "edge").select(F.col("node").alias("a"), "b"))
    alone = links.select("node").distinct().join(joined, "node", "left_anti")
    labels = joined.unionByName(alone.withColumn("component", F.col("node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        "node", F.col("component").alias("component_id"), "component_size"
    )


def coauthor_components(kept: DataFrame) -> DataFrame:
    """(contributor_id, component_id, component_size) of the co-authorship graph.

    Nodes are the contributor keys linked to kept papers; each paper joins its
    authors. A contributor who only ever writes alone is a component of one.
    """
    from scholarlake.functions.keys import surrogate_key

    members = kept.select(
        F.col("id").alias("edge"),
        F.explode(F.filter("authors", lambda a: a.isNotNull())).alias("name"),
    ).select("edge", surrogate_key(F.col("name")).alias("node"))
    return hyperedge_components(members).select(
        F.col("node").alias("contributor_id"), "component_id", "component_size"
    )


def _apart(open_names: DataFrame, persons: DataFrame) -> DataFrame:
    """(node, block, person): names of the blocks that still hold more than one person."""
    known = open_names.join(persons.select("node", F.col("component_id").alias("person")), "node")
    several = known.groupBy("block").agg(F.min("person").alias("a"), F.max("person").alias("b"))
    return known.join(several.where("a < b").select("block"), "block", "left_semi").select("node", "block", "person")


def _shared_coauthors(teams: DataFrame, apart: DataFrame) -> DataFrame:
    """(node, edge): persons of one block that have a co-author in common, an edge for each."""
    together = (
        teams.join(apart, "node")
        .select("paper", "person", "block", "own")
        .join(teams.select("paper", F.col("own").alias("other")), "paper")
        .where("own != other")
        .select("person", F.xxhash64("block").alias("block"), "other")
        .distinct()
    )
    together = store(together, new_work_dir(teams.sparkSession, "shared_coauthors"))
    joining = together.groupBy("block", "other").agg(F.min("person").alias("a"), F.max("person").alias("b"))
    return together.join(joining.where("a < b"), ["block", "other"]).select(
        F.col("person").alias("node"), F.concat_ws("|", F.lit("c"), "block", "other").alias("edge")
    )


def _listed_together(teams: DataFrame, names: DataFrame) -> DataFrame:
    """Folded names that stand on a paper beside a different one of their block."""
    listed = teams.join(names.select("node", "folded", "block"), "node")
    shared = listed.groupBy("paper", "block").agg(F.min("folded").alias("a"), F.max("folded").alias("b"))
    return (
        listed.join(shared.where("a < b").select("paper", "block"), ["paper", "block"], "left_semi")
        .select("folded")
        .distinct()
    )


def author_disambiguation(valid: DataFrame, kept: DataFrame, small_team: int = SMALL_TEAM) -> DataFrame:
    """(contributor_id, name, person_id, n_names): names grouped into persons.

    Evidence, all within one block (folded last name plus first initial):
    equal folded names (case, white space and Unicode form differ); a shared
    affiliation; a shared co-author. Every piece of evidence is a hyperedge, and persons are the
    connected components over names, so no pairs of names are ever listed.
    Two different names on one paper are two people. Names of one block that a paper lists
    together are therefore joined by their folded form alone, so no chain of evidence
    can merge them. person_id is the smallest contributor_id of the person.

    Co-authors are the costliest evidence, as a team has the square of its size of them. They
    are looked at last, first in teams of up to `small_team` and then in all, and only for
    blocks that hold more than one person by then; in others they could join nobody.
    """
    from scholarlake.functions.keys import surrogate_key
    from scholarlake.functions.unicode import folded_name

    spark = valid.sparkSession
    every = (
        valid.select(F.explode("authors").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
        .select(
            "name",
            folded_name(F.col("name")).alias("folded"),
            surrogate_key(F.col("name")).alias("node"),
            F.xxhash64(fold_name(F.col("name"))).alias("own"),
        )
    )
    tokens = F.split(F.col("folded"), " ")
    block = F.concat(F.element_at(tokens, -1), F.lit(" "), F.substring("folded", 1, 1))
    every = store(every.withColumn("block", block), new_work_dir(spark, "names"))
    names = every.where("folded != ''")

    papers = kept.select(F.monotonically_increasing_id().alias("paper"), F.array_distinct("authors").alias("authors"))
    listed = papers.select("paper", F.size("authors").alias("size"), F.explode("authors").alias("name"))
    teams = store(
        listed.join(every.select("name", "node", "own"), "name").select("paper", "size", "node", "own"),
        new_work_dir(spark, "teams"),
    )

    same_form = names.select("node", F.concat(F.lit("f|"), F.col("folded")).alias("edge"))

    open_names = names.join(_listed_together(teams, names), "folded", "left_anti").checkpoint()
    affiliations = (
        valid.select(F.explode("authorships").alias("a"))
        .where(F.col("a.name").isNotNull() & (F.coalesce(F.col("a.affiliation"), F.lit("")) != ""))
        .select("a.name", "a.affiliation")
        .distinct()
    )
    same_affiliation = affiliations.join(open_names, "name").select(
        "node", F.concat(F.lit("a|"), F.col("block"), F.lit("|"), fold_name(F.col("affiliation"))).alias("edge")
    )

    persons = hyperedge_components(same_form.unionByName(same_affiliation)).checkpoint()
    for some in (teams.where(F.col("size") <= small_team), teams):
        apart = _apart(open_names, persons).checkpoint()
        if apart.isEmpty():
            break
        so_far = persons.select("node", F.concat(F.lit("p|"), F.col("component_id").cast("string")).alias("edge"))
        persons = hyperedge_components(so_far.unionByName(_shared_coauthors(some, apart))).checkpoint()
    return names.join(persons, "node").select(
        F.col("node").alias("contributor_id"),
        "name",
        F.col("component_id").alias("person_id"),
        F.col("component_size").alias("n_names"),
    )
