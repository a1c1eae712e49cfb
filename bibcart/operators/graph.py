"""The co-author graph: weighted edges, degrees, connected components, hop distances.

Vertices are trimmed non-empty author names; two names share an edge when
they appear on the same publication row. Everything is DataFrame joins and
aggregations; iterative algorithms cut their lineage with ``checkpoint()``
into the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibcart.functions.text import clean_names
from bibcart.session import discard, stored

#: Groups into which names are dealt for counting pairs; every two groups are one task's share.
NAME_GROUPS = 36


def row_names(pubs: DataFrame) -> DataFrame:
    """Distinct trimmed names of each row, sorted: ``names array<string>``."""
    return pubs.select(F.array_sort(F.array_distinct(clean_names("author"))).alias("names"))


def name_group(name: Column | str) -> Column:
    """The group into which a name is dealt."""
    return F.pmod(F.xxhash64(name), F.lit(NAME_GROUPS)).cast("int")


def coauthor_pair_counts(pubs: DataFrame, *by: str) -> DataFrame:
    """Weighted co-author edges: rows shared by each pair, over all rows or for each value of ``by``.

    ``author_a < author_b``. Names are dealt into groups. Each row sends the names of every two groups to the task that counts
    all pairs between these groups, and only there are they paired. So a byline of n names moves at most n names for each
    group, not n * n / 2 pairs.
    """
    grouped = pubs.select(*by, F.array_sort(F.array_distinct(clean_names("author"))).alias("names")).where(F.size("names") >= 2)
    grouped = grouped.withColumn("groups", F.array_sort(F.array_distinct(F.transform("names", name_group))))
    firsts = grouped.select(*by, "names", "groups", F.posexplode("groups").alias("_i", "_low"))
    cells = firsts.select(*by, "names", "_low", F.explode(F.slice("groups", F.col("_i") + 1, F.size("groups"))).alias("_high"))
    sent = (cells.select(*by, "_low", "_high", F.filter("names", lambda x: name_group(x).isin(F.col("_low"), F.col("_high"))).alias("names"))
            .where(F.size("names") >= 2).repartition(NAME_GROUPS * (NAME_GROUPS + 1) // 2, "_low", "_high"))
    pairs = (sent.select(*by, "_low", "_high", "names", F.posexplode("names").alias("_i", "author_a"))
             .select(*by, "_low", "_high", "author_a", F.explode(F.slice("names", F.col("_i") + 2, F.size("names"))).alias("author_b"))
             .where((F.least(name_group("author_a"), name_group("author_b")) == F.col("_low")) & (F.greatest(name_group("author_a"), name_group("author_b")) == F.col("_high"))))
    return (pairs.groupBy("_low", "_high", *by, "author_a", "author_b").agg(F.count(F.lit(1)).alias("n_papers"))
            .select(*by, "author_a", "author_b", "n_papers"))


def most_shared_pair(pubs: DataFrame, first: int = 3) -> list[str]:
    """The two names that share the most rows (ties: smallest pair), or an empty list.

    A pair shares at most as many rows as either name has. So a pair that shares many rows rules out all names with fewer, and
    only pairs of the others are counted. Such a pair is found among the ``first`` most frequent names of each row: a few pairs a row,
    and a close bound however many groups of authors there are that never meet.
    """
    rows = row_names(pubs).where(F.size("names") >= 2).withColumn("row", F.monotonically_increasing_id())
    listed = rows.select("row", F.explode("names").alias("name"))
    totals = stored(listed.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2), "name-totals")
    leading = (listed.join(totals, "name").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("n", "name")), asc=False).alias("names"))
               .select(F.array_sort(F.slice("names.name", 1, first)).alias("names")))
    least = (leading.select("names", F.posexplode("names").alias("place", "a")).select("a", F.explode(F.expr("slice(names, place + 2, size(names))")).alias("b"))
             .groupBy("a", "b").count().agg(F.max("count")).first()[0]) or 1
    able = listed.join(totals.where(F.col("n") >= least), "name", "left_semi") if least > 1 else listed
    pairs = coauthor_pair_counts(able.groupBy("row").agg(F.collect_list("name").alias("author")))
    best = pairs.orderBy(F.desc("n_papers"), "author_a", "author_b").first()
    return [best["author_a"], best["author_b"]] if best else []


def author_coauthor_degrees(pubs: DataFrame) -> DataFrame:
    """Distinct co-authors and rows listing the name, for every name (0 co-authors when alone)."""
    degrees = (coauthor_pair_counts(pubs).select(F.explode(F.array("author_a", "author_b")).alias("author"))
               .groupBy("author").agg(F.count(F.lit(1)).alias("n_coauthors")))
    papers = (row_names(pubs).select(F.explode("names").alias("author"))
              .groupBy("author").agg(F.count(F.lit(1)).alias("n_papers")))
    return (papers.join(degrees, "author", "left")
            .select("author", F.coalesce("n_coauthors", F.lit(0)).cast("bigint").alias("n_coauthors"), "n_papers"))


def _star_edges(pubs: DataFrame) -> DataFrame:
    """Edges linking each row's names to the row's smallest name: same components as
    the full co-author graph, with as many edges as names instead of quadratic."""
    names = row_names(pubs).where(F.size("names") >= 2)
    return (names.select(F.col("names")[0].alias("u"), F.explode(F.slice("names", 2, 1 << 30)).alias("v"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lower = both.where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(least, "u").select(F.col("v").alias("x"), "m").unionByName(
        least.select(F.col("u").alias("x"), "m"))
    return (linked.where(F.col("x") != F.col("m"))
            .select(F.greatest("x", "m").alias("u"), F.least("x", "m").alias("v")).distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list ``u, v`` by alternating large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

    Every round is a few joins and aggregations whose result is written to the shared
    checkpoint folder. When the edge list no longer changes, each edge links a vertex to its
    component's smallest vertex. Returns ``vertex, root`` for every vertex but the roots.
    """
    edges = stored(edges.where(F.col("u") != F.col("v"))
                   .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    size = edges.count()
    while size:
        following = stored(_small_star(_large_star(edges)), "edges")
        previous, size = size, following.count()
        settled = size == previous and following.exceptAll(edges).isEmpty()
        edges = following
        if settled:
            break
    return edges.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("root"))


def coauthor_components(pubs: DataFrame) -> DataFrame:
    """Connected components of the co-author graph: author, component (its smallest name), component_size."""
    vertices = row_names(pubs).select(F.explode("names").alias("author")).distinct()
    labelled = (vertices.join(component_roots(_star_edges(pubs)).withColumnRenamed("vertex", "author"), "author", "left")
                .select("author", F.coalesce("root", "author").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("author", "component", "component_size")


def coauthor_hop_distance(pubs: DataFrame, source: str) -> DataFrame:
    """Breadth-first search over shared rows from ``source`` (exact name): author, hops.

    Each step goes from the newly reached names to the rows that list them and on to the
    names on those rows, so no co-author pairs are built. It ends when a step reaches nobody.
    """
    listed = stored(row_names(pubs).withColumn("row", F.monotonically_increasing_id())
                    .select("row", F.explode("names").alias("author")), "listed")
    frontier = (listed.where(F.col("author") == source.strip()).select("author").distinct()
                .withColumn("hops", F.lit(0)))
    reached = frontier = stored(frontier, "reached")
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        rows = frontier.join(listed, "author").select("row").distinct()
        frontier = stored(rows.join(listed, "row").select("author").distinct()
                          .join(reached, "author", "left_anti").withColumn("hops", F.lit(hop)), "reached")
        reached = reached.unionByName(frontier)
    return reached


def author_centrality(pubs: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """Standing of every author in the co-author network: author, score; the scores sum to 1.

    A score is passed on to co-authors in proportion to shared rows, and a share of 1 - ``damping`` of all scores, like the scores of
    names without co-authors, goes to everybody alike. The iteration ends when a bound on the relative error of every
    score falls below ``tolerance``. What one more step would change is at most a multiple of the names' weights W, which a step
    leaves as they are; so all later steps together change at most damping / (1 - damping) times that. A name receives from each of its
    rows the sum of the row's shares less its own, so a step handles as many values as there are names on rows, not pairs of them.
    """
    listed = row_names(pubs).withColumn("row", F.monotonically_increasing_id())
    listed = stored(listed.select("row", F.explode("names").alias("author"), (F.size("names") - 1).alias("others")), "network-names")
    names = listed.groupBy("author").agg(F.sum("others").cast("double").alias("weight"))
    linked_rows = listed.where(F.col("others") > 0).select("row", "author")
    n, linked, total = names.agg(F.count(F.lit(1)), F.count_if(F.col("weight") > 0), F.sum("weight")).first()
    if not n:
        return names.select("author", F.lit(0.0).alias("score"))
    least = (1 - damping) / (n - damping * (n - linked))  # the score of a name without co-authors
    scores = stored(names.where(F.col("weight") > 0).withColumn("score", F.col("weight") * F.lit((1 - (n - linked) * least) / (total or 1))), "network-scores")
    error = 1.0 if linked else 0.0
    while error > tolerance:
        shares = linked_rows.join(scores.select("author", (F.col("score") / F.col("weight")).alias("share")), "author")
        sums = shares.groupBy("row").agg(F.sum("share").alias("all"))
        received = (shares.join(sums, "row").groupBy("author").agg(F.sum(F.col("all") - F.col("share")).alias("received")))
        following = stored(scores.join(received, "author").select(
            "author", "weight", (F.lit(least) + F.lit(damping) * F.col("received")).alias("score"), F.col("score").alias("before")), "network-scores")
        change, lightest = following.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("weight")), F.max(F.col("weight") / F.col("score"))).first()
        error = damping / (1 - damping) * change * lightest
        discard(scores)
        scores = following.drop("before")
    return (names.join(scores.select("author", "score"), "author", "left")
            .select("author", F.coalesce("score", F.lit(least)).alias("score")))
