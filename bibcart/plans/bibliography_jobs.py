"""Bibliography jobs over a folder of tables (``publications``, ``stop_words``).

Each job is ``job(spark, root, ...) -> DataFrame``; ``root`` is the folder that
holds the tables. Parameters default to the database-venue settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibcart.functions.text import clean_names
from bibcart.operators import bibliography as bib
from bibcart.operators import graph
from bibcart.operators.closed_sets import closed_itemsets
from bibcart.session import work_path
from bibcart.sources.sinks import write_new_parquet, write_ranking_lines
from bibcart.sources.tables import read_publications, read_stop_word_table


def venue_year_publications(spark: SparkSession, root: str, venues=bib.DEFAULT_VENUES,
                            min_year: int = bib.DEFAULT_MIN_YEAR) -> DataFrame:
    pubs = read_publications(spark, root, ["pub_id", "author", "title", "year", "url"])
    return bib.filter_venue_year(pubs, venues, min_year)


def authorships(spark: SparkSession, root: str) -> DataFrame:
    return bib.authorships(read_publications(spark, root, ["pub_id", "author"]))


def author_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    return bib.author_paper_counts(read_publications(spark, root, ["author"]))


def author_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return bib.author_activity_span(read_publications(spark, root, ["author", "year"]))


def title_tokens(spark: SparkSession, root: str) -> DataFrame:
    return bib.title_tokens(read_publications(spark, root, ["pub_id", "title"]))


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return bib.read_stop_words(read_stop_word_table(spark, root))


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    return bib.keyword_counts(read_publications(spark, root, ["title"]), read_stop_word_table(spark, root))


def keyword_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return bib.keyword_counts_by_year(read_publications(spark, root, ["title", "year"]),
                                      read_stop_word_table(spark, root))


def top_authors_per_venue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return bib.top_authors_per_venue(read_publications(spark, root, ["author", "year", "url"]), k=k)


def venue_year_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    return bib.venue_year_paper_counts(read_publications(spark, root, ["pub_id", "year", "url"]))


def latest_publication_versions(spark: SparkSession, root: str) -> DataFrame:
    return bib.latest_versions(read_publications(spark, root))


def decode_title_entities(spark: SparkSession, root: str) -> DataFrame:
    return bib.decode_titles(read_publications(spark, root, ["pub_id", "title"]))


def _saved(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Materialise a small result as Parquet in the shared work folder and read it back."""
    path = work_path(spark, name)
    write_new_parquet(df, path)
    return spark.read.parquet(path), path


def top100_authors_report(spark: SparkSession, root: str, output: str | None = None,
                          venues=bib.DEFAULT_VENUES, min_year: int = bib.DEFAULT_MIN_YEAR,
                          k: int = 100, mode: str = "errorifexists") -> DataFrame:
    """Rank the most prolific authors of the venues and write ``author : n_papers`` lines.

    Reads only ``author``, ``year`` and ``url``. The ranking is computed once,
    saved, and both the text file and the returned frame come from the save.
    """
    pubs = read_publications(spark, root, ["author", "year", "url"])
    ranking, _ = _saved(spark, bib.top_authors(pubs, venues, min_year, k), "top-authors")
    write_ranking_lines(ranking, output or work_path(spark, "top-authors-lines"), "author", "n_papers", mode)
    return ranking.orderBy("rank")


def top100_keywords_report(spark: SparkSession, root: str, output: str | None = None,
                           venues=bib.DEFAULT_VENUES, min_year: int = bib.DEFAULT_MIN_YEAR,
                           k: int = 100, mode: str = "errorifexists") -> DataFrame:
    """Rank the most frequent title words of the venues (stop words removed); write ``word : n`` lines."""
    pubs = read_publications(spark, root, ["title", "year", "url"])
    ranking, _ = _saved(spark, bib.top_keywords(pubs, read_stop_word_table(spark, root), venues, min_year, k),
                        "top-keywords")
    write_ranking_lines(ranking, output or work_path(spark, "top-keywords-lines"), "word", "n", mode)
    return ranking.orderBy("rank")


# ------------------------------------------------------------ lookups of one name

def most_prolific_author(spark: SparkSession, root: str) -> str:
    """The trimmed name with the most authorships (ties: smallest name); a default lookup subject."""
    counts = bib.author_paper_counts(read_publications(spark, root, ["author"]))
    row = counts.orderBy(F.desc("n_papers"), F.asc("author")).first()
    return row["author"] if row else ""


def most_shared_pair(spark: SparkSession, root: str) -> list[str]:
    """The two names sharing the most rows (ties: smallest pair); a default group subject."""
    return graph.most_shared_pair(read_publications(spark, root, ["author"]))


def papers_by_author(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    name = name if name is not None else most_prolific_author(spark, root)
    return bib.papers_by_author(read_publications(spark, root, ["pub_id", "title", "year", "author"]), name)


def coauthor_counts(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    name = name if name is not None else most_prolific_author(spark, root)
    return bib.coauthor_counts(read_publications(spark, root, ["author"]), name)


def distinct_coauthor_count(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    name = name if name is not None else most_prolific_author(spark, root)
    return bib.distinct_coauthor_count(read_publications(spark, root, ["author"]), name)


def joint_papers(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    names = names if names is not None else most_shared_pair(spark, root)
    return bib.joint_papers(read_publications(spark, root, ["pub_id", "title", "year", "author"]), names)


def clique_verdict(spark: SparkSession, root: str, names: list[str] | None = None,
                   min_papers: int = 2) -> DataFrame:
    names = names if names is not None else most_shared_pair(spark, root)
    return bib.clique_verdict(read_publications(spark, root, ["author"]), names, min_papers)


# ------------------------------------------------------------ co-author graph

def coauthor_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return graph.coauthor_pair_counts(read_publications(spark, root, ["author"]))


def coauthor_pair_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The co-author graph's weighted edges for each publication year."""
    return graph.coauthor_pair_counts(read_publications(spark, root, ["year", "author"]).where("year is not null"), "year")


def author_coauthor_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.author_coauthor_degrees(read_publications(spark, root, ["author"]))


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.coauthor_components(read_publications(spark, root, ["author"]))


def coauthor_hop_distance(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    source = source if source is not None else most_prolific_author(spark, root)
    return graph.coauthor_hop_distance(read_publications(spark, root, ["author"]), source)


def author_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Every author's standing in the co-author network."""
    return graph.author_centrality(read_publications(spark, root, ["author"]))


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every author for offline lookup."""
    pubs = read_publications(spark, root, ["author", "record_type", "title", "venue", "year"])
    return bib.author_profiles(pubs, read_stop_word_table(spark, root))


def author_teams(spark: SparkSession, root: str, least_papers: int = 3) -> DataFrame:
    """Every team of authors with at least ``least_papers`` papers all together that no one could join without losing a paper.

    Any group of authors shares as many papers as the team with the most papers among those that contain it.
    """
    bylines = read_publications(spark, root, ["author", "year"]).select(clean_names("author").alias("items"), "year")
    return (closed_itemsets(bylines, least_papers, "year").where(F.size("items") >= 2)
            .select(F.col("items").alias("authors"), F.col("freq").alias("n_papers"),
                    F.col("low").cast("int").alias("first_year"), F.col("high").cast("int").alias("last_year")))
