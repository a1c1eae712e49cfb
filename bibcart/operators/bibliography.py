"""Bibliography operators: authorships, rankings, title words and name lookups.

``pubs`` is any DataFrame with the publication columns a function names
(``pub_id``, ``author`` array<string>, ``title``, ``year``, ``url`` ...).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.functions.entities import decode_html_entities
from bibcart.functions.text import (any_entry_matches, clean_names, name_matches, strip_blanks,
                                    title_words, url_venue)
from bibcart.operators.common import (bounded_broadcast, join_single_row, one_row_when_empty, top_k,
                                     top_k_per_group)
from bibcart.operators.graph import coauthor_pair_counts

# Default venue folders of the database rankings, matched as substrings of the url.
DEFAULT_VENUES = ("db/journals/pvldb", "db/conf/sigmod", "db/conf/icde")
DEFAULT_MIN_YEAR = 2000


# ---------------------------------------------------------------- filters

def filter_venue_year(pubs: DataFrame, venues=DEFAULT_VENUES, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Rows from ``min_year`` on whose url contains one of ``venues`` (case-sensitive).

    Null year or url never qualifies. The year bound reaches the Parquet scan
    as a pushed filter; the substring test runs right after it.
    """
    venue_hit = reduce(or_, [F.col("url").contains(v) for v in venues])
    return pubs.where((F.col("year") >= min_year) & F.col("url").isNotNull() & venue_hit)


# ------------------------------------------------------------ authorships

def authorships(pubs: DataFrame) -> DataFrame:
    """One row per author entry: ``(pub_id, position, author)``.

    ``position`` is the entry's 1-based place in the list; the name is trimmed
    and otherwise unchanged. Null lists, null entries and entries empty after
    trimming give no row.
    """
    exploded = pubs.select("pub_id", F.posexplode("author").alias("pos", "raw"))
    return (exploded.select("pub_id", (F.col("pos") + 1).cast("int").alias("position"),
                            strip_blanks("raw").alias("author"))
            .where(F.col("author").isNotNull() & (F.col("author") != "")))


def author_names(pubs: DataFrame, *carry: str) -> DataFrame:
    """One row per authorship with only the trimmed name (and ``carry`` columns)."""
    return pubs.select(*carry, F.explode(clean_names("author")).alias("author"))


def author_paper_counts(pubs: DataFrame) -> DataFrame:
    """Authorships per trimmed name; repeated rows and repeated names count again."""
    return author_names(pubs).groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"))


def top_authors(pubs: DataFrame, venues=DEFAULT_VENUES, min_year: int = DEFAULT_MIN_YEAR, k: int = 100) -> DataFrame:
    """The ``k`` names with most authorships at the venues since ``min_year``.

    Ties are broken by name (code-point order). Columns: rank, author, n_papers.
    """
    counts = author_paper_counts(filter_venue_year(pubs.select("author", "year", "url"), venues, min_year))
    ranked = top_k(counts, k, [F.desc("n_papers"), F.asc("author")])
    return ranked.select("rank", "author", "n_papers")


def top_authors_per_venue(pubs: DataFrame, min_year: int = DEFAULT_MIN_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` most prolific names of every venue folder since ``min_year``."""
    rows = (pubs.select("author", "year", "url")
            .where((F.col("year") >= min_year) & F.col("url").startswith("db/"))
            .select(url_venue("url").alias("venue"), "author"))
    counts = author_names(rows, "venue").groupBy("venue", "author").agg(F.count(F.lit(1)).alias("n_papers"))
    ranked = top_k_per_group(counts, ["venue"], k, [F.desc("n_papers"), F.asc("author")])
    return ranked.select("venue", "rank", "author", "n_papers")


def author_activity_span(pubs: DataFrame) -> DataFrame:
    """First and last year, distinct years and authorships of every name."""
    names = author_names(pubs, "year")
    return names.groupBy("author").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"), F.count(F.lit(1)).alias("n_papers"))


def venue_year_paper_counts(pubs: DataFrame) -> DataFrame:
    """Rows and distinct keys per (venue folder, year); a null year is its own group."""
    rows = pubs.select("pub_id", "year", "url").where(F.col("url").startswith("db/"))
    return (rows.groupBy(url_venue("url").alias("venue"), "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pub_id").alias("n_keys")))


# ------------------------------------------------------------ title words

def title_tokens(pubs: DataFrame) -> DataFrame:
    """One row per title word: ``(pub_id, position, word)``; null titles give none."""
    return pubs.select("pub_id", F.posexplode(title_words("title")).alias("pos", "word")).select(
        "pub_id", (F.col("pos") + 1).cast("int").alias("position"), "word")


def read_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words; not trimmed, so ``' and'`` stays apart from ``'and'``."""
    return stop_words.select(F.lower("word").alias("word")).where(F.col("word").isNotNull()).distinct()


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop every occurrence of a stop word and keep repeats of the other words.

    The stop list is a small fixed list: it is broadcast after a size check,
    so the word stream is never shuffled for this step.
    """
    stop = bounded_broadcast(read_stop_words(stop_words))
    return words.join(stop, "word", "left_anti")


def keyword_counts(pubs: DataFrame, stop_words: DataFrame, *group: str) -> DataFrame:
    """Occurrences of every title word outside the stop list (per ``group`` columns)."""
    words = pubs.select(*group, F.explode(title_words("title")).alias("word"))
    kept = remove_stop_words(words, stop_words)
    return kept.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))


def top_keywords(pubs: DataFrame, stop_words: DataFrame, venues=DEFAULT_VENUES,
                 min_year: int = DEFAULT_MIN_YEAR, k: int = 100) -> DataFrame:
    """The ``k`` most frequent title words at the venues since ``min_year``."""
    rows = filter_venue_year(pubs.select("title", "year", "url"), venues, min_year)
    counts = keyword_counts(rows, stop_words)
    return top_k(counts, k, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def keyword_counts_by_year(pubs: DataFrame, stop_words: DataFrame) -> DataFrame:
    rows = pubs.select("title", "year").where(F.col("year").isNotNull() & F.col("title").isNotNull())
    return keyword_counts(rows, stop_words, "year").select("year", "word", "n")


# ------------------------------------------------------------ versions

def latest_versions(pubs: DataFrame) -> DataFrame:
    """One row per ``pub_id``: a row with the greatest ``mdate``.

    ``max_by`` over a struct of all columns is a hash aggregate with a
    map-side partial step, so a key repeated many times is reduced before the
    shuffle.
    """
    cols = pubs.columns
    others = [c for c in cols if c != "pub_id"]
    best = pubs.groupBy("pub_id").agg(F.max_by(F.struct(*others), F.col("mdate")).alias("_best"))
    return best.select("pub_id", *[F.col("_best")[c].alias(c) for c in others]).select(*cols)


def decode_titles(pubs: DataFrame) -> DataFrame:
    """Titles with HTML entities decoded once; every row kept."""
    return pubs.select("pub_id", decode_html_entities("title").alias("title"))


# ------------------------------------------------------------ one-name lookups

def _name_lc(name: str):
    return F.lit(name.strip(" \t").lower())


def papers_by_author(pubs: DataFrame, name: str) -> DataFrame:
    """Rows with an author entry containing ``name`` (case-insensitive), with their total.

    With no match: one row with ``n_papers`` 0 and null paper columns.
    """
    rows = pubs.select("pub_id", "title", "year", "author").where(any_entry_matches("author", _name_lc(name)))
    return one_row_when_empty(rows.drop("author"), "n_papers", ["pub_id", "title", "year", "n_papers"])


def coauthor_counts(pubs: DataFrame, name: str) -> DataFrame:
    """Co-authors of the matching rows with their number of shared rows."""
    lc = _name_lc(name)
    rows = pubs.select("author").where(any_entry_matches("author", lc))
    names = rows.select(F.explode(clean_names("author")).alias("coauthor"))
    return (names.where(~name_matches(F.col("coauthor"), lc))
            .groupBy("coauthor").agg(F.count(F.lit(1)).alias("n_papers")))


def distinct_coauthor_count(pubs: DataFrame, name: str) -> DataFrame:
    """One row: distinct co-authors and matching rows of ``name``."""
    lc = _name_lc(name)
    rows = pubs.select("author").where(any_entry_matches("author", lc))
    n_papers = rows.agg(F.count(F.lit(1)).alias("n_papers"))
    co = (rows.select(F.explode(clean_names("author")).alias("coauthor"))
          .where(~name_matches(F.col("coauthor"), lc))
          .agg(F.count_distinct("coauthor").alias("n_coauthors")))
    return join_single_row(co, n_papers).select("n_coauthors", "n_papers")


def _all_names_match(names: list[str]):
    return reduce(lambda a, b: a & b, [any_entry_matches("author", _name_lc(n)) for n in names])


def joint_papers(pubs: DataFrame, names: list[str]) -> DataFrame:
    """Rows on which every name matches some author entry (one entry may match several)."""
    rows = pubs.select("pub_id", "title", "year", "author").where(_all_names_match(names))
    return rows.select("pub_id", "title", F.array_join(F.transform("author", strip_blanks), ", ").alias("authors"),
                       "year")


def clique_verdict(pubs: DataFrame, names: list[str], min_papers: int) -> DataFrame:
    """One row: the number of joint rows and ``YES`` when it reaches ``min_papers``."""
    n = pubs.select("author").where(_all_names_match(names)).agg(F.count(F.lit(1)).alias("n_papers"))
    return n.select("n_papers", F.when(F.col("n_papers") >= min_papers, "YES").otherwise("NO").alias("verdict"))


# ---------------------------------------------------------------- profiles

def _favourites(counts: DataFrame, value: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent values of each author as a list, cut before it is gathered."""
    best = top_k_per_group(counts, ["author"], k, [F.desc("n"), F.asc(value)])
    listed = F.array_sort(F.collect_list(F.struct("rank", value)))
    return best.groupBy("author").agg(F.transform(listed, lambda x: x[value]).alias(name))


def author_profiles(pubs: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """Papers, active years, main venue, closest co-authors and favourite title words of every author.

    Home pages are no papers. A row that repeats a name counts once for it. Ties go to the smaller text. Every count
    is a row of its own until only ``k`` are left for each author, so long careers never meet in one row.
    """
    pubs = pubs.where(F.coalesce(F.col("record_type") != "www", F.lit(True)))
    papers = pubs.select(
        F.array_distinct(clean_names("author")).alias("names"), "year", "venue", "title")
    rows = papers.select(F.explode("names").alias("author"), "year", "venue", "title")
    count = F.count(F.lit(1)).alias("n")
    span = rows.groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    venues = (rows.where(F.col("venue").isNotNull()).groupBy("author", "venue").agg(count)
              .groupBy("author").agg(F.min(F.struct(-F.col("n"), F.col("venue"))).alias("v")).select("author", F.col("v.venue").alias("main_venue")))
    coauthors = coauthor_pair_counts(pubs).select(F.col("n_papers").alias("n"), F.explode(F.array(
        F.struct(F.col("author_a").alias("author"), F.col("author_b").alias("coauthor")),
        F.struct(F.col("author_b").alias("author"), F.col("author_a").alias("coauthor")))).alias("pair")).select("pair.*", "n")
    words = remove_stop_words(rows.select("author", F.explode(title_words("title")).alias("word")), stop_words).groupBy("author", "word").agg(count)
    none = F.array().cast("array<string>")
    return (span.join(venues, "author", "left").join(_favourites(coauthors, "coauthor", k, "coauthors"), "author", "left")
            .join(_favourites(words, "word", k, "keywords"), "author", "left")
            .select("author", "n_papers", "first_year", "last_year", "main_venue",
                    F.coalesce("coauthors", none).alias("coauthors"), F.coalesce("keywords", none).alias("keywords")))
