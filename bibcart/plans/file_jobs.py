"""Jobs that start from files on disk: XML dump files, a stop-word file, a folder tree of purchase histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibcart.operators import bibliography as bib
from bibcart.plans.dump_jobs import PUBLICATION_COLUMNS, publication_rows
from bibcart.session import work_path
from bibcart.sources import text_lines
from bibcart.sources.sinks import write_new_parquet, write_ranking_lines
from bibcart.sources.text_files import read_numbered_lines


def rankings_from_dump_files(spark: SparkSession, dump_path: str, stop_words_path: str, output: str | None = None) -> DataFrame:
    """Top 100 authors and title words of the database venues, straight from XML dump files and a stop-word file.

    The publications are converted once and stored under ``output``, beside the rankings as text lines ``entry : n``.
    """
    output = output or work_path(spark, "rankings-from-dump")
    records = publication_rows(read_numbered_lines(spark, dump_path, first=1)).select(*PUBLICATION_COLUMNS)
    write_new_parquet(records, f"{output}/publications")
    pubs = spark.read.schema(records.schema).parquet(f"{output}/publications")
    stop_words = spark.read.option("lineSep", "\n").text(stop_words_path).select(F.col("value").alias("word"))
    rankings = {"authors": bib.top_authors(pubs).select("rank", F.col("author").alias("entry"), F.col("n_papers").alias("n")),
                "keywords": bib.top_keywords(pubs, stop_words).select("rank", F.col("word").alias("entry"), "n")}
    for name, ranking in rankings.items():
        write_new_parquet(ranking, f"{output}/{name}")
        rankings[name] = spark.read.schema(ranking.schema).parquet(f"{output}/{name}")
        write_ranking_lines(rankings[name], f"{output}/{name}-lines", "entry", "n")
    return rankings["authors"].withColumn("ranking", F.lit("authors")).unionByName(
        rankings["keywords"].withColumn("ranking", F.lit("keywords"))).select("ranking", "rank", "entry", "n")


def import_purchase_files(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Every line of the purchase files ``<folder>/<kind>_<level>.txt`` below ``path`` as a list of baskets.

    The rows are stored under ``output``. Beside them, ``uneven`` lists training and test files of one folder and level whose
    numbers of lines differ: their lines do not belong to the same customers.
    """
    output = output or work_path(spark, "purchase-files")
    lines = text_lines.with_file_parts(read_numbered_lines(spark, path))
    items = F.when(F.col("kind") == text_lines.SPACE_KIND, text_lines.space_items("line")).otherwise(text_lines.comma_items("line"))
    baskets = F.when(F.col("kind").startswith("sequences"), text_lines.sequence_baskets("line")).otherwise(
        F.filter(F.array(items), lambda basket: F.size(basket) > 0))
    rows = lines.select(F.element_at(F.split("folder", "/"), -1).alias("folder"), "kind", "level", "line_no", baskets.alias("baskets"))
    write_new_parquet(rows, f"{output}/baskets")
    saved = spark.read.schema(rows.schema).parquet(f"{output}/baskets")
    write_new_parquet(uneven_files(saved), f"{output}/uneven")
    return saved


def uneven_files(baskets: DataFrame) -> DataFrame:
    """Folder, level and kind (``baskets`` or ``sequences``) whose training and test files differ in length, with both lengths."""
    parts = F.regexp_extract("kind", "^(.*)_(train|test)$", 1), F.regexp_extract("kind", "^(.*)_(train|test)$", 2)
    return (baskets.select("folder", "level", parts[0].alias("kind"), parts[1].alias("part")).where(F.col("part") != "")
            .groupBy("folder", "level", "kind").agg(F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test"))
            .where(F.col("n_train") != F.col("n_test")))
