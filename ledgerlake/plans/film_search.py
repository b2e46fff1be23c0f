"""A stored full-text index over film titles and plots, and searching it.

The index holds one row per term and film.  It is written in order of terms, so
each file covers a range of them and a search reads only the files whose
range holds its word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import join_counted
from ledgerlake.session import scratch_dir, work_root
from ledgerlake.sources import read_current, read_table, write_version

#: A term is a longest run of letters, combining marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def terms(text: Column | str) -> Column:
    """All terms of a text in lower case, in order; none for NULL."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def build_film_index(films: DataFrame) -> DataFrame:
    """(term, film_id, occurrences, weight) for each term of each film's title and plot.

    A weight is occurrences x ln(films / films with the term): 0 for a term
    that every film has.  No term is left out.
    """
    work_root(films.sparkSession)
    found = films.select(F.col("_id").alias("film_id"), F.explode(F.concat(terms("title"), terms("plot"))).alias("term"))
    # counted again by term: computed once
    postings = found.groupBy("term", "film_id").agg(F.count(F.lit(1)).alias("occurrences")).checkpoint()
    spread = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_films"))
    everything = films.agg(F.count(F.lit(1)).cast("double")).scalar()
    weight = F.col("occurrences") * F.log(everything / F.col("_films"))
    return join_counted(postings, spread, "term", "_films").select("term", "film_id", "occurrences", weight.alias("weight"))


def write_film_index(films: DataFrame, path: str) -> DataFrame:
    """Store the index of ``films`` as the new version of the table at ``path`` and return it as stored."""
    index = build_film_index(films)
    ordered = index.repartitionByRange("term", "film_id").sortWithinPartitions("term", "film_id")
    return films.sparkSession.read.parquet(write_version(ordered, path))


def search_films(spark: SparkSession, path: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` films that match any term of ``text`` best: (film_id, score), from the index stored at ``path``.

    A film's score is the sum of the weights of the terms it has; ties go to
    the smaller film_id.
    """
    asked = spark.range(1).select(terms(F.lit(text)).alias("t")).first().t
    hits = read_current(spark, path).where(F.col("term").isin(sorted(set(asked))))
    return hits.groupBy("film_id").agg(F.sum("weight").alias("score")).orderBy(F.col("score").desc(), "film_id").limit(k)


def film_search_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the index over all films; returns it as stored."""
    return write_film_index(read_table(spark, base, "films"), scratch_dir(spark, "film-index"))
