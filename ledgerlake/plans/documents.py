"""Queries over nested movie, comment and theater documents.

Documents are DataFrames of structs and arrays; filters on nested fields and
array slots are Column expressions, so Spark prunes the nested columns it
does not need and pushes what it can into the scan.  Array slots are
zero-based and an empty or NULL array never matches a slot test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import first_element
from ledgerlake.operators import lookup_nested, top_k
from ledgerlake.sources import read_table

DEFAULT_COMMENTER = "Luhel Ripafebra"
DEFAULT_GENRES = ("Drama", "Comedy")
NO_TEXT = "No comments"


def read_films(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "films")


def read_comments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "film_comments")


def read_cinemas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cinemas")


def theaters_in(cinemas: DataFrame, city: str = "Bramport", state: str = "NX") -> DataFrame:
    """Whole theater documents whose address has this city and state (exact text).

    A missing location or address never matches.
    """
    return cinemas.where(
        (F.col("location.address.city") == city) & (F.col("location.address.state") == state)
    )


def one_comment_by(comments: DataFrame, name: str = DEFAULT_COMMENTER) -> DataFrame:
    """The text of the user's comment with the smallest _id; a placeholder when it has none.

    No row when the user has no comments.
    """
    first = top_k(comments.where(F.col("name") == name), [F.col("_id").asc()], 1)
    return first.select(F.coalesce(F.col("text"), F.lit(NO_TEXT)).alias("text"))


def count_by_first_genre(films: DataFrame, genre: str = "Drama") -> DataFrame:
    """One row: the number of films whose first listed genre is ``genre``."""
    return films.agg(F.count_if(first_element("genres") == genre).alias("count"))


def _by_genre_and_years(films: DataFrame, genres: Sequence[str], lo: int, hi: int) -> DataFrame:
    return films.where(
        first_element("genres").isin(list(genres)) & F.col("year").between(lo, hi)
    )


def movies_by_genre_and_years(
    films: DataFrame, genres: Sequence[str] = DEFAULT_GENRES, lo: int = 1940, hi: int = 1949
) -> DataFrame:
    """Whole film documents whose first genre is in ``genres`` and year in [lo, hi]."""
    return _by_genre_and_years(films, genres, lo, hi)


def movie_titles(
    films: DataFrame, genres: Sequence[str] = DEFAULT_GENRES, lo: int = 1940, hi: int = 1949
) -> DataFrame:
    """Title and year of the films :func:`movies_by_genre_and_years` selects."""
    return _by_genre_and_years(films, genres, lo, hi).select("title", "year")


def _comment_counts(films: DataFrame, comments: DataFrame) -> DataFrame:
    """Per film with comments: _id, title, year and count.

    Comments are counted per movie before the join (a hot movie is combined
    on the map side), and the inner join drops comments on unknown movies.
    """
    counts = comments.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    return films.select("_id", "title", "year").join(
        counts, films["_id"] == counts["movie_id"]
    ).drop("movie_id")


def comment_counts(films: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per film with title and year, most commented first."""
    return _comment_counts(films, comments).orderBy(F.col("count").desc(), F.col("_id")).select(
        "count", "title", "year"
    )


def top_commented_movies(films: DataFrame, comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most commented films (ties by _id) with their counts."""
    return top_k(
        _comment_counts(films, comments), [F.col("count").desc(), F.col("_id").asc()], k
    ).select("title", "count")


def films_with_comments(films: DataFrame, comments: DataFrame) -> DataFrame:
    """Each film with the array of its comments (sorted by comment _id), empty when none.

    A film's comments are gathered in one row by design; the gathering is a
    partially combined aggregate, so many small partial lists are merged
    rather than one task reading every comment of a hot movie.
    """
    joined = lookup_nested(
        films.select("_id", "title"),
        comments,
        "_id",
        "movie_id",
        "comments",
        ["_id", "name", "text", "date"],
    )
    return joined.select("_id", "title", "comments")


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def theaters_in_job(spark: SparkSession, base: str) -> DataFrame:
    return theaters_in(read_cinemas(spark, base))


def one_comment_by_job(spark: SparkSession, base: str) -> DataFrame:
    return one_comment_by(read_comments(spark, base))


def count_by_first_genre_job(spark: SparkSession, base: str) -> DataFrame:
    return count_by_first_genre(read_films(spark, base))


def movies_by_genre_and_years_job(spark: SparkSession, base: str) -> DataFrame:
    return movies_by_genre_and_years(read_films(spark, base))


def movie_titles_job(spark: SparkSession, base: str) -> DataFrame:
    return movie_titles(read_films(spark, base))


def comment_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return comment_counts(read_films(spark, base), read_comments(spark, base))


def top_commented_movies_job(spark: SparkSession, base: str) -> DataFrame:
    return top_commented_movies(read_films(spark, base), read_comments(spark, base))


def films_with_comments_job(spark: SparkSession, base: str) -> DataFrame:
    return films_with_comments(read_films(spark, base), read_comments(spark, base))
