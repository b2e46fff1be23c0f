"""Links between films and people: what to recommend, and who has worked with whom."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import assign_dense_ids, top_k, top_k_per_group
from ledgerlake.plans.film_tastes import Fame, best_films, strongest_links
from ledgerlake.session import work_root
from ledgerlake.sources import read_table


#: Films of the first part; each further part is twice as wide, as its films have fewer fans.
_PART = 4096


def linked_films(baskets: DataFrame, fame: Fame, neighbours: int = 100, damping: float = 0.2, blocks: int = 24) -> DataFrame:
    """(block, films, others, both): films that the same people commented on, the strongest ``neighbours`` of each.

    A strength is the number of people who know both, divided by the product
    of both films' numbers to the power of ``damping``: 0 favours what everybody
    knows, 0.5 what few know but the same people do.

    ``baskets`` has the sorted film numbers of each person.  Films are dealt to
    ``blocks``, one task each, which gets the lists of all people who know one of
    its films.  So what is sent grows with the comments, though the pairs of
    films grow with their square.  ``both`` is the number of common fans; the
    result has packets of links by the block of the other film.
    """
    dealt = F.array_distinct(F.transform("films", lambda film: F.pmod(film, F.lit(blocks))))
    own = baskets.select("person", "films", F.explode(dealt).alias("block"))
    own = own.select("block", F.lit(-1).alias("part"), "person", F.expr(f"filter(films, film -> pmod(film, {blocks}) = block)").alias("films"))
    starts = [0]
    while starts[-1] < fame.films:
        starts.append(2 * starts[-1] + _PART)
    within = [F.expr(f"filter(films, film -> film >= {low} AND film < {high})") for low, high in pairwise(starts)]
    parts = baskets.select("person", dealt.alias("blocks"), F.posexplode(F.array(*within)).alias("part", "films")).where(F.size("films") > 0)
    rows = own.unionByName(parts.select(F.explode("blocks").alias("block"), "part", "person", "films"))
    rows = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("part").drop("block")
    return rows.mapInArrow(
        lambda batches: strongest_links(batches, fame, neighbours, damping, blocks), "block int, films array<int>, others array<int>, both array<int>"
    )


def film_recommendations(
    films: DataFrame, comments: DataFrame, k: int = 10, neighbours: int = 100, damping: float = 0.2, blocks: int = 24
) -> DataFrame:
    """Up to ``k`` films for each commenter (email), best first: email, rank, film_id, title, score.

    A film scores by its links to the films that the person commented on, which
    are never recommended again.  Films that most people know fill up the list
    of people with few links.  The work is dealt to ``blocks`` tasks by film.
    """
    known = films.select(F.col("_id").alias("film"), "title")
    work_root(comments.sparkSession)
    seen = comments.select("email", F.col("movie_id").alias("film")).distinct()
    fans = seen.join(known.select("film"), "film", "left_semi").groupBy("film").agg(F.count(F.lit(1)).alias("fans"))
    numbered = assign_dense_ids(fans, [F.col("fans").desc(), F.col("film")], "number")
    numbered = numbered.select("film", "fans", (F.col("number") - 1).cast("int").alias("number")).checkpoint()
    levels = numbered.groupBy("fans").count().orderBy(F.col("fans").desc()).collect()
    fame = Fame(np.array([r["fans"] for r in levels], np.int64), np.cumsum([r["count"] for r in levels], dtype=np.int64))

    # people who only know other films have an empty list
    baskets = seen.join(numbered, "film", "left").groupBy("email").agg(F.sort_array(F.collect_list("number")).alias("films"))
    baskets = baskets.withColumn("person", F.monotonically_increasing_id()).checkpoint()
    if not fame.films:
        return baskets.where("false").join(known).select("email", F.lit(0).alias("rank"), F.col("film").alias("film_id"), "title", F.lit(0.0).alias("score"))
    people = baskets.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "person", F.col("email").isNotNull().alias("named"), "films"
    )
    rows = linked_films(baskets, fame, neighbours, damping, blocks).unionByName(people, allowMissingColumns=True)
    rows = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions(F.col("person").asc_nulls_first())
    scored = rows.mapInArrow(lambda batches: best_films(batches, fame, neighbours, damping, blocks, k), "person long, film long, score double")
    named = scored.withColumnRenamed("film", "number").join(numbered.select("number", "film"), "number")
    best = top_k_per_group(named, ["person"], [F.col("score").desc(), F.col("film")], k, rn_col="rank")
    return best.join(baskets.select("person", "email"), "person").join(known, "film").select(
        "email", "rank", F.col("film").alias("film_id"), "title", "score"
    )


def costar_links(films: DataFrame, actor: str | None = None) -> DataFrame:
    """Through how few shared films every actor is linked to ``actor``: actor, links, film_id.

    ``actor`` is the name in most casts unless given, ties going to the smallest.
    ``film_id`` is the smallest film shared with someone one link nearer.  Actors
    without a chain have NULL in both.  The search goes out one link at a time,
    each film and each actor once, until nobody new is found.
    """
    work_root(films.sparkSession)
    cast = films.select(F.col("_id").alias("film"), F.explode("cast").alias("actor")).where("actor IS NOT NULL").distinct().checkpoint()
    if actor is None:
        busiest = top_k(cast.groupBy("actor").agg(F.count(F.lit(1)).alias("n")), [F.col("n").desc(), F.col("actor")], 1).first()
        actor = busiest.actor if busiest else ""
    everyone = cast.select("actor").distinct()
    newest = everyone.where(F.col("actor") == actor).select("actor", F.lit(0).alias("links"), F.lit(None).cast("string").alias("film_id"))
    reached, left = newest.checkpoint(), cast
    newest = reached
    while not newest.isEmpty():
        shared = left.join(newest, "actor", "left_semi").select("film").distinct()
        links = newest.first().links + 1
        found = left.join(shared, "film", "left_semi").groupBy("actor").agg(F.min("film").alias("film_id"))
        newest = found.join(reached, "actor", "left_anti").select("actor", F.lit(links).alias("links"), "film_id").checkpoint()
        left = left.join(shared, "film", "left_anti").checkpoint()
        reached = reached.unionByName(newest).checkpoint()
    return everyone.join(reached, "actor", "left").select("actor", "links", "film_id")


def film_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    return film_recommendations(read_table(spark, base, "films"), read_table(spark, base, "film_comments"))


def costar_links_job(spark: SparkSession, base: str) -> DataFrame:
    return costar_links(read_table(spark, base, "films"))
