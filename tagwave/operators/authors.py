"""What posts tell about their authors: where they post from, who listens to them and whom they belong with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import session
from tagwave.operators.joins import join_hot

DAMPING = 0.85
COMMUNITY_ROUNDS = 10
#: Rounds join by shuffles alone: a broadcast would send each round's scores through the driver again.
SHUFFLED = "merge"


def home_countries(posts: DataFrame) -> DataFrame:
    """``(user_id, home)``: the country most of an author's posts name, ties to the smaller code."""
    votes = posts.where("user_id IS NOT NULL AND country_code IS NOT NULL").groupBy("user_id", "country_code").count()
    best = F.min_by("country_code", F.struct(-F.col("count"), F.col("country_code")))
    return votes.groupBy("user_id").agg(best.alias("home"))


def fill_countries(posts: DataFrame) -> DataFrame:
    """``posts`` (with ``user_id, country_code``) with missing countries filled from the author's home, and ``inferred``."""
    filled = join_hot(posts, home_countries(posts), "user_id")
    missing = F.col("country_code").isNull() & F.col("home").isNotNull()
    return filled.withColumn("inferred", missing).withColumn("country_code", F.coalesce("country_code", "home")).drop("home")


def quotes_between(posts: DataFrame) -> DataFrame:
    """``(from, to, w)``: how many posts of one author quote a post of another one."""
    quoted = posts.select(F.col("id").alias("quoted_status_id"), F.col("user_id").alias("to"))
    quotes = join_hot(posts.where("quoted_status_id IS NOT NULL AND user_id IS NOT NULL"), quoted, "quoted_status_id", "inner")
    return quotes.where("to IS NOT NULL AND to <> user_id").groupBy(F.col("user_id").alias("from"), "to").agg(F.count("*").alias("w"))


def influence(posts: DataFrame, error: float = 1e-5, checkpoint=None) -> DataFrame:
    """``(user_id, quoted_by, score)``: authors ranked by who quotes them (PageRank over quotes).

    ``posts`` has one row per ``id`` with ``user_id`` and ``quoted_status_id``. An author
    passes ``DAMPING`` of the own score on to the authors quoted, in proportion to the
    number of quotes; authors who quote nobody pass it to all. Quotes of oneself and of
    absent posts do not count. Rounds end when the scores are within ``error`` of the
    solution relative to the smallest score possible. Scores sum to 1.
    """
    cut = checkpoint or session.checkpoint
    pairs = cut(quotes_between(posts))
    out = pairs.groupBy(F.col("from").alias("user_id")).agg(F.sum("w").alias("passes"))
    heard = pairs.groupBy(F.col("to").alias("user_id")).agg(F.count("*").alias("quoted_by"))
    authors = posts.select("user_id").where("user_id IS NOT NULL").distinct()
    authors = cut(authors.join(out, "user_id", "left").join(heard, "user_id", "left").fillna(0, ["quoted_by"]))
    n = authors.count()
    scores = authors.withColumn("score", F.lit(1.0 / max(n, 1)))
    change = 1.0
    while n and change * DAMPING / (1 - DAMPING) > error * (1 - DAMPING) / n:
        idle = scores.where("passes IS NULL").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        givers = scores.where("passes IS NOT NULL").select(F.col("user_id").alias("from"), (F.col("score") / F.col("passes")).alias("each"))
        given = join_hot(pairs, givers.hint(SHUFFLED), "from", "inner").groupBy(F.col("to").alias("user_id")).agg(F.sum(F.col("w") * F.col("each")).alias("given"))
        base = (1 - DAMPING) / n + DAMPING * idle / n
        new = scores.join(given.hint(SHUFFLED), "user_id", "left").withColumn("new", F.lit(base) + DAMPING * F.coalesce("given", F.lit(0.0)))
        new = cut(new.select("user_id", "passes", "quoted_by", F.abs(F.col("new") - F.col("score")).alias("step"), F.col("new").alias("score")))
        change = new.agg(F.sum("step")).first()[0]
        scores = new.drop("step")
    return scores.select("user_id", "quoted_by", "score")


def communities(posts: DataFrame, rounds: int = COMMUNITY_ROUNDS, checkpoint=None) -> DataFrame:
    """``(user_id, community, members)``: authors who quote each other, by label propagation.

    ``posts`` has one row per ``id`` with ``user_id`` and ``quoted_status_id``. Two authors
    are linked by the number of quotes between them, either way; authors without a link
    are left out. Everyone starts in a community of their own. In each round all authors
    move at once to the community that they have most links to, ties to the smaller
    number. Their strongest link counts once more for the community they are in, which
    keeps pairs from swapping places for ever. Nothing is random, so runs agree.
    """
    cut = checkpoint or session.checkpoint
    one_way = cut(quotes_between(posts))
    other_way = one_way.select(F.col("to").alias("from"), F.col("from").alias("to"), "w")
    links = cut(one_way.unionByName(other_way).groupBy("from", "to").agg(F.sum("w").alias("w")))
    authors = links.groupBy(F.col("from").alias("user_id")).agg(F.max("w").alias("strongest"))
    authors = cut(authors.withColumn("community", F.col("user_id")))
    for _ in range(rounds):
        theirs = authors.select(F.col("user_id").alias("to"), "community")
        pulls = join_hot(links, theirs.hint(SHUFFLED), "to", "inner").select(F.col("from").alias("user_id"), "community", "w")
        stays = authors.select("user_id", "community", F.col("strongest").alias("w"), "strongest")
        sums = pulls.unionByName(stays, allowMissingColumns=True).groupBy("user_id", "community")
        sums = sums.agg(F.sum("w").alias("w"), F.max("strongest").alias("strongest"))
        best = F.min_by("community", F.struct(-F.col("w"), F.col("community"))).alias("community")
        authors = cut(sums.groupBy("user_id").agg(F.max("strongest").alias("strongest"), best))
    sizes = authors.groupBy("community").agg(F.count("*").alias("members"))
    return join_hot(authors, sizes, "community", "inner").select("user_id", "community", "members")
