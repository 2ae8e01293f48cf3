"""Links that hold the network together: its cheapest skeleton, and those it can't do without.

The skeleton grows by Boruvka's rounds: every part of the network takes the first link, in a
fixed order of all links, that leads out of it, and parts that are joined so become one. The
number of parts at least halves in each round, and links within a part are dropped.

For critical links, the network is drawn together. In each round a coin falls for every part, and
each tail that has a link to a head joins one through its first such link, so that a fixed share of
the parts goes in a round. These links make a tree. Every link has a random number, and every stop
the exclusive or of the numbers of its links. Over all stops on one side of a link, that is its own
number if no other link leaves the side; else it is so with a chance of 1 in 2^64.

To find what is on that side, every stop sends one passenger to the last stop left of its network.
The rounds are gone through backwards: what a tail sends through its link is what it had when it
joined, and what comes in, less what goes out, through the links that joined it to others later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from transitlens.plans.workspace import run_dir


class _Tables:
    """Tables of one run, written to a folder of their own."""

    def __init__(self, spark, job: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, job), 0

    def save(self, rows: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
        """Write ``rows``, counting in the same job those that meet each condition."""
        self.count += 1
        path, seen = f"{self.folder}/{self.count}", Observation()
        rows.observe(seen, *[F.count_if(c).alias(n) for n, c in {"rows": F.lit(True), **counts}.items()]).write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path), seen.get


def _merged_parts(tables: _Tables, choices: DataFrame) -> DataFrame:
    """``part, root``: where the links chosen by the parts (``part, other``) lead in the end.

    Links are chosen in one order, so the only circles are two parts that chose the same link.
    """
    back = choices.select(F.col("part").alias("other"), F.col("other").alias("back"))
    mutual = (F.col("back") == F.col("part")) & (F.col("part") < F.col("other"))
    heads = choices.join(back, "other").select("part", F.when(mutual, F.col("part")).otherwise(F.col("other")).alias("root"))
    parts, did = tables.save(heads.withColumn("moved", F.lit(True)))
    while did.get("moved", 1):
        onward = parts.select(F.col("part").alias("root"), F.col("root").alias("next"))
        jumped = parts.join(onward, "root").select("part", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
        parts, did = tables.save(jumped, moved=F.col("moved"))
    return parts.select("part", "root")


def spanning_forest(links: DataFrame) -> DataFrame:
    """The skeleton of ``links``.

    ``links`` has distinct ``stop_a, stop_b`` (two different stops) and ``weight``. A link is in the
    skeleton unless links before it, by weight and then by stops, already join its stops.
    """
    tables = _Tables(links.sparkSession, "spanning_forest")
    link = F.struct("weight", "stop_a", "stop_b")
    left, did = tables.save(links.select(F.col("stop_a").alias("one"), F.col("stop_b").alias("other"), link.alias("link")))
    forest = []
    while did["rows"] or not forest:
        sides = F.array(F.struct(F.col("one").alias("part"), F.col("other").alias("to")), F.struct(F.col("other").alias("part"), F.col("one").alias("to")))
        choices, _ = tables.save(
            left.select("link", F.inline(sides)).groupBy("part").agg(F.min(F.struct("link", "to")).alias("first"))
            .select("part", F.col("first.to").alias("other"), "first.link")
        )
        forest.append(choices.select("link.*").distinct())
        parts = _merged_parts(tables, choices.select("part", "other"))
        for side in ("one", "other"):
            left = left.join(parts.select(F.col("part").alias(side), "root"), side).drop(side).withColumnRenamed("root", side)
        ends = F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
        left, did = tables.save(left.where("one != other").select(*ends, "link").groupBy("one", "other").agg(F.min("link").alias("link")))
    skeleton = forest[0]
    for more in forest[1:]:
        skeleton = skeleton.unionByName(more)
    return tables.save(skeleton)[0]


def stop_links(routes: DataFrame) -> DataFrame:
    """``stop_a, stop_b, travel_time``: the stops that routes join in either direction, smaller id
    first, with the lowest travel time between them (null if none is known)."""
    ends = F.least("from_stop", "to_stop").alias("stop_a"), F.greatest("from_stop", "to_stop").alias("stop_b")
    known = routes.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull() & (F.col("from_stop") != F.col("to_stop")))
    return known.groupBy(*ends).agg(F.min("travel_time").alias("travel_time"))


def backbone_links(routes: DataFrame) -> DataFrame:
    """``stop_a, stop_b, travel_time``: the fewest links that keep all connected stops connected, at
    the least total travel time. Routes without a travel time of 0 or more play no part."""
    links = stop_links(routes.where("travel_time >= 0")).withColumnRenamed("travel_time", "weight")
    return spanning_forest(links).select("stop_a", "stop_b", F.col("weight").alias("travel_time"))


def _is_tail(part: str, turn: int) -> Column:
    """Whether the coin of a part shows tails in round ``turn``."""
    return F.xxhash64(part, F.lit(turn)) % 2 != 0


def _joined_parts(left: DataFrame, weights: DataFrame, turn: int) -> DataFrame:
    """``part, link, head, from_one, stops, number`` of every tail; without a head if it joins none."""
    one_moves, other_moves = _is_tail("one", turn), _is_tail("other", turn)
    ways = left.where(one_moves != other_moves).select(
        F.when(one_moves, F.col("one")).otherwise(F.col("other")).alias("part"),
        F.struct("link", F.when(one_moves, F.col("other")).otherwise(F.col("one")).alias("head"), one_moves.alias("from_one")).alias("way"),
    )
    return ways.unionByName(weights.where(_is_tail("part", turn)), allowMissingColumns=True).groupBy("part").agg(
        F.min("way").alias("way"), F.sum("stops").alias("stops"), F.bit_xor("number").alias("number")
    ).select("part", "way.*", "stops", "number")


def _links_between(left: DataFrame, joined: DataFrame, turn: int) -> DataFrame:
    """The links that still lead from one part to another, with the parts they joined before."""
    left = left.select("one", "other", "link", F.col("one").alias("was_one"), F.col("other").alias("was_other"))
    for side in ("one", "other"):
        moved = left.where(_is_tail(side, turn)).join(joined.select(F.col("part").alias(side), "head"), side, "left")
        left = left.where(~_is_tail(side, turn)).unionByName(moved.withColumn(side, F.coalesce("head", side)).drop("head"))
    left = left.where("one != other")
    if turn % 4 < 3:
        return left
    # Of all links between the same two parts one will do, but looking for them costs a shuffle.
    ends = F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    return left.groupBy(*ends).agg(F.min(F.struct("link", "one", "other", "was_one", "was_other")).alias("first")).select("first.*")


def critical_links(routes: DataFrame) -> DataFrame:
    """``stop_a, stop_b, cut_off_stops``: links without which their stops are no longer joined, and
    the stops in the smaller half that is then left."""
    tables = _Tables(routes.sparkSession, "critical_links")
    # The hash of a single bigint is never that of another, so the numbers are distinct.
    links, did = tables.save(stop_links(routes).select("stop_a", "stop_b", F.xxhash64(F.monotonically_increasing_id()).alias("link")))
    left = links.select(F.col("stop_a").alias("one"), F.col("stop_b").alias("other"), "link")
    weights, _ = tables.save(
        left.select(F.explode(F.array("one", "other")).alias("part"), "link").groupBy("part")
        .agg(F.lit(1).cast("long").alias("stops"), F.bit_xor("link").alias("number"))
    )
    rounds, count = [], did["rows"]
    while count:
        turn = len(rounds)
        joined, _ = tables.save(_joined_parts(left, weights, turn))
        stay = joined.select(F.coalesce("head", "part").alias("part"), "stops", "number")
        weights = weights.where(~_is_tail("part", turn)).unionByName(stay)
        # One table for both, since small rounds cost as much as the number of their jobs.
        both, did = tables.save(_links_between(left, joined, turn).unionByName(weights, allowMissingColumns=True), links=F.col("link").isNotNull())
        left, weights = both.where("link is not null").drop(*weights.columns), both.where("link is null").select(weights.columns)
        rounds.append((joined.where("head is not null"), left))
        count = did["links"]

    # ``sent``: passengers from the side of ``stop_a`` to that of ``stop_b``; ``total``: stops of the network.
    known = weights.groupBy("part").agg(F.sum("stops").alias("total")).select(
        "part", "total", F.lit(None).cast("long").alias("link"), F.lit(0).cast("long").alias("sent"), F.lit(0).cast("long").alias("leaving")
    )
    known, _ = tables.save(known)
    folders = [f"{tables.folder}/{tables.count}"]
    for turn, (joined, later) in reversed(list(enumerate(rounds))):
        ends = F.array(
            F.struct(F.col("was_one").alias("part"), (-F.col("sent")).alias("came"), "leaving"),
            F.struct(F.col("was_other").alias("part"), F.col("sent").alias("came"), "leaving"),
        )
        through = known.where("link is not null").join(later.select("link", "was_one", "was_other"), "link").select(F.inline(ends))
        came = through.where(_is_tail("part", turn)).groupBy("part").agg(F.sum("came").alias("came"), F.bit_xor("leaving").alias("leaving"))
        sent = F.col("stops") + F.coalesce("came", F.lit(0))
        found, _ = tables.save(
            joined.join(came, "part", "left").join(known.select(F.col("part").alias("head"), "total"), "head").select(
                "part", "total", "link", F.when(F.col("from_one"), sent).otherwise(-sent).alias("sent"),
                F.col("number").bitwiseXOR(F.coalesce("leaving", F.lit(0))).alias("leaving"),
            )
        )
        folders.append(f"{tables.folder}/{tables.count}")
        known = tables.spark.read.schema(found.schema).parquet(*folders)
    behind = F.abs("sent")
    return known.where("leaving = link").join(links, "link").select("stop_a", "stop_b", F.least(behind, F.col("total") - behind).alias("cut_off_stops"))
