"""The nearest of many places on the sphere, for many places at once.

Places are points on the unit sphere in space, so there are no seams at the poles or at the 180th
meridian, and the shortest chord has the shortest way around. The places to be found are sorted
into a pyramid of cubic cells, each known by the box around its places and by one of them. That one
limits how far the nearest can be, and boxes wholly beyond the limit are dropped. The pyramid ends
where all cells hold few places, which are then compared one by one.

All searches go down together, twice. The first time each follows only the box nearest to it, which
costs one row a level and mostly leaves a limit close to the distance sought. The second time they
look into all boxes within the limit, which are then few. The limit gets closer still on the way, so
a search that was misled at first isn't compared with all places of a crowded town.

Places with the same position are searched for once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import classes as C
from transitlens.operators.connectivity import endpoint_counts
from transitlens.operators.graph import stop_attributes
from transitlens.plans.workspace import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0

#: The most levels of the pyramid. The cells of one are a quarter as wide as those of the one before,
#: on the last level about 50 metres.
LEVELS = 9
#: Cells with at most so many places aren't divided. A cell has 64 parts, so that looking into them
#: would take no fewer steps.
FEW_PLACES = 64
_BITS = 2 * LEVELS
_AXES = ("x", "y", "z")
#: Levels with at most so many boxes (about 10 MB) are sent to all searches.
BROADCAST_BOXES = 100_000


def usable_position(latitude: Column, longitude: Column) -> Column:
    """Whether coordinates can be a position; 0, 0 stands for a missing one."""
    inside = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(inside & ~((latitude == 0) & (longitude == 0)), F.lit(False))


def _half_chord_square(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Square of half the straight line between two positions in degrees, on the unit sphere."""
    half_lat, half_lon = (F.radians(b - a) / 2 for a, b in ((lat, other_lat), (lon, other_lon)))
    return F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), 2)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    square = _half_chord_square(lat, lon, other_lat, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _point() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _in_space(places: DataFrame) -> DataFrame:
    """Distinct positions with the least ``id`` at each, their point in space, and its finest cell."""
    # -0.0 and 0.0 are one position.
    points = places.select("id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    points = points.groupBy("latitude", "longitude").agg(F.min("id").alias("id")).select("*", *_point())
    return points.withColumn("cell", _cell([F.floor((F.col(c) + 1) * (1 << (_BITS - 1))).cast("long") for c in _AXES]))


def _cell(steps: list[Column]) -> Column:
    """One number for the finest cell at these steps along the axes."""
    x, y, z = (F.greatest(F.least(s, F.lit((1 << _BITS) - 1)), F.lit(0)) for s in steps)
    return F.shiftleft(x, 2 * _BITS).bitwiseOR(F.shiftleft(y, _BITS)).bitwiseOR(z)


def _above(cell: Column, level: int) -> Column:
    """The cell of ``level`` that holds ``cell``, by the number of its first finest cell."""
    kept = ((1 << _BITS) - 1) ^ ((1 << 2 * (LEVELS - level)) - 1)
    return cell.bitwiseAND(F.lit(kept << 2 * _BITS | kept << _BITS | kept))


def _pyramid(targets: DataFrame) -> dict[int, DataFrame]:
    """By level from the top, its cells with the box around their places, ``one`` of the places, and the
    cell ``above``. The last level is the first whose cells all hold few places."""
    levels, below = {}, targets.select(
        "cell", F.lit(1).alias("places"), *[F.col(c).alias(f"{name}_{c}") for c in _AXES for name in ("least", "most", "one")]
    )
    for level in range(LEVELS, 0, -1):
        kept = (("least", F.min), ("most", F.max), ("one", F.first))
        sides = [f(f"{name}_{c}").alias(f"{name}_{c}") for c in _AXES for name, f in kept]
        cell = _above(F.col("cell"), level).alias("cell")
        below = below.groupBy(cell).agg(F.sum("places").alias("places"), *sides).checkpoint()
        cells, most_places = below.agg(F.count("*"), F.max("places")).first()
        if (most_places or 0) <= FEW_PLACES:
            levels = {}
        boxes = below.drop("places").withColumn("above", _above(F.col("cell"), level - 1))
        levels[level] = F.broadcast(boxes) if cells <= BROADCAST_BOXES else boxes
    return dict(sorted(levels.items()))


def _within_limit(square: Column) -> Column:
    """Whether a squared distance in space keeps to the ``limit``. The slack is half a metre, well above
    the error of the sums."""
    return square <= F.col("limit") * (1 + 1e-9) + 1e-14


def _look_inside(found: DataFrame, boxes: DataFrame) -> DataFrame:
    """The boxes inside the cells that searches are ``at``, with the square of the least distance that
    a place in them can have, and the ``limit`` that is set by one of their places."""
    apart = [(F.col(f"least_{c}") - F.col(c), F.col(c) - F.col(f"most_{c}")) for c in _AXES]
    near = sum(F.pow(F.greatest(*sides, F.lit(0.0)), 2) for sides in apart)
    to_one = sum(F.pow(F.col(f"one_{c}") - F.col(c), 2) for c in _AXES)
    here = found.select("latitude", "longitude", "at", "limit", *_point())
    return here.join(boxes, F.col("at") == F.col("above")).select(
        "latitude", "longitude", F.col("cell").alias("at"), near.alias("near"), F.least("limit", to_one).alias("limit")
    )


def cells_within_reach(searches: DataFrame, targets: DataFrame, pyramid: dict[int, DataFrame] | None = None) -> DataFrame:
    """``latitude, longitude, at, limit``: the cells of the last level that can hold the nearest place of each
    search, and the square of the distance in space beyond which it can't be.

    ``searches`` has distinct positions, ``targets`` the points of all places with their ``cell``.
    ``pyramid`` is that of ``targets``, if it has been made already.
    """
    levels, where = [*(pyramid or _pyramid(targets)).values()], ["latitude", "longitude"]
    # There is much to compute for few bytes, so the number of tasks is not left to their size.
    tasks = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = F.lit(0).cast("long").alias("at")
    found = searches.select(*where, top, F.lit(5.0).alias("limit")).repartition(tasks, *where)
    for boxes in levels:
        found = _look_inside(found, boxes).groupBy(*where).agg(F.min_by("at", "near").alias("at"), F.min("limit").alias("limit"))
    # Written in between, so that no task holds the buffers of both ways down at once.
    found = found.select(*where, top, "limit").checkpoint()
    within, least = _within_limit(F.col("near")), F.min("limit").over(Window.partitionBy(*where))
    for boxes in levels[:-1]:
        found = _look_inside(found, boxes).where(within).withColumn("limit", least).where(within).select(*where, "at", "limit")
    return _look_inside(found, levels[-1]).where(within).select(*where, "at", "limit")


def nearest_places(searches: DataFrame, places: DataFrame) -> DataFrame:
    """``latitude, longitude, nearest, distance_km`` for each distinct position of ``searches``.

    Both have ``id, latitude, longitude`` with usable positions. ``nearest`` is the id of the
    nearest of ``places``, of equally near ones the smallest. There are no rows without places.
    """
    ensure_checkpoint_dir(places.sparkSession)
    targets = _in_space(places).checkpoint()
    pyramid = _pyramid(targets)
    found = cells_within_reach(_in_space(searches), targets, pyramid)
    cell = _above(F.col("cell"), max(pyramid)).alias("cell")
    there = targets.select("id", cell, F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    ends = [F.col(c) for c in ("latitude", "longitude", "to_lat", "to_lon")]
    near = found.join(there, F.col("at") == F.col("cell")).where(_within_limit(4 * _half_chord_square(*ends)))
    best = near.groupBy("latitude", "longitude").agg(
        F.min(F.struct(distance_km(*ends).alias("distance_km"), F.col("id"))).alias("best")
    )
    return best.select("latitude", "longitude", F.col("best.id").alias("nearest"), "best.distance_km")


def suggested_links(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """``stop_id, link_to, distance_km``: the nearest well-connected stop of every isolated one.

    Isolated stops have at most 2 connections, well-connected ones at least 6. A stop id listed
    more than once has the position of one row (see ``graph.stop_attributes``). Without a usable
    position, or without any well-connected stop that has one, the link is null.
    """
    total = F.coalesce(F.col("outgoing") + F.col("incoming"), F.lit(0))
    usable = usable_position(F.col("latitude"), F.col("longitude"))
    known = stop_attributes(stops).join(endpoint_counts(routes), "stop_id", "left").select(
        F.col("stop_id").alias("id"), total.alias("total"),
        *[F.when(usable, F.col(c) + 0.0).alias(c) for c in ("latitude", "longitude")],
    ).checkpoint()
    isolated = known.where(F.col("total") <= C.ISOLATED_MAX)
    connected = known.where((F.col("total") >= C.HIGH_MIN) & F.col("latitude").isNotNull())
    links = nearest_places(isolated.where("latitude is not null"), connected)
    return isolated.join(links, ["latitude", "longitude"], "left").select(
        F.col("id").alias("stop_id"), F.col("nearest").alias("link_to"), "distance_km"
    )
