"""Missing cities, filled in from the nearest restaurant whose city is known.

Positions become points in space, and space is divided into cubes, each eight times
as wide as those of the next level. Every position without a city descends through
the levels: each cube names one of its places, and the nearest of these is as far as
the position has to reach. Only cubes within reach are kept, and only their parts are
looked at next. So no position meets more than its surroundings, and no distance is too far.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.reports import EARTH_RADIUS_KM, great_circle_km, known_place
from fleetpulse.sources.work_tables import stored

#: Levels of cubes; the smallest are 49 m wide.
LEVELS = 6
#: The sphere's surface meets under 30,000 cubes of these levels, so they fit into every task.
BROADCAST_LEVELS = 2
_AXES = ("x", "y", "z")
_WIDTH = 2.0 * (EARTH_RADIUS_KM + 1)
_STEPS = 2**20
#: Where a spot holds each axis.
_SHIFTS = {"x": 40, "y": 20, "z": 0}


def _with_point(positions: DataFrame) -> DataFrame:
    """Adds the point of ``lat`` and ``lon`` in km, all its coordinates above 0."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return positions.withColumns({axis: _WIDTH / 2 + EARTH_RADIUS_KM * c for axis, c in zip(_AXES, point)})


def _cube(level: int) -> list[Column]:
    return [F.floor(F.col(axis) / (_WIDTH / 8**level)).alias(f"{axis}{level}") for axis in _AXES]


def _spot(level: int) -> Column:
    """Where in its cube the point is, as one number: a millionth of the width exact on each axis."""
    steps = [F.floor((F.col(axis) / width - F.floor(F.col(axis) / width)) * _STEPS) for width in [_WIDTH / 8**level] for axis in _AXES]
    return reduce(lambda packed, step: packed * _STEPS + step, steps)


def _step(shift: int) -> Column:
    """One axis of a spot."""
    return F.shiftright("spot", shift).bitwiseAND(F.lit(_STEPS - 1))


def _cubes(places: DataFrame) -> dict[int, DataFrame]:
    """The cubes of every level that hold places, each with the spot of one of them.

    The places are gathered into the smallest cubes, and the cubes of each level into
    those of the level above. All levels share these steps, so Spark runs each once.
    """
    cubes = {LEVELS: places.groupBy(*[f"{axis}{LEVELS}" for axis in _AXES]).agg(F.min("spot").alias("spot"))}
    for level in range(LEVELS, 1, -1):
        part = {axis: F.col(f"{axis}{level}") for axis in _AXES}
        steps = [F.shiftright(part[axis].bitwiseAND(F.lit(7)) * _STEPS + _step(shift), 3) for axis, shift in _SHIFTS.items()]
        spot = reduce(lambda packed, step: packed * _STEPS + step, steps)
        above = [F.shiftright(part[axis], 3).alias(f"{axis}{level - 1}") for axis in _AXES]
        cubes[level - 1] = cubes[level].groupBy(*above).agg(F.min(spot).alias("spot"))
    return cubes


def _distance_to_cube(level: int) -> Column:
    """Distance from the point to the nearest spot of the cube."""
    width, sides = _WIDTH / 8**level, []
    for axis in _AXES:
        low = F.col(f"{axis}{level}") * width - F.col(axis)
        sides.append(F.greatest(low, -(low + width), F.lit(0.0)))
    return F.sqrt(reduce(add, [side * side for side in sides]))


def _distance_to_spot(level: int) -> Column:
    """Distance from the point to the place that the cube names, rounded up."""
    width, sides = _WIDTH / 8**level, []
    for axis, shift in _SHIFTS.items():
        sides.append((F.col(f"{axis}{level}") + _step(shift) / _STEPS) * width - F.col(axis))
    return F.sqrt(reduce(add, [side * side for side in sides])) + 2 * width / _STEPS


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """``(lat, lon, city, km)``: for each of the distinct ``positions`` the city of its nearest place.

    ``places`` holds ``lat``, ``lon`` and ``city``, each position once.
    """
    smallest = [f"{axis}{LEVELS}" for axis in _AXES]
    places = stored(_with_point(places).select("lat", "lon", "city", *_cube(LEVELS), _spot(LEVELS).alias("spot")), "places")
    # Columns of a file may be null as far as Spark knows; then each level would filter them in its own way, and share no step.
    cubes = _cubes(places.withColumns({name: F.coalesce(name, F.lit(0)) for name in smallest}))
    left = _with_point(positions).withColumn("reach", F.lit(_WIDTH * 2))
    for level in range(1, LEVELS + 1):
        above = [f"{axis}{level - 1}" for axis in _AXES]
        if level == 1:
            left = left.crossJoin(F.broadcast(cubes[level]))  # at most 512 cubes
        else:
            parts = cubes[level].withColumns({name: F.shiftright(f"{axis}{level}", 3) for axis, name in zip(_AXES, above)})
            left = left.join(F.broadcast(parts) if level <= BROADCAST_LEVELS else parts, above).drop(*above)
        left = left.where(_distance_to_cube(level) <= F.col("reach"))  # few are left to compare with each other
        nearest = F.min(_distance_to_spot(level)).over(Window.partitionBy("lat", "lon"))
        left = left.withColumn("reach", F.least("reach", nearest)).drop("spot").where(_distance_to_cube(level) <= F.col("reach"))
    found = places.select(F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), "city", *smallest)
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))
    near = left.join(found, smallest).select("lat", "lon", F.struct(km.alias("km"), "city").alias("place"))
    return near.groupBy("lat", "lon").agg(F.min("place").alias("place")).select("lat", "lon", "place.city", "place.km")


def fill_missing_cities(orders: DataFrame) -> DataFrame:
    """``(order_id, city, city_km)`` of every order; ``city_km`` is how far away a filled-in city was found.

    ``orders`` holds prepared orders with the restaurant's coordinates as text. A
    place has the city of most of its orders, the first by code point of several. Orders with
    neither a city nor a usable position keep null in both columns.
    """
    lat, lon = known_place("restaurant")
    city = F.nullif("city", F.lit(""))
    # Apart by whether the city is known, so that each step below reads only its own orders.
    rows = stored(orders.select("order_id", city.alias("city"), lat.alias("lat"), lon.alias("lon"), city.isNotNull().alias("known")), "located-orders", "known")
    known, missing = rows.where("known"), rows.where("NOT known")
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    votes = known.where(located).groupBy("lat", "lon", "city").agg(F.count(F.lit(1)).alias("n"))
    places = votes.groupBy("lat", "lon").agg(F.min(F.struct(-F.col("n"), "city")).alias("first")).select("lat", "lon", "first.city")
    filled = nearest_places(missing.where(located).select("lat", "lon").distinct(), places)
    answers = missing.select("order_id", "lat", "lon").join(filled, ["lat", "lon"], "left").select("order_id", "city", F.col("km").alias("city_km"))
    return known.select("order_id", "city", F.lit(None).cast("double").alias("city_km")).unionByName(answers)
