"""Flights: the sightings of each aircraft joined into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

EARTH_RADIUS_KM = 6371.0
#: Two sightings further apart than this belong to different flights.
LONGEST_SILENCE_MINUTES = 60


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two positions in degrees, on a sphere."""
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lon2 - lon1) / 2)
    h = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def aircraft_flights(clean: DataFrame, silence_minutes: int = LONGEST_SILENCE_MINUTES) -> DataFrame:
    """One row per flight: a run of airborne sightings of one aircraft, each
    at most ``silence_minutes`` after the one before.

    Gives start, end, first known callsign, number of sightings, end points,
    the distance flown (to the millimetre, so that it doesn't depend on the
    order in which legs are added), and whether a sighting on the ground within the same
    time shows the take-off or the landing. Rows without a contact time or
    ``on_ground`` take no part. One shuffle, by aircraft; the clean table has
    at most one row per aircraft and contact time, which bounds each group.
    """
    seen = clean.where(F.col("event_time").isNotNull() & F.col("on_ground").isNotNull())
    # the further columns settle the order of rows with one contact time
    in_turn = Window.partitionBy("icao24").orderBy(
        "event_time", "on_ground", "latitude", "longitude", "callsign"
    )
    longest = silence_minutes * 60 * 1_000_000
    here = F.struct("event_time", "on_ground", "latitude", "longitude")
    apart = lambda a, b: F.unix_micros(b) - F.unix_micros(a) <= longest
    steps = seen.select(
        "icao24", "event_time", "on_ground", "latitude", "longitude", "callsign",
        F.row_number().over(in_turn).alias("turn"),
        F.lag(here).over(in_turn).alias("before"),
        F.lead(here).over(in_turn).alias("after"),
    ).select(
        "*",
        F.coalesce(apart(F.col("before.event_time"), F.col("event_time")), F.lit(False)).alias("follows"),
        F.coalesce(apart(F.col("event_time"), F.col("after.event_time")), F.lit(False)).alias("followed"),
    )
    goes_on = F.col("follows") & ~F.coalesce("before.on_ground", F.lit(True))
    flown = great_circle_km(
        F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude")
    )
    airborne = (
        steps.withColumn("flight", F.count_if(~F.col("on_ground") & ~goes_on).over(in_turn))
        .withColumn("km", F.when(goes_on, flown))
        .where(~F.col("on_ground"))
    )
    first = lambda c: F.min_by(c, "turn")
    last = lambda c: F.max_by(c, "turn")
    return airborne.groupBy("icao24", "flight").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.min_by("callsign", F.when(F.col("callsign").isNotNull(), F.col("turn"))).alias("callsign"),
        F.count(F.lit(1)).alias("observations"),
        first("latitude").alias("start_latitude"),
        first("longitude").alias("start_longitude"),
        last("latitude").alias("end_latitude"),
        last("longitude").alias("end_longitude"),
        F.round(F.coalesce(F.sum("km"), F.lit(0.0)), 6).alias("distance_km"),
        first(F.col("follows") & F.coalesce("before.on_ground", F.lit(False))).alias("took_off"),
        last(F.col("followed") & F.coalesce("after.on_ground", F.lit(False))).alias("landed"),
    ).drop("flight")
