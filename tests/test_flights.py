"""Flights from a few made-up sightings."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from statevec.operators.flights import aircraft_flights, great_circle_km

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "icao24 string, event_time timestamp, on_ground boolean, latitude double, longitude double, callsign string"


def test_flights_of_one_aircraft(spark):
    sighted = [  # minute, on ground, latitude, callsign
        (0, True, 0.0, None), (60, False, 0.0, None), (120, False, 1.0, "AB1"), (130, None, 9.0, "X"), (140, True, 2.0, "X"),
        (201, False, 3.0, None), (262, False, 4.0, "CD2"), (300, False, 4.0, "EF3"),
    ]
    rows = [("a1", START + timedelta(minutes=m), ground, lat, 0.0, sign) for m, ground, lat, sign in sighted]
    rows.append(("a2", None, False, 1.0, 1.0, "none"))
    found = aircraft_flights(spark.createDataFrame(rows, SCHEMA)).orderBy("started_at").collect()
    minutes = lambda t: int((t.astimezone(timezone.utc) - START).total_seconds() // 60)
    assert [(minutes(r.started_at), minutes(r.ended_at), r.callsign, r.observations, r.took_off, r.landed) for r in found] == [
        (60, 120, "AB1", 2, True, True), (201, 201, None, 1, False, False), (262, 300, "CD2", 2, False, False),
    ]
    assert [round(r.distance_km, 3) for r in found] == [111.195, 0.0, 0.0]  # one degree of a meridian


def test_distance_to_the_other_side(spark):
    at = [F.lit(v) for v in (0.0, 0.0, 0.0, 180.0)]
    assert round(spark.range(1).select(great_circle_km(*at)).first()[0], 1) == 20015.1
