"""Maps, areas, flows and catchments against plain Python on random positions, edges of the map included."""

import math
import random
from collections import Counter, defaultdict

from geoscope.plans import maps, travel
from tests.conftest import make_posts

EDGES = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (None, 1.0), (1.0, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.1)]


def _tile(latitude, longitude, zoom):
    n = 2 ** zoom
    clamp = lambda v: max(0, min(n - 1, math.floor(v)))
    slope = math.tan(math.radians(latitude))
    return clamp((longitude + 180) / 360 * n), clamp((1 - math.asinh(slope) / math.pi) / 2 * n)


def _usable(latitude, longitude):
    return latitude is not None and longitude is not None and -90 <= latitude <= 90 and -180 <= longitude <= 180


def _km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_tiles_at_every_zoom(spark):
    rng = random.Random(3)
    spots = EDGES + [(rng.uniform(-85, 85), rng.uniform(-180, 180)) for _ in range(40)]
    rows = [(*rng.choice(spots), f"u{rng.randrange(12)}") for _ in range(600)] + [(*s, "once") for s in spots]
    posts, users = Counter(), defaultdict(set)
    for latitude, longitude, user in rows:
        for zoom in range(13) if _usable(latitude, longitude) else ():
            tile = (zoom, *_tile(latitude, longitude, zoom))
            posts[tile] += 1
            users[tile].add(user)
    found = maps.map_tiles(make_posts(spark, [dict(latitude=a, longitude=o, username=u) for a, o, u in rows])).collect()
    assert {(r.zoom, r.tile_x, r.tile_y): (r.n_posts, r.n_users) for r in found} == {t: (posts[t], len(users[t])) for t in posts}
    assert len(found) == len(posts)


def test_areas_join_at_corners_and_across_the_date_line(spark):
    width = 360 / 4096
    centre = lambda x: -180 + (x + 0.5) * width
    # Rows of the map near the equator are as high as they are wide.
    at = lambda x, row: dict(latitude=-(row + 0.5) * width, longitude=centre(x))
    tiles = [(0, 0), (4095, 1), (4094, 2), (10, 0), (12, 0), (14, 5), (15, 4), (16, 5), (30, 0)]
    rows = [{**at(*t), "username": f"u{i % 3}", "place_name": "B" if i % 2 else "A"} for t in tiles[:-1] for i in range(12)] + [at(30, 0)] * 10
    found = maps.activity_areas(make_posts(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(0, 2048, 3, 36, 3, "A"), (10, 2048, 1, 12, 3, "A"), (12, 2048, 1, 12, 3, "A"), (14, 2053, 3, 36, 3, "A")]
    assert maps.activity_areas(make_posts(spark, [at(1, 1)])).count() == 0


def test_nearest_cities_also_at_poles_and_date_line(spark):
    rng = random.Random(8)
    centres = {"pole": (89.9, 10.0), "near": (89.7, -120.0), "east": (10.0, 179.9), "west": (10.1, -179.8), "home": (40.0, -100.0), "next": (40.3, -100.4), "north": (71.3, -156.8), "same": (40.0, -100.0)}
    spots = [(min(90.0, max(-90.0, a + rng.uniform(-0.8, 0.8))), (o + rng.uniform(-1.5, 1.5) * rng.choice([1, 1, 60 if a > 80 else 1]) + 180) % 360 - 180)
             for a, o in centres.values() for _ in range(60)]
    row = lambda kind, name, spot: dict(country_code="US", place_type=kind, place_name=name, latitude=spot[0], longitude=spot[1])
    rows = [row("city", c, spot) for c, spot in centres.items() for _ in range(11)] + [row("city", "small", (40.0, -100.0))] * 10 + [row("poi", "x", s) for s in (*spots, *EDGES)]
    want = Counter()
    for spot in filter(lambda s: _usable(*s), [*spots, *EDGES]):
        km, name = min((round(_km(spot, c), 9), name) for name, c in centres.items())
        want[name] += km <= 50
    found = travel.city_catchment(make_posts(spark, [*rows, row("city", "home", (None, None))])).collect()
    assert {tuple(r) for r in found} == {(c, 11 + (c == "home"), want[c]) for c in centres}
    assert sum(want.values()) > 150


def test_moves_link_days_and_ignore_repeats_and_arrival(spark):
    day = 86_400_000
    visits = [("a", 5, "X"), ("a", 6, "Y"), ("a", day + 1, "Y"), ("a", 9 * day, "X"), ("a", 9 * day, "Z"), ("b", 1, "X"), ("b", day, "Y"), ("c", 1, "X"), ("a", -5, "Z")]
    random.Random(1).shuffle(visits)
    posts = make_posts(spark, [dict(country_code="US", username=u, utc_time=t, place_name=p) for u, t, p in visits * 2])
    assert {tuple(r) for r in travel.city_flows(posts).collect()} == {("Z", "X", 1, 1), ("X", "Y", 2, 2), ("Y", "X", 1, 1), ("X", "Z", 1, 1)}


def test_jumps_no_one_can_travel(spark):
    hour = 3_600_000
    spots = [("a", 0, 0.0, 0.0), ("a", hour, 0.0, 8.0), ("a", 2 * hour, 0.0, 18.0), ("a", 30 * hour, 0.0, 30.0), ("a", 30 * hour, 0.0, 30.5), ("a", 30 * hour, 5.0, 30.0),
             ("b", 23 * hour, 10.0, 179.9), ("b", 24 * hour, 10.0, -179.9), ("b", 25 * hour, -50.0, 0.0), ("b", 24 * hour, None, 0.0), ("b", 24 * hour, 95.0, 0.0)]
    random.Random(2).shuffle(spots)
    posts = make_posts(spark, [dict(username=u, utc_time=t, latitude=a, longitude=o) for u, t, a, o in spots * 2])
    found = {(r.username, r.from_utc_time // hour, r.to_utc_time // hour, r.from_longitude, r.to_longitude): r.distance_km for r in travel.implausible_travel(posts).collect()}
    assert set(found) == {("a", 1, 2, 8.0, 18.0), ("a", 30, 30, 30.5, 30.0), ("b", 24, 25, -179.9, 0.0)}
    assert abs(found["a", 1, 2, 8.0, 18.0] - _km((0, 8), (0, 18))) < 1e-6


def test_trips_run_over_days_and_end_at_other_countries(spark):
    day, start = 86_400_000, 11_000 * 86_400_000
    stays = [(0, "H"), (0.1, "H"), (0.2, "A"), (1.5, "A"), (2.1, "A"), (2.2, "B"), (2.3, "A"), (2.4, "H"), (2.5, "A"), (5, "A"), (6, "H"), (7, "H"), (8, "H"), (9, "H"), (10, "H"), (11, " ")]
    rows = [dict(username="u", utc_time=int(start + d * day), country_name=c) for d, c in stays] + [dict(username="u", utc_time=5, country_name="B")]
    rows += [dict(username="v", utc_time=start, country_name=c) for c in ("A", "H", "H")]
    random.Random(3).shuffle(rows)
    # Days in A: 3 (dates 0 to 2), 1 and 4 by one account, 1 by the other.
    assert {tuple(r) for r in travel.trips_abroad(make_posts(spark, rows)).collect()} == {("H", "A", 4, 2, 9 / 4), ("H", "B", 1, 1, 1.0)}
