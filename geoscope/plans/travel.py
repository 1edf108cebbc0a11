"""Movement of accounts between cities, countries and positions, and posts near cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoscope.functions.clock import MS_PER_HOUR, day_number
from geoscope.functions.geo import EARTH_KM, distance_km, has_position
from geoscope.plans.reports import us_cities
from geoscope.plans.timeline import MS_2000_01_01
from geoscope.plans.users import user_home_country
from geoscope.sources.workdir import stored

# Side of the grid cells that posts and cities meet in, in degrees.
CELL = 0.5


def city_flows(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """How often accounts move between cities: neighbouring posts of one account from different ones.

    An account's posts are put in order within each UTC day; the days are then
    linked by their first and last posts.  So no account, however busy, is
    sorted as a whole.  Posts of one moment go by city name.
    """
    visits = us_cities(posts, country, place_type).select("username", day_number("utc_time").alias("day"), "utc_time", "place_name").distinct()
    in_day = Window.partitionBy("username", "day").orderBy("utc_time", "place_name")
    within = visits.select("username", F.lag("place_name").over(in_day).alias("from_place"), F.col("place_name").alias("to_place"))
    visit = F.struct("utc_time", "place_name")
    days = visits.groupBy("username", "day").agg(F.min(visit)["place_name"].alias("first"), F.max(visit)["place_name"].alias("last"))
    between = days.select("username", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("from_place"), F.col("first").alias("to_place"))
    moves = within.union(between).filter("from_place <> to_place")
    return (moves.groupBy("from_place", "to_place", "username").agg(F.count("*").alias("n"))
            .groupBy("from_place", "to_place").agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_users")))


def _cells_within(cities: DataFrame, km: float) -> DataFrame:
    """Every city once for each grid cell that its circle may touch."""
    reach = km / EARTH_KM * 1.000001
    lat = F.radians("lat")
    # Beyond this the circle holds the pole, and so every longitude.
    width = F.degrees(F.asin(F.least(F.sin(F.lit(reach)) / F.greatest(F.cos(lat), F.lit(1e-9)), F.lit(1.0))))
    width = F.when(F.abs(lat) + reach >= F.radians(F.lit(90.0)), 180.0).otherwise(width)
    cell = lambda degrees: F.floor(degrees / CELL)
    height = F.degrees(F.lit(reach))
    around = int(360 / CELL)
    columns = F.array_distinct(F.transform(F.sequence(cell(F.col("lon") + 180 - width), cell(F.col("lon") + 180 + width)), lambda c: F.pmod(c, F.lit(around))))
    return cities.withColumn("row", F.explode(F.sequence(cell(F.col("lat") - height), cell(F.col("lat") + height)))).withColumn("column", F.explode(columns))


def city_catchment(posts: DataFrame, country: str = "US", place_type: str = "city", km: float = 50.0, more_than: int = 10) -> DataFrame:
    """Per city, its own posts and those of other place types that are nearer to it than to any other city.

    A city lies at the mean position of its posts and needs more than
    ``more_than`` of them; posts farther than ``km`` from all cities belong to
    none, and at equal distance the earlier name wins.  Posts and cities meet
    in grid cells, so no post is compared with far cities.
    """
    own = us_cities(posts, country, place_type).withColumn("usable", has_position())
    mean = lambda c: F.avg(F.when(F.col("usable"), F.col(c)))
    cities = stored(own.groupBy("place_name").agg(F.count("*").alias("n_city_posts"), F.count_if("usable").alias("n"), mean("latitude").alias("lat"), mean("longitude").alias("lon"))
                    .filter(F.col("n") > more_than).drop("n"), "city_centres")
    # Many posts bear the position of their stadium or district: each position is looked up once.
    others = posts.filter((F.col("country_code") == country) & ~F.col("place_type").eqNullSafe(place_type) & has_position())
    places = (others.groupBy("latitude", "longitude").agg(F.count("*").alias("n")).withColumns({
        "row": F.floor(F.col("latitude") / CELL), "column": F.pmod(F.floor((F.col("longitude") + 180) / CELL), F.lit(int(360 / CELL)))}))
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    near = places.join(_cells_within(cities, km), ["row", "column"]).withColumn("distance", distance).filter(F.col("distance") <= km)
    nearest = near.groupBy("latitude", "longitude").agg(F.min(F.struct("distance", "place_name"))["place_name"].alias("place_name"), F.max("n").alias("n"))
    counts = nearest.groupBy("place_name").agg(F.sum("n").alias("n_nearby_posts"))
    return cities.join(counts, "place_name", "left").select("place_name", "n_city_posts", F.coalesce("n_nearby_posts", F.lit(0)).alias("n_nearby_posts"))


def implausible_travel(posts: DataFrame, min_km: float = 100.0, km_per_hour: float = 1000.0) -> DataFrame:
    """Neighbouring posts of an account that lie farther apart than anyone travels in the time between.

    Pairs up to ``min_km`` apart are never reported, as positions are rough.
    As in :func:`city_flows`, posts are put in order within each UTC day and
    the days are linked by their first and last posts.
    """
    visit = F.struct("utc_time", "latitude", "longitude")
    visits = (posts.filter(has_position()).select("username", "utc_time", "latitude", "longitude").distinct()
              .select("username", day_number("utc_time").alias("day"), visit.alias("later")))
    within = visits.select("username", F.lag("later").over(Window.partitionBy("username", "day").orderBy("later")).alias("earlier"), "later")
    days = visits.groupBy("username", "day").agg(F.min("later").alias("later"), F.max("later").alias("last"))
    between = days.select("username", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("earlier"), "later")
    pairs = within.union(between).filter("earlier is not null").select(
        "username", *(F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("earlier", "from"), ("later", "to")) for c in ("utc_time", "latitude", "longitude")))
    hours = (F.col("to_utc_time") - F.col("from_utc_time")) / MS_PER_HOUR
    apart = distance_km(F.col("from_latitude"), F.col("from_longitude"), F.col("to_latitude"), F.col("to_longitude"))
    return pairs.withColumn("distance_km", apart).filter((F.col("distance_km") > min_km) & (F.col("distance_km") > hours * km_per_hour))


def _country_stays(posts: DataFrame) -> DataFrame:
    """``username, country_name, first_day, last_day`` of every unbroken run of an account's posts in one country.

    Runs are found within each UTC day.  Only a day's first and last run can
    go on in another day, so an account's whole history is two rows a day.
    """
    dated = posts.select("username", day_number("utc_time").alias("day"), "utc_time", "country_name").distinct()
    in_day = Window.partitionBy("username", "day").orderBy("utc_time", "country_name")
    changed = ~F.col("country_name").eqNullSafe(F.lag("country_name").over(in_day))
    runs = (dated.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_day)).filter("changed = 1")
            .withColumn("last_run", F.max("run").over(Window.partitionBy("username", "day"))))
    at_border = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    inner = runs.filter(~at_border).select("username", "country_name", F.col("day").alias("first_day"), F.col("day").alias("last_day"))
    by_day = Window.partitionBy("username").orderBy("day", "run")
    # Two runs of one day are apart even if in the same country: another one lies between them.
    goes_on = (F.lag("country_name").over(by_day) == F.col("country_name")) & (F.lag("day").over(by_day) < F.col("day"))
    stays = runs.filter(at_border).withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("stay", F.sum("new").over(by_day))
    return inner.union(stays.groupBy("username", "stay").agg(F.first("country_name").alias("country_name"), F.min("day").alias("first_day"), F.max("day").alias("last_day")).drop("stay"))


def trips_abroad(posts: DataFrame) -> DataFrame:
    """Trips from each home country to each other country: their number, the accounts making them, and their mean days.

    An account's home is the country it posts from most.  Posts without a
    country and posts dated before 2000 (clock errors) are left out.
    """
    dated = posts.filter((F.trim("country_name") != "") & (F.col("utc_time") >= MS_2000_01_01))
    homes = user_home_country(dated).select("username", F.col("country_name").alias("home_country"))
    trips = (_country_stays(dated).groupBy("username", F.col("country_name").alias("visited_country"))
             .agg(F.count("*").alias("n"), F.sum(F.col("last_day") - F.col("first_day") + 1).alias("days"))
             .join(homes, "username").filter("visited_country <> home_country"))
    return trips.groupBy("home_country", "visited_country").agg(
        F.sum("n").alias("n_trips"), F.count("*").alias("n_visitors"), (F.sum("days") / F.sum("n")).alias("mean_days"))
