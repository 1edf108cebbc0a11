"""Maps of where people post: counts for the tiles of a zoomable map, and connected areas of busy tiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoscope.functions.geo import ZOOM, has_position, tile_x, tile_y
from geoscope.operators.graph import components
from geoscope.sources.workdir import stored

SIDE = 1 << ZOOM


def _on_tiles(posts: DataFrame, *columns: str) -> DataFrame:
    return posts.filter(has_position()).select(tile_x().alias("x"), tile_y().alias("y"), *columns)


def _spread_bits(number: Column) -> Column:
    """The lower 16 bits of a number with a zero before each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def map_tiles(posts: DataFrame) -> DataFrame:
    """Posts and distinct accounts of every tile with a post, at every zoom level.

    Accounts of four tiles don't add up to those of the tile that holds them.
    So each account's finest tiles are put in the order of a curve that fills
    every coarser tile before it leaves it: a tile that shares its coarser one
    with the tile before adds no account there.  That gives each (tile,
    account) pair the coarsest zoom at which it counts, and the rest are sums.
    """
    pairs = _on_tiles(posts, "username").groupBy("x", "y", "username").agg(F.count("*").alias("n"))
    pairs = pairs.withColumn("place", _spread_bits(F.col("x")).bitwiseOR(F.shiftleft(_spread_bits(F.col("y")), 1)))
    before = F.lag("place").over(Window.partitionBy("username").orderBy("place"))
    # Two tiles part at the zoom of the highest bit in which their places differ.
    differing = F.length(F.bin(F.col("place").bitwiseXOR(before)))
    pairs = pairs.withColumn("new_from", F.coalesce(F.lit(ZOOM + 1) - F.ceil(differing / 2), F.lit(0)))
    finest = pairs.groupBy("x", "y").agg(F.sum("n").alias("n"), F.array(*(F.count_if(F.col("new_from") <= z) for z in range(ZOOM + 1))).alias("users"))
    levels = finest.select("x", "y", "n", F.posexplode("users").alias("zoom", "n_users"))
    at_zoom = lambda c: F.expr(f"shiftright({c}, {ZOOM} - zoom)")
    return levels.groupBy("zoom", at_zoom("x").alias("tile_x"), at_zoom("y").alias("tile_y")).agg(F.sum("n").alias("n_posts"), F.sum("n_users").alias("n_users"))


def _vertex(x: Column, y: Column) -> Column:
    """A tile's own number, with hash bits in front so that the order is random."""
    number = (x * SIDE + y).cast("long")
    return F.shiftleft(F.xxhash64(number).bitwiseAND(F.lit((1 << 38) - 1)), 2 * ZOOM).bitwiseOR(number)


def activity_areas(posts: DataFrame, more_than: int = 10) -> DataFrame:
    """Areas of map tiles with more than ``more_than`` posts each that touch at a side or corner, across longitude 180 too.

    An area is named by its westernmost tile, the northern one of several.
    Its place name is that of most of its posts, the earlier name of several.
    """
    located = stored(_on_tiles(posts, "username", "place_name").groupBy("x", "y", "username", "place_name").agg(F.count("*").alias("n")), "located_posts")
    busy = stored(located.groupBy("x", "y").agg(F.sum("n").alias("n")).filter(F.col("n") > more_than), "busy_tiles")
    # Half of the eight neighbours: the others see the tile from their side.
    sides = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1)))))
    near = busy.select(F.col("x").alias("own_x"), F.col("y").alias("own_y"), sides.alias("side")).select(
        "own_x", "own_y", F.pmod(F.col("own_x") + F.col("side.dx"), F.lit(SIDE)).alias("x"), (F.col("own_y") + F.col("side.dy")).alias("y"))
    edges = near.join(busy, ["x", "y"]).select(_vertex(F.col("own_x"), F.col("own_y")).alias("a"), _vertex(F.col("x"), F.col("y")).alias("b"))
    vertex = _vertex(F.col("x"), F.col("y"))
    tiles = stored(busy.withColumn("vertex", vertex).join(components(posts.sparkSession, edges), "vertex", "left")
                   .select("x", "y", "n", F.coalesce("root", "vertex").alias("area")), "area_tiles")
    areas = tiles.groupBy("area").agg(F.min(F.struct("x", "y")).alias("first"), F.count("*").alias("n_tiles"), F.sum("n").alias("n_posts"))

    inside = located.join(tiles.select("x", "y", "area"), ["x", "y"])
    users = inside.groupBy("area", "username").agg(F.lit(1)).groupBy("area").agg(F.count("*").alias("n_users"))
    names = inside.groupBy("area", "place_name").agg((-F.sum("n")).alias("less")).groupBy("area").agg(F.min(F.struct("less", "place_name"))["place_name"].alias("place_name"))
    return areas.join(users, "area").join(names, "area").select(
        F.col("first.x").alias("area_x"), F.col("first.y").alias("area_y"), "n_tiles", "n_posts", "n_users", "place_name")
