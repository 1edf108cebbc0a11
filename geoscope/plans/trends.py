"""What stands out: words of a day or a city, set phrases of a language, and days with crowds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoscope.functions.clock import day_number, local_millis
from geoscope.functions.text import lowercase, tokenize
from geoscope.operators.ranking import top_k_per_group
from geoscope.operators.terms import document_terms, filter_terms, term_counts
from geoscope.plans.reports import city_counts, us_cities
from geoscope.sources.workdir import stored


def trending_terms(posts: DataFrame, stop_words: DataFrame, days: int = 7, k: int = 10, min_len: int = 2) -> DataFrame:
    """Per country and UTC date, the k words whose number of users rose most above the ``days`` dates before.

    Dates without the word count as zero, also those before the data begin.
    The rise is divided by the square root of the usual number plus one, so
    that common words need a greater one.  Scores equal to nine decimals rank
    by word, the later one first.
    """
    keys = ["country_code", "day"]
    dated = posts.select("country_code", day_number("utc_time").cast("int").alias("day"), "username", "tweet_text")
    used = filter_terms(document_terms(dated, [*keys, "username"]), stop_words, min_len).distinct()
    users = term_counts(used, keys, "n_users")
    before = Window.partitionBy("country_code", "term").orderBy("day").rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("n_users").over(before), F.lit(0)) / F.lit(float(days))
    scored = users.withColumn("usual", usual).withColumn("score", (F.col("n_users") - F.col("usual")) / F.sqrt(F.col("usual") + 1))
    ranked = top_k_per_group(scored.withColumn("_rounded", F.round("score", 9)), keys, "_rounded", "term", k, "position")
    return ranked.select("country_code", F.date_from_unix_date("day").alias("utc_date"), "term", "n_users", "usual", "score",
                         F.col("position").cast("long").alias("position"))


def log_likelihood_ratio(table: list[list[Column]]) -> Column:
    """How far a 2x2 table of counts is from independent rows and columns; empty cells add nothing."""
    (a, b), (c, d) = table
    total = a + b + c + d
    score = F.lit(0.0)
    for row in table:
        for j, cell in enumerate(row):
            expected = (row[0] + row[1]).cast("double") * (table[0][j] + table[1][j]) / total
            score = score + F.when(cell > 0, cell * F.log(cell / expected)).otherwise(0.0)
    return 2 * score


def distinctive_city_terms(posts: DataFrame, stop_words: DataFrame, country: str = "US", place_type: str = "city", k: int = 10, min_len: int = 2) -> DataFrame:
    """Per city, the k words that most set its posts apart from those of the country's other cities.

    Only words that a greater share of the city's posts hold are considered.
    Counts are posts, not occurrences; case is kept.
    """
    sizes = stored(city_counts(posts, country, place_type).withColumnRenamed("n_posts", "size"), "city_sizes")
    total = F.lit(sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    held = filter_terms(document_terms(us_cities(posts, country, place_type), ["place_name"], lower=False), stop_words, min_len)
    # A word has one row for each city at most.
    counts = (term_counts(held, ["place_name"], "n_posts")
              .withColumn("n_elsewhere", F.sum("n_posts").over(Window.partitionBy("term")) - F.col("n_posts")).join(sizes, "place_name"))
    here, elsewhere, size = F.col("n_posts"), F.col("n_elsewhere"), F.col("size")
    apart = counts.filter(here / size > F.try_divide(elsewhere, total - size))
    scored = apart.withColumn("score", log_likelihood_ratio([[here, size - here], [elsewhere, total - size - elsewhere]]))
    return top_k_per_group(scored, ["place_name"], "score", "term", k).select(
        "place_name", F.col("rank").cast("int").alias("rank"), "term", "n_posts", "n_elsewhere", "score")


def common_phrases(posts: DataFrame, k: int = 100, min_users: int = 2) -> DataFrame:
    """Per language, the k pairs of neighbouring words that stand together far more often than chance.

    An account counts once for each phrase, so repeated posts add nothing.
    Scores equal to six decimals rank by the words.
    """
    words = F.filter(tokenize(lowercase("tweet_text")), lambda t: t != "")
    # The last word has no successor.
    pairs = F.filter(F.arrays_zip(words.alias("first"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("second")), lambda p: p["second"].isNotNull())
    uses = posts.select("language", "username", F.inline(F.array_distinct(pairs)).alias("first", "second")).distinct()
    phrases = stored(uses.groupBy("language", "first", "second").agg(F.count("*").alias("n_users")), "phrases")
    total = lambda name, *keys: phrases.groupBy("language", *keys).agg(F.sum("n_users").alias(name))
    # Most pairs have one user; they only count in the totals.  The last table has one row for each language;
    # handing it to all tasks keeps a language's phrases from meeting in one.
    candidates = (phrases.filter(F.col("n_users") >= min_users).join(total("n_first", "first"), ["language", "first"])
                  .join(total("n_second", "second"), ["language", "second"]).join(F.broadcast(total("n_all")), "language"))
    both, first, second, every = (F.col(c) for c in ("n_users", "n_first", "n_second", "n_all"))
    scored = (candidates.filter(both > first.cast("double") * second / every)
              .withColumn("score", log_likelihood_ratio([[both, first - both], [second - both, every - first - second + both]])))
    order = Window.partitionBy("language").orderBy(F.desc(F.round("score", 6)), "first", "second")
    return (scored.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
            .select("language", "first", "second", "n_users", "score", F.col("position").cast("long").alias("position")))


def local_events(posts: DataFrame, stop_words: DataFrame, weeks: int = 4, min_dates: int = 4, min_score: float = 3.0, min_len: int = 2) -> DataFrame:
    """Places and local dates with far more people posting than on the same weekday in the weeks around, with their leading word.

    Dates on which no place has posts don't count for comparison; a place
    without posts on one that does counts as zero there.
    """
    place = ["country_name", "place_name"]
    keys = [*place, "day"]
    dated = posts.select(*place, day_number(local_millis()).cast("int").alias("day"), "username", "tweet_text").filter("day is not null")
    crowds = stored(dated.select(*keys, "username").distinct().groupBy(*keys).agg(F.count("username").alias("n_users")), "crowds")
    shifts = F.explode(F.array(*(F.lit(7 * w) for w in range(-weeks, weeks + 1) if w))).alias("shift")
    around = lambda table, *columns: table.select("*", shifts).withColumn("day", F.col("day") + F.col("shift")).select(*columns)
    # One row for each date.
    dates = around(crowds.select("day").distinct(), "day").groupBy("day").agg(F.count("*").alias("n_dates")).filter(F.col("n_dates") >= min_dates)
    nearby = around(crowds, *keys, F.lit(0).alias("n_users"), F.col("n_users").alias("n_around"))
    usual = F.col("n_around") / F.col("n_dates")
    events = stored(crowds.withColumn("n_around", F.lit(0)).unionByName(nearby).groupBy(*keys).agg(F.sum("n_users").alias("n_users"), F.sum("n_around").alias("n_around"))
                    .filter("n_users > 0").join(dates, "day").withColumn("usual", usual)
                    .withColumn("score", (F.col("n_users") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).filter(F.col("score") > min_score), "events")
    there = dated.join(events.select(*keys), keys, "left_semi")
    words = term_counts(filter_terms(document_terms(there, [*keys, "username"]), stop_words, min_len).distinct(), keys)
    leading = words.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), F.col("term").alias("term")))["term"].alias("term"))
    return events.join(leading, keys, "left").select(*place, F.date_from_unix_date("day").alias("local_date"), "n_users", "usual", "score", "term")
