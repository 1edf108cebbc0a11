"""Runnable jobs: each takes a session and a folder of Parquet tables.

The folder holds ``geoposts.parquet`` (typed posts), ``post_lines.parquet``
(raw feed lines), ``place_queries.parquet`` (classifier queries) and
``stop_words.parquet`` (the stop list).  Every job returns a DataFrame;
streaming jobs run their stream to the end of the available input, under
a fresh folder inside ``spark.checkpoint.dir``, and return what their sink
holds.
"""

from pyspark.sql import DataFrame, SparkSession

from geoscope.plans import approx, archive, classifier, incremental, maps, quality, reports, timeline, travel, trends, users, words
from geoscope.sources import feed, sinks
from geoscope.sources.tables import query_terms as _query_terms
from geoscope.sources.tables import read_stop_words as _read_stop_words
from geoscope.sources.tables import read_table
from geoscope.streaming import jobs as streams
from geoscope.sources.workdir import new_work_dir, stored
from geoscope.streaming.sources import lines_stream, posts_stream, queries_stream


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geoposts")


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_queries")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _reported(result: DataFrame, job: str, write) -> DataFrame:
    """Stores a result once in a fresh shared folder and writes the report file from the stored table."""
    folder = new_work_dir(result.sparkSession, job)
    result.write.parquet(f"{folder}/table")
    stored = result.sparkSession.read.schema(result.schema).parquet(f"{folder}/table")
    write(stored, f"{folder}/report")
    return stored


# ---- corpus and country reports --------------------------------------------------------------

def corpus_profile(spark, data_dir):
    """Eleven statistics of the whole corpus."""
    return _reported(reports.corpus_profile(_posts(spark, data_dir)), "corpus_profile", reports.write_profile)


def sql_profile(spark, data_dir):
    """The first nine profile statistics from one SQL query over a global temporary view."""
    return reports.sql_profile(_posts(spark, data_dir))


def profile_lines(spark, data_dir):
    """The corpus profile as eleven ``(position, metric, value)`` rows in report order."""
    return _reported(reports.profile_lines(_posts(spark, data_dir)), "profile_lines", reports.write_profile_lines)


def country_profile(spark, data_dir):
    """The corpus profile per exact ``country_name`` (null forms one group)."""
    return reports.country_profile(_posts(spark, data_dir))


def posts_by_country(spark, data_dir):
    """Posts per exact country name, with position by count desc, then name."""
    return _reported(reports.posts_by_country(_posts(spark, data_dir)), "posts_by_country", reports.write_posts_by_country)


def country_centroids(spark, data_dir):
    """Mean latitude and longitude of countries with more than ``more_than`` rows."""
    return _reported(reports.country_centroids(_posts(spark, data_dir)), "country_centroids", reports.write_country_centroids)


def place_centroids(spark, data_dir):
    """Mean position of each (country, place) with more than ``more_than`` rows; namesakes stay apart."""
    return reports.place_centroids(_posts(spark, data_dir))


def local_hour_histogram(spark, data_dir):
    """Posts per (country, local hour); the hour uses each post's own UTC offset."""
    return _reported(reports.local_hour_histogram(_posts(spark, data_dir)), "local_hour_histogram", reports.write_local_hour_histogram)


def city_ranking(spark, data_dir):
    """All cities of a country by post count, with position (count desc, name asc)."""
    return _reported(reports.city_ranking(_posts(spark, data_dir)), "city_ranking", reports.write_city_ranking)


def city_ranking_by_country(spark, data_dir):
    """Cities ranked by posts within every exact country code."""
    return reports.city_ranking_by_country(_posts(spark, data_dir))


def distinct_users_by_city(spark, data_dir):
    """Posts and distinct accounts per city of a country."""
    return reports.distinct_users_by_city(_posts(spark, data_dir))


def language_profile(spark, data_dir):
    """Posts, distinct users and distinct countries per exact language tag."""
    return reports.language_profile(_posts(spark, data_dir))


def posts_by_country_place_type(spark, data_dir):
    """Posts per (country, place type), both exact."""
    return reports.posts_by_country_place_type(_posts(spark, data_dir))


def place_namesakes(spark, data_dir):
    """Place names used with at least two distinct country codes."""
    return reports.place_namesakes(_posts(spark, data_dir))


def text_stats_by_language(spark, data_dir):
    """Post length statistics per exact language tag (UTF-16 units and single-space tokens)."""
    return reports.text_stats_by_language(_posts(spark, data_dir))


def post_text_metrics(spark, data_dir):
    """Per post: UTF-16 length, code-point length and token count of its text."""
    return reports.post_text_metrics(_posts(spark, data_dir))


# ---- time --------------------------------------------------------------------------------------

def local_hour_share(spark, data_dir):
    """Posts per (country, local hour) as a share of the country's posts."""
    return timeline.local_hour_share(_posts(spark, data_dir))


def peak_local_hour(spark, data_dir):
    """Per country, the local hour with the most posts (smallest hour on ties)."""
    return timeline.peak_local_hour(_posts(spark, data_dir))


def weekday_hour_histogram(spark, data_dir):
    """Posts per (country, local weekday 1=Monday..7, local hour)."""
    return timeline.weekday_hour_histogram(_posts(spark, data_dir))


def city_local_hour_histogram(spark, data_dir):
    """Posts per (city, local hour) for a country's cities."""
    return timeline.city_local_hour_histogram(_posts(spark, data_dir))


def daily_posts_by_country(spark, data_dir):
    """Posts per (country, UTC calendar date)."""
    return timeline.daily_posts_by_country(_posts(spark, data_dir))


def time_span_by_country(spark, data_dir):
    """First and last stored time per country, and rows timed before 2000."""
    return timeline.time_span_by_country(_posts(spark, data_dir))


# ---- accounts and quality ----------------------------------------------------------------------

def user_activity_ranking(spark, data_dir):
    """The k most active accounts with their distinct places and countries."""
    return users.user_activity_ranking(_posts(spark, data_dir))


def posts_per_user_histogram(spark, data_dir):
    """How many accounts made each number of posts."""
    return users.posts_per_user_histogram(_posts(spark, data_dir))


def user_home_country(spark, data_dir):
    """Per account, the country it posts from most, and the share of its posts there."""
    return users.user_home_country(_posts(spark, data_dir))


def user_travel_report(spark, data_dir):
    """Accounts posting from at least two distinct country codes (codes compared exactly)."""
    return users.user_travel_report(_posts(spark, data_dir))


def dedup_posts(spark, data_dir):
    """One row per distinct post (all 13 columns, nulls equal) with its number of copies."""
    return quality.dedup_posts(_posts(spark, data_dir))


def duplicate_summary(spark, data_dir):
    """Rows, distinct rows, repeats and rows that occur more than once, from one aggregation."""
    return quality.duplicate_summary(_posts(spark, data_dir))


def copied_texts(spark, data_dir):
    """Wordings that several accounts post, mentions and links aside."""
    return quality.copied_texts(_posts(spark, data_dir))


# ---- maps and movement -------------------------------------------------------------------------

def map_tiles(spark, data_dir):
    """Posts and accounts of every tile of a zoomable world map."""
    return maps.map_tiles(_posts(spark, data_dir))


def activity_areas(spark, data_dir):
    """Connected areas of dense posting, found from coordinates alone."""
    return maps.activity_areas(_posts(spark, data_dir))


def city_flows(spark, data_dir):
    """How often accounts move from one US city to another."""
    return travel.city_flows(_posts(spark, data_dir))


def city_catchment(spark, data_dir):
    """Posts of each US city, and posts of other place types nearest to it."""
    return travel.city_catchment(_posts(spark, data_dir))


# ---- words --------------------------------------------------------------------------------------

def top_terms(spark, data_dir):
    """The k commonest lower-cased words of a country's posts (any place type)."""
    return _reported(words.top_terms(_posts(spark, data_dir), _stops(spark, data_dir)), "top_terms", words.write_top_terms)


def top_city_terms(spark, data_dir):
    """The busiest cities, each with its post count and its k commonest words."""
    return _reported(words.top_city_terms(_posts(spark, data_dir), _stops(spark, data_dir)), "top_city_terms", lambda top, path: words.write_city_term_lines(words.city_term_lines(top), path))


def top_city_terms_lowercase(spark, data_dir):
    """The busiest cities with their k commonest words, text lower-cased first."""
    return words.top_city_terms(_posts(spark, data_dir), _stops(spark, data_dir), lower=True)


def city_term_lines(spark, data_dir):
    """One tab-separated line per city of a busiest-city word report."""
    return _reported(words.city_term_lines(words.top_city_terms(_posts(spark, data_dir), _stops(spark, data_dir))), "city_term_lines", words.write_city_term_lines)


def top_terms_by_country(spark, data_dir):
    """The k commonest lower-cased words of every exact country code."""
    return words.top_terms_by_country(_posts(spark, data_dir), _stops(spark, data_dir))


def top_terms_per_city(spark, data_dir):
    """The k commonest words of every city, ranked by (n, term) descending."""
    return words.top_terms_per_city(_posts(spark, data_dir), _stops(spark, data_dir))


def city_term_frequencies(spark, data_dir):
    """Occurrences per (city, term) for a country's cities; case kept by default."""
    return words.city_term_frequencies(_posts(spark, data_dir), _stops(spark, data_dir))


def term_frequencies(spark, data_dir):
    """Occurrences of every surviving term over all posts."""
    return words.term_frequencies(_posts(spark, data_dir), _stops(spark, data_dir))


def vocabulary_by_country(spark, data_dir):
    """Per country: distinct surviving lower-cased words and their total occurrences."""
    return words.vocabulary_by_country(_posts(spark, data_dir), _stops(spark, data_dir))


def term_document_frequency(spark, data_dir):
    """Per lower-cased token, the number of posts containing it (no stop list or length filter)."""
    return words.term_document_frequency(_posts(spark, data_dir))


def post_terms(spark, data_dir):
    """One row per token occurrence of every post, case kept, with its 0-based index."""
    return words.post_terms(_posts(spark, data_dir))


def trending_terms(spark, data_dir):
    """Per country and day, the ten words whose use rose most above the week before."""
    return trends.trending_terms(_posts(spark, data_dir), _stops(spark, data_dir))


def distinctive_city_terms(spark, data_dir):
    """The ten words that most set each US city apart from the others."""
    return trends.distinctive_city_terms(_posts(spark, data_dir), _stops(spark, data_dir))


def hashtag_ranking(spark, data_dir):
    """The k commonest hashtags of every exact country code."""
    return words.hashtag_ranking(_posts(spark, data_dir))


def read_stop_words(spark, data_dir):
    """The stop list as a set of exact entries."""
    return _read_stop_words(_stops(spark, data_dir))


# ---- classifier ---------------------------------------------------------------------------------

def classify_place(spark, data_dir):
    """The winning place(s) of each query under unsmoothed naive Bayes trained on all posts."""
    return _reported(classifier.classify_place(_posts(spark, data_dir), _queries(spark, data_dir)), "classify_place", lambda answers, path: classifier.write_predictions(classifier.prediction_lines(answers), path))


def classify_place_lowercase_query(spark, data_dir):
    """As classify_place, with query words lower-cased like the training text."""
    return classifier.classify_place(_posts(spark, data_dir), _queries(spark, data_dir), lowercase_query=True)


def classify_country(spark, data_dir):
    """The winning country (or tied countries) of each query."""
    return classifier.classify_country(_posts(spark, data_dir), _queries(spark, data_dir))


def classify_us_city(spark, data_dir):
    """Places of one country's cities, trained only on those cities' posts."""
    return classifier.classify_us_city(_posts(spark, data_dir), _queries(spark, data_dir))


def place_scores(spark, data_dir):
    """Every class with a positive score for each query, trained on all given posts."""
    return classifier.place_scores(_posts(spark, data_dir), _queries(spark, data_dir))


def classify_place_top_n(spark, data_dir):
    """The ten most likely places of each query with their log scores."""
    return classifier.top_places(_posts(spark, data_dir), _queries(spark, data_dir))


def best_score(spark, data_dir):
    """Per answered query, the best log score and how many classes tie at it."""
    return classifier.best_score(_posts(spark, data_dir), _queries(spark, data_dir))


def matched_query_terms(spark, data_dir):
    """Per query and class that has seen at least one query token: tokens seen and query size."""
    return classifier.matched_query_terms(_posts(spark, data_dir), _queries(spark, data_dir))


def query_vocabulary_coverage(spark, data_dir):
    """Per query: its token count, how many occur in the training text, and the unknown ones."""
    return classifier.query_vocabulary_coverage(_posts(spark, data_dir), _queries(spark, data_dir))


def query_terms(spark, data_dir):
    """The distinct tokens of each query, merged over its lines, with the query's token count."""
    return _query_terms(_queries(spark, data_dir))


def place_priors(spark, data_dir):
    """Rows per class, the table's row count and their ratio."""
    return classifier.class_priors(_posts(spark, data_dir))


def place_term_doc_freq(spark, data_dir):
    """Rows of each class whose lower-cased text holds each token: ``(class, term, doc_freq)``."""
    model = new_work_dir(spark, "place_model")
    classifier.save_model(classifier.fit(_posts(spark, data_dir)), model)
    return classifier.load_model(spark, model).doc_freq


def prediction_lines(spark, data_dir):
    """One line per answered query: tied classes ascending, tab-separated, then the score."""
    return _reported(classifier.prediction_lines(classifier.classify_place(_posts(spark, data_dir), _queries(spark, data_dir))), "prediction_lines", classifier.write_predictions)


def place_classifier_evaluation(spark, data_dir):
    """Held-out accuracy of the place classifier."""
    return classifier.place_classifier_evaluation(_posts(spark, data_dir))


def place_classifier_evaluation_by_country(spark, data_dir):
    """Held-out accuracy of the place classifier per true country."""
    return classifier.place_classifier_evaluation_by_country(_posts(spark, data_dir))


# ---- feed ingest ----------------------------------------------------------------------------------

def ingest_post_lines(spark, data_dir):
    """Typed posts from the good lines; bad lines are dropped."""
    out = new_work_dir(spark, "ingest_post_lines")
    feed.write_ingest(_lines(spark, data_dir), out)
    return feed.read_ingested_posts(spark, out)


def read_posts_strict(spark, data_dir):
    """Typed posts, failing the job on the first bad line."""
    return feed.read_posts_strict(_lines(spark, data_dir))


def check_post_lines(spark, data_dir):
    """One row: ``n_lines``, ``n_good``, ``n_short``, ``n_bad_number``."""
    return feed.check_post_lines(_lines(spark, data_dir))


def quarantine_post_lines(spark, data_dir):
    """Every bad line, unchanged, with its field count, reason and failing field."""
    return feed.quarantine_post_lines(_lines(spark, data_dir))


def export_post_lines(spark, data_dir):
    """Typed posts as raw feed lines: 13 fields joined by tabs, null as an empty field."""
    out = new_work_dir(spark, "export_post_lines")
    posts = _posts(spark, data_dir)
    sinks.write_post_lines(posts, out)
    return spark.read.text(out, lineSep="\n").toDF(*sinks.export_post_lines(posts).columns)


def incremental_posts_by_country(spark, data_dir):
    """Posts per country, stored as one batch for the posts and one for the feed; a batch stored twice counts once."""
    store = new_work_dir(spark, "incremental_posts_by_country")
    incremental.store_batch(_posts(spark, data_dir), store, "posts")
    for _ in range(2):
        incremental.store_batch(feed.ingest_post_lines(_lines(spark, data_dir)), store, "feed")
    return incremental.read_counts(spark, store)


def merge_post_archive(spark, data_dir):
    """The dated post archive after a feed is merged into it; bad lines go to a quarantine table."""
    work = new_work_dir(spark, "merge_post_archive")
    archive.merge_posts(spark, f"{work}/archive", _posts(spark, data_dir))
    feed.write_ingest(_lines(spark, data_dir), f"{work}/feed")
    archive.merge_posts(spark, f"{work}/archive", feed.read_ingested_posts(spark, f"{work}/feed"))
    return archive.read_archive(spark, f"{work}/archive")


def clean_posts(spark, data_dir):
    """The repaired posts without repeats, written as a typed table."""
    return stored(quality.clean_posts(_posts(spark, data_dir)), "clean_posts")


# ---- movement, phrases and events ---------------------------------------------------------------

def city_posting_rhythm(spark, data_dir):
    """Posts per US city, local weekday and local hour."""
    return timeline.city_posting_rhythm(_posts(spark, data_dir))


def implausible_travel(spark, data_dir):
    """Neighbouring posts of an account too far apart for the time between them."""
    return travel.implausible_travel(_posts(spark, data_dir))


def trips_abroad(spark, data_dir):
    """Trips, visitors and mean days from each home country to each other country."""
    return travel.trips_abroad(_posts(spark, data_dir))


def common_phrases(spark, data_dir):
    """The hundred most strongly bound word pairs of each language."""
    return trends.common_phrases(_posts(spark, data_dir))


def local_events(spark, data_dir):
    """Places and dates with far more people posting than usual, and their leading word."""
    return trends.local_events(_posts(spark, data_dir), _stops(spark, data_dir))


# ---- sketches -----------------------------------------------------------------------------------

def approx_corpus_profile(spark, data_dir):
    """The corpus profile with sketched distinct counts; all other values exact."""
    return approx.approx_corpus_profile(_posts(spark, data_dir))


def approx_distinct_users_by_country(spark, data_dir):
    """Exact posts and sketched distinct accounts per country."""
    return approx.approx_distinct_users_by_country(_posts(spark, data_dir))


def approx_top_terms(spark, data_dir):
    """The k commonest lower-cased words of a country's posts from a frequent-items sketch."""
    return approx.approx_top_terms(_posts(spark, data_dir), _stops(spark, data_dir))


def approx_city_ranking(spark, data_dir):
    """Busy cities of a country with estimated post counts, from a frequent-items sketch."""
    return approx.approx_city_ranking(_posts(spark, data_dir))


# ---- streaming ----------------------------------------------------------------------------------

def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_posts_by_country(spark, data_dir):
    """Running posts per country over the posts read as a stream; returns the final ranking."""
    work = new_work_dir(spark, "stream_posts_by_country")
    _await(streams.posts_by_country(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                                    f"{work}/checkpoint"))
    return streams.read_posts_by_country(spark, f"{work}/out")


def stream_local_hour_histogram(spark, data_dir):
    """Running posts per country and local hour over the posts read as a stream."""
    work = new_work_dir(spark, "stream_local_hour_histogram")
    _await(streams.local_hour_histogram(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                                        f"{work}/checkpoint"))
    return streams.read_local_hour_histogram(spark, f"{work}/out")


def stream_city_ranking(spark, data_dir):
    """Running posts per US city over the posts read as a stream; returns the final ranking."""
    work = new_work_dir(spark, "stream_city_ranking")
    _await(streams.city_ranking(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                                f"{work}/checkpoint"))
    return streams.read_city_ranking(spark, f"{work}/out")


def stream_top_terms(spark, data_dir):
    """Running ten commonest US words over the posts read as a stream."""
    work = new_work_dir(spark, "stream_top_terms")
    _await(streams.top_terms(posts_stream(spark, _path(data_dir, "geoposts")), _stops(spark, data_dir),
                             f"{work}/out", f"{work}/checkpoint"))
    return streams.read_top_terms(spark, f"{work}/out")


def stream_corpus_profile(spark, data_dir):
    """The corpus profile with exact distinct counts, maintained over the posts read as a stream."""
    work = new_work_dir(spark, "stream_corpus_profile")
    _await(*streams.corpus_profile(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                                   f"{work}/checkpoint"))
    return streams.read_corpus_profile(spark, f"{work}/out")


def stream_dedup_posts(spark, data_dir):
    """Each distinct post once, from the posts read as a stream."""
    work = new_work_dir(spark, "stream_dedup_posts")
    _await(streams.dedup_posts(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                               f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_hourly_post_counts(spark, data_dir):
    """Posts per country in one-hour event-time windows closed by a watermark."""
    work = new_work_dir(spark, "stream_hourly_post_counts")
    _await(streams.hourly_post_counts(posts_stream(spark, _path(data_dir, "geoposts")), f"{work}/out",
                                      f"{work}/checkpoint"))
    return streams.read_hourly_post_counts(spark, f"{work}/out")


def stream_ingest_post_lines(spark, data_dir):
    """Typed posts from the feed lines read as a stream, with bad lines quarantined."""
    work = new_work_dir(spark, "stream_ingest_post_lines")
    _await(streams.ingest_post_lines(lines_stream(spark, _path(data_dir, "post_lines")), f"{work}/out",
                                     f"{work}/checkpoint"))
    return streams.read_ingested(spark, f"{work}/out")


def stream_classify_queries(spark, data_dir):
    """Answers to the queries read as a stream, against a model trained once on all posts."""
    work = new_work_dir(spark, "stream_classify_queries")
    classifier.save_model(classifier.fit(_posts(spark, data_dir)), f"{work}/model")
    _await(streams.classify_queries(queries_stream(spark, _path(data_dir, "place_queries")), f"{work}/model",
                                    f"{work}/out", f"{work}/checkpoint"))
    return streams.read_answers(spark, f"{work}/out")
