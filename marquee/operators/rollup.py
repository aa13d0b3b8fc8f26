"""The minute rollup of rating events and the queries it answers.

The rollup keeps one row per (minute, movie_id, title, user_id) with the
event count, rating min/max/sum/count and HLL sketches of the distinct users
and movies.  Every metric is mergeable, so partial rollups written by
different batches, days or streams combine with `merge_rollup` in any
grouping and order, and readers never need the raw events again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import floor_hour, in_intervals, parse_interval, utc_date

# The dimensions of the rollup, after its minute.
ROLLUP_DIMENSIONS = ["movie_id", "title", "user_id"]
# HLL precision: 2^14 buckets, about 0.8% standard error, exact for small sets.
HLL_LG_K = 14
# Default interval of the top-N queries, half-open and UTC.
DEFAULT_INTERVALS = ("2008-03-02T11:00:00/2017-03-02T11:30:00",)
DEFAULT_TOP_N = 1000


def id_sketch(column: str) -> Column:
    """A distinct-count sketch of ids.  A sketch skips empty text, so ids get a prefix; nulls stay out."""
    return F.hll_sketch_agg(F.concat(F.lit("id:"), F.col(column)), HLL_LG_K)


def minute_rollup(events: DataFrame) -> DataFrame:
    """Pre-aggregate timed events by minute, movie, title and user.

    Null dimension values group together.  Partial aggregation runs before the
    shuffle, so a hot movie or user costs one row per task and key.
    """
    return events.groupBy("minute", *ROLLUP_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("views"),
        F.min("rating").alias("rating_min"),
        F.max("rating").alias("rating_max"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
        id_sketch("user_id").alias("users_hll"),
        id_sketch("movie_id").alias("movies_hll"),
    )


def event_rows(events: DataFrame) -> DataFrame:
    """Timed events shaped as rollup rows of one event each, without sketches.

    Queries that only add views or combine rating metrics read these
    directly, in one aggregation, with the same result as going through
    the stored rollup.
    """
    return events.select(
        "minute", *ROLLUP_DIMENSIONS,
        F.lit(1).cast("bigint").alias("views"),
        F.col("rating").alias("rating_min"),
        F.col("rating").alias("rating_max"),
        F.col("rating").alias("rating_sum"),
        F.col("rating").isNotNull().cast("bigint").alias("rating_count"),
    )


def merge_rollup(rollup: DataFrame, *keys) -> DataFrame:
    """Merge rollup rows by the given key columns.

    Counts and sums add, minima and maxima combine, sketches union.
    Keys may be column names or Columns (for example a coarser time floor).
    """
    return rollup.groupBy(*keys).agg(
        F.sum("views").alias("views"),
        F.min("rating_min").alias("rating_min"),
        F.max("rating_max").alias("rating_max"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
        F.hll_union_agg("users_hll").alias("users_hll"),
        F.hll_union_agg("movies_hll").alias("movies_hll"),
    )


def estimate(sketch) -> Column:
    """The rounded distinct-count estimate of a merged sketch."""
    return F.hll_sketch_estimate(F.col(sketch) if isinstance(sketch, str) else sketch)


def within_intervals(rollup: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """Rollup rows whose minute lies in any half-open UTC interval.

    A plain range predicate on `minute`, so Parquet statistics skip row
    groups of a rollup stored sorted by minute.  A stored rollup that is
    partitioned by UTC `month` (yyyy-MM) also gets the matching month range,
    so month folders outside the intervals are never listed or read.
    """
    cond = in_intervals(F.col("minute"), intervals)
    if "month" in rollup.columns:
        months = F.lit(False)
        for iv in intervals:
            start, end = parse_interval(iv) if isinstance(iv, str) else iv
            months = months | F.col("month").between(F.lit(start.strftime("%Y-%m")), F.lit(end.strftime("%Y-%m")))
        cond = months & cond
    return rollup.where(cond)


def views_by(rollup: DataFrame, dimension: str) -> DataFrame:
    """Total views per value of one dimension, nulls left out."""
    return (rollup.where(F.col(dimension).isNotNull())
            .groupBy(dimension).agg(F.sum("views").alias("views")))


def top_n(totals: DataFrame, dimension: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n values with the most views; ties by ascending binary value.

    Planned as a per-partition top-n followed by one merge of at most
    n rows per partition (TakeOrderedAndProject), never a global sort.
    """
    return totals.orderBy(F.desc("views"), F.asc(dimension)).limit(n)


def top_movies(rollup: DataFrame, intervals=DEFAULT_INTERVALS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n movies with the most rating events inside the intervals."""
    return top_n(views_by(within_intervals(rollup, intervals), "movie_id"), "movie_id", n)


def top_users(rollup: DataFrame, intervals=DEFAULT_INTERVALS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n users with the most rating events inside the intervals."""
    return top_n(views_by(within_intervals(rollup, intervals), "user_id"), "user_id", n)


def hourly_by_movie(rollup: DataFrame) -> DataFrame:
    """The rollup merged to (hour, movie_id); a null movie is a value of its own."""
    return (merge_rollup(rollup, floor_hour("minute").alias("hour"), "movie_id")
            .select("hour", "movie_id", "views", "rating_min", "rating_max", "rating_sum"))


def distinct_per_day(rollup: DataFrame, dimension: str, sketch: str, name: str) -> DataFrame:
    """Per UTC day with a non-null value: the sketch estimate and the exact distinct count.

    Both come from one aggregation of the rollup: the estimate merges the
    stored sketches, and because the counted value is a rollup dimension the
    exact count is a distinct count over rollup rows.
    """
    rows = rollup.where(F.col(dimension).isNotNull()).withColumn("day", utc_date("minute"))
    return rows.groupBy("day").agg(estimate(F.hll_union_agg(sketch)).alias(name),
                                   F.count_distinct(dimension).alias("exact_" + name))


def hourly_series(events: DataFrame) -> DataFrame:
    """Hourly views, rating sum and approximate distinct users and movies, from timed events.

    One aggregation; the sketches equal those `views_timeseries` merges from
    a stored rollup, since an HLL sketch does not depend on merge order.
    """
    return (events.groupBy(floor_hour("minute").alias("hour"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
                 estimate(id_sketch("user_id")).alias("users"),
                 estimate(id_sketch("movie_id")).alias("movies")))


def views_timeseries(rollup: DataFrame) -> DataFrame:
    """Hourly views, rating sum and approximate distinct users and movies, from a stored rollup."""
    return (merge_rollup(rollup, floor_hour("minute").alias("hour"))
            .select("hour", "views",
                    F.coalesce(F.col("rating_sum"), F.lit(0.0)).alias("rating_sum"),
                    estimate("users_hll").alias("users"),
                    estimate("movies_hll").alias("movies")))


def movie_interval_stats(rollup: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """Per movie inside the intervals: views, rating range and mean, distinct raters.

    `users` merges the stored user sketches; `exact_users` counts distinct
    user ids of the rollup rows.
    """
    rows = within_intervals(rollup, intervals).where(F.col("movie_id").isNotNull())
    merged = rows.groupBy("movie_id").agg(
        F.sum("views").alias("views"),
        F.min("rating_min").alias("rating_min"),
        F.max("rating_max").alias("rating_max"),
        (F.sum("rating_sum") / F.when(F.sum("rating_count") > 0, F.sum("rating_count"))).alias("rating_avg"),
        estimate(F.hll_union_agg("users_hll")).alias("users"),
        F.count_distinct("user_id").alias("exact_users"),
    )
    return merged


def titles_per_movie(rollup: DataFrame) -> DataFrame:
    """(movie_id, title, views) for movies seen under at least two titles.

    A null title counts as one title.  Titles per movie are few, so the
    per-movie title count is a window over already-merged rows.
    """
    per_title = rollup.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "title").agg(
        F.sum("views").alias("views"))
    w = Window.partitionBy("movie_id")
    return (per_title.withColumn("_titles", F.count(F.lit(1)).over(w))
            .where(F.col("_titles") >= 2).drop("_titles"))


def rating_distribution(events: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """(movie_id, rating, events): how often each numeric rating was given to
    each movie inside the intervals.

    Ratings are not a rollup dimension, so this reads timed events; the
    aggregation is partial before its shuffle, so a hot movie costs one row
    per task and rating value.
    """
    rows = within_intervals(events, intervals).where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("events"))


def monthly_charts(rollup: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """(month, position, movie_id, views, previous): each month's n most viewed movies.

    `previous` is the movie's position in the calendar month before, null when it was not
    among that month's first n.  Ties go to the lower movie_id.  Months are ranked side by
    side, and each task keeps n movies of a month at most.
    """
    views = rollup.where(F.col("movie_id").isNotNull()).groupBy("month", "movie_id").agg(F.sum("views").alias("views"))
    order = Window.partitionBy("month").orderBy(F.desc("views"), "movie_id")
    charts = views.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    previous = charts.select(following.alias("month"), "movie_id", F.col("position").alias("previous"))
    return charts.join(previous, ["month", "movie_id"], "left").select("month", "position", "movie_id", "views", "previous")


def genre_trends(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(month, genre, views, users, rating_avg, share): how popular each genre was in each month.

    An event counts once for each distinct genre name of its movie, or for the null genre when
    the movie has none or is unknown.  `share` is out of the month's events, each counted once, so
    the shares of a month can exceed 1 together.  `users` are exact distinct user ids.

    Events are added up by movie and user before they meet the catalog, so a much-rated
    movie brings a row for each user, not for each event.
    """
    names = F.array_distinct(F.filter(F.transform("genres", lambda g: g["name"]), lambda name: name.isNotNull()))
    counted = events.groupBy(F.date_format(utc_date("minute"), "yyyy-MM").alias("month"), "movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"))
    by_genre = counted.join(catalog.select("movie_id", names.alias("names")), "movie_id", "left").select(
        "month", "user_id", "views", "rating_sum", "rating_count", F.posexplode_outer("names").alias("place", "genre"))
    # The first genre of an event stands for the event in the month's total.
    once = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("views")).otherwise(0)
    by_user = by_genre.groupBy("month", "genre", "user_id").agg(
        *(F.sum(c).alias(c) for c in ("views", "rating_sum", "rating_count")), F.sum(once).alias("once"))
    totals = by_user.groupBy("month", "genre").agg(
        *(F.sum(c).alias(c) for c in ("views", "rating_sum", "rating_count", "once")), F.count("user_id").alias("users"))
    month_views = F.sum("once").over(Window.partitionBy("month"))
    return totals.select("month", "genre", "views", "users",
                         (F.col("rating_sum") / F.when(F.col("rating_count") > 0, F.col("rating_count"))).alias("rating_avg"),
                         (F.col("views") / month_views).alias("share"))
