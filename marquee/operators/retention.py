"""How long users stay: monthly cohorts by their first rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.times import EPOCH_SECONDS_LIMIT, EPOCH_SECONDS_PATTERN

# Earlier times are small numbers in the wrong field, not dates.
FIRST_SECOND = 10 ** 8


def user_retention(ratings: DataFrame) -> DataFrame:
    """(cohort, months_after, users, active, share) from rows of user_id and rated_at.

    A user's cohort is the UTC month of the user's first rating.  `active` of its `users` rated
    `months_after` months later; months without any have no row.  Times that are no epoch seconds from
    10^8 to below 10^11 are left out.  Repeated ratings change nothing, and very active users are reduced to
    their set of months before the one shuffle by user.
    """
    second = F.substring_index("rated_at", ".", 1).try_cast("bigint")
    readable = F.col("rated_at").rlike(EPOCH_SECONDS_PATTERN) & (second >= FIRST_SECOND) & (second < EPOCH_SECONDS_LIMIT)
    day = F.date_from_unix_date(F.floor(second / 86_400).cast("int"))
    months = (ratings.where(readable).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")))
    after = F.col("month") - F.col("first")
    # One row for each month of a cohort, whatever the number of users.
    users = F.max(F.when(after == 0, F.col("active"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return (active.withColumn("users", users)
            .select(cohort.alias("cohort"), after.alias("months_after"), "users", "active", (F.col("active") / F.col("users")).alias("share")))
