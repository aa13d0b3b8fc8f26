"""Rating events: enrichment with titles, JSON encoding and decoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import decode_event, encode_event, epoch_seconds_ts, floor_minute, is_json_object


def title_lookup(catalog: DataFrame) -> DataFrame:
    """(movie_id, catalog_title): the lookup side of title enrichment."""
    return catalog.select("movie_id", F.col("title").alias("catalog_title"))


def enrich_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog title of each rating's exact movie_id.

    An unknown movie, or a catalog title that is null, falls back to the
    movie id itself; an empty title is kept.  The catalog is unique on
    movie_id, so this is a left equi-join that never multiplies ratings;
    Catalyst and AQE broadcast the catalog when its measured size allows and
    fall back to a shuffle join when it does not.
    """
    titles = title_lookup(catalog)
    return (
        ratings.join(titles, "movie_id", "left")
        .withColumn("title", F.coalesce(F.col("catalog_title"), F.col("movie_id")))
        .drop("catalog_title")
    )


def encode_events(enriched: DataFrame, *, keep=()) -> DataFrame:
    """Enriched ratings as JSON events in an `event` column."""
    return enriched.select(*keep, encode_event("movie_id", "user_id", "rating", "rated_at", "title").alias("event"))


def _string_field(e, name: str, strict: bool):
    """A decoded text field; with `strict`, null unless the raw value holds a JSON string there."""
    if not strict:
        return e[name]
    return F.when(F.col("value").rlike('"%s"\\s*:\\s*"' % name), e[name])


def _decode(messages: DataFrame, strict_strings: bool, strict_time: bool, require_object: bool) -> DataFrame:
    keep = [c for c in messages.columns if c != "value"]
    e = decode_event("value")
    rows = messages.where(is_json_object("value")) if require_object else messages
    return (
        rows.select(*keep,
                    _string_field(e, "idMovie", strict_strings).alias("movie_id"),
                    _string_field(e, "idUser", strict_strings).alias("user_id"),
                    e["valoration"].alias("rating"),
                    _string_field(e, "timeValoration", strict_time).alias("rated_at"),
                    _string_field(e, "titleMovie", strict_strings).alias("title"))
        .withColumn("ts", epoch_seconds_ts("rated_at"))
    )


def decode_events(messages: DataFrame, strict_strings: bool = False) -> DataFrame:
    """Event messages that parse as JSON objects, as typed columns.

    Ids, time and title are taken as text; rating is the valoration when it
    is a JSON number, else null; ts is the time read as epoch seconds.  With
    `strict_strings`, a text field given as a JSON number, boolean or object
    decodes to null instead of its text (one extra pattern test per field).
    """
    return _decode(messages, strict_strings, strict_strings, require_object=True)


def timed_events(messages: DataFrame, strict_strings: bool = False) -> DataFrame:
    """Decoded events with a readable time, plus their UTC minute.

    With `strict_strings`, ids and titles that are not JSON strings count as missing.

    Parsed once: `from_json` yields no fields for anything but a JSON
    object (arrays, scalars, truncated text), so requiring a readable time
    already keeps objects only, without a separate validity parse.
    """
    return (_decode(messages, strict_strings, strict_time=False, require_object=False)
            .where(F.col("ts").isNotNull()).withColumn("minute", floor_minute("ts")))
