"""Schemas of the stored tables and of the text inputs."""

from pyspark.sql import types as T

GENRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])
GENRES = T.ArrayType(GENRE)
GENRES_DDL = "array<struct<id:string,name:string>>"

HISTORY_ENTRY = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])
HISTORY = T.ArrayType(HISTORY_ENTRY)

RECOMMENDED_MOVIE = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating_avg", T.DoubleType()),
    T.StructField("genres", GENRES),
])
RECOMMENDATIONS = T.ArrayType(RECOMMENDED_MOVIE)

# Text fields of a movie file line, in file order.
MOVIE_FIELDS = [
    "adult", "collection", "budget", "genres", "homepage", "movie_id",
    "imdb_id", "original_language", "original_title", "overview",
    "popularity", "poster_path", "companies", "countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title",
    "video", "vote_average", "vote_count",
]

# Catalog fields taken from a movie line, by position from 0.
MOVIE_POSITIONS = {
    "genres_text": 3,
    "homepage": 4,
    "movie_id": 5,
    "imdb_id": 6,
    "original_language": 7,
    "original_title": 8,
    "overview": 9,
    "poster_path": 11,
    "release_date": 14,
    "tagline": 19,
    "title": 20,
}
# A movie message needs at least this many fields.
MOVIE_MIN_FIELDS = 21

CATALOG_TEXT_COLUMNS = [
    "movie_id", "title", "original_title", "overview", "homepage", "imdb_id",
    "original_language", "poster_path", "release_date", "tagline",
]

CATALOG = T.StructType(
    [T.StructField(c, T.StringType()) for c in CATALOG_TEXT_COLUMNS]
    + [
        T.StructField("rating_count", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("rating_avg", T.DoubleType()),
        T.StructField("genres", GENRES),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("history", HISTORY),
    T.StructField("recommendations", RECOMMENDATIONS),
])
PROFILE_COLUMNS = [f.name for f in PROFILE.fields]

RATING_TEXT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.StringType()),
])

# Landed rating rows of the bulk files.
LANDED_RATINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
    + RATING_TEXT.fields
)

# Landed rows of the bulk movie files.
LANDED_MOVIES = T.StructType([*LANDED_RATINGS.fields[:3], *(T.StructField(c, T.StringType()) for c in MOVIE_FIELDS)])

MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Messages as the streams land them, by day of arrival.
LANDED_MESSAGES = T.StructType([T.StructField("ingest_date", T.DateType()), *MESSAGES.fields])

# The JSON rating event, with the field names the event topic carries.
EVENT_JSON = T.StructType([
    T.StructField("idMovie", T.StringType()),
    T.StructField("idUser", T.StringType()),
    T.StructField("valoration", T.DoubleType()),
    T.StructField("timeValoration", T.StringType()),
    T.StructField("titleMovie", T.StringType()),
])
