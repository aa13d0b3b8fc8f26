"""The JSON rating event: encoding enriched ratings and decoding messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import EVENT_JSON

# JSON has no NaN or Infinity and no single quotes.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def encode_event(movie_id, user_id, rating, rated_at, title) -> Column:
    """One JSON event; the rating is a number and every other field a string."""
    return F.to_json(F.struct(
        F.col(movie_id).alias("idMovie"),
        F.col(user_id).alias("idUser"),
        F.col(rating).cast("double").alias("valoration"),
        F.col(rated_at).alias("timeValoration"),
        F.col(title).alias("titleMovie"),
    ))


def is_json_object(value) -> Column:
    """True when the text parses as a JSON object, by the standard's quotes and numbers."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.schema_of_variant(F.try_parse_json(v)).startswith("OBJECT"), F.lit(False))


def decode_event(value) -> Column:
    """The event struct (idMovie, idUser, valoration, timeValoration, titleMovie).

    A valoration that is not a JSON number (for example a quoted number)
    decodes to null while the other fields are kept.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, EVENT_JSON, STRICT_JSON)
