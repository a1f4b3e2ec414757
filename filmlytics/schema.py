"""Explicit schemas of the film catalogue and its crawl inputs.

The stored collection is one nested document per film.  Reading it with an
explicit schema (instead of inferring one) keeps every job's plan stable and
lets Parquet prune nested columns down to the leaves a job touches.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COUNTRY = StructType([StructField("country", StringType())])
GENRE = StructType([StructField("genre", StringType())])

FILM_DATA = StructType(
    [
        StructField("filmId", LongType()),
        StructField("nameRu", StringType()),
        StructField("nameEn", StringType()),
        StructField("year", StringType()),
        StructField("filmLength", StringType()),
        StructField("type", StringType()),
        StructField("description", StringType()),
        StructField("countries", ArrayType(COUNTRY)),
        StructField("genres", ArrayType(GENRE)),
        StructField("ratingAgeLimits", IntegerType()),
    ]
)

FILM_RATING = StructType(
    [
        StructField("rating", DoubleType()),
        StructField("ratingVoteCount", IntegerType()),
        StructField("ratingImdb", DoubleType()),
        StructField("ratingImdbVoteCount", IntegerType()),
        StructField("ratingFilmCritics", StringType()),
        StructField("ratingFilmCriticsVoteCount", IntegerType()),
    ]
)

FILM_BUDGET = StructType(
    [
        StructField("budget", StringType()),
        StructField("grossRu", LongType()),
        StructField("grossUsa", LongType()),
        StructField("grossWorld", LongType()),
    ]
)

FILM_REVIEW = StructType(
    [
        StructField("reviewAllCount", IntegerType()),
        StructField("reviewPositiveCount", IntegerType()),
        StructField("reviewNegativeCount", IntegerType()),
        StructField("reviewNeutralCount", IntegerType()),
        StructField("reviewAllPositiveRatio", StringType()),
    ]
)

PERSON = StructType(
    [
        StructField("filmId", LongType()),
        StructField("personId", LongType()),
        StructField("nameRu", StringType()),
        StructField("nameEn", StringType()),
        StructField("description", StringType()),
        StructField("professionText", StringType()),
        StructField("professionKey", StringType()),
        StructField("number", IntegerType()),
    ]
)

# A film document as it travels in dumps and on the arrival stream: no _id.
FILM_DOCUMENT = StructType(
    [
        StructField("data", FILM_DATA),
        StructField("rating", FILM_RATING),
        StructField("budget", FILM_BUDGET),
        StructField("review", FILM_REVIEW),
        StructField("persons", ArrayType(PERSON)),
    ]
)

# The stored collection: the document plus the store's own _id, whose first
# eight hex digits are the load time, so _id order is load order.
FILMS = StructType([StructField("_id", StringType(), False)] + FILM_DOCUMENT.fields)

# The API payload of one film: the document's first three blocks, with the
# free-text facts that the loader throws away.
FILM_PAYLOAD = StructType(
    [
        StructField(
            "data",
            StructType(FILM_DATA.fields + [StructField("facts", ArrayType(StringType()))]),
        ),
        StructField("rating", FILM_RATING),
        StructField("budget", FILM_BUDGET),
    ]
)

STAFF_ENTRY = StructType(
    [
        StructField("staffId", LongType()),
        StructField("nameRu", StringType()),
        StructField("nameEn", StringType()),
        StructField("description", StringType()),
        StructField("professionText", StringType()),
        StructField("professionKey", StringType()),
        StructField("posterUrl", StringType()),
    ]
)

RESPONSES = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("kind", StringType(), False),
        StructField("page", IntegerType()),
        StructField("film_id", LongType()),
        StructField("status", IntegerType(), False),
        StructField("body", StringType(), False),
    ]
)

DUMP_LINES = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

FILM_ARRIVALS = StructType(
    [
        StructField("arrival_id", LongType(), False),
        StructField("batch_id", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("payload", StringType(), False),
    ]
)

RATES = StructType(
    [
        StructField("currency", StringType(), False),
        StructField("usd_per_unit", DoubleType(), False),
    ]
)

TABLE_SCHEMAS = {
    "films": FILMS,
    "responses": RESPONSES,
    "dump_lines": DUMP_LINES,
    "film_arrivals": FILM_ARRIVALS,
    "rates": RATES,
}

__all__ = [
    "COUNTRY",
    "DUMP_LINES",
    "FILMS",
    "FILM_ARRIVALS",
    "FILM_BUDGET",
    "FILM_DATA",
    "FILM_DOCUMENT",
    "FILM_PAYLOAD",
    "FILM_RATING",
    "FILM_REVIEW",
    "GENRE",
    "PERSON",
    "RATES",
    "RESPONSES",
    "STAFF_ENTRY",
    "TABLE_SCHEMAS",
]
