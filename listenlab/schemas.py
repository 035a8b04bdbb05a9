"""Declared schemas of the inputs. Nothing is ever inferred: every text column of the log
and the profile export is read as a nullable string and typed later, in one place."""

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# One row per play, as delivered: no key, repeats allowed.
PLAY_COLUMNS = ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name")
PLAYS = _strings(*PLAY_COLUMNS)

# One row per registered listener as exported; ids are not unique.
PROFILE_COLUMNS = ("id", "gender", "age", "country", "registered")
PROFILES = _strings(*PROFILE_COLUMNS)

# Raw delivered lines of the log, one row per physical line.
LISTEN_LINES = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Lookup tables that turn country text into map codes.
COUNTRY_NAMES = _strings("country_name", "iso_a2")
COUNTRY_CODES = T.StructType([
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("iso_a2", T.StringType(), True),
    T.StructField("iso_a3", T.StringType(), True),
])
WORLD = T.StructType([
    T.StructField("iso_a3", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("continent", T.StringType(), True),
    T.StructField("pop_est", T.LongType(), True),
])
GEOCODE_RESPONSES = _strings("country_name", "response")

# The stored geocoder answer: a list of results with typed address components.
GEOCODER_ANSWER = T.ArrayType(T.StructType([
    T.StructField("types", T.ArrayType(T.StringType()), True),
    T.StructField("address_components", T.ArrayType(T.StructType([
        T.StructField("short_name", T.StringType(), True),
        T.StructField("types", T.ArrayType(T.StringType()), True),
    ])), True),
]))

TABLE_SCHEMAS = {
    "listens": PLAYS,
    "profiles": PROFILES,
    "listen_lines": LISTEN_LINES,
    "country_names": COUNTRY_NAMES,
    "country_codes": COUNTRY_CODES,
    "world": WORLD,
    "geocode_responses": GEOCODE_RESPONSES,
}
