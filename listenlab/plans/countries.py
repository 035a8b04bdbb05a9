"""Country reports and the tables behind the users and plays maps.

Counts are first reduced to one row per raw country text, so every later step (name
matching, code lookups, the world list) works on a few hundred rows however large the
log is. The lookup tables are bounded by the number of countries and are broadcast.

Two resolvers turn country text into alpha-2 codes: a caller-supplied name table
(matched after stripping white space and lower-casing) and stored geocoder answers
(matched on the exact text). Alpha-2 codes map to alpha-3 by the first listed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.geocode import country_code_from_answer
from listenlab.functions.text import country_key, quoted_pair_line
from listenlab.operators.aggregates import count_rows, not_null, top_n_per_group
from listenlab.operators.joins import attach_bounded, with_profiles
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables


# Counts per raw country text ----------------------------------------------------------

def users_by_country(profiles: DataFrame) -> DataFrame:
    """Profile rows per raw country text; NULL country is one group."""
    return count_rows(profiles, "country", "users")


def plays_by_country(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays per listener country text: plays are counted per user first, then matched
    to every profile row of that user; users without a profile are not counted."""
    per_user = count_rows(not_null(plays, "user_id"), "user_id")
    matched = with_profiles(per_user, profiles, keep=("country",))
    return matched.groupBy("country").agg(F.sum("plays").cast("long").alias("plays"))


def country_count_lines(counts: DataFrame, count_col: str = "users") -> DataFrame:
    """``"country", "count"`` lines, NULL country written as None, text unescaped."""
    return counts.select(quoted_pair_line(F.col("country"), F.col(count_col)).alias("line"))


# Code resolution -------------------------------------------------------------------------

def alpha2_to_alpha3(country_codes: DataFrame) -> DataFrame:
    """One alpha-3 code per alpha-2 code: the row with the smallest ``pos`` wins."""
    return country_codes.groupBy("iso_a2").agg(F.min_by("iso_a3", "pos").alias("iso_a3"))


def name_table(country_names: DataFrame) -> DataFrame:
    """Name table keyed by the normalised name (one code per key)."""
    return (country_names.select(country_key("country_name").alias("_key"), "iso_a2")
            .groupBy("_key").agg(F.min("iso_a2").alias("iso_a2")))


def country_to_alpha2(profiles: DataFrame, country_names: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw country text with its alpha-2 code, NULL on a miss."""
    countries = profiles.where(F.col("country").isNotNull()).select("country").distinct()
    keyed = countries.withColumn("_key", country_key("country"))
    return attach_bounded(keyed, name_table(country_names), "_key", "left").select("country", "iso_a2")


def geocode_country_codes(responses: DataFrame) -> DataFrame:
    """Alpha-2 code extracted from each stored geocoder answer."""
    return responses.select("country_name", country_code_from_answer("response").alias("iso_a2"))


def _resolve_by_names(counts: DataFrame, country_names: DataFrame) -> DataFrame:
    keyed = counts.withColumn("_key", country_key("country"))
    return attach_bounded(keyed, name_table(country_names), "_key", "left").drop("_key")


def _resolve_by_geocoder(counts: DataFrame, responses: DataFrame) -> DataFrame:
    codes = geocode_country_codes(responses).withColumnRenamed("country_name", "country")
    # The answers grow with the texts that people type, so Spark measures them first.
    return counts.join(codes, "country", "left")


def map_table(counts: DataFrame, value: str, world: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sum ``value`` per alpha-3 code of resolved rows (``iso_a2`` set) and zero-fill
    every country of the world list; codes missing from the list drop out."""
    per_a3 = (attach_bounded(counts.where(F.col("iso_a2").isNotNull()), alpha2_to_alpha3(country_codes), "iso_a2")
              .groupBy("iso_a3").agg(F.sum(value).cast("long").alias(value)))
    return (attach_bounded(world.select("iso_a3"), per_a3, "iso_a3", "left")
            .select("iso_a3", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))


def users_map_table(profiles: DataFrame, country_names: DataFrame, country_codes: DataFrame,
                    world: DataFrame) -> DataFrame:
    return map_table(_resolve_by_names(users_by_country(profiles), country_names), "users", world, country_codes)


def plays_map_table(plays: DataFrame, profiles: DataFrame, country_names: DataFrame,
                    country_codes: DataFrame, world: DataFrame) -> DataFrame:
    return map_table(_resolve_by_names(plays_by_country(plays, profiles), country_names),
                     "plays", world, country_codes)


def users_map_table_geocoded(profiles: DataFrame, responses: DataFrame, country_codes: DataFrame,
                             world: DataFrame) -> DataFrame:
    return map_table(_resolve_by_geocoder(users_by_country(profiles), responses), "users", world, country_codes)


def plays_map_table_geocoded(plays: DataFrame, profiles: DataFrame, responses: DataFrame,
                             country_codes: DataFrame, world: DataFrame) -> DataFrame:
    return map_table(_resolve_by_geocoder(plays_by_country(plays, profiles), responses),
                     "plays", world, country_codes)


def unmatched_countries(profiles: DataFrame, country_names: DataFrame, country_codes: DataFrame,
                        world: DataFrame) -> DataFrame:
    """Raw country texts that never reach a map country, with their users and the step
    that fails: 'missing', 'no name', 'no alpha-3' or 'not on map'."""
    resolved = _resolve_by_names(users_by_country(profiles), country_names)
    with_a3 = attach_bounded(resolved, alpha2_to_alpha3(country_codes), "iso_a2", "left")
    on_map = world.select("iso_a3", F.lit(True).alias("_on_map"))
    checked = attach_bounded(with_a3, on_map, "iso_a3", "left")
    reason = (F.when(F.col("country").isNull(), F.lit("missing"))
               .when(F.col("iso_a2").isNull(), F.lit("no name"))
               .when(F.col("iso_a3").isNull(), F.lit("no alpha-3"))
               .when(F.col("_on_map").isNull(), F.lit("not on map")))
    return checked.select("country", "users", reason.alias("reason")).where(F.col("reason").isNotNull())


def listener_countries(profiles: DataFrame, country_names: DataFrame, country_codes: DataFrame, world: DataFrame) -> DataFrame:
    """``(user_id, iso_a3)`` for every map country that a profile row of the listener reaches."""
    codes = attach_bounded(_resolve_by_names(profiles.where(F.col("id").isNotNull()), country_names), alpha2_to_alpha3(country_codes), "iso_a2")
    return attach_bounded(codes, world.select("iso_a3"), "iso_a3").select(F.col("id").alias("user_id"), "iso_a3").distinct()


def signature_artists(plays: DataFrame, profiles: DataFrame, country_names: DataFrame, country_codes: DataFrame,
                      world: DataFrame, n: int = 10) -> DataFrame:
    """Each map country's ``n`` artists with the most listeners beyond what the artist's
    popularity everywhere predicts.

    Listeners are distinct user ids with plays and a profile that reaches a map country;
    several profiles can place one in several countries. ``expected`` is the country's
    share of all listeners times the artist's listeners. Only artists above it are listed,
    ties by id. Plays are cut to distinct (listener, artist) pairs before any join."""
    heard = not_null(plays, "user_id").select("user_id", "artist_id").distinct()
    places = listener_countries(profiles, country_names, country_codes, world)
    placed = places.join(heard.select("user_id").distinct(), "user_id", "left_semi")
    listeners = placed.select("user_id").distinct()

    pairs = heard.where(F.col("artist_id").isNotNull())
    by_artist = pairs.join(listeners, "user_id", "left_semi").groupBy("artist_id").agg(F.count(F.lit(1)).alias("_artist"))
    both = pairs.join(placed, "user_id").groupBy("iso_a3", "artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    by_country = placed.groupBy("iso_a3").agg(F.count(F.lit(1)).alias("_country"))
    # One number, so the comparison below stays in whole numbers.
    total = listeners.count()
    surplus = F.col("listeners") * F.lit(total) - F.col("_country") * F.col("_artist")
    ranked = top_n_per_group(attach_bounded(both.join(by_artist, "artist_id"), by_country, "iso_a3").withColumn("_surplus", surplus)
                             .where(F.col("_surplus") > 0), "iso_a3", [F.col("_surplus").desc(), F.col("artist_id").asc()], n)
    return ranked.select("iso_a3", "rank", "artist_id", "listeners", (F.col("_country") * F.col("_artist") / F.lit(total)).alias("expected"))


# Runners --------------------------------------------------------------------------------

def _counts_with_lines(spark: SparkSession, name: str, counts: DataFrame, count_col: str,
                       out_path: str | None) -> DataFrame:
    """Materialise the counts as a table, write their quoted lines next to it, and
    return the table."""
    base = out_path or fresh_path(spark, name)
    table = sinks.write_and_reload(counts, f"{base}/table")
    sinks.write_text(table, quoted_pair_line(F.col("country"), F.col(count_col)), f"{base}/lines")
    return table


def users_by_country_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Users per country text, also written as quoted text lines for the map scripts."""
    counts = users_by_country(tables.read_profiles(spark, tables_dir))
    return _counts_with_lines(spark, "users_by_country", counts, "users", out_path)


def plays_by_country_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Plays per listener country text, also written as quoted text lines."""
    counts = plays_by_country(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir))
    return _counts_with_lines(spark, "plays_by_country", counts, "plays", out_path)


def country_count_lines_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Users per country as quoted lines, written as a folder of text parts. A country text with a
    line break is one row here and two lines there."""
    path = out_path or fresh_path(spark, "country_count_lines")
    lines = sinks.write_and_reload(country_count_lines(users_by_country(tables.read_profiles(spark, tables_dir))), f"{path}_table")
    sinks.write_text(lines, F.col("line"), path)
    return lines


def country_to_alpha2_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`country_to_alpha2` over the tables in ``tables_dir``."""
    return country_to_alpha2(tables.read_profiles(spark, tables_dir), tables.read_country_names(spark, tables_dir))


def alpha2_to_alpha3_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`alpha2_to_alpha3` over the tables in ``tables_dir``."""
    return alpha2_to_alpha3(tables.read_country_codes(spark, tables_dir))


def geocode_country_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`geocode_country_codes` over the tables in ``tables_dir``."""
    return geocode_country_codes(tables.read_geocode_responses(spark, tables_dir))


def users_map_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per map country (alpha-3), resolved through the name table, zero-filled."""
    return users_map_table(tables.read_profiles(spark, tables_dir), tables.read_country_names(spark, tables_dir),
                           tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


def plays_map_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per map country (alpha-3), resolved through the name table, zero-filled."""
    return plays_map_table(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir),
                           tables.read_country_names(spark, tables_dir),
                           tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


def signature_artists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`signature_artists` over the tables in ``tables_dir``."""
    return signature_artists(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir), tables.read_country_names(spark, tables_dir),
                             tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


def users_map_table_geocoded_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per map country, resolved through the stored geocoder answers, zero-filled."""
    return users_map_table_geocoded(tables.read_profiles(spark, tables_dir),
                                    tables.read_geocode_responses(spark, tables_dir),
                                    tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


def plays_map_table_geocoded_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per map country, resolved through the stored geocoder answers, zero-filled."""
    return plays_map_table_geocoded(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir),
                                    tables.read_geocode_responses(spark, tables_dir),
                                    tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


def unmatched_countries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts that never reach the map, with users and reason."""
    return unmatched_countries(tables.read_profiles(spark, tables_dir), tables.read_country_names(spark, tables_dir),
                               tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

USERS_BY_COUNTRY_SQL = "SELECT country, count(*) AS users FROM profiles GROUP BY country"

PLAYS_BY_COUNTRY_SQL = """
SELECT p.country, count(*) AS plays
FROM listens l JOIN profiles p ON p.id = l.user_id
GROUP BY p.country
"""

COUNTRY_COUNT_LINES_SQL = """
SELECT '"' || coalesce(country, 'None') || '", "' || CAST(count(*) AS VARCHAR) || '"' AS line
FROM profiles GROUP BY country
"""

READ_PADDED_COUNTS_SQL = """
SELECT coalesce(country, 'None') AS country, count(*) AS users FROM profiles GROUP BY country
"""

_NAME_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

COUNTRY_TO_ALPHA2_SQL = f"""
WITH names AS (SELECT {_NAME_KEY.format(c="country_name")} AS k, min(iso_a2) AS iso_a2
               FROM country_names GROUP BY 1),
     c AS (SELECT DISTINCT country FROM profiles WHERE country IS NOT NULL)
SELECT c.country, names.iso_a2 FROM c LEFT JOIN names ON names.k = {_NAME_KEY.format(c="c.country")}
"""

ALPHA2_TO_ALPHA3_SQL = "SELECT iso_a2, arg_min(iso_a3, pos) AS iso_a3 FROM country_codes GROUP BY iso_a2"

_MAP_SQL = """
WITH names AS (SELECT {name_key} AS k, min(iso_a2) AS iso_a2 FROM country_names GROUP BY 1),
     a3 AS (SELECT iso_a2, arg_min(iso_a3, pos) AS iso_a3 FROM country_codes GROUP BY iso_a2),
     counts AS ({counts}),
     per AS (SELECT a3.iso_a3, sum(counts.n) AS n
             FROM counts JOIN names ON names.k = {country_key} JOIN a3 ON a3.iso_a2 = names.iso_a2
             GROUP BY a3.iso_a3)
SELECT w.iso_a3, CAST(coalesce(per.n, 0) AS BIGINT) AS {value} FROM world w LEFT JOIN per ON per.iso_a3 = w.iso_a3
"""

_USER_COUNTS = "SELECT country, count(*) AS n FROM profiles GROUP BY country"
_PLAY_COUNTS = ("SELECT p.country, count(*) AS n FROM listens l JOIN profiles p ON p.id = l.user_id "
                "GROUP BY p.country")

USERS_MAP_TABLE_SQL = _MAP_SQL.format(name_key=_NAME_KEY.format(c="country_name"), counts=_USER_COUNTS,
                                      country_key=_NAME_KEY.format(c="counts.country"), value="users")
PLAYS_MAP_TABLE_SQL = _MAP_SQL.format(name_key=_NAME_KEY.format(c="country_name"), counts=_PLAY_COUNTS,
                                      country_key=_NAME_KEY.format(c="counts.country"), value="plays")

SIGNATURE_ARTISTS_SQL = f"""
WITH names AS (SELECT {_NAME_KEY.format(c="country_name")} AS k, min(iso_a2) AS iso_a2 FROM country_names GROUP BY 1),
     a3 AS (SELECT iso_a2, arg_min(iso_a3, pos) AS iso_a3 FROM country_codes GROUP BY iso_a2),
     u AS (SELECT DISTINCT p.id AS user_id, w.iso_a3 FROM profiles p JOIN names ON names.k = {_NAME_KEY.format(c="p.country")}
           JOIN a3 ON a3.iso_a2 = names.iso_a2 JOIN world w ON w.iso_a3 = a3.iso_a3 WHERE p.id IN (SELECT user_id FROM listens)),
     h AS (SELECT DISTINCT user_id, artist_id FROM listens WHERE artist_id IS NOT NULL AND user_id IN (SELECT user_id FROM u)),
     t AS (SELECT count(DISTINCT user_id) AS n FROM u),
     c AS (SELECT iso_a3, count(*) AS n FROM u GROUP BY 1),
     a AS (SELECT artist_id, count(*) AS n FROM h GROUP BY 1),
     b AS (SELECT iso_a3, artist_id, count(*) AS n FROM h JOIN u USING (user_id) GROUP BY ALL),
     r AS (SELECT iso_a3, artist_id, b.n AS listeners, c.n * a.n / t.n AS expected,
                  row_number() OVER (PARTITION BY iso_a3 ORDER BY b.n * t.n - c.n * a.n DESC, artist_id) AS rank
           FROM b JOIN c USING (iso_a3) JOIN a USING (artist_id), t WHERE b.n * t.n > c.n * a.n)
SELECT iso_a3, rank, artist_id, listeners, expected FROM r WHERE rank <= 10
"""

UNMATCHED_COUNTRIES_SQL = f"""
WITH names AS (SELECT {_NAME_KEY.format(c="country_name")} AS k, min(iso_a2) AS iso_a2 FROM country_names GROUP BY 1),
     a3 AS (SELECT iso_a2, arg_min(iso_a3, pos) AS iso_a3 FROM country_codes GROUP BY iso_a2),
     counts AS ({_USER_COUNTS}),
     r AS (SELECT counts.country, counts.n, names.iso_a2, a3.iso_a3, w.iso_a3 AS on_map
           FROM counts LEFT JOIN names ON names.k = {_NAME_KEY.format(c="counts.country")}
           LEFT JOIN a3 ON a3.iso_a2 = names.iso_a2 LEFT JOIN world w ON w.iso_a3 = a3.iso_a3)
SELECT country, n AS users,
       CASE WHEN country IS NULL THEN 'missing' WHEN iso_a2 IS NULL THEN 'no name'
            WHEN iso_a3 IS NULL THEN 'no alpha-3' ELSE 'not on map' END AS reason
FROM r WHERE on_map IS NULL
"""

# Alpha-2 code of a stored geocoder answer in DuckDB, as functions.geocode reads it.
_ANSWER_TYPE = ('[{"types": ["VARCHAR"], "address_components": '
                '[{"short_name": "VARCHAR", "types": ["VARCHAR"]}]}]')
GEOCODER_CODE_SQL = f"""(CASE WHEN json_valid(response) AND json_type(response) = 'ARRAY' THEN
  list_filter(list_filter(from_json(response, '{_ANSWER_TYPE}'), lambda r: list_contains(r.types, 'country'))[1]
              .address_components, lambda c: list_contains(c.types, 'country'))[1].short_name END)"""

GEOCODE_COUNTRY_CODES_SQL = f"SELECT country_name, {GEOCODER_CODE_SQL} AS iso_a2 FROM geocode_responses"

_GEO_MAP_SQL = """
WITH g AS (SELECT country_name, {code} AS iso_a2 FROM geocode_responses),
     a3 AS (SELECT iso_a2, arg_min(iso_a3, pos) AS iso_a3 FROM country_codes GROUP BY iso_a2),
     counts AS ({counts}),
     per AS (SELECT a3.iso_a3, sum(counts.n) AS n
             FROM counts JOIN g ON g.country_name = counts.country JOIN a3 ON a3.iso_a2 = g.iso_a2
             GROUP BY a3.iso_a3)
SELECT w.iso_a3, CAST(coalesce(per.n, 0) AS BIGINT) AS {value} FROM world w LEFT JOIN per ON per.iso_a3 = w.iso_a3
"""

USERS_MAP_TABLE_GEOCODED_SQL = _GEO_MAP_SQL.format(code=GEOCODER_CODE_SQL, counts=_USER_COUNTS, value="users")
PLAYS_MAP_TABLE_GEOCODED_SQL = _GEO_MAP_SQL.format(code=GEOCODER_CODE_SQL, counts=_PLAY_COUNTS, value="plays")
