"""Questions about listeners and songs over time, asked of the play log and the song catalog.

``user_level_history`` lists every unbroken period that a listener spent at one
subscription level, ``weekly_song_chart`` ranks the catalog songs of each week,
``catalog_gaps`` lists the songs whose plays found no catalog record, and
``misspelt_songs`` the record that such a song is nearest to.

Scale notes.  One listener can hold a tenth of the log, so events are first cut
into runs of one level within a listener's hour; only those few runs are then
put in order per listener.  Charts rank the distinct play counts of a week, not
its songs, so no task sorts a whole week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_ms_to_second, epoch_ms_to_timestamp
from starmart.functions.keys import hash_key, second_text, text_id_to_long
from starmart.functions.text import strip_text
from starmart.operators.similar import nearest_text
from starmart.plans.plays import FACT_PLAYS_ALL_SQL, PLAY_PAGE, fact_plays_all
from starmart.sources import read_table

EVENT_ORDER = ["ts", "sessionId", "itemInSession", "level", "firstName", "lastName", "gender"]
HOUR_MS = 3_600_000


def _starts_run(window: WindowSpec) -> Column:
    """1 where a stretch of equal ``level`` starts in the window, else 0."""
    same = F.col("level").eqNullSafe(F.lag("level").over(window)) & (F.row_number().over(window) > 1)
    return F.when(same, 0).otherwise(1)


def user_level_history(events: DataFrame) -> DataFrame:
    """One row per listener and unbroken period at one level, with its first and last event.

    ``events`` holds rows of one or more logs; rows without a userId are left
    out.  Repeated rows and the order of the input make no difference.
    """
    rows = (events.where("userId <> ''").select(text_id_to_long("userId").alias("user_id"), *EVENT_ORDER)
            .withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))
    in_hour = Window.partitionBy("user_id", "hour").orderBy(*EVENT_ORDER)
    event = F.struct(*EVENT_ORDER)
    runs = (rows.withColumn("starts", _starts_run(in_hour))
            .withColumn("run", F.sum("starts").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("user_id", "hour", "run", "level").agg(F.min("ts").alias("first"), F.max(event).alias("last")))
    of_user = Window.partitionBy("user_id").orderBy("hour", "run")
    periods = (runs.withColumn("starts", _starts_run(of_user))
               .withColumn("period", F.sum("starts").over(of_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("user_id", "period", "level").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return periods.select("user_id", F.col("period").cast("int"), "level",
                          epoch_ms_to_timestamp("first").alias("first_event"),
                          epoch_ms_to_timestamp("last.ts").alias("last_event"),
                          F.col("last.firstName").alias("first_name"), F.col("last.lastName").alias("last_name"),
                          F.col("last.gender").alias("gender"))


def weekly_song_chart(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Every catalog song played in a week (Monday to Sunday) with its plays, listeners and positions.

    Songs with equal plays share a position.  A song with several records takes
    the least title and artist name.
    """
    day = F.to_date("start_time")
    counts = (fact.where("song_id is not null")
              .groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "song_id")
              .agg(F.count_distinct("play_id").alias("plays"), F.count_distinct("user_id").alias("listeners")))
    above = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    places = (counts.groupBy("week_start", "plays").agg(F.count("*").alias("songs"))
              .select("week_start", "plays", (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("position")))
    weeks = Window.partitionBy("song_id").orderBy("week_start")
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    names = songs.groupBy("song_id").agg(F.min(F.struct("title", "artist_name")).alias("name"))
    return (counts.join(places, ["week_start", "plays"])
            .withColumn("previous_position", F.when(week_before, F.lag("position").over(weeks)))
            .join(names, "song_id", "left")
            .select("week_start", "song_id", "name.title", "name.artist_name", "plays", "listeners", "position",
                    "previous_position"))


def catalog_gaps(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs whose plays found no catalog record, with the reason, plays and listeners.

    The reason is 'length' when a record has this title and artist, 'text' when
    one has them but for case and outer white space, else 'absent'.
    """
    plays = log.where(F.col("page") == PLAY_PAGE).select(
        "artist", "song", F.round("length", 0).alias("seconds"), F.when(F.col("userId") != "", F.col("userId")).alias("user"),
        hash_key(F.col("sessionId"), second_text(epoch_ms_to_second("ts"))).alias("play_id"))
    records = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"),
                           F.round("duration", 0).alias("seconds")).distinct()
    gaps = (plays.join(records, ["song", "artist", "seconds"], "left_anti").groupBy("artist", "song")
            .agg(F.count_distinct("play_id").alias("plays"), F.count_distinct("user").alias("listeners")))
    exact = records.select("artist", "song", F.lit(True).alias("same")).distinct()
    alike = [strip_text(F.lower(c)).alias(f"{c}_key") for c in ("artist", "song")]
    loose = records.select(*alike, F.lit(True).alias("similar")).distinct()
    reason = F.when(F.col("same"), "length").when(F.col("similar"), "text").otherwise("absent")
    return (gaps.join(exact, ["artist", "song"], "left").select("*", *alike)
            .join(loose, ["artist_key", "song_key"], "left")
            .select("artist", "song", reason.alias("reason"), "plays", "listeners"))


def misspelt_songs(log: DataFrame, songs: DataFrame, distance: int = 2) -> DataFrame:
    """Songs whose plays found no record, with the nearest record by title and artist within ``distance`` edits."""
    name = lambda title, artist: F.concat_ws("\n", title, artist).alias("name")
    records = songs.select(name("title", "artist_name"), "title", "artist_name", "song_id").distinct()
    gaps = catalog_gaps(log, songs).where("reason <> 'length'").select(name("song", "artist"), "song", "artist", "plays")
    near = nearest_text(gaps, records, "name", distance)
    ids = records.groupBy(F.col("name").alias("nearest")).agg(F.min("song_id").alias("song_id"), F.min("title").alias("title"),
                                                              F.min("artist_name").alias("artist_name"))
    return gaps.join(near, "name").join(ids, "nearest").select("song", "artist", "plays", "song_id", "title", "artist_name", "edits")


def run_user_level_history(spark: SparkSession, root: str) -> DataFrame:
    logs = [read_table(spark, root, name).select("userId", *EVENT_ORDER) for name in ("play_log", "account_log")]
    return user_level_history(logs[0].unionByName(logs[1]))


def run_weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    songs = read_table(spark, root, "song_catalog")
    return weekly_song_chart(fact_plays_all(read_table(spark, root, "play_log"), songs), songs)


def run_catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    return catalog_gaps(read_table(spark, root, "play_log"), read_table(spark, root, "song_catalog"))


def run_misspelt_songs(spark: SparkSession, root: str) -> DataFrame:
    return misspelt_songs(read_table(spark, root, "play_log"), read_table(spark, root, "song_catalog"))


# Reference SQL (DuckDB over the raw tables).

USER_LEVEL_HISTORY_SQL = """
WITH events AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level, firstName, lastName, gender
  FROM (SELECT userId, ts, sessionId, itemInSession, level, firstName, lastName, gender FROM play_log UNION ALL
        SELECT userId, ts, sessionId, itemInSession, level, firstName, lastName, gender FROM account_log)
  WHERE userId <> ''),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level,
    firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS n FROM events),
marked AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY n) IS DISTINCT FROM level AS starts FROM placed),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY n) AS period FROM marked)
SELECT user_id, CAST(period AS INTEGER) AS period, min(level) AS level,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event,
       arg_max_null(firstName, n) AS first_name, arg_max_null(lastName, n) AS last_name, arg_max_null(gender, n) AS gender
FROM numbered GROUP BY user_id, period
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH fact AS ({FACT_PLAYS_ALL_SQL}),
counts AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id,
         count(DISTINCT play_id) AS plays, count(DISTINCT user_id) AS listeners
  FROM fact WHERE song_id IS NOT NULL GROUP BY 1, 2),
chart AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS position FROM counts),
names AS (SELECT song_id, title, artist_name FROM song_catalog
          QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_name) = 1)
SELECT c.week_start, c.song_id, n.title, n.artist_name, c.plays, c.listeners, c.position, b.position AS previous_position
FROM chart c LEFT JOIN names n ON c.song_id = n.song_id
LEFT JOIN chart b ON b.song_id = c.song_id AND b.week_start = c.week_start - 7
"""

_BARE = r"regexp_replace(lower({}), '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"

CATALOG_GAPS_SQL = f"""
WITH gaps AS (
  SELECT artist, song, count(DISTINCT (sessionId, ts // 1000)) AS plays, count(DISTINCT nullif(userId, '')) AS listeners
  FROM play_log p
  WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song
    AND s.artist_name = p.artist AND round(s.duration) = round(p.length))
  GROUP BY artist, song)
SELECT artist, song,
  CASE WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = song AND s.artist_name = artist) THEN 'length'
       WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE {_BARE.format("s.title")} = {_BARE.format("song")}
                    AND {_BARE.format("s.artist_name")} = {_BARE.format("artist")}) THEN 'text'
       ELSE 'absent' END AS reason, plays, listeners
FROM gaps
"""
