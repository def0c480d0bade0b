"""Music-play warehouse: event log and song catalog to a play star.

Two variants are supported, as the warehouse has been run both ways:

* **matched** (variant A): only plays that match a catalog song on title and
  artist name, distinct rows, millisecond start times, open integer play ids.
* **all plays** (variant B): every play, left-matched on title, artist and
  whole-second length, whole-second start times and an MD5 play id.

Scale notes.  The event log is by far the largest input and the catalog is a
few percent of it, so the play-catalog match is a shuffle join on the text
keys.  Hit songs that every user plays would load one task each; adaptive
execution splits them in batch runs, and ``salt`` does in streams.  Dimensions are
``distinct``/``groupBy`` aggregations with partial aggregation before the
shuffle, so the heaviest listener (a tenth of all rows) is combined map-side
rather than sent whole to one task.  Nothing here needs a window over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import day_of_week_sunday0, epoch_ms_to_second, epoch_ms_to_timestamp
from starmart.functions.keys import hash_key, second_text, text_id_to_long, whole_number
from starmart.operators.keys import latest_per_key, unique_key
from starmart.operators.skew import salted_join
from starmart.sources import read_table
from starmart.sources.events import EVENT_SCHEMA

PLAY_PAGE = "NextSong"

FACT_B_SCHEMA = ("play_id string, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
                 "artist_id string, session_id bigint, location string, user_agent string")
FACT_B_COLUMNS = [c.split()[0] for c in FACT_B_SCHEMA.split(", ")]


def _plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY_PAGE)


def _has_user(c: str = "userId") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def checked_user_id(log: DataFrame, file_col: str = "src_file") -> Column:
    """userId as a number (NULL for ''); a malformed id fails the load naming its file."""
    uid = F.col("userId")
    ok = uid.isNull() | (uid == "") | uid.rlike("^[0-9]+$")
    where = F.col(file_col) if file_col in log.columns else F.lit("?")
    return F.when(ok, text_id_to_long(uid)).otherwise(
        F.raise_error(F.concat(F.lit("malformed userId in "), F.coalesce(where, F.lit("?")),
                               F.lit(": "), uid))).cast("long")


# --------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------

def stage_play_log(log: DataFrame, file_col: str = "src_file") -> DataFrame:
    """All-nullable typed staging copy of the event log.

    ts becomes a millisecond timestamp and userId a number; everything else
    keeps its name, value and type.  Names are matched case-insensitively to
    the declared columns.
    """
    cols = []
    for name in EVENT_SCHEMA.fieldNames():
        if name == "ts":
            cols.append(epoch_ms_to_timestamp(F.col("ts")).alias("ts"))
        elif name == "userId":
            cols.append(checked_user_id(log, file_col).alias("userId"))
        else:
            cols.append(F.col(name).cast(EVENT_SCHEMA[name].dataType).alias(name))
    return log.select(*cols)


# Variant B staging: column i is filled from JSON path i.
STAGE_PATHS = [
    ("artist", "$.artist", "string"), ("auth", "$.auth", "string"),
    ("firstname", "$.firstName", "string"), ("gender", "$.gender", "string"),
    ("item_in_session", "$.itemInSession", "int"), ("lastname", "$.lastName", "string"),
    ("length", "$.length", "decimal0"), ("level", "$.level", "string"),
    ("location", "$.location", "string"), ("method", "$.method", "string"),
    ("page", "$.page", "string"), ("registration", "$.registration", "decimal0"),
    ("sessionid", "$.sessionId", "long"), ("song", "$.song", "string"),
    ("status", "$.status", "int"), ("ts", "$.ts", "long"),
    ("useragent", "$.userAgent", "string"), ("userid", "$.userId", "userid"),
]


def stage_by_paths(lines: DataFrame, paths=STAGE_PATHS, value_col: str = "value",
                   file_col: str | None = None) -> DataFrame:
    """Fill staging columns from JSON paths over raw JSON lines.

    ``decimal0`` columns are rounded half away from zero to decimal(18,0);
    ``userid`` is text turned into a number (NULL for '').  A line that is
    not a valid JSON object fails the load.  Each line is parsed once; paths
    of the form ``$.key`` are looked up in that parse (keys match exactly),
    deeper paths are evaluated on the line's text.
    """
    from starmart.sources.lake import parse_object
    where = F.col(file_col) if file_col else F.lit("input")
    keep = [where.alias("__file")]
    parsed = lines.select(F.col(value_col).alias("__line"), parse_object(F.col(value_col)).alias("__obj"),
                          *keep)
    checked = F.when(F.col("__obj").isNotNull(), F.col("__obj")).otherwise(
        F.raise_error(F.concat(F.lit("malformed JSON line in "), F.col("__file"))))
    base = parsed.select("__line", checked.alias("__obj"))
    cols = []
    for name, path, kind in paths:
        key = path[2:]
        if path.startswith("$.") and key.replace("_", "").isalnum():
            raw = F.try_element_at(F.col("__obj"), F.lit(key))
        else:
            raw = F.get_json_object(F.col("__line"), path)
        if kind == "decimal0":
            c = whole_number(raw)
        elif kind == "userid":
            c = text_id_to_long(raw)
        else:
            c = raw.cast(kind)
        cols.append(c.alias(name))
    return base.select(*cols)


def stage_song_catalog(songs: DataFrame) -> DataFrame:
    """Variant B song staging: whole-number coordinates and duration, artist name third."""
    return songs.select(
        F.col("num_songs").cast("int"), "artist_id", "artist_name",
        whole_number("artist_latitude").alias("artist_latitude"),
        whole_number("artist_longitude").alias("artist_longitude"),
        "artist_location", "song_id", "title",
        whole_number("duration").alias("duration"), F.col("year").cast("int"))


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

def fact_plays_matched(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Variant A: distinct plays matching a catalog song on title and artist name."""
    plays = _plays(log).where(_has_user()).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist")
    cat = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                       "song_id", "artist_id").distinct()
    keys = ["song", "artist"]
    joined = plays.join(cat, keys, "inner")
    matched = (joined
               .select("start_time", "user_id", "song_id", "artist_id", "session_id",
                       "location", "user_agent").distinct())
    return unique_key(matched, "song_play_id")


#: What a play and a catalog record must have in common: title, artist and whole-second length.
MATCH_COLUMNS = ["song", "artist", "seconds"]


def catalog_matches(songs: DataFrame, *others: str) -> DataFrame:
    """The catalog's ids, and ``others`` of its columns, by the columns that a play is matched on."""
    return songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                        F.round("duration", 0).alias("seconds"), "song_id", "artist_id", *others)


def plays_by_match(log: DataFrame, *others: str) -> DataFrame:
    """Every play with its fact columns, but for its own id and the song's, the columns it is matched on, and ``others``."""
    return _plays(log).select(
        epoch_ms_to_second("ts").alias("start_time"), text_id_to_long("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist", F.round("length", 0).alias("seconds"), *others)


def with_play_id(matched: DataFrame) -> DataFrame:
    """The fact of matched plays; their ids are made last, for hashes do not compress when rows are moved or stored."""
    return matched.withColumn("play_id", hash_key(F.col("session_id"), second_text("start_time"))).select(FACT_B_COLUMNS)


def fact_plays_all(log: DataFrame, songs: DataFrame, salt: int = 1) -> DataFrame:
    """Variant B: every play, left-matched on title, artist and whole-second length.

    ``salt`` deals the plays of each song to that many tasks (see
    ``operators.skew``), for streams, where no adaptive execution splits them.
    """
    plays, cat = plays_by_match(log), catalog_matches(songs)
    joined = salted_join(plays, cat, MATCH_COLUMNS, "left", salt) if salt > 1 else plays.join(cat, MATCH_COLUMNS, "left")
    return with_play_id(joined)


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def dim_user(log: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Distinct user attributes seen on plays: one row per level a user held."""
    plays = _plays(log)
    if not keep_empty:
        plays = plays.where(_has_user())
    return plays.select(text_id_to_long("userId").alias("user_id"),
                        F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level").distinct()


LATEST_ORDER = ["ts", "sessionId", "itemInSession"]


def latest_user_rows(log: DataFrame) -> DataFrame:
    """Each listener's latest event (ts, then sessionId, then itemInSession)."""
    rows = log.where(_has_user()).select("userId", *LATEST_ORDER, "firstName", "lastName",
                                         "gender", "level")
    return latest_per_key(rows, ["userId"], LATEST_ORDER)


def dim_user_latest(log: DataFrame) -> DataFrame:
    """One row per listener with the profile and level of their latest event."""
    latest = latest_user_rows(log)
    return latest.select(F.col("userId").cast("long").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level",
                         epoch_ms_to_timestamp("ts").alias("last_seen"))


def latest_free_users(log: DataFrame) -> DataFrame:
    """Listeners whose latest level is free; the level filter runs after the upsert."""
    return dim_user_latest(log).where(F.col("level") == "free") \
        .select("user_id", "first_name", "last_name")


def dim_song(songs: DataFrame) -> DataFrame:
    """Distinct song records of the catalog."""
    return songs.where(F.col("song_id").isNotNull()) \
        .select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artist(songs: DataFrame) -> DataFrame:
    """Distinct artist records of the catalog (one row per spelling or location)."""
    return songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()


def time_parts(start_time: str = "start_time") -> list[Column]:
    c = F.col(start_time)
    return [F.hour(c).alias("hour"), F.dayofmonth(c).alias("day"),
            F.weekofyear(c).alias("week"), F.month(c).alias("month"), F.year(c).alias("year"),
            day_of_week_sunday0(c).alias("weekday")]


def dim_time(log: DataFrame, keep_millis: bool = False) -> DataFrame:
    """Calendar parts of every distinct play start time."""
    to_time = epoch_ms_to_timestamp if keep_millis else epoch_ms_to_second
    starts = _plays(log).select(to_time("ts").alias("start_time")).distinct()
    return starts.select("start_time", *time_parts())


def dim_time_from_fact(fact: DataFrame) -> DataFrame:
    """Time dimension of the start times present in a play fact."""
    return fact.select("start_time").distinct().select("start_time", *time_parts())


# --------------------------------------------------------------------------
# Quality
# --------------------------------------------------------------------------

def play_quality_report(log: DataFrame, songs: DataFrame) -> DataFrame:
    """The four NULL-key checks of the variant B star, each with its outcome."""
    from starmart.operators.quality import null_key_checks
    return null_key_checks([
        ("plays.play_id", fact_plays_all(log, songs), "play_id"),
        ("users.user_id", dim_user(log, keep_empty=True), "user_id"),
        ("songs.song_id", dim_song(songs), "song_id"),
        ("artists.artist_id", dim_artist(songs), "artist_id"),
    ])


def play_duplicate_keys(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Declared keys of the variant B star that repeat, with their row counts."""
    from starmart.operators.quality import repeated_keys
    return repeated_keys([
        ("plays.play_id", fact_plays_all(log, songs), "play_id"),
        ("users.user_id", dim_user(log), "user_id"),
        ("songs.song_id", dim_song(songs), "song_id"),
        ("artists.artist_id", dim_artist(songs), "artist_id"),
    ])


def session_key_spread(log: DataFrame) -> DataFrame:
    """How evenly sessionId and userId spread the play rows."""
    from starmart.operators.quality import key_spread
    plays = _plays(log)
    return key_spread(plays, "sessionId").unionByName(key_spread(plays, "userId"))


def dated_rows(log: DataFrame, run_date, template: str = "log_data/{Y}/{m}/{Y}-{m}-{d}-events.json",
               file_col: str = "src_file") -> DataFrame:
    """Rows of the one log file named for ``run_date`` (a filter the scan pushes down)."""
    from starmart.sources.files import dated_name
    return log.where(F.col(file_col) == F.lit(dated_name(template, run_date)))


# --------------------------------------------------------------------------
# Entry points over the tables under ``root``
# --------------------------------------------------------------------------

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def run_stage_play_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the staging table with the typed log and return it as stored."""
    from starmart.session import scratch_path
    from starmart.sources.tables import stage_replace
    return stage_replace(stage_play_log(_log(spark, root)), target or scratch_path(spark, "staging_events"))


def run_fact_plays_matched(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_matched(_log(spark, root), _songs(spark, root))


def run_fact_plays_all(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_all(_log(spark, root), _songs(spark, root))


def run_dim_user(spark: SparkSession, root: str) -> DataFrame:
    return dim_user(_log(spark, root))


def run_dim_user_latest(spark: SparkSession, root: str) -> DataFrame:
    return dim_user_latest(_log(spark, root))


def run_latest_free_users(spark: SparkSession, root: str) -> DataFrame:
    return latest_free_users(_log(spark, root))


def run_dim_song(spark: SparkSession, root: str) -> DataFrame:
    return dim_song(_songs(spark, root))


def run_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    return dim_artist(_songs(spark, root))


def run_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return dim_time(_log(spark, root))


def run_play_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return play_quality_report(_log(spark, root), _songs(spark, root))


def run_play_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return play_duplicate_keys(_log(spark, root), _songs(spark, root))


def run_session_key_spread(spark: SparkSession, root: str) -> DataFrame:
    return session_key_spread(_log(spark, root))


def run_play_dated_load(spark: SparkSession, root: str, run_date: str = "2025-11-15") -> DataFrame:
    return stage_play_log(dated_rows(_log(spark, root), run_date))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables)
# --------------------------------------------------------------------------

_START_SEC = "(TIMESTAMP '1970-01-01' + to_seconds(ts // 1000))"
_START_MS = "(TIMESTAMP '1970-01-01' + to_milliseconds(ts))"

STAGE_PLAY_LOG_SQL = f"""
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, {_START_MS} AS ts, userAgent,
       CAST(NULLIF(userId, '') AS BIGINT) AS userId
FROM play_log
"""

PLAY_DATED_LOAD_SQL = STAGE_PLAY_LOG_SQL + """
WHERE src_file = 'log_data/2025/11/2025-11-15-events.json'
"""

FACT_PLAYS_ALL_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({_START_SEC}, '%Y-%m-%d %H:%M:%S')) AS play_id,
       {_START_SEC} AS start_time, CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p LEFT JOIN song_catalog s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
WHERE p.page = 'NextSong'
"""

FACT_PLAYS_MATCHED_SQL = f"""
SELECT DISTINCT {_START_MS} AS start_time, CAST(p.userId AS BIGINT) AS user_id, s.song_id,
       s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong' AND p.userId <> ''
"""

DIM_USER_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId <> ''
"""

DIM_USER_LATEST_SQL = f"""
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level, {_START_MS} AS last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY userId
              ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                       firstName DESC, lastName DESC, gender DESC, level DESC) AS rn
      FROM play_log WHERE userId <> '')
WHERE rn = 1
"""

LATEST_FREE_USERS_SQL = """
SELECT user_id, first_name, last_name FROM (""" + DIM_USER_LATEST_SQL + """) WHERE level = 'free'
"""

DIM_SONG_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
"""

DIM_ARTIST_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

DIM_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT {_START_SEC} AS start_time FROM play_log WHERE page = 'NextSong')
"""

PLAY_QUALITY_REPORT_SQL = f"""
WITH plays AS ({FACT_PLAYS_ALL_SQL}),
users AS (SELECT DISTINCT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName, lastName,
                 gender, level FROM play_log WHERE page = 'NextSong')
SELECT 'plays.play_id' AS check_name, count(*) FILTER (WHERE play_id IS NULL) AS actual,
       CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE play_id IS NULL) = 0 AS passed FROM plays
UNION ALL
SELECT 'users.user_id', count(*) FILTER (WHERE user_id IS NULL), 0,
       count(*) FILTER (WHERE user_id IS NULL) = 0 FROM users
UNION ALL
SELECT 'songs.song_id', 0, 0, true
UNION ALL
SELECT 'artists.artist_id', 0, 0, true
"""

PLAY_DUPLICATE_KEYS_SQL = f"""
WITH plays AS ({FACT_PLAYS_ALL_SQL}),
users AS ({DIM_USER_SQL}), songs AS ({DIM_SONG_SQL}), artists AS ({DIM_ARTIST_SQL})
SELECT 'plays.play_id' AS key_name, play_id AS key_value, count(*) AS copies FROM plays
WHERE play_id IS NOT NULL GROUP BY play_id HAVING count(*) > 1
UNION ALL
SELECT 'users.user_id', CAST(user_id AS VARCHAR), count(*) FROM users
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs.song_id', song_id, count(*) FROM songs GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists.artist_id', artist_id, count(*) FROM artists GROUP BY artist_id HAVING count(*) > 1
"""

SESSION_KEY_SPREAD_SQL = """
WITH s AS (SELECT sessionId AS k, count(*) AS n FROM play_log WHERE page = 'NextSong' GROUP BY 1),
     u AS (SELECT userId AS k, count(*) AS n FROM play_log WHERE page = 'NextSong' GROUP BY 1)
SELECT 'sessionId' AS key_name, count(*) AS keys, min(n) AS min_rows, max(n) AS max_rows,
       sum(n) / count(*) AS avg_rows, max(n) / sum(n) AS top_share FROM s
UNION ALL
SELECT 'userId', count(*), min(n), max(n), sum(n) / count(*), max(n) / sum(n) FROM u
"""


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day (UTC) and subscription level.

    A play is one NextSong event (the fact may hold it more than once when
    several catalog records match); the hour is that of its whole-second
    start time, as in the time dimension.  Plays of logged-out listeners
    count as plays but not as listeners.
    """
    plays = _plays(log).select(F.hour(epoch_ms_to_second("ts")).alias("hour"), "level",
                               text_id_to_long("userId").alias("user_id"))
    return (plays.groupBy("hour", "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))


def run_plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour(_log(spark, root))


PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_START_SEC}) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
"""


def session_summary(log: DataFrame) -> DataFrame:
    """Per listening session: its listener, first and last play, plays and distinct songs.

    A session belongs to one listener; logged-out sessions have a NULL user.
    The distinct-song count is a two-step aggregation (session and song
    first), so a very long session is combined before the shuffle.
    """
    plays = _plays(log).select(F.col("sessionId").alias("session_id"),
                               text_id_to_long("userId").alias("user_id"),
                               epoch_ms_to_timestamp("ts").alias("start_time"), "song")
    return plays.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"), F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"), F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song").alias("distinct_songs"))


def run_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_log(spark, root))


SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, max(CAST(NULLIF(userId, '') AS BIGINT)) AS user_id,
       min({_START_MS}) AS first_play, max({_START_MS}) AS last_play, count(*) AS plays,
       count(DISTINCT song) AS distinct_songs
FROM play_log WHERE page = 'NextSong' GROUP BY sessionId
"""
