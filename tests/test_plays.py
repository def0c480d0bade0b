"""Play warehouse facts, dimensions and checks against reference SQL and hand-built rows."""

from __future__ import annotations

import hashlib

import pytest

from helpers import rows_of, same_bag
from starmart.plans import plays

CASES = [
    (plays.run_stage_play_log, plays.STAGE_PLAY_LOG_SQL),
    (plays.run_play_dated_load, plays.PLAY_DATED_LOAD_SQL),
    (plays.run_fact_plays_all, plays.FACT_PLAYS_ALL_SQL),
    (plays.run_dim_user, plays.DIM_USER_SQL),
    (plays.run_dim_user_latest, plays.DIM_USER_LATEST_SQL),
    (plays.run_latest_free_users, plays.LATEST_FREE_USERS_SQL),
    (plays.run_dim_song, plays.DIM_SONG_SQL),
    (plays.run_dim_artist, plays.DIM_ARTIST_SQL),
    (plays.run_dim_time, plays.DIM_TIME_SQL),
    (plays.run_play_quality_report, plays.PLAY_QUALITY_REPORT_SQL),
    (plays.run_play_duplicate_keys, plays.PLAY_DUPLICATE_KEYS_SQL),
    (plays.run_session_key_spread, plays.SESSION_KEY_SPREAD_SQL),
    (plays.run_plays_by_hour, plays.PLAYS_BY_HOUR_SQL),
    (plays.run_session_summary, plays.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, run, sql):
    same_bag(run(spark, sf01), duck, sql)


def test_fact_plays_matched_rows(spark, sf01, duck):
    fact = plays.run_fact_plays_matched(spark, sf01)
    assert fact.select("song_play_id").distinct().count() == fact.count()
    same_bag(fact.drop("song_play_id"), duck, plays.FACT_PLAYS_MATCHED_SQL)


LOG_COLS = ("artist string, auth string, firstName string, gender string, itemInSession int, "
            "lastName string, length double, level string, location string, method string, "
            "page string, registration double, sessionId bigint, song string, status int, ts bigint, "
            "userAgent string, userId string, src_file string")


def _log(spark, rows):
    """Made-up app events for the tests; unspecified fields take plain defaults."""
    full = []
    for r in rows:
        d = dict(artist=None, auth="Logged In", firstName=None, gender=None, itemInSession=0,
                 lastName=None, length=None, level="free", location=None, method="PUT",
                 page="NextSong", registration=None, sessionId=1, song=None, status=200, ts=0,
                 userAgent=None, userId="", src_file="f")
        d.update(r)
        full.append(tuple(d[c.split()[0]] for c in LOG_COLS.split(", ")))
    return spark.createDataFrame(full, LOG_COLS)


SONG_COLS = ("num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
             "artist_location string, artist_name string, song_id string, title string, "
             "duration double, year int")


def test_fact_plays_all_matching_rules(spark):
    log = _log(spark, [
        dict(artist="A", song="S", length=200.4, ts=1_700_000_000_999, sessionId=7, userId="3"),
        dict(artist="A ", song="S", length=200.0, ts=1_700_000_001_000, sessionId=7, userId=""),
        dict(artist="A", song="S", length=246.5, ts=1_700_000_002_000, sessionId=7, userId="3"),
        dict(page="Home", artist=None, ts=5, userId="3"),
    ])
    songs = spark.createDataFrame([(1, "AR1", None, None, "", "A", "SO1", "S", 200.0, 0),
                                   (1, "AR1", None, None, "", "A", "SO2", "S", 247.0, 0),
                                   (1, "AR1", None, None, "", "A", "SO1", "S", 200.0, 0)], SONG_COLS)
    got = rows_of(plays.fact_plays_all(log, songs))
    assert len(got) == 4   # two catalog copies for play 1, no match for the padded artist, one for 246.5
    ids = {r[4] for r in got}
    assert ids == {"SO1", "SO2", None}
    first = [r for r in got if r[4] == "SO1"][0]
    assert first[0] == hashlib.md5(b"72023-11-14 22:13:20").hexdigest()
    unmatched = [r for r in got if r[4] is None][0]
    assert unmatched[2] is None


def test_latest_user_ignores_earlier_paid_rows(spark):
    log = _log(spark, [
        dict(userId="5", ts=10, level="paid", page="Home", firstName="X"),
        dict(userId="5", ts=20, level="free", page="Home", firstName="X"),
        dict(userId="6", ts=20, level="free", page="Home", sessionId=1, itemInSession=1),
        dict(userId="6", ts=20, level="paid", page="Home", sessionId=2, itemInSession=0),
        dict(userId="", ts=99, level="free", page="Home"),
        dict(userId=None, ts=99, level="free", page="Home"),
    ])
    free = [r.user_id for r in plays.latest_free_users(log).collect()]
    assert free == [5]
    latest = {r.user_id: r.level for r in plays.dim_user_latest(log).collect()}
    assert latest == {5: "free", 6: "paid"}


def test_stage_fails_on_malformed_user_id(spark):
    log = _log(spark, [dict(userId="12x", src_file="log_data/bad.json")])
    with pytest.raises(Exception, match="log_data/bad.json"):
        plays.stage_play_log(log).collect()


def test_stage_by_paths_rounds_and_rejects(spark):
    # Made-up JSON lines for the test.
    lines = spark.createDataFrame([('{"length": 246.5, "registration": 2.4, "userId": "", "ts": 5}',),
                                   ('{"length": -0.5, "userId": "17"}',)], "value string")
    got = plays.stage_by_paths(lines).select("length", "registration", "userid", "ts").collect()
    assert [(int(r.length), r.userid) for r in got] == [(247, None), (-1, 17)]
    bad = spark.createDataFrame([('{"length": 1',)], "value string")
    with pytest.raises(Exception, match="malformed JSON"):
        plays.stage_by_paths(bad).collect()


def test_dim_time_weekday_sunday_zero(spark):
    log = _log(spark, [dict(ts=1_763_856_000_000)])   # 2025-11-23, a Sunday
    r = plays.dim_time(log).collect()[0]
    assert (r.weekday, r.day, r.month, r.year, r.hour) == (0, 23, 11, 2025, 0)


def test_key_spread_counts_hot_key(spark):
    log = _log(spark, [dict(userId="8")] * 6 + [dict(userId="1"), dict(userId="")])
    r = {x.key_name: x for x in plays.session_key_spread(log).collect()}["userId"]
    assert (r.keys, r.min_rows, r.max_rows) == (3, 1, 6)
    assert r.top_share == pytest.approx(0.75)


def test_dimensions_keep_level_changes_and_text_as_written(spark):
    log = _log(spark, [dict(userId="5", level="free", firstName="A"),
                       dict(userId="5", level="paid", firstName="A"),
                       dict(userId="5", level="paid", firstName="A")])
    assert sorted(r.level for r in plays.dim_user(log).collect()) == ["free", "paid"]
    # Made-up catalog records: two spellings, '' and NULL locations, two durations of one song.
    songs = spark.createDataFrame([
        (1, "AR1", None, None, "", "Band", "SO1", "T", 100.0, 0),
        (1, "AR1", None, None, None, "Band", "SO1", "T", 100.0, 0),
        (1, "AR1", None, None, None, "Band feat. X", "SO1", "T", 101.0, 0),
        (1, "AR1", None, None, None, "Band feat. X", "SO1", "T", 101.0, 0)], SONG_COLS)
    artists = sorted(((r.name, r.location) for r in plays.dim_artist(songs).collect()), key=str)
    assert artists == sorted([("Band", ""), ("Band", None), ("Band feat. X", None)], key=str)
    assert sorted(r.duration for r in plays.dim_song(songs).collect()) == [100.0, 101.0]
