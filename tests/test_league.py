"""Tests for the scoreboard, directory, published snapshots and results derived from final scores.

All feed bodies, including the malformed ones, are synthetic test data.
"""

import json
from datetime import date, timedelta

import pytest

from pitchlake.league import landed, scoreboard, snapshots, standings
from pitchlake.streaming.scoreboard import ScoreboardStream
from tests.support import at, rows, settings, table

NOON = at("2024-06-01T12:00")


def make_feed_fetches(spark, feed, bodies, first=0, season="2024"):
    """Build fetches one minute apart, serializing bodies other than strings and None as JSON."""
    payloads = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    records = [
        (n, feed, season, NOON + timedelta(minutes=n), payload)
        for n, payload in enumerate(payloads, first)
    ]
    return table(spark, "feed_documents", records)


def game(game_id, home="Oaks", away="Elms", **fields):
    return {
        "gameid": game_id,
        "hometeam": {"teamname": home},
        "awayteam": {"teamname": away},
        **fields,
    }


def make_scoreboard_fetches(spark, *entries, first=0):
    return make_feed_fetches(
        spark, "scoreboard", [{"games": [entry]} for entry in entries], first
    )


def test_parses_games_and_schedule_formats(spark):
    bodies = [
        {"games": [game(1), game("2")], "schedule": {"game": game(90)}},
        {"games": [], "schedule": {"game": game(91)}},
        {"games": "none", "schedule": {"game": game(92)}},
        {"games": None, "schedule": {"game": game(3)}},
        {"schedule": {"game": [game(4), game(5)]}},
        {"schedule": {"game": json.dumps(game(93))}},
        {"schedule": []},
    ]
    result_df = scoreboard.parse_scoreboard_entries(
        make_feed_fetches(spark, "scoreboard", bodies)
    )
    assert rows(result_df, "game_id", "reason") == [(str(n), None) for n in range(1, 6)]


def test_invalid_entries_and_bodies_are_rejected_without_affecting_valid_ones(
    spark, tmp_path
):
    invalid_entries = [
        (7, "no_game_id"),
        (game(None), "no_game_id"),
        (game(2) | {"awayteam": "Elms"}, "no_team"),
        (game(3, gamedate="2024-02-30"), "bad_game_date"),
        (game(4, homescore=""), "bad_home_team_score"),
        (game(5, awayscore=2**31), "bad_visiting_team_score"),
        (game(6, gamestatus={"inningsplayed": 4.5}), "bad_innings_played"),
    ]
    valid_entry = game(1, None, homescore=0, awayscore="-1", gamestatus=None)
    bodies = [
        {"games": [*(entry for entry, _ in invalid_entries), valid_entry]},
        '{"games": [',
        None,
        [game(8)],
    ]
    board = scoreboard.Scoreboard(spark, str(tmp_path))
    for _ in range(2):
        board.update(make_feed_fetches(spark, "scoreboard", bodies))

    assert rows(board.read(), "game_id", "home_team_score", "visiting_team_score") == [
        ("1", 0, -1)
    ]
    assert rows(board.refusals.read(), "fetch_id", "entry_position", "reason") == [
        *(
            (0, position, reason)
            for position, (_, reason) in enumerate(invalid_entries)
        ),
        *((fetch_id, None, "unreadable_body") for fetch_id in (1, 2, 3)),
    ]


def test_latest_entry_overwrites_all_fields_regardless_of_arrival_order(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    latest_batch = make_feed_fetches(
        spark,
        "scoreboard",
        [{"games": [game(1, homescore=2), game(1, homescore=3)]}],
        9,
    )
    older_batches = [
        make_scoreboard_fetches(spark, game(1, field="Grove"), game(n), first=n)
        for n in (2, 4)
    ]
    for batch in (older_batches[0], latest_batch, older_batches[1]):
        batch.write.mode("append").parquet(input_dir)
        job = ScoreboardStream(spark, input_dir, str(tmp_path))
        job.catch_up()
    job.apply(older_batches[0], 0)

    assert rows(job.read(), "game_id", "home_team_score", "field") == [
        ("1", 3, None),
        ("2", None, None),
        ("4", None, None),
    ]


def test_running_stream_picks_up_new_fetches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ScoreboardStream(spark, str(input_dir), str(tmp_path))
    query = job.follow("1 second")
    try:
        make_scoreboard_fetches(spark, game(1)).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "game_id") == [("1",)]


def test_history_versions_every_change_including_reverts(spark):
    scores = [None, None, 1, "1", "bad", None, None]
    history_df = scoreboard.build_score_history(
        make_scoreboard_fetches(spark, *(game(1, homescore=score) for score in scores))
    )
    changed_at = NOON + timedelta(minutes=2)
    reverted_at = NOON + timedelta(minutes=5)
    assert rows(history_df, "version", "valid_from", "valid_to", "home_team_score") == [
        (1, NOON, changed_at, None),
        (2, changed_at, reverted_at, 1),
        (3, reverted_at, None, None),
    ]


def test_standings_count_only_complete_final_games(spark):
    final_fields = {"gamedate": "2024-06-01", "gamestatus": {"status": "FINAL"}}
    entries = [
        game(1, homescore=3, awayscore=1, **final_fields),
        game(2, "Firs", "Yews", homescore=2, awayscore=2, **final_fields),
        game(3, homescore=9, **final_fields),
        game(4, "Oaks", "Oaks", homescore=1, awayscore=0, **final_fields),
        game(5, homescore=1, awayscore=0, gamedate="2024-06-01"),
    ]
    scores = scoreboard.get_latest_scores(make_scoreboard_fetches(spark, *entries))
    assert rows(
        standings.standings(scores), "place", "team_name", "ties", "win_share"
    ) == [
        (1, "Oaks", 0, 1.0),
        (2, "Firs", 1, None),
        (2, "Yews", 1, None),
        (4, "Elms", 0, 0.0),
    ]
    assert (
        rows(standings.filter_final_games(scores), "game_date")
        == [(date(2024, 6, 1),)] * 2
    )


def test_publishes_latest_valid_body_with_metadata_and_preserves_other_seasons(
    spark, tmp_path
):
    body = {
        "year": 1,
        "Year": "1",
        "a": {"year": None, "é": [1.5, 2**70, "3", True]},
        "": None,
    }
    duplicate_key_body = '{"a": 0, ' + json.dumps(body)[1:]
    for season, bodies in (("2023", [{}]), ("2024", [{"old": 1}]), ("24", [{}])):
        snapshots.publish_snapshots(
            make_feed_fetches(spark, "leaders", bodies, 0, season),
            "leaders",
            str(tmp_path),
        )
    new_fetches = make_feed_fetches(
        spark, "leaders", [{"older": 1}, duplicate_key_body, '{"cut": '], first=1
    )
    published_df = snapshots.publish_snapshots(new_fetches, "leaders", str(tmp_path))

    assert rows(published_df, "fetch_id", "member_names") == [
        (2, ",Year,a,updatedAt,year")
    ]
    documents = {
        path.name: json.loads(path.read_bytes()) for path in tmp_path.glob("*/*.json")
    }
    metadata = {"year": "2024", "updatedAt": "2024-06-01T12:02:00.000Z"}
    assert documents == {
        "2023-league-leaders.json": {
            "year": "2023",
            "updatedAt": "2024-06-01T12:00:00.000Z",
        },
        "2024-league-leaders.json": body | metadata,
    }


def test_snapshot_preserves_extreme_numbers_and_ignores_stale_fetches(spark, tmp_path):
    fields = f'"huge": 1e400, "long": {10**44 + 1}, "twice": {{"a": 1, "a": 2}}'
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        for fetch_id, body in ((9, f"{{{fields}}}"), (1, {"older": True})):
            fetches = make_feed_fetches(spark, "standings", [body], fetch_id)
            published_df = snapshots.publish_snapshots(
                fetches, "standings", str(tmp_path)
            )
    assert rows(published_df, "fetch_id") == [(9,)]
    document = (tmp_path / "standings" / "2024-standings.json").read_text()
    assert all(field in document for field in fields.split(", ", 2))


def test_load_feeds_is_idempotent_and_handles_out_of_order_files(spark, tmp_path):
    def make_scoreboard_body(status):
        game = {
            "gameid": 1,
            "hometeam": {},
            "awayteam": {},
            "gamestatus": {"status": status},
        }
        return json.dumps({"games": [game]}, indent=1)

    landing_dir = str(tmp_path / "landing")
    site_dir = tmp_path / "site"
    for fetch_id, status, bodies in (
        (5, "FINAL", [{"new": 1}, None]),
        (0, "SCHEDULED", [{"old": 1}]),
    ):
        scores = make_feed_fetches(
            spark, "scoreboard", [make_scoreboard_body(status)], fetch_id
        )
        landed.land_fetches(
            scores.union(make_feed_fetches(spark, "leaders", bodies, fetch_id + 1)),
            landing_dir,
        )
        landed.load_feeds(spark, landing_dir, str(site_dir))
    files_before = sorted(site_dir.rglob("*"))
    landed.load_feeds(spark, landing_dir, str(site_dir))

    assert sorted(site_dir.rglob("*")) == files_before
    contents = landed.read_site_contents(spark, str(site_dir))
    assert rows(contents, "item_key", "fetch_id", "game_status", "member_names") == [
        ("1", 5, "FINAL", None),
        ("league-leaders/2024-league-leaders.json", 6, None, "new,updatedAt,year"),
    ]
    rejected_df = spark.read.parquet(str(site_dir / "leaders_refusals"))
    assert rows(rejected_df, "fetch_id", "reason") == [(7, "unreadable_body")]


def test_rejected_records_are_compacted_into_one_file_across_updates(spark, tmp_path):
    board = scoreboard.Scoreboard(spark, str(tmp_path))
    for fetch_id in (1, 2, 3, 2):
        fetch = {
            "fetch_id": fetch_id,
            "feed": "scoreboard",
            "fetched_at": at("2024-07-01"),
        }
        board.update(table(spark, "feed_documents", [fetch]))
    assert rows(board.refusals.read(), "fetch_id") == [(1,), (2,), (3,)]
    assert len(board.refusals.read().inputFiles()) == 1
