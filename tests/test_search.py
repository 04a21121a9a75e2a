"""Tests for single searches, request log validation and bulk searches."""

import json
import random
import re
import uuid
from datetime import date
from pathlib import Path

import pytest

from pitchlake.operators import ordering
from pitchlake.schemas import PITCHES
from pitchlake.search import bulk, bulk_pitches, single
from pitchlake.search.endpoints import InvalidSearch
from pitchlake.search.requests import validate_requests
from pitchlake.sources.tables import load_table
from tests.support import assert_same_rows, get_physical_plan, rows, settings, table

IDS = [str(uuid.UUID(int=n * 0xABCDEF, version=4)) for n in range(1, 4)]
DAYS = [date(2024, 6, day) for day in (1, 2, 5, 9)]


def make_request_log(spark, requests):
    """Build a request log in which every request appears twice."""
    log_rows = [
        (n, None, endpoint, json.dumps(params))
        for n, (endpoint, params) in enumerate(requests)
    ]
    return table(spark, "search_requests", log_rows * 2)


def matches_like(pattern, text):
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return text is not None and re.fullmatch(regex, text, re.DOTALL)


def sort_records(records, *keys):
    """Sort records by ``(column, descending)`` pairs, treating null as the largest value."""
    for name, descending in reversed(keys):
        records = sorted(
            records, key=lambda r, n=name: (r[n] is None, r[n]), reverse=descending
        )
    return records


def paginate(matches, params):
    limit = int(params.get("limit", 20))
    return list(enumerate(matches, 1))[(int(params.get("page", 1)) - 1) * limit :][
        :limit
    ]


@pytest.mark.parametrize(
    ("search", "table_count", "parameters"),
    [
        (
            single.search_pitches,
            1,
            {"outs": 4, "limit": 1001, "date": "2024-02-30", "colour": "x"},
        ),
        (
            single.search_pitches,
            1,
            {"game_id": "7", "inning": 0, "balls": True, "order": "desc"},
        ),
        (
            single.search_players,
            2,
            {"page": 0, "player_name": 5, "player_batting_handedness": "R"},
        ),
        (single.search_games, 3, {"date": "2" * 51, "ballpark_name": "x" * 101}),
        (single.search_teams, 2, {"league": "North", "limit": 0}),
        (single.search_ballparks, 1, {"state": "ABC"}),
    ],
)
def test_invalid_arguments_are_reported_before_reading_tables(
    search, table_count, parameters
):
    with pytest.raises(InvalidSearch) as exc_info:
        search(*[None] * table_count, **parameters)
    assert exc_info.value.problems.keys() == parameters.keys()


def test_validate_requests_classifies_logged_requests(spark):
    cases = [
        ("umpires", "{", "unknown_endpoint", None),
        ("pitches", "[]", "unreadable", None),
        ("pitches", "null", "unreadable", None),
        ("pitches", None, "valid", None),
        (
            "pitches",
            '{"outs": "000", "balls": null, "league": 5, "Page": "x"}',
            "valid",
            None,
        ),
        ("pitches", json.dumps({"game_id": IDS[0].upper()}), "valid", None),
        (
            "pitches",
            '{"page": 1, "outs": "+1", "inning": "1\\n"}',
            "invalid",
            "inning,outs,page",
        ),
        (
            "pitches",
            '{"date": "2024-06", "page": "1234567890"}',
            "invalid",
            "date,page",
        ),
        ("games", '{"date": "2024-06", "home_team_name": "Oaks"}', "valid", None),
        ("games", '{"visiting_team_name": "oaks"}', "invalid", "visiting_team_name"),
        ("players", '{"player_name": ["a"]}', "invalid", "player_name"),
        ("ballparks", '{"state": "😀😀"}', "valid", None),
    ]
    log_df = table(
        spark, "search_requests", [(n, None, *case[:2]) for n, case in enumerate(cases)]
    )
    result_df = validate_requests(
        log_df, table(spark, "teams", [("a", "A", "Oaks"), ("b", "B", "Oaks")])
    )
    assert [row[2:] for row in rows(result_df)] == [case[2:] for case in cases]


@pytest.fixture(scope="module")
def pitches():
    rng = random.Random(6)
    choices = {
        "game_id": IDS,
        "pitch_number": [1, 2],
        "pitch_date": DAYS,
        "pitch_time": ["09:00:00.00", "19:30:00.00"],
        "outs": [0, 1],
        "top_or_bottom": ["Top", "Bottom"],
    }
    return [{n: rng.choice([*c, None]) for n, c in choices.items()} for _ in range(400)]


@pytest.fixture(scope="module")
def pitch_searches():
    rng = random.Random(7)
    days = ["2024-05-01", *map(str, DAYS), "2024-06-03"]
    choices = {
        "game_id": [IDS[0].upper(), IDS[1]],
        "outs": ["0", "01", "3"],
        "top_or_bottom": ["Top"],
        "date": days,
        "date_range_start": days,
        "date_range_end": days,
        "order": ["ASC", "DESC"],
        "page": ["2", "5", "999999999"],
        "limit": ["3", "70", "1000"],
    }
    random_searches = [
        {n: rng.choice(c) for n, c in choices.items() if rng.random() < 0.35}
        for _ in range(300)
    ]
    return [{}, {"page": "5", "limit": "70"}, {"page": "21"}, *random_searches]


def filter_and_sort_pitches(pitches, params):
    def matches_filters(pitch):
        str_values = {
            **{name: str(value) for name, value in pitch.items()},
            "date": str(pitch["pitch_date"]),
        }
        filters = {name: value for name, value in params.items() if name in str_values}
        bounds = [params.get("date_range_start"), params.get("date_range_end")]
        in_range = None in bounds or bounds[0] <= str_values["date"] <= bounds[1]
        return in_range and all(
            str_values[n].lower().zfill(2) == v.lower().zfill(2)
            for n, v in filters.items()
        )

    time_key = ("pitch_time", params.get("order") != "ASC")
    sort_keys = [
        ("pitch_date", False),
        time_key,
        ("game_id", False),
        ("pitch_number", False),
    ]
    return [
        tuple(pitch.values())[:4]
        for pitch in sort_records(filter(matches_filters, pitches), *sort_keys)
    ]


def test_bulk_pitch_searches_match_reference_implementation(
    spark, pitches, pitch_searches
):
    log_df = make_request_log(spark, [("pitches", params) for params in pitch_searches])
    pitches_df = table(spark, "pitches", pitches)
    matches = [filter_and_sort_pitches(pitches, params) for params in pitch_searches]

    totals = rows(
        bulk_pitches.count_pitch_matches(log_df, pitches_df), "request_id", "total"
    )
    assert totals == list(enumerate(map(len, matches)))
    assert_same_rows(
        rows(bulk_pitches.answer_pitch_searches(log_df, pitches_df)),
        [
            (n, rank, *pitch)
            for n, params in enumerate(pitch_searches)
            for rank, pitch in paginate(matches[n], params)
        ],
    )


def test_single_pitch_searches(spark, pitches, pitch_searches):
    pitches_df = table(spark, "pitches", pitches)
    for params in pitch_searches[:12]:
        matches = filter_and_sort_pitches(pitches, params)
        actual = [row[:6] for row in rows(single.search_pitches(pitches_df, **params))]
        assert actual == [
            (rank, len(matches), *pitch) for rank, pitch in paginate(matches, params)
        ]


def test_pitch_search_pushes_down_page_dates_to_full_row_scan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(
            single.search_pitches(load_table(spark, data_dir, "pitches"), outs=0)
        )
    assert "TakeOrderedAndProject" in plan
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(outs,0\).*(In|EqualTo)\(pitch_date", plan
    )


def test_bulk_pattern_searches_match_reference_implementation(spark):
    rng = random.Random(8)

    def random_text(max_length):
        return "".join(rng.choices("aaabbA%_\\😀\n", k=rng.randint(0, max_length)))

    teams = {IDS[0]: "aab b", IDS[1]: None}
    players = [
        {
            "player_id": f"p{n:03}",
            "player_name": random_text(14),
            "team_id": rng.choice([*IDS, None]),
        }
        for n in range(150)
    ]
    searches = [
        {},
        {"team_name": ""},
        {"team_id": IDS[1].upper(), "order": "DESC", "page": "2"},
    ]
    searches += [{"player_name": player["player_name"]} for player in players[:60]]
    searches += [
        {"player_name": random_text(6), "limit": "4", "page": "2"} for _ in range(100)
    ]
    searches += [
        {"player_name": random_text(2), "team_name": random_text(3), "order": "DESC"}
        for _ in range(60)
    ]

    def matches_filters(player, params):
        values = {**player, "team_name": teams.get(player["team_id"])}
        patterns = {
            n: v.lower() if n == "team_id" else f"%{v}%" for n, v in params.items()
        }
        return all(
            matches_like(patterns[name], values[name])
            for name in params.keys() & values.keys()
        )

    expected = []
    for n, params in enumerate(searches):
        sort_keys = [
            ("player_name", params.get("order") == "DESC"),
            ("player_id", False),
        ]
        matches = sort_records(
            [player for player in players if matches_filters(player, params)],
            *sort_keys,
        )
        expected += [
            (n, rank, p["player_id"], len(matches))
            for rank, p in paginate(matches, params)
        ]

    result_df = bulk.answer_player_searches(
        make_request_log(spark, [("players", params) for params in searches]),
        table(spark, "players", players),
        table(
            spark, "teams", [(team_id, None, name) for team_id, name in teams.items()]
        ),
    )
    assert rows(result_df, "request_id", "place", "player_id", "total") == expected


def test_directory_searches_ignore_page_and_add_no_wildcards_to_home_ballpark(spark):
    teams = [("t1", "A", "Oaks", "north", "b1"), ("t2", "B", None, "north-east", "b2")]
    teams = table(spark, "teams", [*teams, ("t3", "C", "Homeless", "north", "gone")])
    ballparks = table(
        spark, "ballparks", [("b1", "Grove Park"), ("b2", "Park"), ("b3", None)]
    )
    searches = [
        ("teams", {"league": "north", "page": "9"}, ["t2", "t1"]),
        ("teams", {"home_ballpark_name": "Park"}, ["t2"]),
        (
            "teams",
            {"home_ballpark_name": "%Park", "order": "ASC", "limit": "1"},
            ["t1"],
        ),
        ("ballparks", {}, ["b1", "b2", "b3"]),
        ("ballparks", {"ballpark_name": "", "order": "DESC"}, ["b2", "b1"]),
    ]
    log_df = make_request_log(spark, [search[:2] for search in searches])
    bulk_rows = rows(bulk.answer_directory_searches(log_df, teams, ballparks))

    for n, (endpoint, params, expected_ids) in enumerate(searches):
        if endpoint == "teams":
            single_df = single.search_teams(teams, ballparks, **params)
        else:
            single_df = single.search_ballparks(ballparks, **params)
        assert (
            [row[1] for row in rows(single_df)]
            == [row[3] for row in bulk_rows if row[0] == n]
            == expected_ids
        )


def test_total_counts_matches_across_all_pages(spark):
    players_df = table(spark, "players", [(f"p{n:02}", "Ash, Al") for n in range(45)])
    result_df = single.search_players(
        players_df, table(spark, "teams", [("t",)]), page=3
    )
    assert rows(result_df, "place", "total", "pages") == [
        (rank, 45, 3) for rank in range(41, 46)
    ]


def test_broad_bulk_searches_sort_only_blocks_for_requested_pages(spark, monkeypatch):
    names = [f"Name {n:04d}" for n in range(2500)]
    players_df = table(
        spark, "players", [(f"p{n}", name) for n, name in enumerate(names)]
    )
    searches = [
        {"player_name": "%" * n + "Name", "limit": "3", "page": str(n)}
        for n in range(1, 61)
    ]
    sorted_row_counts = []

    def take_ranges_spy(matches_df, *args):
        sorted_row_counts.append(matches_df.count())
        return ordering.take_ranges(matches_df, *args)

    monkeypatch.setattr(bulk, "take_ranges", take_ranges_spy)
    log_df = make_request_log(spark, [("players", params) for params in searches])
    result_df = bulk.answer_player_searches(log_df, players_df, table(spark, "teams"))
    assert rows(result_df, "request_id", "place", "player_name", "total") == [
        (n // 3, n + 1, names[n], 2500) for n in range(180)
    ]
    assert sorted_row_counts[0] <= 60 * 2 * 51


def test_counts_matches_for_hundreds_of_filter_combinations(spark):
    values = {
        "game_id": IDS[0],
        "pitcher_id": IDS[1],
        "batter_id": IDS[2],
        "inning": 3,
        "outs": 1,
    }
    values |= {"balls": 2, "strikes": 0, "top_or_bottom": "Top"}
    # Each pitch has one null filter column, so a search matches one pitch per omitted filter.
    pitches_df = table(spark, "pitches", [values | {name: None} for name in values])
    searches = [
        {
            name: str(value)
            for bit, (name, value) in enumerate(values.items())
            if mask >> bit & 1
        }
        for mask in range(256)
    ]
    log_df = make_request_log(spark, [("pitches", params) for params in searches])
    totals = rows(
        bulk_pitches.count_pitch_matches(log_df, pitches_df), "request_id", "total"
    )
    assert totals == [(mask, 8 - mask.bit_count()) for mask in range(256)]
