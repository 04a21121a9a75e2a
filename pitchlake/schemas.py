"""Input table schemas. Each maps column names to Spark SQL types, in column order."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _xyz_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{axis}" for axis in "xyz"]


def _polynomial_columns(prefix: str, degree: int) -> list[str]:
    return [f"{prefix}_{axis}c{power}" for axis in "xyz" for power in range(degree + 1)]


FIELDERS = ("first_b", "second_b", "third_b", "ss", "lf", "cf", "rf")

# The player id column for each role in a pitch.
ROLE_COLUMNS = {
    "pitcher": "pitcher_id",
    "batter": "batter_id",
    "catcher": "catcher_id",
    **{fielder: f"{fielder}_player_id" for fielder in FIELDERS},
}

# Game state at the time of the pitch, and the resulting outs and runs.
SITUATION_COLUMNS = (
    "inning",
    "pa_of_inning",
    "pitch_of_pa",
    "outs",
    "balls",
    "strikes",
    "outs_on_play",
    "runs_scored",
)

# Text labels assigned to a pitch by the operator or the tracking device.
TAG_COLUMNS = (
    "top_or_bottom",
    "pitcher_throws",
    "pitcher_team_code",
    "batter_side",
    "batter_team_code",
    "catcher_throws",
    "pitcher_set",
    "tagged_pitch_type",
    "auto_pitch_type",
    "pitch_call",
    "k_or_bb",
    "tagged_hit_type",
    "auto_hit_type",
    "play_result",
    "notes",
    "tilt",
    *(f"pitch_{phase}_confidence" for phase in ("release", "location", "movement")),
    *(f"hit_{phase}_confidence" for phase in ("launch", "landing")),
    *(
        f"catcher_throw_{phase}_confidence"
        for phase in ("catch", "release", "location")
    ),
)

# Radar readings of the pitch itself.
PITCH_READINGS = (
    "rel_speed",
    "spin_rate",
    "vert_rel_angle",
    "horz_rel_angle",
    "spin_axis",
    "rel_height",
    "rel_side",
    "extension",
    "vert_break",
    "induced_vert_break",
    "horz_break",
    "plate_loc_height",
    "plate_loc_side",
    "zone_speed",
    "vert_appr_angle",
    "horz_appr_angle",
    "zone_time",
    "pfxx",
    "pfxz",
    *(f"{derivative}{axis}0" for derivative in ("", "v", "a") for axis in "xyz"),
    "effective_velo",
    "speed_drop",
    *_xyz_columns("pitch_last_measured"),
    *_polynomial_columns("pitch_trajectory", 2),
)

# Radar readings of the batted ball.
HIT_READINGS = (
    "exit_speed",
    "angle",
    "direction",
    "hit_spin_rate",
    "hit_spin_axis",
    "distance",
    "last_tracked_distance",
    "bearing",
    "hang_time",
    "max_height",
    "measured_duration",
    *_xyz_columns("position_at_110"),
    *_xyz_columns("contact_position"),
    *_polynomial_columns("hit_trajectory", 8),
)

# Radar readings of the catcher's throw.
THROW_READINGS = (
    "throw_speed",
    "pop_time",
    "exchange_time",
    "time_to_base",
    *_xyz_columns("catch_position"),
    *_xyz_columns("throw_position"),
    *_xyz_columns("base_position"),
    *_polynomial_columns("throw_trajectory", 2),
)

RADAR_READINGS = (*PITCH_READINGS, *HIT_READINGS, *THROW_READINGS)

# Fielder positions at release: x is depth, z is lateral position.
FIELDER_POSITIONS = tuple(
    f"{fielder}_position_at_release_{axis}" for fielder in FIELDERS for axis in "xz"
)

PITCHES: Schema = {
    "game_id": "string",
    "pitch_number": "int",
    "pitch_date": "date",
    "pitch_time": "string",
    "local_date_time": "string",
    **dict.fromkeys(ROLE_COLUMNS.values(), "string"),
    **dict.fromkeys(SITUATION_COLUMNS, "int"),
    **dict.fromkeys(TAG_COLUMNS, "string"),
    "detected_shift": "string",
    **dict.fromkeys((*RADAR_READINGS, *FIELDER_POSITIONS), "double"),
}

GAMES: Schema = {
    "game_id": "string",
    "home_team_id": "string",
    "visiting_team_id": "string",
    "ballpark_id": "string",
    "verified": "boolean",
    "game_date": "date",
    "daily_game_number": "int",
}

PLAYERS: Schema = {
    "player_id": "string",
    "player_name": "string",
    "team_id": "string",
    "player_pitching_handedness": "string",
    "player_batting_handedness": "string",
}

TEAMS: Schema = dict.fromkeys(
    ("team_id", "team_code", "team_name", "league", "home_ballpark_id"), "string"
)

BALLPARKS: Schema = dict.fromkeys(
    (
        "ballpark_id",
        "ballpark_name",
        "city",
        "state_code",
        "dimensions",
        "home_team_id",
    ),
    "string",
)

ARRIVALS: Schema = {"file_key": "string", "arrived_at": "timestamp"}

TRACKING_FILES: Schema = {**ARRIVALS, "csv_text": "string"}

VENDOR_FILES: Schema = {
    "folder": "string",
    "file_name": "string",
    "listed_at": "timestamp",
    "size_bytes": "bigint",
}

FEED_DOCUMENTS: Schema = {
    "fetch_id": "bigint",
    "feed": "string",
    "season": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

DIRECTORY_UPDATES: Schema = {
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

WIDGET_LAUNCHES: Schema = {
    "widget_id": "bigint",
    "user_id": "bigint",
    "launched_at": "timestamp",
}

USER_SESSIONS: Schema = {"sid": "string", "sess": "string", "expires_at": "timestamp"}

TOKEN_REQUESTS: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "token": "string",
    "public_widget_id": "string",
}

SEARCH_REQUESTS: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "endpoint": "string",
    "params": "string",
}

TABLES: dict[str, Schema] = {
    "pitches": PITCHES,
    "games": GAMES,
    "players": PLAYERS,
    "teams": TEAMS,
    "ballparks": BALLPARKS,
    "tracking_files": TRACKING_FILES,
    "vendor_files": VENDOR_FILES,
    "feed_documents": FEED_DOCUMENTS,
    "directory_updates": DIRECTORY_UPDATES,
    "widget_launches": WIDGET_LAUNCHES,
    "user_sessions": USER_SESSIONS,
    "token_requests": TOKEN_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}

PITCH_KEY = ["game_id", "pitch_number"]
GAME_KEY = ["home_team_id", "visiting_team_id", "game_date", "daily_game_number"]

# The natural key of each warehouse table. Uniqueness is not enforced.
NATURAL_KEYS = {
    "pitches": PITCH_KEY,
    "games": GAME_KEY,
    "players": ["player_name", "team_id"],
    "teams": ["team_code"],
    "ballparks": ["ballpark_name"],
}
