"""The two kinds of tracking file, and the header under which each holds each field."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from pitchlake import schemas
from pitchlake.functions.columns import array_literal

# The ways to read a cell, with the type of the value. In a "tag", 'Undefined' and 'nan' mean null.
CELL_TYPES = {
    "string": "string",
    "tag": "string",
    "date": "date",
    "int": "int",
    "double": "double",
}

_FIELDER_LABELS = dict(
    zip(schemas.FIELDERS, ("1B", "2B", "3B", "SS", "LF", "CF", "RF"), strict=True)
)

# The headers that are not simply the field's words, capitalized and joined.
_IRREGULAR_HEADERS = {
    "pitch_number": "PitchNo",
    "pitch_date": "Date",
    "pitch_time": "Time",
    "pa_of_inning": "PAofInning",
    "pitch_of_pa": "PitchofPA",
    "top_or_bottom": "Top/Bottom",
    "pitcher_team_code": "PitcherTeam",
    "batter_team_code": "BatterTeam",
    "k_or_bb": "KorBB",
    **{name: name for name in "pfxx pfxz x0 y0 z0 vx0 vy0 vz0 ax0 ay0 az0".split()},
}


def header_of(field: str) -> str:
    """The header under which files hold a field, such as 'RelSpeed' or '1B_Name'."""
    for fielder, label in _FIELDER_LABELS.items():
        if field.startswith(f"{fielder}_"):
            return f"{label}_{header_of(field.removeprefix(f'{fielder}_'))}"
    return _IRREGULAR_HEADERS.get(field) or "".join(
        map(str.capitalize, field.split("_"))
    )


@dataclass(frozen=True)
class RoleFields:
    """The fields in which a record gives the name, team and hand of the player in one role."""

    role: str
    name: str
    team: str
    hand: str | None = None


@dataclass(frozen=True)
class FileLayout:
    """The fields that a kind of file must have. Those named like a pitch column fill it.

    A parsed record holds one array per cell type rather than one column per field. That gives both
    kinds one schema, and keeps plans and generated code small until the final projection.
    """

    kind: str
    fields: tuple[str, ...]
    tag_field: str
    roles: tuple[RoleFields, ...]

    def cell_type(self, field: str) -> str:
        """Which of ``CELL_TYPES`` the field has."""
        return (
            "tag" if field == self.tag_field else schemas.PITCHES.get(field, "string")
        )

    def fields_of(self, cell_type: str) -> list[str]:
        """The fields of one type, in the order of that type's array."""
        return [field for field in self.fields if self.cell_type(field) == cell_type]

    @property
    def headers_by_type(self) -> dict[str, list[str]]:
        """The headers of each type's fields."""
        return {name: list(map(header_of, self.fields_of(name))) for name in CELL_TYPES}

    def value_sql(self, field: str, parsed: str = "parsed") -> str:
        """SQL for the field's value in a parsed record."""
        cell_type = self.cell_type(field)
        return f"{parsed}.`{cell_type}`[{self.fields_of(cell_type).index(field)}]"


PITCH_FILE = FileLayout(
    kind="pitch",
    fields=(
        *("pitcher", "batter", "catcher", "catcher_team", "home_team", "away_team"),
        *("pitch_number", "pitch_date", "pitch_time", "local_date_time"),
        *schemas.SITUATION_COLUMNS,
        *schemas.TAG_COLUMNS,
        *schemas.RADAR_READINGS,
    ),
    tag_field="pitcher_set",
    roles=(
        RoleFields("pitcher", "pitcher", "pitcher_team_code", "pitcher_throws"),
        RoleFields("batter", "batter", "batter_team_code", "batter_side"),
        RoleFields("catcher", "catcher", "catcher_team"),
    ),
)

POSITIONING_FILE = FileLayout(
    kind="positioning",
    fields=(
        "pitcher_team_code",
        *(f"{fielder}_name" for fielder in schemas.FIELDERS),
        *("pitch_number", "pitch_date", "pitch_time", "pitch_call", "play_result"),
        "detected_shift",
        *schemas.FIELDER_POSITIONS,
    ),
    tag_field="play_result",
    roles=tuple(
        RoleFields(name, f"{name}_name", "pitcher_team_code")
        for name in schemas.FIELDERS
    ),
)

LAYOUTS = (PITCH_FILE, POSITIONING_FILE)


def select_by_file_kind(choice: Callable[[FileLayout], Column]) -> Column:
    """``choice(layout)`` for the layout of the row's ``file_kind``; null for other files."""
    return coalesce(
        *(when(col("file_kind") == each.kind, choice(each)) for each in LAYOUTS)
    )


def required_headers() -> Column:
    """The headers that the row's ``file_kind`` needs."""
    return select_by_file_kind(
        lambda layout: array_literal(map(header_of, layout.fields), "string")
    )
