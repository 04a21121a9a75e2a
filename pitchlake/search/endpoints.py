"""Search endpoint definitions: parameter domains, defaults, filters and sort order."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, concat, like, lit, when

from pitchlake.domains import (
    COLUMN_DOMAINS,
    CalendarDate,
    Domain,
    Identifier,
    OneOf,
    BoundedText,
    IntegerRange,
)
from pitchlake.functions.columns import all_of
from pitchlake.functions.text import to_like_pattern

MAX_LIMIT = 1000

PITCH_SORT_COLUMNS = ("game_id", "pitch_number", "pitch_date", "pitch_time")

_PAGINATION_PARAMS = {
    "page": IntegerRange(1),
    "limit": IntegerRange(1, MAX_LIMIT),
    "order": OneOf(("ASC", "DESC")),
}


class InvalidSearch(ValueError):
    """Raised for invalid search parameters. ``problems`` maps each name to its error message."""

    def __init__(self, errors: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name}: {message}" for name, message in errors.items())
        )
        self.problems = dict(errors)


class TeamName(Domain):
    """An existing team's name, which can only be validated against the teams table."""


class MatchType(Enum):
    """A filter's comparison mode. In patterns, ``%`` matches any text and ``_`` one character."""

    EQUAL = auto()
    PATTERN = auto()
    PATTERN_ANYWHERE = auto()


@dataclass(frozen=True)
class Filter:
    """An optional search filter. ``source`` is the filtered column, if it differs from ``name``."""

    name: str
    domain: Domain
    match: MatchType = MatchType.EQUAL
    source: str | None = None

    @property
    def subject(self) -> Column:
        """The filtered column, cast to string for pattern filters."""
        column = col(self.source or self.name)
        return column if self.match is MatchType.EQUAL else column.cast("string")

    def operand(self, value: Column) -> Column:
        """Return the comparison operand: the value itself, or its ``LIKE`` pattern."""
        if self.match is MatchType.PATTERN_ANYWHERE:
            value = concat(lit("%"), value, lit("%"))
        return value if self.match is MatchType.EQUAL else to_like_pattern(value)

    def holds(self, operand: Column) -> Column:
        """Build the filter predicate for ``operand``. Nulls never match."""
        if self.match is MatchType.EQUAL:
            return self.subject == operand
        return like(self.subject, operand)


@dataclass(frozen=True)
class Endpoint:
    """A search endpoint. ``id_column`` breaks ties on ``sort_column``, so pages never overlap."""

    name: str
    filters: tuple[Filter, ...]
    sort_column: str
    id_column: str
    default_order: str
    paged: bool = True
    has_date_range: bool = False

    @property
    def domains(self) -> dict[str, Domain]:
        """The domain of each accepted parameter, keyed by name."""
        date_range_params = (
            ("date_range_start", "date_range_end") if self.has_date_range else ()
        )
        filter_domains = {spec.name: spec.domain for spec in self.filters}
        return {
            **filter_domains,
            **dict.fromkeys(date_range_params, CalendarDate()),
            **_PAGINATION_PARAMS,
        }

    @property
    def defaults(self) -> dict[str, object]:
        """The default parameter values. Unpaginated endpoints return all matches by default."""
        return {
            "page": 1,
            "limit": 20 if self.paged else None,
            "order": self.default_order,
        }

    def check(self, params: Mapping[str, object]) -> dict[str, object]:
        """Return validated parameters with defaults, or raise :class:`InvalidSearch`."""
        validated, errors = self.defaults, {}
        for name, value in sorted(params.items()):
            if name not in self.domains:
                errors[name] = f"is no parameter of the {self.name} search"
            elif value is not None:
                try:
                    validated[name] = self.domains[name].coerce(value)
                except ValueError as error:
                    errors[name] = str(error)
        if errors:
            raise InvalidSearch(errors)
        return validated

    def condition(self, params: Mapping[str, object]) -> Column:
        """Build a predicate requiring every filter in the validated parameters to match."""
        active_filters = (spec for spec in self.filters if spec.name in params)
        return all_of(
            spec.holds(spec.operand(lit(params[spec.name]))) for spec in active_filters
        )

    def ordering(self, descending: Column) -> list[Column]:
        """Return the sort expressions. Nulls sort as largest; the direction may vary by group."""
        sort_key = col(self.sort_column)
        return [
            when(descending, sort_key).desc_nulls_first(),
            when(~descending, sort_key).asc_nulls_last(),
            asc_nulls_last(self.id_column),
        ]


def _build_id_filters(*names: str) -> list[Filter]:
    return [Filter(name, Identifier()) for name in names]


def _build_column_filters(
    table: str, match_type: MatchType = MatchType.EQUAL
) -> list[Filter]:
    return [
        Filter(name, domain, match_type)
        for name, domain in COLUMN_DOMAINS[table].items()
    ]


_BALLPARK_DOMAINS = COLUMN_DOMAINS["ballparks"]

PITCH_SEARCH = Endpoint(
    name="pitches",
    filters=(
        *_build_id_filters("game_id", "pitcher_id", "batter_id", "catcher_id"),
        *_build_column_filters("pitches"),
        Filter("date", CalendarDate(), source="pitch_date"),
    ),
    sort_column="pitch_time",
    id_column="game_id",
    default_order="DESC",
    has_date_range=True,
)

PLAYER_SEARCH = Endpoint(
    name="players",
    filters=(
        *_build_id_filters("player_id", "team_id"),
        *_build_column_filters("players"),
        Filter("player_name", Domain(), MatchType.PATTERN_ANYWHERE),
        Filter("team_name", Domain(), MatchType.PATTERN_ANYWHERE),
    ),
    sort_column="player_name",
    id_column="player_id",
    default_order="ASC",
)

GAME_SEARCH = Endpoint(
    name="games",
    filters=(
        Filter("home_team_name", TeamName()),
        Filter("visiting_team_name", TeamName()),
        Filter(
            "ballpark_name",
            _BALLPARK_DOMAINS["ballpark_name"],
            MatchType.PATTERN_ANYWHERE,
        ),
        Filter("date", BoundedText(50), MatchType.PATTERN_ANYWHERE, source="game_date"),
    ),
    sort_column="game_date",
    id_column="game_id",
    default_order="DESC",
)

TEAM_SEARCH = Endpoint(
    name="teams",
    filters=(
        *_build_column_filters("teams", MatchType.PATTERN_ANYWHERE),
        Filter(
            "home_ballpark_name",
            _BALLPARK_DOMAINS["ballpark_name"],
            MatchType.PATTERN,
            source="ballpark_name",
        ),
    ),
    sort_column="team_name",
    id_column="team_id",
    default_order="DESC",
    paged=False,
)

BALLPARK_SEARCH = Endpoint(
    name="ballparks",
    filters=(
        Filter(
            "ballpark_name",
            _BALLPARK_DOMAINS["ballpark_name"],
            MatchType.PATTERN_ANYWHERE,
        ),
        Filter("city", _BALLPARK_DOMAINS["city"], MatchType.PATTERN_ANYWHERE),
        Filter(
            "state",
            _BALLPARK_DOMAINS["state_code"],
            MatchType.PATTERN_ANYWHERE,
            source="state_code",
        ),
    ),
    sort_column="ballpark_name",
    id_column="ballpark_id",
    default_order="ASC",
    paged=False,
)

ENDPOINTS = (PITCH_SEARCH, PLAYER_SEARCH, GAME_SEARCH, TEAM_SEARCH, BALLPARK_SEARCH)


def pitch_ordering(descending: Column) -> list[Column]:
    """Return the pitch sort order: dates always ascend, and ``descending`` applies within a day."""
    return [
        asc_nulls_last("pitch_date"),
        *PITCH_SEARCH.ordering(descending),
        asc_nulls_last("pitch_number"),
    ]
