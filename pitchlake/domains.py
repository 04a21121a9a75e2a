"""Shared value domains for validating search arguments, logged requests and stored columns."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import length, translate, when

from pitchlake.functions.text import full_match
from pitchlake.functions.times import ISO_DATE, parse_date

_DIGITS = "[0-9]{1,9}"
_UUID4 = "(?i:[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})"


class Domain:
    """A set of allowed values. The base class allows any string."""

    def coerce(self, argument: object) -> object:
        """Validate and convert an argument, raising ``ValueError`` if it is not allowed."""
        if not isinstance(argument, str):
            raise ValueError("must be text")
        return argument

    def parse(self, text: Column) -> Column:
        """Parse a logged string, returning null if it is malformed."""
        return text

    def contains(self, value: Column) -> Column:
        """Return whether a parsed or stored value is allowed; never true for null."""
        return value.isNotNull()


@dataclass(frozen=True)
class BoundedText(Domain):
    """A string of at most ``max_length`` code points."""

    max_length: int

    def coerce(self, argument: object) -> object:
        if not isinstance(argument, str) or len(argument) > self.max_length:
            raise ValueError(f"must be text of at most {self.max_length} characters")
        return argument

    def contains(self, value: Column) -> Column:
        return length(value) <= self.max_length


@dataclass(frozen=True)
class OneOf(Domain):
    """An enumeration of allowed strings, matched exactly."""

    words: tuple[str, ...]

    def coerce(self, argument: object) -> object:
        if argument not in self.words:
            raise ValueError(f"must be one of {', '.join(self.words)}")
        return argument

    def contains(self, value: Column) -> Column:
        return value.isin(*self.words)


@dataclass(frozen=True)
class IntegerRange(Domain):
    """An integer between ``low`` and ``high``, inclusive."""

    low: int
    high: int = 2**31 - 1

    def coerce(self, argument: object) -> object:
        text = str(argument)
        if not (re.fullmatch(_DIGITS, text) and self.low <= int(text) <= self.high):
            raise ValueError(f"must be a whole number from {self.low} to {self.high}")
        return int(text)

    def parse(self, text: Column) -> Column:
        return when(full_match(text, _DIGITS), text.try_cast("int"))

    def contains(self, value: Column) -> Column:
        return value.between(self.low, self.high)


class Identifier(Domain):
    """A hyphenated, case-insensitive version-4 UUID. Stored ids are lowercase."""

    def coerce(self, argument: object) -> object:
        if not re.fullmatch(_UUID4, str(argument)):
            raise ValueError("must be a version-4 UUID")
        return str(argument).lower()

    def parse(self, text: Column) -> Column:
        return when(full_match(text, _UUID4), translate(text, "ABCDEF", "abcdef"))


class CalendarDate(Domain):
    """A valid date in YYYY-MM-DD format."""

    def coerce(self, argument: object) -> object:
        if not re.fullmatch(ISO_DATE, str(argument)):
            raise ValueError("must be a date written YYYY-MM-DD")
        return date.fromisoformat(str(argument))

    def parse(self, text: Column) -> Column:
        return parse_date(text)


# Categorical values in tracking files: inning halves, handedness, pitch types, calls and results.
HALVES = ("Top", "Bottom")
SIDES = ("Left", "Right")
PITCH_TYPES = (
    "Changeup",
    "Curveball",
    "Cutter",
    "Four-Seam",
    "Sinker",
    "Slider",
    "Splitter",
)
BALL_CALLS = ("BallCalled", "BallInDirt", "BallIntentional")
FOUL_CALLS = ("FoulBall", "FoulBallFieldable", "FoulBallNotFieldable")
STRIKE_CALLS = ("StrikeCalled", "StrikeSwinging")
PITCH_CALLS = (*BALL_CALLS, *FOUL_CALLS, "HitByPitch", "InPlay", *STRIKE_CALLS)
SWING_CALLS = (*FOUL_CALLS, "InPlay", "StrikeSwinging")
TAKEN_CALLS = ("BallCalled", "StrikeCalled")
HITS = ("Single", "Double", "Triple", "HomeRun")
PLAY_RESULTS = (*HITS, "Error", "FieldersChoice", "Out", "Sacrifice")
UNDEFINED = "Undefined"

_HANDEDNESS = OneOf((*SIDES, "Switch", "Unknown"))
_NAME = BoundedText(100)

# Allowed search values for each stored column, keyed by table.
COLUMN_DOMAINS: dict[str, dict[str, Domain]] = {
    "pitches": {
        "inning": IntegerRange(1),
        "outs": IntegerRange(0, 3),
        "strikes": IntegerRange(0, 3),
        "balls": IntegerRange(0, 4),
        "top_or_bottom": OneOf(HALVES),
        "auto_pitch_type": OneOf(PITCH_TYPES),
        "pitch_call": OneOf((*PITCH_CALLS, UNDEFINED)),
        "play_result": OneOf((*PLAY_RESULTS, UNDEFINED)),
    },
    "players": {
        "player_pitching_handedness": _HANDEDNESS,
        "player_batting_handedness": _HANDEDNESS,
    },
    "teams": {"league": OneOf(("north", "south")), "team_name": _NAME},
    "ballparks": {"ballpark_name": _NAME, "city": _NAME, "state_code": BoundedText(2)},
}
