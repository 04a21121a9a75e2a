"""Set fields on a JSON object while preserving the raw text of all other fields."""

import json
import re
from collections.abc import Mapping

_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def with_members(body: str, members: Mapping[str, str]) -> str:
    """Set ``members`` on the well-formed JSON object ``body``. Duplicate keys keep the last value.

    Existing values are copied verbatim, so numbers of any size or precision are preserved.
    """
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    fields = {}
    offset = body.index("{") + 1
    while body[start := _SEPARATOR_PATTERN.match(body, offset).end()] != "}":
        name, offset = decoder.raw_decode(body, start)
        _, offset = decoder.raw_decode(
            body, _SEPARATOR_PATTERN.match(body, offset).end()
        )
        fields[name] = body[start:offset]
    fields |= {
        name: f"{json.dumps(name)}:{json.dumps(value)}"
        for name, value in members.items()
    }
    return "{" + ",".join(fields.values()) + "}"
