"""Look up queries and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{__package__}.{name}.queries") for name in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each ``.sql`` file as one statement, inlining ``{{name}}`` references as subqueries."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in sorted(templates)}
