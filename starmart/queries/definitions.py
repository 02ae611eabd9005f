"""Discover the predefined jobs and load their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions of the `starmart.queries` subpackages, keyed by name."""
    modules = pkgutil.iter_modules([str(Path(__file__).parent)], f"{__package__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def sql_definition(query: Callable) -> str | None:
    """Load the SQL file named after `query`, if any, expanding `{{name}}` from `shared_sql`."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _render_sql_template(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        template,
    )
