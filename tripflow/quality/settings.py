"""Parse data quality checks from TOML so they can be configured without code changes.

See ``example_checks.toml`` in this package for an example of every check type.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Collection, Iterable, Mapping

from tripflow.quality.checks import (
    ERROR,
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Relationship,
    Unique,
)

# Maps each check type to its class and the keys it requires in addition to model and column.
_CHECK_TYPES: dict[str, tuple[Callable[..., Check], tuple[str, ...]]] = {
    NotNull.name: (NotNull, ()),
    Unique.name: (Unique, ()),
    AcceptedValues.name: (AcceptedValues, ("values",)),
    Relationship.name: (Relationship, ("parent", "parent_column")),
}


class SettingsError(ValueError):
    """Raised when the settings have an unknown name, an invalid value or a missing required key."""


def parse_checks(
    toml_text: str, overrides: Mapping[str, object] | None = None
) -> list[Check]:
    """Parse the ``[[checks]]`` of a settings file. ``"$name"`` values are resolved from the file's
    ``[variables]``, with ``overrides`` taking precedence. Severity defaults to ``ERROR``.
    """
    settings, overrides = tomllib.loads(toml_text), overrides or {}
    _require_known(settings, ["variables", "checks"], "section")
    variables = settings.get("variables", {})
    _require_known(overrides, variables, "variable")
    return [
        _parse_check(entry, {**variables, **overrides})
        for entry in settings.get("checks", [])
    ]


def parse_overrides(assignments: Iterable[str]) -> dict[str, object]:
    """Parse variable overrides from TOML assignments such as ``payment_types=[1,2]``."""
    return tomllib.loads("\n".join(assignments))


def require_columns(
    checks: Iterable[Check], models: Models, model_names: Collection[str]
) -> None:
    """Refuse checks on an unknown model or column before any of them has run."""
    for check in checks:
        for model, column in check.columns_read():
            _require_known([model], model_names, "model")
            _require_known([column], models(model).columns, f"column of {model}")


def _parse_check(entry: Mapping[str, object], variables: Mapping[str, object]) -> Check:
    def resolve_value(key: str) -> object:
        if key not in entry:
            raise SettingsError(f"{key!r} is missing from the check {dict(entry)}")
        value = entry[key]
        if isinstance(value, str) and value.startswith("$"):
            _require_known([value[1:]], variables, "variable")
            value = variables[value[1:]]
        if not isinstance(value, list if key == "values" else str):
            raise SettingsError(f"{value!r} is not a valid {key!r}")
        return tuple(value) if key == "values" else value

    _require_known([resolve_value("check")], _CHECK_TYPES, "check")
    check_class, extra_keys = _CHECK_TYPES[resolve_value("check")]
    _require_known(
        entry, ["model", "column", "check", "severity", *extra_keys], "entry"
    )
    severity = resolve_value("severity") if "severity" in entry else ERROR
    return check_class(
        resolve_value("model"),
        resolve_value("column"),
        severity,
        *map(resolve_value, extra_keys),
    )


def _require_known(
    names: Iterable[str], valid_names: Collection[str], label: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise SettingsError(
                f"unknown {label} {name!r}; expected one of {sorted(valid_names)}"
            )
