"""Parse job settings from ``KEY=VALUE`` arguments and environment variables."""

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from footfall.functions.clock import to_utc
from footfall.schemas import Vocabulary


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


class Settings:
    """Job settings. Arguments override environment variables, and empty values are ignored."""

    def __init__(self, arguments: Sequence[str], environment: Mapping[str, str]):
        pairs = [argument.partition("=") for argument in arguments]
        if not all(key and separator for key, separator, _ in pairs):
            raise SettingsError("Settings must be given as KEY=VALUE")
        entries = [*environment.items(), *[(key, value) for key, _, value in pairs]]
        self._values = {key: value for key, value in entries if value}

    def __getitem__(self, key: str) -> str:
        self.require([key])
        return self._values[key]

    def require(self, keys: Sequence[str]) -> None:
        """Raise a ``SettingsError`` listing all missing keys, if there are any."""
        missing = [key for key in keys if key not in self._values]
        if missing:
            raise SettingsError(f"Missing required settings: {', '.join(missing)}")

    def get(self, key: str, default: str | None = None) -> str | None:
        return self._values.get(key, default)

    def choice(
        self, key: str, choices: Collection[str], default: str | None = None
    ) -> str:
        value = self.get(key, default) or self[key]
        if value not in choices:
            raise SettingsError(f"{key} must be one of: {', '.join(choices)}")
        return value

    def flag(self, key: str) -> bool:
        return self.choice(key, ("true", "false"), "false") == "true"

    def positive(self, key: str, default: int) -> int:
        value = self.get(key, str(default))
        if not value.isdecimal() or int(value) == 0:
            raise SettingsError(f"{key} must be a positive whole number")
        return int(value)

    def moment(self, key: str) -> datetime | None:
        """Parse an ISO date or timestamp, assuming UTC if it has no time zone. Return None if unset."""
        try:
            return to_utc(self._values[key]) if key in self._values else None
        except ValueError:
            raise SettingsError(
                f"{key} must be an ISO date or time, such as 2026-06-01"
            ) from None

    def vocabulary(self, key: str) -> Vocabulary:
        """Parse the event type vocabulary, falling back to the default if unset."""
        try:
            return Vocabulary.parse(self.get(key, str(Vocabulary())))
        except ValueError as error:
            raise SettingsError(f"{key}: {error}") from None

    def options(self, key: str) -> dict[str, str]:
        """Parse a JSON object of connector options. Errors omit the value because it may contain passwords."""
        try:
            options = json.loads(self.get(key, "{}"))
        except json.JSONDecodeError:
            options = None
        if not isinstance(options, dict):
            raise SettingsError(f"{key} must be a JSON object")
        return {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in options.items()
        }
