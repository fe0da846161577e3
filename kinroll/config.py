"""Settings that change results.  Every "today" is an explicit ``as_of``."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class NumberRules:
    """How insurance numbers are validated.

    ``length`` is an exact length when validating and a maximum when searching;
    ``modulus`` selects the check-digit rule (10 is the left-counted Luhn
    variant, anything else is "payload mod m equals last digit").
    """

    length: int | None = None
    modulus: int | None = None


@dataclass(frozen=True)
class RegistryConfig:
    # Insurance numbers that stand for "not yet assigned" and are hidden in searches.
    placeholder_numbers: tuple[str, ...] = ("999999999",)
    adult_photo_months: int = 60
    child_photo_months: int = 12
    age_of_majority: int = 18
    numbers: NumberRules = field(default_factory=NumberRules)
    worker_mode: bool = False
    photo_required: bool = False
    # Folder, or URI of one, that holds the photos stored as files.
    photo_root: str | None = None
    facility_mandatory: bool = False


DEFAULT_CONFIG = RegistryConfig()
