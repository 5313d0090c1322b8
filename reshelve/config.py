"""Per-site migration settings and the loader for site config files."""

import re
import tomllib
from dataclasses import dataclass
from datetime import date
from os import PathLike
from pathlib import Path

# Sentinel id that the target system uses for a missing record or call number.
NO_ID = -1


@dataclass(frozen=True)
class Site:
    """Migration settings specific to one library."""

    library: int = 105
    barcode_prefix: str = "33577"
    barcode_width: int = 9
    first_record_id: int = 150_000
    run_date: date = date(2024, 8, 31)
    # Character encoding of binary catalogue exports: "marc-8" or "utf-8".
    marc_encoding: str = "marc-8"

    # Legacy locations whose items are excluded from the migration.
    refused_locations: tuple[str, ...] = (
        "Book & Cassette",
        "Large Print Books (Juvenile)",
        "Magazines (Juvenile)",
        "Magnifying glass",
        "Staff only",
    )
    # Substring replacements that merge upper-cased location names, applied in order.
    location_replacements: tuple[tuple[str, str], ...] = (
        ("FIRST READERS SUN LABEL", "FIRST READERS"),
        ("FIRST READERS MOON LABEL", "FIRST READERS"),
        ("FIRST READERS STAR LABEL", "FIRST READERS"),
        ("LIFE STORIES (TEEN)", "LIFE STORIES"),
    )

    # MARC tags for holdings and local notes, which are excluded from the shared catalogue.
    local_tags: tuple[str, ...] = ("029", "049", "590", "852", "949", "989", "999")
    # Tag of the field that embeds a holding in a record, and the source subfield for each holdings table column.
    holding_tag: str = "852"
    holding_subfields: tuple[tuple[str, str], ...] = (
        ("l_price", "9"),
        ("l_call_num", "h"),
        ("l_barcode", "p"),
        ("l_location", "c"),
        ("l_create_date", "x"),
    )

    # Target system codes for new copies.
    staff_id: int = 1
    loan_duration: int = 2
    fine_level: int = 2
    default_location: int = 1
    protection_rule: int = 2
    protection_months: int = 6

    # Target system codes for new users.
    default_profile: int = 14
    ident_type: int = 3
    net_access_level: int = 2
    # Whether a new user's initial password is the card number. If false, the user has no password until it is reset.
    card_as_password: bool = True


SITE = Site()

# Validation patterns for string values, by setting. Strings in other settings only need to be non-empty.
_TEXT_PATTERNS = {
    "barcode_prefix": r"\S+",
    "marc_encoding": "marc-8|utf-8",
    "local_tags": "[0-9]{3}",
    "holding_tag": "[0-9]{3}",
    "holding_subfields": r"\S",
}


def _validate_setting(name: str, value: object, default: object) -> object:
    """Validate a config value against the type of ``default`` and convert it to the form that ``Site`` stores."""
    if name == "holding_subfields" and isinstance(default, tuple):
        if isinstance(value, dict) and value.keys() <= dict(default).keys():
            return tuple(
                (column, _validate_setting(name, value.get(column, code), code))
                for column, code in default
            )
    elif isinstance(default, tuple):
        is_pair = name == "location_replacements" and isinstance(default[0], str)
        if isinstance(value, list) and (len(value) == 2 or not is_pair):
            return tuple(_validate_setting(name, entry, default[0]) for entry in value)
    elif type(value) is type(default):
        is_invalid_text = isinstance(value, str) and not re.fullmatch(
            _TEXT_PATTERNS.get(name, "(?s).+"), value
        )
        if not is_invalid_text and not (isinstance(value, int) and value < 0):
            return value
    raise ValueError(f"The site setting {name} cannot hold {value!r}")


def load_site_config(site: Site | str | PathLike) -> Site:
    """Load a ``Site`` from a TOML file, which may set any field. Unknown or invalid settings raise ``ValueError``."""
    if isinstance(site, Site):
        return site
    settings = tomllib.loads(Path(site).read_text(encoding="utf-8"))
    if unknown_keys := settings.keys() - vars(SITE).keys():
        raise ValueError(
            f"The site file {site} has unknown settings: {', '.join(sorted(unknown_keys))}"
        )
    return Site(
        **{
            name: _validate_setting(name, value, getattr(SITE, name))
            for name, value in settings.items()
        }
    )
