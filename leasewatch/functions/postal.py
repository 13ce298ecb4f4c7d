"""Normalization and parsing of free-text French postal addresses."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasewatch.functions.text import map_values

# Street types, most common first, mapped to their usual abbreviations.
STREET_TYPES = {
    "RUE": ("R",),
    "AVENUE": ("AV", "AVE"),
    "CHEMIN": ("CH", "CHE", "CHEM"),
    "ALLEE": ("ALL",),
    "BOULEVARD": ("BD", "BLD", "BLVD", "BOUL"),
    "PLACE": ("PL",),
    "IMPASSE": ("IMP",),
    "ROUTE": ("RTE",),
    "QUAI": (),
    "COURS": ("CRS",),
    "SQUARE": ("SQ",),
    "PASSAGE": ("PASS",),
    "FAUBOURG": ("FG", "FBG"),
    "ESPLANADE": ("ESP",),
    "PROMENADE": ("PROM",),
    "SENTIER": (),
    "RUELLE": (),
    "MONTEE": (),
    "ROND POINT": ("RPT",),
    "CHAUSSEE": (),
    "TRAVERSE": (),
    "LOTISSEMENT": (),
    "HAMEAU": ("HAM",),
    "PARVIS": (),
    "VENELLE": (),
    "SENTE": (),
    "VILLA": (),
    "PLAGE": (),
    "COUR": (),
    "CITE": (),
    "COTE": (),
    "CLOS": (),
    "VOIE": (),
    "MAIL": (),
}

# Only the top N street types are matched despite a typo or a missing space before the name.
_NUM_COMMON_TYPES = 14

# A number after these words is not a house number: annexes and lots, building parts, PO boxes, and
# the articles in names such as "Les 3 Chênes" or "rue du 8 Mai".
_UNIT_WORDS = "LOT|CAVE|CELLIER|GARAGE|REMISE|PARKING|BOX|APPARTEMENT|APPT|APT|PORTE"
_BUILDING_WORDS = "BATIMENT|BAT|HALL|ENTREE|ESCALIER|ESC|ETAGE|TOUR"
_UNNUMBERED_BUILDINGS = "RESIDENCE|IMMEUBLE|RDC|REZ DE CHAUSSEE"
_POST_BOX_WORDS = "BP|CS|TSA"
_ARTICLES = "LE|LA|LES|L|DE|DU|DES"

_POSTCODE = "(?<![0-9])([0-9]{5})(?![0-9])"
_UNIT = rf"\b(?<!\b(?:{_ARTICLES}) )(?:{_UNIT_WORDS}) [A-Z]?[0-9]+"
_POST_BOX = rf"\b(?:{_POST_BOX_WORDS}) [0-9]+"
_FLOOR = "[0-9]+ ?(?:ER|EME|E) ETAGE"

# Patterns that terminate a street or town name. TOUR must be numbered, as it is common in names.
_BUILDING = (
    rf"(?<!\b(?:{_ARTICLES}) )"
    r"(?!TOUR \p{L} ?\p{L})"
    rf"(?:{_FLOOR}|{_BUILDING_WORDS}|{_UNNUMBERED_BUILDINGS})\b"
)
_ADDRESS_SUFFIX = rf"{_UNIT}|{_POST_BOX}|CEDEX\b"
_TRAILING_BUILDING = rf"(?: ({_BUILDING}.*?))?"

# Regex replacements that normalize PO boxes, the number sign, the country prefix of a postcode
# and house number ranges.
_NORMALIZATION_RULES = {
    r"\b(B)\.? ?(P)\b\.?": "$1$2 ",
    r"\bN ?[°º]|\bF-(?=[0-9]{5})": " ",
    r"\b([0-9]{1,4})(?:/| ET )([0-9]{1,4})\b(?=,? \p{L})": "$1-$2",
}

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(filter(unicodedata.decomposition, map(chr, range(0xC0, 0x180))))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def last_postcode(address: Column) -> Column:
    """Extract the last sequence of exactly five digits, or null if there is none."""
    return F.try_element_at(F.regexp_extract_all(address, F.lit(_POSTCODE)), F.lit(-1))


def normalize_address(address: Column) -> Column:
    """Uppercase, strip accents and punctuation, and collapse spaces and consecutive duplicate lines."""
    cleaned = F.regexp_replace(
        F.translate(F.upper(address), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    for pattern, replacement in _NORMALIZATION_RULES.items():
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    # Preserve hyphens in house number ranges, and keep ordinal suffixes attached.
    punctuation = r"(?!(?<=[0-9])-[0-9]{1,4}\b)[^\p{L}0-9]+"
    separators = rf"{punctuation}|(?<=[0-9])(?=\p{{L}})(?!(?:ERE?|EME)\b)|(?<=\p{{L}}{{2}})(?=[0-9])"
    normalized = F.trim(F.regexp_replace(cleaned, separators, " "))
    return F.regexp_replace(normalized, r"\b([0-9]+ [^0-9]+?) (?=\1\b)", "")


def split_at_town(normalized_address: Column) -> dict[str, Column]:
    """Extract ``delivery_point``, ``postcode``, ``town`` and any building as ``after_town``."""
    town_name = rf"(?!{_ADDRESS_SUFFIX})([^0-9]+?)"
    country = r"(?<!\b(?:DE|EN) )FRANCE\z"
    end = rf"(?= (?:{_ADDRESS_SUFFIX}|{country}|{_unprefixed_number_pattern(_BUILDING_WORDS)})|\z)"
    town = rf"(?: {town_name}{_TRAILING_BUILDING}{end})?"
    postcode = rf"(?<!(?<!\b(?:{_ARTICLES}) )\b(?:{_UNIT_WORDS}|{_POST_BOX_WORDS}) ){_POSTCODE}"
    pattern = rf"\A(.*?) ?(?:{postcode}{town}|\z)"
    return _extract_groups(
        normalized_address,
        pattern,
        ["delivery_point", "postcode", "town", "after_town"],
    )


def split_at_street(delivery_point: Column) -> dict[str, Column]:
    """Extract ``building``, ``house_number``, ``number_suffix``, ``street`` and ``after_street``.

    The house number is the first number followed by a street type, falling back to the first not
    preceded by a keyword or article. Without one, the street starts at the first street type. If
    there are two street lines, the first is used.
    """
    street_types = "|".join(STREET_TYPES)
    abbrevs = "|".join(word for words in STREET_TYPES.values() for word in words)
    number = "[0-9]{1,4}(?:-[0-9]{1,4})?"
    suffix = f"BIS|TER|QUATER|[A-D]|[A-Z](?= (?:{street_types}) )"
    number_before_type = rf"{_unprefixed_number_pattern(_UNIT_WORDS)}(?={number}(?: (?:{suffix}))? (?:{street_types}|(?:{abbrevs}) ))"
    excluded_prefixes = f"{_UNIT_WORDS}|{_BUILDING_WORDS}|{_POST_BOX_WORDS}|{_ARTICLES}"
    standalone_number = rf"{_unprefixed_number_pattern(excluded_prefixes)}(?={number} \p{{L}})(?!{_FLOOR})"
    numbered = rf"(?:{number_before_type}|{standalone_number}(?!.*{number_before_type}))({number})(?: ({suffix}))? "
    unnumbered = (
        rf"\b(?=(?:{street_types}) )(?!.*(?:{number_before_type}|{standalone_number}))"
    )
    end = rf"(?= (?:{_ADDRESS_SUFFIX}|(?<!\b(?:{_ARTICLES}) ){number_before_type})|\z)"
    street = rf"((?:(?:{street_types}) )?\p{{L}}.*?){_TRAILING_BUILDING}{end}"
    building = rf"(?:{_POST_BOX} ?)?(.*?) ?(?:{_POST_BOX} ?)?"
    pattern = rf"\A{building}(?:(?:{numbered}|{unnumbered}){street}|\z)"
    names = ["building", "house_number", "number_suffix", "street", "after_street"]
    return _extract_groups(delivery_point, pattern, names)


def split_street(street: Column) -> Column:
    """Split a street into a struct of canonical ``street_type`` and ``street_name``.

    The input type may be abbreviated, contain one typo or lack the space before the name.
    ``street_type`` is null if the street does not start with a known type.
    """
    canonical_types = {
        word: street_type
        for street_type, abbrevs in STREET_TYPES.items()
        for word in (street_type, *abbrevs)
    }
    common_types = F.lit(list(STREET_TYPES)[:_NUM_COMMON_TYPES])
    word = F.regexp_extract(street, rf"\A(?:(?:{'|'.join(STREET_TYPES)})\b|\S+)", 0)
    fuzzy_match = F.get(
        F.filter(common_types, lambda x: F.levenshtein(x, word, 1) >= 0), 0
    )
    word_match = F.when(
        word != street, F.coalesce(map_values(word, canonical_types), fuzzy_match)
    )
    prefix_match = F.when(
        word == street, F.get(F.filter(common_types, lambda x: word.startswith(x)), 0)
    )

    def build_struct(street_type: Column, prefix_length: Column) -> Column:
        name = F.nullif(F.trim(F.substr(street, prefix_length + 1)), F.lit(""))
        return F.struct(street_type.alias("street_type"), name.alias("street_name"))

    return F.when(
        word_match.isNotNull(), build_struct(word_match, F.length(word))
    ).otherwise(build_struct(prefix_match, F.zeroifnull(F.length(prefix_match))))


def units(normalized_address: Column) -> Column:
    """Extract the distinct annexes and lots in an address, such as ``GARAGE 27``."""
    return F.array_distinct(F.regexp_extract_all(normalized_address, F.lit(_UNIT), 0))


def extract_post_box(normalized_address: Column) -> Column:
    """Extract the PO box or special delivery service, such as ``BP 45``, if any."""
    return F.regexp_substr(normalized_address, F.lit(_POST_BOX))


def extract_cedex(normalized_address: Column) -> Column:
    """Extract the CEDEX (business mail) marker and its office number, if any."""
    return F.regexp_substr(normalized_address, F.lit(r"\bCEDEX\b(?: [0-9]{1,2}\b)?"))


def _unprefixed_number_pattern(prefixes: str) -> str:
    """Build a regex matching the start of a number not preceded by any of ``prefixes``."""
    return rf"\b(?=[0-9])(?<!-)(?<!\b(?:{prefixes}) )"


def _extract_groups(
    text: Column, pattern: str, names: Sequence[str]
) -> dict[str, Column]:
    """Extract capture groups from a single match, keyed by ``names``; empty groups are null."""
    # Normalized addresses contain no semicolons, so a semicolon is a safe delimiter.
    replacement = ";".join(f"${group}" for group in range(1, len(names) + 1))
    groups = F.split(F.regexp_replace(text, f"{pattern}.*", replacement), ";")
    return {
        name: F.nullif(F.get(groups, index), F.lit(""))
        for index, name in enumerate(names)
    }
