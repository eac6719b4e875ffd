"""Sentence patterns for common licence notices, and rules that identify a licence from a sequence of matches.

Patterns are regular expressions over a normalised sentence: lowercased, with "licence" replaced by "license" and
every run of characters other than ASCII letters and digits collapsed to a single space.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Ordered from least to most restrictive. An unknown notice ranks high because it may impose any terms.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule whose ``sentences`` lists identifiers in required order; ``a|b`` matches either and ``a?`` is optional."""

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenseCatalog:
    """Sentence patterns keyed by identifier, and rules ordered from most to least specific.

    Only sentences containing one of the lowercase keywords in ``cues`` are matched. A sentence that matches
    ``unknown`` but no known pattern is an unrecognised notice that needs manual review.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]
    unknown: str


_GRANT_PATTERN = (
    "(?<!not )(?<!not be )(?<!never )(?<!n t )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|offered|modify it)(?: to you)? under"
    "|licenses this file to you under|governed by|spdx license identifier|^license)"
)
_TERMS_PATTERN = "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
# A grant may name a second licence after "or" or "and".
_LICENSED_UNDER_PATTERN = (
    f"{_GRANT_PATTERN}(?:(?: \\w+){{1,9}} (?:or|and)(?: under)?)??{_TERMS_PATTERN} "
)


def _version_pattern(major: str, minor: str = "0") -> str:
    minor_pattern = "(?: 0)?(?! [1-9]\\b)" if minor == "0" else f" {minor}"
    publisher_pattern = "(?: as published by the free software foundation)?"
    return f"(?: license)?{publisher_pattern}(?: either)? ?(?:version |v ?)?{major}{minor_pattern}"


def _gnu_pattern(variant: str, acronym: str) -> str:
    return f"(?:gnu )?(?:{variant}general public license(?: {acronym})?|{acronym})"


def _creative_commons_entry(
    major: str, category: str, *terms: str
) -> tuple[str, str, str]:
    patterns_by_term = {
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv\\w*)",
    }
    terms_pattern = "".join(f" {patterns_by_term[term]}" for term in terms)
    name_pattern = f"(?:cc|creative commons) (?:by|attribution){terms_pattern}{_version_pattern(major)}"
    return "-".join(["CC-BY", *terms, f"{major}.0"]), category, name_pattern


# Licences that can be granted by name in a single sentence, as (short identifier, category, name pattern).
_NAMED_LICENSES = (
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("Apache-2.0", "permissive", f"apache(?: software)?{_version_pattern('2')}"),
    (
        "BSD-2-Clause",
        "permissive",
        "(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)",
    ),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
    ("GPL-2.0", "copyleft", _gnu_pattern("", "gpl") + _version_pattern("2")),
    ("GPL-3.0", "copyleft", _gnu_pattern("", "gpl") + _version_pattern("3")),
    (
        "LGPL-2.1",
        "copyleft",
        _gnu_pattern("lesser ", "lgpl") + _version_pattern("2", "1"),
    ),
    ("LGPL-3.0", "copyleft", _gnu_pattern("lesser ", "lgpl") + _version_pattern("3")),
    ("AGPL-3.0", "copyleft", _gnu_pattern("affero ", "agpl") + _version_pattern("3")),
    ("GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public|mpl){_version_pattern('2')}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public|epl){_version_pattern('2')}"),
    ("CC0-1.0", "public_domain", "(?:creative commons (?:zero|cc0)|cc0)"),
    ("Unlicense", "public_domain", "unlicense"),
    *(_creative_commons_entry(major, "permissive") for major in "34"),
    *(_creative_commons_entry(major, "copyleft", "SA") for major in "34"),
    *(_creative_commons_entry(major, "restricted", "ND") for major in "34"),
    *(_creative_commons_entry(major, "restricted", "NC") for major in "34"),
    *(_creative_commons_entry(major, "restricted", "NC", "SA") for major in "34"),
    *(_creative_commons_entry(major, "restricted", "NC", "ND") for major in "34"),
)

# Patterns for the opening words of sentences in full licence texts.
_LICENSE_TEXT_PATTERNS = {
    "copyright": "copyright(?: c)? (?:19|20)\\d\\d",
    "rights_reserved": "(?<!not )all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice (?:\\w+ ){0,4}shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:dedicated|released|placed) (?:to|into|in) the public domain",
    "as_is": "software is provided (?:\\w+ ){0,12}as is",
}

_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice as_is?"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant as_is"),
    LicenseRule("Zlib", "permissive", "as_is zlib_grant zlib_origin"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant dedication"),
    *(
        LicenseRule(name, category, f"under_{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
)

CATALOG = LicenseCatalog(
    sentences=_LICENSE_TEXT_PATTERNS
    | {
        f"under_{name}": _LICENSED_UNDER_PATTERN + pattern
        for name, _, pattern in _NAMED_LICENSES
    },
    # "All rights reserved" just before a licence grant is part of that licence's notice, not a proprietary one.
    rules=(
        *(
            rule._replace(sentences=f"rights_reserved? {rule.sentences}")
            for rule in _RULES
        ),
        LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    ),
    cues=(
        "licens",
        "licenc",
        "right",
        "permi",
        "under",
        "software",
        "public",
        "governed",
        "©",
    ),
    unknown="|".join(
        [
            f"{_GRANT_PATTERN}{_TERMS_PATTERN}(?: \\w+){{0,8}} (?:license|gpl|cc by|creative commons)",
            "^licensed under",
            "spdx license",
        ]
    ),
)
