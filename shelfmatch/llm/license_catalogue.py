"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase words and version numbers separated by single
spaces, with "license" in its American spelling and both "version 2.0" and "v2" reduced to "2".
"""

from typing import NamedTuple

# Prefilter: every known sentence contains one of these, so text without any can be skipped.
KEYWORDS = (
    "licen",
    "permi",
    "redistribut",
    "reserved",
    "under",
    "warrant",
    "domain",
    "advertis",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# The prefix of a licence name: a grant phrase, or "or" or "and" following another licence.
_GRANT_VERB_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|used|modify it"
    r"|modify this document) under|governed by|subject to)"
)
_GRANT = (
    rf"(?:{_GRANT_VERB_PATTERN}(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)?"
    r"|(?:(?<=\G )|(?<=\G license )|(?<=\G only ))(?:and or|and|or)(?: the)?)"
)
# Short names are ambiguous unless followed by "license", another licence or the end of the sentence.
_LICENSE_CONTEXT_LOOKAHEAD = (
    r"(?=$|(?: style| like| type| software| open source)? licenses?\b"
    r"| (?:and or|and|or)(?: the)? (?:mit|isc|zlib|bsd|apache|gnu|[al]?gpl|mpl|cc0?|unlicense)\b)"
)
_GNU_SUFFIX = r"(?: as published by the free software foundation)?(?: either)?"
_GPL = rf"{_GRANT} (?:gnu )?(?:general public license|gpl){_GNU_SUFFIX}"
_LGPL = rf"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl){_GNU_SUFFIX}"
_AGPL = rf"{_GRANT} (?:gnu )?(?:affero general public license|agpl){_GNU_SUFFIX}"
_GFDL = rf"{_GRANT} (?:gnu free documentation license|gfdl)"
_CC_BY = rf"{_GRANT} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"

# Creative Commons licence variants, longest first, and their published versions.
_CC_LICENSES = (
    ("CC-BY-NC-ND", f"{_CC_BY} {_NC} {_ND}", "non_commercial"),
    ("CC-BY-NC-SA", f"{_CC_BY} {_NC} {_SA}", "non_commercial"),
    ("CC-BY-NC", f"{_CC_BY} {_NC}", "non_commercial"),
    ("CC-BY-ND", f"{_CC_BY} {_ND}", "no_derivatives"),
    ("CC-BY-SA", f"{_CC_BY} {_SA}", "copyleft"),
    ("CC-BY", _CC_BY, "permissive"),
)
_CC_VERSIONS = (
    ("-4.0", " 4"),
    ("-3.0", " 3"),
    ("-2.5", r" 2\.5"),
    ("-2.0", " 2"),
    ("", ""),
)

# Sentences that grant a licence by name, as (licence, pattern, category) tuples.
_NAMED_LICENSES = (
    ("Apache-2.0", rf"{_GRANT} apache(?: software)?(?: license)? 2", "permissive"),
    ("MIT", rf"{_GRANT} (?:mit|expat){_LICENSE_CONTEXT_LOOKAHEAD}", "permissive"),
    ("ISC", rf"{_GRANT} isc{_LICENSE_CONTEXT_LOOKAHEAD}", "permissive"),
    ("Zlib", rf"{_GRANT} zlib{_LICENSE_CONTEXT_LOOKAHEAD}", "permissive"),
    (
        "BSD-3-Clause",
        rf"{_GRANT} (?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        "permissive",
    ),
    (
        "BSD-2-Clause",
        rf"{_GRANT} (?:bsd 2 clause|(?:2 clause|simplified) bsd)",
        "permissive",
    ),
    ("BSD", rf"{_GRANT} bsd{_LICENSE_CONTEXT_LOOKAHEAD}", "permissive"),
    ("BSL-1.0", rf"{_GRANT} (?:boost software license|bsl 1)", "permissive"),
    ("Artistic", rf"{_GRANT} artistic license", "weak_copyleft"),
    ("AGPL-3.0", rf"{_AGPL} 3", "copyleft"),
    ("AGPL", _AGPL, "copyleft"),
    ("LGPL-3.0", rf"{_LGPL} 3", "weak_copyleft"),
    ("LGPL-2.1", rf"{_LGPL} 2\.1", "weak_copyleft"),
    ("LGPL-2.0", rf"{_LGPL} 2", "weak_copyleft"),
    ("LGPL", _LGPL, "weak_copyleft"),
    ("GPL-3.0", rf"{_GPL} 3", "copyleft"),
    ("GPL-2.0", rf"{_GPL} 2", "copyleft"),
    ("GPL-1.0", rf"{_GPL} 1", "copyleft"),
    ("GPL", _GPL, "copyleft"),
    ("GFDL-1.3", rf"{_GFDL} 1\.3", "copyleft"),
    ("GFDL-1.2", rf"{_GFDL} 1\.2", "copyleft"),
    ("GFDL", _GFDL, "copyleft"),
    ("MPL-2.0", rf"{_GRANT} (?:mozilla public license|mpl) 2", "weak_copyleft"),
    ("MPL-1.1", rf"{_GRANT} (?:mozilla public license|mpl) 1\.1", "weak_copyleft"),
    ("EPL-2.0", rf"{_GRANT} (?:eclipse public license|epl) 2", "weak_copyleft"),
    ("CC0-1.0", rf"{_GRANT} (?:cc0|creative commons zero)", "public_domain"),
    (
        "Unlicense",
        rf"{_GRANT} unlicense|free and unencumbered software released into the public domain",
        "public_domain",
    ),
    *[
        (name + suffix, pattern + version, category)
        for name, pattern, category in _CC_LICENSES
        for suffix, version in _CC_VERSIONS
    ],
)

# The sentence identifier for a negated grant phrase, which grants no licence.
DENIAL = "denial"

# Patterns by sentence identifier. If several match at one position, the first takes precedence.
SENTENCE_PATTERNS = {
    DENIAL: (
        r"(?:not(?! only)|cannot|(?<=n )t|never|no longer|neither|nor)"
        rf"(?: (?:be|been|being|yet|now|ever|to|\w+ly))*+ {_GRANT_VERB_PATTERN}"
    ),
    **{f"grant-{name}": pattern for name, pattern, _ in _NAMED_LICENSES},
    "or-later": r"(?<=[0-9] |license )or (?:at your option )?(?:any )?later",
    "mit-permission": (
        "permission is hereby granted free of charge to any person obtaining a copy"
        " of this software"
    ),
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
        " with or without fee is hereby granted"
    ),
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": (
        "to endorse or promote products derived from this software"
        " without specific prior written permission"
    ),
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "boost-permission": (
        "permission is hereby granted free of charge to any person or organization obtaining"
    ),
    "boost-notice": "this entire statement including the above license grant this restriction",
    "apache-2.0-title": "apache license 2 january 2004",
    "apache-definition": "license shall mean the terms and conditions for use reproduction and",
    "apache-grant": "this license each contributor hereby grants to you a perpetual worldwide",
    "artistic-intent": "to state the conditions under which a package may be copied",
    "artistic-fixes": "portability fixes and other modifications derived from the public domain",
    "cc0-waiver": "permitted by but not in contravention of applicable law affirmer hereby overtly",
    "cc0-fallback": "irrevocable and unconditional license to exercise affirmer s copyright",
    "gpl-1.0-title": "gnu general public license 1 february 1989",
    "gpl-2.0-title": "gnu general public license 2 june 1991",
    "gpl-3.0-title": "gnu general public license 3 29 june 2007",
    "agpl-3.0-title": "gnu affero general public license 3 19 november 2007",
    "lgpl-2.0-title": "gnu library general public license 2 june 1991",
    "lgpl-2.1-title": r"gnu lesser general public license 2\.1 february 1999",
    "lgpl-3.0-title": "gnu lesser general public license 3 29 june 2007",
    "gfdl-1.2-title": r"gnu free documentation license 1\.2 november 2002",
    "gfdl-1.3-title": r"gnu free documentation license 1\.3 3 november 2008",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu-disclaimer": "there is no warranty for the (?:program|library) to the extent permitted",
    "lgpl-exception": "you may convey a covered work under sections 3 and 4 of this license",
    "gfdl-copying": "either commercially or noncommercially provided that this license the",
    "mpl-1.1-title": r"mozilla public license 1\.1",
    "mpl-2.0-title": "mozilla public license 2",
    "mpl-grant": "hereby grants you a world wide royalty free non exclusive license",
    "as-is": r"as is (?:\w+ ){1,6}warrant(?:y|ies)",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "compliance": "you may not use this file except in compliance with the license",
    "public-domain": "(?<!not )(?:released into|dedicated to|placed in|is in) the public domain",
    "rights-reserved": "all rights reserved",
}


class LicenseRule(NamedTuple):
    """A licence (SPDX identifier where available) and the sentence sequence that identifies it."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# The GNU licences, each with its category and a sentence from its terms.
_GNU_TEXTS = (
    ("GPL-1.0", "copyleft", "gnu-disclaimer"),
    ("GPL-2.0", "copyleft", "gnu-disclaimer"),
    ("GPL-3.0", "copyleft", "gnu-disclaimer"),
    ("AGPL-3.0", "copyleft", "gnu-disclaimer"),
    ("LGPL-2.0", "weak_copyleft", "gnu-disclaimer"),
    ("LGPL-2.1", "weak_copyleft", "gnu-disclaimer"),
    ("LGPL-3.0", "weak_copyleft", "lgpl-exception"),
    ("GFDL-1.2", "copyleft", "gfdl-copying"),
    ("GFDL-1.3", "copyleft", "gfdl-copying"),
)


def _build_full_text_rule(
    name: str, category: str, *terms: str, closing: str = "or-later?"
) -> LicenseRule:
    """Build a rule that matches a full licence text by its title and selected terms.

    The rule also consumes the sample notice at the end, so it is not counted as a separate grant.
    """
    return LicenseRule(
        name, category, (f"{name.lower()}-title", *terms, f"...grant-{name}?", closing)
    )


# Rules are tried in order, so of two with a common prefix the longer comes first. A trailing "?"
# makes a sentence optional, and a leading "..." allows other sentences before it. "All rights
# reserved" immediately before a licence is treated as part of its notice.
RULES = (
    *[
        LicenseRule(license, category, ("rights-reserved?", *sentences))
        for license, category, sentences in (
            *[
                _build_full_text_rule(*license_info, "gnu-verbatim", f"...{term}")
                for *license_info, term in _GNU_TEXTS
            ],
            _build_full_text_rule(
                "Apache-2.0", "permissive", "...apache-definition", "...apache-grant"
            ),
            _build_full_text_rule(
                "MPL-1.1",
                "weak_copyleft",
                "...mpl-grant",
                closing="...rights-reserved?",
            ),
            _build_full_text_rule("MPL-2.0", "weak_copyleft", "...mpl-grant"),
            ("Artistic-1.0", "weak_copyleft", ("artistic-intent", "...artistic-fixes")),
            ("CC0-1.0", "public_domain", ("cc0-waiver", "...cc0-fallback")),
            ("BSL-1.0", "permissive", ("boost-permission", "boost-notice")),
            (
                "BSD-4-Clause",
                "permissive",
                (*_BSD, "bsd-advertising", "bsd-endorsement"),
            ),
            ("BSD-3-Clause", "permissive", (*_BSD, "bsd-endorsement")),
            ("BSD-2-Clause", "permissive", _BSD),
            ("MIT", "permissive", ("mit-permission", "mit-notice")),
            ("MIT-0", "permissive", ("mit-permission", "as-is")),
            ("ISC", "permissive", ("isc-permission", "isc-notice")),
            ("0BSD", "permissive", ("isc-permission", "as-is")),
            ("Zlib", "permissive", ("as-is?", "zlib-permission")),
            *[
                (f"{name}-or-later", category, (f"grant-{name}", "or-later"))
                for name, _, category in _NAMED_LICENSES
                if "GPL-" in name
            ],
            *[
                (name, category, (f"grant-{name}",))
                for name, _, category in _NAMED_LICENSES
            ],
        )
    ],
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
