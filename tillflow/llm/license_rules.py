"""Licence sentence patterns and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase words and version numbers separated by single
spaces, with "licence" spelt "license", and "v2", "version 2" or "2.0" reduced to "2".
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Prefilter: sentences that contain none of these keywords are skipped.
LEGAL_KEYWORDS_PATTERN = (
    "licen[cs]|copyright|©|rights|permission|redistribut|public.domain|warrant|free.software|"
    "creative.commons|cc.?(?:by|0)|gpl|endorse|unencumbered|vorbehalten|droits|derechos|under"
)

_GRANT = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:licensed|released|distributed|available|provided|published|offered|covered|governed"
    r"|redistribute it and or modify it) (?:under|by)"
    r"|spdx license identifier|^license) (?:the terms of )?(?:the |an? )?"
    r"(?:(?:[\w.]+ ){1,6}?(?:or|and) (?:the )?)??"
)
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:s|atives))"
_GPL = r"(?:gnu general public license|general public license|gnu gpl|gpl)"
_FSF = r"(?: gpl)?(?: as published by the free software foundation)?(?: either)?"

# Maps each sentence identifier to its regex.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?\d{4}",
    "AllRightsReserved": (
        "(?<!not )all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "MitNamed": _GRANT + "(?:mit|expat)",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscNamed": _GRANT + "isc",
    "IscGrant": "to use copy modify and (?:or )?distribute this software for any purpose with or",
    "Bsd2Named": _GRANT + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Named": _GRANT + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdEndorse": "be used to endorse or promote products derived from this software",
    "Apache2Named": _GRANT + "apache (?:software )?(?:license )?2",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "Mpl2Named": f"(?:{_GRANT}|subject to the terms of the )(?:mozilla public license|mpl) 2",
    "GplNamed": _GRANT + _GPL,
    "GplVersion2": _GPL + _FSF + " 2",
    "GplVersion3": _GPL + _FSF + " 3",
    "LgplNamed": _GRANT
    + "(?:(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl)",
    "AgplNamed": _GRANT + "(?:(?:gnu )?affero general public license|(?:gnu )?agpl)",
    "CcByNcSa": f"{_GRANT}{_CC_BY} {_NC} {_SA}",
    "CcByNcNd": f"{_GRANT}{_CC_BY} {_NC} {_ND}",
    "CcByNc": f"{_GRANT}{_CC_BY} {_NC}(?! (?:{_SA}|{_ND})\\b)",
    "CcBySa": f"{_GRANT}{_CC_BY} {_SA}",
    "CcByNd": f"{_GRANT}{_CC_BY} {_ND}",
    "CcBy": f"{_GRANT}{_CC_BY}(?! (?:{_NC}|{_SA}|{_ND})\\b)",
    "CcVersion3": f"{_CC_BY}(?: {_NC})?(?: {_SA}| {_ND})? 3",
    "CcVersion4": f"{_CC_BY}(?: {_NC})?(?: {_SA}| {_ND})? 4",
    "CcZero": _GRANT + "(?:cc ?0|creative commons zero)",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "PublicDomain": (
        "(?<!not )(?:dedicated to|released into|placed in|work is in) the public domain"
    ),
    "NoWarranty": "without (?:any )?warrant(?:y|ies)|implied warranties",
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence identifiers used to detect it."""

    license: str
    category: str
    sentences: tuple[str, ...]


_CREATIVE_COMMONS = (
    ("CC-BY-NC-SA", "non_commercial", "CcByNcSa"),
    ("CC-BY-NC-ND", "non_commercial", "CcByNcNd"),
    ("CC-BY-NC", "non_commercial", "CcByNc"),
    ("CC-BY-SA", "copyleft", "CcBySa"),
    ("CC-BY-ND", "proprietary", "CcByNd"),
    ("CC-BY", "permissive", "CcBy"),
)
_BSD = ("AllRightsReserved?", "BsdGrant", "BsdSource", "BsdBinary")

# Rules apply in order and consume the sentences they match. A "?" marks a sentence as optional.
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "BsdEndorse")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("BSD-3-Clause", "permissive", ("Bsd3Named",)),
    LicenseRule("BSD-2-Clause", "permissive", ("Bsd2Named",)),
    LicenseRule("MIT", "permissive", ("AllRightsReserved?", "MitGrant", "MitNotice")),
    LicenseRule("MIT", "permissive", ("MitNamed",)),
    LicenseRule("ISC", "permissive", ("IscGrant",)),
    LicenseRule("ISC", "permissive", ("IscNamed",)),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        ("AllRightsReserved?", "Apache2Named", "ApacheCompliance"),
    ),
    LicenseRule("Apache-2.0", "permissive", ("Apache2Named",)),
    LicenseRule("MPL-2.0", "copyleft", ("Mpl2Named",)),
    LicenseRule("AGPL-3.0", "copyleft", ("AgplNamed",)),
    LicenseRule("LGPL", "copyleft", ("LgplNamed",)),
    LicenseRule("GPL-3.0", "copyleft", ("GplNamed", "GplVersion3")),
    LicenseRule("GPL-2.0", "copyleft", ("GplNamed", "GplVersion2")),
    LicenseRule("GPL", "copyleft", ("GplNamed",)),
    *(
        LicenseRule(name + suffix, category, (sentence_id, *version_ids))
        for name, category, sentence_id in _CREATIVE_COMMONS
        for suffix, version_ids in (
            ("-4.0", ["CcVersion4"]),
            ("-3.0", ["CcVersion3"]),
            ("", []),
        )
    ),
    LicenseRule("CC0-1.0", "public_domain", ("CcZero",)),
    LicenseRule("Unlicense", "public_domain", ("Unlicense", "PublicDomain?")),
    LicenseRule("Public-Domain", "public_domain", ("PublicDomain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("AllRightsReserved",)),
)
