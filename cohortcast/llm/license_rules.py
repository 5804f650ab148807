"""Sentence patterns for well-known licence notices, and rules that map sentence sequences to licences.

Sentence patterns are matched against normalised text: lowercased, ``license`` spelled with an s, and all punctuation
replaced by single spaces, so "v2.0" becomes "v2 0". Licences are named by their SPDX identifiers, without a
version if the notice does not specify one.
"""

from typing import NamedTuple

# Ordered from least to most restrictive. Unknown terms may be stricter than any open licence.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)
# Prefilter: every recognised or licence-related sentence contains one of these keywords, so other text can be skipped.
CUE_KEYWORDS = (
    "licen",
    "copy",
    "©",
    "rights",
    "permission",
    "distribut",
    "software",
    "domain",
)
CUE_KEYWORDS += ("under", "governed", "subject", "original code", "endorse")
CUE_KEYWORDS += (
    "commercial",
    "profit",
    "commons",
    "unauthori",
    "consent",
    "confidential",
)
# Prefixes of other file header and disclaimer sentences. They only matter next to a sentence with a cue keyword.
HEADER_FIELD = (
    "(?:original )?authors?|contributors?|maintainers?|contact|email|date|version|file(?:name)?|project|module"
    "|description|created|modified|(?:written|maintained|developed) by|this [a-z]+ is (?:a )?part of"
)
NO_LIABILITY = "in no event (?:shall|will)"
# An unrecognised sentence that mentions licensing is reported as unknown.
LEGAL_WORDS = "licensed|licenses?|copyleft|sublicense"


class Rule(NamedTuple):
    """A licence matching rule. ``sequence`` lists consecutive sentence identifiers; ``?`` marks one as optional."""

    license: str
    category: str
    sequence: str


def _version_pattern(major: int, minor: int = 0) -> str:
    version = f"{major} {minor}" if minor else f"{major}(?: 0)?(?! [1-9]\\b)"
    return f"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{version}"


_LICENSE = "(?: software| public)?(?: license)?"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_GFDL = "(?:gnu )?(?:free documentation license|g?fdl)"
_CC_BY = "(?:cc|creative commons) (?:by|attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}
_GNU_VERSIONS = {
    "AGPL-3.0": ("copyleft", _AGPL + _version_pattern(3)),
    "LGPL-3.0": ("weak_copyleft", _LGPL + _version_pattern(3)),
    "LGPL-2.1": ("weak_copyleft", _LGPL + _version_pattern(2, 1)),
    "LGPL-2.0": ("weak_copyleft", _LGPL + _version_pattern(2)),
    "GPL-3.0": ("copyleft", _GPL + _version_pattern(3)),
    "GPL-2.0": ("copyleft", _GPL + _version_pattern(2)),
    "GPL-1.0": ("copyleft", _GPL + _version_pattern(1)),
    "GFDL-1.3": ("copyleft", _GFDL + _version_pattern(1, 3)),
    "GFDL-1.2": ("copyleft", _GFDL + _version_pattern(1, 2)),
}
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"
# An ambiguous short name only matches at the end of the sentence or before one of these words.
_NAME_LOOKAHEAD = (
    "(?=$| (?:licenses?|or|and|nor|apache|bsd|gnu|[al]?gpl|isc|mit|mpl)\\b)"
)

# Category and name pattern of each licence in a grant. If two match at the same position, the earlier entry wins.
LICENSE_NAMES = {
    **{
        f"{name}-or-later": (category, pattern + _OR_LATER)
        for name, (category, pattern) in _GNU_VERSIONS.items()
    },
    **{f"{name}-only": entry for name, entry in _GNU_VERSIONS.items()},
    "AGPL": ("copyleft", _AGPL),
    "LGPL": ("weak_copyleft", _LGPL),
    "GPL": ("copyleft", _GPL),
    "GFDL": ("copyleft", _GFDL),
    "Apache-2.0": ("permissive", f"apache{_LICENSE}{_version_pattern(2)}"),
    "Apache": ("permissive", "apache (?:software )?license"),
    "MIT-0": ("permissive", "mit 0|mit no attribution"),
    "MIT": ("permissive", f"(?:mit|expat){_NAME_LOOKAHEAD}"),
    "ISC": ("permissive", f"isc{_NAME_LOOKAHEAD}"),
    "0BSD": ("permissive", "0bsd|zero clause bsd|bsd zero clause"),
    "BSD-4-Clause": ("permissive", "bsd 4 clause|4 clause bsd|original bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD": ("permissive", "bsd (?:style )?license"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "Zlib": ("permissive", f"zlib{_NAME_LOOKAHEAD}"),
    "HPND": ("permissive", "hpnd|historical permission notice and disclaimer"),
    "PSF-2.0": ("permissive", "psf 2 0|(?:psf|python software foundation) license"),
    "Artistic-2.0": ("weak_copyleft", f"artistic{_LICENSE}{_version_pattern(2)}"),
    "Artistic-1.0": ("weak_copyleft", f"artistic{_LICENSE}{_version_pattern(1)}"),
    "MPL-2.0": ("weak_copyleft", f"(?:mozilla|mpl){_LICENSE}{_version_pattern(2)}"),
    "MPL-1.1": ("weak_copyleft", f"(?:mozilla|mpl){_LICENSE}{_version_pattern(1, 1)}"),
    "EPL-2.0": ("weak_copyleft", f"(?:eclipse|epl){_LICENSE}{_version_pattern(2)}"),
    "EPL-1.0": ("weak_copyleft", f"(?:eclipse|epl){_LICENSE}{_version_pattern(1)}"),
    "CDDL": ("weak_copyleft", "cddl|common development and distribution license"),
    "EUPL": ("copyleft", "eupl|european union public license"),
    "ODbL": ("copyleft", "odbl|open database license"),
    "SSPL": ("restricted", "sspl|server side public license"),
    "BUSL": ("restricted", "busl|business source license"),
    "JSON": ("restricted", "json license"),
    "Unlicense": ("public_domain", "unlicense"),
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    **{
        "-".join(["CC-BY", *terms, *([f"{major}.0"] if major else [])]): (
            category,
            " ".join([_CC_BY, *map(_CC_TERMS.get, terms)])
            + (_LICENSE + _version_pattern(major) if major else ""),
        )
        for terms, category in _CC_CATEGORIES.items()
        for major in (4, 3, None)
    },
}
_GRANT_VERBS = "licensed|released|(?:re)?distributed|available|published|provided|shared|used|modify it"
_ARTICLE = "(?: the terms of)?(?: either(?: of)?| both)?(?: the| an?)?"
# A grant is this prefix followed by one or more licence names, delimited by NAME_SEPARATOR.
GRANT = f"(?:(?:{_GRANT_VERBS}|but) under|governed by|subject to|license(?: identifier)?(?: or)?){_ARTICLE}"
NAME_SEPARATOR = f"(?: licenses?| only){{0,2}}(?: and| or| nor| at your option){{0,3}}(?: under)?{_ARTICLE}"
# A denial negates the grant that follows it. It consists of a negation and optional filler words before the grant verb.
_NEGATION = (
    "not|never|neither|nor|no longer"
    "|(?:no parts?|no portions?|none|nothing)(?: [^ ]+){0,8}? (?:is|are|was|were|may|can|shall|must)"
)
_NEGATION_FILLER = f"be|been|being|to|yet|ever|or|nor|made|copied|modified|reproduced|sold|{_GRANT_VERBS}|(?!only )[a-z]+ly"
DENIAL = f"(?:{_NEGATION})(?: (?:{_NEGATION_FILLER})){{0,8}}"

# SPDX tags are parsed before normalisation. Each term in the expression counts as a grant, regardless of the operator.
SPDX_TERM = r"[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?"
SPDX_TAG = rf"spdx-licen[cs]e-identifier:([ \t(]*+{SPDX_TERM}(?:[ \t)]++(?:and|or|with)[ \t(]++{SPDX_TERM})*+)"
SPDX_OPERATORS = ("and", "or", "with")
# Matches SPDX exceptions, which only relax the preceding licence.
SPDX_EXCEPTION = "exception|-note$"
SPDX_NAMES = {
    **{name.lower(): name for name in LICENSE_NAMES},
    **{name.lower(): f"{name}-only" for name in _GNU_VERSIONS},
    **{f"{name.lower()}+": f"{name}-or-later" for name in _GNU_VERSIONS},
}
# Fallback identifier for a term that is not listed, even with its version removed.
UNLISTED_LICENSE = "NOASSERTION"

_AUDIENCES = "(?:(?:personal|private|academic|educational|research|and|or) ){0,6}"
_NON_COMMERCIAL_USE = f"for {_AUDIENCES}(?:non ?commercial|non ?profit|not for profit) {_AUDIENCES}(?:use|purposes?)"
_NON_COMMERCIAL = (
    f"{_NON_COMMERCIAL_USE} only",
    f"(?:(?<!not )(?:only|solely)|documentation) {_NON_COMMERCIAL_USE}",
    "not (?:be used )?for (?:any )?commercial (?:use|purposes?)",
    "(?<!non )commercial use (?:of [a-z]+ [a-z]+ )?is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)",
)
_NO_COPYING = (
    "unauthori[sz]ed (?:use )?(?:and |or )?(?:copying|reproduction|(?:re)?distribution)"
    " (?:.{1,120}? )?(?:is|are) (?:strictly )?(?:prohibited|forbidden)",
    "(?:no part of .{1,40}? may|(?:may|must|shall) not) be (?:copied|reproduced|redistributed|republished)"
    " (?:.{1,240}? )?without (?:.{1,40}? )?(?:permission|consent)",
)
_CONFIDENTIAL = "(?:proprietary and confidential|confidential and proprietary)"

SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c |copyright )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "header_field": f"^(?:{HEADER_FIELD})",
    "no_liability": f"^{NO_LIABILITY}",
    "no_warranty": "distributed in the hope that it will be useful",
    "received_a_copy": "you should have received a copy of the",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": "the above copyright notice and this permission notice (?:including .{1,40} )?shall be included",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc_keep_notice": "this permission notice appear in all copies",
    "hpnd_permission": "permission to use copy modify (?:and distribute|distribute and sell) this software and its",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_permission": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_keep_notice": "the copyright notices in the software and this entire statement",
    "as_is": "(?:the|this) software is provided (?:by .{1,80} )?as is",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_acknowledgement": "this product includes software developed by",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    **{f"title:{name}": f"^{pattern}" for name, (_, pattern) in _GNU_VERSIONS.items()},
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "obtain_a_copy": "you may obtain a copy of the license at",
    "as_is_basis": "software distributed under the license is distributed on an as is basis",
    "see_the_license": "see the license for the specific language",
    "license_pointer": "^see (?:the |accompanying |file ){0,3}license|^https? (?:[a-z0-9]+ ){1,6}licenses?",
    "mpl_original_code": "the original code is",
    "mpl_portions": "portions created by",
    "psf_agreement": "this license agreement is between the python software foundation",
    "psf_grant": "psf hereby grants licensee a nonexclusive",
    "artistic_intent": "the intent of this document is to state the conditions under which a package may be copied",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated|placed|this (?:work|text|file) is) (?:to|in|into) the public domain",
    "good_not_evil": "the software shall be used for good not evil",
    "commons_clause": "(?<!of )commons clause",
    "non_commercial": "|".join(_NON_COMMERCIAL),
    "no_copying": "|".join(_NO_COPYING),
    "confidential": f"^{_CONFIDENTIAL}$|this (?:[a-z]+ ){{1,2}}(?:is|contains) (?:the )?{_CONFIDENTIAL}",
}

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_acknowledgement? bsd_endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is"),
    Rule("JSON", "restricted", "mit_permission mit_keep_notice good_not_evil"),
    Rule("MIT", "permissive", "mit_permission mit_keep_notice"),
    Rule("MIT-0", "permissive", "mit_permission as_is"),
    Rule("ISC", "permissive", "isc_permission isc_keep_notice"),
    Rule("0BSD", "permissive", "isc_permission as_is"),
    Rule("HPND", "permissive", "hpnd_permission"),
    Rule("Zlib", "permissive", "zlib_permission zlib_origin"),
    Rule("BSL-1.0", "permissive", "boost_permission boost_keep_notice"),
    Rule("Apache-2.0", "permissive", "apache_title apache_terms"),
    Rule(
        "PSF-2.0",
        "permissive",
        "psf_agreement psf_grant copyright? all_rights_reserved?",
    ),
    Rule("Artistic-1.0", "weak_copyleft", "artistic_intent"),
    Rule(
        "MPL-1.1",
        "weak_copyleft",
        "grant:MPL-1.1 obtain_a_copy as_is_basis see_the_license mpl_original_code mpl_original_code? mpl_portions"
        " copyright? all_rights_reserved",
    ),
    *(
        Rule(name, category, f"title:{name} copyright? gnu_verbatim")
        for name, (category, _) in _GNU_VERSIONS.items()
    ),
    Rule("Unlicense", "public_domain", "unlicense_release"),
    *(
        Rule(name, category, f"grant:{name}")
        for name, (category, _) in LICENSE_NAMES.items()
    ),
    Rule(UNLISTED_LICENSE, "unknown", f"grant:{UNLISTED_LICENSE}"),
    Rule("Public-Domain", "public_domain", "dedication"),
    Rule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
    # These restrictions grant no rights, so they come last to avoid consuming an adjacent "all rights reserved".
    Rule("Commons-Clause", "restricted", "commons_clause"),
    Rule("Non-Commercial", "restricted", "non_commercial"),
    Rule("Proprietary", "proprietary", "no_copying"),
    Rule("Proprietary", "proprietary", "confidential"),
)
# A notice may start with preamble sentences and continue with preamble or closing ones. "All rights reserved" is then
# part of the notice, not a separate licence. Consecutive preamble sentences are deduplicated before rules are matched.
PREAMBLE = ("copyright", "all_rights_reserved", "header_field")
CLOSING = ("as_is", "as_is_basis", "no_liability", "no_warranty", "license_exception")
CLOSING += ("obtain_a_copy", "received_a_copy", "see_the_license", "license_pointer")
# Sentences that are not licence-related on their own.
INCIDENTAL = ("header_field", "no_liability")
