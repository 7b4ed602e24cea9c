"""Rule tables for the licence scanner: equivalent phrases, sentence patterns and licence rules.

Patterns are Java regular expressions, and `$1` in an identifier refers to a capture group.
Sentence patterns match normalised text: lower case, with punctuation replaced by single spaces.
"""

# Word stems and phrases that mark a sentence as legal text, even if it matches no known pattern.
LEGAL_STEMS = [
    *(
        "licen",
        "copyright",
        "rights reserved",
        "warrant",
        "liabl",
        "permission",
        "redistribut",
    ),
    *("public domain", "creative commons", "advertising materials", "released under"),
    *("distributed under", "published under", "provided under", "available under"),
    *(
        "is subject to the terms",
        "endorse or promote products",
        "unencumbered software",
    ),
    *("provided as is", "on an as is basis"),
]

# Grant phrases that also occur in ordinary prose, so they count only in a recognised sentence.
# Sentences with neither one of these nor a legal stem are ignored.
PLAIN_LANGUAGE_GRANTS = ["is governed by"]

# (pattern, canonical form) pairs that normalise equivalent wording, applied in order.
EQUIVALENT_PHRASES = [
    (r"licenc", "licens"),
    (r"\bspdx license identifier\b|^license\b", "licensed under"),
    (
        r"\b(?:licensed|released|distributed|published|provided|available) under"
        r"(?: the terms(?: and conditions)? of)?",
        "licensed under",
    ),
    (r"\bis governed by|\bis subject to the terms of", "licensed under"),
    (r"\blicenses this file to you under", "licensed under"),
    (r"\bredistribute it and or modify it under the terms of", "licensed under"),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons attribution", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?: license)?(?: version| v|(?<=gpl)v) ?(?=\d)| license (?=\d)", " "),
    (
        r"(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?",
        " or later",
    ),
    (r"(?<=\d)\+", " or later"),
]

# Captures the grant: everything after "licensed under", unless the phrase is negated.
GRANT_PATTERN = r"(?<!not |not be |never |no longer |n t )licensed under (.*)"

# (identifier, pattern) pairs for licence names within a grant.
LICENSE_NAME_PATTERNS = [
    ("under-mit", r"\b(?:mit|expat)\b"),
    ("under-isc", r"\bisc\b"),
    ("under-apache-$1", r"\bapache (1\.1|2)\b"),
    ("under-bsd-$1$2", r"\bbsd ([234]) clause|\b([234]) clause bsd"),
    ("under-$1-$2-or-later", r"\b([al]?gpl) (2\.1|[123])(?:\.0)? or later"),
    ("under-$1-$2-only", r"\b([al]?gpl) (?>(2\.1|[123])(?:\.0)?)\b(?! or later)"),
    ("under-$1", r"\b([al]?gpl)\b(?! [123]\b)"),
    ("under-$1-$2", r"\b(mpl|epl) (1\.1|[12])\b"),
    ("under-cc-$1", r"\bcc (by(?: nc)?(?: sa| nd)?(?: [1-4]\.[05])?)\b"),
    ("under-cc0", r"\bcc0\b|\bcreative commons zero\b"),
    ("under-unlicense", r"\bunlicense\b"),
]

# (identifier, pattern) pairs that match licence and header sentences by their distinctive wording.
CLAUSES = [
    ("copyright", r"\bcopyright (?:c )?(?:19|20)\d\d"),
    ("reserved", r"\ball rights reserved\b"),
    (
        "mit-grant",
        r"\bpermission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        r"\bthis permission notice shall be included in all copies or substantial",
    ),
    (
        "isc-grant",
        r"\bpermission to use copy modify and(?: or)? distribute this software for any",
    ),
    (
        "isc-notice",
        r"\bcopyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd-grant",
        r"\bredistribution and use in source and binary forms with or without modif",
    ),
    ("bsd-source", r"\bredistributions of source code must retain the above copyright"),
    (
        "bsd-binary",
        r"\bredistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-advertising",
        r"\ball advertising materials mentioning features or use of this",
    ),
    (
        "bsd-endorsement",
        r"\bbe used to endorse or promote products derived from this software",
    ),
    ("unlicense-grant", r"\bthis is free and unencumbered software\b"),
    (
        "public-domain",
        r"(?<!not )\b(?:released into|dedicated to|placed in) the public domain\b",
    ),
    (
        "as-is",
        r"\bprovided\b.{0,60}\bas is\b|\bon an as is basis\b|\bwithout any warranty\b",
    ),
    ("no-liability", r"\bin no event shall\b.{0,100}\bbe liable\b"),
    (
        "see-license",
        r"\b(?:obtain|received) a copy of the\b|\bsee the (?:license|[al]?gpl) for\b",
    ),
]

# Maps sequences of sentence identifiers to licences, using SPDX identifiers where available.
# Order matters: sentences consumed by one rule cannot match a later one.
LICENSE_RULES = [
    ("bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement", "BSD-4-Clause"),
    ("bsd-grant bsd-source bsd-binary bsd-endorsement", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary(?! unknown)", "BSD-2-Clause"),
    ("mit-grant mit-notice", "MIT"),
    ("mit-grant as-is", "MIT-0"),
    ("isc-grant isc-notice", "ISC"),
    ("isc-grant as-is", "0BSD"),
    ("unlicense-grant public-domain|under-unlicense", "Unlicense"),
    ("(?:public-domain )?under-cc0", "CC0-1.0"),
    ("under-mit", "MIT"),
    ("under-isc", "ISC"),
    ("under-apache-2", "Apache-2.0"),
    ("under-apache-1.1", "Apache-1.1"),
    (r"under-bsd-(\d)", "BSD-$1-Clause"),
    (r"under-gpl-(\d)-(\S+)", "GPL-$1.0-$2"),
    (r"under-agpl-(\d)-(\S+)", "AGPL-$1.0-$2"),
    (r"under-lgpl-(\d)-(\S+)", "LGPL-$1.0-$2"),
    (r"under-lgpl-2.1-(\S+)", "LGPL-2.1-$1"),
    ("under-gpl", "GPL"),
    ("under-agpl", "AGPL"),
    ("under-lgpl", "LGPL"),
    (r"under-mpl-(\d)", "MPL-$1.0"),
    ("under-mpl-1.1", "MPL-1.1"),
    (r"under-epl-(\d)", "EPL-$1.0"),
    (r"under-cc-by-nc-sa(\S*)", "CC-BY-NC-SA$1"),
    (r"under-cc-by-nc-nd(\S*)", "CC-BY-NC-ND$1"),
    (r"under-cc-by-nc(\S*)", "CC-BY-NC$1"),
    (r"under-cc-by-sa(\S*)", "CC-BY-SA$1"),
    (r"under-cc-by-nd(\S*)", "CC-BY-ND$1"),
    (r"under-cc-by(\S*)", "CC-BY$1"),
    ("public-domain", "Public-Domain"),
]

# Many licences start with "All rights reserved", so it is reported only when no licence matches.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# (usage class, licence pattern) pairs, ordered from most to least restrictive.
USAGE_CLASSES = [
    ("reserved", ALL_RIGHTS_RESERVED),
    ("restricted", "-NC|-ND"),
    ("copyleft", "GPL|MPL|EPL|-SA"),
    ("permissive", "."),
]
