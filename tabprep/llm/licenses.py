"""Recognise licences in documents from the sentences that state them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import load_table

#: Wordings that name a licence after "under", normalised, and the licence.
_NAMES = {
    "mit license": "MIT",
    "isc license": "ISC",
    "apache license 2 0": "Apache-2.0",
    "apache 2 0": "Apache-2.0",
    "mozilla public license 1 1": "MPL-1.1",
    "mozilla public license 2 0": "MPL-2.0",
    "mpl 2 0": "MPL-2.0",
    "eclipse public license 1 0": "EPL-1.0",
    "eclipse public license 2 0": "EPL-2.0",
    "boost software license 1 0": "BSL-1.0",
    "cc0": "CC0-1.0",
    "creative commons zero": "CC0-1.0",
    "bsd license": "BSD",
    "bsd 2 clause": "BSD-2-Clause",
    "2 clause bsd": "BSD-2-Clause",
    "simplified bsd license": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "3 clause bsd": "BSD-3-Clause",
    "new bsd license": "BSD-3-Clause",
}
_GNU = {"GPL": ("general", ("1", "2", "3")), "LGPL": ("lesser general", ("2.1", "3")), "AGPL": ("affero general", ("3",))}
_LATER = ("or later", "or any later version", "or at your option any later version", "of the license or at your option any later version")
for _short, (_kind, _versions) in _GNU.items():
    for _name in (f"gnu {_kind} public license", f"gnu {_short.lower()}", _short.lower()):
        _NAMES[_name] = _short
        for _version in _versions:
            _license = f"{_short}-{_version}" + ("" if "." in _version else ".0")
            _digits = _version.replace(".", " ")
            for _start in (f"{_name} {_digits}", f"{_name} {_digits} 0", f"{_name} as published by the free software foundation {_digits}", f"{_name} as published by the free software foundation either {_digits}"):
                _NAMES[_start] = _license
                _NAMES.update({f"{_start} {later}": f"{_license}-or-later" for later in _LATER})
_PARTS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
for _kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
    for _name in (f"cc {_kind}", f"creative commons {' '.join(_PARTS[x] for x in _kind.split())}"):
        _license = f"CC-{_kind.upper().replace(' ', '-')}"
        _NAMES[_name] = _license
        _NAMES.update({f"{_name} {v.replace('.', ' ')}": f"{_license}-{v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")})

#: Identifiers of known licence sentences, and words that they hold once normalised.
SENTENCES = {
    "apache-use": "you may not use this file except in compliance with the license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": "nor the names of its contributors may be used to endorse or promote products derived from this software",
    "bsd-short": "use of this source code is governed by a bsd style license",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license 2 0",
    "mpl-contents": "the contents of this file are subject to the mozilla public license 1 1",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "unlicense": "this is free and unencumbered software released into the public domain",
} | {f"under-{name.replace(' ', '-')}": f"under {name}" for name in _NAMES}
#: Sentence sequences in order of precedence, and the licence that each one states.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("under-apache-license-2-0", "apache-use"), "Apache-2.0"),
    (("isc-grant",), "ISC"),
    (("bsd-short",), "BSD"),
    (("mpl-form",), "MPL-2.0"),
    (("mpl-contents",), "MPL-1.1"),
    (("cc0-waiver",), "CC0-1.0"),
    (("unlicense",), "Unlicense"),
    *(((f"under-{name.replace(' ', '-')}",), license) for name, license in _NAMES.items()),
]
#: Every known sentence has one of these words.
_HINT = r"(?i)\bunder\b|license|software|redistribution|permission|copyright"
#: Blank lines and ends of sentences; "v." before a number ends none.
_BORDER = r"\R[\x20\t]*\R+|(?<=[.!?])(?<!\b[vV]\.)\s+"


def _normal(text: Column) -> Column:
    """Words in lower case between single spaces, with one wording for "under the terms of" and for versions."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.regexp_replace(F.regexp_replace(words, " +", " "), r"\blicence", "license")
    words = F.regexp_replace(words, r" under (?:(?:the|a|an|terms|and|conditions|of) )+", " under ")
    return F.regexp_replace(words, r" (?:version |v ?)(?=\d)|(?<=gpl)v?(?=\d)", " ")


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, license, n_sentences``: one row for each licence that a document states.

    Texts are split at blank lines and ends of sentences; other line ends count as white
    space, as licence texts are often wrapped.  All known wordings of a normalised sentence
    are looked up, the longest at each place; the identifiers found form a sequence, and the
    ordered ``RULES`` are matched against it from left to right, each wording counting for
    one licence.

    Documents without a known sentence, null and empty texts give no row.  A licence stated
    several times, or by repeated rows with one identifier, is one row.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias(id_column), F.col(f"`{text_column}`").cast("string").alias("_text")).where(F.col("_text").rlike(_HINT))
    openings = sorted(SENTENCES.values(), key=len, reverse=True)
    known = f"(?<= )({'|'.join(openings)})(?= )"
    identifiers = F.create_map(*(F.lit(x) for name, words in SENTENCES.items() for x in (words, f"{name};")))
    found = docs.select(id_column, F.posexplode(F.filter(F.split("_text", _BORDER), lambda x: x.rlike(_HINT))).alias("at", "sentence"))
    found = found.select(id_column, "at", F.regexp_extract_all(_normal(F.col("sentence")), F.lit(known), F.lit(1)).alias("words")).where(F.size("words") > 0)
    found = found.select(id_column, "at", F.array_join(F.transform("words", lambda x: identifiers[x]), "").alias("names"))
    found = found.groupBy(id_column).agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "names"))), lambda x: x["names"]), "").alias("sequence"))
    rules = {"".join(f"{s};" for s in names): license for names, license in RULES}
    pattern = f"(?<![^;])({'|'.join(rules)})"
    matched = found.select(id_column, F.explode(F.regexp_extract_all("sequence", F.lit(pattern), F.lit(1))).alias("rule"))
    names = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    return matched.groupBy(id_column, names[F.col("rule")].alias("license")).agg(F.max(F.size(F.split("rule", ";")) - 1).alias("n_sentences"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents state."""
    return find_licenses(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
