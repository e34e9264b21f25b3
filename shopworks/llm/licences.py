"""Licences named or quoted in texts, by sentence rules.

Each sentence that may belong to a licence is normalised and mapped to the identifier of a known licence
sentence.  The sequence of identifiers is then matched against ordered rules, longest first, so that the
parts of a licence count only together and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table

_UNDER = r"(?:licen[sc]ed|released|distributed|published|shared|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:an? )?"
_LATER = r" (?:licen[sc]e )?or (?:any |at your option any )?later"


def _gnu(name: str, short: str, version: str) -> str:
    """Usual wordings of a GNU licence's name, such as "GNU GPL v3", "GPL-3.0" and "GPLv3"."""
    return rf"{_UNDER}(?:gnu )?(?:{name} public licen[sc]e|{short})(?: {short})? ?(?:version |v ?)?{version}\b"


#: GNU licences: start of the sentence identifiers, identifier of the licence, name, short name and version.
GNU = (
    ("agpl3", "AGPL-3.0", "affero general", "agpl", "3(?: 0)?"),
    ("lgpl3", "LGPL-3.0", "lesser general", "lgpl", "3(?: 0)?"),
    ("lgpl2.1", "LGPL-2.1", "lesser general", "lgpl", "2 1"),
    ("gpl3", "GPL-3.0", "general", "gpl", "3(?: 0)?"),
    ("gpl2", "GPL-2.0", "general", "gpl", "2(?: 0)?"),
)
#: Creative Commons licences, those with more conditions first, and their versions.
CC_TERMS = {"nc-sa": "non ?commercial share ?alike", "nc-nd": "non ?commercial no ?deriv[a-z]*", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv[a-z]*", "": ""}
CC = {
    f"cc-by{'-' * bool(k)}{k}{v.removesuffix('.0')}-name": (
        rf"{_UNDER}(?:cc by{' ' * bool(k)}{k.replace('-', ' ')}|creative commons attribution{' ' * bool(k)}{words})(?: international| unported)?(?: licen[sc]e)?(?: version)? {v.replace('.', ' ')}\b",
        f"CC-BY{'-' * bool(k)}{k.upper()}-{v}",
    )
    for k, words in CC_TERMS.items() for v in ("4.0", "3.0", "2.5", "2.0")
}
#: Known licence sentences, lower case and without punctuation: identifier and pattern.
SENTENCES = {
    "apache2-name": _UNDER + r"(?:apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?|apache (?:version |v ?)?2(?: 0)?)\b",
    "apache2-comply": r"you may not use this file except in compliance with the licen[sc]e",
    "apache2-warranty": r"unless required by applicable law or agreed to in writing software distributed under the licen[sc]e",
    "mit-name": _UNDER + r"mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "as-is": r"software is provided as is without warranty of any kind",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the names? of .* may be used to endorse or promote products",
    "gpl-grant": r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e",
    "gpl3-version": r"either version 3 of the licen[sc]e",
    "gpl2-version": r"either version 2 of the licen[sc]e",
    "agpl-grant": r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e",
    "lgpl-grant": r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e",
    "lgpl2.1-version": r"either version 2 1 of the licen[sc]e",
    "mpl2-name": r"subject to the terms of the mozilla public licen[sc]e|" + _UNDER + r"(?:mozilla public licen[sc]e|mpl) ?(?:version |v ?)?2(?: 0)?\b",
    "isc-name": _UNDER + r"isc licen[sc]e",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided",
    "bsd3-name": _UNDER + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd2-name": _UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "cc0-name": _UNDER + r"(?:creative commons )?(?:cc0|cc zero|zero)\b",
    **{f"{key}-later-name": _gnu(name, short, version) + _LATER for key, _, name, short, version in GNU},
    **{f"{key}-name": _gnu(name, short, version) for key, _, name, short, version in GNU},
    **{key: pattern for key, (pattern, _) in CC.items()},
}
#: Identifier sequences and the licence they make, in order of precedence.
RULES = (
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("apache2-name", "apache2-comply", "apache2-warranty"), "Apache-2.0"),
    (("gpl-grant", "gpl3-version"), "GPL-3.0-or-later"),
    (("gpl-grant", "gpl2-version"), "GPL-2.0-or-later"),
    (("apache2-name",), "Apache-2.0"),
    (("mit-name",), "MIT"),
    (("agpl-grant", "gpl3-version"), "AGPL-3.0-or-later"),
    (("lgpl-grant", "gpl3-version"), "LGPL-3.0-or-later"),
    (("lgpl-grant", "lgpl2.1-version"), "LGPL-2.1-or-later"),
    (("isc-grant", "as-is"), "ISC"),
    (("isc-grant",), "ISC"),
    (("isc-name",), "ISC"),
    (("mpl2-name",), "MPL-2.0"),
    (("bsd3-name",), "BSD-3-Clause"),
    (("bsd2-name",), "BSD-2-Clause"),
    (("cc0-name",), "CC0-1.0"),
    *(((f"{key}-later-name",), f"{licence}-or-later") for key, licence, *_ in GNU),
    *(((f"{key}-name",), f"{licence}-only") for key, licence, *_ in GNU),
    *(((key,), licence) for key, (_, licence) in CC.items()),
)
KNOWN = re.compile("|".join(f"(?P<s{i}>{p})" for i, p in enumerate(SENTENCES.values())))
NAMES = tuple(SENTENCES)
#: A text without one of these has no licence sentence.
SIGNS = ("icens", "icenc", "ICENS", "ICENC", "ermission", "ERMISSION", "edistribut", "EDISTRIBUT", "arrant", "ARRANT", "names of", "name of", "under", "UNDER")
SENTENCE_END = re.compile(r"[.;:!?](?:\s+|$)|\n\s*\n")


def licence_sentences(text: str) -> list[str]:
    """Identifiers of the known licence sentences of a text, in order."""
    if not any(sign in text for sign in SIGNS):
        return []
    found = []
    for sentence in SENTENCE_END.split(text):
        if any(sign in sentence for sign in SIGNS):
            plain = " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))
            found += [NAMES[int(m.lastgroup[1:])] for m in KNOWN.finditer(plain)]
    return found


def match_rules(sentences: list[str]) -> list[str]:
    """Licences that the identifiers make up; those that fit no rule are passed over."""
    found, at = [], 0
    while at < len(sentences):
        for parts, licence in RULES:
            if tuple(sentences[at : at + len(parts)]) == parts:
                found.append(licence)
                at += len(parts)
                break
        else:
            at += 1
    return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (each once, in order) and ``sentences`` (identifiers) of every text.

    Texts without a known sentence, empty and NULL ones get empty lists; repeated rows stay repeated.
    """
    import pyarrow as pa

    kind, texts = docs.schema["doc_id"].dataType.simpleString(), pa.list_(pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = [licence_sentences(t.as_py() or "") for t in batch.column("text")]
            licences = [list(dict.fromkeys(match_rules(x))) for x in sentences]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(licences, texts), pa.array(sentences, texts)], ["doc_id", "licences", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, licences array<string>, sentences array<string>")


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences found in each document."""
    return scan_licences(read_table(spark, root, "documents"))
