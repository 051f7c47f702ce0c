"""Recognises licences in texts from their known sentences.

Each sentence of a text is normalised and looked up among known licence
sentences.  What is left of the text, a sequence of sentence identifiers, is
matched against rules that say which sentences make up a licence, and in
which order.  Notices that name a licence ("released under the ...") and SPDX
lines count by themselves.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.tables import read

# Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-keep": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache-notice": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "gpl-free": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "isc-grant": [f"Permission to use, copy, modify, and{x} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies." for x in ("", "/or")],
    "apache-title": ["Apache License"],
    "january-2004": ["Version 2.0, January 2004"],
    "mpl-title": ["Mozilla Public License Version 2.0"],
    "cc0-title": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "gpl-title": ["GNU GENERAL PUBLIC LICENSE"],
    "lgpl-title": ["GNU LESSER GENERAL PUBLIC LICENSE"],
    "agpl-title": ["GNU AFFERO GENERAL PUBLIC LICENSE"],
    "june-1991": ["Version 2, June 1991"],
    "february-1999": ["Version 2.1, February 1999"],
    "june-2007": ["Version 3, 29 June 2007"],
    "november-2007": ["Version 3, 19 November 2007"],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-4": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
# Parts of known sentences that differ from text to text, normalised, and what stands for them in the table above.
VARIABLE = {
    r"^neither the names? of .+? nor the names of (?:its|the|their|any) contributors may": "neither the name of the copyright holder nor the names of its contributors may",
}
# licence: the sentences that must follow one another, others in between allowed.  Of rules that start alike, the first that fits holds from
# one such start to the next.
RULES = [
    ("MIT", ["mit-grant", "mit-keep", "as-is"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Apache-2.0", ["apache-title", "january-2004"]),
    ("MPL-2.0", ["mpl-title"]),
    ("CC0-1.0", ["cc0-title"]),
    ("GPL-2.0-only", ["gpl-title", "june-1991"]),
    ("GPL-3.0-only", ["gpl-title", "june-2007"]),
    ("LGPL-2.1-only", ["lgpl-title", "february-1999"]),
    ("LGPL-3.0-only", ["lgpl-title", "june-2007"]),
    ("AGPL-3.0-only", ["agpl-title", "november-2007"]),
]
# licence: its names in notices, normalised and without "license" at the end.
NAMES = {
    "MIT": ["mit", "expat", "mit expat"],
    "ISC": ["isc"],
    "Apache-2.0": ["apache 2 0", "apache 2", "apache v2", "apache v2 0", "apache license 2 0", "apache license version 2 0", "apache license v2 0"],
    "MPL-2.0": ["mpl 2 0", "mpl v2 0", "mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license v2 0"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    "CC0-1.0": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero", "creative commons zero v1 0 universal", "creative commons cc0 1 0 universal"],
}
for _code, _words in {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
                      "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives"}.items():
    for _version, _ports in {"4.0": ("", " international"), "3.0": ("", " unported")}.items():
        _short = f"{_code.lower().replace('-', ' ')} {_version.replace('.', ' ')}"
        NAMES[f"CC-{_code}-{_version}"] = [f"{_name}{_port}" for _port in _ports for _name in (
            f"cc {_short}", f"creative commons {_short}", f"creative commons {_words} {_version.replace('.', ' ')}")]
for _code, _kind, _versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "lesser ", ("2.1", "3.0")), ("AGPL", "affero ", ("3.0",))):
    for _version in _versions:
        for _form, _ends in {"only": ("", " only"), "or-later": (" or later", " or any later version", " or at your option any later version")}.items():
            NAMES[f"{_code}-{_version}-{_form}"] = [
                f"{_name}{_mark}{_number}{_end}" for _name in (f"gnu {_kind}general public license", f"gnu {_code.lower()}", _code.lower())
                for _mark in (" version ", " v", " ", "v") for _number in {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}
                for _end in _ends]
# What stands before and after the name in a notice.
NOTICE = (r"^(?:(?:this|the|all) (?:[^ ]+ ){1,5}?(?:is|are) )?(?:dual |also |made |free software )*(?:licen[sc]ed|released|distributed|published|available|provided)"
          r" under (?:the )?(?:terms of )?(?:the |an? )?(.+?)(?: licen[sc]e)?(?: (?:see|as found in) .*)?$")
# The line that heads the terms of a Creative Commons licence.
TERMS = r"^(creative commons .+) public license$"
GNU = (r"^(?:this [^ ]+ is free software )?you can redistribute it and or modify it under the terms of the (gnu (?:lesser |affero )?general public license)"
       r" as published by the free software foundation (?:either )?(version [0-9 ]+) of the license( or at your option any later version)?$")
_ID = r"\(*[A-Za-z0-9.-]*[A-Za-z0-9+]\)*"
SPDX = rf"SPDX-License-Identifier:[\x20\t]*({_ID}(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+{_ID})*)"
# Every known sentence has one of these words; other texts need no splitting.
HINT = r"(?i)licen[cs]e|\bCC0\b|licensed|permission|redistribution|warranty|copyright|(?:released|distributed|published|available|provided)\s+under"
# The points of "v. 2.0" and of "Example Inc. nor" end no sentence; a line break that is left does.
END = r"[\r\n]+|(?<=[.!?:])(?<!\b[vV]\.)[^\p{L}\p{N}\s]*+\s++(?!nor\b)"
# A line break inside a paragraph, with the comment signs after it.
WRAP = r"(?:\r\n|[\r\n])[^\p{L}\p{N}\r\n]*+(?=[\p{L}\p{N}])"


# Marks the identifiers of notices that name a licence.
NAMED = "named:"


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces, without punctuation, bullets and comment signs."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    known = F.create_map(*(x for name, texts in SENTENCES.items() for t in texts for x in (normalise(F.lit(t)), F.lit(name))))
    names = F.create_map(*(F.lit(x) for name, texts in NAMES.items() for t in texts for x in (t, f"{NAMED}{name}")))

    def identify(words: Column) -> Column:
        for pattern, usual in VARIABLE.items():
            words = F.regexp_replace(words, pattern, usual)
        gnu = F.regexp_replace(words, GNU, "$1 $2$3")
        named = F.when(words.contains(" under ") | words.rlike("^[^ ]+ under "), F.try_element_at(
            names, F.when(gnu != words, gnu).otherwise(F.regexp_extract(words, NOTICE, 1))))
        return F.coalesce(F.try_element_at(known, words), named, F.try_element_at(names, F.regexp_extract(words, TERMS, 1)))
    return F.array_compact(F.transform(F.transform(F.split(text, END), normalise), identify))


def spdx_licences(text: Column) -> Column:
    """The licences in the SPDX lines of a text, whichever they are."""
    terms = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda x: F.split(x, r"\s+WITH\s+[^\s()]+|[()\s]+(?:(?:AND|OR)[()\s]+)?")))
    return F.array_distinct(F.filter(terms, lambda t: t != ""))


def rule_matches(ids: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """The licences of ``rules``, which start alike, in a sequence of sentences: at most one from each start to the next."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    first = lambda block: F.coalesce(*(F.when(block.rlike(" " + " (?:[^ ]+ )*?".join(sentences) + " "), F.lit(name)) for name, sentences in rules))
    return F.array_compact(F.transform(F.split(line, f"(?= {rules[0][1][0]} )"), lambda block: first(F.concat(block, F.lit(" ")))))


def matched_rules(joined: Column, lines: Column) -> Column:
    """The licences in the sentences of joined lines and, for rules that find none there, in the lines as they stand."""
    groups: dict[str, list[tuple[str, list[str]]]] = {}
    for name, sentences in RULES:
        groups.setdefault(sentences[0], []).append((name, sentences))
    found = [F.when(F.size(rule_matches(joined, rules)) > 0, rule_matches(joined, rules)).otherwise(rule_matches(lines, rules)) for rules in groups.values()]
    named = F.transform(F.filter(F.concat(lines, joined), lambda i: i.startswith(NAMED)), lambda i: F.substring(i, len(NAMED) + 1, 100))
    return F.array_distinct(F.concat(*found, named))


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` for each row: the licences it carries and the known sentences behind them.

    Sentences are taken both as the lines stand and with wrapped lines joined,
    since a notice may be a line of its own or run over several.  Known
    sentences that complete no rule are reported without a licence.  Null and
    empty texts have none; equal rows get equal results.
    """
    hinted = F.when(F.col("text").rlike(HINT), F.col("text"))
    none = F.array().cast("array<string>")
    ids = documents.select("doc_id", hinted.alias("text")).select(
        "doc_id", F.coalesce(spdx_licences(F.col("text")), none).alias("spdx"), F.coalesce(sentence_ids(F.col("text")), none).alias("lines"),
        F.coalesce(sentence_ids(F.regexp_replace("text", WRAP, " ")), none).alias("joined"))
    return ids.select("doc_id", F.array_union(matched_rules(F.col("joined"), F.col("lines")), "spdx").alias("licences"),
                      F.array_union("lines", "joined").alias("sentences"))


def licences_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document carries."""
    return find_licences(read(spark, root, "documents"))
