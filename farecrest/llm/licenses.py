"""Recognise licence notices in texts sentence by sentence.

A text is cut into sentences, each is normalised and mapped to the identifier of a
known licence sentence, and the sequence of identifiers is matched against ordered
licence rules. A rule takes the sentences it explains, so one text may carry
several licences; known sentences that no rule explains are reported as left over.

Besides the sentences of full notices, a sentence counts that names one of some forty
licences as the terms of something ("licensed under the MIT License", an SPDX line, a
title line such as "ISC License").

Only texts and sentences with a word or phrase that every known sentence contains are
looked at. NULL and empty texts have no sentences and no licences. Repeated rows are
judged one by one, and an empty table gives an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import let, read_table

# Words of which each known sentence has at least one.
SIGNAL = (r"(?i)licen[sc]e|copyright|permission|redistribut|warrant|reserved|either version"
          r"|(?:released|distributed|available|published|provided|covered|dedicated|terms|conditions) (?:under|of|to|by)\b")

# Licences by SPDX identifier, and how sentences name them in lower case without most marks.
_V = r"(?: version| v)? ?"
NAMES = (
    ("AGPL-3.0", rf"(?:gnu )?(?:affero general public license|agpl)(?: version|-| v|v)? ?3(?:\.0)?(?:-only|-or-later)?"),
    ("LGPL-3.0", rf"(?:gnu )?(?:lesser general public license|lgpl)(?: version|-| v|v)? ?3(?:\.0)?(?:-only|-or-later)?"),
    ("LGPL-2.1", rf"(?:gnu )?(?:lesser general public license|lgpl)(?: version|-| v|v)? ?2\.1(?:-only|-or-later)?"),
    ("GPL-3.0", rf"(?:gnu )?(?:general public license|gpl)(?: version|-| v|v)? ?3(?:\.0)?(?:-only|-or-later)?"),
    ("GPL-2.0", rf"(?:gnu )?(?:general public license|gpl)(?: version|-| v|v)? ?2(?:\.0)?(?:-only|-or-later)?"),
    ("GFDL-1.3", rf"(?:gnu )?(?:free documentation license|gfdl)(?:{_V}|-)1\.3(?:-only|-or-later)?"),
    ("Apache-2.0", rf"apache(?: software)?(?: license)?(?:{_V}|-)2(?:\.0)?"),
    ("BSD-2-Clause", r"(?:bsd[ -]2[ -]clause|2[ -]clause bsd|simplified bsd|freebsd)"),
    ("BSD-3-Clause", r"(?:bsd[ -]3[ -]clause|3[ -]clause bsd|new bsd|modified bsd|revised bsd)"),
    ("0BSD", r"(?:0bsd|zero[ -]clause bsd|bsd zero[ -]clause)"),
    ("BSD", r"bsd(?:[ -]style)?"),
    ("MIT", r"(?:mit|expat|mit x11)"),
    ("ISC", r"isc"),
    ("Unlicense", r"(?:the )?unlicense"),
    ("Zlib", r"(?:zlib|zlib libpng)"),
    ("BSL-1.0", rf"(?:boost software license|bsl)(?:{_V}|-)1\.0"),
    ("MPL-2.0", rf"(?:mozilla public license|mpl)(?:{_V}|-)2(?:\.0)?"),
    ("MPL-1.1", rf"(?:mozilla public license|mpl)(?:{_V}|-)1\.1"),
    ("EPL-2.0", rf"(?:eclipse public license|epl)(?: -)?(?:{_V}|-)2(?:\.0)?"),
    ("EPL-1.0", rf"(?:eclipse public license|epl)(?: -)?(?:{_V}|-)1(?:\.0)?"),
    ("CDDL-1.0", rf"(?:common development and distribution license|cddl)(?:{_V}|-)1(?:\.0)?"),
    ("EUPL-1.2", rf"(?:european union public licen[sc]e|eupl)(?:{_V}|-)1\.2"),
    ("Artistic-2.0", rf"artistic(?: license)?(?:{_V}|-)2(?:\.0)?"),
    ("Python-2.0", rf"(?:python software foundation license|psf license|python-2\.0)(?:{_V}2)?"),
    ("PostgreSQL", r"postgresql"),
    ("OFL-1.1", rf"(?:sil )?(?:open font license|ofl)(?:{_V}|-)1\.1"),
    ("MS-PL", r"(?:microsoft public license|ms-pl)"),
    ("NCSA", r"(?:university of illinois ncsa open source|ncsa)"),
    ("ODbL-1.0", rf"(?:open database license|odbl)(?:{_V}|-)1(?:\.0)?"),
    ("WTFPL", r"(?:wtfpl|do what the fuck you want to public license)"),
    ("CC0-1.0", r"(?:creative commons zero|cc0)(?:[ -]?(?:v)?1\.0)?(?: universal)?"),
    *((f"CC-BY{short.upper()}-4.0", rf"(?:cc[ -]by{short}|creative commons attribution{long})[ -]4\.0(?: international)?")
      for short, long in (("-nc-sa", "-noncommercial-sharealike"), ("-nc-nd", "-noncommercial-noderiv(?:ative)?s"),
                          ("-nc", "-noncommercial"), ("-sa", "-sharealike"), ("-nd", "-noderiv(?:ative)?s"), ("", ""))),
)
# What stands before a name that is the terms of something.
_TERMS = (r"(?:.*\b)?(?:under|terms of|conditions of|subject to|spdx-license-identifier|dedicated to|^licen[sc]e)"
          r"(?: (?:is|the|a|an|terms|of|and|conditions|version))*")

# Identifier and normalised wording of known licence sentences. Wordings are
# expressions over lower-case words with single blanks; the first that matches counts.
SENTENCES = (
    ("apache2", r"(?:this \w+ is )?(?:licensed|released|distributed) under the apache license version 2\.0.*"),
    ("apache_compliance", r"you may not use this file except in compliance with the license"),
    ("apache_copy", r"you may obtain a copy of the license at.*"),
    ("apache_basis", r"unless required by applicable law or agreed to in writing software distributed under the license.*"),
    ("apache_see", r"see the license for the specific language governing permissions and limitations under the license"),
    ("mit", r"(?:this \w+ is )?(?:licensed|released|distributed) under the (?:terms of the )?mit license"),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software.*"),
    ("mit_notice", r"the above copyright notice and this permission notice shall be included in all copies.*"),
    ("mit_warranty", r"the software is provided as is without warranty of any kind.*"),
    ("bsd_grant", r"redistribution and use in source and binary forms with or without modification are permitted.*"),
    ("bsd_source", r"(?:1\. )?redistributions of source code must retain the above copyright notice.*"),
    ("bsd_binary", r"(?:2\. )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd_names", r"(?:3\. )?neither the name of .* specific prior written permission"),
    ("bsd_warranty", r"this software is provided by .* as is and any express or implied warranties.*"),
    ("agpl3", r".*(?:under|terms of) the gnu affero general public license.* version 3.*"),
    ("lgpl3", r".*(?:under|terms of) the gnu lesser general public license.* version 3.*"),
    ("gpl3", r".*(?:under|terms of) the gnu general public license.* version 3.*"),
    ("gpl2", r".*(?:under|terms of) the gnu general public license.* version 2.*"),
    ("gpl_warranty", r".* is distributed in the hope that it will be useful but without any warranty.*"),
    ("gpl_copy", r"you should have received a copy of the gnu (?:\w+ )?general public license.*"),
    *((spdx, rf"{_TERMS} {name}(?: .*)?|(?:the )?{name}(?: licen[sc]e)(?: .{{0,40}})?") for spdx, name in NAMES),
    # The usual header names the version in a part of its own: "...; either version 2 of the License, or ...".
    ("agpl", r".*(?:under|terms of) the gnu affero general public license.*"),
    ("lgpl", r".*(?:under|terms of) the gnu lesser general public license.*"),
    ("gpl", r".*(?:under|terms of) the gnu general public license.*"),
    ("version2.1", r"either version 2\.1.*"),
    ("version2", r"either version 2.*"),
    ("version3", r"either version 3.*"),
    ("copyright", r"(?:portions )?copyright (?:c )?[0-9]{4}.*"),
    ("reserved", r"all rights reserved(?:.*copyright.*)?|(?:copyright|(?:c )?[0-9]{4}).*all rights reserved"),
)

# Licences and the identifier sequences that state them, longer notices first.
RULES = (
    ("Apache-2.0", r"apache2;(?:apache_compliance;)?(?:apache_copy;)?(?:apache_basis;)?(?:apache_see;)?"),
    ("MIT", r"(?:mit;)?mit_grant;mit_notice;(?:mit_warranty;)?"),
    ("MIT", r"mit;"),
    ("BSD-3-Clause", r"bsd_grant;bsd_source;bsd_binary;bsd_names;(?:bsd_warranty;)?"),
    ("BSD-2-Clause", r"bsd_grant;bsd_source;bsd_binary;(?:bsd_warranty;)?"),
    ("AGPL-3.0", r"agpl3;(?:gpl_warranty;)?(?:gpl_copy;)?"),
    ("LGPL-3.0", r"lgpl3;(?:gpl_warranty;)?(?:gpl_copy;)?"),
    ("GPL-3.0", r"gpl3;(?:gpl_warranty;)?(?:gpl_copy;)?"),
    ("GPL-2.0", r"gpl2;(?:gpl_warranty;)?(?:gpl_copy;)?"),
    *((f"{name.upper()}-{version}", rf"{name};version{number};(?:gpl_warranty;)?(?:gpl_copy;)?") for name, version, number in (
        ("agpl", "3.0", "3"), ("lgpl", "3.0", "3"), ("lgpl", "2.1", r"2\.1"), ("gpl", "3.0", "3"), ("gpl", "2.0", "2"))),
    *((spdx, rf"{spdx};(?:gpl_warranty;)?(?:gpl_copy;)?") for spdx, _ in NAMES),
    ("GPL", r"gpl;(?:gpl_warranty;)?(?:gpl_copy;)?"),
)


def sentences(text: Column) -> Column:
    """Normalised sentences: a sentence ends at a stop before a blank, or before a line that starts anew.

    A line that goes on in lower case or after a comment mark continues its sentence.
    """
    plain = F.regexp_replace(text, r"(?m)^[\x20\x09]*(?:#+|//+|\*+|--+|;+)[\x20\x09]?", "")
    # A label stays with what follows it, and so does the stop of a short "v.".
    plain = F.regexp_replace(plain, r"(?i)(licen[sc]e(?:-identifier)?):\s*", "$1 ")
    plain = F.regexp_replace(plain, r"(?i)\bv\.\s*(?=[0-9])", "v")
    parts = F.split(plain, r"(?<=[.:;!?])\s+|\n\s*\n|\n(?=\s*[\p{Lu}0-9])")
    words = F.transform(F.filter(parts, lambda s: s.rlike(SIGNAL)),
                        lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}0-9.+-]+", " ")))
    return F.transform(words, lambda s: F.regexp_replace(s, r"[.\x20-]+$", ""))


def _identifier(sentence: Column) -> Column:
    return reduce(lambda c, known: c.when(sentence.rlike(f"^(?:{known[1]})$"), F.lit(known[0])),
                  SENTENCES[1:], F.when(sentence.rlike(f"^(?:{SENTENCES[0][1]})$"), F.lit(SENTENCES[0][0])))


def recognise_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, known ``sentences`` in order, ``licenses``, and sentences ``left_over``."""
    known = F.when(F.col("text").rlike(SIGNAL), let(sentences(F.col("text")), lambda parts: F.filter(
        F.transform(parts, _identifier), lambda i: i.isNotNull())))
    found = docs.select("doc_id", F.coalesce(known, F.array().cast("array<string>")).alias("sentences"))
    sequence = F.concat(F.lit(";"), F.array_join("sentences", ";"), F.lit(";"))
    # A match becomes its licence name in upper-case marks, which no further rule can match.
    matched = reduce(lambda s, rule: F.regexp_replace(s, f"(?<=;){rule[1]}", f"={rule[0]};"), RULES, sequence)
    return (found.withColumn("matched", F.filter(F.split(matched, ";"), lambda x: x != ""))
            .select("doc_id", "sentences",
                    F.array_distinct(F.transform(F.filter("matched", lambda x: x.startswith("=")),
                                                 lambda x: F.substring(x, F.lit(2), F.char_length(x)))).alias("licenses"),
                    F.filter("matched", lambda x: ~x.startswith("=")).alias("left_over")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence sentences and licences of every document of a data folder."""
    return recognise_licenses(read_table(spark, base_dir, "documents"))
