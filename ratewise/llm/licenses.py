"""Licence scan by sentences and rules, in DataFrame functions alone.

Licence texts are made of few well-known sentences.  Each sentence of a document is normalised to lower-case
words and looked up; the identifiers found, in their order, are then matched against rules.  Rules are
tried in order, and what one has matched is taken away before the next.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and normalised form of known sentences, cut as ``SENTENCE_END`` cuts the licence's own text.
SENTENCES = [
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-warranty", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mit-liability", "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"),
    ("mit-name", "released under the mit license"),
    ("mit-name", "licensed under the mit license"),
    ("mit-name", "this project is licensed under the mit license"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-names", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache-name", "licensed under the apache license version 2 0"),
    ("apache-name", "licensed under the apache license version 2 0 the license"),
    ("apache-terms", "you may not use this file except in compliance with the license"),
    ("gpl-3-free", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-free", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3-later", "either version 3 of the license or at your option any later version"),
    ("gpl-2-later", "either version 2 of the license or at your option any later version"),
    ("gpl-3-name", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3-name", "licensed under the gnu general public license version 3"),
    ("gpl-2-name", "licensed under the gnu general public license version 2"),
    ("lgpl-free", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl-2-1-later", "either version 2 1 of the license or at your option any later version"),
    ("lgpl-3-free", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3-free", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("mpl-terms", "this source code form is subject to the terms of the mozilla public license v"),
    ("mpl-2-copy", "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0"),
    ("mpl-2-copy", "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-grant", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-warranty", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("cc0-waiver", "to the greatest extent permitted by but not in contravention of applicable law affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights and associated claims and causes of action whether now known or unknown including existing as well as future claims and causes of action in the work i in all territories worldwide ii for the maximum duration provided by applicable law or treaty including future time extensions iii in any current or future medium and for any number of copies and iv for any purpose whatsoever including without limitation commercial advertising or promotional purposes the waiver"),
    ("cc0-name", "licensed under cc0 1 0"),
    ("cc0-name", "this work is licensed under cc0 1 0 universal"),
    ("cc-by-sa-name", "licensed under cc by sa 4 0"),
    ("cc-by-sa-name", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc-name", "licensed under cc by nc 4 0"),
    ("cc-by-nc-name", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-name", "licensed under cc by 4 0"),
    ("cc-by-name", "this work is licensed under a creative commons attribution 4 0 international license"),
]

#: Licence and the identifiers that stand for it, one after the other; longer rules come first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-name", "apache-terms"]),
    ("Apache-2.0", ["apache-name"]),
    ("MIT", ["mit-name"]),
    ("GPL-3.0-or-later", ["gpl-3-free"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-later"]),
    ("GPL-3.0", ["gpl-3-name"]),
    ("GPL-2.0", ["gpl-2-name"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-2-1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("MPL-2.0", ["mpl-terms", "mpl-2-copy"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
]

#: Every known sentence has one of these stems, so other texts need not be cut into sentences.
STEMS = "(?i)licen[cs]e|permi|redistribut|warrant|liab|endorse|mpl"
SENTENCE_END = r"(?<=[.!?:;])\s+"
#: A line without letters and digits, such as an empty one or a bare comment mark.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
#: Often no empty line follows this one, so it ends a paragraph too.
COPYRIGHT_LINE = r"(?im)^([^\p{L}\p{N}\n]*copyright\s*(?:\(c\)|©|\d)[^\n]*)$"
#: The holder's name stands in this sentence.
HOLDER = "^neither the names? of .+ nor the names of"


def _identifier(sentence: Column, sentences: list[tuple[str, str]]) -> Column:
    """The identifier of a sentence, or null."""
    known = F.create_map(*(F.lit(x) for name, words in sentences for x in (words, name)))
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.element_at(known, F.regexp_replace(words, HOLDER, "neither the name of the copyright holder nor the names of"))


def known_sentences(text: Column, known: list[tuple[str, str]] = SENTENCES) -> Column:
    """Identifiers of all known sentences of a text, in order.

    Sentences may run over several lines.  Where one is a paragraph or a line of its own, it is also found
    if what stands around it doesn't end in a full stop, like a heading.
    """

    def look_up(part: Column, smaller: Callable[[Column], Column]) -> Column:
        whole = _identifier(part, known)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(smaller(part))

    def lines(paragraph: Column) -> Column:
        return F.transform(F.split(paragraph, "\n"), lambda line: _identifier(line, known))

    def paragraphs(sentence: Column) -> Column:
        parts = F.split(F.regexp_replace(sentence, COPYRIGHT_LINE, "$1\n"), PARAGRAPH_END)
        return F.flatten(F.transform(parts, lambda part: look_up(part, lines)))

    sentences = F.split(text, SENTENCE_END)
    return F.filter(F.flatten(F.transform(sentences, lambda part: look_up(part, paragraphs))), lambda x: x.isNotNull())


def _match_rules(sentences: Column, known: list[tuple[str, list[str]]]) -> Column:
    """A struct of the licences found and the identifiers left over."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(_chain(ids)).alias("chain")) for name, ids in known))
    start = F.struct(
        F.concat(F.lit("|"), F.array_join(F.transform(sentences, lambda x: F.concat(x, F.lit("|"))), "|")).alias("rest"),
        F.array().cast("array<string>").alias("names"),
    )

    def apply(state: Column, rule: Column) -> Column:
        rest = F.replace(state["rest"], rule["chain"], F.lit("|"))
        names = F.concat(state["names"], F.array(rule["name"]))
        hit = F.contains(state["rest"], rule["chain"])
        return F.when(hit, F.struct(rest.alias("rest"), names.alias("names"))).otherwise(state)

    return F.aggregate(rules, start, apply)


def _chain(ids: list[str]) -> str:
    """Identifiers as they stand in a text: each between bars of its own."""
    return "|" + "||".join(ids) + "|"


def scan_licenses(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
    sentences: list[tuple[str, str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """``doc_id, licenses, sentences, unmatched`` for each row that has a known licence sentence.

    ``licenses`` are those whose rules match, each once; ``unmatched`` are identifiers that no rule took,
    as parts of a licence text are not the licence.  Null and empty texts have no sentence and give no row,
    and repeated rows give repeated rows.  To know more licences, pass longer lists of the same form as
    ``SENTENCES`` and ``RULES``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    if all(re.search(STEMS, words) for _, words in sentences):
        rows = rows.where(F.col("text").rlike(STEMS))
    found = rows.select("doc_id", known_sentences(F.col("text"), sentences).alias("sentences")).where(F.size("sentences") > 0)
    matched = found.withColumn("match", _match_rules(F.col("sentences"), rules))
    left = F.filter(F.split("match.rest", r"\|"), lambda x: x != "")
    return matched.select("doc_id", F.array_distinct("match.names").alias("licenses"), "sentences", left.alias("unmatched"))
