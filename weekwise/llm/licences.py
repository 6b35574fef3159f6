"""Find licence texts in documents.

Where a text speaks of a licence, each known wording that has most of its words
nearby is laid over the text so that one of its own cues meets the one found.
Neither line breaks nor what comes before matter then. Each is used as
dictionary to compress the text around the cue: the more it shortens the result,
the more wording they share. A comparison word by word goes through them in that
order until one is confirmed. Only those that shorten the text about as much are
compared as well, as wordings may differ in a version number alone; the one with
most words found wins. Licences joined to the one found by "or" or "and" follow.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm.tables import documents

#: What notices call each licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0",
                   "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0",
                "Eclipse Public License 2.0", "EPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0"],
    **{f"{short}-{version}": [
        f"GNU {name} General Public License, version {number}", f"GNU {name} General Public License v{version}",
        f"GNU {name} General Public License v{number}", f"GNU {short} v{number}", f"GNU {short}v{number}",
        f"{short} version {number}", f"{short} v{number}", f"{short}v{number}", f"{short}-{version}",
        f"{short}-{version}-only", f"{short}-{version}-or-later"]
       for short, name, version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"),
                                    ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0")]
       for number in [version.removesuffix(".0")]},
    **{f"CC-{kind}-{version}": [
        f"Creative Commons {name} {version} {area} License", f"Creative Commons {name} {version} License",
        f"Creative Commons {name} {version}", f"CC {kind} {version}", f"CC-{kind}-{version}"]
       for kind, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
       for version, area in [("3.0", "Unported"), ("4.0", "International")]},
}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form "
        "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.")
_GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your "
        "option) any later version.")
#: Public wordings of common licences and of the notices that name them.
TEMPLATES = [
    *[(licence, f"{verb} under {the}{name}.") for licence, names in NAMES.items() for name in names
      for verb in ("Released", "Licensed", "Distributed", "Available") for the in ("the ", "")],
    *[(licence, f"{verb} under the terms of the {name}.") for licence, names in NAMES.items() for name in names
      for verb in ("Released", "Licensed", "Distributed", "Available")],
    *[(licence, f"Licensed under a {name}.") for licence, names in NAMES.items() for name in names
      if name.startswith("Creative Commons")],
    *[(licence, f"SPDX-License-Identifier: {name}") for licence, names in NAMES.items() for name in names
      if name.startswith(licence)],
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior "
                     "written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted."),
    *[(f"{short}-{version}", f"This {what} " + _GNU.format(name, version.removesuffix(".0")))
      for short, name, version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"),
                                   ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0")]
      for what in ("program", "library")],
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Every wording above contains one of these, in lower case.
CUES = re.compile(r"license|permi(?:ssion|tted)|redistribut|unencumbered"
                  r"|(?:released|distributed|available)\s+under")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: A further licence in an expression such as "(MIT OR Apache-2.0) AND ISC".
JOINED = re.compile(r"(?:\s+with\s+[\w.-]+)?[\s)]*\s(?:or|and)\s[\s(]*(\w+(?:[.-]\w+)*)")
#: Templates whose compressed sizes differ by no more bytes are compared word by word.
CLOSE = 16

FOUND = ("array<struct<licence:string,start:int,end:int,similarity:double,"
         "missing:array<string>,added:array<string>>>")
_TYPE = pa.list_(pa.struct([
    ("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64()),
    ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))


def _lower(text: str) -> str:
    """The text in lower case and one spelling, with every letter in its place."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.replace("licence", "license")


def _starts(lower: str) -> array:
    return array("q", (m.start() for m in WORD.finditer(lower)))


@cache
def _known(templates: tuple, similarity: float) -> tuple[dict, int, dict]:
    """Templates by words of which a text similar enough has at least one, how far
    from a cue the words of any template can be, and licences by their identifiers."""
    split = [(name, _lower(text), WORD.findall(_lower(text))) for name, text in templates]
    often = Counter(w for *_, words in split for w in set(words))
    by_word: dict[str, list] = {}
    for name, lower, words in split:
        starts, size = _starts(lower), len(words)
        cues = sorted({bisect_right(starts, m.start()) - 1 for m in CUES.finditer(lower)})
        too_many = next((n for n in range(1, size) if (size - n) / size < similarity), size)
        data = zstandard.ZstdCompressionDict(lower.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        for word in set(sorted(words, key=lambda w: (often[w], w))[:too_many]):
            by_word.setdefault(word, []).append((name, tuple(words), tuple(cues), data))
    longest = max((len(words) for *_, words in split), default=0)
    ids = {words[-1]: name for name, _, words in split if words[0] == "spdx-license-identifier"}
    return by_word, longest + longest // 10, ids


def scan(text: str, templates: tuple, similarity: float) -> list[dict]:
    """All licences in one text, in order and apart from each other."""
    lower, found, done, starts = _lower(text), [], 0, None
    by_word, reach, ids = _known(templates, similarity)
    for cue in CUES.finditer(lower):
        starts = starts or _starts(lower)
        at = bisect_right(starts, cue.start()) - 1
        if at < done:
            continue
        low = max(done, at - reach)
        spots = [WORD.match(lower, s) for s in starts[low:at + reach + 1]]
        near = [m.group() for m in spots]
        distinct, at = set(near), at - low
        likely = {id(t[-1]): t for w in distinct for t in by_word.get(w, ())
                  if sum(x in distinct for x in t[1]) / len(t[1]) >= similarity}
        block = lower[spots[0].start():spots[-1].end()].encode("utf-8", "replace")
        ranked = sorted((len(zstandard.ZstdCompressor(level=3, dict_data=t[-1]).compress(block)), *t[:3])
                        for t in likely.values())
        best, enough = None, float("inf")
        for left, name, words, cues in ranked:
            if left > enough:
                break
            size = len(words)
            for place in cues:
                first = max(0, at - place - size // 10)
                own = near[first:at - place + size + size // 10]
                match = SequenceMatcher(None, words, own, autojunk=False)
                blocks = [b for b in match.get_matching_blocks() if b.size]
                same = sum(b.size for b in blocks)
                if (blocks and same / size >= similarity
                        and blocks[0].b <= at - first < blocks[-1].b + blocks[-1].size
                        and (best is None or (same, same / size) > best[0])):
                    best = (same, same / size), name, words, own, first, match, blocks
                    enough = min(enough, left + CLOSE)
        if best:
            (_, share), name, words, own, offset, match, blocks = best
            first, last = blocks[0].b, blocks[-1].b + blocks[-1].size
            edits = [e for e in match.get_opcodes() if e[0] != "equal"]
            done = low + offset + last
            found.append({
                "licence": name, "start": spots[offset + first].start(), "end": spots[offset + last - 1].end(),
                "similarity": share, "missing": [w for e in edits for w in words[e[1]:e[2]]],
                "added": [w for e in edits for w in own[max(e[3], first):min(e[4], last)]]})
            while (more := JOINED.match(lower, found[-1]["end"])) and more[1] in ids:
                found.append({"licence": ids[more[1]], "start": more.start(1), "end": more.end(1), "similarity": 1.0,
                              "missing": [], "added": []})
                done = bisect_left(starts, more.end())
    return found


def find_licences(text, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = 0.9):
    """Column with the licences in ``text``: for each its name, the range of
    characters, the share of its words found, and the words missing from it
    or added to it. The list is empty for a null or empty text. Texts are
    read whole."""
    known = tuple(templates)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t or "", known, similarity) for t in texts.to_pylist()], _TYPE)

    return find(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences in every text of the ``documents`` table."""
    return documents(spark, tables_dir).select("doc_id", find_licences(F.col("text")).alias("licences"))
