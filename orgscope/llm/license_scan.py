"""Licence texts and notices in documents, matched by the Dice coefficient over word bigrams.

Text and templates are lower-cased and reduced to words. A passage, which may begin and end at any
word, matches a template if twice the number of shared bigrams is at least ``least`` of both numbers
together. That fixes how many bigrams a passage may have, and how many of the template's it must
have: most documents drop out at these bounds, and no passage is followed further than its template allows,
however often a text repeats a notice. Long licences are known by the words with which they begin.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

#: Wording by SPDX id; several wordings of one licence are separated by a blank line.
TEMPLATES = {
    "MIT": """Released under the MIT License.

Licensed under the MIT License.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

Licensed under the Apache License, Version 2.0.

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0-only": """GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.

This work is licensed under the GNU General Public License, version 3.

Licensed under the GNU General Public License, version 3.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.

This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": """Creative Commons Attribution 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License ("Public License").

Licensed under CC BY 4.0.

This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.

This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.

This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0-only": """GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.

This work is licensed under the GNU General Public License, version 2.

Licensed under the GNU General Public License, version 2.

This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.

This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "LGPL-2.1-only": """GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.

This work is licensed under the GNU Lesser General Public License, version 2.1.

Licensed under the GNU Lesser General Public License, version 2.1.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.

This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-only": """GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.

This work is licensed under the GNU Lesser General Public License, version 3.

Licensed under the GNU Lesser General Public License, version 3.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "AGPL-3.0-only": """GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.

This work is licensed under the GNU Affero General Public License, version 3.

Licensed under the GNU Affero General Public License, version 3.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "CC0-1.0": """Licensed under CC0 1.0.

To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.""",
    "CC-BY-ND-4.0": """Licensed under CC BY-ND 4.0.

This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.""",
    "CC-BY-NC-SA-4.0": """Licensed under CC BY-NC-SA 4.0.

This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.""",
    "CC-BY-NC-ND-4.0": """Licensed under CC BY-NC-ND 4.0.

This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.""",
}


def bigrams(words: list[str]) -> Iterator[tuple[str, str]]:
    return zip(words, words[1:])


class Templates:
    """Bigrams and size bounds of every wording."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self.least = least
        self.wordings = []
        for name, text in templates.items():
            for wording in text.split("\n\n"):
                own = Counter(bigrams(WORD.findall(wording.lower())))
                if own:
                    # Dice >= least bounds the passage's size a: least / (2 - least) <= a / own.total() <= (2 - least) / least.
                    low = own.total() * least / (2 - least)
                    self.wordings.append((name, own, low, int(own.total() ** 2 / low)))
        self.every = set().union(*(w[1] for w in self.wordings))

    def scan(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """(licence, begin, end, dice), the best passage of each group of overlapping ones.

        The best is the one with most shared bigrams less those that only one side has, so that a
        licence wins over another one that makes up its beginning.
        """
        shared = self.every.intersection(bigrams(WORD.findall(text.lower())))
        wordings = [w for w in self.wordings if sum(w[1][pair] for pair in shared & w[1].keys()) >= w[2]] if shared else []
        if not wordings:
            return
        places = [m.span() for m in WORD.finditer(text)]
        pairs = list(bigrams([text[a:z].lower() for a, z in places]))
        found = []
        for name, own, low, high in wordings:
            total = own.total()
            hits = [i for i, pair in enumerate(pairs) if pair in own]
            for k, i in enumerate(hits):
                if bisect.bisect_left(hits, i + high, k) - k < low:
                    continue  # too few of the template's bigrams within the longest passage from here
                have, common, best = Counter(), 0, (0, 0.0, 0)
                for j in hits[k:bisect.bisect_left(hits, i + high, k)]:
                    have[pairs[j]] += 1
                    common += have[pairs[j]] <= own[pairs[j]]
                    size = j - i + 1
                    if 2 * common >= self.least * (size + total):
                        best = max(best, (3 * common - size - total, 2 * common / (size + total), -j))
                if best[1]:
                    found.append((*best[:2], -i, name, i, 1 - best[2]))
        begins: list[int] = []
        ends: list[int] = []
        for _, dice, _, name, i, j in sorted(found, reverse=True):
            at = bisect.bisect_left(begins, i)
            if (at == 0 or ends[at - 1] < i) and (at == len(begins) or begins[at] > j):
                begins.insert(at, i)
                ends.insert(at, j)
                yield name, places[i][0], places[j][1], dice


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, str] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """Licence passages of each document: doc_id, license, begin, end (characters), first_line, last_line (from 0), dice.

    Where passages overlap, the best one stays (see ``Templates.scan``), ties going to the higher
    coefficient and then to the earlier passage. Documents without a match, null and empty texts give
    no row; repeated documents give rows each.
    """
    def scan(batches):
        known = Templates(templates, least)
        for batch in batches:
            yield pd.DataFrame([(i, name, a, z, text.count("\n", 0, a), text.count("\n", 0, z), dice)
                                for i, text in zip(batch.doc_id, batch.text) if text for name, a, z, dice in known.scan(text)],
                               columns=["doc_id", "license", "begin", "end", "first_line", "last_line", "dice"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(scan, "doc_id long, license string, begin int, end int, first_line int, last_line int, dice double"))
