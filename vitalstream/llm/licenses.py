"""Find licence notices and licence texts by comparing them with templates.

The texts are normalised: lower case, with every run of other characters
than letters and digits read as one space.  Each line, each paragraph and
each run of adjacent paragraphs is compared with the templates by the Dice
coefficient of their sets of word bigrams.  A passage can only reach the
threshold against a template of similar size, so size bounds pick the
templates that are compared at all, and most passages have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution.\n\n",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n\n",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)
#: Licence notices and licence texts as commonly written, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
     "except in compliance with the License. You may obtain a copy of the License at\n\n"
     "http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in writing, "
     "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
     "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
     "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
     "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all "
     "copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF "
     "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
     "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
     "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
     "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
     "or (at your option) any later version.\n\nThis program is distributed in the hope that it will be useful, "
     "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
     "PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all "
     "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
     "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
     "LICENSE file."),
    ("BSD-2-Clause", _BSD[0] + _BSD[2]),
    ("BSD-3-Clause", "".join(_BSD)),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
     "License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
     "neighboring rights to this work."),
)


def normalised(text: Column) -> Column:
    """Lower case, one space between words, line breaks kept."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "))


def _bigrams(words: Column) -> Column:
    """The distinct bigrams of an array of words."""
    first, second = (F.slice(words, F.lit(i), F.size(words) - 1) for i in (1, 2))
    return F.array_distinct(F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b)))


def _template_bigrams(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def license_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Each document's passages that match a licence template, with the best template.

    Returns ``id_col, license, dice, passage``, one row per distinct
    normalised passage whose Dice coefficient is at least ``threshold``; of
    equally close templates the first identifier wins.  A passage that is both
    a line and a paragraph is listed once.  Of runs of paragraphs that overlap,
    the closest is listed.  Null and empty texts and passages of a single word
    match nothing.
    """
    known = [(name, _template_bigrams(text)) for name, text in templates]
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    smallest = low * min(len(b) for _, b in known)
    largest = high * max(len(b) for _, b in known)
    literal = F.array(*(F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, b)).alias("bigrams"))
                        for name, b in known))
    every = F.array(*map(F.lit, sorted({g for _, b in known for g in b})))
    text = normalised(F.col(text_col))
    lines = F.split(text, r" ?\n ?")
    paragraphs = F.transform(F.split(text, r" ?\n ?\n[ \n]*"), lambda p: F.regexp_replace(p, r" ?\n ?", " "))
    passages = F.array_distinct(F.concat(lines, paragraphs))
    n_words = "length(p) - length(replace(p, ' ', '')) + 1"
    found = (docs.select(F.col(id_col), F.explode(passages).alias("p"))
             .where(f"{n_words} > {smallest} AND p LIKE '% %'"))
    found = found.select(id_col, F.col("p").alias("passage"), _bigrams(F.split("p", " ")).alias("own"))
    # a short passage can only match short templates, whose bigrams are few
    near = every
    for size in (60, 30):
        few = sorted({g for _, b in known if len(b) < size for g in b})
        near = F.when(F.size("own") < low * size, F.array(*map(F.lit, few)).cast("array<string>")).otherwise(near)
    found = found.where((F.size("own") <= largest)
                        & (F.size(F.array_intersect("own", near)) * (1 + 1 / high) >= threshold * F.size("own")))

    def best(own: Column) -> Column:
        scored = F.transform(
            F.filter(literal, lambda t: F.size(t.bigrams).between(F.size(own) * low, F.size(own) * high)),
            lambda t: F.struct((2 * F.size(F.array_intersect(own, t.bigrams))
                                / (F.size(own) + F.size(t.bigrams))).alias("dice"), t.license.alias("license")))
        return F.get(F.array_sort(scored, lambda a, b: F.when(a.dice > b.dice, -1).when(a.dice < b.dice, 1)
                                  .when(a.license < b.license, -1).when(a.license > b.license, 1).otherwise(0)), F.lit(0))

    single = found.select(id_col, "passage", best(F.col("own")).alias("best"))
    # without an end that shares less than this with the templates, a run would be closer to them
    most = int(high * max(len(text.split()) for _, text in templates)) + 1

    def measured(p: Column) -> Column:
        own = _bigrams(F.split(p, " "))
        shared = F.size(F.array_intersect(own, every))
        return F.struct(p.alias("p"), (F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))) + 1).alias("words"),
                        ((shared > 0) & (shared >= threshold / 2 * F.size(own))).alias("end"))

    # each step is exploded from an array of one, so that no later filter computes it again for each paragraph
    once = lambda column: F.explode(F.array(column))
    runs = (docs.where(F.col(text_col).rlike(r"\n[^\p{L}\p{N}\n]*\n"))
            .select(F.col(id_col), once(F.transform(F.filter(paragraphs, lambda p: p != ""), measured)).alias("ps"))
            .where("size(filter(ps, p -> p.end)) > 1"))
    # the paragraphs from each start on that hold no more words than the longest passage
    runs = runs.select(id_col, "ps", once(F.expr(
        f"transform(filter(sequence(0, size(ps) - 1), i -> ps[i].end AND ps[i].words <= {most}), i -> struct(i, "
        f"aggregate(slice(ps, i + 1, {most}), struct(0 AS words, -1 AS more), (a, p) -> struct(a.words + p.words AS words, "
        f"a.more + int(a.words + p.words <= {most}) AS more)).more AS more))")).alias("starts"))
    runs = runs.select(id_col, once(F.expr(
        "flatten(transform(starts, s -> transform(filter(sequence(s.i, s.i + s.more), j -> ps[j].end), j -> "
        "struct(s.i AS i, j AS j, array_join(transform(slice(ps, s.i + 1, j - s.i + 1), p -> p.p), ' ') AS p))))"
        )).alias("runs"))
    runs = runs.select(id_col, once(F.transform("runs", lambda r: F.struct(
        r.i.alias("i"), r.j.alias("j"), r.p.alias("p"), _bigrams(F.split(r.p, " ")).alias("own")))).alias("runs"))
    runs = runs.select(id_col, once(F.transform(
        F.filter("runs", lambda r: F.size(r.own).between(smallest, largest)),
        lambda r: F.struct(best(r.own).alias("best"), r.i.alias("i"), r.j.alias("j"), r.p.alias("p")))).alias("runs"))
    runs = runs.select(id_col, once(F.expr(
        f"array_sort(transform(filter(runs, r -> r.best.dice >= {threshold}), "
        "r -> struct(-r.best.dice AS far, r.j - r.i AS more, r.i, r.j, r.p, r.best)))")).alias("runs"))
    runs = runs.select(id_col, F.explode(F.expr(
        "aggregate(runs, slice(runs, 1, 0), (kept, r) -> "
        "if(exists(kept, k -> k.i <= r.j AND r.i <= k.j), kept, concat(kept, array(r))))")).alias("r")).where("r.more > 0")
    return (single.unionAll(runs.select(id_col, "r.p", "r.best").distinct())
            .where(F.col("best.dice") >= threshold)
            .select(id_col, "best.license", "best.dice", "passage"))
