"""Licence scan: which licences a document states, and where.

A text's words (lower-cased runs of letters and digits) give a set of word
bigrams, and so does each licence template. Their Dice coefficient says how
alike they are: 2 * common / (own + template's). A statement is a run of words,
over any number of lines, that reaches ``LEAST_DICE``. Such a run holds at
least the share least / (2 - least) of the template's bigrams, so only texts
that hold that many are searched. All of it runs as built-in SQL functions.

Of runs that overlap, the one with the greatest lead over the least likeness,
counted in bigrams, is reported: a long notice before a short one within it.
Of templates that tie, the one with the greatest id is reported. Null, empty
and one-word texts match nothing.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.batches import free_name

LEAST_DICE = 0.8

# The notices of the GNU licences differ in these places only.
GNU_NOTICES = [("GPL", "", "3"), ("GPL", "", "2"), ("LGPL", "Lesser ", "3"), ("LGPL", "Lesser ", "2.1"), ("AGPL", "Affero ", "3")]
# SPDX identifier and wording: usual one-line notices, then standard texts and file headers, then the full texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You '
        "may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    *(
        (
            f"{name}-{version}.0-or-later".replace(".1.0", ".1"),
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for name, kind, version in GNU_NOTICES
    ),
    *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files("vellum.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)),
]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def bigrams_of(words: Column) -> Column:
    """A 64-bit hash of each pair of neighbouring words, in order."""
    followers = F.slice(words, 2, F.size(words))
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), followers, lambda a, b: F.xxhash64(a, b))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, computed once even where filters and several others use them."""
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def among(hashes: set[int]) -> str:
    return f"in ({', '.join(f'{h}L' for h in sorted(hashes))})"


def apart(runs: Column) -> Column:
    """Of structs that begin with their rank and have ``first`` and ``last``: the greatest ones that don't overlap."""
    overlap = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    add = lambda kept, run: F.when(F.exists(kept, lambda k: overlap(k, run)), kept).otherwise(F.concat(kept, F.array(run)))
    return F.aggregate(F.sort_array(runs, asc=False), F.slice(runs, 1, 0), add)


def shared_with(license: str, hashes: list[int], least: float) -> Column:
    """A template and the bigrams that a text (column ``marks``) shares with it; those are null where too few for a statement."""
    distinct = len(set(hashes))
    own = F.when(F.size("marks") >= needed(distinct, least), F.expr(f"filter(marks, m -> m.bigram {among(set(hashes))})"))
    return F.struct(F.lit(license).alias("license"), F.lit(len(hashes)).alias("size"), F.lit(distinct).alias("distinct"), own.alias("own"))


def needed(distinct, least: float):
    return distinct * (least / (2 - least)) - 1e-9


def runs_like(template: Column, least: float) -> Column:
    """The runs in a text (column ``bigrams``) that are alike to one template, given by ``shared_with``.

    A run from one shared bigram to another has the lead 2 * shared - least * own
    over what the template's size asks for. With the shared ones numbered, that is
    a difference of two levels, so each run's best begin is the lowest level
    before its end, no further back than the template has bigrams.
    """
    own, size, distinct = template["own"], template["size"], template["distinct"]

    def may_end(m: Column, k: Column) -> Column:
        """Whether the next bigram isn't shared, and enough of those before are, within the greatest length."""
        fewest = F.ceil(needed(distinct, least)).cast("int")
        return F.coalesce(F.get(own, k + 1)["at"] > m["at"] + 1, F.lit(True)) & F.coalesce(F.get(own, k - fewest + 1)["at"] > m["at"] - 2 * size / least + distinct, F.lit(False))

    def ending(k: Column, levels: Column) -> Column:
        begin = F.greatest(k - size + 2, F.lit(1))
        before = F.transform(F.array(F.slice(levels, begin, F.least(k + 1, size))), lambda b: F.struct(F.array_min(b).alias("level"), b.alias("all")))
        lowest = F.transform(before, lambda b: F.struct(b["level"].alias("level"), F.array_position(b["all"], b["level"]).alias("place")))
        first = lambda b: F.element_at(own, (begin + b["place"] - 1).cast("int"))["at"]
        lead = lambda b: F.element_at(levels, k + 1) - b["level"] + 2 - least - least * distinct
        return F.transform(lowest, lambda b: F.struct(lead(b).alias("lead"), first(b).alias("first"), own[k]["at"].alias("last")))[0]

    def judged(run: Column) -> Column:
        held = F.array_distinct(F.slice("bigrams", run["first"] + 1, run["last"] - run["first"] + 1))
        shared, both = F.size(F.array_intersect(held, own["bigram"])), F.size(held) + distinct
        values = {"lead": 2 * shared - least * both, "dice": 2 * shared / both, "license": template["license"], "first": run["first"], "last": run["last"]}
        values |= {"size": size, "distinct": distinct, "shared": F.array_distinct(own["bigram"])}
        return F.struct(*(v.alias(n) for n, v in values.items()))

    levels = F.transform(own, lambda m, k: 2.0 * k - least * m["at"])
    places = F.filter(F.transform(own, lambda m, k: F.when(may_end(m, k), k)), lambda k: k.isNotNull())
    ends = F.transform(F.array(levels), lambda l: F.filter(F.transform(places, lambda k: ending(k, l)), lambda e: e["lead"] > -1e-6))[0]
    return F.filter(F.transform(apart(ends), judged), lambda run: run["dice"] >= least)


def scan(documents: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Rows of ``documents`` without their text, once for each licence statement found.

    Added are ``line`` (in which the statement begins, from 0; null if the text
    as a whole is the licence), ``license`` and ``dice``: that of the whole text
    or else the whole line where it is alike, otherwise that of the run of words.
    """
    others = [c for c in documents.columns if c != text]
    names = [free_name(documents, n) for n in ("line", "license", "dice")]
    known = documents.sparkSession.createDataFrame(templates, "license string, text string").select("license", bigrams_of(words_of(F.col("text"))).alias("bigrams")).collect()
    known = [(r["license"], r["bigrams"]) for r in known if r["bigrams"]]
    fewest = needed(min(len(set(b)) for _, b in known), least)

    kept = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
    found = once(documents.where(F.col(text).isNotNull()).select(kept.alias("row"), F.col(text).alias("text")), bigrams=bigrams_of(words_of(F.col("text"))))
    marks = F.expr(f"filter(transform(bigrams, (b, i) -> if(b {among({h for _, b in known for h in b})}, struct(i as at, b as bigram), null)), m -> m is not null)")
    found = once(found, marks=marks).where(F.size("marks") >= fewest)
    enough = lambda t: F.size(F.array_distinct(t["own"]["bigram"])) >= needed(t["distinct"], least)
    found = once(found, near=F.filter(F.array(*(shared_with(*t, least) for t in known)), enough)).where(F.size("near") > 0)
    found = once(found, runs=F.flatten(F.transform("near", lambda t: runs_like(t, least)))).where(F.size("runs") > 0)
    found = once(found, lines=F.transform(F.split("text", "\n"), words_of))
    found = once(found, line_of=F.flatten(F.transform("lines", lambda l, k: F.array_repeat(k, F.size(l)))))

    def dice(bigrams: Column, run: Column) -> Column:
        return 2 * F.size(F.array_intersect(bigrams, run["shared"])) / (F.size(F.array_distinct(bigrams)) + run["distinct"])

    def placed(run: Column) -> Column:
        line, last = F.col("line_of")[run["first"]], F.col("line_of")[run["last"] + 1]
        whole = F.when((F.size("lines") > 1) & (F.size("bigrams") <= run["size"] * (2 - least) / least), dice(F.col("bigrams"), run))
        alone = F.when(line == last, dice(bigrams_of(F.col("lines")[line]), run))
        likeness = F.when(whole >= least, whole).when(alone >= least, alone).otherwise(run["dice"])
        return F.struct(F.when(F.coalesce(whole < least, F.lit(True)), line).alias("line"), run["license"].alias("license"), likeness.alias("dice"))

    found = found.select("row", F.inline(F.transform(apart(F.col("runs")), placed)))
    fields = [F.col("row").getField(c).alias(c) for c in others]
    return found.select(*fields, *(F.col(c).alias(n) for c, n in zip(("line", "license", "dice"), names)))
