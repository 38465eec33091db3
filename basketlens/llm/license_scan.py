"""Find the licence of every file from its own notice or from the nearest licence file above it."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored

#: Short standard notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
             "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
             "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
             "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
             "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
             "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. ")
_GNU = ("free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, "
        "either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, "
        "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for "
        "more details.")
_GNU_TITLE = ("GNU {0} Version {1}, {2} Free Software Foundation, Inc. {3}Everyone is permitted to copy and distribute verbatim copies of this "
              "license document, but changing it is not allowed.")
_STREET = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA "
#: Whole licences and file headers, from words that always start them.  Of licences of many
#: pages, the title and what follows it, which name the version.
TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
            "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
            "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-2-Clause", _BSD + _WARRANTY),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                            "derived from this software without specific prior written permission. " + _WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", _GNU_TITLE.format("GENERAL PUBLIC LICENSE", 2, "June 1991 Copyright (C) 1989, 1991", _STREET)),
    ("GPL-3.0", _GNU_TITLE.format("GENERAL PUBLIC LICENSE", 3, "29 June 2007 Copyright (C) 2007", "<https://fsf.org/> ")),
    ("LGPL-2.1", _GNU_TITLE.format("LESSER GENERAL PUBLIC LICENSE", "2.1", "February 1999 Copyright (C) 1991, 1999", _STREET)),
    ("LGPL-3.0", _GNU_TITLE.format("LESSER GENERAL PUBLIC LICENSE", 3, "29 June 2007 Copyright (C) 2007", "<https://fsf.org/> ")),
    ("AGPL-3.0", _GNU_TITLE.format("AFFERO GENERAL PUBLIC LICENSE", 3, "19 November 2007 Copyright (C) 2007", "<https://fsf.org/> ")),
]
#: So many words of a whole text are looked for to find where it starts.
_OPENING = 5

#: Every notice has one of these words, so other lines need no comparison.
_MARKS = "(?i)licen[cs]e|permission|redistribut"
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.\-_].*)?$"
_TERMS = r"[^\p{L}\p{N}]+"


def _passages(text: Column) -> Column:
    """What may be a notice in a text: lines, pairs of lines, and where a whole licence starts, as many words as it has."""
    lines = F.split(text, "\n")
    pairs = F.transform(lines, lambda line, at: F.concat_ws(" ", line, F.get(lines, at + 1)))
    short = F.transform(F.filter(F.concat(lines, pairs), lambda line: line.rlike(_MARKS)), F.trim)
    # without line breaks, comment signs and punctuation
    words = F.trim(F.regexp_replace(F.lower(text), _TERMS, " "))
    found = []
    for _, whole in TEXTS:
        terms = re.findall(r"[^\W_]+", whole.lower())
        pattern = rf"\b{' '.join(terms[:_OPENING])}\b(?: [^ ]+){{0,{len(terms) - _OPENING}}}"
        found.append(F.regexp_extract_all(words, F.lit(pattern), F.lit(0)))
    return F.array_distinct(F.concat(short, *found))


def _vectors(units: DataFrame, weights: DataFrame, *key: str) -> DataFrame:
    """TF-IDF vectors of length 1 as rows: the key, ``term`` and ``weight``."""
    tf = units.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
    weighed = tf.join(weights, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norm = weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norm, list(key)).select(*key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def file_licenses(files: DataFrame, least_cosine: float = 0.75) -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``found_in`` and ``cosine``.

    Takes ``path`` (parts divided by "/") and ``text``; returns all rows, and all other columns
    but ``text``.  Each line of a text that has a licence word, alone and with its neighbours, is
    compared with the known notices, and each passage that starts as a known licence or file
    header does, however its lines are broken, with these.  The measure is the cosine of TF-IDF
    vectors; inverse frequencies are counted over all that is compared.  The best match from
    ``least_cosine`` on is the file's own (``found_in`` is "notice"); whole licences and headers go
    before short notices, and of equal ones, the first by name counts.  Other files take over the licence of the
    nearest folder above them that has a licence file with a known notice ("folder").  Of
    several licence files in one folder the best match counts.  Without either, the licence
    is null, as it is for a null path and a null text without such a folder.
    """
    terms = lambda text: F.filter(F.split(F.lower(text), _TERMS), lambda term: term != "")
    lines = (files.where(F.col("text").rlike(_MARKS)).select(F.explode(_passages(F.col("text"))).alias("line"))
             .groupBy("line").agg(F.count("*").alias("n")))
    # equal passages are compared once, however many files have them
    lines = stored(lines.withColumn("terms", terms(F.col("line"))).withColumn("unit", F.xxhash64("line")), "license-lines")
    spark = files.sparkSession
    notices = spark.createDataFrame([(i, *row) for i, row in enumerate(TEXTS + NOTICES)], "notice int, license string, line string")
    notices = notices.withColumn("terms", terms(F.col("line"))).withColumn("n", F.lit(1).cast("long"))

    every = lines.select("n", "terms").unionByName(notices.select("n", "terms"))
    total = every.agg(F.sum("n").alias("total"))
    seen = every.select("n", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.sum("n").alias("df"))
    weights = stored(seen.join(F.broadcast(total)).select("term", (F.log((F.col("total") + 1) / F.col("df")) + 0.1).alias("idf")), "term-weights")
    known = _vectors(notices, weights, "notice", "license").withColumnRenamed("weight", "known_weight")
    cosines = (_vectors(lines, weights, "unit").join(F.broadcast(known), "term")  # as long as the list of notices
               .groupBy("unit", "notice", "license").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("cosine"))
               .where(F.col("cosine") >= least_cosine))
    best = cosines.groupBy("unit").agg(F.min(F.struct(
        (F.col("notice") >= len(TEXTS)).alias("short"), (-F.round("cosine", 6)).alias("against"), "license")).alias("best"))
    best = stored(best.select("unit", "best"), "license-matches")

    # each file's own notice
    kept = [name for name in files.columns if name != "text"]
    rows = files.select(F.struct(*kept).alias("file"), F.monotonically_increasing_id().alias("file_row"), "path", "text")
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.lit(""))
    units = F.when(F.col("text").rlike(_MARKS), F.transform(_passages(F.col("text")), lambda passage: F.xxhash64(passage)))
    light = stored(rows.select("file", "file_row", F.when(F.col("path").isNotNull(), folder).alias("folder"),
                               F.regexp_extract("path", "[^/]*$", 0).alias("base"), units.alias("units")), "license-files")
    own = (light.select("file_row", F.explode("units").alias("unit")).join(best, "unit")
           .groupBy("file_row").agg(F.min("best").alias("own")))
    light = stored(light.drop("units").join(own, "file_row", "left"), "own-licenses")

    # the nearest folder above that has a licence file
    licensed = (light.where(F.col("own").isNotNull() & F.col("base").rlike(_LICENSE_FILE) & F.col("folder").isNotNull())
                .groupBy(F.col("folder").alias("above")).agg(F.min("own").alias("given")))
    parts = F.split("folder", "/")
    above = F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))
    inherited = (light.select("folder").where("folder is not null").distinct().select("folder", F.posexplode(above).alias("depth", "above"))
                 .join(licensed, "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given")))
    found = F.coalesce("own", "given")
    return (light.join(inherited, "folder", "left")
            .select(*(F.col("file")[name].alias(name) for name in kept if name not in ("license", "found_in", "cosine")),
                    found["license"].alias("license"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("given").isNotNull(), "folder").alias("found_in"),
                    (-found["against"]).alias("cosine")))
