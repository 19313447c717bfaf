"""Finding known licences by digests of whole texts in a canonical form.

Two texts of one licence differ in case, punctuation, line breaks, copyright lines and spelling. The
canonical form drops all that, so equal licences have equal digests, and a scan is a hash join with a
small table. A document is looked up as a whole, and so is each of its lines, since notices such as
"Released under the MIT License." are texts of their own. Headers that run over several lines are put
together and cut to the words that name the licence first.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices that state a licence in one line.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}

# Headers of source files, up to the words that name the licence; they may run over several lines.
GNU_LICENCES = {"GPL": ("General Public License", ["1", "2", "3"]), "AGPL": ("Affero General Public License", ["3"]),
                "LGPL": ("Lesser General Public License", ["2.1", "3"]), "LGPL-": ("Library General Public License", ["2"])}
GNU_HEADERS = ["{0} as published by the Free Software Foundation, either version {1} of the License",
               "{0} as published by the Free Software Foundation; version {1} of the License",
               "{0} as published by the Free Software Foundation, version {1}",
               "{0} version {1} as published by the Free Software Foundation"]
HEADERS = [("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
           ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0")] + [
    (f"{short.strip('-')}-{version if '.' in version else version + '.0'}",
     "is free software: you can redistribute it and/or modify it under the terms of the GNU " + form.format(name, version))
    for short, (name, versions) in GNU_LICENCES.items() for version in versions for form in GNU_HEADERS]
HEADER_BEGINS = ["licensed under the apache license version", "this source code form is subject", "is free software you can"]
HEADER = (r"(^licensed under the apache license version 2 0 the license|this source code form is subject to the terms of the mozilla public license v 2 0"
          r"|is free software you can redistribute it and or modify it under the terms of the gnu [a-z]* ?general public license"
          r"( version [0-9]( [0-9])?)? as published by the free software foundation( (either )?version [0-9]( [0-9])?( of the license)?)?)\b")
HEADER_LINES = 8

# Spellings that licence texts use for the same words.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "acknowledgement": "acknowledgment", "non infringement": "noninfringement",
    "organisation": "organization", "authoris": "authoriz", "copyright owner": "copyright holder",
    "merchantibility": "merchantability", "whilst": "while", "per cent": "percent",
    "https ": "http ",
}

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n©]*(copyright|©|\(c\))[ \t]*(\(c\)|©|[12][0-9]{3}|<year>|\[year\]|\[yyyy\]).*$"
RESERVED = "all rights reserved"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, as an array; dropped lines are empty."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def whole(lines: Column) -> Column:
    """The canonical form of a whole text, from its lines."""
    return F.array_join(F.filter(lines, lambda x: (x != "") & (x != RESERVED)), " ")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def with_headers(lines: Column) -> Column:
    """The lines, and in place of each one in which a header begins the part of the header that names the licence."""
    def header(line: Column, i: Column) -> Column:
        near = F.array_join(F.filter(F.slice(lines, i + 1, F.lit(HEADER_LINES)), lambda x: x != ""), " ")
        found = F.regexp_extract(near, HEADER, 1)
        begins = F.lit(False)
        for words in HEADER_BEGINS:
            begins = begins | line.contains(words)
        return F.when(begins, F.coalesce(F.nullif(found, F.lit("")), line)).otherwise(line)

    return F.transform(lines, header)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, digest`` of the licence texts, notices, headers and SPDX lines that come with the library.

    A GNU licence has one name, whether later versions may be chosen or not.
    """
    package = resources.files(__package__)
    texts = [(p.name.removesuffix(".txt"), p.read_text().strip()) for p in package.joinpath("licence_texts").iterdir()
             if p.name.endswith(".txt")]
    # Many copies leave out the advice on how to apply the licence, which follows its terms.
    end = "END OF TERMS AND CONDITIONS"
    texts += [(n, t[:t.index(end) + len(end)]) for n, t in texts if end in t] + [(n, t[:t.index(end)]) for n, t in texts if end in t]
    notices = [(name, line) for name, lines in NOTICES.items() for line in lines] + HEADERS
    rows = F.array(*(F.struct(F.lit(n).alias("licence"), F.lit(t).alias("text")) for n, t in sorted(texts)))
    short = F.array(*(F.struct(F.lit(n).alias("licence"), F.lit(t).alias("text")) for n, t in notices))
    one = spark.range(1)
    full = digests_of(one.select(F.explode(rows).alias("r")).select("r.*"))
    identifiers = F.split(F.lit(package.joinpath("spdx_identifiers.txt").read_text().strip()), "\n")
    lines = one.select(F.explode(short).alias("r")).select("r.*").union(one.select(F.explode(identifiers).alias("id")).select(
        F.regexp_replace("id", r"(-only|-or-later|\+)$", ""), F.concat(F.lit("SPDX-License-Identifier: "), "id")))
    return full.union(lines.select("licence", digest(F.array_join(canonical_lines(F.col("text")), " ")))).distinct()


def digests_of(licences: DataFrame) -> DataFrame:
    """``licence, digest`` for further texts ``licences(licence, text)``, to be joined to the known ones.

    A text also counts without its title line.
    """
    lines = canonical_lines(F.col("text"))
    both = F.array(whole(lines), whole(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))))
    return licences.select("licence", F.explode(both).alias("c")).where("c != ''").select("licence", digest(F.col("c")).alias("digest"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, line, licence`` for every licence found in ``docs(doc_id, text)``.

    ``line`` is the number of the line that is a notice or in which a header begins, from 1, or 0 if the whole document is the
    licence; a document of one line is reported once, as a whole. Null and empty texts, and texts
    without a known licence, have no row. Repeated rows are reported each, and null ids stay null.
    ``known(licence, digest)`` is a reference table of at most some thousand licences.
    """
    lines = canonical_lines(F.col("text"))
    rows = docs.select("doc_id", lines.alias("lines")).select("doc_id", "lines", with_headers(F.col("lines")).alias("notices")).select(
        "doc_id", F.when(F.size(F.filter("lines", lambda x: x != "")) > 1, F.concat(F.array(whole(F.col("lines"))), "notices")).otherwise(
            F.array(F.array_join(F.filter("notices", lambda x: x != ""), " "))).alias("texts"))
    found = rows.select("doc_id", F.posexplode("texts").alias("line", "canonical")).where("canonical != ''")
    small = F.broadcast(known.select("licence", "digest").distinct())
    return found.select("doc_id", "line", digest(F.col("canonical")).alias("digest")).join(small, "digest").select(
        "doc_id", "line", "licence")
