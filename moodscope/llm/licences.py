"""License scan by canonical digests.

Known license texts and the corpus are brought to one canonical form, and their
digests are joined.  A whole document, each of its paragraphs (set apart by blank
lines) and each of its lines count as a text of their own, so both a license file
and a notice inside a page are found.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: License notices and short licenses, by SPDX identifier; full texts are in the folder licence_texts.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

#: Headings that some copies of a license have and others lack.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License", "The BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense"],
}

#: What follows this line tells how to use a license, and many copies lack it.
LAST_LINE = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same in a license, applied to lower-cased words.
SPELLINGS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("acknowledgement", "acknowledgment"),
    ("merchantibility", "merchantability"), ("noninfringement", "non infringement"), ("sublicence", "sublicense"),
    ("favour", "favor"), ("organisation", "organization"), ("whilst", "while"), ("https", "http"),
]


#: Known digests sent to every task at most; longer lists are joined by a shuffle.
MOST_SENT = 10_000

#: Stands for a blank line while a text is canonicalised.
BLANK = "\x01"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without copyright lines and punctuation, with one spelling for each word.

    A line without a word is empty, or BLANK if it was blank to begin with.
    """
    marked = F.regexp_replace(F.replace(F.lower(text), F.lit(BLANK), F.lit(" ")), r"(?dm)^[ \t\r]*$", BLANK)
    kept = F.regexp_replace(marked, r"(?dm)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|©|\(c\)).*|all rights reserved[^\p{L}\p{N}\n]*)$", " ")
    # two spaces between words, so that neighbours can both be respelled
    words = F.replace(F.regexp_replace(kept, rf"[^\p{{L}}\p{{N}}\n{BLANK}]+", "  "), F.lit("\n"), F.lit("  \n  "))
    words = F.concat(F.lit("  "), words, F.lit("  "))
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.transform(F.split(F.replace(words, F.lit("  "), F.lit(" ")), "\n"), lambda line: F.trim(line))


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def standard_texts() -> list[tuple[str, str]]:
    """The known notices and full texts, each in the forms it is usually copied in.

    A file is named by its SPDX identifier; a variant's name goes on after a plus sign.
    """
    full = [(f.name.removesuffix(".txt").split("+")[0], f.read_text(encoding="utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir()]
    texts = KNOWN_TEXTS + full
    for name, text in full:
        terms, last, _ = text.partition(LAST_LINE)
        if last:
            texts += [(name, terms), (name, terms + last)]
    return texts + [(name, f"{heading}\n{text}") for name, text in texts if len(text) > 200 for heading in HEADINGS.get(name, ())]


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """licence_id and text of the known licenses; pass your own pairs to scan for others."""
    return spark.createDataFrame(standard_texts() if texts is None else texts, "licence_id string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of the corpus that are a known license.

    Returns doc_id, part (document, paragraph or line), part_no (from 0) and
    licence_id, one row per match and input row.  A text is compared as a
    paragraph only if the document has several, and line by line only if it has
    several lines; what is null, empty or all punctuation matches nothing.  Texts
    listed twice under one identifier count once; other columns are ignored.
    """

    def forms(texts: DataFrame) -> DataFrame:
        """Adds the canonical form of the whole text, its paragraphs and its lines."""
        lines = texts.withColumn("lines", canonical_lines(F.col("text"))).withColumn("marked", _joined(F.col("lines")))
        return lines.withColumn("paragraphs", F.split("marked", f" ?{BLANK}(?: ?{BLANK})* ?")).withColumn("whole", _joined(F.col("paragraphs")))

    digests = forms(known.select("licence_id", "text")).where("whole <> ''").select("licence_id", F.sha2("whole", 256).alias("digest")).distinct()
    if digests.limit(MOST_SENT + 1).count() <= MOST_SENT:
        digests = F.broadcast(digests)

    def parts(name: str, texts: Column) -> Column:
        return F.transform(texts, lambda form, i: F.struct(F.lit(name).alias("part"), i.cast("long").alias("part_no"), F.sha2(form, 256).alias("digest")))

    def several(texts: str) -> Column:
        return F.when(F.size(texts) > 1, F.col(texts)).otherwise(F.array().cast("array<string>"))

    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    # digests are made before the rows are split up: no later filter can have a text canonicalised again
    units = forms(texts).select("doc_id", F.explode(F.concat(parts("document", F.array("whole")), parts("paragraph", several("paragraphs")), parts("line", several("lines")))).alias("unit"))
    return units.select("doc_id", "unit.*").join(digests, "digest").select("doc_id", "part", "part_no", "licence_id")
