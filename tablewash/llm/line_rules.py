"""Line-first cleaning of documents, in Spark functions only.

Each line is judged on its own: lines that are mostly marks, navigation bars,
shouting, site boilerplate and repeats of earlier lines fail and are removed.
A document that loses too much of its text this way is rejected. Two rules on
whole texts come before: too few words, and too many words in repeated phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in phrases of PHRASE words that occur again
PHRASE = 3
MAX_LOST = 0.4  # share of characters that the removed lines may hold

SYMBOLS = "#*$%&|<>"

FURNITURE_CHARS = 160
#: Lines of up to that length that hold one of these are site furniture.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies"
    r"|subscribe to our|sign up for|log ?in|skip to content|back to top|read more|click here|share this|powered by)\b"
)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _fails(line: Column) -> Column:
    """The line rules. A line's words are counted by its spaces; a line without any
    telling character or furniture phrase is not counted at all."""
    words = _count(line, " ") + 1
    marks = 2 * _count(line, "#*$%&<>") >= words
    separators = _count(line, "|»")
    navigation = (separators >= 2) & (3 * separators >= words)
    shouting = 2 * _count(line, "!") >= words
    furniture = (F.length(line) <= FURNITURE_CHARS) & line.rlike(BOILERPLATE)
    return (line.rlike("[#*$%&<>|»!]") & (marks | navigation | shouting)) | furniture


def _repeated_words() -> Column:
    """Words covered by phrases that occur at least twice, from the sorted column ``phrases``.

    Phrases are compared by a 64-bit hash. Equal ones are neighbours in the sorted
    array; each of them covers the words from its place on that none before covers.
    """

    def is_repeated(entry: Column, k: Column) -> Column:
        def same(other: Column) -> Column:
            return F.get("phrases", other)["hash"].eqNullSafe(entry["hash"])

        return same(k - 1) | same(k + 1)

    def cover(done: Column, place: Column) -> Column:
        return F.struct(place.alias("last"), (done["covered"] + F.least(F.lit(PHRASE), place - done["last"])).alias("covered"))

    places = F.array_sort(F.transform(F.filter("phrases", is_repeated), lambda entry: entry["place"]))
    start = F.struct(F.lit(-PHRASE).alias("last"), F.lit(0).alias("covered"))
    return F.coalesce(F.aggregate(places, start, cover, lambda done: done["covered"]), F.lit(0))


def clean_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge and clean every document, one row per input row.

    Returns ``id_col``; the figures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` (a whole-text rule
    failed); ``clean_text`` (the lines that passed); ``lost_chars`` (characters of
    removed lines) and ``kept``. Words are runs of characters other than space and
    tab to carriage return. A null text is empty; empty texts are rejected; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col),
        text.alias("_text"),
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    n = F.size("words")
    hashes = F.transform(F.sequence(F.lit(0), n - PHRASE), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(PHRASE))))
    hashed = split.withColumn("hashes", F.when(n > PHRASE, hashes))
    # Most texts repeat no phrase; only the others are sorted.
    entries = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    phrases = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(entries))
    figures = hashed.select(
        id_col,
        "_text",
        "lines",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        phrases.alias("phrases"),
    ).withColumn("n_repeat_words", _repeated_words().cast("bigint"))
    judged = figures.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    passed = judged.withColumn("clean_text", F.array_join(F.filter(F.array_distinct("lines"), lambda line: ~_fails(line)), "\n"))
    lost = passed.withColumn("lost_chars", F.length(F.array_join("lines", "\n")) - F.length("clean_text"))
    return lost.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost_chars",
        (~F.col("base_failed") & (F.col("lost_chars") <= MAX_LOST * F.length(F.array_join("lines", "\n")))).alias("kept"),
    )
