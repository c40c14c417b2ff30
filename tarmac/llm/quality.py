"""Quality rules: figures of each text, and lines that many documents of one host share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import small_or_not, staged

BLANK = r"\x20\x09-\x0D"

#: Figures of one text, step by step.  Each step's arrays are columns of their own, so they are made once.
#: Windows of three words are compared by hash; where one is found twice, all its words count, each once.
_STEPS = (
    {"words": rf"filter(split(body, r'[{BLANK}]+'), w -> w != '')",
     "lines": rf"filter(split(body, '\n', -1), l -> l rlike r'[^{BLANK}]')"},
    {"n_words": "size(words)",
     "word_chars": "length(array_join(words, ''))",
     "n_symbols": "size(split(body, '[#*$%&|<>]', -1)) - 1",
     "n_dup_lines": "size(lines) - size(array_distinct(lines))",
     "windows": "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
                " (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"},
    {"repeats": "size(windows) != size(array_distinct(windows))"},
    {"placed": "if(repeats, array_sort(transform(windows, (h, i) -> struct(h, i))), null)"},
    {"found": "array_sort(transform(filter(placed, (p, k) -> p.h = get(placed, k - 1).h OR p.h = get(placed, k + 1).h),"
              " p -> p.i))"},
    {"n_repeat_words": "coalesce(aggregate(transform(found, (i, k) -> if(k = 0, 3, least(3, i - found[k - 1]))),"
                       " 0, (n, x) -> n + x), 0)"},
)
_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A line as compared: letters only, lower case, one space between words; hashed with its host.
_LINE_HASH = r"xxhash64(host, trim(regexp_replace(lower(l), r'[^\p{L}]+', ' ')))"
_HAS_LETTER = r"l rlike r'\p{L}'"


def text_figures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for each row of ``docs``.

    Null texts have no words.  ``word_chars``: code points in words.  ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line.  ``n_repeat_words``: words in windows of three
    that the text holds at least twice.
    """
    figures = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    for step in _STEPS:
        figures = figures.select("*", *(F.expr(e).alias(name) for name, e in step.items()))
    return figures.select("doc_id", *(F.col(c).cast("long").alias(c) for c in _FIGURES))


def document_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``(doc_id, lines)``: the hash and number of words of each line with a letter."""
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"), F.col(host).alias("host"))
            .select("doc_id", F.expr(
                f"transform(filter(split(body, '\\n'), l -> {_HAS_LETTER}), l -> struct({_LINE_HASH} AS line,"
                rf" size(regexp_extract_all(l, r'[^{BLANK}]+', 0)) AS words))").alias("lines")))


def lines_held(lines: DataFrame, most_documents: int) -> DataFrame:
    """``(doc_id, held, self)``: lines that more than ``most_documents`` rows hold, for each document with such lines.

    ``self`` tells documents apart by the rest of their text, so copies share it.  A document with hardly any text
    of its own (under a fiftieth of its words) is told by the lines held.
    """
    frequent = staged(lines.select(F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("line")
                      .agg(F.count("*").alias("n")).where(F.col("n") > most_documents).select("line"), "frequent-lines")
    n_words = "aggregate(array_distinct({0}), 0L, (n, l) -> n + l.words)"
    mixed = "aggregate(array_distinct({0}.line), 0L, (h, l) -> h ^ l)"
    return (lines.select("doc_id", F.expr(n_words.format("lines")).alias("n_words"),
                         F.expr(mixed.format("lines")).alias("all"), F.inline_outer("lines"))
            .join(small_or_not(frequent), "line")
            .groupBy("doc_id", "n_words", "all").agg(F.collect_list(F.struct("line", "words")).alias("held"))
            .select("doc_id", "held", F.expr(
                f"if(50 * (n_words - {n_words.format('held')}) >= n_words, xxhash64(true, all ^ {mixed.format('held')}),"
                f" xxhash64(false, {mixed.format('held')}))").alias("self")))


def judged(docs: DataFrame, host: str = "source", most_documents: int = 50, least_words: int = 50) -> DataFrame:
    """Quality verdict for each row of ``docs(doc_id, text, <host>)``.

    Returns ``doc_id``, the columns of ``text_figures``, ``base_failed``, ``kept`` and ``removed_lines``: the hashes
    of the document's lines that more than ``most_documents`` documents of its host share.  Copies count once there:
    a text that is only copied often is left to deduplication.
    ``base_failed``: under ``least_words`` words, or over half of the words in repeated windows.  A document is
    kept if it passes these rules and still has ``least_words`` words, and half of all its words, without
    the removed lines.  Null hosts form one host.  Rows that repeat a ``doc_id`` with other
    texts count as documents of their own and share removed lines.  No rows give no rows.
    """
    held = staged(lines_held(document_lines(docs, host), most_documents), "lines-held")
    shared = (held.select("self", F.explode(F.array_distinct("held.line")).alias("line")).distinct()
              .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents).select("line"))
    found = (held.select("doc_id", F.inline("held")).join(small_or_not(staged(shared, "shared-lines")), "line")
             .groupBy(F.col("doc_id").alias("removed_id"))
             .agg(F.collect_set("line").alias("removed_lines"), F.sum("words").alias("removed_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_figures(docs).join(small_or_not(staged(found, "removed-lines")), F.col("doc_id") == F.col("removed_id"),
                                    "left")
            .select("doc_id", *_FIGURES, failed.alias("base_failed"),
                    (~failed & (left >= least_words) & (2 * left >= F.col("n_words"))).alias("kept"),
                    F.coalesce("removed_lines", F.array().cast("array<long>")).alias("removed_lines")))


def clean_documents(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """``docs`` without rejected documents, and without the lines that the verdict removes from the others.

    Takes the limits of ``judged``.  If rows repeat one ``doc_id``, all go when one is rejected.
    """
    verdicts = staged(judged(docs, host, **limits).where(~F.col("kept") | (F.size("removed_lines") > 0))
                      .groupBy("doc_id").agg(F.min("kept").alias("kept"), F.first("removed_lines").alias("lines")),
                      "verdicts")
    text = F.when(F.size("lines") > 0, F.expr(
        f"array_join(filter(split(doc.text, '\\n', -1), l -> NOT ({_HAS_LETTER} AND array_contains(lines, {_LINE_HASH}))),"
        " '\\n')")).otherwise(F.col("doc.text"))
    return (docs.select("doc_id", F.col(host).alias("host"), F.struct("*").alias("doc"))
            .join(small_or_not(verdicts), "doc_id", "left").where(F.coalesce("kept", F.lit(True)))
            .select(*((text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns)))
